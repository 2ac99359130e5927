"""Create and update catalog schemas, tables and views."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farebox.errors import UsageError
from farebox.names import quote_qualified_name, quoted, quote_string_literal
from farebox.operators.checks import require_schema
from farebox.operators.partitioning import rebalance_after_scan
from farebox.sources.catalog import get_table_ddl, get_table_details
from farebox.storage import HadoopPath

# Table names cannot contain dots, so these directories cannot collide with another table's location.
LOCATION_SUFFIXES = (".a", ".b")


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> str:
    """Create the schema if it does not exist and return its name. The location defaults to the warehouse directory."""
    location_clause = f" {_resolve_location(spark, location)}" if location else ""
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_qualified_name(schema)}{location_clause}"
    )
    return schema


def save_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> DataFrame:
    """Create or replace a managed Parquet table, sorting each file by ``cluster_by``, and return it as a DataFrame.

    The table alternates between two directories. Data is written to the inactive one before the table location is
    updated, so a failed write leaves the old data readable and the next write overwrites any partial output. The swap
    is a single catalog update, unless the table must be recreated because it is partitioned or its schema changed.
    """
    spark = df.sparkSession
    quoted_name = quote_qualified_name(table)
    create_sql = f"CREATE TABLE IF NOT EXISTS {quoted_name} {_build_table_definition(df.schema, partition_by)}"
    spark.sql(create_sql)
    details = get_table_details(spark, table)
    if details["Type"] != "MANAGED":
        raise UsageError(
            f"{table} is no managed table, so its files are not ours to replace"
        )
    active_path, (suffix_a, suffix_b) = details["Location"], LOCATION_SUFFIXES
    inactive_path = (
        active_path.removesuffix(suffix_a) + suffix_b
        if active_path.endswith(suffix_a)
        else active_path.removesuffix(suffix_b) + suffix_a
    )
    is_compatible = (
        spark.table(quoted_name).dtypes == df.dtypes
        and details["Provider"].lower() == "parquet"
    )

    if partition_by:
        df = rebalance_after_scan(df, partition_by)
    if cluster_by:
        df = df.sortWithinPartitions(*partition_by, *cluster_by)
    df.write.option("partitionOverwriteMode", "static").parquet(
        inactive_path, "overwrite", list(partition_by) or None
    )

    if partition_by or "# Partition Information" in details or not is_compatible:
        spark.sql(f"DROP TABLE {quoted_name}")
        spark.sql(create_sql)
    spark.sql(
        f"ALTER TABLE {quoted_name} SET {_resolve_location(spark, inactive_path)}"
    )
    if partition_by:
        spark.catalog.recoverPartitions(quoted_name)
    return spark.table(quoted_name)


def replace_table_partitions(
    df: DataFrame, table: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df``, creating the table if it does not exist.

    The data is not repartitioned before writing; use ``operators.partitioning`` to prepare it.
    """
    spark = df.sparkSession
    quoted_name = quote_qualified_name(table)
    definition = _build_table_definition(df.schema, partition_by)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted_name} {definition} OPTIONS (partitionOverwriteMode 'dynamic')"
    )
    if (
        "'partitionoverwritemode' = 'dynamic'"
        not in get_table_ddl(spark, table).lower()
    ):
        raise UsageError(
            f"{table} lacks the option partitionOverwriteMode 'dynamic'; a write would empty it"
        )
    require_schema(df, spark.table(quoted_name).schema).write.insertInto(
        quoted_name, overwrite=True
    )
    return spark.table(quoted_name)


def drop_partitions(
    spark: SparkSession, table: str, column: str, values: Iterable[str]
) -> None:
    """Drop the partitions with the given values, if they exist."""
    if partition_specs := ", ".join(
        f"PARTITION ({quoted(column)} = {quote_string_literal(value)})"
        for value in values
    ):
        spark.sql(
            f"ALTER TABLE {quote_qualified_name(table)} DROP IF EXISTS {partition_specs}"
        )


def create_external_table(
    spark: SparkSession,
    table: str,
    location: str,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Create or replace an external Parquet table. If ``schema`` is omitted, infer the schema and partitioning."""
    quoted_name = quote_qualified_name(table)
    create_sql = f"CREATE TABLE {quoted_name} {_build_table_definition(schema, partition_by)} {_resolve_location(spark, location)}"
    try:
        spark.sql(create_sql)
    except AnalysisException as error:
        exists = error.getCondition() == "TABLE_OR_VIEW_ALREADY_EXISTS"
        # Dropping a managed table would delete its files, so only replace external tables.
        if not exists or spark.catalog.getTable(quoted_name).tableType != "EXTERNAL":
            raise
        spark.sql(f"DROP TABLE {quoted_name}")
        spark.sql(create_sql)
    # A partitioned table returns no rows until its partitions are registered in the catalog.
    if partition_by or (
        schema is None and "\nPARTITIONED BY" in get_table_ddl(spark, table)
    ):
        spark.catalog.recoverPartitions(quoted_name)


def create_view(spark: SparkSession, view: str, query: str) -> None:
    """Create or atomically update a persistent view that is visible to other sessions."""
    quoted_name = quote_qualified_name(view)
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(quoted_name) else 'CREATE'} VIEW {quoted_name} AS {query}"
    )


def _resolve_location(spark: SparkSession, path: str) -> str:
    """Build an absolute LOCATION clause, since the catalog resolves relative paths against the warehouse directory."""
    return f"LOCATION {quote_string_literal(HadoopPath(spark, path).absolute())}"


def _build_table_definition(
    schema: StructType | None, partition_by: Sequence[str]
) -> str:
    columns = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}"
        for field in schema or ()
    )
    partition_clause = (
        f" PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    return (
        f"({columns}) USING parquet{partition_clause}" if columns else "USING parquet"
    )
