"""Catalog metadata queries."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.names import quote_qualified_name
from farebox.operators.union import union_by_name
from farebox.parallel import run_in_parallel
from farebox.schemas import BIGINT, INT, STRING, TIMESTAMP_NTZ, make_schema
from farebox.sources.literals import create_literal_df


def find_tables(
    spark: SparkSession, schema: str, like: str = "%", not_like: str | None = None
) -> list[str]:
    """Return the table names in ``schema`` that match the SQL pattern ``like`` but not ``not_like``."""
    name = F.col("tableName")
    tables_df = spark.sql(f"SHOW TABLES IN {quote_qualified_name(schema)}").filter(
        ~F.col("isTemporary") & name.like(like)
    )
    if not_like:
        tables_df = tables_df.filter(~name.like(not_like))
    return sorted(row.tableName for row in tables_df.collect())


def count_table_rows(
    spark: SparkSession, schema: str, tables: Sequence[str]
) -> DataFrame:
    """Compute ``row_count`` per ``table_name`` in one job. No columns are scanned, so only Parquet footers are read."""

    def scan_table(table: str) -> DataFrame:
        df = spark.table(quote_qualified_name(f"{schema}.{table}"))
        return df.select(F.lit(table).alias("table_name"), F.lit(1).alias("row_count"))

    zero_counts_df = create_literal_df(
        spark,
        [(table, 0) for table in tables],
        make_schema(table_name=STRING, row_count=BIGINT),
    )
    counts_df = union_by_name(
        [zero_counts_df, *run_in_parallel(spark, scan_table, tables)]
    )
    return counts_df.groupBy("table_name").agg(F.sum("row_count").alias("row_count"))


def describe(spark: SparkSession, schema: str, tables: Sequence[str]) -> DataFrame:
    """Return one row per table column with its 1-based ordinal, name and type, and the table's ``row_count``."""
    columns = [
        (
            table,
            ordinal,
            field.name,
            (
                "timestamp"
                if field.dataType == TIMESTAMP_NTZ
                else field.dataType.simpleString()
            ),
        )
        for table in tables
        for ordinal, field in enumerate(
            spark.table(quote_qualified_name(f"{schema}.{table}")).schema, start=1
        )
    ]
    columns_df = create_literal_df(
        spark,
        columns,
        make_schema(
            table_name=STRING, ordinal=INT, column_name=STRING, data_type=STRING
        ),
    )
    return columns_df.join(count_table_rows(spark, schema, tables), "table_name")


def get_table_ddl(spark: SparkSession, table: str) -> str:
    """Return the table's ``CREATE TABLE`` statement."""
    return (
        spark.sql(f"SHOW CREATE TABLE {quote_qualified_name(table)}").first()[0].strip()
    )


def get_table_details(spark: SparkSession, table: str) -> dict[str, str]:
    """Return a table's catalog metadata, such as its ``Type`` and ``Location``."""
    return {
        row.col_name: row.data_type
        for row in spark.sql(
            f"DESCRIBE EXTENDED {quote_qualified_name(table)}"
        ).collect()
    }


def list_partition_values(spark: SparkSession, table: str) -> list[str]:
    """The values of a table's one partition column, as text."""
    partitions = spark.sql(f"SHOW PARTITIONS {quote_qualified_name(table)}").collect()
    return [unquote(partition.partition("=")[2]) for (partition,) in partitions]


def get_schema_location(spark: SparkSession, schema: str) -> str:
    """Return the storage location of a schema."""
    return dict(spark.sql(f"DESCRIBE SCHEMA {quote_qualified_name(schema)}").collect())[
        "Location"
    ]
