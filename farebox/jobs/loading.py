"""Load monthly Parquet files and saved API pages into catalog tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.errors import CheckFailedError
from farebox.names import quote_qualified_name
from farebox.operators.partitioning import rebalance_after_scan
from farebox.parallel import run_in_parallel
from farebox.schemas import RAW_TABLE_SCHEMAS, Service
from farebox.sinks.catalog import (
    create_external_table,
    create_schema,
    drop_partitions,
    replace_table_partitions,
    save_table,
)
from farebox.sinks.parquet import replace_folders
from farebox.sources.api_pages import parse_api_books, parse_api_trips
from farebox.sources.catalog import (
    get_table_details,
    list_partition_values,
    count_table_rows,
)
from farebox.sources.tables import table_path
from farebox.storage import HadoopPath

MONTH_PARTITION_COLUMNS = ("file_month",)
BOOK_KEY_COLUMNS = ("load_id", "page_no", "doc_no")


def in_months(first_month: str, last_month: str) -> Column:
    """Return a predicate for ``file_month`` between two ``yyyy-MM`` months, inclusive."""
    return F.col("file_month").between(first_month, last_month)


def in_year(year: int) -> Column:
    """Return a predicate for ``file_month`` in the given year, regardless of pickup time."""
    return F.col("file_month").startswith(f"{year}-")


def register_raw_tables(
    spark: SparkSession, data_dir: str, schema: str, table_names: Iterable[str]
) -> None:
    """Register raw tables in the data directory as external tables, without copying data."""
    for name in table_names:
        create_external_table(
            spark,
            f"{schema}.{name}",
            table_path(data_dir, name),
            RAW_TABLE_SCHEMAS[name],
        )


def stage_months(trips: DataFrame, staging_dir: str, grouped: bool = False) -> None:
    """Write each month to its own staging partition, overwriting any previous copy.

    Set ``grouped`` to skip the shuffle when the trips are already read from one file or directory per month.
    """
    replace_folders(
        rebalance_after_scan(trips, MONTH_PARTITION_COLUMNS, grouped),
        staging_dir,
        MONTH_PARTITION_COLUMNS,
    )


def stage_range(
    trips: DataFrame,
    first_month: str,
    last_month: str,
    staging_dir: str,
    grouped: bool = False,
) -> list[str]:
    """Sync the staging partitions in a month range with the input.

    Returns the previously staged months that are missing from the input. Their partitions are left empty.
    """
    spark = trips.sparkSession
    incoming_df = trips.filter(in_months(first_month, last_month))
    staged_partitions = HadoopPath(spark, staging_dir).partition_folders()
    stale_months = {
        month for month in staged_partitions if first_month <= month <= last_month
    }
    if stale_months:
        stale_months -= {
            month
            for (month,) in incoming_df.select(*MONTH_PARTITION_COLUMNS)
            .distinct()
            .collect()
        }
    stage_months(incoming_df, staging_dir, grouped)
    for month in stale_months:
        incoming_df.drop(*MONTH_PARTITION_COLUMNS).limit(0).write.parquet(
            f"{staging_dir}/{staged_partitions[month]}", "overwrite"
        )
    return sorted(stale_months)


def load_months(
    trips: DataFrame,
    first_month: str,
    last_month: str,
    dataset_dir: str,
    table: str,
    grouped: bool = False,
) -> int:
    """Stage a month range in ``dataset_dir``, overwrite the whole table with it and return the row count."""
    stage_range(trips, first_month, last_month, dataset_dir, grouped)
    staged_df = trips.sparkSession.read.schema(trips.schema).parquet(dataset_dir)
    return save_table(
        staged_df.filter(in_months(first_month, last_month)), table
    ).count()


def backfill(
    spark: SparkSession,
    trips_by_service: Mapping[Service, DataFrame],
    first_month: str,
    last_month: str,
    staging_dir: str,
    schema: str,
    grouped: bool = False,
) -> dict[Service, DataFrame]:
    """Backfill a month range into each service's table and return the stored rows for that range.

    Files are staged, registered as ``<table>_ext`` and copied to the managed ``<table>``. Both are partitioned by
    month and a run overwrites only its own partitions, so any month or interrupted range is safe to rerun.
    Months in the range that are missing from the input are cleared. Each service is loaded in one job,
    regardless of the length of the range.
    """
    create_schema(spark, schema)
    month_filter = in_months(first_month, last_month)

    def load_service(service: Service) -> DataFrame:
        service_dir = f"{staging_dir}/{service.name}"
        table = f"{schema}.{service.table}"
        stale_months = stage_range(
            trips_by_service[service], first_month, last_month, service_dir, grouped
        )
        create_external_table(
            spark,
            f"{table}_ext",
            service_dir,
            trips_by_service[service].schema,
            MONTH_PARTITION_COLUMNS,
        )
        replace_table_partitions(
            spark.table(quote_qualified_name(f"{table}_ext")).filter(month_filter),
            table,
            MONTH_PARTITION_COLUMNS,
        )
        drop_partitions(spark, table, *MONTH_PARTITION_COLUMNS, stale_months)
        return spark.table(quote_qualified_name(table)).filter(month_filter)

    return dict(
        zip(trips_by_service, run_in_parallel(spark, load_service, trips_by_service))
    )


def register_monthly_tables(spark: SparkSession, table: str) -> None:
    """Register external tables for each backfilled month, e.g. ``<table>_2020_04`` and ``<table>_2020_04_ext``.

    The tables point at the partition directories, so no data is copied. Tables for removed months are dropped.
    """
    stored_months = list_partition_values(spark, table)
    table_definitions = []
    stale_months = set(list_partition_values(spark, f"{table}_ext")) - set(
        stored_months
    )
    for suffix in ("", "_ext"):
        location = get_table_details(spark, table + suffix)["Location"]
        data_schema = (
            spark.table(quote_qualified_name(table + suffix))
            .drop(*MONTH_PARTITION_COLUMNS)
            .schema
        )
        table_names = {
            month: f"{table}_{month.replace('-', '_')}{suffix}"
            for month in (*stored_months, *stale_months)
        }
        table_definitions += [
            (table_names[month], f"{location}/file_month={month}", data_schema)
            for month in stored_months
        ]
        for name in (
            quote_qualified_name(table_names[month]) for month in stale_months
        ):
            if (
                spark.catalog.tableExists(name)
                and spark.catalog.getTable(name).tableType == "EXTERNAL"
            ):
                spark.sql(f"DROP TABLE {name}")
    run_in_parallel(
        spark,
        lambda definition: create_external_table(spark, *definition),
        table_definitions,
    )


def expose_and_copy(
    spark: SparkSession,
    staging_dir: str,
    table_schema: StructType,
    schema: str,
    name: str,
) -> dict[str, DataFrame]:
    """Register staged data as ``<name>_external``, copy it to the managed table ``<name>`` and verify row counts."""
    create_schema(spark, schema)
    create_external_table(
        spark,
        f"{schema}.{name}_external",
        staging_dir,
        table_schema,
        MONTH_PARTITION_COLUMNS,
    )
    external_df = spark.table(quote_qualified_name(f"{schema}.{name}_external"))
    managed_df = save_table(external_df, f"{schema}.{name}")
    row_counts = dict(
        count_table_rows(spark, schema, [f"{name}_external", name]).collect()
    )
    if len(set(row_counts.values())) > 1:
        raise CheckFailedError(
            f"the copy differs from its source in size: {row_counts}"
        )
    return {"external": external_df, "native": managed_df}


def load_api_trips(pages: DataFrame, schema: str) -> DataFrame:
    """Overwrite the ``taxi_data`` table with trips parsed from the saved API pages."""
    return save_table(parse_api_trips(pages), f"{schema}.taxi_data")


def load_books(pages: DataFrame, schema: str) -> DataFrame:
    """Overwrite the flat ``books`` table with the saved search results."""
    return save_table(parse_api_books(pages).drop("author_name"), f"{schema}.books")


def load_authors(pages: DataFrame, schema: str) -> DataFrame:
    """Overwrite the child table ``book_authors``, which joins to ``books`` on ``BOOK_KEY_COLUMNS``."""
    exploded_authors = F.posexplode("author_name").alias("author_no", "author_name")
    authors = parse_api_books(pages).select(
        *BOOK_KEY_COLUMNS, "book_key", exploded_authors
    )
    return save_table(
        authors.select(*BOOK_KEY_COLUMNS, "author_no", "book_key", "author_name"),
        f"{schema}.book_authors",
    )
