"""Partitioned, clustered and repartitioned copies of the trips, and queries that benefit from these layouts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs import layouts, loading
from farebox.jobs.layouts import GREEN_BY_PICKUP_MONTH, YELLOW_BY_DROPOFF_DAY, TimeRange
from farebox.jobs.scan_costs import BenchmarkQuery, scan_costs
from farebox.parallel import run_in_parallel
from farebox.schemas import GREEN, YELLOW
from farebox.sinks.parquet import write_files
from farebox.sources.tables import read_raw_table
from farebox.workspace import Workspace

LAYOUT_YEAR = 2024
MARCH_1 = datetime(LAYOUT_YEAR, 3, 1)
MARCH_15 = datetime(LAYOUT_YEAR, 3, 15)
TWO_WEEKS = TimeRange.strictly_between(MARCH_1, MARCH_15)

BENCHMARK_QUERIES = (
    BenchmarkQuery("all_rows", "count(*)"),
    BenchmarkQuery("pickup_locations", "count(DISTINCT pulocationid)"),
    BenchmarkQuery("routes", "count(DISTINCT pulocationid, dolocationid)"),
    BenchmarkQuery("zero_fares", "count_if(fare_amount = 0)"),
    BenchmarkQuery("vendors_in_two_weeks", "count(DISTINCT vendorid)", TWO_WEEKS),
)


def partition_by_day_cluster_by_vendor(
    spark: SparkSession, data_dir: str, *, year: int = LAYOUT_YEAR
) -> DataFrame:
    """Partition a year's yellow files by drop-off day, sort by vendor, and aggregate per day and vendor."""
    return (
        _write_partitioned_by_dropoff_day(spark, data_dir, year)
        .groupBy("dropoff_date", "vendorid")
        .agg(
            F.count("*").alias("row_count"),
            F.min(YELLOW.dropoff).alias("first_dropoff"),
            F.max(YELLOW.dropoff).alias("last_dropoff"),
        )
    )


def pruned_distinct_vendors(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = LAYOUT_YEAR,
    after: datetime = MARCH_1,
    before: datetime = MARCH_15,
) -> DataFrame:
    """Count trips per vendor in an exclusive drop-off time range, using partition pruning on a year's files."""
    partitioned_df = _write_partitioned_by_dropoff_day(spark, data_dir, year)
    trips = YELLOW_BY_DROPOFF_DAY.during(
        partitioned_df, TimeRange.strictly_between(after, before)
    )
    return trips.groupBy("vendorid").agg(F.count("*").alias("trips"))


def pickup_day_partition_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    first: datetime = datetime(2020, 1, 1),
    last: datetime = datetime(2020, 1, 31),
) -> DataFrame:
    """Partition the green trips by pickup month and read back an inclusive pickup time range."""
    trips = read_raw_table(spark, data_dir, GREEN.table)
    table = Workspace(spark, "layout").table("green_by_pickup")
    return GREEN_BY_PICKUP_MONTH.during(
        GREEN_BY_PICKUP_MONTH.store(trips, table), TimeRange(first, last)
    )


def range_bucket_partition(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = 1,
    end: int = 266,
    width: int = 10,
) -> DataFrame:
    """Range-partition the yellow trips by pickup location and report each partition's row count and ID range."""
    trips = read_raw_table(spark, data_dir, YELLOW.table)
    table = Workspace(spark, "layout").table("yellow_by_location")
    return (
        layouts.write_range_partitioned(trips, table, "pulocationid", start, end, width)
        .groupBy("bucket_no")
        .agg(
            F.count("*").alias("row_count"),
            F.min("pulocationid").alias("min_location_id"),
            F.max("pulocationid").alias("max_location_id"),
        )
    )


def ingestion_day_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ride messages by ingestion date and report each day's message count and offset range."""
    messages = read_raw_table(spark, data_dir, "ride_messages")
    table = Workspace(spark, "layout").table("ride_archive")
    return (
        layouts.archive_messages(messages, table)
        .groupBy("ingestion_date")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def repartition_file_report(
    spark: SparkSession, data_dir: str, *, month: str = "2025-11", files: int = 4
) -> DataFrame:
    """Repartition a monthly yellow file into evenly sized files and report their measured size."""
    output_dir = Workspace(spark, "layout").path("even_files")
    trips = read_raw_table(spark, data_dir, YELLOW.table).filter(
        F.col("file_month") == month
    )
    write_files(trips, output_dir, files, overwrite=True)
    return layouts.summarize_parquet_files(spark, output_dir)


def scan_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare Spark scan metrics for five queries on external, native and partitioned yellow trip tables."""
    workspace = Workspace(spark, "scan_costs")
    trips = read_raw_table(spark, data_dir, YELLOW.table)
    staging_dir = workspace.path("files")
    native_table = workspace.table("yellow")

    def create_external_and_native_tables() -> None:
        loading.stage_months(trips, staging_dir)
        loading.expose_and_copy(
            spark, staging_dir, trips.schema, workspace.schema, "yellow"
        )

    def create_partitioned_table() -> None:
        YELLOW_BY_DROPOFF_DAY.store(trips, f"{native_table}_by_day")

    run_in_parallel(
        spark,
        lambda task: task(),
        (create_external_and_native_tables, create_partitioned_table),
    )
    tables = {
        "external": f"{native_table}_external",
        "native": native_table,
        "partitioned": f"{native_table}_by_day",
    }
    return scan_costs(spark, tables, YELLOW_BY_DROPOFF_DAY, BENCHMARK_QUERIES)


def _read_yellow_trips_for_year(
    spark: SparkSession, data_dir: str, year: int
) -> DataFrame:
    return read_raw_table(spark, data_dir, YELLOW.table).filter(loading.in_year(year))


def _write_partitioned_by_dropoff_day(
    spark: SparkSession, data_dir: str, year: int
) -> DataFrame:
    table = Workspace(spark, "layout").table("yellow_by_dropoff_day")
    return YELLOW_BY_DROPOFF_DAY.store(
        _read_yellow_trips_for_year(spark, data_dir, year), table
    )
