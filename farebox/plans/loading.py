"""Load monthly Parquet files into catalog tables and query their metadata."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs import loading
from farebox.operators.union import union_with_source_tag
from farebox.parallel import run_in_parallel
from farebox.schemas import SERVICES, YELLOW, ServiceName
from farebox.sinks.catalog import create_external_table
from farebox.sources import catalog
from farebox.sources.tables import read_raw_table, read_raw_trips, table_path
from farebox.storage import HadoopPath
from farebox.workspace import Workspace

log = logging.getLogger(__name__)

TRIP_TABLES = ("yellow_tripdata", "green_tripdata", "fhv_tripdata", "fhvhv_tripdata")


def backfill_monthly_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    services: Sequence[ServiceName] = ("green", "yellow"),
    first_month: str = "2019-01",
    last_month: str = "2025-12",
) -> DataFrame:
    """Backfill a range of months for each service and report the row count and total amount per month."""
    workspace = Workspace(spark, "backfill")
    trips = read_raw_trips(spark, data_dir, services)
    backfilled_dfs = loading.backfill(
        spark,
        trips,
        first_month,
        last_month,
        workspace.path("staging"),
        workspace.schema,
    )
    aggregations = (
        F.count("*").alias("row_count"),
        F.sum("total_amount").alias("total_amount"),
    )
    totals_by_service = {
        service.name: df.groupBy("file_month").agg(*aggregations)
        for service, df in backfilled_dfs.items()
    }
    monthly_totals = union_with_source_tag(totals_by_service, "service")
    table_name = F.concat(
        "service", F.lit("_tripdata_"), F.translate("file_month", "-", "_")
    ).alias("table_name")
    return monthly_totals.select(
        "service", "file_month", table_name, "row_count", "total_amount"
    )


def load_monthly_files_replace(
    spark: SparkSession,
    data_dir: str,
    *,
    first_month: str = "2024-01",
    last_month: str = "2024-06",
) -> DataFrame:
    """Copy a range of monthly yellow files to a dataset directory and load them into the ``rides`` table."""
    workspace = Workspace(spark, "rides")
    trips = read_raw_table(spark, data_dir, YELLOW.table)
    table = workspace.table("rides")
    log.info(
        "loaded %d rows",
        loading.load_months(
            trips, first_month, last_month, workspace.path("dataset"), table
        ),
    )
    return spark.table(table)


def external_and_native_table(
    spark: SparkSession, data_dir: str, *, year: int = 2024
) -> DataFrame:
    """Create external and native tables from a year's yellow files, then count rows and pickup locations in each."""
    workspace = Workspace(spark, "copies")
    trips = read_raw_table(spark, data_dir, YELLOW.table)
    staging_dir = workspace.path("files")
    loading.stage_months(trips.filter(loading.in_year(year)), staging_dir)
    tables = loading.expose_and_copy(
        spark, staging_dir, trips.schema, workspace.schema, f"{YELLOW.table}_{year}"
    )
    aggregations = (
        F.count("*").alias("record_count"),
        F.count_distinct("pulocationid").alias("distinct_pickup_locations"),
    )
    return union_with_source_tag(
        {kind: df.agg(*aggregations) for kind, df in tables.items()}, "table_kind"
    )


def catalog_row_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    like: str = "%_tripdata_2020_%",
    unlike: str = "%ext%",
) -> DataFrame:
    """Count rows in the 2020-2021 monthly tables and their external counterparts, filtered by name pattern."""
    workspace = Workspace(spark, "monthly_tables")
    schema = workspace.schema
    loading.backfill(
        spark,
        read_raw_trips(spark, data_dir),
        "2020-01",
        "2021-12",
        workspace.path("staging"),
        schema,
    )
    backfilled_tables = [f"{schema}.{service.table}" for service in SERVICES.values()]
    run_in_parallel(
        spark, partial(loading.register_monthly_tables, spark), backfilled_tables
    )
    tables = catalog.find_tables(spark, schema, like, unlike)
    return catalog.count_table_rows(spark, schema, tables).withColumnRenamed(
        "table_name", "table_id"
    )


def describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the columns, data types and row counts of the raw trip tables, and save their DDL."""
    workspace = Workspace(spark, "describe")
    schema = workspace.schema

    def register_table(name: str) -> None:
        create_external_table(spark, f"{schema}.{name}", table_path(data_dir, name))

    run_in_parallel(spark, register_table, TRIP_TABLES)
    tables = catalog.find_tables(spark, schema)
    ddl = "".join(
        catalog.get_table_ddl(spark, f"{schema}.{table}") + ";\n\n" for table in tables
    )
    HadoopPath(spark, workspace.path("tables.sql")).create_text(ddl)
    return catalog.describe(spark, schema, tables)
