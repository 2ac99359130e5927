"""Data quality checks and expectations for the trip tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.jobs import publishing
from farebox.jobs.revenue import monthly_revenue
from farebox.operators import checks
from farebox.operators.union import union_with_source_tag
from farebox.schemas import YELLOW
from farebox.sources.tables import read_raw_table, read_raw_trips
from farebox.warehouse import marts, trips
from farebox.warehouse.build import SOURCES
from farebox.warehouse.marts import load_zone_dimension
from farebox.warehouse.models import CHECKS, LOCATION_COLUMNS
from farebox.warehouse.staging import (
    FHV_STAGING_SPEC,
    STAGING_SPECS,
    find_unparseable_codes,
)
from farebox.workspace import Workspace

ACCEPTED_PAYMENT_TYPES = (1, 2, 3, 4, 5)
CHECK_TIMES = (datetime(2025, 12, 1, 12), datetime(2025, 12, 2, 12))
WARN_AFTER = timedelta(hours=24)
ERROR_AFTER = timedelta(hours=48)


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each not-null check on the staging views and the fact table."""
    raw_trips = read_raw_trips(spark, data_dir)
    models = {
        f"stg_{service.table}": STAGING_SPECS[service].apply(df)
        for service, df in raw_trips.items()
    }
    models["stg_fhv_tripdata"] = FHV_STAGING_SPEC.apply(
        read_raw_table(spark, data_dir, "fhv_tripdata")
    )
    models["fct_trips"] = trips.with_trip_id(
        trips.build_deduplicated_trips(
            raw_trips,
            ["vendor_id", "pickup_datetime", "pickup_location_id", "total_amount"],
        )
    )
    null_counts = {
        name: checks.count_nulls(df, CHECKS[name].not_null)
        for name, df in models.items()
    }
    return union_with_source_tag(null_counts, "model")


def dq_unique_trip_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip keys in the staged rows, before deduplication merges them."""
    return checks.find_duplicate_keys(
        trips.stage_and_union_trips(read_raw_trips(spark, data_dir)), trips.TRIP_KEY
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payment types outside 1 to 5 in the staged trips, per service."""
    staged_df = trips.stage_and_union_trips(read_raw_trips(spark, data_dir))
    return checks.find_unaccepted_values(
        staged_df, "payment_type", ACCEPTED_PAYMENT_TYPES, per=["service_type"]
    )


def dq_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pickup and drop-off location IDs in the fact table that are missing from the zone dimension."""
    fact_df = trips.build_deduplicated_trips(
        read_raw_trips(spark, data_dir), LOCATION_COLUMNS
    )
    return checks.find_orphan_keys(
        fact_df, LOCATION_COLUMNS, load_zone_dimension(spark, data_dir), "location_id"
    )


def dq_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (zone name, month, service) keys in the per-location revenue report."""
    report = monthly_revenue(read_raw_trips(spark, data_dir)).withColumnRenamed(
        "revenue_zone", "pickup_location_id"
    )
    keys_df = marts.with_zone(
        report, load_zone_dimension(spark, data_dir), "pickup"
    ).select(
        marts.pickup_zone_or_unknown(),
        F.col("revenue_month").cast("date"),
        "service_type",
    )
    return checks.find_duplicate_keys(keys_df, marts.REVENUE_KEY)


def dq_source_freshness(
    spark: SparkSession, data_dir: str, *, checked_at: Sequence[datetime] = CHECK_TIMES
) -> DataFrame:
    """Check each raw source's freshness by its latest pickup time: warn after 24 hours, error after 48."""
    freshness_by_source = {
        name: checks.check_freshness(
            read_raw_table(spark, data_dir, name),
            pickup_col,
            checked_at,
            WARN_AFTER,
            ERROR_AFTER,
        )
        for name, pickup_col in SOURCES.items()
    }
    report = union_with_source_tag(freshness_by_source, "source_table")
    return report.select(
        "checked_at", "source_table", "max_loaded_at", "age_hours", "status"
    )


def dq_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts between the raw files and the fact table, per service and pickup month."""
    counts_by_service = {
        service.label: trips.reconcile_row_counts(df, service)
        for service, df in read_raw_trips(spark, data_dir).items()
    }
    return union_with_source_tag(counts_by_service, "service_type")


def safe_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find string codes in the for-hire trips that staging silently casts to null."""
    return find_unparseable_codes(
        read_raw_table(spark, data_dir, "fhv_tripdata"), FHV_STAGING_SPEC
    )


def expect_warn_and_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the yellow trips that have a vendor, and report the violations of each expectation."""
    table = Workspace(spark, "expectations").table("yellow_trips")
    return publishing.publish(
        read_raw_table(spark, data_dir, YELLOW.table),
        publishing.YELLOW_EXPECTATIONS,
        table,
    )


def expect_fail_before_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each monthly yellow file that has no null pickup times, and report the status of every file."""
    df = read_raw_table(spark, data_dir, YELLOW.table)
    table = Workspace(spark, "expectations").table("yellow_trips")
    counts = publishing.publish_updates(
        df, publishing.YELLOW_FILE_EXPECTATIONS, table, "file_month"
    )
    return publishing.summarize_updates(counts, spark.table(table), "file_month")
