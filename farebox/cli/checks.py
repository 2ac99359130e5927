"""Data quality commands that exit non-zero when a test fails."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs import publishing
from farebox.operators.checks import require_empty
from farebox.plans import quality
from farebox.sources.tables import read_trips
from farebox.warehouse import build

OFFENDERS = {
    "not-null": lambda spark, data_dir: quality.dq_not_null(spark, data_dir).filter(
        "NOT passed"
    ),
    "unique-trip-key": quality.dq_unique_trip_key,
    "accepted-values": quality.dq_accepted_values,
    "relationships": quality.dq_relationships,
    "unique-combination": quality.dq_unique_combination,
    "safe-casts": quality.safe_cast_failures,
}
TestName = Literal[tuple(OFFENDERS)]


def check(spark: SparkSession, *, test: TestName, data_dir: str) -> None:
    """Run one data test on a data directory; exit non-zero if it finds violations."""
    require_empty(OFFENDERS[test](spark, data_dir), f"findings of the test {test}")


def audit_warehouse(
    spark: SparkSession, *, schema: str, models: Sequence[str] = ()
) -> None:
    """Run data tests on warehouse models (default: all) without rebuilding them; exit non-zero if a test fails."""
    test_results_df = build.run_data_tests(spark, schema, models)
    test_results_df.show(test_results_df.count(), truncate=False)
    require_empty(test_results_df.filter("NOT passed"), "tests fail")


def check_freshness(
    spark: SparkSession, *, data_dir: str, at: datetime | None = None
) -> None:
    """Show the age of each source's latest trip as of --at (default: now); exit non-zero if any exceeds 48 hours."""
    freshness_df = quality.dq_source_freshness(
        spark, data_dir, checked_at=[at or datetime.now()]
    )
    freshness_df.show(truncate=False)
    require_empty(freshness_df.filter("status = 'error'"), "sources are stale")


def publish_trips(spark: SparkSession, *, trips: str, table: str) -> DataFrame:
    """Publish yellow trips, dropping rows with no vendor, and record all expectation violations."""
    return publishing.publish(
        read_trips(spark, trips), publishing.YELLOW_EXPECTATIONS, table
    )


def publish_files(spark: SparkSession, *, trips: str, table: str) -> None:
    """Publish each monthly yellow file that has no null pickups to a table; exit non-zero if any file is rejected."""
    trips_df = read_trips(spark, trips)
    expectations = publishing.YELLOW_FILE_EXPECTATIONS
    publishing.raise_on_violation(
        publishing.publish_updates(trips_df, expectations, table, "file_month")
    )
