"""Commands for building reports, medallion tables, the warehouse and the tip model."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from farebox.cli.options import setting
from farebox.errors import UsageError
from farebox.jobs import lakehouse, revenue, tips
from farebox.operators.checks import require_empty
from farebox.schemas import GREEN, YELLOW
from farebox.sinks.versioned import VersionedTable
from farebox.sources.tables import create_raw_views, read_raw_table, read_trips
from farebox.warehouse import build, incremental
from farebox.warehouse.marts import load_zone_dimension


def query(spark: SparkSession, *, sql: str, data_dir: str | None = None) -> DataFrame:
    """Run SQL against the catalog, optionally registering a data directory's tables as views of the same name."""
    if data_dir:
        create_raw_views(spark, data_dir)
    return spark.sql(sql)


def write_report(
    spark: SparkSession, *, input_green: str, input_yellow: str, output: str
) -> None:
    """Write the monthly revenue report as one Parquet file. Inputs may be glob patterns over monthly directories."""
    revenue.write_report(spark, input_green, input_yellow, output)


def publish_report(
    spark: SparkSession, *, input_green: str, input_yellow: str, table: str
) -> None:
    """Publish the monthly revenue report as a catalog table."""
    revenue.publish_report(spark, input_green, input_yellow, table)


def export_report(
    spark: SparkSession,
    *,
    input_green: str,
    input_yellow: str,
    connector: str,
    options: Sequence[str],
) -> None:
    """Export the monthly revenue report to an external warehouse using a Spark connector with name=value options."""
    revenue.export_report(
        spark, input_green, input_yellow, connector, dict(map(setting, options))
    )


def report_from_csv(
    spark: SparkSession, *, raw_green: str, raw_yellow: str, landed: str, output: str
) -> None:
    """Land the green and yellow CSV directories, then write the monthly revenue report from the landed data."""
    revenue.report_from_csv(spark, raw_green, raw_yellow, landed, output)


def ingest_bronze(
    spark: SparkSession,
    *,
    source_table: str,
    schema: str,
    ingestion_date: str,
    catalog: str = "spark_catalog",
) -> None:
    """Copy a source table into the managed table bronze_trips, tagged with the ingestion date."""
    lakehouse.ingest_bronze(spark, source_table, catalog, schema, ingestion_date)


def refine(
    spark: SparkSession,
    *,
    source_table: str,
    schema: str,
    ingestion_date: str,
    run_id: str | None = None,
) -> None:
    """Write the bronze, silver and gold tables. Reuse the run ID to resume after a failure."""
    lakehouse.refine(spark, source_table, schema, ingestion_date, run_id)


def refresh_tables(
    spark: SparkSession,
    *,
    source_table: str,
    schema: str,
    run_id: str | None = None,
    full_refresh: bool = False,
) -> None:
    """Refresh the declared tables trips_copy and fare_by_zip."""
    lakehouse.refresh_declared_tables(spark, source_table, schema, run_id, full_refresh)


def build_warehouse(
    spark: SparkSession,
    *,
    raw_schema: str,
    lookups: str,
    target: str,
    prefix: str = "trips",
    root: str | None = None,
    dev_start: date = build.DEV_PERIOD[0],
    dev_end: date = build.DEV_PERIOD[1],
    run_id: str | None = None,
    full_refresh: bool = False,
) -> None:
    """Build and test the warehouse in the schema <prefix>_<target>; exit non-zero if a test fails.

    The dev target only includes pickups from --dev-start (inclusive) to --dev-end (exclusive). Reuse the run ID
    to resume after a failure. Subsequent builds are incremental: they add only trips after the latest stored
    pickup to the fact table and log how many other trips are missing. Pass --full-refresh to load those too.
    """
    build_target = build.Target.named(target, prefix, root, (dev_start, dev_end))
    row_counts = build.build_warehouse(
        spark, raw_schema, lookups, build_target, run_id, full_refresh
    )
    test_results_df = build.run_and_store_data_tests(spark, build_target, sized=True)
    build.with_row_counts_from_tests(row_counts, test_results_df).show(truncate=False)
    require_empty(
        test_results_df.drop("checked_rows").filter("NOT passed"), "tests fail"
    )


def update_facts(
    spark: SparkSession,
    *,
    table: str,
    data_dir: str,
    green: str | None = None,
    yellow: str | None = None,
    lookback_days: float = 0,
    as_of: datetime | None = None,
    name: str | None = None,
) -> None:
    """Create the versioned fact table from raw Parquet trips, or merge in trips newer than its high-water mark.

    The high-water mark is the latest stored pickup, ignoring any after --as-of (default: now). With
    --lookback-days, late and corrected trips from that many days before the mark are also merged.
    Pass --name to register the table in the catalog for SQL queries.
    """
    trips_by_service = {
        service: read_trips(spark, path)
        for service, path in ((GREEN, green), (YELLOW, yellow))
        if path
    }
    if not trips_by_service:
        raise UsageError("name green trips, yellow trips or both")
    lookups = load_zone_dimension(spark, data_dir), read_raw_table(
        spark, data_dir, "payment_type_lookup"
    )
    lookback = timedelta(days=lookback_days)
    incremental.update_facts(
        VersionedTable(spark, table, name),
        trips_by_service,
        *lookups,
        lookback,
        as_of or datetime.now(),
    )


def train_tips(spark: SparkSession, *, trips: str, model: str) -> DataFrame:
    """Train the linear tip model and save it under the given table name."""
    return tips.train_tip_model(read_trips(spark, trips), model)


def predict_tips(spark: SparkSession, *, trips: str, model: str, output: str) -> None:
    """Predict tips with a saved model and write the scored trips to a new Parquet directory."""
    tips.predict_tips(read_trips(spark, trips), model).write.parquet(output)
