"""Plans that build individual warehouse models from the raw tables or build the whole warehouse."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs.loading import register_raw_tables
from farebox.operators.checks import require_unique_key
from farebox.parallel import run_in_parallel
from farebox.schemas import GREEN, RAW_TABLE_SCHEMAS, YELLOW
from farebox.sinks.catalog import create_view, save_table
from farebox.sinks.csv_files import write_lookup
from farebox.sinks.versioned import VersionedTable
from farebox.sources.csv_files import read_lookup
from farebox.sources.tables import read_raw_table, read_raw_trips
from farebox.warehouse import build, marts, trips
from farebox.warehouse.incremental import update_facts
from farebox.warehouse.marts import load_zone_dimension
from farebox.warehouse.models import LOOKUPS
from farebox.warehouse.staging import (
    CHARGE_COLUMNS,
    FHV_STAGING_SPEC,
    STAGING_SPECS,
    StagingSpec,
)
from farebox.workspace import Workspace

log = logging.getLogger(__name__)


def stg_green_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging view of green trips that have a vendor, with standardized column names and decimal amounts."""
    return _create_staging_view(spark, data_dir, GREEN.table, STAGING_SPECS[GREEN])


def stg_yellow_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging view of yellow trips that have a vendor, with standardized column names and decimal amounts."""
    return _create_staging_view(spark, data_dir, YELLOW.table, STAGING_SPECS[YELLOW])


def stg_fhv_tripdata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging view of for-hire trips that have a dispatching base, casting string codes to integer or null."""
    return _create_staging_view(spark, data_dir, "fhv_tripdata", FHV_STAGING_SPEC)


def int_trips_unioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the staged green and yellow trips into one table, keeping duplicates."""
    return _save_model(
        trips.stage_and_union_trips(read_raw_trips(spark, data_dir)),
        "int_trips_unioned",
    )


def int_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build deduplicated trips with payment type descriptions and check that the surrogate key is unique."""
    return require_unique_key(
        _save_model(_build_trips_with_ids(spark, data_dir), "int_trips"), ["trip_id"]
    )


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with an enforced schema: one row per trip, including its zones and duration."""
    return _save_model(
        marts.build_trip_facts(
            _build_trips_with_ids(spark, data_dir), load_zone_dimension(spark, data_dir)
        ),
        "fct_trips",
    )


def fct_trips_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table with a full load, then incrementally load the newer trips from ``yellow_updates``."""
    return _build_incremental_facts(spark, data_dir, lookback=timedelta(0))


def fct_trips_lookback(
    spark: SparkSession,
    data_dir: str,
    *,
    days: float = 7,
    as_of: datetime = datetime(2026, 1, 1),
) -> DataFrame:
    """Build the fact table incrementally, including late-arriving and corrected trips within the lookback window."""
    return _build_incremental_facts(spark, data_dir, timedelta(days=days), as_of)


def dim_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension from the lookup CSV file, preserving every name exactly."""
    workspace = Workspace(spark, "dim_zones")
    csv_path = _write_lookup_file(spark, data_dir, workspace, "taxi_zone_lookup")
    zones = marts.build_zone_dimension(
        read_lookup(spark, csv_path, RAW_TABLE_SCHEMAS["taxi_zone_lookup"])
    )
    return require_unique_key(
        save_table(zones, workspace.table("dim_zones")), ["location_id"]
    )


def dim_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vendor dimension directly from the staged trips, since deduplication never removes a vendor."""
    vendors = marts.build_vendor_dimension(
        trips.stage_and_union_trips(read_raw_trips(spark, data_dir))
    )
    return require_unique_key(_save_model(vendors, "dim_vendors"), ["vendor_id"])


def fct_monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart of exact revenue per pickup zone name, month and service from deduplicated trips."""
    columns = [
        "pickup_location_id",
        "pickup_datetime",
        "passenger_count",
        "trip_distance",
        *CHARGE_COLUMNS,
    ]
    deduplicated_trips = trips.build_deduplicated_trips(
        read_raw_trips(spark, data_dir), columns
    )
    facts = marts.with_zone(
        deduplicated_trips, load_zone_dimension(spark, data_dir), "pickup"
    )
    mart = _save_model(
        marts.build_monthly_zone_revenue(facts), "fct_monthly_zone_revenue"
    )
    return require_unique_key(mart, marts.REVENUE_KEY, nullable=True)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and test the production warehouse and return each model's row count. Failing tests are logged."""
    target, row_counts = _run_build(spark, data_dir, "prod")
    return build.with_row_counts_from_tests(
        row_counts, _run_data_tests(spark, target, sized=True)
    )


def warehouse_incremental_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse, rerun the build with ``yellow_updates`` added to the raw trips, and return the revenue mart."""
    workspace, target = _prepare_workspace(spark, data_dir, "prod")
    build.build_warehouse(spark, workspace.schema, workspace.path("lookups"), target)

    updated_schema = Workspace(spark, "delivered").schema
    register_raw_tables(
        spark,
        data_dir,
        updated_schema,
        [*build.SOURCES.keys() - {YELLOW.table}, "yellow_updates"],
    )
    updates_sql = f"SELECT * EXCEPT (airport_fee) FROM {updated_schema}.yellow_updates"
    create_view(
        spark,
        f"{updated_schema}.{YELLOW.table}",
        f"SELECT * FROM {workspace.table(YELLOW.table)} UNION ALL {updates_sql}",
    )
    build.build_warehouse(spark, updated_schema, workspace.path("lookups"), target)
    _run_data_tests(spark, target)
    output_columns = (
        "total_monthly_trips",
        "revenue_monthly_tip_amount",
        "revenue_monthly_total_amount",
    )
    return spark.table(f"{target.schema}.fct_monthly_zone_revenue").select(
        *marts.REVENUE_KEY, *output_columns
    )


def warehouse_dev_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dev warehouse in its own schema from January 2019 data only and return each model's row count."""
    return _run_build(spark, data_dir, "dev")[1]


def warehouse_test_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the production warehouse and return the number of failing rows for each data test."""
    return build.run_and_store_data_tests(spark, _run_build(spark, data_dir, "prod")[0])


def _create_staging_view(
    spark: SparkSession, data_dir: str, source_table: str, spec: StagingSpec
) -> DataFrame:
    spec.apply(read_raw_table(spark, data_dir, source_table)).createOrReplaceTempView(
        f"stg_{source_table}"
    )
    return spark.table(f"stg_{source_table}")


def _build_trips_with_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return trips.build_enriched_trips(
        read_raw_trips(spark, data_dir),
        read_raw_table(spark, data_dir, "payment_type_lookup"),
    )


def _build_incremental_facts(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta,
    as_of: datetime | None = None,
) -> DataFrame:
    table = VersionedTable(spark, Workspace(spark, "incremental").path("fct_trips"))
    lookups = load_zone_dimension(spark, data_dir), read_raw_table(
        spark, data_dir, "payment_type_lookup"
    )
    update_facts(table, read_raw_trips(spark, data_dir), *lookups)
    update_facts(
        table,
        {YELLOW: read_raw_table(spark, data_dir, "yellow_updates")},
        *lookups,
        lookback,
        as_of,
    )
    output_columns = (
        "pickup_zone",
        "dropoff_datetime",
        "tip_amount",
        "total_amount",
        "airport_fee",
    )
    return table.read().select(*trips.TRIP_KEY, *output_columns)


def _save_model(df: DataFrame, model_name: str) -> DataFrame:
    return save_table(df, Workspace(df.sparkSession, "model").table(model_name))


def _write_lookup_file(
    spark: SparkSession, data_dir: str, workspace: Workspace, lookup_name: str
) -> str:
    csv_path = workspace.path(f"lookups/{lookup_name}.csv")
    write_lookup(read_raw_table(spark, data_dir, lookup_name), csv_path)
    return csv_path


def _prepare_workspace(
    spark: SparkSession, data_dir: str, target_name: str
) -> tuple[Workspace, build.Target]:
    """Create a workspace with registered raw tables and lookup files, and a build target inside it."""
    workspace = Workspace(spark, "warehouse")
    register_raw_tables(spark, data_dir, workspace.schema, build.SOURCES)
    run_in_parallel(
        spark,
        lambda lookup: _write_lookup_file(spark, data_dir, workspace, lookup.name),
        LOOKUPS,
    )
    return workspace, build.Target.named(
        target_name, workspace.name, workspace.path("targets")
    )


def _run_build(
    spark: SparkSession, data_dir: str, target_name: str
) -> tuple[build.Target, DataFrame]:
    workspace, target = _prepare_workspace(spark, data_dir, target_name)
    return target, build.build_warehouse(
        spark, workspace.schema, workspace.path("lookups"), target, workspace.name
    )


def _run_data_tests(
    spark: SparkSession, target: build.Target, sized: bool = False
) -> DataFrame:
    test_results = build.run_and_store_data_tests(spark, target, sized)
    for failure in test_results.filter("NOT passed").collect():
        log.warning("%s: test %s of %s fails for %d rows", *failure[:4])
    return test_results
