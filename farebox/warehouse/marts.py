"""The star schema and the revenue mart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.clock import minutes_between, truncate_to_month
from farebox.functions.values import describe_code
from farebox.operators.checks import require_schema
from farebox.operators.lookup import join_lookup
from farebox.schemas import (
    BIGINT,
    INT,
    MONEY,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
    get_field_types,
)
from farebox.sources.tables import read_raw_table
from farebox.warehouse.staging import CHARGE_COLUMNS

# Known taximeter vendor names by vendor ID.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

UNKNOWN_ZONE = "Unknown Zone"
REVENUE_KEY = ("pickup_zone", "revenue_month", "service_type")

FACT_SCHEMA = make_schema(
    trip_id=STRING,
    vendor_id=BIGINT,
    service_type=STRING,
    rate_code_id=BIGINT,
    pickup_location_id=BIGINT,
    pickup_borough=STRING,
    pickup_zone=STRING,
    dropoff_location_id=BIGINT,
    dropoff_borough=STRING,
    dropoff_zone=STRING,
    pickup_datetime=TIMESTAMP_NTZ,
    dropoff_datetime=TIMESTAMP_NTZ,
    store_and_fwd_flag=STRING,
    passenger_count=INT,
    trip_distance=MONEY,
    trip_type=INT,
    trip_duration_minutes=BIGINT,
    **dict.fromkeys(CHARGE_COLUMNS, MONEY),
    payment_type=BIGINT,
    payment_type_description=STRING,
)


def build_zone_dimension(zone_lookup: DataFrame) -> DataFrame:
    """Return one row per location. Zone names are not a unique key, since several locations can share one."""
    return zone_lookup.select(
        F.col("locationid").alias("location_id"), "borough", "zone", "service_zone"
    )


def load_zone_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone dimension directly from the lookup table in ``data_dir``."""
    return build_zone_dimension(read_raw_table(spark, data_dir, "taxi_zone_lookup"))


def build_vendor_dimension(trips: DataFrame) -> DataFrame:
    """Return the distinct vendors in ``trips``. ``vendor_name`` is null for unmapped vendor IDs."""
    vendors = trips.select("vendor_id").distinct()
    return vendors.withColumn(
        "vendor_name", describe_code(F.col("vendor_id"), VENDOR_NAMES)
    )


def with_zone(
    df: DataFrame, zones: DataFrame, prefix: str, how: str = "left"
) -> DataFrame:
    """Join the zone dimension to add borough and zone columns. ``prefix`` is ``"pickup"`` or ``"dropoff"``."""
    column_mapping = {f"{prefix}_borough": "borough", f"{prefix}_zone": "zone"}
    return join_lookup(
        df, f"{prefix}_location_id", zones, "location_id", column_mapping, how
    )


def pickup_zone_or_unknown() -> Column:
    """Return the pickup zone for reporting, with nulls replaced by ``UNKNOWN_ZONE``."""
    return F.coalesce("pickup_zone", F.lit(UNKNOWN_ZONE)).alias("pickup_zone")


def build_trip_facts(
    trips: DataFrame, zones: DataFrame, extra_amount_cols: Sequence[str] = ()
) -> DataFrame:
    """Add zones and duration to enriched trips; fail unless they match ``FACT_SCHEMA`` plus ``extra_amount_cols``."""
    facts = with_zone(with_zone(trips, zones, "pickup"), zones, "dropoff").withColumn(
        "trip_duration_minutes",
        minutes_between(F.col("pickup_datetime"), F.col("dropoff_datetime")),
    )
    return require_schema(
        facts,
        make_schema(
            **get_field_types(FACT_SCHEMA), **dict.fromkeys(extra_amount_cols, MONEY)
        ),
    )


def revenue_sums(charge_cols: Sequence[str]) -> list[Column]:
    """Return a sum expression for each charge column, aliased to its name in the revenue reports."""
    return [
        F.sum(name).alias(
            "revenue_monthly_" + ("fare" if name == "fare_amount" else name)
        )
        for name in charge_cols
    ]


def build_monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate revenue by pickup zone name, month and service. Locations that share a name are grouped together."""
    # Spark's decimal average is limited to eight decimal places, so divide the exact sum by the count instead.
    mean_distance = F.try_divide(
        F.sum("trip_distance").cast("double"), F.count("trip_distance")
    )
    month = truncate_to_month("pickup_datetime").alias("revenue_month")
    return facts.groupBy(pickup_zone_or_unknown(), month, "service_type").agg(
        *revenue_sums(CHARGE_COLUMNS),
        F.count("*").alias("total_monthly_trips"),
        F.avg("passenger_count").alias("avg_monthly_passenger_count"),
        mean_distance.alias("avg_monthly_trip_distance"),
    )
