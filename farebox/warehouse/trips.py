"""Union green and yellow trips into one table, with or without deduplication."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.clock import epoch_hours, truncate_to_month
from farebox.functions.values import surrogate_key
from farebox.operators.dedup import deduplicate_by_key
from farebox.operators.lookup import join_lookup
from farebox.operators.union import union_by_name
from farebox.schemas import Service
from farebox.warehouse.staging import STAGING_SPECS, TRIP_COLUMNS, YELLOW_CONSTANTS

TripsByService = Mapping[Service, DataFrame]

STAGED_COLUMNS = tuple(TRIP_COLUMNS)
TRIP_KEY = ("service_type", "vendor_id", "pickup_datetime", "pickup_location_id")

# Defaults for trips whose payment type is null or has no description in the lookup table.
UNRECORDED_PAYMENT_TYPE = 0
UNKNOWN_PAYMENT = "Unknown"

# Skew threshold: an hour with more pickups than this may contain too many duplicates of one trip for a single task.
CROWDED_HOUR_ROWS = 500_000


def get_raw_key_columns(service: Service) -> list[str]:
    """Return the raw columns that identify a trip within its service."""
    return [service.pickup, "pulocationid", "vendorid"]


def deduplicate_raw_trips(
    raw_df: DataFrame, service: Service, keep: Collection[str] | None = None
) -> DataFrame:
    """Drop rows without a vendor and keep the row with the earliest drop-off for each raw trip key."""
    return deduplicate_by_key(
        STAGING_SPECS[service].admit(raw_df),
        get_raw_key_columns(service),
        [service.dropoff],
        keep,
    )


def repartition_by_pickup_range(raw_df: DataFrame, service: Service) -> list[DataFrame]:
    """Split the raw rows into one or two DataFrames with disjoint trip keys. Eagerly counts pickups per hour.

    The first is range-partitioned by the raw trip key, so one shuffle serves both deduplication and a later write
    by month. Skewed hours go into the second without repartitioning, so their duplicates are dropped before the shuffle.
    """
    hour = F.zeroifnull(epoch_hours(F.col(service.pickup)))
    hourly_counts_df = raw_df.groupBy(hour.alias("hour")).count()
    skewed_hours = [
        row.hour
        for row in hourly_counts_df.filter(F.col("count") > CROWDED_HOUR_ROWS).collect()
    ]
    if not skewed_hours:
        return [raw_df.repartitionByRange(*get_raw_key_columns(service))]
    return [
        raw_df.filter(~hour.isin(skewed_hours)).repartitionByRange(
            *get_raw_key_columns(service)
        ),
        raw_df.filter(hour.isin(skewed_hours)),
    ]


def union_staged(
    staged_by_service: TripsByService, columns: Sequence[str] = STAGED_COLUMNS
) -> DataFrame:
    """Union staged trips and add ``service_type``. Fill missing columns with their known constant, or null."""
    conformed_dfs = []
    for service, df in staged_by_service.items():
        existing_columns = set(df.columns)
        select_exprs = [
            (
                name
                if name in existing_columns
                else f"{YELLOW_CONSTANTS.get(name, 'NULL')} AS {name}"
            )
            for name in columns
        ]
        conformed_dfs.append(
            df.selectExpr(*select_exprs, f"'{service.label}' AS service_type")
        )
    return union_by_name(conformed_dfs)


def stage_and_union_trips(raw_by_service: TripsByService) -> DataFrame:
    """Stage and union the trips of all services without deduplicating."""
    return union_staged(
        {
            service: STAGING_SPECS[service].apply(df)
            for service, df in raw_by_service.items()
        }
    )


def build_deduplicated_trips(
    raw_by_service: TripsByService,
    columns: Sequence[str] = STAGED_COLUMNS,
    ranged: bool = False,
) -> DataFrame:
    """Return one staged row per ``TRIP_KEY``, with ``columns`` and ``service_type``.

    Duplicates are identified by their raw values, so deduplication runs before casting.
    Selecting fewer ``columns`` reduces scan and shuffle size. Columns outside ``STAGED_COLUMNS`` are treated as amount
    columns added in newer files. With ``ranged``, trips are range-partitioned by pickup time.
    """
    staged_by_service = {}
    for service, df in raw_by_service.items():
        new_amounts = [
            name
            for name in columns
            if name not in STAGED_COLUMNS and name in df.columns
        ]
        spec = STAGING_SPECS[service].with_amounts(new_amounts).only(columns)
        split_dfs = repartition_by_pickup_range(df, service) if ranged else [df]
        deduplicated_df = union_by_name(
            deduplicate_raw_trips(
                split_df, service, keep=[*map(spec.source, spec.columns)]
            )
            for split_df in split_dfs
        )
        staged_by_service[service] = deduplicated_df.selectExpr(*spec.expressions())
    return union_staged(staged_by_service, columns)


def with_trip_id(trips: DataFrame) -> DataFrame:
    """Add the surrogate key ``trip_id``. It depends only on ``TRIP_KEY``, so it is stable across builds."""
    trip_id = surrogate_key(
        "vendor_id", "pickup_datetime", "pickup_location_id", "service_type"
    )
    return trips.withColumn("trip_id", trip_id)


def build_enriched_trips(
    raw_by_service: TripsByService,
    payment_types_df: DataFrame,
    new_amounts: Sequence[str] = (),
) -> DataFrame:
    """Return deduplicated trips, range-partitioned by pickup time, with ``trip_id`` and a payment type description."""
    return enrich_trips(
        build_deduplicated_trips(
            raw_by_service, [*STAGED_COLUMNS, *new_amounts], ranged=True
        ),
        payment_types_df,
    )


def enrich_trips(staged_df: DataFrame, payment_types_df: DataFrame) -> DataFrame:
    """Add ``trip_id`` and a payment type description to the staged trips of both services."""
    trips_df = with_trip_id(staged_df).withColumn(
        "payment_type", F.coalesce("payment_type", F.lit(UNRECORDED_PAYMENT_TYPE))
    )
    joined_df = join_lookup(
        trips_df,
        "payment_type",
        payment_types_df,
        "payment_type",
        {"description": "description"},
    )
    return joined_df.select(
        "trip_id",
        "vendor_id",
        "service_type",
        *[
            name
            for name in staged_df.columns
            if name not in ("vendor_id", "service_type")
        ],
        F.coalesce("description", F.lit(UNKNOWN_PAYMENT)).alias(
            "payment_type_description"
        ),
    )


def reconcile_row_counts(raw_df: DataFrame, service: Service) -> DataFrame:
    """Break down ``raw_rows`` per pickup month into rows without a vendor, duplicates and distinct trips."""
    key_counts_df = raw_df.groupBy(*get_raw_key_columns(service)).count()
    has_vendor = F.isnotnull(STAGING_SPECS[service].required)
    row_count = F.col("count")
    return key_counts_df.groupBy(
        truncate_to_month(service.pickup).alias("pickup_month")
    ).agg(
        F.sum(row_count).alias("raw_rows"),
        F.sum(F.when(has_vendor, 0).otherwise(row_count)).alias("rows_without_vendor"),
        F.sum(F.when(has_vendor, row_count - 1).otherwise(0)).alias("merged_copies"),
        F.count_if(has_vendor).alias("trips"),
    )
