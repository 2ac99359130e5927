"""Incremental loads for the fact table."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.clock import truncate_to_month, wall_clock, truncate_to_week
from farebox.operators.partitioning import rebalance
from farebox.operators.union import union_by_name
from farebox.schemas import DATE, DOUBLE, RAW_TABLE_SCHEMAS, TIMESTAMP_NTZ
from farebox.session import configured
from farebox.sinks.versioned import Version, VersionedTable
from farebox.warehouse.marts import build_trip_facts
from farebox.warehouse.staging import STAGING_SPECS
from farebox.warehouse.trips import TRIP_KEY, TripsByService, build_enriched_trips

log = logging.getLogger(__name__)

# Keys in a version's ``notes`` that record how many rows or trips its cutoff excluded.
IGNORED_ROWS = "ignored_rows"
MISSED_TRIPS = "missed_trips"

# Concurrent writers let a task keep one file open per month partition, which avoids a sort before the write.
CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def update_facts(
    table: VersionedTable,
    raw_trips: TripsByService,
    zones: DataFrame,
    payment_types: DataFrame,
    lookback: timedelta = timedelta(0),
    as_of: datetime | None = None,
) -> Version:
    """Create the fact table from ``raw_trips``, or upsert the trips after its high-water mark (the latest pickup).

    Late-arriving and corrected trips are ignored unless picked up less than ``lookback`` before the high-water mark.
    The ignored row count is logged and recorded in the version's ``notes``. Stored pickups after ``as_of`` are treated
    as clock errors and don't advance the high-water mark. New amount columns in the raw files are appended to the
    table's schema. Each run is a single commit, so an interrupted or repeated run never loses or duplicates trips.
    """
    if not table.exists():
        return overwrite_facts(table, _build_facts(raw_trips, zones, payment_types))
    cutoff = get_latest_pickup(table, as_of) - F.lit(lookback)
    pickups = union_by_name(
        STAGING_SPECS[service].only(["pickup_datetime"]).apply(df)
        for service, df in raw_trips.items()
    )
    if ignored_count := pickups.filter(_not_after(cutoff)).count():
        log.warning(
            "%d delivered rows lie at or before the cut-off of %s and are ignored",
            ignored_count,
            table.root,
        )
    # Pickup time is part of the trip key, so it is safe to filter before deduplication and push down to the scan.
    new_trips = {
        service: df.filter(F.col(service.pickup) > cutoff)
        for service, df in raw_trips.items()
    }
    return _upsert_facts(
        table,
        _build_facts(new_trips, zones, payment_types),
        {IGNORED_ROWS: ignored_count},
    )


def refresh_facts(
    table: VersionedTable, facts: DataFrame, full_refresh: bool = False
) -> Version:
    """Write the full history in ``facts`` or, if the table exists, upsert only the facts after its latest pickup.

    The number of trips that are missing from the table but excluded by the cutoff is logged and recorded in the
    version's ``notes``. A full refresh backfills them.
    """
    if full_refresh or not table.exists():
        return overwrite_facts(table, facts)
    cutoff = get_latest_pickup(table)
    if missed_count := _filter_new_facts(
        facts.filter(_not_after(cutoff)), table.read()
    ).count():
        log.warning(
            "%d trips that %s lacks lie at or before its cut-off and are left out",
            missed_count,
            table.root,
        )
    return _upsert_facts(
        table,
        facts.filter(F.col("pickup_datetime") > cutoff),
        {MISSED_TRIPS: missed_count},
    )


def overwrite_facts(table: VersionedTable, facts: DataFrame) -> Version:
    """Overwrite the table with ``facts``, partitioned by pickup month.

    The write doesn't shuffle, so the input should be range-partitioned by pickup time, like the output of
    ``build_enriched_trips`` or a table saved from it. Otherwise every task writes a file to every month partition.
    """
    with configured(table.spark, CONCURRENT_WRITER_SETTINGS):
        return table.overwrite(_with_pickup_month(facts), "pickup_month")


def repartition_for_write(facts: DataFrame) -> DataFrame:
    """Add the partition column and rebalance by week so that even a single month is written in parallel."""
    return rebalance(
        _with_pickup_month(facts), ["pickup_month"], truncate_to_week("pickup_datetime")
    )


def get_latest_pickup(table: VersionedTable, as_of: datetime | None = None) -> Column:
    """Return the latest stored pickup time (up to ``as_of``, if given) as a literal. Reads at most two partitions."""
    if as_of is None:
        trips = table.read(partitions=table.version().partitions[-1:])
    else:
        months = table.partitions_where(
            F.col("pickup_month") <= wall_clock(as_of).cast(DATE)
        )
        trips = table.read(partitions=sorted(months)[-2:]).filter(
            F.col("pickup_datetime") <= wall_clock(as_of)
        )
    return F.lit(trips.agg(F.max("pickup_datetime").cast("string")).first()[0]).cast(
        TIMESTAMP_NTZ
    )


def _with_pickup_month(facts: DataFrame) -> DataFrame:
    return facts.withColumn("pickup_month", truncate_to_month("pickup_datetime"))


def _filter_new_facts(facts: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the facts that are not in ``existing``.

    Anti-joins on the natural key columns because, unlike the ``trip_id`` hash derived from them, they compress well.
    """
    join_keys = sorted(TRIP_KEY, key=lambda name: name != "pickup_datetime")
    existing_keys = existing.select(
        *[F.col(name).alias(f"_{name}") for name in join_keys]
    )
    return facts.join(
        existing_keys,
        [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in join_keys],
        "left_anti",
    )


def _not_after(cutoff: Column) -> Column:
    return ~(F.col("pickup_datetime") > cutoff).eqNullSafe(True)


def _upsert_facts(
    table: VersionedTable, facts: DataFrame, notes: Mapping[str, int]
) -> Version:
    return table.upsert(
        repartition_for_write(facts), ["trip_id"], evolve=True, notes=notes
    )


def _build_facts(
    raw_trips: TripsByService, zones: DataFrame, payment_types: DataFrame
) -> DataFrame:
    extra_amount_cols = sorted(
        {
            field.name
            for service, df in raw_trips.items()
            for field in df.schema
            if field.dataType == DOUBLE
            and field.name.lower() not in RAW_TABLE_SCHEMAS[service.table].names
        }
    )
    return build_trip_facts(
        build_enriched_trips(raw_trips, payment_types, extra_amount_cols),
        zones,
        extra_amount_cols,
    )
