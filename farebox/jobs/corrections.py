"""Apply incremental loads and corrections to stored trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.clock import truncate_to_month, truncate_to_week
from farebox.operators.checks import require_schema
from farebox.operators.merge import join_on_keys
from farebox.operators.partitioning import rebalance, rebalance_after_scan
from farebox.schemas import Service
from farebox.sinks.versioned import Version, VersionedTable
from farebox.warehouse.trips import deduplicate_raw_trips, get_raw_key_columns

METADATA_COLUMNS = ("pickup_month", "written_in")


def write_by_month(
    table: VersionedTable, trips: DataFrame, grouped: bool = False
) -> Version:
    """Overwrite the table with raw trips partitioned by ``file_month``. See ``rebalance_after_scan`` for ``grouped``."""
    return table.overwrite(_rebalance_by_month(trips, grouped), "file_month")


def append_trips(
    table: VersionedTable, trips: DataFrame, evolve: bool = False, grouped: bool = False
) -> Version:
    """Append raw trips to a table partitioned by month. New columns are rejected unless ``evolve`` is set."""
    incoming_df = trips if evolve else require_schema(trips, table.version().schema)
    return table.append(_rebalance_by_month(incoming_df, grouped), evolve)


def reprocess_month(table: VersionedTable, batch_df: DataFrame, month: str) -> Version:
    """Overwrite one ``file_month`` partition with the batch's rows for that month, in a single commit.

    Columns that are not in the table schema are ignored.
    """
    month_df = batch_df.filter(F.col("file_month") == month).select(
        *table.version().schema.names
    )
    return table.replace_partitions(month_df, [month])


def append_new_months(
    table: VersionedTable,
    batch_df: DataFrame,
    evolve: bool = False,
    grouped: bool = False,
) -> Version:
    """Append only the months that are not yet in the table, so reruns add no duplicates."""
    return append_trips(
        table,
        batch_df.filter(~F.col("file_month").isin(table.version().partitions)),
        evolve,
        grouped,
    )


def write_keyed_trips(
    table: VersionedTable, trips: DataFrame, service: Service
) -> Version:
    """Overwrite the table with deduplicated trips, ready for ``merge_corrections``.

    The table is partitioned by pickup month rather than file month. Pickup time is part of the merge key, so a
    trip never moves between partitions and a merge rewrites only the months that contain updated trips.
    Each month is split by week on write, so even a single-month batch is written in parallel.
    """
    return table.overwrite(
        _prepare_keyed_trips(trips, service, written_in=None), "pickup_month"
    )


def merge_corrections(
    table: VersionedTable, batch_df: DataFrame, service: Service
) -> DataFrame:
    """Atomically upsert a batch on the trip's natural key.

    Returns the merged table with a ``merge_action`` column: inserted, updated or kept.
    """
    base_version = table.version()
    incoming_df = _prepare_keyed_trips(
        batch_df, service, written_in=base_version.number + 1
    ).select(*base_version.schema.names)
    merged_version = table.upsert(incoming_df, get_raw_key_columns(service))
    trips = table.read(merged_version.number)
    is_upserted = F.col("written_in").eqNullSafe(merged_version.number)
    changed_months = [
        month
        for month, folders in base_version.folders.items()
        if folders != merged_version.folders[month]
    ]
    upserted_df = join_on_keys(
        trips.filter(is_upserted),
        table.read(base_version.number, changed_months),
        get_raw_key_columns(service),
        "left",
    )
    upserted_df = upserted_df.withColumn(
        "merge_action", F.when(F.col("_matched"), "updated").otherwise("inserted")
    ).drop("_matched")
    return (
        trips.filter(~is_upserted)
        .withColumn("merge_action", F.lit("kept"))
        .unionByName(upserted_df)
        .drop(*METADATA_COLUMNS)
    )


def _rebalance_by_month(trips: DataFrame, grouped: bool = False) -> DataFrame:
    return rebalance_after_scan(trips, ["file_month"], grouped)


def _prepare_keyed_trips(
    trips: DataFrame, service: Service, written_in: int | None
) -> DataFrame:
    metadata_values = (
        truncate_to_month(service.pickup),
        F.lit(written_in).cast("bigint"),
    )
    deduplicated_df = deduplicate_raw_trips(trips, service).withColumns(
        dict(zip(METADATA_COLUMNS, metadata_values))
    )
    return rebalance(
        deduplicated_df, ["pickup_month"], truncate_to_week(service.pickup)
    )
