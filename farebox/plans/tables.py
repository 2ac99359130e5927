"""Table maintenance plans for yellow trips: partition overwrite, merge, schema evolution and time travel."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.errors import SchemaMismatchError
from farebox.jobs import corrections
from farebox.operators.union import union_with_source_tag
from farebox.schemas import YELLOW
from farebox.sinks.versioned import VersionedTable
from farebox.sources.tables import read_raw_table
from farebox.warehouse.trips import UNRECORDED_PAYMENT_TYPE
from farebox.workspace import Workspace

log = logging.getLogger(__name__)


def replace_month(
    spark: SparkSession, data_dir: str, *, month: str = "2024-02"
) -> DataFrame:
    """Overwrite one month's partition with its reissued file and return the table; other months are not rewritten."""
    table = _write_partitioned_by_month(spark, data_dir)
    corrections.reprocess_month(table, _read_yellow_updates(spark, data_dir), month)
    return table.read()


def merge_trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections by vendor, pickup time and location, and return every trip with its merge action."""
    table = _create_trips_table(spark)
    corrections.write_keyed_trips(
        table, read_raw_table(spark, data_dir, YELLOW.table), YELLOW
    )
    return corrections.merge_corrections(
        table, _read_yellow_updates(spark, data_dir), YELLOW
    )


def table_time_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a delete, an update and an append, then return monthly totals for every table version."""
    table = _write_partitioned_by_month(spark, data_dir)
    table.delete(F.isnull("vendorid"))
    table.update(
        F.isnull("payment_type"), {"payment_type": F.lit(UNRECORDED_PAYMENT_TYPE)}
    )
    december_trips = (
        _read_yellow_updates(spark, data_dir)
        .filter("file_month = '2025-12'")
        .drop("airport_fee")
    )
    latest_version = corrections.append_trips(table, december_trips)
    snapshots = union_with_source_tag(
        {version: table.read(version) for version in range(latest_version.number + 1)},
        "table_version",
    )
    return snapshots.groupBy("table_version", "file_month").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("payment_type")).alias("null_payment_rows"),
        F.sum("total_amount").alias("total_amount"),
    )


def append_with_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append files that add ``airport_fee``, retrying with schema evolution on a mismatch, and return monthly totals."""
    table = _write_partitioned_by_month(spark, data_dir)
    updates = _read_yellow_updates(spark, data_dir)
    try:
        corrections.append_new_months(table, updates)
    except SchemaMismatchError as exc:
        log.warning("evolving the schema, since the plain append was refused: %s", exc)
        corrections.append_new_months(table, updates, evolve=True)
    return (
        table.read()
        .groupBy("file_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count("airport_fee").alias("rows_with_airport_fee"),
            *[F.sum(name).alias(name) for name in ("airport_fee", "total_amount")],
        )
    )


def _create_trips_table(spark: SparkSession) -> VersionedTable:
    return VersionedTable(spark, Workspace(spark, "stored_trips").path("yellow_trips"))


def _write_partitioned_by_month(spark: SparkSession, data_dir: str) -> VersionedTable:
    table = _create_trips_table(spark)
    corrections.write_by_month(table, read_raw_table(spark, data_dir, YELLOW.table))
    return table


def _read_yellow_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "yellow_updates")
