"""Commands for updating tables and managing their storage layout."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs import corrections, layouts
from farebox.schemas import SERVICES, ServiceName
from farebox.sinks.parquet import require_apart, write_files
from farebox.sinks.versioned import VersionedTable
from farebox.sources.tables import read_trips


def append_months(
    spark: SparkSession,
    *,
    table: str,
    delivery: str,
    evolve: bool = False,
    grouped: bool = False,
) -> None:
    """Append a delivery's new months to the versioned table at a path, creating the table if needed.

    Pass --grouped to skip the shuffle when each input file contains a single month.
    """
    target_table = VersionedTable(spark, table)
    delivery_df = read_trips(spark, delivery)
    if target_table.exists():
        corrections.append_new_months(target_table, delivery_df, evolve, grouped)
    else:
        corrections.write_by_month(target_table, delivery_df, grouped)


def replace_month(
    spark: SparkSession, *, table: str, delivery: str, month: str
) -> None:
    """Overwrite one month (yyyy-MM) of a versioned table with a delivery's rows for that month."""
    corrections.reprocess_month(
        VersionedTable(spark, table), read_trips(spark, delivery), month
    )


def merge_corrections(
    spark: SparkSession, *, table: str, delivery: str, service: ServiceName
) -> DataFrame | None:
    """Upsert a delivery into a versioned table of deduplicated trips, creating the table if needed."""
    target_table = VersionedTable(spark, table)
    delivery_df = read_trips(spark, delivery)
    if target_table.exists():
        return (
            corrections.merge_corrections(target_table, delivery_df, SERVICES[service])
            .groupBy("merge_action")
            .count()
        )
    corrections.write_keyed_trips(target_table, delivery_df, SERVICES[service])
    return None


def read_table(
    spark: SparkSession,
    *,
    table: str,
    version: int | None = None,
    at: datetime | None = None,
    sql: str | None = None,
) -> DataFrame:
    """Show a versioned table, optionally as of a version or timestamp, or query it in SQL as the view 'stored'."""
    snapshot_df = VersionedTable(spark, table).read(at.astimezone() if at else version)
    snapshot_df.createOrReplaceTempView("stored")
    return spark.sql(sql) if sql else snapshot_df


def table_history(spark: SparkSession, *, table: str, versions: int = 20) -> None:
    """Print the version number, commit time and operation for a versioned table's latest versions."""
    for version in VersionedTable(spark, table).history(versions):
        print(version.number, version.committed_at, version.operation)


def compact_table(spark: SparkSession, *, table: str, name: str | None = None) -> None:
    """Compact a versioned table's partitions fragmented by appends. Pass --name if it is registered in the catalog."""
    VersionedTable(spark, table, name).compact()


def unused_folders(spark: SparkSession, *, table: str, keep_versions: int) -> None:
    """List the directories that a versioned table's latest versions do not reference. Nothing is deleted."""
    print(*VersionedTable(spark, table).unused_folders(keep_versions), sep="\n")


def partition_by_time(
    spark: SparkSession,
    *,
    trips: str,
    table: str,
    time: str,
    partition: str,
    grain: Literal["day", "month"] = "day",
    cluster_by: Sequence[str] = (),
) -> None:
    """Write trips to a table partitioned by the day or month of a timestamp column, sorted within each file."""
    layouts.TimeLayout(time, partition, grain, cluster_by).store(
        read_trips(spark, trips), table
    )


def partition_by_range(
    spark: SparkSession,
    *,
    trips: str,
    table: str,
    column: str,
    start: int,
    end: int,
    width: int,
) -> None:
    """Write trips to a table range-partitioned on an integer column."""
    layouts.write_range_partitioned(
        read_trips(spark, trips), table, column, start, end, width
    )


def archive_messages(
    spark: SparkSession, *, messages: str, table: str, day: date | None = None
) -> None:
    """Archive complete days of raw messages by arrival date, optionally just one day. Other days are unchanged."""
    layouts.archive_messages(spark.read.parquet(messages), table, day)


def rewrite_files(
    spark: SparkSession, *, source: str, target: str, files: int
) -> DataFrame:
    """Repartition Parquet input into N evenly sized files, overwriting the target directory, and report their size."""
    require_apart(spark, target, source)
    write_files(spark.read.parquet(source), target, files, overwrite=True)
    return layouts.summarize_parquet_files(spark, target)
