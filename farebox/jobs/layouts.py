"""Partitioning and clustering layouts for trip tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.clock import truncate_to_day, in_period, wall_clock, day_bounds
from farebox.functions.values import range_bucket
from farebox.operators.partitioning import rebalance_after_scan
from farebox.schemas import GREEN, YELLOW
from farebox.sinks.catalog import replace_table_partitions, save_table
from farebox.sources.files import list_data_files

TICK = timedelta(microseconds=1)
BYTES_PER_MB = 1024 * 1024


@dataclass(frozen=True)
class TimeRange:
    """An inclusive time range from ``first`` to ``last``."""

    first: datetime
    last: datetime

    @classmethod
    def strictly_between(cls, start: datetime, end: datetime) -> TimeRange:
        """Create a range that excludes both ``start`` and ``end``."""
        return cls(start + TICK, end - TICK)

    def holds(self, time_col: str) -> Column:
        """Return a predicate that is true when ``time_col`` is within the range."""
        return F.col(time_col).between(wall_clock(self.first), wall_clock(self.last))


@dataclass(frozen=True)
class TimeLayout:
    """A table layout partitioned by day or month of the ``time`` column, with each file sorted by ``cluster_by``."""

    time: str
    partition: str
    grain: Literal["day", "month"] = "day"
    cluster_by: Sequence[str] = ()

    def store(self, df: DataFrame, table: str) -> DataFrame:
        """Overwrite a table using this layout. Rows with a null timestamp go to the null partition."""
        df = df.withColumn(self.partition, self._partition_of(F.col(self.time)))
        return save_table(df, table, [self.partition], self.cluster_by)

    def during(self, df: DataFrame, time_range: TimeRange) -> DataFrame:
        """Filter rows to a time range, pruning partitions outside it.

        Spark doesn't know that the partition column is derived from the timestamp, so both need a filter.
        """
        if self.partition in df.columns:
            first, last = (
                self._partition_of(wall_clock(bound))
                for bound in (time_range.first, time_range.last)
            )
            df = df.filter(F.col(self.partition).between(first, last)).drop(
                self.partition
            )
        return df.filter(time_range.holds(self.time))

    def _partition_of(self, timestamp: Column) -> Column:
        return (
            timestamp.cast("date")
            if self.grain == "day"
            else F.trunc(timestamp.cast("date"), self.grain)
        )


YELLOW_BY_DROPOFF_DAY = TimeLayout(
    YELLOW.dropoff, "dropoff_date", cluster_by=["vendorid"]
)
GREEN_BY_PICKUP_MONTH = TimeLayout(
    GREEN.pickup, "pickup_month", "month", cluster_by=[GREEN.pickup]
)


def write_range_partitioned(
    df: DataFrame, table: str, column: str, start: int, end: int, width: int
) -> DataFrame:
    """Overwrite a table, partitioning it by ``bucket_no``, the range bucket of an integer column."""
    bucketed_df = df.withColumn(
        "bucket_no", range_bucket(F.col(column), start, end, width)
    )
    return save_table(bucketed_df, table, ["bucket_no"])


def archive_messages(
    messages: DataFrame, table: str, day: date | None = None
) -> DataFrame:
    """Archive raw messages partitioned by ``ingestion_date``, optionally for a single ``day``.

    Only the affected partitions are overwritten. The input must contain complete days.
    """
    if day:
        messages = messages.filter(in_period("received_at", *day_bounds(day)))
    dated_df = messages.withColumn("ingestion_date", truncate_to_day("received_at"))
    return replace_table_partitions(
        rebalance_after_scan(dated_df, ["ingestion_date"]), table, ["ingestion_date"]
    )


def summarize_parquet_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row with the file count, row count, total bytes and average file size of a Parquet directory."""
    row_count = spark.read.schema("unread int").parquet(path).agg(F.count("*")).scalar()
    file_stats = list_data_files(spark, path).agg(
        F.count("*").alias("file_count"), F.sum("length").alias("total_bytes")
    )
    avg_file_mb = F.try_divide("total_bytes", "file_count") / BYTES_PER_MB
    return file_stats.select(
        "file_count",
        row_count.alias("row_count"),
        "total_bytes",
        avg_file_mb.alias("avg_file_mb"),
    )
