"""Event-time window aggregations for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sessions are first built within time buckets this many gaps long: one day for a five-minute gap.
GAPS_PER_TIME_BUCKET = 288


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark's time window functions."""
    return f"{duration // timedelta(microseconds=1)} microseconds"


def aggregate_by_window(
    events_df: DataFrame,
    time_col: str,
    size: timedelta,
    keys: Sequence[str] = (),
    sums: Mapping[str, str] | None = None,
    slide: timedelta | None = None,
) -> DataFrame:
    """Compute ``num_trips`` and ``sums`` (output name to input column) per key and clock-aligned window.

    ``window_start`` is inclusive and ``window_end`` exclusive. Windows are tumbling unless ``slide`` is given.
    Sliding windows pre-aggregate events into panes, so only the panes are replicated across overlapping windows.
    Events with a null timestamp are excluded.
    """
    sums, microsecond = sums or {}, timedelta(microseconds=1)
    pane_size = gcd(size // microsecond, (slide or size) // microsecond) * microsecond
    totals_df = events_df.groupBy(
        F.window(time_col, format_duration(pane_size)), *keys
    ).agg(
        F.count("*").alias("num_trips"),
        *[F.sum(column).alias(name) for name, column in sums.items()],
    )
    if pane_size != size:
        totals_df = totals_df.groupBy(
            F.window("window", format_duration(size), format_duration(slide)), *keys
        ).agg(*[F.sum(name).alias(name) for name in ("num_trips", *sums)])
    bounds = F.col("window.start").alias("window_start"), F.col("window.end").alias(
        "window_end"
    )
    return totals_df.select(*bounds, *keys, "num_trips", *sums)


def sessions(
    events_df: DataFrame, time_col: str, gap: timedelta, keys: Sequence[str]
) -> DataFrame:
    """Sessionize events per key, grouping those at most ``gap`` apart. A session ends ``gap`` after its last event.

    No task processes all events for a key. Events are pre-aggregated into tumbling windows of length ``gap``, which
    cannot contain a session boundary. These are merged within each time bucket, and only the sessions touching a
    bucket boundary (at most two per bucket) are then merged across buckets.
    """
    partial_sessions_df = events_df.groupBy(
        F.window(time_col, format_duration(gap)), *keys
    ).agg(
        F.min(time_col).alias("session_start"),
        (F.max(time_col) + F.lit(gap)).alias("session_end"),
        F.count("*").alias("num_trips"),
    )
    bucket = F.window("session_start", format_duration(gap * GAPS_PER_TIME_BUCKET))
    bucket_sessions_df = merge_sessions(
        partial_sessions_df.drop("window").withColumn("_stretch", bucket),
        ["_stretch", *keys],
    )
    bucket_start = F.col("_stretch.start")
    bucket_end = F.col("_stretch.end")
    is_final = (F.col("session_start") >= bucket_start + F.lit(gap)) & (
        F.col("session_end") < bucket_end
    )
    regrouped_df = bucket_sessions_df.withColumn(
        "_stretch", F.when(is_final, bucket_start)
    )
    return merge_sessions(regrouped_df, ["_stretch", *keys]).drop("_stretch")


def merge_sessions(sessions_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent sessions for each key."""
    window = Window.partitionBy(*keys).orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "_after_break", F.col("session_start") > previous_max_end
        )
        .withColumn("_session", F.count_if("_after_break").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("num_trips").alias("num_trips"),
        )
        .select("session_start", "session_end", *keys, "num_trips")
    )
