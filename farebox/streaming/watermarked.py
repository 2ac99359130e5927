"""Window jobs backed by Spark's built-in state store and watermark.

These don't rewrite a table, so they suit short trigger intervals. However, messages older than the watermark are
dropped, the watermark advances only between batches, and the last windows of a bounded topic are never finalised.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.clock import epoch_micros, from_epoch_millis
from farebox.operators.windows import format_duration
from farebox.streaming.lateness import WATERMARK_DELAY
from farebox.streaming.windows import SessionJob, WindowJob


def watermarked_windows(
    job: WindowJob, messages: DataFrame, tolerance: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Stream the job's window aggregates: once when finalised in append mode, or on each change in update mode."""
    totals = job.totals(_with_watermark(job.decode(messages), tolerance))
    return _to_timestamp_ntz(totals, "window_start", "window_end")


def watermarked_sessions(
    job: SessionJob, messages: DataFrame, tolerance: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Return the job's finalised sessions as an append-mode stream.

    Start the stream with ``session.STREAM_SETTINGS``, or Spark shuffles all events for a hot key to a single task.
    """
    events = _with_watermark(job.decode(messages), tolerance)
    counts = events.groupBy(
        F.session_window("event_time", format_duration(job.gap)), *job.keys
    ).count()
    sessions = counts.selectExpr(
        "session_window.start AS session_start",
        "session_window.end AS session_end",
        *job.keys,
        "count AS num_trips",
    )
    return _to_timestamp_ntz(sessions, "session_start", "session_end")


def _with_watermark(events: DataFrame, tolerance: timedelta) -> DataFrame:
    """Add a watermark on ``event_time``, interpreted as UTC because watermarks need a timezone-aware timestamp."""
    utc_events = events.withColumn(
        "event_time", F.timestamp_micros(epoch_micros(F.col("event_time")))
    )
    return utc_events.withWatermark("event_time", format_duration(tolerance))


def _to_timestamp_ntz(df: DataFrame, *timestamp_cols: str) -> DataFrame:
    return df.withColumns(
        {name: from_epoch_millis(F.unix_millis(name)) for name in timestamp_cols}
    )
