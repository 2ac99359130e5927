"""Commands for publishing to and consuming from topics.

A job processes all available messages and stops, unless ``--every`` sets a trigger interval in seconds.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta
from functools import partial
from typing import Literal

from pyspark.sql import SparkSession

from farebox.cli.addresses import resolve_database, resolve_topic
from farebox.errors import UsageError
from farebox.operators.expectations import Expectation, enforce
from farebox.schemas import ServiceName
from farebox.sinks.versioned import VersionedTable
from farebox.sources.tables import read_trips
from farebox.streaming import lateness, windows
from farebox.streaming.database import DatabaseSink, DatabaseWindows
from farebox.streaming.messages import GREEN_TRIPS, RIDES, green_rows, ride_rows
from farebox.streaming.runs import RunOptions, append_to_table, await_completion
from farebox.streaming.topics import ArchivedTopic, StartingOffsets
from farebox.streaming.watermarked import watermarked_sessions, watermarked_windows

WINDOW_JOBS = {
    "pickups-5min": windows.PICKUPS_5MIN,
    "revenue-5min": windows.REVENUE_5MIN,
    "hopping-pickups": windows.HOPPING_PICKUPS,
    "hourly-tips": windows.HOURLY_TIPS,
    "hourly-rides": windows.HOURLY_RIDES,
}
TABLE_JOBS = WINDOW_JOBS | {
    "pickup-sessions": windows.PICKUP_SESSIONS,
    "long-trips": windows.LONG_TRIPS,
    "ride-lateness": lateness.RIDE_LATENESS,
    "closed-hourly-rides": lateness.CLOSED_HOURLY_RIDES,
}
ROW_STREAMS = {
    "rides": ride_rows,
    "green-trips": green_rows,
    "pickup-sessions": partial(watermarked_sessions, windows.PICKUP_SESSIONS),
    **{name: partial(watermarked_windows, job) for name, job in WINDOW_JOBS.items()},
}
JobName = Literal[tuple(TABLE_JOBS)]
StreamName = Literal[tuple(ROW_STREAMS)]


def publish_messages(
    spark: SparkSession, *, service: ServiceName, trips: str, topic: str
) -> None:
    """Publish raw Parquet trips as JSON messages to a topic directory or to kafka://<servers>/<topic>."""
    message_format = GREEN_TRIPS if service == "green" else RIDES
    target = resolve_topic(spark, topic)
    if isinstance(target, ArchivedTopic):
        raise UsageError(f"{topic} names an archive, which takes no new messages")
    target.publish(message_format.encode(read_trips(spark, trips)))


def keep_table(
    spark: SparkSession,
    *,
    job: JobName,
    topic: str,
    table: str,
    start: StartingOffsets = "earliest",
    every: float | None = None,
    full_refresh: bool = False,
    name: str | None = None,
    keep_versions: int = RunOptions.keep_versions,
) -> None:
    """Update a job's versioned results table from a topic, until the topic is drained or every N seconds.

    Pass --name to register the table in the catalog, so that SQL queries read its current rows. Older versions
    written by the run expire as it progresses.
    """
    source = resolve_topic(spark, topic)
    results_table = VersionedTable(spark, table, name)
    options = replace(_build_run_options(start, every), keep_versions=keep_versions)
    TABLE_JOBS[job].start(
        source, results_table, options, full_refresh
    ).awaitTermination()


def stream_to_table(
    spark: SparkSession,
    *,
    rows: StreamName,
    topic: str,
    table: str,
    checkpoint: str,
    start: StartingOffsets = "earliest",
    every: float | None = None,
    drop_unless: str | None = None,
    fail_unless: str | None = None,
) -> None:
    """Append decoded messages, or windows finalized by Spark's watermark, to a catalog table.

    Two optional SQL predicates validate each row: violating --drop-unless drops the row, and violating
    --fail-unless fails the stream before its micro-batch is committed. Late data dropped by the watermark is logged.
    """
    conditions = {"drop": drop_unless, "fail": fail_unless}
    expectations = [
        Expectation(f"{action}_unless", condition, action)
        for action, condition in conditions.items()
        if condition
    ]
    feed = (
        resolve_topic(spark, topic),
        lambda messages_df: enforce(ROW_STREAMS[rows](messages_df), expectations),
    )
    await_completion(
        append_to_table([feed], table, checkpoint, _build_run_options(start, every))
    )


def stream_to_database(
    spark: SparkSession,
    *,
    rows: StreamName,
    topic: str,
    url: str,
    table: str,
    checkpoint: str,
    user: str | None = None,
    start: StartingOffsets = "earliest",
    every: float | None = None,
) -> None:
    """Append decoded messages or closed sessions to a JDBC table, or upsert window aggregates into it.

    A late message updates its window. Sessions are final once appended, and late data dropped by the watermark
    is logged.
    """
    database = resolve_database(url, user)
    source = resolve_topic(spark, topic)
    options = _build_run_options(start, every)
    if rows in WINDOW_JOBS:
        upsert_sink = DatabaseWindows(database, table, WINDOW_JOBS[rows])
        upsert_sink.start(source, checkpoint, options).awaitTermination()
        print(
            f"{upsert_sink.set_aside(spark)} messages without a usable time or key were set aside so far"
        )
    else:
        await_completion(
            DatabaseSink(database, table).start(
                (source, ROW_STREAMS[rows]), checkpoint, options
            )
        )


def quarantine(
    spark: SparkSession,
    *,
    rides_topic: str,
    green_topic: str,
    table: str,
    checkpoint: str,
    every: float | None = None,
) -> None:
    """Append messages with no valid event time from both topics to a quarantine table, with the rejection reason."""
    feeds = [
        (resolve_topic(spark, rides_topic), RIDES.rejected),
        (resolve_topic(spark, green_topic), GREEN_TRIPS.rejected),
    ]
    append_to_table(
        feeds, table, checkpoint, _build_run_options("earliest", every)
    ).awaitTermination()


def _build_run_options(start: StartingOffsets, every: float | None) -> RunOptions:
    return RunOptions(start, timedelta(seconds=every) if every else None)
