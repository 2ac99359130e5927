"""Plans that publish trips as messages, run streaming jobs on archived topics, and run their batch equivalents."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.clock import wall_clock
from farebox.operators.ranking import top
from farebox.operators.union import union_with_source_tag
from farebox.operators.windows import sessions
from farebox.parallel import run_in_parallel
from farebox.schemas import GREEN, YELLOW, Service, widen_integers
from farebox.session import STREAM_SETTINGS, configured
from farebox.sinks.catalog import save_table
from farebox.sinks.database import Database
from farebox.sinks.versioned import VersionedTable
from farebox.sources.tables import read_raw_table, table_path
from farebox.streaming import lateness, windows
from farebox.streaming.database import DatabaseWindows
from farebox.streaming.messages import (
    GREEN_TRIPS,
    RIDES,
    MessageFormat,
    green_rows,
    ride_rows,
)
from farebox.streaming.runs import (
    Feed,
    RunOptions,
    TableJob,
    append_to_table,
    await_completion,
)
from farebox.streaming.topics import ArchivedTopic, FolderTopic, split_by_offset
from farebox.streaming.watermarked import watermarked_sessions, watermarked_windows
from farebox.workspace import Workspace

log = logging.getLogger(__name__)

RIDE_ARCHIVE = "ride_messages"
GREEN_ARCHIVE = "green_messages"

MID_OCTOBER = datetime(2025, 10, 15, 18, 32)
MID_NOVEMBER = datetime(2025, 11, 16)

NAMED_JOBS = {
    "pickups": windows.PICKUPS_5MIN,
    "sessions": windows.PICKUP_SESSIONS,
    "hours": windows.HOURLY_TIPS,
}
HOURLY_OVERVIEW = """
    SELECT h.window_start AS hour_start, h.num_trips, h.total_tips, busiest_window_trips,
           coalesce(sessions, 0) AS sessions, longest_session_trips
    FROM {schema}.hours h
    LEFT JOIN (SELECT window.start AS window_start, max(num_trips) AS busiest_window_trips
               FROM {schema}.pickups p GROUP BY window(p.window_start, '1 hour')) USING (window_start)
    LEFT JOIN (SELECT window.start AS window_start, count(*) AS sessions, max(num_trips) AS longest_session_trips
               FROM {schema}.sessions GROUP BY window(session_start, '1 hour')) USING (window_start)
"""


def publish_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each yellow trip as a ride message, then read back and decode the messages."""
    return _publish_and_read_back(spark, data_dir, YELLOW, RIDES)


def publish_green_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each green trip as a message with string timestamps, then read back and decode the messages."""
    return _publish_and_read_back(spark, data_dir, GREEN, GREEN_TRIPS)


def stream_rides_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the rides topic from the earliest offset into ``processed_events`` and return the table."""
    return _append_feeds_to_table(
        spark,
        [(_open_archived_topic(spark, data_dir, RIDE_ARCHIVE), ride_rows)],
        "processed_events",
    )


def stream_green_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages from the green topic into ``green_trips`` and return the table."""
    return _append_feeds_to_table(
        spark,
        [(_open_archived_topic(spark, data_dir, GREEN_ARCHIVE), green_rows)],
        "green_trips",
    )


def stream_rides_from_latest(
    spark: SparkSession, data_dir: str, *, started_at: datetime = MID_NOVEMBER
) -> DataFrame:
    """Return the rides read by a stream that starts at the latest offset, skipping the backlog, and then restarts."""
    workspace = Workspace(spark, "stream")
    topic = FolderTopic(spark, workspace.path(RIDES.topic))
    table = workspace.table("processed_events")
    for batch in _split_messages_at(spark, data_dir, RIDE_ARCHIVE, started_at):
        topic.append(batch)
        query = append_to_table(
            [(topic, ride_rows)],
            table,
            workspace.path("checkpoint"),
            RunOptions(start="latest"),
        )
        query.awaitTermination()
    return spark.table(table)


def stream_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine messages from both topics that have no valid event time, recording the rejection reason."""
    formats_by_archive = {RIDE_ARCHIVE: RIDES, GREEN_ARCHIVE: GREEN_TRIPS}
    feeds = [
        (_open_archived_topic(spark, data_dir, name), message_format.rejected)
        for name, message_format in formats_by_archive.items()
    ]
    return _append_feeds_to_table(spark, feeds, "quarantine")


def stream_pickups_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed green trips per pickup location and 5-minute window, including late events."""
    return _drain_archive(spark, data_dir, GREEN_ARCHIVE, windows.PICKUPS_5MIN).drop(
        "window_end"
    )


def stream_finished_pickups_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append 5-minute pickup counts once Spark's built-in watermark finalizes them; the last windows stay open."""
    feed = (
        _open_archived_topic(spark, data_dir, GREEN_ARCHIVE),
        partial(watermarked_windows, windows.PICKUPS_5MIN),
    )
    return _append_feeds_to_table(spark, [feed], "finished_pickups")


def stream_hopping_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed green trips per pickup location in 5-minute windows that slide every minute."""
    return _drain_archive(spark, data_dir, GREEN_ARCHIVE, windows.HOPPING_PICKUPS)


def stream_revenue_5min_upsert(
    spark: SparkSession, data_dir: str, *, deliveries: int = 3
) -> DataFrame:
    """Upsert trip counts and revenue per location and 5-minute window as messages arrive in batches."""
    topic, table = _create_topic_and_table(spark, GREEN_TRIPS)
    for batch in split_by_offset(
        read_raw_table(spark, data_dir, GREEN_ARCHIVE), deliveries
    ):
        topic.append(batch)
        windows.REVENUE_5MIN.start(topic, table).awaitTermination()
    return windows.REVENUE_5MIN.results(table).drop("window_end")


def stream_rides_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed ride counts and revenue per pickup location and hour, including late events."""
    return _drain_archive(spark, data_dir, RIDE_ARCHIVE, windows.HOURLY_RIDES).drop(
        "window_end"
    )


def stream_hourly_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed green trip counts, tips and revenue per hour across all locations."""
    return _drain_archive(spark, data_dir, GREEN_ARCHIVE, windows.HOURLY_TIPS)


def stream_pickup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed green pickups per location; a gap of more than five minutes starts a new session."""
    return _drain_archive(spark, data_dir, GREEN_ARCHIVE, windows.PICKUP_SESSIONS)


def stream_finished_pickup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pickup sessions once Spark's built-in watermark finalizes them; the last sessions stay open."""
    feed = (
        _open_archived_topic(spark, data_dir, GREEN_ARCHIVE),
        partial(watermarked_sessions, windows.PICKUP_SESSIONS),
    )
    with configured(spark, STREAM_SETTINGS):
        return _append_feeds_to_table(spark, [feed], "finished_sessions")


def stream_long_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all streamed green trips and those longer than five miles."""
    return _drain_archive(spark, data_dir, GREEN_ARCHIVE, windows.LONG_TRIPS)


def stream_restart_and_full_refresh(
    spark: SparkSession, data_dir: str, *, stopped_at: datetime = MID_NOVEMBER
) -> DataFrame:
    """Return hourly ride totals after the job stops, after it resumes, and after a full refresh."""
    job, (topic, table) = windows.HOURLY_RIDES, _create_topic_and_table(spark, RIDES)
    results_by_run = {}
    # Reopen the table for each run, as a restart would, so results from earlier runs do not expire.
    for name, batch in zip(
        ("stopped", "resumed"),
        _split_messages_at(spark, data_dir, RIDE_ARCHIVE, stopped_at),
    ):
        topic.append(batch)
        results_by_run[name] = job.drain(topic, VersionedTable(spark, table.root))
    results_by_run["refreshed"] = job.drain(
        topic, VersionedTable(spark, table.root), full_refresh=True
    )
    totals = [F.sum(name).alias(name) for name in ("num_trips", "total_revenue")]
    return (
        union_with_source_tag(results_by_run, "run_name")
        .groupBy("run_name", "window_start")
        .agg(*totals)
    )


def stream_watermark_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly ride windows closed by a strict 5-second watermark, excluding messages received after closing."""
    return _drain_archive(
        spark, data_dir, RIDE_ARCHIVE, lateness.CLOSED_HOURLY_RIDES
    ).drop("window_end")


def stream_dropped_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ride count and revenue dropped by the 5-second watermark for each closed hourly window."""
    job = lateness.CLOSED_HOURLY_RIDES
    table = _create_results_table(spark)
    job.start(
        _open_archived_topic(spark, data_dir, RIDE_ARCHIVE), table
    ).awaitTermination()
    return job.dropped(table).drop("window_end")


def stream_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ride messages by arrival date and lateness: in order, slightly late, or too late for their hourly window."""
    return _drain_archive(spark, data_dir, RIDE_ARCHIVE, lateness.RIDE_LATENESS)


def stream_results_in_sql(
    spark: SparkSession, data_dir: str, *, midway: datetime = MID_OCTOBER
) -> DataFrame:
    """Join the pickup, session and tip jobs' output tables by hour in SQL, at ``midway`` and at the end of the stream."""
    workspace = Workspace(spark, "stream")
    results_by_stage = {}
    topic = FolderTopic(spark, workspace.path(GREEN_TRIPS.topic))
    schema = workspace.schema

    def run_job(name: str) -> None:
        table = VersionedTable(spark, workspace.path(name), f"{schema}.{name}")
        NAMED_JOBS[name].start(topic, table).awaitTermination()

    for stage, batch in zip(
        ("midway", "final"), _split_messages_at(spark, data_dir, GREEN_ARCHIVE, midway)
    ):
        topic.append(batch)
        run_in_parallel(spark, run_job, NAMED_JOBS)
        results_by_stage[stage] = save_table(
            spark.sql(HOURLY_OVERVIEW.format(schema=schema)),
            f"{schema}.{stage}_overview",
        )
    return union_with_source_tag(results_by_stage, "stage")


def trips_through_topic_to_database(
    spark: SparkSession, data_dir: str, *, second_from: str = "2025-11"
) -> DataFrame:
    """Publish yellow trips as ride messages in two batches and upsert hourly totals per location into a database.

    A new table is created in the database at ``spark.farebox.jdbc.url``. If that is unset, an embedded database
    is used, which only works in local mode.
    """
    workspace = Workspace(spark, "rides")
    trips = read_raw_table(spark, data_dir, YELLOW.table)
    topic = FolderTopic(spark, workspace.path(RIDES.topic))
    in_first_batch = F.col("file_month") < second_from
    database = Database.of_session(spark, workspace.path("database"))
    job = windows.HOURLY_RIDES
    upsert_job = DatabaseWindows(
        database, workspace.name, replace(job, messages=_with_bigint_ids(RIDES))
    )
    for batch in (trips.filter(in_first_batch), trips.filter(~in_first_batch)):
        topic.publish(RIDES.encode(batch))
        upsert_job.start(topic, workspace.path("checkpoint")).awaitTermination()
    log.warning(
        "%d rides without a pickup time or location were set aside",
        upsert_job.set_aside(spark),
    )
    return database.read(spark, upsert_job.table).drop("window_end")


def busiest_pickup_windows(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the top ``count`` (5-minute window, pickup location) pairs on the green topic by trip count."""
    pickup_counts = stream_pickups_5min(spark, data_dir)
    top_windows = top(
        pickup_counts,
        [F.desc("num_trips"), F.asc("window_start"), F.asc_nulls_last("pulocationid")],
        count,
    )
    return top_windows.select("place", *pickup_counts.columns)


def longest_pickup_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session with the most trips on the green topic, breaking ties by earliest start."""
    pickup_sessions = stream_pickup_sessions(spark, data_dir).select(
        "pulocationid", "session_start", "session_end", "num_trips"
    )
    return pickup_sessions.orderBy(
        F.desc("num_trips"), "session_start", F.asc_nulls_last("pulocationid")
    ).limit(1)


def top_tip_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hour with the highest total tips on the green topic, compared in cents; ties go to the earliest."""
    hourly_tips = stream_hourly_tips(spark, data_dir).select(
        "window_start", "total_tips"
    )
    return hourly_tips.orderBy(
        F.round("total_tips", 2).desc_nulls_last(), "window_start"
    ).limit(1)


def batch_pickups_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 5-minute trip counts and revenue in batch over the full green trip history."""
    trips = read_raw_table(spark, data_dir, GREEN.table).withColumnRenamed(
        GREEN.pickup, "event_time"
    )
    return windows.REVENUE_5MIN.totals(trips).drop("window_end")


def batch_pickup_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize pickups per location in batch over the full yellow trip history."""
    job = windows.PICKUP_SESSIONS
    return sessions(
        read_raw_table(spark, data_dir, YELLOW.table), YELLOW.pickup, job.gap, job.keys
    )


def _publish_and_read_back(
    spark: SparkSession, data_dir: str, service: Service, message_format: MessageFormat
) -> DataFrame:
    topic = FolderTopic(spark, Workspace(spark, "publish").path(message_format.topic))
    topic.publish(message_format.encode(read_raw_table(spark, data_dir, service.table)))
    return _with_bigint_ids(message_format).decode(topic.read().select("payload"))


def _with_bigint_ids(message_format: MessageFormat) -> MessageFormat:
    """Widen the format's integer fields to bigint to match the 64-bit IDs published from the raw tables."""
    return replace(message_format, fields=widen_integers(message_format.fields))


def _open_archived_topic(
    spark: SparkSession, data_dir: str, name: str
) -> ArchivedTopic:
    return ArchivedTopic(spark, table_path(data_dir, name))


def _append_feeds_to_table(
    spark: SparkSession, feeds: Sequence[Feed], table_name: str
) -> DataFrame:
    workspace = Workspace(spark, "stream")
    await_completion(
        append_to_table(
            feeds, workspace.table(table_name), workspace.path("checkpoint")
        )
    )
    return spark.table(workspace.table(table_name))


def _create_results_table(spark: SparkSession) -> VersionedTable:
    return VersionedTable(spark, Workspace(spark, "stream").path("results"))


def _drain_archive(
    spark: SparkSession, data_dir: str, archive: str, job: TableJob
) -> DataFrame:
    return job.drain(
        _open_archived_topic(spark, data_dir, archive), _create_results_table(spark)
    )


def _create_topic_and_table(
    spark: SparkSession, message_format: MessageFormat
) -> tuple[FolderTopic, VersionedTable]:
    workspace = Workspace(spark, "stream")
    return FolderTopic(spark, workspace.path(message_format.topic)), VersionedTable(
        spark, workspace.path("results")
    )


def _split_messages_at(
    spark: SparkSession, data_dir: str, archive: str, cutoff: datetime
) -> list[DataFrame]:
    messages = read_raw_table(spark, data_dir, archive)
    before_cutoff = F.col("received_at") < wall_clock(cutoff)
    return [messages.filter(before_cutoff), messages.filter(~before_cutoff)]
