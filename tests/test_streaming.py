"""Tests for streaming jobs: micro-batching, late data, restarts and replays. All messages are synthetic."""

from __future__ import annotations

import json
import math
import shutil
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from farebox.cli.addresses import resolve_topic
from farebox.errors import UsageError
from farebox.functions.clock import MAX_EPOCH_MILLIS
from farebox.operators.expectations import Expectation, enforce
from farebox.parallel import run_in_parallel
from farebox.plans import streams, streams_sql
from farebox.schemas import GREEN, YELLOW
from farebox.session import STREAM_SETTINGS
from farebox.sinks.versioned import VersionedTable
from farebox.sources.tables import read_raw_table
from farebox.streaming import lateness, windows
from farebox.streaming.messages import GREEN_TRIPS, RIDES, ride_rows
from farebox.streaming.runs import RunOptions, append_to_table, await_completion
from farebox.streaming.topics import (
    BATCH_LIMIT_OPTIONS,
    FolderTopic,
    KafkaTopic,
    split_by_offset,
)
from farebox.streaming.watermarked import watermarked_sessions, watermarked_windows
from tests.comparing import assert_rows_equal, count_rows_per_file, run_sql
from tests.made_up import at, create_raw_df, millis, create_df

DAY = "2025-11-15T"


@pytest.fixture
def topic(spark, tmp_path) -> FolderTopic:
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def table(spark, tmp_path) -> VersionedTable:
    return VersionedTable(spark, tmp_path / "results")


def payload(time: str, amount: float = 1.0) -> str:
    """Build a JSON payload compatible with both the ride and green trip message schemas."""
    event_time = at(time if "T" in time else DAY + time)
    time_fields = {
        RIDES.time_field: millis(event_time),
        GREEN_TRIPS.time_field: str(event_time),
    }
    return json.dumps({**time_fields, "PULocationID": 1, "total_amount": amount})


def publish_messages(topic: FolderTopic, *times: str, amount: float = 1.0) -> None:
    topic.publish(
        create_df(
            topic.spark, "payload string", [(payload(time, amount),) for time in times]
        ).coalesce(1)
    )


def hours(result_df) -> dict[int, int]:
    hourly_counts = [
        (row.window_start.hour, row.num_trips) for row in result_df.collect()
    ]
    assert len(dict(hourly_counts)) == len(hourly_counts)
    return dict(hourly_counts)


def read_amounts(spark, table: str) -> list[float]:
    spark.catalog.refreshTable(table)
    return sorted(row.total_amount for row in spark.table(table).collect())


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("plan", "service", "messages", "write_time"),
    [
        (streams.publish_ride_messages, YELLOW, RIDES, millis),
        (
            streams.publish_green_messages,
            GREEN,
            GREEN_TRIPS,
            "{:%Y-%m-%d %H:%M:%S}".format,
        ),
    ],
    ids=["rides", "green"],
)
def test_published_messages_match_source_trips(
    spark, request, folder, plan, service, messages, write_time
):
    def serialize_value(value):
        if isinstance(value, datetime):
            return write_time(value)
        return value if value is not None and math.isfinite(value) else None

    data_dir = request.getfixturevalue(folder)
    keys = messages.fields.names
    trips = parquet.read_table(f"{data_dir}/{service.table}.parquet").to_pylist()
    published = plan(spark, data_dir).collect()
    assert all(
        json.loads(text) == dict(zip(keys, decoded)) for text, *decoded in published
    )
    expected = Counter(
        tuple(serialize_value(trip[key.lower()]) for key in keys) for trip in trips
    )
    assert Counter(tuple(row[1:]) for row in published) == expected


def test_incremental_results_match_reference_sql_across_restarts(
    spark, awkward_dir, tmp_path
):
    jobs = {
        streams.GREEN_ARCHIVE: [
            (windows.HOPPING_PICKUPS, streams_sql.STREAM_HOPPING_PICKUPS),
            (windows.HOURLY_TIPS, streams_sql.STREAM_HOURLY_TIPS),
            (windows.PICKUP_SESSIONS, streams_sql.STREAM_PICKUP_SESSIONS),
            (windows.LONG_TRIPS, streams_sql.STREAM_LONG_TRIP_COUNT),
        ],
        streams.RIDE_ARCHIVE: [
            (windows.HOURLY_RIDES, streams_sql.STREAM_RIDES_HOURLY_REVENUE),
            (lateness.RIDE_LATENESS, streams_sql.STREAM_LATE_MESSAGES),
            (lateness.CLOSED_HOURLY_RIDES, streams_sql.STREAM_WATERMARK_CLOSED_WINDOWS),
        ],
    }

    def assert_job_matches_sql(case) -> None:
        index, (archive, job, sql) = case
        topic = FolderTopic(spark, f"{tmp_path}/topic{index}")
        expected = run_sql(sql, awkward_dir)
        for batch_df in split_by_offset(read_raw_table(spark, awkward_dir, archive), 5):
            topic.append(batch_df)
            result_df = job.drain(
                topic, VersionedTable(spark, f"{tmp_path}/results{index}")
            )
        assert_rows_equal(result_df.select(*expected.columns), expected.fetchall())

    run_in_parallel(
        spark,
        assert_job_matches_sql,
        enumerate(
            (archive, *case) for archive, cases in jobs.items() for case in cases
        ),
    )


def test_extreme_event_times_do_not_fail_jobs(spark, topic, tmp_path):
    times = [-MAX_EPOCH_MILLIS, -(10**14), 0, 10**15, MAX_EPOCH_MILLIS]
    payloads = [
        (json.dumps({RIDES.time_field: time}),) for time in [*times, 2**63 - 1, 10**30]
    ]
    session_job = replace(windows.PICKUP_SESSIONS, messages=RIDES)
    jobs = [
        (windows.HOURLY_RIDES, "num_trips"),
        (session_job, "num_trips"),
        (lateness.RIDE_LATENESS, "messages"),
    ]

    def run_and_collect_counts(case) -> list[int]:
        index, (job, count_column) = case
        result_df = job.drain(topic, VersionedTable(spark, f"{tmp_path}/{index}"))
        return [value for (value,) in result_df.select(count_column).collect()]

    for copies in (1, 2):
        topic.publish(create_df(spark, "payload string", payloads))
        window_counts, session_counts, lateness_counts = run_in_parallel(
            spark, run_and_collect_counts, enumerate(jobs)
        )
        assert window_counts == session_counts == [copies] * len(times) and sum(
            lateness_counts
        ) == copies * len(times)
    assert [
        len(VersionedTable(spark, f"{tmp_path}/{index}").version().partitions)
        for index in (0, 1)
    ] == [2, 2]


def test_late_message_updates_window_and_batch_replay_is_idempotent(topic, table):
    job = windows.HOURLY_RIDES
    publish_messages(topic, "08:10", "20:00")
    job.drain(topic, table)
    publish_messages(topic, "08:59:59.999")
    assert hours(job.drain(topic, table)) == {8: 2, 20: 1}
    # Simulate a crash after the table write but before the batch is committed to the checkpoint.
    for commit_file in Path(table.root).glob("checkpoints/*/commits/*1*"):
        commit_file.unlink()
    version = table.version()
    replay_query = job.start(topic, table)
    replay_query.awaitTermination()
    assert replay_query.lastProgress.batchId == 1 and table.version() == version


def test_resumed_job_reads_only_new_messages_and_full_refresh_reads_all(topic, table):
    def run_and_count_input_rows(**options) -> int:
        query = windows.HOURLY_RIDES.start(topic, table, **options)
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    publish_messages(topic, "08:10", "08:20")
    assert run_and_count_input_rows() == 2
    publish_messages(topic, "08:30")
    assert [
        run_and_count_input_rows(),
        run_and_count_input_rows(),
        run_and_count_input_rows(full_refresh=True),
    ] == [1, 0, 3]
    assert hours(windows.HOURLY_RIDES.results(table)) == {8: 3}


def test_missing_checkpoint_requires_full_refresh(spark, topic, table, tmp_path):
    publish_messages(topic, "08:10")
    windows.HOURLY_RIDES.drain(topic, table)
    shutil.copytree(
        table.root, tmp_path / "restored", ignore=shutil.ignore_patterns("checkpoints")
    )
    restored_table = VersionedTable(spark, tmp_path / "restored")
    publish_messages(topic, "08:20")
    with pytest.raises(UsageError, match="full refresh"):
        windows.HOURLY_RIDES.drain(topic, restored_table)
    assert hours(
        windows.HOURLY_RIDES.drain(topic, restored_table, full_refresh=True)
    ) == {8: 2}


def test_backlog_can_be_drained_in_multiple_batches(spark, topic, table):
    for time in ("08:10", "09:10", "08:20"):
        publish_messages(topic, time)
    assert (
        hours(
            windows.HOURLY_RIDES.drain(
                resolve_topic(spark, f"{topic.folder}?maxFilesPerTrigger=1"), table
            )
        )[8]
        == 2
    )
    assert table.version().notes["batch"] == 2


def test_version_retention_bounds_table_size_over_fifty_batches(
    spark, schema, tmp_path
):
    table = VersionedTable(spark, tmp_path / "results", f"{schema}.tips")
    archive_path = f"{tmp_path}/archive.parquet"
    messages = [
        {"msg_offset": offset, "payload": payload(f"{offset % 5:02d}:10")}
        for offset in range(50)
    ]
    create_raw_df(spark, "green_messages", messages).write.option(
        "maxRecordsPerFile", 1
    ).parquet(archive_path)
    source = resolve_topic(spark, f"{archive_path}?maxFilesPerTrigger=1")
    windows.HOURLY_TIPS.start(
        source, table, RunOptions(keep_versions=3)
    ).awaitTermination()
    assert table.version().notes["batch"] == 49
    assert hours(spark.sql(f"SELECT * FROM {schema}.tips")) == dict.fromkeys(
        range(5), 10
    )
    assert sum(count_rows_per_file(table.root).values()) == 3 * 5
    assert (
        spark.sql(f"SHOW PARTITIONS {schema}.tips_files").count()
        == len(list(tmp_path.glob("results/data/*")))
        == 3
    )


@pytest.mark.parametrize(("step", "batches"), [(1, 4), (-1, 1)])
def test_ordered_job_splits_archive_into_batches_only_if_files_are_ordered(
    spark, awkward_dir, table, tmp_path, monkeypatch, step, batches
):
    monkeypatch.setitem(BATCH_LIMIT_OPTIONS, "maxBytesPerTrigger", "1")
    for batch_df in split_by_offset(
        read_raw_table(spark, awkward_dir, streams.RIDE_ARCHIVE), 4
    )[::step]:
        batch_df.write.parquet(f"{tmp_path}/archive.parquet", "append")
    closed_windows_df = lateness.CLOSED_HOURLY_RIDES.drain(
        resolve_topic(spark, f"{tmp_path}/archive.parquet"), table
    )
    assert_rows_equal(
        closed_windows_df.drop("window_end"),
        run_sql(streams_sql.STREAM_WATERMARK_CLOSED_WINDOWS, awkward_dir).fetchall(),
    )
    assert table.version().notes["batch"] == batches - 1


def test_processing_time_trigger_consumes_messages_as_they_arrive(topic, table):
    query = windows.HOURLY_RIDES.start(
        topic, table, RunOptions(every=timedelta(milliseconds=100))
    )
    try:
        for count in (1, 2):
            publish_messages(topic, "08:10")
            query.processAllAvailable()
            query.processAllAvailable()
            assert hours(windows.HOURLY_RIDES.results(table)) == {8: count}
    finally:
        query.stop()


def test_late_message_merges_sessions_across_midnight(topic, table):
    job = windows.PICKUP_SESSIONS
    before_midnight = f"{DAY}23:53"
    after_midnight = "2025-11-16T00:03"
    publish_messages(topic, before_midnight, after_midnight, "12:00")
    assert job.drain(topic, table).count() == 3
    publish_messages(topic, "23:58")
    expected = [
        (at(f"{DAY}12:00"), at(f"{DAY}12:05"), 1, 1),
        (at(before_midnight), at("2025-11-16T00:08"), 1, 3),
    ]
    assert_rows_equal(job.drain(topic, table), expected)


def test_closed_windows_are_immutable_and_dropped_messages_are_counted(topic, table):
    job = lateness.CLOSED_HOURLY_RIDES
    publish_messages(topic, "08:30", "09:00:04.999")
    assert hours(job.drain(topic, table)) == {}
    publish_messages(topic, "08:40", "09:00:05", "08:50")
    assert hours(job.drain(topic, table)) == {8: 2}
    publish_messages(topic, "08:55", "10:00:05")
    assert hours(job.drain(topic, table)) == {8: 2, 9: 2}
    assert hours(job.dropped(table)) == {8: 2}


def test_ordered_job_rejects_out_of_order_offsets(spark, topic, table):
    def append_and_drain(offset: int) -> None:
        message = {
            "msg_offset": offset,
            "received_at": at(f"{DAY}08:00"),
            "payload": payload("08:00"),
        }
        topic.append(create_raw_df(spark, "ride_messages", [message]))
        lateness.RIDE_LATENESS.drain(topic, table)

    append_and_drain(5)
    with pytest.raises(StreamingQueryException, match="offset 4 arrived after 5"):
        append_and_drain(4)


def test_consumers_track_offsets_independently(spark, schema, topic, tmp_path):
    def consume(starting_offsets: str) -> list[float]:
        table_name = f"{schema}.from_{starting_offsets}"
        append_to_table(
            [(topic, ride_rows)],
            table_name,
            f"{tmp_path}/{starting_offsets}",
            RunOptions(starting_offsets),
        ).awaitTermination()
        return read_amounts(spark, table_name)

    publish_messages(topic, "08:00", amount=1.0)
    assert (consume("latest"), consume("earliest")) == ([], [1.0])
    publish_messages(topic)
    publish_messages(topic, "07:00", amount=2.0)
    for _ in range(2):
        assert (consume("latest"), consume("earliest")) == ([2.0], [1.0, 2.0])
    assert_rows_equal(topic.read().select("msg_offset"), [(0,), (1,)])


def test_failed_expectation_stops_stream_before_batch_commit(
    spark, schema, topic, tmp_path
):
    expectations = [
        Expectation("paid", "total_amount != 0", "drop"),
        Expectation("plausible", "total_amount < 99", "fail"),
    ]
    source = (topic, lambda messages_df: enforce(ride_rows(messages_df), expectations))
    table_name = f"{schema}.rides"

    def publish_and_ingest(*amounts: float):
        for amount in amounts:
            publish_messages(topic, "08:00", amount=amount)
        query = append_to_table([source], table_name, f"{tmp_path}/checkpoint")
        query.awaitTermination()
        return query.lastProgress.observedMetrics["expectations"].asDict()

    assert publish_and_ingest(0.0, 1.0) == {"paid": 1, "plausible": 0}
    with pytest.raises(StreamingQueryException, match="expectation plausible failed"):
        publish_and_ingest(2.0, 100.0)
    assert read_amounts(spark, table_name) == [1.0]


def test_native_watermark_emits_each_window_once_and_drops_late_data(
    spark, schema, topic, tmp_path
):
    source = (topic, partial(watermarked_windows, windows.HOURLY_RIDES))
    table_name = f"{schema}.hours"
    for times, expected_dropped in (
        (["08:10", "09:00:05"], 0),
        (["09:10"], 0),
        (["08:20", "10:00:05"], 1),
    ):
        publish_messages(topic, *times)
        assert (
            await_completion(
                append_to_table([source], table_name, f"{tmp_path}/checkpoint")
            )
            == expected_dropped
        )
    assert hours(spark.table(table_name)) == {8: 1, 9: 2}


def test_native_watermark_finalizes_sliding_windows_from_panes(
    spark, schema, topic, tmp_path
):
    source = (topic, partial(watermarked_windows, windows.HOPPING_PICKUPS))
    table_name = f"{schema}.hopping"
    publish_messages(topic, "08:10:30", "08:12", "08:14:05")
    await_completion(append_to_table([source], table_name, f"{tmp_path}/checkpoint"))
    assert_rows_equal(
        spark.table(table_name).selectExpr("minute(window_end)", "num_trips"),
        [(11, 1), (12, 1), (13, 2), (14, 2)],
    )


def test_native_session_window_extends_at_exact_gap_boundary(
    spark, schema, topic, tmp_path
):
    assert all(spark.conf.get(key) == value for key, value in STREAM_SETTINGS.items())
    source = (topic, partial(watermarked_sessions, windows.PICKUP_SESSIONS))
    table_name = f"{schema}.sessions"
    for times in (["08:00"], ["08:05", "08:10:01", "09:00"]):
        publish_messages(topic, *times)
        append_to_table(
            [source], table_name, f"{tmp_path}/checkpoint"
        ).awaitTermination()
    expected = [(at(f"{DAY}08:10"), 2), (at(f"{DAY}08:15:01"), 1)]
    assert_rows_equal(
        spark.table(table_name).select("session_end", "num_trips"), expected
    )


def test_kafka_topic_builds_connector_options_and_converts_records_to_messages(spark):
    kafka_topic = resolve_topic(
        spark, "kafka://one:9092,two:9092/rides?maxOffsetsPerTrigger=10"
    )
    expected = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "maxOffsetsPerTrigger": "10",
        "subscribe": "rides",
    }
    assert kafka_topic.options(subscribe=kafka_topic.name) == expected
    records_df = spark.range(2).selectExpr(
        "int(id) AS partition",
        "3L AS offset",
        "TIMESTAMP '2025-11-15 08:00' AS timestamp",
        "binary('é') AS value",
    )
    assert_rows_equal(
        KafkaTopic.as_messages(records_df),
        [(offset, at(f"{DAY}08:00"), "é") for offset in (3, 2**48 + 3)],
    )
    assert (
        KafkaTopic.as_messages(records_df.filter("partition = 0"), ordered=True)
        .first()
        .msg_offset
        == 3
    )
    with pytest.raises(Exception, match="one partition"):
        KafkaTopic.as_messages(records_df, ordered=True).collect()
