"""Tests for the generic operators, using synthetic data and brute-force reference implementations."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from farebox.operators.dedup import deduplicate_by_key
from farebox.operators.documents import with_parsed_json
from farebox.operators.lookup import broadcast_if_few, broadcast_if_small, join_lookup
from farebox.operators.merge import add_up, join_on_keys
from farebox.operators.partitioning import rebalance_after_scan
from farebox.operators.ranking import top
from farebox.operators.running import with_preceding_max
from farebox.operators.type_detection import (
    detect_types,
    infer_file_schemas,
    cast_to_detected_types,
)
from farebox.operators.union import union_by_name, union_on_common_columns
from farebox.operators.windows import sessions, aggregate_by_window
from farebox.schemas import INT, make_schema
from tests.comparing import assert_rows_equal, get_explain_output
from tests.made_up import EPOCH, NOT_JSON_OBJECTS, at, create_df

MINUTE = timedelta(minutes=1)


def nulls_last_key(values):
    return [(value is None, value) for value in values]


def largest_task_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("keep", [None, ["key", "a"], ["b"], ["key"]])
def test_deduplicate_by_key_keeps_first_row_in_sort_order(spark, keep):
    rng = Random(1)
    columns = ["key", "a", "order", "b"]
    rows = [
        (rng.choice([None, *range(20)]), *rng.choices([None, 1, 2], k=3))
        for _ in range(200)
    ]
    first_by_key = {}
    for row in sorted(rows, key=lambda row: nulls_last_key([row[2], row[1], row[3]])):
        first_by_key.setdefault(
            row[0],
            [value for name, value in zip(columns, row) if name in (keep or columns)],
        )
    df = create_df(spark, "key int, a int, order int, b int", rows).repartition(5)
    assert_rows_equal(
        deduplicate_by_key(df, ["key"], ["order"], keep), first_by_key.values()
    )


def test_with_parsed_json_accepts_only_a_single_valid_object(spark):
    # The malformed documents are synthetic.
    valid_cases = {
        '{"a": 1}': (1, None),
        " {}\n": (None, None),
        '{"a": [{"b": 9}], "b": 2}': (None, 2),
    }
    invalid_cases = dict.fromkeys(
        [*NOT_JSON_OBJECTS, '{"a": 1', '{"a": 1}x', '{"a": 1},{"a": 2}', '{"a": NaN}']
    )
    json_df = create_df(
        spark, "text string", [(text,) for text in valid_cases | invalid_cases]
    )
    assert (
        dict(
            with_parsed_json(
                json_df, "text", make_schema(a=INT, b=INT), "document"
            ).collect()
        )
        == valid_cases | invalid_cases
    )


def test_join_lookup_keeps_or_drops_unmatched_rows_by_join_type(spark):
    fact_df = create_df(spark, "id int", [(1,), (2,), (None,)])
    lookup_df = create_df(spark, "id int, text string", [(1, "one")])
    assert_rows_equal(
        join_lookup(fact_df, "id", lookup_df, "id", {"name": "text"}),
        [(1, "one"), (2, None), (None, None)],
    )
    assert_rows_equal(
        join_lookup(fact_df, "id", lookup_df, "id", {"name": "text"}, "inner"),
        [(1, "one")],
    )


def test_broadcast_if_small_requires_measured_size_within_limit(spark, tmp_path):
    spark.range(1000).write.parquet(str(tmp_path / "a lookup"))
    lookup_df = spark.read.parquet(str(tmp_path / "a lookup"))
    assert "strategy=broadcast" in get_explain_output(
        broadcast_if_small(lookup_df), "extended"
    )
    assert "strategy=broadcast" not in get_explain_output(
        broadcast_if_small(lookup_df, limit_bytes=100), "extended"
    )
    assert "strategy=broadcast" not in get_explain_output(
        broadcast_if_small(spark.range(10)), "extended"
    )


def test_broadcast_if_few_requires_row_count_within_limit(spark):
    small_df = broadcast_if_few(spark.range(5), limit=5)
    large_df = broadcast_if_few(spark.range(6), limit=5)
    assert [
        "strategy=broadcast" in get_explain_output(df, "extended")
        for df in (small_df, large_df)
    ] == [True, False]
    assert (small_df.count(), large_df.count()) == (5, 6)


def test_join_on_keys_is_null_safe(spark):
    existing_df = create_df(
        spark, "key int, value string", [(1, "old"), (2, "old"), (None, "old")]
    )
    incoming_df = create_df(
        spark, "key int, value string", [(2, None), (None, "new"), (3, "new")]
    )
    assert_rows_equal(
        join_on_keys(existing_df, incoming_df, ["key"], "left_anti"), [(1, "old")]
    )
    expected = [(2, None, True), (None, "new", True), (3, "new", False)]
    assert_rows_equal(join_on_keys(incoming_df, existing_df, ["key"], "left"), expected)


def test_add_up_merges_partial_aggregates_and_preserves_null_totals(spark):
    ddl = "key int, total bigint, peak int"
    existing_df = create_df(spark, ddl, [(1, 2, 9), (None, None, 1)])
    incoming_df = create_df(spark, ddl, [(1, 3, 4), (None, None, 2), (5, 1, 1)])
    assert_rows_equal(
        add_up(existing_df, incoming_df, ["key"], ["peak"]),
        [(1, 5, 9), (None, None, 2), (5, 1, 1)],
    )


def test_top_ranks_top_n_rows_without_full_sort(spark):
    top_df = top(spark.range(1000, numPartitions=4), [F.desc("id")], 2)
    assert_rows_equal(top_df, [(999, 1), (998, 2)])
    assert "TakeOrderedAndProject" in get_explain_output(top_df)


def test_union_matches_common_columns_by_name(spark):
    first_df = create_df(spark, "a int, own int, b int", [(1, 0, 2)])
    second_df = create_df(spark, "B int, a int", [(4, 3)])
    unioned_df = union_on_common_columns(
        {"first": first_df, "second": second_df}, "source"
    )
    assert unioned_df.columns == ["a", "b", "source"]
    assert_rows_equal(unioned_df, [(1, 2, "first"), (3, 4, "second")])
    with pytest.raises(ValueError, match="nothing"):
        union_by_name([])


@pytest.mark.parametrize(
    ("count", "initial"), [(300, None), (300, 500), (1, None), (0, 7)]
)
def test_with_preceding_max_matches_sequential_reference(spark, count, initial):
    rng = Random(2)
    # Use two distant position ranges, with values large enough that adjacent positions are equal as doubles.
    positions = [*range(-count // 2, 0), *range(2**60, 2**60 + count // 2)]
    values = [rng.choice([None, rng.randint(0, 4 * index)]) for index in range(count)]
    rows = list(zip(positions, values))
    expected, running_max = [], initial
    for position, value in rows:
        expected.append((position, value, running_max))
        running_max = max(
            (candidate for candidate in (running_max, value) if candidate is not None),
            default=None,
        )
    df = create_df(spark, "position bigint, value bigint", rng.sample(rows, len(rows)))
    result_df, final_max = with_preceding_max(
        df, "position", "value", "earlier", initial
    )
    assert_rows_equal(result_df, expected)
    assert final_max == running_max


@pytest.mark.parametrize("slide", [5 * MINUTE, MINUTE])
def test_windows_are_start_inclusive_and_end_exclusive(spark, slide):
    times = [
        at(text)
        for text in (
            "1969-12-31T23:59:59",
            "2024-03-10T02:00",
            "2024-03-10T02:04:59.999999",
        )
    ]
    times.append(at("2024-03-10T02:05"))
    latest_starts = [time - (time - EPOCH) % slide for time in times]
    counts_by_start = Counter(
        start - step * slide
        for start in latest_starts
        for step in range(5 * MINUTE // slide)
    )
    events_df = create_df(
        spark, "time timestamp_ntz", [(time,) for time in [*times, None]]
    )
    expected = [
        (start, start + 5 * MINUTE, count) for start, count in counts_by_start.items()
    ]
    assert_rows_equal(
        aggregate_by_window(events_df, "time", 5 * MINUTE, slide=slide), expected
    )


def test_sessions_match_sequential_reference(spark):
    rng = Random(3)
    gap = 5 * MINUTE
    microsecond = timedelta(microseconds=1)
    # One key has a single three-day session; the other keys have events clustered around midnight.
    events = [(0, at("1969-12-30T23:00") + step * gap) for step in range(900)]
    for _ in range(900):
        midnight = at("2024-03-01") + timedelta(days=rng.randrange(40))
        time = midnight + rng.randint(-3, 3) * gap + rng.randint(-1, 1) * microsecond
        events.append((rng.choice([None, 1, 2, 3, 4]), time))
    expected, latest_sessions = [], {}
    for key, time in sorted(events, key=lambda event: event[1]):
        if key not in latest_sessions or time > latest_sessions[key][1]:
            latest_sessions[key] = [time, None, key, 0]
            expected.append(latest_sessions[key])
        latest_sessions[key][1] = time + gap
        latest_sessions[key][3] += 1
    events_df = create_df(spark, "key int, time timestamp_ntz", [*events, (1, None)])
    assert_rows_equal(sessions(events_df, "time", gap, ["key"]), expected)


def test_detect_types_uses_95_percent_threshold(spark):
    columns = {
        "whole": ["1.0"] * 19 + ["x"],
        "fraction": ["1"] * 19 + [".5"],
        "too dirty": ["1"] * 18 + ["x", "x"],
        "a.time": ["2021-01-01 00:00:00"] + [None] * 19,
        "blank": [None] * 20,
    }
    raw_df = create_df(
        spark, ", ".join(f"`{name}` string" for name in columns), zip(*columns.values())
    )
    types = detect_types(raw_df)
    assert list(types.values()) == ["bigint", "double", "string", "timestamp", "string"]
    assert tuple(cast_to_detected_types(raw_df, types).collect()[-1]) == (
        None,
        0.5,
        "x",
        None,
        None,
    )


def test_infer_file_schemas_samples_only_leading_lines(spark):
    lines = ["Id,Fare,Note", "1,2,", "Id,Fare,Note", "short", "2,.5,", "x,x,x"]
    lines_df = create_df(
        spark, "line_no bigint, line string", enumerate(lines, 1)
    ).withColumn("file_name", F.lit("f"))
    expected = [
        ("f", 1, "Id", "bigint", 2, 0),
        ("f", 2, "Fare", "double", 2, 0),
        ("f", 3, "Note", "string", 2, 2),
    ]
    assert_rows_equal(infer_file_schemas(lines_df, sample_lines=4), expected)


def test_rebalance_splits_skewed_partition_of_duplicates_but_not_small_partitions(
    spark,
):
    range_df = spark.range(400_000, numPartitions=16)
    skewed_df = range_df.selectExpr(
        "if(id % 5 = 0, id div 5000, -1) AS day", "if(day < 0, 0, id) AS id"
    )
    balanced_df = rebalance_after_scan(skewed_df, ["day"]).persist()
    assert balanced_df.exceptAll(skewed_df).isEmpty() and balanced_df.count() == 400_000
    assert largest_task_share(balanced_df) < 0.5
    task_counts_df = (
        balanced_df.withColumn("task", F.spark_partition_id())
        .groupBy("day")
        .agg(F.count_distinct("task"))
    )
    assert {count for day, count in task_counts_df.collect() if day >= 0} == {1}
    balanced_df.unpersist()


def test_rebalance_skips_shuffle_for_grouped_input(spark):
    df = spark.range(4000, numPartitions=4).selectExpr("id div 1000 AS day")
    assert "Exchange" not in get_explain_output(
        rebalance_after_scan(df, ["day"], grouped=True)
    )
    assert "Exchange" in get_explain_output(rebalance_after_scan(df, ["day"]))


def test_sliding_windows_aggregate_panes_before_expanding(spark):
    events_df = create_df(spark, "time timestamp_ntz", [(EPOCH,)])
    physical_plan = get_explain_output(
        aggregate_by_window(events_df, "time", 5 * MINUTE, slide=MINUTE), "simple"
    )
    assert "HashAggregate" in physical_plan.partition("Expand")[2]
