"""Tests for data quality checks, expectations and expectation-gated publishing."""

from __future__ import annotations

from datetime import timedelta

import pytest

from farebox.errors import CheckFailedError, SchemaMismatchError
from farebox.jobs import publishing
from farebox.operators import checks
from farebox.operators.expectations import Expectation, audit, enforce
from farebox.operators.lookup import broadcast_if_few
from farebox.schemas import INT, STRING, make_schema
from tests.comparing import assert_rows_equal
from tests.made_up import at, create_raw_df, create_df, yellow_trip


def test_run_checks_counts_failing_rows(spark):
    tables = {
        "trips": create_df(
            spark,
            "id int, kind string, zone int",
            [(1, "a", 1), (1, "z", 9), (2, None, None)],
        ),
        "zones": create_df(spark, "zone_id int", [(1,)]),
    }
    zone_fk = checks.Relationship(["zone"], "zones", "zone_id")
    table_checks = {
        "trips": checks.TableChecks(
            ["id", "kind"],
            unique=["id"],
            accepted={"kind": ["a"]},
            relationships=[zone_fk],
        ),
        "zones": checks.TableChecks(unique=["zone_id"]),
    }
    expected = [
        ("trips", "not_null", "id", 0, True),
        ("trips", "not_null", "kind", 1, False),
        ("trips", "accepted_values", "kind", 1, False),
        ("trips", "unique", "id", 2, False),
        ("trips", "relationships", "zone", 1, False),
        ("zones", "unique", "zone_id", 0, True),
    ]
    assert_rows_equal(checks.run_checks(spark, tables, table_checks), expected)


def test_row_level_and_uniqueness_checks_scan_table_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = create_df(
        spark, "id int, kind string", [(1, "a"), (2, "z"), (3, None), (None, None)]
    )
    trip_checks = checks.TableChecks(
        ["id", "kind"], unique=["id"], accepted={"kind": ["a"]}
    )
    results = checks.run_checks(
        spark, {"trips": df.mapInArrow(count_rows, df.schema)}, {"trips": trip_checks}
    )
    assert [row.failing_rows for row in results.collect()] == [1, 2, 1, 0]
    assert rows_read.value == 4


@pytest.mark.parametrize("few", [0, 100])
@pytest.mark.parametrize(
    ("rows", "failing"),
    [
        ([], [0, 0, 0, 0]),
        ([(-1, 1), (-2, 1), (0, 1)], [0, 0, 0, 0]),
        ([(None, None), (None, None), (1, 9), (1, 9), (1, 1), (2, None)], [2, 3, 2, 5]),
    ],
)
def test_failing_row_counts_are_independent_of_broadcast_threshold(
    spark, monkeypatch, rows, failing, few
):
    monkeypatch.setattr(
        checks, "broadcast_if_few", lambda df: broadcast_if_few(df, few)
    )
    trip_checks = checks.TableChecks(
        ["count", "kind"], unique=["count"], accepted={"kind": [1]}
    )
    results = checks.run_checks(
        spark,
        {"trips": create_df(spark, "count int, kind int", rows)},
        {"trips": trip_checks},
    )
    assert [row.failing_rows for row in results.collect()] == failing


@pytest.mark.parametrize("few", [0, 100])
@pytest.mark.parametrize("keys", [[], [None, None, 1, 1, 2]])
def test_sized_option_adds_row_counts_without_changing_results(
    spark, monkeypatch, keys, few
):
    monkeypatch.setattr(
        checks, "broadcast_if_few", lambda df: broadcast_if_few(df, few)
    )
    table_checks = {
        "keyed": checks.TableChecks(unique=["id"]),
        "filled": checks.TableChecks(not_null=["id"]),
    }
    tables = dict.fromkeys(
        table_checks, create_df(spark, "id int", [(key,) for key in keys])
    )
    results = checks.run_checks(spark, tables, table_checks, sized=True)
    assert_rows_equal(
        results.select("model", "checked_rows"),
        [(model, len(keys)) for model in table_checks],
    )
    assert_rows_equal(
        results.drop("checked_rows"),
        checks.run_checks(spark, tables, table_checks).collect(),
    )


def test_freshness_status_changes_only_when_threshold_is_exceeded(spark):
    latest = at("2024-03-09T12:00")
    day = timedelta(days=1)
    second = timedelta(seconds=1)
    df = create_df(spark, "time timestamp_ntz", [(latest,), (None,)])
    check_times = [
        latest + age for age in (-day, day, day + second, 2 * day, 2 * day + second)
    ]
    report = checks.check_freshness(df, "time", check_times, day, 2 * day).orderBy(
        "checked_at"
    )
    assert [row.status for row in report.collect()] == [
        "pass",
        "pass",
        "warn",
        "warn",
        "error",
    ]
    assert_rows_equal(
        checks.check_freshness(df.limit(0), "time", [latest], day, day),
        [(latest, None, None, "error")],
    )


def test_require_schema_reports_all_mismatches(spark):
    expected_schema = make_schema(a=INT, b=STRING)
    assert checks.require_schema(
        create_df(spark, "b string, a int", []), expected_schema
    ).columns == ["a", "b"]
    with pytest.raises(
        SchemaMismatchError,
        match="b is missing; c is not declared; a is bigint, not int",
    ):
        checks.require_schema(create_df(spark, "a bigint, c int", []), expected_schema)


@pytest.mark.parametrize(
    ("keys", "nullable"), [([1, 1], False), ([1, None], False), ([None, None], True)]
)
def test_require_unique_key_rejects_duplicate_or_null_keys(spark, keys, nullable):
    with pytest.raises(CheckFailedError, match="1 keys"):
        checks.require_unique_key(
            create_df(spark, "id int", [(key,) for key in keys]), ["id"], nullable
        )


def test_null_condition_violates_expectation(spark):
    df = create_df(spark, "a int, b int", [(1, 1), (None, 0), (1, None)])
    rules = [Expectation("has_a", "a > 0", "drop"), Expectation("has_b", "b > 0")]
    assert_rows_equal(
        audit(df, rules), [("has_a", "drop", 1, 0, 3, 2), ("has_b", "warn", 2, 1, 3, 2)]
    )
    assert_rows_equal(enforce(df, rules), [(1, 1), (1, None)])


def test_expectation_rejects_unknown_action():
    with pytest.raises(ValueError, match="ignore"):
        Expectation("rule", "true", "ignore")


def test_failed_expectation_leaves_published_table_unchanged(spark, schema):
    table = f"{schema}.trips"
    rules = publishing.YELLOW_FILE_EXPECTATIONS
    publishing.publish(
        create_raw_df(spark, "yellow_tripdata", [yellow_trip()]), rules, table
    )
    with pytest.raises(CheckFailedError, match="valid_dt failed for 1 rows"):
        publishing.publish(
            create_raw_df(spark, "yellow_tripdata", [yellow_trip(), yellow_trip(None)]),
            rules,
            table,
        )
    assert spark.table(table).count() == 1


def test_publish_updates_skips_failed_month_and_publishes_others(spark, schema):
    table = f"{schema}.trips"

    def publish(*trips):
        df = create_raw_df(spark, "yellow_tripdata", trips)
        rules = publishing.YELLOW_FILE_EXPECTATIONS
        return publishing.publish_updates(df, rules, table, "file_month")

    publish(yellow_trip(total_amount=1.0))
    counts = publish(
        yellow_trip(total_amount=2.0),
        yellow_trip(None),
        yellow_trip("2024-03-01", total_amount=3.0),
    )
    assert_rows_equal(
        spark.table(table).select("file_month", "total_amount"),
        [("2024-02", 1.0), ("2024-03", 3.0)],
    )
    statuses = publishing.summarize_updates(counts, spark.table(table), "file_month")
    assert_rows_equal(
        statuses, [("2024-02", 2, 1, "failed", 1), ("2024-03", 1, 0, "published", 1)]
    )
