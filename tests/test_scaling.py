"""Tests for performance and correctness at cluster scale: query plans, shared storage and task retries."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from farebox.operators.partitioning import rebalance_after_scan
from farebox.plans import discover_plans
from farebox.session import configured
from farebox.sinks.versioned import VersionedTable
from farebox.workspace import SHARED_FOLDER_SETTING, Workspace, get_shared_folder
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    get_explain_output,
    get_reference_sql,
)

PLANS = discover_plans()

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes; they stay interpreted.
JIT_LIMIT = 8000


@pytest.mark.parametrize(
    ("name", "columns", "pushed"),
    [
        ("licensee_trips_scan", 5, "EqualTo(hvfhs_license_num,HV0003)"),
        ("short_trips_count", 2, "LessThanOrEqual(trip_distance,1.0)"),
        (
            "trips_on_day",
            1,
            "GreaterThanOrEqual(tpep_pickup_datetime,2025-11-15T00:00)",
        ),
        ("zone_totals_on_day", 3, "LessThan(lpep_pickup_datetime,2025-11-19T00:00)"),
        ("green_trips_in_month", 3, "LessThan(lpep_pickup_datetime,2019-11-01T00:00)"),
        ("dq_unique_trip_key", 3, "IsNotNull(vendorid)"),
        ("dq_accepted_values", 2, "Not(In(payment_type"),
        ("dq_unique_combination", 2, "IsNotNull(locationid)"),
        ("batch_pickup_sessions", 2, "IsNotNull(tpep_pickup_datetime)"),
    ],
)
def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, small_dir, name, columns, pushed
):
    physical_plan = get_explain_output(PLANS[name](spark, small_dir))
    assert (
        max(
            len(fields.split(","))
            for fields in re.findall("ReadSchema: struct<(.*)>", physical_plan)
        )
        == columns
    )
    assert pushed in "".join(re.findall("PushedFilters: .*", physical_plan))
    assert not re.search("Cartesian|NestedLoop|Python", physical_plan)


def test_trips_are_partially_deduplicated_before_shuffle(spark, small_dir):
    physical_plan = get_explain_output(
        PLANS["best_green_zones_of_year"](spark, small_dir), "simple"
    )
    assert re.search(
        r"Exchange hashpartitioning\(lpep_pickup_datetime.*\n.*WindowGroupLimit .* 1, Partial",
        physical_plan,
    )


def test_warehouse_build_scans_only_untested_model_for_row_counts(spark, small_dir):
    counts_df = PLANS["warehouse_build"](spark, small_dir)
    assert re.findall(
        r"(?m)^\(\d+\) Scan parquet .*\.(\w+)$", get_explain_output(counts_df)
    ) == ["int_trips_unioned"]
    assert_matches_sql(
        counts_df, get_reference_sql(PLANS["warehouse_build"]), small_dir
    )


def test_task_retries_do_not_lose_or_duplicate_written_rows(spark, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    df = spark.range(150_000, numPartitions=3).selectExpr(
        "id", "least(id % 6, 3) AS day"
    )
    balanced_df = rebalance_after_scan(
        df.mapInArrow(fail_on_first_attempt, df.schema), ["day"]
    )
    table = VersionedTable(spark, tmp_path)
    table.overwrite(balanced_df.mapInArrow(fail_on_first_attempt, df.schema), "day")
    assert_rows_equal(table.read(), df.collect())


def test_each_workspace_has_unique_path_under_shared_folder(spark):
    first_path, second_path = (Workspace(spark, "test").path("x") for _ in range(2))
    assert first_path != second_path and first_path.startswith(get_shared_folder(spark))


def test_shared_folder_setting_is_required_only_on_a_cluster():
    def create_stub_session(settings: dict, master: str = "yarn"):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert (
        get_shared_folder(
            create_stub_session({SHARED_FOLDER_SETTING: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(create_stub_session({}))
    assert get_shared_folder(create_stub_session({}, master="local[2]")).startswith(
        "file:"
    )


def test_configured_preserves_session_settings_and_reverts_on_exit(spark):
    settings = {"spark.sql.shuffle.partitions": "99", "spark.farebox.example": "on"}
    with configured(spark, settings):
        assert [spark.conf.get(name) for name in settings] == ["8", "on"]
    assert spark.conf.get("spark.farebox.example", None) is None
