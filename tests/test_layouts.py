"""Tests for the layout jobs: on-disk file layout, partition pruning and scan costs."""

from __future__ import annotations

import pytest
from pyarrow import parquet

from farebox.jobs import layouts
from farebox.jobs.layouts import YELLOW_BY_DROPOFF_DAY, TimeLayout, TimeRange
from farebox.jobs.scan_costs import scan_costs
from farebox.plans import layouts as plans
from farebox.schemas import YELLOW
from tests.comparing import assert_rows_equal, count_rows_per_file, run_sql
from tests.made_up import at, create_raw_df, yellow_trip


def create_dropoff_df(spark, times, vendors=(1,)):
    dropoffs = [time and at(time) for time in times]
    trips = [
        yellow_trip(vendorid=vendor, tpep_dropoff_datetime=time)
        for vendor in vendors
        for time in dropoffs
    ]
    return create_raw_df(spark, YELLOW.table, trips)


def test_layout_partitions_by_day_and_sorts_files_by_vendor(spark, schema, tmp_path):
    trips = create_dropoff_df(
        spark,
        ["2024-03-01", "2024-03-01T23:59:59.999999", "2024-03-02", None],
        [7, 1, 4, 2, 1],
    )
    YELLOW_BY_DROPOFF_DAY.store(trips, f"{schema}.trips")
    rows_per_file = count_rows_per_file(tmp_path)
    assert (
        len({file.parent for file in rows_per_file}) == 3
        and sum(rows_per_file.values()) == 20
    )
    for file in rows_per_file:
        vendors = parquet.ParquetFile(file).read(["vendorid"]).column(0).to_pylist()
        assert vendors == sorted(vendors)


@pytest.mark.parametrize("grain", ["day", "month"])
def test_time_range_filter_prunes_partitions(spark, schema, tmp_path, grain):
    layout = TimeLayout(YELLOW.dropoff, "period", grain)
    in_range = ["2024-03-01T00:00:01", "2024-03-31T23:59:59"]
    partitioned_df = layout.store(
        create_dropoff_df(
            spark, [*in_range, "2024-02-29", "2024-03-01", "2024-04-01", None]
        ),
        f"{schema}.t",
    )
    # Corrupt the other partitions so that the query fails if it reads any of them.
    for file in count_rows_per_file(tmp_path):
        if "period=2024-03" not in str(file):
            file.write_bytes(bytes(file.stat().st_size))
    march_df = layout.during(
        partitioned_df, TimeRange.strictly_between(at("2024-03-01"), at("2024-04-01"))
    )
    assert_rows_equal(
        march_df.select(YELLOW.dropoff), [(at(time),) for time in in_range]
    )


def test_archive_messages_overwrites_only_affected_partitions(spark, schema):
    def archive(arrival_times: dict[int, str]):
        messages = [
            {"msg_offset": offset, "received_at": at(time)}
            for offset, time in arrival_times.items()
        ]
        return layouts.archive_messages(
            create_raw_df(spark, "ride_messages", messages), f"{schema}.archive"
        )

    archive({1: "2025-11-01T23:59:59", 2: "2025-11-02"})
    archived_df = archive({2: "2025-11-02", 3: "2025-11-02T10:00"})
    assert_rows_equal(
        archived_df.selectExpr("msg_offset", "day(ingestion_date)"),
        [(1, 1), (2, 2), (3, 2)],
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_repartition_writes_all_november_rows_to_four_files(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(
        "SELECT 4, count(*) FROM yellow_tripdata WHERE file_month = '2025-11'", data_dir
    ).fetchall()
    assert_rows_equal(
        plans.repartition_file_report(spark, data_dir).select(
            "file_count", "row_count"
        ),
        expected,
    )


def test_scan_costs_increase_without_partition_filter(spark, schema, tmp_path):
    def measure_scan_cost(layout: TimeLayout) -> tuple:
        metrics = scan_costs(
            spark, {"by_day": f"{schema}.trips"}, layout, plans.BENCHMARK_QUERIES[-1:]
        ).first()
        return metrics.answer, metrics.files_read, metrics.file_bytes

    YELLOW_BY_DROPOFF_DAY.store(
        create_dropoff_df(spark, ["2024-02-29", "2024-03-02", "2024-03-16"]),
        f"{schema}.trips",
    )
    file_sizes = [file.stat().st_size for file in count_rows_per_file(tmp_path)]
    assert measure_scan_cost(YELLOW_BY_DROPOFF_DAY) == (1, 1, file_sizes[1])
    assert measure_scan_cost(TimeLayout(YELLOW.dropoff, "no_such_partition")) == (
        1,
        3,
        sum(file_sizes),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_layouts_return_same_results_with_expected_scan_costs(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    costs = {
        (row.question, row.layout): row
        for row in plans.scan_cost_comparison(spark, data_dir).collect()
    }
    expected_sql = """
        SELECT count(*), count(DISTINCT pulocationid), count(DISTINCT pulocationid || '>' || dolocationid),
               count(*) FILTER (fare_amount = 0),
               count(DISTINCT vendorid) FILTER (dropoff > '2024-03-01' AND dropoff < '2024-03-15')
        FROM (SELECT *, tpep_dropoff_datetime AS dropoff FROM yellow_tripdata)
    """
    for layout in ("external", "native", "partitioned"):
        results = [costs[query.name, layout] for query in plans.BENCHMARK_QUERIES]
        assert [tuple(cost.answer for cost in results)] == run_sql(
            expected_sql, data_dir
        ).fetchall()
        assert [(cost.rows_read, cost.columns_read) for cost in results[:3]] == [
            (results[0].answer, n) for n in range(3)
        ]
    partitioned_cost, native_cost = (
        costs["vendors_in_two_weeks", layout] for layout in ("partitioned", "native")
    )
    assert (
        partitioned_cost.rows_read <= native_cost.rows_read
        and partitioned_cost.file_bytes <= native_cost.file_bytes
    )
