"""Tests for warehouse transformations and incremental fact table loads, using small sample datasets."""

from __future__ import annotations

import re
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from farebox.errors import SchemaMismatchError
from farebox.operators import checks
from farebox.operators.lookup import broadcast_if_few
from farebox.schemas import GREEN, YELLOW
from farebox.session import configured
from farebox.sinks.versioned import VersionedTable
from farebox.warehouse import marts, trips
from farebox.warehouse.incremental import (
    IGNORED_ROWS,
    MISSED_TRIPS,
    refresh_facts,
    update_facts,
)
from tests.comparing import assert_rows_equal, get_explain_output, count_rows_per_file
from tests.made_up import (
    at,
    inject_failure_where,
    create_raw_df,
    create_df,
    yellow_trip,
)


@pytest.fixture
def zones(spark):
    rows = [
        {"locationid": location_id, "zone": name}
        for location_id, name in enumerate(["Quay", "Quay", None], start=1)
    ]
    return marts.build_zone_dimension(create_raw_df(spark, "taxi_zone_lookup", rows))


@pytest.fixture
def payment_types(spark):
    return create_raw_df(
        spark,
        "payment_type_lookup",
        [{"payment_type": 0, "description": "Not recorded"}],
    )


@pytest.fixture
def update(spark, tmp_path, zones, payment_types):
    """Provide a function that loads yellow trips into the test's fact table and returns the table."""
    table = VersionedTable(spark, tmp_path / "facts")

    def run_update(raw_df, **options):
        update_facts(table, {YELLOW: raw_df}, zones, payment_types, **options)
        return table

    return run_update


def test_deduplication_keeps_earliest_dropoff(spark, payment_types):
    duplicate_rows = [
        yellow_trip(
            tpep_dropoff_datetime=dropoff and at(f"2024-02-01T{dropoff}"),
            total_amount=amount,
        )
        for dropoff, amount in [
            (None, 1.0),
            ("08:20", 2.0),
            ("08:10", 3.0),
            ("08:10", -3.0),
        ]
    ]
    green_row = {
        "vendorid": 1,
        "pulocationid": 1,
        "lpep_pickup_datetime": at("2024-02-01T08:00"),
        "payment_type": 9,
    }
    raw_dfs = {
        YELLOW: create_raw_df(spark, YELLOW.table, duplicate_rows),
        GREEN: create_raw_df(spark, GREEN.table, [green_row]),
    }
    trips_df = trips.build_enriched_trips(raw_dfs, payment_types)
    actual_df = trips_df.select(
        "service_type",
        "total_amount",
        "trip_type",
        "ehail_fee",
        "payment_type_description",
    )
    assert_rows_equal(
        actual_df,
        [
            ("Yellow", Decimal(-3), 1, Decimal(0), "Not recorded"),
            ("Green", None, None, None, "Unknown"),
        ],
    )
    assert trips_df.select("trip_id").distinct().count() == 2


def test_revenue_mart_groups_locations_with_same_or_missing_zone_name(
    spark, zones, payment_types
):
    raw_df = create_raw_df(
        spark,
        YELLOW.table,
        [yellow_trip(pulocationid=location_id) for location_id in (1, 2, 3, 99, None)],
    )
    mart_df = marts.build_monthly_zone_revenue(
        marts.build_trip_facts(
            trips.build_enriched_trips({YELLOW: raw_df}, payment_types), zones
        )
    )
    actual_df = mart_df.select(
        "pickup_zone", "total_monthly_trips", "revenue_monthly_total_amount"
    )
    assert_rows_equal(
        actual_df, [("Quay", 2, Decimal(20)), ("Unknown Zone", 3, Decimal(30))]
    )


def test_fact_schema_mismatch_fails_before_write(spark, zones, payment_types, tmp_path):
    raw_dfs = {YELLOW: create_raw_df(spark, YELLOW.table, [yellow_trip()])}
    table = VersionedTable(spark, tmp_path / "facts")
    with pytest.raises(SchemaMismatchError, match="pickup_borough is int, not string"):
        update_facts(
            table, raw_dfs, zones.withColumn("borough", F.lit(1)), payment_types
        )
    assert not (tmp_path / "facts").exists()


def test_update_appends_newer_trips_and_evolves_schema_idempotently(spark, update):
    initial_version = update(
        create_raw_df(
            spark, YELLOW.table, [yellow_trip("2024-01-05"), yellow_trip("2024-02-10")]
        )
    ).version()
    pickups = ["2024-02-09", "2024-02-10", "2024-02-10T00:00:00.000001", None]
    batch_df = create_raw_df(
        spark,
        "yellow_updates",
        [yellow_trip(pickup, airport_fee=1.0) for pickup in pickups],
    )
    with pytest.raises(Exception, match="made-up failure"):
        update(inject_failure_where(batch_df.repartition(2), "airport_fee > 0"))
    for ignored_count in (3, 4):
        table = update(batch_df)
        assert table.version().notes[IGNORED_ROWS] == ignored_count
        expected = [
            (at("2024-01-05"), None),
            (at("2024-02-10"), None),
            (at(pickups[2]), Decimal(1)),
        ]
        assert_rows_equal(
            table.read().select("pickup_datetime", "airport_fee"), expected
        )
    assert all(
        table.version().folders[month][:1] == folders
        for month, folders in initial_version.folders.items()
    )


def test_lookback_upserts_late_and_corrected_trips(spark, update):
    update(
        create_raw_df(
            spark, YELLOW.table, [yellow_trip("2024-02-01"), yellow_trip("2024-02-10")]
        )
    )
    batch_rows = [
        yellow_trip(pickup, total_amount=20.0)
        for pickup in ("2024-02-01", "2024-02-09", "2024-02-10")
    ]
    table = update(
        create_raw_df(spark, YELLOW.table, batch_rows), lookback=timedelta(days=2)
    )
    expected = [(1, Decimal(10)), (9, Decimal(20)), (10, Decimal(20))]
    assert_rows_equal(
        table.read().select(F.day("pickup_datetime"), "total_amount"), expected
    )


def test_future_dated_pickup_does_not_block_later_batches(spark, update):
    for pickups in (
        ["2025-11-30"],
        ["2025-12-31", "2041-06-01"],
        ["2025-12-01", "2025-12-30", "2026-01-15"],
    ):
        batch_df = create_raw_df(spark, YELLOW.table, [*map(yellow_trip, pickups)])
        table = update(batch_df, lookback=timedelta(days=7), as_of=at("2026-02-01"))
    assert table.read().count() == 5 and table.version().notes[IGNORED_ROWS] == 1


def test_update_accepts_batch_missing_an_added_column(spark, update):
    update(
        create_raw_df(
            spark, "yellow_updates", [yellow_trip("2024-02-01", airport_fee=1.0)]
        )
    )
    table = update(create_raw_df(spark, YELLOW.table, [yellow_trip("2024-02-02")]))
    assert_rows_equal(
        table.read().select(F.day("pickup_datetime"), "airport_fee"),
        [(1, Decimal(1)), (2, None)],
    )


def test_month_partitioned_write_uses_one_shuffle_and_few_files(
    spark, zones, payment_types, tmp_path
):
    plans = []

    class PlanCapturingTable(VersionedTable):
        def overwrite(self, df, partition_by):
            plans.append(get_explain_output(df, "simple"))
            return super().overwrite(df, partition_by)

    pickups = [
        f"2024-{month:02d}-{day:02d}" for month in range(1, 13) for day in range(1, 21)
    ]
    raw_df = create_raw_df(spark, YELLOW.table, [*map(yellow_trip, pickups * 2)])
    table = PlanCapturingTable(spark, tmp_path / "facts")
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        update_facts(
            table, {YELLOW: raw_df}, F.broadcast(zones), F.broadcast(payment_types)
        )
    assert re.findall(r"Exchange (\w+)partitioning", *plans) == ["range"]
    assert_rows_equal(
        table.read().select("pickup_datetime"), [(at(pickup),) for pickup in pickups]
    )
    assert 12 <= len(count_rows_per_file(tmp_path / "facts")) < 12 + 8


def test_skewed_hours_are_deduplicated_before_shuffle(
    spark, payment_types, monkeypatch
):
    monkeypatch.setattr(trips, "CROWDED_HOUR_ROWS", 3)
    counts_by_pickup = {
        "2024-02-01T08:00": 5,
        "2024-02-01T08:30": 1,
        "2024-02-01T09:00": 2,
        None: 4,
    }
    rows = [
        yellow_trip(pickup, total_amount=9.0 - i)
        for pickup, count in counts_by_pickup.items()
        for i in range(count)
    ]
    raw_df = create_raw_df(spark, YELLOW.table, rows)
    assert [
        split_df.count()
        for split_df in trips.repartition_by_pickup_range(raw_df, YELLOW)
    ] == [2, 10]
    trips_df = trips.build_enriched_trips(
        {YELLOW: raw_df.repartition(2)}, payment_types
    )
    plan = get_explain_output(trips_df, "simple")
    assert re.search(
        r"Exchange hashpartitioning\(tpep_pickup_datetime.*\n.*WindowGroupLimit .* 1, Partial",
        plan,
    )
    expected = [
        (pickup and at(pickup), Decimal(10 - count))
        for pickup, count in counts_by_pickup.items()
    ]
    assert_rows_equal(trips_df.select("pickup_datetime", "total_amount"), expected)


def test_existing_trips_with_null_key_columns_are_not_reported_as_missed(
    spark, zones, payment_types, tmp_path
):
    table = VersionedTable(spark, tmp_path / "facts")
    initial_rows = [
        yellow_trip("2024-02-10"),
        yellow_trip(None),
        yellow_trip("2024-02-01", pulocationid=None),
    ]
    late_rows = [
        yellow_trip("2024-02-01", pulocationid=0),
        yellow_trip(None, vendorid=7),
        yellow_trip("1970-01-01"),
    ]
    for rows in (initial_rows, [*initial_rows, *late_rows, yellow_trip("2024-03-01")]):
        trips_df = trips.build_enriched_trips(
            {YELLOW: create_raw_df(spark, YELLOW.table, rows)}, payment_types
        )
        refresh_facts(table, marts.build_trip_facts(trips_df, zones))
    assert table.version().notes[MISSED_TRIPS] == 3 and table.read().count() == 4


@pytest.mark.parametrize("few", [0, 100])
def test_uniqueness_check_ignores_hash_collisions(spark, monkeypatch, few):
    monkeypatch.setattr(
        checks, "broadcast_if_few", lambda df: broadcast_if_few(df, few)
    )
    # Spark's hash functions skip nulls, so the first two keys collide.
    pairs_df = create_df(
        spark,
        "a long, b long",
        [(1, None), (None, 1), (2, 3), (2, 3), (None, None), (None, None), (4, 5)],
    )
    results_df = checks.run_checks(
        spark, {"pairs": pairs_df}, {"pairs": checks.TableChecks(unique=["a", "b"])}
    )
    assert_rows_equal(results_df, [("pairs", "unique", "a, b", 4, False)])
