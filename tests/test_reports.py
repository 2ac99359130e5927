"""Tests for reports against hand-computed results, covering ties, nulls and boundary timestamps."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from farebox.jobs import reports
from farebox.plans.quality import dq_unique_combination
from farebox.schemas import GREEN, YELLOW
from farebox.warehouse.marts import build_zone_dimension
from farebox.warehouse.trips import reconcile_row_counts
from tests.comparing import assert_rows_equal
from tests.made_up import at, create_raw_df, create_df, write_tables, yellow_trip

# Locations 1 and 2 share a zone name, 4 has a null name, and 9 is missing from the lookup.
ZONES = [
    {"locationid": location_id, "zone": name}
    for location_id, name in enumerate(["Quay", "Quay", "Hill", None], start=1)
]


@pytest.fixture
def zones(spark):
    return build_zone_dimension(create_raw_df(spark, "taxi_zone_lookup", ZONES))


@pytest.fixture
def trips(spark):
    """Return a factory that builds a yellow trips DataFrame from column names and rows, with ``pickup`` as a string."""
    return lambda columns, *rows: create_raw_df(
        spark,
        YELLOW.table,
        [yellow_trip(**dict(zip(columns.split(), row))) for row in rows],
    )


def test_pickup_time_filter_is_start_inclusive_and_end_exclusive(trips):
    times = [
        "2024-01-31T23:59:59.999999",
        "2024-02-01",
        "2024-02-01",
        "2024-02-01T23:59:59.999999",
        "2024-02-02",
        None,
    ]
    filtered_df = reports.filter_by_pickup_time(
        trips("pickup", *zip(times)), YELLOW, date(2024, 2, 1), date(2024, 2, 2)
    )
    assert_rows_equal(reports.trip_count(filtered_df), [(3,)])
    assert_rows_equal(reports.trip_count(trips("pickup")), [(0,)])


def test_zero_fares_are_grouped_by_file_year(trips):
    trips_df = trips(
        "file_month fare_amount",
        *(("2023-12", fare) for fare in (0.0, -0.0, None, 0.01)),
        ("2024-01", -1.0),
    )
    assert_rows_equal(
        reports.count_zero_fares_by_year(trips_df), [(2023, 4, 2), (2024, 1, 0)]
    )


def test_longest_trip_is_below_limit_and_breaks_ties_by_earliest_pickup(trips):
    rows = [
        ("2024-02-01", 100.0),
        (None, 99.9),
        ("2024-02-03", 99.9),
        ("2024-02-02", 99.9),
        ("2024-01-01", None),
    ]
    assert_rows_equal(
        reports.get_longest_distance_trip(
            trips("pickup trip_distance", *rows), YELLOW, 100
        ),
        [(at("2024-02-02"), 99.9)],
    )


def test_durations_ignore_dst_and_may_be_negative_or_null(trips):
    dropoff_by_pickup = {
        "2024-03-10T01:30": "2024-03-10T04:00",
        "2024-03-11": "2024-03-11T01:00",
        "2024-04-01T00:30": "2024-04-01",
    }
    trips_df = trips(
        "pickup tpep_dropoff_datetime",
        *((start, at(end)) for start, end in dropoff_by_pickup.items()),
        (None, None),
    )
    assert_rows_equal(
        reports.get_max_duration_by_file(trips_df, YELLOW),
        [("2024-03", 2.5), ("2024-04", -0.5), ("2024-02", None)],
    )


def test_zone_totals_round_to_cents_and_break_ties_by_name(trips, zones):
    trips_df = trips(
        "pulocationid total_amount",
        (1, 0.1),
        (2, 0.2),
        (3, 0.3),
        (4, None),
        (9, 50.0),
        (None, 50.0),
    )
    assert_rows_equal(
        reports.rank_zones_by_total(trips_df, zones),
        [("Hill", 0.3, 1), ("Quay", 0.3, 2), (None, None, 3)],
    )


def test_tip_ranking_includes_all_locations_in_pickup_zone(trips, zones):
    routes = [
        (1, 3, 2.0),
        (2, 3, 5.0),
        (1, 2, 5.0),
        (1, 1, None),
        (1, 4, 5.0),
        (1, 9, 70.0),
        (3, 3, 80.0),
    ]
    ranked_df = reports.rank_destinations_by_tip(
        trips("pulocationid dolocationid tip_amount", *routes), zones, "Quay"
    )
    assert_rows_equal(ranked_df, [("Hill", 5.0, 1), ("Quay", 5.0, 2), (None, 5.0, 3)])


def test_pickups_without_zone_name_are_grouped_together(trips, zones):
    trips_df = trips("pulocationid", *zip([1, 2, 3, 3, 4, 9, None]))
    assert_rows_equal(
        reports.get_zones_with_fewest_pickups(trips_df, zones, 5),
        [("Hill", 2, 1), ("Quay", 2, 2), (None, 3, 3)],
    )
    assert_rows_equal(
        reports.get_zones_with_fewest_pickups(trips_df, zones, 1), [("Hill", 2, 1)]
    )


def test_top_zones_by_revenue_deduplicates_trips_and_excludes_null_vendors(
    trips, zones
):
    rows = [
        (1, 1, 4.0),
        (1, 1, 4.0),
        (1, 2, 3.00005),
        (None, 3, 90.0),
        (1, 3, None),
        (1, 4, 7.0),
        (1, 9, 0.0001),
    ]
    top_zones_df = reports.get_top_zones_by_revenue(
        trips("vendorid pulocationid total_amount", *rows), YELLOW, zones, 5
    )
    assert_rows_equal(
        top_zones_df,
        [
            ("Quay", Decimal("7.0001"), 1),
            ("Unknown Zone", Decimal("7.0001"), 2),
            ("Hill", None, 3),
        ],
    )


def test_raw_row_counts_roll_up_to_year_service_and_grand_total(spark, trips):
    yellow_df = trips("file_month", *zip(["2023-12", "2024-01", "2024-01", "2024-02"]))
    monthly_counts = [(2023, "2023-12", 1), (2024, "2024-01", 2), (2024, "2024-02", 1)]
    totals = [("year", "yellow", 2023, None, 1), ("year", "yellow", 2024, None, 3)]
    totals += [("service", "yellow", None, None, 4), ("all", None, None, None, 4)]
    result_df = reports.count_raw_rows(
        {YELLOW: yellow_df, GREEN: create_raw_df(spark, GREEN.table, [])}
    )
    assert_rows_equal(
        result_df, [*(("month", "yellow", *row) for row in monthly_counts), *totals]
    )


def test_trip_time_range_ignores_null_timestamps_but_counts_all_rows(spark):
    day1, day2, day3 = (at(f"2009-06-0{day}") for day in (1, 2, 3))
    ddl = "trip_pickup_date_time timestamp_ntz, trip_dropoff_date_time timestamp_ntz"
    trips_df = create_df(spark, ddl, [(day2, None), (day3, day1), (None, None)])
    assert_rows_equal(
        reports.get_trip_time_range(trips_df), [(3, day2, day3, day1, day1)]
    )


def test_payment_types_are_trimmed_and_case_sensitive(spark):
    payments_df = create_df(
        spark, "payment_type string", zip(["Credit", " Credit\t", "CREDIT", None, " "])
    )
    expected = [
        ("Credit", 2, 40.0, 60.0),
        ("CREDIT", 1, 20.0, 60.0),
        ("", 2, 40.0, 60.0),
    ]
    assert_rows_equal(reports.compute_payment_shares(payments_df), expected)


def test_tip_summary_treats_null_as_zero_and_negative_as_untipped(spark):
    tips_df = create_df(spark, "tip_amt double", zip([3.0, 8.0, -1.0, 0.0, None]))
    assert_rows_equal(reports.summarize_tips(tips_df), [(5, 10.0, 2, 40.0, 2.0, 5.0)])
    assert_rows_equal(
        reports.summarize_tips(tips_df.limit(0)), [(0, 0.0, 0, None, None, None)]
    )


def test_raw_row_counts_are_reconciled_by_month(trips):
    month_end = "2024-01-31T23:59:59.999999"
    rows = [
        *[(month_end, 1, None)] * 3,
        (month_end, 2, None),
        *[("2024-02-01", None, 1)] * 2,
        *[(None, 1, 1)] * 2,
    ]
    expected = [
        (date(2024, 1, 1), 4, 0, 2, 2),
        (date(2024, 2, 1), 2, 2, 0, 0),
        (None, 2, 0, 1, 1),
    ]
    assert_rows_equal(
        reconcile_row_counts(trips("pickup vendorid pulocationid", *rows), YELLOW),
        expected,
    )


def test_duplicate_or_missing_zone_names_violate_report_key_uniqueness(spark, tmp_path):
    rows = [
        yellow_trip("2024-02-29T23:59:59", pulocationid=location_id)
        for location_id in (1, 1, 2, 3, 3, 4, 9, None)
    ]
    tables = {
        YELLOW.table: [*rows, yellow_trip("2024-03-01")],
        "taxi_zone_lookup": ZONES,
    }
    expected = [
        ("Quay", date(2024, 2, 1), "yellow", 2),
        ("Unknown Zone", date(2024, 2, 1), "yellow", 3),
    ]
    assert_rows_equal(
        dq_unique_combination(spark, write_tables(tmp_path, tables)), expected
    )
