"""Extracts, counts, rankings and the tip model over the raw trip tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.clock import (
    truncate_to_day,
    day_bounds,
    month_bounds,
    year_bounds,
)
from farebox.functions.dispatch import base_id, base_id_in_python
from farebox.functions.values import approx_distinct
from farebox.jobs import reports, tips
from farebox.schemas import GREEN, YELLOW, Service
from farebox.sources.tables import read_raw_table, read_raw_trips
from farebox.warehouse.marts import load_zone_dimension
from farebox.warehouse.trips import build_deduplicated_trips
from farebox.workspace import Workspace


def dispatch_base_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return FHVHV trips with a short dispatching base ID and timestamps truncated to dates."""
    return _with_base_id(spark, data_dir, base_id)


def dispatch_base_ids_python(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same result as ``dispatch_base_ids`` using a Python UDF."""
    return _with_base_id(spark, data_dir, base_id_in_python)


def licensee_trips_scan(
    spark: SparkSession, data_dir: str, *, licence: str = "HV0003"
) -> DataFrame:
    """Return timestamps and locations of FHVHV trips whose licence number matches exactly."""
    trips = read_raw_table(spark, data_dir, "fhvhv_tripdata").filter(
        F.col("hvfhs_license_num") == licence
    )
    return trips.select(
        "pickup_datetime", "dropoff_datetime", "pulocationid", "dolocationid"
    )


def short_trips_count(
    spark: SparkSession, data_dir: str, *, month: str = "2025-11", miles: float = 1
) -> DataFrame:
    """Count green trips picked up in the given month with a distance of at most ``miles``."""
    trips = _read_trips_in_period(spark, data_dir, GREEN, month_bounds(month))
    return reports.trip_count(trips.filter(F.col("trip_distance") <= miles))


def trips_on_day(
    spark: SparkSession, data_dir: str, *, day: date = date(2025, 11, 15)
) -> DataFrame:
    """Count yellow trips picked up on the given day."""
    return reports.trip_count(
        _read_trips_in_period(spark, data_dir, YELLOW, day_bounds(day))
    )


def zero_fare_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total rows and zero-fare trips in each year's yellow files."""
    return reports.count_zero_fares_by_year(
        read_raw_table(spark, data_dir, YELLOW.table)
    )


def longest_trip_by_distance(
    spark: SparkSession, data_dir: str, *, under_miles: float = 100
) -> DataFrame:
    """Return the pickup time and distance of the longest green trip below the ``under_miles`` outlier threshold."""
    return reports.get_longest_distance_trip(
        read_raw_table(spark, data_dir, GREEN.table), GREEN, under_miles
    )


def longest_trip_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum yellow trip duration in hours for each monthly file."""
    return reports.get_max_duration_by_file(
        read_raw_table(spark, data_dir, YELLOW.table), YELLOW
    )


def zone_totals_on_day(
    spark: SparkSession, data_dir: str, *, day: date = date(2025, 11, 18)
) -> DataFrame:
    """Rank pickup zones by the total amount of their green trips on the given day."""
    return reports.rank_zones_by_total(
        _read_trips_in_period(spark, data_dir, GREEN, day_bounds(day)),
        load_zone_dimension(spark, data_dir),
    )


def largest_tip_by_dropoff_zone(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = "2025-11",
    pickup_zone: str = "Tarnwick Cross",
) -> DataFrame:
    """Rank drop-off zones by maximum tip for green trips from ``pickup_zone`` in the given month."""
    trips = _read_trips_in_period(spark, data_dir, GREEN, month_bounds(month))
    return reports.rank_destinations_by_tip(
        trips, load_zone_dimension(spark, data_dir), pickup_zone
    )


def least_frequent_pickup_zones(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """Return the zones with the fewest yellow pickups."""
    return reports.get_zones_with_fewest_pickups(
        read_raw_table(spark, data_dir, YELLOW.table),
        load_zone_dimension(spark, data_dir),
        count,
    )


def best_green_zones_of_year(
    spark: SparkSession, data_dir: str, *, year: int = 2020, count: int = 5
) -> DataFrame:
    """Return the top pickup zones by green trip revenue in the given year, using the revenue mart's logic."""
    trips = _read_trips_in_period(spark, data_dir, GREEN, year_bounds(year))
    return reports.get_top_zones_by_revenue(
        trips, GREEN, load_zone_dimension(spark, data_dir), count
    )


def green_trips_in_month(
    spark: SparkSession, data_dir: str, *, month: str = "2019-10"
) -> DataFrame:
    """Count deduplicated green trips in the given month, using the revenue mart's logic."""
    trips = _read_trips_in_period(spark, data_dir, GREEN, month_bounds(month))
    return build_deduplicated_trips({GREEN: trips}, ["vendor_id"]).agg(
        F.count("*").alias("total_trip_count")
    )


def monthly_row_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows per service and monthly file, with year and service subtotals and a grand total."""
    return reports.count_raw_rows(read_raw_trips(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of pickup locations and routes per yellow file in a single pass."""
    return (
        read_raw_table(spark, data_dir, YELLOW.table)
        .groupBy("file_month")
        .agg(
            F.count("*").alias("row_count"),
            approx_distinct("pulocationid").alias("approx_pickup_locations"),
            approx_distinct("pulocationid", "dolocationid").alias("approx_routes"),
        )
    )


def tip_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a least-squares tip model on passengers, distance and fare; return it with its training error."""
    return tips.train_tip_model(
        read_raw_table(spark, data_dir, YELLOW.table),
        Workspace(spark, "tips").table("tip_model"),
    )


def tip_model_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on historical trips, then predict tips for ``yellow_updates``."""
    model_table = Workspace(spark, "tips").table("tip_model")
    tips.train_tip_model(read_raw_table(spark, data_dir, YELLOW.table), model_table)
    new_trips = read_raw_table(spark, data_dir, "yellow_updates").select(
        "vendorid", YELLOW.pickup, *tips.FEATURES
    )
    return tips.predict_tips(new_trips, model_table)


def _read_trips_in_period(
    spark: SparkSession, data_dir: str, service: Service, period: tuple[date, date]
) -> DataFrame:
    return reports.filter_by_pickup_time(
        read_raw_table(spark, data_dir, service.table), service, *period
    )


def _with_base_id(
    spark: SparkSession, data_dir: str, base_id_fn: Callable[[Column], Column]
) -> DataFrame:
    return read_raw_table(spark, data_dir, "fhvhv_tripdata").select(
        base_id_fn(F.col("dispatching_base_num")).alias("base_id"),
        truncate_to_day("pickup_datetime").alias("pickup_date"),
        truncate_to_day("dropoff_datetime").alias("dropoff_date"),
        "pulocationid",
        "dolocationid",
    )
