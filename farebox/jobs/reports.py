"""Common analytical reports on trip data.

Zone reports aggregate by location ID before joining the zone lookup, so the join handles only a few
hundred rows and busy zones cause no skew. Locations that share a name count as one zone.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.clock import hours_between, in_period, extract_year
from farebox.operators.ranking import with_row_number, top
from farebox.operators.union import union_with_source_tag
from farebox.schemas import Service
from farebox.warehouse.marts import pickup_zone_or_unknown, with_zone
from farebox.warehouse.trips import build_deduplicated_trips

WHITESPACE = " \t\r\n"


def filter_by_pickup_time(
    trips: DataFrame, service: Service, start: date, end: date
) -> DataFrame:
    """Return raw trips picked up between ``start`` (inclusive) and ``end`` (exclusive)."""
    return trips.filter(in_period(service.pickup, start, end))


def trip_count(trips: DataFrame) -> DataFrame:
    """Return the trip count as a single-row DataFrame."""
    return trips.agg(F.count("*").alias("trip_count"))


def count_zero_fares_by_year(trips: DataFrame) -> DataFrame:
    """Count all records and zero-fare trips by source file year."""
    return trips.groupBy(extract_year("file_month").alias("file_year")).agg(
        F.count("*").alias("record_count"),
        F.count_if(F.col("fare_amount") == 0).alias("zero_fare_trips"),
    )


def get_longest_distance_trip(
    trips: DataFrame, service: Service, threshold_miles: float
) -> DataFrame:
    """Return the pickup time and distance of the longest trip below ``threshold_miles``.

    The threshold excludes meter errors. Ties are broken by earliest pickup.
    """
    valid_trips = trips.filter(F.col("trip_distance") < threshold_miles).select(
        service.pickup, "trip_distance"
    )
    return valid_trips.orderBy(
        F.desc("trip_distance"), F.asc_nulls_last(service.pickup)
    ).limit(1)


def get_max_duration_by_file(trips: DataFrame, service: Service) -> DataFrame:
    """Return the maximum trip duration in hours for each monthly file, including outliers."""
    duration_hours = hours_between(F.col(service.pickup), F.col(service.dropoff))
    return trips.groupBy("file_month").agg(F.max(duration_hours).alias("max_hours"))


def rank_zones_by_total(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Rank known pickup zones by total amount, compared in cents so floating-point error doesn't affect the order."""
    total_amount = F.sum("total_amount").alias("total_amount")
    location_totals = trips.groupBy(_location_id_column("pickup")).agg(total_amount)
    zone_totals = (
        with_zone(location_totals, zones, "pickup", "inner")
        .groupBy("pickup_zone")
        .agg(total_amount)
    )
    return with_row_number(
        zone_totals,
        [F.round("total_amount", 2).desc_nulls_last(), F.asc_nulls_last("pickup_zone")],
    )


def rank_destinations_by_tip(
    trips: DataFrame, zones: DataFrame, pickup_zone: str
) -> DataFrame:
    """Rank known drop-off zones by the largest tip on trips from ``pickup_zone``."""
    routes = trips.groupBy(
        _location_id_column("pickup"), _location_id_column("dropoff")
    ).agg(F.max("tip_amount").alias("max_tip"))
    routes_from_zone = with_zone(routes, zones, "pickup", "inner").filter(
        F.col("pickup_zone") == pickup_zone
    )
    matched_routes = with_zone(routes_from_zone, zones, "dropoff", "inner")
    max_tip_by_zone = matched_routes.groupBy("dropoff_zone").agg(
        F.max("max_tip").alias("max_tip")
    )
    return with_row_number(
        max_tip_by_zone,
        [F.desc_nulls_last("max_tip"), F.asc_nulls_last("dropoff_zone")],
    )


def get_zones_with_fewest_pickups(
    trips: DataFrame, zones: DataFrame, limit: int
) -> DataFrame:
    """Return the zones with the fewest pickups. Pickups without a zone name are grouped together."""
    location_counts = trips.groupBy(_location_id_column("pickup")).count()
    zone_counts = (
        with_zone(location_counts, zones, "pickup")
        .groupBy("pickup_zone")
        .agg(F.sum("count").alias("trips"))
    )
    return top(zone_counts, [F.asc("trips"), F.asc_nulls_last("pickup_zone")], limit)


def get_top_zones_by_revenue(
    trips: DataFrame, service: Service, zones: DataFrame, limit: int
) -> DataFrame:
    """Return the top zones by revenue, using deduplicated trips and exact amounts to match the revenue mart."""
    deduplicated_df = build_deduplicated_trips(
        {service: trips}, ["pickup_location_id", "total_amount"]
    )
    location_totals = deduplicated_df.groupBy("pickup_location_id").agg(
        F.sum("total_amount").alias("revenue")
    )
    revenue = (
        F.sum("revenue")
        .cast(location_totals.schema["revenue"].dataType)
        .alias("total_revenue")
    )
    zone_totals = (
        with_zone(location_totals, zones, "pickup")
        .groupBy(pickup_zone_or_unknown())
        .agg(revenue)
    )
    return top(
        zone_totals, [F.desc_nulls_last("total_revenue"), F.asc("pickup_zone")], limit
    )


def count_raw_rows(trips_by_service: Mapping[Service, DataFrame]) -> DataFrame:
    """Count rows by service and monthly file, with year and service subtotals and a grand total."""
    combined_df = union_with_source_tag(
        {
            service.name: df.select("file_month")
            for service, df in trips_by_service.items()
        },
        "service",
    )
    # Pre-aggregate so the grouping sets expand one row per month instead of one per trip.
    monthly_counts = (
        combined_df.groupBy("service", "file_month")
        .count()
        .withColumn("file_year", extract_year("file_month"))
    )
    group_cols = ["service", "file_year", "file_month"]
    grain = F.element_at(
        F.lit(["month", "year", "service"]), F.bit_count(F.grouping_id()) + 1
    )
    subtotals = monthly_counts.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(grain.alias("grain"), F.sum("count").alias("row_count"))
    # Compute the grand total separately so it is returned even for empty input.
    grand_total = monthly_counts.agg(
        F.lit("all").alias("grain"), F.zeroifnull(F.sum("count")).alias("row_count")
    )
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "grain", *group_cols, "row_count"
    )


def get_trip_time_range(api_trips: DataFrame) -> DataFrame:
    """Return the API trip count and the earliest and latest pickup and drop-off times."""
    bounds = [
        agg_func(f"trip_{trip_end}_date_time").alias(f"{prefix}_{trip_end}")
        for trip_end in ("pickup", "dropoff")
        for prefix, agg_func in (("first", F.min), ("last", F.max))
    ]
    return api_trips.agg(F.count("*").alias("total_rows"), *bounds)


def compute_payment_shares(api_trips: DataFrame) -> DataFrame:
    """Return the trip count and percentage for each payment type.

    Every row also includes the overall percentage of trips with payment type "credit" (case-insensitive).
    """
    payment_type = F.btrim(
        F.coalesce("payment_type", F.lit("")), F.lit(WHITESPACE)
    ).alias("payment_type")
    counts = api_trips.groupBy(payment_type).agg(F.count("*").alias("trips"))
    credit_trips = F.sum(
        F.when(F.lower("payment_type") == "credit", F.col("trips")).otherwise(0)
    )
    # The unpartitioned window runs in a single task, but only processes one row per payment type.
    global_window = Window.partitionBy()
    total_trips = F.sum("trips").over(global_window)
    shares = {
        "share_percent": 100 * F.col("trips") / total_trips,
        "credit_percent": 100 * credit_trips.over(global_window) / total_trips,
    }
    return counts.withColumns(shares)


def summarize_tips(api_trips: DataFrame) -> DataFrame:
    """Return total and average tips and the percentage of tipped trips. Null tips count as 0."""
    totals = api_trips.agg(
        F.count("*").alias("total_records"),
        F.zeroifnull(F.sum("tip_amt")).alias("total_tips"),
        F.count_if(F.col("tip_amt") > 0).alias("tipped_trips"),
    )
    return totals.selectExpr(
        "*",
        "try_divide(100 * tipped_trips, total_records) AS tipped_percent",
        "try_divide(total_tips, total_records) AS avg_tip_all",
        "try_divide(total_tips, tipped_trips) AS avg_tip_tipped",
    )


def _location_id_column(trip_end: str) -> Column:
    return F.col({"pickup": "pulocationid", "dropoff": "dolocationid"}[trip_end]).alias(
        f"{trip_end}_location_id"
    )
