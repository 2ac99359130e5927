"""Warehouse model definitions and their data tests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.operators.checks import TableChecks, Relationship
from farebox.schemas import GREEN, SERVICES, YELLOW
from farebox.sinks.models import incremental, table, view
from farebox.warehouse import marts, trips
from farebox.warehouse.incremental import refresh_facts
from farebox.warehouse.staging import FHV_STAGING_SPEC, STAGING_SPECS


@table
def taxi_zone_lookup(taxi_zone_lookup_file: DataFrame) -> DataFrame:
    """Taxi zone lookup, loaded unchanged from CSV."""
    return taxi_zone_lookup_file


@table
def payment_type_lookup(payment_type_lookup_file: DataFrame) -> DataFrame:
    """Payment type lookup, loaded unchanged from CSV."""
    return payment_type_lookup_file


@view
def stg_green_tripdata(green_tripdata: str) -> str:
    """Green taxi trips with a non-null vendor ID and standardised column names and types."""
    return STAGING_SPECS[GREEN].query(green_tripdata)


@view
def stg_yellow_tripdata(yellow_tripdata: str) -> str:
    """Yellow taxi trips with a non-null vendor ID and standardised column names and types."""
    return STAGING_SPECS[YELLOW].query(yellow_tripdata)


@view
def stg_fhv_tripdata(fhv_tripdata: str) -> str:
    """For-hire vehicle trips with a non-null dispatching base and code columns cast to integers."""
    return FHV_STAGING_SPEC.query(fhv_tripdata)


@table
def int_trips_unioned(
    stg_green_tripdata: DataFrame, stg_yellow_tripdata: DataFrame
) -> DataFrame:
    """Union of the staged green and yellow trips, including duplicates."""
    return trips.union_staged({GREEN: stg_green_tripdata, YELLOW: stg_yellow_tripdata})


@table
def int_trips(
    green_tripdata: DataFrame,
    yellow_tripdata: DataFrame,
    payment_type_lookup: DataFrame,
) -> DataFrame:
    """Deduplicated, enriched trips. Reads the raw sources because duplicates are ranked by their pre-staging values."""
    return trips.build_enriched_trips(
        {GREEN: green_tripdata, YELLOW: yellow_tripdata}, payment_type_lookup
    )


@table
def dim_zones(taxi_zone_lookup: DataFrame) -> DataFrame:
    """Zone dimension, with one row per location."""
    return marts.build_zone_dimension(taxi_zone_lookup)


@incremental(refresh_facts)
def fct_trips(int_trips: DataFrame, dim_zones: DataFrame) -> DataFrame:
    """Trip facts with zones and duration, partitioned by pickup month.

    Incremental builds add only the trips after the latest stored pickup time.
    """
    return marts.build_trip_facts(int_trips, dim_zones)


@table
def dim_vendors(fct_trips: DataFrame) -> DataFrame:
    """Vendor dimension, with one row per vendor in the fact table."""
    return marts.build_vendor_dimension(fct_trips)


@table
def fct_monthly_zone_revenue(fct_trips: DataFrame) -> DataFrame:
    """Revenue per pickup zone name, month and service."""
    return marts.build_monthly_zone_revenue(fct_trips)


LOOKUPS = (taxi_zone_lookup, payment_type_lookup)
MODELS = (
    stg_green_tripdata,
    stg_yellow_tripdata,
    stg_fhv_tripdata,
    int_trips_unioned,
    int_trips,
    dim_zones,
    fct_trips,
    dim_vendors,
    fct_monthly_zone_revenue,
)

SERVICE_TYPES = {"service_type": [service.label for service in SERVICES.values()]}
REQUIRED_TRIP_COLUMNS = (
    "trip_id",
    "vendor_id",
    "service_type",
    "pickup_datetime",
    "total_amount",
)
LOCATION_COLUMNS = ("pickup_location_id", "dropoff_location_id")

CHECKS = {
    "payment_type_lookup": TableChecks(
        not_null=["payment_type"], unique=["payment_type"]
    ),
    "stg_green_tripdata": TableChecks(not_null=["vendor_id", "pickup_datetime"]),
    "stg_yellow_tripdata": TableChecks(not_null=["vendor_id", "pickup_datetime"]),
    "stg_fhv_tripdata": TableChecks(not_null=["dispatching_base_num"]),
    "int_trips": TableChecks(
        not_null=REQUIRED_TRIP_COLUMNS, unique=["trip_id"], accepted=SERVICE_TYPES
    ),
    "dim_zones": TableChecks(not_null=["location_id"], unique=["location_id"]),
    "dim_vendors": TableChecks(not_null=["vendor_id"], unique=["vendor_id"]),
    "fct_trips": TableChecks(
        not_null=REQUIRED_TRIP_COLUMNS,
        unique=["trip_id"],
        accepted=SERVICE_TYPES,
        relationships=[Relationship(LOCATION_COLUMNS, "dim_zones", "location_id")],
    ),
    "fct_monthly_zone_revenue": TableChecks(
        not_null=[
            *marts.REVENUE_KEY,
            "revenue_monthly_total_amount",
            "total_monthly_trips",
        ],
        unique=marts.REVENUE_KEY,
        accepted=SERVICE_TYPES,
    ),
}
