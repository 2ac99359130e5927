"""DuckDB reference queries for the expected results of the warehouse plans."""

from __future__ import annotations

from farebox.plans.common_sql import (
    DEDUPLICATED_TRIPS,
    UNIONED_TRIPS,
    as_integer,
    deduplicate_trips,
    as_money,
    stage_trips,
)

STG_GREEN_TRIPDATA = (
    f"SELECT * EXCLUDE (service_type) FROM ({stage_trips('green_tripdata', 'Green')})"
)

STG_YELLOW_TRIPDATA = f"""
    SELECT * EXCLUDE (service_type, trip_type, ehail_fee) FROM ({stage_trips("yellow_tripdata", "Yellow")})
"""

STG_FHV_TRIPDATA = f"""
    SELECT dispatching_base_num,
           {as_integer("trim(pulocationid, ' ')")} AS pickup_location_id,
           {as_integer("trim(dolocationid, ' ')")} AS dropoff_location_id,
           {as_integer("trim(sr_flag, ' ')")} AS sr_flag,
           affiliated_base_number, pickup_datetime, dropoff_datetime
    FROM fhv_tripdata WHERE dispatching_base_num IS NOT NULL
"""

INT_TRIPS_UNIONED = f"SELECT * FROM {UNIONED_TRIPS}"

INT_TRIPS = f"""
    SELECT md5(concat_ws('-', vendor_id, coalesce(CAST(pickup_datetime AS varchar), '<null>'),
                         coalesce(CAST(pickup_location_id AS varchar), '<null>'), service_type)) AS trip_id,
           vendor_id, service_type, t.* EXCLUDE (vendor_id, service_type, payment_type),
           coalesce(t.payment_type, 0) AS payment_type,
           coalesce((SELECT description FROM payment_type_lookup p WHERE p.payment_type = coalesce(t.payment_type, 0)),
                    'Unknown') AS payment_type_description
    FROM {DEDUPLICATED_TRIPS} t
"""

FCT_TRIPS = f"""
    SELECT trip_id, vendor_id, service_type, rate_code_id,
           pickup_location_id, origin.borough AS pickup_borough, origin.zone AS pickup_zone,
           dropoff_location_id, destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
           pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type,
           date_sub('minute', date_trunc('minute', pickup_datetime), date_trunc('minute', dropoff_datetime))
               AS trip_duration_minutes,
           fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
           payment_type, payment_type_description
    FROM ({INT_TRIPS})
    LEFT JOIN taxi_zone_lookup origin ON origin.locationid = pickup_location_id
    LEFT JOIN taxi_zone_lookup destination ON destination.locationid = dropoff_location_id
"""

_STAGED_UPDATES = stage_trips(
    deduplicate_trips("yellow_updates"),
    "Yellow",
    f", {as_money('airport_fee')} AS airport_fee",
)
_UPDATED_COLUMNS = """
    service_type, vendor_id, pickup_datetime, pickup_location_id, zone AS pickup_zone, dropoff_datetime,
    tip_amount, total_amount, airport_fee
"""

FCT_TRIPS_INCREMENTAL = f"""
    WITH stored AS (SELECT * FROM {DEDUPLICATED_TRIPS})
    SELECT {_UPDATED_COLUMNS}
    FROM (SELECT * FROM stored UNION ALL BY NAME
          SELECT * FROM ({_STAGED_UPDATES}) WHERE pickup_datetime > (SELECT max(pickup_datetime) FROM stored))
    LEFT JOIN taxi_zone_lookup ON locationid = pickup_location_id
"""

FCT_TRIPS_LOOKBACK = f"""
    WITH stored AS (SELECT * FROM {DEDUPLICATED_TRIPS}),
         recent AS (FROM ({_STAGED_UPDATES})
                    WHERE pickup_datetime > (SELECT max(pickup_datetime) - INTERVAL 7 DAY FROM stored
                                             WHERE pickup_datetime <= TIMESTAMP '2026-01-01'))
    SELECT {_UPDATED_COLUMNS}
    FROM (SELECT *, 1 AS run FROM stored UNION ALL BY NAME SELECT *, 2 AS run FROM recent)
    LEFT JOIN taxi_zone_lookup ON locationid = pickup_location_id
    QUALIFY run = max(run) OVER (PARTITION BY service_type, vendor_id, pickup_datetime, pickup_location_id)
"""

DIM_ZONES = "SELECT * RENAME (locationid AS location_id) FROM taxi_zone_lookup"

DIM_VENDORS = f"""
    SELECT DISTINCT vendor_id,
           CASE vendor_id WHEN 1 THEN 'Creative Mobile Technologies' WHEN 2 THEN 'VeriFone Inc.'
                          WHEN 4 THEN 'Unknown/Other' END AS vendor_name
    FROM {UNIONED_TRIPS}
"""

FCT_MONTHLY_ZONE_REVENUE = rf"""
    SELECT coalesce(zone, 'Unknown Zone') AS pickup_zone,
           CAST(date_trunc('month', pickup_datetime) AS date) AS revenue_month, service_type,
           CAST(sum(fare_amount) AS decimal(28, 4)) AS revenue_monthly_fare,
           CAST(sum(COLUMNS('^(extra|mta_tax|(?:tip|tolls|total)_amount|ehail_fee|improvement_surcharge)$'))
                AS decimal(28, 4)) AS "revenue_monthly_\1",
           count(*) AS total_monthly_trips, avg(COLUMNS('^(passenger_count|trip_distance)$')) AS "avg_monthly_\1"
    FROM {DEDUPLICATED_TRIPS} LEFT JOIN taxi_zone_lookup ON locationid = pickup_location_id
    GROUP BY ALL
"""

WAREHOUSE_INCREMENTAL_BUILD = rf"""
    WITH stored AS MATERIALIZED (FROM {DEDUPLICATED_TRIPS}),
         delivered AS (FROM yellow_tripdata UNION ALL SELECT * EXCLUDE (airport_fee) FROM yellow_updates),
         later AS (WITH yellow_tripdata AS (FROM delivered) FROM {DEDUPLICATED_TRIPS})
    SELECT coalesce(zone, 'Unknown Zone') AS pickup_zone,
           CAST(date_trunc('month', pickup_datetime) AS date) AS revenue_month, service_type,
           count(*) AS total_monthly_trips,
           CAST(sum(COLUMNS('^((?:tip|total)_amount)$')) AS decimal(28, 4)) AS "revenue_monthly_\1"
    FROM (FROM stored UNION ALL FROM later WHERE pickup_datetime > (SELECT max(pickup_datetime) FROM stored))
    LEFT JOIN taxi_zone_lookup ON locationid = pickup_location_id
    GROUP BY ALL
"""

_MODELS = {
    "stg_green_tripdata": STG_GREEN_TRIPDATA,
    "stg_yellow_tripdata": STG_YELLOW_TRIPDATA,
    "stg_fhv_tripdata": STG_FHV_TRIPDATA,
    "int_trips_unioned": INT_TRIPS_UNIONED,
    "int_trips": INT_TRIPS,
    "fct_trips": FCT_TRIPS,
    "dim_zones": DIM_ZONES,
    "dim_vendors": DIM_VENDORS,
    "fct_monthly_zone_revenue": FCT_MONTHLY_ZONE_REVENUE,
}

WAREHOUSE_BUILD = " UNION ALL ".join(
    f"SELECT '{model}' AS model, count(*) AS row_count FROM ({query})"
    for model, query in _MODELS.items()
)

_JANUARY_2019_FILTER = (
    "date_trunc('month', COLUMNS('pickup_datetime')) = DATE '2019-01-01'"
)
WAREHOUSE_DEV_BUILD = f"""
    WITH green AS (FROM green_tripdata WHERE {_JANUARY_2019_FILTER}), yellow AS (FROM yellow_tripdata WHERE {_JANUARY_2019_FILTER}),
         fhv AS (FROM fhv_tripdata WHERE {_JANUARY_2019_FILTER})
    FROM (WITH green_tripdata AS (FROM green), yellow_tripdata AS (FROM yellow), fhv_tripdata AS (FROM fhv)
          {WAREHOUSE_BUILD})
"""


def _build_test_queries(
    model: str,
    not_null_columns: str,
    unique_key: str = "",
    tagged: bool = False,
    located: str = "",
) -> list[str]:
    failure_clauses = {
        ("not_null", column): f"{model} WHERE {column} IS NULL"
        for column in not_null_columns.split()
    }
    if unique_key:
        failure_clauses["unique", unique_key] = (
            f"(FROM {model} QUALIFY count(*) OVER (PARTITION BY {unique_key}) > 1)"
        )
    if tagged:
        failure_clauses["accepted_values", "service_type"] = (
            f"{model} WHERE service_type NOT IN ('Green', 'Yellow')"
        )
    for column in located.split():
        failure_clauses["relationships", column] = (
            f"{model} ANTI JOIN dim_zones ON {column} = location_id WHERE {column} IS NOT NULL"
        )
    return [
        f"SELECT '{model}', '{test}', '{column}', count(*) FROM {clause}"
        for (test, column), clause in failure_clauses.items()
    ]


_TRIP_NOT_NULL_COLUMNS = "trip_id vendor_id service_type pickup_datetime total_amount"
_TEST_QUERIES = [
    *_build_test_queries("payment_type_lookup", "payment_type", "payment_type"),
    *_build_test_queries("stg_green_tripdata", "vendor_id pickup_datetime"),
    *_build_test_queries("stg_yellow_tripdata", "vendor_id pickup_datetime"),
    *_build_test_queries("stg_fhv_tripdata", "dispatching_base_num"),
    *_build_test_queries("int_trips", _TRIP_NOT_NULL_COLUMNS, "trip_id", tagged=True),
    *_build_test_queries("dim_zones", "location_id", "location_id"),
    *_build_test_queries("dim_vendors", "vendor_id", "vendor_id"),
    *_build_test_queries(
        "fct_trips",
        _TRIP_NOT_NULL_COLUMNS,
        "trip_id",
        tagged=True,
        located="pickup_location_id dropoff_location_id",
    ),
    *_build_test_queries(
        "fct_monthly_zone_revenue",
        "pickup_zone revenue_month service_type revenue_monthly_total_amount total_monthly_trips",
        "pickup_zone, revenue_month, service_type",
        tagged=True,
    ),
]
WAREHOUSE_TEST_RESULTS = f"""
    WITH {", ".join(f"{model} AS MATERIALIZED ({query})" for model, query in _MODELS.items())}
    SELECT *, failing_rows = 0 AS passed FROM ({" UNION ALL ".join(_TEST_QUERIES)}) t(model, test, column_name, failing_rows)
"""
