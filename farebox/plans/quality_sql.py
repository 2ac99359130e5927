"""DuckDB reference queries for the data quality checks and expectations."""

from farebox.plans.common_sql import (
    COMBINED_RAW_TRIPS,
    DEDUPLICATED_TRIPS,
    UNIONED_TRIPS,
    as_integer,
)

_NOT_NULL_TESTS = {
    "stg_green_tripdata": (
        f"{UNIONED_TRIPS} WHERE service_type = 'Green'",
        "vendor_id pickup_datetime",
    ),
    "stg_yellow_tripdata": (
        f"{UNIONED_TRIPS} WHERE service_type = 'Yellow'",
        "vendor_id pickup_datetime",
    ),
    "stg_fhv_tripdata": (
        "fhv_tripdata WHERE dispatching_base_num IS NOT NULL",
        "dispatching_base_num",
    ),
    "fct_trips": (
        f"(SELECT *, 'always set' AS trip_id FROM {DEDUPLICATED_TRIPS})",
        "trip_id service_type vendor_id pickup_datetime total_amount",
    ),
}
DQ_NOT_NULL = " UNION ALL ".join(
    f"""
    SELECT '{model}' AS model, '{column}' AS column_name, count(*) AS checked_rows,
           count(*) - count({column}) AS failing_rows, count(*) = count({column}) AS passed
    FROM {source}
    """
    for model, (source, columns) in _NOT_NULL_TESTS.items()
    for column in columns.split()
)

DQ_UNIQUE_TRIP_KEY = f"""
    SELECT service_type, vendor_id, pickup_datetime, pickup_location_id, count(*) AS n_records
    FROM {UNIONED_TRIPS} GROUP BY ALL HAVING count(*) > 1
"""

DQ_ACCEPTED_VALUES = f"""
    SELECT service_type, payment_type, count(*) AS n_records
    FROM {UNIONED_TRIPS} WHERE payment_type NOT BETWEEN 1 AND 5 GROUP BY ALL
"""

DQ_RELATIONSHIPS = f"""
    SELECT column_name, location_id, count(*) AS failing_rows
    FROM (UNPIVOT (SELECT pickup_location_id, dropoff_location_id FROM {DEDUPLICATED_TRIPS})
          ON pickup_location_id, dropoff_location_id INTO NAME column_name VALUE location_id)
    WHERE location_id NOT IN (SELECT locationid FROM taxi_zone_lookup) GROUP BY ALL
"""

DQ_UNIQUE_COMBINATION = f"""
    SELECT coalesce(zone, 'Unknown Zone') AS pickup_zone, revenue_month, service_type, count(*) AS n_records
    FROM (SELECT DISTINCT pulocationid, CAST(date_trunc('month', pickup_datetime) AS date) AS revenue_month,
                          service_type
          FROM {COMBINED_RAW_TRIPS})
    LEFT JOIN taxi_zone_lookup ON locationid = pulocationid
    GROUP BY ALL HAVING count(*) > 1
"""

DQ_SOURCE_FRESHNESS = """
    WITH newest(source_table, max_loaded_at) AS (
        SELECT 'green_tripdata', max(lpep_pickup_datetime) FROM green_tripdata
        UNION ALL SELECT 'yellow_tripdata', max(tpep_pickup_datetime) FROM yellow_tripdata
        UNION ALL SELECT 'fhv_tripdata', max(pickup_datetime) FROM fhv_tripdata
    )
    SELECT *, (epoch_us(checked_at) - epoch_us(max_loaded_at)) / 3600e6 AS age_hours,
           CASE WHEN age_hours IS NULL OR age_hours > 48 THEN 'error' WHEN age_hours > 24 THEN 'warn' ELSE 'pass' END
               AS status
    FROM (SELECT unnest([TIMESTAMP '2025-12-01 12:00:00', TIMESTAMP '2025-12-02 12:00:00']) AS checked_at, *
          FROM newest)
"""

DQ_ROW_RECONCILIATION = f"""
    SELECT service_type, CAST(date_trunc('month', pickup_datetime) AS date) AS pickup_month,
           count(*) FILTER (layer = 'raw') AS raw_rows,
           raw_rows - count(*) FILTER (layer = 'staged') AS rows_without_vendor,
           count(*) FILTER (layer = 'staged') - count(*) FILTER (layer = 'facts') AS merged_copies,
           count(*) FILTER (layer = 'facts') AS trips
    FROM (SELECT 'raw' AS layer, 'Green' AS service_type, lpep_pickup_datetime AS pickup_datetime FROM green_tripdata
          UNION ALL SELECT 'raw', 'Yellow', tpep_pickup_datetime FROM yellow_tripdata
          UNION ALL SELECT 'staged', service_type, pickup_datetime FROM {UNIONED_TRIPS}
          UNION ALL SELECT 'facts', service_type, pickup_datetime FROM {DEDUPLICATED_TRIPS})
    GROUP BY service_type, pickup_month
"""

SAFE_CAST_FAILURES = f"""
    SELECT column_name, raw_value, count(*) AS failing_rows
    FROM (UNPIVOT fhv_tripdata ON pulocationid, dolocationid, sr_flag INTO NAME column_name VALUE raw_value)
    WHERE dispatching_base_num IS NOT NULL AND {as_integer("trim(raw_value, ' ')")} IS NULL GROUP BY ALL
"""

EXPECT_WARN_AND_DROP = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS expectation, '{action}' AS action, count(*) FILTER ({column} IS NULL) AS failing_rows,
           count(vendorid) FILTER ({column} IS NULL) AS failing_rows_published,
           count(*) AS input_rows, count(vendorid) AS published_rows
    FROM yellow_tripdata
    """
    for name, action, column in (
        ("valid_vendor", "drop", "vendorid"),
        ("valid_dt", "warn", "tpep_pickup_datetime"),
        ("valid_total", "warn", "total_amount"),
    )
)

EXPECT_FAIL_BEFORE_PUBLISH = """
    SELECT file_month, count(*) AS input_rows, count(*) - count(tpep_pickup_datetime) AS failing_rows,
           if(failing_rows = 0, 'published', 'failed') AS status, if(failing_rows = 0, input_rows, 0) AS published_rows
    FROM yellow_tripdata GROUP BY file_month
"""
