"""DuckDB reference queries for the report plans. Approximate counts and the tip model have no SQL equivalent."""

from farebox.plans.common_sql import COMBINED_RAW_TRIPS
from farebox.plans.warehouse_sql import FCT_MONTHLY_ZONE_REVENUE

DISPATCH_BASE_IDS = """
    SELECT if(n % 7 = 0, 's/', if(n % 3 = 0, 'a/', 'e/')) || printf('%03x', n) AS base_id,
           CAST(pickup_datetime AS date) AS pickup_date, CAST(dropoff_datetime AS date) AS dropoff_date,
           pulocationid, dolocationid
    FROM (SELECT *, trim(dispatching_base_num[2:], ' ') AS digits,
                 CASE WHEN regexp_full_match(digits, '[0-9]{1,18}') THEN CAST(digits AS bigint) END AS n
          FROM fhvhv_tripdata)
"""

DISPATCH_BASE_IDS_PYTHON = DISPATCH_BASE_IDS

LICENSEE_TRIPS_SCAN = """
    SELECT pickup_datetime, dropoff_datetime, pulocationid, dolocationid
    FROM fhvhv_tripdata WHERE hvfhs_license_num = 'HV0003'
"""

SHORT_TRIPS_COUNT = """
    SELECT count(*) AS trip_count FROM green_tripdata
    WHERE strftime(lpep_pickup_datetime, '%Y-%m') = '2025-11' AND trip_distance <= 1
"""

TRIPS_ON_DAY = """
    SELECT count(*) AS trip_count FROM yellow_tripdata WHERE CAST(tpep_pickup_datetime AS date) = DATE '2025-11-15'
"""

ZERO_FARE_COUNT = """
    SELECT CAST(file_month[:4] AS int) AS file_year, count(*) AS record_count,
           count(*) FILTER (fare_amount = 0) AS zero_fare_trips
    FROM yellow_tripdata GROUP BY ALL
"""

LONGEST_TRIP_BY_DISTANCE = """
    SELECT lpep_pickup_datetime, trip_distance FROM green_tripdata WHERE trip_distance < 100
    QUALIFY row_number() OVER (ORDER BY trip_distance DESC, lpep_pickup_datetime NULLS LAST) = 1
"""

LONGEST_TRIP_HOURS = """
    SELECT file_month,
           max(floor(epoch(tpep_dropoff_datetime)) - floor(epoch(tpep_pickup_datetime))) / 3600 AS max_hours
    FROM yellow_tripdata GROUP BY ALL
"""

ZONE_TOTALS_ON_DAY = """
    SELECT *, CAST(row_number() OVER (ORDER BY round(total_amount, 2) DESC NULLS LAST, pickup_zone NULLS LAST) AS int)
                  AS place
    FROM (SELECT zone AS pickup_zone, sum(total_amount) AS total_amount
          FROM green_tripdata JOIN taxi_zone_lookup ON locationid = pulocationid
          WHERE CAST(lpep_pickup_datetime AS date) = DATE '2025-11-18' GROUP BY zone)
"""

LARGEST_TIP_BY_DROPOFF_ZONE = """
    SELECT *, CAST(row_number() OVER (ORDER BY max_tip DESC NULLS LAST, dropoff_zone NULLS LAST) AS int) AS place
    FROM (SELECT zone AS dropoff_zone, max(tip_amount) AS max_tip
          FROM green_tripdata JOIN taxi_zone_lookup ON locationid = dolocationid
          WHERE strftime(lpep_pickup_datetime, '%Y-%m') = '2025-11'
            AND pulocationid IN (SELECT locationid FROM taxi_zone_lookup WHERE zone = 'Tarnwick Cross')
          GROUP BY zone)
"""

LEAST_FREQUENT_PICKUP_ZONES = """
    SELECT zone AS pickup_zone, count(*) AS trips,
           CAST(row_number() OVER (ORDER BY count(*), zone NULLS LAST) AS int) AS place
    FROM yellow_tripdata LEFT JOIN taxi_zone_lookup ON locationid = pulocationid
    GROUP BY zone QUALIFY place <= 5
"""

BEST_GREEN_ZONES_OF_YEAR = f"""
    SELECT pickup_zone, CAST(sum(revenue_monthly_total_amount) AS decimal(28, 4)) AS total_revenue,
           CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, pickup_zone) AS int) AS place
    FROM ({FCT_MONTHLY_ZONE_REVENUE}) WHERE service_type = 'Green' AND year(revenue_month) = 2020
    GROUP BY pickup_zone QUALIFY place <= 5
"""

GREEN_TRIPS_IN_MONTH = f"""
    SELECT CAST(coalesce(sum(total_monthly_trips), 0) AS bigint) AS total_trip_count
    FROM ({FCT_MONTHLY_ZONE_REVENUE}) WHERE service_type = 'Green' AND revenue_month = DATE '2019-10-01'
"""

MONTHLY_ROW_COUNTS_ROLLUP = f"""
    SELECT CASE grouping(service, file_year, file_month)
               WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'service' ELSE 'all' END AS grain,
           service, file_year, file_month, count(*) AS row_count
    FROM (SELECT service_type AS service, CAST(file_month[:4] AS int) AS file_year, file_month FROM {COMBINED_RAW_TRIPS})
    GROUP BY ROLLUP (service, file_year, file_month)
"""
