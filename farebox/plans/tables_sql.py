"""DuckDB reference queries for the table maintenance plans."""

from farebox.plans.common_sql import deduplicate_trips

REPLACE_MONTH = """
    SELECT * FROM yellow_tripdata WHERE file_month <> '2024-02'
    UNION ALL SELECT * EXCLUDE (airport_fee) FROM yellow_updates WHERE file_month = '2024-02'
"""

MERGE_TRIP_CORRECTIONS = f"""
    SELECT * EXCLUDE (delivered),
           CASE WHEN NOT delivered THEN 'kept' WHEN count(*) OVER trip = 2 THEN 'updated' ELSE 'inserted' END
               AS merge_action
    FROM (SELECT *, false AS delivered FROM {deduplicate_trips("yellow_tripdata")}
          UNION ALL SELECT * EXCLUDE (airport_fee), true FROM {deduplicate_trips("yellow_updates")})
    WINDOW trip AS (PARTITION BY vendorid, tpep_pickup_datetime, pulocationid)
    QUALIFY delivered = bool_or(delivered) OVER trip
"""

TABLE_TIME_TRAVEL = """
    WITH v0 AS (SELECT file_month, vendorid, payment_type, total_amount FROM yellow_tripdata),
         v1 AS (SELECT * FROM v0 WHERE vendorid IS NOT NULL),
         v2 AS (SELECT * REPLACE (coalesce(payment_type, 0) AS payment_type) FROM v1),
         v3 AS (SELECT * FROM v2 UNION ALL
                SELECT file_month, vendorid, payment_type, total_amount
                FROM yellow_updates WHERE file_month = '2025-12')
    SELECT table_version, file_month, count(*) AS row_count,
           count(*) FILTER (payment_type IS NULL) AS null_payment_rows, sum(total_amount) AS total_amount
    FROM (SELECT 0 AS table_version, * FROM v0 UNION ALL SELECT 1, * FROM v1
          UNION ALL SELECT 2, * FROM v2 UNION ALL SELECT 3, * FROM v3)
    GROUP BY table_version, file_month
"""

APPEND_WITH_NEW_COLUMN = """
    SELECT file_month, count(*) AS row_count, count(airport_fee) AS rows_with_airport_fee,
           sum(airport_fee) AS airport_fee, sum(total_amount) AS total_amount
    FROM (SELECT * FROM yellow_tripdata UNION ALL BY NAME
          SELECT * FROM yellow_updates WHERE file_month NOT IN (SELECT file_month FROM yellow_tripdata))
    GROUP BY file_month
"""
