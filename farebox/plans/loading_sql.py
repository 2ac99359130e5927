"""DuckDB reference queries for the loading plans."""

from farebox.plans.common_sql import COMBINED_RAW_TRIPS

BACKFILL_MONTHLY_TABLES = f"""
    SELECT service_type AS service, file_month,
           service_type || '_tripdata_' || replace(file_month, '-', '_') AS table_name,
           count(*) AS row_count, sum(total_amount) AS total_amount
    FROM {COMBINED_RAW_TRIPS} WHERE file_month BETWEEN '2019-01' AND '2025-12' GROUP BY ALL
"""

LOAD_MONTHLY_FILES_REPLACE = (
    "SELECT * FROM yellow_tripdata WHERE file_month BETWEEN '2024-01' AND '2024-06'"
)

EXTERNAL_AND_NATIVE_TABLE = """
    SELECT unnest(['external', 'native']) AS table_kind,
           count(*) AS record_count, count(DISTINCT pulocationid) AS distinct_pickup_locations
    FROM yellow_tripdata WHERE file_month LIKE '2024-%'
"""

CATALOG_ROW_COUNTS = f"""
    SELECT table_name AS table_id, row_count FROM ({BACKFILL_MONTHLY_TABLES}) WHERE file_month LIKE '2020-%'
"""

DESCRIBE_TABLES = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, CAST(cid + 1 AS int) AS ordinal, name AS column_name,
           CASE type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string' ELSE lower(type) END AS data_type,
           (SELECT count(*) FROM {table}) AS row_count
    FROM pragma_table_info('{table}')
    """
    for table in ("yellow_tripdata", "green_tripdata", "fhv_tripdata", "fhvhv_tripdata")
)
