"""DuckDB reference queries for the layout plans. File size reports have no SQL equivalent."""

PARTITION_BY_DAY_CLUSTER_BY_VENDOR = """
    SELECT CAST(tpep_dropoff_datetime AS date) AS dropoff_date, vendorid, count(*) AS row_count,
           min(tpep_dropoff_datetime) AS first_dropoff, max(tpep_dropoff_datetime) AS last_dropoff
    FROM yellow_tripdata WHERE file_month LIKE '2024-%' GROUP BY ALL
"""

PRUNED_DISTINCT_VENDORS = """
    SELECT vendorid, count(*) AS trips FROM yellow_tripdata
    WHERE file_month LIKE '2024-%'
      AND TIMESTAMP '2024-03-01' < tpep_dropoff_datetime AND tpep_dropoff_datetime < TIMESTAMP '2024-03-15'
    GROUP BY ALL
"""

PICKUP_DAY_PARTITION_SCAN = """
    SELECT * FROM green_tripdata WHERE lpep_pickup_datetime BETWEEN TIMESTAMP '2020-01-01' AND TIMESTAMP '2020-01-31'
"""

RANGE_BUCKET_PARTITION = """
    SELECT CAST(CASE WHEN pulocationid BETWEEN 1 AND 265 THEN (pulocationid - 1) // 10
                     WHEN pulocationid IS NOT NULL THEN -1 END AS int) AS bucket_no,
           count(*) AS row_count, min(pulocationid) AS min_location_id, max(pulocationid) AS max_location_id
    FROM yellow_tripdata GROUP BY ALL
"""

INGESTION_DAY_PARTITION = """
    SELECT CAST(received_at AS date) AS ingestion_date, count(*) AS messages,
           min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
    FROM ride_messages GROUP BY ALL
"""
