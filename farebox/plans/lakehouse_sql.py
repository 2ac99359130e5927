"""DuckDB reference queries for the lakehouse plans."""

INGEST_BRONZE_TRIPS = "SELECT *, '2024-01' AS ingestion_date FROM zip_trips"

DECLARED_TABLES_FARE_BY_ZIP = (
    "SELECT pickup_zip, sum(fare_amount) AS total_fare FROM zip_trips GROUP BY ALL"
)

MEDALLION_FARE_BY_ZIP = """
    SELECT pickup_zip, count(*) AS trips, sum(fare_amount) AS total_fare
    FROM (SELECT DISTINCT * FROM zip_trips WHERE pickup_datetime IS NOT NULL) GROUP BY ALL
"""
