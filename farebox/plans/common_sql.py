"""Shared helpers for the reference queries. They are DuckDB SQL and share no code with the Spark jobs."""

from __future__ import annotations

# Column order of the raw tables.
YELLOW_COLUMNS = (
    "vendorid tpep_pickup_datetime tpep_dropoff_datetime passenger_count trip_distance ratecodeid "
    "store_and_fwd_flag pulocationid dolocationid payment_type fare_amount extra mta_tax tip_amount "
    "tolls_amount improvement_surcharge total_amount congestion_surcharge"
).split()
GREEN_COLUMNS = (
    "vendorid lpep_pickup_datetime lpep_dropoff_datetime store_and_fwd_flag ratecodeid pulocationid "
    "dolocationid passenger_count trip_distance fare_amount extra mta_tax tip_amount tolls_amount ehail_fee "
    "improvement_surcharge total_amount payment_type trip_type congestion_surcharge"
).split()
TABLE_COLUMNS = {
    "green_tripdata": [*GREEN_COLUMNS, "file_month"],
    "yellow_tripdata": [*YELLOW_COLUMNS, "file_month"],
    "yellow_updates": [*YELLOW_COLUMNS, "file_month", "airport_fee"],
}


def is_number(expr: str) -> str:
    """Build a predicate that matches a decimal number without an exponent."""
    return rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')"


def as_integer(expr: str, data_type: str = "bigint") -> str:
    """Cast an optionally signed digit string to an integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def as_double(expr: str) -> str:
    """Cast a decimal string to a finite double, or null if invalid."""
    return f"CASE WHEN {is_number(expr)} THEN {finite_or_null(f'try_cast({expr} AS double)')} END"


def as_time(expr: str) -> str:
    """Parse a timestamp formatted exactly as ``yyyy-MM-dd HH:mm:ss``; anything else becomes null."""
    parsed = f"try_strptime({expr}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {expr} AND year({parsed}) > 0 THEN {parsed} END"


def finite_or_null(expr: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def as_money(expr: str) -> str:
    """Cast to ``decimal(18, 4)`` via a string, so rounding uses the decimal representation."""
    return f"try_cast(CAST({expr} AS varchar) AS decimal(18, 4))"


def try_parse_json(expr: str) -> str:
    """Parse a string as JSON, or return null if it is malformed."""
    return f"CAST(CASE WHEN json_valid({expr}) THEN {expr} END AS json)"


def json_text(document: str, key: str) -> str:
    """Extract a JSON field as a string."""
    return f"json_extract_string({document}, '$.{key}')"


def json_integer(document: str, key: str, data_type: str = "bigint") -> str:
    """Extract an integer JSON field, or null if it has another type."""
    is_integer = f"json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN try_cast({json_text(document, key)} AS {data_type}) END"


def json_double(document: str, key: str) -> str:
    """Extract a numeric JSON field as a double, or null if it has another type."""
    is_numeric = f"json_type({document}, '$.{key}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_numeric} THEN try_cast({json_text(document, key)} AS double) END"


def deduplicate_trips(table: str) -> str:
    """Build a subquery that keeps one raw row per trip key, excluding rows with a null vendor."""
    vendor_col, pickup_col, *tiebreak_cols = TABLE_COLUMNS[table]
    order_by = ", ".join(f"{name} NULLS LAST" for name in tiebreak_cols)
    return f"""(
        SELECT * FROM {table} WHERE {vendor_col} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {vendor_col}, {pickup_col}, pulocationid ORDER BY {order_by}) = 1
    )"""


def stage_trips(source: str, service: str, extra_columns: str = "") -> str:
    """Project raw rows to the unioned trip schema, excluding rows with a null vendor."""
    is_green = service == "Green"
    prefix = "lpep" if is_green else "tpep"
    return f"""
        SELECT vendorid AS vendor_id, ratecodeid AS rate_code_id,
               pulocationid AS pickup_location_id, dolocationid AS dropoff_location_id,
               {prefix}_pickup_datetime AS pickup_datetime, {prefix}_dropoff_datetime AS dropoff_datetime,
               store_and_fwd_flag, passenger_count, {as_money("trip_distance")} AS trip_distance,
               {"trip_type" if is_green else "1"} AS trip_type,
               {as_money("fare_amount")} AS fare_amount, {as_money("extra")} AS extra, {as_money("mta_tax")} AS mta_tax,
               {as_money("tip_amount")} AS tip_amount, {as_money("tolls_amount")} AS tolls_amount,
               {as_money("ehail_fee" if is_green else "0")} AS ehail_fee,
               {as_money("improvement_surcharge")} AS improvement_surcharge,
               {as_money("total_amount")} AS total_amount, payment_type, '{service}' AS service_type {extra_columns}
        FROM {source} WHERE vendorid IS NOT NULL
    """


def revenue_report(source: str) -> str:
    """Build the per-location revenue query over raw rows with ``pickup_datetime`` and ``service_type``."""
    return f"""
        SELECT CAST(pulocationid AS bigint) AS revenue_zone,
               CAST(date_trunc('month', pickup_datetime) AS timestamp) AS revenue_month, service_type,
               sum(fare_amount) AS revenue_monthly_fare,
               sum(COLUMNS('^(extra|mta_tax|(?:tip|tolls|total)_amount|.*_surcharge)$')) AS "revenue_monthly_\\1",
               avg(COLUMNS('^(passenger_count|trip_distance)$')) AS "avg_monthly_\\1"
        FROM {source} GROUP BY ALL
    """


UNIONED_TRIPS = f"({stage_trips('green_tripdata', 'Green')} UNION ALL {stage_trips('yellow_tripdata', 'Yellow')})"
DEDUPLICATED_TRIPS = f"""(
    {stage_trips(deduplicate_trips("green_tripdata"), "Green")} UNION ALL {stage_trips(deduplicate_trips("yellow_tripdata"), "Yellow")}
)"""
COMBINED_RAW_TRIPS = """(
    SELECT * EXCLUDE (ehail_fee, trip_type)
             RENAME (lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime),
           'green' AS service_type
    FROM green_tripdata
    UNION ALL BY NAME
    SELECT * RENAME (tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime),
           'yellow' AS service_type
    FROM yellow_tripdata
)"""
