"""DuckDB reference queries for the landing plans."""

from __future__ import annotations

from farebox.plans.common_sql import (
    GREEN_COLUMNS,
    YELLOW_COLUMNS,
    as_double,
    as_integer,
    as_time,
    is_number,
    revenue_report,
)

_FHVHV_COLUMNS = (
    "hvfhs_license_num dispatching_base_num pickup_datetime dropoff_datetime pulocationid dolocationid sr_flag"
).split()


def _parse_field(name: str, ordinal: int, integer: str) -> str:
    expr = f"nullif(fields[{ordinal}], '')"
    if name.endswith("datetime"):
        return as_time(expr)
    if name.endswith(("flag", "num")):
        return expr
    return (
        as_integer(expr, integer)
        if name.endswith(("id", "count", "type"))
        else as_double(expr)
    )


def _typed(
    service: str,
    columns: list[str],
    extra_columns: str = "",
    integer: str = "int",
    where: str = "true",
) -> str:
    select_list = ", ".join(
        f"{_parse_field(name, ordinal, integer)} AS {name}"
        for ordinal, name in enumerate(columns, 1)
    )
    return f"""
        SELECT {select_list} {extra_columns}
        FROM (SELECT *, string_split(line, ',') AS fields FROM trip_csv_lines)
        WHERE service = '{service}' AND line_no <> 1 AND line <> '' AND {where}
    """


def _select_rejected_lines(service: str, columns: list[str]) -> str:
    parse_error_cases = " ".join(
        f"WHEN fields[{ordinal}] <> '' AND {_parse_field(name, ordinal, 'int')} IS NULL THEN '{name}'"
        for ordinal, name in enumerate(columns, 1)
    )
    return f"""
        SELECT service, file_name, CASE WHEN len(fields) <> {len(columns)} THEN 'field_count' {parse_error_cases} END AS fault,
               line
        FROM (SELECT *, string_split(line, ',') AS fields FROM trip_csv_lines)
        WHERE service = '{service}' AND line_no <> 1 AND line <> '' AND fault IS NOT NULL
    """


_PARTITION_COLUMNS = ", CAST(file_month[:4] AS int) AS folder_year, CAST(file_month[6:] AS int) AS folder_month"

LAND_GREEN_CSV = _typed("green", GREEN_COLUMNS, _PARTITION_COLUMNS)
LAND_YELLOW_CSV = _typed("yellow", YELLOW_COLUMNS, _PARTITION_COLUMNS)
LAND_FHVHV_CSV = _typed("fhvhv", _FHVHV_COLUMNS)

_ALL_FIELDS_PARSEABLE = " AND ".join(
    f"(fields[{ordinal}] = '' OR {_parse_field(name, ordinal, 'bigint')} IS NOT NULL)"
    for ordinal, name in enumerate(YELLOW_COLUMNS, 1)
)
LOAD_YELLOW_MONTH_TO_DATABASE = _typed(
    "yellow",
    YELLOW_COLUMNS,
    integer="bigint",
    where=f"file_month = '2021-01' AND len(fields) = 18 AND {_ALL_FIELDS_PARSEABLE}",
)

REJECTED_CSV_LINES = f"{_select_rejected_lines('green', GREEN_COLUMNS)} UNION ALL {_select_rejected_lines('yellow', YELLOW_COLUMNS)}"

CSV_TO_REVENUE_REPORT = revenue_report(f"""(
    SELECT *, lpep_pickup_datetime AS pickup_datetime, 'green' AS service_type FROM ({LAND_GREEN_CSV})
    UNION ALL BY NAME
    SELECT *, tpep_pickup_datetime AS pickup_datetime, 'yellow' AS service_type FROM ({LAND_YELLOW_CSV})
)""")

_IS_WHOLE_NUMBER = rf"""
    {is_number("text")} AND NOT regexp_matches(text, '\.0*[1-9]')
    AND try_cast(regexp_replace(split_part(text, '.', 1), '^[+-]?$', '0') AS bigint) IS NOT NULL
"""
LOAD_RAW_TABLES_DETECTED_TYPES = f"""
    WITH headers AS (
        SELECT service, header, unnest(names) AS name, generate_subscripts(names, 1) AS ordinal, len(names) AS width
        FROM (SELECT DISTINCT service, line AS header, string_split(line, ',') AS names
              FROM trip_csv_lines WHERE line_no = 1)
    ), cells AS (
        SELECT h.service, ordinal, name, l.line, nullif(string_split(l.line, ',')[ordinal], '') AS text
        FROM headers h LEFT JOIN trip_csv_lines l
          ON l.service = h.service AND l.line <> header AND len(string_split(l.line, ',')) = width
    ), counts AS (
        SELECT service, ordinal, name, count(line) AS row_count, count(text) AS filled,
               count(*) FILTER ({is_number("text")}) AS numbers, count(*) FILTER ({_IS_WHOLE_NUMBER}) AS wholes,
               count({as_time("text")}) AS times
        FROM cells GROUP BY ALL
    )
    SELECT service, CAST(ordinal AS int) AS ordinal, lower(name) AS column_name,
           CASE WHEN filled = 0 THEN 'string'
                WHEN 100 * numbers >= 95 * filled THEN if(wholes = numbers, 'bigint', 'double')
                WHEN 100 * times >= 95 * filled THEN 'timestamp' ELSE 'string' END AS data_type,
           row_count,
           CASE data_type WHEN 'string' THEN filled WHEN 'timestamp' THEN times ELSE numbers END AS filled_rows
    FROM counts
"""

INFER_CSV_SCHEMA_SAMPLE = f"""
    WITH headers AS (
        SELECT file_name, header, unnest(names) AS name, generate_subscripts(names, 1) AS ordinal, len(names) AS width
        FROM (SELECT file_name, line AS header, string_split(line, ',') AS names FROM trip_csv_lines WHERE line_no = 1)
    ), cells AS (
        SELECT h.file_name, ordinal, name, l.line, nullif(string_split(l.line, ',')[ordinal], '') AS text
        FROM headers h LEFT JOIN trip_csv_lines l
          ON l.file_name = h.file_name AND l.line_no BETWEEN 2 AND 1001
         AND l.line <> header AND len(string_split(l.line, ',')) = width
    )
    SELECT file_name, CAST(ordinal AS int) AS ordinal, name AS column_name,
           CASE count(text) WHEN 0 THEN 'string'
                WHEN count({as_integer("text")}) THEN 'bigint'
                WHEN count(*) FILTER ({is_number("text")}) THEN 'double'
                WHEN count({as_time("text")}) THEN 'timestamp' ELSE 'string' END AS data_type,
           count(line) AS sample_rows, count(line) - count(text) AS empty_values
    FROM cells GROUP BY file_name, ordinal, name
"""
