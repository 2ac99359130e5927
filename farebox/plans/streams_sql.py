"""DuckDB reference queries for the streaming plans. Published payload text cannot be reproduced in SQL."""

from __future__ import annotations

from farebox.plans.common_sql import (
    as_time,
    finite_or_null,
    json_double,
    json_integer,
    json_text,
    try_parse_json,
)


def _parse_payloads(topic: str) -> str:
    return f"(SELECT *, {try_parse_json('payload')} AS body FROM {topic})"


def _sessionize(events: str) -> str:
    return f"""
        WITH marked AS (
            SELECT pulocationid, event_time,
                   event_time > lag(event_time) OVER (PARTITION BY pulocationid ORDER BY event_time)
                                + INTERVAL 5 MINUTE AS opens
            FROM {events} WHERE event_time IS NOT NULL
        ), numbered AS (
            SELECT *, count(*) FILTER (opens) OVER (PARTITION BY pulocationid ORDER BY event_time) AS session
            FROM marked
        )
        SELECT min(event_time) AS session_start, max(event_time) + INTERVAL 5 MINUTE AS session_end,
               pulocationid, count(*) AS num_trips
        FROM numbered GROUP BY pulocationid, session
    """


def _aggregate_revenue_by_window(window: str, events: str) -> str:
    return f"""
        SELECT time_bucket(INTERVAL {window}, event_time) AS window_start, pulocationid,
               count(*) AS num_trips, sum(total_amount) AS total_revenue
        FROM {events} WHERE event_time IS NOT NULL GROUP BY ALL
    """


_RIDE_TIME = f"try(epoch_ms({json_integer('body', 'tpep_pickup_datetime')}))"
_GREEN_TIME = as_time(json_text("body", "lpep_pickup_datetime"))
_SHARED_FIELDS = f"""
    {json_integer("body", "PULocationID", "int")} AS pulocationid,
    {json_integer("body", "DOLocationID", "int")} AS dolocationid,
    {json_double("body", "trip_distance")} AS trip_distance, {json_double("body", "total_amount")} AS total_amount
"""
_RIDES = f"""(
    SELECT msg_offset, received_at, {_SHARED_FIELDS}, {_RIDE_TIME} AS event_time
    FROM {_parse_payloads("ride_messages")} WHERE json_type(body) = 'OBJECT'
)"""
_GREEN_TRIPS = f"""(
    SELECT {_SHARED_FIELDS}, {_GREEN_TIME} AS event_time,
           {json_double("body", "passenger_count")} AS passenger_count,
           {json_double("body", "tip_amount")} AS tip_amount,
           {json_text("body", "lpep_pickup_datetime")} AS pickup_datetime,
           {json_text("body", "lpep_dropoff_datetime")} AS dropoff_datetime
    FROM {_parse_payloads("green_messages")} WHERE json_type(body) = 'OBJECT'
)"""
_RIDES_WITH_WATERMARK = f"""(
    SELECT *, max(event_time) OVER (ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest,
           time_bucket(INTERVAL 1 HOUR, event_time) + INTERVAL 1 HOUR AS window_end,
           coalesce(window_end <= latest - INTERVAL 5 SECOND, false) AS dropped,
           window_end <= max(event_time) OVER () - INTERVAL 5 SECOND AS closed
    FROM {_RIDES} WHERE event_time IS NOT NULL
)"""

STREAM_RIDES_TO_TABLE = f"""
    SELECT pulocationid, dolocationid, trip_distance, total_amount, event_time AS pickup_datetime FROM {_RIDES}
"""

STREAM_RIDES_FROM_LATEST = (
    f"{STREAM_RIDES_TO_TABLE} WHERE received_at >= TIMESTAMP '2025-11-16'"
)

STREAM_GREEN_TO_TABLE = f"""
    SELECT pulocationid, dolocationid, passenger_count, trip_distance, tip_amount, total_amount,
           pickup_datetime, dropoff_datetime
    FROM {_GREEN_TRIPS}
"""

STREAM_REJECTED_MESSAGES = " UNION ALL ".join(
    f"""
    SELECT '{topic}' AS topic, msg_offset,
           CASE WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
                WHEN {json_text("body", time_field)} IS NULL THEN 'no_event_time' ELSE 'bad_event_time' END AS reason,
           payload
    FROM {_parse_payloads(table)} WHERE {time_expr} IS NULL
    """
    for topic, table, time_field, time_expr in (
        ("rides", "ride_messages", "tpep_pickup_datetime", _RIDE_TIME),
        ("green-trips", "green_messages", "lpep_pickup_datetime", _GREEN_TIME),
    )
)

STREAM_REVENUE_5MIN_UPSERT = _aggregate_revenue_by_window("5 MINUTE", _GREEN_TRIPS)

STREAM_PICKUPS_5MIN = (
    f"SELECT * EXCLUDE (total_revenue) FROM ({STREAM_REVENUE_5MIN_UPSERT})"
)

STREAM_FINISHED_PICKUPS_5MIN = f"""
    SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, pulocationid, num_trips
    FROM ({STREAM_PICKUPS_5MIN}) WHERE window_end <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM {_GREEN_TRIPS})
"""

STREAM_HOPPING_PICKUPS = f"""
    SELECT window_start, window_start + INTERVAL 5 MINUTE AS window_end, pulocationid, count(*) AS num_trips
    FROM (SELECT pulocationid, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
          FROM {_GREEN_TRIPS} WHERE event_time IS NOT NULL)
    GROUP BY ALL
"""

STREAM_RIDES_HOURLY_REVENUE = _aggregate_revenue_by_window("1 HOUR", _RIDES)

STREAM_HOURLY_TIPS = f"""
    SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS num_trips,
           sum(tip_amount) AS total_tips, sum(total_amount) AS total_revenue
    FROM (SELECT *, date_trunc('hour', event_time) AS window_start FROM {_GREEN_TRIPS} WHERE event_time IS NOT NULL)
    GROUP BY ALL
"""

STREAM_PICKUP_SESSIONS = _sessionize(_GREEN_TRIPS)

STREAM_FINISHED_PICKUP_SESSIONS = f"""
    FROM ({STREAM_PICKUP_SESSIONS}) WHERE session_end <= (SELECT max(event_time) - INTERVAL 5 SECOND FROM {_GREEN_TRIPS})
"""

STREAM_LONG_TRIP_COUNT = f"SELECT count(*) AS trips, count(*) FILTER (trip_distance > 5) AS long_trips FROM {_GREEN_TRIPS}"

STREAM_RESTART_AND_FULL_REFRESH = f"""
    SELECT run_name, date_trunc('hour', event_time) AS window_start,
           count(*) AS num_trips, sum(total_amount) AS total_revenue
    FROM (SELECT *, unnest(['stopped', 'resumed', 'refreshed']) AS run_name FROM {_RIDES})
    WHERE event_time IS NOT NULL AND (run_name <> 'stopped' OR received_at < TIMESTAMP '2025-11-16')
    GROUP BY ALL
"""

STREAM_WATERMARK_CLOSED_WINDOWS = _aggregate_revenue_by_window(
    "1 HOUR", f"(FROM {_RIDES_WITH_WATERMARK} WHERE closed AND NOT dropped)"
)

STREAM_DROPPED_RIDES = _aggregate_revenue_by_window(
    "1 HOUR", f"(FROM {_RIDES_WITH_WATERMARK} WHERE dropped)"
)

STREAM_LATE_MESSAGES = f"""
    SELECT CAST(received_at AS date) AS arrival_date,
           CASE WHEN lag_ms = 0 THEN 'in_order' WHEN lag_ms <= 5000 THEN 'tolerated'
                WHEN dropped THEN 'window_closed' ELSE 'window_open' END AS lateness,
           count(*) AS messages, max(lag_ms) AS max_lag_ms
    FROM (SELECT *, greatest(epoch_ms(latest) - epoch_ms(event_time), 0) AS lag_ms FROM {_RIDES_WITH_WATERMARK})
    GROUP BY ALL
"""

_HOURLY_OVERVIEW = f"""
    SELECT window_start AS hour_start, num_trips, total_tips, busiest_window_trips,
           coalesce(sessions, 0) AS sessions, longest_session_trips
    FROM ({STREAM_HOURLY_TIPS})
    JOIN (SELECT date_trunc('hour', window_start) AS window_start, max(num_trips) AS busiest_window_trips
          FROM ({STREAM_PICKUPS_5MIN}) GROUP BY 1) USING (window_start)
    LEFT JOIN (SELECT date_trunc('hour', session_start) AS window_start, count(*) AS sessions,
                      max(num_trips) AS longest_session_trips
               FROM ({STREAM_PICKUP_SESSIONS}) GROUP BY 1) USING (window_start)
"""
STREAM_RESULTS_IN_SQL = f"""
    WITH earlier AS (FROM green_messages WHERE received_at < TIMESTAMP '2025-10-15 18:32:00')
    SELECT 'midway' AS stage, * FROM (WITH green_messages AS (FROM earlier) {_HOURLY_OVERVIEW})
    UNION ALL SELECT 'final', * FROM ({_HOURLY_OVERVIEW})
"""

_KEYED_RIDES = f"""(
    SELECT tpep_pickup_datetime AS event_time, pulocationid, {finite_or_null("total_amount")} AS total_amount
    FROM yellow_tripdata WHERE pulocationid IS NOT NULL
)"""
TRIPS_THROUGH_TOPIC_TO_DATABASE = _aggregate_revenue_by_window("1 HOUR", _KEYED_RIDES)

BUSIEST_PICKUP_WINDOWS = f"""
    SELECT CAST(row_number() OVER (ORDER BY num_trips DESC, window_start, pulocationid NULLS LAST) AS int) AS place, *
    FROM ({STREAM_PICKUPS_5MIN}) QUALIFY place <= 3
"""

LONGEST_PICKUP_SESSION = f"""
    SELECT pulocationid, session_start, session_end, num_trips FROM ({STREAM_PICKUP_SESSIONS})
    ORDER BY num_trips DESC, session_start, pulocationid NULLS LAST LIMIT 1
"""

TOP_TIP_HOUR = f"""
    SELECT window_start, total_tips FROM ({STREAM_HOURLY_TIPS})
    ORDER BY round(total_tips, 2) DESC NULLS LAST, window_start LIMIT 1
"""

BATCH_PICKUPS_5MIN = _aggregate_revenue_by_window(
    "5 MINUTE", "(SELECT *, lpep_pickup_datetime AS event_time FROM green_tripdata)"
)

BATCH_PICKUP_SESSIONS = _sessionize(
    "(SELECT *, tpep_pickup_datetime AS event_time FROM yellow_tripdata)"
)
