"""DuckDB reference queries for the expected results of the API plans."""

from farebox.plans.common_sql import (
    as_time,
    json_double,
    json_integer,
    json_text,
    try_parse_json,
)

_PAGES = f"(SELECT load_id, page_no, endpoint, {try_parse_json('body')} AS body FROM api_pages)"

LOAD_TAXI_API_PAGES = f"""
    WITH listed AS (
        SELECT * FROM {_PAGES} WHERE endpoint = 'taxi_data' AND json_type(body) = 'ARRAY'
        QUALIFY NOT bool_or(json_array_length(body) = 0) OVER (PARTITION BY load_id ORDER BY page_no)
    ), records AS (
        SELECT load_id, page_no, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS place
        FROM (SELECT *, json_extract(body, '$[*]') AS items FROM listed)
    )
    SELECT load_id, page_no, CAST(place AS int) AS record_no,
           {as_time(json_text("item", "Trip_Pickup_DateTime"))} AS trip_pickup_date_time,
           {as_time(json_text("item", "Trip_Dropoff_DateTime"))} AS trip_dropoff_date_time,
           {json_integer("item", "Passenger_Count")} AS passenger_count,
           {json_double("item", "Trip_Distance")} AS trip_distance,
           {json_text("item", "Payment_Type")} AS payment_type,
           {json_double("item", "Fare_Amt")} AS fare_amt,
           {json_double("item", "Tip_Amt")} AS tip_amt,
           {json_double("item", "Total_Amt")} AS total_amt
    FROM records
"""

_BOOKS = f"""(
    SELECT load_id, page_no, unnest(items) AS book, CAST(generate_subscripts(items, 1) - 1 AS int) AS doc_no
    FROM (SELECT *, json_extract(body, '$.docs[*]') AS items FROM {_PAGES} WHERE endpoint = 'books')
)"""

LOAD_BOOK_SEARCH = f"""
    SELECT load_id, page_no, doc_no, {json_text("book", "key")} AS book_key, {json_text("book", "title")} AS title,
           {json_integer("book", "first_publish_year")} AS first_publish_year,
           {json_integer("book", "number_of_pages_median")} AS number_of_pages_median,
           {json_double("book", "ratings_average")} AS ratings_average,
           {json_integer("book", "ratings_count")} AS ratings_count
    FROM {_BOOKS}
"""

LOAD_BOOK_AUTHORS = f"""
    SELECT load_id, page_no, doc_no, CAST(generate_subscripts(authors, 1) - 1 AS int) AS author_no,
           {json_text("book", "key")} AS book_key, unnest(authors) AS author_name
    FROM (SELECT *, json_extract_string(book, '$.author_name[*]') AS authors FROM {_BOOKS})
"""

API_DATE_RANGE = f"""
    SELECT count(*) AS total_rows,
           min(trip_pickup_date_time) AS first_pickup, max(trip_pickup_date_time) AS last_pickup,
           min(trip_dropoff_date_time) AS first_dropoff, max(trip_dropoff_date_time) AS last_dropoff
    FROM ({LOAD_TAXI_API_PAGES})
"""

API_PAYMENT_SHARE = rf"""
    SELECT payment_type, trips, 100 * trips / sum(trips) OVER () AS share_percent,
           100 * sum(if(lower(payment_type) = 'credit', trips, 0)) OVER () / sum(trips) OVER () AS credit_percent
    FROM (
        SELECT trim(coalesce(payment_type, ''), E' \t\r\n') AS payment_type, count(*) AS trips
        FROM ({LOAD_TAXI_API_PAGES}) GROUP BY 1
    )
"""

API_TIP_SUMMARY = f"""
    SELECT count(*) AS total_records, coalesce(sum(tip_amt), 0) AS total_tips,
           count(*) FILTER (tip_amt > 0) AS tipped_trips,
           100 * tipped_trips / nullif(total_records, 0) AS tipped_percent,
           total_tips / nullif(total_records, 0) AS avg_tip_all,
           total_tips / nullif(tipped_trips, 0) AS avg_tip_tipped
    FROM ({LOAD_TAXI_API_PAGES})
"""
