"""Parse records from saved web API responses.

``pages`` has one row per response: ``load_id`` (one paginated fetch), ``page_no``, ``endpoint``, ``body``.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from farebox.functions.parsing import parse_time
from farebox.names import snake_case
from farebox.operators.documents import (
    STRICT_JSON_OPTIONS,
    STRING_ARRAY,
    with_parsed_json,
)
from farebox.operators.lookup import broadcast_if_few
from farebox.schemas import BIGINT, DOUBLE, STRING, TIMESTAMP_NTZ, make_schema

# Record schemas for each API, using the API's original field names.
TRIP_FIELDS = make_schema(
    Trip_Pickup_DateTime=TIMESTAMP_NTZ,
    Trip_Dropoff_DateTime=TIMESTAMP_NTZ,
    Passenger_Count=BIGINT,
    Trip_Distance=DOUBLE,
    Payment_Type=STRING,
    Fare_Amt=DOUBLE,
    Tip_Amt=DOUBLE,
    Total_Amt=DOUBLE,
)
BOOK_FIELDS = make_schema(
    key=STRING,
    title=STRING,
    author_name=ArrayType(STRING),
    first_publish_year=BIGINT,
    number_of_pages_median=BIGINT,
    ratings_average=DOUBLE,
    ratings_count=BIGINT,
)

PAGES_PER_BLOCK = 256

EMPTY_ARRAY = r"^[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z"
# A string-encoded JSON object starts with optional whitespace and a brace, or an escape sequence for either.
QUOTED_OBJECT = r'" *(?:\{|\\[trn]|\\u00[027])'
ESCAPED_QUOTE_OR_BACKSLASH = r'\\(?:["\\]|u0022)'


def find_pagination_ends(pages: DataFrame) -> DataFrame:
    """Return each load's first empty page number as ``_end``, for every ``_block`` with stale pages beyond it.

    A load can have any number of pages, so its end is computed from per-block aggregates and joined back by block.
    """
    empty_page_no = F.when(F.col("body").rlike(EMPTY_ARRAY), F.col("page_no"))
    return (
        _with_block_id(pages)
        .groupBy("load_id", "_block")
        .agg(F.min(empty_page_no).alias("_end"), F.max("page_no").alias("_last"))
        .withColumn("_end", F.min("_end").over(Window.partitionBy("load_id")))
        .filter("_last > _end")
        .drop("_last")
    )


def explode_page_records(
    pages: DataFrame, fields: StructType, position_col: str, selector: str | None = None
) -> DataFrame:
    """Explode each page's JSON array into rows, with the index in ``position_col`` and snake-case field names.

    The array is either the body itself or its ``selector`` field. Any other body produces no rows. Elements are
    parsed independently, and non-object elements produce null fields.
    """
    page_schema = make_schema(**{selector: STRING_ARRAY}) if selector else STRING_ARRAY

    def get_records_array(page: Column) -> Column:
        return page[selector] if selector else page

    # Parsed as a string, a string-encoded object looks like a real one. Masking escaped quotes tells them
    # apart, because it leaves no quotes in the string-encoded one.
    masked_page = F.from_json(
        F.regexp_replace("body", ESCAPED_QUOTE_OR_BACKSLASH, "_"),
        page_schema,
        STRICT_JSON_OPTIONS,
    )
    masked_elements = F.coalesce(
        F.when(F.col("body").rlike(QUOTED_OBJECT), get_records_array(masked_page)),
        F.array(),
    )
    zipped_elements = F.arrays_zip(
        get_records_array(F.col("_page")).alias("text"), masked_elements.alias("probe")
    )
    elements_df = (
        with_parsed_json(pages, "body", page_schema, "_page")
        .select(
            "load_id",
            "page_no",
            F.posexplode(zipped_elements).alias(position_col, "_element"),
        )
        .withColumn(
            "_element",
            F.expr("""if(NOT contains(_element.probe, '"'), NULL, _element.text)"""),
        )
    )
    json_schema = make_schema(
        **{
            field.name: STRING if field.dataType == TIMESTAMP_NTZ else field.dataType
            for field in fields
        }
    )
    parsed_df = elements_df.withColumn(
        "_element", F.from_json("_element", json_schema, STRICT_JSON_OPTIONS)
    )
    columns = []
    for field in fields:
        value = F.col("_element")[field.name]
        columns.append(
            (parse_time(value) if field.dataType == TIMESTAMP_NTZ else value).alias(
                snake_case(field.name)
            )
        )
    return parsed_df.select("load_id", "page_no", position_col, *columns)


def parse_api_trips(
    pages: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Parse each load's trips up to its first empty page. Pass ``columns`` to skip parsing the other fields."""
    fields = StructType(
        [
            field
            for field in TRIP_FIELDS
            if columns is None or snake_case(field.name) in columns
        ]
    )
    pages = pages.filter("endpoint = 'taxi_data'")
    trips_df = explode_page_records(pages, fields, "record_no")
    joined_df = _with_block_id(trips_df).join(
        broadcast_if_few(find_pagination_ends(pages)), ["load_id", "_block"], "left"
    )
    return joined_df.filter("_end IS NULL OR page_no < _end").select(*trips_df.columns)


def parse_api_books(pages: DataFrame) -> DataFrame:
    """Parse books from the search responses, each with its array of authors."""
    books_df = explode_page_records(
        pages.filter("endpoint = 'books'"), BOOK_FIELDS, "doc_no", selector="docs"
    )
    return books_df.withColumnRenamed("key", "book_key")


def _with_block_id(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_block", F.floor(F.col("page_no") / PAGES_PER_BLOCK))
