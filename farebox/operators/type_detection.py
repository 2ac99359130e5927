"""Column type inference for CSV data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.parsing import (
    DECIMAL_PATTERN,
    parse_integer,
    parse_number,
    parse_time,
    parse_whole_number,
)
from farebox.names import quoted

SAMPLE_LINES = 1000
MAJORITY_PERCENT = 95

TYPE_PARSERS = {
    "bigint": parse_whole_number,
    "double": parse_number,
    "timestamp": parse_time,
    "string": lambda text: text,
}


def infer_file_schemas(
    lines_df: DataFrame, sample_lines: int = SAMPLE_LINES
) -> DataFrame:
    """For each file and column, infer the narrowest type that parses every value in the file's first lines.

    ``lines_df`` has ``file_name``, ``line_no`` and ``line``. Repeated headers and lines whose field count
    differs from the header's are excluded from the sample.
    """
    headers_df = lines_df.filter("line_no = 1").select(
        "file_name", F.col("line").alias("header")
    )
    first_lines_df = lines_df.filter(
        F.col("line_no").between(1, sample_lines + 1)
    ).join(headers_df, "file_name")
    line, header = F.col("line"), F.col("header")
    is_sample = (line != header) & (
        F.size(F.split(line, ",")) == F.size(F.split(header, ","))
    )
    cells_df = first_lines_df.filter((F.col("line_no") == 1) | is_sample).select(
        "file_name",
        (F.col("line_no") > 1).alias("sampled"),
        F.posexplode(F.split(line, ",")).alias("pos", "text"),
    )
    sampled, text = F.col("sampled"), F.col("text")

    def all_values_match(condition: Column) -> Column:
        return F.bool_and(F.when(sampled & (text != ""), condition))

    data_type = (
        F.when(all_values_match(parse_integer(text).isNotNull()), "bigint")
        .when(all_values_match(text.rlike(DECIMAL_PATTERN)), "double")
        .when(all_values_match(parse_time(text).isNotNull()), "timestamp")
        .otherwise("string")
    )
    return cells_df.groupBy("file_name", (F.col("pos") + 1).alias("ordinal")).agg(
        F.max(F.when(~sampled, text)).alias("column_name"),
        data_type.alias("data_type"),
        F.count_if(sampled).alias("sample_rows"),
        F.count_if(sampled & (text == "")).alias("empty_values"),
    )


def detect_types(df: DataFrame, percent: int = MAJORITY_PERCENT) -> dict[str, str]:
    """Infer the type of each string column from all rows, tolerating a few malformed values.

    A column is numeric or a timestamp if at least ``percent`` of its non-null values are. A numeric column is
    ``bigint`` if all its numbers are whole.
    """
    cells_df = df.select(
        F.posexplode(F.array(*map(quoted, df.columns))).alias("pos", "text")
    ).dropna()
    text = F.col("text")
    numeric_count = F.count_if(text.rlike(DECIMAL_PATTERN))

    def meets_threshold(count: Column) -> Column:
        return count * 100 >= F.count("*") * percent

    data_type = (
        F.when(
            meets_threshold(numeric_count)
            & (F.count(parse_whole_number(text)) == numeric_count),
            "bigint",
        )
        .when(meets_threshold(numeric_count), "double")
        .when(meets_threshold(F.count(parse_time(text))), "timestamp")
    )
    detected_types = dict(cells_df.groupBy("pos").agg(data_type).collect())
    return {
        name: detected_types.get(position) or "string"
        for position, name in enumerate(df.columns)
    }


def cast_to_detected_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast string columns to their detected types. Values that fail to parse become null."""
    return df.select(
        *[
            TYPE_PARSERS[dtype](F.col(quoted(name))).alias(name)
            for name, dtype in types.items()
        ]
    )
