"""Readers for raw downloaded files whose paths identify their contents."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.operators.union import conform_to_schema, union_by_name
from farebox.parallel import run_in_parallel
from farebox.storage import HadoopPath

# Example: yellow_tripdata_2024-01.parquet
MONTHLY_FILE_PATTERN = re.compile(
    r"(?P<table>\w+)_(?P<month>[0-9]{4}-[0-9]{2})\.parquet"
)

# Example: taxi_data/7/12.json is page 12 of load 7 from the taxi_data endpoint
PAGE_FILE_PATTERN = r"/([^/]+)/([0-9]+)/([0-9]+)\.json$"


def find_monthly_files(spark: SparkSession, folder: str, table: str) -> dict[str, str]:
    """Return the paths of a table's monthly Parquet files in a folder, keyed by month."""
    matches = filter(
        None, map(MONTHLY_FILE_PATTERN.fullmatch, HadoopPath(spark, folder).names())
    )
    return {
        match["month"]: f"{folder}/{match[0]}"
        for match in matches
        if match["table"] == table
    }


def read_monthly_files(
    spark: SparkSession, paths_by_month: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Read and union monthly files, adding ``file_month`` and conforming each to ``schema``.

    Schemas drift between months (renamed, retyped, added or dropped columns), so each file is read with its own.
    """

    def read_month(month: str) -> DataFrame:
        return conform_to_schema(
            spark.read.parquet(paths_by_month[month]).withColumn(
                "file_month", F.lit(month)
            ),
            schema,
        )

    return union_by_name(run_in_parallel(spark, read_month, paths_by_month))


def read_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read API responses saved as ``<endpoint>/<load_id>/<page_no>.json``. Any other JSON path raises an error."""
    files_df = spark.read.text(
        folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    path = F.col("_metadata.file_path")
    validated_path = F.when(path.rlike(PAGE_FILE_PATTERN), path).otherwise(
        F.raise_error(F.concat(path, F.lit(" names no page")))
    )
    endpoint, load_id, page_no = (
        F.regexp_extract(validated_path, PAGE_FILE_PATTERN, group)
        for group in (1, 2, 3)
    )
    return files_df.select(
        load_id.cast("bigint").alias("load_id"),
        page_no.cast("bigint").alias("page_no"),
        endpoint.alias("endpoint"),
        F.col("value").alias("body"),
    )
