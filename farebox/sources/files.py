"""Data file listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def list_data_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``path`` and ``length`` of Parquet files under a folder, excluding marker and checksum files."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    return reader.load(folder).select("path", "length")
