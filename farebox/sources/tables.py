"""Readers for Parquet inputs."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farebox.parallel import run_in_parallel
from farebox.schemas import RAW_TABLE_SCHEMAS, SERVICES, TIMESTAMP_NTZ, Service
from farebox.storage import HadoopPath, path_of_uri

PART_FILE_PATTERN = re.compile(r"/part-[^/]*$")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a raw table under ``data_dir``. It may be a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(RAW_TABLE_SCHEMAS[name]).parquet(
        table_path(data_dir, name)
    )


def read_raw_trips(
    spark: SparkSession, data_dir: str, service_names: Iterable[str] = tuple(SERVICES)
) -> dict[Service, DataFrame]:
    """Read raw trips for the given taxi services, or for all services by default."""
    return {
        SERVICES[name]: read_raw_table(spark, data_dir, SERVICES[name].table)
        for name in service_names
    }


def create_raw_views(spark: SparkSession, data_dir: str) -> None:
    """Register each raw table found in ``data_dir`` as a temporary view of the same name."""
    for name in RAW_TABLE_SCHEMAS:
        if HadoopPath(spark, table_path(data_dir, name)).exists():
            read_raw_table(spark, data_dir, name).createOrReplaceTempView(name)


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet trips from any source, normalized to lowercase column names and ``TIMESTAMP_NTZ`` timestamps.

    Timezone-aware timestamps are converted to local time in the session time zone.
    """
    trips_df = spark.read.parquet(path)
    ntz_casts = {
        name: trips_df[name].cast(TIMESTAMP_NTZ)
        for name, dtype in trips_df.dtypes
        if dtype == "timestamp"
    }
    return trips_df.withColumns(ntz_casts).toDF(*map(str.lower, trips_df.columns))


def read_parquet(
    spark: SparkSession, path: str, fallback_schema: StructType
) -> DataFrame:
    """Read a file, folder or glob with an inferred schema, or with ``fallback_schema`` if there are no files.

    Schemas may drift between datasets, each a standalone file or a folder of part files. In that case each is read
    with its own schema, and every column is widened to a common type.
    """
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(fallback_schema).parquet(path)
    files_by_dataset = defaultdict(list)
    for file in map(path_of_uri, df.inputFiles()):
        files_by_dataset[PART_FILE_PATTERN.sub("", file)].append(file)
    if len(files_by_dataset) == 1:
        return df
    schemas = run_in_parallel(
        spark,
        lambda files: spark.read.parquet(files[0]).schema,
        files_by_dataset.values(),
    )
    files_by_schema = defaultdict(list)
    for schema, files in zip(schemas, files_by_dataset.values()):
        files_by_schema[schema] += files
    if len(files_by_schema) == 1:
        return df
    dfs = [
        spark.read.schema(schema).parquet(*files)
        for schema, files in files_by_schema.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
