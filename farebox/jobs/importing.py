"""Import downloaded files into the data directory."""

from __future__ import annotations

from pyspark.sql import SparkSession

from farebox.errors import UsageError
from farebox.operators.checks import require_unique_key
from farebox.schemas import RAW_TABLE_SCHEMAS, Service
from farebox.sinks.parquet import replace_folders, require_apart
from farebox.sources.csv_files import read_lookup
from farebox.sources.downloads import (
    find_monthly_files,
    read_monthly_files,
    read_page_files,
)
from farebox.sources.tables import table_path


def import_months(
    spark: SparkSession, download_dir: str, data_dir: str, service: Service
) -> list[str]:
    """Load a service's monthly Parquet files into its raw table and return the imported months.

    Only those months are overwritten. The table is partitioned by ``file_month``, so downstream jobs can use
    partition pruning. The import does not shuffle.
    """
    paths = find_monthly_files(spark, download_dir, service.table)
    if not paths:
        raise UsageError(
            f"{download_dir} has no file named like {service.table}_2024-01.parquet"
        )
    trips = read_monthly_files(spark, paths, RAW_TABLE_SCHEMAS[service.table])
    replace_folders(trips, table_path(data_dir, service.table), ["file_month"])
    return list(paths)


def import_lookup(
    spark: SparkSession, csv_path: str, data_dir: str, table_name: str
) -> None:
    """Overwrite a lookup table from a CSV file, rejecting duplicate or null keys that would corrupt join results."""
    schema = RAW_TABLE_SCHEMAS[table_name]
    target_path = table_path(data_dir, table_name)
    require_apart(spark, target_path, csv_path)
    require_unique_key(
        read_lookup(spark, csv_path, schema), schema.names[:1]
    ).write.parquet(target_path, "overwrite")


def import_pages(spark: SparkSession, download_dir: str, data_dir: str) -> None:
    """Overwrite the API response table from a directory of JSON files. Bodies are stored as is, even if malformed."""
    target_path = table_path(data_dir, "api_pages")
    require_apart(spark, target_path, download_dir)
    read_page_files(spark, download_dir).write.parquet(target_path, "overwrite")
