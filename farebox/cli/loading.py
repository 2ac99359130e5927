"""Commands for ingesting files into tables and inspecting the catalog."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from farebox.cli.addresses import resolve_database
from farebox.jobs import importing, landing, loading
from farebox.operators.type_detection import SAMPLE_LINES, infer_file_schemas
from farebox.schemas import FHVHV_FILE_SCHEMA, RAW_TABLE_SCHEMAS, SERVICES, ServiceName
from farebox.sinks.catalog import create_schema, save_table
from farebox.sinks.database import CHUNK_ROWS
from farebox.sources import catalog
from farebox.sources.csv_files import read_head
from farebox.sources.tables import read_raw_trips, read_trips


def import_months(
    spark: SparkSession, *, service: ServiceName, source: str, data_dir: str
) -> None:
    """Put the downloaded files named like yellow_tripdata_2024-01.parquet into a data folder, month by month."""
    print(
        "imported", *importing.import_months(spark, source, data_dir, SERVICES[service])
    )


def import_lookup(
    spark: SparkSession,
    *,
    name: Literal["taxi_zone_lookup", "payment_type_lookup"],
    file: str,
    data_dir: str,
) -> None:
    """Overwrite a lookup table in a data directory with the contents of a CSV file."""
    importing.import_lookup(spark, file, data_dir, name)


def import_pages(spark: SparkSession, *, source: str, data_dir: str) -> None:
    """Overwrite a data directory's API responses with files saved as <endpoint>/<load id>/<page number>.json."""
    importing.import_pages(spark, source, data_dir)


def land_months(
    spark: SparkSession,
    *,
    service: ServiceName,
    source: str,
    target: str,
    files_per_month: int = landing.FILES_PER_MONTH,
) -> None:
    """Convert a service's year/month CSV directories to typed Parquet.

    Pass --files-per-month 0 to skip the shuffle, so that each task writes out the files it reads.
    """
    landing.land_months(
        spark, source, target, SERVICES[service].file_schema, files_per_month
    )


def land_dispatched(
    spark: SparkSession, *, source: str, target: str, files: int = landing.EVEN_FILES
) -> None:
    """Convert app-dispatched (FHVHV) trips from CSV to evenly sized Parquet files in a new directory."""
    landing.land_evenly(spark, source, target, FHVHV_FILE_SCHEMA, files)


def propose_schema(
    spark: SparkSession, *, file: str, sample_lines: int = SAMPLE_LINES
) -> DataFrame:
    """Infer a CSV file's schema from its header and first data lines."""
    return infer_file_schemas(
        read_head(spark, file, sample_lines + 1), sample_lines
    ).orderBy("ordinal")


def load_raw_table(spark: SparkSession, *, source: str, table: str) -> DataFrame:
    """Load a directory of CSV files into a table, inferring the schema."""
    return landing.load_raw_table(spark, source, table)


def load_database(
    spark: SparkSession,
    *,
    source: str,
    url: str,
    year: int,
    month: int,
    table: str,
    rejects: str,
    user: str | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> None:
    """Overwrite a JDBC table with one month of yellow CSV files, quarantining malformed lines."""
    landing.load_yellow_month(
        spark,
        source,
        resolve_database(url, user),
        year,
        month,
        table,
        rejects,
        chunk_rows,
    )


def load_months(
    spark: SparkSession,
    *,
    trips: str,
    first_month: str,
    last_month: str,
    dataset: str,
    table: str,
    grouped: bool = False,
) -> None:
    """Copy a range of monthly files (yyyy-MM) to a dataset directory and overwrite a table with them.

    Pass --grouped to skip the shuffle when each input file contains a single month.
    """
    row_count = loading.load_months(
        read_trips(spark, trips), first_month, last_month, dataset, table, grouped
    )
    print(f"loaded {row_count} rows")


def reload_table(spark: SparkSession, *, trips: str, table: str) -> None:
    """Overwrite a managed table with Parquet trips. The existing rows are preserved if the write fails."""
    save_table(read_trips(spark, trips), table)


def backfill(
    spark: SparkSession,
    *,
    data_dir: str,
    services: Sequence[ServiceName],
    first_month: str,
    last_month: str,
    staging: str,
    schema: str,
    monthly_tables: bool = False,
    grouped: bool = False,
) -> None:
    """Backfill a range of months (yyyy-MM) into each service's table, overwriting only those months.

    Pass --grouped to skip the shuffle when each input file contains a single month.
    """
    trips_by_service = read_raw_trips(spark, data_dir, services)
    loading.backfill(
        spark, trips_by_service, first_month, last_month, staging, schema, grouped
    )
    if monthly_tables:
        for service in trips_by_service:
            loading.register_monthly_tables(spark, f"{schema}.{service.table}")


def expose_and_copy(
    spark: SparkSession, *, folder: str, schema: str, name: str
) -> None:
    """Register a directory of staged monthly files as an external table and copy it to a managed table."""
    loading.expose_and_copy(
        spark, folder, spark.read.parquet(folder).schema, schema, name
    )


def load_api_pages(spark: SparkSession, *, pages: str, schema: str) -> None:
    """Reload the taxi_data, books and book_authors tables from saved API responses."""
    pages_df = spark.read.schema(RAW_TABLE_SCHEMAS["api_pages"]).parquet(pages)
    for loader in (loading.load_api_trips, loading.load_books, loading.load_authors):
        loader(pages_df, create_schema(spark, schema))


def register_raw(
    spark: SparkSession, *, data_dir: str, schema: str, tables: Sequence[str]
) -> None:
    """Register a data directory's raw tables in the catalog without copying the data."""
    loading.register_raw_tables(spark, data_dir, create_schema(spark, schema), tables)


def count_rows(
    spark: SparkSession,
    *,
    schema: str,
    like: str | None = None,
    unlike: str | None = None,
) -> DataFrame:
    """Count the rows in each table of a schema, including or excluding tables by SQL LIKE pattern."""
    tables = catalog.find_tables(spark, schema, like or "%", unlike)
    return catalog.count_table_rows(spark, schema, tables).orderBy("table_name")


def describe(spark: SparkSession, *, schema: str) -> None:
    """Print the CREATE statement of every table and view in a schema."""
    for table in catalog.find_tables(spark, schema):
        print(catalog.get_table_ddl(spark, f"{schema}.{table}"), end=";\n\n")
