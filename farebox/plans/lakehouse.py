"""Bronze, silver and gold tables built from the ZIP code trip data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs import lakehouse
from farebox.jobs.loading import register_raw_tables
from farebox.workspace import Workspace

INGESTION_DATE = "2024-01"


def ingest_bronze_trips(
    spark: SparkSession, data_dir: str, *, ingestion_date: str = INGESTION_DATE
) -> DataFrame:
    """Ingest the source trips into a managed bronze table, adding only the ingestion date."""
    source, schema = _prepare_source_and_schema(spark, data_dir)
    return lakehouse.ingest_bronze(
        spark, source, spark.catalog.currentCatalog(), schema, ingestion_date
    )


def declared_tables_fare_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh two declared tables in dependency order and return total fares per pickup ZIP code."""
    return lakehouse.refresh_declared_tables(
        spark, *_prepare_source_and_schema(spark, data_dir), full_refresh=True
    )


def medallion_fare_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips and fares by pickup ZIP code after the silver layer drops null pickup times and duplicates."""
    return lakehouse.refine(
        spark,
        *_prepare_source_and_schema(spark, data_dir),
        INGESTION_DATE,
        run_id=INGESTION_DATE,
    )


def _prepare_source_and_schema(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    schema = Workspace(spark, "lakehouse").schema
    register_raw_tables(spark, data_dir, schema, ["zip_trips"])
    return f"{schema}.zip_trips", schema
