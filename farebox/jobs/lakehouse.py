"""Medallion pipeline (bronze, silver, gold) for trips by ZIP code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.names import quote_qualified_name
from farebox.sinks.catalog import create_schema, save_table
from farebox.sinks.models import build_models, table


def ingest_bronze(
    spark: SparkSession,
    source_table: str,
    catalog: str,
    schema: str,
    ingestion_date: str,
) -> DataFrame:
    """Overwrite the managed table ``bronze_trips`` with the source rows plus an ``ingestion_date`` column."""
    namespace = create_schema(spark, f"{catalog}.{schema}")
    return save_table(
        _read_with_ingestion_date(spark, source_table, ingestion_date),
        f"{namespace}.bronze_trips",
    )


@table
def bronze_zip_trips(labelled_source: DataFrame) -> DataFrame:
    """Return the raw source rows with their ingestion date."""
    return labelled_source


@table
def silver_zip_trips(bronze_zip_trips: DataFrame) -> DataFrame:
    """Return deduplicated trips with a non-null pickup time."""
    return (
        bronze_zip_trips.filter("pickup_datetime IS NOT NULL")
        .drop("ingestion_date")
        .distinct()
    )


@table
def gold_fare_by_zip(silver_zip_trips: DataFrame) -> DataFrame:
    """Aggregate trip count and total fare by pickup ZIP code, including refunds."""
    trips_by_zip = silver_zip_trips.groupBy("pickup_zip")
    return trips_by_zip.agg(
        F.count("*").alias("trips"), F.sum("fare_amount").alias("total_fare")
    )


def refine(
    spark: SparkSession,
    source_table: str,
    schema: str,
    ingestion_date: str,
    run_id: str | None = None,
) -> DataFrame:
    """Materialize the bronze, silver and gold layers, each from its upstream table, and return gold.

    Retrying a failed run with the same ``run_id`` reuses the completed layers.
    """
    layers = (bronze_zip_trips, silver_zip_trips, gold_fare_by_zip)
    build_models(
        spark,
        layers,
        schema,
        {
            "labelled_source": _read_with_ingestion_date(
                spark, source_table, ingestion_date
            )
        },
        run_id,
    )
    return spark.table(quote_qualified_name(f"{schema}.{gold_fare_by_zip.name}"))


@table
def fare_by_zip(trips_copy: DataFrame) -> DataFrame:
    """Sum fares by pickup ZIP code, including duplicate trips."""
    return trips_copy.groupBy("pickup_zip").agg(
        F.sum("fare_amount").alias("total_fare")
    )


@table
def trips_copy(source: DataFrame) -> DataFrame:
    """Return the source rows unchanged."""
    return source


def refresh_declared_tables(
    spark: SparkSession,
    source_table: str,
    schema: str,
    run_id: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Refresh ``trips_copy`` and the downstream ``fare_by_zip`` table, and return the latter."""
    build_models(
        spark,
        (fare_by_zip, trips_copy),
        schema,
        {"source": source_table},
        run_id,
        full_refresh,
    )
    return spark.table(quote_qualified_name(f"{schema}.{fare_by_zip.name}"))


def _read_with_ingestion_date(
    spark: SparkSession, source_table: str, ingestion_date: str
) -> DataFrame:
    return spark.table(quote_qualified_name(source_table)).withColumn(
        "ingestion_date", F.lit(ingestion_date)
    )
