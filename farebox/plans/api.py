"""Plans that load saved trip and book API responses and report on the trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs import loading, reports
from farebox.sources.api_pages import parse_api_trips
from farebox.sources.tables import read_raw_table
from farebox.workspace import Workspace


def load_taxi_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load trip API records into the typed table ``taxi_data``, stopping at each load's first empty page."""
    return loading.load_api_trips(
        _read_api_pages(spark, data_dir), Workspace(spark, "api").schema
    )


def load_book_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all saved book search results into the flat table ``books``."""
    return loading.load_books(
        _read_api_pages(spark, data_dir), Workspace(spark, "api").schema
    )


def load_book_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each book's author list into the child table ``book_authors``, one row per entry."""
    return loading.load_authors(
        _read_api_pages(spark, data_dir), Workspace(spark, "api").schema
    )


def api_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of API trips and the time range they cover."""
    time_cols = ["trip_pickup_date_time", "trip_dropoff_date_time"]
    return reports.get_trip_time_range(
        parse_api_trips(_read_api_pages(spark, data_dir), time_cols)
    )


def api_payment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of API trips per payment type, plus the share paid by credit card."""
    return reports.compute_payment_shares(
        parse_api_trips(_read_api_pages(spark, data_dir), ["payment_type"])
    )


def api_tip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize API tips: the total, the number of tipped trips, and the averages over all and over tipped trips."""
    return reports.summarize_tips(
        parse_api_trips(_read_api_pages(spark, data_dir), ["tip_amt"])
    )


def _read_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "api_pages")
