"""Plans that union the raw green and yellow trips and build the monthly revenue report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.jobs import revenue
from farebox.operators.partitioning import rebalance_after_scan
from farebox.parallel import run_in_parallel
from farebox.schemas import GREEN, MONTH_PARTITION_COLUMNS, YELLOW, Service
from farebox.sinks.parquet import replace_folders, with_month_folders
from farebox.sources.tables import read_raw_table, read_raw_trips, table_path
from farebox.storage import HadoopPath
from farebox.workspace import Workspace


def conformed_trip_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all raw green and yellow trips on their common columns, tagging each row with its service."""
    return revenue.combined_trips(read_raw_trips(spark, data_dir))


def trips_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per service using the temp view ``trips_data``, which stays registered for later queries."""
    conformed_trip_union(spark, data_dir).createOrReplaceTempView("trips_data")
    return spark.sql(
        "SELECT service_type, count(*) AS trips FROM trips_data GROUP BY service_type"
    )


def monthly_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue from all raw trips by pickup location, month and service into a single Parquet file."""
    input_paths = [table_path(data_dir, service.table) for service in (GREEN, YELLOW)]
    return revenue.write_report(
        spark, *input_paths, Workspace(spark, "revenue").path("report")
    )


def yearly_revenue_to_warehouse(
    spark: SparkSession, data_dir: str, *, year: int = 2021
) -> DataFrame:
    """Partition trips by year and month, then publish a revenue report table from one year's partitions."""
    workspace = Workspace(spark, "yearly_revenue")

    def write_partitioned_trips(service: Service) -> str:
        trips = with_month_folders(read_raw_table(spark, data_dir, service.table))
        base_path = workspace.path(service.name)
        replace_folders(
            rebalance_after_scan(trips, MONTH_PARTITION_COLUMNS),
            base_path,
            MONTH_PARTITION_COLUMNS,
        )
        year_path = HadoopPath(spark, f"{base_path}/folder_year={year}")
        year_path.make_folder()
        return str(year_path)

    input_paths = run_in_parallel(spark, write_partitioned_trips, (GREEN, YELLOW))
    return revenue.publish_report(
        spark, *input_paths, workspace.table(f"revenue_{year}")
    )
