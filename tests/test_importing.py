"""Tests for importing downloads into a data directory. All files, including the error response, are synthetic."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pytest
from pyarrow import parquet

from farebox.errors import CheckFailedError, UsageError
from farebox.jobs import importing
from farebox.jobs.loading import in_year, register_raw_tables
from farebox.plans import api
from farebox.schemas import GREEN, YELLOW
from farebox.sinks.catalog import create_external_table
from farebox.sources.downloads import read_page_files
from farebox.sources.tables import read_raw_table, table_path
from tests.comparing import assert_rows_equal, get_explain_output


def write_source_files(directory: Path, files: dict[str, dict | str]) -> str:
    """Write each named file: a dict as single-row Parquet, or a string as plain text."""
    for name, content in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        if isinstance(content, str):
            (directory / name).write_text(content)
        else:
            parquet.write_table(pa.Table.from_pylist([content]), directory / name)
    return str(directory)


def test_import_months_handles_schema_drift_and_supports_partition_pruning(
    spark, tmp_path
):
    data_dir = str(tmp_path / "data")
    initial_files = {
        "yellow_tripdata_2019-01.parquet": {"VendorID": 1, "passenger_count": 2.0},
        "yellow_tripdata_2024-01.parquet": {"VendorID": 9},
        "green_tripdata_2024-02.parquet": {"VendorID": 9},
        "notes.txt": "no trips",
    }
    updated_files = {
        "yellow_tripdata_2024-01.parquet": {
            "passenger_count": 3,
            "vendorid": 2,
            "extra": 1,
            "unknown": "x",
        }
    }
    assert importing.import_months(
        spark, write_source_files(tmp_path / "a", initial_files), data_dir, YELLOW
    ) == ["2019-01", "2024-01"]
    importing.import_months(
        spark, write_source_files(tmp_path / "b", updated_files), data_dir, YELLOW
    )
    trips = read_raw_table(spark, data_dir, YELLOW.table)
    expected = [("2019-01", 1, 2, None), ("2024-01", 2, 3, 1.0)]
    assert_rows_equal(
        trips.select("file_month", "vendorid", "passenger_count", "extra"), expected
    )
    assert (
        "StartsWith(file_month"
        in get_explain_output(trips.filter(in_year(2024))).partition(
            "PartitionFilters"
        )[2]
    )
    with pytest.raises(UsageError, match="green_tripdata"):
        importing.import_months(spark, str(tmp_path / "b"), data_dir, GREEN)


def test_imported_months_are_visible_in_catalog(spark, schema, tmp_path):
    data_dir = str(tmp_path / "data")
    source_dir = write_source_files(
        tmp_path / "a", {"yellow_tripdata_2019-01.parquet": {"VendorID": 1}}
    )
    importing.import_months(spark, source_dir, data_dir, YELLOW)
    register_raw_tables(spark, data_dir, schema, [YELLOW.table])
    create_external_table(
        spark, f"{schema}.inferred", table_path(data_dir, YELLOW.table)
    )
    for name in (YELLOW.table, "inferred"):
        assert_rows_equal(
            spark.table(f"{schema}.{name}").select("vendorid", "file_month"),
            [(1, "2019-01")],
        )


def test_import_lookup_rejects_duplicate_keys(spark, tmp_path):
    files = {
        "good.csv": "Code,Text\n0,N/A\n1,Card\n",
        "bad.csv": "Code,Text\n1,Card\n1,Cash\n",
    }
    data_dir = write_source_files(tmp_path, files)
    table_name = "payment_type_lookup"
    importing.import_lookup(spark, f"{data_dir}/good.csv", data_dir, table_name)
    with pytest.raises(CheckFailedError):
        importing.import_lookup(spark, f"{data_dir}/bad.csv", data_dir, table_name)
    assert_rows_equal(
        read_raw_table(spark, data_dir, table_name), [(0, "N/A"), (1, "Card")]
    )


def test_page_files_are_ordered_numerically(spark, tmp_path):
    bodies = {
        1: '[\n{"Tip_Amt": 1}\n]',
        2: "timed out",
        3: '[{"Tip_Amt": 2}]',
        9: "[]",
        10: '[{"Tip_Amt": 4}]',
    }
    source_dir = write_source_files(
        tmp_path / "pages",
        {f"taxi_data/7/{page_no}.json": body for page_no, body in bodies.items()},
    )
    importing.import_pages(spark, source_dir, str(tmp_path))
    trips = api.load_taxi_api_pages(spark, str(tmp_path))
    assert_rows_equal(
        trips.select("load_id", "page_no", "tip_amt"), [(7, 1, 1.0), (7, 3, 2.0)]
    )


def test_read_page_files_raises_on_invalid_file_name(spark, tmp_path):
    with pytest.raises(Exception, match="last.json names no page"):
        read_page_files(
            spark, write_source_files(tmp_path, {"taxi_data/7/last.json": "[]"})
        ).collect()
