"""Helpers for comparing Spark results with reference SQL and expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from importlib import import_module
from io import StringIO
from pathlib import Path

import duckdb
from pyarrow import parquet
from pyspark.sql import DataFrame

from farebox.plans import Plan
from farebox.schemas import RAW_TABLE_SCHEMAS

SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def get_reference_sql(plan: Plan) -> str | None:
    return getattr(import_module(f"{plan.__module__}_sql"), plan.__name__.upper(), None)


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for name in RAW_TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection.sql(sql)


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    expected_types = [
        SPARK_TYPE_NAMES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types))
    assert_rows_equal(result_df, expected.fetchall())


def assert_rows_equal(result_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, with a float tolerance for differences in summation order."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_order) for rows in (result_df.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        is_match = len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        )
        assert (
            is_match
        ), f"found {actual_row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def get_explain_output(df: DataFrame, mode: str = "formatted") -> str:
    """Return the query plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_rows_per_file(folder: Path | str) -> dict[Path, int]:
    """Return the row count of each Parquet file under a local folder."""
    files = sorted(Path(str(folder).removeprefix("file:")).rglob("part-*.parquet"))
    return {file: parquet.read_metadata(file).num_rows for file in files}


def _same(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return (
            math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
            or math.isnan(found)
            and math.isnan(wanted)
        )
    return found == wanted


def _order(row: tuple) -> tuple[list[str], list[str]]:
    exact_values = ["" if isinstance(value, float) else str(value) for value in row]
    return exact_values, [
        f"{round(value, 6) + 0.0:.7g}" for value in row if isinstance(value, float)
    ]
