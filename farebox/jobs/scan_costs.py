"""Benchmark queries across table layouts using Spark's scan metrics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farebox.jobs.layouts import TimeLayout, TimeRange
from farebox.names import quote_qualified_name
from farebox.parallel import run_in_parallel
from farebox.schemas import BIGINT, STRING, make_schema
from farebox.sources.literals import create_literal_df


@dataclass(frozen=True)
class BenchmarkQuery:
    """A count query defined by a SQL aggregate and an optional range filter on the layout's time column."""

    name: str
    aggregate: str
    times: TimeRange | None = None


class ScanMetrics(NamedTuple):
    """File count and size after partition pruning, and the number of rows and columns read.

    ``file_bytes`` is the full size of those files; a Parquet scan fetches only the columns and row groups it needs.
    """

    files_read: int
    file_bytes: int
    rows_read: int
    columns_read: int


REPORT_SCHEMA = make_schema(
    question=STRING,
    layout=STRING,
    answer=BIGINT,
    **dict.fromkeys(ScanMetrics._fields, BIGINT),
)


def run_with_scan_metrics(aggregate_df: DataFrame) -> tuple[Row, ScanMetrics]:
    """Run a single-row aggregation over one table and return the result with its scan metrics."""
    plan = aggregate_df._jdf.queryExecution().executedPlan()
    scan_node = (
        (plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan)
        .collectLeaves()
        .head()
    )
    (result,) = aggregate_df.collect()
    metric_values = [
        scan_node.metrics().apply(name).value()
        for name in ("numFiles", "filesSize", "numOutputRows")
    ]
    return result, ScanMetrics(*metric_values, scan_node.requiredSchema().length())


def scan_costs(
    spark: SparkSession,
    tables_by_layout: Mapping[str, str],
    layout: TimeLayout,
    queries: Sequence[BenchmarkQuery],
) -> DataFrame:
    """Run each query against each layout's table and report the result with its ``ScanMetrics``."""

    def run_benchmark(case: tuple[BenchmarkQuery, str]) -> tuple:
        query, layout_name = case
        df = spark.table(quote_qualified_name(tables_by_layout[layout_name]))
        filtered_df = layout.during(df, query.times) if query.times else df
        result, metrics = run_with_scan_metrics(
            filtered_df.agg(F.expr(query.aggregate))
        )
        return query.name, layout_name, *result, *metrics

    return create_literal_df(
        spark,
        run_in_parallel(spark, run_benchmark, product(queries, tables_by_layout)),
        REPORT_SCHEMA,
    )
