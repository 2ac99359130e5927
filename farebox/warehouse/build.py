"""Build and test the warehouse for a target environment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.errors import UsageError
from farebox.names import quote_qualified_name
from farebox.operators.checks import TableChecks, run_checks
from farebox.schemas import GREEN, RAW_TABLE_SCHEMAS, YELLOW
from farebox.session import configured
from farebox.sinks.catalog import create_schema, create_view, save_table
from farebox.sinks.models import build_models
from farebox.sources.catalog import count_table_rows
from farebox.sources.csv_files import read_lookup
from farebox.sources.literals import create_literal_df
from farebox.warehouse.models import CHECKS, LOOKUPS, MODELS

# Maps each raw trip table to its pickup timestamp column.
SOURCES = {
    GREEN.table: GREEN.pickup,
    YELLOW.table: YELLOW.pickup,
    "fhv_tripdata": "pickup_datetime",
}

DEV_PERIOD = (date(2019, 1, 1), date(2019, 2, 1))

# The hex trip ID makes up half of a stored row. Zstandard halves it, while Snappy (the default) doesn't compress it.
STORAGE_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}


@dataclass(frozen=True)
class Target:
    """A build's output schema and location, with an optional ``period`` of pickup dates (end exclusive)."""

    schema: str
    location: str | None = None
    period: tuple[date, date] | None = None

    @classmethod
    def named(
        cls,
        name: str,
        prefix: str = "trips",
        root: str | None = None,
        dev_period: tuple[date, date] = DEV_PERIOD,
    ) -> Target:
        """Create a target with its own schema and directory. The ``dev`` target is limited to ``dev_period``."""
        return cls(
            f"{prefix}_{name}",
            root and f"{root}/{name}",
            dev_period if name == "dev" else None,
        )


def build_warehouse(
    spark: SparkSession,
    raw_schema: str,
    lookup_dir: str,
    target: Target,
    run_id: str | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Build all models from the ``SOURCES`` in ``raw_schema`` and the ``<lookup>.csv`` files in ``lookup_dir``.

    Returns each ``model`` with its ``row_count``. Reuse the ``run_id`` to resume an interrupted build. Later builds
    load facts incrementally, unless ``full_refresh`` is set or the target is limited to a period.
    """
    create_schema(spark, target.schema, target.location)
    sources = {
        name: _prepare_source(spark, f"{raw_schema}.{name}", pickup_col, target)
        for name, pickup_col in SOURCES.items()
    }
    lookup_sources = {
        f"{lookup.name}_file": read_lookup(
            spark, f"{lookup_dir}/{lookup.name}.csv", RAW_TABLE_SCHEMAS[lookup.name]
        )
        for lookup in LOOKUPS
    }
    models = (
        [replace(model, refresh=None) for model in MODELS] if target.period else MODELS
    )
    with configured(spark, STORAGE_SETTINGS):
        build_models(
            spark,
            (*LOOKUPS, *models),
            target.schema,
            sources | lookup_sources,
            run_id,
            full_refresh,
        )
    row_counts = count_table_rows(
        spark, target.schema, [model.name for model in MODELS]
    )
    return row_counts.withColumnRenamed("table_name", "model")


def run_data_tests(
    spark: SparkSession, schema: str, models: Sequence[str] = ()
) -> DataFrame:
    """Run data tests for ``models`` (all by default) against the tables in ``schema``. Nothing is built or written.

    Returns one row per model, test and column, with ``failing_rows`` and the model's row count as ``checked_rows``.
    """
    if untested_models := sorted(set(models) - CHECKS.keys()):
        raise UsageError(f"no tests are declared for {', '.join(untested_models)}")
    checks = {name: CHECKS[name] for name in models or CHECKS}
    row_counts = count_table_rows(spark, schema, list(checks)).toDF(
        "model", "checked_rows"
    )
    return _run_checks_on_tables(spark, schema, checks).join(
        create_literal_df(spark, row_counts.collect(), row_counts.schema), "model"
    )


def run_and_store_data_tests(
    spark: SparkSession, target: Target, sized: bool = False
) -> DataFrame:
    """Run the data tests for a built target and save the results to its ``test_results`` table.

    If ``sized`` is set, the returned rows also include each model's row count as ``checked_rows``, which is not saved.
    """
    test_results = _run_checks_on_tables(spark, target.schema, CHECKS, sized)
    saved_results = save_table(
        test_results.drop("checked_rows").hint("rebalance"),
        f"{target.schema}.test_results",
    )
    return test_results if sized else saved_results


def with_row_counts_from_tests(
    row_counts: DataFrame, test_results: DataFrame
) -> DataFrame:
    """Return a build's row counts, reusing ``checked_rows`` from test results so only untested models are scanned."""
    model_results = test_results.filter(
        F.col("model").isin(*(model.name for model in MODELS))
    )
    tested_counts = dict(model_results.select("model", "checked_rows").collect())
    untested_counts = row_counts.filter(~F.col("model").isin(*tested_counts))
    return untested_counts.unionByName(
        create_literal_df(
            row_counts.sparkSession, tested_counts.items(), row_counts.schema
        )
    )


def _run_checks_on_tables(
    spark: SparkSession,
    schema: str,
    checks: Mapping[str, TableChecks],
    sized: bool = False,
) -> DataFrame:
    parents = [
        relationship.parent
        for table_checks in checks.values()
        for relationship in table_checks.relationships
    ]
    tables = {
        name: spark.table(quote_qualified_name(f"{schema}.{name}"))
        for name in (*checks, *parents)
    }
    return run_checks(spark, tables, checks, sized)


def _prepare_source(
    spark: SparkSession, raw_table: str, pickup_col: str, target: Target
) -> str:
    if target.period is None:
        return raw_table
    start, end = (f"TIMESTAMP_NTZ '{day.isoformat()}'" for day in target.period)
    sample_view = f"{target.schema}.sample_{raw_table.rpartition('.')[2]}"
    create_view(
        spark,
        sample_view,
        f"SELECT * FROM {quote_qualified_name(raw_table)} WHERE {pickup_col} >= {start} AND {pickup_col} < {end}",
    )
    return sample_view
