"""Data quality checks. A check that returns failing rows passes when its result is empty."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.errors import CheckFailedError, SchemaMismatchError
from farebox.functions.clock import MICROS_PER_HOUR, epoch_micros, wall_clock
from farebox.operators.lookup import broadcast_if_few, broadcast_if_small
from farebox.parallel import run_in_parallel
from farebox.schemas import BIGINT, STRING, make_schema, get_field_types
from farebox.sources.literals import create_literal_df

QUOTED_OFFENDERS = 20

OUTCOME = make_schema(
    model=STRING, test=STRING, column_name=STRING, failing_rows=BIGINT
)
SIZED_OUTCOME = make_schema(**get_field_types(OUTCOME), checked_rows=BIGINT)

# Label for the total row count, which is computed in the same scan as the failure counts.
ALL_ROWS = "all_rows"


def count_failures(
    rows: DataFrame, conditions: Mapping[tuple[str, str], Column]
) -> DataFrame:
    """Count the rows matching each failure condition in a single pass, labelled by test and column name."""
    counts = [
        F.struct(
            F.lit(test).alias("test"),
            F.lit(column).alias("column_name"),
            F.count_if(cond).alias("failing_rows"),
        )
        for (test, column), cond in conditions.items()
    ]
    totals_df = rows.agg(
        F.count("*").alias("checked_rows"), F.array(*counts).alias("counts")
    )
    return totals_df.select(F.inline("counts"), "checked_rows")


def count_nulls(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the number of rows checked and the null count for each column."""
    counts_df = count_failures(
        rows, {("not_null", name): F.isnull(name) for name in columns}
    )
    return counts_df.select("column_name", "checked_rows", "failing_rows", _passed())


def find_duplicate_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate combinations of ``keys`` with their counts in ``n_records``. Nulls compare equal."""
    return (
        rows.groupBy(*keys).agg(F.count("*").alias("n_records")).filter("n_records > 1")
    )


def find_unaccepted_values(
    rows: DataFrame, column: str, accepted: Sequence, per: Sequence[str] = ()
) -> DataFrame:
    """Return the non-null values of ``column`` that are not in ``accepted``, with their counts in ``n_records``."""
    return (
        rows.filter(~F.col(column).isin(*accepted))
        .groupBy(*per, column)
        .agg(F.count("*").alias("n_records"))
    )


def find_orphan_keys(
    rows: DataFrame, columns: Sequence[str], parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each column's non-null values missing from ``parent_df``, with their counts in ``failing_rows``.

    All columns share one scan, and values are aggregated before the join to the parent table.
    """
    values_df = rows.unpivot([], list(columns), "column_name", parent_key).dropna(
        subset=[parent_key]
    )
    counts_df = values_df.groupBy("column_name", parent_key).agg(
        F.count("*").alias("failing_rows")
    )
    orphans_df = counts_df.join(
        broadcast_if_small(parent_df.select(parent_key)), parent_key, "left_anti"
    )
    return orphans_df.select("column_name", parent_key, "failing_rows")


def check_freshness(
    rows: DataFrame,
    time: str,
    checked_at: Sequence[datetime],
    warn_after: timedelta,
    error_after: timedelta,
) -> DataFrame:
    """Return the latest row's age and status at each check time. A source with no timestamps gets ``error``."""
    age, hour = F.col("age_hours"), timedelta(hours=1)
    status = (
        F.when(age <= warn_after / hour, "pass")
        .when(age <= error_after / hour, "warn")
        .otherwise("error")
    )
    age_micros = epoch_micros(F.col("checked_at")) - epoch_micros(
        F.col("max_loaded_at")
    )
    return (
        rows.agg(F.max(time).alias("max_loaded_at"))
        .select(
            F.explode(F.array(*map(wall_clock, checked_at))).alias("checked_at"),
            "max_loaded_at",
        )
        .withColumn("age_hours", age_micros / MICROS_PER_HOUR)
        .withColumn("status", status)
    )


def require_schema(rows: DataFrame, declared: StructType) -> DataFrame:
    """Return ``rows`` with columns in declared order, or raise ``SchemaMismatchError``. Runs no Spark job."""
    actual = get_field_types(rows.schema)
    expected = get_field_types(declared)
    errors = [f"{name} is missing" for name in expected if name not in actual]
    errors += [f"{name} is not declared" for name in actual if name not in expected]
    errors += [
        f"{name} is {actual[name].simpleString()}, not {dtype.simpleString()}"
        for name, dtype in expected.items()
        if actual.get(name, dtype).simpleString() != dtype.simpleString()
    ]
    if errors:
        raise SchemaMismatchError("; ".join(errors))
    return rows if rows.columns == declared.names else rows.select(*declared.names)


def require_unique_key(
    rows: DataFrame, keys: Sequence[str], nullable: bool = False
) -> DataFrame:
    """Return ``rows`` if ``keys`` uniquely identify each row; otherwise raise ``CheckFailedError``."""
    counts_df = rows.groupBy(*keys).agg(F.count("*").alias("n_records"))
    conditions = [F.col("n_records") > 1, *([] if nullable else map(F.isnull, keys))]
    require_empty(
        counts_df.filter(reduce(or_, conditions)), "keys are repeated or null"
    )
    return rows


def require_empty(failures_df: DataFrame, description: str) -> None:
    """Raise ``CheckFailedError`` with the row count, ``description`` and sample rows if there are any failures."""
    if count := failures_df.count():
        examples = "".join(
            f"\n  {row.asDict()}" for row in failures_df.take(QUOTED_OFFENDERS)
        )
        raise CheckFailedError(f"{count} {description}:{examples}")


@dataclass(frozen=True)
class Relationship:
    """A foreign key constraint: values in ``columns`` must exist in ``parent_key`` of the ``parent`` table."""

    columns: Sequence[str]
    parent: str
    parent_key: str


@dataclass(frozen=True)
class TableChecks:
    """The data quality checks declared for one table."""

    not_null: Sequence[str] = ()
    unique: Sequence[str] = ()
    accepted: Mapping[str, Sequence] = field(default_factory=dict)
    relationships: Sequence[Relationship] = ()


def run_checks(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    declared: Mapping[str, TableChecks],
    sized: bool = False,
) -> DataFrame:
    """Run the declared checks and return one row per model, test and column with its ``failing_rows``.

    A table's row-level checks and duplicate key detection share one scan. Each scan runs as a separate job, because
    Spark would re-plan a combined query after every stage. With ``sized``, the shared scan also counts the table's
    rows, and every result includes that count as ``checked_rows``.
    """
    dfs_per_model = run_in_parallel(
        spark,
        lambda model: _run_table_checks(tables[model], declared[model], tables, sized),
        declared,
    )
    check_dfs = [
        df.select(F.lit(model), "test", "column_name", "failing_rows")
        for model, model_dfs in zip(declared, dfs_per_model)
        for df in model_dfs
    ]
    results = list(
        chain.from_iterable(run_in_parallel(spark, lambda df: df.collect(), check_dfs))
    )
    if sized:
        row_counts = {
            model: count for model, test, _, count in results if test == ALL_ROWS
        }
        results = [
            (model, test, *rest, row_counts[model])
            for model, test, *rest in results
            if test != ALL_ROWS
        ]
    return create_literal_df(
        spark, results, SIZED_OUTCOME if sized else OUTCOME
    ).select("*", _passed())


def _run_table_checks(
    rows: DataFrame, checks: TableChecks, tables: Mapping[str, DataFrame], sized: bool
) -> list[DataFrame]:
    conditions = {("not_null", name): F.isnull(name) for name in checks.not_null}
    conditions |= {
        ("accepted_values", name): ~F.col(name).isin(*values)
        for name, values in checks.accepted.items()
    }
    if sized:
        conditions[ALL_ROWS, "*"] = F.lit(True)
    counts_df = (
        _compute_check_counts(rows, checks.unique, conditions.values())
        if checks.unique
        else None
    )
    results = []
    if conditions:
        results.append(
            count_failures(rows, conditions)
            if counts_df is None
            else _extract_failure_counts(counts_df, conditions)
        )
    if checks.unique:
        duplicates_df = find_duplicate_keys(
            _find_duplicate_candidates(rows, checks.unique, counts_df), checks.unique
        )
        results.append(
            _sum_failures(
                duplicates_df, "unique", {", ".join(checks.unique): F.col("n_records")}
            )
        )
    for relationship in checks.relationships:
        orphans_df = find_orphan_keys(
            rows,
            relationship.columns,
            tables[relationship.parent],
            relationship.parent_key,
        )
        counts = {
            name: F.when(F.col("column_name") == name, F.col("failing_rows"))
            for name in relationship.columns
        }
        results.append(_sum_failures(orphans_df, "relationships", counts))
    return results


def _key_hash(keys: Sequence[str]) -> Column:
    """Return a non-negative hash of the key columns."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 1)


def _compute_check_counts(
    rows: DataFrame, keys: Sequence[str], conditions: Iterable[Column]
) -> DataFrame | None:
    """Count rows per ``_mark`` in one scan, where ``_mark`` is -n for the nth condition or a duplicate key hash.

    Returns ``None`` if there are too many duplicate hashes to broadcast. Condition markers and hashes share one column
    so that the aggregation, which has an entry for every key, is no wider than it would be for the hashes alone.
    """
    markers = F.array(
        _key_hash(keys),
        *[F.when(condition, -n) for n, condition in enumerate(conditions, start=1)],
    )
    counts_df = (
        rows.select(F.explode(markers).alias("_mark")).dropna().groupBy("_mark").count()
    )
    filtered_df = counts_df.filter("_mark < 0 OR count > 1")
    broadcast_df = broadcast_if_few(filtered_df)
    return None if broadcast_df is filtered_df else broadcast_df


def _extract_failure_counts(
    counts_df: DataFrame, labels: Iterable[tuple[str, str]]
) -> DataFrame:
    """Extract each condition's failure count from ``counts_df``, labelled by test and column name."""
    counts = dict(counts_df.filter("_mark < 0").collect())
    results = [(*label, counts.get(-n, 0)) for n, label in enumerate(labels, start=1)]
    return create_literal_df(
        counts_df.sparkSession,
        results,
        make_schema(test=STRING, column_name=STRING, failing_rows=BIGINT),
    )


def _find_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str], counts_df: DataFrame | None
) -> DataFrame:
    """Return the rows with a duplicate key hash, or all rows if ``counts_df`` is ``None``.

    The result includes every duplicate key. A table with few duplicates thus shuffles hashes instead of wide keys.
    """
    if counts_df is None:
        return rows
    return rows.join(
        counts_df.select("_mark").filter("_mark >= 0"),
        _key_hash(keys) == F.col("_mark"),
        "left_semi",
    )


def _sum_failures(
    failures_df: DataFrame, test: str, counts_by_column: Mapping[str, Column]
) -> DataFrame:
    totals = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.zeroifnull(F.sum(count)).alias("failing_rows"),
        )
        for column, count in counts_by_column.items()
    ]
    return failures_df.agg(F.array(*totals).alias("totals")).select(
        F.lit(test).alias("test"), F.inline("totals")
    )


def _passed() -> Column:
    return (F.col("failing_rows") == 0).alias("passed")
