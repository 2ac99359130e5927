"""Publish trips with row-level data quality expectations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.errors import CheckFailedError
from farebox.operators.expectations import Expectation, audit, passes_drop_expectations
from farebox.operators.lookup import broadcast_if_small
from farebox.operators.partitioning import rebalance_after_scan
from farebox.sinks.catalog import replace_table_partitions, save_table

YELLOW_EXPECTATIONS = (
    Expectation("valid_vendor", "vendorid IS NOT NULL", "drop"),
    Expectation("valid_dt", "tpep_pickup_datetime IS NOT NULL", "warn"),
    Expectation("valid_total", "total_amount IS NOT NULL", "warn"),
)
YELLOW_FILE_EXPECTATIONS = (
    Expectation("valid_dt", "tpep_pickup_datetime IS NOT NULL", "fail"),
)

VIOLATION_CONDITION = "action = 'fail' AND failing_rows > 0"


def publish(
    df: DataFrame, expectations: Sequence[Expectation], table: str
) -> DataFrame:
    """Overwrite a table with the rows that pass all ``drop`` expectations.

    Returns the audit metrics, which are also saved to ``<table>_expectations``.
    A violated ``fail`` expectation raises before the target table is modified.
    """
    audit_df = save_table(audit(df, expectations), f"{table}_expectations")
    if any(expectation.action == "fail" for expectation in expectations):
        raise_on_violation(audit_df)
    save_table(df.filter(passes_drop_expectations(expectations)), table)
    return audit_df


def publish_updates(
    df: DataFrame, expectations: Sequence[Expectation], table: str, partition_col: str
) -> DataFrame:
    """Publish one partition per value of ``partition_col``, skipping those that violate a ``fail`` expectation.

    All updates are validated before any row is written, and a failed update leaves its partition unchanged.
    Returns the audit metrics per partition, which are also saved to ``<table>_expectations``.
    """
    audit_df = save_table(
        audit(df, expectations, per=[partition_col]), f"{table}_expectations"
    )
    failed_partitions = broadcast_if_small(
        audit_df.filter(VIOLATION_CONDITION).select(
            F.col(partition_col).alias("_failed")
        )
    )
    valid_df = df.filter(passes_drop_expectations(expectations)).join(
        failed_partitions,
        F.col(partition_col).eqNullSafe(F.col("_failed")),
        "left_anti",
    )
    replace_table_partitions(
        rebalance_after_scan(valid_df, [partition_col]), table, [partition_col]
    )
    return audit_df


def summarize_updates(
    audit_df: DataFrame, published_df: DataFrame, partition_col: str
) -> DataFrame:
    """Return the status and the input, failing and published row counts for each update from ``publish_updates``."""
    failing_rows = F.zeroifnull(
        F.sum(F.when(F.expr(VIOLATION_CONDITION), F.col("failing_rows")))
    ).alias("failing_rows")
    update_stats = audit_df.groupBy(partition_col).agg(
        F.max("input_rows").alias("input_rows"), failing_rows
    )
    published_counts = published_df.groupBy(
        F.col(partition_col).alias("_stored")
    ).count()
    return update_stats.join(
        published_counts, F.col(partition_col).eqNullSafe(F.col("_stored")), "left"
    ).select(
        *update_stats.columns,
        F.when(F.col("failing_rows") > 0, "failed")
        .otherwise("published")
        .alias("status"),
        F.zeroifnull("count").alias("published_rows"),
    )


def raise_on_violation(audit_df: DataFrame) -> None:
    """Raise ``CheckFailedError`` listing the violated ``fail`` expectations, if any."""
    violations = (
        audit_df.filter(VIOLATION_CONDITION)
        .groupBy("expectation")
        .agg(F.sum("failing_rows"))
        .collect()
    )
    if violations:
        raise CheckFailedError(
            "; ".join(
                f"expectation {name} failed for {row_count} rows"
                for name, row_count in sorted(violations)
            )
        )
