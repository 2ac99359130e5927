"""Row-level expectations that warn, drop the row or fail the update."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    """A SQL condition that every row should meet. A null result counts as a violation."""

    name: str
    condition: str
    action: Literal["warn", "drop", "fail"] = "warn"

    def __post_init__(self) -> None:
        if self.action not in ("warn", "drop", "fail"):
            raise ValueError(
                f"expectation {self.name} has the unknown action {self.action!r}"
            )

    def met(self) -> Column:
        """Return whether each row meets the condition, as a non-null boolean column."""
        return F.expr(self.condition).eqNullSafe(True)


def passes_drop_expectations(expectations: Sequence[Expectation]) -> Column:
    """Return a predicate that is true for rows meeting every ``drop`` expectation."""
    return reduce(
        and_,
        [rule.met() for rule in expectations if rule.action == "drop"],
        F.lit(True),
    )


def enforce(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """Apply expectations inline to a batch or streaming DataFrame.

    A row that violates a ``fail`` expectation fails its task, so the write or micro-batch is never
    committed. Violation counts for each expectation are reported in the observed metrics ``expectations``.
    """
    if not expectations:
        return df
    predicate = passes_drop_expectations(expectations)
    for rule in expectations:
        if rule.action == "fail":
            predicate = F.when(rule.met(), predicate).otherwise(
                F.raise_error(f"expectation {rule.name} failed")
            )
    violation_counts = [
        F.count_if(~rule.met()).alias(rule.name) for rule in expectations
    ]
    return df.observe("expectations", *violation_counts).filter(predicate)


def audit(
    df: DataFrame, expectations: Sequence[Expectation], per: Sequence[str] = ()
) -> DataFrame:
    """Count violations per group and expectation, both before and after rows are dropped.

    Runs in a single pass that reads only the columns the conditions reference.
    """
    is_published = passes_drop_expectations(expectations)
    metrics = [
        F.struct(
            F.lit(rule.name).alias("expectation"),
            F.lit(rule.action).alias("action"),
            F.count_if(~rule.met()).alias("failing_rows"),
            F.count_if(~rule.met() & is_published).alias("failing_rows_published"),
        )
        for rule in expectations
    ]
    totals_df = df.groupBy(*per).agg(
        F.array(*metrics).alias("outcomes"),
        F.count("*").alias("input_rows"),
        F.count_if(is_published).alias("published_rows"),
    )
    return totals_df.select(*per, F.inline("outcomes"), "input_rows", "published_rows")
