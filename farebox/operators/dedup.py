"""Deterministic deduplication."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Collection[str] | None = None,
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by`` and then by all other columns, nulls last.

    Null keys compare equal. The ordering is total, so the result does not depend on input order or task retries.
    Spark also applies the rank limit before the shuffle, so each input task emits only one row per key.
    List the most selective key first: the sorts compare it without decoding the row.

    If ``columns`` is given, only those columns are returned, and tie-breaker columns that cannot affect
    the result are neither read nor shuffled.
    """
    output_cols = [name for name in df.columns if columns is None or name in columns]
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in keys and name not in order_by),
    ]
    while sort_cols and sort_cols[-1] not in output_cols:
        sort_cols.pop()
    if not sort_cols:
        return df.select(*keys).distinct().select(*output_cols)
    window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, sort_cols))
    return (
        df.withColumn("_copy", F.row_number().over(window))
        .filter("_copy = 1")
        .select(*output_cols)
    )
