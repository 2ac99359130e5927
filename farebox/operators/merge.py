"""Helpers for merging incoming rows with stored rows."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.lookup import broadcast_if_small


def join_on_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Null-safe join ``left_df`` to the key columns of ``right_df``, broadcasting them if their files are small.

    ``how`` is ``left_semi``, ``left_anti`` or ``left``, which adds ``_matched`` and needs unique keys in ``right_df``.
    """
    keys_df = broadcast_if_small(right_df.select(F.struct(*keys).alias("_key")))
    joined_df = left_df.join(keys_df, F.struct(*keys) == F.col("_key"), how)
    return (
        joined_df.withColumn("_matched", F.isnotnull("_key")).drop("_key")
        if how == "left"
        else joined_df
    )


def add_up(
    stored: DataFrame,
    incoming: DataFrame,
    keys: Sequence[str],
    maxima: Collection[str] = (),
) -> DataFrame:
    """Merge partial aggregates by key, taking the maximum of the ``maxima`` columns and summing the rest."""

    def aggregate_measure(name: str) -> Column:
        return (F.max(name) if name in maxima else F.sum(name)).alias(name)

    measures = [aggregate_measure(name) for name in stored.columns if name not in keys]
    return stored.unionByName(incoming).groupBy(*keys).agg(*measures)
