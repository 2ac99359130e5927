"""Ranking helpers for reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows, ranked in ``place``. Each task emits only its local top ``n``."""
    return with_row_number(df.orderBy(*order_by).limit(n), order_by)


def with_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a 1-based row number as ``place``.

    The window runs in a single task, so use this only for results of bounded size, such as one row per zone.
    """
    return df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
