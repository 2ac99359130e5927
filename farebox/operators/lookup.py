"""Joins between fact tables and lookup tables."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.storage import HadoopPath, path_of_uri

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024
BROADCAST_LIMIT_ROWS = 250_000


def broadcast_if_small(
    lookup_df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``lookup_df`` is backed by files totalling at most ``limit_bytes``.

    Otherwise the join is left to Spark, which shuffles it and splits skewed partitions at run time.
    """
    files = lookup_df.inputFiles()
    sizes = (
        HadoopPath(lookup_df.sparkSession, path_of_uri(file)).size() for file in files
    )
    is_small = bool(files) and all(total <= limit_bytes for total in accumulate(sizes))
    return F.broadcast(lookup_df) if is_small else lookup_df


def broadcast_if_few(df: DataFrame, limit: int = BROADCAST_LIMIT_ROWS) -> DataFrame:
    """Materialize a DataFrame of a few numeric columns and broadcast it if it has at most ``limit`` rows.

    A larger DataFrame is returned unchanged, for a shuffle join.
    """
    head = df.limit(limit + 1).toArrow()
    return (
        F.broadcast(df.sparkSession.createDataFrame(head, df.schema))
        if len(head) <= limit
        else df
    )


def join_lookup(
    df: DataFrame,
    join_key: str,
    lookup_df: DataFrame,
    lookup_key: str,
    columns: Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Add columns from ``lookup_df``; ``columns`` maps each output name to a lookup column.

    Unmatched rows get nulls, or are dropped with ``how="inner"``.
    """
    right_df = lookup_df.select(
        F.col(lookup_key).alias("_key"),
        *[F.col(old).alias(new) for new, old in columns.items()],
    )
    return df.join(
        broadcast_if_small(right_df), F.col(join_key) == F.col("_key"), how
    ).drop("_key")
