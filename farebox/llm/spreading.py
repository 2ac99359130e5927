"""Salt duplicate rows to avoid skew when partitioning by a content hash.

A content hash is stable across task retries, but it sends all duplicates of a row to one partition, e.g. the output
of a loader that ran in a loop, or millions of rows with no id or text. Ranking the duplicates gives each its own
hash, and since they are identical it does not matter which row gets which rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.tasks import ScratchStorage, stored

NUM_SALTS = 1024
ROW_OVERHEAD_BYTES = 64


def add_salted_rank(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Add ``rank``, a zero-based row number per key. Keys are salted ``NUM_SALTS`` ways by a hash of ``order_col``."""
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(order_col), F.lit(NUM_SALTS)))
    salt_offset = F.sum("count").over(
        Window.partitionBy(key_col).orderBy("salt")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy(key_col, "salt")
        .count()
        .select(key_col, "salt", salt_offset.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy(key_col, "salt").orderBy(order_col)
    )
    ranked_df = salted_df.withColumn("within", local_rank - 1).join(
        offsets_df, [key_col, "salt"]
    )
    return ranked_df.select(
        *df.columns, (F.col("before") + F.col("within")).alias("rank")
    )


def salt_duplicates(df: DataFrame, sizes_df: DataFrame, limit: int) -> DataFrame:
    """Salt every ``hash`` whose duplicates have a total ``size`` in ``sizes_df`` greater than ``limit``.

    Returns ``df`` itself if no hash exceeds the limit. The new hashes don't depend on partitioning or retries.
    """
    duplicate_sizes_df = sizes_df.groupBy("hash").agg(
        (F.sum("size") - F.max("size")).alias("size")
    )
    hot_keys_df = duplicate_sizes_df.filter(F.col("size") > limit).select("hash")
    if hot_keys_df.isEmpty():
        return df
    hot_keys_df = stored(hot_keys_df)
    # Materialize because the generated ids are nondeterministic across retries and the ranking reads them twice.
    duplicates_df = stored(
        df.join(hot_keys_df, "hash", "left_semi").withColumn(
            "order", F.monotonically_increasing_id()
        )
    )
    salted_df = (
        add_salted_rank(duplicates_df, "hash", "order")
        .withColumn("hash", F.xxhash64("hash", "rank"))
        .select(df.columns)
    )
    return stored(salted_df).unionByName(df.join(hot_keys_df, "hash", "left_anti"))


def salt_and_index(
    df: DataFrame,
    scratch: ScratchStorage,
    limit: int,
    extra_cols: Sequence[Column] = (),
) -> tuple[DataFrame, DataFrame]:
    """Salt duplicates among nested documents and index the result.

    Returns the salted documents and a materialized index of their ``hash``, ``size`` in bytes and ``extra_cols``.
    """
    size = (
        F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long")
        + ROW_OVERHEAD_BYTES
    )
    index_cols = "hash", size.alias("size"), *extra_cols
    index_df = scratch.store(df.select(*index_cols))
    salted_df = salt_duplicates(df, index_df, limit)
    return salted_df, (
        index_df if salted_df is df else scratch.store(salted_df.select(*index_cols))
    )
