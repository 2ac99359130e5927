"""Rebalancing rows across tasks before a partitioned write.

Without a shuffle, every task writes a small file to every partition directory. Shuffling by the partition columns
alone causes skew: a partition holding a third of the table is written by one task. These functions avoid both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SPLITS_PER_PARTITION = 16


def rebalance(
    df: DataFrame, partition_by: Sequence[str], split_by: Column | None = None
) -> DataFrame:
    """Rebalance by the partition columns and optionally ``split_by``, letting Spark size the tasks.

    Small groups are coalesced into one task and get one file each; groups above Spark's advisory partition size
    are split further at run time.
    """
    if split_by is None:
        return df.hint("rebalance", *partition_by)
    return (
        df.withColumn("_part", split_by)
        .hint("rebalance", *partition_by, "_part")
        .drop("_part")
    )


def rebalance_after_scan(
    df: DataFrame, partition_by: Sequence[str], grouped: bool = False
) -> DataFrame:
    """Rebalance a file scan, salting each partition by input task into up to ``MAX_SPLITS_PER_PARTITION`` splits.

    Spark splits by compressed size, so millions of identical rows would look like a small partition. Salting by the
    input partition ID spreads them out and, unlike a random salt, is stable across task retries. Set ``grouped`` to
    skip the shuffle when each input file is known to hold only one or a few partitions.
    """
    return (
        df
        if grouped
        else rebalance(
            df, partition_by, F.spark_partition_id() % MAX_SPLITS_PER_PARTITION
        )
    )
