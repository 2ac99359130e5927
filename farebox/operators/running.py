"""A running maximum over a global ordering, computed in parallel."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.schemas import BIGINT, DOUBLE, make_schema
from farebox.sources.literals import create_literal_df

# Blocks are hash-partitioned, so several per task are needed to balance the load.
BLOCKS_PER_TASK = 16
MAX_BLOCKS = 16_384


def with_preceding_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    output_col: str,
    initial: int | None = None,
) -> tuple[DataFrame, int | None]:
    """Add ``output_col``: the maximum of ``initial`` and the integer ``value_col`` over all preceding rows.

    Also returns the overall maximum, to pass as ``initial`` for the next batch.

    An unpartitioned window would move every row to one task. Instead, the unique sort key ``order_col`` is split at
    its quantiles into blocks. Each block is scanned independently and combined with the maximum of all earlier
    blocks. ``df`` is evaluated three times, so persist it if it is expensive to compute.
    """
    blocks_df = _with_block_id(df, order_col)
    prefix_maxima, running_max = [], initial
    for block_id, block_max in sorted(
        blocks_df.groupBy("_block").agg(F.max(value_col)).collect()
    ):
        prefix_maxima.append((block_id, running_max))
        running_max = max(
            (x for x in (running_max, block_max) if x is not None), default=None
        )

    # Safe to broadcast: at most MAX_BLOCKS rows.
    prefix_max_df = F.broadcast(
        create_literal_df(
            df.sparkSession, prefix_maxima, make_schema(_block=DOUBLE, _carried=BIGINT)
        )
    )
    window = (
        Window.partitionBy("_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    joined_df = blocks_df.withColumn(output_col, F.max(value_col).over(window)).join(
        prefix_max_df, "_block"
    )
    return (
        joined_df.withColumn(output_col, F.greatest(output_col, "_carried")).drop(
            "_block", "_carried"
        ),
        running_max,
    )


def _with_block_id(df: DataFrame, order_col: str) -> DataFrame:
    num_blocks = min(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * BLOCKS_PER_TASK,
        MAX_BLOCKS,
    )
    # A SQL string passes thousands of percentiles in one JVM call instead of one call each.
    percentiles = F.expr(
        f"array({', '.join(f'{i / num_blocks}D' for i in range(1, num_blocks))})"
    )
    (quantiles,) = df.agg(
        F.percentile_approx(
            F.col(order_col).cast("double"), percentiles, accuracy=4 * num_blocks
        )
    ).first()
    splits = [-math.inf, *sorted(set(quantiles or [0.0])), math.inf]
    return Bucketizer(splits=splits, inputCol=order_col, outputCol="_block").transform(
        df
    )
