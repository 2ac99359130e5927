"""A seeded two-pass external shuffle into shards of equal row counts.

The first pass partitions documents by a seeded hash into buckets that fit in memory. The second permutes each
bucket with Fisher-Yates. The concatenated buckets form a uniform permutation, which is split into shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farebox.llm.spreading import salt_and_index
from farebox.llm.tasks import (
    ScratchStorage,
    as_batch,
    nest_columns,
    stored,
    distribute_package,
)

BUCKET_BYTES = 32 << 20
MIN_BUCKETS = 512
BUCKETS_PER_RANGE = 4096


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(count)``."""
    order = list(range(count))
    swap_indices = rng.integers(np.arange(count), count).tolist()
    for i, j in enumerate(swap_indices):
        order[i], order[j] = order[j], order[i]
    return order


def _compute_bucket_offsets(buckets_df: DataFrame) -> DataFrame:
    """Compute each bucket's starting row offset. A two-level prefix sum keeps every task small."""
    counts_df = (
        buckets_df.groupBy("bucket")
        .count()
        .withColumn("range", F.floor(F.col("bucket") / BUCKETS_PER_RANGE))
    )
    range_offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    ranges_df = (
        counts_df.groupBy("range")
        .agg(F.sum("count").alias("count"))
        .select("range", range_offset.alias("before"))
    )
    local_offset = F.sum("count").over(
        Window.partitionBy("range").orderBy("bucket")
    ) - F.col("count")
    return counts_df.join(ranges_df, "range").select(
        "bucket", (F.col("before") + local_offset).alias("first")
    )


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it. Shard sizes differ by at most one row.

    The order depends on the data, ``seed`` and ``bucket_bytes``, but not on partitioning or retries. The hash covers
    both id and text, so duplicate texts, a dominant source and null ids cause no skew. Rows with the same id and text
    are ranked in arbitrary order and salted. Null, empty and very long texts get no special handling. Empty input
    yields empty output. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    distribute_package(docs.sparkSession)
    hashed_df = nest_columns(docs, ["shard", "slot"]).withColumn(
        "hash", F.xxhash64(F.lit(seed), "row.doc_id", "row.text")
    )
    with ScratchStorage(docs.sparkSession) as scratch:
        hashed_df, sizes_df = salt_and_index(hashed_df, scratch, limit=0)
        total_rows, total_bytes = sizes_df.agg(F.count("*"), F.sum("size")).first()
        num_buckets = max(MIN_BUCKETS, (total_bytes or 0) // bucket_bytes + 1)
        bucket_col = F.pmod("hash", F.lit(num_buckets)).alias("bucket")
        offsets_df = stored(_compute_bucket_offsets(sizes_df.select(bucket_col)))
    shard_starts = np.array(
        [-(-shard * total_rows // num_shards) for shard in range(num_shards)]
    )
    schema = (
        StructType([hashed_df.schema["row"]])
        .add("shard", "integer")
        .add("slot", "long")
    )
    arrow_schema = to_arrow_schema(schema)

    def permute_bucket(key: tuple[pa.Scalar, pa.Scalar], group: pa.Table) -> pa.Table:
        rows = group.filter(group["first"].is_null())
        bucket_offset = group["first"].drop_null()[0].as_py()
        hash_order = np.argsort(rows["hash"].to_numpy())
        order = hash_order[
            fisher_yates(
                len(rows), np.random.default_rng([seed % 2**64, key[1].as_py()])
            )
        ]
        positions = bucket_offset + np.arange(len(rows))
        shard_ids = np.searchsorted(shard_starts, positions, "right") - 1
        return pa.table(
            as_batch(
                [
                    rows["row"].take(order),
                    shard_ids,
                    positions - shard_starts[shard_ids],
                ],
                arrow_schema,
            )
        )

    # Give each task consecutive buckets so it writes one or two files instead of a small file in every shard.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = (
        hashed_df.select("*", bucket_col)
        .unionByName(offsets_df, allowMissingColumns=True)
        .withColumn("task", F.expr(f"int(bucket * {num_partitions} div {num_buckets})"))
        .repartitionById(num_partitions, "task")
    )
    return (
        partitioned_df.groupBy("task", "bucket")
        .applyInArrow(permute_bucket, schema)
        .select("row.*", "shard", "slot")
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle into a new Parquet dataset partitioned by ``shard``, each file sorted by ``slot``, and read it back."""
    sharded_df = shuffle_into_shards(docs, num_shards, seed, bucket_bytes)
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)
