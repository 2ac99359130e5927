"""Partition a corpus into blocks that fit in memory and join corpus-wide counts back to each block.

Operators that need a statistic for every word or shingle of a document shuffle it per block, as packed arrays,
instead of as one Spark row per occurrence. A feature shared by a third of the corpus then costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farebox.llm import arrays
from farebox.llm.arrays import (
    TextBuffer,
    lengths_to_offsets,
    pack_binary,
    unpack_binary,
)
from farebox.llm.spreading import salt_and_index
from farebox.llm.tasks import (
    Columns,
    ScratchStorage,
    as_batch,
    map_batches,
    map_groups,
    nest_columns,
    slice_batches,
    distribute_package,
)

BLOCK_BYTES = 2 << 20
BLOCKS_PER_BUCKET = 4
# Counting rows without repartitioning produces more and wider entries, so each bucket is sized for fewer blocks.
UNPARTITIONED_BLOCKS_PER_BUCKET = 2
# Replaces null ids so that they sort last when documents are ordered by id.
MAX_ID = np.iinfo(np.int64).max

PARTIAL_COUNTS_SCHEMA = "bucket long, block long, features binary, counts binary"
UNPARTITIONED_COUNTS_SCHEMA = (
    "bucket long, blocks array<int>, features binary, counts binary"
)
FEATURE_COUNTS_SCHEMA = (
    "block long, features binary, totals binary, "
    "bucket struct<total: long, distinct: long, leaders: array<struct<feature: long, total: long>>>"
)


@dataclass
class Block:
    """The rows of one block in deterministic order, with the block's side input in ``notes``.

    If ``number`` is None, the rows are a block-sized batch that has not been repartitioned.
    """

    number: int | None
    rows: pa.StructArray
    notes: pa.Table | None

    @cached_property
    def texts(self) -> TextBuffer:
        return TextBuffer.of(self.rows.field("text"))

    @cached_property
    def ids(self) -> np.ndarray:
        return self.rows.field("doc_id").cast(pa.int64()).fill_null(MAX_ID).to_numpy()

    @cached_property
    def digests(self) -> pa.Array:
        return pa.array([sha256(text).digest() for text in self.texts], pa.binary())

    def later_copies(self) -> np.ndarray:
        """Flag rows whose text also appears under a smaller id. Needs ``PartitionedCorpus.copies`` as side input."""
        return self.ids > self._of_first_copy("first_id", MAX_ID)

    def originals(self) -> np.ndarray:
        """Return the indices of the canonical rows, one per distinct text across the corpus.

        Needs ``PartitionedCorpus.copies`` as side input.
        """
        indices = np.flatnonzero(
            ~self.later_copies()
            & (self._of_first_copy("first_block", self.number) == self.number)
        )
        digests = self.digests.take(indices)
        return indices[
            pc.index_in(digests, value_set=digests).to_numpy()
            == np.arange(len(indices))
        ]

    def _of_first_copy(self, column: str, default: int) -> np.ndarray:
        indices = pc.index_in(
            self.digests, value_set=self.notes["digest"].cast(pa.binary())
        )
        return self.notes[column].take(indices).fill_null(default).to_numpy()

    def totals(self, features: np.ndarray) -> np.ndarray:
        """Look up corpus-wide feature counts in the ``FeatureCounts.notes`` side input, defaulting to 0."""
        known_features, totals = (
            unpack_binary(self.notes[name], np.int64)[0]
            for name in ("features", "totals")
        )
        return arrays.look_up(features, known_features, totals, 0)


@dataclass(frozen=True)
class FeatureCounts:
    """Materialized feature counts, aggregated over all blocks."""

    table: DataFrame
    leaders: int

    @property
    def notes(self) -> DataFrame:
        return self.table.where(F.col("block").isNotNull()).drop("bucket")

    @property
    def all_leaders(self) -> DataFrame:
        """The ``feature`` and ``total`` of the most frequent features in each bucket."""
        return self.table.select(F.inline("bucket.leaders"))

    def size(self) -> tuple[int, int]:
        """Return the sum of all counts and the number of distinct features with a nonzero count."""
        total, distinct = self.table.agg(
            F.sum("bucket.total"), F.sum("bucket.distinct")
        ).first()
        return total or 0, distinct or 0

    def most_frequent(self) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``leaders`` top features and their counts, in descending order of count."""
        top_df = (
            self.table.select(F.inline("bucket.leaders"))
            .orderBy(F.desc("total"), "feature")
            .limit(self.leaders)
        )
        return tuple(np.array(top_df.collect(), np.int64).reshape(-1, 2).T.copy())


class PartitionedCorpus:
    """Documents hash-partitioned by id and text, with duplicate texts and duplicate rows spread across all blocks.

    ``index`` holds the ``doc_id`` and text ``digest`` of every row. Null text is treated as empty.
    """

    def __init__(
        self, docs: DataFrame, scratch: ScratchStorage, block_bytes: int = BLOCK_BYTES
    ):
        distribute_package(docs.sparkSession)
        rows_df = nest_columns(docs).withColumn(
            "hash", F.xxhash64("row.doc_id", "row.text")
        )
        digest = F.unhex(F.sha2(F.coalesce("row.text", F.lit("")), 256))
        index_columns = F.col("row.doc_id").cast("long").alias("doc_id"), digest.alias(
            "digest"
        )
        rows_df, self.index = salt_and_index(
            rows_df, scratch, block_bytes, index_columns
        )
        self._count = (self.index.agg(F.sum("size")).first()[0] or 0) // block_bytes + 1
        self._block = F.pmod("hash", F.lit(self._count)).alias("block")
        self._rows = rows_df.select("*", self._block)
        self._scratch = scratch
        self._block_bytes = block_bytes

    def with_rows(self, extra_schema: str) -> StructType:
        """Build the output schema for a ``visit`` that returns ``Block.rows`` followed by extra columns."""
        return StructType([self._rows.schema["row"], *StructType.fromDDL(extra_schema)])

    def visit(
        self,
        compute: Callable[[Block], Columns],
        schema: str | StructType,
        *side_inputs: DataFrame,
    ) -> DataFrame:
        """Apply ``compute`` to every block, cogrouped with ``side_inputs`` on the ``block`` column."""
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        arrow_schema = to_arrow_schema(schema)

        def process_block(
            key: tuple[pa.Scalar], rows: pa.Table, side_input: pa.Table | None
        ) -> pa.Table:
            sorted_rows = (
                rows["row"].combine_chunks().take(np.argsort(rows["hash"].to_numpy()))
            )
            return pa.table(
                as_batch(
                    compute(Block(key[0].as_py(), sorted_rows, side_input)),
                    arrow_schema,
                )
            )

        blocks = self._rows.groupBy("block")
        if not side_inputs:
            return blocks.applyInArrow(
                lambda key, rows: process_block(key, rows, None), schema
            )
        side_input_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), side_inputs
        )
        return blocks.cogroup(side_input_df.groupBy("block")).applyInArrow(
            process_block, schema
        )

    def copies(self) -> DataFrame:
        """Build a side input listing each block's duplicate texts.

        A text is a duplicate if it also appears under a smaller id, or under the same id in an earlier block.
        """
        location = F.struct(
            F.coalesce("doc_id", F.lit(MAX_ID)).alias("id"), self._block
        )
        locations_df = self.index.select("digest", location.alias("place"))
        bounds_df = locations_df.groupBy("digest").agg(
            F.min("place").alias("first"), F.max("place").alias("last")
        )
        duplicates_df = locations_df.join(
            self._scratch.store(bounds_df.where("first < last")), "digest"
        ).where("first < place")
        side_input_df = duplicates_df.selectExpr(
            "place.block",
            "digest",
            "first.id AS first_id",
            "first.block AS first_block",
        )
        return self._scratch.store(side_input_df)

    def census(
        self,
        count_features: Callable[[Block], tuple[np.ndarray, ...]],
        side_inputs: Iterable[DataFrame] = (),
        least: int = 1,
        leaders: int = 0,
        least_leader: int = 1,
        below: int | None = None,
    ) -> FeatureCounts:
        """Aggregate each block's counts of its distinct features, which must be uniform 64-bit hashes.

        Blocks receive the totals that are at least ``least``. The top ``leaders`` features with a total of at least
        ``least_leader`` are stored separately.

        If ``below`` is set, blocks receive only totals less than it, and rows are counted map-side without a shuffle,
        so ``side_inputs`` is not supported. ``count_features`` must then also return the feature index of each
        occurrence and the offsets of each row's occurrences.
        """
        if below is not None and side_inputs:
            raise ValueError(
                "rows that are counted where they are read cannot be given notes"
            )
        num_buckets = -(
            -self._count
            // (BLOCKS_PER_BUCKET if below is None else UNPARTITIONED_BLOCKS_PER_BUCKET)
        )
        block_bytes = self._block_bytes

        def count_block(block: Block) -> Columns:
            features, counts = count_features(block)
            bucket_ids, order, offsets = _group_by_bucket(features, num_buckets)
            packed = pack_binary(features[order], offsets), pack_binary(
                counts[order].astype(np.int32), offsets
            )
            return [bucket_ids, np.full(len(bucket_ids), block.number), *packed]

        def count_unpartitioned(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
            for batch, _ in slice_batches(batches, "row", "text", size=block_bytes):
                batch_counts = count_features(Block(None, batch["row"], None))
                features, counts, block_ids = _route_counts_to_blocks(
                    *batch_counts, batch["block"].to_numpy(), below
                )
                bucket_ids, order, offsets = _group_by_bucket(features, num_buckets)
                packed = pack_binary(features[order], offsets), pack_binary(
                    counts[order].astype(np.int32), offsets
                )
                yield [
                    bucket_ids,
                    pa.ListArray.from_arrays(offsets, block_ids[order]),
                    *packed,
                ]

        def merge_counts(partial_counts: pa.Table) -> Iterator[Columns]:
            for start, end in pairwise(
                arrays.run_offsets(
                    arrays.mark_run_starts(partial_counts["bucket"].to_numpy())
                )
            ):
                yield from _aggregate_bucket_counts(
                    partial_counts.slice(start, end - start),
                    least,
                    below,
                    leaders,
                    least_leader,
                )

        if below is None:
            totals_df = map_groups(
                self.visit(count_block, PARTIAL_COUNTS_SCHEMA, *side_inputs),
                "bucket",
                merge_counts,
                FEATURE_COUNTS_SCHEMA,
            )
        else:
            partial_counts_df = map_batches(
                self._rows.select("row", "block"),
                count_unpartitioned,
                UNPARTITIONED_COUNTS_SCHEMA,
            )
            totals_df = map_groups(
                partial_counts_df,
                "bucket",
                merge_counts,
                FEATURE_COUNTS_SCHEMA,
                tasks=num_buckets,
            )
        return FeatureCounts(self._scratch.store(totals_df), leaders)


def _group_by_bucket(
    features: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the non-empty bucket ids, the indices that sort features by bucket, and each bucket's offsets."""
    bucket_ids, order = arrays.distinct_pairs(
        features % num_buckets, np.arange(len(features))
    )
    offsets = arrays.run_offsets(arrays.mark_run_starts(bucket_ids))
    return bucket_ids[offsets[:-1]], order, offsets


def _route_counts_to_blocks(
    features: np.ndarray,
    counts: np.ndarray,
    feature_indices: np.ndarray,
    offsets: np.ndarray,
    block_ids: np.ndarray,
    below: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build (feature, count, block) entries for rows that span many blocks, one per block that may need the total.

    A feature's first entry carries its full count. If that count already reaches ``below``, no block will receive
    the total, so the feature gets a single entry regardless of how many blocks contain it.
    """
    target_blocks = np.where(
        (counts < below)[feature_indices], np.repeat(block_ids, np.diff(offsets)), 0
    )
    feature_indices, target_blocks = arrays.distinct_pairs(
        feature_indices, target_blocks
    )
    return (
        features[feature_indices],
        counts[feature_indices] * arrays.mark_run_starts(feature_indices),
        target_blocks,
    )


def _aggregate_bucket_counts(
    partial_counts: pa.Table,
    least: int,
    below: int | None,
    leaders: int,
    least_leader: int,
) -> Iterator[Columns]:
    """Merge one bucket's partial counts, yielding the totals for each block followed by a bucket summary row."""
    features, offsets = unpack_binary(partial_counts["features"], np.int64)
    # Most features are distinct, so a hash table would use several times the memory of a sort.
    unique_features, feature_indices = np.unique(features, return_inverse=True)
    totals = np.bincount(
        feature_indices, unpack_binary(partial_counts["counts"], np.int32)[0]
    ).astype(np.int64)
    in_range = totals[feature_indices] >= least
    if below is None:
        lengths = arrays.count_per_run(in_range, offsets)
        block_ids = partial_counts["block"].filter(lengths > 0)
        feature_indices = feature_indices[in_range]
        offsets = lengths_to_offsets(lengths[lengths > 0])
    else:
        in_range &= totals[feature_indices] < below
        target_blocks, feature_indices = arrays.distinct_pairs(
            pc.list_flatten(partial_counts["blocks"])
            .to_numpy()[in_range]
            .astype(np.int64),
            feature_indices[in_range],
        )
        offsets = arrays.run_offsets(arrays.mark_run_starts(target_blocks))
        block_ids = target_blocks[offsets[:-1]]
    yield [
        block_ids,
        pack_binary(unique_features[feature_indices], offsets),
        pack_binary(totals[feature_indices], offsets),
        [None] * len(block_ids),
    ]

    top_indices = (
        np.flatnonzero(totals >= least_leader) if leaders else np.empty(0, np.int64)
    )
    top_indices = top_indices[
        np.lexsort((unique_features[top_indices], -totals[top_indices]))[:leaders]
    ]
    top_features = list(
        zip(unique_features[top_indices].tolist(), totals[top_indices].tolist())
    )
    yield [
        [None],
        [None],
        [None],
        [(int(totals.sum()), np.count_nonzero(totals), top_features)],
    ]
