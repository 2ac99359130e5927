"""Approximate nearest neighbour search by cosine similarity using LSH Forest (Bawa, Condie and Ganesan, 2005).

Vectors are hash-partitioned into shards that fit in memory, each indexed by its own forest. Every block of queries is
run against every shard, and the per-shard results are merged into a global top k. Recall therefore does not degrade as
the table grows, and duplicate vectors are spread across all shards. The trade-off is that the number of lookups grows
with queries times shards.

The search takes two passes. A cheap first pass computes each query's ``floor``, a lower bound on the cosine similarity
of its k nearest neighbours. The second shortens the hash prefixes only until a vector at that bound would be retrieved
with the target recall (Aumüller et al., 2019). The closer a query's neighbours are, in any shard, the fewer candidates
it scores in every shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from farebox.llm.arrays import concat_ranges
from farebox.llm.tasks import stored, distribute_package

HASH_BITS = 64
# Bit masks selecting the hash bits after the prefix, indexed by prefix length.
TAIL_MASKS = np.array(
    [(1 << (HASH_BITS - depth)) - 1 for depth in range(HASH_BITS + 1)], np.uint64
)
NEIGHBORS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class Settings:
    """Search settings. Each true neighbour is found with probability at least ``recall``, for any data distribution.

    The other fields only tune performance. The first pass stops once a query's prefixes match ``min_hits`` entries in
    a shard. More ``trees`` means more hashing but fewer candidates to score.
    """

    recall: float = 0.95
    trees: int = 256
    min_hits: int = 256
    shard_rows: int = 16384
    block_queries: int = 4096
    seed: int = 0


def _next_depths(
    strings: np.ndarray, wanted: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the prefix length at which each range of sorted hashes next expands to include an adjacent hash."""
    min_xor = np.minimum(
        strings.take(starts - 1, mode="wrap") ^ wanted,
        strings.take(ends, mode="wrap") ^ wanted,
    )
    return HASH_BITS - np.searchsorted(TAIL_MASKS[::-1], min_xor)


class LSHForest:
    """In-memory index that stores each tree as a sorted array of 64-bit random hyperplane hashes."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        shape = (trees, vectors.shape[1], HASH_BITS)
        self._planes = np.random.default_rng(seed).standard_normal(shape, np.float32)
        self._strings = self._hash(vectors)
        self._members = np.stack(
            [np.argsort(tree).astype(np.int32) for tree in self._strings]
        )
        self._strings.sort(axis=1)

    def _hash(self, vectors: np.ndarray) -> np.ndarray:
        vectors = vectors.astype(np.float32)
        hashes = np.empty((len(self._planes), len(vectors)), np.uint64)
        for tree, planes in enumerate(self._planes):
            hashes[tree] = np.packbits(vectors @ planes > 0, axis=1).view(">u8").ravel()
        return hashes

    def _descend(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the insertion point and longest matching prefix length of each query hash in each tree."""
        positions = np.array(
            list(map(np.searchsorted, self._strings, wanted)), np.int32
        )
        return positions, np.array(
            list(map(_next_depths, self._strings, wanted, positions, positions)),
            np.int8,
        )

    def safe_depths(self, similarities: np.ndarray, recall: float) -> np.ndarray:
        """Return, per cosine similarity, the longest prefix that collides in some tree with probability ``recall``."""
        collision_prob = 1 - np.arccos(similarities.clip(-1, 1)) / np.pi
        miss_prob = (1 - collision_prob[:, None] ** np.arange(1, HASH_BITS + 1)) ** len(
            self._planes
        )
        return (miss_prob < 1 - recall).sum(axis=1)

    def candidates(
        self,
        queries: np.ndarray,
        hits: int,
        least: int,
        max_depths: np.ndarray | int = HASH_BITS,
    ) -> Iterator[np.ndarray]:
        """Return each query's candidate row indices, found by shortening its prefixes in all trees synchronously.

        A query stops once its prefixes are at most ``max_depths`` bits long and match ``hits`` entries across all
        trees and ``least`` distinct rows. Full hash matches don't count as hits, as every tree has the same ones.
        """
        query_hashes = self._hash(queries)
        starts, depths = self._descend(query_hashes)
        ends = starts.copy()
        max_depths = np.broadcast_to(max_depths, len(queries))
        required_hits, pending = np.full(len(queries), hits), np.arange(len(queries))
        for depth in range(HASH_BITS, -1, -1):
            can_expand = depths[:, pending] >= depth
            for tree in np.flatnonzero(can_expand.any(axis=1)):
                active = pending[can_expand[tree]]
                tree_hashes = self._strings[tree]
                probes = query_hashes[tree, active]
                starts[tree, active] = np.searchsorted(
                    tree_hashes, probes & ~TAIL_MASKS[depth]
                )
                ends[tree, active] = np.searchsorted(
                    tree_hashes, probes | TAIL_MASKS[depth], "right"
                )
                depths[tree, active] = _next_depths(
                    tree_hashes, probes, starts[tree, active], ends[tree, active]
                )
            hit_counts = (ends[:, pending] - starts[:, pending]).sum(axis=0)
            if depth == HASH_BITS:
                required_hits += hit_counts
            done = (hit_counts >= required_hits[pending]) & (
                depth <= max_depths[pending]
            )
            done[done] = [
                len(self._rows(starts[:, query], ends[:, query])) >= least
                for query in pending[done]
            ]
            pending = pending[~done]
        return map(self._rows, starts.T, ends.T)

    def _rows(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        num_trees, num_rows = self._members.shape
        seen = np.zeros(num_rows, bool)
        seen[
            self._members.take(
                concat_ranges(np.arange(num_trees) * num_rows + starts, ends - starts)
            )
        ] = True
        return np.flatnonzero(seen)


def _to_scaled_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ids, scaled vectors and norms. Power-of-two scaling preserves cosines and keeps the squares in range."""
    vectors = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return (
        table["vec_id"].to_numpy(),
        vectors,
        np.sqrt(np.einsum("ij,ij->i", vectors, vectors)),
    )


def _search(
    shard: pa.Table, query_block: pa.Table, k: int, settings: Settings
) -> pa.Table:
    if not len(shard) or not len(query_block):
        return NEIGHBORS_SCHEMA.empty_table()
    ids, vectors, norms = _to_scaled_matrix(shard)
    query_ids, queries, query_norms = _to_scaled_matrix(query_block)
    forest = LSHForest(vectors, settings.trees, settings.seed)
    max_depths = forest.safe_depths(query_block["floor"].to_numpy(), settings.recall)
    candidates = forest.candidates(queries, settings.min_hits, k + 1, max_depths)
    results = []
    for query_id, query, norm, rows in zip(query_ids, queries, query_norms, candidates):
        rows = rows[ids[rows] != query_id]
        scores = np.einsum("ij,j->i", vectors[rows], query) / (norms[rows] * norm)
        top_with_ties = np.flatnonzero(
            scores >= (np.partition(scores, -k)[-k] if len(rows) > k else -np.inf)
        )
        top_k = top_with_ties[
            np.lexsort((ids[rows[top_with_ties]], -scores[top_with_ties]))[:k]
        ]
        results.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=NEIGHBORS_SCHEMA
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < float("inf"))

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    df = df.where(F.col("vec_id").isNotNull() & is_valid)
    # Re-alias every column to avoid ambiguous references when the queries and vectors come from the same table.
    return df.selectExpr("bigint(vec_id)", "embedding", "size(embedding)").toDF(
        "vec_id", "embedding", "dimensions"
    )


def find_nearest_neighbors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, settings: Settings = Settings()
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact cosine similarity).

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its own id, and ties
    go to the smaller id. Rows are dropped if their id is null or their vector is null, empty, all zeros or has a null
    or non-finite component. Only vectors of the same dimension are compared. Input rows are deduplicated, and distinct
    queries with the same id share one ranking. If either input is empty, so is the result.
    """
    if not 0 <= settings.recall <= 1:
        raise ValueError("recall must be from 0 to 1")
    distribute_package(vectors.sparkSession)
    num_shards = vectors.count() // settings.shard_rows + 1
    num_blocks = queries.count() // settings.block_queries + 1
    vectors, queries = (
        _select_valid_vectors(vectors).distinct(),
        _select_valid_vectors(queries).distinct(),
    )

    def bucket_and_replicate(
        df: DataFrame, bucket_col: str, buckets: int, copy_col: str, copies: int
    ) -> DataFrame:
        bucket = F.pmod(
            F.xxhash64(F.lit(bucket_col), "vec_id", "embedding"), F.lit(buckets)
        ).cast("int")
        return df.withColumn(bucket_col, bucket).withColumn(
            copy_col, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        )

    def search(bounded_queries: DataFrame) -> DataFrame:
        group_keys = ("dimensions", "shard", "block")
        neighbors = (
            bucket_and_replicate(vectors, "shard", num_shards, "block", num_blocks)
            .groupBy(*group_keys)
            .cogroup(
                bucket_and_replicate(
                    bounded_queries, "block", num_blocks, "shard", num_shards
                ).groupBy(*group_keys)
            )
            .applyInArrow(
                lambda shard, block: _search(shard, block, k, settings),
                from_arrow_schema(NEIGHBORS_SCHEMA),
            )
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return neighbors.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).where(F.col("rank") <= k)

    # A lower bound of 1 stops the search as soon as it has enough hits; a lower bound of -1 forces a full scan.
    kth_neighbors = search(queries.withColumn("floor", F.lit(1.0))).where(
        F.col("rank") == k
    )
    lower_bounds = stored(
        kth_neighbors.select("query_id", "score").toDF("vec_id", "floor")
    )
    return search(queries.join(lower_bounds, "vec_id", "left").fillna({"floor": -1.0}))
