"""Tests for data skew: heavily duplicated rows are spread across blocks, buckets and tasks without changing results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from farebox.llm import jaccard_join, packing, sharding, suffix_dedup
from farebox.llm.blocks import PartitionedCorpus
from farebox.llm.spreading import add_salted_rank, salt_duplicates
from farebox.llm.tasks import ScratchStorage
from tests.llm.corpora import Docs, create_docs_df, generate_text, rows_match

REPEATED_TEXT = generate_text(0, 40)


def make_skewed_corpus(repeated_row: tuple[int | None, str | None]) -> Docs:
    """Return 900 rows, a third of which are copies of ``repeated_row``."""
    return [
        (doc_id, f"text {doc_id}") if doc_id % 3 else repeated_row
        for doc_id in range(900)
    ]


def test_salted_rank_is_contiguous_per_key(spark):
    df = spark.range(3000).selectExpr("id", "least(id % 6, 3) AS key")
    expected = [
        (key, rank)
        for key, count in enumerate([500, 500, 500, 1500])
        for rank in range(count)
    ]
    assert rows_match(
        add_salted_rank(df, "key", "id").select("key", "rank").collect(), expected
    )


def test_salts_only_duplicates_over_limit_regardless_of_partitioning(spark):
    df = spark.range(100).selectExpr("if(id < 40, 0, id div 2) AS hash", "10 AS size")
    assert salt_duplicates(df, df, 390) is df
    counts, coalesced_counts = (
        Counter(salt_duplicates(input_df, input_df, 10).collect())
        for input_df in (df, df.coalesce(1))
    )
    assert counts == coalesced_counts and Counter(counts.values()) == {1: 40, 2: 30}


@pytest.mark.parametrize("row", [(0, REPEATED_TEXT), (None, None)])
def test_block_sizes_stay_balanced_under_skew(spark, row):
    corpus = PartitionedCorpus(
        create_docs_df(spark, make_skewed_corpus(row)),
        ScratchStorage(spark),
        block_bytes=6000,
    )
    sizes = [
        block.size
        for block in corpus.visit(
            lambda block: [[len(block.rows)]], "size long"
        ).collect()
    ]
    assert sum(sizes) == 900 and max(sizes) < 2 * 900 / len(sizes)


def test_duplicates_are_distributed_across_all_shards(spark):
    sharded_rows = sharding.shuffle_into_shards(
        create_docs_df(spark, make_skewed_corpus((None, REPEATED_TEXT))), 3
    ).collect()
    assert rows_match(
        [row[:2] for row in sharded_rows], make_skewed_corpus((None, REPEATED_TEXT))
    )
    assert rows_match(
        [row[2:] for row in sharded_rows],
        [(shard, slot) for shard in range(3) for slot in range(300)],
    )
    duplicates_per_shard = Counter(
        row.shard for row in sharded_rows if row.doc_id is None
    )
    assert all(70 < duplicates_per_shard[shard] < 130 for shard in range(3))


def test_substring_dedup_preserves_salted_duplicates_with_same_id(spark):
    docs = [*make_skewed_corpus((0, REPEATED_TEXT)), (1000, f"{REPEATED_TEXT} more")]
    deduplicated_df = suffix_dedup.remove_duplicate_substrings(
        create_docs_df(spark, docs), block_bytes=20_000
    )
    assert rows_match(
        deduplicated_df.select("doc_id", F.col("kept").cast("string")).collect(),
        [*docs[:-1], (1000, " more")],
    )


def test_near_duplicate_groups_have_one_row_per_salted_duplicate(spark):
    docs = [*make_skewed_corpus((0, REPEATED_TEXT)), (1000, f"{REPEATED_TEXT} more")]
    groups_df = jaccard_join.find_near_duplicate_groups(
        create_docs_df(spark, docs), jaccard_join.Settings(block_bytes=20_000)
    )
    expected = [(doc_id, doc_id % 1000) for doc_id, _ in docs]
    assert rows_match(groups_df.select("doc_id", "component_id").collect(), expected)


def test_identical_pieces_get_distinct_placements(spark):
    count = 2 * packing.EQUAL_PIECES
    pieces_df = spark.range(count).selectExpr(
        "cast(NULL AS long) AS doc_id", "0 AS piece", "4L AS length"
    )
    placements = packing.pack(pieces_df, 8).select("sequence_id", "offset").collect()
    assert rows_match(
        placements,
        [
            (sequence_id, offset)
            for sequence_id in range(count // 2)
            for offset in (0, 4)
        ],
    )
