"""Tests that the external shuffle produces a seeded, uniform permutation split into shards balanced by row count."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from farebox.llm import plans
from farebox.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from tests.comparing import get_explain_output
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_docs,
    rows_match,
    with_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(rows, num_shards: int) -> None:
    counts = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(counts) - min(counts) <= 1
    expected = [
        (shard, slot) for shard, count in enumerate(counts) for slot in range(count)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    counts = Counter(tuple(fisher_yates(3, rng)) for _ in range(6000))
    assert len(counts) == 6 and all(900 < count < 1100 for count in counts.values())


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 20])
def test_shuffle_order_depends_on_seed_not_input_order(spark, bucket_bytes):
    def get_shuffled_ids(df, seed: int) -> list[int]:
        rows = shuffle_into_shards(df, 7, seed, bucket_bytes).collect()
        assert_shards_balanced_and_contiguous(rows, 7)
        return [
            row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
        ]

    docs_df = spark.range(3000).selectExpr("id AS doc_id", "'one text for all' AS text")
    shuffled_ids = get_shuffled_ids(docs_df, 1)
    assert shuffled_ids == get_shuffled_ids(docs_df.repartition(5), 1) and sorted(
        shuffled_ids
    ) == list(range(3000))
    assert (
        np.abs(
            np.corrcoef([range(3000), shuffled_ids, get_shuffled_ids(docs_df, -2)])
            - np.eye(3)
        ).max()
        < 0.06
    )


def test_writes_edge_case_docs_exactly_once_in_slot_order(spark, tmp_path):
    written_rows = write_shards(
        with_conflicting_columns(create_docs_df(spark, make_edge_case_docs())),
        str(tmp_path / "shards"),
        4,
    ).collect()
    assert rows_match(
        [(row.doc_id, row.text, row.bucket) for row in written_rows],
        [(*row, "extra") for row in make_edge_case_docs()],
    )
    assert_shards_balanced_and_contiguous(written_rows, 4)
    slots_per_file = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in tmp_path.glob("shards/shard=*/*.parquet")
    ]
    assert slots_per_file and all(slots == sorted(slots) for slots in slots_per_file)


def test_shuffles_once_and_limits_output_file_count(spark, tmp_path):
    docs_df = spark.range(3000).selectExpr("id AS doc_id", "'text' AS text")
    assert (
        get_explain_output(shuffle_into_shards(docs_df, 24), "simple").count("Exchange")
        == 1
    )
    files = write_shards(docs_df, str(tmp_path / "shards"), 24).inputFiles()
    assert len(files) < 24 + int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("docs", [[], [(1, "a"), (2, None)]])
def test_fewer_rows_than_shards(spark, tmp_path, docs):
    written_rows = write_shards(
        create_docs_df(spark, docs), str(tmp_path / "shards"), 5
    ).collect()
    assert len(written_rows) == len(docs)
    assert_shards_balanced_and_contiguous(written_rows, 5)


def test_plan_output_matches_shard_contents(spark, sample_dir, sample_docs):
    rows = plans.shuffled_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for doc_id, text in sample_docs
    ]
    assert rows_match([row[:4] for row in rows], expected)
    assert_shards_balanced_and_contiguous(rows, 24)
