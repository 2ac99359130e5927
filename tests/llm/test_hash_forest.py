"""Test that the LSH forest achieves high recall from a subset of rows and returns exact similarity scores."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest

from farebox.llm import plans
from farebox.llm.hash_forest import LSHForest, Settings, find_nearest_neighbors
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def recall(rows, ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray) -> float:
    """Assert that ranks and scores are correct, then return recall@5."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    index_by_id = {vec_id: index for index, vec_id in enumerate(ids)}
    hits = 0
    for query_id in query_ids:
        similarities = np.where(
            ids == query_id, -2, unit_vectors @ unit_vectors[index_by_id[query_id]]
        )
        neighbors = sorted(
            (row for row in rows if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in neighbors] == [1, 2, 3, 4, 5]
        assert [row.score for row in neighbors] == pytest.approx(
            [similarities[index_by_id[row.vec_id]] for row in neighbors], abs=1e-12
        )
        hits += sum(row.score >= np.sort(similarities)[-5] - 1e-12 for row in neighbors)
    return hits / len(rows)


@pytest.mark.parametrize(
    "settings", [Settings(), Settings(shard_rows=1500, block_queries=120)]
)
def test_recall_on_random_vectors(spark, settings):
    ids = np.arange(4000)
    vectors = np.random.default_rng(0).normal(size=(4000, 64))
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    assert (
        recall(
            find_nearest_neighbors(
                vectors_df, vectors_df.filter("vec_id % 20 = 0"), 5, settings
            ).collect(),
            ids,
            vectors,
            ids[::20],
        )
        > 0.95
    )


def test_finds_close_neighbors_with_few_candidates():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5000, 32))
    queries = vectors[:100] + rng.normal(0, 0.2, (100, 32))
    candidates_per_query = list(
        LSHForest(vectors, trees=16, seed=0).candidates(queries, hits=30, least=2)
    )
    assert (
        all(
            index in candidates for index, candidates in enumerate(candidates_per_query)
        )
        and max(map(len, candidates_per_query)) < 100
    )


@pytest.mark.parametrize(
    ("cosine", "most_scored"), [(0.5, 0.6), (0.7, 0.2), (0.9, 0.01)]
)
def test_safe_depths_meet_target_recall_with_fewer_candidates_at_higher_similarity(
    cosine, most_scored
):
    vectors, orthogonal = np.random.default_rng(3).normal(size=(2, 2000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    queries = cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )
    forest = LSHForest(vectors, trees=64, seed=0)
    candidates_per_query = list(
        forest.candidates(queries, 0, 0, forest.safe_depths(np.full(2000, cosine), 0.9))
    )
    assert (
        np.mean(
            [
                index in candidates
                for index, candidates in enumerate(candidates_per_query)
            ]
        )
        >= 0.9
    )
    assert np.mean(list(map(len, candidates_per_query))) < most_scored * len(vectors)


@pytest.mark.parametrize("wanted", [0.9, 1.0])
def test_small_forest_widens_search_to_meet_target_recall(spark, wanted):
    ids = np.arange(1500)
    vectors = np.random.default_rng(4).normal(size=(1500, 200))
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    settings = Settings(recall=wanted, trees=4, min_hits=8, shard_rows=600)
    rows = find_nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 5, settings
    ).collect()
    assert recall(rows, ids, vectors, ids[::20]) >= wanted


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (2, [1e300, 0.0]),
        (2, [1e300, 0.0]),
        (4, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = spark.createDataFrame(
        [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [1.0, 0.0])], SCHEMA
    )
    vectors_df = with_conflicting_columns(vectors_df)
    neighbors_df = find_nearest_neighbors(
        vectors_df,
        vectors_df.filter("vec_id NOT IN (2, 3, 4) OR vec_id IS NULL"),
        5,
        Settings(shard_rows=4),
    )
    assert sorted(map(tuple, neighbors_df.collect())) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 4, -1.0),
    ]


def test_handles_many_duplicates_of_one_vector(spark):
    vectors = np.random.default_rng(2).normal(size=(900, 16))
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    rows = find_nearest_neighbors(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), 5, Settings(shard_rows=400)
    ).collect()
    assert recall(rows, np.arange(900), vectors, np.arange(0, 900, 10)) > 0.95
    assert sorted(row.vec_id for row in rows if row.query_id == 30) == [0, 3, 6, 9, 12]


def test_handles_empty_tables(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(0, [1.0])], SCHEMA)
    assert (
        find_nearest_neighbors(empty_df, single_row_df).collect()
        == find_nearest_neighbors(single_row_df, empty_df).collect()
        == find_nearest_neighbors(single_row_df, single_row_df).collect()
        == []
    )


def test_plan_recall_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    assert (
        recall(
            plans.hash_forest_neighbours(spark, sample_dir).collect(),
            ids,
            vectors,
            ids[ids % 50 == 0],
        )
        >= 0.9
    )
