"""Test near-duplicate groups against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from farebox.llm import components, plans, plans_sql
from farebox.llm.jaccard_join import (
    Settings,
    choose_prefix_match_counts,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from farebox.llm.tasks import ScratchStorage
from tests.llm.corpora import (
    Docs,
    mutate_text,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    rows_match,
    with_conflicting_columns,
)

SMALL_LIMIT_SETTINGS = Settings(
    block_bytes=20_000, tile_shingles=600, tile_texts=4, loose_texts=5
)


def brute_force_groups(docs: Docs, settings: Settings) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - settings.words + 1, bool(words)))
        return {tuple(words[start : start + settings.words]) for start in starts}

    shingle_sets, groups = [get_shingles(text) for _, text in docs], list(
        range(len(docs))
    )
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= settings.percent * (
            len(left) + len(right) - overlap
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    ids_by_group = {
        group: [
            doc_id
            for (doc_id, _), doc_group in zip(docs, groups)
            if doc_group == group and doc_id is not None
        ]
        for group in groups
    }
    return [
        (doc_id, len(shingles), min(ids_by_group[group], default=None))
        for (doc_id, _), shingles, group in zip(docs, shingle_sets, groups)
    ]


def collect_groups(docs_df, settings: Settings = Settings()) -> list:
    return find_near_duplicate_groups(docs_df, settings).drop("digest").collect()


def make_near_duplicate_docs() -> Docs:
    """Return duplicates, edits above and below the threshold (with and without their original), a chain of overlapping texts, and texts sharing a passage."""
    original = generate_text(1, 150, line_words=999)
    omitted_original = generate_text(2, 150, line_words=999)
    long_text_words = generate_text(3, 700).split()
    texts = [original] * 15 + [original.upper(), original.replace(" ", "\n")]
    texts += [
        mutate_text(text, seed, 1 + seed % 6)
        for text in (original, omitted_original)
        for seed in range(40)
    ]
    texts += [
        " ".join(long_text_words[start : start + 100]) for start in range(0, 600, 12)
    ]
    texts += [
        f"{generate_text(4, 60)} {generate_text(seed, seed - 10)}"
        for seed in range(10, 40)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("settings", [Settings(), SMALL_LIMIT_SETTINGS])
def test_groups_match_brute_force_regardless_of_partitioning(spark, settings):
    docs = make_near_duplicate_docs() + make_edge_case_docs()
    assert rows_match(
        collect_groups(with_conflicting_columns(create_docs_df(spark, docs)), settings),
        brute_force_groups(docs, settings),
    )


@pytest.mark.parametrize(("percent", "words"), [(50, 2), (80, 1), (100, 1)])
def test_handles_dense_overlaps_from_small_vocabulary(spark, percent, words):
    rng = random.Random(percent)
    docs = [
        (doc_id, " ".join(rng.choices("abcdefghijkl", k=rng.randrange(12))))
        for doc_id in range(200)
    ]
    settings = Settings(
        percent, words, block_bytes=3000, tile_shingles=200, tile_texts=20
    )
    assert rows_match(
        collect_groups(create_docs_df(spark, docs), settings),
        brute_force_groups(docs, settings),
    )


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f",
        "x y",
        "X  y",
        "x y z",
        "É",
        "é",
        " ",
        " ",
    ]
    rows = sorted(collect_groups(create_docs_df(spark, list(enumerate(texts)))))
    assert [row.component_id for row in rows] == [0, 0, 2, 3, 3, 5, 6, 7, 8, 9]
    assert [row.n_shingles for row in rows] == [3, 4, 2, 1, 1, 1, 1, 1, 0, 0]


def test_prefix_extends_only_while_next_shingles_are_infrequent():
    def get_match_count(shingle_frequencies: list[int]) -> int:
        return choose_prefix_match_counts(
            np.array(shingle_frequencies),
            np.array([0, len(shingle_frequencies)]),
            np.array([40]),
            Settings(),
        )[0]

    assert get_match_count([3] * 40) == Settings().max_matches
    assert get_match_count([3] * 13 + [10_000] * 27) == 3
    assert get_match_count([3] * 11 + [10_000] * 29) == 1
    assert get_match_count([3] * 29) == 0


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((100, leaf) for leaf in range(100, 130))]
    actual = components.find_connected_components(
        spark.createDataFrame(edges, "a long, b long"), ScratchStorage(spark)
    ).collect()
    assert rows_match(
        actual,
        [
            *((node, 59) for node in range(59)),
            *((node, 129) for node in range(100, 129)),
        ],
    )


def test_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_docs_df(spark, make_edge_case_docs()))
    ).select("doc_id", "text", "digest")
    duplicates = {(9008, generate_text(901, 80)), (None, generate_text(901, 80))}
    assert rows_match(
        deduplicated_df.collect(),
        [(*row, "extra") for row in set(make_edge_case_docs()) - duplicates],
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_tables_without_text(spark, docs):
    assert rows_match(
        collect_groups(create_docs_df(spark, docs)),
        brute_force_groups(docs, Settings()),
    )


def test_plan_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(plans_sql.NEAR_DUPLICATES_SQL).fetchall()
    assert rows_match(plans.near_duplicates(spark, sample_dir).collect(), expected)
