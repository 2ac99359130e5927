"""Tests for substring deduplication against a brute-force reference, and suffix sorting against Python's sort."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm import plans, suffix_sorting
from farebox.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    Docs,
    mutate_text,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    rows_match,
    with_conflicting_columns,
)


def brute_force_dedup(docs: Docs, window: int) -> list[tuple]:
    encoded_docs = [
        (doc_id, float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in docs
    ]
    first_seen: dict[bytes, float] = {}
    for _, sort_key, text in sorted(encoded_docs, key=lambda row: row[1]):
        for start in range(len(text) - window + 1):
            first_seen.setdefault(text[start : start + window], sort_key)
    results = []
    for doc_id, sort_key, text in encoded_docs:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if first_seen[text[start : start + window]] < sort_key:
                removal_mask[start : start + window] = b"\1" * window
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append((doc_id, len(text), sum(removal_mask), spans, retained_bytes))
    return results


def collect_results(result_df) -> list[tuple]:
    rows = result_df.collect()
    return [
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.removed_spans)),
            row.kept,
        )
        for row in rows
    ]


def make_overlapping_docs() -> Docs:
    passage = generate_text(1, 60, "de")
    original = generate_text(2, 300)
    texts = [
        f"{generate_text(seed, 30)} {passage[seed % 9 :]} {generate_text(-seed, seed % 4)}"
        for seed in range(10, 60)
    ]
    texts += [mutate_text(original, seed, seed) for seed in range(25)] + [original] * 20
    texts += [
        f"{generate_text(seed, 9)} a phrase of less than fifty bytes {generate_text(seed % 7, 9)}"
        for seed in range(60, 120)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"ab" * 9, b"a" * 21]), max_size=25).map(
        b"".join
    ),
    st.integers(1, 40),
)
def test_sorts_suffixes_lexicographically(text, batch_size):
    grams = suffix_sorting.q_grams(np.frombuffer(text, np.uint8))
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert (
        suffix_sorting.sort_suffixes(grams, len(text) + 1, batch_size).tolist()
        == expected
    )
    prefixes = [
        text[start : start + 20]
        for start in suffix_sorting.sort_suffixes(grams, 20, batch_size)
    ]
    assert prefixes == [text[start : start + 20] for start in expected]


@pytest.mark.parametrize(
    ("block_bytes", "hot_documents"), [(1 << 20, 2000), (6000, 2000), (6000, 3)]
)
def test_removes_same_bytes_regardless_of_partitioning(
    spark, block_bytes, hot_documents
):
    docs = make_overlapping_docs() + make_edge_case_docs()
    docs_df = with_conflicting_columns(create_docs_df(spark, docs))
    result_df = remove_duplicate_substrings(
        docs_df, block_bytes=block_bytes, hot_documents=hot_documents
    )
    assert rows_match(collect_results(result_df), brute_force_dedup(docs, 50))
    assert result_df.first()["block"] == "extra"


@pytest.mark.parametrize("window", [8, 13, 31])
def test_binary_alphabet_matches_brute_force_across_window_sizes(spark, window):
    rng = random.Random(window)
    docs = [
        (doc_id, "".join(rng.choices("a\0", (9, 1), k=rng.randrange(120))))
        for doc_id in range(80)
    ]
    result_df = remove_duplicate_substrings(
        create_docs_df(spark, docs), window, block_bytes=1000, hot_documents=20
    )
    assert rows_match(collect_results(result_df), brute_force_dedup(docs, window))


def test_match_boundary_conditions(spark):
    min_length_match = generate_text(5, 30)[:50]
    docs = [
        (1, f"{min_length_match}|{min_length_match}"),
        (2, min_length_match[:49]),
        (3, min_length_match[49:]),
        (4, min_length_match),
        (5, f"<{min_length_match}>"),
    ]
    retained_texts = {
        row[0]: row[4].decode()
        for row in collect_results(
            remove_duplicate_substrings(create_docs_df(spark, docs))
        )
    }
    assert retained_texts == {**dict(docs), 4: "", 5: "<>"}


def test_whole_characters_option_preserves_valid_utf8(spark):
    # On each side of the passage, the documents' two-byte characters differ but share the byte adjacent to it.
    docs_df = create_docs_df(
        spark, [(1, f"é{generate_text(5, 30)}é"), (2, f"xĩ{generate_text(5, 30)}èy")]
    )
    assert (
        remove_duplicate_substrings(docs_df).filter("doc_id = 2").first().kept
        == b"x\xc4\xa8y"
    )
    assert (
        remove_duplicate_substrings(docs_df, whole_characters=True)
        .filter("doc_id = 2")
        .first()
        .kept
        == b"xy"
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_input_without_text(spark, docs):
    assert rows_match(
        collect_results(
            remove_duplicate_substrings(
                create_docs_df(spark, docs), whole_characters=True
            )
        ),
        brute_force_dedup(docs, 50),
    )


def test_plan_matches_brute_force(spark, sample_dir, sample_docs):
    expected = [
        (*row[:3], len(row[3]), sha256(row[4]).hexdigest())
        for row in brute_force_dedup(sample_docs, 50)
    ]
    assert rows_match(plans.repeated_substrings(spark, sample_dir).collect(), expected)
