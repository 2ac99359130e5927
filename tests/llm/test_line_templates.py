"""Test that lines matching recurring templates are dropped and all other lines are unchanged."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from farebox.llm import plans
from farebox.llm.line_templates import Settings, drop_recurring_lines, mine_templates
from tests.llm.corpora import (
    Docs,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    rows_match,
    with_conflicting_columns,
)

# Fictional author names for the synthetic posts.
NAMES = [
    prefix + suffix
    for prefix in ("Al", "Bo", "Cy", "Di", "Ed")
    for suffix in ("ma", "na", "ra", "ta", "va", "za")
]


def make_post_docs() -> Docs:
    texts = (
        f"Posted by {name} in the forum\n{generate_text(n, 50)}\n\n{n} of 30 pages shown"
        for n, name in enumerate(NAMES)
    )
    return list(enumerate(texts))


def test_merges_only_similar_lines_within_leaf():
    lines = np.array(
        [[5, 6, 7, 8, 9], [5, 6, 2, 3, 4], [5, 6, 7, 8, 4], [5, 6, 3, 2, 2]], np.uint16
    )
    assert mine_templates(lines, 0.6).tolist() == [
        [5, 6, 7, 8, 0],
        [5, 6, 2, 3, 4],
        [5, 6, 7, 8, 0],
        [5, 6, 3, 2, 2],
    ]


def test_breaks_ties_by_oldest_template():
    lines = np.array([[5, 6, 2, 2], [5, 6, 3, 3], [5, 6, 2, 3]], np.uint16)
    assert mine_templates(lines, 0.75).tolist() == [
        [5, 6, 2, 0],
        [5, 6, 3, 3],
        [5, 6, 2, 0],
    ]


@pytest.mark.parametrize("leaf_lines", [4096, 10])
def test_variable_fields_become_wildcards_with_or_without_leaf_splitting(
    spark, leaf_lines
):
    cleaned_rows = drop_recurring_lines(
        create_docs_df(spark, make_post_docs()), Settings(leaf_lines=leaf_lines)
    ).collect()
    expected_dropped = (
        (0, "Posted by <*> in the forum"),
        (4, "<*> of <*> pages shown"),
    )
    actual = [
        (row.doc_id, row.text, row.n_lines, tuple(map(tuple, row.dropped)))
        for row in cleaned_rows
    ]
    assert rows_match(
        actual,
        [
            (doc_id, f"{generate_text(doc_id, 50)}\n", 5, expected_dropped)
            for doc_id in range(len(NAMES))
        ],
    )


def make_unrelated_same_leaf_docs(count: int) -> Docs:
    """Return single-line documents that map to the same leaf as ``make_notice_docs`` but are otherwise unrelated."""
    letters = np.random.default_rng(0).integers(
        ord("a"), ord("z") + 1, (count, 8, 6), np.uint8
    )
    return [
        (1000 + n, "Posted by " + " ".join(bytes(word).decode() for word in row))
        for n, row in enumerate(letters)
    ]


def make_notice_docs(count: int) -> Docs:
    return [
        (n, f"Posted by {name} and approved by {NAMES[-n]} for this forum")
        for n, name in enumerate(NAMES[:count])
    ]


@pytest.mark.parametrize(("count", "leaf_lines"), [(5, 4096), (5, 16), (30, 16)])
def test_finds_rare_template_in_large_leaf(spark, count, leaf_lines):
    cleaned_df = drop_recurring_lines(
        create_docs_df(
            spark, make_unrelated_same_leaf_docs(3000) + make_notice_docs(count)
        ),
        Settings(leaf_lines=leaf_lines),
    )
    actual = [
        (row.doc_id, row.text, tuple(map(tuple, row.dropped)))
        for row in cleaned_df.collect()
    ]
    expected_dropped = ((0, "Posted by <*> and approved by <*> for this forum"),)
    assert rows_match(
        actual,
        [
            *((*row, ()) for row in make_unrelated_same_leaf_docs(3000)),
            *((n, "", expected_dropped) for n in range(count)),
        ],
    )


def test_leaf_splitting_preserves_results_when_variable_values_are_shared(spark):
    docs = make_notice_docs(5)
    for n, (doc_id, text) in enumerate(make_unrelated_same_leaf_docs(600)):
        words = text.split()
        words[2] = NAMES[n % 5] if n < 40 else words[2]
        docs.append((doc_id, " ".join(words)))
    rng = np.random.default_rng(0)
    for num_names, length, count in [(12, 7, 300), (2, 70, 40)]:
        docs += [
            (
                length * 1000 + n,
                "Seen by " + " ".join(rng.choice(NAMES[:num_names], length)),
            )
            for n in range(count)
        ]
    unsplit_rows, split_rows = (
        sorted(
            drop_recurring_lines(
                create_docs_df(spark, docs), Settings(leaf_lines=leaf_lines)
            ).collect()
        )
        for leaf_lines in (4096, 16)
    )
    assert [row.text for row in split_rows[:5]] == [""] * 5
    assert split_rows == unsplit_rows


def test_line_parsed_multiple_times_is_counted_once(spark):
    cleaned_df = drop_recurring_lines(
        create_docs_df(spark, make_unrelated_same_leaf_docs(20) + make_notice_docs(4)),
        Settings(leaf_lines=16),
    )
    assert cleaned_df.filter("size(dropped) > 0").isEmpty()


def test_numbers_become_wildcards_even_in_mostly_numeric_lines(spark):
    # Synthetic log lines.
    docs = [(n, f"2024-01-0{n} 12:00:0{n} GET /item/{17 * n} 200") for n in range(1, 6)]
    cleaned_rows = (
        drop_recurring_lines(create_docs_df(spark, docs))
        .select("text", "dropped.template")
        .collect()
    )
    assert list(map(tuple, cleaned_rows)) == [("", ["<*> <*> GET <*> <*>"])] * 5


def test_keep_first_preserves_lines_in_first_document(spark):
    cleaned_df = drop_recurring_lines(
        create_docs_df(spark, make_post_docs()), Settings(keep_first=True)
    )
    assert rows_match(
        cleaned_df.filter("size(dropped) != 2").select("doc_id", "text").collect(),
        make_post_docs()[:1],
    )


def test_template_frequency_counts_distinct_texts_only(spark):
    texts = [f"seen four times\n{generate_text(seed, 9)}" for seed in range(4)] + [
        "again and again\n" * 20
    ]
    texts += [generate_text(50, 60)] * 20 + [
        f"{seed} {seed * 7} {seed * 11}" for seed in range(9)
    ]
    boilerplate_docs = [
        (100 + seed, f"{generate_text(seed, 9, 'de')}\nseen  in five\ttexts\r")
        for seed in range(5)
    ]
    cleaned_rows = (
        drop_recurring_lines(
            create_docs_df(spark, [*enumerate(texts), *boilerplate_docs])
        )
        .select("doc_id", "text")
        .collect()
    )
    assert rows_match(
        cleaned_rows,
        [
            *enumerate(texts),
            *((doc_id, text.split("\n")[0]) for doc_id, text in boilerplate_docs),
        ],
    )


def test_preserves_other_lines_and_columns_in_edge_case_rows(spark):
    footer = "All rights reserved"
    docs = [
        *make_edge_case_docs(),
        *(
            (doc_id, f"{text}\n{footer}")
            for doc_id, text in make_edge_case_docs()
            if text
        ),
        (7, footer),
    ]
    cleaned_df = drop_recurring_lines(
        with_conflicting_columns(create_docs_df(spark, docs))
    ).select("doc_id", "text", "key", "kept")
    expected = [
        *make_edge_case_docs(),
        *(row for row in make_edge_case_docs() if row[1]),
        (7, ""),
    ]
    assert rows_match(
        cleaned_df.collect(), [(*row, "extra", "extra") for row in expected]
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_handles_tables_without_text(spark, docs):
    cleaned_df = drop_recurring_lines(create_docs_df(spark, docs)).drop("dropped")
    assert rows_match(cleaned_df.collect(), [(*row, 0) for row in docs])


def test_plan_drops_all_exact_recurring_lines_and_few_others(
    spark, sample_dir, sample_docs
):
    texts_by_line = defaultdict(set)
    for _, text in sample_docs:
        for line in text.split("\n"):
            texts_by_line[line].add(text)
    text_by_id = dict(sample_docs)
    exact_count = 0
    template_only_count = 0
    for row in plans.recurring_lines(spark, sample_dir).collect():
        lines, dropped_indices = text_by_id.pop(row.doc_id).split("\n"), {
            index for index, _ in row.dropped
        }
        recurring_indices = {
            index
            for index, line in enumerate(lines)
            if line.strip() and len(texts_by_line[line]) >= 5
        }
        assert recurring_indices <= dropped_indices
        assert row.text == "\n".join(
            line for index, line in enumerate(lines) if index not in dropped_indices
        )
        exact_count = exact_count + len(recurring_indices)
        template_only_count = template_only_count + len(
            dropped_indices - recurring_indices
        )
    assert not text_by_id and template_only_count < exact_count / 2


@pytest.mark.parametrize("tokens", [255, 257, 65_537])
def test_token_match_count_does_not_overflow_on_long_lines(tokens):
    lines = np.full((2, tokens), 7, np.uint16)
    lines[1, -1] = 8
    assert mine_templates(lines, 0.6).tolist() == [[7] * (tokens - 1) + [0]] * 2
