"""Tests for sequence packing: tokenization, exactly-once placement of pieces, and bin packing efficiency."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farebox.llm import configuration_lp, packing, plans
from farebox.llm.tasks import get_tokenizer_path
from tests.llm.corpora import (
    Docs,
    create_docs_df,
    make_edge_case_docs,
    rows_match,
    with_conflicting_columns,
)

PIECE_COLUMNS = ("doc_id", "piece", "start", "length")


def compute_expected_pieces(
    docs: Docs, tokenizer_path: str, capacity: int
) -> list[tuple]:
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for _, text in docs], add_special_tokens=False
    )
    pieces = []
    for (doc_id, _), encoding in zip(docs, encodings):
        token_ids = np.array([*encoding.ids, 1], "<u4")
        for piece_index, piece_tokens in enumerate(
            np.split(token_ids, range(capacity, len(token_ids), capacity))
        ):
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    piece_index * capacity,
                    len(piece_tokens),
                    piece_tokens.tobytes(),
                )
            )
    return pieces


def count_gapless_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(max_examples=150, deadline=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24)
)
def test_plan_bins_assigns_every_item_exactly_once(counts):
    plan = configuration_lp.plan_bins(np.array([0, *counts]))
    assigned_counts = Counter()
    for configuration, num_bins in plan.items():
        assert 0 < sum(configuration) <= len(counts) and num_bins > 0
        for length in configuration:
            assigned_counts[length] += num_bins
    assert assigned_counts == Counter(dict(enumerate(counts, start=1)))


def test_knapsack_finds_highest_value_configuration_within_supply():
    prices = np.array([0, 0, 3.0, 4.4, 0, 7.2, 0, 0, 0, 0, 13.0])
    supply = np.array([0, 0, 4, 2, 0, 1, 0, 0, 0, 0, 1])
    knapsack = configuration_lp.KnapsackSolver(prices, supply)
    assert knapsack.configuration(int(knapsack.values.argmax())) == (3, 3, 2, 2)


def test_lp_is_optimal_on_best_fit_worst_case():
    counts = np.zeros(1001, np.int64)
    counts[[510, 270, 260, 230]] = 600, 600, 600, 1200
    assert configuration_lp.round_cover({}, counts).total() == 1100
    assert configuration_lp.plan_bins(counts).total() == 900


@pytest.mark.parametrize(
    ("histogram", "optimum"),
    [
        ({2100: 30_000, 1365: 30_000}, 30_000),
        ({2100: 30_000, 1365: 30_000, 998: 60_000}, 40_000),
        ({2100: 30_000, 1365: 30_000, 1150: 20_000, 890: 20_000}, 40_000),
    ],
)
def test_packs_skewed_histograms_near_optimally(histogram, optimum):
    counts = np.zeros(4097, np.int64)
    counts[list(histogram)] = list(histogram.values())
    assert configuration_lp.plan_bins(counts).total() <= 1.001 * optimum + len(
        histogram
    )


@pytest.mark.parametrize("seed", range(5))
def test_lp_converges_to_lower_bound_from_one_bin_per_item(seed):
    rng = np.random.default_rng(seed)
    counts = np.zeros(201, np.int64)
    covered = np.zeros(201)
    for _ in range(8):
        np.add.at(
            counts,
            np.diff([0, *sorted(rng.choice(range(1, 200), 2, replace=False)), 200]),
            10_000,
        )
    initial_plan = Counter(
        {(length,): count for length, count in enumerate(counts.tolist()) if count}
    )
    usage, lower_bound = configuration_lp.solve_fractional_cover(counts, initial_plan)
    for configuration, amount in usage.items():
        assert sum(configuration) <= 200
        np.add.at(covered, list(configuration), amount)
    assert (covered >= counts - 1e-6).all()
    assert lower_bound == pytest.approx(80_000) and sum(usage.values()) <= 80_081


@pytest.mark.parametrize("name", [plans.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_edge_case_docs_are_split_packed_and_assembled_into_sequences(spark, name):
    docs = [*make_edge_case_docs(), (1, "It's é ́   ΟΔΟΣ<|endoftext|> 12\x1c3")]
    tokenizer_path = get_tokenizer_path(name)
    pieces_df = packing.tokenize_and_split(
        with_conflicting_columns(create_docs_df(spark, docs)),
        tokenizer_path,
        64,
        end_id=1,
    )
    packed_df = packing.pack(with_conflicting_columns(pieces_df), 64)
    expected = compute_expected_pieces(docs, tokenizer_path, 64)
    assert rows_match(
        packed_df.select(*PIECE_COLUMNS, "token_ids", "rank").collect(),
        [(*p, "extra") for p in expected],
    )
    assert (
        count_gapless_sequences(packed_df.collect(), 64)
        <= sum(piece[3] for piece in expected) / 64 + 3
    )

    unpacked = [
        (doc_id, piece_tokens.tobytes())
        for row in packing.assemble_sequences(packed_df).collect()
        for doc_id, piece_tokens in zip(
            row.doc_ids, np.split(np.frombuffer(row.token_ids, "<u4"), row.offsets[1:])
        )
    ]
    assert rows_match(unpacked, [(piece[0], piece[4]) for piece in expected])


def test_placement_of_equal_length_pieces_is_independent_of_partitioning(spark):
    pieces_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id % 3 = 0, 10, id % 7 + 1) AS length"
    )
    assert rows_match(
        packing.pack(pieces_df, 10).collect(),
        packing.pack(pieces_df.repartition(5), 10).collect(),
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        packing.pack(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            10,
        )


def test_handles_empty_input(spark):
    assert plans.pack_documents(create_docs_df(spark, [])).collect() == []


def test_plan_packs_sample_within_one_sequence_of_lower_bound(
    spark, sample_dir, sample_docs
):
    expected = compute_expected_pieces(
        sample_docs, get_tokenizer_path(plans.WORD_TOKENIZER_FILE), 4096
    )
    rows = plans.packed_sequences(spark, sample_dir).collect()
    assert rows_match(
        [row[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    assert (
        count_gapless_sequences(rows, 4096)
        <= -(-sum(row.length for row in rows) // 4096) + 1
    )
