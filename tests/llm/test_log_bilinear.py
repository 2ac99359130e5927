"""Tests for the log-bilinear language model: normalization, learning from context, and token counts."""

from __future__ import annotations

import math
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm import log_bilinear, plans
from farebox.llm.log_bilinear import Model, RareSymbols, Settings, Vocabulary, score
from farebox.llm.tasks import ScratchStorage
from tests.comparing import get_explain_output
from tests.llm.corpora import (
    Docs,
    create_docs_df,
    make_edge_case_docs,
    rows_match,
    with_conflicting_columns,
)


def compute_base_scores(docs: Docs, is_training_doc) -> list[tuple]:
    tokenized_docs = [
        (doc_id, [*(text or "").encode().lower().split(), b""]) for doc_id, text in docs
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if is_training_doc(doc_id)
        for token in tokens
    )
    total = counts.total()

    def compute_base_score(tokens: list[bytes]) -> float:
        return round(
            math.fsum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
            3,
        )

    return [
        (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            compute_base_score(tokens),
        )
        for doc_id, tokens in tokenized_docs
    ]


def extract_base_scores(rows) -> list[tuple]:
    return [
        (
            row.doc_id,
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            round(row.base_score, 3),
        )
        for row in rows
    ]


def generate_markov_chain(seed: int) -> list[str]:
    """Generate a word sequence in which each word has two possible successors."""
    rng = random.Random(seed)
    state = seed % 30
    words = []
    for _ in range(120):
        state = (7 * state + rng.choice((1, 2))) % 30
        words.append(f"w{state}")
    return words


def test_probabilities_match_softmax_over_all_symbols():
    vocabulary = Vocabulary(
        np.arange(5), np.array([50, 20, 10, 5, 5]), tokens=100, types=10
    )
    model = Model.untrained(vocabulary, Settings(dimensions=4))
    model.state[0] = np.random.default_rng(0).normal(0, 0.7, model.state.shape[1])
    input_embeddings, position_weights, target_embeddings = np.split(
        model.state[0].reshape(-1, 4), [7, 15]
    )
    contexts = np.array([[0, 1], [1, 0], [5, 6]])
    actual = np.exp(
        model.log_probabilities(contexts.repeat(6, axis=0), np.tile(np.arange(6), 3))
    ).reshape(3, 6)
    for (near_symbol, far_symbol), probabilities in zip(contexts, actual):
        predicted = (
            input_embeddings[near_symbol] @ position_weights[:4]
            + input_embeddings[far_symbol] @ position_weights[4:]
        )
        weights = np.exp(target_embeddings @ predicted) * [50, 20, 10, 5, 5, 12]
        assert probabilities == pytest.approx(weights / weights.sum(), rel=1e-4)


def test_learned_word_order_generalizes_to_held_out_docs(spark):
    shuffled_words = random.Random(0).sample(generate_markov_chain(1000), 120)
    docs = [
        *((seed, " ".join(generate_markov_chain(seed))) for seed in range(300)),
        (1000, " ".join(generate_markov_chain(1000))),
    ]
    scores_df = score(
        create_docs_df(spark, [*docs, (1001, " ".join(shuffled_words))]),
        F.col("doc_id") < 1000,
        Settings(batch_tokens=64),
    )
    ordered, shuffled = scores_df.filter("NOT trained").orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert (
        10 ** (-ordered.score / ordered.n_tokens) < 4
        and shuffled.score < shuffled.base_score
    )


def test_learns_word_order_outside_shortlist(spark):
    ordered = generate_markov_chain(1000)
    docs = [
        *((seed, " ".join(generate_markov_chain(seed))) for seed in range(300)),
        (999, "the " * 3000),
    ]
    docs += [
        (1000, " ".join(ordered)),
        (1001, " ".join(random.Random(0).sample(ordered, 120))),
    ]
    scores_df = score(
        create_docs_df(spark, docs),
        F.col("doc_id") < 1000,
        Settings(shortlist=1, batch_tokens=64),
    )
    ordered, shuffled = scores_df.filter("NOT trained").orderBy("doc_id").collect()
    assert (
        10 ** (-ordered.score / ordered.n_tokens) < 4
        and shuffled.score < shuffled.base_score
    )


def test_factored_softmax_sums_to_one_over_dedicated_hashed_and_unknown_symbols():
    rare = RareSymbols(np.arange(100, 120), np.arange(5, 25), np.array([7, 0, 3]))
    assert rare.find(np.array([119, 2, 5, 1])).tolist() == [0, 21, 21, -1]
    vocabulary = Vocabulary(np.arange(2), np.array([60, 40]), 400, 27, rare)
    model = Model.untrained(vocabulary, Settings(dimensions=4))
    rng = np.random.default_rng(0)
    model.state[0] = rng.normal(0, 0.7, model.state.shape[1])
    model.rare_vectors[:] = rng.normal(0, 0.7, model.rare_vectors.shape)
    symbols = np.array(
        [0, 1, vocabulary.rare, *(vocabulary.first_rare + np.arange(len(rare)))]
    )
    rare_weights = (
        np.append(vocabulary.unknown_count, np.diff(rare.running_counts))
        / vocabulary.symbol_counts[-1]
    )
    for context in ([0, 3], [4, 25], [2, 10]):
        probabilities = np.exp(
            model.log_probabilities(np.tile(context, (len(symbols), 1)), symbols)
        )
        assert probabilities @ [1, 1, *rare_weights] == pytest.approx(1, rel=1e-4)


def random_model(settings: Settings) -> Model:
    rare = RareSymbols(np.arange(100, 400), np.arange(5, 305), np.array([7, 0, 3]))
    vocabulary = Vocabulary(np.arange(10), np.arange(1009, 999, -1), 56_405, 320, rare)
    model = Model.untrained(vocabulary, settings)
    rng = np.random.default_rng(0)
    model.state[0] = rng.normal(0, 0.5, model.state.shape[1])
    model.rare_vectors[:] = rng.normal(0, 0.5, model.rare_vectors.shape)
    return model


@pytest.mark.parametrize("context", [1, 2, 3])
def test_finalized_model_batch_scores_match_original_per_token_scores(context):
    model = random_model(Settings(context=context, dimensions=3))
    rng = np.random.default_rng(1)
    contexts = rng.zipf(1.2, (200, context)) % 314
    symbols = rng.integers(12, 314, 200)
    symbols[::2] %= 11
    per_token_scores = [
        model.log_probabilities(contexts[[i]], symbols[[i]])[0] for i in range(200)
    ]
    assert model.finished().log_probabilities(contexts, symbols) == pytest.approx(
        per_token_scores, abs=1e-5
    )


def test_scoring_normalizes_only_infrequent_contexts_once_per_softmax(monkeypatch):
    model = random_model(Settings(dimensions=4)).finished()
    batch_sizes = []
    original_log_sums = log_bilinear.log_sums

    def log_sums_spy(vectors, *softmax_args):
        batch_sizes.append(len(vectors))
        return original_log_sums(vectors, *softmax_args)

    monkeypatch.setattr(log_bilinear, "log_sums", log_sums_spy)
    model.log_probabilities(
        np.array([[0, 1], [2, 300], [300, 2], [300, 301]] * 25), np.arange(12, 112)
    )
    # Expect one within-class normalizer per token, plus two higher-level ones for the only infrequent context.
    assert sum(batch_sizes) == 100 + 2


def test_cumulative_count_index_maps_each_offset_to_its_bucket():
    counts = 50_000 // np.arange(1, 3000)
    actual = log_bilinear.CumulativeCountIndex(counts).find(np.arange(counts.sum()))
    assert np.array_equal(actual, np.repeat(np.arange(len(counts)), counts))


@pytest.mark.parametrize("width", [1, 3, 16])
@pytest.mark.parametrize("dtype", [np.float32, np.float64])
def test_scatter_add_accumulates_duplicate_indices_in_order(width, dtype):
    rng = np.random.default_rng(0)
    indices = rng.integers(0, 5, 40)
    values = rng.normal(size=(40, width)).astype(dtype)
    actual, expected = np.zeros((2, 5, width), dtype)
    log_bilinear._scatter_add(actual, indices, values)
    for index, value in zip(indices, values):
        expected[index] += value
    assert np.array_equal(actual, expected)


def test_model_and_copy_do_not_allocate_rare_vectors_on_heap():
    rare = RareSymbols(np.arange(100, 200_100), np.full(200_000, 5), np.array([7]))
    vocabulary = Vocabulary(np.arange(2), np.array([60, 40]), 1_000_107, 200_009, rare)
    tracemalloc.start()
    try:
        model = Model.untrained(vocabulary, Settings())
        model_copy = model.copy()
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < model.rare_vectors.nbytes / 10
    assert all(
        np.array_equal(*pair) for pair in zip(model.pieces(), model_copy.pieces())
    )
    model_copy.rare_vectors[:] = 1
    assert model.rare_vectors.max() < 1


def test_rare_and_unknown_tokens_share_probability_mass_of_one_symbol(spark):
    docs = [
        (0, "a a a a a b b b c d"),
        (0, ""),
        (0, ""),
        (0, ""),
        *enumerate(["", *"abcd", "unseen"], start=1),
    ]
    scores_df = score(
        create_docs_df(spark, docs),
        F.col("doc_id") == 0,
        Settings(shortlist=2, learning_rate=0),
    )
    eos_prob, *word_probs = (
        10**row.score
        for row in scores_df.filter("NOT trained").orderBy("doc_id").collect()
    )
    assert eos_prob + sum(word_probs) / eos_prob == pytest.approx(1) and word_probs[
        1
    ] == pytest.approx(3 * word_probs[2])


def test_counts_and_scores_edge_case_docs(spark):
    docs_df = with_conflicting_columns(create_docs_df(spark, make_edge_case_docs()))
    rows = score(
        docs_df, F.col("doc_id") % 2 != 0, Settings(shortlist=20, block_bytes=10_000)
    ).collect()
    assert rows_match(
        extract_base_scores(rows),
        compute_base_scores(
            make_edge_case_docs(), lambda doc_id: doc_id is not None and doc_id % 2
        ),
    )
    assert all(-math.inf < row.score < 0 for row in rows)


@pytest.mark.parametrize("min_count", [1, 3, 1000])
def test_docs_are_shuffled_once_and_counts_are_exact_around_min_count(
    spark, monkeypatch, min_count
):
    query_plans = []
    original_store = ScratchStorage.store

    def store_spy(scratch, df):
        query_plans.append(get_explain_output(df, "simple"))
        return original_store(scratch, df)

    monkeypatch.setattr(ScratchStorage, "store", store_spy)
    docs = [
        (doc_id, " ".join(f"w{word}" for word in range(doc_id))) for doc_id in range(20)
    ]
    docs += [
        (None, "w18 unseen"),
        (1, None),
        (3, ""),
        (5, "twice"),
        (5, "twice"),
        (6, "twice"),
        (None, None),
    ]
    settings = Settings(shortlist=2, block_bytes=300, min_count=min_count)
    scores_df = score(create_docs_df(spark, docs), F.col("doc_id") % 2 != 0, settings)
    assert rows_match(
        extract_base_scores(scores_df.collect()),
        compute_base_scores(docs, lambda doc_id: doc_id is not None and doc_id % 2),
    )
    assert (
        sum(
            bool(re.search(r"Exchange hashpartitioning\(block", query_plan))
            for query_plan in query_plans
        )
        == 1
    )


def test_handles_empty_training_set(spark):
    assert score(create_docs_df(spark, []), F.lit(True)).collect() == []
    assert rows_match(
        score(create_docs_df(spark, [(1, "a b")]), F.lit(False)).collect(),
        [(1, False, 3, 0, 0, 0.0, 0.0)],
    )


def test_plan_matches_reference_counts_and_beats_baseline_on_held_out_docs(
    spark, sample_dir, sample_docs
):
    def is_training_doc(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 7 != 2

    rows = plans.log_bilinear_scores(spark, sample_dir).collect()
    assert rows_match(
        extract_base_scores(rows), compute_base_scores(sample_docs, is_training_doc)
    )
    assert all(row.held_out != is_training_doc(row.doc_id) for row in rows)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
