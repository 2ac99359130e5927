"""Language identification with support for multilingual documents.

Each language is modelled as a distribution over hashed byte n-grams. A document is a sequence of short segments, each
drawn from one language or from a uniform background distribution that covers anything not seen in training.
Expectation-maximisation (EM) estimates the mixture proportions, and a language is assigned to a document only if it
improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.arrays import (
    TextBuffer,
    lengths_to_offsets,
    offsets_to_run_ids,
    concat_ranges,
)
from farebox.llm.tasks import (
    Batches,
    Columns,
    add_computed_columns,
    map_batches,
    slice_batches,
)

UNDETERMINED = "und"
NGRAM_ORDERS = (2, 4)
HASH_BITS = 16
NUM_FEATURES = len(NGRAM_ORDERS) << HASH_BITS
MAX_LANGUAGES = 256
# Fraction of each language's probability mass that is spread uniformly, to cover n-grams not seen in training.
SMOOTHING = 0.02
SEGMENT_BYTES = 40
EM_STEPS = 12


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against the background, per language and feature. Uses 0.5 MB per language."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


def _hash_ngrams(texts: TextBuffer) -> list[np.ndarray]:
    """Return the hash of the n-gram ending at each byte, for each n-gram order. Texts are left-padded with spaces."""
    data = texts.lowered().data.astype(np.uint32)
    ngrams, features = data.copy(), []
    for lag in range(1, max(NGRAM_ORDERS)):
        lagged = np.roll(data, lag)
        lagged[concat_ranges(texts.offsets[:-1], np.minimum(texts.sizes, lag))] = ord(
            " "
        )
        ngrams |= lagged << np.uint32(8 * lag)
        if lag + 1 in NGRAM_ORDERS:
            hashed = (ngrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)
            features.append(hashed.astype(np.intp) + (len(features) << HASH_BITS))
    return features


def train(docs: DataFrame) -> LanguageModel:
    """Train a model from the n-gram counts of all rows with a non-null ``lang`` and a non-empty ``text``.

    Rows are not deduplicated. Each task emits one table of partial counts per language. Raises ``ValueError`` if there
    are more than 256 distinct labels.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), "text"
    )
    labels = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")

    def count_ngrams(batches: Batches) -> Iterator[Columns]:
        totals = np.zeros(len(labels) * NUM_FEATURES, np.int64)
        for batch, texts in slice_batches(batches, "text"):
            label_idx = (
                pc.index_in(batch["lang"], value_set=pa.array(labels))
                .to_numpy()
                .astype(np.intp)
            )
            label_offsets = np.repeat(label_idx * NUM_FEATURES, texts.sizes)
            for features in _hash_ngrams(texts):
                np.add.at(totals, label_offsets + features, 1)
        nonzero_idx = np.flatnonzero(totals)
        yield [nonzero_idx, totals[nonzero_idx]]

    sparse_counts = (
        map_batches(labelled, count_ngrams, "cell long, n long")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros((len(labels), len(NGRAM_ORDERS), 1 << HASH_BITS))
    counts.ravel()[sparse_counts["cell"].to_numpy()] = sparse_counts["n"].to_numpy()
    has_data = counts.any(axis=(1, 2))
    probs = counts[has_data] / counts[has_data].sum(axis=2, keepdims=True)
    log_ratios = np.log((1 - SMOOTHING) * probs * (1 << HASH_BITS) + SMOOTHING).astype(
        np.float32
    )
    languages = tuple(label for label, seen in zip(labels, has_data) if seen)
    return LanguageModel(languages, log_ratios.reshape(len(languages), NUM_FEATURES))


@dataclass(frozen=True)
class Segments:
    """A batch of segmented texts: segment likelihoods per mixture component, segment weights and counts per text."""

    likelihoods: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: TextBuffer, model: LanguageModel) -> Segments:
        """Split the non-empty texts into segments and score them. The last component is the background."""
        starts = texts.offsets[:-1][texts.sizes > 0]
        sizes = texts.sizes[texts.sizes > 0]
        counts = -(-sizes // SEGMENT_BYTES)
        text_idx = offsets_to_run_ids(lengths_to_offsets(counts))
        segment_starts = (
            starts[text_idx]
            + concat_ranges(0, counts) * sizes[text_idx] // counts[text_idx]
        )
        scores = np.zeros((len(model.languages) + 1, len(segment_starts)))
        for features in _hash_ngrams(texts):
            for score, log_ratios in zip(scores, model.log_ratios):
                score += np.add.reduceat(log_ratios.take(features), segment_starts)
        # Overlapping n-grams count each byte several times, so rescale to avoid overstating the evidence.
        scores /= sum(NGRAM_ORDERS)
        return cls(
            np.exp(scores - scores.max(axis=0)) + 1e-100, 1 / counts[text_idx], counts
        )

    def only(self, text_mask: np.ndarray) -> Segments:
        segment_mask = np.repeat(text_mask, self.counts)
        return Segments(
            self.likelihoods[:, segment_mask],
            self.weights[segment_mask],
            self.counts[text_mask],
        )

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(self.counts)[:-1], axis=-1)

    def fit(self, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Run EM over each text's allowed components and return its mixture proportions and log-likelihood."""
        shares = allowed / allowed.sum(axis=0)
        for _ in range(EM_STEPS):
            joint = self.likelihoods * np.repeat(shares, self.counts, axis=1)
            evidence = joint.sum(axis=0)
            shares = self.per_text(joint * (self.weights / evidence))
        return shares, self.per_text(np.log(evidence))


def _select_languages(segments: Segments, penalty: float) -> np.ndarray:
    """Select components by penalised likelihood and return their proportions per text, with zero for unselected ones.

    Greedy forward selection starts with the dominant language and tries the other components in descending order of
    their unconstrained proportions. It stops when the log-likelihood gain no longer exceeds ``penalty`` plus the
    Bayesian information criterion (BIC) penalty for one more parameter.
    """
    num_components = len(segments.likelihoods)
    text_idx = np.arange(len(segments.counts))
    unconstrained_shares, _ = segments.fit(
        np.ones((num_components, len(text_idx)), bool)
    )
    top_lang = unconstrained_shares[:-1].argmax(axis=0)
    unconstrained_shares[top_lang, text_idx] = np.inf
    allowed = np.arange(num_components)[:, None] == top_lang
    shares = allowed.astype(float)
    best_loglik = segments.per_text(np.log(segments.likelihoods))[top_lang, text_idx]
    for candidates in np.argsort(-unconstrained_shares, axis=0, kind="stable")[1:]:
        allowed[candidates[text_idx], text_idx] = True
        candidate_shares, loglik = segments.fit(allowed[:, text_idx])
        improved = (
            loglik - best_loglik[text_idx] > penalty + np.log(segments.counts) / 2
        )
        if not improved.any():
            break
        segments = segments.only(improved)
        text_idx = text_idx[improved]
        shares[:, text_idx], best_loglik[text_idx] = (
            candidate_shares[:, improved],
            loglik[improved],
        )
    return shares


def _predict(texts: TextBuffer, model: LanguageModel, penalty: float) -> Columns:
    mixtures: list[list[tuple[str, float]]] = [[] for _ in range(len(texts))]
    if model.languages and len(texts.data):
        shares = _select_languages(Segments.of(texts, model), penalty)[:-1].T.clip(0, 1)
        for idx, row in zip(np.flatnonzero(texts.sizes), shares.tolist()):
            mixtures[idx] = sorted(
                (pair for pair in zip(model.languages, row) if pair[1]),
                key=lambda pair: -pair[1],
            )
    return [mixtures]


def identify(docs: DataFrame, model: LanguageModel, penalty: float = 8.0) -> DataFrame:
    """Add ``languages`` (sorted by descending share), ``lang_pred`` (the dominant language) and ``score`` (its share).

    Only ``text`` is read, and it is never truncated. Shares sum to less than 1 when part of a text matches no trained
    language. If the text is null or has no letters, or the model is empty, the result is ``und`` with score 0 and no
    languages. Ties go to the first language by name. Each input row produces one output row, without a shuffle, so
    empty input stays empty. Existing columns with the same names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "languages array<struct<lang: string, share: double>>"
    predictions = add_computed_columns(
        docs, lambda texts: _predict(texts, broadcast_model.value, penalty), schema
    )
    top_lang = F.get("languages", 0)
    return (
        predictions.withColumn(
            "languages",
            F.when(F.col("text").rlike(r"\p{L}"), F.col("languages")).otherwise(
                F.array()
            ),
        )
        .withColumn("lang_pred", F.coalesce(top_lang["lang"], F.lit(UNDETERMINED)))
        .withColumn("score", F.coalesce(top_lang["share"], F.lit(0.0)))
    )


def filter_identified(
    docs: DataFrame, model: LanguageModel, min_share: float = 0.5
) -> DataFrame:
    """Run ``identify`` and keep the rows whose detected languages cover at least ``min_share`` of the text."""
    total_share = F.aggregate(
        "languages", F.lit(0.0), lambda acc, lang: acc + lang["share"]
    )
    return identify(docs, model).filter(
        (F.size("languages") > 0) & (total_share >= min_share)
    )
