"""Score texts with a log-bilinear language model trained by noise-contrastive estimation (NCE; Mnih and Teh, 2012).

The embeddings of the preceding tokens are multiplied by per-position matrices and summed into a predicted vector. A
token's logit is the dot product of its embedding with that vector plus its log frequency, normalised by a softmax.

Every token that reaches a minimum count has dedicated embeddings, so the model grows with the corpus; the others share
embeddings through hash buckets. A hierarchical softmax keeps normalisation cheap and exact: first over the most
frequent tokens and one symbol for all rare tokens, then over classes of rare symbols, then within the class. Tokens
that share a symbol split its probability by their exact corpus counts, which stay in Spark. Training covers every
training token: each task runs gradient descent on its partition, and Spark averages the tasks' parameters a few times
per epoch. The rare-symbol embeddings, which make up nearly all of the model, are stored in memory-mapped files, so no
process needs private memory for them.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm import arrays
from farebox.llm.arrays import TextBuffer, WordSpans, unpack_binary
from farebox.llm.blocks import Block, PartitionedCorpus, FeatureCounts
from farebox.llm.exponentials import PairLogSums, log_sums
from farebox.llm.mapped import zeros_on_disk
from farebox.llm.tasks import (
    Batches,
    Columns,
    ScratchStorage,
    map_batches,
    map_groups,
    slice_batches,
    stored,
)

END_HASH = 0
# Cumulative percentages of the training texts at which parameters are averaged. The first round is short because
# averaging is only meaningful once the tasks share an aligned embedding space.
AVERAGING_POINTS = (0, 5, 30, 100)
AVERAGED_ROWS = 4096
# Likely contexts recur in many blocks, so their softmax denominators are precomputed. The cache grows with the corpus,
# up to a limit. All other denominators are computed on demand.
TOKENS_PER_PAIR, MOST_PAIRS = 8, 1 << 23
GUIDE_POINTS = 1 << 15
# Rows of noise logits per chunk, sized to stay in the CPU cache between operations.
CACHED_ROWS = 256
# Tokens below the minimum count share hash buckets, with one bucket per this many tokens that reach the minimum.
WORDS_PER_BUCKET = 4
CHANGES = "piece long, tokens long, rows binary, values binary"
SCORES = "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters.

    The ``shortlist`` most frequent tokens form the top-level softmax. They, and all other tokens seen at least
    ``min_count`` times, get dedicated embeddings. Each prediction uses the preceding ``context`` tokens. Small corpora
    benefit from more ``epochs``. Normalisation time per token grows with ``shortlist`` and with the square root of the
    vocabulary size.
    """

    shortlist: int = 2048
    context: int = 2
    dimensions: int = 16
    noise_samples: int = 128
    batch_tokens: int = 2048
    learning_rate: float = 0.1
    epochs: int = 1
    seed: int = 0
    block_bytes: int = 4 << 20
    min_count: int = 5
    noise_within_class: int = 2


class Tokens:
    """Lowercased tokens of a batch of texts, as indices into ``distinct`` hashes. Each text ends with an end token."""

    def __init__(self, texts: TextBuffer):
        words = WordSpans(texts.lowered())
        self.distinct = np.append(words.distinct_hashes, END_HASH)
        self.places = np.insert(words.ids, words.offsets[1:], len(self.distinct) - 1)
        self.offsets = words.offsets + np.arange(len(words.offsets))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.offsets[:-1])


class CumulativeCountIndex:
    """Inverse CDF lookup over counts sorted in descending order, usually without a binary search.

    Equal counts form a level, within which the index is found by division. A guide table stores the level at evenly
    spaced points.
    """

    def __init__(self, counts: np.ndarray):
        self._offsets = arrays.run_offsets(arrays.mark_run_starts(counts))
        self._starts, self._counts = (
            arrays.lengths_to_offsets(counts)[self._offsets],
            counts[self._offsets[:-1]],
        )
        self._spacing = int(self._starts[-1]) // GUIDE_POINTS + 1
        self._guide = self._search(
            np.arange(0, self._starts[-1], self._spacing)
        ).astype(np.int32)

    def _search(self, points: np.ndarray) -> np.ndarray:
        return self._starts.searchsorted(points, "right") - 1

    def find(self, points: np.ndarray) -> np.ndarray:
        levels = self._guide[points // self._spacing].astype(np.int64)
        misses = np.flatnonzero(points >= self._starts[1:][levels])
        levels[misses] = self._search(points[misses])
        return (
            self._offsets[levels]
            + (points - self._starts[levels]) // self._counts[levels]
        )


class RareSymbols:
    """Symbols for tokens outside the shortlist, numbered from 0 by descending count and grouped into classes.

    Each given hash and each non-empty bucket gets a symbol. All other tokens are assigned to buckets by hash.
    """

    def __init__(
        self, hashes: np.ndarray, counts: np.ndarray, bucket_counts: np.ndarray
    ):
        hash_order = np.argsort(hashes)
        counts = np.append(counts[hash_order], bucket_counts)
        order = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        self._hashes = hashes[hash_order]
        self._symbols = np.full(len(counts), -1, np.int32)
        self._symbols[order] = np.arange(len(order))
        self.running_counts = arrays.lengths_to_offsets(counts[order])
        # Balance classes by total sqrt(count), so frequent symbols, which are normalised most often, get smaller ones.
        sqrt_counts = np.sqrt(counts[order])
        run_starts = arrays.mark_run_starts(
            (np.cumsum(sqrt_counts) - sqrt_counts)
            * math.isqrt(len(sqrt_counts))
            // sqrt_counts.sum()
        )
        self.class_offsets = arrays.run_offsets(run_starts)
        self._classes = np.cumsum(run_starts, dtype=np.int32) - 1
        self._class_starts = self.running_counts[self.class_offsets]
        self._levels = CumulativeCountIndex(counts[order])
        self.class_frequencies = np.diff(self._class_starts) / self.running_counts[-1]

    @classmethod
    def of(
        cls,
        counts_df: DataFrame,
        shortlist: np.ndarray,
        shortlist_counts: np.ndarray,
        min_count: int,
    ) -> RareSymbols:
        frequent = counts_df.filter(F.col("total") >= min_count).toArrow()
        hashes = frequent["feature"].to_numpy()
        counts = frequent["total"].to_numpy()
        buckets = np.zeros(len(hashes) // WORDS_PER_BUCKET + 1, np.int64)
        buckets_df = (
            counts_df.filter(F.col("total") < min_count)
            .groupBy(F.pmod("feature", F.lit(len(buckets))))
            .sum("total")
        )
        bucket_ids, totals = (
            column.to_numpy() for column in buckets_df.toArrow().columns
        )
        buckets[bucket_ids] = totals
        np.subtract.at(
            buckets,
            shortlist % len(buckets),
            shortlist_counts * (shortlist_counts < min_count),
        )
        is_rare = ~np.isin(hashes, shortlist)
        return cls(hashes[is_rare], counts[is_rare], buckets)

    def __len__(self) -> int:
        return len(self.running_counts) - 1

    def _search(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of tokens with a dedicated symbol and, where it is true, their indices in ``_hashes``."""
        indices = np.empty(len(hashes), np.int64)
        order = np.argsort(hashes)
        indices[order] = np.searchsorted(self._hashes, hashes[order])
        found = indices < len(self._hashes)
        found[found] = self._hashes[indices[found]] == hashes[found]
        return found, indices

    def own_counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return each token's count, or 0 if it has no dedicated symbol."""
        (found, indices), counts = self._search(hashes), np.zeros(len(hashes), np.int64)
        symbols = self._symbols[indices[found]]
        counts[found] = self.running_counts[symbols + 1] - self.running_counts[symbols]
        return counts

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return each token's symbol, or -1 if it hashes to an empty bucket."""
        found, indices = self._search(hashes)
        n_buckets = len(self._symbols) - len(self._hashes)
        return self._symbols[
            np.where(found, indices, len(self._hashes) + hashes % n_buckets)
        ]

    def classes(self, symbols: np.ndarray) -> np.ndarray:
        return self._classes[symbols]

    def draw(self, classes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Sample one symbol from each given class, weighted by frequency."""
        return self._levels.find(
            rng.integers(self._class_starts[classes], self._class_starts[1:][classes])
        )


def _empty_rare_symbols() -> RareSymbols:
    return RareSymbols(
        np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64)
    )


@dataclass(frozen=True)
class Vocabulary:
    """The shortlist's hashes and counts, with the total and distinct training token counts.

    Symbol ids cover the shortlist indices, then a catch-all symbol for rare tokens, then a start-of-text symbol, and
    finally the ``rare_symbols``, which subdivide the catch-all symbol.
    """

    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    rare_symbols: RareSymbols = field(default_factory=_empty_rare_symbols)

    @classmethod
    def of(cls, counts: FeatureCounts, settings: Settings) -> Vocabulary:
        """Build a vocabulary from feature counts whose ``all_leaders`` includes every token."""
        shortlist = replace(counts, leaders=settings.shortlist).most_frequent()
        return cls(
            *shortlist,
            *counts.size(),
            RareSymbols.of(counts.all_leaders, *shortlist, settings.min_count),
        )

    @property
    def rare(self) -> int:
        return len(self.hashes)

    @property
    def first_rare(self) -> int:
        return self.rare + 2

    def general(self, symbols: np.ndarray) -> np.ndarray:
        """Map rare symbols to the catch-all symbol, leaving the others unchanged."""
        return np.minimum(symbols, self.rare) + (symbols == self.rare + 1)

    @cached_property
    def unknown_count(self) -> float:
        """The pseudo-count for unseen tokens, which form one outcome with the average count of a rare token."""
        return max(self.tokens - int(self.counts.sum()), 1) / max(
            self.types - self.rare, 1
        )

    @cached_property
    def symbol_counts(self) -> np.ndarray:
        return np.append(
            self.counts, self.tokens - int(self.counts.sum()) + self.unknown_count
        )

    def own_counts(self, hashes: np.ndarray) -> np.ndarray:
        """Return each token's count, or 0 if it has no dedicated embeddings."""
        return arrays.look_up(
            hashes, self.hashes, self.counts, 0
        ) + self.rare_symbols.own_counts(hashes)

    def examples(
        self, tokens: Tokens, context: int, known: np.ndarray | bool = True
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context symbols (nearest first) and target symbol.

        ``known`` is a mask over the distinct tokens.
        """
        symbols = arrays.look_up(
            tokens.distinct, self.hashes, np.arange(self.rare), self.rare
        )
        rare_ids = self.rare_symbols.find(tokens.distinct)
        symbols = np.where(
            (symbols == self.rare) & (rare_ids >= 0) & known,
            self.first_rare + rare_ids,
            symbols,
        )
        symbols = symbols[tokens.places]
        position = arrays.concat_ranges(0, np.diff(tokens.offsets))
        lagged = [
            np.where(position < lag, self.rare + 1, np.roll(symbols, lag))
            for lag in range(1, context + 1)
        ]
        return np.stack(lagged, axis=1), symbols


def _scatter_add(target: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add values in place at row indices that may repeat.

    Where possible, the arrays are viewed as complex numbers to add two columns per operation.
    """
    rows, values = rows.reshape(-1), values.reshape(-1, target.shape[1])
    if target.shape[1] % 2 == 0:
        target, values = (
            array.view(f"c{2 * array.itemsize}") for array in (target, values)
        )
    for column, updates in zip(target.T, values.T):
        np.add.at(column, rows, updates)


def _scatter_add_unique(
    target: np.ndarray, rows: np.ndarray, values: np.ndarray
) -> None:
    """Add values in place at unique row indices, writing each row as a single element."""
    row_dtype = f"V{target.strides[0]}"
    target.view(row_dtype).put(
        rows, (target.take(rows, axis=0) + values).view(row_dtype)
    )


def _compute_contrastive_gradients(
    predicted: np.ndarray,
    symbols: np.ndarray,
    targets: np.ndarray,
    frequencies: np.ndarray,
    n_samples: int,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return NCE gradients for the predicted and target vectors, using stratified noise samples shared by the batch."""
    quantiles = (np.arange(n_samples) + rng.random(n_samples)) / n_samples
    sample_counts = np.bincount(frequencies[:-1].cumsum().searchsorted(quantiles))
    noise_ids = np.flatnonzero(sample_counts)
    positives = targets.take(symbols, axis=0)
    # The noise distribution and the biases use the same frequencies, so a true symbol's odds are exp(dot) / n_samples.
    pos_errors = (
        n_samples
        / (
            n_samples + np.exp(np.einsum("ij,ij->i", predicted, positives).clip(max=30))
        )[:, None]
    )
    noise_errors = predicted @ targets[noise_ids].T
    noise_weights = (
        sample_counts[None, noise_ids].astype(np.float32).repeat(CACHED_ROWS, axis=0)
    )
    for start in range(0, len(noise_errors), CACHED_ROWS):
        odds = noise_errors[start : start + CACHED_ROWS]
        np.exp(odds.clip(max=30) if odds.max() > 30 else odds, out=odds)
        odds /= odds + n_samples
        odds *= noise_weights[: len(odds)]
    grad_targets = np.zeros_like(targets)
    grad_targets[noise_ids] = -(noise_errors.T @ predicted)
    _scatter_add(grad_targets, symbols, pos_errors * predicted)
    return pos_errors * positives - noise_errors @ targets[noise_ids], grad_targets


@dataclass(frozen=True)
class Model:
    """Parameters and optimiser state of the log-bilinear model.

    ``state`` has two rows: the flattened top-level softmax parameters and AdaGrad's sums of squared gradients.

    ``rare_vectors`` holds the rare symbols' offsets from their shared context embedding, their target embeddings and
    the class embeddings. Updates to them are sparse, and ``rare_squares`` keeps one AdaGrad accumulator per vector.

    ``pair_sums`` is set by ``finished``. It caches the denominators of likely contexts for each of the ``_softmaxes``.
    """

    vocabulary: Vocabulary
    settings: Settings
    state: np.ndarray
    rare_vectors: np.ndarray
    rare_squares: np.ndarray
    pair_sums: tuple[PairLogSums, ...] = ()

    @classmethod
    def untrained(cls, vocabulary: Vocabulary, settings: Settings) -> Model:
        """Initialise a model that predicts each symbol's unigram frequency regardless of context."""
        size = (
            2 * vocabulary.rare + 3 + settings.context * settings.dimensions
        ) * settings.dimensions
        rng = np.random.default_rng(settings.seed)
        rare = vocabulary.rare_symbols
        state = np.stack([rng.normal(0, 0.1, size), np.ones(size)]).astype(np.float32)
        vectors = zeros_on_disk(
            (2 * len(rare) + len(rare.class_frequencies), settings.dimensions),
            np.float32,
        )
        rng.standard_normal(dtype=np.float32, out=vectors[: len(rare)])
        vectors[: len(rare)] *= 0.03
        model = cls(
            vocabulary,
            settings,
            state,
            vectors,
            zeros_on_disk((len(vectors), 1), np.float32),
        )
        model.rare_squares[:] = 0.1
        model._parts(model.state[0])[-1][:] = 0
        return model

    def copy(self) -> Model:
        # An unpickled array has its own dtype instance, which would disable numpy's scatter-add fast path.
        vectors, squares = (
            zeros_on_disk(array.shape, np.float32)
            for array in (self.rare_vectors, self.rare_squares)
        )
        vectors[:], squares[:] = self.rare_vectors, self.rare_squares
        return Model(
            self.vocabulary,
            self.settings,
            self.state.astype(np.float32),
            vectors,
            squares,
        )

    def finished(self) -> Model:
        """Return an inference-only model with precomputed denominators for the likeliest two-token contexts."""
        if self.settings.context != 2:
            return self
        vocabulary = self.vocabulary
        positions = self._parts(self.state[0])[1]
        max_pairs = min(vocabulary.tokens // TOKENS_PER_PAIR + 1, MOST_PAIRS)
        symbols = np.arange(
            min(
                vocabulary.first_rare + len(vocabulary.rare_symbols),
                PairLogSums.reach(max_pairs),
            )
        )
        lag1, lag2 = (self._seen(symbols) @ matrix for matrix in np.split(positions, 2))
        return replace(
            self,
            pair_sums=tuple(
                PairLogSums(lag1, lag2, *softmax, max_pairs)
                for softmax in self._softmaxes()
            ),
        )

    def pieces(self) -> list[np.ndarray]:
        """Return views of all parameters and optimiser state, as 2-D shards of bounded size."""
        split_points = range(AVERAGED_ROWS, len(self.rare_vectors), AVERAGED_ROWS)
        return [
            self.state,
            *np.split(self.rare_vectors, split_points),
            *np.split(self.rare_squares, split_points),
        ]

    @cached_property
    def _frequencies(self) -> np.ndarray:
        return self.vocabulary.symbol_counts / self.vocabulary.symbol_counts.sum()

    def _parts(self, values: np.ndarray) -> list[np.ndarray]:
        """Return views of the context embeddings, the stacked position matrices and the target embeddings."""
        rare = self.vocabulary.rare
        rows = values.reshape(-1, self.settings.dimensions)
        return [rows[: rare + 2], rows[rare + 2 : -rare - 1], rows[-rare - 1 :]]

    def _softmaxes(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the target embeddings and frequencies of the top-level softmax and the class softmax, if any."""
        rare = self.vocabulary.rare_symbols
        head = self._parts(self.state[0])[-1], self._frequencies
        return (
            [head, (self.rare_vectors[2 * len(rare) :], rare.class_frequencies)]
            if len(rare)
            else [head]
        )

    def _seen(self, contexts: np.ndarray) -> np.ndarray:
        """Return the concatenated embeddings of each context's symbols."""
        symbols = contexts.reshape(-1)
        first_rare = self.vocabulary.first_rare
        embeddings = self._parts(self.state[0])[0].take(
            self.vocabulary.general(symbols), axis=0
        )
        rare_idx = np.flatnonzero(symbols >= first_rare)
        _scatter_add_unique(
            embeddings,
            rare_idx,
            self.rare_vectors.take(symbols[rare_idx] - first_rare, axis=0),
        )
        return embeddings.reshape(len(contexts), -1)

    def _move_rare(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        _scatter_add(
            self.rare_squares,
            rows,
            np.einsum("ij,ij->i", gradients, gradients) / self.settings.dimensions,
        )
        rates = self.settings.learning_rate / np.sqrt(
            self.rare_squares.take(rows, axis=0)
        )
        _scatter_add(self.rare_vectors, rows, rates * gradients)

    def _descend_rare(
        self, predicted: np.ndarray, symbols: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Update the rare-symbol and class target embeddings, and return the gradient for the predicted vectors."""
        rare = self.vocabulary.rare_symbols
        n_samples = self.settings.noise_within_class
        classes = rare.classes(symbols)
        class_vectors = self.rare_vectors[2 * len(rare) :]
        grad_predicted, grad_classes = _compute_contrastive_gradients(
            predicted,
            classes,
            class_vectors,
            rare.class_frequencies,
            self.settings.noise_samples,
            rng,
        )
        rows = len(rare) + np.append(
            symbols, rare.draw(np.tile(classes, n_samples), rng)
        ).reshape(n_samples + 1, -1)
        targets = self.rare_vectors.take(rows, axis=0)
        odds = np.exp(np.einsum("kij,ij->ki", targets, predicted).clip(max=30))
        errors = -odds / (odds + n_samples)
        errors[0] += 1
        self._move_rare(2 * len(rare) + np.arange(len(class_vectors)), grad_classes)
        self._move_rare(
            rows.ravel(), (errors[:, :, None] * predicted).reshape(rows.size, -1)
        )
        return grad_predicted + np.einsum("ki,kij->ij", errors, targets)

    def descend(
        self, contexts: np.ndarray, symbols: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Run one AdaGrad step on the NCE objective at each level of the hierarchical softmax."""
        vocabulary, (_, positions, targets) = self.vocabulary, self._parts(
            self.state[0]
        )
        embeddings = self._seen(contexts)
        gradient = np.zeros_like(self.state[0])
        predicted, (grad_inputs, grad_positions, grad_targets) = (
            embeddings @ positions,
            self._parts(gradient),
        )
        grad_predicted, grad_targets[:] = _compute_contrastive_gradients(
            predicted,
            vocabulary.general(symbols),
            targets,
            self._frequencies,
            self.settings.noise_samples,
            rng,
        )
        rare_idx = np.flatnonzero(symbols >= vocabulary.first_rare)
        if len(rare_idx):
            grad_rare = self._descend_rare(
                predicted.take(rare_idx, axis=0),
                symbols[rare_idx] - vocabulary.first_rare,
                rng,
            )
            _scatter_add_unique(grad_predicted, rare_idx, grad_rare)

        grad_positions[:] = embeddings.T @ grad_predicted
        grad_embeddings = (grad_predicted @ positions.T).reshape(contexts.size, -1)
        _scatter_add(grad_inputs, vocabulary.general(contexts), grad_embeddings)
        rare_idx = np.flatnonzero(contexts >= vocabulary.first_rare)
        self._move_rare(
            contexts.take(rare_idx) - vocabulary.first_rare,
            grad_embeddings.take(rare_idx, axis=0),
        )
        self.state[1] += gradient * gradient
        self.state[0] += self.settings.learning_rate * gradient / np.sqrt(self.state[1])

    def _log_gains(self, predicted: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return the log factor by which the context scales each rare symbol's frequency, before class normalisation.

        ``symbols`` must be sorted in ascending order.
        """
        rare = self.vocabulary.rare_symbols
        gains = np.empty(len(symbols))
        _, targets, class_vectors = np.split(
            self.rare_vectors, [len(rare), 2 * len(rare)]
        )
        spans = pairwise(np.searchsorted(symbols, rare.class_offsets))
        for class_vector, (low, high), (start, end) in zip(
            class_vectors, pairwise(rare.class_offsets), spans
        ):
            class_predicted = predicted[start:end]
            counts = np.diff(rare.running_counts[low : high + 1])
            logits = np.einsum(
                "ij,ij->i",
                class_predicted,
                targets.take(symbols[start:end], axis=0) + class_vector,
            )
            gains[start:end] = logits - log_sums(
                class_predicted, targets[low:high], counts / counts.sum()
            )
        return gains

    def _denominators(
        self,
        level: int,
        contexts: np.ndarray,
        predicted: np.ndarray,
        indices: np.ndarray,
    ) -> np.ndarray:
        """Return one softmax level's log denominators for the distinct contexts at ``indices``, computing each once."""
        sums = (
            self.pair_sums[level].find(contexts)
            if self.pair_sums
            else np.full(len(contexts), np.nan)
        )
        requested = np.zeros(len(contexts), bool)
        requested[indices] = True
        cache_misses = np.flatnonzero(requested & ~np.isfinite(sums))
        sums[cache_misses] = log_sums(
            predicted.take(cache_misses, axis=0), *self._softmaxes()[level]
        )
        return sums[indices]

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol.

        The caller must still scale a rare token's probability by its share of the total rare token count.
        """
        vocabulary, (_, positions, targets) = self.vocabulary, self._parts(
            self.state[0]
        )
        (contexts, context_idx), head_symbols = _distinct_rows(
            contexts
        ), vocabulary.general(symbols)
        predicted = np.empty((len(contexts), self.settings.dimensions), np.float32)
        size = self.settings.batch_tokens
        for start in range(0, len(contexts), size):
            predicted[start : start + size] = (
                self._seen(contexts[start : start + size]) @ positions
            )

        log_probs = np.log(self._frequencies)[head_symbols] - self._denominators(
            0, contexts, predicted, context_idx
        )
        for batch in (
            slice(start, start + size) for start in range(0, len(symbols), size)
        ):
            vectors = predicted.take(context_idx[batch], axis=0), targets.take(
                head_symbols[batch], axis=0
            )
            log_probs[batch] += np.einsum("ij,ij->i", *vectors)
        rare_idx = np.flatnonzero(symbols >= vocabulary.first_rare)
        if len(rare_idx):
            rare_symbols, rare_idx = arrays.distinct_pairs(
                symbols[rare_idx] - vocabulary.first_rare, rare_idx
            )
            gains = self._log_gains(
                predicted.take(context_idx[rare_idx], axis=0), rare_symbols
            )
            log_probs[rare_idx] += gains - self._denominators(
                1, contexts, predicted, context_idx[rare_idx]
            )
        return log_probs


def _distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate a 2-D array of symbols, returning the distinct rows and the inverse indices."""
    inverse = rows[:, 0]
    # Pair a single column with itself so that it also gets contiguous indices.
    for column in rows.T[1:] if rows.shape[1] > 1 else rows.T:
        inverse = np.unique(inverse * (column.max() + 1) + column, return_inverse=True)[
            1
        ]
    unique_indices = np.empty(inverse.max() + 1, np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return rows.take(unique_indices, axis=0), inverse


def _to_bfloat16(values: np.ndarray) -> np.ndarray:
    """Round float32 values to their upper 16 bits (bfloat16), preserving the exponent range."""
    return ((values.view(np.uint32) + 0x8000) >> 16).astype(np.uint16)


def _average_deltas(changes: pa.Table) -> Iterator[Columns]:
    """Yield each shard's updated rows and their token-weighted mean deltas over the tasks that updated them."""
    for start, end in pairwise(
        arrays.run_offsets(arrays.mark_run_starts(changes["piece"].to_numpy()))
    ):
        shard_changes = changes.slice(start, end - start)
        rows, offsets = unpack_binary(shard_changes["rows"], np.int32)
        bfloat16_bits = unpack_binary(shard_changes["values"], np.uint16)[0].reshape(
            len(rows), -1
        )
        deltas = (bfloat16_bits.astype(np.uint32) << 16).view(np.float32)
        weights = np.repeat(shard_changes["tokens"].to_numpy(), np.diff(offsets))
        updated_rows, inverse = np.unique(rows, return_inverse=True)
        means = np.zeros((len(updated_rows), deltas.shape[1]))
        _scatter_add(
            means,
            inverse,
            deltas * (weights / np.bincount(inverse, weights)[inverse])[:, None],
        )
        yield [
            shard_changes["piece"][:1],
            [updated_rows.tobytes()],
            [means.astype(np.float32).tobytes()],
        ]


def _compute_local_deltas(
    model: Model, batches: Batches, round_index: int
) -> Iterator[Columns]:
    """Train a local copy of the model on the batches, then yield each shard's updated rows and their deltas."""
    local_model = model.copy()
    settings = model.settings
    n_tokens = 0
    for _, texts in slice_batches(batches, "text"):
        contexts, symbols = local_model.vocabulary.examples(
            Tokens(texts), settings.context
        )
        rng = np.random.default_rng(
            [settings.seed, round_index, n_tokens, len(texts.data)]
        )
        for batch in np.array_split(
            rng.permutation(len(symbols)), -(-len(symbols) // settings.batch_tokens)
        ):
            local_model.descend(contexts.take(batch, axis=0), symbols[batch], rng)
        n_tokens += len(symbols)
    for shard_id, (before, after) in enumerate(
        zip(model.pieces(), local_model.pieces())
    ):
        rows = np.flatnonzero((before != after).any(axis=1)).astype(np.int32)
        if len(rows):
            yield [
                [shard_id],
                [n_tokens],
                [rows.tobytes()],
                [_to_bfloat16((after - before)[rows]).tobytes()],
            ]


def _train_round(model: Model, texts: DataFrame, round_index: int) -> None:
    """Train a model replica on each partition and average each vector over the replicas that updated it."""
    # Each task copies the model and sends most of it back, so limit the tasks to the number that can run concurrently.
    texts = texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)
    with ScratchStorage(texts.sparkSession) as scratch:
        shared = scratch.share(model)
        shards = model.pieces()
        changes = map_batches(
            texts,
            lambda batches: _compute_local_deltas(shared.value, batches, round_index),
            CHANGES,
        )
        mean_deltas = map_groups(
            changes, "piece", _average_deltas, "piece long, rows binary, values binary"
        )
        for shard_id, rows, deltas in scratch.store(mean_deltas).toLocalIterator():
            rows = np.frombuffer(rows, np.int32)
            shards[shard_id][rows] += np.frombuffer(deltas, np.float32).reshape(
                len(rows), -1
            )


def train(
    docs: DataFrame, vocabulary: Vocabulary, settings: Settings = Settings()
) -> Model:
    """Train the embeddings on every token in ``docs``. Each running task keeps a copy of them on local disk."""
    model = Model.untrained(vocabulary, settings)
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(100))
    for round_index, (low, high) in enumerate(
        list(pairwise(AVERAGING_POINTS)) * settings.epochs
    ):
        _train_round(
            model,
            docs.filter(bucket.between(low, high - 1)).select("text"),
            round_index,
        )
    return model


def _count_training_tokens(block: Block) -> tuple[np.ndarray, ...]:
    tokens = Tokens(block.texts)
    train_mask = np.repeat(
        block.rows.field("trained").to_numpy(zero_copy_only=False),
        np.diff(tokens.offsets),
    )
    counts = np.bincount(tokens.places[train_mask], minlength=len(tokens.distinct))
    return tokens.distinct, counts, tokens.places, tokens.offsets


def _score_block(block: Block, model: Model) -> Columns:
    tokens = Tokens(block.texts)
    vocabulary = model.vocabulary
    counts = np.maximum(
        vocabulary.own_counts(tokens.distinct), block.totals(tokens.distinct)
    )
    unigram_scores = np.log10((counts + 1) / (vocabulary.tokens + vocabulary.types + 1))
    log_shares = np.log(
        np.where(counts, counts, vocabulary.unknown_count)
        / vocabulary.symbol_counts[-1]
    )
    contexts, symbols = vocabulary.examples(tokens, model.settings.context, counts > 0)
    log_probs = (
        model.log_probabilities(contexts, symbols)
        + (symbols >= vocabulary.rare) * log_shares[tokens.places]
    )
    return [
        block.rows.field("doc_id"),
        block.rows.field("trained"),
        np.diff(tokens.offsets),
        tokens.per_text(np.sign(counts)[tokens.places]),
        np.full(len(block.texts), vocabulary.tokens),
        tokens.per_text(unigram_scores[tokens.places]),
        tokens.per_text(log_probs) / np.log(10),
    ]


def score(
    docs: DataFrame, train_filter: Column, settings: Settings = Settings()
) -> DataFrame:
    """Train on the rows matching ``train_filter``, then score every row with the log10 probability of its full text.

    Returns ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, the add-one unigram
    ``base_score`` and the model's ``score``. Other input columns are ignored, and empty input gives empty output.

    ASCII letters are lowercased, and words are split on ASCII whitespace and identified by 64-bit hashes. Null or
    empty text consists of only the end token, and a null filter value is treated as false. Duplicate rows are counted
    and scored separately. Shortlist ties are broken by hash. With no training rows, all tokens map to the single
    unknown outcome and both scores are 0.

    The counts and ``base_score`` are exact. ``score`` varies slightly with partitioning, which determines the
    training order.
    """
    rows = docs.select(
        "doc_id", "text", F.coalesce(train_filter, F.lit(False)).alias("trained")
    )
    with ScratchStorage(docs.sparkSession) as scratch:
        corpus = PartitionedCorpus(rows, scratch, settings.block_bytes)
        # The model stores all counts of at least ``min_count``, so only smaller counts need to be sent to the blocks.
        token_counts = corpus.census(
            _count_training_tokens, leaders=sys.maxsize, below=settings.min_count
        )
        vocabulary = Vocabulary.of(token_counts, settings)
        model = scratch.share(
            train(rows.filter("trained"), vocabulary, settings).finished()
        )
        return stored(
            corpus.visit(
                lambda block: _score_block(block, model.value),
                SCORES,
                token_counts.notes,
            )
        )
