"""A quality filter based on compression ratio, which falls within a moderate band for natural prose.

The ratio is the zstandard-compressed size divided by the original size. It decreases with length, because frame
overhead is fixed and longer texts contain more matches, so every threshold is a function of length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.arrays import (
    TextBuffer,
    WordSpans,
    count_per_run,
    factorize,
    lengths_to_offsets,
    offsets_to_run_ids,
    mark_run_starts,
)
from farebox.llm.tasks import (
    Batches,
    Columns,
    add_computed_columns,
    map_batches,
    slice_batches,
)

LEVEL = 3
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
CLASSES_PER_DOUBLING = 4
CHUNK_BYTES = 1024
# Sentinel length class for chunks during calibration.
CHUNK_CLASS = -1

# (bytes, ratio) bounds for prose in Latin, Cyrillic or Chinese script. Base64 exceeds the ceilings.
PROSE_FLOORS = (
    (128, 0.45),
    (256, 0.40),
    (512, 0.35),
    (1024, 0.30),
    (4096, 0.24),
    (65536, 0.17),
    (1 << 20, 0.12),
)
PROSE_CEILINGS = (
    (128, 1.15),
    (256, 0.95),
    (512, 0.82),
    (1024, 0.75),
    (4096, 0.68),
    (65536, 0.62),
    (1 << 20, 0.60),
)

METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, ratio_floor double, ratio_ceiling double, "
    "n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)

Curve = tuple[tuple[float, float], ...]


def _length_class(sizes: np.ndarray) -> np.ndarray:
    return (np.log2(np.maximum(sizes, 1)) * CLASSES_PER_DOUBLING).astype(np.int64)


def _interpolate_curve(curve: Curve, sizes: np.ndarray | int) -> np.ndarray:
    lengths, ratios = zip(*curve)
    return np.interp(np.log2(np.maximum(sizes, 1)), np.log2(lengths), ratios)


@dataclass(frozen=True)
class CompressionBands:
    """The minimum and maximum compression ratio allowed at each length, interpolated on a log scale.

    ``corpus_floors`` and ``corpus_ceilings`` are keyed by length class and narrow the band for whole documents.
    ``chunk_ceilings`` is keyed by chunk size in bytes and lowers the ceiling for chunks. See ``calibrate``.
    """

    floors: Curve = PROSE_FLOORS
    ceilings: Curve = PROSE_CEILINGS
    corpus_floors: Curve = ()
    corpus_ceilings: Curve = ()
    chunk_ceilings: Curve = ()

    def document_floor(self, sizes: np.ndarray) -> np.ndarray:
        floor_by_class = dict(self.corpus_floors)
        return np.maximum(
            _interpolate_curve(self.floors, sizes),
            [
                floor_by_class.get(length_class, 0.0)
                for length_class in _length_class(sizes)
            ],
        )

    def document_ceiling(self, sizes: np.ndarray) -> np.ndarray:
        ceiling_by_class = dict(self.corpus_ceilings)
        return np.minimum(
            _interpolate_curve(self.ceilings, sizes),
            [
                ceiling_by_class.get(length_class, np.inf)
                for length_class in _length_class(sizes)
            ],
        )

    def chunk_ceiling(self, size: int) -> float:
        return min(
            _interpolate_curve(self.ceilings, size),
            dict(self.chunk_ceilings).get(size, np.inf),
        )


def _compression_ratios(texts: TextBuffer) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    return np.array(
        [len(compress(text)) / len(text) if text else 1.0 for text in texts]
    )


def _chunk_ratios(texts: TextBuffer, chunk_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the compression ratio of every chunk and the offsets of each text's chunks.

    A text's last chunk may overlap the previous one, so that all chunks are the same size and cover every byte.
    """
    compress = zstandard.ZstdCompressor(level=LEVEL).compress
    offsets = lengths_to_offsets(
        np.where(texts.sizes >= chunk_bytes, -(-texts.sizes // chunk_bytes), 0)
    )
    text_indices = offsets_to_run_ids(offsets)
    starts = (
        texts.offsets[text_indices]
        + (np.arange(len(text_indices)) - offsets[text_indices]) * chunk_bytes
    )
    starts = np.minimum(starts, texts.offsets[text_indices + 1] - chunk_bytes)
    return (
        np.array(
            [
                len(compress(texts.data[start : start + chunk_bytes]))
                for start in starts.tolist()
            ]
        )
        / chunk_bytes,
        offsets,
    )


def calibrate(
    docs: DataFrame,
    bands: CompressionBands = CompressionBands(),
    iqr_multiplier: float = 3.0,
    min_documents: int = 30,
    chunk_bytes: int = CHUNK_BYTES,
) -> CompressionBands:
    """Narrow the bands using the compression ratios of all documents and chunks in the corpus.

    Each length class gets a floor of ``Q1 - iqr_multiplier * IQR`` and a ceiling of ``Q3 + iqr_multiplier * IQR``
    (Tukey's fences), both at least 10% from the median. Chunks of ``chunk_bytes`` get a ceiling the same way. Classes
    with fewer than ``min_documents`` keep the given thresholds. One row per class is collected to the driver. A rare
    script that compresses much worse than the rest of the corpus needs separately calibrated bands.
    """

    def compute_ratios(batches: Batches) -> Iterator[Columns]:
        for _, texts in slice_batches(batches, "text"):
            yield [
                _length_class(texts.sizes),
                _compression_ratios(texts),
                np.ones(len(texts), bool),
            ]
            ratios, offsets = _chunk_ratios(texts, chunk_bytes)
            yield [
                np.full(len(ratios), CHUNK_CLASS),
                ratios,
                mark_run_starts(offsets_to_run_ids(offsets)),
            ]

    class_stats_df = (
        map_batches(
            docs.select("text"),
            compute_ratios,
            "length_class long, ratio double, starts_document boolean",
        )
        .groupBy("length_class", F.round("ratio", 3).alias("ratio"))
        .agg(
            F.count("*").alias("ratios"),
            F.count_if("starts_document").alias("documents"),
        )
        .groupBy("length_class")
        .agg(
            F.percentile("ratio", [0.25, 0.5, 0.75], F.col("ratios")),
            F.sum("documents"),
        )
    )
    floors, ceilings = {}, {}
    for length_class, (q1, median, q3), num_documents in sorted(
        class_stats_df.collect()
    ):
        if num_documents >= min_documents:
            floors[length_class] = min(q1 - iqr_multiplier * (q3 - q1), 0.9 * median)
            ceilings[length_class] = max(q3 + iqr_multiplier * (q3 - q1), 1.1 * median)
    floors.pop(CHUNK_CLASS, None)
    chunk_ceilings = (
        ((chunk_bytes, ceilings.pop(CHUNK_CLASS)),) if CHUNK_CLASS in ceilings else ()
    )
    floors = tuple(floors.items())
    ceilings = tuple(ceilings.items())
    return replace(
        bands,
        corpus_floors=floors,
        corpus_ceilings=ceilings,
        chunk_ceilings=chunk_ceilings,
    )


def _count_repeated_words(words: WordSpans) -> np.ndarray:
    """Count the words in each text that belong to a trigram occurring more than once in that text."""
    text_indices = offsets_to_run_ids(words.offsets)
    word_ids = words.ids
    starts = np.flatnonzero(text_indices[2:] == text_indices[:-2])
    vocab_size = word_ids.max(initial=0) + 1
    _, bigram_ids = factorize(
        (text_indices[starts] * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1]
    )
    _, trigram_ids = factorize(bigram_ids * vocab_size + word_ids[starts + 2])
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(words), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True
    return count_per_run(is_repeated, words.offsets)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_word_metrics(texts: TextBuffer) -> Columns:
    words = WordSpans(texts)
    word_bytes = np.diff(lengths_to_offsets(words.sizes)[words.offsets])
    continuation_bytes = count_per_run(texts.data & 0xC0 == 0x80, texts.offsets)
    return [
        np.diff(words.offsets),
        word_bytes - continuation_bytes,
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        list(map(_count_duplicate_lines, texts)),
        _count_repeated_words(words),
    ]


def _compute_chunk_metrics(
    texts: TextBuffer, bands: CompressionBands, chunk_bytes: int
) -> Columns:
    ratios, offsets = _chunk_ratios(texts, chunk_bytes)
    repetitive_counts = count_per_run(
        ratios < _interpolate_curve(bands.floors, chunk_bytes), offsets
    )
    return [
        np.diff(offsets),
        repetitive_counts,
        count_per_run(ratios > bands.chunk_ceiling(chunk_bytes), offsets),
    ]


def evaluate_quality(
    docs: DataFrame,
    bands: CompressionBands = CompressionBands(),
    chunk_bytes: int = CHUNK_BYTES,
    max_outlier_fraction: float = 0.25,
) -> DataFrame:
    """Add word counts, compression ratios, ``base_failed``, ``kept`` and the first rejection ``reason``.

    The base rules reject texts with fewer than 50 words, or with over half their words in repeated trigrams. Other
    texts are kept unless their ratio is outside the band for their length, or more than ``max_outlier_fraction`` of
    their chunks are outside the chunk band. The chunk check catches repetitive and random sections that average out.

    Words are split on ASCII whitespace. Null or empty text has no words, a ratio of 1 and no chunks, and fails the
    base rules. Band limits are inclusive, and texts are never truncated. Rows are evaluated independently, so
    duplicates are preserved and empty input produces empty output. Added columns overwrite those of the same name.
    """

    def compute_metrics(texts: TextBuffer) -> Columns:
        document_metrics = [
            _compression_ratios(texts),
            bands.document_floor(texts.sizes),
            bands.document_ceiling(texts.sizes),
        ]
        return [
            *_compute_word_metrics(texts),
            *document_metrics,
            *_compute_chunk_metrics(texts, bands, chunk_bytes),
        ]

    too_short = F.col("n_words") < MIN_WORDS
    too_many_repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    num_outlier_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    reason = (
        F.when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(F.col("ratio") < F.col("ratio_floor"), "repetitive")
        .when(F.col("ratio") > F.col("ratio_ceiling"), "incompressible")
        .when(
            num_outlier_chunks > max_outlier_fraction * F.col("n_chunks"), "odd_chunks"
        )
    )
    result_columns = {
        "base_failed": too_short | too_many_repeats,
        "kept": reason.isNull(),
        "reason": reason,
    }
    return add_computed_columns(docs, compute_metrics, METRICS_SCHEMA).withColumns(
        result_columns
    )
