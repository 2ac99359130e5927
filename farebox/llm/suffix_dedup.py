"""Exact deduplication of substrings that occur in an earlier document, using a partitioned suffix array.

A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is the smallest hash among its
substrings of half that length, so equal windows have equal anchors. A run of windows that share an anchor forms a
short *segment* of text.

1. Count documents per anchor. Only windows whose anchor occurs in multiple documents can be duplicates.
2. Shuffle their segments by anchor, which co-locates all occurrences of a window in one task.
3. Build suffix arrays over each task's segments, making equal windows adjacent.
4. Send the spans of later occurrences back to their documents and remove them.

Hashes are used only for partitioning; bytes are compared before removal. Full-text duplicates are found by SHA-256.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farebox.llm import arrays
from farebox.llm.arrays import (
    TextBuffer,
    merge_spans,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
)
from farebox.llm.blocks import BLOCK_BYTES, MAX_ID, Block, PartitionedCorpus
from farebox.llm.suffix_sorting import Q, group_by_prefix, gram_offsets, q_grams
from farebox.llm.tasks import Columns, ScratchStorage, map_groups, stored

MIN_MATCH_BYTES = 50
# An anchor shared by this many documents is a hot key, so its windows are shuffled individually. Only the most
# frequent hot anchors are broadcast; any other has at most 1 / MAX_HOT_ANCHORS of all occurrences. Results are the
# same either way.
HOT_DOCUMENTS = 2000
MAX_HOT_ANCHORS = 200_000
CACHED_BYTES = 1 << 15

SEGMENT_SCHEMA = (
    "key long, content binary, doc_id long, block long, start long, end long"
)
ADDED_COLUMNS = {
    "n_bytes": "long",
    "n_removed": "long",
    "removed_spans": "array<struct<start: long, end: long>>",
    "kept": "binary",
}


class Segments(NamedTuple):
    """Byte spans within a block, each with its row index and shuffle key."""

    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    keys: np.ndarray

    def only(self, mask: np.ndarray) -> Segments:
        return Segments(*(column[mask] for column in self))

    def content(self, block: Block) -> pa.Array:
        """Gather the segments' bytes in chunks, since the indices use far more memory than the bytes themselves."""
        sizes = self.ends - self.starts
        offsets = lengths_to_offsets(sizes)
        content = np.empty(offsets[-1], np.uint8)
        for start, end in arrays.iter_chunk_bounds(offsets, CACHED_BYTES):
            positions = concat_ranges(self.starts[start:end], sizes[start:end])
            content[offsets[start] : offsets[end]] = block.texts.data[positions]
        return pack_binary(content, offsets)


def _hash_grams(grams: list[np.ndarray]) -> np.ndarray:
    hashes = np.zeros(len(grams[0]), np.uint64)
    for gram in grams:
        hashes ^= gram
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _compute_anchors(data: np.ndarray, window: int) -> np.ndarray:
    """Compute the anchor of the window at every position, in chunks that fit in the CPU cache."""
    anchor_width = max(Q, window // 2 - 1)
    num_candidates = window - anchor_width + 1
    padded = np.append(data, np.zeros(window, np.uint8))
    anchors = np.empty(len(data), np.uint64)
    for start in range(0, len(data), CACHED_BYTES):
        count = min(CACHED_BYTES, len(data) - start)
        grams = q_grams(padded[start : start + count + window])
        min_hashes = _hash_grams(
            [
                grams[offset : offset + count + num_candidates - 1]
                for offset in gram_offsets(anchor_width)
            ]
        )
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        anchors[start : start + count] = min_hashes
    return anchors


def _segments(block: Block, window: int) -> Segments:
    """Assign each window of the block's texts to exactly one segment, skipping later full-text duplicates."""
    offsets = block.texts.offsets
    anchors = _compute_anchors(block.texts.data, window)
    stops = np.where(
        block.later_copies(),
        offsets[:-1],
        np.maximum(offsets[:-1], offsets[1:] - window + 1),
    )
    is_boundary = np.append(arrays.mark_run_starts(anchors), True)
    is_boundary[offsets] = is_boundary[stops] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = arrays.offsets_to_run_ids(np.searchsorted(boundaries, offsets))
    starts = boundaries[:-1]
    return Segments(
        starts,
        boundaries[1:] + window - 1,
        rows,
        arrays.splitmix64_mix(anchors[starts]),
    ).only(starts < stops[rows])


def _count_documents_per_anchor(
    block: Block, window: int
) -> tuple[np.ndarray, np.ndarray]:
    segments = _segments(block, window)
    anchors, codes = arrays.factorize(segments.keys)
    return anchors, np.bincount(arrays.distinct_pairs(codes, segments.rows)[0])


def _min_id_per_content(
    content: pa.Array, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode ``content``; return the distinct values, each row's code and the minimum id per value."""
    encoded = content.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_ids = np.full(len(encoded.dictionary), MAX_ID)
    np.minimum.at(min_ids, codes, doc_ids)
    return encoded.dictionary, codes, min_ids


def _split_local_duplicates(
    block: Block, segments: Segments
) -> tuple[Segments, Segments]:
    """Split segments into unresolved candidates and known duplicates of an earlier document's segment in this block."""
    doc_ids = block.ids[segments.rows]
    _, codes, min_ids = _min_id_per_content(segments.content(block), doc_ids)
    return segments.only(doc_ids == min_ids[codes]), segments.only(
        doc_ids > min_ids[codes]
    )


def _explode_windows(block: Block, segments: Segments, window: int) -> Segments:
    window_counts = segments.ends - segments.starts - window + 1
    starts = concat_ranges(segments.starts, window_counts)
    grams = q_grams(block.texts.data)
    keys = arrays.splitmix64_mix(
        _hash_grams([grams[starts + offset] for offset in gram_offsets(window)])
    )
    return Segments(
        starts, starts + window, np.repeat(segments.rows, window_counts), keys
    )


def _extract_shared_segments(
    block: Block, window: int, hot_anchors: np.ndarray
) -> Columns:
    """Return the candidate segments for suffix sorting, followed by null-content rows for known duplicate spans."""
    segments = _segments(block, window)
    segments, duplicates = _split_local_duplicates(
        block, segments.only(block.totals(segments.keys) > 1)
    )
    is_hot = np.isin(segments.keys, hot_anchors)
    hot_windows, hot_duplicates = _split_local_duplicates(
        block, _explode_windows(block, segments.only(is_hot), window)
    )
    candidates = Segments(*map(np.append, segments.only(~is_hot), hot_windows))

    duplicate_rows = np.flatnonzero(
        block.later_copies() & (block.texts.sizes >= window)
    )
    # Use inclusive ends so that only overlapping spans merge, never adjacent spans from different texts.
    starts, inclusive_ends = merge_spans(
        np.concatenate(
            [
                duplicates.starts,
                hot_duplicates.starts,
                block.texts.offsets[duplicate_rows],
            ]
        ),
        np.concatenate(
            [
                duplicates.ends,
                hot_duplicates.ends,
                block.texts.offsets[duplicate_rows + 1],
            ]
        )
        - 1,
    )
    return [
        np.append(
            candidates.keys, arrays.splitmix64_mix(starts + (block.number << 32))
        ),
        pa.concat_arrays(
            [candidates.content(block), pa.nulls(len(starts), pa.binary())]
        ),
        np.append(block.ids[candidates.rows], np.zeros_like(starts)),
        np.full(len(candidates.keys) + len(starts), block.number),
        np.append(candidates.starts, starts),
        pa.concat_arrays(
            [pa.nulls(len(candidates.keys), pa.int64()), pa.array(inclusive_ends + 1)]
        ),
    ]


def _find_repeated_spans(part: pa.Table, window: int) -> Iterator[Columns]:
    """Yield spans that also occur in an earlier document. ``part`` must contain all occurrences of its windows."""
    yield part.filter(part["content"].is_null()).select(
        ["block", "start", "end"]
    ).columns
    part = part.filter(part["content"].is_valid())
    if not len(part):
        return
    doc_ids = part["doc_id"].to_numpy()
    distinct, codes, min_ids = _min_id_per_content(
        part["content"].combine_chunks(), doc_ids
    )
    texts = TextBuffer.of(distinct)
    window_counts = texts.sizes - window + 1
    is_window_start = np.zeros(len(texts.data), bool)
    is_window_start[concat_ranges(texts.offsets[:-1], window_counts)] = True

    suffixes, run_bounds = group_by_prefix(texts.data, is_window_start, window)
    first_ids = np.repeat(min_ids, texts.sizes)
    first_ids[suffixes] = np.repeat(
        np.minimum.reduceat(first_ids[suffixes], run_bounds[:-1]), np.diff(run_bounds)
    )

    rows = arrays.offsets_to_run_ids(lengths_to_offsets(window_counts[codes]))
    window_offsets = concat_ranges(0, window_counts[codes])
    is_duplicate = (
        first_ids[texts.offsets[codes[rows]] + window_offsets] < doc_ids[rows]
    )
    packed_starts = rows[is_duplicate] << 32 | window_offsets[is_duplicate]
    starts, ends = merge_spans(packed_starts, packed_starts + window)
    base_offsets = part["start"].to_numpy()[starts >> 32]
    yield [
        part["block"].take(starts >> 32),
        base_offsets + (starts & 0xFFFFFFFF),
        base_offsets + (ends & 0xFFFFFFFF),
    ]


def _align_to_char_boundaries(
    data: np.ndarray, bounds: np.ndarray, step: int
) -> np.ndarray:
    """Move each bound in the direction of ``step`` until it is on a UTF-8 character boundary."""
    for _ in range(3):
        is_continuation = (
            (bounds > 0)
            & (bounds < len(data))
            & (data.take(bounds, mode="clip") & 0xC0 == 0x80)
        )
        bounds = bounds + step * is_continuation
    return bounds


def _remove_spans(block: Block, whole_characters: bool) -> Columns:
    data = block.texts.data
    offsets = block.texts.offsets
    starts = block.notes["start"].to_numpy()
    ends = block.notes["end"].to_numpy()
    if whole_characters:
        starts = _align_to_char_boundaries(data, starts, -1)
        ends = _align_to_char_boundaries(data, ends, 1)
    # Shift spans by their row index so that spans from adjacent texts are not merged.
    rows = np.searchsorted(offsets, block.notes["start"].to_numpy(), "right") - 1
    starts, ends = merge_spans(
        np.maximum(starts, offsets[rows]) + rows,
        np.minimum(ends, offsets[rows + 1]) + rows,
    )
    span_offsets = np.searchsorted(starts, offsets + np.arange(len(offsets)))
    rows = arrays.offsets_to_run_ids(span_offsets)
    starts, ends = starts - rows, ends - rows

    cumulative_removed = lengths_to_offsets(ends - starts)[span_offsets]
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    deduplicated = pack_binary(
        np.delete(data, concat_ranges(starts, ends - starts)),
        offsets - cumulative_removed,
    )
    return [
        block.rows,
        block.texts.sizes,
        np.diff(cumulative_removed),
        pa.ListArray.from_arrays(span_offsets, spans),
        deduplicated,
    ]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_MATCH_BYTES,
    whole_characters: bool = False,
    block_bytes: int = BLOCK_BYTES,
    hot_documents: int = HOT_DOCUMENTS,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs in a document with a smaller id.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal spans as byte offsets) and ``kept`` (the remaining
    bytes), replacing existing columns with those names. Matches are evaluated on the original input and never cross
    document boundaries; duplicates within a single document are retained. With ``whole_characters``, spans are
    expanded to character boundaries so that ``kept`` is valid UTF-8.

    Null texts are treated as empty, texts shorter than ``min_bytes`` are unchanged, and long texts are searched in
    full. Rows with the same id are not deduplicated against each other, so duplicate rows yield duplicate results.
    Null ids sort last. Empty input yields empty output. ``block_bytes`` and ``hot_documents`` only affect performance.
    """
    if min_bytes < Q:
        raise ValueError(f"min_bytes must be at least {Q}")
    with ScratchStorage(docs.sparkSession) as scratch:
        corpus = PartitionedCorpus(docs.drop(*ADDED_COLUMNS), scratch, block_bytes)
        duplicate_docs = corpus.copies()
        count_anchors = partial(_count_documents_per_anchor, window=min_bytes)
        anchor_counts = corpus.census(
            count_anchors,
            [duplicate_docs],
            least=2,
            leaders=MAX_HOT_ANCHORS,
            least_leader=hot_documents,
        )
        hot_anchors = docs.sparkSession.sparkContext.broadcast(
            anchor_counts.most_frequent()[0]
        )
        segments_df = corpus.visit(
            lambda block: _extract_shared_segments(block, min_bytes, hot_anchors.value),
            SEGMENT_SCHEMA,
            duplicate_docs,
            anchor_counts.notes,
        )
        find_spans = partial(_find_repeated_spans, window=min_bytes)
        spans_df = stored(
            map_groups(
                segments_df, "key", find_spans, "block long, start long, end long"
            )
        )
    schema = corpus.with_rows(", ".join(map(" ".join, ADDED_COLUMNS.items())))
    return corpus.visit(
        partial(_remove_spans, whole_characters=whole_characters), schema, spans_df
    ).select("row.*", *ADDED_COLUMNS)
