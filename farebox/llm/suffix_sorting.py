"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), for the text within a single task."""

from __future__ import annotations

import numpy as np

from farebox.llm.arrays import iter_chunk_bounds, mark_run_starts, run_offsets

Q = 8
WAVE_SUFFIXES = 1 << 14


def q_grams(data: np.ndarray) -> np.ndarray:
    """Encode the eight bytes at each position as an order-preserving uint64, zero-padding past the end."""
    padded = np.append(data, np.zeros(Q, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=(1,)).astype(np.uint64)


def gram_offsets(length: int) -> list[int]:
    """Return the offsets of the q-grams that exactly cover a string of ``length`` bytes (at least eight)."""
    return [*range(0, length - Q, Q), length - Q]


def _find_tied_positions(is_bucket_start: np.ndarray) -> np.ndarray:
    """Return the positions whose bucket contains more than one suffix."""
    return np.flatnonzero(~(is_bucket_start & np.append(is_bucket_start[1:], True)))


def sort_suffixes(
    grams: np.ndarray, depth: int, batch_size: int = WAVE_SUFFIXES
) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Suffixes are first bucketed by q-gram, and each has a pointer to its bucket. A bucket whose suffixes match up to
    an offset is sorted by the pointers of the suffixes that start at that offset, then split where those differ, and
    its sub-buckets are refined in turn. Pointers are updated immediately, so each batch of buckets reuses the order
    established by earlier batches, and most repeats are resolved without scanning their full length.
    """
    size = len(grams)
    suffixes = np.argsort(grams)
    is_bucket_start = mark_run_starts(grams[suffixes])
    pointers = np.zeros(size + depth, np.int64)
    pointers[suffixes] = np.maximum.accumulate(is_bucket_start * np.arange(size)) + 1

    def refine_buckets(positions: np.ndarray) -> None:
        for offset in range(Q, depth, Q):
            tied_suffixes = suffixes[positions]
            sort_keys = (
                pointers[tied_suffixes] * (size + 1) + pointers[tied_suffixes + offset]
            )
            order = np.argsort(sort_keys)
            is_sub_bucket_start = mark_run_starts(sort_keys[order])
            suffixes[positions] = tied_suffixes[order]
            pointers[tied_suffixes[order]] = (
                np.maximum.accumulate(is_sub_bucket_start * positions) + 1
            )
            positions = positions[_find_tied_positions(is_sub_bucket_start)]
            if not len(positions):
                break

    tied_positions = _find_tied_positions(is_bucket_start)
    bucket_offsets = run_offsets(is_bucket_start[tied_positions])
    for start, end in iter_chunk_bounds(bucket_offsets, batch_size):
        refine_buckets(tied_positions[bucket_offsets[start] : bucket_offsets[end]])
    return suffixes


def group_by_prefix(
    data: np.ndarray, mask: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in ``mask`` in suffix order, and the offsets of runs sharing a ``length``-byte prefix."""
    grams = q_grams(data)
    suffixes = sort_suffixes(grams, length)
    suffixes = suffixes[mask[suffixes]]
    match_indices = np.arange(1, len(suffixes))
    for offset in reversed(gram_offsets(length)):
        matches_previous = (
            grams[suffixes[match_indices] + offset]
            == grams[suffixes[match_indices - 1] + offset]
        )
        match_indices = match_indices[matches_previous]
    is_run_start = np.ones(len(suffixes), bool)
    is_run_start[match_indices] = False
    return suffixes, run_offsets(is_run_start)
