"""Near-duplicate detection using an exact Jaccard similarity join on word shingles, with adaptive prefix filtering.

Shingles are sorted by ascending document frequency across the corpus. At threshold t, a set of n shingles shares at
least a = ceil(t n) with any similar set, so its first n - a + m shingles include m of the shared ones. Each document
uses the m that minimises the estimated cost of extending its prefix and verifying its candidates (Wang, Li and Feng,
2012). A pair is verified only if its prefix overlap is at least the smaller of the two m values.

No stage materialises all pairs within a group:

1. Identical texts are deduplicated.
2. Each document is compared with one *hub*: of the documents that share a prefix shingle with it, the one whose prefix
   has the highest frequency score. Documents that match their hub form a *class* that is known to be connected; the
   rest form the hub's unmatched class.
3. Documents are compared, in tiles of bounded size, with the other classes that their prefixes overlap, and with their
   own class if it is an unmatched one. Each tile returns only a spanning forest of its edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm import arrays, components
from farebox.llm.arrays import WordSpans, lengths_to_offsets, concat_ranges
from farebox.llm.blocks import BLOCK_BYTES, Block, PartitionedCorpus
from farebox.llm.tasks import Columns, ScratchStorage, map_groups, nest_columns, stored

# A node id packs the document's frequency score, block number and position in the block, so the hub is just the max id.
PLACE_BITS = 20
BLOCK_BITS = 28
TYPICAL_STEPS = 800
MATRIX_COLUMNS = 8192

SET_SCHEMA = "node long, doc_id long, digest binary, size long, matches int, prefix_size int, shared array<long>"
SET_COLUMNS = ("size", "matches", "prefix_size", "shared")

Numbers = Column | np.ndarray


@dataclass(frozen=True)
class Settings:
    """Join settings. Documents match if their sets of ``words``-word shingles are at least ``percent`` percent similar.

    The other fields only tune performance. Each side of a tile is limited to roughly ``tile_shingles`` shingles and
    ``tile_texts`` documents. Unmatched classes with more than ``loose_texts`` documents are assigned new hubs
    iteratively, as long as each iteration resolves a significant fraction of their documents.
    """

    percent: int = 75
    words: int = 5
    max_matches: int = 8
    block_bytes: int = BLOCK_BYTES
    tile_shingles: int = 1 << 18
    tile_texts: int = 512
    loose_texts: int = 4096


def _hash_shingles(
    block: Block, rows: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of the given rows, and their sets as (row index, shingle index) pairs."""
    words = WordSpans(block.texts.lowered())
    padded = np.insert(
        words.hashes().view(np.uint64), np.repeat(words.offsets[1:], size - 1), 0
    )
    hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for shift in range(size):
        hashes = (
            hashes * np.uint64(0x9E3779B97F4A7C15) + padded[shift : shift + len(hashes)]
        )
    lengths = np.diff(words.offsets)[rows]
    counts = np.maximum(lengths - size + 1, lengths > 0)
    vocab, shingle_idx = np.unique(
        hashes[concat_ranges(words.offsets[rows] + rows * (size - 1), counts)],
        return_inverse=True,
    )
    return arrays.splitmix64_mix(vocab), *arrays.distinct_pairs(
        arrays.offsets_to_run_ids(lengths_to_offsets(counts)), shingle_idx
    )


def _count_texts_per_shingle(
    block: Block, settings: Settings
) -> tuple[np.ndarray, np.ndarray]:
    vocab, _, shingle_idx = _hash_shingles(block, block.originals(), settings.words)
    return vocab, np.bincount(shingle_idx)


def choose_prefix_match_counts(
    posting_sizes: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
    settings: Settings,
) -> np.ndarray:
    """Return the required prefix overlap for each set, or 0 if it shares too few shingles to match any other set.

    ``posting_sizes`` holds the number of other documents containing each shared shingle, per set and rarest first. The
    cost of a prefix is the total size of its shingles' posting lists. At most one document per m postings can match m
    times, and the cost of verifying a candidate is the size of the set.
    """
    min_overlaps = -(-settings.percent * sizes // 100)
    num_shared = np.diff(offsets)
    matches = np.arange(1, settings.max_matches + 1)[:, None]
    cumsum = lengths_to_offsets(posting_sizes)
    postings = (
        cumsum[
            offsets[:-1] + np.clip(num_shared - min_overlaps + matches, 0, num_shared)
        ]
        - cumsum[offsets[:-1]]
    )
    costs = np.where(
        matches <= min_overlaps,
        postings + postings // matches * sizes.astype(float),
        np.inf,
    )
    return np.where(
        (num_shared >= min_overlaps) & (sizes > 0), costs.argmin(axis=0) + 1, 0
    )


def _build_shingle_sets(block: Block, settings: Settings) -> Columns:
    """Build one row per deduplicated text. Shingles unique to a text sort first, and are counted but not stored."""
    rows = block.originals()
    vocab, doc_idx, shingle_idx = _hash_shingles(block, rows, settings.words)
    sizes = np.bincount(doc_idx, minlength=len(rows))
    frequencies = block.totals(vocab)
    order = np.flatnonzero(frequencies)
    order = order[np.lexsort((vocab[order], frequencies[order]))]
    ranks = np.full(len(vocab), -1)
    ranks[order] = np.arange(len(order))
    is_shared = ranks[shingle_idx] >= 0
    doc_idx, ranks = arrays.distinct_pairs(
        doc_idx[is_shared], ranks[shingle_idx[is_shared]]
    )
    shingles = vocab[order[ranks]]
    frequencies = frequencies[order[ranks]]
    offsets = np.searchsorted(doc_idx, np.arange(len(rows) + 1))

    matches = choose_prefix_match_counts(frequencies - 1, offsets, sizes, settings)
    lengths = np.where(matches, np.diff(offsets), 0)
    prefix_sizes = np.where(
        matches, lengths + settings.percent * -sizes // 100 + matches, 0
    )
    prefix_idx = concat_ranges(offsets[:-1], prefix_sizes)
    log_freq_sums = np.bincount(
        doc_idx[prefix_idx], np.log2(frequencies[prefix_idx]), len(rows)
    )
    freq_scores = (
        TYPICAL_STEPS * log_freq_sums / np.maximum(sizes - lengths + prefix_sizes, 1)
    ).astype(np.int64)
    nodes = (freq_scores << BLOCK_BITS | block.number) << PLACE_BITS | np.arange(
        len(rows)
    )
    shared = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), shingles[concat_ranges(offsets[:-1], lengths)]
    )
    return [
        nodes,
        block.rows.field("doc_id").take(rows),
        block.digests.take(rows),
        sizes,
        matches,
        prefix_sizes,
        shared,
    ]


def _meets_jaccard_threshold(
    overlap: Numbers, size_sum: Numbers, percent: int
) -> Numbers:
    """Return whether ``overlap`` is at least ``percent`` percent of the union size, ``size_sum - overlap``."""
    return (100 + percent) * overlap >= percent * size_sum


def _prefix(qualifier: str = "") -> Column:
    return F.slice(f"{qualifier}shared", 1, F.col(f"{qualifier}prefix_size"))


def _assign_hub_classes(
    sets: DataFrame, scratch: ScratchStorage, percent: int
) -> DataFrame:
    """Assign each node a ``class``: its hub's id if the two match, otherwise that id's (negative) bitwise NOT."""
    postings = sets.select("node", F.explode(_prefix()).alias("shingle"))
    hubs = postings.join(
        scratch.store(postings.groupBy("shingle").agg(F.max("node").alias("hub"))),
        "shingle",
    )
    hubs = hubs.groupBy("node").agg(F.max("hub").alias("hub"))
    hub_sets = sets.select(
        F.col("node").alias("hub"), F.struct(*SET_COLUMNS).alias("h")
    )
    pairs = hubs.join(sets, "node").join(hub_sets, "hub")
    is_candidate = F.size(F.array_intersect(_prefix(), _prefix("h."))) >= F.least(
        "matches", "h.matches"
    )
    overlap = F.size(F.array_intersect("shared", "h.shared")).cast("long")
    is_similar = _meets_jaccard_threshold(
        overlap, F.col("size") + F.col("h.size"), percent
    )
    matches_hub = (F.col("node") == F.col("hub")) | (is_candidate & is_similar)
    return pairs.select(
        "node",
        F.when(matches_hub, F.col("hub"))
        .otherwise(F.bitwise_not("hub"))
        .alias("class"),
    )


def _classes(sets: DataFrame, scratch: ScratchStorage, settings: Settings) -> DataFrame:
    resolved, prev_count = [], float("inf")
    while True:
        classes = scratch.store(_assign_hub_classes(sets, scratch, settings.percent))
        oversized = (
            classes.filter("class < 0")
            .groupBy("class")
            .count()
            .filter(F.col("count") > settings.loose_texts)
        )
        pending_count = oversized.agg(F.sum("count")).first()[0]
        if not pending_count or pending_count > 0.9 * prev_count:
            return reduce(DataFrame.unionByName, resolved, classes)
        oversized = scratch.store(oversized)
        resolved.append(classes.join(oversized, "class", "left_anti"))
        sets = scratch.store(
            sets.join(
                classes.join(oversized, "class", "left_semi"), "node", "left_semi"
            )
        )
        prev_count = pending_count


def _find_candidate_classes(
    sets: DataFrame, classes: DataFrame, scratch: ScratchStorage, settings: Settings
) -> DataFrame:
    """Pair each node with every ``other`` class whose combined prefixes pass the prefix and positional filters.

    Positional filter: the overlap of two sets cannot exceed the number of shingles remaining (``left``) in either set,
    counting from their first match.
    """
    weight = F.greatest(
        F.size("shared"), F.lit(settings.tile_shingles // settings.tile_texts)
    ).alias("weight")
    prefixes = sets.select(
        "node",
        "size",
        "matches",
        weight,
        F.size("shared").alias("left"),
        _prefix().alias("prefix"),
    )
    postings = (
        prefixes.join(classes, "node")
        .select("*", F.posexplode("prefix").alias("position", "shingle"))
        .withColumn("left", (F.col("left") - F.col("position")).cast("long"))
    )
    inverted_index = postings.groupBy("shingle", F.col("class").alias("other")).agg(
        F.min("matches").alias("fewest"),
        F.min("size").alias("smallest"),
        F.max("left").alias("most_left"),
    )
    positional_filter = _meets_jaccard_threshold(
        F.least("left", "most_left"),
        F.col("size") + F.col("smallest"),
        settings.percent,
    )
    return (
        postings.join(scratch.store(inverted_index), "shingle")
        .filter("class != other OR class < 0")
        .groupBy("node", "class", "other", "weight")
        .agg(
            (
                (F.count("*") >= F.min(F.least("matches", "fewest")))
                & F.bool_or(positional_filter)
            ).alias("candidate")
        )
        .filter("candidate")
        .drop("candidate")
    )


def _assign_tiles(
    candidates: DataFrame, scratch: ScratchStorage, settings: Settings
) -> DataFrame:
    """Hash both sides of each class pair into buckets, and replicate each node to one tile per opposite bucket."""
    bucket_counts = candidates.groupBy("class", "other").agg(
        F.ceil(F.sum("weight") / settings.tile_shingles).alias("cells")
    )
    other_counts = bucket_counts.toDF("other", "class", "opposite_cells")
    key = F.xxhash64("class", "other", F.pmod(F.xxhash64("node"), F.col("cells")))
    other_key = F.xxhash64("other", "class", "opposite_cell")
    return (
        candidates.join(
            scratch.store(bucket_counts.join(other_counts, ["class", "other"])),
            ["class", "other"],
        )
        .withColumn(
            "opposite_cell",
            F.explode(F.sequence(F.lit(0), F.col("opposite_cells") - 1)),
        )
        .select(
            "node",
            F.xxhash64(F.least(key, other_key), F.greatest(key, other_key)),
            key <= other_key,
            key >= other_key,
        )
        .toDF("node", "tile", "left", "right")
    )


def _count_overlaps(
    sets: pa.ListArray, lengths: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each (left, right) row pair, using the first ``lengths`` shingles of each set."""
    rows = np.append(left, right)
    row_idx = arrays.offsets_to_run_ids(lengths_to_offsets(lengths[rows]))
    vocab, col_idx = arrays.factorize(
        sets.values.to_numpy()[
            concat_ranges(sets.offsets.to_numpy()[rows], lengths[rows])
        ]
    )
    on_side = np.zeros((2, len(vocab)), bool)
    on_side[(row_idx < len(left)).view(np.uint8), col_idx] = True
    on_both_sides = on_side.all(axis=0)
    col_idx = (np.cumsum(on_both_sides) * on_both_sides - 1)[col_idx]
    width = np.count_nonzero(on_both_sides)

    counts = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, width, MATRIX_COLUMNS):
        in_chunk = (col_idx >= start) & (col_idx < start + MATRIX_COLUMNS)
        incidence = np.zeros(
            (len(rows), min(MATRIX_COLUMNS, width - start)), np.float32
        )
        incidence[row_idx[in_chunk], col_idx[in_chunk] - start] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return counts


def _spanning_forest(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Reduce an edge list to one edge per node, preserving its connected components."""
    nodes, endpoints = arrays.factorize(np.append(src, dst))
    labels = np.arange(len(nodes))
    neighbors = np.roll(endpoints, len(src))
    while (labels[endpoints] != labels[neighbors]).any():
        np.minimum.at(labels, endpoints, labels[neighbors])
        labels = labels[labels]
    return np.stack([nodes, nodes[labels]])


def _find_tile_edges(tiles: pa.Table, percent: int) -> Iterator[Columns]:
    names = "tile", "node", "size", "matches", "prefix_size", "left", "right"
    tile_ids, nodes, sizes, matches, prefix_sizes, is_left, is_right = (
        tiles[name].to_numpy() for name in names
    )
    sets, edges = tiles["shared"].combine_chunks(), []
    lengths = np.diff(sets.offsets.to_numpy())
    for start, end in pairwise(arrays.run_offsets(arrays.mark_run_starts(tile_ids))):
        left = start + np.flatnonzero(is_left[start:end])
        right = start + np.flatnonzero(is_right[start:end])
        is_candidate = _count_overlaps(
            sets, prefix_sizes, left, right
        ) >= np.minimum.outer(matches[left], matches[right])
        is_candidate &= nodes[left, None] != nodes[right]
        if is_candidate.any():
            row_mask = is_candidate.any(axis=1)
            col_mask = is_candidate.any(axis=0)
            left, right = left[row_mask], right[col_mask]
            overlaps = _count_overlaps(sets, lengths, left, right)
            is_similar = _meets_jaccard_threshold(
                overlaps, sizes[left, None] + sizes[right], percent
            )
            left_idx, right_idx = np.nonzero(
                is_candidate[np.ix_(row_mask, col_mask)] & is_similar
            )
            edges.append(
                _spanning_forest(nodes[left[left_idx]], nodes[right[right_idx]])
            )
    if edges:
        yield list(np.concatenate(edges, axis=1))


def find_near_duplicate_groups(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return ``doc_id``, the text's SHA-256 ``digest``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own. Text is ASCII-lowercased
    and split on ASCII whitespace, and shingles are compared by 64-bit hash. The similarity threshold is inclusive. A
    text shorter than a shingle counts as one shingle; long texts are not truncated. Null texts and texts without words
    never match.

    Rows with the same id are treated as separate documents, so duplicate input rows produce duplicate output rows. A
    row with a null id is matched normally, but non-null ids take precedence as the component id. Other columns are
    ignored, and empty input produces no rows.
    """
    if not 0 < settings.percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    with ScratchStorage(docs.sparkSession) as scratch:
        corpus = PartitionedCorpus(
            docs.select("doc_id", "text"), scratch, settings.block_bytes
        )
        duplicates = corpus.copies()
        doc_freqs = corpus.census(
            partial(_count_texts_per_shingle, settings=settings), [duplicates], least=2
        )
        all_sets = scratch.store(
            corpus.visit(
                partial(_build_shingle_sets, settings=settings),
                SET_SCHEMA,
                duplicates,
                doc_freqs.notes,
            )
        )
        sets = all_sets.filter("matches > 0").select("node", *SET_COLUMNS)

        classes = _classes(sets, scratch, settings)
        candidates = scratch.store(
            _find_candidate_classes(sets, classes, scratch, settings)
        )
        tiles = _assign_tiles(candidates, scratch, settings).join(sets, "node")
        edges = map_groups(
            tiles,
            "tile",
            partial(_find_tile_edges, percent=settings.percent),
            "node long, class long",
        )
        roots = components.find_connected_components(
            edges.unionByName(classes.filter("class >= 0")), scratch
        )

        with_roots = all_sets.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        min_ids = scratch.store(
            with_roots.groupBy("root").agg(F.min("doc_id").alias("smallest"))
        )
        result = corpus.index.select("doc_id", "digest").join(
            with_roots.drop("doc_id").join(min_ids, "root"), "digest"
        )
        component_id = (
            F.when(F.col("size") > 0, F.col("smallest"))
            .otherwise(F.col("doc_id"))
            .alias("component_id")
        )
        return stored(
            result.select(
                "doc_id", "digest", F.col("size").alias("n_shingles"), component_id
            )
        )


def drop_near_duplicates(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Keep the rows with the smallest id in each group, deduplicated by id and text. All columns are preserved."""
    canonical = find_near_duplicate_groups(docs, settings).filter(
        "doc_id <=> component_id"
    )
    keyed = nest_columns(docs).withColumn(
        "digest", F.unhex(F.sha2(F.coalesce("row.text", F.lit("")), 256))
    )
    keyed = keyed.select(
        "row",
        F.struct(F.col("row.doc_id").cast("long").alias("doc_id"), "digest").alias(
            "key"
        ),
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduped = keyed.withColumn("number", row_number).filter("number = 1")
    return deduped.join(
        canonical.select(F.struct("doc_id", "digest").alias("key")), "key", "left_semi"
    ).select("row.*")
