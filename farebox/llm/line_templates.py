"""Remove boilerplate lines whose template recurs across documents, using the Drain parser (He et al., 2017).

The parse tree has a fixed depth: a line is routed to a leaf by its token count, then by its leading tokens. There it
is merged into the most similar template, whose differing positions become wildcards, or starts a new one. The path to
a leaf is used as a shuffle key, so the tree is never materialised. Tokens are shuffled only as 16-bit codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farebox.llm import arrays, components
from farebox.llm.arrays import TextBuffer, WordSpans, pack_binary, unpack_binary
from farebox.llm.tasks import (
    Batches,
    Columns,
    ScratchStorage,
    map_batches,
    map_groups,
    nest_columns,
    slice_batches,
    stored,
)

WILDCARD, NUMBER = 0, 1
CODE_BYTES = 2
# Comparison replicates a line's codes for each of its rare tokens, so the cost is quadratic in line length.
COMPARED_TOKENS = 64
VARIABLE_FIELD = "<*>"
ADDED_SCHEMA = "n_lines long, dropped array<struct<line: long, template: string>>"


@dataclass(frozen=True)
class Settings:
    """Settings for template mining and boilerplate removal.

    A line matches a template if they share their first ``leading_tokens`` tokens and the fraction of matching
    positions is at least ``similarity``.

    A template is recurring if it appears in at least ``min_documents`` distinct texts. With ``keep_first``, the
    document with the smallest id keeps its lines, so content shared by near-duplicates is not lost entirely.

    ``leaf_lines`` only affects performance. A leaf with more distinct lines is split into partitions. Lines are only
    separated if they are too dissimilar to share a template, so the resulting templates are unchanged.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_documents: int = 5
    keep_first: bool = False
    leaf_lines: int = 4096


def _tokenize_lines(
    texts: TextBuffer, leading_tokens: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return the text index, line number, leaf key and token codes of each non-blank line."""
    words = WordSpans(texts)
    is_newline = texts.data == ord("\n")
    line_counts = arrays.count_per_run(is_newline, texts.offsets) + 1
    offsets = np.searchsorted(
        words.starts, np.sort(np.append(texts.offsets, np.flatnonzero(is_newline) + 1))
    )
    non_blank = np.diff(offsets) > 0
    lengths = np.diff(offsets)[non_blank]
    offsets = arrays.lengths_to_offsets(lengths)

    numeric = np.zeros(len(words), bool)
    numeric[
        np.searchsorted(
            words.starts, np.flatnonzero(texts.data - np.uint8(ord("0")) < 10), "right"
        )
        - 1
    ] = True
    numeric &= np.repeat(arrays.count_per_run(numeric, offsets) < lengths, lengths)
    hashes = np.where(numeric, NUMBER, words.hashes())
    leaves = arrays.splitmix64_mix(lengths)
    for depth in range(leading_tokens):
        leaves = arrays.splitmix64_mix(
            leaves ^ hashes[offsets[:-1] + np.minimum(depth, lengths - 1)]
        )
    codes = np.where(numeric, NUMBER, np.maximum(hashes.astype(np.uint16), NUMBER + 1))
    text_indices = np.repeat(np.arange(len(texts)), line_counts)
    return (
        text_indices[non_blank],
        arrays.concat_ranges(0, line_counts)[non_blank],
        leaves,
        pack_binary(codes, offsets),
    )


def _extract_lines(docs: DataFrame, settings: Settings) -> DataFrame:
    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        for batch, texts in slice_batches(batches, "text"):
            text_indices, *line_columns = _tokenize_lines(
                texts, settings.leading_tokens
            )
            yield [batch["key"].take(text_indices), *line_columns]

    schema = (
        "key struct<doc_id: long, text_hash: long>, line long, leaf long, codes binary"
    )
    return map_batches(docs.select("key", "row.text"), tokenize_batches, schema)


def mine_templates(lines: np.ndarray, similarity: float) -> np.ndarray:
    """Return the final template for each line in a leaf.

    Lines and templates are rows of token codes. Ties go to the older template.
    """
    # Storing one template per column and using the narrowest counter dtype lets numpy vectorise the comparison.
    templates = np.empty(lines.shape[::-1], lines.dtype)
    assignments = []
    count = 0
    counter_dtype = np.min_scalar_type(len(templates))
    for line in lines:
        match_counts = (
            (templates[:, :count] == line[:, None])
            .view(np.uint8)
            .sum(axis=0, dtype=counter_dtype)
        )
        best = int(match_counts.argmax()) if count else 0
        if count and int(match_counts[best]) >= similarity * len(line):
            templates[templates[:, best] != line, best] = WILDCARD
        else:
            templates[:, count], best, count = line, count, count + 1
        assignments.append(best)
    return templates.T[assignments]


def _mine_leaf_templates(parts: pa.Table, similarity: float) -> Iterator[Columns]:
    parts = parts.sort_by([(name, "ascending") for name in ("part", "leaf", "codes")])
    codes, offsets = unpack_binary(parts["codes"], np.uint16)
    templates = codes.copy()
    run_starts = arrays.mark_run_starts(
        parts["part"].to_numpy()
    ) | arrays.mark_run_starts(np.diff(offsets))
    for start, end in pairwise(arrays.run_offsets(run_starts).tolist()):
        if end - start > 1:
            span = slice(offsets[start], offsets[end])
            templates[span] = mine_templates(
                codes[span].reshape(end - start, -1), similarity
            ).ravel()
    is_variable = templates <= NUMBER
    field_offsets = arrays.lengths_to_offsets(
        arrays.count_per_run(is_variable, offsets)
    )
    fields = pa.ListArray.from_arrays(
        field_offsets, arrays.concat_ranges(0, np.diff(offsets))[is_variable]
    )
    yield [parts["shape"], parts["leaf"], pack_binary(templates, offsets), fields]


def _select_rare_tokens(
    skewed_lines: DataFrame, scratch: ScratchStorage, similarity: float
) -> DataFrame:
    """Select enough of each ``shape``'s rarest tokens to share a ``token`` with any similar line (prefix filtering).

    Token frequencies are counted per leaf and position. If two lines share k tokens, the rarest of those ranks before
    each line's k - 1 most frequent tokens. The end of the line is an extra token, shared by every line in a leaf.
    """

    def hash_token(start: Column) -> Column:
        return F.xxhash64("leaf", start, F.substring("codes", start, CODE_BYTES))

    starts = F.sequence(F.lit(1), F.length("codes") + 1, F.lit(CODE_BYTES))
    min_matches = (
        F.ceil(F.length("codes") / CODE_BYTES * similarity).cast("int").alias("needed")
    )
    tokens = skewed_lines.select(
        "shape", min_matches, F.explode(F.transform(starts, hash_token)).alias("token")
    )
    return (
        tokens.join(
            scratch.store(tokens.groupBy("token").count().filter("count > 1")), "token"
        )
        .groupBy("shape", "needed")
        .agg(F.sort_array(F.collect_list(F.struct("count", "token"))).alias("shared"))
        .selectExpr(
            "shape",
            "explode(slice(shared.token, 1, greatest(size(shared) - needed, 0))) AS token",
        )
    )


def _link_similar_lines(groups: pa.Table, similarity: float) -> Iterator[Columns]:
    """Yield edges that connect all similar lines within each token group, with at most one edge per line."""
    (codes, offsets), shapes = (
        unpack_binary(groups["codes"], np.uint16),
        groups["shape"].to_numpy(),
    )
    roots = np.arange(len(shapes))
    for start, end in pairwise(
        arrays.run_offsets(arrays.mark_run_starts(groups["token"].to_numpy())).tolist()
    ):
        columns = codes[offsets[start] : offsets[end]].reshape(end - start, -1).T.copy()
        labels = roots[start:end]
        for line in range(1, end - start):
            match_counts = (columns[:, :line] == columns[:, line, None]).sum(
                axis=0, dtype=np.uint16
            )
            matched_labels = labels[:line][match_counts >= similarity * len(columns)]
            if len(matched_labels):
                labels[line] = matched_labels[0]
                labels[
                    np.isin(labels, matched_labels[matched_labels != matched_labels[0]])
                ] = matched_labels[0]
    yield [shapes, shapes[roots]]


def _parts(
    skewed_lines: DataFrame, scratch: ScratchStorage, settings: Settings
) -> DataFrame:
    """Partition oversized leaves by adding a ``part`` key that keeps similar lines together.

    A line that matches a template is similar to all of that template's lines, so partitions are independent. Lines in
    a token group that are too numerous or too long to compare stay together, which enlarges the partition but does not
    change any template.
    """
    rare_tokens = scratch.store(
        _select_rare_tokens(skewed_lines, scratch, settings.similarity)
    )
    groups = (
        rare_tokens.groupBy("token")
        .agg(F.count("*").alias("lines"), F.max("shape").alias("root"))
        .filter("lines > 1")
    )
    members = rare_tokens.join(scratch.store(groups), "token")
    is_small = F.col("lines") <= settings.leaf_lines
    is_short = F.length("codes") <= COMPARED_TOKENS * CODE_BYTES
    candidates = (
        members.filter(is_small)
        .join(skewed_lines.filter(is_short), "shape")
        .select("token", "shape", "codes")
    )
    oversized = members.filter(~is_small).unionByName(
        members.filter(is_small).join(
            skewed_lines.filter(~is_short), "shape", "left_semi"
        )
    )
    compare = partial(_link_similar_lines, similarity=settings.similarity)
    edges = map_groups(
        candidates, "token", compare, "shape long, root long"
    ).unionByName(oversized.select("shape", "root"))
    roots = components.find_connected_components(edges, scratch).withColumnRenamed(
        "node", "shape"
    )
    return (
        skewed_lines.join(roots, "shape", "left")
        .withColumn("part", F.coalesce("root", "shape"))
        .drop("root")
    )


def _assign_templates(
    lines: DataFrame, scratch: ScratchStorage, settings: Settings
) -> DataFrame:
    """Return the ``template`` and variable ``fields`` for each line ``shape``."""
    shapes = lines.select("shape", "leaf", "codes")
    leaf_sizes = lines.groupBy("leaf").agg(F.count_distinct("shape").alias("shapes"))
    skewed_leaves = scratch.store(
        leaf_sizes.filter(F.col("shapes") > settings.leaf_lines)
    )
    parts = (
        shapes.join(skewed_leaves, "leaf", "left_anti")
        .distinct()
        .withColumn("part", F.col("leaf"))
    )
    if not skewed_leaves.isEmpty():
        skewed_lines = scratch.store(
            shapes.join(skewed_leaves, "leaf", "left_semi").distinct()
        )
        parts = parts.unionByName(_parts(skewed_lines, scratch, settings))
    parse = partial(_mine_leaf_templates, similarity=settings.similarity)
    templates = map_groups(
        parts, "part", parse, "shape long, leaf long, codes binary, fields array<int>"
    )
    return templates.select(
        "shape", F.xxhash64("leaf", "codes").alias("template"), "fields"
    )


def _find_recurring_lines(
    docs: DataFrame, scratch: ScratchStorage, settings: Settings
) -> DataFrame:
    """Return the lines to drop for each affected document.

    Leaves with too few lines to contain a recurring template are filtered out first.
    """
    frequent_leaves = (
        _extract_lines(docs, settings)
        .groupBy("leaf")
        .count()
        .filter(F.col("count") >= settings.min_documents)
    )
    lines = _extract_lines(docs, settings).join(
        scratch.store(frequent_leaves.select("leaf")), "leaf", "left_semi"
    )
    lines = scratch.store(lines.withColumn("shape", F.xxhash64("leaf", "codes")))
    occurrences = scratch.store(
        lines.select("key", "line", "shape").join(
            _assign_templates(lines, scratch, settings), "shape"
        )
    )
    recurring = (
        occurrences.groupBy("template", "key.text_hash")
        .agg(F.min("key.doc_id").alias("first_id"))
        .groupBy("template")
        .agg(F.min("first_id").alias("first_id"), F.count("*").alias("texts"))
        .filter(F.col("texts") >= settings.min_documents)
    )
    lines_to_drop = occurrences.join(scratch.store(recurring), "template")
    if settings.keep_first:
        lines_to_drop = lines_to_drop.filter("NOT key.doc_id <=> first_id")
    return lines_to_drop.groupBy("key").agg(
        F.collect_set(F.struct("line", "fields")).alias("lines")
    )


def _remove_lines(
    text: bytes, lines_to_drop: list[dict]
) -> tuple[bytes, list[tuple[int, str]]]:
    lines_by_number = dict(enumerate(text.split(b"\n")))
    dropped = []
    for line_number, positions in sorted(
        (line["line"], line["fields"]) for line in lines_to_drop
    ):
        tokens = [
            token.decode(errors="replace")
            for token in lines_by_number.pop(line_number).split()
        ]
        for position in positions:
            tokens[position] = VARIABLE_FIELD
        dropped.append((line_number, " ".join(tokens)))
    return b"\n".join(lines_by_number.values()), dropped


def _remove_lines_from_batches(batches: Batches) -> Iterator[Columns]:
    for batch, texts in slice_batches(batches, "text"):
        pairs = zip(texts, batch["lines"].to_pylist())
        cleaned, dropped = zip(
            *(
                _remove_lines(text, lines) if lines else (text, [])
                for text, lines in pairs
            )
        )
        line_counts = [text.count(b"\n") + 1 if text else 0 for text in texts]
        yield [
            batch["row"],
            pc.if_else(batch["text"].is_valid(), pa.array(cleaned), None),
            line_counts,
            list(dropped),
        ]


def drop_recurring_lines(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Remove lines that match recurring templates from ``text``.

    Adds ``n_lines`` (the original line count) and ``dropped`` (the zero-based number and template of each removed
    line, with ``<*>`` for variable fields), replacing any existing columns with those names.

    Lines are split on line feeds and tokens on ASCII whitespace. A token containing a digit is treated as a variable
    field up front, unless every token in its line contains one. Blank lines are preserved. Identical texts count as
    one document, so exact duplicates alone never cause a line to be removed.

    Returns one row per input row, including duplicates and null ids; empty input gives empty output. Null text stays
    null and, like empty text, has zero lines. Texts and lines are never truncated. Lines within a leaf are processed
    in a deterministic order, so the result doesn't depend on partitioning.
    """
    added_schema = StructType.fromDDL(ADDED_SCHEMA)
    join_key = F.struct(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        F.xxhash64("row.text").alias("text_hash"),
    )
    keyed_docs = nest_columns(docs, added_schema.names).withColumn("key", join_key)
    with ScratchStorage(docs.sparkSession) as scratch:
        lines_to_drop = stored(_find_recurring_lines(keyed_docs, scratch, settings))
    row_without_text = F.col("row").withField("text", F.lit("")).alias("row")
    joined = keyed_docs.join(lines_to_drop, "key", "left").select(
        row_without_text, "row.text", "lines"
    )
    cleaned = map_batches(
        joined,
        _remove_lines_from_batches,
        StructType(
            [joined.schema["row"], *StructType.fromDDL("kept binary"), *added_schema]
        ),
    )
    updated_row = F.col("row").withField("text", F.col("kept").cast("string"))
    return cleaned.withColumn("row", updated_row).select("row.*", *added_schema.names)
