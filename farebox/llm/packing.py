"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Only the histogram of piece lengths is collected to the driver. The bin-packing plan built from it maps the pieces of
each length to slots, and is applied with a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from farebox.llm.arrays import (
    TextBuffer,
    WordSpans,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from farebox.llm.configuration_lp import Configuration, plan_bins
from farebox.llm.spreading import add_salted_rank, salt_duplicates
from farebox.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    nest_columns,
    slice_batches,
    stored,
)

ID_TYPE = "<u4"
CACHE_BYTES = 32 << 20
WORDS_PER_CALL = 500
SLICE_BYTES = 2 << 20
# Above this many duplicates of one (doc_id, piece), e.g. from null ids, the pieces are salted to avoid skew.
EQUAL_PIECES = 4096
SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


class Encoder:
    """Tokenizer wrapper that caches token ids per distinct word when the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known_words = self._known_ids = pa.array([], pa.binary())
        probe = " It's  one\ttest,\r\n\x0b\x0cof 12 34 . . words "
        self._by_word = self._ids(probe) == [
            token for word in probe.split() for token in self._ids(word)
        ]

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._by_word:
            ids = [self._ids(text.decode(errors="replace")) for text in texts]
            return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
                np.array(list(map(len, ids)))
            )
        words = WordSpans(texts)
        # Hashing the slice's few words and probing with the much larger cache is cheaper than the reverse.
        matches = pc.index_in(self._known_words, value_set=words.distinct)
        cache_indices = np.full(len(words.distinct), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        new_words = words.distinct.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )

        batches = (
            new_words[start : start + WORDS_PER_CALL]
            for start in range(0, len(new_words), WORDS_PER_CALL)
        )
        encoded = pa.concat_arrays([self._known_ids, *map(self._encode_words, batches)])
        if self._known_words.nbytes + self._known_ids.nbytes < CACHE_BYTES:
            self._known_words, self._known_ids = (
                pa.concat_arrays([self._known_words, new_words]),
                encoded,
            )
        ids, word_offsets = unpack_binary(
            encoded.take(cache_indices).take(words.ids), ID_TYPE
        )
        return ids, word_offsets[words.offsets]

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.Array:
        decoded_words = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            decoded_words, is_pretokenized=True, add_special_tokens=False
        )
        return pack_binary(
            np.array(encoding.ids, ID_TYPE),
            np.searchsorted(encoding.word_ids, np.arange(len(words) + 1)),
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the ids into pieces every ``capacity`` tokens.

    Returns ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``token_ids`` (packed little-endian uint32);
    other columns are dropped. A null or empty text yields one piece containing only the end id. Duplicate rows yield
    duplicate pieces, null ids are preserved, and empty input yields no pieces.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_partition(batches: Batches) -> Iterator[Columns]:
        for batch, texts in slice_batches(batches, "text", size=SLICE_BYTES):
            ids, offsets = _get_encoder(tokenizer_json.value).encode(texts)
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            piece_counts = -(-token_counts // capacity)
            doc_idx = np.repeat(np.arange(len(texts)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            lengths = np.minimum(token_counts[doc_idx] - piece_idx * capacity, capacity)
            yield [
                batch["doc_id"].take(doc_idx),
                piece_idx,
                piece_idx * capacity,
                lengths,
                pack_binary(ids, lengths_to_offsets(lengths)),
            ]

    schema = "doc_id long, piece int, start long, length long, token_ids binary"
    return map_batches(docs.select("doc_id", "text"), tokenize_partition, schema)


def _length_histogram(pieces: DataFrame, capacity: int) -> np.ndarray:
    length_col = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy(length_col).count().collect():
        counts[length] = count
    if counts[0]:
        raise ValueError(f"{counts[0]} pieces have no length between 1 and {capacity}")
    return counts


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Build one row per configuration and piece length, with its rank range and its first sequence and offset."""
    slots = []
    next_rank = Counter()
    next_sequence_id = 0
    for configuration, num_bins in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in Counter(configuration).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + num_bins * copies,
                    copies,
                    next_sequence_id,
                    offset,
                )
            )
            next_rank[length] += num_bins * copies
            offset += length * copies
        next_sequence_id += num_bins
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(SLOT_COLUMNS)).T),
        names=SLOT_COLUMNS,
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Every row gets a unique slot, including duplicates and null ids; ties on length are broken by a hash of the id.
    Existing ``sequence_id`` and ``offset`` columns are replaced and all others pass through. Empty input yields empty
    output. Raises ValueError if a length is null or outside 1 to ``capacity``. Sequences are numbered by
    configuration, so shuffle them before training. The plan is safe to broadcast because each length starts a fixed
    number of configurations, regardless of corpus size.
    """
    key_cols = {
        "length": F.col("row.length"),
        "hash": F.xxhash64("row.doc_id", "row.piece", "row.length"),
    }
    keyed_df = stored(
        nest_columns(pieces, ["sequence_id", "offset"]).withColumns(key_cols)
    )
    slots_df = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_bins(_length_histogram(keyed_df, capacity)))
    )
    in_slot = (F.col("length") == F.col("slot_length")) & F.col("rank").between(
        slots_df.first_rank, slots_df.end_rank - 1
    )
    salted_df = salt_duplicates(
        keyed_df, keyed_df.withColumn("size", F.lit(1)), EQUAL_PIECES
    )
    return (
        add_salted_rank(salted_df, "length", "hash")
        .join(F.broadcast(slots_df), in_slot)
        .select(
            "row.*",
            F.expr("first_sequence + (rank - first_rank) div copies").alias(
                "sequence_id"
            ),
            F.expr("first_offset + (rank - first_rank) % copies * length").alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: ``token_ids``, plus per-piece ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
