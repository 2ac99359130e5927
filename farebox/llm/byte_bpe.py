"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Token ids are stored as one binary value per document, four little-endian bytes each, which is the format that
training jobs memory-map. All three operators run row by row without a shuffle: each input row produces one output
row regardless of its other columns, and empty input produces empty output. Added columns overwrite existing columns
of the same name.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import regex
import tiktoken
from pyspark.sql import DataFrame

from farebox.llm.arrays import TextBuffer
from farebox.llm.tasks import Columns, add_computed_columns

# The pre-tokenization pattern that the rank files were trained with; merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Positions where a SPLIT_PATTERN match ends regardless of context: before whitespace that follows a word, and before
# punctuation that follows a letter or digit.
SAFE_SPLIT_PATTERN = regex.compile(
    r"(?<=\S)[ \t\r\n]|(?<=[0-9A-Za-z一-龥])[,.;:!?/，。]"
)
PIECE_CHARS = 8192
ID_TYPE = "<u4"


def split_at_safe_boundaries(text: str, min_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``min_chars`` characters, preserving its tokenization."""
    start = 0
    while boundary := SAFE_SPLIT_PATTERN.search(text, start + min_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class Codec:
    """A tiktoken encoding without special tokens, built from the contents of a rank file."""

    def __init__(self, rank_file: bytes):
        lines = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = self._with_pattern(SPLIT_PATTERN)

    def encode(self, text: bytes, piece_chars: int) -> bytes:
        pieces = split_at_safe_boundaries(text.decode(errors="replace"), piece_chars)
        return b"".join(
            np.array(self._ids(piece, 2 * piece_chars), ID_TYPE).tobytes()
            for piece in pieces
        )

    def decode(self, token_ids: bytes) -> bytes:
        return self._encoding.decode_bytes(np.frombuffer(token_ids, ID_TYPE).tolist())

    def _ids(self, piece: str, max_chars: int) -> list[int]:
        """Encode one piece. Oversized pieces are pre-tokenized here because they could overflow tiktoken's splitter."""
        if len(piece) <= max_chars:
            return self._encoding.encode_ordinary(piece)
        matches = regex.findall(SPLIT_PATTERN, piece)
        return list(
            chain.from_iterable(map(self._without_splitting.encode_ordinary, matches))
        )

    @cached_property
    def _without_splitting(self) -> tiktoken.Encoding:
        return self._with_pattern(r"(?s).+")

    def _with_pattern(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )


@lru_cache(maxsize=2)
def _get_codec(rank_file: bytes) -> Codec:
    return Codec(rank_file)


def _with_codec(
    df: DataFrame,
    rank_path: str,
    compute: Callable[[Codec, TextBuffer], Columns],
    extra_schema: str,
    input_column: str,
) -> DataFrame:
    broadcast_ranks = df.sparkSession.sparkContext.broadcast(
        Path(rank_path).read_bytes()
    )
    return add_computed_columns(
        df,
        lambda values: compute(_get_codec(broadcast_ranks.value), values),
        extra_schema,
        input_column,
    )


def encode(
    docs: DataFrame, rank_path: str, piece_chars: int = PIECE_CHARS
) -> DataFrame:
    """Add a ``token_ids`` column that encodes the full ``text``.

    Null or empty text produces no ids, and special token strings are treated as ordinary text. Invalid UTF-8 is
    replaced with U+FFFD. Long texts are encoded in pieces of about ``piece_chars``, which does not affect the result.
    """

    def encode_batch(codec: Codec, texts: TextBuffer) -> Columns:
        return [[codec.encode(text, piece_chars) for text in texts]]

    return _with_codec(docs, rank_path, encode_batch, "token_ids binary", "text")


def decode(df: DataFrame, rank_path: str) -> DataFrame:
    """Decode ``token_ids`` to raw bytes in ``decoded``. Output may end mid-character; null ids yield empty bytes."""

    def decode_batch(codec: Codec, token_ids: TextBuffer) -> Columns:
        return [list(map(codec.decode, token_ids))]

    return _with_codec(df, rank_path, decode_batch, "decoded binary", "token_ids")


def round_trip(
    docs: DataFrame, rank_path: str, piece_chars: int = PIECE_CHARS
) -> DataFrame:
    """Apply ``encode`` followed by ``decode`` in a single pass over the texts."""

    def round_trip_batch(codec: Codec, texts: TextBuffer) -> Columns:
        token_ids = [codec.encode(text, piece_chars) for text in texts]
        return [token_ids, list(map(codec.decode, token_ids))]

    return _with_codec(
        docs, rank_path, round_trip_batch, "token_ids binary, decoded binary", "text"
    )
