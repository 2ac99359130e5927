"""Test that byte-level BPE matches tiktoken's ids regardless of chunking and decodes to the original bytes."""

from __future__ import annotations

import base64
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from farebox.llm import byte_bpe, plans
from farebox.llm.tasks import get_tokenizer_path
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_docs,
    rows_match,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r'sd,.1a字，é \u0085\x1c 🙂",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def rank_path() -> str:
    return get_tokenizer_path(plans.BYTE_RANKS_FILE)


@pytest.fixture(scope="module")
def codec(rank_path) -> byte_bpe.Codec:
    return byte_bpe.Codec(Path(rank_path).read_bytes())


@pytest.fixture(scope="module")
def whole_ids(rank_path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(rank_path).read_bytes().splitlines())
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
    st.integers(1, 6),
)
def test_chunked_encoding_matches_full_text_encoding(
    codec, whole_ids, text, chunk_chars
):
    assert codec.encode(text.encode(), chunk_chars) == whole_ids(text)


@pytest.mark.parametrize("run", ["a", "the", " ", "\n", "字", "=-", "7"])
def test_encodes_long_run_without_safe_split_point(codec, whole_ids, run):
    text = f"x {run * 20_000}y z"
    assert codec.encode(text.encode(), byte_bpe.PIECE_CHARS) == whole_ids(text)


def test_round_trips_run_too_long_for_tiktoken_splitter(codec):
    text = b"a" + b"\t" * 1_200_000 + b"b"
    assert codec.decode(codec.encode(text, byte_bpe.PIECE_CHARS)) == text


def test_round_trips_edge_case_rows(spark, rank_path, whole_ids):
    docs_df = with_conflicting_columns(create_docs_df(spark, make_edge_case_docs()))
    decoded_df = byte_bpe.decode(byte_bpe.encode(docs_df, rank_path), rank_path)
    expected = [
        (doc_id, whole_ids(text), (text or "").encode(), "extra")
        for doc_id, text in make_edge_case_docs()
    ]
    assert rows_match(
        decoded_df.select("doc_id", "token_ids", "decoded", "row").collect(), expected
    )


def test_decode_preserves_bytes_of_split_multibyte_character(
    spark, rank_path, whole_ids
):
    ids = whole_ids("🙂")
    tokens_df = spark.createDataFrame(
        [(0, ids[:4]), (1, ids[4:]), (2, None)], "part int, token_ids binary"
    )
    parts = [
        row.decoded
        for row in byte_bpe.decode(tokens_df, rank_path).orderBy("part").collect()
    ]
    assert parts[0] + parts[1] == "🙂".encode() and parts[1] and parts[2] == b""


def test_handles_empty_table(spark, rank_path):
    assert byte_bpe.round_trip(create_docs_df(spark, []), rank_path).collect() == []


def test_plan_returns_expected_hashes_for_every_document(
    spark, sample_dir, sample_docs, whole_ids
):
    encoded = [(doc_id, whole_ids(text), text.encode()) for doc_id, text in sample_docs]
    expected = [
        (doc_id, len(ids) // 4, sha256(ids).hexdigest(), sha256(text).hexdigest())
        for doc_id, ids, text in encoded
    ]
    assert rows_match(plans.byte_bpe_round_trip(spark, sample_dir).collect(), expected)
