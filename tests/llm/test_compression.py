"""Test that the compression filter matches reference metrics, keeps prose and rejects outlier compression ratios."""

from __future__ import annotations

import base64
import random
import re
import string
from collections import Counter

import pytest

from farebox.llm import compression, plans
from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    rows_match,
    with_conflicting_columns,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_base_metrics(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def random_words(count: int) -> str:
    """Generate synthetic text of random Base64 words."""
    rng = random.Random(count)
    return " ".join(base64.b64encode(rng.randbytes(30)).decode() for _ in range(count))


def numbered_words(count: int) -> str:
    """Generate highly compressible text with no repeated word n-grams."""
    return " ".join(f"{'la' * 20}{number}" for number in range(count))


def test_edge_case_metrics_match_reference(spark):
    docs = [
        *make_edge_case_docs(),
        (1, "a b c\na b c\n \n \na b c\r\n#<x>"),
        (2, "b c a b"),
        (3, "c a b"),
        (4, "x x x x"),
    ]
    quality_df = compression.evaluate_quality(
        with_conflicting_columns(create_docs_df(spark, docs))
    )
    assert rows_match(
        quality_df.select(*BASE_COLUMNS).collect(),
        [(doc_id, *compute_base_metrics(text)) for doc_id, text in docs],
    )
    assert quality_df.filter(
        "base_failed AND kept OR kept IS NULL OR row != 'extra'"
    ).isEmpty()


def test_each_rule_reports_its_rejection_reason(spark):
    text_by_reason = {
        None: generate_text(1, 600),
        "too_short": generate_text(2, 49),
        "repeated_words": " ".join([generate_text(3, 40)] * 3),
        "repetitive": numbered_words(100),
        "incompressible": random_words(100),
        "odd_chunks": f"{numbered_words(100)} {random_words(100)}",
    }
    rows = (
        compression.evaluate_quality(
            create_docs_df(spark, list(enumerate(text_by_reason.values())))
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.reason, row.kept) for row in rows] == [
        (reason, reason is None) for reason in text_by_reason
    ]


def test_ratio_bounds_are_inclusive(spark):
    docs_df = create_docs_df(spark, [(1, generate_text(1, 80))])
    bound = ((1, compression.evaluate_quality(docs_df).first().ratio),)
    assert (
        compression.evaluate_quality(
            docs_df, compression.CompressionBands(bound, bound)
        )
        .first()
        .kept
    )


def test_calibration_raises_lower_bounds_only_for_lengths_with_enough_samples(spark):
    docs_df = create_docs_df(
        spark,
        [
            *((doc_id, generate_text(doc_id, 400)[:2100]) for doc_id in range(40)),
            (99, generate_text(0, 4000)),
        ],
    )
    default_floors, calibrated_floors = (
        dict(
            compression.evaluate_quality(docs_df, bands)
            .filter("kept")
            .select("doc_id", "ratio_floor")
            .collect()
        )
        for bands in (compression.CompressionBands(), compression.calibrate(docs_df))
    )
    assert (
        len(calibrated_floors) == 41
        and calibrated_floors[0] > default_floors[0]
        and calibrated_floors[99] == default_floors[99]
    )


@pytest.mark.parametrize("alphabet", [string.ascii_lowercase, "0123456789abcdef"])
def test_calibrated_upper_bounds_reject_random_text_at_document_and_chunk_level(
    spark, alphabet
):
    # Synthetic text made of random characters.
    rng = random.Random(0)
    random_text = " ".join("".join(rng.choices(alphabet, k=9)) for _ in range(420))
    texts = [
        random_text,
        f"{random_text} {generate_text(99, 800)}",
        *(generate_text(seed, 800)[:4200] for seed in range(40)),
    ]
    docs_df = create_docs_df(spark, list(enumerate(texts)))
    rows = (
        compression.evaluate_quality(docs_df, compression.calibrate(docs_df))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.reason for row in rows] == [
        "incompressible",
        "odd_chunks",
        *[None] * 40,
    ]


def test_handles_empty_table(spark):
    docs_df = create_docs_df(spark, [])
    assert (
        compression.evaluate_quality(docs_df, compression.calibrate(docs_df)).collect()
        == []
    )


def test_plan_matches_reference_metrics_and_quality_labels(
    spark, sample_dir, sample_docs
):
    quality_df = plans.compression_bands(spark, sample_dir)
    assert rows_match(
        quality_df.select(*BASE_COLUMNS).collect(),
        [(doc_id, *compute_base_metrics(text)) for doc_id, text in sample_docs],
    )
    labelled_df = quality_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < pass_rates[1]
