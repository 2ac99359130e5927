"""Tests that each corpus pipeline stage applies its transformation and leaves clean documents unchanged."""

from __future__ import annotations

import pytest

import corpus_pipeline
from farebox.llm import plans
from farebox.llm.__main__ import main
from farebox.llm.tasks import ScratchStorage
from tests.llm.corpora import (
    mutate_text,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "Sent from my made-up device"
SHARED_PASSAGE = generate_text(500, 60, "de", line_words=99)
CLEAN_DOCS = {
    doc_id: generate_text(doc_id, 200, ("en", "de")[doc_id % 2]) for doc_id in range(20)
}
DIRTY_DOCS = {
    20: "12345 67890",
    21: None,
    **{
        doc_id: f"{generate_text(doc_id, 80)}\n{FOOTER} {doc_id}"
        for doc_id in range(30, 42, 2)
    },
    50: CLEAN_DOCS[0],
    51: mutate_text(CLEAN_DOCS[1], 0, 2),
    61: f"{generate_text(61, 150, 'de')} {SHARED_PASSAGE}",
    63: f"{SHARED_PASSAGE}!{generate_text(63, 150, 'de')}",
}


def documents(spark, docs):
    rows = [
        (
            i,
            text,
            None if i is None else ("en", "de")[i % 2],
            None,
            text and len(text) or None,
        )
        for i, text in docs
    ]
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


@pytest.fixture(scope="module")
def kept_by_stage(spark) -> list[dict]:
    docs_df = documents(spark, {**CLEAN_DOCS, **DIRTY_DOCS}.items())
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = ScratchStorage(spark).store(stage(spark, docs_df, ""))
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs.append(dict(docs_df.select("doc_id", "text").collect()))
    return stage_outputs


def test_each_stage_makes_only_expected_changes(kept_by_stage):
    def exclude_ids(docs: dict, *ids: int) -> dict:
        return {doc_id: text for doc_id, text in docs.items() if doc_id not in ids}

    after_language_id, after_line_dedup, after_near_dedup, after_substring_dedup = (
        kept_by_stage
    )
    assert after_language_id == exclude_ids({**CLEAN_DOCS, **DIRTY_DOCS}, 20, 21)
    assert after_line_dedup == {
        **after_language_id,
        **{doc_id: generate_text(doc_id, 80) for doc_id in range(32, 42, 2)},
    }
    assert after_near_dedup == exclude_ids(after_line_dedup, 50, 51)
    assert after_substring_dedup == {
        **after_near_dedup,
        63: f"!{generate_text(63, 150, 'de')}",
    }


def test_run_packs_cleaned_docs(spark, tmp_path, kept_by_stage):
    documents(spark, {**CLEAN_DOCS, **DIRTY_DOCS}.items()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected_df = corpus_pipeline.pack_sequences(
        spark, documents(spark, kept_by_stage[-1].items()), ""
    )
    assert sorted(corpus_pipeline.run(spark, str(tmp_path)).collect()) == sorted(
        expected_df.collect()
    )


def test_cli_commands_write_sequences_and_plan_output(spark, small_dir, tmp_path):
    corpus_pipeline.main(["--data-dir", small_dir, "--output", f"{tmp_path}/sequences"])
    sequence_lengths = [
        len(row.token_ids) // 4
        for row in spark.read.parquet(f"{tmp_path}/sequences").collect()
    ]
    assert max(sequence_lengths) == 4096 and sum(sequence_lengths) > 0.95 * 4096 * len(
        sequence_lengths
    )
    main(
        [
            "compression_bands",
            "--data-dir",
            small_dir,
            "--output",
            f"{tmp_path}/verdicts",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/verdicts").count()
        == plans.documents(spark, small_dir).count()
    )


@pytest.mark.parametrize(
    ("name", "gone"),
    [
        ("language_id", {9000, 9001, 9002, 9004}),
        ("line_dedup", set()),
        ("jaccard_join", {9008}),
        ("suffix_array_dedup", {9006, 9008}),
        ("best_fit_packing", set()),
    ],
)
def test_each_stage_handles_edge_case_docs_and_empty_input(spark, name, gone):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs_df = (
        documents(spark, make_edge_case_docs())
        .replace("en", None, "lang")
        .replace("de", "en", "lang")
    )
    result_df = stage(spark, with_conflicting_columns(docs_df), "")
    assert {row.doc_id for row in result_df.collect()} == {
        doc_id for doc_id, _ in make_edge_case_docs()
    } - gone
    assert stage(spark, documents(spark, []), "").collect() == []
