"""Test that languages and their proportions are identified from the text alone."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from farebox.llm import languages, plans
from tests.llm.corpora import (
    SYLLABLES,
    create_docs_df,
    make_edge_case_docs,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark) -> languages.LanguageModel:
    rows = [
        (generate_text(seed, 400, lang), lang)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    return languages.train(
        spark.createDataFrame(
            [*rows, (None, "fr"), ("", "fr"), (generate_text(0, 9), None)],
            LABELLED_SCHEMA,
        )
    )


def identify_languages(spark, model, *texts: str) -> list:
    return (
        languages.identify(create_docs_df(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )


def test_training_skips_languages_without_text(model):
    assert model.languages == ("de", "en", "es")


def test_detects_single_language_in_monolingual_text(spark, model):
    texts = {
        (lang, num_words): generate_text(99, num_words, lang)
        for lang in SYLLABLES
        for num_words in (4, 3000)
    }
    for (lang, _), row in zip(texts, identify_languages(spark, model, *texts.values())):
        assert (row.lang_pred, row.score, len(row.languages)) == (lang, 1.0, 1)


def test_estimates_language_proportions_in_multilingual_text(spark, model):
    parts = {
        "en": generate_text(99, 150, "en"),
        "es": generate_text(99, 350, "es"),
        "de": generate_text(99, 500, "de"),
    }
    [row] = identify_languages(spark, model, " ".join(parts.values()))
    expected = {
        lang: len(part.encode()) / len(row.text.encode())
        for lang, part in parts.items()
    }
    assert row.lang_pred == "de" and dict(row.languages) == pytest.approx(
        expected, abs=0.02
    )


def test_single_loanword_does_not_add_language(spark, model):
    [row] = identify_languages(
        spark, model, f"{generate_text(98, 200)} scheinung {generate_text(99, 200)}"
    )
    assert dict(row.languages) == {"en": 1.0}


def test_unseen_script_scores_low_and_is_filtered_out(spark, model):
    texts = ["это выдуманный текст " * 20, generate_text(99, 60), "12 34", None]
    unseen_script_row = identify_languages(spark, model, *texts)[0]
    assert (
        unseen_script_row.lang_pred in model.languages and unseen_script_row.score < 0.1
    )
    filtered_df = languages.filter_identified(
        create_docs_df(spark, list(enumerate(texts))), model
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_handles_edge_case_rows(spark, model):
    rows = languages.identify(
        with_conflicting_columns(create_docs_df(spark, make_edge_case_docs())), model
    ).collect()
    assert len(rows) == len(make_edge_case_docs())
    for row in rows:
        assert (row.lang_pred != "und") == any(map(str.isalpha, row.text or ""))
        assert 0 <= row.score <= 1 and row.row == "extra"


def test_breaks_ties_alphabetically(spark):
    tied_model = languages.train(
        spark.createDataFrame(
            [(generate_text(1, 200), "b"), (generate_text(1, 200), "a")],
            LABELLED_SCHEMA,
        )
    )
    assert (
        identify_languages(spark, tied_model, generate_text(2, 50))[0].lang_pred == "a"
    )


def test_handles_empty_tables(spark, model):
    assert identify_languages(spark, model) == []
    [row] = identify_languages(
        spark, languages.train(spark.createDataFrame([], LABELLED_SCHEMA)), "words"
    )
    assert (row.lang_pred, row.score, row.languages) == ("und", 0.0, [])


def test_training_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="different values"):
        languages.train(
            spark.range(300).selectExpr("'a' AS text", "string(id) AS lang")
        )


def test_plan_is_accurate_on_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs_df = plans.documents(spark, sample_dir)
    true_labels = dict(docs_df.select("doc_id", "lang").collect())
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    masked_label = F.when(F.col("doc_id").isin(held_out_ids), "wrong").otherwise(
        F.col("lang")
    )
    docs_df.withColumn("lang", masked_label).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = plans.language_mixtures(spark, str(tmp_path)).filter("held_out").collect()
    assert {row.doc_id for row in rows} == held_out_ids
    assert sum(row.lang_pred == true_labels[row.doc_id] for row in rows) > 0.98 * len(
        rows
    )
