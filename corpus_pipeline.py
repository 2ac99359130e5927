"""Five-stage pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last preserve the
document schema and keep ``n_chars`` in sync with the text. Documents that a stage leaves blank are dropped.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    jaccard_join,
    languages,
    line_templates,
    packing,
    plans,
    suffix_dedup,
)
from farebox.llm.tasks import ScratchStorage, stored
from farebox.session import build_session


def _select_document_columns(df: DataFrame) -> DataFrame:
    return df.select("doc_id", "text", "lang", "source", "n_chars")


def _apply_text_updates(
    df: DataFrame, is_changed: Column, new_text: Column
) -> DataFrame:
    """Update ``text`` and ``n_chars`` on changed rows, dropping any that become blank. Other rows pass through."""
    updates = {
        "text": F.when(is_changed, new_text).otherwise(F.col("text")),
        "n_chars": F.when(is_changed, F.length(new_text)).otherwise(F.col("n_chars")),
    }
    return _select_document_columns(
        df.filter(~is_changed | new_text.rlike(r"\S")).withColumns(updates)
    )


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are at least half in the corpus's labelled languages, and fill in missing labels.

    Documents with null text or no letters are dropped. If the corpus has no labels, the result is empty.
    """
    identified_df = languages.filter_identified(docs, languages.train(docs))
    return _select_document_columns(
        identified_df.withColumn("lang", F.coalesce("lang", "lang_pred"))
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines matching a recurring template from all but the first document that contains it.

    Null and empty texts pass through unchanged.
    """
    cleaned_df = line_templates.drop_recurring_lines(
        docs, line_templates.Settings(keep_first=True)
    )
    return _apply_text_updates(cleaned_df, F.size("dropped") > 0, F.col("text"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` in each group.

    Identical rows are kept once. Texts with no words pass through unchanged.
    """
    return jaccard_join.drop_near_duplicates(_select_document_columns(docs))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 50-byte substring that also occurs in a document with a lower ``doc_id``.

    Removal respects character boundaries. Null and empty texts pass through unchanged.
    """
    deduplicated_df = suffix_dedup.remove_duplicate_substrings(
        docs, whole_characters=True
    )
    return _apply_text_updates(
        deduplicated_df, F.col("n_removed") > 0, F.col("kept").cast("string")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a packed sequence.

    A null or empty text yields only the end-of-document token.
    """
    return plans.pack_documents(docs, with_ids=True)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = plans.documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with ScratchStorage(spark) as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Clean a data folder's documents and pack them into training sequences."
    )
    parser.add_argument("--data-dir", required=True)
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences, as Parquet"
    )
    args = parser.parse_args(argv)
    packing.assemble_sequences(
        run(build_session("farebox corpus pipeline"), args.data_dir)
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
