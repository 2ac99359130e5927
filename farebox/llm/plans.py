"""Predefined pipelines that run the corpus operators on a data directory's ``documents`` or ``embeddings`` table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import (
    byte_bpe,
    compression,
    hash_forest,
    jaccard_join,
    languages,
    line_templates,
    log_bilinear,
    packing,
    sharding,
    suffix_dedup,
)
from farebox.llm.tasks import get_tokenizer_path
from farebox.workspace import Workspace

BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1
NUM_SHARDS = 24
ID_BYTES = 8
QUERY_SAMPLE_INTERVAL = 50


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents(spark, data_dir).select("doc_id", "text")


def _is_held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold excluded from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(2)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    return byte_bpe.round_trip(
        _read_texts(spark, data_dir), get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    ).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def compression_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, compression ratios and filter result, using corpus-calibrated bands."""
    docs = _read_texts(spark, data_dir)
    return compression.evaluate_quality(docs, compression.calibrate(docs)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *("reason", "ratio", "ratio_floor", "ratio_ceiling"),
        *("n_chunks", "n_repetitive_chunks", "n_incompressible_chunks"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return removal counts and a digest of the remainder."""
    return suffix_dedup.remove_duplicate_substrings(
        _read_texts(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def hash_forest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbors of every 50th vector."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return hash_forest.find_nearest_neighbors(
        vectors, vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0), k=5
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as 24 shuffled shards of equal row counts and return a manifest of the written rows."""
    sharded_df = sharding.write_shards(
        documents(spark, data_dir),
        Workspace(spark, "shards").path("shards"),
        NUM_SHARDS,
    )
    content = F.coalesce("text", F.lit(""))
    return sharded_df.select(
        "doc_id",
        (F.octet_length(content).cast("long") + ID_BYTES).alias("size"),
        F.crc32(content).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return each piece's position in the 4096-token sequences, its token id checksum and, optionally, the ids."""
    pieces = packing.tokenize_and_split(
        docs,
        get_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_ID,
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("token_ids"))
    return packing.pack(
        pieces if with_ids else pieces.drop("token_ids"), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the corpus into the fewest 4096-token sequences the planner finds and return each piece's position."""
    return pack_documents(documents(spark, data_dir), tokenizer_dir)


def recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines whose template occurs in at least five distinct texts; return the cleaned text and dropped lines."""
    cleaned_df = line_templates.drop_recurring_lines(_read_texts(spark, data_dir))
    return cleaned_df.select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        "text",
        "dropped",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components linked by Jaccard similarity >= 0.75 on five-word shingles."""
    return jaccard_join.find_near_duplicate_groups(documents(spark, data_dir)).drop(
        "digest"
    )


def log_bilinear_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under a language model trained on 6/7 of the corpus."""
    scores_df = log_bilinear.score(documents(spark, data_dir), ~_is_held_out(7))
    return scores_df.withColumn("trained", ~F.col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained on the labels of 3/4 of the corpus."""
    model = languages.train(documents(spark, data_dir).filter(~_is_held_out(4)))
    predictions_df = languages.identify(_read_texts(spark, data_dir), model)
    return predictions_df.select(
        "doc_id", _is_held_out(4).alias("held_out"), "lang_pred", "score", "languages"
    )


PLANS = (
    byte_bpe_round_trip,
    compression_bands,
    language_mixtures,
    recurring_lines,
    near_duplicates,
    repeated_substrings,
    log_bilinear_scores,
    hash_forest_neighbours,
    packed_sequences,
    shuffled_shards,
)
