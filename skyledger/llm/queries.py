"""Queries that apply the text operators to full tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, lit, sha2, size

from skyledger.llm.capture_index import index_captures
from skyledger.llm.decontamination import find_overlaps
from skyledger.llm.language_id import identify_language, train_language_id
from skyledger.llm.language_model import score_texts, train_language_model
from skyledger.llm.mixing import mix_sources
from skyledger.llm.near_duplicates import group_near_duplicates
from skyledger.llm.quality import score_quality, train_quality_rules
from skyledger.llm.tables import (
    LANGUAGE_ID_FOLD,
    LANGUAGE_MODEL_FOLD,
    QUALITY_FOLD,
    read_text_table,
)
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.vocabulary import Vocabulary
from skyledger.llm.warc import read_warc, write_warc
from skyledger.workspace import new_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources with the default config, returning a row each time a document is sampled."""
    return mix_sources(read_text_table(spark, data_dir, "documents"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    cache_dir: str | None = None,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 512-token context length.

    `tokenizer_dir` defaults to `$TOKENIZER_DIR`. Without a `cache_dir`, the cache starts empty.
    """
    vocabulary_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = count_tokens(
        read_text_table(spark, data_dir, "documents"),
        Vocabulary.from_file(os.path.join(vocabulary_dir, VOCABULARY_FILE)),
        cache_dir or new_folder(spark, "token-cache"),
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out 1/7 of the documents from training."""
    docs = read_text_table(spark, data_dir, "documents")
    model = train_language_model(LANGUAGE_MODEL_FOLD.training_rows(docs))
    return score_texts(docs, model).select(
        "doc_id",
        LANGUAGE_MODEL_FOLD.held_out(),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a 0.75 similarity threshold."""
    return group_near_duplicates(read_text_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 1/3 of the documents from training."""
    docs = read_text_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, train_language_id(LANGUAGE_ID_FOLD.training_rows(docs))
    )
    return predictions.select(
        "doc_id", LANGUAGE_ID_FOLD.held_out(), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 1/5 of the labels from training."""
    docs = read_text_table(spark, data_dir, "documents")
    labels = QUALITY_FOLD.training_rows(read_text_table(spark, data_dir, "labels"))
    scored_docs = score_quality(docs, train_quality_rules(docs, labels))
    return scored_docs.select("doc_id", QUALITY_FOLD.held_out(), "score", "predicted")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs = read_text_table(spark, data_dir, "documents")
    return find_overlaps(docs, read_text_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, then read them back and index them by URL and timestamp."""
    warc_dir = new_folder(spark, "warc")
    write_warc(read_text_table(spark, data_dir, "pages"), warc_dir)
    index = index_captures(read_warc(spark, warc_dir, payloads=False))
    record_cols = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*record_cols, "url_key", "timestamp")
