"""Build a training mixture from raw documents in five stages, materializing each result."""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm.decontamination import remove_overlaps
from skyledger.llm.language_id import filter_by_language, train_language_id
from skyledger.llm.mixing import mix_sources
from skyledger.llm.near_duplicates import drop_near_duplicates
from skyledger.llm.quality import filter_by_quality, train_quality_rules
from skyledger.llm.tables import LANGUAGE_ID_FOLD, QUALITY_FOLD, read_text_table
from skyledger.session import build_session
from skyledger.sources.exports import write_parquet
from skyledger.workspace import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no trained language."""
    return filter_by_language(
        docs, train_language_id(LANGUAGE_ID_FOLD.training_rows(docs))
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail quality rules trained on `labels`. Without labels, keep all."""
    labels = QUALITY_FOLD.training_rows(read_text_table(spark, sf_dir, "labels"))
    return filter_by_quality(docs, train_quality_rules(docs, labels))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in the `benchmark` table and drop mostly contaminated documents."""
    return remove_overlaps(docs, read_text_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the sources to fill the token budget; sort by `position` for the training order."""
    return mix_sources(docs)


STAGES = [
    ("language_id", filter_languages),
    ("quality_classifier", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table, materializing each as Parquet on shared storage.

    Every stage preserves extra columns and returns an empty result for empty input.
    """
    docs = read_text_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="folder for the mixture, as Parquet in training order"
    )
    args = parser.parse_args()
    mixture = run(build_session(), args.tables)
    write_parquet(mixture.orderBy("position"), args.output, mode="overwrite")


if __name__ == "__main__":
    main()
