"""Text table schemas and the train/test splits used by the models."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


class Fold(NamedTuple):
    """Holds out rows where the CRC-32 of `doc_id` as a string, modulo `modulus`, is `remainder`."""

    modulus: int
    remainder: int

    def held_out(self) -> Column:
        """Return a boolean column marking held-out rows. False for a null id."""
        checksum = crc32(col("doc_id").cast("string"))
        return (checksum % self.modulus).eqNullSafe(self.remainder).alias("held_out")

    def training_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(~self.held_out())


LANGUAGE_MODEL_FOLD = Fold(7, 2)
LANGUAGE_ID_FOLD = Fold(3, 1)
QUALITY_FOLD = Fold(5, 0)


def read_text_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<table>.parquet`, which is expected to have at least the columns in `TABLE_SCHEMAS`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
