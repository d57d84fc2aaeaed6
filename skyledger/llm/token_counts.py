"""Token counting with a digest-keyed cache, so each text is encoded only once per tokenizer."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
)

from skyledger.llm.batches import iter_slices
from skyledger.llm.vocabulary import Vocabulary
from skyledger.operators.joins import join_lookup, join_null_safe
from skyledger.sources.storage import Storage
from skyledger.workspace import materialize

_CACHE_SCHEMA = "digest binary, n_tokens bigint"
# Larger slices have a higher share of duplicate words, which only need to be encoded once.
_SLICE_BYTES = 1 << 23


def count_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    cache_dir: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for every row of `docs` (`doc_id`, `text`).

    The cache maps the SHA-256 of a normalised text to its token count, with one directory per
    tokenizer version. Only distinct cache misses are encoded, and their counts are appended to the
    cache. Normalisation replaces null with an empty string and then applies `normalise`; both
    counts refer to the normalised text. The texts are shuffled once, by id, unless there are few
    enough cache misses for a broadcast join.

    Rows with null or duplicate ids are preserved and other columns are ignored. Empty input
    produces an empty result.
    """
    spark = docs.sparkSession
    storage = Storage(spark)
    cache_path = storage.make_folder(f"{cache_dir}/{vocabulary.version_digest()}")

    def read_cache() -> DataFrame:
        return spark.read.schema(_CACHE_SCHEMA).parquet(
            cache_path, recursiveFileLookup=True
        )

    texts = docs.select("doc_id", normalise(coalesce("text", lit(""))).alias("text"))
    texts = texts.withColumn("digest", unhex(sha2("text", 256)))
    n_bytes = octet_length("text").cast("bigint")
    digests = materialize(texts.select("doc_id", "digest", n_bytes.alias("n_bytes")))
    min_doc_id = F.min("doc_id").alias("doc_id")
    row_count = count("*").alias("key_rows")
    unique_digests = materialize(digests.groupBy("digest").agg(min_doc_id, row_count))

    cache_misses = materialize(
        unique_digests.drop("key_rows").join(read_cache(), "digest", "left_anti")
    )
    if not cache_misses.isEmpty():
        uncached_texts = join_null_safe(
            texts, cache_misses, ["doc_id", "digest"]
        ).select("digest", "text")
        # Jobs sharing the cache write to separate subdirectories and may add duplicate entries.
        _compute_cache_entries(uncached_texts, vocabulary).write.parquet(
            f"{cache_path}/{uuid.uuid4().hex}"
        )

    counts = unique_digests.drop("doc_id").join(read_cache(), "digest").distinct()
    return join_lookup(digests, counts, "digest", "doc_id").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def _compute_cache_entries(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Compute cache entries from `digest` and `text`, deduplicating by digest within each task."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, seen = None, set()
        for batch in batches:
            counter = counter or vocabulary.counter()
            for row_slice in iter_slices(batch["text"], size=_SLICE_BYTES):
                pairs = zip(
                    batch["digest"][row_slice].to_pylist(),
                    batch["text"][row_slice].to_pylist(),
                )
                if unseen := {
                    digest: text for digest, text in pairs if digest not in seen
                }:
                    seen.update(unseen)
                    yield pa.record_batch(
                        {
                            "digest": list(unseen),
                            "n_tokens": counter([*unseen.values()]),
                        }
                    )

    return texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        encode_partition, _CACHE_SCHEMA
    )
