"""Pair each document with its successor without using an unpartitioned window."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    lead,
    lit,
    lpad,
    pmod,
    sequence,
    xxhash64,
)

from skyledger.llm.batches import map_texts, struct_array
from skyledger.operators.joins import unique_column_name
from skyledger.workspace import materialize

_BLOCKS_PER_PARTITION = 32


def with_next_text(docs: DataFrame, n_blocks: int | None = None) -> DataFrame:
    """Add `next_text`: the next row's `text` by descending `doc_id`, wrapping around at the end.

    Rows are range-partitioned into blocks using about `n_blocks` sampled boundaries, by default 32
    per shuffle partition. Each boundary row is also copied to the end of the previous block, so
    the texts are shuffled only once.

    Null ids sort last, and ties are broken by a hash of the text. A single row is its own
    successor. Other columns are preserved, and an existing `next_text` column is replaced.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    descending_id = col("doc_id").cast("bigint").bitwiseXOR(lit(2**63 - 1))
    id_hex = coalesce(lpad(F.hex(descending_id), 16, "0"), lit("null"))
    sort_key = concat(id_hex, F.hex(xxhash64("text")))

    keys = materialize(docs.select(sort_key.alias("key")))
    n_rows, min_key = keys.agg(count("*"), F.min("key")).first()
    sample_interval = n_rows // (n_blocks or _BLOCKS_PER_PARTITION * n_partitions) + 1
    sampled_keys = (
        keys.filter(pmod(xxhash64("key"), sample_interval) == 0)
        .distinct()
        .toArrow()["key"]
    )
    boundaries = np.unique(np.array([min_key or "", *sampled_keys.to_pylist()], "S32"))

    def assign_blocks(key_batch: pa.Array) -> pa.StructArray:
        values = np.array(key_batch.to_pylist(), "S32")
        block_ids = np.searchsorted(boundaries, values, side="right") - 1
        return struct_array(
            key=key_batch, home=block_ids, leads=boundaries[block_ids] == values
        )

    assignment_col, is_copy_col, block_col = (
        unique_column_name(docs, prefix) for prefix in ("placed", "visits", "block")
    )
    block_window = Window.partitionBy(block_col).orderBy(
        is_copy_col, col(assignment_col)["key"]
    )
    assignment = map_texts(
        assign_blocks, "key string, home bigint, leads boolean", sort_key
    )
    return (
        docs.withColumn(assignment_col, assignment)
        .withColumn(
            is_copy_col,
            explode(sequence(lit(0), col(assignment_col)["leads"].cast("int"))),
        )
        .withColumn(
            block_col,
            pmod(col(assignment_col)["home"] - col(is_copy_col), len(boundaries)),
        )
        .withColumn("next_text", lead("text").over(block_window))
        .filter(col(is_copy_col) == 0)
        .drop(assignment_col, is_copy_col, block_col)
    )
