"""Temperature sampling: sample a token budget while flattening the source distribution.

A source's weight is its token share raised to an exponent, then normalised. Exponent 1 preserves
the shares and 0 makes them uniform. Each source's documents are hashed into blocks, which are read
in a different permutation every epoch until the source's share of the budget is exhausted.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from skyledger.llm.words import word_count
from skyledger.operators.joins import explode_range, join_lookup, unique_column_name
from skyledger.workspace import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for source mixing.

    The exponent is lowered from 1 until the entropy of the weights reaches `target_entropy`, as a
    fraction of the uniform entropy, or until a source would be repeated over `max_epochs` times.
    The budget is `budget_tokens` if set, otherwise `budget_share` of the corpus.
    """

    target_entropy: float = 0.98
    max_epochs: float = 4.0
    budget_share: float = 0.8
    budget_tokens: int | None = None
    blocks: int = 4096
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("The target entropy is a share between 0 and 1.")
        if self.blocks < 1 or self.blocks.bit_count() != 1:
            raise ValueError("The number of blocks must be a power of two.")
        if self.budget(1) < 0:
            raise ValueError("The budget cannot be negative.")

    def budget(self, corpus_tokens: float) -> float:
        """Return the number of tokens to sample, capped at `max_epochs` times the corpus size."""
        default_tokens = corpus_tokens * self.budget_share
        requested_tokens = (
            default_tokens if self.budget_tokens is None else self.budget_tokens
        )
        return min(requested_tokens, corpus_tokens * self.max_epochs)


def solve_exponent(
    sizes: np.ndarray, counts: np.ndarray, config: MixtureConfig
) -> float:
    """Solve for the sampling exponent, given `counts[i]` sources of `sizes[i]` tokens each."""
    if len(sizes) < 2:
        return 1.0
    budget = config.budget(sizes @ counts)
    uniform_entropy = math.log(counts.sum())

    def compute_weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (sizes**exponent @ counts)

    def is_below_target_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return (
            -(weights * np.log(weights)) @ counts
            < config.target_entropy * uniform_entropy
        )

    def is_within_max_epochs(exponent: float) -> bool:
        return (budget * compute_weights(exponent) / sizes).max() <= config.max_epochs

    return max(_bisect(is_below_target_entropy), _bisect(is_within_max_epochs))


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row for each time a document (`doc_id`, `text`, `source`) is sampled.

    Adds `n_tokens` (`tokens`, by default the word count), `exponent`, `source_weight`, a zero-based
    `epoch`, and `position`, a sort key in [0, 1) that interleaves the sources evenly. Sampling from
    a source stops before the first document that would exceed its budget. The texts are only joined
    to a lookup with one row per source; the largest sort is over one block's token counts.

    Null sources and ids are treated as ordinary values. Rows without tokens are never sampled.
    Duplicate rows each count towards the budget and are sampled together. Other columns are
    preserved, unless an added column of the same name replaces them.
    """
    source_col, hash_col, plan_col = (
        unique_column_name(docs, prefix) for prefix in ("source_key", "draw", "plan")
    )
    keyed_docs = docs.withColumns(
        {
            "n_tokens": (word_count("text") if tokens is None else tokens).cast(
                "bigint"
            ),
            source_col: coalesce(
                unhex(sha2(col("source").cast("string"), 256)), lit(b"")
            ),
            hash_col: xxhash64("doc_id", "text", lit(config.seed)),
        }
    ).filter("n_tokens > 0")
    doc_sizes = keyed_docs.select(
        col(source_col).alias("source"), col(hash_col).alias("draw"), "n_tokens"
    )
    doc_sizes = materialize(doc_sizes.withColumn("row", monotonically_increasing_id()))
    source_plans = _plan_sources(doc_sizes, config)
    docs_with_plan = join_lookup(
        keyed_docs,
        source_plans.toDF(source_col, "key_rows", plan_col),
        source_col,
        hash_col,
    )

    cutoff = col(plan_col)["stop"]
    step = _step(col(source_col), col("epoch"), col(hash_col), config)
    sampled_docs = docs_with_plan.withColumn(
        "epoch", explode_range(floor(cutoff["step"] / config.blocks) + 1)
    )
    sampled_docs = sampled_docs.filter(
        struct(step.alias("step"), col(hash_col).alias("draw")) < cutoff
    )
    output_columns = {
        "exponent": col(plan_col)["exponent"],
        "source_weight": col(plan_col)["weight"],
        "position": (step + col(hash_col) / 2.0**64 + 0.5) / (cutoff["step"] + 1),
    }
    return sampled_docs.withColumns(output_columns).drop(source_col, hash_col, plan_col)


def _plan_sources(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each source's row count and plan: its weight, exponent and first over-budget draw."""
    doc_sizes = doc_sizes.withColumn("block", pmod("draw", config.blocks))
    agg_exprs = [F.sum("n_tokens").alias("tokens"), count("*").alias("rows")]
    block_totals = materialize(doc_sizes.groupBy("source", "block").agg(*agg_exprs))

    # Safe to collect: N tokens give under sqrt(2N) distinct sizes, regardless of the source count.
    size_histogram = (
        block_totals.groupBy("source")
        .agg(F.sum("tokens").alias("size"))
        .groupBy("size")
        .count()
    )
    sizes, counts = (
        column.to_numpy().astype(float)
        for column in size_histogram.toArrow().sort_by("size")
    )
    exponent = solve_exponent(sizes, counts, config)
    # The tolerance prevents rounding error from dropping the last token of a source's epoch.
    budget = float(config.budget(sizes @ counts)) * (1 + 1e-14)

    source_window = Window.partitionBy("source")
    block_key = struct("source", "block").alias("place")
    preceding_tokens = F.sum("tokens").over(source_window.orderBy("step")) - col(
        "tokens"
    )
    cutoff_blocks = (
        block_totals.withColumns(
            {
                "size": F.sum("tokens").over(source_window),
                "rows": F.sum("rows").over(source_window),
            }
        )
        .withColumn(
            "weight", F.pow("size", exponent) / float(sizes**exponent @ counts or 1)
        )
        .withColumn("budget", floor(col("weight") * budget))
        .withColumn("epoch", expr("budget div size"))
        .withColumn("step", _step(col("source"), col("epoch"), col("block"), config))
        .withColumn("left", col("budget") % col("size") - preceding_tokens)
        .filter("left >= 0 AND left < tokens")
        .select(block_key, "rows", "weight", "step", "left")
    )
    keyed_sizes = doc_sizes.select("*", block_key)
    exceeds_budget = F.sum("n_tokens").over(source_window.orderBy("draw")) > col("left")
    cutoff = struct("step", F.min("draw").alias("draw")).alias("stop")
    return (
        join_lookup(keyed_sizes, cutoff_blocks, "place", "row")
        # Duplicate rows share a `draw` hash, so aggregate them into one row before the window.
        .groupBy("source", "rows", "weight", "step", "left", "draw")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .withColumn("overrun", exceeds_budget)
        .filter("overrun")
        .groupBy("source", "rows", "weight", "step")
        .agg(struct("weight", lit(exponent).alias("exponent"), cutoff).alias("plan"))
        .select("source", "rows", "plan")
    )


def _step(
    source: Column, epoch: Column, sample_hash: Column, config: MixtureConfig
) -> Column:
    """Return the number of blocks a source reads before the block containing `sample_hash`.

    The multiplier is made odd so that the mapping is a permutation of the blocks.
    """
    epoch_hash = xxhash64(source, epoch.cast("bigint"), lit(config.seed))
    multiplier = pmod(epoch_hash, config.blocks)
    shift = pmod(xxhash64(epoch_hash), config.blocks)
    permuted_index = (
        (2 * multiplier + 1) * pmod(sample_hash, config.blocks) + shift
    ) % config.blocks
    return epoch * config.blocks + permuted_index


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest value in [0, 1] satisfying a monotonic predicate, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high
