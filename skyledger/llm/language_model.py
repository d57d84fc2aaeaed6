"""Score texts with a class-factored log-bilinear language model.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end token appended per text.

    P(token | previous two tokens) = P(its class | their classes) * P(token | its class)

The network computes the first factor, using an exact softmax because there are few classes. The
second comes from corpus counts, so the vocabulary is unbounded. Both are fitted on every training
token: the network's loss depends on the corpus only through a fixed-size table of class trigram
counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    log10,
    monotonically_increasing_id,
)

from skyledger.llm.batches import (
    map_texts,
    offsets,
    segment_sums,
    iter_slices,
    struct_array,
)
from skyledger.llm.log_bilinear import LogBilinear
from skyledger.llm.words import TokenizedTexts
from skyledger.operators.joins import join_salted
from skyledger.workspace import materialize

END = 0
_MAX_COMMON_WORD_LENGTH = 64
# Arrow rehashes the common words for every slice, so use larger slices to amortize the cost.
_SLICE_BYTES = 1 << 22
_PARTIAL_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double, rare array<binary>"


class WordClasses:
    """Mapping from tokens to class IDs.

    The end token and the most frequent words each get a dedicated class. All other words are
    bucketed into alphabetical ranges.
    """

    def __init__(self, common_vocab: pa.Table, max_classes: int):
        num_dedicated = min(len(common_vocab), (max_classes - 1) // 2)
        self._own_words = common_vocab["word"][:num_dedicated].combine_chunks()
        self.first_range = 1 + num_dedicated
        prefixes = b"".join(
            word[:2].ljust(2, b"\0")
            for word in common_vocab["word"][num_dedicated:].to_pylist()
        )
        counts = np.bincount(
            np.frombuffer(prefixes, ">u2"),
            common_vocab["count"][num_dedicated:],
            minlength=1 << 16,
        )
        cumulative_counts = np.maximum.accumulate(
            (np.cumsum(counts) - counts) * (counts > 0)
        )
        quantile_buckets = (
            cumulative_counts * (max_classes - self.first_range) // max(counts.sum(), 1)
        )
        self._by_start = (
            self.first_range + np.unique(quantile_buckets, return_inverse=True)[1]
        )
        self.size = int(self._by_start[-1]) + 1

    def trigrams(
        self, tokens: TokenizedTexts, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context ID and class ID, left-padding texts with two end tokens."""
        second_byte = tokens.data[tokens.starts + 1] * (tokens.ends - tokens.starts > 1)
        range_ids = self._by_start[
            tokens.data[tokens.starts].astype(np.intp) << 8 | second_byte
        ]
        word_ids = pc.index_in(words, self._own_words).fill_null(-1).to_numpy() + 1
        class_ids = np.full(2 + len(word_ids) + len(tokens.counts), END)
        class_ids[2 + np.arange(len(word_ids)) + tokens.owners()] = np.where(
            word_ids > 0, word_ids, range_ids
        )
        prev2, prev1 = class_ids[:-2], class_ids[1:-1]
        return np.where(prev1 == END, END, prev2) * self.size + prev1, class_ids[2:]


@dataclass(frozen=True)
class Scorer:
    """The model state sent to every task. Its size is bounded regardless of corpus size."""

    common: pa.Table
    classes: WordClasses
    class_counts: np.ndarray
    network: LogBilinear

    def partial_scores(self, texts: pa.Array) -> pa.StructArray:
        """Score texts, treating words outside `common` as unknown and returning them in `rare`."""
        tokens = TokenizedTexts(texts)
        words = tokens.spellings()
        contexts, classes = self.classes.trigrams(tokens, words)
        context_mask = np.bincount(contexts) > 0
        # Each alphabetical range reserves one pseudocount for out-of-vocabulary words.
        is_range = np.arange(self.classes.size) >= self.classes.first_range
        unit_log_probs = self.network.log_probabilities(
            np.flatnonzero(context_mask)
        ) / math.log(10)
        unit_log_probs -= np.log10(np.maximum(self.class_counts + is_range, 1))
        class_scores = unit_log_probs[(np.cumsum(context_mask) - 1)[contexts], classes]

        vocab_indices = pc.index_in(words, self.common["word"])
        counts = self.common["count"].take(vocab_indices).fill_null(0).to_numpy()
        rare_offsets = offsets(segment_sums(counts == 0, tokens.bounds)).astype(
            np.int32
        )
        rare_words = pa.ListArray.from_arrays(
            rare_offsets, words.filter(vocab_indices.is_null())
        )
        counts = np.insert(counts, tokens.bounds[1:], self.class_counts[END])
        token_offsets = offsets(tokens.counts + 1)
        return struct_array(
            n_tokens=tokens.counts + 1,
            n_known=segment_sums(counts > 0, token_offsets),
            base_score=segment_sums(np.log10(counts + 1), token_offsets),
            score=segment_sums(
                class_scores + np.log10(np.maximum(counts, 1)), token_offsets
            ),
            rare=rare_words,
        )


@dataclass(frozen=True)
class LanguageModel:
    word_counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    scorer: Scorer


def train_language_model(
    docs: DataFrame,
    classes: int = 160,
    dimensions: int = 24,
    noise_samples: int = 25,
    steps: int = 600,
    common_words: int = 400_000,
    seed: int = 0,
) -> LanguageModel:
    """Train on every full `text` in two passes, treating null as empty and keeping duplicates.

    At most `classes`^3 trigram counts and `common_words` word counts are collected to the driver.
    All other word counts stay in a distributed table that is joined at scoring time.
    """
    texts_df = docs.select("text")
    word_counts_df = materialize(
        texts_df.mapInArrow(_count_words, "word binary, count bigint")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    # Safe to collect: N tokens yield fewer than sqrt(2N) distinct word frequencies.
    histogram = word_counts_df.groupBy(col("count").alias("times")).count().toArrow()
    frequencies, num_words = (
        column.to_numpy() for column in histogram.sort_by([("times", "descending")])
    )
    frequency_cutoff = int(
        frequencies[np.cumsum(num_words) > common_words].max(initial=0)
    )
    is_common = (col("count") > frequency_cutoff) & (
        length("word") <= _MAX_COMMON_WORD_LENGTH
    )
    sort_keys = [("count", "descending"), ("word", "ascending")]
    common_vocab = (
        word_counts_df.filter(is_common).toArrow().sort_by(sort_keys).combine_chunks()
    )

    word_classes = WordClasses(common_vocab, classes)
    trigram_counts = _count_trigrams(texts_df, word_classes)
    rng = np.random.default_rng(seed)
    network = LogBilinear(word_classes.size, dimensions, rng)
    network.fit(trigram_counts, noise_samples, steps, rng)

    class_counts = trigram_counts.sum(axis=0)
    distinct_tokens = int(num_words.sum() + (class_counts[END] > 0))
    scorer = Scorer(common_vocab, word_classes, class_counts, network)
    return LanguageModel(
        word_counts_df, int(class_counts.sum()), distinct_tokens, scorer
    )


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for every row of `docs`.

    `score` is the model's log10 probability of the full `text`, and `base_score` is that of a
    unigram baseline with add-one smoothing. A null text is treated as empty, so it has a single end
    token. A model trained on no rows treats every token as unknown. Rows with null or duplicate IDs
    are preserved, and other columns are ignored. The only text shuffled is the words outside the
    common vocabulary.
    """
    scores = map_texts(
        model.scorer.partial_scores, _PARTIAL_SCORES_SCHEMA, "text", size=_SLICE_BYTES
    )
    partial_scores_df = materialize(
        docs.select("doc_id", scores.alias("partial")).select(
            "doc_id", "partial.*", monotonically_increasing_id().alias("row")
        )
    )
    # Salt the join: a word that is very long, or was rare in training, can still be a hot key here.
    rare_words_df = partial_scores_df.select("row", explode("rare").alias("word"))
    rare_scores_df = (
        join_salted(rare_words_df, model.word_counts, "word", "row")
        .groupBy("row")
        .agg(
            count("*").alias("more_n_known"),
            F.sum(log10(col("count") + 1)).alias("more_base_score"),
            F.sum(log10("count")).alias("more_score"),
        )
    )
    metric_cols = ("n_known", "base_score", "score")
    totals = [
        (col(name) + coalesce(f"more_{name}", lit(0))).alias(name)
        for name in metric_cols
    ]
    log_denominator = col("n_tokens") * math.log10(
        model.train_tokens + model.distinct_tokens + 1
    )
    return (
        partial_scores_df.join(rare_scores_df, "row", "left")
        .select("doc_id", "n_tokens", *totals)
        .withColumn("base_score", col("base_score") - log_denominator)
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_chunks = [
            TokenizedTexts(batch["text"][rows]).spellings()
            for rows in iter_slices(batch["text"])
        ]
        word_counts = pc.value_counts(pa.chunked_array(word_chunks, pa.binary()))
        yield pa.record_batch(word_counts.flatten(), names=["word", "count"])


def _count_trigrams(texts_df: DataFrame, classes: WordClasses) -> np.ndarray:
    """Return class trigram counts with one row per context and one column per target class."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(classes.size**3, np.int64)
        for batch in batches:
            for rows in iter_slices(batch["text"]):
                tokens = TokenizedTexts(batch["text"][rows])
                contexts, targets = classes.trigrams(tokens, tokens.spellings())
                np.add.at(counts, contexts * classes.size + targets, 1)
        trigram_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": trigram_ids.astype(np.int32), "count": counts[trigram_ids]}
        )

    counts_df = (
        texts_df.mapInArrow(count_partition, "cell int, count bigint")
        .groupBy("cell")
        .sum("count")
    )
    trigram_ids, totals = (column.to_numpy() for column in counts_df.toArrow())
    dense_counts = np.zeros(classes.size**3, np.int64)
    dense_counts[trigram_ids] = totals
    return dense_counts.reshape(-1, classes.size)
