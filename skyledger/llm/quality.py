"""An interpretable quality classifier: a sparse rule ensemble over text statistics."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from skyledger.llm.batches import (
    map_texts,
    run_starts,
    segment_sums,
    struct_array,
    encode_utf8,
)
from skyledger.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from skyledger.llm.training import bounded_sample
from skyledger.llm.words import TokenizedTexts, mix64
from skyledger.operators.joins import unique_column_name

_PROSE_MARKS = ".,;:'\"()-?"
# Each of these statistics is the fraction of a text's bytes that belong to the given set.
_BYTE_SETS = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "punctuation_share": _PROSE_MARKS.encode(),
    "symbol_share": bytes(
        ord(char) for char in string.punctuation if char not in _PROSE_MARKS
    ),
    "line_break_share": b"\n",
    "letter_share": string.ascii_letters.encode() + bytes(range(128, 256)),
}
STATISTICS = (
    *_BYTE_SETS,
    "log_words",
    "mean_word_bytes",
    "one_byte_word_share",
    "stutter_share",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
)
THRESHOLD = 0.3


def text_statistics(text: Column | str) -> Column:
    """Return a struct of `STATISTICS` for the full text. All are 0 for a null or empty text."""
    return map_texts(
        _compute_statistics, ", ".join(f"{name} double" for name in STATISTICS), text
    )


def train_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most `max_examples` sampled `labels` (`doc_id`, `quality`).

    Labels other than 0 and 1, null ids and ids without a document are ignored. Rows are
    deduplicated, and a document with both labels is an example of each class. A higher `penalty`
    keeps fewer rules. Unless both classes are present, every text gets the same score, which is
    0.5 if there are no examples.
    """
    valid_labels = (
        labels.filter(col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(bounded_sample(valid_labels, max_examples)), "doc_id")
        .select("doc_id", "quality", text_statistics("text").alias("statistics"))
        .select("doc_id", "quality", "statistics.*")
    )
    sample = bounded_sample(examples.distinct(), max_examples).toArrow()
    features = {name: sample[name].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(features, sample["quality"].to_numpy(), penalty=penalty)


def score_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score`, the probability of label 1, and `predicted`: 1 if `score >= threshold`, else 0.

    Reads only `text`, treating null as empty, and requires no shuffle. All rows are preserved, and
    existing `score` and `predicted` columns are replaced.
    """
    scored_docs = _with_score(docs, model, "score")
    return scored_docs.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows for which `score_quality` predicts 1, unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        _with_score(docs, model, score_col)
        .filter(col(score_col) >= threshold)
        .drop(score_col)
    )


def _with_score(docs: DataFrame, model: RuleEnsemble, score_col: str) -> DataFrame:
    stats_col = unique_column_name(docs, "statistics")
    docs_with_stats = docs.withColumn(stats_col, text_statistics("text"))
    return docs_with_stats.withColumn(
        score_col, model.probability(col(stats_col))
    ).drop(stats_col)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    encoded = encode_utf8(texts)
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in encoded]
    )
    n_bytes = np.maximum(histograms.sum(axis=1), 1)
    byte_shares = {
        name: histograms[:, [*codes]].sum(1) / n_bytes
        for name, codes in _BYTE_SETS.items()
    }

    words = TokenizedTexts(texts)
    text_indices = words.owners()
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    n_words = np.maximum(words.counts, 1)
    is_adjacent_repeat = (hashes[1:] == hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    repeated_words, top_word_counts = _count_repeats(hashes, text_indices, len(texts))
    in_same_text = text_indices[2:] == text_indices[:-2]
    trigrams = mix64(mix64(mix64(hashes[:-2]) + hashes[1:-1]) + hashes[2:])
    repeated_trigrams, _ = _count_repeats(
        trigrams[in_same_text], text_indices[2:][in_same_text], len(texts)
    )
    return struct_array(
        **byte_shares,
        log_words=np.log1p(words.counts),
        mean_word_bytes=segment_sums(word_lengths, words.bounds) / n_words,
        one_byte_word_share=segment_sums(word_lengths == 1, words.bounds) / n_words,
        stutter_share=np.bincount(
            text_indices[1:][is_adjacent_repeat], minlength=len(texts)
        )
        / n_words,
        repeated_word_share=repeated_words / n_words,
        top_word_share=top_word_counts / n_words,
        repeated_trigram_share=repeated_trigrams / n_words,
        repeated_line_share=np.array([_repeated_line_share(text) for text in encoded]),
    )


def _count_repeats(
    hashes: np.ndarray, text_indices: np.ndarray, texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of repeat occurrences of hashes and the highest hash count."""
    index_bits = texts.bit_length()
    keys = np.sort(
        text_indices.astype(np.uint64) << (64 - index_bits) | hashes >> index_bits
    )
    starts = run_starts(keys)
    counts = np.diff(starts, append=len(keys))
    max_counts = np.zeros(texts, np.int64)
    np.maximum.at(max_counts, text_indices[starts], counts)
    return np.bincount(text_indices[starts], counts - 1, minlength=texts), max_counts


def _repeated_line_share(text: bytes) -> float:
    lines = [line for line in text.split(b"\n") if line]
    return 1 - len(set(lines)) / len(lines) if lines else 0.0
