import math
import zlib
from collections import Counter

import numpy as np
import pytest
from made_up_texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    tokenize_lowercase,
    make_random_text,
)
from pyspark.sql.functions import lit

from skyledger.llm.language_model import END, score_texts, train_language_model
from skyledger.llm.log_bilinear import LogBilinear
from skyledger.llm.queries import language_model_scores


def tokenize(text):
    return [*tokenize_lowercase(text), None]


def assert_unigram_columns(scored, texts, training_texts):
    counts = Counter(token for text in training_texts for token in tokenize(text))
    denominator = counts.total() + len(counts) + 1
    for row in scored:
        token_counts = [counts[token] for token in tokenize(texts[row.doc_id])]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            np.log10((np.array(token_counts) + 1) / denominator).sum()
        )
        assert -math.inf < row.score <= 0
    return counts.total()


def test_scores_are_independent_of_common_words_limit(spark):
    training = [
        *EDGE_CASE_DOCUMENTS,
        *((n, make_random_text(n, 80, vocabulary=3 + n * n)) for n in range(30)),
    ]
    rows = [*training, (100, "w1 never seen before w2 long77")]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumn(
        "row", lit("unrelated")
    )
    scores = []
    for common_words in (10, 100_000):
        model = train_language_model(
            spark.createDataFrame(training, DOCUMENTS_SCHEMA),
            3,
            steps=20,
            common_words=common_words,
        )
        scored = score_texts(docs, model).collect()
        assert len(scored) == len(rows) and len(model.scorer.common) <= common_words
        total_tokens = assert_unigram_columns(
            scored, dict(rows), [text for _, text in training]
        )
        assert model.train_tokens == total_tokens
        scores.append({row.doc_id: row.score for row in scored})
    assert scores[0] == pytest.approx(scores[1])


def test_first_token_probabilities_sum_to_one(spark):
    training = spark.createDataFrame(
        [(1, "a a a b b c"), (2, "a c d")], DOCUMENTS_SCHEMA
    )
    model = train_language_model(training, classes=3, steps=50)
    # The three classes are the end token, "a", and all other words including the unknown token.
    class_by_text = {"a": 1, "b": 2, "c": 2, "d": 2, "unknown": 2, "": None}
    scored = score_texts(
        spark.createDataFrame(list(enumerate(class_by_text)), DOCUMENTS_SCHEMA), model
    )
    end_probs = np.exp(model.scorer.network.log_probabilities(np.arange(3))[:, END])
    first_token_probs = [
        10**row.score / (end_probs[word_class] if word_class else 1)
        for row, word_class in zip(sorted(scored.collect()), class_by_text.values())
    ]
    assert sum(first_token_probs) == pytest.approx(1)


def test_model_learns_word_order(spark):
    training = spark.createDataFrame(
        [(n, "a b c d " * 9) for n in range(9)], DOCUMENTS_SCHEMA
    )
    docs = spark.createDataFrame(
        [(1, "a b c d a b c d"), (2, "d c b a d c b a")], DOCUMENTS_SCHEMA
    )
    forward, reverse = sorted(
        score_texts(docs, train_language_model(training)).collect()
    )
    assert forward.base_score == pytest.approx(reverse.base_score)
    assert forward.score > forward.base_score > reverse.score


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = LogBilinear(4, 3, rng)
    contexts = np.array([1, 7, 7, 14])
    for name in ("context_vectors", "position_maps", "target_vectors", "bias"):
        setattr(network, name, rng.normal(size=getattr(network, name).shape))
    (observed, noise), rates = rng.random((2, 4, 4)), rng.random(4) + 1

    def compute_loss():
        logits = network._forward(contexts, np.float64)[-1] - np.log(rates)
        return (
            observed * np.logaddexp(0, -logits) + noise * np.logaddexp(0, logits)
        ).sum()

    gradients = network.gradients(contexts, observed, noise, rates)
    for parameter, gradient in zip(network.parameters(), gradients):
        loss_before = compute_loss()
        delta = 1e-7 * rng.normal(size=parameter.shape)
        parameter += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_model_trained_on_empty_input_has_no_known_tokens(spark):
    empty_df = spark.createDataFrame([], DOCUMENTS_SCHEMA)
    model = train_language_model(empty_df)
    assert score_texts(empty_df, model).collect() == []
    scored = score_texts(
        spark.createDataFrame([(1, "a b")], DOCUMENTS_SCHEMA), model
    ).collect()
    assert assert_unigram_columns(scored, {1: "a b"}, []) == model.train_tokens == 0


def test_query_beats_unigram_baseline_on_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    texts = dict(docs.select("doc_id", "text").collect())
    held_out = {n for n in texts if zlib.crc32(str(n).encode()) % 7 == 2}
    scored = language_model_scores(spark, medium_dir).collect()
    total_tokens = assert_unigram_columns(
        scored, texts, [texts[n] for n in texts.keys() - held_out]
    )
    assert {row.train_tokens for row in scored} == {total_tokens}
    assert {row.doc_id for row in scored if row.held_out} == held_out
    assert np.mean([row.score > row.base_score for row in scored if row.held_out]) > 0.9
