import zlib

import numpy as np
import pytest
from made_up_texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    get_executed_plan,
    make_random_text,
)
from pyspark.sql.functions import struct

from skyledger.llm import language_id, quality
from skyledger.llm.queries import document_languages, quality_scores
from skyledger.llm.rule_ensemble import fit_rule_ensemble, lasso_logistic
from skyledger.llm.training import sigmoid

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def network(spark):
    """Train a language ID model on two synthetic languages."""
    rows = [(f"{'tala mira ' * n}ko", "ta") for n in range(1, 30)]
    rows += [(f"{'зун дэв ' * n}ба", "zu") for n in range(1, 30)]
    rows += [("unlabelled text", None), (None, "xx"), ("123", "yy")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    return language_id.train_language_id(docs, steps=80)


def test_language_id_accuracy_on_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    rows = (
        document_languages(spark, medium_dir)
        .join(docs.drop("text"), "doc_id")
        .collect()
    )
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_language_id_uses_full_text(spark, network):
    docs = spark.createDataFrame(
        [(1, "tala mira " * 900 + "зун дэв " * 9000)], DOCUMENTS_SCHEMA
    )
    assert language_id.identify_language(docs, network).first().lang_pred == "zu"


def test_texts_without_letters_are_undetermined_and_dropped(spark, network):
    assert network.languages == ["ta", "zu"]
    rows = [*EDGE_CASE_DOCUMENTS, (1, "😀 €")]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "'x' AS score", "1 AS language"
    )
    predictions = language_id.identify_language(docs, network).collect()
    assert len(predictions) == len(rows)
    no_letter_ids = {1, 9001, 9002, 9003, 9004}
    for row in predictions:
        assert (
            (row.lang_pred == "und")
            == (row.score == 0)
            == (row.doc_id in no_letter_ids)
        )
        assert 0 <= row.score <= 1 and row.language == 1
    filtered_rows = language_id.filter_by_language(docs, network).collect()
    assert sort_rows(filtered_rows) == sort_rows(
        (*r, "x", 1) for r in rows if r[0] not in no_letter_ids
    )


def test_network_trained_on_empty_data_predicts_undetermined(spark):
    empty_df = spark.createDataFrame([], "text string, lang string")
    untrained_network = language_id.train_language_id(empty_df)
    assert language_id.identify_language(empty_df, untrained_network).collect() == []
    assert (
        language_id.identify_language(
            spark.sql("SELECT 'a' text"), untrained_network
        ).first()[1]
        == "und"
    )


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = language_id.ByteNetwork("abc", rng)
    *network.filters, network.output, network.bias = (
        p.astype(float) for p in network.parameters()
    )
    windows = rng.integers(256, size=(5, language_id.WINDOW))
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for param, gradient in zip(
        network.parameters(), network.gradients(windows, labels)
    ):
        loss_before = compute_loss()
        delta = 1e-8 * rng.normal(size=param.shape)
        param += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_quality_classifier_recall_on_held_out_documents(spark, medium_dir):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    rows = quality_scores(spark, medium_dir).join(labels, "doc_id", "left").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and row.quality == label
        ]
        assert np.mean(is_correct) > 0.9


def test_text_statistics_match_hand_computed_values(spark):
    docs = spark.createDataFrame(
        [("Go go go\n1 #.\nGo go go",), (None,), ("",)], "text string"
    )
    (stats,), (null_stats,), (empty_stats,) = docs.select(
        quality.text_statistics("text")
    ).collect()
    assert set(null_stats) == set(empty_stats) == {0}
    char_ratios = [2 / 22, 1 / 22, 1 / 22, 1 / 22, 2 / 22, 12 / 22]
    word_stats = [np.log(9), 15 / 8, 1 / 8, 4 / 8, 5 / 8, 6 / 8, 1 / 8, 1 / 3]
    assert list(stats) == pytest.approx(char_ratios + word_stats)


def test_sparse_rule_ensemble_learns_interaction_and_compiles_to_native_expressions(
    spark,
):
    features = np.random.default_rng(0).random((3000, 3))
    labels = ((features[:, 0] > 0.4) & (features[:, 1] <= 0.7)).astype(int)
    rules = fit_rule_ensemble(
        dict(zip("abc", features[:2000].T)), labels[:2000], penalty=0.005
    )
    assert 0 < len(rules.weights) < 10
    assert " and " in str(rules)

    test_df = spark.createDataFrame(
        features[2000:].tolist(), "a double, b double, c double"
    )
    scored = test_df.select(rules.probability(struct("a", "b", "c")))
    assert "Python" not in get_executed_plan(scored)
    assert np.mean((np.array(scored.collect())[:, 0] > 0.5) == labels[2000:]) > 0.98


def test_lasso_weights_satisfy_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((800, 8)) < 0.4
    labels = (
        rng.random(800) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    ).astype(int)
    intercept, weights = lasso_logistic(features, labels, penalty=0.02)
    gradient = (labels - sigmoid(intercept + features @ weights)) @ features / 800
    assert np.flatnonzero(weights).tolist() == [0, 1]
    assert gradient[:2] == pytest.approx([0.02, -0.02], abs=1e-5)
    assert np.abs(gradient[2:]).max() <= 0.02


def test_quality_classifier_handles_edge_case_documents_and_labels(spark):
    rows = [
        (n, make_random_text(n, 50) if n % 2 else "$$$ !!! " * (9 + n))
        for n in range(40)
    ] + EDGE_CASE_DOCUMENTS
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "'x' AS score", "7 AS quality"
    )
    labels = [(n, n % 2) for n in range(30)] + [
        (1, 1),
        (2, None),
        (None, 1),
        (3, 5),
        (777, 0),
    ]
    rules = quality.train_quality_rules(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scored = quality.score_quality(docs, rules).collect()
    assert len(scored) == len(rows) and all(0 <= row.score <= 1 for row in scored)
    assert [row.predicted for row in scored[30:40]] == [0, 1] * 5
    expected = [(row.doc_id, row.text, "x", 7) for row in scored if row.predicted]
    assert sort_rows(quality.filter_by_quality(docs, rules).collect()) == sort_rows(
        expected
    )


def test_quality_score_defaults_to_half_without_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], DOCUMENTS_SCHEMA)
    rules = quality.train_quality_rules(docs, spark.createDataFrame([], LABELS_SCHEMA))
    assert [row.score for row in quality.score_quality(docs, rules).collect()] == [
        0.5,
        0.5,
    ]
    assert quality.score_quality(docs.limit(0), rules).collect() == []
