import math
from collections import Counter

import numpy as np
import pytest
from made_up_texts import (
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    tokenize_lowercase,
    make_random_text,
)
from pyspark.sql.functions import col

from skyledger.llm.mixing import MixtureConfig, mix_sources, solve_exponent
from skyledger.operators import joins

SCHEMA = "doc_id bigint, text string, source string"
SIZES = np.array([100.0, 1000.0, 100_000.0])


def weights(sizes, exponent):
    return sizes**exponent / (sizes**exponent).sum()


def test_exponent_meets_target_entropy():
    exponent = solve_exponent(
        SIZES, np.ones(3), MixtureConfig(target_entropy=0.7, max_epochs=1e9)
    )
    source_weights = weights(SIZES, exponent)
    assert -(source_weights * np.log(source_weights)).sum() == pytest.approx(
        0.7 * math.log(3)
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    config = MixtureConfig(target_entropy=1, max_epochs=3, budget_share=1)
    source_weights = weights(SIZES, solve_exponent(SIZES, np.ones(3), config))
    assert (source_weights * SIZES.sum() / SIZES).max() == pytest.approx(3)


def test_balanced_sources_are_not_reweighted():
    assert solve_exponent(np.array([99.0, 100.0]), np.ones(2), MixtureConfig()) == 1


def test_grouping_equal_size_sources_preserves_exponent():
    ungrouped = solve_exponent(
        np.array([10.0, 10.0, 900.0]), np.ones(3), MixtureConfig()
    )
    grouped = solve_exponent(
        np.array([10.0, 900.0]), np.array([2.0, 1.0]), MixtureConfig()
    )
    assert grouped == pytest.approx(ungrouped)


def test_each_source_fills_token_budget_in_shuffled_epochs(spark):
    sources = ["web"] * 900 + ["books"] * 150 + [None] * 50
    rows = [
        (n, make_random_text(n, 5 + n % 20), source) for n, source in enumerate(sources)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    config = MixtureConfig(0.9, budget_share=1, blocks=16)
    sampled = mix_sources(docs, config).collect()
    assert sort_rows(sampled) == sort_rows(
        mix_sources(docs.repartition(3), config).collect()
    )

    names = ["web", "books", None]
    sizes = np.array(
        [sum(5 + n % 20 for n, _, source in rows if source == name) for name in names]
    )
    for name, weight in zip(names, weights(sizes, sampled[0].exponent)):
        source_rows = sorted(
            (row for row in sampled if row.source == name), key=lambda row: row.position
        )
        assert source_rows[0].source_weight == pytest.approx(weight)
        assert 0 <= weight * sizes.sum() - sum(row.n_tokens for row in source_rows) < 25
        sample_counts = Counter(row.doc_id for row in source_rows)
        sample_counts = [sample_counts[n] for n, _, source in rows if source == name]
        assert max(sample_counts) - min(sample_counts) <= 1
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )
        assert 0.4 < np.mean([0 <= row.position < 0.5 for row in source_rows]) < 0.6
    first_epoch, second_epoch = (
        [row.doc_id for row in source_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_one_epoch_budget_samples_each_nonempty_edge_case_once(spark):
    rows = [(*row, "ab"[n % 2], n, "old") for n, row in enumerate(EDGE_CASE_DOCUMENTS)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, plan int, epoch string")
    sampled = mix_sources(docs, MixtureConfig(target_entropy=0, budget_share=1))
    expected = [
        (*row[:4], 0, len(tokenize_lowercase(row[1])))
        for row in rows
        if tokenize_lowercase(row[1])
    ]
    assert sort_rows(sampled.select(*docs.columns, "n_tokens").collect()) == sort_rows(
        expected
    )


def test_heavily_duplicated_row_is_sampled_identically_without_broadcast(
    spark, monkeypatch
):
    docs = spark.range(1500).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id", "'a b' AS text"
    )
    docs = docs.selectExpr("*", "doc_id % 2 AS source")
    config = MixtureConfig(budget_share=1.5, blocks=1)
    sampled = mix_sources(docs, config).collect()
    assert Counter(row.doc_id for row in sampled)[0] in (500, 1000)
    for source in (0, 1):
        source_rows = [row for row in sampled if row.source == source]
        assert len(source_rows) <= 1.5 * 1500 * source_rows[0].source_weight

    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert sort_rows(mix_sources(docs, config).collect()) == sort_rows(sampled)


def test_budget_is_capped_by_max_epochs_with_precomputed_token_counts(spark):
    docs = spark.createDataFrame(
        [(1, None, "a", 10), (2, None, "b", 30)], f"{SCHEMA}, n int"
    )
    sampled = mix_sources(
        docs, MixtureConfig(max_epochs=2, budget_tokens=1000), tokens=col("n")
    )
    assert sorted(row.doc_id for row in sampled.collect()) == [1, 1, 2, 2]


def test_empty_input_returns_no_samples(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
