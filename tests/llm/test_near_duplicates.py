import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from made_up_texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    tokenize_lowercase,
    make_random_text,
)
from pyspark.sql.functions import lit

from skyledger.llm import near_duplicates
from skyledger.llm.min_max_hashing import MinMaxHasher
from skyledger.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from skyledger.llm.queries import near_duplicate_groups
from skyledger.operators import components, joins


def brute_force_near_duplicates(rows):
    def make_shingles(words):
        return {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))
        }

    shingle_sets = [make_shingles(tokenize_lowercase(text)) for _, text in rows]
    labels = np.arange(len(rows))
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        n_shared = len(left & right)
        if n_shared and 100 * n_shared >= 75 * (len(left) + len(right) - n_shared):
            labels[labels == labels[b]] = labels[a]
    min_ids = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_ids[label] = min(doc_id, min_ids.get(label, doc_id))
    return [
        (n, len(s), min_ids.get(g), n == min_ids.get(g))
        for (n, _), s, g in zip(rows, shingle_sets, labels)
    ]


def make_near_threshold_documents():
    """Build groups with similarities near the threshold, so no single member matches all the others."""
    rng = random.Random(0)
    chain_words = make_random_text("chain", 500).split()

    def replace_random_words(text, n_edits):
        words = text.split()
        for index in rng.sample(range(len(words)), n_edits):
            words[index] = f"edit{rng.random()}"
        return " ".join(words)

    texts = [
        replace_random_words(make_random_text("cloud", 100), rng.randint(1, 3))
        for _ in range(150)
    ]
    texts += [
        f"{make_random_text('passage', 64)} {make_random_text(n, rng.randint(8, 40))}"
        for n in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 400, 10)]
    texts += [make_random_text("copies", 30).upper()] * 60 + [
        make_random_text("copies", 30).replace(" ", "\n ")
    ]
    texts += [
        "a b c d e f g",
        "a b c d e f g h",
        "p q r s t u",
        "p q r s t u v",
        "a b",
        "A  b",
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        *EDGE_CASE_DOCUMENTS,
        (9100, None),
        (9101, "a row without an id"),
    ]


@pytest.mark.parametrize("cramped", [False, True])
def test_groups_match_all_pairs_comparison(spark, monkeypatch, cramped):
    if cramped:
        monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 9000)
        monkeypatch.setattr(near_duplicates, "FOLLOWERS_PER_TILE", 4)
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 3)
        monkeypatch.setattr(components, "LINKS_PER_BATCH", 10)
    rows = make_near_threshold_documents()
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumn(
        "digest", lit("unrelated")
    )
    assert sort_rows(group_near_duplicates(docs).collect()) == sort_rows(
        brute_force_near_duplicates(rows)
    )


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (3, make_random_text(1, 99)),
        (2, make_random_text(1, 100)),
        (1, "a b"),
        (1, "a b"),
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumn(
        "text_hash", lit("mine")
    )
    expected = {(*row, "mine") for row in rows if row[0] != 3}
    assert sort_rows(drop_near_duplicates(docs).collect()) == sort_rows(expected)


def test_empty_input_returns_no_groups(spark):
    assert (
        group_near_duplicates(spark.createDataFrame([], DOCUMENTS_SCHEMA)).collect()
        == []
    )


def test_similarity_estimate_is_unbiased_with_lower_variance_than_minhash():
    texts = [f"a{n} b{n} {last}{n}" for n in range(4000) for last in "cd"]
    hasher = MinMaxHasher(words=1)
    signatures = hasher.signatures(hasher.shingle_sets(pa.array(texts)))
    estimates = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.003)
    assert estimates.var() < 0.8 * 0.5 * 0.5 / signatures.shape[1]


def test_query_matches_brute_force(spark, medium_dir):
    rows = (
        spark.read.parquet(f"{medium_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    groups = near_duplicate_groups(spark, medium_dir).collect()
    assert sort_rows(groups) == sort_rows(brute_force_near_duplicates(rows))
