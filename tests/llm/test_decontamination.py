import random

import duckdb
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from made_up_texts import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    sort_rows,
    tokenize_lowercase,
    get_executed_plan,
    make_random_text,
)
from pyspark.sql.functions import arrow_udf

from skyledger.catalog import duckdb_sql
from skyledger.llm.decontamination import find_overlaps, remove_overlaps
from skyledger.llm.queries import benchmark_overlaps
from skyledger.llm.suffix_automaton import SuffixAutomaton
from skyledger.llm.window_screen import WindowPrefilter

ITEMS_SCHEMA = "item_id bigint, text string"
TOKEN_SEQUENCES = st.lists(st.integers(0, 2), max_size=14)


def brute_force_contamination(text, items, window):
    def tokenize(text):
        return tokenize_lowercase(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in ((item_id, tokenize(item)) for item_id, item in items):
        size = min(window, len(item))
        windows = {tuple(item[n : n + size]) for n in range(len(item) - size + 1)} - {
            ()
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in windows:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@settings(deadline=None, max_examples=300)
@given(st.lists(TOKEN_SEQUENCES, max_size=5), TOKEN_SEQUENCES, st.integers(1, 5))
def test_automaton_finds_longest_matches_and_all_windows(items, words, window):
    automaton = SuffixAutomaton(items, window)
    items, text = list(map(bytes, items)), bytes(words)
    assert len(automaton.edges) <= 2 * sum(map(len, items)) + 1
    for end, (_, match_length) in enumerate(automaton.longest_matches(words), 1):
        starts = (
            start
            for start in range(end)
            if any(text[start:end] in item for item in items)
        )
        assert match_length == end - next(starts, end)

    occurrences = automaton.occurrences(words)
    actual = {
        (end, n) for end, _, key in occurrences for n in automaton.items_with[key]
    }
    assert actual == {
        (end, n)
        for n, item in enumerate(items)
        if (size := min(window, len(item)))
        for end in range(size, len(text) + 1)
        if text[end - size : end] in item
    }


@pytest.mark.parametrize("shard_bytes", [150, 100_000])
def test_overlaps_match_brute_force_for_any_shard_size(spark, shard_bytes):
    rng = random.Random(0)

    def make_text(n_words):
        return "".join(
            rng.choice("aAbcé") + rng.choice([" ", ", ", "_"]) for _ in range(n_words)
        )

    items = [(n, make_text(rng.randint(3, 9))) for n in range(5, 13)]
    items += [(1, None), (2, "?!"), (None, "without an"), (3, "LONG69999"), items[0]]
    rows = [
        *((n, make_text(rng.randrange(40))) for n in range(80)),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "7 AS found", "'x' AS n_hit"
    )
    overlaps = find_overlaps(
        docs, spark.createDataFrame(items, ITEMS_SCHEMA), 5, shard_bytes
    )
    overlaps = overlaps.select(
        "doc_id", "found", "n_words", "n_hit", "item_ids"
    ).collect()
    assert sort_rows(overlaps) == sort_rows(
        (n, 7, *brute_force_contamination(t, items, 5)) for n, t in rows
    )


def test_removes_overlapping_spans_and_drops_heavily_contaminated_documents(spark):
    clean_text = make_random_text(0, 20)
    rows = [
        (1, f"É😀 {clean_text}: One, two THREE four. {clean_text} two three four"),
        (2, "so one two three four"),
        (3, f"{clean_text} one two two three four three"),
        *EDGE_CASE_DOCUMENTS,
    ]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "-1L AS n_chars", "7 AS rest"
    )
    benchmark = spark.createDataFrame([(1, "one two three four")], ITEMS_SCHEMA)
    expected_text = f"É😀 {clean_text}: \n. {clean_text} "
    expected = [
        (1, expected_text, len(expected_text), 7),
        *((*row, -1, 7) for row in EDGE_CASE_DOCUMENTS),
    ]
    cleaned = remove_overlaps(docs, benchmark, window=3)
    assert sort_rows(cleaned.collect()) == sort_rows(expected)
    assert "Exchange" not in get_executed_plan(cleaned)
    assert find_overlaps(docs, benchmark, window=3).first().longest_match == 4
    sharded = remove_overlaps(docs, benchmark, window=3, shard_bytes=12)
    assert sort_rows(sharded.collect()) == sort_rows(expected)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(TOKEN_SEQUENCES, max_size=5),
    st.lists(TOKEN_SEQUENCES, max_size=5),
    st.integers(1, 5),
)
def test_prefilter_has_no_false_negatives_even_when_saturated(items, texts, window):
    items, texts = (
        [" ".join(map(str, tokens)) or None for tokens in sequences]
        for sequences in (items, texts)
    )
    is_hit = [
        brute_force_contamination(text, enumerate(items), window)[1] > 0
        for text in texts
    ]
    sparse = WindowPrefilter(window, 10_000)
    saturated = WindowPrefilter(window, 2)
    for prefilter in (sparse, saturated):
        prefilter.add(pa.array(items[:2], pa.string()))
        prefilter.add(pa.array(items[2:], pa.string()))
    texts = pa.array(texts, pa.string())
    assert sparse.passes(texts).to_pylist() == is_hit
    assert all(
        passed >= hit
        for passed, hit in zip(saturated.passes(texts).to_pylist(), is_hit)
    )


def test_prefilter_rejects_unrelated_texts():
    items = [make_random_text(f"item {n}", 200) for n in range(200)]
    prefilter = WindowPrefilter(10, sum(map(len, items)))
    prefilter.add(pa.array(items))
    assert (
        prefilter.passes(
            pa.array([make_random_text(n, 500) for n in range(1000)])
        ).true_count
        <= 2
    )


def test_corpus_is_scanned_twice_regardless_of_shard_count(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_reads(texts: pa.Array) -> pa.Array:
        rows_read.add(len(texts))
        return texts

    items = [(n, make_random_text(f"item {n}", 20)) for n in range(12)]
    rows = [
        (n, f"{make_random_text(n, 30)} {items[n][1] if n < 12 else ''}")
        for n in range(100)
    ]
    text = arrow_udf(count_reads, "string").asNondeterministic()("text")
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumn("text", text)
    overlaps = find_overlaps(
        docs, spark.createDataFrame(items, ITEMS_SCHEMA), shard_bytes=300
    ).collect()
    assert {r.doc_id: r.item_ids for r in overlaps if r.n_hit} == {
        n: [str(n)] for n in range(12)
    }
    assert rows_read.value == 2 * len(rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], DOCUMENTS_SCHEMA)
    empty_benchmark = spark.createDataFrame([], ITEMS_SCHEMA)
    assert sort_rows(find_overlaps(docs, empty_benchmark).collect()) == [
        (1, "a b", 2, 0, 0, [], [])
    ]
    assert remove_overlaps(docs.limit(0), empty_benchmark).collect() == []


def test_query_matches_duckdb(spark, small_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(duckdb_sql(benchmark_overlaps)).fetchall()
    assert any(row[-1] for row in expected)
    assert sort_rows(benchmark_overlaps(spark, small_dir).collect()) == sort_rows(
        expected
    )
