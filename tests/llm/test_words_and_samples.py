import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from made_up_texts import tokenize_lowercase

from skyledger.llm.batches import iter_slices
from skyledger.llm.training import bounded_sample, distinct_sample
from skyledger.llm.words import TokenizedTexts


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbé😀\x00 \n\x1c", max_size=40), max_size=6))
def test_tokens_match_regex_tokenizer_and_hash_without_collisions(texts):
    tokenized = TokenizedTexts(pa.array(texts, pa.string()))
    expected = [word.encode() for text in texts for word in tokenize_lowercase(text)]
    assert tokenized.spellings().to_pylist() == expected
    assert tokenized.counts.tolist() == [
        len(tokenize_lowercase(text)) for text in texts
    ]
    hashes = tokenized.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_slices_cover_every_row_once():
    texts = pa.array(["x" * 500, None, "y", "z" * 90, ""])
    assert [(rows.start, rows.stop) for rows in iter_slices(texts, size=100)] == [
        (0, 1),
        (1, 4),
        (4, 5),
    ]


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [bounded_sample(spark.range(0, 5000, 1, n), 40).collect() for n in (1, 7)]
    assert len(samples[0]) == 40
    assert samples[0] == samples[1]


def test_distinct_sample_is_independent_of_row_count_estimate(spark):
    df = spark.range(20_000).selectExpr("id % 5000 AS value")
    expected = bounded_sample(df.distinct(), 50).collect()
    for estimated_rows in (0, 20_000, 1_000_000):
        assert distinct_sample(df, 50, estimated_rows).collect() == expected
    assert distinct_sample(df.filter("value = 7"), 50, 20_000).collect() == [(7,)]
