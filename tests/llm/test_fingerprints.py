import random
from os.path import commonprefix

import numpy as np
import pytest
from made_up_texts import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, sort_rows

from skyledger.llm import fingerprints
from skyledger.llm.successors import with_next_text


def test_span_hash_matches_polynomial_hash_at_any_offset():
    hashes = fingerprints.PrefixHashes(["..a😀\0", "a😀\0!"])
    expected = [
        sum((ord(char) + 1) * base**index for index, char in enumerate("a😀\0"))
        % modulus
        for base, modulus in zip(fingerprints.BASES, fingerprints.MODULI)
    ]
    assert (
        hashes.span_hashes(np.array([2, 5]), np.array([3, 3])).tolist()
        == [expected] * 2
    )


def test_compare_texts_matches_direct_string_comparison(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aé😀", [6, 1, 1], k=rng.randrange(9))) for _ in range(300)
    ]
    texts += [text for _, text in EDGE_CASE_DOCUMENTS] + [
        "x" * 600_000,
        "x" * 300_000 + "y" + "x" * 9,
    ]
    pairs = list(zip(texts, texts[1:]))
    df = spark.createDataFrame(pairs, "a string, b string")
    result = df.select(
        fingerprints.compare_texts("a", other="b"), fingerprints.fingerprint("b")
    )
    seen = set()
    for (a, b), ((fingerprint_a, comparison), fingerprint_b) in zip(
        pairs, result.collect()
    ):
        a, b = a or "", b or ""
        prefix = len(commonprefix([a, b]))
        suffix = len(commonprefix([a[prefix:][::-1], b[prefix:][::-1]]))
        similarity = (prefix + suffix) / max(len(a), len(b)) if a or b else 1
        assert comparison == (fingerprint_b, prefix, suffix, similarity)
        seen |= {(a, fingerprint_a), (b, fingerprint_b)}
    assert (
        len(seen)
        == len({text for text, _ in seen})
        == len({fingerprint for _, fingerprint in seen})
    )


def test_common_extension_at_arbitrary_offsets(spark):
    cases = [
        ("a banana", 3, "an😀 anand", 4, 4),
        ("abc", 0, "abc", 0, 3),
        ("abc", 3, "abc", 0, 0),
        ("abc", 9, "abc", -1, 0),
        (None, 0, "abc", None, 0),
    ]
    df = spark.createDataFrame(cases, "a string, i int, b string, j int, expected int")
    actual = df.select(fingerprints.common_extension("a", "i", "b", "j")).collect()
    assert [row[0] for row in actual] == [case[-1] for case in cases]


@pytest.mark.parametrize("blocks", [1, 9, 5000])
def test_next_text_comes_from_next_lower_doc_id(spark, blocks):
    ids = [2**63 - 1, *range(10**15, 0, -(10**13)), 0, -1, -(2**63), None]
    docs = spark.createDataFrame(
        [(n, f"text {n}", 7) for n in ids], f"{DOCUMENTS_SCHEMA}, block int"
    )
    expected = [
        (n, f"text {n}", 7, f"text {next_id}")
        for n, next_id in zip(ids, [*ids[1:], ids[0]])
    ]
    assert sort_rows(with_next_text(docs, blocks).collect()) == sort_rows(expected)


@pytest.mark.parametrize(
    "expected", [[], [(1, "a", "a")], [(2, "b", "b"), (2, "b", None), (1, None, "b")]]
)
def test_next_text_handles_empty_input_single_row_and_duplicates(spark, expected):
    docs = spark.createDataFrame([row[:2] for row in expected], DOCUMENTS_SCHEMA)
    assert sort_rows(with_next_text(docs).collect()) == sort_rows(expected)
