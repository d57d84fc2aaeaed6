import os
import random

import pytest
from made_up_texts import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, sort_rows
from pyspark.sql.functions import lit, lower
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from skyledger.llm.queries import token_counts
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.vocabulary import Vocabulary


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_encoder(name):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, tmp_path, name):
    rows = [*EDGE_CASE_DOCUMENTS, (1, "it's  <|endoftext|> over <s>\n\n now   x  y ")]
    docs = spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumn(
        "digest", lit("unrelated")
    )
    counts = count_tokens(
        docs, Vocabulary.from_file(get_tokenizer_path(name)), str(tmp_path)
    )
    encode = load_encoder(name)
    expected = [
        (n, len((text or "").encode()), len(encode(text or ""))) for n, text in rows
    ]
    assert sort_rows(counts.collect()) == sort_rows(expected)


def test_per_word_counting_matches_full_text_encoding():
    rng = random.Random(0)
    encode = load_encoder("byte_bpe_50k.json")
    fragments = [*"   ab1éĠж'.\n\t\x1c\x85\xa0\u2003😀", "'s", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    count = Vocabulary.from_file(get_tokenizer_path("byte_bpe_50k.json")).counter()
    assert count(texts) == [len(encode(text)) for text in texts]
    assert count([""]) == [0]


def test_encodes_only_distinct_cache_misses_per_vocabulary_version(spark, tmp_path):
    def run_and_get_cache_size(texts, name="byte_bpe_50k.json", **options):
        docs = spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)
        counts = count_tokens(
            docs,
            Vocabulary.from_file(get_tokenizer_path(name)),
            str(tmp_path),
            **options,
        )
        assert counts.count() == len(texts)
        return spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count()

    assert run_and_get_cache_size(["one", "one", "two", None, ""]) == 3
    assert run_and_get_cache_size(["two", "three"]) == 4
    assert run_and_get_cache_size(["THREE"], normalise=lower) == 4
    assert run_and_get_cache_size(["one"], "word_bpe_49k.json") == 5
    assert run_and_get_cache_size([]) == 5


def test_reuses_cached_count_despite_duplicate_cache_entries(spark, tmp_path):
    vocabulary = Vocabulary.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    cache_entries = spark.range(2).selectExpr(
        "unhex(sha2('one', 256)) AS digest", "77L AS n_tokens"
    )
    cache_entries.write.parquet(f"{tmp_path}/{vocabulary.version_digest()}/planted")
    docs = spark.createDataFrame([(1, "one")], DOCUMENTS_SCHEMA)
    assert sort_rows(count_tokens(docs, vocabulary, str(tmp_path)).collect()) == [
        (1, 3, 77)
    ]


def test_query_counts_tokens_for_every_document(spark, small_dir):
    encode = load_encoder("byte_bpe_50k.json")
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    sizes = [
        (doc.doc_id, len(doc.text.encode()), len(encode(doc.text))) for doc in docs
    ]
    expected = [(*row, row[2] > 512) for row in sizes]
    assert sort_rows(token_counts(spark, small_dir).collect()) == sort_rows(expected)
