"""Synthetic test documents and reference implementations for checking results."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (9004, "12 34 !!"),
    (9005, "ÉCOLE École x İstanbul 日本語 😀😀 a\x00b"),
    (9006, "x" * 70_000),
    (9007, " ".join(f"long{i}" for i in range(70_000))),
    (9008, "a row that comes twice over"),
    (9008, "a row that comes twice over"),
    (None, "a row without an id"),
    (-5, "One"),
]


def make_random_text(seed, num_words, vocabulary=50_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def tokenize_lowercase(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").encode().lower().decode())


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
