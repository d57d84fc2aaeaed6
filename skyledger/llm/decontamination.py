"""Detect and remove passages in training texts that overlap with benchmark items.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A *window*
is an n-gram of `window` words from an item, or the whole item if it is shorter. The items are
compiled into a suffix automaton, which each task uses to scan the words of its documents.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    isnull,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from skyledger.llm.batches import map_texts, iter_slices, struct_array
from skyledger.llm.suffix_automaton import SuffixAutomaton
from skyledger.llm.window_screen import WindowPrefilter
from skyledger.llm.words import ASCII_NON_ALPHANUMERIC, TokenizedTexts
from skyledger.operators.joins import join_salted, unique_column_name
from skyledger.workspace import materialize

WINDOW = 10
SHARD_BYTES = 1 << 20

_SPAN_FIELDS = ("first_word", "end_word", "first_char", "end_char")
_SPANS = pa.list_(pa.struct([(name, pa.int32()) for name in _SPAN_FIELDS]))
_FINDINGS_FIELDS = {
    "n_words": "bigint",
    "n_hit": "bigint",
    "longest_match": "bigint",
    "spans": f"array<struct<{', '.join(f'{name} int' for name in _SPAN_FIELDS)}>>",
    "item_ids": "array<string>",
}
_FINDINGS_SCHEMA = f"struct<{', '.join(f'{name} {dtype}' for name, dtype in _FINDINGS_FIELDS.items())}>"
_REMOVAL_SCHEMA = "n_words bigint, n_hit bigint, rest string, n_hit_in_rest bigint"


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add columns describing how each full `text` overlaps with `benchmark` (`item_id`, `text`).

    - `n_words`, `n_hit`: the total word count and the number of words covered by a matched window;
    - `spans`: the runs of matched words, as zero-based, half-open word and character ranges;
    - `item_ids`: the distinct IDs of items with a matched window, as sorted strings;
    - `longest_match`: the length of the longest run of one item's words ending in a matched window.

    Each task holds an automaton for about `shard_bytes` of items, which uses roughly 100 times that
    much memory. Larger benchmarks are sharded, and the corpus is then scanned twice regardless of
    the shard count: overflow shards read only the distinct texts that pass a `WindowPrefilter`.

    Null texts have no words. Items without words never match; items with a null ID match but are
    omitted from `item_ids`. All rows are preserved, and existing columns with the names above are
    overwritten.
    """
    *overflow_shards, primary_shard = _shards(benchmark, shard_bytes)
    findings_col = unique_column_name(docs, "found")
    scan_udf = arrow_udf(
        _ShardMatcher(primary_shard.toArrow(), window).scan, _FINDINGS_SCHEMA
    ).asNondeterministic()
    scanned_df = _OverflowShards(overflow_shards, window, shard_bytes).with_hits(
        docs, "text", findings_col
    )
    scanned_df = scanned_df.withColumn(findings_col, scan_udf("text", findings_col))
    return scanned_df.withColumns(
        {name: col(findings_col)[name] for name in _FINDINGS_FIELDS}
    ).drop(findings_col)


def remove_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_coverage: float = 0.5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Remove the spans that `find_overlaps` detects, joining the remaining text with line breaks.

    A document is dropped if the fraction of matched words exceeds `max_coverage`, or if removing
    its spans creates a new window match. `n_chars`, if present, is updated for modified texts. Rows
    without a match, including null and empty texts, are unchanged.
    """
    *overflow_shards, primary_shard = _shards(benchmark, shard_bytes)
    findings_col = unique_column_name(docs, "found")
    cleaned_col = unique_column_name(docs, "rest")
    remove_udf = arrow_udf(
        _ShardMatcher(primary_shard.toArrow(), window).cut, _REMOVAL_SCHEMA
    ).asNondeterministic()
    overflow = _OverflowShards(overflow_shards, window, shard_bytes)
    result = col(findings_col)
    cleaned_df = (
        overflow.with_hits(docs, "text", findings_col)
        .withColumn(findings_col, remove_udf(make_valid_utf8("text"), findings_col))
        .filter(result["n_hit"] <= max_coverage * result["n_words"])
        .filter(result["n_hit_in_rest"] == 0)
        .withColumn(cleaned_col, result["rest"])
        .drop(findings_col)
    )
    if overflow_shards:
        cleaned_df = overflow.with_hits(
            materialize(cleaned_df), cleaned_col, findings_col
        ).filter(isnull(findings_col))
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", coalesce(length(cleaned_col), "n_chars")
        )
    return cleaned_df.withColumn("text", coalesce(cleaned_col, "text")).drop(
        findings_col, cleaned_col
    )


def _shards(benchmark: DataFrame, shard_bytes: int) -> list[DataFrame]:
    items_df = benchmark.select(col("item_id").cast("string"), "text").dropna(
        subset="text"
    )
    items_df = items_df.distinct()
    total_bytes = items_df.agg(F.sum(octet_length("text") + 16)).first()[0] or 1
    num_shards = math.ceil(total_bytes / shard_bytes)
    return [
        items_df.filter(pmod(xxhash64("item_id", "text"), num_shards) == i)
        for i in range(num_shards)
    ]


class _OverflowShards:
    """The extra shards of a large benchmark, matched separately from the main corpus scan."""

    def __init__(self, shards: list[DataFrame], window: int, shard_bytes: int):
        self._shards, self._window = shards, window
        self._screen = WindowPrefilter(window, len(shards) * shard_bytes)
        for shard in shards:
            self._screen.add(shard.toArrow()["text"].combine_chunks())

    def with_hits(self, docs: DataFrame, text_col: str, output_col: str) -> DataFrame:
        """Add a struct column with the unmerged findings of all shards, or null if none match.

        Only rows that pass the prefilter are materialized and shuffled.
        """
        null_findings = lit(None).cast(_FINDINGS_SCHEMA)
        if not self._shards:
            return docs.withColumn(output_col, null_findings)
        passed_col, digest_col, row_id_col = (
            unique_column_name(docs, name) for name in ("passed", "digest", "row")
        )
        flagged_df = docs.withColumn(
            passed_col, map_texts(self._screen.passes, "boolean", text_col)
        )
        key_exprs = {
            digest_col: sha2(text_col, 256),
            row_id_col: monotonically_increasing_id(),
        }
        candidates_df = materialize(
            flagged_df.filter(col(passed_col)).withColumns(key_exprs)
        )
        findings_df = self._findings(
            candidates_df.select(digest_col, text_col).toDF("digest", "text").distinct()
        )
        joined_df = join_salted(
            candidates_df,
            findings_df.toDF(digest_col, output_col),
            digest_col,
            row_id_col,
            "left",
        )
        unmatched_df = flagged_df.filter(~col(passed_col)).withColumn(
            output_col, null_findings
        )
        return unmatched_df.unionByName(joined_df.drop(digest_col, row_id_col)).drop(
            passed_col
        )

    def _findings(self, texts_df: DataFrame) -> DataFrame:
        texts_df, null_findings = materialize(texts_df), lit(None).cast(
            _FINDINGS_SCHEMA
        )

        def match_shard(shard: DataFrame) -> DataFrame:
            scan_udf = arrow_udf(
                _ShardMatcher(shard.toArrow(), self._window).scan, _FINDINGS_SCHEMA
            )
            scanned_df = texts_df.withColumn(
                "found", scan_udf.asNondeterministic()("text", null_findings)
            )
            return materialize(
                scanned_df.filter("found.n_hit > 0").select("digest", "found.*")
            )

        agg_exprs = [
            (F.max(field) if dtype == "bigint" else flatten(collect_list(field))).alias(
                field
            )
            for field, dtype in _FINDINGS_FIELDS.items()
        ]
        by_digest = reduce(DataFrame.union, map(match_shard, self._shards)).groupBy(
            "digest"
        )
        return materialize(by_digest.agg(struct(*agg_exprs).alias("found")))


class _ShardMatcher:
    """Matcher for one benchmark shard. Spark broadcasts it as part of the UDF closure."""

    def __init__(self, items: pa.Table, window: int):
        if window < 1:
            raise ValueError("A window needs at least one word.")
        tokens = TokenizedTexts(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
        encoded = tokens.spellings().dictionary_encode()
        token_ids = encoded.indices.to_pylist()
        self._vocabulary = encoded.dictionary
        self._item_ids = items["item_id"].to_pylist()
        self._automaton = SuffixAutomaton(
            [token_ids[start:end] for start, end in pairwise(tokens.bounds)], window
        )

    def scan(self, texts: pa.Array, prior_findings: pa.Array) -> pa.Array:
        """Match `texts` against this shard and merge in `prior_findings` from other shards."""
        slices = iter_slices(texts, size=1 << 21)
        return pa.concat_arrays(
            [self._scan_slice(texts[rows], prior_findings[rows]) for rows in slices]
        )

    def cut(self, texts: pa.Array, prior_findings: pa.Array) -> pa.Array:
        """Remove the spans from each matched text, then rescan the result (`rest`) for matches."""
        findings = self.scan(texts, prior_findings)
        cleaned_texts = [None] * len(texts)
        for row in np.flatnonzero(findings.field("n_hit")):
            text, spans = texts[row].as_py(), findings[row]["spans"].as_py()
            starts = [0, *(span["end_char"] for span in spans)]
            ends = [*(span["first_char"] for span in spans), len(text)]
            cleaned_texts[row] = "\n".join(
                text[start:end] for start, end in zip(starts, ends) if start < end
            )
        cleaned_texts = pa.array(cleaned_texts, pa.string())
        return struct_array(
            n_words=findings.field("n_words"),
            n_hit=findings.field("n_hit"),
            rest=cleaned_texts,
            n_hit_in_rest=self.scan(
                cleaned_texts, pa.nulls(len(cleaned_texts), findings.type)
            ).field("n_hit"),
        )

    def _scan_slice(
        self, texts: pa.Array, prior_findings: pa.StructArray
    ) -> pa.StructArray:
        tokens = TokenizedTexts(texts, ASCII_NON_ALPHANUMERIC)
        longest_match = (
            pc.struct_field(prior_findings, "longest_match")
            .fill_null(0)
            .to_numpy()
            .copy()
        )
        ranges = defaultdict(list)
        windows = defaultdict(set)
        item_ids = defaultdict(set)
        for row in np.flatnonzero(longest_match).tolist():
            prior = prior_findings[row].as_py()
            ranges[row] = [
                (span["first_word"], span["end_word"]) for span in prior["spans"]
            ]
            item_ids[row] = set(prior["item_ids"])

        for row, offset, token_ids in self._known_runs(tokens):
            for end, match_length, (state, window_size) in self._automaton.occurrences(
                token_ids
            ):
                ranges[row].append((offset + end - window_size, offset + end))
                windows[row].add((state, window_size))
                longest_match[row] = max(longest_match[row], match_length)

        n_hit = np.zeros(len(texts), np.int64)
        spans = [()] * len(texts)
        sorted_ids = [()] * len(texts)
        for row, hit_ranges in ranges.items():
            for window in windows[row]:
                item_ids[row].update(
                    self._item_ids[i] for i in self._automaton.items_with[window]
                )
            spans[row] = _add_char_offsets(_merge_ranges(hit_ranges), tokens, row)
            n_hit[row] = sum(end - start for start, end, *_ in spans[row])
            sorted_ids[row] = sorted(item_ids[row] - {None})
        return struct_array(
            n_words=tokens.counts,
            n_hit=n_hit,
            longest_match=longest_match,
            spans=pa.array(spans, _SPANS),
            item_ids=pa.array(sorted_ids, pa.list_(pa.string())),
        )

    def _known_runs(
        self, tokens: TokenizedTexts
    ) -> Iterable[tuple[int, int, list[int]]]:
        """Return (row, word offset, token IDs) for each in-vocabulary run that can fit a window.

        Runs are split at out-of-vocabulary words, since those would reset the automaton.
        """
        token_ids = (
            pc.index_in(tokens.spellings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        text_indices = tokens.owners()
        in_vocab = token_ids >= 0
        continues_run = np.zeros(len(in_vocab) + 1, bool)
        continues_run[1:-1] = (
            in_vocab[1:] & in_vocab[:-1] & (text_indices[1:] == text_indices[:-1])
        )
        starts, ends = (
            np.flatnonzero(in_vocab & ~continues_run[:-1]),
            np.flatnonzero(in_vocab & ~continues_run[1:]) + 1,
        )
        fits_window = ends - starts >= self._automaton.shortest_window
        starts, ends, rows = (
            starts[fits_window],
            ends[fits_window],
            text_indices[starts[fits_window]],
        )
        runs = (
            token_ids[start:end].tolist()
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        return zip(rows.tolist(), (starts - tokens.bounds[rows]).tolist(), runs)


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _add_char_offsets(
    ranges: list[list[int]], tokens: TokenizedTexts, row: int
) -> list[tuple[int, int, int, int]]:
    """Append the start and end character offsets to each word range of one text."""
    byte_offset = tokens.text_starts[row]
    word_offset = tokens.bounds[row]
    is_lead_byte = tokens.data[byte_offset : tokens.text_starts[row + 1]] & 0xC0 != 0x80
    byte_to_char = np.cumsum(is_lead_byte) - 1
    first_word, end_word = np.array(ranges).T
    first_char = byte_to_char[tokens.starts[word_offset + first_word] - byte_offset]
    end_char = byte_to_char[tokens.ends[word_offset + end_word - 1] - byte_offset]
    return list(
        zip(
            first_word.tolist(),
            end_word.tolist(),
            first_char.tolist(),
            end_char.tolist(),
        )
    )
