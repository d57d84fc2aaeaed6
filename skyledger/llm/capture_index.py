"""Build a globally sorted index of web captures with an external merge of locally sorted runs."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    substr,
)

from skyledger.workspace import materialize

# The last three columns break ties for a total order, so one URL's captures can span partitions.
INDEX_ORDER = ("url_key", "timestamp", "record_id", "archive", "offset")

_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#]*?)(:\d+)?(/[^?#]*)?"
_URL_PATTERN += r"(?:\?([^#]*))?(?:#.*)?\z"


def url_key(url: Column | str) -> Column:
    """A URL in a form that sorts a site's pages together: `org,example)/path?a=1&b=2`.

    It is in lower case with sorted parameters, and has no scheme, user, `www`, standard port or
    fragment. Null is the empty URL.
    """
    lowered = lower(coalesce(url, lit("")))
    host, port, path, query = (
        regexp_extract(lowered, _URL_PATTERN, group) for group in range(1, 5)
    )
    parameters = array_join(sort_array(array_remove(split(query, "&"), "")), "&")
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    port = regexp_replace(port, "^:(80|443)$", "")
    base_key = concat(reversed_host, port, lit(")/"), substr(path, lit(2)))
    return concat_ws("?", base_key, nullif(parameters, lit("")))


def index_captures(records: DataFrame, captures_per_task: int = 200_000) -> DataFrame:
    """Add `url_key` to `read_warc` records, drop the payload, and sort globally by `INDEX_ORDER`.

    Each URL's captures are contiguous, oldest first. Every task that reads archives materializes
    its captures as a sorted run. The runs are then range-partitioned into about `captures_per_task`
    rows each, and one task merges the runs in each partition. Duplicate records are preserved.
    """
    captures = records.drop("payload").withColumn("url_key", url_key("url"))
    return merge_runs(
        materialize(captures.sortWithinPartitions(*INDEX_ORDER)), captures_per_task
    )


def merge_runs(runs: DataFrame, captures_per_task: int = 200_000) -> DataFrame:
    """Merge materialized runs, such as the union of an old and a new index, into global order.

    A new run starts wherever the sort key decreases, so the result is correct for any input order.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            keys = list(
                zip(
                    *(table[name].to_pylist() for name in INDEX_ORDER),
                    range(len(table)),
                )
            )
            boundaries = [
                row for row in range(1, len(keys)) if keys[row] < keys[row - 1]
            ]
            key_runs = [
                keys[start:stop]
                for start, stop in pairwise([0, *boundaries, len(keys)])
            ]
            yield from table.take(
                [key[-1] for key in loser_tree_merge(key_runs)]
            ).to_batches(10_000)

    parallelism = runs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(runs.count() / captures_per_task), parallelism)
    return runs.repartitionByRange(num_partitions, *INDEX_ORDER).mapInArrow(
        merge, runs.schema
    )


def loser_tree_merge(runs: Sequence[Iterable]) -> Iterator:
    """Merge sorted runs with one comparison per level of a tournament tree (Knuth, 5.4.1).

    Each internal node stores the loser of its comparison, so advancing the winning run repeats
    only the comparisons on its path to the root. Ties go to the earlier run.
    """
    iterators = [iter(run) for run in runs]
    size = len(runs)

    def advance(run: int) -> tuple:
        """Consume the run's next item and return its sort key. Exhausted runs sort last."""
        return next(((False, item, run) for item in iterators[run]), (True, run, run))

    losers = [None] * size
    winners = [None] * size + [advance(run) for run in range(size)]
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if size else (True,)
    while not winner[0]:
        _, item, run = winner
        yield item
        winner, node = advance(run), (size + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2
