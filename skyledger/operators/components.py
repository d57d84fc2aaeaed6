"""Connected components of a graph of any diameter.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014), which converge in few iterations and never increase the
edge count. Between iterations, each task contracts the local components in each batch of edges.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from skyledger.operators.joins import join_lookup
from skyledger.workspace import materialize

LINKS_PER_BATCH = 500_000


def with_component(rows: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add `component`: the smallest id reachable from the row's node via `edges` (`node`, `other`)."""
    edges = materialize(edges)
    stars = _contract_batches(
        edges.coalesce(math.ceil((edges.count() or 1) / LINKS_PER_BATCH))
    )
    while not _is_star_forest(stars):
        stars = _contract_batches(_small_star(_large_star(stars)))
    labelled = rows.join(stars.toDF(node, "component"), node, "left")
    return labelled.withColumn("component", coalesce("component", node))


def _contract_batches(edges: DataFrame) -> DataFrame:
    """Replace each batch of edges with edges from each node to its local component's minimum."""
    batch_size = LINKS_PER_BATCH

    def rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= batch_size:
                yield pa.Table.from_batches(buffer)
                buffer = []
        if buffer:
            yield pa.Table.from_batches(buffer)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            endpoints = np.concatenate([batch["node"], batch["other"]])
            nodes, endpoint_indices = np.unique(endpoints, return_inverse=True)
            src, dst = np.split(endpoint_indices, 2)
            root = np.arange(len(nodes))
            while (root[src] != root[dst]).any():
                root_pairs = np.sort([root[src], root[dst]], axis=0)
                np.minimum.at(root, root_pairs[1], root_pairs[0])
                while (root != root[root]).any():
                    root = root[root]
            is_leaf = nodes != nodes[root]
            yield pa.record_batch(
                {"node": nodes[is_leaf], "other": nodes[root][is_leaf]}
            )

    sorted_edges = edges.select("node", "other").sortWithinPartitions("other")
    return materialize(
        sorted_edges.mapInArrow(
            contract_partition, "node bigint, other bigint"
        ).distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("other")).toDF("other", "lowest")
    joined = join_lookup(edges, min_neighbours, "other", "node", "left")
    return joined.select("node", coalesce("lowest", "other").alias("other")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    rewired_edges = (
        edges.join(min_neighbours, "node")
        .filter("other != lowest")
        .select("other", "lowest")
    )
    return min_neighbours.union(rewired_edges).toDF("node", "other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that each node with an edge to a smaller node has no other edge, incoming or outgoing."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, links_down)"
    )
    degrees = endpoints.groupBy("node").agg(
        expr("any(links_down) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()
