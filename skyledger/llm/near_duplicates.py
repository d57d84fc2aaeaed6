"""Near-duplicate detection using LSH banding of min-max signatures and exact verification.

Documents with identical shingle sets collapse into one node, and nodes that share an LSH bucket
are candidates. A bucket may hold a third of the corpus, so candidate pairs are pruned in stages
rather than fully enumerated or capped:

1. Compare each member with its bucket's leader: the member with the largest total bucket size
   across its bands. This connects a group of duplicates in linear time.
2. Skip buckets whose non-leader members now form one component. In the rest, drop members with too
   few shingles in other components, which rules out matches on shared boilerplate.
3. Compare the remaining members in tiles of bounded size, skipping pairs within the bucket's
   largest component. Each tile emits only the edges needed to connect its matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    md5,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from skyledger.llm.batches import map_texts, offsets, iter_slices
from skyledger.llm.min_max_hashing import SKETCH_SCHEMA, MinMaxHasher
from skyledger.operators.components import with_component
from skyledger.operators.joins import (
    RARE_KEY_ROWS,
    hint_build_side,
    explode_range,
    fan_out_join,
    join_lookup,
    join_null_safe,
    unique_column_name,
)
from skyledger.workspace import materialize

FOLLOWERS_PER_TILE = 64
BLOCK_SHINGLES = 500_000
# Per-member overhead, in shingles. This also bounds the number of members in a block.
_MEMBER_SHINGLES = 1000
_ROW_KEY = ["doc_id", "text_hash"]


def group_near_duplicates(
    docs: DataFrame, hasher: MinMaxHasher = MinMaxHasher()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every row of `docs`.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that
    is the row's own id. Text is split on ASCII whitespace, with A-Z lowercased. Null texts and
    texts without words match nothing. Rows with duplicate or null ids are handled like any other,
    and `component_id` is null only if the component has no non-null id. Only `doc_id` and `text`
    are read.
    """
    rows, nodes = _find_components(docs, hasher)
    component_ids = nodes.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("key_rows")
    )
    # Most documents have no duplicates, so exclude them from both lookups and use their own id.
    component_id = coalesce("component_id", "doc_id").alias("component_id")
    labelled_nodes = join_lookup(
        nodes, component_ids.filter("key_rows > 1"), "component", "node", "left"
    )
    labelled_nodes = labelled_nodes.filter("key_rows > 1 OR component_id IS NOT NULL")
    labelled_nodes = labelled_nodes.select("digest", component_id, "key_rows")
    rows = join_lookup(rows, labelled_nodes, "digest", "doc_id", "left")
    grouped_docs = rows.select("doc_id", "n_shingles", component_id)
    return grouped_docs.withColumn(
        "kept", col("doc_id").eqNullSafe(col("component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, hasher: MinMaxHasher = MinMaxHasher()
) -> DataFrame:
    """Return the row with the smallest id in each `group_near_duplicates` group, unchanged.

    If several rows share that id, only one is kept. Rows without words are deduplicated by id and
    text only.
    """
    rows, nodes = _find_components(docs, hasher)
    representatives = (
        nodes.groupBy("component").agg(_first_row()).select("first.*", "component")
    )
    key_counts = rows.groupBy(*_ROW_KEY).count()
    key_status = materialize(
        join_null_safe(key_counts, representatives, _ROW_KEY, "left")
    )
    text_hash_col = unique_column_name(docs, "text_hash")
    keyed_docs = docs.withColumn(text_hash_col, xxhash64("text"))
    join_keys = ["doc_id", text_hash_col]

    def select_keys(condition: str) -> DataFrame:
        return hint_build_side(
            key_status.filter(condition).select(*_ROW_KEY).toDF(*join_keys)
        )

    unique_docs = join_null_safe(
        keyed_docs,
        select_keys("component IS NULL OR count > 1"),
        join_keys,
        "left_anti",
    )
    duplicated_docs = join_null_safe(
        keyed_docs, select_keys("component IS NOT NULL AND count > 1"), join_keys
    )
    return unique_docs.unionByName(duplicated_docs.dropDuplicates(join_keys)).drop(
        text_hash_col
    )


def _first_row() -> Column:
    return F.min(struct(isnull("doc_id").alias("unnamed"), *_ROW_KEY)).alias("first")


def _find_components(
    docs: DataFrame, hasher: MinMaxHasher
) -> tuple[DataFrame, DataFrame]:
    """Return rows with their shingle set `digest`, and each set's first row and `component`."""
    docs = docs.select("doc_id", xxhash64("text").alias("text_hash"), "text")
    sketches = docs.select(
        *_ROW_KEY, map_texts(hasher.sketch, SKETCH_SCHEMA, "text").alias("sketch")
    )
    row_key_digest = unhex(md5(to_json(struct(*_ROW_KEY))))
    rows = materialize(
        sketches.select(*_ROW_KEY, "sketch.*").withColumn(
            "digest",
            when(col("n_shingles") > 0, col("digest")).otherwise(row_key_digest),
        )
    )
    nodes = materialize(
        rows.groupBy("digest")
        .agg(
            _first_row(),
            first("buckets").alias("buckets"),
            count("*").alias("key_rows"),
        )
        .select("digest", "first.doc_id", "first.text_hash", "buckets", "key_rows")
        .withColumn("node", monotonically_increasing_id())
    )

    members = _shared_buckets(nodes)
    candidates = nodes.select("node", *_ROW_KEY).join(
        members.select("node").distinct(), "node"
    )
    texts = join_null_safe(docs, hint_build_side(candidates), _ROW_KEY).select(
        "node", "text"
    )
    texts = materialize(texts.distinct())

    non_leaders = _non_leader_members(members)
    edges = _verify_candidates(_leader_tiles(non_leaders), texts, hasher)
    non_leaders = non_leaders.select("bucket", "node", lit(1).alias("weight"))
    unresolved = _unresolved_members(with_component(non_leaders, "node", edges))
    if not unresolved.isEmpty():
        # A large component dominates a bucket in every band. Merge those buckets for fewer tiles.
        merged_members = unresolved.selectExpr(
            "major AS bucket", "node", "component"
        ).distinct()
        tiles = _block_tiles(
            _unresolved_members(_filter_link_candidates(merged_members, texts, hasher))
        )
        edges = edges.union(_verify_candidates(tiles, texts, hasher))
    return rows, materialize(with_component(nodes.drop("buckets"), "node", edges))


def _shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `size`, `node` and `company` for buckets with more than one member.

    `company` is the total size of the returned buckets that contain the node.
    """
    members = nodes.select("node", explode("buckets").alias("bucket"))
    buckets = (
        members.groupBy("bucket")
        .agg(count("*").alias("size"), bit_xor(xxhash64("node")).alias("membership"))
        .filter("size > 1")
        # Near duplicates collide in most bands, so deduplicate buckets with identical members.
        .groupBy("membership", "size")
        .agg(F.min("bucket").alias("bucket"))
        .select("bucket", "size")
    )
    total_bucket_size = F.sum("size").over(Window.partitionBy("node"))
    members = join_lookup(members, buckets, "bucket", "node")
    return materialize(members.withColumn("company", total_bucket_size))


def _non_leader_members(members: DataFrame) -> DataFrame:
    """Add each bucket's `leader` to its members, excluding the leaders themselves."""
    leaders = members.groupBy("bucket").agg(
        F.max(struct("company", "node"))["node"].alias("leader"),
        count("*").alias("key_rows"),
    )
    return materialize(
        join_lookup(members, leaders, "bucket", "node").filter("node != leader")
    )


def _leader_tiles(non_leaders: DataFrame) -> DataFrame:
    """Build tiles that each hold one leader, as the probe, and a subset of its buckets' members."""
    pairs = non_leaders.groupBy("leader", "node").agg(F.max("size").alias("size"))
    salt = pmod(xxhash64("node"), ceil(col("size") / FOLLOWERS_PER_TILE))
    endpoints = expr("stack(2, leader, true, node, false) AS (node, is_probe)")
    tiles = pairs.select(xxhash64("leader", salt).alias("tile"), endpoints).distinct()
    return tiles.withColumn("component", col("node"))


def _unresolved_members(members: DataFrame) -> DataFrame:
    """Return members of multi-component buckets, with the highest-weight component as `major`."""
    members = materialize(members)
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight")
    )
    buckets = component_weights.groupBy("bucket").agg(
        max_by("component", "weight").alias("major"),
        F.max("weight").alias("major_weight"),
        (F.sum("weight") - F.max("weight")).alias("minor_weight"),
    )
    return materialize(
        join_lookup(members, buckets.filter("minor_weight > 0"), "bucket", "node")
    )


def _filter_link_candidates(
    members: DataFrame, texts: DataFrame, hasher: MinMaxHasher
) -> DataFrame:
    """Keep members that share enough shingles with other components to match, and add `weight`."""

    def compute_shingles(text_batch: pa.Array) -> pa.ListArray:
        shingle_sets = hasher.shingle_sets(text_batch)
        list_offsets = offsets(
            [len(shingle_set) for shingle_set in shingle_sets]
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            list_offsets, np.concatenate(shingle_sets).view(np.int64)
        )

    shingles = (
        texts.join(
            hint_build_side(members.select("node", "component").distinct()), "node"
        )
        .select(
            "node",
            "component",
            map_texts(compute_shingles, "array<bigint>", "text").alias("set"),
        )
        .withColumn("size", size("set").cast("bigint"))
        .select("node", "component", "size", explode("set").alias("shingle"))
    )
    is_shared = (F.min("component") != F.max("component")).alias("shared")
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("key_rows"), is_shared
    )
    # Keep frequent shingles in the lookup even if unshared, so the join can handle their skew.
    shingle_lookup = shingle_stats.filter(
        col("shared") | (col("key_rows") > RARE_KEY_ROWS)
    )
    candidates = (
        join_lookup(shingles, shingle_lookup, "shingle", "node")
        .filter("shared")
        .groupBy("node", "size")
        .count()
        .filter(100 * col("count") >= hasher.percent * col("size"))
        .select("node", (col("size") + _MEMBER_SHINGLES).alias("weight"))
    )
    return members.join(candidates, "node")


def _block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles pairing each block outside the major component with every block in its bucket."""
    n_minor_blocks = ceil(col("minor_weight") / BLOCK_SHINGLES)
    n_major_blocks = ceil(col("major_weight") / BLOCK_SHINGLES)
    is_major = col("component") == col("major")
    node_hash = xxhash64("node")
    block = when(is_major, n_minor_blocks + pmod(node_hash, n_major_blocks))
    n_partner_blocks = when(is_major, n_minor_blocks).otherwise(
        n_minor_blocks + n_major_blocks
    )
    tile_id = xxhash64(
        "bucket", least("block", "partner"), greatest("block", "partner")
    )
    return (
        members.withColumn("block", block.otherwise(pmod(node_hash, n_minor_blocks)))
        .withColumn("partner", explode_range(n_partner_blocks))
        .select(
            tile_id.alias("tile"),
            "node",
            expr("block <= partner AS is_probe"),
            "component",
        )
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, hasher: MinMaxHasher
) -> DataFrame:
    """Return edges between the components of each tile's probes and of their matching members."""

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                columns = (
                    batch[name][row_slice].to_pylist()
                    for name in ("tile", "is_probe", "component")
                )
                yield from zip(*columns, hasher.shingle_sets(batch["text"][row_slice]))

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, tile_members in groupby(iter_members(batches), key=itemgetter(0)):
            _, is_probe, components, shingle_sets = zip(*tile_members)
            components = np.array(components)
            for probe, matches in enumerate(
                hasher.are_alike(shingle_sets, sum(is_probe))
            ):
                for other in set(components[matches]) - {components[probe]}:
                    yield components[probe], other
                    components[components == other] = components[probe]

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, other = np.fromiter(iter_edges(batches), np.dtype((np.int64, 2))).T
        yield pa.record_batch({"node": node, "other": other})

    return materialize(
        fan_out_join(texts, tiles, "node", "tile")
        .repartition("tile")
        .sortWithinPartitions("tile", desc("is_probe"))
        .mapInArrow(verify_partition, "node bigint, other bigint")
    )
