"""Exact nearest-neighbour search on the sphere, using equi-joins on a hierarchical grid of cubes.

A single-level grid would pair every origin near a city with every target in it. Instead, origins
are joined to per-cube statistics (count and bounding box), cubes that cannot contain a match are
pruned, and the grid is refined while any cube is dense. Only the remaining candidates are compared
pairwise, so the work per origin stays small at any density without truncating the candidate set.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, row_number, struct, when

from skyledger.functions.sphere import cartesian, distance_m
from skyledger.workspace import materialize

POINT_COLUMNS = ("latitude", "longitude")

_AXES = "xyz"
_SPLIT_FACTOR = 4
_DENSE_CUBE_THRESHOLD = 96
# Distances that differ by up to a metre can still tie after rounding.
_TIE_MARGIN_M = 1.01


def nearest_targets(
    origins: DataFrame,
    targets: DataFrame,
    radius_m: int,
    k: int = 1,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Find up to `k` nearest targets within `radius_m` of each distinct point in `origins`.

    Both inputs need `latitude` and `longitude`; targets also need `target_id`. The result has the
    origin's coordinates, `target_id`, `distance_m`, and a `rank` by distance and then id.
    `group_cols` are additional join keys and are included in the result.
    """
    search_radius = radius_m + 0.5
    point_cols = [*group_cols, *POINT_COLUMNS]
    targets = materialize(
        _with_cartesian(_lowest_ids_per_point(targets, k, point_cols))
    )
    depth = _choose_grid_depth(targets, search_radius, group_cols)

    candidates = _with_candidate_cubes(
        _with_cartesian(origins.select(*point_cols).dropna().distinct()), search_radius
    )
    for level in range(1, depth + 1):
        candidates = _refine_candidates(
            candidates, targets, search_radius, level, group_cols
        )
        candidates = _prune_candidates(candidates, k, point_cols)

    indexed_targets = targets.select(
        *group_cols,
        _cube_key(search_radius, depth).alias("cube"),
        "target_id",
        col("latitude").alias("target_latitude"),
        col("longitude").alias("target_longitude"),
        struct(*_AXES).alias("target"),
    )
    within_bound = (
        " + ".join(f"pow({a} - target.{a}, 2)" for a in _AXES) + " <= pow(horizon, 2)"
    )
    rank_window = Window.partitionBy(*point_cols).orderBy("distance_m", "target_id")
    return (
        candidates.join(indexed_targets, [*group_cols, "cube"])
        .filter(within_bound)
        .select(*point_cols, "target_id", _distance_to_target().alias("distance_m"))
        .filter(col("distance_m") <= radius_m)
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
    )


def spanning_links(points: DataFrame, radius_m: int) -> DataFrame:
    """Build edges (`node`, `other`) with the same connectivity as all pairs within `radius_m`.

    Points in the same level-1 cube are always within the radius, so each links only to the cube's
    minimum node. Two cubes share one edge if any pair of their points is within the radius.
    """
    search_radius = radius_m + 0.5
    points = materialize(
        _with_cartesian(points).withColumn("home", _cube_key(search_radius, 1))
    )
    cube_roots = points.groupBy("home").agg(F.min("node").alias("head"))
    nodes = materialize(points.join(cube_roots, "home"))

    locations = nodes.drop("node").distinct()
    candidates = _refine_candidates(
        _with_candidate_cubes(locations, search_radius), points, search_radius, 1
    ).filter("home < cube")
    indexed_targets = locations.select(
        col("home").alias("target_cube"),
        col("latitude").alias("target_latitude"),
        col("longitude").alias("target_longitude"),
    )
    join_condition = (col("cube") == col("target_cube")) & (
        _distance_to_target() <= radius_m
    )
    cube_edges = (
        candidates.join(indexed_targets, join_condition, "left_semi")
        .select(col("head").alias("node"), col("cube").alias("home"))
        .distinct()
        .join(cube_roots, "home")
    )
    return (
        nodes.select("node", "head")
        .union(cube_edges.select("node", "head"))
        .toDF("node", "other")
    )


def _lowest_ids_per_point(
    targets: DataFrame, k: int, point_cols: Sequence[str]
) -> DataFrame:
    """Keep the `k` lowest ids per point, since co-located targets always tie on distance."""
    position = row_number().over(Window.partitionBy(*point_cols).orderBy("target_id"))
    ranked = targets.select("target_id", *point_cols, position.alias("position"))
    return ranked.filter(col("position") <= k).drop("position")


def _with_cartesian(points: DataFrame) -> DataFrame:
    return points.withColumns(cartesian(*POINT_COLUMNS))


def _cube_key(radius: float, level: int | str) -> Column:
    """Return the key of the cube containing (x, y, z). Level-0 cubes are `2 * radius` wide."""
    indices = (
        f"'{a}', floor({a} / {2 * radius}D * pow({_SPLIT_FACTOR}, {level}))"
        for a in _AXES
    )
    return expr(f"named_struct({', '.join(indices)})")


def _with_candidate_cubes(origins: DataFrame, radius: float) -> DataFrame:
    """Explode each origin into the eight level-0 cubes that its search sphere can intersect.

    `horizon` is an upper bound on the Euclidean distance to a match. It tightens at finer levels.
    """
    indices = (
        f"'{a}', floor({a} / {2 * radius}D - 0.5D) + getbit(corner, {bit})"
        for bit, a in enumerate(_AXES)
    )
    return (
        origins.withColumn("corner", expr("explode(sequence(0, 7))"))
        .withColumn("cube", expr(f"named_struct({', '.join(indices)})"))
        .withColumn("horizon", lit(radius))
        .drop("corner")
    )


def _choose_grid_depth(
    targets: DataFrame, radius: float, group_cols: Sequence[str]
) -> int:
    """Return the first level at which no cube is dense or cubes are under a metre wide."""
    max_depth = math.ceil(math.log(2 * radius, _SPLIT_FACTOR))
    last_dense_level = (
        targets.withColumn("level", expr(f"explode(sequence(0, {max_depth}))"))
        .groupBy(*group_cols, "level", _cube_key(radius, "level"))
        .count()
        .agg(F.max(when(col("count") > _DENSE_CUBE_THRESHOLD, col("level"))))
        .first()[0]
    )
    return 0 if last_dense_level is None else min(last_dense_level + 1, max_depth)


def _refine_candidates(
    candidates: DataFrame,
    targets: DataFrame,
    radius: float,
    level: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Replace each candidate cube with its non-empty subcubes in range, adding distance bounds."""
    bbox_aggs = [
        expr(f"{agg}({a}) AS {agg}_{a}") for a in _AXES for agg in ("min", "max")
    ]
    subcubes = targets.groupBy(
        *group_cols,
        _cube_key(radius, level - 1).alias("cube"),
        _cube_key(radius, level).alias("part"),
    ).agg(count("*").alias("members"), *bbox_aggs)
    min_dist_sq = " + ".join(
        f"pow(greatest(min_{a} - {a}, {a} - max_{a}, 0), 2)" for a in _AXES
    )
    max_dist_sq = " + ".join(
        f"pow(greatest({a} - min_{a}, max_{a} - {a}), 2)" for a in _AXES
    )
    other_cols = [name for name in candidates.columns if name != "cube"]
    return (
        candidates.join(subcubes, [*group_cols, "cube"])
        .selectExpr(
            *other_cols,
            "part AS cube",
            "members",
            f"sqrt({min_dist_sq}) AS near",
            f"sqrt({max_dist_sq}) AS far",
        )
        .filter("near <= horizon")
    )


def _prune_candidates(
    candidates: DataFrame, k: int, point_cols: Sequence[str]
) -> DataFrame:
    """Drop cubes that lie entirely outside a radius guaranteed to contain `k` targets."""
    origin_window = Window.partitionBy(*point_cols).orderBy("far")
    has_k_targets = F.sum("members").over(origin_window) >= k
    full_window = origin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    kth_distance_bound = F.min(when(col("enough"), col("far"))).over(full_window)
    return (
        candidates.withColumn("enough", has_k_targets)
        .withColumn("horizon", least("horizon", kth_distance_bound + _TIE_MARGIN_M))
        .filter("near <= horizon")
        .drop("members", "near", "far", "enough")
    )


def _distance_to_target() -> Column:
    return distance_m(*POINT_COLUMNS, "target_latitude", "target_longitude")
