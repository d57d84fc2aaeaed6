"""Tests for spatial searches and graph traversals against brute-force implementations."""

from collections import defaultdict

import numpy as np
import pytest
from support import make_feed, make_df, make_report, collect_sorted_tuples

from skyledger.operators.components import with_component
from skyledger.operators.proximity import nearest_targets, spanning_links
from skyledger.plans.spatial import networks, queries


def compute_distance_matrix(origins: np.ndarray, targets: np.ndarray) -> np.ndarray:
    def to_unit_vectors(points):
        lat, lon = np.radians(points).T
        return np.column_stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
        )

    chords = np.linalg.norm(
        to_unit_vectors(origins)[:, None] - to_unit_vectors(targets), axis=2
    )
    return np.rint(2 * 6_371_000 * np.arcsin(np.minimum(chords / 2, 1))).astype(int)


def generate_test_points(seed: int, cluster_size: int) -> np.ndarray:
    """Generate sparse, dense, metre-scale, coincident, polar and antimeridian point clusters."""
    rng = np.random.default_rng(seed)
    clusters = [
        (50, 0, 0.5),
        (50, 0, 0.01),
        (50.1, 0, 1e-5),
        (50, 0.1, 0),
        (0, 180, 0.05),
    ]
    points = [
        rng.normal((lat, lon), stddev, (cluster_size, 2))
        for lat, lon, stddev in clusters
    ]
    points = np.vstack(
        [*points, rng.uniform((89.9, -180), (90, 180), (cluster_size, 2))]
    )
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    return rng.permutation(points)


def create_points_df(spark, id_column: str, points: np.ndarray):
    rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    return make_df(
        spark, f"{id_column} bigint, latitude double, longitude double", rows
    )


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component using depth-first search."""
    adjacency = defaultdict(list)
    component_by_node = {}
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_by_node:
                component_by_node[node] = start
                stack += adjacency[node]
    return component_by_node


@pytest.mark.parametrize("radius_m, count", [(10_000, 1), (200_000, 6)])
def test_nearest_targets_match_brute_force_search(spark, radius_m, count):
    origins = np.unique(generate_test_points(1, 40), axis=0)
    targets = generate_test_points(2, 400)
    expected = [
        (*origin, target_id, distances[target_id], rank)
        for origin, distances in zip(
            origins.tolist(), compute_distance_matrix(origins, targets)
        )
        for rank, target_id in enumerate(
            np.argsort(distances, kind="stable")[:count], start=1
        )
        if distances[target_id] <= radius_m
    ]
    result_df = nearest_targets(
        create_points_df(spark, "origin", origins),
        create_points_df(spark, "target_id", targets),
        radius_m,
        count,
    )
    assert collect_sorted_tuples(result_df) == sorted(expected)


def test_spanning_links_preserve_components_with_fewer_edges(spark):
    points = generate_test_points(3, 200)
    nearby_pairs = np.argwhere(compute_distance_matrix(points, points) <= 1000).tolist()
    edges = collect_sorted_tuples(
        spanning_links(create_points_df(spark, "node", points), 1000)
    )
    assert components(range(len(points)), edges) == components(
        range(len(points)), nearby_pairs
    )
    assert len(edges) < len(nearby_pairs) / 20


@pytest.mark.parametrize("batch", [10, 500_000])
def test_connected_components_of_long_chain_and_star_graphs(
    spark, setting, monkeypatch, batch
):
    monkeypatch.setattr("skyledger.operators.components.LINKS_PER_BATCH", batch)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    nodes = np.random.default_rng(4).permutation(1000).tolist()
    chain = list(zip(nodes[:500], nodes[1:500]))
    star = [(nodes[500], n) for n in nodes[500:900]]
    edges_df = make_df(
        spark, "node bigint, other bigint", chain + star + star
    ).repartition(4)
    result_df = with_component(spark.range(1000), "id", edges_df)
    assert dict(collect_sorted_tuples(result_df)) == components(nodes, chain + star)


def test_storm_systems_span_neighbours_and_split_on_time_gaps(spark):
    latitudes = {2000: 0.0, 2001: 1.5, 2002: 3.0, 2003: None}
    high_winds = [
        (2002, 0, 32),
        (2001, 1, 50),
        (2000, 2, 40),
        (2000, 4, 33),
        (2003, 1, 60),
    ]
    reports = [
        make_report(code, hour, latitude=latitudes[code], wind_speed=speed)
        for code, hour, speed in high_winds
    ]
    revisions = [
        make_report(2000, 3, delay, latitude=0.0, wind_speed=speed)
        for delay, speed in ((5, 45), (9, 31))
    ]
    result_df = networks.detect_storm_systems(
        make_feed(spark, reports + reports + revisions)
    )
    systems = collect_sorted_tuples(
        result_df, "first_code", "station_hours", "stations", "peak_speed"
    )
    assert systems == [(2000, 1, 1, 33), (2002, 3, 3, 50), (2003, 1, 1, 60)]


def test_region_labels_propagate_one_hop_per_iteration(spark, region_countries):
    stations = {
        2000: (0.0, "Westrow"),
        2001: (0.01, "Westrow"),
        2002: (0.02, "Drummack"),
        2003: (1.5, None),
        2004: (3.0, " "),
        2005: (4.5, None),
        2006: (40.0, None),
        2007: (60.0, None),
        2008: (60.1, "aldermere"),
        2009: (60.2, "Norvane"),
    }
    reports = [
        make_report(code, latitude=lat, region=region)
        for code, (lat, region) in stations.items()
    ]
    reports += [
        make_report(2005, delay_minutes=1, region="Outdated"),
        make_report(2010, latitude=None),
    ]
    actual = collect_sorted_tuples(
        networks.infer_regions(make_feed(spark, reports), region_countries)
    )
    assert actual == [
        (2000, "Westrow", "Westrow", 0),
        (2001, "Westrow", "Westrow", 0),
        (2002, "Drummack", None, 0),
        (2003, "Westrow", "Westrow", 1),
        (2004, "Westrow", "Westrow", 2),
        (2005, "Westrow", "Westrow", 3),
        (2006, None, None, None),
        (2007, "Norvane", None, 1),
        (2008, "aldermere", None, 0),
        (2009, "Norvane", None, 0),
    ]
