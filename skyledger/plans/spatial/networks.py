"""Graph analyses of nearby stations: connected components and label propagation."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_distinct, explode, lit, mode, pmod

from skyledger.functions.times import epoch_hours, plus_hours
from skyledger.operators.components import with_component
from skyledger.operators.curation import with_country
from skyledger.operators.neighbours import neighbours_of, station_neighbours
from skyledger.operators.proximity import spanning_links
from skyledger.operators.readings import (
    STATION_HOUR,
    broadcast_per_station,
    readings_with_duplicates,
    latest,
    station_hours,
    station_positions,
)
from skyledger.operators.spans import hours_interval, with_span_start
from skyledger.preset import CODE, CODE_LIMIT
from skyledger.workspace import materialize


def group_colocated_stations(
    observations: DataFrame, radius_m: int = 1_000
) -> DataFrame:
    """Group stations connected by hops of up to `radius_m`, keyed by the group's lowest code."""
    positions = materialize(station_positions(observations))
    edges = spanning_links(positions.withColumnRenamed(CODE, "node"), radius_m)
    members = with_component(positions.select(CODE), CODE, edges).toDF(
        CODE, "group_code"
    )
    group_sizes = members.groupBy("group_code").agg(F.count("*").alias("group_size"))
    return members.join(group_sizes, "group_code").select(
        CODE, "group_code", "group_size"
    )


def detect_storm_systems(observations: DataFrame, min_speed_mph: int = 32) -> DataFrame:
    """Detect storm systems as connected components of windy station-hours.

    Two station-hours are connected if they are at most an hour apart at the same or neighbouring
    stations. A station's consecutive windy hours collapse into one node to keep the graph small.
    """
    windy_hours = station_hours(observations, "wind_speed").filter(
        col("wind_speed") >= min_speed_mph
    )
    node_id = epoch_hours("span_start") * CODE_LIMIT + col(CODE)
    runs = with_span_start(windy_hours, [CODE], "hour_start", hours_interval(1))
    windy_hours = materialize(
        runs.select(*STATION_HOUR, "wind_speed", node_id.alias("node"))
    )

    adjacent_hours = array([plus_hours("hour_start", offset) for offset in (-1, 0, 1)])
    neighbour_nodes = windy_hours.select(*STATION_HOUR, "node").toDF(
        "neighbour_code", "hour_start", "other"
    )
    edges = (
        windy_hours.join(broadcast_per_station(station_neighbours(observations)), CODE)
        .select("node", "neighbour_code", explode(adjacent_hours).alias("hour_start"))
        .join(neighbour_nodes, ["neighbour_code", "hour_start"])
        .select("node", "other")
        .distinct()
    )
    return (
        with_component(windy_hours, "node", edges)
        .groupBy("component")
        .agg(
            F.min("hour_start").alias("first_hour"),
            pmod("component", CODE_LIMIT).alias("first_code"),
            F.max("hour_start").alias("last_hour"),
            F.count("*").alias("station_hours"),
            count_distinct(CODE).alias("stations"),
            F.max("wind_speed").alias("peak_speed"),
        )
        .drop("component")
    )


def infer_regions(observations: DataFrame, region_countries: DataFrame) -> DataFrame:
    """Impute missing regions with the mode of the neighbours' regions, iterating to convergence.

    `found_in_round` is the iteration that assigned the region, or 0 if the station reported it.
    """
    positions = materialize(station_positions(observations))
    neighbours = materialize(neighbours_of(positions))
    reported = latest(
        readings_with_duplicates(observations, "region"), [CODE], ["region"]
    ).dropna()
    labelled = materialize(reported.withColumn("found_in_round", lit(0)))

    for iteration in count(1):
        neighbour_regions = labelled.select(col(CODE).alias("neighbour_code"), "region")
        newly_labelled = (
            neighbours.join(labelled, CODE, "left_anti")
            .join(neighbour_regions, "neighbour_code")
            .groupBy(CODE)
            .agg(mode("region", deterministic=True).alias("region"))
            .withColumn("found_in_round", lit(iteration))
        )
        labelled = materialize(labelled.unionByName(newly_labelled))
        if labelled.filter(col("found_in_round") == iteration).isEmpty():
            break

    stations = with_country(positions.join(labelled, CODE, "left"), region_countries)
    return stations.select(CODE, "region", "country", "found_in_round")
