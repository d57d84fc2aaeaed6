"""Extend the region-to-country lookup by reverse geocoding and backfill the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count, isnull, max_by

from skyledger.operators.addresses import STATION_POINT, latest_reply_parts
from skyledger.operators.joins import BROADCAST_ROWS, join_null_safe
from skyledger.sources.exports import write_parquet
from skyledger.sources.stored_table import StoredTable
from skyledger.workspace import materialize


def backfill_countries(
    store: StoredTable,
    replies: DataFrame,
    region_countries: DataFrame,
    lookup_path: str,
) -> DataFrame:
    """Backfill countries for regions missing from the lookup, by majority vote of their points.

    Writes the extended lookup with each entry's `origin`. Only partitions with rows to backfill
    are rewritten, so the job is idempotent. Returns one row per stored region.
    """
    vote_counts = materialize(_count_country_votes(store.read(), replies))
    geocoded = (
        vote_counts.filter("region != '' AND 2 * leading_votes > votes")
        .join(region_countries, "region", "left_anti")
        .selectExpr("region", "leader AS found", "'geocoded' AS origin")
    )
    existing_lookup = region_countries.selectExpr(
        "region", "country", "'lookup' AS origin"
    )
    lookup = materialize(existing_lookup.union(geocoded))
    write_parquet(lookup, lookup_path, mode="overwrite")

    rows_to_backfill = (
        store.read().filter(isnull("country")).join(geocoded, "region", "left_semi")
    )
    if partitions := store.partitions_of(rows_to_backfill):
        _backfill_partitions(store, partitions, geocoded)

    region_counts = (
        store.read().groupBy("region", "country").agg(count("*").alias("stored_rows"))
    )
    return (
        join_null_safe(region_counts, vote_counts, ["region"], "left")
        .join(lookup.drop("country"), "region", "left")
        .fillna({"origin": "unknown", "votes": 0})
        .select("region", "country", "origin", "votes", "stored_rows")
    )


def _backfill_partitions(
    store: StoredTable, partitions: list[str], geocoded: DataFrame
) -> None:
    """Rewrite the partitions, filling null countries from the `found` column of `geocoded`.

    Up to `BROADCAST_ROWS` regions are broadcast, so that each file is rewritten without a shuffle.
    Above that threshold the join may shuffle the rows, so the store repartitions them by day.
    """
    use_broadcast = geocoded.count() <= BROADCAST_ROWS
    stored = store.read_by_file(partitions) if use_broadcast else store.read(partitions)
    backfilled = stored.join(
        broadcast(geocoded) if use_broadcast else geocoded, "region", "left"
    )
    backfilled = backfilled.withColumn("country", coalesce("country", "found"))
    store.overwrite_partitions(
        backfilled.select(stored.columns), gathered=use_broadcast
    )


def _count_country_votes(stored: DataFrame, replies: DataFrame) -> DataFrame:
    """Count one vote per point with a geocoded state, and find each region's most common state."""
    states = latest_reply_parts(replies).filter("state != ''")
    votes = (
        stored.select("region", *STATION_POINT)
        .distinct()
        .join(states, list(STATION_POINT))
    )
    return (
        votes.groupBy("region", "state")
        .count()
        .groupBy("region")
        .agg(
            F.sum("count").alias("votes"),
            F.max("count").alias("leading_votes"),
            max_by("state", "count").alias("leader"),
        )
    )
