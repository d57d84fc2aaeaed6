"""Nearest-neighbour search for each complete day's most similar earlier day at the same station."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    date_add,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    min_by,
    row_number,
    sequence,
    sqrt,
    struct,
    unix_date,
    when,
)

from skyledger.functions.exact import MILLION, floor_div, to_millionths
from skyledger.operators.readings import STATION_DAY, hourly_temperatures
from skyledger.preset import CODE, TEMPERATURE

_MATCH_SCHEMA = f"{CODE} bigint, obs_day date, analogue_day date, following_mean double, squares bigint"


def find_analogue_days(observations: DataFrame, block_days: int = 1024) -> DataFrame:
    """Return each complete day's analogue and the mean temperature of the day after the analogue.

    The analogue is the earlier complete day with the lowest sum of squared hourly differences.
    The search is exhaustive, and ties go to the most recent day. Each station's days are split
    into blocks, and a task compares two blocks in one exact matrix product, keeping one match per
    day. This bounds memory by `block_days` and avoids shuffling pairs of days.
    """

    def find_best_matches(days: pa.Table) -> pa.Table:
        days = days.sort_by([("obs_day", "descending")])
        block_ids = days["block"].to_numpy()
        dates = days["obs_day"].to_numpy()
        curves = days["curve"].combine_chunks().flatten().to_numpy().reshape(-1, 24)
        query_idx = np.flatnonzero(block_ids == days["later_block"][0].as_py())
        candidate_idx = np.flatnonzero(block_ids == days["earlier_block"][0].as_py())
        query_idx = query_idx[dates[query_idx] > dates[candidate_idx].min()]

        sq_norms = (curves**2).sum(axis=1)
        sq_distances = (
            sq_norms[query_idx, None]
            + sq_norms[candidate_idx]
            - 2 * curves[query_idx] @ curves[candidate_idx].T
        )
        sq_distances[dates[query_idx, None] <= dates[candidate_idx]] = np.iinfo(
            np.int64
        ).max
        matches = days.take(candidate_idx[sq_distances.argmin(axis=1)])
        return (
            days.select(STATION_DAY)
            .take(query_idx)
            .append_column("analogue_day", matches["obs_day"])
            .append_column("following_mean", matches["following_mean"])
            .append_column("squares", pa.array(sq_distances.min(axis=1)))
        )

    station_window = Window.partitionBy(CODE)
    block_cols = {
        "block": floor_div(
            row_number().over(station_window.orderBy("obs_day")) - 1, block_days
        ),
        "last_block": floor_div(count("*").over(station_window) - 1, block_days),
    }
    block_pair_cols = {
        "later_block": greatest("block", "other_block"),
        "earlier_block": least("block", "other_block"),
    }
    match_order = struct("squares", -unix_date("analogue_day"))
    return (
        _get_complete_days(observations)
        .withColumns(block_cols)
        .withColumn("other_block", explode(sequence(lit(0), "last_block")))
        .withColumns(block_pair_cols)
        .repartition(CODE, *block_pair_cols)
        .groupBy(CODE, *block_pair_cols)
        .applyInArrow(find_best_matches, _MATCH_SCHEMA)
        .groupBy(*STATION_DAY)
        .agg(
            min_by("analogue_day", match_order).alias("analogue_day"),
            (sqrt(F.min("squares") / 24) / MILLION).alias("rms_difference"),
            min_by("following_mean", match_order).alias("following_mean"),
        )
    )


def _get_complete_days(observations: DataFrame) -> DataFrame:
    """Return days with all 24 temperatures, as a `curve` in millionths, and the next day's mean."""
    curve_sql = ", ".join(f"max(if(hour = {hour}, exact, NULL))" for hour in range(24))
    day_window = Window.partitionBy(CODE).orderBy("obs_day")
    has_next_day = lead("obs_day").over(day_window) == date_add("obs_day", 1)
    return (
        hourly_temperatures(observations)
        .withColumns(
            {"hour": F.hour("hour_start"), "exact": to_millionths(TEMPERATURE)}
        )
        .groupBy(*STATION_DAY)
        .agg(
            expr(f"array({curve_sql}) AS curve"),
            count("*").alias("hours"),
            avg(TEMPERATURE).alias("daily_mean"),
        )
        .withColumn(
            "following_mean", when(has_next_day, lead("daily_mean").over(day_window))
        )
        .filter("hours = 24")
        .select(*STATION_DAY, "curve", "following_mean")
    )
