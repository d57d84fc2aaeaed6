"""Single change-point detection on each station's temperatures, relative to its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    expr,
    least,
    row_number,
    size,
)

from skyledger.functions.exact import twice_median
from skyledger.operators.neighbours import (
    temperatures_and_neighbours,
    with_neighbour_values,
)
from skyledger.operators.readings import STATION_DAY, aggregate_daily_means
from skyledger.preset import CODE
from skyledger.workspace import materialize

_HALF_HUNDREDTHS_PER_DEGREE = 200


def detect_break_points(
    observations: DataFrame, min_days: int = 10, min_segment_days: int = 3
) -> DataFrame:
    """Find the best split in each station's daily deviations from its neighbours' median.

    A split's score is its squared `shift` times the lengths of both segments. Deviations are
    integers in half-hundredths of a degree, so scores can be compared as exact fractions.
    """
    hourly, neighbours = temperatures_and_neighbours(observations)
    daily = materialize(aggregate_daily_means(hourly))
    with_neighbours = with_neighbour_values(daily, neighbours, "obs_day", "hundredths")
    deviations = (
        with_neighbours.withColumn("present", array_compact("neighbour_values"))
        .filter(size("present") > 0)
        .select(
            *STATION_DAY,
            (2 * col("hundredths") - twice_median("present")).alias("excess"),
        )
    )
    sq_contrast = "CAST(contrast AS DECIMAL(18)) * CAST(contrast AS DECIMAL(18))"
    score_window = Window.partitionBy(CODE).orderBy(
        expr(f"{sq_contrast} DIV pairs").desc(),
        expr(
            f"CAST({sq_contrast} % pairs AS DECIMAL(27, 14)) / CAST(pairs AS DECIMAL(13))"
        ).desc(),
        "obs_day",
    )
    contrast_per_degree = col("pairs") * _HALF_HUNDREDTHS_PER_DEGREE
    return (
        _compute_split_stats(deviations)
        .filter(
            (col("days") >= min_days) & (least("earlier", "later") >= min_segment_days)
        )
        .withColumn("place", row_number().over(score_window))
        .filter("place = 1")
        .select(
            CODE,
            "days",
            col("obs_day").alias("break_day"),
            (col("contrast") / contrast_per_degree).alias("shift"),
            (F.abs("contrast") >= contrast_per_degree).alias("suspect"),
        )
    )


def _compute_split_stats(deviations: DataFrame) -> DataFrame:
    """Add statistics for a candidate split of the station's series just before each day.

    `earlier` and `later` count the days on each side, and `contrast / pairs` is the mean after
    the split minus the mean before it.
    """
    station_window = Window.partitionBy(CODE)
    before_window = station_window.orderBy("obs_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    num_days = count("*").over(station_window)
    num_before = count("*").over(before_window)
    return deviations.withColumns(
        {
            "days": num_days,
            "earlier": num_before,
            "later": num_days - num_before,
            "pairs": num_before * (num_days - num_before),
            "contrast": num_before * F.sum("excess").over(station_window)
            - num_days * F.sum("excess").over(before_window),
        }
    )
