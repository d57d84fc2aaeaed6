"""Remove level shifts from station temperature series by iterative comparison with neighbours.

Nearby stations see correlated weather, so a persistent step in a station's daily deviation from
its neighbours (`excess`) suggests a relocation or a new instrument. Medians are used throughout,
so that a day in the wrong unit or a single shifted neighbour is not mistaken for a break.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    max_by,
    median,
    signum,
    sqrt,
    struct,
    to_date,
    when,
)

from skyledger.functions.exact import twice_median
from skyledger.operators.neighbours import neighbour_pairs, temperatures_and_neighbours
from skyledger.operators.readings import (
    STATION_DAY,
    STATION_HOUR,
    broadcast_per_station,
    aggregate_daily_means,
)
from skyledger.operators.spreading import estimate_num_partitions
from skyledger.preset import CODE, TEMPERATURE
from skyledger.workspace import materialize

# Median absolute difference between two standard normal values.
_MEDIAN_ABS_DIFF_PER_SIGMA = 0.954
# Standard deviation of the quantisation error from recording in tenths of a degree.
_NOISE_FLOOR = 0.1 / 12**0.5


@dataclass(frozen=True)
class BreakTest:
    """Settings for detecting breaks, the dates where deviations before and after differ most.

    The test compares `window_days` on each side, falling back to the whole segment if that finds
    no break. Each side needs `min_days`, and the step must be at least `min_errors` standard
    errors, so lower noise and longer segments allow smaller steps to be detected.
    """

    window_days: int = 7
    min_days: int = 4
    min_errors: float = 6.0


def homogenise_temperatures(
    observations: DataFrame, config: BreakTest = BreakTest()
) -> DataFrame:
    """Adjust every hourly temperature to the level of its station's latest segment.

    Each iteration compares stations with their neighbours' current adjusted values, splits
    segments at all detected breaks, and re-estimates every level, until no new break is found.
    One neighbour is enough. A station with too few days in common with its neighbours to be
    tested is left unadjusted, with `checked` set to false.
    """
    hourly, neighbours = temperatures_and_neighbours(observations)
    differences = materialize(
        neighbour_pairs(hourly, neighbours, "hour_start", TEMPERATURE)
        .groupBy(CODE, "neighbour_rank", to_date("hour_start").alias("obs_day"))
        .agg(avg(col(TEMPERATURE) - col("neighbour_value")).alias("difference"))
        .join(broadcast_per_station(neighbours), [CODE, "neighbour_rank"])
    )

    daily = aggregate_daily_means(hourly).withColumns(
        {"segment_no": lit(1), "adjustment": lit(0.0)}
    )
    num_partitions = estimate_num_partitions(differences)
    while True:
        scored = materialize(
            _with_break_evidence(
                _compute_neighbour_deviations(daily, differences, num_partitions),
                config,
            )
        )
        daily = materialize(
            _adjust_segments(
                daily, scored, _attribute_breaks(scored, neighbours, config), config
            )
        )
        if daily.filter("is_new_break").isEmpty():
            break

    hourly = hourly.repartition(estimate_num_partitions(hourly), *STATION_DAY)
    return hourly.join(daily, list(STATION_DAY)).select(
        *STATION_HOUR,
        TEMPERATURE,
        "segment_no",
        "adjustment",
        (col(TEMPERATURE) + col("adjustment")).alias("homogenised_temperature"),
        "checked",
    )


def _compute_neighbour_deviations(
    daily: DataFrame, differences: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute each unadjusted station's median daily deviation from its adjusted neighbours.

    Each pair's baseline offset is subtracted, so gaps in a neighbour's data cause no false steps.
    """
    neighbour_adjustments = daily.select(*STATION_DAY, "adjustment").toDF(
        "neighbour_code", "obs_day", "theirs"
    )
    pair_diff = col("difference") - col("theirs")
    baseline = median(pair_diff + col("adjustment")).over(
        Window.partitionBy(CODE, "neighbour_code")
    )
    return (
        differences.join(neighbour_adjustments, ["neighbour_code", "obs_day"])
        .join(daily, list(STATION_DAY))
        .repartition(num_partitions, CODE)
        .withColumn("excess", pair_diff - baseline)
        .groupBy(*STATION_DAY, "segment_no", "daily_mean")
        .agg(median("excess").alias("excess"), F.count("*").alias("neighbours"))
    )


def _with_break_evidence(deviations: DataFrame, config: BreakTest) -> DataFrame:
    """Add `evidence` to each day with a step that passes the break test.

    `evidence` ranks stations that show the same step by how likely each is to be its source. The
    largest step, weighted by neighbour count, ranks highest. Ties, as in an isolated pair, go to
    the station whose own daily mean shifted more.
    """
    segment_window = Window.partitionBy(CODE, "segment_no")
    day_window = segment_window.orderBy("obs_day")
    before_window = day_window.rowsBetween(-config.window_days, -1)
    after_window = day_window.rowsBetween(0, config.window_days - 1)
    centred_window = day_window.rowsBetween(-config.window_days, config.window_days)
    history_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    total, count = F.sum("smooth"), F.count("*")

    def abs_change(lag_days: int) -> Column:
        return F.abs(col("excess") - lag("excess", lag_days).over(day_window))

    def detect_step(
        sum_before: Column, num_before: Column, sum_after: Column, num_after: Column
    ) -> Column:
        step = sum_after / num_after - sum_before / num_before
        z_score = F.abs(step) / col("noise") / sqrt(1 / num_before + 1 / num_after)
        candidate = struct(
            z_score.alias("errors"), "daily_change", "obs_day", step.alias("step")
        )
        has_enough_days = least(num_before, num_after) >= config.min_days
        return when(has_enough_days, when(z_score >= config.min_errors, candidate))

    # A rolling median removes outliers without blurring steps.
    rolling_median = (
        twice_median(collect_list("excess").over(day_window.rowsBetween(-2, 2))) / 2
    )
    # Weather is autocorrelated, so three-day changes may show more noise than one-day changes.
    change_cols = {"daily_change": abs_change(1), "slow_change": abs_change(3)}
    median_change = greatest(
        *(median(name).over(Window.partitionBy(CODE)) for name in change_cols)
    )
    local_candidate = detect_step(
        total.over(before_window),
        count.over(before_window),
        total.over(after_window),
        count.over(after_window),
    )
    cumulative = total.over(history_window), count.over(history_window)
    segment_candidate = detect_step(
        *cumulative,
        total.over(segment_window) - cumulative[0],
        count.over(segment_window) - cumulative[1],
    )
    best_candidate = when(
        col("nearby") == F.max("nearby").over(centred_window), col("nearby")
    ).when(
        isnull(F.max("nearby").over(segment_window))
        & (col("overall") == F.max("overall").over(segment_window)),
        col("overall"),
    )
    weighted_step = F.round(
        F.abs("step") * sqrt(avg("neighbours").over(centred_window)), 6
    )
    station_shift = avg("daily_mean").over(after_window) - avg("daily_mean").over(
        before_window
    )
    evidence = struct(weighted_step, station_shift * signum("step"), CODE)
    return (
        deviations.withColumns({"smooth": rolling_median, **change_cols})
        .withColumn(
            "noise",
            greatest(median_change / _MEDIAN_ABS_DIFF_PER_SIGMA, lit(_NOISE_FLOOR)),
        )
        .withColumns({"nearby": local_candidate, "overall": segment_candidate})
        .withColumn("step", best_candidate["step"])
        .select(
            *STATION_DAY, "excess", when(isnotnull("step"), evidence).alias("evidence")
        )
    )


def _attribute_breaks(
    scored: DataFrame, neighbours: DataFrame, config: BreakTest
) -> DataFrame:
    """Return candidate breaks for which no neighbour has stronger evidence within `window_days`.

    Suppressed candidates are tested again in the next iteration.
    """
    candidates = scored.filter(isnotnull("evidence")).select(*STATION_DAY, "evidence")
    suppressed = (
        candidates.join(neighbours, CODE)
        .join(
            candidates.toDF("neighbour_code", "their_day", "theirs"), "neighbour_code"
        )
        .filter(F.abs(datediff("obs_day", "their_day")) <= config.window_days)
        .filter("theirs > evidence")
    )
    return candidates.select(*STATION_DAY).subtract(suppressed.select(*STATION_DAY))


def _adjust_segments(
    daily: DataFrame, scored: DataFrame, new_breaks: DataFrame, config: BreakTest
) -> DataFrame:
    """Renumber the segments and compute the adjustment that aligns each with the latest one."""
    station_window = Window.partitionBy(CODE)
    cumulative_breaks = (
        count_if("is_new_break").over(station_window.orderBy("obs_day")).cast("int")
    )
    adjustment = max_by("level", "segment_no").over(station_window) - col("level")
    return (
        daily.select(*STATION_DAY, "daily_mean", "segment_no")
        .join(scored, list(STATION_DAY), "left")
        .join(
            new_breaks.withColumn("is_new_break", lit(True)), list(STATION_DAY), "left"
        )
        .withColumn("segment_no", col("segment_no") + cumulative_breaks)
        .withColumn(
            "level", median("excess").over(Window.partitionBy(CODE, "segment_no"))
        )
        .withColumn("adjustment", coalesce(adjustment, lit(0.0)))
        .withColumn(
            "checked", F.count("excess").over(station_window) >= 2 * config.min_days
        )
        .select(
            *STATION_DAY,
            "daily_mean",
            "segment_no",
            "adjustment",
            "checked",
            "is_new_break",
        )
    )
