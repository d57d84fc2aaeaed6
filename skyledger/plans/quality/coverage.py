"""Feed coverage metrics: completeness, reporting gaps and arrival delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    dayofmonth,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    last_day,
    lead,
    max_by,
    struct,
    to_date,
    xxhash64,
)

from skyledger.functions.exact import floor_div
from skyledger.functions.labels import rollup_level
from skyledger.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    epoch_hours,
    month_start,
    plus_hours,
)
from skyledger.operators.ordered import cumulative_counts, value_at
from skyledger.operators.readings import (
    ARRIVAL_ORDER,
    STATION_HOUR,
    readings_with_duplicates,
    readings,
)
from skyledger.preset import CODE, TEMPERATURE

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# 2^14 HyperLogLog buckets give a standard error of 0.8% in at most 16 kB.
_SKETCH_BITS = 14


def monthly_completeness(observations: DataFrame) -> DataFrame:
    """Compute the fraction of hours reported and the temperature count per station and month."""
    hourly = (
        readings(observations, TEMPERATURE)
        .groupBy(*STATION_HOUR)
        .agg(
            count("*").alias("readings"),
            max_by(TEMPERATURE, struct(*ARRIVAL_ORDER)).alias(TEMPERATURE),
        )
    )
    daily = hourly.groupBy(CODE, to_date("hour_start").alias("obs_day")).agg(
        F.sum("readings").alias("readings"),
        count("*").alias("hours"),
        count(TEMPERATURE).alias("temperatures"),
    )
    expected_hours = dayofmonth(last_day("obs_month")).cast("long") * 24
    return (
        daily.withColumn("obs_month", month_start("obs_day"))
        .groupBy(CODE, "obs_month")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("hours").alias("hours_reported"),
            expected_hours.alias("hours_expected"),
            F.sum("temperatures").alias("temperature_hours"),
            count_if(col("temperatures") == 24).alias("full_days"),
            (F.sum("hours") / expected_hours).alias("completeness"),
        )
    )


def reporting_gaps(observations: DataFrame) -> DataFrame:
    """Return each run of missing hours between two reported hours of a station."""
    reported_hours = (
        readings_with_duplicates(observations).select(*STATION_HOUR).distinct()
    )
    next_reported_hour = lead("hour_start").over(
        Window.partitionBy(CODE).orderBy("hour_start")
    )
    return (
        reported_hours.withColumn("resumed", next_reported_hour)
        .select(
            CODE,
            plus_hours("hour_start", 1).alias("gap_start"),
            plus_hours("resumed", -1).alias("gap_end"),
            (epoch_hours("resumed") - epoch_hours("hour_start") - 1).alias(
                "missing_hours"
            ),
        )
        .filter("missing_hours > 0")
    )


def arrival_delays(observations: DataFrame) -> DataFrame:
    """Count early and late readings and compute the exact p95 delay per region and day."""
    delay_micros = epoch_micros("received_at") - epoch_micros("hour_start")
    counts = (
        readings(observations, "region")
        .groupBy(
            "region",
            "obs_day",
            floor_div(delay_micros, MICROS_PER_SECOND).alias("delay"),
        )
        .count()
    )
    group_keys = ["region", "obs_day"]
    ranked = cumulative_counts(
        counts, group_keys, ["delay"], floor_div("delay", SECONDS_PER_HOUR)
    )
    return ranked.groupBy(group_keys).agg(
        F.sum("count").alias("readings"),
        expr("sum(if(delay < 0, count, 0)) AS early"),
        expr(f"sum(if(delay > {SECONDS_PER_HOUR}, count, 0)) AS over_hour"),
        expr(f"sum(if(delay > {SECONDS_PER_DAY}, count, 0)) AS over_day"),
        value_at("delay", floor_div(col("group_rows") * 95 - 1, 100)).alias(
            "p95_delay_s"
        ),
        F.max("delay").alias("max_delay_s"),
    )


def build_coverage_sketches(observations: DataFrame) -> DataFrame:
    """Build row counts and station-hour HLL sketches per arrival day, region and observed month."""
    sketch = hll_sketch_agg(xxhash64(*STATION_HOUR), _SKETCH_BITS)
    return (
        readings_with_duplicates(observations, "region")
        .withColumn("obs_month", month_start("hour_start"))
        .groupBy(to_date("received_at").alias("arrival_day"), "region", "obs_month")
        .agg(count("*").alias("rows_received"), sketch.alias("sketch"))
    )


def estimate_network_coverage(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct station-hours per region-month, region and overall."""
    return (
        sketches.rollup("region", "obs_month")
        .agg(
            rollup_level("region_month", "region", "all").alias("summary_level"),
            F.sum("rows_received").alias("rows_received"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("station_hours"),
        )
        .select(
            "summary_level", "region", "obs_month", "rows_received", "station_hours"
        )
    )
