"""Test that sketch and sample estimates stay within their stated error bounds."""

import math

import numpy as np
import pytest
from support import query_duckdb, collect_sorted_tuples

from skyledger.plans.quality import queries


def test_approx_percentiles_are_within_rank_tolerance(spark, awkward_dir):
    exact = query_duckdb(
        awkward_dir,
        """SELECT forecast_site_code, measure, list(value ORDER BY value)
           FROM (SELECT unnest(good) FROM checked_reports) UNPIVOT (value FOR measure IN (
               wind_speed, wind_gust, visibility, screen_temperature, pressure))
           WHERE forecast_site_code IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    ).fetchall()
    actual = collect_sorted_tuples(
        queries.approx_measure_percentiles(spark, awkward_dir)
    )
    assert [row[:3] for row in actual] == [
        (code, measure, len(values)) for code, measure, values in exact
    ]
    for row, (_, _, values) in zip(actual, exact):
        rank_tolerance = 0.002 * len(values) + 1
        for quantile, estimate in zip((0.01, 0.5, 0.99), row[3:]):
            ranks = np.flatnonzero(np.array(values) == estimate) + 1
            assert np.abs(ranks - quantile * len(values)).min() <= rank_tolerance
