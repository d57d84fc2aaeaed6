"""Test statistical fits against NumPy on the full series, and trained models on held-out hours."""

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from support import (
    START,
    assert_same_rows,
    query_duckdb,
    make_feed,
    make_report,
    collect_sorted_tuples,
)

from skyledger.plans.models import (
    analogues,
    clusters,
    forecasts,
    homogenisation,
    patterns,
    queries,
    weibull,
)
from skyledger.preset import CODE, TEMPERATURE
from skyledger.sources.tables import read_observations

CUTOFF = "TIMESTAMP '2024-04-01'"


def load_non_null_station_hours(data_dir, *columns):
    not_null_filter = " AND ".join(f"{name} IS NOT NULL" for name in columns)
    return query_duckdb(
        data_dir, f"SELECT * FROM station_hours WHERE {not_null_filter}"
    ).df()


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize(
    "forecast, lead_hours",
    [(forecasts.forecast_temperature, 6), (forecasts.forecast_fog, 3)],
)
def test_forecast_does_not_leak_future_data(spark, tmp_path, forecast, lead_hours):
    def get_first_prediction(model_name, perturbation):
        rng = np.random.default_rng(0)
        reports = []
        for hour in range(610):
            value = rng.uniform(0, 20) + perturbation * (hour > 600 - lead_hours)
            reports.append(
                make_report(
                    hour=hour, screen_temperature=value, visibility=value // 0.01
                )
            )
        predictions_df = forecast(
            make_feed(spark, reports),
            START + timedelta(hours=600),
            f"{tmp_path}/{model_name}",
        )
        return collect_sorted_tuples(predictions_df)[0][-1]

    assert get_first_prediction("calm", 0) == pytest.approx(
        get_first_prediction("disturbed", 25)
    )


def test_temperature_forecast_falls_back_to_persistence_without_training_data(
    spark, tmp_path
):
    reports = [make_report(hour=0, screen_temperature=3.0), make_report(hour=6)]
    predictions_df = forecasts.forecast_temperature(
        make_feed(spark, reports), START, f"{tmp_path}/model"
    )
    assert collect_sorted_tuples(
        predictions_df, "actual_temperature", "predicted_temperature"
    ) == [(8.0, 3.0)]


@pytest.mark.parametrize(
    "model, expected",
    [
        (forecasts.forecast_temperature, 8.0),
        (forecasts.forecast_fog, 0.0),
        (forecasts.impute_weather_group, "clear"),
    ],
)
def test_short_constant_history_yields_constant_prediction(
    spark, tmp_path, model, expected
):
    reports = [
        make_report(hour=hour, significant_weather_code=1.0) for hour in range(0, 15, 3)
    ]
    predictions_df = model(
        make_feed(spark, reports), START + timedelta(hours=12), f"{tmp_path}/model"
    )
    assert [row[-1] for row in collect_sorted_tuples(predictions_df)] == [expected]
    assert (tmp_path / "model").exists()


def test_weibull_fits_maximise_likelihood(spark):
    rng = np.random.default_rng(0)
    speeds = {
        2000: np.rint(12 * rng.weibull(2, 300)),
        2001: np.array([254.0] * 47 + [253.0]),
        2002: np.array([1.0] * 40 + [254.0] * 10),
        2003: np.array([7.0] * 60),
        2004: np.array([0.0, *range(1, 48)]),
    }
    reports = [
        make_report(c, hour, wind_speed=v)
        for c in speeds
        for hour, v in enumerate(speeds[c])
    ]
    fits = collect_sorted_tuples(weibull.fit_weibull(make_feed(spark, reports)))
    assert [fit[0] for fit in fits] == [2000, 2001, 2002]
    for code, hour_count, shape, scale, p99 in fits:
        scaled = (speeds[code][speeds[code] > 0] / scale) ** shape
        assert hour_count == len(scaled)
        assert scaled.mean() == pytest.approx(1, abs=1e-9)
        assert (np.log(scaled) * (scaled - 1)).mean() == pytest.approx(1, abs=1e-9)
        assert math.exp(-((p99 / scale) ** shape)) == pytest.approx(0.01)


def test_climate_clusters_are_compact_and_numbered_by_station_code(spark, medium_dir):
    clusters_pdf = to_pandas(
        queries.station_climate_clusters(spark, medium_dir)
    ).sort_values(CODE)
    assert clusters_pdf.cluster_id.unique().tolist() == [0, 1, 2, 3]
    features = clusters_pdf[
        ["mean_temperature", "temperature_spread", "mean_wind_speed"]
    ]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(clusters_pdf.cluster_id).mean().to_numpy()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters_pdf.cluster_id).all()
    assert squared_distances.min(axis=1).sum() <= 0.55 * scaled.size


@pytest.mark.parametrize(
    "levels, expected", [([5.0], [0]), ([9.0, 1.1, 9.0], [0, 1, 0])]
)
def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, levels, expected):
    reports = [
        make_report(2000 + i, hour, screen_temperature=temperature)
        for i, temperature in enumerate(levels)
        for hour in range(48)
    ]
    assert [
        row[-1]
        for row in collect_sorted_tuples(
            clusters.fit_climate_clusters(make_feed(spark, reports))
        )
    ] == expected


def assert_patterns_match(daily_means_pdf, observations_df):
    singular_vectors, singular_values, _ = np.linalg.svd(
        daily_means_pdf.sub(daily_means_pdf.mean(axis=1), axis=0).fillna(0)
    )
    expected = [
        (
            n + 1,
            code,
            loading * np.sign(max(vector, key=abs)),
            singular_values[n] ** 2 / (singular_values**2).sum(),
        )
        for n, vector in enumerate(singular_vectors.T[:3])
        for code, loading in zip(daily_means_pdf.index, vector)
    ]
    patterns_df = patterns.compute_temperature_patterns(observations_df)
    np.testing.assert_allclose(collect_sorted_tuples(patterns_df), expected, atol=1e-8)


def test_patterns_converge_on_years_of_pure_noise(spark):
    daily_means_pdf = pd.DataFrame(
        np.random.default_rng(0).normal(10, 3, (130, 1100)), range(2000, 2130)
    )
    cells = daily_means_pdf.stack().items()
    reports = [
        make_report(code, 24 * day, screen_temperature=mean)
        for (code, day), mean in cells
    ]
    assert_patterns_match(daily_means_pdf, make_feed(spark, reports))


@pytest.mark.parametrize(
    "swing, expected", [(0, []), (1, [(1, 2000, 0.7071), (1, 2001, -0.7071)])]
)
def test_zero_variance_patterns_are_excluded(spark, swing, expected):
    reports = [
        make_report(code, 24 * day, screen_temperature=0.1 + sign * swing * day)
        for code, sign in ((2000, -1), (2001, 1))
        for day in range(7)
    ]
    patterns_df = patterns.compute_temperature_patterns(make_feed(spark, reports))
    assert (
        collect_sorted_tuples(
            patterns_df.select("pattern_no", CODE, F.round("loading", 4))
        )
        == expected
    )


def test_analogues_are_independent_of_block_size(spark, awkward_dir):
    observations_df = read_observations(spark, awkward_dir)
    expected_df = analogues.find_analogue_days(observations_df)
    assert_same_rows(
        analogues.find_analogue_days(observations_df, block_days=2), expected_df
    )


def test_homogenisation_removes_only_injected_shifts(spark):
    def get_shift(code, day):
        injected_shifts = {
            2000: 3.0 * (day >= 15) - 1.5 * (day >= 40),
            2003: -2.0 * (20 <= day < 30),
        }
        return injected_shifts.get(code, 0)

    rng = np.random.default_rng(0)
    base_temperatures = rng.normal(10, 4, 60 * 24)

    def simulate_temperature(code, hour):
        return (
            base_temperatures[hour]
            + code % 3
            + get_shift(code, hour // 24)
            + rng.normal(0, 0.3)
        )

    reports = [
        make_report(
            code,
            hour,
            latitude=code % 10 / 10,
            screen_temperature=simulate_temperature(code, hour),
        )
        for code in range(2000, 2008)
        for hour in range(0, 60 * 24, 6)
        if rng.random() > 0.1
    ]
    reports += [
        make_report(2010, h, latitude=60.0, screen_temperature=h / 10)
        for h in range(300)
    ]
    result_pdf = to_pandas(
        homogenisation.homogenise_temperatures(make_feed(spark, reports))
    )

    days = (result_pdf.hour_start - START).dt.days
    expected_adjustments = [
        get_shift(code, 59) - get_shift(code, day)
        for code, day in zip(result_pdf[CODE], days)
    ]
    assert len(result_pdf) == len(reports)
    actual_adjustments = result_pdf.homogenised_temperature - result_pdf[TEMPERATURE]
    np.testing.assert_allclose(actual_adjustments, expected_adjustments, atol=0.25)
    segment_counts = result_pdf.groupby(CODE).segment_no.max()
    assert segment_counts[segment_counts > 1].to_dict() == {2000: 3, 2003: 3}


def test_homogenisation_handles_small_shifts_and_sparse_networks(spark):
    # Four widely separated networks of six, three, two and one stations.
    latitudes = {2000 + n: n / 10 for n in range(6)} | {
        2010: 20.0,
        2011: 20.1,
        2012: 20.2,
    }
    latitudes |= {2020: 40.0, 2021: 40.1, 2030: 60.0}
    injected_shifts = {2002: 0.8, 2004: -0.2, 2011: 5.0, 2020: 4.0}
    rng = np.random.default_rng(0)
    base_temperatures = rng.normal(10, 2, 40 * 24)

    def simulate_temperature(code, hour):
        return (
            base_temperatures[hour]
            + injected_shifts.get(code, 0) * (hour >= 20 * 24)
            + rng.normal(0, 0.05)
        )

    reports = [
        make_report(
            code,
            hour,
            latitude=latitude,
            screen_temperature=simulate_temperature(code, hour),
        )
        for code, latitude in latitudes.items()
        for hour in range(0, 40 * 24, 6)
    ]
    result_pdf = to_pandas(
        homogenisation.homogenise_temperatures(make_feed(spark, reports))
    )
    expected_adjustments = result_pdf[CODE].map(injected_shifts).fillna(0) * (
        (result_pdf.hour_start - START).dt.days < 20
    )
    np.testing.assert_allclose(result_pdf.adjustment, expected_adjustments, atol=0.05)
    assert set(result_pdf[result_pdf.adjustment != 0][CODE]) == set(injected_shifts)
    assert set(result_pdf[~result_pdf.checked][CODE]) == {2030}
