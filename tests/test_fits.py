"""Compare fitted models with dense NumPy reference solutions on sample and edge-case data."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from gaugehouse.models import analogues, climatology, extremes, patterns, zones
from gaugehouse.models.trends import SeasonalPairs
from gaugehouse.plans.snapshot import Snapshot
from tests.support import (
    FIRST_DAY,
    make_daily_df,
    make_df,
    make_locations_df,
    to_sorted_tuples,
)


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def days(request, spark):
    return Snapshot(spark, request.getfixturevalue(request.param)).days()


def extract_series(daily_df, measure="avg_temperature"):
    series = defaultdict(dict)
    non_null_df = daily_df.dropna(subset=measure)
    for location_id, day, value in to_sorted_tuples(
        non_null_df, "location_id", "period_start", measure
    ):
        series[location_id][day] = value
    return series


def fit_least_squares(predictors, values):
    design_matrix = np.column_stack([np.ones(len(values)), *predictors])
    coefficients = np.linalg.lstsq(design_matrix, values)[0]
    return [
        *coefficients,
        np.sqrt(np.mean((design_matrix @ coefficients - values) ** 2)),
    ]


def test_seasonal_model_matches_least_squares(days):
    expected = []
    for location_id, series in sorted(extract_series(days).items()):
        if len(series) >= 365:
            years = np.array([(day - FIRST_DAY).days for day in series]) / 365.25
            predictors = [years, np.cos(math.tau * years), np.sin(math.tau * years)]
            fit = fit_least_squares(predictors, list(series.values()))
            expected.append(pytest.approx((location_id, len(series), *fit), abs=1e-6))
    assert (
        expected and to_sorted_tuples(climatology.fit_seasonal_model(days)) == expected
    )


@pytest.mark.parametrize(("n_locations", "n_latitudes"), [(12, 12), (12, 2), (9, 9)])
def test_lapse_rates_require_enough_locations_and_distinct_latitudes(
    spark, n_locations, n_latitudes
):
    rng = np.random.default_rng(2)
    latitudes = np.resize(rng.uniform(40, 42, n_latitudes), n_locations)
    elevations = rng.uniform(0, 3000, n_locations)
    temperatures = (
        30 - 0.0065 * elevations - latitudes / 3 + rng.normal(size=n_locations)
    )
    locations = {n: (latitudes[n], 0.0, elevations[n]) for n in range(n_locations)}
    locations |= {90: (95.0, 0.0, 1.0), 91: (41.0, 0.0, math.nan), 92: (41.0, 1.0, 1.0)}
    series = {n: [value] * 20 for n, value in enumerate(temperatures)}
    series |= {90: [0.0] * 20, 91: [0.0] * 20, 92: [0.0] * 19 + [None]}

    fits_df = climatology.fit_lapse_rates(
        make_daily_df(spark, series), make_locations_df(spark, locations)
    )
    expected_fit = fit_least_squares(
        [elevations / 1000, latitudes / 90, (latitudes / 90) ** 2], temperatures
    )
    [(month, n_actual, *actual_fit)] = to_sorted_tuples(fits_df)
    assert (month, n_actual) == (FIRST_DAY, n_locations)
    assert actual_fit == (
        pytest.approx(expected_fit, abs=1e-4) if n_latitudes == 12 else [None] * 5
    )


def test_gumbel_fits_solve_the_likelihood_equations(days):
    monthly_maxima = {}
    for location_id, series in extract_series(days, "total_precipitation").items():
        amounts_by_month = defaultdict(list)
        for day, amount in series.items():
            amounts_by_month[day.year, day.month].append(amount)
        monthly_maxima[location_id] = np.array(
            [
                max(amounts)
                for amounts in amounts_by_month.values()
                if len(amounts) >= 20
            ]
        )

    actual = to_sorted_tuples(extremes.estimate_return_levels(days))
    assert [row[0] for row in actual] == sorted(
        n for n in monthly_maxima if len(monthly_maxima[n]) >= 12
    )
    for location_id, n_months, observed_max, mu, scale, return_level in actual:
        maxima = monthly_maxima[location_id]
        assert (n_months, observed_max) == (len(maxima), maxima.max())
        if np.ptp(maxima) == 0:
            assert mu is scale is return_level is None
        else:
            z = (maxima - mu) / scale
            assert [np.mean(np.exp(-z)), np.mean(z - z * np.exp(-z))] == pytest.approx(
                [1, 1]
            )
            assert math.exp(-math.exp((mu - return_level) / scale)) == pytest.approx(
                119 / 120
            )


def test_pattern_modes_are_the_leading_singular_vectors(days):
    series = extract_series(days)
    dates = sorted({day for values in series.values() for day in values})
    rows = [[values.get(day, np.nan) for day in dates] for values in series.values()]
    matrix = np.ma.masked_invalid(rows)
    for month in range(1, 13):
        month_mask = [day.month == month for day in dates]
        matrix[:, month_mask] -= matrix[:, month_mask].mean(axis=1, keepdims=True)
    _, singular_values, singular_vectors = np.linalg.svd(
        matrix.filled(0), full_matrices=False
    )

    actual = to_sorted_tuples(patterns.compute_pattern_modes(days))
    assert [row[:2] for row in actual] == [
        (mode, day) for mode in (1, 2, 3) for day in dates
    ]
    amplitudes, variance_shares = np.array([row[2:] for row in actual]).T.reshape(
        2, 3, -1
    )
    assert np.abs(amplitudes @ singular_vectors[:3].T) == pytest.approx(
        np.eye(3), abs=1e-3
    )
    assert variance_shares[:, 0] == pytest.approx(
        singular_values[:3] ** 2 / (singular_values**2).sum()
    )
    assert (amplitudes.max(axis=1) >= -amplitudes.min(axis=1)).all()


def test_low_rank_input_yields_fewer_modes(spark):
    modes_df = patterns.compute_pattern_modes(
        make_daily_df(spark, {1: [0.0, 0.0, 3.0], 2: [0.1] * 3, 3: [None]})
    )
    assert (
        to_sorted_tuples(modes_df, "mode_no", "variance_share")
        == [(1, pytest.approx(1))] * 3
    )


def test_locations_are_assigned_to_nearest_zone_centroid(days):
    actual = np.array(to_sorted_tuples(zones.cluster_climate_zones(days)))
    features = actual[:, 1:4]
    labels = actual[:, 4].astype(int) - 1
    actual_distances = actual[:, 5]
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == n].mean(axis=0) for n in range(5)])
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert (np.diff(centroids[:, 0]) > 0).all()
    assert actual_distances == pytest.approx(distances.min(axis=1), abs=1e-6)
    assert (actual_distances**2).sum() <= 0.4 * (points**2).sum()


def test_locations_with_identical_features_yield_fewer_zones(spark):
    series = {1: [9.0] * 180, 2: [9.0] * 180, 3: [1.0] * 180, 4: [5.0] * 179}
    zones_df = zones.cluster_climate_zones(make_daily_df(spark, series))
    assert to_sorted_tuples(zones_df, "location_id", "zone_no") == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]


@pytest.mark.parametrize("n_locations", [1, 4, 3000])
def test_analogues_approximate_nearest_neighbours_with_duplicate_profiles(
    spark, n_locations
):
    rng = np.random.default_rng(4)
    seasonal_cycle = np.cos(np.arange(12) * math.tau / 12)
    annual_mean, amplitude = rng.uniform(-10, 25, (2, n_locations, 1))
    profiles = (
        annual_mean + amplitude * seasonal_cycle + rng.normal(0, 1, (n_locations, 12))
    )
    profiles[::3] = profiles[0]
    profiles_df = make_df(
        spark, enumerate(profiles.tolist()), "location_id long, profile array<double>"
    )
    distances = np.sqrt(
        sum(np.subtract.outer(month, month) ** 2 for month in profiles.T)
    )
    sorted_distances = np.sort(distances, axis=1)

    actual = to_sorted_tuples(analogues.find_nearest_profiles(profiles_df))
    ranks = range(1, min(6, n_locations))
    assert [row[:2] for row in actual] == [
        (n, rank) for n in range(n_locations) for rank in ranks
    ]
    assert len(
        {(n, neighbour) for n, _, neighbour, _ in actual if n != neighbour}
    ) == len(actual)
    assert all(
        abs(distance - distances[n, neighbour]) < 1e-9
        for n, _, neighbour, distance in actual
    )
    n_within_tolerance = sum(
        distance <= 1.2 * sorted_distances[n, rank] + 1e-9
        for n, rank, _, distance in actual
    )
    assert n_within_tolerance >= 0.97 * len(actual)


def test_yearly_profile_requires_all_twelve_months(spark):
    profiles_df = analogues.compute_yearly_profiles(
        make_daily_df(spark, {1: [2.0] * 335, 2: [2.0] * 334})
    )
    assert to_sorted_tuples(profiles_df) == [(1, [2.0] * 12)]


@pytest.mark.parametrize("decimals", [0, 6])
def test_median_slope_matches_brute_force(decimals):
    dates = np.arange("1966-01-01", "1974-01-01", dtype="datetime64[D]")
    values = (
        np.random.default_rng(6).normal(np.arange(len(dates)) / 900, 3).round(decimals)
    )
    years, months = divmod(dates.astype("datetime64[M]").astype(int), 12)
    earlier, later = np.nonzero((months[:, None] == months) & (years[:, None] < years))
    slopes = (values[later] - values[earlier]) / (years[later] - years[earlier])

    summary = list(SeasonalPairs(dates.astype(int), values).summary().values())
    expected = [len(slopes), (slopes > 0).sum(), (slopes < 0).sum(), np.median(slopes)]
    assert summary == pytest.approx(expected, abs=1e-10)
