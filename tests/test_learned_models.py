"""Tests for the trained models on held-out days and on synthetic networks with injected faults."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from gaugehouse.models import faults, forecasts, homogenisation
from gaugehouse.operators.history import DAY_KEY
from gaugehouse.plans import models
from gaugehouse.plans.snapshot import Snapshot
from tests.support import (
    FIRST_DAY,
    assert_same_rows,
    make_daily_df,
    make_df,
    make_locations_df,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return Snapshot(spark, sample_dir)


def compute_error_ratio(results_df, actual_col, prediction_col, baseline_col):
    actuals, *predictions = np.array(
        to_sorted_tuples(
            results_df.dropna(subset=actual_col),
            actual_col,
            prediction_col,
            baseline_col,
        )
    ).T
    assert len(actuals) > 1000
    return np.divide(
        *(np.linalg.norm(prediction - actuals) for prediction in predictions)
    )


def perturb_measures(daily_df, condition):
    measures = ("avg_temperature", "total_precipitation")
    return daily_df.withColumns(
        {name: col(name) + 9 * condition.cast("int") for name in measures}
    )


def assert_no_future_leakage(forecast_fn, results_df, tables, column):
    cutoff = results_df.agg(F.min("period_start")).first()[0] + timedelta(10)
    perturbed_df = perturb_measures(tables.days(), col("period_start") >= cutoff)
    forecast_dfs = results_df, forecast_fn(perturbed_df, tables["locations"])
    through_cutoff_dfs = (
        df.filter(col("period_start") <= cutoff).select(*DAY_KEY, column)
        for df in forecast_dfs
    )
    assert_same_rows(*through_cutoff_dfs, error=1e-6)


def test_temperature_forecast_beats_persistence_baseline(tables):
    results_df = forecasts.forecast_temperature(tables.days(), tables["locations"])
    columns = "actual_temperature", "predicted_temperature", "previous_temperature"
    assert compute_error_ratio(results_df, *columns) <= 0.97
    assert results_df.select("period_start").distinct().count() == forecasts.TEST_DAYS
    assert_no_future_leakage(
        forecasts.forecast_temperature, results_df, tables, columns[1]
    )


def test_wet_day_forecast_beats_constant_probability_baseline(tables):
    results_df = forecasts.forecast_wet_days(tables.days(), tables["locations"])
    is_wet, probability = np.array(
        to_sorted_tuples(results_df, "is_wet", "wet_probability")
    ).T
    assert np.mean((probability - is_wet) ** 2) <= 0.9 * is_wet.var()
    assert_no_future_leakage(
        forecasts.forecast_wet_days, results_df, tables, "wet_probability"
    )


def test_imputation_beats_monthly_mean_without_holdout_leakage(tables):
    results_df = forecasts.estimate_missing_temperatures(
        tables.days(), tables["locations"]
    )
    columns = "actual_temperature", "estimated_temperature", "monthly_mean"
    assert compute_error_ratio(results_df, *columns) <= 0.8

    joined_df = tables.days().join(
        results_df.select(*DAY_KEY, "monthly_mean"), list(DAY_KEY), "left"
    )
    perturbed_df = perturb_measures(joined_df, isnotnull("monthly_mean")).drop(
        "monthly_mean"
    )
    rerun_df = forecasts.estimate_missing_temperatures(
        perturbed_df, tables["locations"]
    )
    assert_same_rows(rerun_df.drop(columns[0]), results_df.drop(columns[0]), error=1e-6)


@pytest.mark.parametrize(
    ("plan", "column"),
    [
        (models.next_day_temperature_forecast, "predicted_temperature"),
        (models.wet_day_forecast, "wet_probability"),
        (models.missing_temperature_model, "estimated_temperature"),
        (models.homogenised_temperature_series, "adjustment"),
        (models.sensor_fault_model, "fault_score"),
    ],
)
def test_models_return_finite_results_on_edge_case_tables(
    strained_spark, odd_dir, plan, column
):
    values = plan(strained_spark, odd_dir).toArrow()[column].to_numpy()
    assert len(values) and np.isfinite(values).all()


def test_homogenisation_removes_only_injected_level_shifts(spark):
    rng = np.random.default_rng(8)
    day = np.arange(730)
    weather = 10 * np.cos(day * math.tau / 365) + rng.normal(0, 3, len(day))
    coordinates = {n: (50 + n / 50, 179.9 if n % 2 else -179.9) for n in range(9)}
    coordinates |= {
        10: (0.0, 0.0),
        11: (0.1, 0.0),
        12: (0.0, 0.1),
        20: (-40.0, 9.0),
        21: (95.0, 0.0),
    }
    ground_truth = {n: weather + n + rng.normal(0, 0.8, len(day)) for n in coordinates}
    # Inject a late start, a stuck sensor and outliers, respectively. None is a level shift.
    ground_truth[5][:400], ground_truth[6][:], ground_truth[7][[50, 300]] = (
        np.nan,
        4.0,
        55.0,
    )
    level_shifts = [
        (1, 200, 6.0),
        (2, 150, -2.5),
        (2, 500, 2.5),
        (3, 600, 1.8),
        (10, 365, 5.0),
    ]
    measured = {n: values.copy() for n, values in ground_truth.items()}
    for n, start, shift in level_shifts:
        measured[n][:start] -= shift
    daily_df = make_daily_df(
        spark, {n: np.where(np.isnan(v), None, v) for n, v in measured.items()}
    )

    change_points_df = homogenisation.detect_change_points(
        daily_df, make_locations_df(spark, coordinates)
    )
    assert [
        (n, (start - FIRST_DAY).days, shift)
        for n, start, shift in to_sorted_tuples(change_points_df)
    ] == [
        (n, pytest.approx(start, abs=5), pytest.approx(shift, abs=0.4))
        for n, start, shift in level_shifts
    ]
    series = to_sorted_tuples(
        homogenisation.homogenise(daily_df, change_points_df),
        *DAY_KEY,
        "homogenised_temperature",
    )
    homogenised = np.array([row[2] for row in series], float)
    assert np.isnan(homogenised).sum() == 400
    assert (
        np.nanmean(np.abs(homogenised - np.concatenate(list(ground_truth.values()))))
        < 0.03
    )


def test_flags_injected_sensor_faults_but_not_rain_showers(spark):
    rng = np.random.default_rng(9)
    hour = np.arange(3000)
    is_wet = rng.random(len(hour)) < 0.1
    temp_offset = (
        5 * np.sin(hour * math.tau / 24)
        + np.repeat(rng.normal(0, 4, 125), 24)
        - 3 * is_wet
    )
    measures = {
        "temperature": 12 + temp_offset + rng.normal(0, 0.5, len(hour)),
        "relative_humidity": 50
        - 2 * temp_offset
        + 10 * is_wet
        + rng.normal(0, 2, len(hour)),
        "wind_speed": rng.normal(15, 2, len(hour)),
        "precipitation": is_wet * rng.uniform(1, 3, len(hour)),
    }
    injected_faults = {
        100: ("temperature", 15),
        900: ("wind_speed", 60),
        2000: ("precipitation", -9),
    }
    for line_no, (measure, error) in injected_faults.items():
        measures[measure][line_no] += error
    stuck_hours = range(480, 504)
    measures["temperature"][stuck_hours] = 11.0
    rows = [
        (
            "a.csv",
            n,
            "station",
            datetime(2024, 1, 1) + timedelta(hours=n),
            t,
            str(h),
            str(w),
            p,
        )
        for n, (t, h, w, p) in enumerate(zip(*measures.values()))
    ]
    readings_df = make_df(
        spark,
        [*rows, ("a.csv", -1, "station without measures", datetime(2024, 1, 1))],
        "source_file string, line_no long, raw_location_hash string, observed_at timestamp_ntz, "
        "temperature double, relative_humidity_2m string, wind_speed_10m string, "
        "precipitation double",
    )

    scored_df = faults.score_faults(readings_df)
    flagged = dict(
        to_sorted_tuples(scored_df.filter("is_fault"), "line_no", "suspect_measure")
    )
    expected = {line_no: measure for line_no, (measure, _) in injected_faults.items()}
    assert flagged == expected | dict.fromkeys(stuck_hours, "temperature")
    assert scored_df.count() == len(rows) + 1
