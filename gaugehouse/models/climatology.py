"""Linear temperature models: per-location seasonality and the network-wide lapse rate."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, datediff, lit, sin, when

from gaugehouse.functions.parsing import finite_or_null
from gaugehouse.functions.sphere import has_valid_coordinates
from gaugehouse.models import least_squares
from gaugehouse.operators.history import TEMPERATURE
from gaugehouse.operators.regions import compute_monthly_means

CYCLE_ORIGIN = date(2022, 1, 1)
DAYS_PER_YEAR = 365.25


def cycle_terms(date_col: Column) -> dict[str, Column]:
    """Return the trend and annual harmonic features for a date, keyed by coefficient name."""
    years = datediff(date_col, lit(CYCLE_ORIGIN)) / DAYS_PER_YEAR
    angle = math.tau * years
    return {"trend_per_year": years, "cos_weight": cos(angle), "sin_weight": sin(angle)}


def fit_seasonal_model(daily_df: DataFrame, min_days: int = 365) -> DataFrame:
    """Fit each location's intercept, trend and annual harmonic as a smooth anomaly baseline."""
    features = cycle_terms(col("period_start"))
    training_df = daily_df.dropna(subset=TEMPERATURE).withColumns(features)
    fits = least_squares.fit(training_df, ["location_id"], list(features), TEMPERATURE)
    return fits.filter(col("n_rows") >= min_days).select(
        "location_id",
        col("n_rows").alias("n_temperatures"),
        "intercept",
        *(col("weights")[i].alias(name) for i, name in enumerate(features)),
        "rmse",
    )


def fit_lapse_rates(
    daily_df: DataFrame,
    locations: DataFrame,
    min_days: int = 20,
    min_locations: int = 10,
) -> DataFrame:
    """Regress the locations' mean temperatures on elevation and latitude for each month."""
    scaled_latitude = col("latitude") / 90
    features = {
        "degrees_per_km": col("elevation") / 1000,
        "latitude_weight": scaled_latitude,
        "latitude_squared_weight": scaled_latitude * scaled_latitude,
    }
    sites = locations.filter(
        has_valid_coordinates() & finite_or_null("elevation").isNotNull()
    ).withColumns(features)
    training_df = (
        compute_monthly_means(daily_df)
        .filter(col("n_temperatures") >= min_days)
        .join(sites, "location_id")
    )
    fits = least_squares.fit(training_df, ["period_start"], list(features), TEMPERATURE)
    result_cols = {
        "intercept": col("intercept"),
        **{name: col("weights")[i] for i, name in enumerate(features)},
        "rmse": col("rmse"),
    }
    is_valid_fit = col("is_unique") & (col("n_rows") >= min_locations)
    return fits.select(
        "period_start",
        col("n_rows").alias("n_locations"),
        *(when(is_valid_fit, value).alias(name) for name, value in result_cols.items()),
    )
