"""Plans that fit models to the curated history and to the archived readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.models import (
    analogues,
    climatology,
    extremes,
    faults,
    forecasts,
    homogenisation,
    patterns,
    trends,
    zones,
)
from gaugehouse.plans.snapshot import Snapshot


def temperature_trends(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate each location's temperature trend per year, robust to seasonality and outliers."""
    return trends.compute_temperature_trends(Snapshot(spark, table_dir).days())


def seasonal_temperature_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fit an annual temperature cycle and trend for each location."""
    return climatology.fit_seasonal_model(Snapshot(spark, table_dir).days())


def lapse_rate_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Regress temperature on elevation and latitude for each month."""
    tables = Snapshot(spark, table_dir)
    return climatology.fit_lapse_rates(tables.days(), tables["locations"])


def precipitation_return_levels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate the 10-year return level of daily precipitation for each location."""
    return extremes.estimate_return_levels(Snapshot(spark, table_dir).days())


def climate_analogue_search(spark: SparkSession, table_dir: str) -> DataFrame:
    """For each location, find five others with a similar annual temperature profile."""
    return analogues.find_nearest_profiles(
        analogues.compute_yearly_profiles(Snapshot(spark, table_dir).days())
    )


def climate_zone_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cluster the locations into five climate zones."""
    return zones.cluster_climate_zones(Snapshot(spark, table_dir).days())


def temperature_pattern_modes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the three leading temporal modes of the network's temperature anomalies."""
    return patterns.compute_pattern_modes(Snapshot(spark, table_dir).days())


def next_day_temperature_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Forecast next-day temperatures for the latest 90 days."""
    tables = Snapshot(spark, table_dir)
    return forecasts.forecast_temperature(tables.days(), tables["locations"])


def wet_day_forecast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Forecast wet-day probabilities one day ahead for the latest 90 days."""
    tables = Snapshot(spark, table_dir)
    return forecasts.forecast_wet_days(tables.days(), tables["locations"])


def missing_temperature_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Impute missing daily temperatures, and predict held-out values for validation."""
    tables = Snapshot(spark, table_dir)
    return forecasts.estimate_missing_temperatures(tables.days(), tables["locations"])


def homogenised_temperature_series(spark: SparkSession, table_dir: str) -> DataFrame:
    """Remove artificial level shifts from each location's temperature history."""
    tables = Snapshot(spark, table_dir)
    change_points = homogenisation.detect_change_points(
        tables.days(), tables["locations"]
    )
    return homogenisation.homogenise(tables.days(), change_points)


def sensor_fault_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score each reading for the likelihood of a sensor fault."""
    return faults.score_faults(Snapshot(spark, table_dir).readings())
