"""Plans that compute statistics and anomaly scores from each location's curated daily history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators import anomalies, history, impacts
from gaugehouse.plans.snapshot import Snapshot


def location_baseline(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the mean and standard deviation of temperature for each location."""
    tables = Snapshot(spark, table_dir)
    return anomalies.compute_location_baselines(tables.days(), tables["locations"])


def anomaly_threshold_sweep(spark: SparkSession, table_dir: str) -> DataFrame:
    """Summarise the anomalies that each candidate threshold would flag."""
    return anomalies.sweep_thresholds(Snapshot(spark, table_dir).days())


def seasonal_anomaly_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score each day against the baseline for its calendar month."""
    return anomalies.compute_seasonal_scores(Snapshot(spark, table_dir).days())


def trailing_anomaly_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score each day against the preceding 30 days."""
    return anomalies.compute_trailing_scores(Snapshot(spark, table_dir).days())


def robust_anomaly_scores(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score each day against the median for its calendar month."""
    return anomalies.compute_robust_scores(Snapshot(spark, table_dir).days())


def anomaly_episodes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find heat waves and cold waves for each location."""
    return anomalies.find_anomaly_episodes(Snapshot(spark, table_dir).days())


def daily_extreme_stations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rank the ten warmest, coldest and wettest locations for each day."""
    tables = Snapshot(spark, table_dir)
    return history.rank_daily_extremes(tables.days(), tables["locations"])


def record_breaking_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the days on which a location broke one of its own weather records."""
    return history.find_record_breaking_days(Snapshot(spark, table_dir).days())


def period_rollups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Roll up daily metrics by week, month and year."""
    return history.period_rollups(Snapshot(spark, table_dir).days())


def rolling_window_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute metrics over trailing 7-day and 30-day windows."""
    return history.compute_rolling_metrics(Snapshot(spark, table_dir).days())


def monthly_normals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute climate normals per location and calendar month."""
    return history.compute_monthly_normals(Snapshot(spark, table_dir).days())


def annual_climate_indices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute annual degree days, wet days, maximum precipitation and dry spells."""
    return history.compute_annual_indices(Snapshot(spark, table_dir).days())


def fill_daily_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build continuous daily temperature series, interpolating short gaps."""
    return history.fill_gaps(Snapshot(spark, table_dir).days())


def growing_seasons(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the start, end and degree days of each location's growing seasons."""
    tables = Snapshot(spark, table_dir)
    return impacts.growing_seasons(tables.days(), tables["locations"])


def drought_episodes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Detect periods when 30-day precipitation was below 25% of normal."""
    return impacts.detect_droughts(Snapshot(spark, table_dir).days())
