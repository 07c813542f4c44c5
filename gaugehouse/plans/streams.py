"""Plans that backfill a streaming job from an archived table, restarting it for each delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.readings import StationIndex
from gaugehouse.plans.snapshot import Snapshot, with_previous_id
from gaugehouse.streaming import observations
from gaugehouse.streaming.alerts import AnomalyAlerts
from gaugehouse.streaming.locations import LocationFeed
from gaugehouse.streaming.rain import RainEvents
from gaugehouse.streaming.replay import replay


def _run_observation_stream(
    spark: SparkSession, table_dir: str, kind: type
) -> DataFrame:
    tables = Snapshot(spark, table_dir)
    job = kind(tables.workspace, StationIndex(tables.stations()))
    replay(
        tables["observation_rows"], "received_at", tables.workspace / "inbox", job.run
    )
    return job.read()


def stream_daily_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute daily station metrics, applying corrections from later deliveries."""
    return _run_observation_stream(spark, table_dir, observations.DailyMetrics)


def stream_distinct_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Deduplicate readings across deliveries."""
    return _run_observation_stream(spark, table_dir, observations.DistinctReadings)


def stream_latest_conditions(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each station's latest temperature and whether it has stopped reporting."""
    return _run_observation_stream(spark, table_dir, observations.LatestConditions)


def stream_heavy_rain_windows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find sliding 24-hour windows with at least 20 mm of precipitation."""
    return _run_observation_stream(spark, table_dir, observations.HeavyRainWindows)


def stream_late_arrivals(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count readings that arrived more than a day behind their station's latest event time."""
    return _run_observation_stream(spark, table_dir, observations.LateArrivals)


def stream_location_upsert(spark: SparkSession, table_dir: str) -> DataFrame:
    """Replay all station rows as upserts and return the resulting location table."""
    tables = Snapshot(spark, table_dir)
    job = LocationFeed(tables.workspace, tables.warehouse("locations").locations)
    replay(tables["station_rows"], "received_at", tables.workspace / "inbox", job.run)
    return with_previous_id(
        job.read(), tables["locations"], "location_id", "previous_id"
    )


def stream_anomaly_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Replay the curated daily metrics in write order and return the alerts raised."""
    tables = Snapshot(spark, table_dir)
    job = AnomalyAlerts(tables.workspace)
    replay(tables["climate_metrics"], "created_at", tables.workspace / "inbox", job.run)
    return job.read()


def stream_rain_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Replay the raw rows in load order and group them into rain events."""
    tables = Snapshot(spark, table_dir)
    job = RainEvents(tables.workspace)
    replay(tables["raw_climate"], "created_at", tables.workspace / "inbox", job.run)
    return job.read()
