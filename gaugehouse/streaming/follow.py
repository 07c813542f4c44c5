"""Run a streaming job by name on the Parquet files that have arrived in an inbox folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gaugehouse import schemas
from gaugehouse.operators.readings import StationIndex, station_rows
from gaugehouse.sources.files import StoragePath
from gaugehouse.streaming import observations
from gaugehouse.streaming.alerts import AnomalyAlerts
from gaugehouse.streaming.locations import LocationFeed
from gaugehouse.streaming.rain import RainEvents
from gaugehouse.streaming.store import read_inbox_stream
from gaugehouse.warehouse.catalog import Warehouse

_OBSERVATION_JOBS = {
    "daily-metrics": observations.DailyMetrics,
    "distinct-readings": observations.DistinctReadings,
    "latest-conditions": observations.LatestConditions,
    "heavy-rain": observations.HeavyRainWindows,
    "late-arrivals": observations.LateArrivals,
}
JOB_NAMES = (*_OBSERVATION_JOBS, "locations", "anomaly-alerts", "rain-events")


def process_inbox(
    job_name: str,
    inbox: StoragePath,
    state_folder: StoragePath,
    location_rows: DataFrame | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Process files added since the last run on ``state_folder`` and return the job's output table.

    Observation jobs require the raw ``location_rows`` of their source files, and the ``locations``
    job requires the ``warehouse`` that it updates.
    """
    if job_name in _OBSERVATION_JOBS and location_rows is not None:
        stations = StationIndex(station_rows(location_rows))
        job = _OBSERVATION_JOBS[job_name](state_folder, stations)
        schema = schemas.OBSERVATION_ROWS
    elif job_name == "locations" and warehouse is not None:
        job = LocationFeed(state_folder, warehouse.locations)
        schema = schemas.STATION_ROWS
    elif job_name == "anomaly-alerts":
        job = AnomalyAlerts(state_folder)
        schema = schemas.CLIMATE_METRICS
    elif job_name == "rain-events":
        job = RainEvents(state_folder)
        schema = schemas.RAW_CLIMATE
    else:
        raise ValueError(
            f"The job {job_name} is unknown, or lacks its station rows or warehouse"
        )
    job.run(read_inbox_stream(inbox, schema))
    return job.read()
