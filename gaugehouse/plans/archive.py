"""Plans over the archived station and observation rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.jobs.archive import run_quarantine
from gaugehouse.operators import (
    daily,
    impacts,
    monitoring,
    observations,
    quality,
    sampling,
    sketches,
)
from gaugehouse.operators.profile import unpivot_columns
from gaugehouse.operators.readings import (
    FILE_ORDER,
    StationIndex,
    get_first_station_rows,
)
from gaugehouse.plans.snapshot import Snapshot

_CORE_FIELDS = ("location_id", "time_text", "temperature_2m", "precipitation")
_ALL_FIELDS = (*_CORE_FIELDS, "relative_humidity_2m", "wind_speed_10m", "remark")


def enrich_observations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse each observation and enrich it with its station's metadata and warehouse id."""
    tables = Snapshot(spark, table_dir)
    return observations.enrich(
        tables["observation_rows"], tables["station_rows"], tables["locations"]
    )


def observation_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the observations that a load would reject or null out, with the reason for each."""
    tables = Snapshot(spark, table_dir)
    station_index = StationIndex(tables.stations())
    quarantined = run_quarantine(
        tables["observation_rows"], station_index, tables.workspace
    )
    return quarantined.select(*FILE_ORDER, "reason", "is_rejected", "field_text")


def file_load_reconciliation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reconcile each file's archived rows with the rows loaded into the raw table."""
    tables = Snapshot(spark, table_dir)
    return observations.reconcile_files(
        tables["observation_rows"],
        tables["station_rows"],
        tables["locations"],
        tables["raw_climate"],
    )


def seeded_observation_sample(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return a deterministic 10% sample of the observation rows."""
    observation_rows = Snapshot(spark, table_dir)["observation_rows"]
    return sampling.seeded_sample(observation_rows).select(*FILE_ORDER, *_CORE_FIELDS)


def balanced_station_sample(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return a deterministic, weighted stratified sample of 100 readings per station."""
    return sampling.stratified_sample(Snapshot(spark, table_dir).readings())


def daily_station_statistics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Aggregate daily statistics per station across all files."""
    tables = Snapshot(spark, table_dir)
    return daily.aggregate_station_days(
        tables.observations(), StationIndex(tables.stations())
    )


def all_sites_daily_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Aggregate daily metrics across all sites."""
    return daily.compute_all_sites_metrics(Snapshot(spark, table_dir).observations())


def daily_metrics_first_file_only(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute daily metrics from only the first file each station appears in (the legacy rule)."""
    tables = Snapshot(spark, table_dir)
    return daily.build_first_file_metrics(tables.observations(), tables.stations())


def diurnal_cycle(spark: SparkSession, table_dir: str) -> DataFrame:
    """Average each station's readings by hour of day."""
    return daily.diurnal_cycle(Snapshot(spark, table_dir).readings())


def utc_hourly_series(spark: SparkSession, table_dir: str) -> DataFrame:
    """Resample all stations' readings to hourly UTC intervals."""
    return daily.resample_to_utc_hours(
        Snapshot(spark, table_dir).readings("utc_offset_seconds")
    )


def location_attribute_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Build the history of each station's elevation and time zone, which upserts overwrite."""
    return quality.build_attribute_history(Snapshot(spark, table_dir).stations())


def conflicting_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find station timestamps that were reported with conflicting values."""
    return quality.find_conflicting_readings(Snapshot(spark, table_dir).readings())


def reporting_gaps(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find reporting gaps longer than six hours."""
    return quality.find_reporting_gaps(Snapshot(spark, table_dir).readings())


def station_completeness(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each station's reporting interval and temperature completeness."""
    return quality.compute_completeness(Snapshot(spark, table_dir).readings())


def temperature_spikes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Detect out-of-range temperatures and isolated spikes."""
    return quality.temperature_spikes(Snapshot(spark, table_dir).readings())


def frozen_sensor_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Detect flatlines, where a temperature sensor was stuck at one value."""
    return quality.detect_flatlines(Snapshot(spark, table_dir).readings())


def screened_daily_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute daily metrics before and after quality control."""
    return quality.compute_screened_daily_metrics(Snapshot(spark, table_dir).readings())


def approx_column_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute an approximate profile of the observation columns over all rows, using sketches."""
    unpivoted = unpivot_columns(
        Snapshot(spark, table_dir)["observation_rows"], _ALL_FIELDS
    )
    return sketches.estimate_profile(unpivoted, _ALL_FIELDS)


def approx_temperature_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate temperature quantiles per station and for the whole network, using sketches."""
    return sketches.estimate_temperature_quantiles(
        Snapshot(spark, table_dir).readings()
    )


def network_availability(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count in-service and non-reporting stations over time to reveal shared outages."""
    return monitoring.compute_availability(Snapshot(spark, table_dir).readings())


def superseded_exports(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report how much of each archived file is still current and which files could be retired."""
    return monitoring.count_file_contributions(Snapshot(spark, table_dir).readings())


def daily_comfort_indices(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each station's daily dew point, apparent temperature and wind chill."""
    return impacts.compute_comfort_indices(Snapshot(spark, table_dir).readings())


def precipitation_intensity_maxima(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute the maximum 1-, 3-, 6- and 24-hour precipitation per station and month."""
    return impacts.compute_intensity_maxima(Snapshot(spark, table_dir).readings())


def soil_moisture_deficit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute each station's daily evapotranspiration and cumulative soil moisture deficit."""
    return impacts.soil_moisture_deficit(
        Snapshot(spark, table_dir).readings("latitude")
    )


def outage_missed_precipitation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate the precipitation missing from the daily totals because of each outage."""
    tables = Snapshot(spark, table_dir)
    return monitoring.estimate_missed_precipitation(
        tables.readings(), get_first_station_rows(tables.stations())
    )
