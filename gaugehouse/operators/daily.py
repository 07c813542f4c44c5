"""Daily and hourly aggregates of readings. Days use the local time reported by the station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    to_date,
    trunc,
    try_divide,
)

from gaugehouse import schemas
from gaugehouse.functions.clock import SECONDS_PER_HOUR, add_seconds, hour_start
from gaugehouse.functions.statistics import total
from gaugehouse.operators.readings import (
    LOCAL_KEY,
    STATION_KEY,
    StationIndex,
    get_latest_readings,
    get_first_station_rows,
    with_humidity_and_wind,
)
from gaugehouse.operators.spreading import repartition_by_keys

MAX_UTC_OFFSET = 18 * SECONDS_PER_HOUR

# The function that merges each column's partial aggregates into a full-day value.
_ROLLUP_AGGREGATES = {
    "n_readings": F.sum,
    "n_temperatures": F.sum,
    "temperature_sum": F.sum,
    "max_temperature": F.max,
    "min_temperature": F.min,
    "total_precipitation": F.sum,
}


def observation_date() -> Column:
    """Return the local date of ``observed_at``, aliased as ``period_start``."""
    return to_date("observed_at").alias("period_start")


def aggregate_daily_totals(observations: DataFrame, *keys: str) -> DataFrame:
    """Aggregate counts, sums and extremes by ``keys`` and day.

    Readings are not deduplicated. Rows with a null timestamp are dropped.
    """
    timestamped = observations.filter(isnotnull("observed_at"))
    return timestamped.groupBy(*keys, observation_date()).agg(
        count("*").alias("n_readings"),
        count("temperature").alias("n_temperatures"),
        F.sum("temperature").alias("temperature_sum"),
        F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"),
        total("precipitation").alias("total_precipitation"),
    )


def build_rollup_aggregates() -> list[Column]:
    """Build the aggregate expressions that roll up rows from `aggregate_daily_totals`."""
    return [agg_func(name).alias(name) for name, agg_func in _ROLLUP_AGGREGATES.items()]


def with_avg_temperature(totals: DataFrame) -> DataFrame:
    """Replace ``temperature_sum`` with ``avg_temperature``."""
    mean = try_divide("temperature_sum", "n_temperatures")
    averaged = totals.withColumn("temperature_sum", mean)
    return averaged.withColumnRenamed("temperature_sum", "avg_temperature")


def aggregate_station_days(
    observations: DataFrame, stations: StationIndex
) -> DataFrame:
    """Aggregate counts, temperature and precipitation by station and day, across files."""
    file_totals = stations.assign(aggregate_daily_totals(observations, *LOCAL_KEY))
    return with_avg_temperature(
        file_totals.groupBy(STATION_KEY, "period_start").agg(*build_rollup_aggregates())
    )


def compute_all_sites_metrics(observations: DataFrame) -> DataFrame:
    """Compute daily metrics over all observations, for exports without station metadata."""
    return with_avg_temperature(aggregate_daily_totals(observations)).select(
        "period_start",
        col("n_readings").alias("n_rows"),
        "avg_temperature",
        "total_precipitation",
        lit("day").alias("period_level"),
    )


def build_staging_metrics(days: DataFrame, first_station_rows: DataFrame) -> DataFrame:
    """Join daily metrics to each station's first metadata row and project to the staging schema."""
    return _to_staging_schema(days.join(first_station_rows, STATION_KEY))


def build_first_file_metrics(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Build staging metrics using the legacy rule, for comparison with figures published under it.

    A station is counted only in the first file that lists it, and must have an id and an elevation.
    """
    days = with_avg_temperature(aggregate_daily_totals(observations, *LOCAL_KEY))
    station_metadata = get_first_station_rows(stations).dropna(
        subset=["local_id", "elevation"]
    )
    return _to_staging_schema(days.join(station_metadata, list(LOCAL_KEY)))


def _to_staging_schema(enriched_days: DataFrame) -> DataFrame:
    staging_cols = {"location_id": col("local_id"), "period_level": lit("day")}
    return enriched_days.withColumns(staging_cols).select(*schemas.STAGING.names)


def diurnal_cycle(readings: DataFrame) -> DataFrame:
    """Compute each station's mean temperature, humidity and wind speed by hour of day.

    Readings are averaged per date and hour first, so days have equal weight at any sampling rate.
    """
    measures = ("temperature", "relative_humidity", "wind_speed")
    hour = F.hour("observed_at")
    month = trunc(to_date("observed_at"), "month")
    with_time_parts = with_humidity_and_wind(readings).select(
        STATION_KEY,
        observation_date(),
        hour.alias("hour_no"),
        month.alias("month"),
        *measures,
    )
    # Partitioning by month co-locates days for partial aggregation while still splitting a
    # high-volume station across tasks to avoid skew.
    partition_keys = [STATION_KEY, "hour_no", "month"]
    return (
        repartition_by_keys(with_time_parts, *partition_keys)
        .groupBy(*partition_keys, "period_start")
        .agg(*(avg(name).alias(name) for name in measures))
        .groupBy(STATION_KEY, "hour_no")
        .agg(
            count("*").alias("n_days"),
            *(avg(name).alias(f"avg_{name}") for name in measures),
        )
    )


def resample_to_utc_hours(readings: DataFrame) -> DataFrame:
    """Aggregate deduplicated readings by station and UTC hour.

    Timestamps are converted using the ``utc_offset_seconds`` of each reading's station row.
    """
    offset = col("utc_offset_seconds")
    latest_readings = get_latest_readings(
        readings, "utc_offset_seconds", "temperature", "precipitation"
    )
    utc_hour = hour_start(add_seconds(col("observed_at"), -offset)).alias(
        "hour_start_utc"
    )
    return (
        latest_readings.filter(F.abs(offset) <= MAX_UTC_OFFSET)
        .groupBy(STATION_KEY, utc_hour)
        .agg(
            count("*").alias("n_readings"),
            avg("temperature").alias("avg_temperature"),
            total("precipitation").alias("total_precipitation"),
        )
    )
