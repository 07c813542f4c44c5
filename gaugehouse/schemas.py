"""Schemas for the warehouse and export archive tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

LOCATIONS = (
    StructType()
    .add("location_id", LongType(), nullable=False)
    .add("latitude", DoubleType(), nullable=False)
    .add("longitude", DoubleType(), nullable=False)
    .add("elevation", DoubleType())
    .add("timezone", StringType())
    .add("timezone_abbreviation", StringType())
    .add("raw_location_hash", StringType())
)

RAW_CLIMATE = (
    StructType()
    .add("id", LongType(), nullable=False)
    .add("location_id", LongType(), nullable=False)
    .add("observed_at", TimestampNTZType(), nullable=False)
    .add("payload", StringType(), nullable=False)
    .add("source_file", StringType(), nullable=False)
    .add("created_at", TimestampNTZType(), nullable=False)
)

CLIMATE_METRICS = (
    StructType()
    .add("metric_id", LongType(), nullable=False)
    .add("location_id", LongType(), nullable=False)
    .add("period_start", DateType(), nullable=False)
    .add("period_level", StringType(), nullable=False)
    .add("avg_temperature", DoubleType())
    .add("total_precipitation", DoubleType())
    .add("aggregation_window", StringType())
    .add("created_at", TimestampNTZType(), nullable=False)
)

# Here ``location_id`` is the station's ID in the source export, not the warehouse surrogate key.
STAGING = (
    StructType()
    .add("period_start", DateType())
    .add("location_id", LongType())
    .add("latitude", DoubleType())
    .add("longitude", DoubleType())
    .add("elevation", DoubleType())
    .add("timezone", StringType())
    .add("timezone_abbreviation", StringType())
    .add("avg_temperature", DoubleType())
    .add("total_precipitation", DoubleType())
    .add("period_level", StringType())
)

EXPORT_FILES = (
    StructType().add("file_path", StringType()).add("landed_at", TimestampNTZType())
)

EXPORT_LINES = (
    StructType()
    .add("file_path", StringType())
    .add("line_no", LongType())
    .add("line_text", StringType())
)

STATION_ROWS = (
    StructType()
    .add("source_file", StringType())
    .add("line_no", LongType())
    .add("location_id", StringType())
    .add("latitude", StringType())
    .add("longitude", StringType())
    .add("elevation", StringType())
    .add("utc_offset_seconds", StringType())
    .add("timezone", StringType())
    .add("timezone_abbreviation", StringType())
    .add("received_at", TimestampNTZType())
)

OBSERVATION_ROWS = (
    StructType()
    .add("source_file", StringType())
    .add("line_no", LongType())
    .add("location_id", StringType())
    .add("time_text", StringType())
    .add("temperature_2m", StringType())
    .add("precipitation", StringType())
    .add("relative_humidity_2m", StringType())
    .add("wind_speed_10m", StringType())
    .add("remark", StringType())
    .add("received_at", TimestampNTZType())
)

CLEAN_READINGS = (
    StructType()
    .add("source_file", StringType())
    .add("line_no", LongType())
    .add("raw_location_hash", StringType(), nullable=False)
    .add("observed_at", TimestampNTZType(), nullable=False)
    .add("temperature", DoubleType())
    .add("precipitation", DoubleType())
)

TABLES = {
    "locations": LOCATIONS,
    "raw_climate": RAW_CLIMATE,
    "climate_metrics": CLIMATE_METRICS,
    "climate_metrics_staging": STAGING,
    "export_files": EXPORT_FILES,
    "export_lines": EXPORT_LINES,
    "station_rows": STATION_ROWS,
    "observation_rows": OBSERVATION_ROWS,
}
