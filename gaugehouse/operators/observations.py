"""Enrichment, validation and load reconciliation of archived observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gaugehouse.functions.parsing import null_if_missing
from gaugehouse.functions.statistics import sum_counts
from gaugehouse.operators.readings import (
    FILE_ORDER,
    STATION_KEY,
    StationIndex,
    station_rows,
    get_stored_location_ids,
    parse_observations,
)

READING_COLUMNS = (STATION_KEY, "observed_at", "temperature", "precipitation")


def enrich(
    observation_rows: DataFrame, location_rows: DataFrame, locations: DataFrame
) -> DataFrame:
    """Parse every observation and add its station metadata and warehouse location id.

    The id is joined to the station rows first, so the observations go through only one join.
    """
    metadata_columns = ["latitude", "longitude", "elevation", "timezone", "location_id"]
    stations = station_rows(location_rows).join(
        get_stored_location_ids(locations), STATION_KEY, "left"
    )
    parsed_columns = ["local_id", "observed_at", "temperature", "precipitation"]
    enriched = StationIndex(stations, metadata_columns).attach(
        parse_observations(observation_rows)
    )
    return enriched.select(*FILE_ORDER, *parsed_columns, STATION_KEY, *metadata_columns)


def validate_rows(observation_rows: DataFrame, stations: StationIndex) -> DataFrame:
    """Return each row as ``original`` and ``reading`` structs, with its first validation error.

    ``reason`` is null for a valid row, and ``field_text`` is the offending text. An invalid time
    or station sets ``is_rejected``; an unparseable measure only becomes null.
    """
    rows = observation_rows.withColumn("original", struct(*observation_rows.columns))
    original = col("original")

    def is_unparseable(raw_field: str, parsed_column: str) -> Column:
        return null_if_missing(original[raw_field]).isNotNull() & isnull(parsed_column)

    error_rules = [
        ("missing_time", "time_text", null_if_missing(original["time_text"]).isNull()),
        ("bad_time", "time_text", isnull("observed_at")),
        ("no_station", "location_id", isnull(STATION_KEY)),
        (
            "bad_temperature",
            "temperature_2m",
            is_unparseable("temperature_2m", "temperature"),
        ),
        (
            "bad_precipitation",
            "precipitation",
            is_unparseable("precipitation", "precipitation"),
        ),
    ]
    first_error = coalesce(
        *(
            when(
                condition,
                struct(lit(reason).alias("reason"), original[field].alias("text")),
            )
            for reason, field, condition in error_rules
        )
    )
    validated_rows = stations.attach(parse_observations(rows)).withColumn(
        "fault", first_error
    )
    return validated_rows.select(
        "original",
        struct(*READING_COLUMNS).alias("reading"),
        "fault.reason",
        (isnull("observed_at") | isnull(STATION_KEY)).alias("is_rejected"),
        col("fault.text").alias("field_text"),
    )


def select_invalid_rows(validated_rows: DataFrame) -> DataFrame:
    """Return the rows that have a validation error, with all their original fields."""
    invalid_rows = validated_rows.dropna(subset="reason")
    return invalid_rows.select("original.*", "reason", "is_rejected", "field_text")


def select_accepted_readings(validated_rows: DataFrame) -> DataFrame:
    """Return the parsed readings of the rows that were not rejected."""
    lineage_columns = (f"original.{name}" for name in FILE_ORDER)
    return validated_rows.filter(~col("is_rejected")).select(
        *lineage_columns, "reading.*"
    )


def reconcile_files(
    observation_rows: DataFrame,
    location_rows: DataFrame,
    locations: DataFrame,
    raw: DataFrame,
) -> DataFrame:
    """Count each file's archived rows, loaded rows, and unmatched rows on either side.

    A reading and a raw row match on file, location and time. Both sides are counted per key in a
    single aggregation, so duplicates cannot cause join fan-out.
    """
    keys = ["source_file", "location_id", "observed_at"]
    is_reading = isnotnull(STATION_KEY) & isnotnull("observed_at")
    archived = enrich(observation_rows, location_rows, locations).select(
        *keys, is_reading.alias("is_reading")
    )
    key_counts = (
        archived.unionByName(raw.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            count("is_reading").alias("n_observation_rows"),
            count_if("is_reading").alias("n_readings"),
            count_if(isnull("is_reading")).alias("n_raw_rows"),
        )
        .withColumns(
            {
                "n_not_loaded": when(col("n_raw_rows") == 0, col("n_readings")),
                "n_raw_only": when(col("n_readings") == 0, col("n_raw_rows")),
            }
        )
        .drop(*keys[1:])
    )
    location_counts = location_rows.select(
        "source_file", lit(1).alias("n_location_rows")
    )
    counts = location_counts.unionByName(key_counts, allowMissingColumns=True)
    return counts.groupBy("source_file").agg(
        *(sum_counts(name).alias(name) for name in counts.columns[1:])
    )
