"""Detection of duplicate and conflicting readings in exports before they are loaded.

The ETL counts every reading, so a file that overlaps another doubles that period's precipitation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    isnull,
    nullif,
    struct,
    when,
)

from gaugehouse.functions.statistics import sum_counts
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.observations import READING_COLUMNS
from gaugehouse.operators.ordering import last_per_key
from gaugehouse.operators.raw_payloads import with_measures
from gaugehouse.operators.readings import (
    STATION_KEY,
    StationIndex,
    station_rows,
    get_stored_location_ids,
    parse_observations,
)
from gaugehouse.scratch import checkpoint
from gaugehouse.sources.exports import Exports


def count_redelivered_readings(file_listing: DataFrame, exports: Exports) -> DataFrame:
    """Count each export's readings that were already delivered by an earlier export.

    This detects copies even if they were truncated, reordered or given new ids. ``main_source`` is
    the export that first delivered the most duplicates. Each reading is traced only to its first
    export, which avoids pairwise file comparisons. ``file_listing`` holds each ``file_path`` and
    its ``landed_at``.
    """
    arrival_times = file_listing.select(
        col("file_path").alias("source_file"), "landed_at"
    )
    stations = station_rows(exports.location_rows())
    stations = lookup_join(stations, arrival_times, ["source_file"], spread=["line_no"])
    observations = parse_observations(exports.observation_rows())
    deliveries = checkpoint(
        StationIndex(stations, ["landed_at"])
        .readings(observations)
        .groupBy(*READING_COLUMNS, "landed_at", "source_file")
        .count()
        .select(
            struct(*READING_COLUMNS).alias("reading"),
            "landed_at",
            "source_file",
            "count",
        )
    )
    first_file = F.min(struct("landed_at", "source_file"))["source_file"].alias(
        "origin"
    )
    origins = deliveries.groupBy("reading").agg(first_file, count("*").alias("n_files"))
    duplicates = origins.filter(col("n_files") > 1).drop("n_files")

    is_redelivered = isnotnull("origin")
    n = col("n")
    main_source = F.min(when(is_redelivered, struct(-n, "origin")))["origin"]
    return (
        deliveries.join(duplicates.hint("merge"), "reading", "left")
        .groupBy("source_file", nullif("origin", "source_file").alias("origin"))
        .agg(F.sum("count").alias("n"))
        .groupBy("source_file")
        .agg(
            F.sum(n).alias("n_readings"),
            sum_counts(when(is_redelivered, n)).alias("n_redelivered"),
            main_source.alias("main_source"),
        )
    )


def preview_load(exports: Exports, locations: DataFrame, raw: DataFrame) -> DataFrame:
    """Count each export's readings that are new, match stored values, or conflict with them.

    Each reading is compared with the latest loaded raw row for its location and time. Only raw
    rows within the exports' time range are shuffled and parsed.
    """
    keys = ["location_id", "observed_at"]
    measures = ["temperature", "precipitation"]
    stations = station_rows(exports.location_rows())
    stations = stations.join(get_stored_location_ids(locations), STATION_KEY, "left")
    observations = parse_observations(exports.observation_rows())
    readings = StationIndex(stations, ["location_id"]).readings(observations)
    readings = checkpoint(readings.groupBy("source_file", *keys, *measures).count())

    time_range = readings.agg(
        array(F.min("observed_at"), F.max("observed_at"))
    ).scalar()
    raw_in_range = raw.filter(col("observed_at").between(time_range[0], time_range[1]))
    latest_raw = with_measures(last_per_key(raw_in_range, keys, ["created_at", "id"]))
    stored = latest_raw.select(*keys, struct(*measures).alias("stored"))
    matches_stored = struct(*measures) == col("stored")
    conditions = {
        "n_new": isnull("stored"),
        "n_stored_alike": matches_stored,
        "n_stored_otherwise": ~matches_stored,
    }
    counts = (
        sum_counts(when(condition, col("count"))).alias(name)
        for name, condition in conditions.items()
    )
    return (
        readings.join(stored.hint("merge"), keys, "left")
        .groupBy("source_file")
        .agg(*counts)
    )
