"""Detect daily temperature anomalies directly from the exports, without a warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugehouse.functions.parsing import prevent_filter_pushdown
from gaugehouse.functions.statistics import Z_THRESHOLD
from gaugehouse.operators.anomalies import compute_historical_scores
from gaugehouse.operators.daily import (
    aggregate_daily_totals,
    aggregate_station_days,
    with_avg_temperature,
)
from gaugehouse.operators.readings import (
    STATION_KEY,
    StationIndex,
    station_rows,
    parse_observations,
)
from gaugehouse.scratch import temporary_folder
from gaugehouse.sources.exports import Exports
from gaugehouse.sources.files import StoragePath

ANOMALIES_OUTPUT = "daily_temperature_anomalies.parquet"
REQUIRED_ROLES = frozenset({"time", "temperature", "precipitation"})

log = logging.getLogger(__name__)


def compute_daily_anomalies(
    exports: Exports,
    threshold: float = Z_THRESHOLD,
    by_local_id: bool = False,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Compute daily statistics and each day's z-score against its station's full history.

    ``by_local_id`` groups by file-local ids instead. That needs no coordinates, but merges
    different stations that have the same id in different files. ``time_formats`` are Spark
    patterns for non-ISO timestamps.
    """
    if missing_roles := REQUIRED_ROLES - exports.roles:
        raise ValueError(
            f"No export has a column for: {', '.join(sorted(missing_roles))}"
        )
    observations = parse_observations(exports.observation_rows(), time_formats)
    if by_local_id:
        key = "location_id"
        keyed_df = observations.withColumn(
            key, prevent_filter_pushdown(col("local_id"))
        ).dropna(subset=key)
        daily_df = with_avg_temperature(aggregate_daily_totals(keyed_df, key))
    else:
        key = STATION_KEY
        daily_df = aggregate_station_days(
            observations, StationIndex(station_rows(exports.location_rows()))
        )
    return compute_historical_scores(
        daily_df.drop("n_readings", "n_temperatures"), key, threshold
    )


def run_anomalies(
    landing: StoragePath,
    output: StoragePath,
    threshold: float = Z_THRESHOLD,
    by_local_id: bool = False,
    time_formats: Sequence[str] = (),
) -> StoragePath:
    """Run `compute_daily_anomalies`, overwrite its result in ``output``, and return the path."""
    target = output / ANOMALIES_OUTPUT
    with temporary_folder(landing.spark, "anomalies") as scratch:
        exports = Exports.require(landing, scratch)
        scored_df = compute_daily_anomalies(
            exports, threshold, by_local_id, time_formats
        )
        scored_df.write.mode("overwrite").parquet(str(target))
    log.info("Wrote the anomaly scores to %s.", target)
    return target
