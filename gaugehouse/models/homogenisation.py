"""Relative homogenisation of temperature series, following Alexandersson and Moberg (1997).

Nearby stations see similar weather, so a level shift in a station's difference from its neighbours
is non-climatic, such as a sensor change or relocation. Each pass builds a *composite* per area, the
daily median of its stations' currently adjusted series, and refits each station's change points
against it. Stations are compared only with composites, so cost is linear rather than quadratic.
"""

from __future__ import annotations

import logging

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    date_from_unix_date,
    explode,
    inline,
    lit,
    percentile_approx,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugehouse.functions import sphere
from gaugehouse.functions.statistics import MAD_TO_STDDEV, sum_counts
from gaugehouse.operators.history import DAY_KEY, TEMPERATURE
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.neighbours import find_change_points
from gaugehouse.operators.proximity import locations_to_points
from gaugehouse.operators.series import join_series, list_slices, pack_series
from gaugehouse.operators.spreading import estimate_partition_count
from gaugehouse.scratch import checkpoint, checkpoint_with_metrics

# A shift at one station induces smaller shifts in its neighbours' difference series, so large
# shifts are removed first. Each pass uses this multiple of the minimum shift as its threshold.
_THRESHOLD_MULTIPLIERS = (3.0, 1.5, 1.0)
# With fewer stations on a date, a shift cannot be attributed to any one of them.
_MIN_STATIONS = 3
_MIN_SEGMENT_DAYS = 30
# The standard normal homogeneity test (SNHT) statistic stays around 10 on pure noise.
_SIGNIFICANCE_THRESHOLD = 30.0
# A working sensor changes in the same direction as its composite on at least this fraction of days.
# Other sensors are left unadjusted and excluded from composites.
_MIN_AGREEMENT = 0.55
# Fit each area's stations in blocks of about this size to bound Python worker memory.
_STATIONS_PER_BLOCK = 128
_BLOCK_KEYS = ("area", "block")
_FIT_SCHEMA = (
    "location_id long, area long, block long, areas array<long>, days array<int>, "
    "values array<double>, starts array<int>, offsets array<double>, is_working boolean"
)

log = logging.getLogger(__name__)


def detect_change_points(
    days: DataFrame,
    locations: DataFrame,
    radius_km: float = 50.0,
    min_shift: float = 1.0,
) -> DataFrame:
    """Return non-climatic level shifts as ``location_id``, ``shift_day`` and ``shift_degrees``.

    A station's area is its grid cell together with all stations within ``radius_km`` of that cell.
    """
    mean = aggregate("values", lit(0.0), lambda acc, x: acc + x) / size("values")
    areas = _with_blocks(checkpoint(_assign_areas(locations, radius_km)))
    n_partitions = estimate_partition_count(days)
    blocks = checkpoint(areas.select(*_BLOCK_KEYS).distinct())
    series_with_areas = join_series(areas, pack_series(days, TEMPERATURE))
    initial_fit = {
        "offsets": array_repeat(mean, size("values")),
        "is_working": lit(True),
    }
    series = checkpoint(
        series_with_areas.repartition(n_partitions, *_BLOCK_KEYS).withColumns(
            initial_fit
        )
    )
    for multiplier in _THRESHOLD_MULTIPLIERS:
        composites = _build_composites(series).join(blocks.hint("merge"), "area")
        fitted = _with_fit(series, composites, multiplier * min_shift, n_partitions)
        series, metrics = checkpoint_with_metrics(
            fitted, n_steps=sum_counts(size("starts"))
        )
        log.info(
            "Found %d steps of at least %g degrees.",
            metrics["n_steps"],
            multiplier * min_shift,
        )
    start_idx = col("start")
    offsets = col("offsets")
    return series.withColumn("start", explode("starts")).select(
        "location_id",
        date_from_unix_date(col("days")[start_idx]).alias("shift_day"),
        (offsets[start_idx] - offsets[start_idx - 1]).alias("shift_degrees"),
    )


def homogenise(days: DataFrame, steps: DataFrame) -> DataFrame:
    """Return each day with the ``adjustment`` that aligns it with its location's latest segment."""
    shifts_by_location = steps.groupBy("location_id").agg(
        sort_array(collect_list(struct("shift_day", "shift_degrees"))).alias("steps")
    )
    later_shifts = F.filter(
        "steps", lambda shift: shift["shift_day"] > col("period_start")
    )
    return (
        days.join(shifts_by_location, "location_id", "left")
        .withColumn("later", coalesce(later_shifts["shift_degrees"], array()))
        .select(
            *DAY_KEY,
            TEMPERATURE,
            size("later").alias("n_later_shifts"),
            aggregate("later", lit(0.0), lambda acc, x: acc + x).alias("adjustment"),
        )
        .withColumn("homogenised_temperature", col(TEMPERATURE) + col("adjustment"))
    )


def _assign_areas(locations: DataFrame, radius_km: float) -> DataFrame:
    """Assign each location with coordinates its own ``area`` and all non-empty ``areas`` it is in."""
    chord_radius = sphere.arc_to_chord(radius_km)
    point = col("point")
    points = locations_to_points(locations).withColumn(
        "area", xxhash64(sphere.get_grid_cell(point, 4 * chord_radius))
    )
    cells = transform(
        sphere.get_cells_within_radius(point, chord_radius, 4 * chord_radius),
        lambda cell: xxhash64(cell),
    )
    nearby_areas = points.withColumn("near", explode(cells))
    occupied_areas = points.select("area").distinct()
    nearby_areas = lookup_join(
        nearby_areas, occupied_areas.toDF("near"), ["near"], spread=["location_id"]
    )
    # A point is near at most eight cells, so the collected list stays small.
    return nearby_areas.groupBy("location_id", "area").agg(
        collect_list("near").alias("areas")
    )


def _with_blocks(areas: DataFrame) -> DataFrame:
    """Hash each location into a ``block`` within its own area."""
    block_counts = areas.groupBy("area").agg(
        ceil(count("*") / _STATIONS_PER_BLOCK).alias("n_blocks")
    )
    with_counts = lookup_join(areas, block_counts, ["area"], spread=["location_id"])
    return with_counts.withColumn(
        "block", pmod(xxhash64("location_id"), "n_blocks")
    ).drop("n_blocks")


def _build_composites(series: DataFrame) -> DataFrame:
    """Build each area's ``composite``: a mergeable approximate daily median of working sensors."""
    members = series.where("is_working").withColumn("area", explode("areas"))
    daily_values = members.select(
        "area", inline(arrays_zip("days", "values", "offsets"))
    )
    median = percentile_approx(col("values") - col("offsets"), 0.5)
    return (
        daily_values.groupBy("area", col("days").alias("day"))
        .agg(count("*").alias("n_stations"), median.alias("level"))
        .where(col("n_stations") >= _MIN_STATIONS)
        .groupBy("area")
        .agg(sort_array(collect_list(struct("day", "level"))).alias("composite"))
    )


def _with_fit(
    series: DataFrame, composites: DataFrame, min_shift: float, n_partitions: int
) -> DataFrame:
    """Fit each block of series against one copy of its composite, dropping series without one."""
    schema = to_arrow_schema(StructType.fromDDL(_FIT_SCHEMA))

    def fit_block(stations: pa.Table, composite: pa.Table) -> pa.Table:
        if not (stations.num_rows and composite.num_rows):
            return schema.empty_table()
        composite_arrays = [
            composite[name][0].values.to_numpy(False) for name in ("day", "level")
        ]
        station_arrays = zip(
            *(
                list_slices(stations[name].combine_chunks())
                for name in ("days", "values")
            )
        )
        fits = [
            _fit_station(*station, *composite_arrays, min_shift)
            for station in station_arrays
        ]
        columns = {name: stations[name] for name in stations.column_names}
        return pa.table(
            columns | {name: [fit[name] for fit in fits] for name in fits[0]}, schema
        )

    stations = series.select("location_id", *_BLOCK_KEYS, "areas", "days", "values")
    composite_series = composites.select(
        *_BLOCK_KEYS, "composite.day", "composite.level"
    )
    grouped_stations, grouped_composites = (
        df.repartition(n_partitions, *_BLOCK_KEYS).groupBy(*_BLOCK_KEYS)
        for df in (stations, composite_series)
    )
    return grouped_stations.cogroup(grouped_composites).applyInArrow(
        fit_block, _FIT_SCHEMA
    )


def _fit_station(
    days: np.ndarray,
    values: np.ndarray,
    composite_days: np.ndarray,
    composite_values: np.ndarray,
    min_shift: float,
) -> dict[str, object]:
    """Find the change point indices and daily offsets of a station relative to its composite."""
    _, station_idx, composite_idx = np.intersect1d(
        days, composite_days, assume_unique=True, return_indices=True
    )
    if len(station_idx) < 2:
        return {"starts": [], "offsets": values, "is_working": False}
    candidate = values[station_idx]
    reference = composite_values[composite_idx]
    noise_stddev = (
        MAD_TO_STDDEV * np.median(np.abs(np.diff(candidate - reference))) / np.sqrt(2)
    )
    rolling_median = np.median(
        sliding_window_view(np.pad(candidate - reference, 2, "reflect"), 5), axis=1
    )
    differences = np.clip(
        candidate - reference,
        rolling_median - 4 * noise_stddev,
        rolling_median + 4 * noise_stddev,
    )
    is_working = np.mean(np.diff(candidate) * np.diff(reference) > 0) >= _MIN_AGREEMENT
    change_points = (
        _run_binary_segmentation(differences, _SIGNIFICANCE_THRESHOLD * noise_stddev**2)
        if is_working
        else []
    )
    while True:
        segment_means = [
            segment.mean() for segment in np.split(differences, change_points)
        ]
        shift_sizes = np.abs(np.diff(segment_means))
        if (shift_sizes >= min_shift).all():
            break
        del change_points[np.argmin(shift_sizes)]
    offsets = np.repeat(
        segment_means, np.diff([0, *station_idx[change_points], len(days)])
    )
    return {
        "starts": station_idx[change_points].tolist(),
        "offsets": offsets,
        "is_working": is_working,
    }


def _run_binary_segmentation(differences: np.ndarray, min_gain: float) -> list[int]:
    """Recursively split a series at its best change point while the gain exceeds ``min_gain``."""
    split = find_change_points(differences[None], _MIN_SEGMENT_DAYS)
    if not split.gain[0] > min_gain:
        return []
    split_idx = int(split.start[0])
    left, right = (
        _run_binary_segmentation(segment, min_gain)
        for segment in np.split(differences, [split_idx])
    )
    return [*left, split_idx, *(split_idx + start for start in right)]
