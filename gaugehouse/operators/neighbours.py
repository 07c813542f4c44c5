"""Comparisons of each location's daily series with those of its neighbours."""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugehouse.functions.statistics import MIN_STDDEV
from gaugehouse.operators.history import TEMPERATURE, compute_departures
from gaugehouse.operators.series import pack_series
from gaugehouse.operators.tiles import (
    LOCATIONS_PER_TILE,
    Neighbourhood,
    compare_pairs,
    compute_neighbour_medians,
)

# Splits with a gain within this tolerance of the maximum are tied, and the earliest is chosen.
_GAIN_TOLERANCE = 1e-6


def neighbour_check(
    days: DataFrame,
    locations: DataFrame,
    radius_km: float = 50.0,
    min_neighbours: int = 3,
    max_difference: float = 8.0,
    tile_size: int = LOCATIONS_PER_TILE,
) -> DataFrame:
    """Compare each temperature with the neighbours' median for the same date and flag outliers.

    Real weather affects the neighbours too, so a large difference suggests a sensor fault.
    """
    with_medians = compute_neighbour_medians(
        days, TEMPERATURE, locations, radius_km, tile_size
    )
    difference = col(TEMPERATURE) - col("neighbour_median")
    is_outlier = F.round(F.abs(difference), 6) > max_difference
    is_suspect = (col("n_neighbours") >= min_neighbours) & is_outlier
    return with_medians.withColumns(
        {"temperature_difference": difference, "is_suspect": is_suspect}
    )


def neighbour_correlations(
    days: DataFrame,
    locations: DataFrame,
    radius_km: float = 50.0,
    min_days: int = 30,
    tile_size: int = LOCATIONS_PER_TILE,
) -> DataFrame:
    """Compute the Pearson correlation of nearby locations' departures from their monthly means."""
    series = pack_series(compute_departures(days), "departure")
    result_schema = "n_days long, correlation double"
    pairs = compare_pairs(
        series, locations, radius_km, _compute_correlations, result_schema, tile_size
    )
    return pairs.filter(col("n_days") >= min_days)


def _compute_correlations(near: Neighbourhood) -> dict[str, np.ndarray]:
    overlap_mask = ~np.isnan(near.own + near.theirs)
    n_days = overlap_mask.sum(axis=1)
    x = _centre_rows(near.own, overlap_mask)
    y = _centre_rows(near.theirs, overlap_mask)
    norms = np.linalg.norm(x, axis=1), np.linalg.norm(y, axis=1)
    has_variance = np.minimum(*norms) >= MIN_STDDEV * np.sqrt(np.maximum(n_days - 1, 1))
    denominator = np.where(has_variance, np.multiply(*norms), np.nan)
    return {
        "n_days": n_days,
        "correlation": np.clip((x * y).sum(axis=1) / denominator, -1, 1),
    }


def _centre_rows(values: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    """Mean-centre each row over its valid entries and set the other entries to 0."""
    zero_filled = np.where(valid_mask, values, 0.0)
    means = zero_filled.sum(axis=1) / np.maximum(valid_mask.sum(axis=1), 1)
    return (zero_filled - means[:, None]) * valid_mask


def level_shifts(
    days: DataFrame,
    locations: DataFrame,
    radius_km: float = 25.0,
    min_shift: float = 1.0,
    min_days: int = 120,
    min_part: int = 30,
    tile_size: int = LOCATIONS_PER_TILE,
) -> DataFrame:
    """Find the date and size of the level shift in each nearby pair's temperature difference."""
    result_schema = "n_days long, shift_day date, shift_degrees double"
    series = pack_series(days, TEMPERATURE)
    detect_shifts = partial(_detect_level_shifts, min_part=min_part)
    return (
        compare_pairs(
            series, locations, radius_km, detect_shifts, result_schema, tile_size
        )
        .filter(col("n_days") >= max(min_days, 2 * min_part))
        .withColumn("is_shift", F.round(F.abs("shift_degrees"), 6) >= min_shift)
        .drop("distance_km")
    )


def _detect_level_shifts(near: Neighbourhood, min_part: int) -> dict[str, np.ndarray]:
    change_points = find_change_points(near.own - near.theirs, min_part)
    shift_day = near.calendar[change_points.start].astype("datetime64[D]")
    return {
        "n_days": change_points.n_values,
        "shift_day": shift_day,
        "shift_degrees": change_points.shift,
    }


class ChangePoints(NamedTuple):
    """Per series: value count, second segment's start, mean shift and explained sum of squares."""

    n_values: np.ndarray
    start: np.ndarray
    shift: np.ndarray
    gain: np.ndarray


def find_change_points(series: np.ndarray, min_part: int) -> ChangePoints:
    """Find each row's best split into two levels, ignoring NaNs. The gain is -1 if none exists."""
    valid_mask = ~np.isnan(series)
    centred = _centre_rows(series, valid_mask)
    n = valid_mask.sum(axis=1, keepdims=True)
    n_before = valid_mask.cumsum(axis=1) - valid_mask
    weights = np.maximum(n_before * (n - n_before), 1) / np.maximum(n, 1)
    # The centred values sum to 0, so the first segment's sum determines both segment means.
    shifts = (centred - centred.cumsum(axis=1)) / weights
    is_candidate = valid_mask & (np.minimum(n_before, n - n_before) >= min_part)
    gains = np.where(is_candidate, shifts * shifts * weights, -1.0)
    starts = np.argmax(
        gains >= gains.max(axis=1, keepdims=True) - _GAIN_TOLERANCE, axis=1
    )
    row_indices = np.arange(len(series))
    return ChangePoints(
        n.ravel(), starts, shifts[row_indices, starts], gains[row_indices, starts]
    )
