"""Seasonal Kendall trends (Hirsch, Slack and Smith, 1982).

A location's slope is the median over all pairs of days in the same calendar month of different
years. A century has fifty million such pairs, so they are never materialised. Instead, each month
is sorted so that the pairs below any slope can be counted, and the median is found by bisection.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from gaugehouse.functions.parsing import prevent_filter_pushdown
from gaugehouse.operators.history import TEMPERATURE
from gaugehouse.operators.series import list_slices, pack_series

# Bisection stops once at most this many slopes remain, or they are all equal within the tolerance.
_MAX_ENUMERATED_SLOPES = 20_000
_SLOPE_TOLERANCE = 1e-12


def compute_temperature_trends(days: DataFrame) -> DataFrame:
    """Return each location's median slope per year and its counts of rising and falling pairs."""
    trend_schema = "n_pairs long, n_rising long, n_falling long, slope_per_year double"
    return (
        pack_series(days, TEMPERATURE)
        .withColumn(
            "trend",
            prevent_filter_pushdown(
                arrow_udf(_fit_trends, trend_schema)("days", "values")
            ),
        )
        .select("location_id", "trend.*")
        .filter(col("n_pairs") > 0)
        .withColumn(
            "trend_strength", (col("n_rising") - col("n_falling")) / col("n_pairs")
        )
    )


def _fit_trends(days: pa.Array, temperatures: pa.Array) -> pa.Array:
    series = zip(list_slices(days), list_slices(temperatures))
    return pa.array([SeasonalPairs(*arrays).summary() for arrays in series])


class SeasonalPairs:
    """Index of a location's day pairs, mapping each day to its month's sorted values in later years."""

    def __init__(self, days: np.ndarray, temperatures: np.ndarray) -> None:
        years, months = divmod(
            days.astype("datetime64[D]").astype("datetime64[M]").astype(int), 12
        )
        order = np.lexsort((temperatures, years, months))
        months = months[order]
        years = years[order]
        self._sorted = temperatures[order]
        is_block_start = np.r_[True, (np.diff(months) != 0) | (np.diff(years) != 0)]
        block_starts = np.flatnonzero(is_block_start)
        block_ids = np.cumsum(is_block_start) - 1
        # Complex numbers sort by real part first, so one binary search covers all year-month blocks.
        self._keys = block_ids + 1j * self._sorted

        end_block = np.searchsorted(months[block_starts], months, side="right")
        day_idx, self._block = _expand_ranges(block_ids + 1, end_block)
        self._earlier, self._span = (
            self._sorted[day_idx],
            years[block_starts][self._block] - years[day_idx],
        )
        self._first, self._end = (
            block_starts[self._block],
            np.r_[block_starts, len(order)][self._block + 1],
        )
        self.n_pairs = self._count(self._end)

    def summary(self) -> dict[str, float]:
        median_ranks = {(self.n_pairs - 1) // 2, self.n_pairs // 2}
        slopes = (
            [self.slope_of_rank(rank) for rank in median_ranks]
            if self.n_pairs
            else [np.nan]
        )
        return {
            "n_pairs": self.n_pairs,
            "n_rising": self.n_pairs - self._count(self._cut(0.0)),
            "n_falling": self._count(self._cut(0.0, side="left")),
            "slope_per_year": float(np.mean(slopes)),
        }

    def slope_of_rank(self, rank: int) -> float:
        """Return the slope at the zero-based ``rank`` in ascending order."""
        high = float(np.ptp(self._sorted))
        low, starts, ends = -high, self._first, self._end
        while (ends - starts).sum() > _MAX_ENUMERATED_SLOPES:
            midpoint = (low + high) / 2
            if not high - low > _SLOPE_TOLERANCE * max(1.0, abs(midpoint)):
                range_idx = np.argmax(ends > starts)
                return (
                    self._sorted[starts[range_idx]] - self._earlier[range_idx]
                ) / self._span[range_idx]
            cutoffs = self._cut(midpoint)
            if self._count(cutoffs) > rank:
                high, ends = midpoint, cutoffs
            else:
                low, starts = midpoint, cutoffs
        range_idx, later_idx = _expand_ranges(starts, ends)
        rank -= self._count(starts)
        return np.partition(
            (self._sorted[later_idx] - self._earlier[range_idx])
            / self._span[range_idx],
            rank,
        )[rank]

    def _cut(self, slope: float, side: str = "right") -> np.ndarray:
        """Return the exclusive end index of the pairs up to ``slope`` in each later block."""
        search_keys = self._block + 1j * (self._earlier + slope * self._span)
        return np.searchsorted(self._keys, search_keys, side)

    def _count(self, cutoffs: np.ndarray) -> int:
        return int((cutoffs - self._first).sum())


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the ranges ``[start, end)`` into parallel arrays of range index and element index."""
    sizes = ends - starts
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return range_idx, np.arange(len(range_idx)) + (ends - np.cumsum(sizes))[range_idx]
