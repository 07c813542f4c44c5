"""Sum, deviation and z-score helpers shared by all metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by, when

Z_THRESHOLD = 2.5
WET_DAY_MM = 1.0

# A smaller standard deviation is floating-point noise from a constant series.
MIN_STDDEV = 1e-9
# Scales the median absolute deviation of a normal distribution to its standard deviation.
MAD_TO_STDDEV = 1.4826


def total(values: Column | str) -> Column:
    """Sum values, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0.0))


def sum_counts(counts: Column | str) -> Column:
    """Sum counts, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(counts), lit(0))


def null_if_negligible(stddev: Column) -> Column:
    """Return the standard deviation, or null if it is too small to divide by."""
    return when(stddev >= MIN_STDDEV, stddev)


def zscore(value: Column, centre: Column, stddev: Column) -> Column:
    """Return the z-score of ``value`` relative to ``centre``, or 0 where it is undefined."""
    return coalesce((value - centre) / null_if_negligible(stddev), lit(0.0))


def signed_abs_max(column: str) -> Column:
    """Return the value with the largest magnitude, preserving its sign."""
    return max_by(column, F.abs(column))
