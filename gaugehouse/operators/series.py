"""Pack each location's daily series into one row for NumPy operations that need the full series.

A series has at most one value per date, so its size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, unix_date

from gaugehouse.session import shuffle_partitions


def pack_series(days: DataFrame, value_col: str) -> DataFrame:
    """Collect each location's non-null ``value_col`` into ``days`` (since 1970) and ``values``."""
    entry = struct(
        unix_date("period_start").alias("days"), col(value_col).alias("values")
    )
    # An explicit partition count stops AQE from coalescing small but compute-heavy partitions.
    repartitioned = days.dropna(subset=value_col).repartition(
        shuffle_partitions(days.sparkSession), "location_id"
    )
    packed = repartitioned.groupBy("location_id").agg(
        sort_array(collect_list(entry)).alias("series")
    )
    return packed.select("location_id", "series.days", "series.values")


def join_series(locations: DataFrame, series: DataFrame) -> DataFrame:
    """Join each location to its series.

    Uses a sort-merge join because Spark underestimates the series' size and might broadcast them.
    """
    return locations.join(series.hint("merge"), "location_id")


def list_slices(list_array: pa.ListArray) -> Iterator[np.ndarray]:
    """Iterate over the rows of an Arrow list column as NumPy views, with NaN for null elements."""
    values = list_array.values.to_numpy(zero_copy_only=False)
    return (values[start:end] for start, end in pairwise(list_array.offsets.to_numpy()))


def to_matrix(series: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct days and a series-by-day matrix, with NaN for missing values."""
    days = series["days"].combine_chunks()
    values = series["values"].combine_chunks()
    unique_days, col_indices = np.unique(days.flatten().to_numpy(), return_inverse=True)
    row_indices = np.repeat(np.arange(len(days)), days.value_lengths().to_numpy())
    matrix = np.full((len(days), len(unique_days)), np.nan)
    matrix[row_indices, col_indices] = values.flatten().to_numpy()
    return unique_days, matrix
