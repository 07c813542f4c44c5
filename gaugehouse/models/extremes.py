"""Return levels of daily precipitation, from a Gumbel fit to each location's monthly maxima."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    col,
    collect_list,
    count,
    size,
    sort_array,
    trunc,
)

from gaugehouse.operators.history import PRECIPITATION

_BISECTION_STEPS = 60


def estimate_return_levels(
    daily_df: DataFrame, years: int = 10, min_days: int = 20, min_months: int = 12
) -> DataFrame:
    """Estimate each location's Gumbel parameters and return level.

    The return level is the daily precipitation exceeded on average once every ``years`` years.
    """
    maxima = (
        daily_df.groupBy("location_id", trunc("period_start", "month"))
        .agg(
            count(PRECIPITATION).alias("n_days"), F.max(PRECIPITATION).alias("highest")
        )
        .filter(col("n_days") >= min_days)
        .groupBy("location_id")
        .agg(sort_array(collect_list("highest")).alias("maxima"))
        .filter(size("maxima") >= min_months)
    )
    fit_udf = arrow_udf(_fit_gumbel, "gumbel_location double, gumbel_scale double")
    reduced_variate = -math.log(-math.log(1 - 1 / (12 * years)))
    return_level = (
        col("fit.gumbel_location") + col("fit.gumbel_scale") * reduced_variate
    )
    return maxima.withColumn("fit", fit_udf("maxima")).select(
        "location_id",
        size("maxima").cast("long").alias("n_months"),
        array_max("maxima").alias("highest_precipitation"),
        "fit.*",
        return_level.alias(f"level_{years}_years"),
    )


def _fit_gumbel(maxima: pa.Array) -> pa.Array:
    """Fit a Gumbel distribution to each sorted sample by maximum likelihood; null if constant.

    The scale solves ``scale = mean - weighted mean``, with weights ``exp(-x / scale)``. This has
    a unique root between 0 and ``mean - min``, found by bisection vectorized across the batch.
    """
    values = maxima.flatten().to_numpy()
    sizes = maxima.value_lengths().to_numpy()
    starts = np.cumsum(sizes) - sizes
    excess = values - np.repeat(values[starts], sizes)
    mean_excess = np.add.reduceat(excess, starts) / sizes
    is_constant = mean_excess == 0
    low = np.zeros_like(mean_excess)
    high = np.where(is_constant, 1.0, mean_excess)
    for _ in range(_BISECTION_STEPS):
        scale = (low + high) / 2
        weights = np.exp(-excess / np.repeat(scale, sizes))
        weight_sum = np.add.reduceat(weights, starts)
        is_above_root = (
            scale > mean_excess - np.add.reduceat(weights * excess, starts) / weight_sum
        )
        low = np.where(is_above_root, low, scale)
        high = np.where(is_above_root, scale, high)
    location = values[starts] - scale * np.log(weight_sum / sizes)
    return pa.StructArray.from_arrays(
        [location, scale],
        ["gumbel_location", "gumbel_scale"],
        mask=pa.array(is_constant),
    )
