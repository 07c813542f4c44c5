"""Approximate aggregates using mergeable sketches, which bound shuffle size at any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from gaugehouse.operators.daily import observation_date
from gaugehouse.operators.history import explode_periods
from gaugehouse.operators.readings import STATION_KEY

QUANTILE_LEVELS = (0.01, 0.05, 0.5, 0.95, 0.99)

# 2**14 registers give distinct counts a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14
# Keeps the error in each item's frequency below 0.03 percent of the total count.
_MAX_TRACKED_ITEMS = 10_000
# Number of intermediate tasks that merge per-partition sketches before the final merge.
_MERGE_TASKS = 256
# Keeps the quantile rank error below 0.1 percent with 99 percent confidence.
_QUANTILE_SKETCH_SIZE = 4000


def _merge_task_id() -> Column:
    return (spark_partition_id() % _MERGE_TASKS).alias("merge_task")


def _estimate_distinct_count(sketch_col: str, upper_bound: Column) -> Column:
    return least(hll_sketch_estimate(hll_union_agg(sketch_col)), upper_bound)


def estimate_profile(cells: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile ``columns``, estimating ``n_unique`` and the most frequent value of each."""
    partial_sketches = (
        cells.dropna(subset="field_text")
        .groupBy("column_name", _merge_task_id())
        .agg(
            count("*").alias("n_values"),
            F.min("field_text").alias("lowest"),
            hll_sketch_agg("field_text", _HLL_LG_CONFIG_K).alias("distinct"),
            expr(f"approx_top_k_accumulate(field_text, {_MAX_TRACKED_ITEMS})").alias(
                "frequent"
            ),
        )
    )
    top_items = expr(
        f"approx_top_k_estimate(approx_top_k_combine(frequent, {_MAX_TRACKED_ITEMS}), 1)"
    )
    profiles = partial_sketches.groupBy("column_name").agg(
        F.sum("n_values").alias("n_values"),
        _estimate_distinct_count("distinct", F.sum("n_values")).alias("n_unique"),
        # The sketch returns no item if no count exceeds its error bound; any value is then valid.
        coalesce(get(top_items, 0)["item"], F.min("lowest")).alias("top_value"),
        coalesce(get(top_items, 0)["count"], lit(1)).alias("top_count"),
    )
    column_names = cells.sparkSession.range(1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return column_names.join(profiles, "column_name", "left").fillna(
        0, ["n_values", "n_unique"]
    )


def estimate_temperature_quantiles(
    readings: DataFrame, levels: Sequence[float] = QUANTILE_LEVELS
) -> DataFrame:
    """Estimate temperature quantiles per station and for the whole network (scope ``all``)."""
    scoped_readings = readings.dropna(subset="temperature").select(
        explode(array(STATION_KEY, lit("all"))).alias("scope_name"), "temperature"
    )
    partial_sketches = scoped_readings.groupBy("scope_name", _merge_task_id()).agg(
        count("*").alias("n_temperatures"),
        kll_sketch_agg_double("temperature", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged_sketch = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    summaries = partial_sketches.groupBy("scope_name").agg(
        F.sum("n_temperatures").alias("n_temperatures"),
        lit(list(levels)).alias("quantile_level"),
        kll_sketch_get_quantile_double(merged_sketch, lit(list(levels))).alias(
            "temperature"
        ),
    )
    quantiles = inline(arrays_zip("quantile_level", "temperature"))
    return summaries.select("scope_name", "n_temperatures", quantiles).select(
        "scope_name", "quantile_level", "n_temperatures", "temperature"
    )


def estimate_reporting_coverage(raw: DataFrame) -> DataFrame:
    """Count raw rows and estimate distinct locations and observations per day, week and month.

    A single scan builds a bounded number of sketches per day, which are merged for each period.
    """
    daily_sketches = raw.groupBy(observation_date(), _merge_task_id()).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg("location_id", _HLL_LG_CONFIG_K).alias("locations"),
        hll_sketch_agg(xxhash64("location_id", "observed_at"), _HLL_LG_CONFIG_K).alias(
            "times"
        ),
    )
    periods = daily_sketches.select(
        explode_periods("day", "week", "month"), "n_rows", "locations", "times"
    )
    return periods.groupBy("period_level", "period_start").agg(
        F.sum("n_rows").alias("n_rows"),
        _estimate_distinct_count("locations", F.sum("n_rows")).alias("n_locations"),
        _estimate_distinct_count("times", F.sum("n_rows")).alias("n_observations"),
    )
