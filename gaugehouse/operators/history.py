"""Climatology of the curated daily history.

These operators take the output of `get_latest_daily_metrics`, which is deduplicated by location
and date. A location's row count is therefore bounded by the number of dates, regardless of how
many revisions were written, so windows partitioned by location are safe.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    inline,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    month,
    percentile,
    pmod,
    sequence,
    struct,
    trunc,
    unix_date,
    when,
    xxhash64,
    year,
)

from gaugehouse.functions.parsing import finite_or_null
from gaugehouse.functions.statistics import WET_DAY_MM, total
from gaugehouse.operators.ordering import top_per_key
from gaugehouse.operators.spreading import repartition_by_keys, estimate_partition_count

DAY_KEY = ("location_id", "period_start")
TEMPERATURE = "avg_temperature"
PRECIPITATION = "total_precipitation"
DEGREE_DAY_BASE = 18.0


def is_daily_metric() -> Column:
    """Check whether a curated row covers a single day, not a longer period or a rolling window."""
    return (col("period_level") == "day") & isnull("aggregation_window")


def get_latest_daily_metrics(climate_metrics: DataFrame) -> DataFrame:
    """Return the latest measures for each location and date; NaN and infinities become null."""
    revisions = repartition_by_keys(
        climate_metrics.filter(is_daily_metric()), *DAY_KEY
    ).groupBy(*DAY_KEY)
    return revisions.agg(
        *(
            max_by(finite_or_null(name), "metric_id").alias(name)
            for name in (TEMPERATURE, PRECIPITATION)
        )
    )


def date_window(*partition_cols: Column | str) -> WindowSpec:
    """Return a per-location window ordered by epoch day, so range frames count calendar dates."""
    return Window.partitionBy("location_id", *partition_cols).orderBy(
        unix_date("period_start")
    )


def calendar_month_window() -> WindowSpec:
    """Return a window partitioned by location and calendar month, across all years."""
    return Window.partitionBy("location_id", month("period_start"))


def compute_departures(days: DataFrame) -> DataFrame:
    """Compute each temperature's ``departure`` from its location's mean for that calendar month."""
    departure = col(TEMPERATURE) - avg(TEMPERATURE).over(calendar_month_window())
    observed = repartition_by_keys(days.dropna(subset=TEMPERATURE), "location_id")
    return observed.select(*DAY_KEY, departure.alias("departure"))


def explode_periods(*levels: str) -> Column:
    """Explode each date into its enclosing period (``period_level``, ``period_start``) per level."""
    day = col("period_start")
    periods = (
        struct(
            lit(level).alias("period_level"),
            (day if level == "day" else trunc(day, level)).alias("period_start"),
        )
        for level in levels
    )
    return inline(array(*periods))


def period_rollups(
    days: DataFrame, levels: Sequence[str] = ("week", "month", "year")
) -> DataFrame:
    """Roll up daily metrics by location and period, computing all levels in one aggregation."""
    days = repartition_by_keys(days, "location_id")
    periods = days.select(
        "location_id", explode_periods(*levels), TEMPERATURE, PRECIPITATION
    )
    return periods.groupBy("location_id", "period_level", "period_start").agg(
        count("*").alias("n_days"),
        count(TEMPERATURE).alias("n_temperatures"),
        avg(TEMPERATURE).alias("avg_temperature"),
        F.min(TEMPERATURE).alias("min_temperature"),
        F.max(TEMPERATURE).alias("max_temperature"),
        total(PRECIPITATION).alias("total_precipitation"),
    )


def compute_rolling_metrics(
    days: DataFrame, spans: Sequence[int] = (7, 30)
) -> DataFrame:
    """Compute metrics over trailing windows of ``spans`` calendar days, including the current day."""

    def build_window_metrics(span: int) -> Column:
        window = date_window().rangeBetween(1 - span, 0)
        return struct(
            lit(f"{span}d").alias("aggregation_window"),
            count("*").over(window).alias("n_days"),
            count(TEMPERATURE).over(window).alias("n_temperatures"),
            avg(TEMPERATURE).over(window).alias("avg_temperature"),
            coalesce(F.sum(PRECIPITATION).over(window), lit(0.0)).alias(
                "total_precipitation"
            ),
        )

    rolling_metrics = days.withColumn(
        "windows", array(*map(build_window_metrics, spans))
    )
    return rolling_metrics.select(*DAY_KEY, inline("windows"))


def compute_monthly_normals(days: DataFrame) -> DataFrame:
    """Compute temperature and precipitation normals per location and calendar month."""
    percentiles = percentile(TEMPERATURE, [0.1, 0.5, 0.9])
    return days.groupBy("location_id", month("period_start").alias("month_no")).agg(
        count(TEMPERATURE).alias("n_temperatures"),
        avg(TEMPERATURE).alias("mean_temperature"),
        percentiles[0].alias("p10_temperature"),
        percentiles[1].alias("median_temperature"),
        percentiles[2].alias("p90_temperature"),
        avg(PRECIPITATION).alias("mean_daily_precipitation"),
        avg((col(PRECIPITATION) >= WET_DAY_MM).cast("int")).alias("wet_day_share"),
    )


def compute_annual_indices(days: DataFrame) -> DataFrame:
    """Compute annual degree days, frost and wet days, peak precipitation and longest dry spell."""
    temperature = col(TEMPERATURE)
    precipitation = col(PRECIPITATION)
    year_window = date_window("year_no")
    day = col("period_start")
    five_day_window = year_window.rangeBetween(-4, 0)
    dry_day = when(precipitation < WET_DAY_MM, day)
    with_spell_starts = days.withColumn("year_no", year(day)).withColumns(
        {
            "five_day_sum": when(
                count(precipitation).over(five_day_window) == 5,
                F.sum(precipitation).over(five_day_window),
            ),
            "spell_start": when(
                ~lag(dry_day).over(year_window).eqNullSafe(day - 1), dry_day
            ),
        }
    )
    spell_length = datediff(dry_day, F.max("spell_start").over(year_window)) + 1

    def sum_degree_days(excess: Column) -> Column:
        return F.sum(when(excess < 0, 0.0).otherwise(excess))

    return (
        with_spell_starts.withColumn("spell", spell_length.cast("long"))
        .groupBy("location_id", "year_no")
        .agg(
            count("*").alias("n_days"),
            sum_degree_days(DEGREE_DAY_BASE - temperature).alias("heating_degree_days"),
            sum_degree_days(temperature - DEGREE_DAY_BASE).alias("cooling_degree_days"),
            count_if(temperature < 0).alias("n_freezing_days"),
            count_if(precipitation >= WET_DAY_MM).alias("n_wet_days"),
            F.max(precipitation).alias("max_1day_precipitation"),
            F.max("five_day_sum").alias("max_5day_precipitation"),
            coalesce(F.max("spell"), lit(0)).alias("longest_dry_spell"),
        )
    )


# Maps each category to its measure and the sign that makes more extreme values sort higher.
_EXTREMES = {
    "warmest": (TEMPERATURE, 1),
    "coldest": (TEMPERATURE, -1),
    "wettest": (PRECIPITATION, 1),
}


def _select_extreme_candidates(days: DataFrame, *extra_cols: str) -> DataFrame:
    categories = (
        struct(
            lit(category).alias("category"),
            col(measure).alias("measured_value"),
            (col(measure) * sign).alias("strength"),
        )
        for category, (measure, sign) in _EXTREMES.items()
    )
    candidates = days.select(*DAY_KEY, *extra_cols, inline(array(*categories)))
    return candidates.dropna(subset="measured_value")


def rank_daily_extremes(
    days: DataFrame, locations: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank each date's warmest, coldest and wettest locations. The wettest exclude dry days.

    Uses a two-stage top-N: each date is ranked within hash buckets of locations, then across the
    buckets' top rows. Otherwise a task with only a few locations per date could prune very little.
    """
    # A square-root bucket count keeps both stages small relative to a date with many locations.
    bucket = pmod(xxhash64("location_id"), math.isqrt(estimate_partition_count(days)))
    bucketed = repartition_by_keys(
        days.withColumn("part", bucket), "period_start", "part"
    )
    candidates = _select_extreme_candidates(bucketed, "part").filter(
        (col("category") != "wettest") | (col("measured_value") > 0)
    )
    rank_keys = ["period_start", "category"]
    order_by = [desc("strength"), "location_id"]
    top_per_bucket = top_per_key(
        candidates, [*rank_keys, "part"], order_by, top_n, "rank_no"
    )
    ranked = top_per_key(
        repartition_by_keys(top_per_bucket, *rank_keys),
        rank_keys,
        order_by,
        top_n,
        "rank_no",
    )
    return ranked.join(locations, "location_id", "left").select(
        *rank_keys, "rank_no", "location_id", "measured_value", "latitude", "longitude"
    )


def find_record_breaking_days(days: DataFrame, min_history: int = 365) -> DataFrame:
    """Find days that break their location's record, given at least ``min_history`` earlier values."""
    prior_window = date_window("category").rowsBetween(Window.unboundedPreceding, -1)
    record = struct(
        "strength", -unix_date("period_start"), "measured_value", "period_start"
    )
    with_prior_record = _select_extreme_candidates(days).withColumns(
        {
            "record": F.max(record).over(prior_window),
            "n_earlier": count("*").over(prior_window),
        }
    )
    is_new_record = (col("n_earlier") >= min_history) & (
        col("strength") > col("record.strength")
    )
    return with_prior_record.filter(is_new_record).select(
        *DAY_KEY,
        "category",
        "measured_value",
        col("record.measured_value").alias("previous_record"),
        col("record.period_start").alias("previous_record_day"),
    )


def fill_gaps(days: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Build a dense daily temperature series per location, linearly interpolating short gaps."""
    day = col("period_start")
    temperature = col(TEMPERATURE)
    step = col("step")
    observed = days.dropna(subset=TEMPERATURE).withColumns(
        {
            "gap": coalesce(datediff(lead(day).over(date_window()), day) - 1, lit(0)),
            "rise": lead(temperature).over(date_window()) - temperature,
        }
    )
    is_observed = step == 0
    is_short_gap = col("gap") <= max_gap_days
    interpolated = temperature + col("rise") * step / (col("gap") + 1)
    origin = (
        when(is_observed, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("unfilled")
    )
    return observed.withColumn("step", explode(sequence(lit(0), "gap"))).select(
        "location_id",
        date_add(day, step).alias("period_start"),
        when(is_observed, temperature)
        .when(is_short_gap, interpolated)
        .alias(TEMPERATURE),
        origin.alias("origin"),
        when(is_observed, 0).otherwise(col("gap")).cast("long").alias("gap_days"),
    )
