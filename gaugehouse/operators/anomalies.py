"""Anomaly scores for each location's daily mean temperature.

The input has one row per location and day, so every window is bounded by the number of dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    date_sub,
    inline,
    lit,
    row_number,
    stddev_samp,
    struct,
    when,
)

from gaugehouse.functions.statistics import (
    MAD_TO_STDDEV,
    Z_THRESHOLD,
    sum_counts,
    signed_abs_max,
    null_if_negligible,
    zscore,
)
from gaugehouse.operators.history import (
    DAY_KEY,
    TEMPERATURE,
    date_window,
    calendar_month_window,
)

ZSCORE_COLUMN = "temperature_zscore"
ANOMALY_FLAG_COLUMN = "is_temperature_anomaly"
SWEEP_THRESHOLDS = (1.5, 2.0, 2.5, 3.0, 3.5, 4.0)


def _flag_anomalies(
    days: DataFrame, mean_col: str, stddev_col: str, threshold: float
) -> DataFrame:
    scored = days.withColumn(
        ZSCORE_COLUMN, zscore(col(TEMPERATURE), col(mean_col), col(stddev_col))
    )
    return scored.withColumn(ANOMALY_FLAG_COLUMN, F.abs(ZSCORE_COLUMN) >= threshold)


def compute_historical_scores(
    days: DataFrame, key: str, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Compute each day's z-score against all days with the same ``key``, including itself."""
    history_window = Window.partitionBy(key)
    baseline = {
        "location_temp_mean": avg(TEMPERATURE).over(history_window),
        "location_temp_std": null_if_negligible(
            stddev_samp(TEMPERATURE).over(history_window)
        ),
    }
    return _flag_anomalies(days.withColumns(baseline), *baseline, threshold)


def compute_location_baselines(days: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the all-time temperature mean and standard deviation of every stored location."""
    baselines = days.groupBy("location_id").agg(
        count("*").alias("n_days"),
        count(TEMPERATURE).alias("n_temperatures"),
        avg(TEMPERATURE).alias("location_temp_mean"),
        null_if_negligible(stddev_samp(TEMPERATURE)).alias("location_temp_std"),
    )
    all_locations = locations.select("location_id").join(
        baselines, "location_id", "left"
    )
    return all_locations.fillna(0, ["n_days", "n_temperatures"])


def sweep_thresholds(
    days: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Count the days and locations each threshold would flag, using a single scoring pass."""
    scored = compute_historical_scores(days, "location_id").select(
        "location_id", F.round(ZSCORE_COLUMN, 9).alias(ZSCORE_COLUMN)
    )
    score = col(ZSCORE_COLUMN)
    location_counts = scored.groupBy("location_id").agg(
        count("*").alias("n_days"),
        array(*(count_if(score >= threshold) for threshold in thresholds)).alias(
            "warm"
        ),
        array(*(count_if(score <= -threshold) for threshold in thresholds)).alias(
            "cold"
        ),
    )

    def summarise_threshold(index: int) -> Column:
        warm = col("warm")[index]
        cold = col("cold")[index]
        return struct(
            lit(float(thresholds[index])).alias("z_threshold"),
            sum_counts(warm).alias("n_warm"),
            sum_counts(cold).alias("n_cold"),
            count_if(warm + cold > 0).alias("n_locations"),
            (F.sum(warm + cold) / F.sum("n_days")).alias("flagged_share"),
        )

    summaries = array(*map(summarise_threshold, range(len(thresholds))))
    return location_counts.agg(summaries.alias("outcomes")).select(inline("outcomes"))


def _compute_window_scores(
    days: DataFrame, window: WindowSpec, min_baseline: int, threshold: float
) -> DataFrame:
    window_stats = days.select(
        *DAY_KEY,
        TEMPERATURE,
        count(TEMPERATURE).over(window).alias("n_baseline"),
        avg(TEMPERATURE).over(window).alias("baseline_mean"),
        stddev_samp(TEMPERATURE).over(window).alias("baseline_std"),
    )
    has_min_baseline = col("n_baseline") >= min_baseline
    baseline = {
        "baseline_mean": when(has_min_baseline, col("baseline_mean")),
        "baseline_std": when(has_min_baseline, null_if_negligible(col("baseline_std"))),
    }
    return _flag_anomalies(window_stats.withColumns(baseline), *baseline, threshold)


def compute_seasonal_scores(
    days: DataFrame, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Score each day against its location's days in the same calendar month."""
    return _compute_window_scores(days, calendar_month_window(), 1, threshold)


def compute_trailing_scores(
    days: DataFrame,
    window_days: int = 30,
    min_baseline: int = 10,
    threshold: float = Z_THRESHOLD,
) -> DataFrame:
    """Score each day against the previous ``window_days`` dates, so later data never changes a score."""
    return _compute_window_scores(
        days, date_window().rangeBetween(-window_days, -1), min_baseline, threshold
    )


def compute_robust_scores(days: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Score each day against its calendar month's median and median absolute deviation (MAD)."""
    month_window = calendar_month_window()
    temperature = col(TEMPERATURE)
    median = col("baseline_median")
    score = zscore(temperature, median, col("baseline_mad")) / MAD_TO_STDDEV
    return (
        days.dropna(subset=TEMPERATURE)
        .select(
            *DAY_KEY,
            TEMPERATURE,
            F.median(temperature).over(month_window).alias("baseline_median"),
        )
        .withColumn(
            "baseline_mad", F.median(F.abs(temperature - median)).over(month_window)
        )
        .withColumn("robust_score", score)
        .withColumn(ANOMALY_FLAG_COLUMN, F.round(F.abs("robust_score"), 9) >= threshold)
    )


def find_anomalous_days(days: DataFrame, threshold: float = Z_THRESHOLD) -> DataFrame:
    """Return the days that are anomalous for their season, with ``kind`` set to warm or cold."""
    kind = when(col(ZSCORE_COLUMN) > 0, "warm").otherwise("cold")
    flagged = compute_seasonal_scores(days, threshold).filter(ANOMALY_FLAG_COLUMN)
    return flagged.select(*DAY_KEY, TEMPERATURE, ZSCORE_COLUMN, kind.alias("kind"))


def find_anomaly_episodes(
    days: DataFrame, min_days: int = 2, threshold: float = Z_THRESHOLD
) -> DataFrame:
    """Find heat and cold waves: runs of consecutive anomalous dates per location and kind."""
    # Gaps and islands: the date minus the row number is constant across consecutive dates.
    run_id = date_sub("period_start", row_number().over(date_window("kind")))
    date_range_cols = ["first_day", "last_day"]
    return (
        find_anomalous_days(days, threshold)
        .withColumn("run", run_id)
        .groupBy("location_id", "kind", "run")
        .agg(
            F.min("period_start").alias("first_day"),
            F.max("period_start").alias("last_day"),
            count("*").alias("n_days"),
            signed_abs_max(ZSCORE_COLUMN).alias("peak_zscore"),
            avg(TEMPERATURE).alias("mean_temperature"),
        )
        .filter(col("n_days") >= min_days)
        .select(
            "location_id",
            *date_range_cols,
            "kind",
            "n_days",
            "peak_zscore",
            "mean_temperature",
        )
    )
