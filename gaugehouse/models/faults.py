"""Sensor fault detection, based on outliers from the joint distribution of the four measures.

Temperature, humidity and wind are first converted to standardised residuals by subtracting the
station's daily mean and diurnal profile and dividing by its typical dispersion. The daily
temperature range is standardised too, which detects a stuck sensor. One Gaussian is then fitted
per regime (which sensors reported, and whether it rained), so that the temperature drop and
humidity rise during rain are not mistaken for a fault. The model is refitted without the readings
that it flags, and each reading's score is derived from its Mahalanobis distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    bit_count,
    broadcast,
    cbrt,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    map_from_entries,
    median,
    nullif,
    pmod,
    sequence,
    sqrt,
    stddev_samp,
    struct,
    to_date,
    unix_date,
    when,
)

from gaugehouse.functions.parsing import prevent_filter_pushdown
from gaugehouse.functions.weather import VALID_RANGES, null_if_out_of_range, is_possible
from gaugehouse.models.least_squares import moments
from gaugehouse.operators.daily import observation_date
from gaugehouse.operators.joins import Lookup
from gaugehouse.operators.readings import (
    FILE_ORDER,
    STATION_KEY,
    with_humidity_and_wind,
)
from gaugehouse.operators.spreading import estimate_partition_count
from gaugehouse.scratch import checkpoint, create_scratch_folder, stored

FAULT_THRESHOLD = 5.0
OUT_OF_RANGE_SCORE = 99.0

_CENTRED_MEASURES = ("temperature", "relative_humidity", "wind_speed")
# Dispersion is floored at the typical sensor resolution. The "range" floor is on a log scale.
_MIN_DISPERSION = {
    "temperature": 0.3,
    "relative_humidity": 2.0,
    "wind_speed": 1.0,
    "range": 0.4,
}
# Maps each residual column to the measure reported as suspect when that residual is the largest.
_RESIDUAL_COLUMNS = {f"{name}_residual": name for name in VALID_RANGES}
_RESIDUAL_COLUMNS["range_residual"] = "temperature"
# Pseudo-count for shrinking each covariance matrix towards the identity, to stabilise rare regimes.
_PRIOR_READINGS = 10
# Hot stations are salted by date into buckets of about this many readings to limit skew.
_PART_READINGS = 50_000
_PART_KEYS = (STATION_KEY, "part")


def score_faults(readings: DataFrame, threshold: float = FAULT_THRESHOLD) -> DataFrame:
    """Return each reading with ``fault_score``, ``is_fault`` and, for faults, ``suspect_measure``.

    The score is comparable to a z-score. It is 0 when all measures are null.
    """
    measurements = with_humidity_and_wind(readings)
    measurements = measurements.select(
        *FILE_ORDER, STATION_KEY, "observed_at", *VALID_RANGES
    )
    scratch_dir = create_scratch_folder(readings.sparkSession, "faults")
    with_baselines = _with_baselines(
        stored(measurements, scratch_dir / "measured"),
        estimate_partition_count(readings),
    )
    # Materialise the baselines: they repeat across rows, so they compress far better than residuals.
    residuals = _with_residuals(
        stored(with_baselines, scratch_dir / "compared"), measurements.columns
    )
    inliers = _with_score(residuals, residuals).filter(col("fault_score") < threshold)

    out_of_range_measure = coalesce(
        *(when(~is_possible(name), name) for name in VALID_RANGES)
    )
    score = when(out_of_range_measure.isNull(), col("fault_score")).otherwise(
        OUT_OF_RANGE_SCORE
    )
    abs_residuals = (
        struct(F.abs(residual).alias("size"), lit(measure).alias("measure"))
        for residual, measure in _RESIDUAL_COLUMNS.items()
    )
    suspect_measure = coalesce(
        out_of_range_measure, greatest(*abs_residuals)["measure"]
    )
    return _with_score(residuals, inliers).select(
        *measurements.columns,
        score.alias("fault_score"),
        (score >= threshold).alias("is_fault"),
        when(score >= threshold, suspect_measure).alias("suspect_measure"),
    )


def _with_baselines(measurements: DataFrame, n_partitions: int) -> DataFrame:
    """Add daily statistics and the station's diurnal profile and dispersion to each reading.

    Each salt bucket holds whole days of one station, so the readings need only one shuffle.
    """
    bucket_counts = measurements.groupBy(STATION_KEY).agg(
        ceil(count("*") / _PART_READINGS).alias("n_parts")
    )
    hot_stations = Lookup(bucket_counts.filter(col("n_parts") > 1), [STATION_KEY])
    n_buckets = coalesce("n_parts", lit(1))
    with_daily_stats = (
        hot_stations.attach(measurements, "left", spread=FILE_ORDER)
        .withColumn("part", pmod(unix_date(to_date("observed_at")), n_buckets))
        .repartition(n_partitions, *_PART_KEYS)
        .select(
            *measurements.columns,
            "part",
            observation_date(),
            F.hour("observed_at").alias("hour_no"),
        )
        .withColumns(_daily_stats())
    )
    profiles = hot_stations.attach(
        _compute_diurnal_profiles(with_daily_stats), "left", spread=[STATION_KEY]
    )
    replicated_profiles = profiles.withColumn(
        "part", explode(sequence(lit(0), n_buckets - 1))
    )
    hourly_baseline = col("course")[col("hour_no")]
    return (
        with_daily_stats.join(replicated_profiles.hint("merge"), list(_PART_KEYS))
        .withColumns(
            {f"{name}_usual": hourly_baseline[name] for name in _MIN_DISPERSION}
        )
        .drop("course", "part", "n_parts", "period_start", "hour_no")
    )


def _diurnal_deviations() -> dict[str, Column]:
    deviations = {
        name: null_if_out_of_range(name) - col(f"{name}_level")
        for name in _CENTRED_MEASURES
    }
    return {**deviations, "range": when(is_possible("temperature"), col("log_range"))}


def _with_residuals(rows: DataFrame, passthrough_columns: list[str]) -> DataFrame:
    residuals = {
        f"{name}_residual": (deviation - col(f"{name}_usual")) / col(f"{name}_scatter")
        for name, deviation in _diurnal_deviations().items()
    }
    # Ignore wide ranges: a single spike causes them and should not flag the day's other readings.
    range_residual = residuals["range_residual"]
    residuals["range_residual"] = when(range_residual > 0, 0.0).otherwise(
        range_residual
    )
    precipitation = null_if_out_of_range("precipitation")
    residuals["precipitation_residual"] = when(precipitation > 0, log1p(precipitation))
    regime = sum(
        isnotnull(name).cast("int") * 2**bit
        for bit, name in enumerate(_RESIDUAL_COLUMNS)
    )
    with_regime = rows.withColumns(residuals).withColumn("regime", regime)
    return with_regime.select(
        *passthrough_columns, "regime", *_RESIDUAL_COLUMNS
    ).fillna(0.0, list(_RESIDUAL_COLUMNS))


def _daily_stats() -> dict[str, Column]:
    """Return each station-day's trimmed means and, if it spans 12+ hours, log temperature range."""
    day_window = Window.partitionBy(*_PART_KEYS, "period_start")

    def trimmed_mean(name: str) -> Column:
        agg_funcs = (count, F.sum, F.min, F.max)
        n, total, low, high = (
            agg_func(null_if_out_of_range(name)).over(day_window)
            for agg_func in agg_funcs
        )
        return when(n > 2, (total - low - high) / (n - 2)).when(n > 0, total / n)

    def daily_range(value: Column) -> Column:
        return F.max(value).over(day_window) - F.min(value).over(day_window)

    hour = when(is_possible("temperature"), col("hour_no"))
    log_range = when(
        daily_range(hour) >= 12,
        log(daily_range(null_if_out_of_range("temperature")) + 0.1),
    )
    return {
        **{f"{name}_level": trimmed_mean(name) for name in _CENTRED_MEASURES},
        "log_range": log_range,
    }


def _compute_diurnal_profiles(rows: DataFrame) -> DataFrame:
    """Compute each station's dispersion and ``course``, a map from hour to mean deviations.

    A fault inflates the standard deviation of its own hour, so dispersion is the median over hours.
    """
    deviations = _diurnal_deviations()
    hourly_stats = rows.groupBy(STATION_KEY, "hour_no").agg(
        struct(
            *(avg(deviation).alias(name) for name, deviation in deviations.items())
        ).alias("usual"),
        *(
            stddev_samp(deviation).alias(f"{name}_scatter")
            for name, deviation in deviations.items()
        ),
    )
    return hourly_stats.groupBy(STATION_KEY).agg(
        map_from_entries(collect_list(struct("hour_no", "usual"))).alias("course"),
        *(
            greatest(median(f"{name}_scatter"), lit(min_dispersion)).alias(
                f"{name}_scatter"
            )
            for name, min_dispersion in _MIN_DISPERSION.items()
        ),
    )


def _with_score(residuals: DataFrame, train_df: DataFrame) -> DataFrame:
    """Score ``residuals`` against Gaussians fitted on ``train_df``, one per regime (at most 32)."""
    precision_udf = arrow_udf(_compute_precision_matrices, "array<double>")
    models = train_df.groupBy("regime").agg(
        count("*").alias("n"), *moments(list(_RESIDUAL_COLUMNS))
    )
    models = models.select(
        "regime", "means", precision_udf("n", "covariances").alias("precision")
    )
    centred = {
        f"x{i}": col(name) - col("means")[i] for i, name in enumerate(_RESIDUAL_COLUMNS)
    }
    products = (f"{a} * {b}" for a in centred for b in centred)
    squared_distance = expr(
        " + ".join(f"precision[{i}] * {term}" for i, term in enumerate(products))
    )
    # The Wilson-Hilferty transformation maps a chi-squared value to an approximately normal one.
    dof = nullif(bit_count("regime"), lit(0))
    variance = 2 / (9 * dof)
    score = (cbrt(col("distance") / dof) - 1 + variance) / sqrt(variance)
    return (
        residuals.join(broadcast(checkpoint(models)), "regime", "left")
        .withColumns(centred)
        .withColumn("distance", squared_distance)
        .withColumn("fault_score", prevent_filter_pushdown(greatest(score, lit(0.0))))
        .select(*residuals.columns, "fault_score")
    )


def _compute_precision_matrices(counts: pa.Array, covariances: pa.Array) -> pa.Array:
    n_features = len(_RESIDUAL_COLUMNS)
    n = counts.to_numpy()[:, None, None]
    empirical_cov = covariances.flatten().to_numpy().reshape(-1, n_features, n_features)
    shrunk_cov = (n * empirical_cov + _PRIOR_READINGS * np.eye(n_features)) / (
        n + _PRIOR_READINGS
    )
    return pa.array(list(np.linalg.inv(shrunk_cov).reshape(len(n), -1)))
