"""Next-day forecasting and missing-value imputation, each evaluated on held-out days."""

from __future__ import annotations

import logging
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    exp,
    greatest,
    isnotnull,
    lead,
    lit,
    log1p,
    md5,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    when,
    zeroifnull,
)

from gaugehouse.functions.parsing import finite_or_null
from gaugehouse.functions.statistics import WET_DAY_MM
from gaugehouse.models import least_squares
from gaugehouse.models.climatology import cycle_terms
from gaugehouse.operators.history import (
    DAY_KEY,
    PRECIPITATION,
    TEMPERATURE,
    date_window,
    calendar_month_window,
)
from gaugehouse.operators.regions import with_area_mean
from gaugehouse.scratch import checkpoint, checkpoint_with_metrics

TEST_DAYS = 90

# An annual cycle fitted on fewer days than this does not extrapolate reliably to the full year.
_MIN_CYCLE_DAYS = 270

log = logging.getLogger(__name__)


def forecast_temperature(
    days: DataFrame, locations: DataFrame, test_days: int = TEST_DAYS
) -> DataFrame:
    """Forecast the last ``test_days`` dates one day ahead, using a model trained on earlier dates.

    The day-over-day change is modelled as a linear function of the previous day's departures from
    the location's annual cycle, its recent temperatures and nearby stations.
    """
    days, is_training = _hold_out_latest(days, test_days)
    temperature = col(TEMPERATURE)
    day = col("period_start")
    observed = days.dropna(subset=TEMPERATURE)
    harmonics = {
        name: term
        for name, term in cycle_terms(day).items()
        if name != "trend_per_year"
    }
    observed = observed.withColumns(harmonics)
    cycles = least_squares.fit(
        observed.filter(is_training), ["location_id"], list(harmonics), TEMPERATURE
    )
    observed = observed.join(
        cycles.filter(col("n_rows") >= _MIN_CYCLE_DAYS), "location_id", "left"
    )

    # Each row holds the features available at end of day, labelled with the next day's temperature.
    rolling_mean = avg(temperature).over(date_window().rangeBetween(-20, 0))
    seasonal_normal = least_squares.predict(list(harmonics))
    daily_features = observed.select(
        *DAY_KEY,
        isnotnull("intercept").alias("has_cycle"),
        temperature.alias("previous_temperature"),
        _value_at_day_offset(temperature, 1).alias("actual_temperature"),
        (temperature - coalesce(seasonal_normal, rolling_mean)).alias("departure"),
        (temperature - rolling_mean).alias("above_recent"),
        zeroifnull(temperature - _value_at_day_offset(temperature, -1)).alias("rise"),
    )
    daily_features = with_area_mean(daily_features, locations, "departure")
    samples = checkpoint(
        daily_features.dropna(subset="actual_temperature").withColumns(
            {
                "period_start": date_add(day, 1),
                "above_area": zeroifnull(col("departure") - col("area_mean")),
                "change": col("actual_temperature") - col("previous_temperature"),
            }
        )
    )
    features = ["departure", "above_recent", "rise", "above_area"]
    train_df = samples.filter(is_training)
    test_df = samples.filter(~is_training)
    predictions = _predict(train_df, test_df, "has_cycle", features, "change")
    predicted = (col("previous_temperature") + col("predicted")).alias(
        "predicted_temperature"
    )
    forecasts = predictions.select(
        *DAY_KEY, "actual_temperature", "previous_temperature", predicted
    )
    return _report_errors(forecasts, "predicted_temperature", "previous_temperature")


def forecast_wet_days(
    days: DataFrame, locations: DataFrame, test_days: int = TEST_DAYS
) -> DataFrame:
    """Predict wet-day probability for the held-out last ``test_days`` dates by logistic regression."""
    days, is_training = _hold_out_latest(days, test_days)
    wet = (col(PRECIPITATION) >= WET_DAY_MM).cast("double")
    daily_features = days.dropna(subset=PRECIPITATION).select(
        *DAY_KEY,
        _value_at_day_offset(wet, 1).alias("label"),
        wet.alias("wet"),
        coalesce(_value_at_day_offset(wet, -1), wet).alias("wet_before"),
        log1p(greatest(PRECIPITATION, lit(0.0))).alias("amount"),
        (
            (F.sum(wet).over(date_window()) + 1) / (count(wet).over(date_window()) + 2)
        ).alias("usual"),
    )
    features = [
        *map(col, ("wet", "wet_before", "amount")),
        (col("amount") > 0).cast("double"),
        coalesce("area_mean", "amount"),
        F.log(col("usual") / (1 - col("usual"))),
    ]
    samples, metrics = checkpoint_with_metrics(
        with_area_mean(daily_features, locations, "amount")
        .dropna(subset="label")
        .withColumn("period_start", date_add("period_start", 1)),
        outcomes=zeroifnull(var_pop(when(is_training, col("label")))),
    )
    probability = col("usual")
    if metrics["outcomes"] > 0:
        feature_vector = array_to_vector(array(*features)).alias("features")
        train_df = samples.filter(is_training).select("label", feature_vector)
        model = LogisticRegression(regParam=1e-4, tol=1e-4).fit(train_df)
        log_odds = sum(
            float(w) * value for w, value in zip(model.coefficients, features)
        )
        probability = 1 / (1 + exp(-log_odds - model.intercept))
    forecasts, errors = checkpoint_with_metrics(
        samples.filter(~is_training).withColumn("wet_probability", probability),
        model=avg((col("wet_probability") - col("label")) ** 2),
        constant=var_pop("label"),
    )
    log.info(
        "Mean squared test error: %(model)s, against %(constant)s for a constant.",
        errors,
    )
    return forecasts.select(
        *DAY_KEY,
        (col("label") == 1).alias("is_wet"),
        (col("wet") == 1).alias("was_wet"),
        "wet_probability",
    )


def estimate_missing_temperatures(days: DataFrame, locations: DataFrame) -> DataFrame:
    """Impute missing temperatures, plus 1/16 of the observed ones masked as a test set.

    A day's departure from its monthly mean is modelled as a linear function of the departures on
    adjacent dates and at nearby stations. One model is fitted per combination of non-null features.
    """
    temperature = col(TEMPERATURE)
    departure = col("departure")
    train_temperature = when(
        ~md5(concat_ws(":", *DAY_KEY)).startswith("0"), temperature
    )
    monthly_mean = avg(train_temperature).over(calendar_month_window())
    masked = days.select(
        *DAY_KEY,
        temperature.alias("actual_temperature"),
        monthly_mean.alias("monthly_mean"),
        (train_temperature - monthly_mean).alias("departure"),
    ).dropna(subset="monthly_mean")

    # Rolling mean of the location's offset from its area mean, excluding the current day.
    area_offset = departure - col("area_mean")
    rolling_window = date_window().rangeBetween(-7, 7)
    mean_area_offset = try_divide(
        F.sum(area_offset).over(rolling_window) - zeroifnull(area_offset),
        count(area_offset).over(rolling_window) - area_offset.isNotNull().cast("int"),
    )
    features = {
        "day_before": _value_at_day_offset(departure, -1),
        "day_after": _value_at_day_offset(departure, 1),
        "area_mean": col("area_mean"),
        "usual_gap": mean_area_offset,
    }
    available_features = concat_ws(
        ",", *(when(isnotnull(name), name) for name in features)
    )
    samples = checkpoint(
        with_area_mean(masked, locations, "departure")
        .withColumns(features)
        .withColumn("available", available_features)
        .fillna(0.0, list(features))
    )
    train_df = samples.filter(departure.isNotNull())
    missing_df = samples.filter(departure.isNull())
    estimates = _predict(
        train_df, missing_df, "available", list(features), "departure"
    ).select(
        *DAY_KEY,
        "actual_temperature",
        "monthly_mean",
        (col("monthly_mean") + col("predicted")).alias("estimated_temperature"),
    )
    return _report_errors(estimates, "estimated_temperature", "monthly_mean")


def _hold_out_latest(days: DataFrame, test_days: int) -> tuple[DataFrame, Column]:
    """Return the checkpointed days and a predicate for ``period_start`` before the test period."""
    days, metrics = checkpoint_with_metrics(days, last=F.max(unix_date("period_start")))
    last_training_day = date(1970, 1, 1) + timedelta((metrics["last"] or 0) - test_days)
    return days, col("period_start") <= last_training_day


def _value_at_day_offset(value: Column, day_offset: int) -> Column:
    """Return the location's value on the next (1) or previous (-1) date, or null if it has no row."""
    day = col("period_start")
    is_target_date = lead(day, day_offset).over(date_window()) == date_add(
        day, day_offset
    )
    return when(is_target_date, lead(value, day_offset).over(date_window()))


def _predict(
    train_df: DataFrame,
    samples: DataFrame,
    group_key: str,
    features: list[str],
    target: str,
) -> DataFrame:
    """Fit one model per ``group_key`` and add ``predicted`` to ``samples``, defaulting to 0.

    The feature set limits the number of groups to a handful, so the models are safe to broadcast.
    """
    models = least_squares.fit(train_df, [group_key], features, target)
    predicted = zeroifnull(finite_or_null(least_squares.predict(features)))
    return samples.join(broadcast(models), group_key, "left").withColumn(
        "predicted", predicted
    )


def _report_errors(
    results: DataFrame, prediction_column: str, baseline_column: str
) -> DataFrame:
    def rmse(column: str) -> Column:
        return sqrt(avg((col(column) - col("actual_temperature")) ** 2))

    results, errors = checkpoint_with_metrics(
        results, model=rmse(prediction_column), baseline=rmse(baseline_column)
    )
    log.info(
        "Root mean squared test error: %s, against %s for %s.",
        errors["model"],
        errors["baseline"],
        baseline_column,
    )
    return results
