"""Weather impact metrics for thermal comfort, drainage and agriculture."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    min_by,
    row_number,
    struct,
    to_date,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from gaugehouse.functions import weather
from gaugehouse.functions.clock import (
    SECONDS_PER_HOUR,
    add_seconds,
    hour_start,
    get_time_bucket,
)
from gaugehouse.functions.sphere import has_valid_coordinates
from gaugehouse.functions.statistics import total
from gaugehouse.operators.daily import observation_date
from gaugehouse.operators.history import PRECIPITATION, TEMPERATURE, date_window
from gaugehouse.operators.readings import (
    STATION_KEY,
    get_latest_readings,
    with_humidity_and_wind,
)


def _screen_readings(
    readings: DataFrame, measures: Sequence[str], *extra_cols: str
) -> DataFrame:
    """Deduplicate readings, keeping the latest, and set out-of-range ``measures`` to null."""
    latest_readings = get_latest_readings(readings, *measures, *extra_cols)
    return latest_readings.withColumns(
        {name: weather.null_if_out_of_range(name) for name in measures}
    )


def compute_comfort_indices(readings: DataFrame) -> DataFrame:
    """Compute mean dew point, apparent temperature range and minimum wind chill per station and day."""
    measures = ["temperature", "relative_humidity", "wind_speed"]
    temperature, humidity, wind = map(col, measures)
    return (
        _screen_readings(with_humidity_and_wind(readings), measures)
        .withColumn(
            "apparent", weather.apparent_temperature(temperature, humidity, wind)
        )
        .groupBy(STATION_KEY, observation_date())
        .agg(
            count("*").alias("n_readings"),
            avg(weather.dew_point(temperature, humidity)).alias("avg_dew_point"),
            F.min("apparent").alias("min_apparent_temperature"),
            F.max("apparent").alias("max_apparent_temperature"),
            F.min(weather.wind_chill(temperature, wind)).alias("min_wind_chill"),
        )
    )


def compute_intensity_maxima(
    readings: DataFrame, durations: Sequence[int] = (1, 3, 6, 24)
) -> DataFrame:
    """Compute the maximum rolling precipitation total per station, month and duration in clock hours.

    These totals are used to size drainage. A window belongs to the month it ends in, ties resolve
    to the earliest window, and dry months have no rows. Only wet hours can end a maximum window,
    so dry hours are filtered out first.
    """
    wet_hours = (
        _screen_readings(readings, ["precipitation"])
        .filter(col("precipitation") > 0)
        .groupBy(STATION_KEY, hour_start(col("observed_at")).alias("hour"))
        .agg(F.sum("precipitation").alias("amount"))
        .withColumn("hour_no", get_time_bucket(col("hour"), SECONDS_PER_HOUR))
    )

    def build_rolling_total(hours: int) -> Column:
        window = (
            Window.partitionBy(STATION_KEY)
            .orderBy("hour_no")
            .rangeBetween(1 - hours, 0)
        )
        amount = F.round(F.sum("amount").over(window), 6)
        return struct(lit(hours).alias("duration_hours"), amount.alias("amount"))

    month = trunc(to_date("hour"), "month").alias("period_start")
    last_hour = min_by("hour", struct(-col("amount"), "hour"))
    return (
        wet_hours.withColumn("runs", array(*map(build_rolling_total, durations)))
        .select(STATION_KEY, "hour", inline("runs"))
        .groupBy(STATION_KEY, month, "duration_hours")
        .agg(
            F.max("amount").alias("total_precipitation"),
            add_seconds(last_hour, SECONDS_PER_HOUR).alias("ended_at"),
        )
    )


def soil_moisture_deficit(readings: DataFrame) -> DataFrame:
    """Compute net water loss under grass since the soil was last saturated, per station and day.

    The readings must include their station's ``latitude``. The deficit increases with
    evapotranspiration, decreases with precipitation and is floored at 0. This recurrence equals
    the running balance minus its running minimum, so two window functions replace a loop. Days
    without readings leave the deficit unchanged.
    """
    min_temp = F.min("temperature")
    max_temp = F.max("temperature")
    latitude = F.min("latitude")
    water_loss = weather.evapotranspiration(
        min_temp, max_temp, latitude, col("period_start")
    )
    days = (
        _screen_readings(readings, ["temperature", "precipitation"], "latitude")
        .filter(F.abs("latitude") <= 90)
        .select("*", observation_date())
        .groupBy(STATION_KEY, "period_start")
        .agg(
            total("precipitation").alias("total_precipitation"),
            water_loss.alias("evapotranspiration"),
        )
    )
    running_window = Window.partitionBy(STATION_KEY).orderBy("period_start")
    balance = F.sum(zeroifnull("evapotranspiration") - col("total_precipitation")).over(
        running_window
    )
    deficit = col("balance") - least(F.min("balance").over(running_window), lit(0.0))
    return (
        days.withColumn("balance", balance)
        .withColumn("deficit", deficit)
        .drop("balance")
    )


def growing_seasons(
    days: DataFrame, locations: DataFrame, base_temp: float = 5.0, spell_days: int = 6
) -> DataFrame:
    """Compute the annual growing season and degree days for each location with valid coordinates.

    ``days`` holds the latest daily metrics. The year starts in January, or in July south of the
    equator. The season starts with the year's first ``spell_days`` consecutive dates above
    ``base_temp``, and ends with the first such spell below it that begins later and in the year's
    second half. Either date is null if there is no such spell.

    ``growing_degree_days`` runs from the start up to the day before the end, or through the year if
    there is no end, and is null without a season. ``yearly_degree_days`` covers the whole year.
    """
    day = col("period_start")
    temperature = col(TEMPERATURE)
    month_offset = when(col("latitude") < 0, 6).otherwise(0)
    lookahead_window = date_window("year_start").rangeBetween(0, spell_days - 1)

    def get_spell_start(condition: Column) -> Column:
        return when(count_if(condition).over(lookahead_window) == spell_days, day)

    with_season_start = (
        days.dropna(subset=TEMPERATURE)
        .join(locations.filter(has_valid_coordinates()), "location_id")
        .withColumn(
            "year_start",
            add_months(trunc(add_months(day, -month_offset), "year"), month_offset),
        )
        .withColumn("warm", get_spell_start(temperature > base_temp))
        .withColumn("cold", get_spell_start(temperature < base_temp))
        .withColumn("start", F.min("warm").over(date_window("year_start")))
    )
    can_end = isnotnull("start") & (day >= add_months("year_start", 6))
    year_window = Window.partitionBy("location_id", "year_start")
    with_season_end = with_season_start.withColumn(
        "end", F.min(when(can_end, col("cold"))).over(year_window)
    )
    in_season = isnotnull("start") & coalesce(day < col("end"), lit(True))
    degree_days = greatest(temperature - base_temp, lit(0.0))
    return with_season_end.groupBy("location_id", "year_start").agg(
        count("*").alias("n_temperatures"),
        F.min("start").alias("season_start"),
        F.min("end").alias("season_end"),
        F.sum(when(in_season, degree_days)).alias("growing_degree_days"),
        F.sum(degree_days).alias("yearly_degree_days"),
    )


def detect_droughts(
    days: DataFrame,
    window_days: int = 30,
    min_values: int = 25,
    ratio_threshold: float = 0.25,
    min_days: int = 7,
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive dates whose trailing window is unusually dry.

    Each window covers ``window_days`` dates and needs at least ``min_values`` precipitation values,
    including one for its last date. It is dry if the ratio of its mean to the location's all-time
    mean is below ``ratio_threshold``.
    """
    trailing_window = date_window().rangeBetween(1 - window_days, 0)
    history_window = Window.partitionBy("location_id")
    ratio = try_divide(
        avg(PRECIPITATION).over(trailing_window),
        avg(PRECIPITATION).over(history_window),
    )
    has_min_values = count("*").over(trailing_window) >= min_values
    return (
        days.filter(col(PRECIPITATION) >= 0)
        .withColumn("ratio", when(has_min_values, ratio))
        .filter(F.round("ratio", 9) < ratio_threshold)
        .withColumn("run", date_sub("period_start", row_number().over(date_window())))
        .groupBy("location_id", "run")
        .agg(
            F.min("period_start").alias("first_day"),
            F.max("period_start").alias("last_day"),
            count("*").alias("n_days"),
            F.min("ratio").alias("lowest_share"),
        )
        .filter(col("n_days") >= min_days)
        .drop("run")
    )
