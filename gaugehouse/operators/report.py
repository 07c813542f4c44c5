"""Summary metrics and time series for the station report, computed for all locations at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    datediff,
    floor,
    inline,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    unix_date,
)

from gaugehouse.functions.formatting import format_measurement, location_label
from gaugehouse.functions.parsing import finite_or_null
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.ordering import with_global_row_number
from gaugehouse.scratch import checkpoint

# Display units for the latest day's metrics.
TEMPERATURE_UNIT = "°C"
PRECIPITATION_UNIT = "мм"

_CHART_ORDER = (
    "period_start",
    "latitude",
    "longitude",
    "avg_temperature",
    "total_precipitation",
)
_LABEL_STEP = 0.001


def filter_finite_coordinates(df: DataFrame) -> DataFrame:
    """Return the rows whose latitude and longitude are both finite."""
    return df.filter(
        finite_or_null("latitude").isNotNull() & finite_or_null("longitude").isNotNull()
    )


def _prepare_report_metrics(metrics: DataFrame) -> DataFrame:
    measures = {
        name: finite_or_null(name)
        for name in ("avg_temperature", "total_precipitation")
    }
    return (
        filter_finite_coordinates(metrics)
        .withColumns(measures)
        .select(*_CHART_ORDER, "period_level")
    )


def filter_by_label(metrics: DataFrame, label: str) -> DataFrame:
    """Return the rows for ``label``. The redundant coordinate filters enable data skipping."""
    for name, text in zip(("latitude", "longitude"), label.split(",")):
        centre = lit(text).try_cast("double")
        metrics = metrics.filter(
            col(name).between(centre - _LABEL_STEP, centre + _LABEL_STEP)
        )
    return metrics.filter(location_label() == label)


def build_station_summary(metrics: DataFrame) -> DataFrame:
    """Return each label's lexicographic rank, row count and latest day's metrics, even if null."""
    stations = _prepare_report_metrics(metrics).groupBy("latitude", "longitude")
    stations = stations.agg(
        count("*").alias("n"), F.max(struct(*_CHART_ORDER)).alias("last")
    )
    labels = stations.groupBy(location_label().alias("location_label")).agg(
        F.sum("n").alias("n_daily_rows"), F.max("last").alias("last")
    )
    temperature = col("last.avg_temperature")
    precipitation = col("last.total_precipitation")
    return with_global_row_number(labels, ["location_label"], "label_position").select(
        "location_label",
        "label_position",
        "n_daily_rows",
        col("last.period_start").alias("last_day"),
        temperature.alias("last_temperature"),
        precipitation.alias("last_precipitation"),
        format_measurement(temperature, TEMPERATURE_UNIT).alias("temperature_text"),
        format_measurement(precipitation, PRECIPITATION_UNIT).alias(
            "precipitation_text"
        ),
    )


def build_station_series(metrics: DataFrame) -> DataFrame:
    """Number the rows of each label's series in both ascending and descending date order.

    Numbering uses a single range-partitioned sort, so a large label can span multiple tasks.
    """
    labelled = _prepare_report_metrics(metrics).withColumns(
        {"location_label": location_label(), "copy": monotonically_increasing_id()}
    )
    sort_keys = ["location_label", *_CHART_ORDER, "period_level", "copy"]
    numbered = with_global_row_number(checkpoint(labelled), sort_keys, "position")
    position_bounds = numbered.groupBy("location_label").agg(
        F.min("position").alias("first"), F.max("position").alias("last")
    )
    return lookup_join(
        numbered, position_bounds, ["location_label"], spread=["position"]
    ).select(
        "location_label",
        (col("position") - col("first") + 1).alias("series_position"),
        (col("last") - col("position") + 1).alias("newest_position"),
        "period_start",
        "period_level",
        *_CHART_ORDER[1:],
    )


def build_curated_summary(days: DataFrame, locations: DataFrame) -> DataFrame:
    """Summarise the current daily metrics for each stored location.

    Locations that share a label are counted in ``n_sharing_label`` but not merged.
    """
    labelled = filter_finite_coordinates(locations).select(
        "location_id", location_label().alias("location_label")
    )
    label_counts = labelled.groupBy("location_label").agg(
        count("*").alias("n_sharing_label")
    )
    location_stats = days.groupBy("location_id").agg(
        count("*").alias("n_daily_rows"),
        F.min("period_start").alias("first_day"),
        F.max("period_start").alias("last_day"),
        max_by("avg_temperature", "period_start").alias("last_temperature"),
        max_by("total_precipitation", "period_start").alias("last_precipitation"),
    )
    labelled = lookup_join(
        labelled, label_counts, ["location_label"], spread=["location_id"]
    )
    return labelled.join(location_stats, "location_id", "left").fillna(
        {"n_daily_rows": 0}
    )


def downsample_for_chart(days: DataFrame, width: int = 60) -> DataFrame:
    """Downsample each location's current daily temperatures for a chart ``width`` columns wide.

    Uses M4 aggregation (Jugel et al., 2014): a column's first, last, coldest and warmest days
    render the same line as all of its days, so any series needs at most four points per column.
    """
    day = col("period_start")
    location_window = Window.partitionBy("location_id")
    first_day = F.min(day).over(location_window)
    last_day = F.max(day).over(location_window)
    column_index = floor(
        datediff(day, first_day).cast("long")
        * width
        / (datediff(last_day, first_day) + 1)
    )
    temperature = col("avg_temperature")
    point = struct(day, temperature)
    sort_keys = (
        day,
        -unix_date(day),
        struct(temperature, day),
        struct(-temperature, day),
    )
    return (
        days.dropna(subset="avg_temperature")
        .withColumn("column_no", (column_index + 1).cast("int"))
        .groupBy("location_id", "column_no")
        .agg(
            array(*(min_by(point, sort_key) for sort_key in sort_keys)).alias("points")
        )
        .select("location_id", "column_no", inline(array_distinct("points")))
    )
