"""Operational health and data quality reports for the station network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gaugehouse.functions.clock import (
    SECONDS_PER_HOUR,
    add_seconds,
    hour_start,
    get_time_bucket,
)
from gaugehouse.functions.parsing import finite_or_null
from gaugehouse.functions.statistics import WET_DAY_MM, total
from gaugehouse.functions.weather import null_if_out_of_range
from gaugehouse.operators.daily import observation_date
from gaugehouse.operators.history import (
    DAY_KEY,
    PRECIPITATION,
    TEMPERATURE,
    date_window,
    compute_departures,
    is_daily_metric,
)
from gaugehouse.operators.joins import Lookup, lookup_join
from gaugehouse.operators.ordering import Running, with_running_aggregates
from gaugehouse.operators.proximity import find_nearest_neighbours
from gaugehouse.operators.quality import find_reporting_gaps
from gaugehouse.operators.readings import STATION_KEY, get_latest_readings
from gaugehouse.operators.regions import (
    assign_local_cells,
    aggregate_neighbouring_cells,
)
from gaugehouse.operators.spreading import repartition_by_keys, estimate_partition_count
from gaugehouse.scratch import checkpoint, create_scratch_folder, stored


def compute_availability(readings: DataFrame, silent_hours: int = 6) -> DataFrame:
    """Count the in-service and silent stations at each hour when either count changes.

    A station is in service from the clock hour of its first reading through that of its last. It
    is silent after ``silent_hours`` consecutive clock hours without a reading. Each station emits
    only its state transitions; running sums over those events avoid a time range join.
    """
    timeout_seconds = silent_hours * SECONDS_PER_HOUR
    window = Window.partitionBy(STATION_KEY).orderBy("first")
    buckets = (
        readings.groupBy(
            STATION_KEY, get_time_bucket(col("observed_at"), timeout_seconds)
        )
        .agg(
            hour_start(F.min("observed_at")).alias("first"),
            hour_start(F.max("observed_at")).alias("last"),
        )
        .withColumn(
            "silent_from", add_seconds(lag("last").over(window), timeout_seconds)
        )
        .withColumn("is_last", lead("first").over(window).isNull())
    )

    def build_event(
        condition: Column, hour: Column, in_service_delta: int, silent_delta: int
    ) -> Column:
        deltas = lit(in_service_delta).alias("serving"), lit(silent_delta).alias(
            "silent"
        )
        return when(condition, struct(hour.alias("hour_start"), *deltas))

    first_hour = col("first")
    silent_from = col("silent_from")
    events = array(
        build_event(silent_from.isNull(), first_hour, 1, 0),
        build_event(col("is_last"), add_seconds(col("last"), SECONDS_PER_HOUR), -1, 0),
        build_event(silent_from < first_hour, silent_from, 0, 1),
        build_event(silent_from < first_hour, first_hour, 0, -1),
    )
    changes = (
        buckets.select(lit(0).alias("network"), inline(array_compact(events)))
        .groupBy("network", "hour_start")
        .agg(F.sum("serving").alias("serving"), F.sum("silent").alias("silent"))
        .filter((col("serving") != 0) | (col("silent") != 0))
    )
    count_deltas = {"n_in_service": col("serving"), "n_silent": col("silent")}
    prior_sums = {name: Running(F.sum, delta) for name, delta in count_deltas.items()}
    return with_running_aggregates(
        changes, "network", "hour_start", earlier=prior_sums
    ).select(
        "hour_start",
        *(
            (zeroifnull(name) + delta).alias(name)
            for name, delta in count_deltas.items()
        ),
    )


def count_file_contributions(readings: DataFrame) -> DataFrame:
    """Count each file's readings that are not superseded. A file with none can be retired."""
    day_key = [STATION_KEY, "period_start"]
    reading_key = [*day_key, "observed_at"]
    dated = readings.select(
        STATION_KEY, observation_date(), "observed_at", "source_file", "received_at"
    )
    versions = (
        repartition_by_keys(dated, *day_key)
        .groupBy(*reading_key, "source_file")
        .agg(count("*").alias("n_readings"), F.max("received_at").alias("received_at"))
    )
    latest_first = Window.partitionBy(*reading_key).orderBy(
        desc("received_at"), desc("source_file")
    )
    n_final = count_if("is_final")
    return (
        versions.withColumn("is_final", row_number().over(latest_first) == 1)
        .groupBy("source_file")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            count("*").alias("n_station_times"),
            n_final.alias("n_final"),
            (n_final == 0).alias("is_superseded"),
        )
    )


def find_revised_days(climate_metrics: DataFrame) -> DataFrame:
    """Return the days written more than once, with their first and current measures."""
    measures = {
        "temperature": finite_or_null(TEMPERATURE),
        "precipitation": finite_or_null(PRECIPITATION),
    }
    version_aggs = (
        agg_func(value, "metric_id").alias(f"{version}_{name}")
        for name, value in {"written_at": col("created_at"), **measures}.items()
        for version, agg_func in (("first", min_by), ("current", max_by))
    )
    first, current = (
        struct(*(f"{v}_{name}" for name in measures)) for v in ("first", "current")
    )
    return (
        climate_metrics.filter(is_daily_metric())
        .groupBy(*DAY_KEY)
        .agg(count("*").alias("n_versions"), *version_aggs)
        .filter(col("n_versions") > 1)
        .withColumn("is_changed", first != current)
    )


def dry_gauge_spells(
    days: DataFrame, locations: DataFrame, min_wet_days: int = 3
) -> DataFrame:
    """Find likely blocked gauges: runs of zero precipitation while nearby stations had wet days.

    Only a non-zero value ends a run. Nearby stations are defined by `aggregate_neighbouring_cells`.
    """
    reported_days = days.dropna(subset=PRECIPITATION).select(*DAY_KEY, PRECIPITATION)
    cells = assign_local_cells(locations, "location_id")
    is_dry = col(PRECIPITATION) == 0
    gridded_days = checkpoint(reported_days.join(cells, "location_id"))
    area_totals = aggregate_neighbouring_cells(
        gridded_days,
        cells,
        "period_start",
        PRECIPITATION,
        estimate_partition_count(days),
    )
    return (
        lookup_join(
            gridded_days, area_totals, ["cell", "period_start"], spread=["location_id"]
        )
        .withColumn("area_mean", try_divide("sum", col("n") - 1))
        .withColumn("run", count_if(~is_dry).over(date_window()))
        .filter(is_dry)
        .groupBy("location_id", "run")
        .agg(
            F.min("period_start").alias("first_day"),
            F.max("period_start").alias("last_day"),
            count("*").alias("n_days"),
            count_if(F.round("area_mean", 6) >= WET_DAY_MM).alias("n_wet_days_around"),
            total("area_mean").alias("precipitation_around"),
        )
        .filter(col("n_wet_days_around") >= min_wet_days)
        .drop("run")
    )


def estimate_missed_precipitation(
    readings: DataFrame, stations: DataFrame
) -> DataFrame:
    """Estimate the precipitation near a station during the full clock hours of each outage.

    The hourly amount is the mean over nearby stations with a measurement, located by the
    coordinates in ``stations`` (see `aggregate_neighbouring_cells`). An outage's total is the
    difference between the running totals at its endpoints, which avoids a range join to the hours
    within it. The total is null if no hour was measured.
    """
    n_partitions = estimate_partition_count(readings)
    hour = hour_start(col("observed_at")).alias("hour")
    latest_readings = get_latest_readings(readings, "period_start", "precipitation")
    hourly = latest_readings.groupBy(STATION_KEY, "period_start", hour).agg(
        F.min("observed_at").alias("first"),
        F.max("observed_at").alias("last"),
        F.sum(null_if_out_of_range("precipitation")).alias("amount"),
    )
    cell_lookup = Lookup(assign_local_cells(stations, STATION_KEY), [STATION_KEY])
    hourly = cell_lookup.attach(hourly.drop("period_start"), spread=["hour"])
    hourly = stored(
        hourly, create_scratch_folder(readings.sparkSession, "outages") / "hours"
    )

    timestamps = explode(array("first", "last")).alias("observed_at")
    gaps = cell_lookup.attach(
        find_reporting_gaps(hourly.select(STATION_KEY, timestamps)),
        spread=["gap_start"],
    )
    endpoint_hours = array(hour_start(col("gap_start")), hour_start(col("gap_end")))
    endpoints = checkpoint(gaps).select(
        "*", posexplode(endpoint_hours).alias("end", "hour")
    )

    increments = {
        "n_hours": isnotnull("amount").cast("long"),
        "total": zeroifnull("amount"),
    }
    # A cell has one row per hour, so the date range bounds the size of each window partition.
    preceding = (
        Window.partitionBy("cell")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    endpoint_markers = endpoints.select(
        "cell", "hour", lit(True).alias("is_end")
    ).distinct()
    running_totals = (
        aggregate_neighbouring_cells(
            hourly, cell_lookup.rows, "hour", "amount", n_partitions
        )
        .select("cell", "hour", try_divide("sum", "n").alias("amount"))
        .unionByName(endpoint_markers, allowMissingColumns=True)
        .repartition(n_partitions, "cell")
        .groupBy("cell", "hour")
        .agg(F.max("amount").alias("amount"), F.max("is_end").alias("is_end"))
        .withColumns(
            {name: F.sum(value).over(preceding) for name, value in increments.items()}
        )
        .filter("is_end")
    )

    def sum_over_gap(name: str) -> Column:
        prior_sum = zeroifnull(name)
        return F.sum(
            when(col("end") == 1, prior_sum).otherwise(-prior_sum - increments[name])
        )

    missed_amount = when(
        sum_over_gap("n_hours") > 0, greatest(sum_over_gap("total"), lit(0.0))
    )
    return (
        lookup_join(endpoints, running_totals, ["cell", "hour"], spread=[STATION_KEY])
        .groupBy(STATION_KEY, "gap_start", "gap_end")
        .agg(
            sum_over_gap("n_hours").alias("n_hours_covered"),
            missed_amount.alias("precipitation_around"),
        )
    )


def score_redundancy(days: DataFrame, locations: DataFrame, k: int = 3) -> DataFrame:
    """Score how well each location's ``k`` nearest neighbours could replace it if it closed.

    The neighbours' departures from their monthly means are averaged with inverse squared distance
    weights, using a minimum distance of 1 km. ``rmse`` is the error of that estimate, and
    ``rmse_without`` is the baseline error of the monthly mean alone. A location with temperatures
    but no neighbour estimate is returned with zero days and null errors.
    """
    departures = checkpoint(compute_departures(days))
    n_partitions = estimate_partition_count(days)
    weight = greatest("distance_km", lit(1.0)) ** -2
    neighbour_departure = col("theirs")
    neighbour_days = (
        departures.toDF("neighbour_id", "period_start", "theirs")
        .repartition(n_partitions, "neighbour_id")
        .join(find_nearest_neighbours(locations, k).hint("merge"), "neighbour_id")
        .select(*DAY_KEY, weight.alias("weight"), neighbour_departure)
    )
    estimate = F.sum(col("weight") * neighbour_departure) / F.sum("weight")
    actual = when(isnotnull("estimate"), col("departure"))
    return (
        departures.unionByName(neighbour_days, allowMissingColumns=True)
        .repartition(n_partitions, "location_id")
        .groupBy(*DAY_KEY)
        .agg(F.max("departure").alias("departure"), estimate.alias("estimate"))
        .filter(isnotnull("departure"))
        .groupBy("location_id")
        .agg(
            count("estimate").alias("n_days"),
            sqrt(avg((actual - col("estimate")) ** 2)).alias("rmse"),
            sqrt(avg(actual**2)).alias("rmse_without"),
        )
    )
