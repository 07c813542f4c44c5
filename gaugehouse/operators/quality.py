"""Quality control of readings and of station metadata.

A single high-frequency station can heavily skew the data, so no window spans all of its readings.
Windows cover one station's distinct timestamps within a few days, or its daily aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    avg,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    hour,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from gaugehouse.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds,
    seconds_between,
    get_time_bucket,
)
from gaugehouse.functions.parsing import prevent_filter_pushdown
from gaugehouse.functions.statistics import sum_counts, total
from gaugehouse.functions.weather import is_possible
from gaugehouse.operators.daily import observation_date
from gaugehouse.operators.joins import Lookup
from gaugehouse.operators.ordering import (
    Running,
    first_per_key,
    with_running_aggregates,
)
from gaugehouse.operators.readings import (
    DELIVERY_ORDER,
    FILE_ORDER,
    STATION_KEY,
    STATION_ATTRIBUTES,
    get_latest_readings,
)
from gaugehouse.operators.spreading import repartition_by_keys
from gaugehouse.scratch import checkpoint


def find_conflicting_readings(readings: DataFrame) -> DataFrame:
    """Find station timestamps with conflicting values in duplicate rows or overlapping files."""
    min_max_aggs = {
        f"{agg_func.__name__}_{measure}": (agg_func, measure)
        for measure in ("temperature", "precipitation")
        for agg_func in (F.min, F.max)
    }
    per_file = readings.groupBy(STATION_KEY, "observed_at", "source_file").agg(
        count("*").alias("n_readings"),
        F.max("received_at").alias("received_at"),
        *(
            agg_func(measure).alias(name)
            for name, (agg_func, measure) in min_max_aggs.items()
        ),
    )
    per_timestamp = per_file.groupBy(STATION_KEY, "observed_at").agg(
        F.sum("n_readings").alias("n_readings"),
        count("*").alias("n_files"),
        *(agg_func(name).alias(name) for name, (agg_func, _) in min_max_aggs.items()),
        F.max(struct("received_at", "source_file"))["source_file"].alias("final_file"),
    )
    return per_timestamp.filter(
        (col("min_temperature") < col("max_temperature"))
        | (col("min_precipitation") < col("max_precipitation"))
    )


def find_reporting_gaps(
    readings: DataFrame, max_gap_seconds: int = 6 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between a station's consecutive readings.

    No such gap fits in a time bucket of that length, so each bucket's min and max are sufficient.
    """
    buckets = readings.groupBy(
        STATION_KEY, get_time_bucket(col("observed_at"), max_gap_seconds)
    ).agg(
        F.min("observed_at").alias("gap_end"), F.max("observed_at").alias("last_time")
    )
    gap_start = lag("last_time").over(
        Window.partitionBy(STATION_KEY).orderBy("gap_end")
    )
    return (
        buckets.select(STATION_KEY, gap_start.alias("gap_start"), "gap_end")
        .withColumn("gap_seconds", seconds_between(col("gap_start"), col("gap_end")))
        .filter(col("gap_seconds") > max_gap_seconds)
    )


def compute_completeness(readings: DataFrame) -> DataFrame:
    """Compute each station's reporting interval and fraction of time slots with a temperature."""
    epoch_second = col("second")
    days = checkpoint(
        readings.withColumn("second", epoch_seconds(col("observed_at")))
        .groupBy(STATION_KEY, observation_date())
        .agg(
            count("*").alias("n_readings"),
            F.min("observed_at").alias("first_time"),
            F.max("observed_at").alias("last_time"),
            # The sets are bounded: a day has at most 86,400 distinct timestamps.
            sort_array(collect_set(epoch_second)).alias("times"),
            collect_set(when(isnotnull("temperature"), epoch_second)).alias(
                "filled_times"
            ),
        )
    )
    station_stats = days.groupBy(STATION_KEY).agg(
        F.sum("n_readings").alias("n_readings"),
        F.sum(size("times")).alias("n_times"),
        F.min("first_time").alias("first_observed_at"),
        F.max("last_time").alias("last_observed_at"),
    )
    station_lookup = Lookup(
        station_stats.join(_infer_reporting_intervals(days), STATION_KEY, "left"),
        [STATION_KEY],
    )

    def get_slot_index(time: Column) -> Column:
        elapsed = time - epoch_seconds(col("first_observed_at"))
        return coalesce(floor(elapsed / col("step_seconds")), lit(0))

    # Count slots per day. Only a day's first and last slot need deduplicating across days.
    slots = array_distinct(transform("filled_times", get_slot_index))
    boundary_slots = array_distinct(array(array_min("slots"), array_max("slots")))
    days_with_temperature = days.filter(size("filled_times") > 0).drop("n_readings")
    filled_slot_counts = (
        station_lookup.attach(days_with_temperature, spread=["period_start"])
        .withColumn("slots", prevent_filter_pushdown(slots))
        .select(
            STATION_KEY,
            (size("slots") - size(boundary_slots)).alias("n_inner"),
            posexplode(boundary_slots),
        )
        .groupBy(STATION_KEY, "col")
        .agg(sum_counts(when(col("pos") == 0, col("n_inner"))).alias("n_inner"))
        .groupBy(STATION_KEY)
        .agg(F.sum(col("n_inner") + 1).alias("n_filled"))
    )
    return (
        station_lookup.rows.withColumn(
            "n_slots", get_slot_index(epoch_seconds(col("last_observed_at"))) + 1
        )
        .join(filled_slot_counts, STATION_KEY, "left")
        .fillna({"n_filled": 0})
        .withColumn("completeness", col("n_filled") / col("n_slots"))
    )


def _infer_reporting_intervals(days: DataFrame) -> DataFrame:
    """Return each station's most frequent interval as ``step_seconds``, the shortest on ties."""
    times = col("times")
    deltas = transform(F.slice(times, 2, size(times)), lambda time, i: time - times[i])
    intraday_intervals = days.select(STATION_KEY, explode(deltas).alias("step_seconds"))
    previous_last_time = lag("last_time").over(
        Window.partitionBy(STATION_KEY).orderBy("period_start")
    )
    cross_day_intervals = days.select(
        STATION_KEY, seconds_between(previous_last_time, col("first_time"))
    )
    counts = (
        intraday_intervals.union(cross_day_intervals)
        .dropna()
        .groupBy(STATION_KEY, "step_seconds")
        .count()
    )
    return first_per_key(counts, [STATION_KEY], [-col("count"), "step_seconds"]).drop(
        "count"
    )


def temperature_spikes(
    readings: DataFrame,
    threshold: float = 10.0,
    max_gap_seconds: int = 3 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Find temperatures out of range or over ``threshold`` degrees above or below both neighbours.

    Neighbours must be within ``max_gap_seconds``. Each series is partitioned into multi-day blocks,
    and readings that close to a block boundary are replicated to the adjacent block.
    """
    block_seconds = max(2 * SECONDS_PER_DAY, max_gap_seconds)
    epoch_second = col("second")
    temperature = col("temperature")
    latest_readings = get_latest_readings(readings, "temperature", *FILE_ORDER).dropna(
        subset="temperature"
    )
    block_ids = sequence(
        *(
            floor((epoch_second + sign * max_gap_seconds) / block_seconds)
            for sign in (-1, 1)
        )
    )
    replicated = latest_readings.withColumns(
        {
            "second": epoch_seconds(col("observed_at")),
            "is_possible": is_possible("temperature"),
        }
    ).withColumn("block", explode(block_ids))
    window = Window.partitionBy(STATION_KEY, "block", "is_possible").orderBy(
        epoch_second
    )

    def get_neighbour_temperature(offset: int) -> Column:
        is_within_max_gap = (
            F.abs(lag(epoch_second, offset).over(window) - epoch_second)
            <= max_gap_seconds
        )
        return when(
            col("is_possible") & is_within_max_gap,
            lag(temperature, offset).over(window),
        )

    neighbours = {
        "previous_temperature": get_neighbour_temperature(1),
        "next_temperature": get_neighbour_temperature(-1),
    }
    prev_diff, next_diff = (F.round(temperature - col(name), 6) for name in neighbours)
    is_spike = ((prev_diff > threshold) & (next_diff > threshold)) | (
        (prev_diff < -threshold) & (next_diff < -threshold)
    )
    reason = when(~col("is_possible"), "out_of_range").when(is_spike, "spike")
    return (
        repartition_by_keys(replicated, STATION_KEY, "block")
        .withColumns(neighbours)
        .filter(col("block") == floor(epoch_second / block_seconds))
        .withColumn("reason", reason)
        .select(
            STATION_KEY,
            "observed_at",
            "temperature",
            "reason",
            *neighbours,
            *FILE_ORDER,
        )
        .dropna(subset="reason")
    )


def detect_flatlines(
    readings: DataFrame,
    min_readings: int = 6,
    min_duration_seconds: int = 12 * SECONDS_PER_HOUR,
    max_gap_seconds: int = 6 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Find each station's runs of identical temperatures at most ``max_gap_seconds`` apart.

    Runs are first detected within each day. Only a day's first and last runs, and those that
    already meet the minimum length, are passed on to be merged across days.
    """
    start, end = col("run_start"), col("run_end")
    meets_min_length = (col("n_readings") >= min_readings) & (
        seconds_between(start, end) >= min_duration_seconds
    )

    def merge_runs(
        partial_runs: DataFrame, *partition_keys: str, can_merge: Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_keys).orderBy(start)
        continues_run = (
            can_merge
            & (lag("temperature").over(window) == col("temperature"))
            & (seconds_between(lag(end).over(window), start) <= max_gap_seconds)
        )
        flagged = partial_runs.withColumns(
            {
                "is_break": ~continues_run.eqNullSafe(True),
                "is_head": lag(start).over(window).isNull(),
                "is_tail": lead(start).over(window).isNull(),
            }
        )
        numbered = flagged.withColumn("run_no", count_if("is_break").over(window))
        return numbered.groupBy(*partition_keys, "run_no").agg(
            F.min(start).alias("run_start"),
            F.max(end).alias("run_end"),
            (F.min("temperature") + 0.0).alias("temperature"),
            F.sum("n_readings").alias("n_readings"),
            bool_or("is_head").alias("is_first"),
            bool_or("is_tail").alias("is_last"),
        )

    initial_runs = get_latest_readings(readings, "temperature").dropna(
        subset="temperature"
    )
    initial_runs = initial_runs.select("*", observation_date()).withColumns(
        {
            "run_start": col("observed_at"),
            "run_end": col("observed_at"),
            "n_readings": lit(1),
        }
    )
    daily_runs = merge_runs(
        initial_runs, STATION_KEY, "period_start", can_merge=lit(True)
    )
    candidate_runs = daily_runs.filter(
        col("is_first") | col("is_last") | meets_min_length
    )
    runs = merge_runs(candidate_runs, STATION_KEY, can_merge=col("is_first"))
    return runs.filter(meets_min_length).select(
        STATION_KEY, start, end, "temperature", "n_readings"
    )


def compute_screened_daily_metrics(readings: DataFrame) -> DataFrame:
    """Compute daily metrics both with and without duplicates and out-of-range values."""
    per_timestamp = readings.groupBy(STATION_KEY, "observed_at").agg(
        count("temperature").alias("n_plain"),
        F.sum("temperature").alias("plain_temperature"),
        F.sum("precipitation").alias("plain_precipitation"),
        F.max(struct(*DELIVERY_ORDER, "temperature", "precipitation")).alias("final"),
    )
    temperature = col("final.temperature")
    precipitation = col("final.precipitation")
    is_valid_temperature = is_possible("temperature", temperature)
    unscreened_cols = ("n_plain", "plain_temperature", "plain_precipitation")
    hourly = per_timestamp.groupBy(
        STATION_KEY, observation_date(), hour("observed_at").alias("hour_no")
    ).agg(
        *(F.sum(name).alias(name) for name in unscreened_cols),
        count("*").alias("n_final"),
        (count_if(~is_valid_temperature) + count_if(precipitation < 0)).alias(
            "n_blanked"
        ),
        avg(when(is_valid_temperature, temperature)).alias("temperature"),
        F.sum(when(precipitation >= 0, precipitation)).alias("precipitation"),
    )
    quarter_day_bit = when(
        isnotnull("temperature"), expr("shiftleft(1, int(hour_no / 6))")
    )
    return hourly.groupBy(STATION_KEY, "period_start").agg(
        try_divide(F.sum("plain_temperature"), F.sum("n_plain")).alias(
            "plain_temperature"
        ),
        total("plain_precipitation").alias("plain_precipitation"),
        F.sum("n_final").alias("n_final"),
        F.sum("n_blanked").alias("n_blanked"),
        avg("temperature").alias("avg_temperature"),
        total("precipitation").alias("total_precipitation"),
        bit_or(quarter_day_bit).eqNullSafe(0b1111).alias("is_complete"),
    )


def build_attribute_history(stations: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each station's elevation and time zone."""
    keys = [STATION_KEY, "received_at"]
    attributes = struct(*STATION_ATTRIBUTES).alias("attributes")
    station_attributes = stations.select(*keys, *FILE_ORDER, attributes)
    running_count = Running(F.sum, lit(1).cast("long"))
    deliveries = with_running_aggregates(
        first_per_key(station_attributes, keys, FILE_ORDER).drop(*FILE_ORDER),
        *keys,
        earlier={"previous": Running(F.max, struct("received_at", "attributes"))},
        later={"n_later": running_count},
    )
    changes = deliveries.filter(
        ~col("attributes").eqNullSafe(col("previous.attributes"))
    )
    versions = with_running_aggregates(
        changes.select(
            *keys, "attributes", (zeroifnull("n_later") + 1).alias("n_left")
        ),
        *keys,
        earlier={"n_earlier": running_count},
        later={"next": Running(F.min, struct("received_at", "n_left"))},
    )
    return versions.select(
        STATION_KEY,
        (zeroifnull("n_earlier") + 1).alias("version_no"),
        "attributes.*",
        col("received_at").alias("valid_from"),
        col("next.received_at").alias("valid_to"),
        isnull("next").alias("is_current"),
        (col("n_left") - zeroifnull("next.n_left")).alias("n_deliveries"),
    )
