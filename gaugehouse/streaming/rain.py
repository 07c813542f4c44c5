"""Sessionize a stream of raw rows into rain events. Rows may arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_and,
    col,
    collect_list,
    count_if,
    explode,
    isnull,
    when,
)

from gaugehouse.functions.clock import SECONDS_PER_HOUR, add_seconds, get_time_bucket
from gaugehouse.operators.daily import observation_date
from gaugehouse.operators.raw_payloads import with_measures
from gaugehouse.scratch import checkpoint
from gaugehouse.sources.files import StoragePath
from gaugehouse.streaming.store import (
    MonthPartitionedLog,
    MergeOnReadTable,
    AffectedKeys,
    run_batches,
)
from gaugehouse.warehouse.table import Batch

_WET_READING_KEY = ("period_start", "location_id", "observed_at")

# The aggregate function applied to each column when partial events are merged.
_EVENT_AGGREGATES = {
    "event_start": F.min,
    "event_end": F.max,
    "n_wet_times": F.sum,
    "total_precipitation": F.sum,
    "peak_precipitation": F.max,
}


class RainEvents:
    """Groups each location's wet readings into events with gaps of at most ``max_gap_seconds``.

    Each batch computes its delta against the stored wet readings and merges it into the stored
    events, so a late row that bridges two events merges them without rereading their history.
    """

    def __init__(
        self, folder: StoragePath, max_gap_seconds: int = 6 * SECONDS_PER_HOUR
    ) -> None:
        self._folder = folder
        self._max_pause = max_gap_seconds
        self._wet_times = MonthPartitionedLog(
            folder / "wet_times",
            "period_start date, location_id long, observed_at timestamp_ntz, amount double",
            "location_id",
        )
        self._events = MergeOnReadTable(
            folder / "events",
            "location_id long, event_start timestamp_ntz, event_end timestamp_ntz, "
            "n_wet_times long, total_precipitation double, peak_precipitation double",
            ["location_id", "event_start"],
        )

    def run(self, raw: DataFrame) -> None:
        run_batches(raw, self._folder, self.take)

    def take(self, raw: DataFrame, batch: Batch) -> None:
        incoming = checkpoint(
            with_measures(raw)
            .filter(col("precipitation") > 0)
            .groupBy(observation_date(), "location_id", "observed_at")
            .agg(F.max("precipitation").alias("amount"))
        )
        stored_readings = AffectedKeys(incoming, _WET_READING_KEY[:2]).of(
            self._wet_times
        )
        stored_readings = stored_readings.groupBy(*_WET_READING_KEY).agg(
            F.max("amount").alias("known")
        )
        increased_readings = incoming.join(
            stored_readings, list(_WET_READING_KEY), "left"
        ).fillna({"known": 0.0})
        increased_readings = checkpoint(
            increased_readings.filter(col("amount") > col("known"))
        )
        stored_events = self._events.read(
            AffectedKeys(increased_readings, ["location_id"])
        )
        self._events.upsert(
            self._changed_events(increased_readings, stored_events), batch
        )
        self._wet_times.append(increased_readings, batch)

    def read(self) -> DataFrame:
        return self._events.read()

    def _changed_events(
        self, increased_readings: DataFrame, stored_events: DataFrame
    ) -> DataFrame:
        # Readings in one bucket always share an event, so a location has few partial events per day.
        time_bucket = get_time_bucket(col("observed_at"), self._max_pause).alias("slot")
        partial_events = increased_readings.groupBy("location_id", time_bucket).agg(
            F.min("observed_at").alias("event_start"),
            F.max("observed_at").alias("event_end"),
            count_if(col("known") == 0).alias("n_wet_times"),
            F.sum(col("amount") - col("known")).alias("total_precipitation"),
            F.max("amount").alias("peak_precipitation"),
        )
        location_window = Window.partitionBy("location_id").orderBy("event_start")
        max_previous_end = F.max("event_end").over(
            location_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_stored = isnull("slot")
        events = (
            partial_events.unionByName(stored_events, allowMissingColumns=True)
            .withColumn(
                "is_break",
                col("event_start") > add_seconds(max_previous_end, self._max_pause),
            )
            .withColumn("event_no", count_if("is_break").over(location_window))
            .groupBy("location_id", "event_no")
            .agg(
                *(
                    agg_func(name).alias(name)
                    for name, agg_func in _EVENT_AGGREGATES.items()
                ),
                collect_list(when(is_stored, col("event_start"))).alias(
                    "stored_starts"
                ),
                bool_and(is_stored).alias("is_unchanged"),
            )
            .filter(~col("is_unchanged"))
        )
        exploded = events.withColumn("key", _merged_event_starts())
        return exploded.withColumns(
            {"is_removed": col("key") != col("event_start"), "event_start": col("key")}
        )


def _merged_event_starts() -> Column:
    """Explode the start times of the event and of the stored events merged into it."""
    return explode(array_union("stored_starts", array("event_start")))
