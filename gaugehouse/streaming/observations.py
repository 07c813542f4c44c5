"""Tables maintained from a stream of unparsed observation rows and a static station index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
    window,
)

from gaugehouse import schemas
from gaugehouse.functions.clock import SECONDS_PER_DAY, seconds_between
from gaugehouse.functions.statistics import total
from gaugehouse.operators.daily import observation_date
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.observations import (
    READING_COLUMNS,
    select_accepted_readings,
    validate_rows,
    select_invalid_rows,
)
from gaugehouse.operators.ordering import Running, with_running_aggregates
from gaugehouse.operators.readings import (
    DELIVERY_ORDER,
    FILE_ORDER,
    STATION_KEY,
    StationIndex,
    parse_observations,
)
from gaugehouse.operators.spreading import repartition_by_keys
from gaugehouse.scratch import checkpoint
from gaugehouse.sources.files import StoragePath
from gaugehouse.streaming.store import (
    MonthPartitionedLog,
    MergeOnReadTable,
    AffectedKeys,
    open_append_only_table,
    run_batches,
    run_updates,
)
from gaugehouse.warehouse.table import Batch

_STATION_DAY_KEY = ("period_start", STATION_KEY)
_READING_SCHEMA = f"{STATION_KEY} string, observed_at timestamp_ntz, temperature double, precipitation double"
_DELIVERY_SCHEMA = "received_at timestamp_ntz, source_file string, line_no long"


class DailyMetrics:
    """Daily metrics over the latest version of each reading, so redeliveries act as corrections.

    Each batch is appended to the stored readings, and only the affected station days are recomputed.
    """

    def __init__(self, folder: StoragePath, stations: StationIndex) -> None:
        self._folder, self._stations = folder, stations
        self._readings = MonthPartitionedLog(
            folder / "readings",
            f"period_start date, {_READING_SCHEMA}, {_DELIVERY_SCHEMA}",
            STATION_KEY,
        )
        self._metrics = MergeOnReadTable(
            folder / "metrics",
            f"{STATION_KEY} string, period_start date, n_readings long, n_replaced long, "
            "avg_temperature double, min_temperature double, max_temperature double, "
            "total_precipitation double",
            _STATION_DAY_KEY,
        )

    def run(self, observation_rows: DataFrame) -> None:
        run_batches(observation_rows, self._folder, self.take)

    def take(self, observation_rows: DataFrame, batch: Batch) -> None:
        readings = self._stations.readings(parse_observations(observation_rows))
        incoming = readings.select("*", observation_date()).select(
            self._readings.schema.names
        )
        self._readings.append(incoming, batch)

        affected = repartition_by_keys(
            AffectedKeys(incoming, _STATION_DAY_KEY).of(self._readings),
            *_STATION_DAY_KEY,
        )
        deduplicated = affected.groupBy("observed_at", *_STATION_DAY_KEY).agg(
            count("*").alias("n_delivered"),
            F.max(struct(*DELIVERY_ORDER, "temperature", "precipitation")).alias(
                "final"
            ),
        )
        daily_metrics = deduplicated.groupBy(*_STATION_DAY_KEY).agg(
            count("*").alias("n_readings"),
            F.sum(col("n_delivered") - 1).alias("n_replaced"),
            avg("final.temperature").alias("avg_temperature"),
            F.min("final.temperature").alias("min_temperature"),
            F.max("final.temperature").alias("max_temperature"),
            total("final.precipitation").alias("total_precipitation"),
        )
        self._metrics.upsert(daily_metrics, batch)

    def read(self) -> DataFrame:
        return self._metrics.read()


class DistinctReadings:
    """Deduplicates readings, however late a duplicate arrives, and quarantines rejected rows.

    Deduplication runs against the output table, so no second copy is kept as streaming state.
    """

    def __init__(self, folder: StoragePath, stations: StationIndex) -> None:
        self._folder, self._stations = folder, stations
        self._readings = MonthPartitionedLog(
            folder / "readings", f"{_READING_SCHEMA}, period_start date", STATION_KEY
        )
        self.quarantine = open_append_only_table(
            folder / "quarantine", f"{schemas.OBSERVATION_ROWS.toDDL()}, reason string"
        )

    def run(self, observation_rows: DataFrame) -> None:
        run_batches(observation_rows, self._folder, self.take)

    def take(self, observation_rows: DataFrame, batch: Batch) -> None:
        validated = validate_rows(observation_rows, self._stations)
        self.quarantine.append(
            select_invalid_rows(validated.filter("is_rejected")), batch
        )
        # Adding zero normalizes -0.0 to 0.0.
        measures = {name: col(name) + 0.0 for name in ("temperature", "precipitation")}
        readings = select_accepted_readings(validated).withColumns(measures)
        incoming = checkpoint(
            readings.select(*READING_COLUMNS, observation_date()).distinct()
        )
        stored = AffectedKeys(incoming, _STATION_DAY_KEY).of(self._readings)
        join_conditions = [
            incoming[name].eqNullSafe(stored[name]) for name in READING_COLUMNS
        ]
        new_readings = incoming.join(stored, join_conditions, "anti")
        self._readings.append(new_readings, batch)

    def read(self) -> DataFrame:
        return self._readings.read().select(*READING_COLUMNS)


class LatestConditions:
    """Tracks each station's latest temperature and whether it has stopped reporting."""

    def __init__(
        self,
        folder: StoragePath,
        stations: StationIndex,
        max_idle_seconds: int = 2 * SECONDS_PER_DAY,
    ) -> None:
        self._folder = folder
        self._stations = stations
        self._silence = max_idle_seconds
        self._conditions = MergeOnReadTable(
            folder / "conditions",
            f"{STATION_KEY} string, n_readings long, last_observed_at timestamp_ntz, "
            "last_temperature double, temperature_observed_at timestamp_ntz",
            [STATION_KEY],
        )

    def run(self, observation_rows: DataFrame) -> None:
        readings = self._stations.readings(parse_observations(observation_rows))
        candidate = struct("observed_at", *DELIVERY_ORDER, "temperature")
        latest = F.max(when(isnotnull("temperature"), candidate))
        conditions = readings.groupBy(STATION_KEY).agg(
            count("*").alias("n_readings"),
            F.max("observed_at").alias("last_observed_at"),
            latest["temperature"].alias("last_temperature"),
            latest["observed_at"].alias("temperature_observed_at"),
        )
        run_updates(conditions, self._folder, self._conditions.upsert)

    def read(self) -> DataFrame:
        """Return the conditions, deriving ``is_silent`` here because it depends on all stations."""
        conditions = self._conditions.read()
        max_observed_at = conditions.agg(F.max("last_observed_at")).scalar()
        idle_seconds = seconds_between(col("last_observed_at"), max_observed_at)
        return conditions.withColumn("is_silent", idle_seconds > self._silence)


class HeavyRainWindows:
    """Tracks 24-hour windows, sliding by six hours, in which precipitation reaches a threshold."""

    def __init__(
        self, folder: StoragePath, stations: StationIndex, threshold_mm: float = 20.0
    ) -> None:
        self._folder = folder
        self._stations = stations
        self._heavy_mm = threshold_mm
        self._windows = MergeOnReadTable(
            folder / "windows",
            f"{STATION_KEY} string, window_start timestamp_ntz, window_end timestamp_ntz, "
            "n_readings long, total_precipitation double, peak_precipitation double",
            [STATION_KEY, "window_start"],
        )

    def run(self, observation_rows: DataFrame) -> None:
        readings = self._stations.readings(parse_observations(observation_rows))
        window_totals = (
            readings.dropna(subset="precipitation")
            .groupBy(STATION_KEY, window("observed_at", "24 hours", "6 hours"))
            .agg(
                count("*").alias("n_readings"),
                F.sum("precipitation").alias("total_precipitation"),
                F.max("precipitation").alias("peak_precipitation"),
                F.sum(greatest("precipitation", lit(0.0))).alias("positive_part"),
            )
        )
        # A faulty negative value can push a window back below the threshold. Only windows whose
        # sum of positive values reaches it can have been stored, so only those need to be emitted.
        changes = window_totals.filter(
            F.round("positive_part", 6) >= self._heavy_mm
        ).withColumns(
            {
                "window_start": col("window.start"),
                "window_end": col("window.end"),
                "is_removed": F.round("total_precipitation", 6) < self._heavy_mm,
            }
        )
        run_updates(changes, self._folder, self._windows.upsert)

    def read(self) -> DataFrame:
        return self._windows.read()


class LateArrivals:
    """Detects readings that lag their station's high-water mark by more than the allowed lateness.

    Batches must arrive in ``received_at`` order and keep rows with equal ``received_at`` together.
    """

    def __init__(
        self,
        folder: StoragePath,
        stations: StationIndex,
        allowed_lateness: int = SECONDS_PER_DAY,
    ) -> None:
        self._folder = folder
        self._stations = stations
        self._allowed = allowed_lateness
        self.late_readings = open_append_only_table(
            folder / "late_readings",
            f"{_READING_SCHEMA}, {_DELIVERY_SCHEMA}, late_seconds long",
        )
        self._counts = open_append_only_table(
            folder / "counts",
            f"{STATION_KEY} string, received_day date, n_readings long, n_late long, "
            "max_late_seconds long",
        )
        self._marks = MergeOnReadTable(
            folder / "marks",
            f"{STATION_KEY} string, received_at timestamp_ntz, observed_at timestamp_ntz",
            [STATION_KEY],
        )

    def run(self, observation_rows: DataFrame) -> None:
        run_batches(observation_rows, self._folder, self.take)

    def take(self, observation_rows: DataFrame, batch: Batch) -> None:
        delivery_key = [STATION_KEY, "received_at"]
        max_observed_at = F.max("observed_at").alias("observed_at")
        readings = self._stations.readings(parse_observations(observation_rows))
        readings = checkpoint(readings.select(*DELIVERY_ORDER, *READING_COLUMNS))
        # Treat each station's stored high-water mark as an extra delivery that precedes this batch.
        stored = self._marks.read(AffectedKeys(readings, [STATION_KEY]))
        deliveries = (
            readings.select(*stored.columns)
            .union(stored)
            .groupBy(*delivery_key)
            .agg(max_observed_at)
        )
        running_max = with_running_aggregates(
            deliveries,
            *delivery_key,
            earlier={"mark": Running(F.max, col("observed_at"))},
        )

        lag_seconds = seconds_between(col("observed_at"), col("mark"))
        enriched = lookup_join(
            readings, running_max.drop("observed_at"), delivery_key, spread=FILE_ORDER
        )
        enriched = enriched.withColumn(
            "late_seconds", when(lag_seconds > self._allowed, lag_seconds)
        )
        counts = enriched.groupBy(
            STATION_KEY, to_date("received_at").alias("received_day")
        ).agg(
            count("*").alias("n_readings"),
            count("late_seconds").alias("n_late"),
            F.max("late_seconds").alias("max_late_seconds"),
        )
        self.late_readings.append(enriched.dropna(subset="late_seconds"), batch)
        self._counts.append(counts, batch)
        high_water_marks = running_max.groupBy(STATION_KEY).agg(
            F.max("received_at").alias("received_at"), max_observed_at
        )
        self._marks.upsert(high_water_marks, batch)

    def read(self) -> DataFrame:
        """Return the reading count, late count and maximum lateness per station and arrival day."""
        return (
            self._counts.read()
            .groupBy(STATION_KEY, "received_day")
            .agg(
                F.sum("n_readings").alias("n_readings"),
                F.sum("n_late").alias("n_late"),
                F.max("max_late_seconds").alias("max_late_seconds"),
            )
        )
