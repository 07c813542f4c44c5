"""Incremental ingestion of a landing folder: each run processes the new exports, then stops."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gaugehouse.jobs.transform import ExportTransformer, is_loadable
from gaugehouse.operators.daily import (
    build_rollup_aggregates,
    build_staging_metrics,
    with_avg_temperature,
)
from gaugehouse.operators.readings import STATION_KEY, get_first_station_rows
from gaugehouse.scratch import checkpoint, temporary_folder
from gaugehouse.session import many_small_files
from gaugehouse.sources.exports import Exports
from gaugehouse.sources.files import StoragePath
from gaugehouse.sources.landing import Listing, read_listed_lines, stream_lines
from gaugehouse.streaming.store import (
    MergeOnReadTable,
    AffectedKeys,
    open_append_only_table,
    run_batches,
)
from gaugehouse.warehouse.catalog import Warehouse
from gaugehouse.warehouse.fallback import RAW_FALLBACK, deliver, publish_metrics
from gaugehouse.warehouse.locations import upsert_locations
from gaugehouse.warehouse.raw import load_raw
from gaugehouse.warehouse.side_tables import was_set_aside
from gaugehouse.warehouse.table import Batch, WarehouseError

log = logging.getLogger(__name__)

_STATION_DAY_KEY = ("period_start", STATION_KEY)


class Ingest:
    """Loads each export once, producing the same warehouse state as a batch ETL over all exports.

    Progress and running totals are stored in ``folder``. Daily metrics are kept as sums and counts,
    so a late file only updates the days it covers, and no run reads the raw table. Exports must
    arrive complete and be immutable. All exports are deferred, and the warehouse is not modified,
    until a time column and a measure column have each been seen in at least one export.

    The options match `gaugehouse.jobs.etl.run_etl`. With a ``fallback_folder``, raw rows that fail
    to load are written there, and failed location and metric writes are retried on the next run.
    """

    def __init__(
        self,
        landing: StoragePath,
        warehouse: Warehouse,
        folder: StoragePath,
        *,
        skip_raw: bool = False,
        replace_files: bool = False,
        fallback_folder: StoragePath | None = None,
        time_formats: Sequence[str] = (),
    ) -> None:
        self._landing = landing
        self._warehouse = warehouse
        self._folder = folder
        self._skip_raw = skip_raw
        self._replace_files = replace_files
        self._fallback_folder = fallback_folder
        self._time_formats = time_formats
        self._roles = folder / "roles"
        self._done = folder / "done"
        self._hidden = open_append_only_table(
            folder / "hidden", "source_file string, size long, batch_no long"
        )
        self._waiting = open_append_only_table(folder / "waiting", "source_file string")
        self._stations = MergeOnReadTable(
            folder / "stations",
            f"{STATION_KEY} string, source_file string, line_no long, local_id long, latitude double, "
            "longitude double, elevation double, timezone string, timezone_abbreviation string",
            [STATION_KEY],
        )
        self._days = MergeOnReadTable(
            folder / "days",
            f"{STATION_KEY} string, period_start date, n_readings long, n_files long, "
            "n_temperatures long, temperature_sum double, max_temperature double, "
            "min_temperature double, total_precipitation double",
            _STATION_DAY_KEY,
        )

    def run(self, max_files_per_batch: int | None = None) -> None:
        """Ingest the exports added since the last run and refresh the staging table if needed."""
        with many_small_files(self._landing.spark):
            run_batches(
                stream_lines(self._landing, max_files_per_batch),
                self._folder,
                self.take,
            )
        listing = Listing.of(self._landing)
        self._take_hidden(listing)
        self._take_waiting(listing)
        if self._stations.version:
            self._catch_up_locations()
            self._publish()

    def take(self, lines: DataFrame, batch: Batch) -> None:
        """Load a batch of lines from complete exports. Every step is idempotent."""
        with temporary_folder(lines.sparkSession, "ingest") as scratch:
            exports = Exports(lines, scratch)
            for role in exports.roles.difference(self._roles.names()):
                self._roles.publish(role, "")
            if not self._may_load() or self._waiting.manifest().holds(batch):
                log.warning(
                    "The exports have no time or no measure column yet; they will wait."
                )
                self._waiting.append(exports.layouts, batch)
                return
            transformer = ExportTransformer(exports, self._time_formats)
            stations = transformer.stations()
            stored_stations = self._stations.read(AffectedKeys(stations, [STATION_KEY]))
            stations = checkpoint(
                get_first_station_rows(stations.unionByName(stored_stations))
            )
            location_ids = self._upsert(stations)
            if not self._skip_raw:
                self._load(
                    transformer.keep_raw_rows(location_ids, scratch / "readings"),
                    location_ids,
                    batch,
                )
            self._stations.upsert(stations, batch)
            self._days.upsert(self._days_with(transformer.totals("source_file")), batch)

    def read(self) -> DataFrame:
        """Return daily statistics per station over all exports ingested so far."""
        return with_avg_temperature(self._days.read())

    def _may_load(self) -> bool:
        return is_loadable(set(self._roles.names()))

    def _take_hidden(self, listing: Listing) -> None:
        """Ingest hidden exports. Spark's file stream skips them, so batches are tracked here."""
        if listing.n_hidden:
            new_files = listing.hidden.join(self._hidden.read(), "source_file", "anti")
            self._hidden.append(
                new_files.withColumn("batch_no", lit(self._hidden.manifest().version))
            )
        for batch_id in range(
            len(self._done.names("hidden-*")), self._hidden.manifest().version
        ):
            files = self._hidden.read().filter(col("batch_no") == batch_id)
            self._take_files(files, "hidden", batch_id)

    def _take_waiting(self, listing: Listing) -> None:
        should_load = self._may_load() and not (self._done / "waiting-0").exists()
        if should_load and self._waiting.manifest().paths:
            files = listing.files.join(self._waiting.read(), "source_file", "semi")
            self._take_files(files, "waiting", 0)

    def _take_files(self, files: DataFrame, kind: str, batch_id: int) -> None:
        batch = Batch((self._folder / kind).qualified, batch_id)
        self.take(read_listed_lines(self._landing, files), batch)
        self._done.publish(f"{kind}-{batch_id}", "")

    def _upsert(self, stations: DataFrame) -> DataFrame | None:
        """Upsert locations and return their ids, or None if a failure was recorded for retry."""
        try:
            self._warehouse.create()
            return upsert_locations(self._warehouse.locations, stations).ids
        except WarehouseError as error:
            if self._fallback_folder is None:
                raise
            log.warning("%s. The locations will be offered again.", error)
            self._done.publish(f"refusal-{len(self._done.names('refusal-*')) + 1}", "")
            return None

    def _catch_up_locations(self) -> None:
        n_failures = len(self._done.names("refusal-*"))
        marker = f"locations-{n_failures}"
        if n_failures and not (self._done / marker).exists():
            if self._upsert(self._stations.read()) is not None:
                self._done.publish(marker, "")

    def _load(
        self, rows: DataFrame, location_ids: DataFrame | None, batch: Batch
    ) -> None:
        table = self._warehouse.raw_climate

        def load_readings(readings: DataFrame) -> int:
            if location_ids is None:
                raise WarehouseError("The raw rows have no location ids")
            return load_raw(
                table, readings, replace_files=self._replace_files, batch=batch
            )

        fallback_path = self._fallback_folder and self._fallback_folder / RAW_FALLBACK
        if not (fallback_path and was_set_aside(fallback_path, batch)):
            deliver(rows, table, load_readings, fallback_path, batch)

    def _days_with(self, file_totals: DataFrame) -> DataFrame:
        new_totals = checkpoint(
            file_totals.drop("source_file").withColumn("n_files", lit(1))
        )
        combined = new_totals.unionByName(
            self._days.read(AffectedKeys(new_totals, _STATION_DAY_KEY))
        )
        n_files = F.sum("n_files").alias("n_files")
        return combined.groupBy(*_STATION_DAY_KEY).agg(
            n_files, *build_rollup_aggregates()
        )

    def _publish(self) -> None:
        """Replace the staging table, unless it was already built from the current totals."""
        marker = f"staging-{self._stations.version}-{self._days.version}"
        if not (self._done / marker).exists():
            metrics = build_staging_metrics(self.read(), self._stations.read())
            if not publish_metrics(
                metrics, self._warehouse.staging, self._fallback_folder
            ).error:
                self._done.publish(marker, "")
