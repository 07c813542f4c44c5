"""Keep the location table up to date from a stream of unparsed location rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from gaugehouse.functions.clock import timestamp_ntz_literal
from gaugehouse.operators.readings import (
    DELIVERY_ORDER,
    FILE_ORDER,
    STATION_KEY,
    STATION_ATTRIBUTES,
    station_rows,
)
from gaugehouse.sources.files import StoragePath
from gaugehouse.streaming.store import MergeOnReadTable, run_updates
from gaugehouse.warehouse.locations import upsert_locations
from gaugehouse.warehouse.table import Batch, Table


class LocationFeed:
    """Upserts streamed station rows into the location table.

    A new location gets its coordinates from the station's earliest delivery; the other attributes
    come from the latest. Batches contain cumulative totals per station, so replays are idempotent.
    """

    def __init__(self, folder: StoragePath, locations: Table) -> None:
        self._folder, self._locations = folder, locations
        self._activity = MergeOnReadTable(
            folder / "activity",
            "location_id long, n_station_rows long, last_received_at timestamp_ntz",
            ["location_id"],
        )

    def run(self, location_rows: DataFrame) -> None:
        received_at_desc = timestamp_ntz_literal(datetime(1970, 1, 1)) - col(
            "received_at"
        )
        earliest = F.min(struct(*DELIVERY_ORDER, "latitude", "longitude"))
        latest = F.min(struct(received_at_desc, *FILE_ORDER, *STATION_ATTRIBUTES))
        stations = station_rows(location_rows).groupBy(STATION_KEY)
        stations = stations.agg(
            *(
                earliest[name].alias(name)
                for name in (*FILE_ORDER, "latitude", "longitude")
            ),
            *(latest[name].alias(name) for name in STATION_ATTRIBUTES),
            count("*").alias("n_station_rows"),
            F.max("received_at").alias("last_received_at"),
        )
        self._locations.create()
        run_updates(stations, self._folder, self.take)

    def take(self, stations: DataFrame, batch: Batch) -> None:
        upsert_result = upsert_locations(self._locations, stations)
        self._activity.upsert(stations.join(upsert_result.ids, STATION_KEY), batch)

    def read(self) -> DataFrame:
        """Return every location with its received row count and latest arrival time."""
        locations = self._locations.read().join(
            self._activity.read(), "location_id", "left"
        )
        return locations.fillna({"n_station_rows": 0})
