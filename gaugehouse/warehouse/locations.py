"""The location table: stable surrogate ids for stations that exports identify by coordinates."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gaugehouse.functions.formatting import coordinate_hash
from gaugehouse.operators.ordering import with_global_row_number
from gaugehouse.operators.readings import (
    FILE_ORDER,
    STATION_KEY,
    STATION_ATTRIBUTES,
    get_stored_location_ids,
)
from gaugehouse.scratch import checkpoint_with_metrics
from gaugehouse.warehouse.table import Table, storage_errors

log = logging.getLogger(__name__)

_UPDATE_COLUMNS = (*STATION_ATTRIBUTES, STATION_KEY)


@dataclass(frozen=True)
class UpsertResult:
    """The outcome of an upsert.

    ``stations`` has the ``raw_location_hash``, ``location_id`` and ``action`` (``inserted``,
    ``updated`` or ``unchanged``) of this batch's stations only.
    """

    stations: DataFrame
    n_stations: int
    n_inserted: int
    n_updated: int

    @property
    def ids(self) -> DataFrame:
        return self.stations.select(STATION_KEY, "location_id")


def upsert_locations(table: Table, stations_df: DataFrame) -> UpsertResult:
    """Upsert one row per station into the location table. Nothing is deleted.

    An existing location keeps its id and coordinates; its other attributes are overwritten, even
    with nulls. New stations are assigned sequential ids, ordered by source file and line.
    """
    with storage_errors(f"merge stations into {table}"):
        merged_df, counts = checkpoint_with_metrics(
            _merge(table.read(), stations_df),
            highest_id=coalesce(F.max("location_id"), lit(0)),
            n_stations=count("action"),
            n_inserted=count_if(col("action") == "inserted"),
            n_updated=count_if(col("action") == "updated"),
        )
    max_id = counts.pop("highest_id")
    if counts["n_inserted"]:
        is_new = col("location_id").isNull()
        inserts_df = with_global_row_number(
            merged_df.filter(is_new), FILE_ORDER, "location_id"
        )
        inserts_df = inserts_df.withColumn("location_id", col("location_id") + max_id)
        merged_df = merged_df.filter(~is_new).unionByName(inserts_df)
    if counts["n_inserted"] or counts["n_updated"]:
        table.replace(merged_df)
    log.info(
        "Upserted %(n_stations)d stations: %(n_inserted)d new, %(n_updated)d changed.",
        counts,
    )
    upserted_df = merged_df.dropna(subset="action").select(
        STATION_KEY, "location_id", "action"
    )
    return UpsertResult(upserted_df, **counts)


def _merge(stored_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Return all locations after the merge.

    New locations have a null id. Stored locations absent from the batch have a null ``action``.
    """
    join_keys = [STATION_KEY, "location_id"]
    attributes = ["latitude", "longitude", *_UPDATE_COLUMNS]
    resolved_df = stations_df.join(
        get_stored_location_ids(stored_df), STATION_KEY, "left"
    )
    old_df = stored_df.select(
        coordinate_hash().alias(STATION_KEY), "location_id", struct(*attributes)
    )
    new_df = resolved_df.select(
        *join_keys, *FILE_ORDER, struct(*attributes).alias("new")
    )
    before, after = (
        struct(*(f"{side}.{c}" for c in _UPDATE_COLUMNS)) for side in ("old", "new")
    )
    matched_action = when(before == after, "unchanged").otherwise("updated")
    action = when(isnull("old"), "inserted").when(isnotnull("new"), matched_action)
    return new_df.join(old_df.toDF(*join_keys, "old"), join_keys, "full").select(
        "location_id",
        *(
            coalesce("old", "new")[name].alias(name)
            for name in ("latitude", "longitude")
        ),
        *(coalesce("new", "old")[name].alias(name) for name in _UPDATE_COLUMNS),
        *FILE_ORDER,
        action.alias("action"),
    )
