"""Merge staged daily metrics into the curated history, using the warehouse's location ids."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    nullifzero,
    struct,
    when,
)

from gaugehouse import schemas
from gaugehouse.functions.clock import get_load_timestamp
from gaugehouse.functions.formatting import coordinate_hash
from gaugehouse.functions.parsing import finite_or_null
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.ordering import first_per_key
from gaugehouse.operators.readings import STATION_KEY, get_stored_location_ids
from gaugehouse.operators.report import filter_finite_coordinates
from gaugehouse.scratch import checkpoint_with_metrics
from gaugehouse.session import shuffle_partitions
from gaugehouse.sources.files import StoragePath
from gaugehouse.warehouse.catalog import Warehouse
from gaugehouse.warehouse.raw import generate_ids
from gaugehouse.warehouse.side_tables import set_aside

METRIC_KEY = ("location_id", "period_start", "period_level", "aggregation_window")
MEASURES = ("avg_temperature", "total_precipitation")
REJECTS_OUTPUT = "rejected_metrics.parquet"

# Clustering in this order lets later merges skip data for other dates.
_STORAGE_ORDER = ("period_start", "location_id")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeResult:
    """The result of a merge. ``actions`` has the ``metric_id`` and ``action`` of every staged key."""

    actions: DataFrame
    n_inserted: int
    n_updated: int
    n_superseded: int


def resolve_staging_location_ids(staging: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the warehouse ``location_id`` (null if unmatched); the staged id becomes ``local_id``."""
    coordinate_columns = ["latitude", "longitude"]
    coordinates = (
        filter_finite_coordinates(staging).select(*coordinate_columns).distinct()
    )
    location_ids = coordinates.withColumn(STATION_KEY, coordinate_hash())
    location_ids = location_ids.join(
        get_stored_location_ids(locations), STATION_KEY, "left"
    )
    rows = staging.withColumnRenamed("location_id", "local_id")
    return lookup_join(
        rows,
        location_ids,
        coordinate_columns,
        "left",
        spread=["period_start", *MEASURES],
    )


def merge_staging(
    warehouse: Warehouse,
    output: StoragePath,
    *,
    whole_history: bool = False,
    loaded_at: datetime | None = None,
) -> MergeResult:
    """Upsert the staging table into the curated table, leaving one row per key.

    A staged row overwrites both measures of a matching key, or is inserted. Staged rows that match
    no stored location are written, with a reason, to ``rejected_metrics.parquet`` in ``output``.
    Only the staged months are read and rewritten, unless ``whole_history`` is set, which
    deduplicates the entire table by keeping the latest row for each key.
    """
    table = warehouse.climate_metrics
    staging = warehouse.staging.read()
    table.create()
    staged = resolve_staging_location_ids(staging, warehouse.locations.read())
    set_aside(_select_rejected_rows(staged), output / REJECTS_OUTPUT)

    stored = table.read(like=None if whole_history else staging)
    if not whole_history:
        date_range = staging.agg(F.min("period_start"), F.max("period_start")).first()
        stored = stored.filter(col("period_start").between(*date_range))
    merged = _merge(stored, staged.dropna(subset="location_id")).withColumns(
        {
            "metric_id": coalesce("metric_id", generate_ids(table, "metric_id")),
            "created_at": coalesce("created_at", get_load_timestamp(loaded_at)),
        }
    )
    merged, counts = checkpoint_with_metrics(
        merged,
        n_inserted=count_if(col("action") == "inserted"),
        n_updated=count_if(col("action") == "updated"),
        n_superseded=coalesce(F.sum(col("n_stored") - 1), lit(0)),
    )
    if any(counts.values()):
        repartitioned = merged.repartitionByRange(
            shuffle_partitions(output.spark), *_STORAGE_ORDER
        )
        if whole_history:
            table.replace(repartitioned)
        else:
            table.replace_matching(repartitioned, "period_start")
    log.info("Inserted %(n_inserted)d metrics and updated %(n_updated)d.", counts)
    return MergeResult(
        merged.dropna(subset="action").select("metric_id", "action"), **counts
    )


def _select_rejected_rows(staged: DataFrame) -> DataFrame:
    reason = when(isnull(STATION_KEY), "no_coordinates").otherwise("unknown_location")
    unmatched = staged.filter(isnull("location_id")).withColumn(
        "location_id", col("local_id")
    )
    return unmatched.select(*schemas.STAGING.names, reason.alias("reason"))


def _merge(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Drop superseded rows and upsert staged ones in one aggregation, shuffling history only once."""
    finite_measures = {name: finite_or_null(name) for name in MEASURES}
    dedup_key = METRIC_KEY[:-1]
    nulls_last_order = [
        expr for name in ("local_id", *MEASURES) for expr in (isnull(name), name)
    ]
    candidates = staged.withColumns(finite_measures).select(
        *dedup_key, "local_id", *MEASURES
    )
    deduplicated = first_per_key(candidates, dedup_key, nulls_last_order).drop(
        "local_id"
    )
    combined = stored.withColumns(finite_measures).unionByName(
        deduplicated, allowMissingColumns=True
    )

    is_staged = isnull("metric_id")
    merged = combined.groupBy(*METRIC_KEY).agg(
        F.max("metric_id").alias("metric_id"),
        max_by("created_at", "metric_id").alias("created_at"),
        nullifzero(count("metric_id")).alias("n_stored"),
        struct(*(max_by(name, "metric_id").alias(name) for name in MEASURES)).alias(
            "old"
        ),
        when(
            bool_or(is_staged),
            struct(
                *(F.max(when(is_staged, col(name))).alias(name) for name in MEASURES)
            ),
        ).alias("new"),
    )
    old, new = col("old"), col("new")
    matched_action = when(old == new, "unchanged").when(old != new, "updated")
    action = when(isnull("metric_id"), "inserted").otherwise(matched_action)
    measures = {name: coalesce(new, old)[name] for name in MEASURES}
    return merged.withColumns({**measures, "action": action}).drop("old", "new")
