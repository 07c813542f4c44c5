"""The raw table: one row per loaded reading, with the exported fields as a JSON payload."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, struct

from gaugehouse.functions.clock import get_load_timestamp
from gaugehouse.functions.statistics import sum_counts
from gaugehouse.scratch import checkpoint_with_metrics
from gaugehouse.warehouse.table import Batch, Table

log = logging.getLogger(__name__)

# This sort order lets Parquet's min/max statistics skip data by location and time.
STORAGE_ORDER = ("location_id", "observed_at")


def generate_ids(table: Table, column: str) -> Column:
    """Generate unique ids above the current maximum. Allowing gaps avoids a global sort."""
    return monotonically_increasing_id() + (table.highest(column) + 1)


def load_raw(
    table: Table,
    readings: DataFrame,
    *,
    replace_files: bool = False,
    batch: Batch | None = None,
    loaded_at: datetime | None = None,
) -> int:
    """Write readings that have a location id and a payload, and return the row count.

    The load is idempotent if ``batch`` is given, or if ``replace_files`` is set, in which case
    the readings replace the stored rows from the same source files.
    """
    table.create()
    raw_df = readings.withColumns(
        {"id": generate_ids(table, "id"), "created_at": get_load_timestamp(loaded_at)}
    )
    if replace_files:
        return table.replace_matching(raw_df, "source_file")
    return table.append(raw_df, batch)


@dataclass(frozen=True)
class CompactionResult:
    """The outcome of a compaction.

    ``copies`` has ``n_copies`` and ``n_payloads`` for each retained ``id``.
    """

    copies: DataFrame
    n_kept: int
    n_removed: int


def get_latest_raw_rows(raw_df: DataFrame) -> DataFrame:
    """Return the last loaded row per location and time, with row and distinct payload counts."""
    per_payload_df = raw_df.groupBy(*STORAGE_ORDER, "payload").agg(
        F.max(struct("created_at", "id", "source_file")).alias("latest"),
        count("*").alias("n_copies"),
    )
    latest_df = per_payload_df.groupBy(*STORAGE_ORDER).agg(
        F.max(struct("latest.*", "payload")).alias("latest"),
        F.sum("n_copies").alias("n_copies"),
        count("*").alias("n_payloads"),
    )
    return latest_df.select(*STORAGE_ORDER, "latest.*", "n_copies", "n_payloads")


def compact_raw(table: Table) -> CompactionResult:
    """Deduplicate the raw table and rewrite it sorted for reads by location and time."""
    deduplicated_df, counts = checkpoint_with_metrics(
        get_latest_raw_rows(table.read()),
        n_kept=count("*"),
        n_removed=sum_counts(col("n_copies") - 1),
    )
    table.replace(deduplicated_df.orderBy(*STORAGE_ORDER))
    log.info("Kept %(n_kept)d raw rows and removed %(n_removed)d.", counts)
    return CompactionResult(
        deduplicated_df.select("id", "n_copies", "n_payloads"), **counts
    )
