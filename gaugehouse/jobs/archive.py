"""Jobs that build derived tables from archived and raw observations."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from gaugehouse import schemas
from gaugehouse.operators.observations import (
    select_accepted_readings,
    validate_rows,
    select_invalid_rows,
)
from gaugehouse.operators.raw_payloads import compute_metrics_from_raw
from gaugehouse.operators.readings import StationIndex
from gaugehouse.sources.files import StoragePath
from gaugehouse.warehouse.catalog import Warehouse, open_table
from gaugehouse.warehouse.side_tables import set_aside
from gaugehouse.warehouse.table import Table

QUARANTINE_OUTPUT = "quarantine.parquet"
CLEAN_TABLE = "clean_readings"
REBUILT_METRICS_TABLE = "daily_metrics"

log = logging.getLogger(__name__)


def run_quarantine(
    observation_rows: DataFrame, stations: StationIndex, output: StoragePath
) -> DataFrame:
    """Write invalid rows and typed clean readings under ``output``, and return the invalid rows."""
    validated_df = validate_rows(observation_rows, stations)
    quarantined_df = set_aside(
        select_invalid_rows(validated_df), output / QUARANTINE_OUTPUT
    )
    clean_table = open_table(output, CLEAN_TABLE, schemas.CLEAN_READINGS)
    n_clean = clean_table.replace(select_accepted_readings(validated_df))
    log.info(
        "Quarantined %d rows and wrote %d to %s.",
        quarantined_df.count(),
        n_clean,
        clean_table,
    )
    return quarantined_df


def rebuild_metrics(
    warehouse: Warehouse, table_name: str = REBUILT_METRICS_TABLE
) -> Table:
    """Overwrite a daily metrics table with metrics recomputed solely from raw observations."""
    metrics = compute_metrics_from_raw(
        warehouse.raw_climate.read(), warehouse.locations.read()
    )
    table = open_table(warehouse.home, table_name, metrics.schema)
    log.info("Wrote %d rebuilt days to %s.", table.replace(metrics), table)
    return table
