"""Build the station report from any of a warehouse's metrics tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gaugehouse import schemas
from gaugehouse.operators.history import get_latest_daily_metrics
from gaugehouse.operators.report import (
    filter_by_label,
    build_station_series,
    build_station_summary,
)
from gaugehouse.warehouse.catalog import STAGING_TABLE, Warehouse, open_table
from gaugehouse.warehouse.table import WarehouseError, storage_errors

log = logging.getLogger(__name__)


def read_metrics(warehouse: Warehouse, table_name: str = STAGING_TABLE) -> DataFrame:
    """Read a metrics table with coordinates. Warn and return no rows if it is empty or unreadable.

    The curated table has no coordinates, so its latest daily metrics are joined to locations.
    """
    try:
        with storage_errors(f"read {table_name}"):
            if table_name.rpartition(".")[2] == "climate_metrics":
                daily_metrics = get_latest_daily_metrics(
                    warehouse.climate_metrics.read()
                )
                with_locations = daily_metrics.join(
                    warehouse.locations.read(), "location_id"
                )
                metrics = with_locations.withColumn("period_level", lit("day"))
            else:
                metrics = open_table(warehouse.home, table_name, schemas.STAGING).read()
            if metrics.isEmpty():
                log.warning("The table %s is empty or absent.", table_name)
            return metrics
    except WarehouseError as error:
        log.warning("%s. The report is empty.", error)
        return warehouse.home.spark.createDataFrame([], schemas.STAGING)


def run_report(warehouse: Warehouse, table_name: str = STAGING_TABLE) -> DataFrame:
    """Return each location's label, row count and metrics for its latest day."""
    return build_station_summary(read_metrics(warehouse, table_name))


def run_series(
    warehouse: Warehouse, table_name: str = STAGING_TABLE, label: str | None = None
) -> DataFrame:
    """Return the chart series for all locations, or for the one with the given label."""
    metrics = read_metrics(warehouse, table_name)
    return build_station_series(
        metrics if label is None else filter_by_label(metrics, label)
    )
