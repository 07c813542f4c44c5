"""Batch ETL job that loads exports from a landing folder into the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from gaugehouse.jobs.transform import ExportTransformer, is_loadable
from gaugehouse.scratch import temporary_folder
from gaugehouse.sources.exports import Exports, missing_sections_reason
from gaugehouse.sources.files import StoragePath
from gaugehouse.sources.landing import Listing
from gaugehouse.warehouse.catalog import Warehouse
from gaugehouse.warehouse.fallback import (
    RAW_FALLBACK,
    Delivery,
    deliver,
    publish_metrics,
)
from gaugehouse.warehouse.locations import UpsertResult, upsert_locations
from gaugehouse.warehouse.raw import load_raw
from gaugehouse.warehouse.table import WarehouseError

log = logging.getLogger(__name__)


@dataclass
class EtlReport:
    """Summary of an ETL run's inputs and writes. Steps that did not run are None.

    ``skipped`` has the ``source_file`` of every export without sections, and the ``reason``:
    ``empty``, ``no_separator`` or ``no_locations``.
    """

    n_exports: int
    n_skipped: int = 0
    skipped: DataFrame | None = None
    locations: UpsertResult | None = None
    metrics: Delivery | None = None
    raw: Delivery | None = None


def run_etl(
    landing: StoragePath,
    warehouse: Warehouse,
    *,
    skip_raw: bool = False,
    replace_files: bool = False,
    fallback_folder: StoragePath | None = None,
    time_formats: Sequence[str] = (),
    loaded_at: datetime | None = None,
) -> EtlReport:
    """Upsert the locations, replace the staging metrics and load the raw rows, in that order.

    Each table is updated atomically. With ``replace_files``, an export overwrites the raw rows
    previously loaded from it, so an interrupted run is safe to retry. With a
    ``fallback_folder``, batches that the warehouse rejects are written there and the run completes
    normally; without one, a rejected write raises `WarehouseError`.
    """
    listing = Listing.of(landing)
    if not listing.n_files:
        log.warning("There is no export in %s; nothing was changed.", landing)
        return EtlReport(n_exports=0)

    with temporary_folder(landing.spark, "etl") as scratch:
        exports = Exports(listing.lines(), scratch)
        report = _build_etl_report(listing, exports)
        if not is_loadable(exports.roles):
            log.warning(
                "The exports have no time or no measure column; nothing was changed."
            )
            return report
        transformer = ExportTransformer(exports, time_formats)

        try:
            warehouse.locations.create()
            report.locations = upsert_locations(
                warehouse.locations, transformer.stations()
            )
        except WarehouseError as error:
            if fallback_folder is None:
                raise
            log.warning("%s. Without location ids the raw load is skipped.", error)

        raw_rows = None
        if report.locations and not skip_raw:
            raw_rows = transformer.keep_raw_rows(
                report.locations.ids, scratch / "readings"
            )

        report.metrics = publish_metrics(
            transformer.metrics(), warehouse.staging, fallback_folder
        )

        if raw_rows is not None:
            table = warehouse.raw_climate
            load_fn = partial(
                load_raw, table, replace_files=replace_files, loaded_at=loaded_at
            )
            fallback_path = fallback_folder and fallback_folder / RAW_FALLBACK
            report.raw = deliver(raw_rows, table, load_fn, fallback_path)
    return report


def _build_etl_report(listing: Listing, exports: Exports) -> EtlReport:
    n_skipped = listing.n_files - exports.n_sectioned
    log.info("Found %d exports.", listing.n_files)
    if n_skipped:
        log.warning("Skipped %d exports without sections.", n_skipped)
    file_metadata = listing.files.join(exports.files, "source_file", "left")
    skipped = file_metadata.select(
        "source_file", missing_sections_reason().alias("reason")
    ).dropna()
    return EtlReport(listing.n_files, n_skipped, skipped)
