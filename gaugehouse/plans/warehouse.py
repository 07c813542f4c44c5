"""Plans that maintain, validate and report on the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gaugehouse.functions.parsing import finite_or_null
from gaugehouse.jobs.archive import rebuild_metrics
from gaugehouse.jobs.report import run_report, run_series
from gaugehouse.operators import monitoring, raw_payloads, report, sketches
from gaugehouse.operators.readings import STATION_KEY, get_first_station_rows
from gaugehouse.plans.snapshot import Snapshot, with_previous_id
from gaugehouse.warehouse import curated, integrity, locations, raw
from gaugehouse.warehouse.catalog import DECLARED_TABLES, STAGING_TABLE


def create_warehouse(spark: SparkSession, table_dir: str) -> DataFrame:
    """Create and populate a warehouse, rerun creation to simulate a redeploy, and describe it."""
    tables = Snapshot(spark, table_dir)
    warehouse = tables.warehouse()
    warehouse.create()
    for name in DECLARED_TABLES:
        getattr(warehouse, name).append(tables[name])
    warehouse.create()
    return warehouse.describe()


def upsert_locations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Upsert the archived stations into the location table and return each row with its action."""
    tables = Snapshot(spark, table_dir)
    target = tables.warehouse("locations").locations
    result = locations.upsert_locations(
        target, get_first_station_rows(tables.stations())
    )
    merged = target.read().join(
        result.stations.drop(STATION_KEY), "location_id", "left"
    )
    merged = merged.fillna({"action": "untouched"})
    return with_previous_id(merged, tables["locations"], "location_id", "previous_id")


def curated_metrics_merge(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge the staging metrics into the curated history and return each row with its action."""
    tables = Snapshot(spark, table_dir)
    warehouse = tables.warehouse("locations", STAGING_TABLE, "climate_metrics")
    result = curated.merge_staging(warehouse, tables.workspace, whole_history=True)
    merged = warehouse.climate_metrics.read().join(result.actions, "metric_id", "left")
    return merged.fillna({"action": "untouched"}).select(
        "metric_id",
        when(col("action") != "inserted", col("metric_id")).alias("previous_metric_id"),
        *curated.METRIC_KEY,
        *(finite_or_null(name).alias(name) for name in curated.MEASURES),
        "action",
    )


def integrity_violations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count the stored and pending rows that violate each warehouse integrity constraint."""
    tables = Snapshot(spark, table_dir)
    checks = integrity.build_warehouse_checks(
        tables["locations"],
        tables["raw_climate"],
        tables["climate_metrics"],
        tables["station_rows"],
        tables["observation_rows"],
        tables[STAGING_TABLE],
    )
    return integrity.check_integrity(checks, tables.workspace)


def raw_climate_dedup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Deduplicate the raw table and return each row with the number of copies it replaced."""
    table = Snapshot(spark, table_dir).warehouse("raw_climate").raw_climate
    compaction = raw.compact_raw(table)
    return table.read().join(compaction.copies, "id")


def rebuild_metrics_from_raw(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rebuild daily metrics from the raw table without double-counting reloaded files."""
    return rebuild_metrics(
        Snapshot(spark, table_dir).warehouse("raw_climate", "locations")
    ).read()


def payload_typed_columns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse the raw payloads into typed columns."""
    return raw_payloads.parse_payloads(Snapshot(spark, table_dir)["raw_climate"])


def payload_member_census(spark: SparkSession, table_dir: str) -> DataFrame:
    """Profile the field names and JSON types in the raw payloads."""
    return raw_payloads.profile_payload_fields(
        Snapshot(spark, table_dir)["raw_climate"]
    )


def approx_reporting_stations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Estimate the raw table's location and observation counts per day, week and month."""
    return sketches.estimate_reporting_coverage(
        Snapshot(spark, table_dir)["raw_climate"]
    )


def station_report_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each staged location with its latest daily metrics."""
    return run_report(Snapshot(spark, table_dir).warehouse(STAGING_TABLE))


def station_series_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each staged location's time series with ascending and descending row numbers."""
    return run_series(Snapshot(spark, table_dir).warehouse(STAGING_TABLE))


def curated_station_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return each stored location with the date range and latest day of its curated history."""
    tables = Snapshot(spark, table_dir)
    summary = report.build_curated_summary(tables.days(), tables["locations"])
    return summary.select("location_id", *summary.drop("location_id").columns)


def chart_series_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Downsample each location's temperature history while preserving the shape of its chart."""
    return report.downsample_for_chart(Snapshot(spark, table_dir).days())


def metric_revision_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Return the revised daily curated records with their original and current values."""
    return monitoring.find_revised_days(Snapshot(spark, table_dir)["climate_metrics"])
