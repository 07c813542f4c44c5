"""Plans that run jobs on the landing directory and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, lit, map_keys, sort_array

from gaugehouse.functions.formatting import coordinate_hash
from gaugehouse.functions.payloads import get_loaded_measure, parse_payload
from gaugehouse.jobs.anomalies import run_anomalies
from gaugehouse.jobs.etl import EtlReport, run_etl
from gaugehouse.jobs.profile import run_profile
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.readings import STATION_KEY
from gaugehouse.plans.snapshot import Snapshot
from gaugehouse.sources.archive import restore_files
from gaugehouse.streaming.ingest import Ingest
from gaugehouse.streaming.replay import split_into_deliveries
from gaugehouse.warehouse.catalog import STAGING_TABLE, Warehouse


def climate_etl_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the full ETL and return each location with its upsert action and load statistics."""
    tables = Snapshot(spark, table_dir)
    warehouse = tables.warehouse("locations", STAGING_TABLE, "raw_climate")
    report = run_etl(tables.landing, warehouse)

    staged_counts = (
        _read_staged_rows(report, warehouse).groupBy("latitude", "longitude").count()
    )
    staged_counts = staged_counts.select(
        coordinate_hash().alias(STATION_KEY), col("count").alias("staging_rows")
    )
    stations = spark.createDataFrame(
        [], f"{STATION_KEY} string, location_id long, action string"
    )
    if report.locations:
        stations = report.locations.stations.replace("unchanged", "updated", "action")
    raw_stats = warehouse.raw_climate.read().groupBy("location_id")
    raw_stats = raw_stats.agg(
        count("*").alias("raw_rows"), F.max("observed_at").alias("last_observed_at")
    )
    return (
        warehouse.locations.read()
        .join(
            stations.join(staged_counts, STATION_KEY, "left").drop(STATION_KEY),
            "location_id",
            "left",
        )
        .join(raw_stats, "location_id", "left")
        .fillna({"action": "untouched", "staging_rows": 0, "raw_rows": 0})
    )


def etl_metrics_only_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the ETL without the raw load and return the staging rows it wrote."""
    tables = Snapshot(spark, table_dir)
    warehouse = tables.warehouse("locations", STAGING_TABLE)
    return _read_staged_rows(
        run_etl(tables.landing, warehouse, skip_raw=True), warehouse
    )


def _read_staged_rows(report: EtlReport, warehouse: Warehouse) -> DataFrame:
    was_overwritten = bool(report.metrics and report.metrics.n_rows)
    return warehouse.staging.read().filter(lit(was_overwritten))


def etl_raw_load_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run the ETL on an empty warehouse and return the raw rows with parsed payload fields."""
    tables = Snapshot(spark, table_dir)
    warehouse = tables.warehouse()
    run_etl(tables.landing, warehouse)
    station_keys = warehouse.locations.read().select("location_id", STATION_KEY)
    raw = lookup_join(
        warehouse.raw_climate.read(), station_keys, ["location_id"], spread=["id"]
    )
    return raw.withColumn("members", parse_payload(col("payload"))).select(
        "id",
        "source_file",
        STATION_KEY,
        "observed_at",
        "payload",
        array_join(sort_array(map_keys("members")), ",").alias("payload_members"),
        get_loaded_measure(col("members"), "temperature").alias("temperature"),
        get_loaded_measure(col("members"), "precipitation").alias("precipitation"),
    )


def incremental_ingest_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ingest the files over several incremental runs and return the final daily metrics."""
    tables = Snapshot(spark, table_dir)
    landing_dir = tables.workspace / "landing"
    ingest = Ingest(landing_dir, tables.warehouse(), tables.workspace / "ingest")
    for file_batch in split_into_deliveries(tables["export_files"], "landed_at"):
        restore_files(file_batch, tables["export_lines"], landing_dir)
        ingest.run()
    return ingest.read().drop("n_temperatures", "max_temperature", "min_temperature")


def daily_anomaly_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute daily anomaly scores from the exports, grouped by file-local location id."""
    return _run_anomaly_job(spark, table_dir, by_local_id=True)


def station_anomaly_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute daily anomaly scores from the exports, grouped by station across files."""
    return _run_anomaly_job(spark, table_dir, by_local_id=False)


def _run_anomaly_job(
    spark: SparkSession, table_dir: str, by_local_id: bool
) -> DataFrame:
    tables = Snapshot(spark, table_dir)
    output_path = run_anomalies(
        tables.landing, tables.workspace / "output", by_local_id=by_local_id
    )
    return spark.read.parquet(output_path.pattern)


def sampled_profile_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Profile the exports' observation columns on a seeded 10% sample of the rows."""
    tables = Snapshot(spark, table_dir)
    return run_profile(tables.landing, tables.workspace / "output")


def full_profile_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Profile the exports' observation columns over all rows."""
    tables = Snapshot(spark, table_dir)
    return run_profile(tables.landing, tables.workspace / "output", fraction=1.0)
