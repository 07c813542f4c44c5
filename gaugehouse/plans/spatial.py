"""Plans for neighbour comparisons and spatial aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.models.regional import compute_regional_series
from gaugehouse.operators import clusters, monitoring, neighbours, proximity, regions
from gaugehouse.plans.snapshot import Snapshot


def nearest_stations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find the three nearest neighbours of each location."""
    return proximity.find_nearest_neighbours(Snapshot(spark, table_dir)["locations"])


def station_site_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Cluster locations into physical sites."""
    return clusters.cluster_sites(Snapshot(spark, table_dir)["locations"])


def site_merged_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Merge location histories into one daily series per physical site."""
    tables = Snapshot(spark, table_dir)
    return clusters.build_site_history(
        tables.days(), clusters.cluster_sites(tables["locations"])
    )


def grid_cell_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Aggregate daily metrics on a one-degree grid."""
    tables = Snapshot(spark, table_dir)
    return regions.compute_grid_cell_metrics(tables.days(), tables["locations"])


def area_weighted_anomaly_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute a daily network anomaly index, area-weighted so dense clusters do not dominate."""
    tables = Snapshot(spark, table_dir)
    return regions.compute_anomaly_index(tables.days(), tables["locations"])


def interpolated_temperature_grid(spark: SparkSession, table_dir: str) -> DataFrame:
    """Interpolate monthly temperatures onto a quarter-degree grid."""
    tables = Snapshot(spark, table_dir)
    return regions.interpolate_grid(tables.days(), tables["locations"])


def regional_temperature_series(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute one daily series per region, adjusted for changes in station coverage."""
    tables = Snapshot(spark, table_dir)
    return compute_regional_series(tables.days(), tables["locations"])


def regional_anomaly_events(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find warm and cold events that span nearby stations."""
    tables = Snapshot(spark, table_dir)
    return clusters.find_regional_events(tables.days(), tables["locations"])


def neighbour_temperature_check(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compare each temperature with the median of the neighbouring stations."""
    tables = Snapshot(spark, table_dir)
    return neighbours.neighbour_check(tables.days(), tables["locations"])


def neighbour_correlations(spark: SparkSession, table_dir: str) -> DataFrame:
    """Compute correlations between the deseasonalised series of nearby stations."""
    tables = Snapshot(spark, table_dir)
    return neighbours.neighbour_correlations(tables.days(), tables["locations"])


def level_shift_detection(spark: SparkSession, table_dir: str) -> DataFrame:
    """Detect the date of the level shift between each pair of nearby stations."""
    tables = Snapshot(spark, table_dir)
    return neighbours.level_shifts(tables.days(), tables["locations"])


def dry_gauge_spells(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find periods when a gauge recorded no precipitation while its neighbours recorded rain."""
    tables = Snapshot(spark, table_dir)
    return monitoring.dry_gauge_spells(tables.days(), tables["locations"])


def station_redundancy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Score how well each location's nearest stations could replace it if it closed."""
    tables = Snapshot(spark, table_dir)
    return monitoring.score_redundancy(tables.days(), tables["locations"])
