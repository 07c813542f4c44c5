"""Plans that inspect the landing directory without loading it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators import export_views, overlaps
from gaugehouse.plans.snapshot import Snapshot
from gaugehouse.sources.landing import list_folder


def landing_file_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Report each file's section boundaries and whether the ETL can load it."""
    tables = Snapshot(spark, table_dir)
    return export_views.audit_files(list_folder(tables.landing), tables.exports())


def header_role_map(spark: SparkSession, table_dir: str) -> DataFrame:
    """Map each header field to its normalised name and role."""
    return export_views.map_header_roles(Snapshot(spark, table_dir).exports())


def location_section_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse the location rows of all exports into one typed table."""
    return export_views.build_location_table(Snapshot(spark, table_dir).exports())


def observation_section_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Parse the observation rows of all exports into one typed table."""
    return export_views.build_observation_table(Snapshot(spark, table_dir).exports())


def plain_csv_scan(spark: SparkSession, table_dir: str) -> DataFrame:
    """Unpivot the single-header CSV files, which the ETL skips, into string values."""
    return export_views.unpivot_plain_csv(Snapshot(spark, table_dir).exports())


def duplicate_exports(spark: SparkSession, table_dir: str) -> DataFrame:
    """Find exports that were redelivered under a different file name."""
    tables = Snapshot(spark, table_dir)
    return export_views.find_duplicate_files(tables["export_files"], tables.exports())


def export_layout_census(spark: SparkSession, table_dir: str) -> DataFrame:
    """Summarise each distinct observation header with its data volume and missing roles."""
    return export_views.summarise_layouts(Snapshot(spark, table_dir).exports())


def redelivered_readings(spark: SparkSession, table_dir: str) -> DataFrame:
    """Measure each export's overlap with earlier exports to detect partial duplicates."""
    tables = Snapshot(spark, table_dir)
    return overlaps.count_redelivered_readings(tables["export_files"], tables.exports())


def load_preview(spark: SparkSession, table_dir: str) -> DataFrame:
    """Preview what loading each export would add, duplicate or change in the raw table."""
    tables = Snapshot(spark, table_dir)
    return overlaps.preview_load(
        tables.exports(), tables["locations"], tables["raw_climate"]
    )
