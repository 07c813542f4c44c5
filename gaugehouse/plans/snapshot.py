"""Read a directory of table snapshots and create working copies for plans."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gaugehouse import schemas
from gaugehouse.operators.history import get_latest_daily_metrics
from gaugehouse.operators.readings import StationIndex, station_rows, parse_observations
from gaugehouse.scratch import create_scratch_folder
from gaugehouse.sources.archive import restore_files
from gaugehouse.sources.exports import Exports
from gaugehouse.sources.files import StoragePath
from gaugehouse.warehouse.catalog import Warehouse
from gaugehouse.warehouse.parquet import ParquetTable


class Snapshot:
    """Table reader for ``table_dir``. ``snapshot[name]`` reads a table with its declared schema."""

    def __init__(self, spark: SparkSession, table_dir: str) -> None:
        self._spark = spark
        self._folder = StoragePath(spark, table_dir)

    def __getitem__(self, name: str) -> DataFrame:
        schema = schemas.TABLES[name]
        parquet_path = self._folder / f"{name}.parquet"
        if parquet_path.exists():
            return self._spark.read.schema(schema).parquet(parquet_path.pattern)
        if (self._folder / name).exists():
            return ParquetTable(self._folder / name, schema).read()
        raise FileNotFoundError(f"There is no table {name} in {self._folder}")

    def days(self) -> DataFrame:
        """Return the latest version of each daily record in the curated history."""
        return get_latest_daily_metrics(self["climate_metrics"])

    def stations(self) -> DataFrame:
        """Return the archived station rows parsed into typed columns."""
        return station_rows(self["station_rows"])

    def observations(self) -> DataFrame:
        """Return the archived observation rows parsed into typed columns."""
        return parse_observations(self["observation_rows"])

    def readings(self, *station_columns: str) -> DataFrame:
        """Return the archived readings enriched with the given station columns."""
        return StationIndex(self.stations(), station_columns).readings(
            self.observations()
        )

    @cached_property
    def workspace(self) -> StoragePath:
        """A new shared scratch directory for all output of this run."""
        return create_scratch_folder(self._spark, "plan")

    @cached_property
    def landing(self) -> StoragePath:
        """The landing directory, with its files restored from the archive on first access."""
        landing_dir = self.workspace / "landing"
        restore_files(self["export_files"], self["export_lines"], landing_dir)
        return landing_dir

    def exports(self) -> Exports:
        """Read the exports from the restored landing directory."""
        return Exports.read(self.landing)

    def warehouse(self, *table_names: str) -> Warehouse:
        """Create a warehouse seeded with the named snapshot tables, leaving the others empty."""
        warehouse_dir = self.workspace / "warehouse"
        for name in table_names:
            ParquetTable(warehouse_dir / name, schemas.TABLES[name]).adopt(
                self[name].inputFiles()
            )
        return Warehouse.at(warehouse_dir)


def with_previous_id(
    df: DataFrame, previous_df: DataFrame, id_col: str, name: str
) -> DataFrame:
    """Add column ``name`` with the row's id if it exists in ``previous_df``, and null otherwise."""
    previous_ids = previous_df.select(id_col, col(id_col).alias(name))
    return df.join(previous_ids, id_col, "left").select(
        id_col, name, *df.drop(id_col).columns
    )
