"""Catalog of the four warehouse tables, independent of the storage backend."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct
from pyspark.sql.types import StructType

from gaugehouse import schemas
from gaugehouse.sources.files import StoragePath
from gaugehouse.warehouse.jdbc import Database, JdbcTable
from gaugehouse.warehouse.parquet import ParquetTable, Partitioning
from gaugehouse.warehouse.raw import STORAGE_ORDER
from gaugehouse.warehouse.table import Table

DATABASE_SCHEMA = "climate"
STAGING_TABLE = "climate_metrics_staging"

# The declared tables with their surrogate keys. The staging table is created by its first load.
DECLARED_TABLES = {
    "locations": "location_id",
    "raw_climate": "id",
    "climate_metrics": "metric_id",
}

# Partitioning of the large Parquet tables. Changing an entry requires rewriting its table.
_PARTITIONINGS = {
    "raw_climate": Partitioning.by_hash("source_file", 16, *STORAGE_ORDER),
    "climate_metrics": Partitioning.by_month("location_id"),
}


@dataclass(frozen=True)
class Warehouse:
    """The tables for locations, raw observations, curated history and the last load's metrics."""

    home: StoragePath | Database
    locations: Table
    raw_climate: Table
    climate_metrics: Table
    staging: Table

    @classmethod
    def open(cls, spark: SparkSession, uri: object) -> Warehouse:
        """Open the warehouse at a JDBC URL or folder path."""
        uri = str(uri)
        backend_cls = Database if uri.startswith("jdbc:") else StoragePath
        return cls.at(backend_cls(spark, uri))

    @classmethod
    def at(cls, backend: StoragePath | Database) -> Warehouse:
        declared_tables = {
            name: open_table(backend, name, schemas.TABLES[name], id_column)
            for name, id_column in DECLARED_TABLES.items()
        }
        return cls(
            backend,
            **declared_tables,
            staging=open_table(backend, STAGING_TABLE, schemas.STAGING),
        )

    def create(self) -> None:
        """Create the declared tables if they do not exist; existing tables keep their rows."""
        for name in DECLARED_TABLES:
            getattr(self, name).create()

    def describe(self) -> DataFrame:
        """Return one row per column of the declared tables, with its row and null counts."""
        descriptions = (
            _describe_table(name, getattr(self, name)) for name in DECLARED_TABLES
        )
        return reduce(DataFrame.unionByName, descriptions)


def open_table(
    backend: StoragePath | Database,
    name: str,
    schema: StructType,
    id_column: str | None = None,
) -> Table:
    """Open any table by name in a warehouse folder or database."""
    if isinstance(backend, Database):
        qualified_name = name if "." in name else f"{DATABASE_SCHEMA}.{name}"
        return JdbcTable(backend, qualified_name, schema, id_column)
    return ParquetTable(backend / name, schema, id_column, _PARTITIONINGS.get(name))


def _describe_table(name: str, table: Table) -> DataFrame:
    stored = table.read()
    column_stats = [
        struct(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(position).alias("column_position"),
            lit(type_name).alias("type_name"),
            lit(not table.schema[column].nullable).alias("is_required"),
            count("*").alias("n_rows"),
            count_if(isnull(column)).alias("n_nulls"),
        )
        for position, (column, type_name) in enumerate(stored.dtypes, start=1)
    ]
    return stored.agg(array(*column_stats).alias("columns")).select(inline("columns"))
