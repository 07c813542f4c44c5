"""JDBC-backed tables (standard SQL; written for PostgreSQL 15+ and Derby).

Spark commits a JDBC write partition by partition, and a retried task can commit twice. Executors
therefore write to a staging table, which is rebuilt if its row count is wrong. A single
transaction then applies the staged rows to the target table.
"""

from __future__ import annotations

import hashlib
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from gaugehouse.functions.parsing import finite_or_null
from gaugehouse.scratch import checkpoint_with_metrics
from gaugehouse.warehouse.table import (
    Batch,
    WarehouseError,
    conform_to_schema,
    storage_errors,
)

_SQL_TYPES = {
    "bigint": "BIGINT",
    "double": "DOUBLE PRECISION",
    "date": "DATE",
    "timestamp_ntz": "TIMESTAMP",
}
_COMMIT_LOG_SCHEMA = StructType().add("batch_key", LongType(), nullable=False)
_MAX_LOAD_ATTEMPTS = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of concurrent connections."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Create an in-memory Derby database, visible only within a local session's process."""
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise WarehouseError(
                "Executors cannot reach an embedded database; give a JDBC URL"
            )
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true")

    def column_type(self, column: StructField) -> str:
        """Return the SQL type for a column.

        Derby cannot compare CLOBs, but accepts Spark's null strings only in CLOB columns.
        """
        text_type = "TEXT"
        if self.url.startswith("jdbc:derby:"):
            text_type = "CLOB" if column.nullable else "VARCHAR(32672)"
        return _SQL_TYPES.get(column.dataType.simpleString(), text_type)

    @property
    def options(self) -> dict[str, str]:
        """Options for Spark's JDBC source."""
        return {
            "url": self.url,
            "numPartitions": str(self.max_connections),
            "fetchsize": "10000",
            "batchsize": "10000",
            "preferTimestampNTZ": "true",
            # Lets PostgreSQL accept strings for a JSONB column.
            "stringtype": "unspecified",
            **self.properties,
        }

    def reader(self) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(**self.options)

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._transaction() as statement:
            for sql in statements:
                statement.execute(sql)

    def value(self, query: str) -> str | None:
        """Run a scalar query and return its result as a string."""
        with self._transaction() as statement:
            result = statement.executeQuery(query)
            return result.getString(1) if result.next() else None

    def accepts(self, sql: str) -> bool:
        """Run a statement and return whether it succeeded. Connection failures still raise."""
        with self._transaction() as statement:
            try:
                statement.execute(sql)
            except Py4JJavaError:
                statement.getConnection().rollback()
                return False
            return True

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.update(self.properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        finally:
            connection.rollback()
            connection.close()


class JdbcTable:
    """A `Table` in a database. Reads are range-partitioned on the schema's first column."""

    def __init__(
        self,
        database: Database,
        name: str,
        schema: StructType,
        id_column: str | None = None,
    ) -> None:
        if not re.fullmatch(r"([A-Za-z]\w*\.)?[A-Za-z]\w*", name, re.ASCII):
            raise ValueError(f"{name!r} is not a plain table name")
        self.database = database
        self.name = name
        self.schema = schema
        self._id_column = id_column
        self._columns = ", ".join(f'"{column}"' for column in schema.names)

    def __str__(self) -> str:
        return f"database table {self.name}"

    def create(self) -> None:
        with storage_errors(f"create {self}"):
            if self.database.accepts(f"SELECT 1 FROM {self.name} WHERE 1 = 0"):
                return
            if namespace := self.name.rpartition(".")[0]:
                # Fails harmlessly if the schema exists; Derby has no IF NOT EXISTS.
                self.database.accepts(f"CREATE SCHEMA {namespace}")
            column_defs = [
                f'"{column.name}" {self.database.column_type(column)}'
                + ("" if column.nullable else " NOT NULL")
                + (" PRIMARY KEY" if column.name == self._id_column else "")
                for column in self.schema
            ]
            self.database.execute(
                f"CREATE TABLE {self.name} ({', '.join(column_defs)})"
            )

    def read(self, like: DataFrame | None = None) -> DataFrame:
        partition_column = self.schema.names[0]
        with storage_errors(f"read {self}"):
            reader = self.database.reader().option("dbtable", self.name)
            lower, upper = (
                self._aggregate(agg, partition_column) for agg in ("MIN", "MAX")
            )
            if lower != upper:
                reader.options(
                    partitionColumn=partition_column, lowerBound=lower, upperBound=upper
                )
            return reader.load().select(
                *(col(c.name).cast(c.dataType) for c in self.schema)
            )

    def highest(self, column: str) -> int:
        with storage_errors(f"read {self}"):
            return int(self._aggregate("MAX", column) or 0)

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append rows, recording any ``batch`` in a commit log table in the same transaction."""
        if batch is None:
            return self._load(df, lambda staging_table: [self._insert(staging_table)])
        digest = hashlib.sha1(f"{batch.number}:{batch.stream}".encode()).hexdigest()
        batch_key = int(digest[:15], 16)
        commit_log = f"{self.name}_batches"
        JdbcTable(self.database, commit_log, _COMMIT_LOG_SCHEMA, "batch_key").create()
        with storage_errors(f"read {commit_log}"):
            if self.database.value(
                f'SELECT 1 FROM {commit_log} WHERE "batch_key" = {batch_key}'
            ):
                return 0
        log_batch_sql = f"INSERT INTO {commit_log} VALUES ({batch_key})"
        return self._load(
            df, lambda staging_table: [self._insert(staging_table), log_batch_sql]
        )

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table, merging on its id column, if any, so foreign keys stay valid."""
        if self._id_column is None:
            return self._load(
                df,
                lambda staging_table: [
                    f"DELETE FROM {self.name}",
                    self._insert(staging_table),
                ],
            )
        return self._load(df, self._merge)

    def replace_matching(self, df: DataFrame, column: str) -> int:
        key = f'"{column}"'
        delete_sql = (
            f"DELETE FROM {self.name} WHERE {key} IN (SELECT DISTINCT {key} FROM {{}})"
        )
        return self._load(
            df,
            lambda staging_table: [
                delete_sql.format(staging_table),
                self._insert(staging_table),
            ],
        )

    def _aggregate(self, function: str, column: str) -> str | None:
        return self.database.value(f'SELECT {function}("{column}") FROM {self.name}')

    def _insert(self, staging_table: str) -> str:
        return f"INSERT INTO {self.name} ({self._columns}) SELECT {self._columns} FROM {staging_table}"

    def _merge(self, staging_table: str) -> list[str]:
        merge_condition = f'stored."{self._id_column}" = given."{self._id_column}"'
        assignments = ", ".join(
            f'"{name}" = given."{name}"'
            for name in self.schema.names
            if name != self._id_column
        )
        values = ", ".join(f'given."{name}"' for name in self.schema.names)
        return [
            f"DELETE FROM {self.name} AS stored "
            f"WHERE NOT EXISTS (SELECT 1 FROM {staging_table} AS given WHERE {merge_condition})",
            f"MERGE INTO {self.name} AS stored USING {staging_table} AS given ON {merge_condition} "
            f"WHEN MATCHED THEN UPDATE SET {assignments} "
            f"WHEN NOT MATCHED THEN INSERT ({self._columns}) VALUES ({values})",
        ]

    def _load(self, df: DataFrame, build_statements: Callable[[str], list[str]]) -> int:
        double_columns = [
            column.name for column in self.schema if column.dataType == DoubleType()
        ]
        output_df = conform_to_schema(df, self.schema).withColumns(
            {name: finite_or_null(name) for name in double_columns}
        )
        with storage_errors(f"write {self}"):
            output_df, metrics = checkpoint_with_metrics(output_df, n_rows=count("*"))
            n_rows = metrics["n_rows"]
            if not n_rows:
                return 0
            self.create()
            for _ in range(_MAX_LOAD_ATTEMPTS):
                with self._work_table() as staging_table:
                    n_staged = self._fill(staging_table, output_df)
                    if n_staged == n_rows:
                        self.database.execute(*build_statements(staging_table))
                        return n_rows
                log.warning(
                    "The %s was sent %d rows but got %d.", self, n_rows, n_staged
                )
        raise WarehouseError(
            f"Could not write {self}: the stored row count stays wrong"
        )

    def _fill(self, staging_table: str, df: DataFrame) -> int:
        df.write.save(
            format="jdbc", mode="append", dbtable=staging_table, **self.database.options
        )
        return int(self.database.value(f"SELECT COUNT(*) FROM {staging_table}"))

    @contextmanager
    def _work_table(self) -> Iterator[str]:
        staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
        self.database.execute(
            f"CREATE TABLE {staging_table} AS SELECT {self._columns} FROM {self.name} WITH NO DATA"
        )
        try:
            yield staging_table
        finally:
            self.database.execute(f"DROP TABLE {staging_table}")
