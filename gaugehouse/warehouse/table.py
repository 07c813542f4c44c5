"""The table storage interface that jobs depend on."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple, Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import StructField, StructType


class WarehouseError(Exception):
    """A table could not be read or written. A failed write leaves the table unchanged."""


class Batch(NamedTuple):
    """Identifies a streaming query's micro-batch. A table commits each batch at most once."""

    stream: str
    number: int


class Table(Protocol):
    """A single-writer table. Each write is atomic and returns its row count."""

    schema: StructType

    def create(self) -> None:
        """Create an empty table if it does not exist."""

    def read(self, like: DataFrame | None = None) -> DataFrame:
        """Read the table. Partitions that no row of ``like`` maps to may be pruned."""

    def highest(self, column: str) -> int:
        """Return the maximum value of an id column, or 0 if the table is empty."""

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        """Append rows, unless ``batch`` has already been committed."""

    def replace(self, df: DataFrame) -> int:
        """Overwrite the table with ``df``. An empty DataFrame leaves the table unchanged."""

    def replace_matching(self, df: DataFrame, column: str) -> int:
        """Delete the stored rows that match ``df`` on ``column``, then insert ``df``."""


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to ``schema``, dropping extra columns and filling missing ones with null.

    Evaluating the result fails if a non-nullable column contains a null.
    """
    input_columns = set(df.columns)

    def conform_column(field: StructField) -> Column:
        value = (col(field.name) if field.name in input_columns else lit(None)).cast(
            field.dataType
        )
        if not field.nullable:
            value = coalesce(
                value, raise_error(f"Column {field.name} must not be null")
            )
        return value.alias(field.name)

    return df.select(*map(conform_column, schema))


@contextmanager
def storage_errors(action: str) -> Iterator[None]:
    """Re-raise Spark, JVM and OS errors as `WarehouseError`."""
    try:
        yield
    except (Py4JJavaError, PySparkException, OSError) as error:
        cause = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        # Redact the password, since a JDBC error may include the full URL.
        reason = re.sub(r"(?i)(password=)[^&;\s]*", r"\1***", cause.partition("\n")[0])
        raise WarehouseError(f"Could not {action}: {reason}") from error
