"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
    zip_with,
)

from gaugehouse.sources.files import StoragePath


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from ``table_dir``."""
    return spark.read.parquet(
        (StoragePath(spark, table_dir) / f"{name}.parquet").pattern
    )


def pack_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``temp_cols`` without name collisions."""
    aliased_cols = (value.alias(name) for name, value in temp_cols.items())
    return rows.select(struct("*").alias("row"), *aliased_cols)


def unpack_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Undo `pack_columns` and add ``results``, replacing any columns with the same names."""
    names = rows.schema["row"].dataType.names
    columns = {
        n.lower() if n.lower() in results else n: col("row")[n] for n in names
    } | results
    return rows.select(*(value.alias(name) for name, value in columns.items()))


def map_span_gaps(
    starts: Column, ends: Column, length: Column, func: Callable
) -> Column:
    """Apply ``func(position, size)`` to each gap around the sorted spans (1-based positions)."""
    return zip_with(
        concat(array(lit(0)), ends),
        concat(starts, array(length)),
        lambda start, end: func(start + 1, end - start),
    )


def uniform(*values: Column | str) -> Column:
    """Hash ``values`` to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def compact_partitions(rows: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce a narrow DataFrame into fewer partitions, for steps that scan it repeatedly."""
    return rows.coalesce(
        max(rows.sparkSession.sparkContext.defaultParallelism, n_rows >> 20)
    )
