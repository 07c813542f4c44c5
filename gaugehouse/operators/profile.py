"""Text column profiling: value count, distinct count and most frequent value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, nullifzero, struct

from gaugehouse.functions.parsing import null_if_missing
from gaugehouse.functions.statistics import sum_counts


def unpivot_columns(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Unpivot columns into ``column_name`` and ``field_text``; missing values become null."""
    names = rows.columns if columns is None else columns
    quoted_names = ("`" + name.replace("`", "``") + "`" for name in names)
    cells = (
        struct(
            lit(name).alias("column_name"),
            col(quoted_name).cast("string").alias("field_text"),
        )
        for name, quoted_name in zip(names, quoted_names)
    )
    unpivoted = rows.select(inline(array(*cells)))
    return unpivoted.withColumn("field_text", null_if_missing(col("field_text")))


def profile_cells(cells: DataFrame) -> DataFrame:
    """Compute an exact profile per ``column_name``. Frequency ties go to the lowest value."""
    value_counts = cells.groupBy("column_name", "field_text").agg(
        count("field_text").alias("n")
    )
    return value_counts.groupBy("column_name").agg(
        sum_counts("n").alias("n_values"),
        count("field_text").alias("n_unique"),
        F.min(struct(-col("n"), "field_text"))["field_text"].alias("top_value"),
        nullifzero(F.max("n")).alias("top_count"),
    )
