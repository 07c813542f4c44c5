"""Order-dependent operations that avoid sorting a whole table or skewed key in a single task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    expr,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    shiftright,
    struct,
    to_date,
    xxhash64,
    zeroifnull,
)

from gaugehouse.scratch import checkpoint, checkpoint_with_metrics
from gaugehouse.session import shuffle_partitions

# ``monotonically_increasing_id`` is the partition id followed by this many bits of row number.
_ROW_BITS = 33


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``, using map-side partial aggregation."""
    return _pick_per_key(rows, keys, order_by, min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, using map-side partial aggregation."""
    return _pick_per_key(rows, keys, order_by, max_by)


def _pick_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*(name for name in rows.columns if name not in keys))
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("picked")
    )
    return deduplicated.select(*keys, "picked.*")


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the top ``limit`` rows per key, numbered from 1 in column ``rank``.

    ``order_by`` must define a total order. Each task keeps only its local top rows before the
    final shuffle. Spark does this automatically for small limits; larger limits get an explicit
    first pass over hash buckets of each key.
    """

    def select_top_rows(
        candidates: DataFrame, *partition_by: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_by).orderBy(*order_by)
        )
        return candidates.withColumn(rank, row_number).filter(col(rank) <= limit)

    spark = rows.sparkSession
    if limit > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        rows = select_top_rows(
            rows, *keys, pmod(xxhash64(*rows.columns), shuffle_partitions(spark))
        )
    return select_top_rows(rows, *keys)


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Number all rows from 1 by ``order_by``: sort range partitions in parallel, then add offsets.

    Only one row count per partition is collected to the driver.
    """
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    partition_id = shiftright(output_column, _ROW_BITS).cast("int")
    numbered, metrics = checkpoint_with_metrics(
        sorted_rows.withColumn(output_column, monotonically_increasing_id()),
        last=zeroifnull(F.max(partition_id)),
    )
    partition_sizes = (
        dict(numbered.groupBy(partition_id).count().collect())
        if metrics["last"]
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(metrics["last"])), initial=1
    )
    offset = expr(f"array({', '.join(f'{n}L' for n in offsets)})")[partition_id]
    return numbered.withColumn(
        output_column, offset + col(output_column) % 2**_ROW_BITS
    )


class Running(NamedTuple):
    """An aggregate that can merge its own partial results: ``F.sum``, ``F.min`` or ``F.max``."""

    combine: Callable[[Column | str], Column]
    value: Column


def with_running_aggregates(
    rows: DataFrame,
    key: str,
    time_column: str,
    *,
    earlier: Mapping[str, Running] | None = None,
    later: Mapping[str, Running] | None = None,
) -> DataFrame:
    """Add aggregates over all ``earlier`` or ``later`` rows of the key; null if there are none.

    ``time_column`` must be non-null and unique within a key. Each key and day is a separate window
    partition, seeded with one extra row that carries over the aggregate of the other days.
    """
    directions = [(earlier or {}, asc_nulls_first), (later or {}, desc_nulls_first)]
    aggregates = {name: spec for specs, _ in directions for name, spec in specs.items()}

    def apply_windows(
        df: DataFrame, partition_by: Sequence[str], order_by: str
    ) -> DataFrame:
        preceding = Window.partitionBy(*partition_by).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return df.withColumns(
            {
                name: spec.combine(name).over(preceding.orderBy(sort_order(order_by)))
                for specs, sort_order in directions
                for name, spec in specs.items()
            }
        )

    values = {name: spec.value for name, spec in aggregates.items()}
    dated = checkpoint(
        rows.withColumns({"running_day": to_date(time_column), **values})
    )
    daily_aggs = dated.groupBy(key, "running_day").agg(
        *(spec.combine(name).alias(name) for name, spec in aggregates.items())
    )
    seeded = dated.unionByName(
        apply_windows(daily_aggs, [key], "running_day"), allowMissingColumns=True
    )
    return (
        apply_windows(seeded, [key, "running_day"], time_column)
        .dropna(subset=time_column)
        .drop("running_day")
    )
