"""Partition a corpus into shards of similar byte size using a k-d tree over its metadata.

Each node splits its widest dimension at the weighted median, sizing each side in proportion to its
shard count. All nodes in a level are split together, using histograms aggregated across tasks and
refined around the median, so the search shuffles no input rows and collects one row per node.
Documents with similar metadata are clustered into a few shards, which enables data skipping.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrow_udf,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    get,
    greatest,
    lit,
    log2,
    nanvl,
    octet_length,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from gaugehouse.functions.statistics import sum_counts
from gaugehouse.llm import arrays
from gaugehouse.llm.frames import compact_partitions, pack_columns, unpack_columns
from gaugehouse.operators.joins import lookup_join
from gaugehouse.scratch import checkpoint_with_metrics
from gaugehouse.session import shuffle_partitions

ROW_OVERHEAD_BYTES = 16
# The tree has one node per shard and is sent to every task.
MAX_SHARDS = 2**22
# A sort key packs a quantized coordinate, a text hash and a row hash, in that order. Ties are
# broken by text first, so duplicate texts are split across shards only as a last resort.
_PLACE_BITS, _TEXT_BITS, _ROW_BITS = 20, 22, 20
_BIN_BITS = 10


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    target_bytes: int = 2**28,
    n_shards: int | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add or replace the ``size``, ``shard`` and ``slot`` columns of ``docs``.

    A row's size is the UTF-8 byte length of ``text`` plus 16. The shard count is derived from
    ``target_bytes`` unless ``n_shards`` is given. Each split misses its target by at most
    ``tolerance`` times the shard size, or half the largest row. Slots start at 0, in hash order.

    Numeric and temporal ``dimensions`` are min-max scaled, preserving order; all others are
    categorical. Ties for the widest dimension go to the first. Null and non-finite values sort
    first, and null text counts as zero bytes. Rows with the same text and dimensions share a shard
    unless balancing requires a split; if their IDs also match, they always share a shard. No rows
    are dropped. With fewer rows than shards, some shards are empty. Empty input gives empty output.
    """
    if not dimensions:
        raise ValueError("At least one dimension is needed")
    columns = [col(d) if isinstance(d, str) else d for d in dimensions]
    data_types = [field.dataType for field in docs.select(*columns).schema]
    rows = pack_columns(
        docs,
        size=zeroifnull(octet_length("text")).cast("long") + ROW_OVERHEAD_BYTES,
        values=array(*map(_to_coordinate, columns, data_types)),
        text_hash=xxhash64("text"),
        row_hash=xxhash64(xxhash64("text"), "doc_id"),
    )
    coordinates = [col("values")[axis] for axis in range(len(columns))]
    points, metrics = checkpoint_with_metrics(
        rows.drop("row"),
        n_rows=count("*"),
        n_bytes=sum_counts("size"),
        largest=F.max("size"),
        lows=array(*(zeroifnull(F.min(nanvl(v, lit(None)))) for v in coordinates)),
        highs=array(*(zeroifnull(F.max(nanvl(v, lit(None)))) for v in coordinates)),
    )
    points = compact_partitions(points, metrics["n_rows"])
    if n_shards is None:
        n_shards = max(1, math.ceil(metrics["n_bytes"] / target_bytes))
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"Cannot make {n_shards} shards; the most is {MAX_SHARDS}")

    tree = _ShardTree(
        np.array(metrics["lows"]),
        np.array(metrics["highs"]),
        np.zeros(n_shards, np.int16),
        np.zeros(n_shards, np.int64),
    )
    tolerance_bytes = tolerance * metrics["n_bytes"] / n_shards
    for depth in range((n_shards - 1).bit_length() if metrics["n_rows"] else 0):
        _split_level(points, tree, depth, tolerance_bytes, metrics["largest"])
    shard = tree.apply(lambda keys: pa.array(tree.descend(keys)[0], pa.int32()), "int")
    assigned = _assign_slots(
        rows.withColumn("shard", shard), points.withColumn("shard", shard)
    )
    return unpack_columns(
        assigned, size=col("size"), shard=col("shard"), slot=col("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write `assign_shards` output to a new directory, one file per shard, sorted by slot."""
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def _to_coordinate(value: Column, kind: DataType) -> Column:
    """Convert a dimension value to a double, using NaN for null and non-finite values."""
    if isinstance(kind, (DateType, TimestampType, TimestampNTZType)):
        value = value.cast("timestamp")
    elif not isinstance(kind, NumericType):
        value = when(value.isNotNull(), xxhash64(value))
    return when(F.abs(value.cast("double")) < math.inf, value.cast("double")).otherwise(
        math.nan
    )


@dataclass(frozen=True)
class _ShardTree:
    """A k-d tree storing each dimension's bounds and each node's split axis and threshold.

    Keys at or below the threshold go left. A node covers a contiguous range of shards and is
    indexed by the first shard of its right subtree.
    """

    lows: np.ndarray
    highs: np.ndarray
    axes: np.ndarray
    cuts: np.ndarray

    def apply(self, func: Callable[[np.ndarray], pa.Array], result_type: str) -> Column:
        """Apply ``func`` to each batch's sort key matrix, which has one column per dimension."""

        def apply_to_keys(
            values: pa.Array, text_hash: pa.Array, row_hash: pa.Array
        ) -> pa.Array:
            half_widths = np.where(
                self.highs > self.lows, self.highs / 2 - self.lows / 2, 1
            )
            scaled = (
                arrays.matrix_of(values, len(half_widths)) / 2 - self.lows / 2
            ) / half_widths
            keys = np.nan_to_num(1 + scaled * (2**_PLACE_BITS - 2)).astype(np.int64)
            for hashes, n_bits in ((text_hash, _TEXT_BITS), (row_hash, _ROW_BITS)):
                keys = keys << n_bits | hashes.to_numpy()[:, None] % 2**n_bits
            return func(keys)

        udf = arrow_udf(apply_to_keys, result_type).asNondeterministic()
        return udf("values", "text_hash", "row_hash")

    def descend(
        self, keys: np.ndarray, depth: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first shard and the shard count of each row's subtree at ``depth``."""
        first_shard = np.zeros(len(keys), np.int64)
        n_shards = np.full(len(keys), len(self.cuts))
        for _ in range((len(self.cuts) - 1).bit_length() if depth is None else depth):
            node = first_shard + n_shards // 2
            is_left = (
                keys[np.arange(len(keys)), self.axes[node]] <= self.cuts[node]
            ) & (n_shards > 1)
            first_shard = np.where(is_left, first_shard, node)
            n_shards = (n_shards + ~is_left) // 2
        return first_shard, n_shards


def _split_level(
    points: DataFrame,
    tree: _ShardTree,
    depth: int,
    tolerance_bytes: float,
    max_row_bytes: int,
) -> None:
    """Set the split axis and threshold of every node at ``depth``, updating ``tree`` in place."""

    def assign_nodes(keys: np.ndarray) -> pa.Array:
        first_shard, n_shards = tree.descend(keys, depth)
        node = first_shard + n_shards // 2
        left_fraction = n_shards // 2 / n_shards
        return arrays.to_arrow_struct(
            node=node, share=left_fraction, keys=arrays.matrix_to_arrow(keys)
        )

    assignment = tree.apply(
        assign_nodes, "node long, share double, keys array<long>"
    ).alias("place")
    node_points = (
        points.select("size", assignment).select("size", "place.*").filter("share > 0")
    )

    def compute_extent(axis: int) -> Column:
        low = F.min(col("keys")[axis])
        high = F.max(col("keys")[axis])
        low_coord, high_coord = (
            shiftright(key, _TEXT_BITS + _ROW_BITS) for key in (low, high)
        )
        fields = lit(axis).alias("axis"), low.alias("low"), high.alias("high")
        return struct(low_coord - high_coord, *fields)

    widest_axes = node_points.groupBy("node").agg(
        array_min(array(*map(compute_extent, range(len(tree.lows))))).alias("extent"),
        (F.sum("size") * F.max("share")).alias("wanted"),
    )
    key_ranges = widest_axes.select(
        "node", "extent.axis", "extent.low", "extent.high", "wanted"
    )
    while True:
        narrowed = _narrow_key_ranges(node_points, key_ranges).toArrow()
        node, axis, low, high, target_bytes, bin_bytes = (
            column.to_numpy() for column in narrowed.columns
        )
        tree.axes[node], tree.cuts[node] = axis, np.where(
            2 * target_bytes > bin_bytes, high, low - 1
        )
        is_single_text = low >> _ROW_BITS == high >> _ROW_BITS
        max_error = np.where(
            is_single_text, max(tolerance_bytes, max_row_bytes / 2), tolerance_bytes
        )
        is_unresolved = (
            np.minimum(target_bytes, bin_bytes - target_bytes) > max_error
        ) & (low < high)
        if not is_unresolved.any():
            return
        key_ranges = points.sparkSession.createDataFrame(
            narrowed.filter(is_unresolved).drop_columns("size")
        )


def _narrow_key_ranges(node_points: DataFrame, key_ranges: DataFrame) -> DataFrame:
    """Narrow each key range to the histogram bin where the cumulative size reaches ``wanted``."""
    # Safe to broadcast: there are fewer key ranges than shards.
    rows = node_points.join(broadcast(key_ranges), "node").withColumn(
        "key", get("keys", "axis")
    )
    is_single_text = shiftright("low", _ROW_BITS) == shiftright("high", _ROW_BITS)
    n_bits = ceil(log2(col("high") - col("low") + 1)) - _BIN_BITS
    shift = greatest(n_bits, when(is_single_text, 0).otherwise(_ROW_BITS)).cast("int")
    bins = (
        rows.filter(col("key").between(col("low"), col("high")))
        .groupBy(
            "node",
            "axis",
            "wanted",
            call_function("shiftright", "key", shift).alias("bin"),
        )
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("size").alias("size"),
        )
    )
    preceding_bytes = F.sum("size").over(
        Window.partitionBy("node").orderBy("bin")
    ) - col("size")
    split_bins = bins.withColumn("wanted", col("wanted") - preceding_bytes)
    split_bins = split_bins.filter("0 < wanted AND wanted <= size")
    return split_bins.select("node", "axis", "low", "high", "wanted", "size")


def _assign_slots(rows: DataFrame, points: DataFrame) -> DataFrame:
    """Number each shard's rows in hash order, partitioning by hash range to sort in parallel."""
    n_bits = shuffle_partitions(rows.sparkSession).bit_length()
    hash_range = shiftright("row_hash", 64 - min(n_bits, _BIN_BITS)).alias("range")
    ranges = points.groupBy("shard", hash_range).count()
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("range")) - col(
        "count"
    )
    ranges = ranges.select("shard", "range", offset.alias("before"))
    rows = rows.select("*", hash_range)
    rows = lookup_join(rows, ranges, ["shard", "range"], spread=["row_hash"])
    row_number = F.row_number().over(
        Window.partitionBy("shard", "range").orderBy("row_hash", "values")
    )
    return rows.withColumn("slot", col("before") + row_number - 1)
