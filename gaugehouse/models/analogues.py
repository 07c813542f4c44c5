"""Climate analogues: approximate nearest neighbours among twelve-month temperature profiles.

The profiles are sorted along several randomly rotated and shifted Z-order curves (Liao, Lopez and
Leutenegger, 2001). Similar profiles tend to be close on some curve, so comparisons are limited to
the same or adjacent blocks of each curve. The block size is fixed regardless of profile density.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    avg,
    col,
    explode,
    floor,
    posexplode,
    size,
    when,
)

from gaugehouse.operators.history import TEMPERATURE
from gaugehouse.operators.ordering import top_per_key, with_global_row_number
from gaugehouse.scratch import checkpoint
from gaugehouse.session import shuffle_partitions

MONTHS_PER_YEAR = 12

# Curve coordinates are 16-bit, which covers 1024 degrees at this resolution.
_STEPS_PER_DEGREE = 64


def compute_yearly_profiles(daily_df: DataFrame) -> DataFrame:
    """Compute a ``profile`` of monthly mean temperatures for each location with all 12 months."""
    month = F.month("period_start")
    means = (
        avg(when(month == m, col(TEMPERATURE))) for m in range(1, MONTHS_PER_YEAR + 1)
    )
    profiles = daily_df.groupBy("location_id").agg(
        array_compact(array(*means)).alias("profile")
    )
    return profiles.filter(size("profile") == MONTHS_PER_YEAR)


def find_nearest_profiles(
    profiles: DataFrame,
    k: int = 5,
    n_curves: int = 8,
    block_size: int = 128,
    seed: int = 42,
) -> DataFrame:
    """Find each location's ``k`` approximate nearest neighbours and their exact distances.

    Increasing ``n_curves`` or ``block_size`` improves recall at the cost of runtime.
    """
    block_size = max(block_size, k)

    @arrow_udf("array<binary>")
    def compute_curve_keys(batch: pa.Array) -> pa.Array:
        return _compute_z_order_keys(_as_matrix(batch), n_curves, seed)

    keyed = profiles.select(
        "*", posexplode(compute_curve_keys("profile")).alias("curve", "key")
    )
    ordered = with_global_row_number(
        checkpoint(keyed), ["curve", "key", "location_id"], "position"
    )
    # Each group spans two blocks and overlaps the next, so neighbours are not lost at boundaries.
    block_id = floor(col("position") / block_size)
    groups = ordered.withColumn("group", explode(array(block_id, block_id + 1))).drop(
        "key", "position"
    )
    candidates = (
        groups.repartition(shuffle_partitions(profiles.sparkSession), "curve", "group")
        .groupBy("curve", "group")
        .applyInArrow(
            lambda group: _find_nearest_in_group(group, k),
            "location_id long, analogue_id long, profile_distance double",
        )
        .groupBy("location_id", "analogue_id")
        .agg(F.min("profile_distance").alias("profile_distance"))
    )
    nearest = top_per_key(
        candidates, ["location_id"], ["profile_distance", "analogue_id"], k, "rank_no"
    )
    return nearest.select("location_id", "rank_no", "analogue_id", "profile_distance")


def _as_matrix(profiles: pa.ListArray) -> np.ndarray:
    return profiles.flatten().to_numpy().reshape(-1, MONTHS_PER_YEAR)


def _compute_z_order_keys(profiles: np.ndarray, n_curves: int, seed: int) -> pa.Array:
    """Build one key per profile and curve by bit-interleaving the rotated, shifted coordinates."""
    rng = np.random.default_rng(seed)
    rotations = np.linalg.qr(
        rng.standard_normal((n_curves, MONTHS_PER_YEAR, MONTHS_PER_YEAR))
    )[0]
    shifts = rng.uniform(2**14, 3 * 2**14, (n_curves, MONTHS_PER_YEAR))
    transformed = (
        np.einsum("pm,cmn->pcn", profiles, rotations) * _STEPS_PER_DEGREE + shifts
    )
    coordinates = np.ascontiguousarray(np.clip(transformed, 0, 2**16 - 1), dtype=">u2")
    bits = np.unpackbits(coordinates[..., None].view(np.uint8), axis=-1)
    keys = np.packbits(
        bits.swapaxes(-1, -2).reshape(len(profiles), n_curves, -1), axis=-1
    )
    return pa.array(
        [[key.tobytes() for key in row] for row in keys], pa.list_(pa.binary())
    )


def _find_nearest_in_group(group: pa.Table, k: int) -> pa.Table:
    group = group.sort_by("location_id")
    ids = group["location_id"].to_numpy()
    profiles = _as_matrix(group["profile"].combine_chunks())
    sq_distances = sum(np.subtract.outer(month, month) ** 2 for month in profiles.T)
    np.fill_diagonal(sq_distances, -1)
    nearest = np.argsort(sq_distances, axis=1, kind="stable")[:, 1 : k + 1]
    return pa.table(
        {
            "location_id": np.repeat(ids, nearest.shape[1]),
            "analogue_id": ids[nearest].ravel(),
            "profile_distance": np.sqrt(
                np.take_along_axis(sq_distances, nearest, axis=1)
            ).ravel(),
        }
    )
