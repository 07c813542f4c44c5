"""Daily regional temperature series, adjusted for changes in which stations are reporting.

Each temperature is modelled as its region's level on that date plus a per-location offset, fitted
by alternating least squares. Each pass sets every level to the mean of temperature minus offset,
and then every offset to the mean of temperature minus level.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    date_from_unix_date,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from gaugehouse.operators.history import TEMPERATURE
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.regions import CELL_KEY, assign_region_cells
from gaugehouse.operators.series import to_matrix, join_series, pack_series
from gaugehouse.scratch import checkpoint

_REGION_KEYS = (*CELL_KEY, "n_blocks")
_BLOCK_KEYS = (*_REGION_KEYS, "block")
_SUMS_SCHEMA = (
    "cell_latitude int, cell_longitude int, n_blocks long, day int, n_locations long, "
    "plain double, adjusted double"
)


def compute_regional_series(
    days: DataFrame,
    locations: DataFrame,
    n_passes: int = 10,
    block_locations: int = 256,
) -> DataFrame:
    """Return raw and adjusted mean temperatures per five-degree cell and date, after ``n_passes``.

    A region's series are shuffled once, into blocks of about ``block_locations``. In each pass, a
    block receives the region's levels, computes its offsets and returns partial sums per date.
    """
    cells = assign_region_cells(locations)
    block_counts = cells.groupBy(*CELL_KEY).agg(
        ceil(count("*") / block_locations).alias("n_blocks")
    )
    assignments = lookup_join(cells, block_counts, CELL_KEY, spread=["location_id"])
    assignments = assignments.withColumn(
        "block", pmod(xxhash64("location_id"), "n_blocks")
    )
    blocks = checkpoint(
        join_series(assignments, pack_series(days, TEMPERATURE))
    ).groupBy(*_BLOCK_KEYS)

    levels = _compute_regional_means(
        blocks.applyInArrow(
            lambda block: _compute_block_sums(block, None), _SUMS_SCHEMA
        )
    )
    for _ in range(n_passes - 1):
        replicated_levels = levels.withColumn(
            "block", explode(sequence(lit(0), col("n_blocks") - 1))
        )
        levels = _compute_regional_means(
            blocks.cogroup(replicated_levels.groupBy(*_BLOCK_KEYS)).applyInArrow(
                _compute_block_sums, _SUMS_SCHEMA
            )
        )
    return levels.select(
        *CELL_KEY,
        date_from_unix_date("day").alias("period_start"),
        "n_locations",
        col("plain").alias("plain_temperature"),
        col("adjusted").alias("adjusted_temperature"),
    )


def _compute_regional_means(block_sums: DataFrame) -> DataFrame:
    n_locations = F.sum("n_locations")
    return block_sums.groupBy(*_REGION_KEYS, "day").agg(
        n_locations.alias("n_locations"),
        *((F.sum(name) / n_locations).alias(name) for name in ("plain", "adjusted")),
    )


def _compute_block_sums(block: pa.Table, levels: pa.Table) -> pa.Table:
    """Compute a block's sums per date, using offsets from ``levels`` (0 if there are no levels)."""
    date_index, temperatures = to_matrix(block)
    offsets = 0.0
    if levels:
        levels = levels.sort_by("day")
        aligned_levels = levels["adjusted"].to_numpy()[
            np.searchsorted(levels["day"].to_numpy(), date_index)
        ]
        offsets = np.nanmean(temperatures - aligned_levels, axis=1, keepdims=True)
    region_keys = block.select(_REGION_KEYS).take(np.zeros(len(date_index), int))
    return pa.table(
        {
            **dict(zip(_REGION_KEYS, region_keys.columns)),
            "day": date_index,
            "n_locations": (~np.isnan(temperatures)).sum(axis=0),
            "plain": np.nansum(temperatures, axis=0),
            "adjusted": np.nansum(temperatures - offsets, axis=0),
        }
    )
