"""Deterministic sampling based on a hash of the seed, source file and line number."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, least, lit, md5

from gaugehouse.operators.ordering import top_per_key
from gaugehouse.operators.readings import FILE_ORDER, STATION_KEY

SEED = 42
FRACTION = 0.1


def draw(seed: int) -> Column:
    """Return a row's sampling hash, the hex MD5 of ``seed:source_file:line_no``."""
    return md5(concat_ws(":", lit(seed), *FILE_ORDER))


def seeded_sample(
    rows: DataFrame, fraction: float = FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample each row with probability ``fraction``.

    For the same seed, a smaller sample is a subset of a larger one.
    """
    if fraction < 0:
        raise ValueError(f"The fraction must not be negative, but is {fraction}")
    hash_threshold = math.ceil(min(fraction, 1) * 16**8)
    return (
        rows
        if hash_threshold == 16**8
        else rows.filter(draw(seed) < f"{hash_threshold:08x}")
    )


def stratified_sample(
    readings: DataFrame, n_per_station: int = 100, seed: int = SEED
) -> DataFrame:
    """Sample up to ``n_per_station`` readings per station, with inverse probability weights."""
    columns = [*FILE_ORDER, "observed_at", "temperature", "precipitation"]
    hashed = readings.select(STATION_KEY, *columns, draw(seed).alias("ticket"))
    sampled = top_per_key(
        hashed, [STATION_KEY], ["ticket", *FILE_ORDER], n_per_station, "draw_no"
    )
    weight = col("count") / least("count", lit(n_per_station))
    return sampled.join(readings.groupBy(STATION_KEY).count(), STATION_KEY).select(
        STATION_KEY, "draw_no", *columns, weight.alias("sample_weight")
    )
