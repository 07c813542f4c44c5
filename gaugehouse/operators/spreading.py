"""Repartitioning that scales the partition count with input size to keep rows per task stable.

Spark runs partial aggregation in the scan task. When grouping keys are nearly unique, this saves
nothing and holds a whole uncompressed file split in memory. AQE also coalesces shuffle partitions
by their compressed size. Repartitioning with an explicit partition count avoids both.
"""

from __future__ import annotations

import math
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame

from gaugehouse.session import shuffle_partitions
from gaugehouse.sources.files import StoragePath

TASK_BYTES_SETTING = "spark.gaugehouse.storedBytesPerTask"
# Parquet can compress a reading to five bytes, so this may be a few hundred thousand rows.
DEFAULT_TASK_BYTES = 2**20

_MAX_SAMPLED_FILES = 256
# Above this limit, tracking shuffle blocks costs more than letting tasks spill.
_MAX_PARTITIONS = 10_000


def estimate_partition_count(df: DataFrame, growth: float = 1) -> int:
    """Estimate the partition count for ``df`` from its input file size multiplied by ``growth``.

    Falls back to the session's shuffle partition count if there are no input files.
    """
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    default_partitions = shuffle_partitions(spark)
    if not files:
        return default_partitions
    sampled_files = files[:: math.ceil(len(files) / _MAX_SAMPLED_FILES)]
    n_bytes = (
        growth
        * len(files)
        * fmean(StoragePath(spark, unquote(url)).size() for url in sampled_files)
    )
    target_partitions = math.ceil(
        n_bytes / int(spark.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
    )
    min_partitions = min(default_partitions, spark.sparkContext.defaultParallelism)
    return max(
        min_partitions, min(target_partitions, max(default_partitions, _MAX_PARTITIONS))
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys``, using `estimate_partition_count` for the partition count.

    Subsequent groupings that include ``keys`` need no further shuffle.
    """
    return df.repartition(estimate_partition_count(df), *keys)
