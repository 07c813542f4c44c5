"""SparkSession configuration for the CLI.

These settings only tune performance; every job also runs in an externally created session.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing costs far more than opening a file, so small inputs also benefit from parallelism.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loads and micro-batches repeat hundreds of small query plans, so cache their generated code
    # and minimise the overhead of explain output and debug context.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.dataFrameQueryContext.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Late data is never dropped, so streaming state is never evicted and should be kept on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("gaugehouse")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily list and read more files per task, without overriding explicit session settings.

    By default, Spark uses one listing task per input path and one scan task per 32 files.
    """
    open_cost_key = "spark.sql.files.openCostInBytes"
    parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    defaults = {
        open_cost_key: SETTINGS[open_cost_key],
        parallelism_key: spark.sparkContext.defaultParallelism,
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
