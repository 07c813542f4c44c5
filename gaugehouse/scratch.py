"""Materialise intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from gaugehouse.sources.files import StoragePath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory configured by ``spark.checkpoint.dir``.

    It is optional only in local mode, which falls back to a temporary folder deleted on exit.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="gaugehouse-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> StoragePath:
    """Create a uniquely named subfolder of the shared folder."""
    folder = (
        StoragePath(spark, get_shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[StoragePath]:
    """Yield a new scratch folder and delete it when the context exits."""
    folder = create_scratch_folder(spark, prefix)
    try:
        yield folder
    finally:
        folder.file_system.delete(folder.hadoop_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate their lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame, folder: StoragePath) -> DataFrame:
    """Write ``rows`` to a new folder as Parquet and read them back.

    Unlike a checkpoint, the output is compressed and supports column pruning.
    """
    rows.write.parquet(str(folder), compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.pattern)


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return checkpoint(observed_df), observation.get
