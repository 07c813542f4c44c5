"""Restore a landing folder from the archive's file and line tables."""

from __future__ import annotations

import os
import posixpath
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
)

from gaugehouse.operators.joins import lookup_join
from gaugehouse.session import shuffle_partitions
from gaugehouse.sources.files import StoragePath, resolve_arrow_file_system

CHUNK_LINES = 4096


def restore_files(
    files: DataFrame,
    lines: DataFrame,
    folder: StoragePath,
    in_place: bool | None = None,
) -> None:
    """Rebuild each ``file_path`` in ``files`` under ``folder`` from its ``lines``.

    ``lines`` has ``file_path``, ``line_no`` and ``line_text``. Files are assembled in chunks of
    bounded size. On a mounted file system each chunk is written ``in_place`` at its own offset, so
    tasks can write a large file in parallel. HDFS and object stores allow one writer per file, so
    chunks are written sequentially. In both modes, task retries are idempotent.
    """
    address = folder.qualified
    if in_place is None:
        in_place = address.startswith("file:")
    folder.make_folder()
    write = _write_in_place if in_place else _write_sequentially
    partition_cols = ["file_path", "chunk"] if in_place else ["file_path"]
    chunks = _build_chunks(files, lines).repartition(
        shuffle_partitions(folder.spark), *partition_cols
    )

    def write_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write(address, (chunk for batch in batches for chunk in batch.to_pylist()))
        yield from ()

    sorted_chunks = chunks.sortWithinPartitions("file_path", "chunk")
    sorted_chunks.mapInArrow(write_chunks, "done boolean").write.format("noop").mode(
        "append"
    ).save()


def _build_chunks(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each chunk's ``content`` and byte ``offset``; an empty file gets one empty chunk."""
    keys = ["file_path", "chunk"]
    matched_lines = lookup_join(
        lines, files.select("file_path"), keys[:1], "semi", spread=["line_no"]
    )
    grouped = matched_lines.withColumns(
        {
            "chunk": floor(col("line_no") / CHUNK_LINES),
            "line": concat("line_text", lit("\n")),
        }
    ).groupBy(*keys)
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))
    contents = grouped.agg(array_join(sorted_lines["line"], "").alias("content"))
    cumulative_bytes = F.sum("n_bytes").over(
        Window.partitionBy("file_path").orderBy("chunk")
    )
    offsets = grouped.agg(F.sum(octet_length("line")).alias("n_bytes")).select(
        *keys, (cumulative_bytes - col("n_bytes")).alias("offset")
    )
    file_offsets = files.select("file_path").join(offsets, "file_path", "left")
    chunks = file_offsets.join(contents.hint("merge"), keys, "left").fillna(
        {"offset": 0, "content": ""}
    )
    return chunks.withColumn("content", col("content").cast("binary"))


def _write_in_place(address: str, chunks: Iterator[dict[str, Any]]) -> None:
    _, root = resolve_arrow_file_system(address)
    if not os.path.isdir(root):
        raise FileNotFoundError(f"{root} is not on a mount that all executors share")
    for chunk in chunks:
        path = _resolve_path(root, chunk["file_path"])
        os.makedirs(posixpath.dirname(path), exist_ok=True)
        with open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb") as file:
            file.seek(chunk["offset"])
            file.write(chunk["content"])


def _write_sequentially(address: str, chunks: Iterator[dict[str, Any]]) -> None:
    file_system, root = resolve_arrow_file_system(address)
    for file_path, file_chunks in groupby(chunks, itemgetter("file_path")):
        path = _resolve_path(root, file_path)
        file_system.create_dir(posixpath.dirname(path))
        with file_system.open_output_stream(path, compression=None) as file:
            for chunk in file_chunks:
                file.write(chunk["content"])


def _resolve_path(root: str, file_path: str) -> str:
    if file_path.startswith("/") or ".." in file_path.split("/"):
        raise ValueError(f"{file_path!r} would lie outside the landing folder")
    return posixpath.join(root, file_path)
