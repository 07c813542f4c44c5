"""Discover export files in the landing folder and read their lines."""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    replace,
    sequence,
    substring_index,
    url_decode,
    when,
)

from gaugehouse.scratch import checkpoint_with_metrics
from gaugehouse.session import shuffle_partitions
from gaugehouse.sources.files import (
    NO_FILE_AGE_LIMIT_OPTIONS,
    StoragePath,
    resolve_arrow_file_system,
)

EXPORT_SUFFIX = ".csv"

# Recursive lookup disables partition discovery, which a subfolder named ``a=b`` would trigger.
_TEXT_OPTIONS = {
    "lineSep": "\n",
    "pathGlobFilter": f"*{EXPORT_SUFFIX}",
    "recursiveFileLookup": "true",
}
_BLOCK_BYTES = 32 * 2**20
_ENTRY_SCHEMA = (
    "file_path string, landed_at timestamp_ntz, size long, is_folder boolean"
)


def is_export(file_path: Column) -> Column:
    """Return whether a path relative to the landing folder is an export: a top-level ``.csv``."""
    return file_path.endswith(EXPORT_SUFFIX) & ~file_path.contains("/")


def is_hidden(name: Column) -> Column:
    """Return whether an export is read by `read_listed_lines` instead of Spark's text reader.

    Spark's file sources skip most names that start with ``_`` or ``.``, and fail on a colon.
    """
    return name.startswith("_") | name.startswith(".") | name.contains(":")


@dataclass(frozen=True)
class Listing:
    """The ``source_file`` and ``size`` of a folder's exports, including empty and hidden files."""

    folder: StoragePath
    files: DataFrame
    n_files: int
    n_hidden: int

    @classmethod
    def of(cls, folder: StoragePath) -> Listing:
        entries = _list_level(folder, _create_root_entry(folder))
        files = entries.filter(is_export(col("file_path")) & ~col("is_folder"))
        files, counts = checkpoint_with_metrics(
            files.select(col("file_path").alias("source_file"), "size"),
            n_files=count("*"),
            n_hidden=count_if(is_hidden(col("source_file"))),
        )
        return cls(folder, files, **counts)

    @property
    def hidden(self) -> DataFrame:
        """The rare exports whose names Spark's file sources skip or reject."""
        return self.files.filter(is_hidden(col("source_file")))

    def lines(self) -> DataFrame:
        """Return the ``source_file``, ``block`` and ``text`` of every line in the exports.

        Large files are split into blocks identified by byte offset. A block's lines are
        contiguous and ordered within a single partition.
        """
        text_df = self.folder.spark.read.options(**_TEXT_OPTIONS).text(
            self.folder.pattern
        )
        lines = _select_export_lines(text_df, self.folder)
        return (
            lines.union(read_listed_lines(self.folder, self.hidden))
            if self.n_hidden
            else lines
        )


def list_folder(folder: StoragePath) -> DataFrame:
    """Recursively list each file's ``file_path`` and ``landed_at`` (modification time in UTC).

    The tree is traversed breadth-first, with each level's folders distributed across tasks. Spark's
    built-in listing would omit empty and hidden files.
    """
    folders = _create_root_entry(folder)
    level_dfs = []
    while True:
        entries, counts = checkpoint_with_metrics(
            _list_level(folder, folders), n_folders=count_if("is_folder")
        )
        level_dfs.append(
            entries.filter(~col("is_folder")).select("file_path", "landed_at")
        )
        if not counts["n_folders"]:
            return reduce(DataFrame.union, level_dfs)
        n_partitions = min(counts["n_folders"], shuffle_partitions(folder.spark))
        folders = (
            entries.filter("is_folder").select("file_path").repartition(n_partitions)
        )


def _create_root_entry(folder: StoragePath) -> DataFrame:
    return folder.spark.range(1, numPartitions=1).select(lit("").alias("file_path"))


def _list_level(root_folder: StoragePath, folders: DataFrame) -> DataFrame:
    """List the direct children of ``folders``, with ``file_path`` relative to ``root_folder``."""
    root_uri = root_folder.qualified

    def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_arrow_file_system(root_uri)
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            selector = pyarrow.fs.FileSelector(f"{root}/{path}", allow_not_found=True)
            entries = file_system.get_file_info(selector)
            entries = [
                e
                for e in entries
                if e.is_file or e.type == pyarrow.fs.FileType.Directory
            ]
            columns = {
                "file_path": (
                    [e.path.removeprefix(f"{root}/") for e in entries],
                    pa.string(),
                ),
                "landed_at": (
                    [(e.mtime_ns or 0) // 1000 for e in entries],
                    pa.timestamp("us"),
                ),
                "size": ([e.size for e in entries], pa.int64()),
                "is_folder": ([not e.is_file for e in entries], pa.bool_()),
            }
            yield pa.record_batch(
                {name: pa.array(*args) for name, args in columns.items()}
            )

    return folders.mapInArrow(list_entries, _ENTRY_SCHEMA)


def stream_lines(
    folder: StoragePath, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of all non-hidden exports. Each micro-batch contains whole files."""
    reader = folder.spark.readStream.options(
        **_TEXT_OPTIONS, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _select_export_lines(reader.text(folder.pattern), folder)


def _select_export_lines(text_df: DataFrame, folder: StoragePath) -> DataFrame:
    path = col("_metadata.file_path")
    name = col("_metadata.file_name")
    depth = (folder / "file").qualified.count("/")
    is_top_level = substring_index(path, "/", depth + 1) == path
    # The name is percent-encoded, but a plus sign is literal and must not decode to a space.
    decoded_name = url_decode(replace(name, lit("+"), lit("%2B")))
    return text_df.filter(is_top_level & ~is_hidden(name)).select(
        when(name.contains("%"), decoded_name).otherwise(name).alias("source_file"),
        col("_metadata.file_block_start").alias("block"),
        _strip_carriage_return(col("value")).alias("text"),
    )


def _strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def read_listed_lines(
    folder: StoragePath, files: DataFrame, block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Read the lines of ``files`` from a `Listing` in blocks with Arrow, regardless of name."""
    root_uri = folder.qualified

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = resolve_arrow_file_system(root_uri)
        for name, offset in (row for batch in batches for row in zip(*batch.columns)):
            with file_system.open_input_file(f"{root}/{name}") as file:
                lines = _read_block_lines(file, offset.as_py(), block_bytes)
            columns = [
                pa.repeat(name, len(lines)),
                pa.repeat(offset, len(lines)),
                lines,
            ]
            yield pa.record_batch(columns, names=["source_file", "block", "value"])

    offsets = sequence(lit(0), col("size") - 1, lit(block_bytes))
    blocks = files.filter("size > 0").select(
        "source_file", explode(offsets).alias("block")
    )
    text = _strip_carriage_return(col("value").cast("string"))
    return (
        blocks.repartition(shuffle_partitions(folder.spark))
        .mapInArrow(read_blocks, "source_file string, block long, value binary")
        .select("source_file", "block", text.alias("text"))
    )


def _read_block_lines(file: pa.NativeFile, start: int, n_bytes: int) -> pa.Array:
    reader = io.BufferedReader(file)
    reader.seek(max(start - 1, 0))
    data = reader.read(start + n_bytes - 1 - reader.tell()) + reader.readline()
    # Bytes before the first newline belong to the previous block.
    data = data if start else b"\n" + data.removeprefix(codecs.BOM_UTF8)
    return pc.split_pattern(pa.array([data.removesuffix(b"\n")]), "\n").flatten()[1:]
