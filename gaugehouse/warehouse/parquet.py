"""Parquet tables with atomic commits.

Spark cannot overwrite a path while reading it, and a plain append exposes partial writes to
readers. Each change is therefore written to a new directory, and a versioned manifest then lists
the table's paths. Data files are never modified or deleted, so running queries keep their snapshot.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, input_file_name
from pyspark.sql.types import StructType

from gaugehouse.operators.joins import Lookup
from gaugehouse.sources.files import StoragePath, escape_glob
from gaugehouse.warehouse.table import Batch, conform_to_schema, storage_errors

_PARTITION_COLUMN = "stored_part"


@dataclass
class Manifest:
    """A table snapshot: its data paths, the last committed batch per stream, and its max ids."""

    version: int = 0
    paths: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    highest: dict[str, int] = field(default_factory=dict)

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self.batches.get(batch.stream, -1)


class Partitioning(NamedTuple):
    """A table's partition spec.

    ``number`` is a SQL expression that derives an integer partition value from ``column``, and
    ``order`` is the sort order within each partition.
    """

    column: str
    number: str
    order: Sequence[str]

    @classmethod
    def by_month(cls, *sort_columns: str) -> Partitioning:
        month_expr = "zeroifnull(100 * year(period_start) + month(period_start))"
        return cls("period_start", month_expr, ("period_start", *sort_columns))

    @classmethod
    def by_hash(cls, column: str, n_buckets: int, *sort_columns: str) -> Partitioning:
        return cls(column, f"pmod(xxhash64({column}), {n_buckets})", sort_columns)


class _WriteStats(NamedTuple):
    paths: list[str]
    n_rows: int
    highest: dict[str, int]


class ParquetTable:
    """A `Table` in a directory. The manifest tracks the max ``id_column`` value to avoid a scan.

    With a ``partitioning``, every write is partitioned by Spark and the manifest lists each
    partition's directory, so partitions can be pruned without listing or opening their files.
    """

    def __init__(
        self,
        folder: StoragePath,
        schema: StructType,
        id_column: str | None = None,
        partitioning: Partitioning | None = None,
    ) -> None:
        self.folder = folder
        self.schema = schema
        self.partitioning = partitioning
        self._id_columns = [id_column] if id_column else []
        self._manifests = folder / "manifests"
        self._version = 0

    def __str__(self) -> str:
        return str(self.folder)

    def manifest(self) -> Manifest:
        """Return the current manifest. Version 0 means that the table does not exist yet."""
        with storage_errors(f"read {self}"):
            if not self._file_of(self._version).exists():
                names = self._manifests.names("*.json")
                self._version = max(
                    (int(name.removesuffix(".json")) for name in names), default=0
                )
            while self._file_of(self._version + 1).exists():
                self._version += 1
            if self._version == 0:
                return Manifest()
            return Manifest(**json.loads(self._file_of(self._version).read_text()))

    def _file_of(self, version: int) -> StoragePath:
        return self._manifests / f"{version}.json"

    def create(self) -> None:
        if self.manifest().version == 0:
            self.commit(Manifest(version=1))

    def adopt(self, file_urls: Sequence[str]) -> None:
        """Create the table from existing Parquet files, which are neither copied nor changed."""
        self.commit(
            Manifest(version=1, paths=sorted(map(_url_to_qualified_path, file_urls)))
        )

    def commit(self, manifest: Manifest) -> None:
        """Publish a manifest. Fails if another writer has already committed that version."""
        with storage_errors(f"write {self}"):
            self._manifests.publish(
                f"{manifest.version}.json", json.dumps(asdict(manifest))
            )

    def read(self, like: DataFrame | None = None) -> DataFrame:
        if like is not None and self.partitioning:
            partitions_df = like.agg(collect_set(expr(self.partitioning.number)))
            return self.read_parts(partitions_df.first()[0])
        with storage_errors(f"read {self}"):
            return self._read(self.manifest().paths)

    def read_parts(self, partitions: Iterable[int]) -> DataFrame:
        """Read the given partitions, plus any unpartitioned files registered through `adopt`."""
        with storage_errors(f"read {self}"):
            return self._read(
                _filter_paths_by_partition(self.manifest().paths, partitions)
            )

    def highest(self, column: str) -> int:
        manifest = self.manifest()
        if column in manifest.highest or not manifest.paths:
            return manifest.highest.get(column, 0)
        with storage_errors(f"read {self}"):
            return self._read(manifest.paths).agg(F.max(column)).first()[0] or 0

    def append(self, df: DataFrame, batch: Batch | None = None) -> int:
        return self._change(df, batch, keep_stored=True)

    def replace(self, df: DataFrame) -> int:
        return self._change(df, None, keep_stored=False)

    def replace_matching(self, df: DataFrame, column: str) -> int:
        """Replace the rows that match ``df`` on ``column``, rewriting only the affected files.

        If the table is partitioned on ``column``, only the partitions in ``df`` are scanned.
        """
        manifest = self.manifest()
        with storage_errors(f"write {self}"):
            stats, candidate_paths = self._write(df), manifest.paths
            if self.partitioning and self.partitioning.column == column:
                candidate_paths = _filter_paths_by_partition(
                    manifest.paths, map(_parse_partition, stats.paths)
                )
            if stats.n_rows:
                retained_paths = sorted(set(manifest.paths).difference(candidate_paths))
                retained_paths += self._without(candidate_paths, stats.paths, column)
                self._advance(manifest, retained_paths, stats)
        return stats.n_rows

    def merge_writes(self, max_paths: int) -> None:
        """Compact each partition that is fragmented across more than ``max_paths`` paths."""
        manifest = self.manifest()
        path_counts = Counter(map(_parse_partition, manifest.paths))
        fragmented_paths = {
            path
            for path in manifest.paths
            if path_counts[_parse_partition(path)] > max_paths
        }
        if fragmented_paths:
            with storage_errors(f"write {self}"):
                stats = self._write(self._read(fragmented_paths))
            self._advance(
                manifest, sorted(set(manifest.paths) - fragmented_paths), stats
            )

    def _change(self, df: DataFrame, batch: Batch | None, keep_stored: bool) -> int:
        manifest = self.manifest()
        if manifest.holds(batch):
            return 0
        with storage_errors(f"write {self}"):
            stats = self._write(df)
        if stats.n_rows:
            self._advance(manifest, manifest.paths if keep_stored else [], stats, batch)
        return stats.n_rows

    def _advance(
        self,
        manifest: Manifest,
        retained_paths: list[str],
        stats: _WriteStats,
        batch: Batch | None = None,
    ) -> None:
        max_ids = {
            column: max(value, manifest.highest.get(column, value))
            for column, value in stats.highest.items()
            if column in manifest.highest or not retained_paths
        }
        batches = manifest.batches | dict([batch] if batch else [])
        self.commit(
            Manifest(
                manifest.version + 1, retained_paths + stats.paths, batches, max_ids
            )
        )

    def _without(
        self, stored_paths: list[str], new_paths: list[str], column: str
    ) -> list[str]:
        """Return paths containing only the stored rows that match no new row on ``column``.

        Files with a match are rewritten without the matching rows (copy-on-write).
        """
        if not stored_paths:
            return []
        new_keys = Lookup(self._read(new_paths).select(column).distinct(), [column])
        files_df = (
            self._read(stored_paths)
            .select(column, input_file_name().alias("file"))
            .distinct()
        )
        files_df = (
            new_keys.attach(files_df, "semi", spread=["file"]).select("file").distinct()
        )
        # Safe to collect: one name per file, a subset of the listing Spark holds for the scan.
        affected_files = {
            _url_to_qualified_path(row.file) for row in files_df.collect()
        }
        if not affected_files:
            return stored_paths
        affected_dirs = set(map(posixpath.dirname, affected_files)).intersection(
            stored_paths
        )
        sibling_files = map(
            _url_to_qualified_path, self._read(affected_dirs).inputFiles()
        )
        unmatched_df = new_keys.attach(
            self._read(affected_files), "anti", spread=self.schema.names
        )
        return (
            sorted({*stored_paths, *sibling_files} - affected_dirs - affected_files)
            + self._write(unmatched_df).paths
        )

    def _write(self, df: DataFrame) -> _WriteStats:
        output_dir = self.folder / "data" / uuid.uuid4().hex
        observation = Observation()
        metric_exprs = [
            count("*").alias("n_rows"),
            *(F.max(c).alias(c) for c in self._id_columns),
        ]
        df = conform_to_schema(df, self.schema)
        partition_by = []
        if self.partitioning:
            df = df.withColumn(_PARTITION_COLUMN, expr(self.partitioning.number))
            partition_by = [_PARTITION_COLUMN]
            df = df.sortWithinPartitions(_PARTITION_COLUMN, *self.partitioning.order)
            metric_exprs.append(collect_set(_PARTITION_COLUMN).alias(_PARTITION_COLUMN))
        df.observe(observation, *metric_exprs).write.parquet(
            str(output_dir), partitionBy=partition_by
        )
        metrics = observation.get
        root = output_dir.qualified
        n_rows = metrics.pop("n_rows")
        paths = (
            [
                f"{root}/{_PARTITION_COLUMN}={partition}"
                for partition in sorted(metrics.pop(_PARTITION_COLUMN))
            ]
            if partition_by
            else [root]
        )
        return _WriteStats(paths if n_rows else [], n_rows, metrics)

    def _read(self, paths: Iterable[str]) -> DataFrame:
        return self.folder.spark.read.schema(self.schema).parquet(
            *map(escape_glob, paths)
        )


def _parse_partition(path: str) -> int | None:
    match = re.search(rf"/{_PARTITION_COLUMN}=(-?\d+)(/[^/]+)?$", path)
    return int(match[1]) if match else None


def _filter_paths_by_partition(
    paths: Iterable[str], partitions: Iterable[int | None]
) -> list[str]:
    selected_partitions = {None, *partitions}
    return [path for path in paths if _parse_partition(path) in selected_partitions]


def _url_to_qualified_path(file_url: str) -> str:
    """Normalise a file URL reported by Spark to the format of `StoragePath.qualified`."""
    return unquote(file_url).replace("file:///", "file:/", 1)
