"""Shared streaming utilities: ``availableNow`` runners and tables with idempotent batch writes.

Every job has ``run``, which processes the available data and then stops, and ``read``, which
returns the current state of its table. ``take`` processes a single micro-batch.

No job uses a watermark, because late observations must never be dropped. A job that depends on a
table's pre-batch state writes that table last. A batch that is replayed after a crash then either
finds its inputs unchanged or has nothing left to write.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, unix_date
from pyspark.sql.types import StructType

from gaugehouse.operators.joins import Lookup
from gaugehouse.operators.ordering import last_per_key
from gaugehouse.scratch import checkpoint
from gaugehouse.sources.files import NO_FILE_AGE_LIMIT_OPTIONS, StoragePath
from gaugehouse.warehouse.parquet import ParquetTable, Partitioning
from gaugehouse.warehouse.table import Batch

BatchHandler = Callable[[DataFrame, Batch], None]

COMPACT_EVERY = 32


def read_inbox_stream(inbox: StoragePath, schema: StructType) -> DataFrame:
    """Read the Parquet files that arrive in ``inbox`` as a stream."""
    return (
        inbox.spark.readStream.schema(schema)
        .options(**NO_FILE_AGE_LIMIT_OPTIONS)
        .parquet(inbox.pattern)
    )


def run_batches(stream: DataFrame, folder: StoragePath, handler: BatchHandler) -> None:
    """Process all available rows with ``handler``, then stop. The checkpoint is kept in ``folder``."""
    _run_stream(stream, folder, handler, "append")


def run_updates(
    aggregate: DataFrame, folder: StoragePath, handler: BatchHandler
) -> None:
    """Like `run_batches`, for a streaming aggregation; each batch contains the updated groups."""
    # Evaluating a batch commits its state, so it must happen exactly once, even on a replay.
    _run_stream(
        aggregate,
        folder,
        lambda updates, batch: handler(checkpoint(updates), batch),
        "update",
    )


def _run_stream(
    stream: DataFrame, folder: StoragePath, handler: BatchHandler, output_mode: str
) -> None:
    def process_batch(rows: DataFrame, batch_id: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(rows, Batch(query_id, batch_id))

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    writer = writer.option("checkpointLocation", str(folder / "progress"))
    writer.trigger(availableNow=True).start().awaitTermination()


def open_append_only_table(folder: StoragePath, columns: str) -> ParquetTable:
    """Open a table for immutable rows, using the DDL string ``columns`` as its schema."""
    return ParquetTable(folder, StructType.fromDDL(columns))


class MonthPartitionedLog(ParquetTable):
    """An append-only table, partitioned by month of ``period_start`` and compacted periodically."""

    def __init__(self, folder: StoragePath, columns: str, *sort_columns: str) -> None:
        super().__init__(
            folder,
            StructType.fromDDL(columns),
            None,
            Partitioning.by_month(*sort_columns),
        )

    def append(self, rows: DataFrame, batch: Batch | None = None) -> int:
        n_rows = super().append(rows, batch)
        self.merge_writes(COMPACT_EVERY)
        return n_rows


class AffectedKeys:
    """The distinct keys in a batch, used to read only the matching rows of a stored table.

    If ``period_start`` is one of the keys, other month partitions are pruned and the date filter
    is pushed down to the scan.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._keys = rows.select(*keys).distinct()

    def of(self, table: ParquetTable) -> DataFrame:
        """Return the rows of ``table`` that match one of the keys."""
        keys = self._keys.columns
        if not table.manifest().paths:
            return table.read().filter(lit(False))
        if "period_start" in keys:
            # Both sets are safe to collect: they hold at most one entry per calendar day.
            key_lookup = Lookup(
                self._keys,
                keys,
                days=collect_set(unix_date("period_start")),
                months=collect_set(expr(Partitioning.by_month().number)),
            )
            date_exprs = [
                "null",
                *(f"date_from_unix_date({day})" for day in key_lookup.figures["days"]),
            ]
            stored = table.read_parts(key_lookup.figures["months"])
            stored = stored.filter(f"period_start IN ({', '.join(date_exprs)})")
        else:
            key_lookup, stored = Lookup(self._keys, keys), table.read()
        return key_lookup.attach(stored, "semi", spread=stored.columns)


class MergeOnReadTable:
    """A table with one row per key, stored as a log to which each batch appends its changed rows.

    Reads return the latest row for each key. The log is compacted every `COMPACT_EVERY` versions.
    """

    def __init__(self, folder: StoragePath, columns: str, keys: Sequence[str]) -> None:
        schema = StructType.fromDDL(f"{columns}, is_removed boolean, version long")
        partitioning = Partitioning.by_month(*keys) if "period_start" in keys else None
        self._log = ParquetTable(folder, schema, None, partitioning)
        self._keys = keys

    @property
    def version(self) -> int:
        return self._log.manifest().version

    def read(self, affected_keys: AffectedKeys | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to ``affected_keys``."""
        changes = (
            self._log.read() if affected_keys is None else affected_keys.of(self._log)
        )
        latest = last_per_key(changes, self._keys, ["version"]).select(
            self._log.schema.names
        )
        return latest.filter(~col("is_removed").eqNullSafe(True)).drop(
            "is_removed", "version"
        )

    def upsert(self, rows: DataFrame, batch: Batch) -> None:
        """Upsert rows by key. A row with a true ``is_removed`` is a tombstone that deletes its key."""
        version = self.version + 1
        version_column = {"version": lit(version)}
        changes = rows.withColumns(version_column).sortWithinPartitions(*self._keys)
        if self._log.append(changes, batch) and version % COMPACT_EVERY == 0:
            self._log.replace(
                self.read().withColumns(version_column).orderBy(*self._keys)
            )
