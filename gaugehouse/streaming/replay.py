"""Replay an archived table through a streaming job in arrival order, e.g. for a backfill."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugehouse.functions.clock import epoch_seconds
from gaugehouse.sources.files import StoragePath
from gaugehouse.streaming.store import read_inbox_stream

DEFAULT_DELIVERY_COUNT = 3
# Cap the file size: one task reads a whole Parquet row group, which can hold millions of narrow rows.
_ROWS_PER_FILE = 200_000


def split_into_deliveries(
    rows: DataFrame, arrival_column: str, n: int = DEFAULT_DELIVERY_COUNT
) -> Iterator[DataFrame]:
    """Split rows by arrival time into ``n`` similarly sized parts, keeping equal times together."""
    arrival_seconds = epoch_seconds(col(arrival_column))
    probabilities = [i / n for i in range(1, n)]
    boundaries = rows.select(arrival_seconds.alias("second")).approxQuantile(
        "second", probabilities, 0.01
    )
    for lower, upper in pairwise([float("-inf"), *boundaries, float("inf")]):
        yield rows.filter((arrival_seconds > lower) & (arrival_seconds <= upper))


def replay(
    rows: DataFrame,
    arrival_column: str,
    inbox: StoragePath,
    run_job: Callable[[DataFrame], None],
    n: int = DEFAULT_DELIVERY_COUNT,
) -> None:
    """Simulate scheduled runs: append each delivery to ``inbox`` and run the job on its stream."""
    for delivery in split_into_deliveries(rows, arrival_column, n):
        delivery.write.option("maxRecordsPerFile", _ROWS_PER_FILE).mode(
            "append"
        ).parquet(str(inbox))
        run_job(read_inbox_stream(inbox, rows.schema))
