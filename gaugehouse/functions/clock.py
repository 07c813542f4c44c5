"""Wall-clock arithmetic on ``timestamp_ntz``, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, pmod

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return lit(dt.isoformat()).cast("timestamp_ntz")


def get_load_timestamp(loaded_at: datetime | None = None) -> Column:
    """Return the load timestamp: ``loaded_at`` if given, otherwise the current UTC time."""
    return timestamp_ntz_literal(
        loaded_at or datetime.now(timezone.utc).replace(tzinfo=None)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("long")


def add_seconds(time: Column, seconds: Column | int) -> Column:
    """Add a number of seconds to ``time``."""
    return time + expr("INTERVAL 1 SECOND") * seconds


def epoch_seconds(time: Column) -> Column:
    """Return whole seconds since 1970-01-01, without time zone conversion."""
    return seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), time)


def get_time_bucket(time: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``time``."""
    return floor(epoch_seconds(time) / bucket_seconds)


def hour_start(time: Column) -> Column:
    """Truncate a whole-second timestamp to the hour."""
    return add_seconds(time, -pmod(epoch_seconds(time), lit(SECONDS_PER_HOUR)))
