"""Parse text rows into readings.

A *station row* is a location row with both coordinates; its *station* is identified across files
by ``raw_location_hash``. A *reading* is an observation row with a timestamp and a matching station
row. The same transformations apply to newly parsed exports, the archive tables and streams.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    struct,
    to_date,
)

from gaugehouse.functions.formatting import coordinate_hash
from gaugehouse.functions.parsing import (
    EXACT_INTEGER_LIMIT,
    prevent_filter_pushdown,
    null_if_empty,
    parse_number,
    parse_time,
    parse_whole_number,
)
from gaugehouse.operators.joins import Lookup
from gaugehouse.operators.ordering import first_per_key, last_per_key
from gaugehouse.operators.spreading import repartition_by_keys

STATION_KEY = "raw_location_hash"
STATION_ATTRIBUTES = ("elevation", "timezone", "timezone_abbreviation")
LOCAL_KEY = ("source_file", "local_id")
FILE_ORDER = ("source_file", "line_no")
DELIVERY_ORDER = ("received_at", *FILE_ORDER)

# Replaces null ids in join keys. It cannot collide, as no parseable id is this large.
_NULL_ID_SENTINEL = EXACT_INTEGER_LIMIT
_JOIN_KEYS = ["source_file", "match_id"]


def parse_locations(location_rows: DataFrame) -> DataFrame:
    """Parse location rows, add the coordinate hash and rename the file's id to ``local_id``."""
    renamed = location_rows.withColumnRenamed("location_id", "local_id")
    parsed = renamed.withColumns(_location_parse_exprs())
    return parsed.withColumn(STATION_KEY, prevent_filter_pushdown(coordinate_hash()))


@cache
def _location_parse_exprs() -> dict[str, Column]:
    return {
        "local_id": parse_whole_number(col("local_id")),
        "latitude": parse_number(col("latitude")),
        "longitude": parse_number(col("longitude")),
        "elevation": parse_number(col("elevation")),
        "utc_offset_seconds": parse_whole_number(col("utc_offset_seconds")),
        "timezone": null_if_empty("timezone"),
        "timezone_abbreviation": null_if_empty("timezone_abbreviation"),
    }


def station_rows(location_rows: DataFrame) -> DataFrame:
    """Return the parsed location rows that have both coordinates."""
    return parse_locations(location_rows).filter(col(STATION_KEY).isNotNull())


def get_first_station_rows(stations: DataFrame) -> DataFrame:
    """Return the first row for each station, ordered by file name and line number."""
    projected = stations.select(
        STATION_KEY,
        *FILE_ORDER,
        "local_id",
        "latitude",
        "longitude",
        *STATION_ATTRIBUTES,
    )
    return first_per_key(projected, [STATION_KEY], FILE_ORDER)


def get_stored_location_ids(locations: DataFrame) -> DataFrame:
    """Return the lowest ``location_id`` for each station's coordinate hash.

    The hash is recomputed because the stored column may be null or stale.
    """
    by_station = locations.groupBy(coordinate_hash().alias(STATION_KEY))
    return by_station.agg(F.min("location_id").alias("location_id"))


def parse_observations(
    observation_rows: DataFrame, time_formats: Sequence[str] = ()
) -> DataFrame:
    """Parse ``local_id``, ``observed_at``, ``temperature`` and ``precipitation`` from text rows."""
    observed_at = prevent_filter_pushdown(parse_time(col("time_text"), time_formats))
    renamed = observation_rows.withColumnRenamed("location_id", "local_id")
    return renamed.withColumn("observed_at", observed_at).withColumns(
        {
            "local_id": parse_whole_number(col("local_id")),
            "temperature": parse_number(col("temperature_2m")),
            "precipitation": parse_number(col("precipitation")),
        }
    )


def with_humidity_and_wind(df: DataFrame) -> DataFrame:
    """Add numeric ``relative_humidity`` and ``wind_speed`` columns to archived observations."""
    source_cols = {
        "relative_humidity": "relative_humidity_2m",
        "wind_speed": "wind_speed_10m",
    }
    return df.withColumns(
        {name: parse_number(col(source)) for name, source in source_cols.items()}
    )


class StationIndex:
    """Joins observations to their station rows, adding the station hash and ``columns``.

    An observation matches the first station row with the same file and id. One with a null id
    matches only if its file has exactly one station row and that row's id is also null.
    """

    def __init__(self, stations: DataFrame, columns: Sequence[str] = ()) -> None:
        # Also index every row under the null sentinel, so that group counts the file's station rows.
        match_ids = explode(array_compact(array("local_id", lit(_NULL_ID_SENTINEL))))
        station_struct = struct("local_id", STATION_KEY, *columns)
        first_rows = (
            stations.withColumn("match_id", match_ids)
            .groupBy(*_JOIN_KEYS)
            .agg(
                min_by(station_struct, "line_no").alias("first"),
                count("*").alias("n_rows"),
            )
        )
        matches_null_id = (col("n_rows") == 1) & col("first.local_id").isNull()
        lookup_rows = first_rows.filter(
            (col("match_id") != _NULL_ID_SENTINEL) | matches_null_id
        )
        self._owners = lookup_rows.select(*_JOIN_KEYS, "first.*").drop("local_id")

    def attach(self, observations: DataFrame, how: str = "left") -> DataFrame:
        """Join station columns onto parsed observations without duplicating rows."""
        return self._lookup.attach(
            _with_join_key(observations), how, spread=["line_no"]
        ).drop("match_id")

    def readings(self, observations: DataFrame) -> DataFrame:
        """Return the parsed observations that have a timestamp and a matching station."""
        return self.attach(observations.filter(col("observed_at").isNotNull()), "inner")

    def assign(self, aggregates: DataFrame) -> DataFrame:
        """Inner-join station columns onto aggregates grouped by `LOCAL_KEY` and period.

        Pre-aggregating avoids joining individual observations. Rows per key are then bounded by the
        number of periods, so a regular join has no skew regardless of the number of station rows.
        """
        return (
            _with_join_key(aggregates).join(self._owners, _JOIN_KEYS).drop("match_id")
        )

    @cached_property
    def _lookup(self) -> Lookup:
        return Lookup(self._owners, _JOIN_KEYS)


def _with_join_key(df: DataFrame) -> DataFrame:
    return df.withColumn("match_id", coalesce("local_id", lit(_NULL_ID_SENTINEL)))


def get_latest_readings(readings: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from the most recently received reading per station and timestamp.

    ``columns`` may include the date, ``period_start``. The result is partitioned by station and
    date, so groupings that include both need no further shuffle.
    """
    partition_keys = [STATION_KEY, "period_start"]
    keys = [*partition_keys, "observed_at"]
    with_date = readings.withColumn("period_start", to_date("observed_at"))
    repartitioned = repartition_by_keys(
        with_date.select(*dict.fromkeys([*keys, *DELIVERY_ORDER, *columns])),
        *partition_keys,
    )
    return last_per_key(repartitioned, keys, DELIVERY_ORDER).select(
        STATION_KEY, "observed_at", *columns
    )
