"""The ETL transform step: convert exports to stations, daily metrics and raw rows."""

from __future__ import annotations

from collections.abc import Sequence, Set
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    concat,
    concat_ws,
    explode,
    get,
    isnull,
    lit,
    transform,
    when,
)

from gaugehouse.functions.fields import (
    LOCATION_COLUMN_ALIASES,
    UTC_OFFSET_COLUMN,
    columns_except,
)
from gaugehouse.functions.parsing import NULL_MARKERS, null_if_empty, parse_whole_number
from gaugehouse.functions.payloads import (
    build_json_object,
    encode_number_field,
    encode_string_fields,
    with_json_keys,
)
from gaugehouse.operators.daily import (
    build_rollup_aggregates,
    aggregate_daily_totals,
    build_staging_metrics,
    with_avg_temperature,
)
from gaugehouse.operators.observations import READING_COLUMNS
from gaugehouse.operators.readings import (
    FILE_ORDER,
    LOCAL_KEY,
    STATION_KEY,
    StationIndex,
    get_first_station_rows,
    station_rows,
    parse_observations,
)
from gaugehouse.scratch import checkpoint, stored
from gaugehouse.sources.exports import Exports
from gaugehouse.sources.files import StoragePath

_MEASURES = ("temperature", "precipitation")


def is_loadable(roles: Set[str]) -> bool:
    """Return whether the observation column roles include a time and at least one measure."""
    return "time" in roles and not roles.isdisjoint(_MEASURES)


class ExportTransformer:
    """Transform exports for loading. ``time_formats`` are Spark patterns for non-ISO timestamps.

    No warehouse is required. Use `Exports.of_files` to restrict the input to specific files.
    """

    def __init__(self, exports: Exports, time_formats: Sequence[str] = ()) -> None:
        self._exports = exports
        self._station_rows = checkpoint(station_rows(exports.location_rows()))
        self._observations = parse_observations(
            exports.observation_rows(), time_formats
        )
        self._kept_rows: DataFrame | None = None

    def stations(self) -> DataFrame:
        """Return the first row for each station, ordered by file name and line number."""
        return get_first_station_rows(self._station_rows)

    def metrics(self) -> DataFrame:
        """Return one staging row per station and day, aggregated across all files."""
        return build_staging_metrics(
            with_avg_temperature(self.totals()), self.stations()
        )

    def totals(self, *group_keys: str) -> DataFrame:
        """Return daily totals per station, and per ``source_file`` if it is in ``group_keys``."""
        if self._kept_rows is not None:
            return aggregate_daily_totals(self._kept_rows, STATION_KEY, *group_keys)
        subtotals = aggregate_daily_totals(self._observations, *LOCAL_KEY)
        subtotals = StationIndex(self._station_rows).assign(subtotals)
        return subtotals.groupBy(STATION_KEY, *group_keys, "period_start").agg(
            *build_rollup_aggregates()
        )

    def raw_rows(self, location_ids: DataFrame | None = None) -> DataFrame:
        """Return every reading with its JSON ``payload``, and its ``location_id`` if ids are given.

        Station-level fields are computed once per station row rather than once per reading.
        """
        stations = self._station_rows.withColumn(
            "station_members", _encode_station_fields()
        )
        if location_ids is None:
            stations = stations.withColumn("location_id", lit(None).cast("long"))
        else:
            stations = stations.join(location_ids, STATION_KEY)
        index = StationIndex(stations, ["location_id", "station_members"])
        return index.readings(self._observations).select(
            *FILE_ORDER,
            "location_id",
            *READING_COLUMNS,
            _build_payload().alias("payload"),
        )

    def keep_raw_rows(
        self, location_ids: DataFrame | None, folder: StoragePath
    ) -> DataFrame:
        """Materialise `raw_rows` in a new folder. `totals` then reuses them to avoid reparsing."""
        self._kept_rows = stored(self.raw_rows(location_ids), folder)
        return self._kept_rows

    def payload_names(self) -> DataFrame:
        """Return all possible payload keys (``member_name``) from the export headers, sorted."""
        offset_names = (
            _get_header_name(UTC_OFFSET_COLUMN, section)
            for section in ("location", "observation")
        )
        names = concat(
            transform("text_columns", lambda c: get("observation.names", c["index"])),
            array(*map(_get_header_name, _MEASURES), *offset_names),
            _get_station_columns()["name"],
        )
        payload_keys = self._exports.layouts.select(explode(names).alias("member_name"))
        return payload_keys.dropna().distinct().orderBy("member_name")


def _get_header_name(role: str, section: str = "observation") -> Column:
    return get(f"{section}.names", f"{section}.index.{role}")


def _get_station_columns() -> Column:
    """Return the location columns stored as payload strings, excluding observation column names."""
    typed_indices = [
        col(f"location.index.{role}")
        for role in (*LOCATION_COLUMN_ALIASES, UTC_OFFSET_COLUMN)
    ]
    return F.filter(
        columns_except(col("location.names"), typed_indices),
        lambda column: ~array_contains("observation.names", column["name"]),
    )


@cache
def _encode_station_fields() -> Column:
    """Encode a station row's fields as a JSON fragment for its readings' payloads."""
    string_fields = encode_string_fields(
        col("fields"), with_json_keys(_get_station_columns()), missing=[""]
    )
    utc_offset = when(
        isnull(f"observation.index.{UTC_OFFSET_COLUMN}"), col(UTC_OFFSET_COLUMN)
    )
    return null_if_empty(
        concat_ws(
            ",", string_fields, encode_number_field(lit(UTC_OFFSET_COLUMN), utc_offset)
        )
    )


@cache
def _build_payload() -> Column:
    """Build the JSON payload: measures and UTC offset as numbers, other fields as raw strings."""
    utc_offset = parse_whole_number(
        get("fields", f"observation.index.{UTC_OFFSET_COLUMN}")
    )
    return build_json_object(
        encode_string_fields(col("fields"), col("text_columns"), NULL_MARKERS),
        *(encode_number_field(_get_header_name(role), col(role)) for role in _MEASURES),
        encode_number_field(lit(UTC_OFFSET_COLUMN), utc_offset),
        col("station_members"),
    )
