"""Parse CSV lines whose schema is only known from their file's header.

``from_csv`` needs one schema for all rows. Splitting into arrays instead lets a single plan read
any number of different headers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    btrim,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

# Normalised header names accepted for each column role, in priority order.
LOCATION_COLUMN_ALIASES = {
    "id": ("location_id", "station_id"),
    "latitude": ("latitude", "lat"),
    "longitude": ("longitude", "lon", "lng"),
    "elevation": ("elevation", "elev_m", "elev"),
    "timezone": ("timezone", "tz"),
    "timezone_abbreviation": ("timezone_abbreviation", "tz_abbreviation", "tz_abbrev"),
}
OBSERVATION_COLUMN_ALIASES = {
    "id": ("location_id", "station_id"),
    "time": ("time", "timestamp"),
    "temperature": ("temperature_2m", "temperature_2m_degc", "temperature"),
    "precipitation": ("precipitation", "precipitation_mm"),
}
UTC_OFFSET_COLUMN = "utc_offset_seconds"

# Replacements for special characters when normalising header names.
_NAME_REPLACEMENTS = {" ": "_", "/": "_", "°": "deg", "%": "pct", "(": "", ")": ""}

_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. The slower regex only runs on lines with a quote."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_CSV_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = field.substr(lit(2), length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def normalise_name(header: Column) -> Column:
    """Normalise a header name, e.g. ``Precipitation (mm)`` to ``precipitation_mm``."""
    name = btrim(lower(header), lit(" \t"))
    for character, replacement in _NAME_REPLACEMENTS.items():
        name = replace(name, lit(character), lit(replacement))
    return name


def parse_header_names(header_line: Column) -> Column:
    """Parse a header line into normalised column names, preserving their order."""
    return transform(split_fields(header_line), normalise_name)


def find_column_index(names: Column | str, candidates: Sequence[str]) -> Column:
    """Return the zero-based index in ``names`` of the first matching candidate, or null."""
    first_match = get(array_intersect(lit(list(candidates)), names), 0)
    return (array_position(names, first_match) - 1).cast("int")


def columns_except(names: Column, excluded: Sequence[Column] = ()) -> Column:
    """Return header columns as ``(name, index)``, sorted by name, omitting ``excluded`` indexes.

    For duplicate names, only the first occurrence is considered.
    """

    def should_include(column: Column) -> Column:
        condition = array_position(names, column["name"]) - 1 == column["index"]
        for index in excluded:
            condition &= ~column["index"].eqNullSafe(index)
        return condition

    columns = transform(
        names, lambda name, i: struct(name.alias("name"), i.alias("index"))
    )
    return sort_array(F.filter(columns, should_include))
