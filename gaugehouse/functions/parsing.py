"""Lenient parsing of exported text. Invalid input returns null instead of raising."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    left,
    lit,
    ltrim,
    nullif,
    rint,
    struct,
    substring,
    to_json,
    transform,
    trim,
    when,
)

# Sentinel strings that data loggers write for missing values in observation rows.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None")

# At or above this magnitude, doubles cannot distinguish consecutive integers.
EXACT_INTEGER_LIMIT = 2**53

# Spark's casts are too permissive ("61F", "0x1p2", "2024-04"), so validate the format first.
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_ISO_TIMESTAMP_PATTERN = (
    r"\A *+(?!0000)\d{4}-\d\d-\d\d[T ][0-2]\d:[0-5]\d(?::[0-5]\d)?+"
    r"(?:Z|[+-]\d\d:\d\d)?+ *+\z"
)
# Fast path for common formats. They cannot overflow, so a single cast is enough.
_SHORT_DECIMAL_PATTERN = r"\A-?+\d{1,15}+\.\d++\z"
_SHORT_INTEGER_PATTERN = r"\A\d{1,15}+\z"


def finite_or_null(number: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    number = col(number) if isinstance(number, str) else number
    return when(F.abs(number) < math.inf, number)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def null_if_missing(text: Column) -> Column:
    """Replace empty strings and missing-value markers in an observation field with null."""
    return when(~text.isin(*NULL_MARKERS), text)


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double, allowing sign, exponent and surrounding spaces."""
    number = text.try_cast("double")
    return when(text.rlike(_SHORT_DECIMAL_PATTERN), number).when(
        text.rlike(_NUMBER_PATTERN), finite_or_null(number)
    )


def parse_whole_number(text: Column) -> Column:
    """Parse an integer-valued number as a long, so that ``3.0`` and ``3`` are the same id."""
    number = text.try_cast("double")
    is_exact_integer = (rint(number) == number) & (F.abs(number) < EXACT_INTEGER_LIMIT)
    return when(text.rlike(_SHORT_INTEGER_PATTERN), text.try_cast("long")).when(
        text.rlike(_NUMBER_PATTERN) & is_exact_integer, number.try_cast("long")
    )


def parse_time(text: Column, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO timestamp as ``timestamp_ntz``, ignoring any time zone suffix.

    ``fallback_formats`` are Spark datetime patterns to try, in order, on non-ISO input.
    """
    trimmed = ltrim(text)
    length = when(substring(trimmed, 17, 1) == ":", 19).otherwise(16)
    iso = when(text.rlike(_ISO_TIMESTAMP_PATTERN), left(trimmed, length)).try_cast(
        "timestamp_ntz"
    )
    # ``try_to_timestamp`` would apply the session time zone; the JSON reader does not.
    fallbacks = (
        from_json(
            to_json(struct(trim(text).alias("time"))),
            "time timestamp_ntz",
            {"timestampNTZFormat": pattern},
        )["time"]
        for pattern in fallback_formats
    )
    return coalesce(iso, *fallbacks)


def prevent_filter_pushdown(value: Column) -> Column:
    """Wrap a select expression so that downstream filters reuse it instead of recomputing it.

    Spark pushes a filter below a projection by inlining the projected expression, which
    doubles the cost of parsing. It cannot push one below a generator.
    """
    return explode(array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often ``func`` uses it."""
    return transform(array(value), func)[0]
