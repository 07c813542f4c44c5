"""Number formatting, and station keys and labels derived from formatted coordinates."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, format_number, lit, replace, sha1, when


def format_decimal(number: Column, decimals: int) -> Column:
    """Format a double's exact value to ``decimals`` places, half-even, without digit grouping.

    A minus sign is added only for values below zero. ``format_string`` would round the shortest
    decimal representation instead, which would change the hash of some stations.
    """
    magnitude = F.abs(number)
    # The JVM mistakes the double nearest to half a unit in the last place for an exact tie.
    half_unit = float(f"5e-{decimals + 1}")
    digits = when(magnitude == half_unit, f"{half_unit:.{decimals}f}").otherwise(
        replace(format_number(magnitude, decimals), lit(","))
    )
    return concat(when(number < 0, "-").otherwise(""), digits)


@cache
def coordinate_hash(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Return a station's key across files: the SHA-1 of its coordinates to six decimal places."""
    return sha1(
        concat(
            format_decimal(col(latitude), 6),
            lit(":"),
            format_decimal(col(longitude), 6),
        )
    )


def location_label(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Format coordinates to three decimal places as a location label for reports."""
    return concat(
        format_decimal(col(latitude), 3), lit(", "), format_decimal(col(longitude), 3)
    )


def format_measurement(number: Column, unit: str) -> Column:
    """Format a measurement for reports, with one decimal place and its unit."""
    return concat(format_decimal(number, 1), lit(f" {unit}"))
