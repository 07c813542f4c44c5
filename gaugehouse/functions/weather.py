"""Physical limits and standard formulas, in degrees Celsius, percent, km/h and millimetres."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    acos,
    col,
    cos,
    dayofyear,
    exp,
    greatest,
    least,
    lit,
    log,
    radians,
    sin,
    sqrt,
    tan,
    when,
)

# Physically plausible range for each measure.
VALID_RANGES = {
    "temperature": (-90.0, 60.0),
    "relative_humidity": (0.0, 100.0),
    "wind_speed": (0.0, 410.0),
    "precipitation": (0.0, 2000.0),
}


def is_possible(measure: str, value: Column | None = None) -> Column:
    """Check that ``value`` (default: the ``measure`` column) is in the measure's valid range."""
    return (col(measure) if value is None else value).between(*VALID_RANGES[measure])


def null_if_out_of_range(measure: str) -> Column:
    """Replace out-of-range values in the measure's column with null."""
    return when(is_possible(measure), col(measure))


def dew_point(temperature: Column, humidity: Column) -> Column:
    """Compute the Magnus dew point (Alduchov and Eskridge, 1996); null at zero humidity."""
    exponent = log(humidity / 100) + 17.625 * temperature / (243.04 + temperature)
    return 243.04 * exponent / (17.625 - exponent)


def apparent_temperature(
    temperature: Column, humidity: Column, wind_speed: Column
) -> Column:
    """Compute the apparent temperature in the shade (Steadman, 1994)."""
    vapour_hpa = (
        humidity / 100 * 6.105 * exp(17.27 * temperature / (237.7 + temperature))
    )
    return temperature + 0.33 * vapour_hpa - 0.7 * wind_speed / 3.6 - 4


def wind_chill(temperature: Column, wind_speed: Column) -> Column:
    """Compute wind chill (Osczevski and Bluestein, 2005); null above 10 degrees or in calm air."""
    chill = (
        13.12 + 0.6215 * temperature + (0.3965 * temperature - 11.37) * wind_speed**0.16
    )
    return when((temperature <= 10) & (wind_speed > 4.8), chill)


def evapotranspiration(
    min_temp: Column, max_temp: Column, latitude: Column, day: Column
) -> Column:
    """Estimate daily reference evapotranspiration from the temperature range (Hargreaves, 1985)."""
    day_angle = math.tau * dayofyear(day) / 365
    lat_rad = radians(latitude)
    declination = 0.409 * sin(day_angle - 1.39)
    # Clamp to [-1, 1]: beyond the polar circles the sun may neither rise nor set.
    sunset_angle = acos(
        greatest(least(-tan(lat_rad) * tan(declination), lit(1)), lit(-1))
    )
    exposure = sunset_angle * sin(lat_rad) * sin(declination)
    exposure += cos(lat_rad) * cos(declination) * sin(sunset_angle)
    radiation_mm = 15.335 * (1 + 0.033 * cos(day_angle)) * exposure
    et0 = (
        0.0023
        * radiation_mm
        * ((min_temp + max_temp) / 2 + 17.8)
        * sqrt(max_temp - min_temp)
    )
    return when(et0 < 0, 0.0).otherwise(et0)
