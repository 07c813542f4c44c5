"""Spherical geometry and spatial grid indexing.

A *point* is a struct ``(x, y, z)`` in kilometres from the Earth's centre. Cubic grid cells in this
space have no discontinuity at the antimeridian and do not shrink towards the poles.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from itertools import product

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    atan2,
    col,
    cos,
    floor,
    greatest,
    lit,
    radians,
    sin,
    sqrt,
    struct,
)

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are within their valid ranges."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def _to_vector(components: Iterable[Column]) -> Column:
    return struct(*(component.alias(axis) for component, axis in zip(components, AXES)))


def _vector_norm(components: Iterable[Column]) -> Column:
    x, y, z = (component**2 for component in components)
    return sqrt(x + y + z)


def to_cartesian(
    latitude: Column | str = "latitude", longitude: Column | str = "longitude"
) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian point."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = (
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    )
    return _to_vector(component * EARTH_RADIUS_KM for component in unit_vector)


def chord_distance(a: Column, b: Column) -> Column:
    """Return the Euclidean distance between two points."""
    return _vector_norm(a[axis] - b[axis] for axis in AXES)


def arc_to_chord(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding chord distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def distance_km(a: Column, b: Column) -> Column:
    """Return the great-circle distance, numerically stable from millimetres to antipodal points."""
    return (
        2
        * EARTH_RADIUS_KM
        * atan2(chord_distance(a, b), _vector_norm(a[axis] + b[axis] for axis in AXES))
    )


def distances_km(point: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute `distance_km` from a point to each row of ``others`` in NumPy, for use in tasks."""
    diff_norm, sum_norm = (
        np.linalg.norm(others + sign * point, axis=1) for sign in (-1, 1)
    )
    return 2 * EARTH_RADIUS_KM * np.arctan2(diff_norm, sum_norm)


def _cell_index(coordinate: Column, cell_size: Column | float) -> Column:
    # The offset lets a single cell cover the whole globe once cells are large enough.
    return floor((coordinate + EARTH_RADIUS_KM) / cell_size)


def get_grid_cell(point: Column, cell_size: Column | float) -> Column:
    """Return the grid cell containing a point, for cells with edge length ``cell_size``."""
    return _to_vector(_cell_index(point[axis], cell_size) for axis in AXES)


def get_cells_within_radius(
    point: Column, radius: Column | float, cell_size: Column | float
) -> Column:
    """Return up to eight cells covering ``radius`` around a point.

    ``cell_size`` must exceed twice the radius.
    """
    index_bounds = [
        [_cell_index(point[axis] + sign * radius, cell_size) for sign in (-1, 1)]
        for axis in AXES
    ]
    return array_distinct(array(*map(_to_vector, product(*index_bounds))))


def get_neighbouring_cells(cell: Column) -> Column:
    """Return a cell and its 26 neighbours."""
    offsets = product((-1, 0, 1), repeat=len(AXES))
    return array(
        *(
            _to_vector(cell[a] + delta for a, delta in zip(AXES, offset))
            for offset in offsets
        )
    )


def get_child_cells(cell: Column) -> Column:
    """Subdivide a cell into eight children with half the edge length."""
    return array(
        *map(_to_vector, product(*([2 * cell[a], 2 * cell[a] + 1] for a in AXES)))
    )


def bounding_box(point: Column) -> Column:
    """Aggregate points into a bounding box struct with ``low`` and ``high`` corners."""
    return struct(
        _to_vector(F.min(point[axis]) for axis in AXES).alias("low"),
        _to_vector(F.max(point[axis]) for axis in AXES).alias("high"),
    )


def min_distance_to_box(point: Column, box: Column) -> Column:
    """Return a lower bound on the chord distance from a point to any point in a bounding box."""
    low = box["low"]
    high = box["high"]
    zero = lit(0.0)
    return _vector_norm(
        greatest(low[a] - point[a], point[a] - high[a], zero) for a in AXES
    )


def max_distance_to_box(point: Column, box: Column) -> Column:
    """Return an upper bound on the chord distance from a point to any point in a bounding box."""
    low, high = box["low"], box["high"]
    return _vector_norm(greatest(point[a] - low[a], high[a] - point[a]) for a in AXES)
