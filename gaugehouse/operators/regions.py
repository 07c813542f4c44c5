"""Spatial aggregation of station data: grid cells, area means and interpolated maps."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    ceil,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    radians,
    sequence,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from gaugehouse.functions import sphere
from gaugehouse.operators.history import PRECIPITATION, TEMPERATURE, compute_departures
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.proximity import locations_to_points
from gaugehouse.operators.spreading import estimate_partition_count
from gaugehouse.scratch import checkpoint

CELL_KEY = ("cell_latitude", "cell_longitude")
REGION_DEGREES = 5
GRID_STEPS_PER_DEGREE = 4
LOCAL_CELL_SIZE_KM = 40.0


def assign_degree_cells(locations: DataFrame) -> DataFrame:
    """Assign each location with valid coordinates to a one-degree cell by rounding down."""
    cell_cols = (
        floor(name.removeprefix("cell_")).cast("int").alias(name) for name in CELL_KEY
    )
    return locations.filter(sphere.has_valid_coordinates()).select(
        "location_id", *cell_cols
    )


def assign_region_cells(locations: DataFrame) -> DataFrame:
    """Assign each location with valid coordinates to a five-degree cell.

    Latitude 90 is clamped to the northernmost cell, and longitude 180 wraps to -180.
    """

    def floor_to_cell(coordinate_col: str) -> Column:
        whole_degrees = floor(coordinate_col).cast("int")
        return whole_degrees - pmod(whole_degrees, lit(REGION_DEGREES))

    return locations.filter(sphere.has_valid_coordinates()).select(
        "location_id",
        least(floor_to_cell("latitude"), lit(90 - REGION_DEGREES)).alias(
            "cell_latitude"
        ),
        ((floor_to_cell("longitude") + 180) % 360 - 180).alias("cell_longitude"),
    )


def compute_monthly_means(days: DataFrame) -> DataFrame:
    """Compute ``n_temperatures`` and the mean temperature per location, year and month."""
    month = trunc("period_start", "month").alias("period_start")
    return (
        days.dropna(subset=TEMPERATURE)
        .groupBy("location_id", month)
        .agg(count("*").alias("n_temperatures"), avg(TEMPERATURE).alias(TEMPERATURE))
    )


def compute_grid_cell_metrics(days: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute daily metrics per one-degree cell, weighting locations equally."""
    return (
        days.join(assign_degree_cells(locations), "location_id")
        .groupBy(*CELL_KEY, "period_start")
        .agg(
            count("*").alias("n_locations"),
            avg(TEMPERATURE).alias("avg_temperature"),
            F.min(TEMPERATURE).alias("min_temperature"),
            F.max(TEMPERATURE).alias("max_temperature"),
            avg(PRECIPITATION).alias("mean_precipitation"),
        )
    )


def with_area_mean(days: DataFrame, locations: DataFrame, value_col: str) -> DataFrame:
    """Add ``area_mean``, the leave-one-out mean of ``value_col`` per one-degree cell and date."""
    keys = [*CELL_KEY, "period_start"]
    with_cells = checkpoint(
        days.join(assign_degree_cells(locations), "location_id", "left")
    )
    cell_totals = with_cells.groupBy(*keys).agg(
        F.sum(value_col).alias("sum"), count(value_col).alias("n")
    )
    leave_one_out_mean = try_divide(
        col("sum") - zeroifnull(value_col), col("n") - isnotnull(value_col).cast("int")
    )
    joined = lookup_join(with_cells, cell_totals, keys, "left", spread=["location_id"])
    return joined.select(*days.columns, leave_one_out_mean.alias("area_mean"))


def assign_local_cells(locations: DataFrame, key_col: str) -> DataFrame:
    """Return ``key_col`` and the 40 km cubic ``cell`` for each location with valid coordinates."""
    cell = sphere.get_grid_cell(sphere.to_cartesian(), LOCAL_CELL_SIZE_KM).alias("cell")
    return locations.filter(sphere.has_valid_coordinates()).select(key_col, cell)


def aggregate_neighbouring_cells(
    df: DataFrame,
    cells: DataFrame,
    time_col: str,
    value_col: str,
    n_partitions: int | None = None,
) -> DataFrame:
    """Compute the ``sum`` and count ``n`` over each ``cell`` and its neighbours, per ``time_col``.

    ``df`` uses cells from `assign_local_cells`. Including adjacent cells covers every station
    within 40 km, across any cell boundary, and none beyond 140 km, without a station self-join.
    Repartitioning by ``time_col`` into ``n_partitions`` first avoids shuffling the totals that are
    replicated to neighbouring cells.
    """
    df = df.repartition(n_partitions or estimate_partition_count(df), time_col)
    cell_totals = df.groupBy("cell", time_col).agg(
        F.sum(value_col).alias("sum"), count(value_col).alias("n")
    )
    occupied_cells = cells.select("cell").distinct()
    adjacency = occupied_cells.withColumn(
        "centre", explode(sphere.get_neighbouring_cells(col("cell")))
    )
    adjacency = adjacency.join(occupied_cells.toDF("centre"), "centre")
    neighbour_totals = lookup_join(cell_totals, adjacency, ["cell"], spread=[time_col])
    return neighbour_totals.groupBy(col("centre").alias("cell"), time_col).agg(
        F.sum("sum").alias("sum"), F.sum("n").alias("n")
    )


def compute_anomaly_index(days: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the network's daily temperature anomaly, both area-weighted and station-weighted."""
    cells = (
        compute_departures(days)
        .join(assign_region_cells(locations), "location_id")
        .groupBy(*CELL_KEY, "period_start")
        .agg(count("*").alias("n_locations"), avg("departure").alias("departure"))
    )

    def compute_weighted_mean(weight: Column) -> Column:
        return F.sum(weight * col("departure")) / F.sum(weight)

    area_weight = cos(radians(col("cell_latitude") + REGION_DEGREES / 2))
    return cells.groupBy("period_start").agg(
        F.sum("n_locations").alias("n_locations"),
        count("*").alias("n_cells"),
        compute_weighted_mean(area_weight).alias("weighted_anomaly"),
        compute_weighted_mean(col("n_locations")).alias("plain_anomaly"),
    )


def interpolate_grid(
    days: DataFrame, locations: DataFrame, radius_km: float = 30.0
) -> DataFrame:
    """Interpolate monthly temperatures onto a quarter-degree grid by inverse squared distance."""
    weight = greatest("distance_km", lit(1.0)) ** -2
    return (
        compute_monthly_means(days)
        .join(
            _find_nearby_grid_points(locations, radius_km).hint("merge"), "location_id"
        )
        .groupBy("grid_latitude", "grid_longitude", "period_start")
        .agg(
            count("*").alias("n_locations"),
            (F.sum(weight * col(TEMPERATURE)) / F.sum(weight)).alias("avg_temperature"),
            F.min("distance_km").alias("nearest_km"),
        )
    )


def _find_nearby_grid_points(locations: DataFrame, radius_km: float) -> DataFrame:
    """Find grid points within ``radius_km`` of each location without materialising the full grid."""
    steps_per_degree = GRID_STEPS_PER_DEGREE
    angular_radius = radius_km / sphere.EARTH_RADIUS_KM
    latitude = col("latitude")
    longitude = col("longitude")
    half_height = math.degrees(angular_radius)
    half_width = when(
        F.abs(latitude) + half_height < 89.999,
        degrees(asin(math.sin(angular_radius) / cos(radians(latitude)))),
    ).otherwise(180.0)

    def explode_grid_indices(centre: Column, half_extent: Column | float) -> Column:
        first = floor((centre - half_extent) * steps_per_degree)
        last = least(
            ceil((centre + half_extent) * steps_per_degree),
            first + 360 * steps_per_degree - 1,
        )
        return explode(sequence(first, last))

    grid_point = sphere.to_cartesian("grid_latitude", "grid_longitude")
    return (
        locations_to_points(locations, "latitude", "longitude")
        .withColumn("row", explode_grid_indices(latitude, half_height))
        .withColumn("column", explode_grid_indices(longitude, half_width))
        .withColumns(
            {
                "grid_latitude": col("row") / steps_per_degree,
                "grid_longitude": pmod(
                    col("column") + 180 * steps_per_degree, 360 * steps_per_degree
                )
                / steps_per_degree
                - 180,
            }
        )
        .withColumn("distance_km", sphere.distance_km(col("point"), grid_point))
        .filter((F.abs("grid_latitude") < 90) & (col("distance_km") <= radius_km))
        .select("location_id", "grid_latitude", "grid_longitude", "distance_km")
    )
