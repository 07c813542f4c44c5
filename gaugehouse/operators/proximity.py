"""Exact neighbour searches implemented as equi-joins on grid cells."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    log2,
    sequence,
    struct,
    when,
)

from gaugehouse.functions import sphere
from gaugehouse.functions.parsing import finite_or_null
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.ordering import top_per_key
from gaugehouse.operators.spreading import estimate_partition_count
from gaugehouse.scratch import checkpoint, checkpoint_with_metrics

# Cells with more points than this are subdivided before any pairwise comparison.
DENSE_CELL_THRESHOLD = 128

# Margin for cell and bounding box checks; points within it get an exact distance check.
MARGIN_KM = 1e-9
# Distances that round to the same millimetre are tied, so ties differ by less than this.
_TIE_TOLERANCE_KM = 2e-6
# The cell size is 2**level km: from 1.5 cm to more than twice the Earth's diameter.
_FINEST_LEVEL, _COARSEST_LEVEL = -16, 15


def locations_to_points(locations: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``location_id``, ``point`` and ``columns`` for locations with valid coordinates."""
    valid_locations = locations.filter(sphere.has_valid_coordinates())
    return valid_locations.select(
        "location_id", sphere.to_cartesian().alias("point"), *columns
    )


def find_edges_within_radius(
    points: DataFrame, radius_km: float, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Connect each ``node`` (a long, at ``point``) to nearby nodes with the same ``group_keys``.

    Returns ``node``, ``other`` and ``n_points``. A node's ``n_points`` sum to the number of points
    within the radius, including itself. The edges yield the same connected components as the full
    set of nearby pairs, without expanding dense clusters pairwise: a cell fully within the radius
    becomes one edge to its lowest node, and a dense cell on the boundary is repeatedly subdivided.
    """
    chord_radius = sphere.arc_to_chord(radius_km)
    search_radius = chord_radius + MARGIN_KM
    cell_size = 2 * (chord_radius + 2 * MARGIN_KM)
    keys = [*group_keys, "cell"]
    point = col("point")
    box = col("box")
    probes = points.withColumn(
        "cell", explode(sphere.get_cells_within_radius(point, search_radius, cell_size))
    )
    edge_dfs = []
    while True:
        members = points.withColumn("cell", sphere.get_grid_cell(point, cell_size))
        cells = members.groupBy(*keys).agg(
            F.min("node").alias("other"),
            count("*").alias("n_points"),
            sphere.bounding_box(point).alias("box"),
        )
        action = (
            when(
                sphere.max_distance_to_box(point, box) <= chord_radius - MARGIN_KM,
                "take",
            )
            .when(
                (col("n_points") > DENSE_CELL_THRESHOLD)
                & lit(cell_size > _TIE_TOLERANCE_KM),
                "halve",
            )
            .otherwise("compare")
        )
        matches = lookup_join(probes, cells, keys, spread=["node"])
        matches = matches.filter(
            sphere.min_distance_to_box(point, box) <= search_radius
        ).withColumn("step", action)
        matches, metrics = checkpoint_with_metrics(
            matches.drop("box"), n=count_if(col("step") == "halve")
        )
        edge_dfs += _build_cell_edges(matches, members, keys, radius_km)
        if not metrics["n"]:
            return reduce(DataFrame.unionByName, edge_dfs)
        child_cells = explode(sphere.get_child_cells(col("cell"))).alias("cell")
        probes = matches.filter(col("step") == "halve").select(
            *group_keys, "node", point, child_cells
        )
        cell_size /= 2


def _build_cell_edges(
    matches: DataFrame, members: DataFrame, keys: list[str], radius_km: float
) -> list[DataFrame]:
    def select_edges(rows: DataFrame, n_points: Column) -> DataFrame:
        return rows.select("node", "other", n_points.cast("long").alias("n_points"))

    is_contained = col("step") == "take"
    needs_comparison = col("step") == "compare"
    cell_flags = matches.groupBy(*keys, "other").agg(
        bool_or(is_contained).alias("is_taken"),
        bool_or(needs_comparison).alias("is_compared"),
    )
    members = lookup_join(members, cell_flags, keys, spread=["node"])
    targets = members.filter("is_compared").select(
        *keys, col("node").alias("other"), col("point").alias("there")
    )
    candidates = lookup_join(
        matches.filter(needs_comparison).drop("other"), targets, keys, spread=["node"]
    )
    nearby_pairs = candidates.filter(
        sphere.distance_km(col("point"), col("there")) <= radius_km
    )
    return [
        select_edges(matches.filter(is_contained), col("n_points")),
        # If a cell is fully within a node's radius, all its members are connected via that node.
        select_edges(members.filter("is_taken"), lit(0)),
        select_edges(nearby_pairs, lit(1)),
    ]


def find_nearest_neighbours(locations: DataFrame, k: int = 3) -> DataFrame:
    """Find the ``k`` nearest neighbours of each location with valid coordinates.

    There is no distance limit, and ties go to the lower id. Any cell with more than ``k`` points
    gives an upper bound on the distance to its members' k-th neighbour. Each location searches
    only the grid level that matches its bound: fine in dense areas, coarse in sparse ones. The
    number of comparisons therefore scales with the number of locations rather than pairs.
    """
    point = col("point")
    level = col("level")
    search_radius = col("reach")
    cell_size = F.pow(2.0, level)
    keys = ["level", "cell"]

    def explode_grid_levels(rows: DataFrame) -> DataFrame:
        levels = explode(sequence(lit(_FINEST_LEVEL), lit(_COARSEST_LEVEL)))
        return rows.withColumn("level", levels).withColumn(
            "cell", sphere.get_grid_cell(point, cell_size)
        )

    points = locations_to_points(
        locations, finite_or_null("elevation").alias("elevation")
    )
    # Among locations at the same point, only the k + 1 lowest ids can be nearest neighbours.
    eligible = top_per_key(points, ["point"], ["location_id"], k + 1, "copy")
    n_partitions = estimate_partition_count(
        locations, growth=_COARSEST_LEVEL - _FINEST_LEVEL + 1
    )
    targets = explode_grid_levels(
        checkpoint(eligible.repartition(n_partitions, "location_id"))
    )
    bounding_cells = (
        targets.repartition(n_partitions, *keys)
        .groupBy(*keys)
        .agg(count("*").alias("n_points"), sphere.bounding_box(point).alias("box"))
        .filter(col("n_points") > k)
    )
    earth_diameter = lit(2 * sphere.EARTH_RADIUS_KM)
    distance_bound = coalesce(
        sphere.max_distance_to_box(point, col("box")), earth_diameter
    )
    search_level = greatest(
        floor(log2(search_radius)).cast("int") + 2, lit(_FINEST_LEVEL)
    )
    probes = (
        lookup_join(
            explode_grid_levels(points),
            bounding_cells,
            keys,
            "left",
            spread=["location_id"],
        )
        .groupBy("location_id", "point", "elevation")
        .agg((F.min(distance_bound) + _TIE_TOLERANCE_KM).alias("reach"))
        .withColumn("level", search_level)
        .withColumn(
            "cell",
            explode(sphere.get_cells_within_radius(point, search_radius, cell_size)),
        )
    )
    target_structs = targets.select(
        *keys, struct("location_id", "point", "elevation").alias("other")
    )
    candidates = (
        lookup_join(target_structs, probes, keys, spread=["other.location_id"])
        .filter(col("location_id") != col("other.location_id"))
        .filter(sphere.chord_distance(point, col("other.point")) <= search_radius)
        .select(
            "location_id",
            col("other.location_id").alias("neighbour_id"),
            sphere.distance_km(point, col("other.point")).alias("distance_km"),
            (col("other.elevation") - col("elevation")).alias("elevation_difference"),
        )
    )
    order_by = [F.round("distance_km", 6), "neighbour_id"]
    nearest = top_per_key(candidates, ["location_id"], order_by, k, "rank_no")
    return nearest.select("location_id", "rank_no", *candidates.columns[1:])
