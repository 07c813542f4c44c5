"""Compare the time series of nearby locations without a pairwise self-join.

Each location is a *host* (the query side) in its own grid cell and is replicated as a *candidate*
neighbour to every cell within the radius. A cell's hosts and candidates are partitioned into
*tiles* of bounded size, and a task processes one tile at a time. This spreads dense clusters over
many tasks to limit skew, and shuffles each series once per tile instead of once per neighbour.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_prepend,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from gaugehouse.functions import sphere
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.proximity import MARGIN_KM, locations_to_points
from gaugehouse.operators.series import to_matrix, join_series
from gaugehouse.session import shuffle_partitions

LOCATIONS_PER_TILE = 256


class Neighbourhood(NamedTuple):
    """The values of a location and its neighbours in one tile, aligned on a common ``calendar``."""

    calendar: np.ndarray
    own: np.ndarray
    theirs: np.ndarray


class _Tile(NamedTuple):
    ids: np.ndarray
    is_host: np.ndarray
    points: np.ndarray
    calendar: np.ndarray
    values: np.ndarray


Comparison = Callable[[Neighbourhood], Mapping[str, np.ndarray]]


def compare_pairs(
    series: DataFrame,
    locations: DataFrame,
    radius_km: float,
    compare: Comparison,
    result_schema: str,
    tile_size: int = LOCATIONS_PER_TILE,
) -> DataFrame:
    """Return one row per pair of packed series within ``radius_km``, with the lower id first.

    ``compare`` returns one value per neighbour for each column in the DDL string
    ``result_schema``. NaN is converted to null.
    """

    def compare_tile_pairs(tile: _Tile) -> Iterator[pa.RecordBatch]:
        for host in np.flatnonzero(tile.is_host):
            distances = sphere.distances_km(tile.points[host], tile.points)
            is_match = (
                ~tile.is_host & (distances <= radius_km) & (tile.ids > tile.ids[host])
            )
            if is_match.any():
                pairs = {
                    "neighbour_id": tile.ids[is_match],
                    "distance_km": distances[is_match],
                }
                values = Neighbourhood(
                    tile.calendar, tile.values[host], tile.values[is_match]
                )
                yield _as_rows(tile.ids[host], {**pairs, **compare(values)})

    members = _assign_cell_members(locations, radius_km, tile_size)
    members = members.withColumn(
        "part", _assign_buckets(~col("is_host"), col("n_parts"))
    )
    schema = f"neighbour_id long, distance_km double, {result_schema}"
    return _apply_per_tile(join_series(members, series), compare_tile_pairs, schema)


def compute_neighbour_medians(
    daily_df: DataFrame,
    value_col: str,
    locations: DataFrame,
    radius_km: float,
    tile_size: int = LOCATIONS_PER_TILE,
) -> DataFrame:
    """Return each daily value with the count and exact median of its neighbours' non-null values.

    An exact median needs all neighbours at once, so dense cells are partitioned by date rather
    than by candidate. Each tile sorts the values once per date. Each host then excludes the
    candidates that are not its neighbours, which in a tight cluster is only the host itself.
    """

    def compute_tile_medians(tile: _Tile) -> Iterator[pa.RecordBatch]:
        candidates, boundary = _find_candidate_neighbours(tile, radius_km)
        # NaNs sort last, and the sentinel NaN row supplies the median when there are no values.
        values = np.vstack(
            [tile.values[candidates], np.full(len(tile.calendar), np.nan)]
        )
        order = np.argsort(values, axis=0)
        date_idx = np.arange(len(tile.calendar))
        ranks = np.argsort(order, axis=0)
        n_values = (~np.isnan(values)).sum(axis=0)
        index_by_id = {
            location_id: i
            for i, location_id in enumerate(tile.ids[candidates].tolist())
        }
        boundary_points = tile.points[candidates[boundary]]
        for host in np.flatnonzero(tile.is_host):
            is_outside = (
                sphere.distances_km(tile.points[host], boundary_points) > radius_km
            )
            excluded = np.sort(
                ranks[np.append(boundary[is_outside], index_by_id[tile.ids[host]])],
                axis=0,
            )
            counts = n_values - (excluded < n_values).sum(axis=0)
            n_included_before = excluded - np.arange(len(excluded))[:, None]
            low, high = (
                values[
                    order[rank + (n_included_before <= rank).sum(axis=0), date_idx],
                    date_idx,
                ]
                for rank in ((counts - 1) // 2, counts // 2)
            )
            columns = {
                "period_start": tile.calendar.astype("datetime64[D]"),
                value_col: tile.values[host],
                "n_neighbours": counts,
                "neighbour_median": (low + high) / 2,
            }
            has_value = ~np.isnan(tile.values[host])
            yield _as_rows(
                tile.ids[host], {name: arr[has_value] for name, arr in columns.items()}
            )

    members = _assign_cell_members(locations, radius_km, tile_size)
    epoch_day = unix_date("period_start").alias("days")
    entries = collect_list(struct(epoch_day, col(value_col).alias("values"))).alias(
        "series"
    )
    bucketed_series = (
        join_series(members, daily_df.dropna(subset=value_col))
        .groupBy(*members.columns, pmod(epoch_day, "n_parts").alias("part"))
        .agg(entries)
        .select(*members.columns, "part", "series.days", "series.values")
    )
    schema = f"period_start date, {value_col} double, n_neighbours long, neighbour_median double"
    return _apply_per_tile(bucketed_series, compute_tile_medians, schema)


def _find_candidate_neighbours(
    tile: _Tile, radius_km: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile indices of the candidates that may be within ``radius_km`` of any host.

    The second array indexes into the first and identifies the boundary candidates, which may be
    out of range for some hosts and need a per-host distance check.
    """
    host_points = tile.points[tile.is_host]
    chord_radius = sphere.arc_to_chord(radius_km)
    centroid = host_points.mean(axis=0)
    bounding_radius = np.linalg.norm(host_points - centroid, axis=1).max() + MARGIN_KM
    chords = np.linalg.norm(tile.points - centroid, axis=1)
    candidates = np.flatnonzero(
        ~tile.is_host & (chords <= chord_radius + bounding_radius)
    )
    return candidates, np.flatnonzero(
        chords[candidates] >= chord_radius - bounding_radius
    )


def _assign_cell_members(
    locations: DataFrame, radius_km: float, tile_size: int
) -> DataFrame:
    """Assign hosts and candidates to grid cells, with each cell's bucket count for both roles."""
    chord_radius = sphere.arc_to_chord(radius_km) + MARGIN_KM
    cell_size = 4 * chord_radius
    point = col("point")
    is_host = col("is_host")
    cells = array_prepend(
        sphere.get_cells_within_radius(point, chord_radius, cell_size),
        sphere.get_grid_cell(point, cell_size),
    )
    members = locations_to_points(locations).select(
        "*", posexplode(cells).alias("at", "cell")
    )
    members = members.withColumn("is_host", col("at") == 0)
    bucket_counts = members.groupBy("cell").agg(
        ceil(count_if(is_host) / tile_size).alias("n_slices"),
        ceil(count_if(~is_host) / tile_size).alias("n_parts"),
    )
    joined = lookup_join(
        members,
        bucket_counts.where(col("n_slices") > 0),
        ["cell"],
        spread=["location_id"],
    )
    return joined.select(
        "location_id", "point.*", "is_host", "cell", "n_slices", "n_parts"
    )


def _assign_buckets(use_hash: Column, n_buckets: Column) -> Column:
    """Hash a location to one bucket if ``use_hash`` is true, or replicate it to every bucket."""
    hash_bucket = array(pmod(xxhash64("location_id"), n_buckets))
    return explode(
        when(use_hash, hash_bucket).otherwise(sequence(lit(0), n_buckets - 1))
    )


def _apply_per_tile(
    df: DataFrame,
    tile_func: Callable[[_Tile], Iterator[pa.RecordBatch]],
    result_schema: str,
) -> DataFrame:
    def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = pa.Table.from_batches(batches)
        points = np.column_stack([members[axis].to_numpy() for axis in sphere.AXES])
        ids = members["location_id"].to_numpy()
        is_host = members["is_host"].to_numpy()
        if is_host.any() and (
            results := list(tile_func(_Tile(ids, is_host, points, *to_matrix(members))))
        ):
            yield pa.concat_batches(results)

    keys = ["cell", "slice", "part"]
    bucketed = df.withColumn("slice", _assign_buckets(col("is_host"), col("n_slices")))
    partitioned = bucketed.repartition(shuffle_partitions(df.sparkSession), *keys)
    return partitioned.groupBy(*keys).applyInArrow(
        process_tile, f"location_id long, {result_schema}"
    )


def _as_rows(location_id: int, columns: Mapping[str, np.ndarray]) -> pa.RecordBatch:
    arrays = [pa.array(values, from_pandas=True) for values in columns.values()]
    ids = pa.array(np.full(len(arrays[0]), location_id))
    return pa.record_batch([ids, *arrays], names=["location_id", *columns])
