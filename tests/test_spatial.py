"""Tests comparing grid searches with brute force on a network that overfills cells and tiles."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pytest

from gaugehouse.models.regional import compute_regional_series
from gaugehouse.operators import neighbours
from gaugehouse.operators.clusters import cluster_sites
from gaugehouse.operators.components import connected_components
from gaugehouse.operators.proximity import DENSE_CELL_THRESHOLD, find_nearest_neighbours
from gaugehouse.plans.definitions import load_sql_definition
from gaugehouse.plans.snapshot import Snapshot
from tests.support import (
    FIRST_DAY,
    assert_same_rows,
    make_daily_df,
    make_df,
    make_locations_df,
    query_duckdb,
    to_sorted_tuples,
    write_tables,
)


def generate_random_coordinates(rng, n, latitude, longitude, max_offset_deg):
    latitudes = np.clip(
        latitude + rng.uniform(-max_offset_deg, max_offset_deg, n), -90, 90
    )
    longitudes = (
        longitude + rng.uniform(-max_offset_deg, max_offset_deg, n) + 180
    ) % 360 - 180
    return list(zip(latitudes.tolist(), longitudes.tolist()))


def haversine(coordinates):
    lat, lon = np.radians(coordinates).T
    hav_dlat, hav_dlon = (
        np.sin(np.subtract.outer(angle, angle) / 2) ** 2 for angle in (lat, lon)
    )
    return (
        2
        * 6371
        * np.arcsin(np.sqrt(hav_dlat + np.outer(np.cos(lat), np.cos(lat)) * hav_dlon))
    )


@pytest.fixture(scope="module")
def places():
    """Return a dense antimeridian cluster plus near-identical, polar and isolated coordinates."""
    rng = np.random.default_rng(3)
    return [
        *generate_random_coordinates(rng, 5 * DENSE_CELL_THRESHOLD, -16.5, 180, 0.01),
        *generate_random_coordinates(rng, 200, -16.5, 180, 0.08),
        *generate_random_coordinates(rng, 2 * DENSE_CELL_THRESHOLD, 48, 11, 1e-7),
        *((90.0, float(lon)) for lon in range(5)),
        *generate_random_coordinates(rng, 40, 0, 0, 89),
    ]


def test_sites_are_connected_components_of_nearby_locations(strained_spark, places):
    is_close, site_ids = haversine(places) <= 1, np.arange(len(places))
    while (
        site_ids
        != (min_site_ids := np.where(is_close, site_ids, len(site_ids)).min(axis=1))
    ).any():
        site_ids = min_site_ids
    site_sizes = Counter(site_ids)
    expected = [
        (n, site_ids[n], site_sizes[site_ids[n]], is_close[n].sum() - 1)
        for n in range(len(places))
    ]
    assert (
        to_sorted_tuples(
            cluster_sites(make_locations_df(strained_spark, dict(enumerate(places))))
        )
        == expected
    )


def test_nearest_neighbours_are_exact_in_dense_and_sparse_areas(
    spark, places, tmp_path
):
    table_dir = write_tables(
        tmp_path, locations=[(n, *point) for n, point in enumerate(places)]
    )
    actual_df = find_nearest_neighbours(Snapshot(spark, table_dir)["locations"])
    assert_same_rows(
        actual_df,
        query_duckdb(table_dir, load_sql_definition("nearest_stations")),
        error=1e-7,
    )


def test_long_shuffled_path_graph_is_one_component(strained_spark):
    nodes = np.random.default_rng(1).permutation(600).tolist()
    edges_df = make_df(strained_spark, zip(nodes, nodes[1:]), "node long, other long")
    assert to_sorted_tuples(connected_components(edges_df)) == [
        (node, 0) for node in range(1, 600)
    ]


@pytest.fixture(scope="module")
def cluster_dir(tmp_path_factory):
    rng = np.random.default_rng(5)
    locations = [
        (n, *point)
        for n, point in enumerate(generate_random_coordinates(rng, 24, 0, 180, 0.3))
    ]
    daily_rows = [
        (
            n,
            FIRST_DAY + timedelta(day),
            "day",
            round(rng.normal() + (day > 50 + n) * n % 3, 1),
        )
        for n in range(len(locations))
        for day in range(1 if n == 0 else 150)
        if rng.random() < 0.95
    ]
    metrics = [
        (id_, *row, None, None, datetime.min) for id_, row in enumerate(daily_rows)
    ]
    folder = tmp_path_factory.mktemp("cluster")
    return write_tables(folder, locations=locations, climate_metrics=metrics)


@pytest.mark.parametrize(
    ("operator", "plan"),
    [
        (neighbours.neighbour_check, "neighbour_temperature_check"),
        (neighbours.neighbour_correlations, "neighbour_correlations"),
        (neighbours.level_shifts, "level_shift_detection"),
    ],
)
def test_splitting_cluster_into_tiles_preserves_results(
    spark, cluster_dir, operator, plan
):
    tables = Snapshot(spark, cluster_dir)
    expected = query_duckdb(cluster_dir, load_sql_definition(plan))
    assert expected.num_rows > 50
    assert_same_rows(
        operator(tables.days(), tables["locations"], tile_size=4), expected
    )


@pytest.mark.parametrize("block_locations", [2, 256])
def test_regional_levels_match_a_dense_solution_for_any_block_size(
    spark, block_locations
):
    regions = {(85, -180): [1, 2, 3], (-5, 0): [4], (10, 10): range(10, 620)}
    coordinates = {1: (90, 180), 2: (86, -179), 3: (85, -176), 4: (-0.2, 0), 5: (95, 0)}
    series = {
        1: [1.0, 2.0],
        2: [None, 12.0, 13.0, 9.0],
        3: [None, None, 4.0],
        4: [7.0],
        5: [1.0],
    }
    for n in regions[10, 10]:
        coordinates[n], series[n] = (11, 12), [None] * (n % 3) + [
            n % 17 * 1.0,
            n % 17 + n % 5 * 1.0,
        ]
    expected = []
    for cell, location_ids in regions.items():
        matrix = np.array([(series[n] + [None] * 4)[:4] for n in location_ids], float)
        matrix = np.ma.masked_invalid(matrix)
        offsets = 0
        for _ in range(10):
            levels = (matrix - offsets).mean(axis=0)
            offsets = (matrix - levels).mean(axis=1, keepdims=True)
        daily_stats = enumerate(zip(matrix.count(axis=0), matrix.mean(axis=0), levels))
        expected += [
            (*cell, FIRST_DAY + timedelta(day), *row)
            for day, row in daily_stats
            if row[0]
        ]

    daily_df = make_daily_df(spark, series)
    locations_df = make_locations_df(spark, coordinates)
    actual_df = compute_regional_series(
        daily_df, locations_df, block_locations=block_locations
    )
    assert_same_rows(actual_df, make_df(spark, expected, actual_df.schema))
