"""Tests for the monitoring and impact plans, using small inputs and hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from gaugehouse.plans.index import discover_plans
from tests.support import FIRST_DAY, make_export_text, to_sorted_tuples, write_tables

START = datetime(2024, 3, 21)
HERE = (49.999, 10.0)
NEXT_DOOR = (50.001, 10.0)
FAR = (-30.0, 100.0)


def timestamp_at_hour(offset: float) -> datetime:
    return START + timedelta(hours=offset)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(offset)


def approx(expected: float):
    return pytest.approx(expected, abs=0.01)


def make_archive_tables(**files: tuple) -> dict[str, list]:
    """Build archive tables from each file's coordinates and (hour, *measures) rows, in arrival order."""
    stations, observations = [], []
    for file_index, (name, (coords, rows)) in enumerate(files.items()):
        received_at = timestamp_at_hour(1000 + file_index)
        stations.append(
            (name, 2, "0", *map(str, coords), None, None, None, None, received_at)
        )
        for line_no, (hour, *measures) in enumerate(rows, start=5):
            raw_values = [*map(str, measures), *[None] * (5 - len(measures))]
            observations.append(
                (
                    name,
                    line_no,
                    "0",
                    timestamp_at_hour(hour).isoformat(),
                    *raw_values,
                    received_at,
                )
            )
    return {"station_rows": stations, "observation_rows": observations}


def make_warehouse_tables(
    *series: tuple, measure: str = "temperature"
) -> dict[str, list]:
    """Build warehouse tables from (coordinates, daily values) pairs. Location IDs start at 1."""
    locations, metrics = [], []
    for location_id, (coords, values) in enumerate(series, start=1):
        locations.append((location_id, *coords))
        for offset, value in enumerate(values):
            measures = (value, None) if measure == "temperature" else (None, value)
            metrics.append(
                (len(metrics), location_id, day(offset), "day", *measures, None, START)
            )
    return {"locations": locations, "climate_metrics": metrics}


def landing(**contents: str) -> dict[str, list]:
    lines = (
        (f"{n}.csv", *line)
        for n in contents
        for line in enumerate(contents[n].split("\n"))
    )
    files = [
        (f"{name}.csv", timestamp_at_hour(file_index))
        for file_index, name in enumerate(contents)
    ]
    return {"export_files": files, "export_lines": list(lines)}


@pytest.fixture
def run(spark, tmp_path):
    def run_plan(name: str, tables: dict, *columns: str) -> list[tuple]:
        result_df = discover_plans()[name](spark, write_tables(tmp_path, **tables))
        return to_sorted_tuples(result_df.drop("raw_location_hash"), *columns)

    return run_plan


def test_degree_days_count_only_within_the_growing_season(run):
    temperatures = [9.0] * 3 + [0.0] * 97 + [15.0] * 100 + [0.0] * 10 + [7.0] * 5
    tables = make_warehouse_tables(
        (HERE, temperatures), (NEXT_DOOR, temperatures[:50]), (FAR, [6.0] * 7)
    )
    assert run("growing_seasons", tables) == [
        (1, day(0), 215, day(100), day(200), 1000.0, 1022.0),
        (2, day(0), 50, None, None, None, 12.0),
        (3, date(2021, 7, 1), 7, day(0), None, 7.0, 7.0),
    ]


@pytest.mark.parametrize(
    "places",
    [
        (HERE, NEXT_DOOR),
        ((0.0, 179.999), (0.35, -179.999)),
        ((89.9, 0.0), (89.9, 180.0)),
    ],
)
def test_detects_blocked_gauge_across_grid_boundaries(run, places):
    gauges = zip(
        [*places, FAR], [[1.0, 0, 0, 0, 0, 2], [1.0, 3, 0.5, 4, 5, 2], [0.0] * 6]
    )
    actual = run(
        "dry_gauge_spells", make_warehouse_tables(*gauges, measure="precipitation")
    )
    assert actual == [(1, day(1), day(4), 4, 3, 12.5)]


def test_outage_estimate_requires_neighbour_readings(run):
    outage_rows = [(0, 5, 9), (10, 5, 9)]
    neighbour_rows = [(0, 5, 7), (3, 5, 1), (3.5, 5, 0.5), (9, 5, 2), (10, 5, 7)]
    tables = make_archive_tables(
        a=(HERE, outage_rows), b=(NEXT_DOOR, neighbour_rows), c=(FAR, outage_rows)
    )
    actual = run("outage_missed_precipitation", tables)
    assert actual == [
        (timestamp_at_hour(0), timestamp_at_hour(10), 0, None),
        (timestamp_at_hour(0), timestamp_at_hour(10), 2, 3.5),
    ]


def test_station_redundancy_includes_locations_without_neighbours(run):
    tables = make_warehouse_tables(
        (HERE, [1.0, 3.0]), (NEXT_DOOR, [10.0, 18.0]), (FAR, [None, None, 4.0])
    )
    assert run("station_redundancy", tables) == [
        (1, 2, approx(3), approx(1)),
        (2, 2, approx(3), approx(4)),
        (3, 0, None, None),
    ]


def test_drought_starts_when_30_day_total_is_below_quarter_of_normal(run):
    # The daily mean is 2 mm, so a 30-day window is dry below 15 mm, i.e. at most three wet days.
    tables = make_warehouse_tables(
        (HERE, [4.0] * 50 + [0.0] * 50), measure="precipitation"
    )
    assert run("drought_episodes", tables) == [(1, day(76), day(99), 24, 0.0)]


def test_chart_downsampling_keeps_first_last_min_and_max_per_bucket(run):
    actual = run(
        "chart_series_points", make_warehouse_tables((HERE, [5.0, 9, 6, 1, 4, 5] * 60))
    )
    assert actual[:4] == [
        (1, 1, day(n), value) for n, value in ((0, 5), (1, 9), (3, 1), (5, 5))
    ]
    assert len(actual) == 240


def test_merged_history_fills_gaps_from_locations_at_same_site(run):
    tables = make_warehouse_tables(
        (HERE, [1.0]), (NEXT_DOOR, [None, 2.0]), (FAR, [7.0])
    )
    actual = run(
        "site_merged_history", tables, "site_id", "period_start", "avg_temperature"
    )
    assert actual == [(1, day(0), 1.0), (1, day(1), 2.0), (3, day(0), 7.0)]


def test_revision_audit_reports_first_and_current_values(run):
    tables = make_warehouse_tables((HERE, [1.0, 2.0]))
    tables["climate_metrics"].append(
        (9, 1, day(1), "day", 3.0, None, None, timestamp_at_hour(1))
    )
    columns = (
        "period_start",
        "n_versions",
        "first_temperature",
        "current_temperature",
        "is_changed",
    )
    assert run("metric_revision_audit", tables, *columns) == [
        (day(1), 2, 2.0, 3.0, True)
    ]


def test_station_is_offline_after_six_hours_without_readings(run):
    tables = make_archive_tables(a=(HERE, [(0, 1), (9, 1)]), b=(FAR, [(2, 1), (3, 1)]))
    changes = (0, 1, 0), (2, 2, 0), (4, 1, 0), (6, 1, 1), (9, 1, 0), (10, 0, 0)
    assert run("network_availability", tables) == [
        (timestamp_at_hour(hour), *counts) for hour, *counts in changes
    ]


def test_file_is_superseded_when_all_readings_are_redelivered(run):
    tables = make_archive_tables(a=(HERE, [(0, 1), (0, 2)]), b=(HERE, [(0, 3), (1, 4)]))
    assert run("superseded_exports", tables) == [
        ("a", 2, 1, 0, True),
        ("b", 2, 2, 2, False),
    ]


def test_comfort_indices_in_saturated_freezing_wind(run):
    # Saturated air is at its dew point. Apparent temperature: 0.33 * 6.105 - 0.7 * 10 - 4.
    # Wind chill: 13.12 - 11.37 * 36 ** 0.16.
    actual = run(
        "daily_comfort_indices", make_archive_tables(a=(HERE, [(0, 0, 0, 100, 36)]))
    )
    assert actual == [
        (START.date(), 1, approx(0), approx(-8.99), approx(-8.99), approx(-7.05))
    ]


def test_computes_max_precipitation_per_duration(run):
    tables = make_archive_tables(
        a=(HERE, [(0, 1, 5), (4, 1, 3), (5, 1, 3), (20, 1, 1)])
    )
    actual = run(
        "precipitation_intensity_maxima",
        tables,
        "duration_hours",
        "total_precipitation",
    )
    assert actual == [(1, 5.0), (3, 6.0), (6, 11.0), (24, 12.0)]


def test_soil_moisture_deficit_grows_with_evaporation_and_resets_after_rain(run):
    # Evapotranspiration at the equinox on the equator: 0.0023 * 15.42 mm * (22 + 17.8) * sqrt(4).
    tables = make_archive_tables(
        a=((0, 0), [(0, 20, 0), (12, 24, 1), (24, 22, 50), (48, 20, 0), (60, 24, 0)])
    )
    actual = run("soil_moisture_deficit", tables, "period_start", "deficit")
    assert [deficit for _, deficit in actual] == [approx(1.82), approx(0), approx(2.82)]


def test_layout_census_ignores_header_case_and_whitespace(run):
    def make_export(header: str, n_rows: int) -> str:
        return make_export_text(["0,1,2"], ["x"] * n_rows, observation_header=header)

    tables = landing(
        a=make_export("time,temperature", 1), b=make_export("Time, TEMPERATURE", 2)
    )
    assert run("export_layout_census", tables) == [
        ("time,temperature", "id,precipitation", 2, 2, 3, "a.csv")
    ]


def test_redelivered_reading_with_new_station_id_is_traced_to_original_file(run):
    original = make_export_text(
        ["0,1,2"], ["0,2024-03-21T00:00,1,0", "0,2024-03-21T01:00,2,0"]
    )
    redelivered = make_export_text(
        ["7,1,2"], ["7,2024-03-21T01:00,2.0,0", "7,2024-03-21T00:00,9,0"]
    )
    actual = run("redelivered_readings", landing(z=original, a=redelivered))
    assert actual == [("a.csv", 2, 1, "z.csv"), ("z.csv", 2, 0, None)]


def test_load_preview_counts_new_unchanged_and_changed_readings(run):
    rows = [f"0,2024-03-21T0{hour}:00,5,0" for hour in (0, 0, 1, 2, 3, 4)]
    payloads = (
        '{"temperature":5,"precipitation":0}',
        '{"temperature":6,"precipitation":0}',
    )
    raw_rows = [
        (hour, 1, timestamp_at_hour(hour), payload, "old.csv", START)
        for hour, payload in enumerate(payloads)
    ]
    existing_tables = {"locations": [(1, 1.0, 2.0)], "raw_climate": raw_rows}
    tables = landing(a=make_export_text(["0,1,2"], rows)) | existing_tables
    assert run("load_preview", tables) == [("a.csv", 3, 2, 1)]


def test_extracts_members_only_from_single_valid_json_object(run):
    # The malformed payloads are synthetic test data.
    payloads = [
        '{"temperature":7},"x":{}',
        '{"a":1}},{"payload":{"temperature":99}',
        '{"temperature":8},{}] trailing',
        '{"temperature":3,"x":{"k":1,"k":2},"remark":"{\\"s\\"","y":null,"z":"4"}',
        '{"temperature":1,"temperature":2}',
    ]
    tables = {
        "raw_climate": [
            (n, 1, START, payload, "a", START) for n, payload in enumerate(payloads)
        ]
    }
    assert run(
        "payload_typed_columns", tables, "id", "temperature", "remark", "n_members"
    ) == [
        *((n, None, None, 0) for n in range(3)),
        (3, 3.0, '{"s"', 5),
        (4, 2.0, None, 1),
    ]
    assert run(
        "payload_member_census", tables, "member_name", "json_type", "n_rows"
    ) == [
        ("remark", "string", 1),
        ("temperature", "number", 2),
        ("x", "object", 1),
        ("y", "null", 1),
        ("z", "string", 1),
    ]
