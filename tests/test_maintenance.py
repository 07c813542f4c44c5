"""Tests for merges, compaction and integrity checks on warehouse tables."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date, datetime

import pytest

from gaugehouse import schemas
from gaugehouse.jobs.archive import CLEAN_TABLE, run_quarantine
from gaugehouse.operators.readings import StationIndex, get_first_station_rows
from gaugehouse.plans.snapshot import Snapshot
from gaugehouse.warehouse import curated, integrity
from gaugehouse.warehouse.catalog import STAGING_TABLE, Warehouse, open_table
from gaugehouse.warehouse.jdbc import Database
from gaugehouse.warehouse.locations import upsert_locations
from gaugehouse.warehouse.raw import STORAGE_ORDER, compact_raw
from tests.support import assert_same_rows, make_df, make_locations_df, to_sorted_tuples


@pytest.fixture
def tables(spark, odd_dir):
    return Snapshot(spark, odd_dir)


def test_repeated_or_empty_upsert_leaves_table_unchanged(tables):
    table = tables.warehouse("locations").locations
    stations_df = get_first_station_rows(tables.stations())
    first_result = upsert_locations(table, stations_df)
    manifest_before = table.manifest()
    repeat_result = upsert_locations(table, stations_df)
    empty_result = upsert_locations(table, stations_df.limit(0))

    assert (
        first_result.n_inserted
        and first_result.n_updated
        and table.manifest() == manifest_before
    )
    assert (
        to_sorted_tuples(repeat_result.ids) == to_sorted_tuples(first_result.ids)
        and first_result.ids.count() == stations_df.count()
    )
    assert empty_result.n_stations == empty_result.ids.count() == 0


@pytest.mark.parametrize("kind", ["parquet", "database"])
def test_staged_rows_are_merged_or_rejected_with_a_reason(spark, folder, kind):
    days = [date(2024, 1, 1), date(2024, 1, 2)]
    created_at = datetime(2024, 1, 3)
    now = datetime(2024, 1, 4)
    existing_rows = [
        (id_, 5, days[0], "day", 1.0, 1.0, None, created_at) for id_ in (7, 9)
    ]
    staged_keys = [(days[0], 10.0), (days[1], 10.0), (days[1], 11.0), (days[1], None)]
    staged_rows = [
        (day, 0, lat, 20.0, None, None, None, 2.0, None, "day")
        for day, lat in staged_keys
    ]
    warehouse = Warehouse.at(folder if kind == "parquet" else Database.embedded(spark))
    warehouse.locations.append(make_locations_df(spark, {5: (10.0, 20.0)}))
    warehouse.climate_metrics.append(
        make_df(spark, existing_rows, schemas.CLIMATE_METRICS)
    )
    warehouse.staging.append(make_df(spark, staged_rows, schemas.STAGING))

    result = curated.merge_staging(warehouse, folder, loaded_at=now)
    updated, inserted = to_sorted_tuples(warehouse.climate_metrics.read())
    assert (result.n_inserted, result.n_updated, result.n_superseded) == (1, 1, 1)
    assert updated == (9, 5, days[0], "day", 2.0, None, None, created_at)
    assert inserted[0] > 9 and inserted[1:] == (5, days[1], "day", 2.0, None, None, now)
    rejects_df = spark.read.parquet(str(folder / curated.REJECTS_OUTPUT))
    reasons = to_sorted_tuples(rejects_df, "reason", "latitude")
    assert reasons == [("no_coordinates", None), ("unknown_location", 11.0)]


def test_merge_is_idempotent_and_keeps_ids_unique(tables, folder):
    warehouse = tables.warehouse("locations", STAGING_TABLE, "climate_metrics")
    assert curated.merge_staging(warehouse, folder).n_inserted
    manifest_before = warehouse.climate_metrics.manifest()
    curated.merge_staging(warehouse, folder)
    ids = to_sorted_tuples(warehouse.climate_metrics.read(), "metric_id")
    assert warehouse.climate_metrics.manifest() == manifest_before and len(ids) == len(
        set(ids)
    )


def test_merge_changes_only_staged_dates_by_default(spark, odd_dir, folder):
    def merge_and_read_history(**options):
        tables = Snapshot(spark, odd_dir)
        warehouse = tables.warehouse("locations", STAGING_TABLE, "climate_metrics")
        curated.merge_staging(warehouse, folder, **options)
        return warehouse.climate_metrics.read().drop("metric_id", "created_at")

    is_staged = "period_start >= '2023-12-29'"
    merged_df = merge_and_read_history()
    before_df = Snapshot(spark, odd_dir)["climate_metrics"].select(merged_df.columns)
    assert_same_rows(
        merged_df.filter(is_staged),
        merge_and_read_history(whole_history=True).filter(is_staged),
    )
    assert_same_rows(
        merged_df.filter(f"NOT {is_staged}"), before_df.filter(f"NOT {is_staged}")
    )


def test_compaction_sorts_each_raw_partition_and_rerun_removes_no_rows(tables):
    table = tables.warehouse("raw_climate").raw_climate
    result = compact_raw(table)
    assert (
        result.n_removed
        and result.n_kept + result.n_removed == tables["raw_climate"].count()
    )
    partitions = defaultdict(list)
    for url in sorted(table.read().inputFiles()):
        rows = table.folder.spark.read.parquet(url).select(*STORAGE_ORDER).collect()
        partitions[url.rpartition("/")[0]] += rows
    assert sum(map(len, partitions.values())) == result.n_kept
    assert all(keys == sorted(keys) for keys in partitions.values())
    assert compact_raw(table).n_removed == 0


def test_constraint_violations_are_written_with_rule_name(spark, folder):
    existing_df = make_df(spark, [(1, "a"), (2, "b")], "id long, name string")
    pending_df = make_df(spark, [("a",), (None,), (None,)], "name string")
    constraints = [
        integrity.UniqueConstraint("unique", ["name"]),
        integrity.NotNullConstraint("filled", ["name"]),
    ]
    check = integrity.TableCheck(
        "things", existing_df, pending_df, constraints, spread=["id"]
    )

    counts_df = integrity.check_integrity([check], folder)
    assert to_sorted_tuples(counts_df) == [
        ("things", "filled", 5, 0, 2),
        ("things", "unique", 5, 1, 1),
    ]
    violations_df = spark.read.parquet(
        str(folder / integrity.VIOLATIONS_OUTPUT)
    ).filter("NOT is_pending")
    [(rule_name, row)] = to_sorted_tuples(violations_df, "rule_name", "row")
    assert (rule_name, json.loads(row)) == ("unique", {"id": 1, "name": "a"})


def test_quarantine_splits_all_rows_into_rejected_and_clean(tables, folder):
    observations_df = tables["observation_rows"]
    quarantined_df = run_quarantine(
        observations_df, StationIndex(tables.stations()), folder
    )
    clean_df = open_table(folder, CLEAN_TABLE, schemas.CLEAN_READINGS).read()
    line_numbers = to_sorted_tuples(
        quarantined_df.filter("is_rejected"), "line_no"
    ) + to_sorted_tuples(clean_df, "line_no")
    assert sorted(line_numbers) == to_sorted_tuples(observations_df, "line_no")
    assert (
        quarantined_df.select(observations_df.columns)
        .exceptAll(observations_df)
        .isEmpty()
    )
