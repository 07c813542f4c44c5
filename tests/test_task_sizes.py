"""Tests that task count, not task size, scales with the input, and that plans use few shuffles.

All stations, readings and metrics here are synthetic test data.
"""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta
from typing import NamedTuple

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    input_file_name,
    lit,
    raise_error,
    spark_partition_id,
    when,
)

from gaugehouse import schemas
from gaugehouse.models import faults, homogenisation
from gaugehouse.operators import history, monitoring
from gaugehouse.operators.spreading import TASK_BYTES_SETTING
from gaugehouse.plans.index import discover_plans
from gaugehouse.sources.archive import restore_files
from gaugehouse.sources.exports import Exports
from gaugehouse.sources.files import StoragePath
from gaugehouse.streaming.ingest import Ingest
from gaugehouse.streaming.replay import replay
from gaugehouse.streaming.store import MergeOnReadTable
from gaugehouse.warehouse.catalog import Warehouse
from tests.support import (
    DAILY_SCHEMA,
    FIRST_DAY,
    assert_same_rows,
    make_daily_df,
    make_export_text,
    make_df,
    write_landing_files,
    make_locations_df,
    get_physical_plan,
    write_tables,
)

START = datetime(2024, 3, 1)


class Shuffle(NamedTuple):
    keys: set[str]
    n_tasks: int
    is_sized: bool


def get_shuffles(df) -> list[Shuffle]:
    matches = re.findall(
        r"Arguments: hashpartitioning\((.*), (\d+)\), (\w+)", get_physical_plan(df)
    )
    return [
        Shuffle(
            set(re.findall(r"(\w+)#", keys)), int(n), origin == "REPARTITION_BY_NUM"
        )
        for keys, n, origin in matches
    ]


def write_station_network(folder, n_stations: int) -> str:
    """Write stations along a meridian, each with 96 hourly readings, an outage and 96 daily rows."""
    stations, readings, daily_rows = [], [], []
    for n in range(n_stations):
        file_fields = {
            "source_file": f"{n}.csv",
            "location_id": "0",
            "received_at": START,
        }
        stations.append(
            {**file_fields, "line_no": 2, "latitude": f"{n / 10}", "longitude": "8.0"}
        )
        for step in range(96):
            value = (n * 37 + step * step) % 200 / 10
            timestamp = (
                START + timedelta(hours=step + 9 * (step > 20 + n))
            ).isoformat()
            measures = dict.fromkeys(
                ("temperature_2m", "precipitation", "wind_speed_10m"), str(value)
            )
            readings.append(
                {**file_fields, "line_no": 5 + step, "time_text": timestamp, **measures}
            )
            period = {
                "period_start": START.date() + timedelta(step),
                "period_level": "day",
            }
            daily_rows.append(
                {
                    "metric_id": len(daily_rows),
                    "location_id": n,
                    "avg_temperature": value,
                    **period,
                }
            )
    tables = {
        "station_rows": stations,
        "observation_rows": readings,
        "climate_metrics": daily_rows,
    }
    aligned_tables = {
        name: [
            [row.get(column) for column in schemas.TABLES[name].names] for row in rows
        ]
        for name, rows in tables.items()
    }
    return write_tables(
        folder,
        locations=[(n, n / 10, 8.0) for n in range(n_stations)],
        **aligned_tables,
    )


@pytest.fixture(scope="module")
def networks(tmp_path_factory) -> list[str]:
    return [
        write_station_network(tmp_path_factory.mktemp("network"), n) for n in (4, 300)
    ]


@pytest.fixture(scope="module")
def session(spark):
    session = spark.newSession()
    session.conf.set(TASK_BYTES_SETTING, "3000")
    return session


def test_fault_model_shuffles_readings_once_by_station_partition(
    session, networks, monkeypatch
):
    stored_dfs, original_stored = [], faults.stored
    monkeypatch.setattr(
        faults,
        "stored",
        lambda df, to: stored_dfs.append(df) or original_stored(df, to),
    )
    baseline = discover_plans()["sensor_fault_model"](session, networks[0]).toArrow()
    reading_shuffles = re.findall(
        r"Exchange\nInput .*line_no.*\n(.*)", get_physical_plan(stored_dfs[-1])
    )
    assert len(reading_shuffles) == 1 and "part#" in reading_shuffles[0]

    monkeypatch.setattr(faults, "_PART_READINGS", 30)
    assert_same_rows(
        discover_plans()["sensor_fault_model"](session, networks[0]), baseline
    )
    assert baseline.num_rows == 4 * 96


def assert_partitions_scale_with_input(
    session, networks, plan_name: str, *key_sets: set[str]
) -> None:
    """Assert that explicit partition counts grow and Spark adds no shuffle on ``key_sets``."""
    small, large = (
        get_shuffles(discover_plans()[plan_name](session, folder))
        for folder in networks
    )
    small_counts, large_counts = (
        [s.n_tasks for s in shuffles if s.is_sized] for shuffles in (small, large)
    )
    assert large_counts and min(large_counts) >= 2 * max(small_counts)
    assert not [
        s for s in large for keys in key_sets if keys <= s.keys and not s.is_sized
    ]


def test_rollup_partitions_scale_with_input(session, networks):
    assert_partitions_scale_with_input(
        session, networks, "period_rollups", {"location_id"}
    )


def test_restore_files_evaluates_only_requested_files(spark, folder):
    line_text = when(col("id") < 2, col("id").cast("string")).otherwise(
        raise_error("unwanted")
    )
    file_path = concat(floor(col("id") / 2).cast("string"), lit(".csv"))
    lines_df = (
        spark.range(8)
        .select(file_path, "id", line_text)
        .toDF("file_path", "line_no", "line_text")
    )
    restore_files(make_df(spark, [("0.csv",)], "file_path string"), lines_df, folder)
    assert folder.names() == ["0.csv"] and (folder / "0.csv").read_text() == "0\n1\n"


def test_ingest_uses_fewer_tasks_than_files(spark, folder, monkeypatch):
    session = spark.newSession()
    tracker = spark.sparkContext.statusTracker()
    job_ids = []
    root = StoragePath(session, folder)
    initial_conf = session.conf.getAll

    def record_job_ids(ingest, lines_df, batch):
        assert lines_df.count() == 300
        job_ids.extend(tracker.getJobIdsForGroup(str(session.streams.active[0].runId)))

    monkeypatch.setattr(Ingest, "take", record_job_ids)
    landing = write_landing_files(root, {f"{n}.csv": "line" for n in range(300)})
    Ingest(landing, Warehouse.at(root / "warehouse"), root / "ingest").run()
    stages = [
        tracker.getStageInfo(n)
        for job_id in job_ids
        for n in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(stage.numTasks for stage in stages) < 300
    assert not [
        key for key in session.conf.getAll.keys() - initial_conf if "sql" in key
    ]


def test_running_totals_are_kept_only_at_outage_boundaries(
    session, networks, monkeypatch
):
    row_counts = []
    original_join = monitoring.lookup_join

    def spy_lookup_join(facts_df, lookup_df, *keys, **options):
        row_counts.append(lookup_df.count())
        return original_join(facts_df, lookup_df, *keys, **options)

    monkeypatch.setattr(monitoring, "lookup_join", spy_lookup_join)
    assert (
        discover_plans()["outage_missed_precipitation"](session, networks[0]).count()
        == 4
    )
    assert row_counts == [8]


def test_large_export_is_parsed_by_multiple_tasks(spark, folder):
    session = spark.newSession()
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    session.conf.set("spark.sql.files.minPartitionNum", "4")
    text = make_export_text(["0,1.0,2.0"], ["0,2024-03-01T00:00,1.0,0.0"] * 120_000)
    df = Exports.read(
        write_landing_files(StoragePath(session, folder), {"long.csv": text})
    ).observation_rows()
    partition_stats = (
        df.groupBy(spark_partition_id()).agg(count("*"), F.sum("line_no")).collect()
    )
    assert max(stats[1] for stats in partition_stats) <= 64_000
    assert sum(stats[2] for stats in partition_stats) == sum(range(5, 120_005))


def test_replay_splits_single_partition_into_multiple_files(spark, folder):
    received_at = lit(START.isoformat()).cast("timestamp_ntz")
    df = spark.range(500_000, numPartitions=1).withColumn("received_at", received_at)
    replay(df, "received_at", folder, lambda stream: None)
    file_counts_df = (
        spark.read.parquet(folder.pattern).groupBy(input_file_name()).count()
    )
    assert sorted(row["count"] for row in file_counts_df.collect()) == [
        100_000,
        200_000,
        200_000,
    ]


def test_daily_metrics_batch_is_shuffled_once(session, networks, monkeypatch):
    batch_shuffles = []
    monkeypatch.setattr(
        MergeOnReadTable,
        "upsert",
        lambda _, df, batch: batch_shuffles.append(get_shuffles(df)),
    )
    discover_plans()["stream_daily_metrics"](session, networks[0])
    assert [shuffle.keys for shuffle in batch_shuffles[0]] == [
        {"period_start", "raw_location_hash"}
    ]


def test_diurnal_cycle_partitions_scale_with_input(session, networks):
    assert_partitions_scale_with_input(
        session, networks, "diurnal_cycle", {"period_start"}
    )


def test_daily_extremes_location_date_partitions_scale_with_input(session, networks):
    daily_keys = {"location_id", "period_start"}
    assert_partitions_scale_with_input(
        session, networks, "daily_extreme_stations", daily_keys
    )


def test_daily_extremes_date_partitions_scale_with_input(session, networks):
    assert_partitions_scale_with_input(
        session, networks, "daily_extreme_stations", {"period_start"}
    )


def test_skewed_date_is_prefiltered_before_final_ranking(spark, monkeypatch):
    row_counts = []
    original_top_per_key = history.top_per_key

    def spy_top_per_key(df, *args):
        row_counts.append(df.count())
        return original_top_per_key(df, *args)

    monkeypatch.setattr(history, "top_per_key", spy_top_per_key)
    rows = [(n, FIRST_DAY, float(n % 100), float(n in (5, 400))) for n in range(600)]
    locations_df = make_locations_df(spark, {99: (50.0, 8.0)})
    ranked_df = history.rank_daily_extremes(
        make_df(spark, rows, DAILY_SCHEMA), locations_df
    )
    expected = {
        "coldest": [0, 100, 200, 300, 400, 500, 1, 101, 201, 301],
        "warmest": [99, 199, 299, 399, 499, 599, 98, 198, 298, 398],
        "wettest": [5, 400],
    }
    assert sorted(
        ranked_df.select("category", "rank_no", "location_id", "latitude").collect()
    ) == [
        (category, rank, n, 50.0 if n == 99 else None)
        for category, ids in expected.items()
        for rank, n in enumerate(ids, 1)
    ]
    assert row_counts[-1] < 100


def test_superseded_exports_partitions_scale_with_input(session, networks):
    assert_partitions_scale_with_input(
        session, networks, "superseded_exports", {"observed_at"}
    )


def test_change_point_udf_processes_dense_area_one_block_at_a_time(spark, monkeypatch):
    rng = random.Random(1)
    original_list_slices = homogenisation.list_slices
    base_series = [rng.gauss(10, 4) for _ in range(120)]
    series = {
        n: [value + rng.gauss(0, 0.1) for value in base_series] for n in range(400)
    }
    series[7][60:] = [value + 4 for value in series[7][60:]]

    def bounded_list_slices(lists):
        if len(lists) > 200:
            raise ValueError(f"{len(lists)} series at once")
        return original_list_slices(lists)

    monkeypatch.setattr(homogenisation, "list_slices", bounded_list_slices)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    locations_df = make_locations_df(session, dict.fromkeys(series, (50.0, 8.0)))
    (change_point,) = homogenisation.detect_change_points(
        make_daily_df(session, series), locations_df
    ).collect()
    assert tuple(change_point) == (
        7,
        FIRST_DAY + timedelta(60),
        pytest.approx(4, abs=0.1),
    )


def test_site_merged_history_partitions_scale_with_input(session, networks):
    assert_partitions_scale_with_input(
        session, networks, "site_merged_history", {"period_start"}
    )


def test_station_redundancy_partitions_scale_with_input(session, networks):
    assert_partitions_scale_with_input(
        session, networks, "station_redundancy", {"period_start"}
    )


def test_temperature_spikes_partitions_scale_with_input(session, networks):
    assert_partitions_scale_with_input(
        session, networks, "temperature_spikes", {"raw_location_hash"}
    )
