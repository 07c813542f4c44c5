"""Tests for the streaming jobs with corrections, late-arriving data, crashes and long histories."""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from gaugehouse import schemas
from gaugehouse.plans.definitions import load_sql_definition
from gaugehouse.plans.snapshot import Snapshot
from gaugehouse.streaming import store
from gaugehouse.streaming.follow import process_inbox
from gaugehouse.streaming.observations import DistinctReadings, LateArrivals
from gaugehouse.streaming.replay import split_into_deliveries
from gaugehouse.warehouse.parquet import ParquetTable
from gaugehouse.warehouse.table import Batch
from tests.support import (
    assert_same_rows,
    make_df,
    only_readable,
    query_duckdb,
    to_sorted_tuples,
)

START = datetime(2024, 3, 10)

# Maps each job to its plan name, source table and arrival-order column.
JOBS = {
    "daily-metrics": ("stream_daily_metrics", "observation_rows", "received_at"),
    "distinct-readings": (
        "stream_distinct_readings",
        "observation_rows",
        "received_at",
    ),
    "latest-conditions": (
        "stream_latest_conditions",
        "observation_rows",
        "received_at",
    ),
    "heavy-rain": ("stream_heavy_rain_windows", "observation_rows", "received_at"),
    "late-arrivals": ("stream_late_arrivals", "observation_rows", "received_at"),
    "locations": ("stream_location_upsert", "station_rows", "received_at"),
    "anomaly-alerts": ("stream_anomaly_alerts", "climate_metrics", "created_at"),
    "rain-events": ("stream_rain_events", "raw_climate", "created_at"),
}


@pytest.fixture(scope="module")
def survivors(spark, odd_dir):
    """Run every job, injecting one crash after each table's commit in the second batch.

    Return a future per job that resolves to its state folder and result after recovery.
    """
    original_commit = ParquetTable.commit
    crashed_tables = set()
    crash_enabled_dirs = set()

    def commit_and_crash(table, manifest):
        original_commit(table, manifest)
        if (
            str(table).startswith(tuple(crash_enabled_dirs))
            and str(table) not in crashed_tables
        ):
            crashed_tables.add(str(table))
            raise RuntimeError("made-up crash")

    def run_with_restarts(job):
        _, source_table, arrival_col = JOBS[job]
        tables = Snapshot(spark, odd_dir)
        state_dir = tables.workspace
        inbox = tables.workspace / "inbox"
        reference_data = tables["station_rows"], tables.warehouse("locations")
        for delivery_df in split_into_deliveries(
            tables[source_table], arrival_col, n=2
        ):
            delivery_df.write.mode("append").parquet(str(inbox))
            result_df = None
            while result_df is None:
                try:
                    result_df = process_inbox(job, inbox, state_dir, *reference_data)
                except StreamingQueryException as error:
                    assert "made-up crash" in str(error)
            crash_enabled_dirs.add(str(state_dir))
        assert any(table.startswith(str(state_dir)) for table in crashed_tables)
        return state_dir, result_df

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(4) as pool:
        patch.setattr(ParquetTable, "commit", commit_and_crash)
        return {job: pool.submit(run_with_restarts, job) for job in JOBS}


@pytest.mark.parametrize("job", JOBS)
def test_crashes_between_writes_cause_no_data_loss_or_duplicates(
    survivors, odd_dir, job
):
    _, result_df = survivors[job].result()
    expected = query_duckdb(odd_dir, load_sql_definition(JOBS[job][0]))
    common_columns = [name for name in expected.column_names if name != "previous_id"]
    assert_same_rows(result_df.select(common_columns), expected.select(common_columns))


def test_side_outputs_are_correct_after_crash_recovery(survivors, odd_dir):
    state_dir, counts_df = survivors["late-arrivals"].result()
    n_late = sum(n for (n,) in to_sorted_tuples(counts_df, "n_late"))
    assert LateArrivals(state_dir, None).late_readings.read().count() == n_late > 0

    state_dir, _ = survivors["distinct-readings"].result()
    quarantine_sql = load_sql_definition("observation_quarantine")
    expected = query_duckdb(
        odd_dir, f"SELECT line_no, reason FROM ({quarantine_sql}) WHERE is_rejected"
    )
    quarantined_df = DistinctReadings(state_dir, None).quarantine.read()
    assert to_sorted_tuples(quarantined_df, "line_no", "reason") == to_sorted_tuples(
        expected
    )


@pytest.fixture
def deliver(spark, folder):
    stations_df = make_df(spark, [("a.csv", 1, "0", "10", "20")], schemas.STATION_ROWS)

    def run(job, schema, *rows):
        make_df(spark, rows, schema).write.mode("append").parquet(str(folder / "inbox"))
        return process_inbox(job, folder / "inbox", folder / "state", stations_df)

    return run


def make_observation(line_no, temperature, precipitation, received_day):
    fields = "0", "2024-03-10T02:30", temperature, precipitation, None, None, None
    return ("a.csv", line_no, *fields, START + timedelta(received_day))


def test_stale_record_does_not_overwrite_newer_correction(deliver):
    deliver(
        "daily-metrics",
        schemas.OBSERVATION_ROWS,
        make_observation(1, "NA", "2", received_day=5),
    )
    daily_df = deliver(
        "daily-metrics", schemas.OBSERVATION_ROWS, make_observation(2, "9", "9", 1)
    )
    assert to_sorted_tuples(
        daily_df, "n_replaced", "avg_temperature", "total_precipitation"
    ) == [(1, None, 2.0)]


def test_window_is_retracted_when_it_falls_below_threshold(deliver):
    assert (
        deliver(
            "heavy-rain", schemas.OBSERVATION_ROWS, make_observation(1, "", "20", 1)
        ).count()
        == 4
    )
    assert deliver(
        "heavy-rain", schemas.OBSERVATION_ROWS, make_observation(2, "", "-1", 2)
    ).isEmpty()


def test_late_row_merges_two_rain_events(deliver):
    def process_rain_readings(*readings):
        rows = (
            (
                hour,
                1,
                START + timedelta(hours=hour),
                json.dumps({"precipitation": mm}),
                "a",
                START,
            )
            for hour, mm in readings
        )
        events_df = deliver("rain-events", schemas.RAW_CLIMATE, *rows)
        return to_sorted_tuples(events_df, "n_wet_times", "total_precipitation")

    assert process_rain_readings((0, 1), (12, 2)) == [(1, 1.0), (1, 2.0)]
    assert process_rain_readings((6, 4), (0, 3), (12, 1)) == [(3, 9.0)]


def test_compaction_preserves_latest_rows_and_committed_batch_ids(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_EVERY", 3)
    table = store.MergeOnReadTable(folder, "key long, value string", ["key"])
    changes = [[(1, "a"), (2, "a")], [(1, "b")], [(2, None, True)], [(3, "c")]]
    for batch_id in (0, 1, 2, 1, 3):
        batch_df = make_df(
            spark, changes[batch_id], "key long, value string, is_removed boolean"
        )
        table.upsert(batch_df, Batch("stream", batch_id))
    assert table.version == 5 and to_sorted_tuples(table.read()) == [(1, "b"), (3, "c")]


def test_late_batch_reads_only_its_month_partition_and_log_is_compacted(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(store, "COMPACT_EVERY", 2)
    schema = "period_start date, value long"
    log = store.MonthPartitionedLog(folder, schema)
    for batch_id, month in enumerate((1, 2, 2, 2)):
        log.append(
            make_df(spark, [(date(2024, month, 1), batch_id)], schema),
            Batch("stream", batch_id),
        )
    assert len(log.manifest().paths) == 2 and log.manifest().holds(Batch("stream", 3))
    late_keys = store.AffectedKeys(
        make_df(spark, [(date(2024, 1, 1), 9)], schema), ["period_start"]
    )
    with only_readable(log, log.read().filter("value = 0")):
        assert to_sorted_tuples(late_keys.of(log), "value") == [(0,)]
    assert to_sorted_tuples(log.read(), "value") == [(0,), (1,), (2,), (3,)]
