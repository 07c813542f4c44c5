"""End-to-end CLI tests covering the warehouse lifecycle."""

from __future__ import annotations

from datetime import date

import pytest

from gaugehouse.cli import main
from gaugehouse.plans.snapshot import Snapshot
from gaugehouse.warehouse.jdbc import Database
from tests.support import make_export_text, write_landing_files, to_sorted_tuples


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, **options):
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        assert main([*args, *flags]) == 0
        return capsys.readouterr().out

    return run_command


def test_pipeline_runs_end_to_end_from_exports_to_analysis(spark, folder, run):
    text = make_export_text(
        ["0,10,20"], ["0,2024-01-01T00:00,4,1", "0,2024-01-02T00:00,6,0"]
    )
    landing = write_landing_files(folder, {"a.csv": text})
    warehouse_dir = folder / "warehouse"
    output = folder / "output"
    jdbc_url = Database.embedded(spark).url

    assert "|ok" in run("audit", landing=landing)
    run("create", warehouse=warehouse_dir)
    run("etl", landing=landing, warehouse=warehouse_dir)
    run(
        "ingest",
        "--replace-files",
        landing=landing,
        warehouse=warehouse_dir,
        state=folder / "state",
    )
    run("compact", warehouse=warehouse_dir)
    run("rebuild", warehouse=warehouse_dir, into="rebuilt")
    run("curate", warehouse=warehouse_dir, output=output)
    run("publish", warehouse=warehouse_dir, database=jdbc_url)
    run("anomalies", "--by-local-id", landing=landing, output=output)
    run("profile", landing=landing, output=output, fraction=1)

    assert "6.0 °C" in run("report", warehouse=jdbc_url)
    assert "2024-01-02" in run(
        "series", warehouse=warehouse_dir, table="rebuilt", label="10.000, 20.000"
    )
    run("plan", "location_baseline", tables=warehouse_dir, save=folder / "baseline")
    baseline_df = spark.read.parquet(str(folder / "baseline"))
    assert to_sorted_tuples(baseline_df, "n_days", "location_temp_mean") == [(2, 5.0)]


def test_follow_streams_from_input_directory(spark, odd_dir, folder, run):
    Snapshot(spark, odd_dir)["observation_rows"].write.parquet(str(folder / "inbox"))
    options = {
        "inbox": folder / "inbox",
        "station_rows": f"{odd_dir}/station_rows.parquet",
    }
    stdout = run("follow", "latest-conditions", state=folder / "state", **options)
    assert "b6ffaf4cf6ff788f93daeec5f033047dea5f5c6b" in stdout


def test_failed_job_logs_error_and_exits_nonzero(spark, folder, caplog):
    assert main(["profile", f"--landing={folder}", f"--output={folder}"]) == 1
    assert "no export" in caplog.text


def test_profiling_single_header_files_requires_plain_flag(spark, folder, run, caplog):
    landing = write_landing_files(
        folder, {"a.csv": "Name,Size\nx,1\nx,2", "b.csv": "size\n2"}
    )
    run("profile", landing=landing, output=folder, fraction=1)
    assert "need the plain option" in caplog.text
    run("profile", "--plain", landing=landing, output=folder, fraction=1)
    summary = (folder / "column_profile.csv").read_text().split()
    assert summary == [
        "stat,name,size",
        "count,2,3",
        "unique,1,2",
        "top,x,2",
        "freq,2,2",
    ]
    run("etl", landing=landing, warehouse=folder / "warehouse")
    assert all(f"Skipped {name}.csv: no_separator" in caplog.text for name in "ab")


def test_anomalies_accepts_custom_time_format(spark, folder, run):
    landing = write_landing_files(
        folder, {"a.csv": make_export_text(["0,10,20"], ["0,01.02.2024 03:00,4,1"])}
    )
    run("anomalies", landing=landing, output=folder, time_format="dd.MM.yyyy HH:mm")
    scored_df = spark.read.parquet(str(folder / "daily_temperature_anomalies.parquet"))
    assert to_sorted_tuples(scored_df, "period_start", "avg_temperature") == [
        (date(2024, 2, 1), 4.0)
    ]
