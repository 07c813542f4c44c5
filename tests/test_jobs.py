"""Tests for the anomaly, profile, report and publishing jobs, and for their sampling."""

from __future__ import annotations

import csv
import io
from datetime import date

import pytest

from gaugehouse import schemas
from gaugehouse.jobs.anomalies import run_anomalies
from gaugehouse.jobs.profile import PROFILE_OUTPUT, run_profile
from gaugehouse.jobs.report import run_report, run_series
from gaugehouse.operators.anomalies import (
    ANOMALY_FLAG_COLUMN,
    ZSCORE_COLUMN,
    compute_historical_scores,
)
from gaugehouse.operators.profile import unpivot_columns, profile_cells
from gaugehouse.operators.sampling import seeded_sample
from gaugehouse.plans.snapshot import Snapshot
from gaugehouse.warehouse.catalog import Warehouse
from tests.support import (
    make_daily_df,
    make_export_text,
    make_df,
    write_landing_files,
    to_sorted_tuples,
)


def test_spike_needs_nine_days_to_be_flagged_and_constant_series_is_not_flagged(spark):
    series = {
        1: [10.0] * 8 + [40.0],
        2: [10.0] * 7 + [40.0],
        3: [0.1] * 20 + [None],
        4: [7.0],
    }
    scored_df = compute_historical_scores(make_daily_df(spark, series), "location_id")
    assert to_sorted_tuples(
        scored_df.filter(ANOMALY_FLAG_COLUMN), "location_id", ZSCORE_COLUMN
    ) == [(1, pytest.approx(8 / 3))]
    assert set(
        to_sorted_tuples(
            scored_df.filter("location_id > 2"), "location_temp_std", ZSCORE_COLUMN
        )
    ) == {(None, 0.0)}


def test_anomaly_job_accepts_threshold_and_overwrites_output(spark, folder):
    text = make_export_text(
        ["0,10,20"], [f"0,2024-01-0{n}T00:00,{n},0" for n in (1, 2, 3)]
    )
    landing = write_landing_files(folder, {"a.csv": text})
    run_anomalies(landing, folder)
    scored_df = spark.read.parquet(str(run_anomalies(landing, folder, threshold=1.0)))
    assert to_sorted_tuples(scored_df, ANOMALY_FLAG_COLUMN, ZSCORE_COLUMN) == [
        (False, 0.0),
        (True, -1.0),
        (True, 1.0),
    ]


def test_anomaly_job_requires_both_measures(folder):
    text = make_export_text(
        ["0,10,20"], [], observation_header="location_id,time,temperature"
    )
    with pytest.raises(ValueError, match="precipitation"):
        run_anomalies(write_landing_files(folder, {"a.csv": text}), folder)


def test_profile_job_writes_single_csv_with_one_row_per_statistic(folder):
    rows = ['b,"1,0"', 'a,"1,0",NA', "a,", "b,2"]
    landing = write_landing_files(
        folder, {"a.csv": make_export_text(["0,1,2"], rows, observation_header="x,Y,z")}
    )
    (folder / PROFILE_OUTPUT).write_text("an earlier, longer profile " * 20)
    run_profile(landing, folder, fraction=1.5)
    assert list(csv.reader(io.StringIO((folder / PROFILE_OUTPUT).read_text()))) == [
        ["stat", "x", "y", "z"],
        ["count", "4", "3", "0"],
        ["unique", "2", "2", "0"],
        ["top", "a", "1,0", ""],
        ["freq", "2", "2", ""],
    ]


def test_profiles_arbitrary_dataframe(spark):
    df = make_df(spark, [(1.5,), (1.5,), (None,)], "`pm2.5` double")
    assert to_sorted_tuples(profile_cells(unpivot_columns(df))) == [
        ("pm2.5", 2, 1, "1.5", 2)
    ]


def test_samples_are_nested_and_depend_on_seed_but_not_partitioning(spark):
    df = spark.range(2000).selectExpr("'a.csv' AS source_file", "id AS line_no")

    def sample_rows(source_df=df, **options):
        return set(to_sorted_tuples(seeded_sample(source_df, **options)))

    assert (
        sample_rows(fraction=0)
        < sample_rows(fraction=0.05)
        < sample_rows()
        < sample_rows(fraction=1)
    )
    assert sample_rows(df.repartition(5)) == sample_rows() != sample_rows(seed=1)
    assert 150 < len(sample_rows()) < 250 and len(sample_rows(fraction=2)) == 2000
    with pytest.raises(ValueError, match="negative"):
        sample_rows(fraction=-0.1)


def test_report_merges_nearby_stations_and_does_not_forward_fill(spark, folder):
    days = [(1, 10.0, 5.0), (2, 10.0004, None), (1, 9.0, -0.25)]
    rows = [
        (date(2024, 1, day), 0, lat, 20.0, *[None] * 3, temp, 1.0, "day")
        for day, lat, temp in days
    ]
    warehouse = Warehouse.at(folder)
    warehouse.staging.replace(make_df(spark, rows, schemas.STAGING))

    columns = ["label_position", "location_label", "n_daily_rows", "temperature_text"]
    assert to_sorted_tuples(run_report(warehouse), *columns) == [
        (1, "10.000, 20.000", 2, None),
        (2, "9.000, 20.000", 1, "-0.2 °C"),
    ]
    series_df = run_series(warehouse, label="10.000, 20.000")
    assert to_sorted_tuples(series_df, "newest_position", "avg_temperature") == [
        (1, None),
        (2, 5.0),
    ]
    assert run_series(warehouse, label="nowhere").isEmpty()


def test_report_can_read_curated_history(spark, odd_dir):
    tables = Snapshot(spark, odd_dir)
    report_df = run_report(
        tables.warehouse("locations", "climate_metrics"), "climate_metrics"
    )
    n_days = tables.days().filter("location_id = 7").count()
    assert ("10.200, 20.100", n_days) in to_sorted_tuples(
        report_df, "location_label", "n_daily_rows"
    )


@pytest.mark.parametrize("address", ["jdbc:nothing:here", None])
def test_report_warns_and_returns_no_rows_for_unreadable_or_empty_table(
    spark, folder, caplog, address
):
    assert run_report(Warehouse.open(spark, address or folder)).isEmpty()
    assert "empty" in caplog.text
