"""End-to-end tests for batch ETL and incremental ingest, from files on disk to warehouse tables."""

from __future__ import annotations

import json
from datetime import date, datetime

import pytest

from gaugehouse.jobs.etl import run_etl
from gaugehouse.jobs.transform import ExportTransformer
from gaugehouse.operators.export_views import audit_files
from gaugehouse.sources.exports import Exports
from gaugehouse.sources.landing import Listing, list_folder
from gaugehouse.streaming.ingest import Ingest
from gaugehouse.warehouse.catalog import Warehouse
from gaugehouse.warehouse.jdbc import Database
from gaugehouse.warehouse.table import Batch
from tests.support import (
    assert_same_rows,
    make_export_text,
    write_landing_files,
    to_sorted_tuples,
)

DAY = date(2024, 1, 1)
TWO_STATION_EXPORT = make_export_text(
    ["0,10.0,20.0,100.0,0,UTC,UTC", "1,30.0,40.0,200.0,0,UTC,UTC"],
    [
        "0,2024-01-01T00:00,10.0,1.0",
        "0,2024-01-01T01:00,12.0,0.0",
        "1,2024-01-01T00:00,5.0,0.5",
    ],
)
OVERLAPPING_EXPORT = make_export_text(
    ["0,50,60,7", "1,10.0000001,20"],
    ["0,2024-01-01T02:00,30,", "1,2024-01-01T02:00,14,"],
)


@pytest.fixture
def warehouse(folder):
    return Warehouse.at(folder / "warehouse")


@pytest.mark.parametrize("kind", ["parquet", "database"])
def test_etl_populates_warehouse_and_preserves_location_ids(
    spark, folder, warehouse, kind
):
    warehouse = (
        warehouse if kind == "parquet" else Warehouse.at(Database.embedded(spark))
    )
    loaded_at = datetime(2024, 2, 1)
    report = run_etl(
        write_landing_files(folder, {"b.csv": TWO_STATION_EXPORT}),
        warehouse,
        loaded_at=loaded_at,
    )

    assert (report.locations.n_inserted, report.metrics.n_rows, report.raw.n_rows) == (
        2,
        2,
        3,
    )
    assert to_sorted_tuples(warehouse.staging.read()) == [
        (DAY, 0, 10.0, 20.0, 100.0, "UTC", "UTC", 11.0, 1.0, "day"),
        (DAY, 1, 30.0, 40.0, 200.0, "UTC", "UTC", 5.0, 0.5, "day"),
    ]
    raw_rows = to_sorted_tuples(
        warehouse.raw_climate.read(), "location_id", "created_at", "payload"
    )
    assert [row[:2] for row in raw_rows] == [
        (1, loaded_at),
        (1, loaded_at),
        (2, loaded_at),
    ]
    assert json.loads(raw_rows[-1][-1]) == {
        "time": "2024-01-01T00:00",
        "temperature_2m": 5.0,
        "precipitation": 0.5,
        "utc_offset_seconds": 0,
    }

    run_etl(
        write_landing_files(folder, {"a.csv": OVERLAPPING_EXPORT}),
        warehouse,
        replace_files=True,
    )
    locations = to_sorted_tuples(
        warehouse.locations.read(), "location_id", "latitude", "elevation"
    )
    assert locations == [(1, 10.0, None), (2, 30.0, 200.0), (3, 50.0, 7.0)]
    assert to_sorted_tuples(warehouse.staging.read(), "avg_temperature") == [
        (5.0,),
        (12.0,),
        (30.0,),
    ]
    assert warehouse.raw_climate.read().count() == 5

    run_etl(folder / "landing", warehouse)
    ids = to_sorted_tuples(warehouse.raw_climate.read(), "id")
    assert len(ids) == len(set(ids)) == 10


def test_payload_contains_all_non_location_fields(folder, warehouse):
    text = make_export_text(
        ['0,1,2,"Hill, ""top""",lost,NA,'],
        ['0,01.02.2024 03:00,1e1,warm, a\\b ,NA,"{x}"'],
        "Station ID,lat,lon,Site,Remark,Owner,Blank",
        'Station ID,time,Temperature,precipitation,Remark,Wind,"PM""2.5"',
    )
    run_etl(
        write_landing_files(folder, {"a.csv": text}),
        warehouse,
        time_formats=["dd.MM.yyyy HH:mm"],
    )
    [(observed_at, payload)] = to_sorted_tuples(
        warehouse.raw_climate.read(), "observed_at", "payload"
    )
    assert observed_at == datetime(2024, 2, 1, 3)
    assert json.loads(payload) == {
        "time": "01.02.2024 03:00",
        "temperature": 10.0,
        "remark": " a\\b ",
        'pm"2.5': "{x}",
        "site": 'Hill, "top"',
        "owner": "NA",
    }


@pytest.mark.parametrize(
    ("files", "warning"),
    [
        ({}, "no export"),
        ({"plain.csv": "a,b\n1,2"}, "Skipped 1 exports"),
        (
            {"a.csv": TWO_STATION_EXPORT.replace(",time,", ",when,")},
            "no time or no measure",
        ),
        (
            {"a.csv": make_export_text(["0,1,2"], ["x"], observation_header="time")},
            "no measure",
        ),
    ],
)
def test_invalid_input_warns_and_writes_nothing(
    folder, warehouse, caplog, files, warning
):
    report = run_etl(write_landing_files(folder, files), warehouse)
    assert warning in caplog.text
    assert report.locations is None and not warehouse.home.exists()


def test_raw_load_can_be_skipped(folder, warehouse):
    report = run_etl(
        write_landing_files(folder, {"a.csv": TWO_STATION_EXPORT}),
        warehouse,
        skip_raw=True,
    )
    assert (
        report.metrics.n_rows,
        report.raw,
        warehouse.raw_climate.read().count(),
    ) == (2, None, 0)


def test_incremental_ingest_matches_batch_load(folder, warehouse):
    def read_tables(target_warehouse):
        raw_df = target_warehouse.raw_climate.read().join(
            target_warehouse.locations.read(), "location_id"
        )
        return target_warehouse.staging.read(), raw_df.select(
            "raw_location_hash", "elevation", "payload"
        )

    def ingest(files):
        Ingest(write_landing_files(folder, files), warehouse, folder / "state").run(
            max_files_per_batch=1
        )

    ingest({"c.csv": TWO_STATION_EXPORT})
    ingest(
        {
            "a.csv": OVERLAPPING_EXPORT,
            "_copy.csv": TWO_STATION_EXPORT.replace("100.0", "101.0"),
        }
    )
    tables = warehouse.locations, warehouse.raw_climate, warehouse.staging
    manifests = [table.manifest() for table in tables]
    ingest({})
    assert [table.manifest() for table in tables] == manifests

    batch_warehouse = Warehouse.at(folder / "at once")
    run_etl(folder / "landing", batch_warehouse)
    for actual_df, expected_df in zip(
        read_tables(warehouse), read_tables(batch_warehouse)
    ):
        assert_same_rows(actual_df, expected_df)


def test_batch_replay_is_idempotent(folder, warehouse):
    landing = write_landing_files(folder, {"a.csv": TWO_STATION_EXPORT})
    ingest = Ingest(landing, warehouse, folder / "state")
    for _ in range(2):
        ingest.take(Listing.of(landing).lines(), Batch("stream", 0))
    assert warehouse.raw_climate.read().count() == 3
    assert to_sorted_tuples(ingest.read(), "n_readings", "n_files") == [(1, 1), (2, 1)]


def test_interrupted_load_exposes_no_raw_rows_and_retry_preserves_ids(
    folder, warehouse, monkeypatch
):
    def interrupt_commit(manifest):
        raise KeyboardInterrupt

    landing = write_landing_files(folder, {"a.csv": TWO_STATION_EXPORT})
    warehouse.create()
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(warehouse.raw_climate, "commit", interrupt_commit)
        run_etl(landing, warehouse, replace_files=True)
    locations = to_sorted_tuples(warehouse.locations.read())
    assert len(locations) == 2 and warehouse.raw_climate.read().isEmpty()

    run_etl(landing, warehouse, replace_files=True)
    assert to_sorted_tuples(warehouse.locations.read()) == locations
    assert warehouse.raw_climate.read().count() == 3


def test_every_skipped_export_is_reported(folder, warehouse):
    text_by_reason = {
        "empty": "",
        "no_separator": "a,b\n1,2",
        "no_locations": "a,b\n\ntime\nx",
    }
    skipped = sorted(
        (f"{reason} {n}.csv", reason) for reason in text_by_reason for n in range(5)
    )
    files = {name: text_by_reason[reason] for name, reason in skipped} | {
        "a.csv": TWO_STATION_EXPORT
    }
    report = run_etl(write_landing_files(folder, files), warehouse, skip_raw=True)
    assert (report.n_exports, report.n_skipped, to_sorted_tuples(report.skipped)) == (
        16,
        15,
        skipped,
    )


def test_each_export_is_read_once_regardless_of_file_name(folder, warehouse):
    names = [".a.csv", "12:30.csv", "_a.csv", "_metadata.csv", "_site=1.csv", "a.csv"]
    text = make_export_text(
        ["0,10,20"], ["0,2024-01-01T00:00,1,1", "0,2024-01-01T01:00,1,2"]
    )
    landing = write_landing_files(
        folder, dict.fromkeys([*names, "x.csv/inside.csv"], text)
    )

    report = run_etl(landing, warehouse)
    assert (report.n_exports, report.n_skipped, report.raw.n_rows) == (6, 0, 12)
    assert to_sorted_tuples(warehouse.staging.read(), "total_precipitation") == [
        (18.0,)
    ]
    audit = to_sorted_tuples(audit_files(list_folder(landing), Exports.read(landing)))
    assert audit.pop() == ("x.csv/inside.csv", "ignored", 0, 0, None)
    assert audit == [(name, "ok", 1, 2, 3) for name in names]
    ingest = Ingest(landing, Warehouse.at(folder / "other"), folder / "state")
    ingest.run()
    assert to_sorted_tuples(
        ingest.read(), "n_readings", "n_files", "total_precipitation"
    ) == [(12, 6, 18.0)]


def test_ingest_is_deferred_until_an_export_has_a_measure_column(folder, warehouse):
    (folder / "earlier").make_folder()
    run_etl(
        write_landing_files(folder / "earlier", {"a.csv": TWO_STATION_EXPORT}),
        warehouse,
    )
    tables = warehouse.locations, warehouse.raw_climate, warehouse.staging
    manifests = [table.manifest() for table in tables]
    no_measure_export = make_export_text(
        ["0,70,80"], ["0,2024-01-01T00:00"], observation_header="location_id,time"
    )

    def ingest(files):
        Ingest(write_landing_files(folder, files), warehouse, folder / "state").run()

    ingest({"bare.csv": no_measure_export, "_bare.csv": no_measure_export})
    assert [table.manifest() for table in tables] == manifests
    for files in ({"b.csv": OVERLAPPING_EXPORT}, {}):
        ingest(files)
        assert to_sorted_tuples(warehouse.staging.read(), "avg_temperature") == [
            (None,),
            (14.0,),
            (30.0,),
        ]
        assert warehouse.raw_climate.read().count() == 3 + 4


def test_transforms_selected_files_without_a_warehouse(folder):
    landing = write_landing_files(
        folder, {"a.csv": TWO_STATION_EXPORT, "b.csv": OVERLAPPING_EXPORT}
    )
    transformer = ExportTransformer(Exports.of_files([landing / "a.csv"]))
    assert to_sorted_tuples(
        transformer.metrics(), "avg_temperature", "total_precipitation"
    ) == [(5, 0.5), (11, 1)]
    payload_keys = ["precipitation", "temperature_2m", "time", "utc_offset_seconds"]
    assert [
        row.member_name for row in transformer.payload_names().collect()
    ] == payload_keys
    assert [
        sorted(json.loads(row.payload)) for row in transformer.raw_rows().collect()
    ] == [payload_keys] * 3
    with pytest.raises(FileNotFoundError):
        Exports.of_files([landing / "a.csv", landing / "absent.csv"])
