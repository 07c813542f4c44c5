"""Tests for the contract shared by Parquet and JDBC tables, and for backend-specific behaviour."""

from __future__ import annotations

import math
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from gaugehouse.warehouse.catalog import Warehouse, open_table
from gaugehouse.warehouse.curated import merge_staging
from gaugehouse.warehouse.jdbc import Database, JdbcTable
from gaugehouse.warehouse.parquet import ParquetTable, Partitioning
from gaugehouse.warehouse.table import Batch, WarehouseError
from tests.support import make_df, only_readable, to_sorted_tuples

TABLE_SCHEMA = "id long not null, source_file string not null"


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, values, TABLE_SCHEMA)


@pytest.fixture(params=["parquet", "database"])
def table(request, spark, folder):
    storage = (
        folder / "a [b] 1%" if request.param == "parquet" else Database.embedded(spark)
    )
    table = open_table(storage, "things", StructType.fromDDL(TABLE_SCHEMA), "id")
    table.create()
    return table


def test_create_preserves_existing_rows(table, rows):
    assert (to_sorted_tuples(table.read()), table.highest("id")) == ([], 0)
    assert table.append(rows((7, "a"), (3, "b"))) == 2
    assert table.append(rows((5, "c"))) == 1
    table.create()
    assert (to_sorted_tuples(table.read()), table.highest("id")) == (
        [(3, "b"), (5, "c"), (7, "a")],
        7,
    )


def test_replace_with_empty_batch_is_noop(table, rows):
    table.append(rows((1, "a"), (2, "a")))
    assert table.replace(rows((2, "b"), (3, "b"))) == 2
    assert table.replace(rows()) == 0
    assert to_sorted_tuples(table.read()) == [(2, "b"), (3, "b")]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_not_null_violation_rejects_entire_write(table, rows, write):
    table.append(rows((1, "a")))
    with pytest.raises(WarehouseError, match="must not be null"):
        getattr(table, write)(rows((2, "b"), (3, None)).repartition(2))
    assert to_sorted_tuples(table.read()) == [(1, "a")]


def test_replace_matching_preserves_rows_from_other_source_files(table, rows):
    table.append(
        rows((1, "a"), (2, "b"), (3, "c"), (4, "d")).repartitionByRange(2, "id")
    )
    table.append(rows((5, "e")))
    table.replace_matching(rows((6, "a"), (7, "f")), "source_file")
    table.replace_matching(rows((8, "a"), (9, "d")), "source_file")
    assert to_sorted_tuples(table.read()) == [
        (2, "b"),
        (3, "c"),
        (5, "e"),
        (7, "f"),
        (8, "a"),
        (9, "d"),
    ]


def test_append_is_idempotent_per_batch(table, rows):
    assert table.append(rows((1, "a")), Batch("it's a stream", 0)) == 1
    assert table.append(rows((2, "a")), Batch("it's a stream", 0)) == 0
    assert table.append(rows((3, "a")), Batch("it's a stream", 1)) == 1
    assert table.append(rows((4, "a")), Batch("another", 0)) == 1
    assert to_sorted_tuples(table.read(), "id") == [(1,), (3,), (4,)]


def test_replace_matching_rewrites_only_affected_data_files(folder, rows):
    table = ParquetTable(folder, StructType.fromDDL(TABLE_SCHEMA))
    table.append(rows((1, "a"), (2, "b")).repartitionByRange(2, "id"))
    old_files = set(table.read().inputFiles())
    table.replace_matching(rows((3, "a")), "source_file")
    assert (len(old_files), len(old_files & set(table.read().inputFiles()))) == (2, 1)


def test_reader_keeps_snapshot_and_stale_commit_is_rejected(folder, rows):
    table = ParquetTable(folder, StructType.fromDDL(TABLE_SCHEMA))
    table.append(rows((1, "a")))
    snapshot_df = table.read()
    stale_manifest = table.manifest()
    table.replace(rows((2, "b")))
    stale_manifest.version += 1
    with pytest.raises(WarehouseError, match="someone else"):
        table.commit(stale_manifest)
    assert (to_sorted_tuples(snapshot_df), to_sorted_tuples(table.read())) == (
        [(1, "a")],
        [(2, "b")],
    )


def test_jdbc_task_retry_does_not_duplicate_rows(spark, rows):
    class RetriedOnceTable(JdbcTable):
        n_fills = 0

        def _fill(self, work_table, df):
            self.n_fills += 1
            return super()._fill(work_table, df.union(df) if self.n_fills == 1 else df)

    table = RetriedOnceTable(
        Database.embedded(spark), "things", StructType.fromDDL(TABLE_SCHEMA)
    )
    table.append(rows((1, "a")))
    assert (table.n_fills, to_sorted_tuples(table.read())) == (2, [(1, "a")])


def test_jdbc_values_round_trip_regardless_of_time_zone(strained_spark):
    schema = StructType.fromDDL(
        "day date, time timestamp_ntz, text string, number double"
    )
    values = [
        (date(2024, 3, 10), datetime(2024, 3, 10, 2, 30), ' Øst "x" ', 0.1),
        (date(1969, 12, 31), None, "", -1e300),
    ]
    table = JdbcTable(Database.embedded(strained_spark), "things", schema)
    table.replace(
        make_df(strained_spark, [*values, (None, None, None, math.nan)], schema)
    )
    assert to_sorted_tuples(table.read()) == [(None,) * 4, *reversed(values)]


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="plain table name"):
        JdbcTable(
            Database.embedded(spark),
            "a; DROP TABLE b",
            StructType.fromDDL(TABLE_SCHEMA),
        )


def test_errors_redact_passwords(spark):
    # The JDBC URL and password are dummy test values.
    database = Database(spark, "jdbc:nothing:here?password=sesame&user=u")
    with pytest.raises(WarehouseError, match=r"password=\*\*\*&user=u"):
        JdbcTable(database, "things", StructType.fromDDL(TABLE_SCHEMA)).read()


def test_long_keys_are_compared_without_truncation(table, rows):
    first_key, second_key = ("x" * 5000 + suffix for suffix in "ab")
    table.append(rows((1, first_key), (2, second_key)))
    table.replace_matching(rows((3, first_key)), "source_file")
    assert to_sorted_tuples(table.read(), "id") == [(2,), (3,)]


def test_expiring_old_manifest_does_not_roll_back_table(folder, rows):
    table = ParquetTable(folder, StructType.fromDDL(TABLE_SCHEMA))
    for row_id in range(3):
        table.replace(rows((row_id, "a")))
    Path(str(folder / "manifests/1.json")).unlink()
    assert to_sorted_tuples(table.read()) == [(2, "a")]


def test_replace_matching_prunes_unaffected_partitions(folder, rows):
    partitioning = Partitioning.by_hash("source_file", 16, "id")
    table = ParquetTable(folder, StructType.fromDDL(TABLE_SCHEMA), "id", partitioning)
    table.append(rows(*((n, f"{n}.csv") for n in range(100))))
    with only_readable(table, table.read().filter("source_file = '7.csv'")):
        table.replace_matching(rows((100, "7.csv")), "source_file")
    assert to_sorted_tuples(table.read(), "id") == [(n,) for n in range(101) if n != 7]


def test_merge_reads_only_partitions_for_staged_months(spark, folder):
    warehouse = Warehouse.at(folder)
    written_at = datetime(2024, 1, 1)
    daily_rows = [
        (month, 1, date(2023, month, 1), "day", 0.0, 0.0, None, written_at)
        for month in (1, 2, 3)
    ]
    metrics_table = warehouse.climate_metrics
    staged_fields = (date(2023, 2, 1), 0, 1.0, 2.0, *[None] * 3)
    metrics_table.append(make_df(spark, daily_rows, metrics_table.schema))
    warehouse.locations.append(
        make_df(spark, [(1, 1.0, 2.0)], warehouse.locations.schema)
    )
    warehouse.staging.append(
        make_df(spark, [(*staged_fields, 5.0, 0.0, "day")], warehouse.staging.schema)
    )
    with only_readable(metrics_table, metrics_table.read().filter("metric_id = 2")):
        merge_staging(warehouse, folder / "output")
    assert to_sorted_tuples(metrics_table.read(), "metric_id", "avg_temperature") == [
        (1, 0),
        (2, 5),
        (3, 0),
    ]
