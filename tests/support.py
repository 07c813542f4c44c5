"""Shared test data builders and assertion helpers."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugehouse import schemas
from gaugehouse.sources.files import StoragePath
from gaugehouse.warehouse.table import Table

LOCATION_HEADER = "location_id,latitude,longitude,elevation,utc_offset_seconds,timezone,timezone_abbreviation"
OBSERVATION_HEADER = "location_id,time,temperature_2m,precipitation"
DAILY_SCHEMA = "location_id long, period_start date, avg_temperature double, total_precipitation double"
FIRST_DAY = date(2022, 1, 1)


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    records = [dict(zip(schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema.toNullable()))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples, filling missing trailing columns with nulls."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, schema), schema.toNullable())


def make_daily_df(
    spark: SparkSession, series: Mapping[int, Sequence[float | None]]
) -> DataFrame:
    """Create consecutive daily rows from each location's temperatures, with zero precipitation."""
    rows = (
        (location_id, FIRST_DAY + timedelta(offset), value, 0.0)
        for location_id, values in series.items()
        for offset, value in enumerate(values)
    )
    return make_df(spark, rows, DAILY_SCHEMA)


def make_locations_df(
    spark: SparkSession, locations: Mapping[int, Sequence[float]]
) -> DataFrame:
    """Create a locations DataFrame from each ID's latitude, longitude and optional elevation."""
    return make_df(
        spark, ((id_, *coords) for id_, coords in locations.items()), schemas.LOCATIONS
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a snapshot directory of Parquet tables. Omitted tables are written empty."""
    for name, schema in schemas.TABLES.items():
        table = to_arrow_table(tables.get(name, ()), schema)
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=2000)
    return str(folder)


def make_export_text(
    locations: Sequence[str],
    observations: Sequence[str],
    location_header: str = LOCATION_HEADER,
    observation_header: str = OBSERVATION_HEADER,
) -> str:
    return "\n".join(
        [location_header, *locations, "", observation_header, *observations]
    )


def write_landing_files(folder: StoragePath, files: Mapping[str, str]) -> StoragePath:
    """Write files to the ``landing`` subdirectory of ``folder`` and return its path."""
    landing = Path(str(folder)) / "landing"
    landing.mkdir(exist_ok=True)
    for name, text in files.items():
        (landing / name).parent.mkdir(parents=True, exist_ok=True)
        (landing / name).write_bytes(text.encode())
    return folder / "landing"


@contextmanager
def only_readable(table: Table, required_df: DataFrame) -> Iterator[None]:
    """Temporarily corrupt files outside the partitions of ``required_df`` so reading them fails."""
    required_partitions = {
        Path(url).parent for (url,) in required_df.select(input_file_name()).collect()
    }
    urls = (
        url
        for url in table.read().inputFiles()
        if Path(url).parent not in required_partitions
    )
    paths_to_corrupt = [Path(unquote(urlparse(url).path)) for url in urls]
    original_contents = {path: path.read_bytes() for path in paths_to_corrupt}
    assert required_partitions and original_contents
    for path in original_contents:
        path.write_bytes(b"spoiled for the test")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def query_duckdb(table_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in a snapshot directory."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples.

    Floats are rounded and placed last in the sort key so floating-point noise cannot reorder rows.
    """
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.select(columns) if columns else table
    is_float = [pa.types.is_floating(dtype) for dtype in table.schema.types]
    column_order = sorted(range(len(is_float)), key=is_float.__getitem__)

    def sort_key(value: object) -> tuple:
        if value is None or value != value:
            return (value is not None, 0)
        return (2, round(value, 5) if isinstance(value, float) else value)

    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [sort_key(row[i]) for i in column_order])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table, error=1e-9
):
    """Assert that rows match in any order, using ``error`` as the absolute tolerance for floats."""

    def is_close(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return a == b or abs(a - b) <= error or (math.isnan(a) and math.isnan(b))
        return a == b

    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row)
        assert all(
            map(is_close, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    n_actual = len(actual_rows)
    n_expected = len(expected_rows)
    assert n_actual == n_expected
