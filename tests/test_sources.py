"""Tests for reading landing folders and restoring them from the archive tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PythonException

from gaugehouse import schemas
from gaugehouse.operators.export_views import audit_files
from gaugehouse.operators.joins import BROADCAST_LIMIT_SETTING
from gaugehouse.sources.archive import CHUNK_LINES, restore_files
from gaugehouse.sources.exports import Exports
from gaugehouse.sources.files import StoragePath
from gaugehouse.sources.landing import Listing, list_folder, read_listed_lines
from tests.support import (
    make_export_text,
    make_df,
    write_landing_files,
    get_physical_plan,
    to_sorted_tuples,
)


def test_line_numbers_are_preserved_when_both_sections_span_many_blocks(
    strained_spark, tmp_path
):
    locations = [f"{n},{n / 100},20,100,0,UTC,UTC" for n in range(3000)]
    observations = [f"{n % 3000},2024-01-01T00:00,{n},0" for n in range(5000)]
    text = make_export_text(locations, observations).replace("\n", "\r\n")
    exports = Exports.read(
        write_landing_files(StoragePath(strained_spark, tmp_path), {"large.csv": text})
    )

    assert exports.lines.select("block").distinct().count() > 10
    assert to_sorted_tuples(exports.lines, "line_no", "text") == list(
        enumerate(text.split("\r\n"), start=1)
    )
    assert exports.location_rows().count() == len(locations)
    actual = to_sorted_tuples(exports.observation_rows(), "line_no", "temperature_2m")
    assert actual == [(3004 + n, str(n)) for n in range(5000)]


def test_audit_reports_section_boundaries(folder):
    text = make_export_text(["0,10,20", "1,30,40"], ["0,2024-01-01T00:00,1,1"] * 3)
    landing = write_landing_files(
        folder, {"a.csv": text, "empty.csv": "", "old/a.csv": text}
    )
    assert to_sorted_tuples(
        audit_files(list_folder(landing), Exports.read(landing))
    ) == [
        ("a.csv", "ok", 2, 3, 4),
        ("empty.csv", "empty", 0, 0, None),
        ("old/a.csv", "ignored", 0, 0, None),
    ]


@pytest.mark.parametrize("name", ["a.csv", "_a.csv"])
def test_byte_order_mark_is_stripped_from_header(folder, name):
    exports = Exports.read(
        write_landing_files(
            folder, {name: "\ufeff" + make_export_text(["7,10,20"], [])}
        )
    )
    assert to_sorted_tuples(exports.location_rows(), "source_file", "location_id") == [
        (name, "7")
    ]


def test_landing_folder_name_may_contain_special_characters(folder):
    landing = folder / "in [2024] {a,b} 100%+"
    landing.make_folder()
    assert (
        Exports.read(
            write_landing_files(landing, {"a.csv": make_export_text(["7,10,20"], [])})
        ).n_sectioned
        == 1
    )


def test_only_top_level_csv_files_are_listed_as_exports(folder):
    ignored_files = {"a.CSV": "x", "a.csv.tmp": "x", "b.csv/c.csv": "x"}
    assert (
        Listing.of(folder / "absent").n_files
        == Listing.of(write_landing_files(folder, ignored_files)).n_files
        == 0
    )
    assert to_sorted_tuples(
        Listing.of(write_landing_files(folder, {"empty.csv": ""})).files
    ) == [("empty.csv", 0)]


def test_folder_is_listed_recursively(folder):
    paths = sorted(f"{a}/{b}/_{c}" for a in "ab" for b in "cd" for c in ("e", "f/g"))
    listing_df = list_folder(write_landing_files(folder, dict.fromkeys(paths, "")))
    assert to_sorted_tuples(listing_df, "file_path") == [(path,) for path in paths]


def test_many_files_with_wide_headers_are_read_without_shuffling_lines(spark, tmp_path):
    n_files, session = 400, spark.newSession()
    # At 64 bytes per block, the default broadcast limit fits two million blocks.
    session.conf.set(BROADCAST_LIMIT_SETTING, 64 * n_files)
    header = "time,temperature," + ",".join(f"sensor number {n}" for n in range(20))
    texts = (
        make_export_text(["0,1,2"], ["x"], observation_header=header + "x" * n)
        for n in range(2)
    )
    files = dict(zip((f"{n:080}.csv" for n in range(n_files)), [*texts] * n_files))
    observations_df = Exports.read(
        write_landing_files(StoragePath(session, tmp_path), files)
    ).observation_rows()
    assert "hashpartitioning" not in get_physical_plan(observations_df)
    assert observations_df.count() == n_files


@pytest.mark.parametrize("block_bytes", [1, 4, 1000])
def test_hidden_export_lines_are_read_exactly_once_for_any_block_size(
    folder, block_bytes
):
    hidden_files = [".csv", ".dot.csv", "_under.csv", "at 12:30.csv"]
    landing = write_landing_files(
        folder,
        dict.fromkeys([*hidden_files, "plain.csv", "_SUCCESS"], "abc\r\n\né\nlast"),
    )
    lines_df = read_listed_lines(landing, Listing.of(landing).hidden, block_bytes)
    expected = [
        (name, text) for name in hidden_files for text in ("", "abc", "last", "é")
    ]
    assert to_sorted_tuples(lines_df, "source_file", "text") == expected


@pytest.mark.parametrize("in_place", [True, False])
def test_restore_preserves_line_order(spark, folder, in_place):
    long_file_lines = [f"é{n}" for n in range(3 * CHUNK_LINES)]
    lines_by_path = {"long.csv": long_file_lines, "a/b c.csv": ["x\r", ""], "empty": []}
    lines = [
        (path, 2 * n - 9, text)
        for path in lines_by_path
        for n, text in enumerate(lines_by_path[path])
    ]
    files_df = make_df(spark, ([path] for path in lines_by_path), schemas.EXPORT_FILES)
    for _ in range(2):
        restore_files(
            files_df,
            make_df(spark, reversed(lines), schemas.EXPORT_LINES),
            folder,
            in_place,
        )
        for path, expected in lines_by_path.items():
            assert (
                Path(str(folder / path)).read_bytes().decode().split("\n")[:-1]
                == expected
            )


def test_restore_rejects_path_traversal(spark, folder):
    files_df = make_df(spark, [["../escaped.csv"]], schemas.EXPORT_FILES)
    with pytest.raises(PythonException, match="outside the landing folder"):
        restore_files(
            files_df, make_df(spark, [], schemas.EXPORT_LINES), folder / "landing"
        )
    assert not (folder / "escaped.csv").exists()
