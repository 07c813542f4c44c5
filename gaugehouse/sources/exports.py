"""Parser for the two-section export format.

An export contains a location header and location rows, an empty line, and then an observation
header and observation rows. The length of the first section and both headers vary between files, so
Spark's CSV reader cannot parse it. This module numbers the lines once, locates each file's headers
relative to its separator, and joins two small lookup tables back to the lines: one with five
numbers per block, and one with a layout per distinct header pair. No step loads a whole file into
memory, and the query plan is independent of the number of files and headers.
"""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cache, cached_property, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnull,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gaugehouse.functions.fields import (
    LOCATION_COLUMN_ALIASES,
    OBSERVATION_COLUMN_ALIASES,
    UTC_OFFSET_COLUMN,
    columns_except,
    parse_header_names,
    find_column_index,
    split_fields,
)
from gaugehouse.functions.payloads import with_json_keys
from gaugehouse.operators.joins import Lookup
from gaugehouse.scratch import checkpoint, create_scratch_folder
from gaugehouse.session import many_small_files
from gaugehouse.sources.files import StoragePath
from gaugehouse.sources.landing import Listing

# Map each role (canonical field name) to the archive column that stores its raw text.
_LOCATION_COLUMNS = {
    role: role for role in (*LOCATION_COLUMN_ALIASES, UTC_OFFSET_COLUMN)
} | {"id": "location_id"}
_OBSERVATION_COLUMNS = {
    "id": "location_id",
    "time": "time_text",
    "temperature": "temperature_2m",
    "precipitation": "precipitation",
}

# A block is keyed by the partition that staged it and a hash of its file name and offset.
_BLOCK_KEY = ("task", "block_hash")
_BLOCK_NAME = ("source_file", "block")
_HEADERS = ("location_header", "observation_header")
_LAYOUT = ("location", "observation", "columns", "text_columns")
# Parquet row group size, which sets the granularity of input splits and data skipping.
_LINES_PER_CHUNK = 16_000
# Spark packs the largest files into the same task, so uniform file sizes avoid task skew.
_MAX_LINES_PER_FILE = 4 * _LINES_PER_CHUNK


class Exports:
    """A snapshot of export files, staged as numbered lines in the ``scratch`` folder.

    Text files have no row numbers, and generated IDs depend on how the scan is partitioned. Staging
    makes the IDs stable and ensures the landing folder's many small files are scanned only once.
    """

    def __init__(self, lines: DataFrame, scratch: StoragePath | None = None) -> None:
        spark = lines.sparkSession
        staging_path = (scratch or create_scratch_folder(spark, "exports")) / "lines"
        indexed_lines = lines.withColumns(
            {
                "serial": monotonically_increasing_id(),
                "task": spark_partition_id(),
                "block_hash": xxhash64(*_BLOCK_NAME),
                "is_empty": col("text") == "",
            }
        )
        write_options = {
            "parquet.block.row.count.limit": _LINES_PER_CHUNK,
            "maxRecordsPerFile": _MAX_LINES_PER_FILE,
        }
        with many_small_files(spark):
            indexed_lines.write.options(**write_options).parquet(str(staging_path))
        self._copy = spark.read.schema(indexed_lines.schema).parquet(
            staging_path.pattern
        )

    @classmethod
    def read(cls, folder: StoragePath, scratch: StoragePath | None = None) -> Exports:
        """Read all exports in a landing folder."""
        return cls(Listing.of(folder).lines(), scratch)

    @classmethod
    def require(
        cls, folder: StoragePath, scratch: StoragePath | None = None
    ) -> Exports:
        """Like `read`, but raise ``FileNotFoundError`` if the folder contains no exports."""
        listing = Listing.of(folder)
        if not listing.n_files:
            raise FileNotFoundError(f"There is no export in {folder}")
        return cls(listing.lines(), scratch)

    @classmethod
    def of_files(
        cls, files: Sequence[StoragePath], scratch: StoragePath | None = None
    ) -> Exports:
        """Read the given exports from any folders. They must exist and have unique file names."""
        names_by_folder, line_dfs = defaultdict(list), []
        for file in files:
            folder, name = posixpath.split(str(file))
            names_by_folder[folder or "."].append(name)
        if not files or len(set().union(*names_by_folder.values())) < len(files):
            raise ValueError("Expected one or more exports with different names")
        for folder, requested_names in names_by_folder.items():
            listing = Listing.of(StoragePath(files[0].spark, folder))
            is_requested = col("source_file").isin(requested_names)
            if listing.files.filter(is_requested).count() < len(requested_names):
                raise FileNotFoundError(f"Not all chosen files are exports in {folder}")
            line_dfs.append(listing.lines().filter(is_requested))
        return cls(reduce(DataFrame.union, line_dfs), scratch)

    @property
    def files(self) -> DataFrame:
        """Per non-empty export: ``n_lines``, ``n_empty`` and the first empty line's number."""
        first_blocks = self._blocks.rows.filter(_is_first_block())
        return first_blocks.select("source_file", "n_lines", "n_empty", "separator_no")

    @property
    def lines(self) -> DataFrame:
        """Every line's ``text`` and 1-based ``line_no``, with its file's ``separator_no``."""
        return _with_line_numbers(self._copy, self._blocks)

    @property
    def layouts(self) -> DataFrame:
        """The observation header's line number and both layouts for each export with sections.

        The ``location`` and ``observation`` structs contain the ``header`` line, its normalised
        column ``names`` and the ``index`` of each role. ``columns`` lists the observation columns,
        and ``text_columns`` is the subset stored as strings in the payload.
        """
        files = self._sections.rows.filter(_is_first_block())
        files = files.select("source_file", "header_no", "layout_id")
        return self._layouts.attach(files, spread=["source_file"]).drop("layout_id")

    @property
    def n_sectioned(self) -> int:
        """The number of exports that have sections."""
        return self._sections.figures["n_files"]

    @property
    def roles(self) -> frozenset[str]:
        """The observation roles present in at least one export's header."""
        return frozenset(
            role for role in OBSERVATION_COLUMN_ALIASES if self._layouts.figures[role]
        )

    def location_rows(self) -> DataFrame:
        """Return location rows as raw strings in archive columns, with ``fields`` and layouts."""
        lines = self._heads.filter(col("line_no").between(2, col("separator_no") - 1))
        lines = self._sections.attach(lines, spread=["line_no"])
        return self._as_rows(lines, "location", _LOCATION_COLUMNS)

    def observation_rows(self) -> DataFrame:
        """Return observation rows as raw strings in archive columns, with ``fields`` and layouts.

        Filters on file and line number, such as sampling, are pushed down ahead of field splitting.
        """
        lines = _with_line_numbers(self._copy.filter(~col("is_empty")), self._sections)
        lines = lines.filter(col("line_no") > col("header_no"))
        return self._as_rows(lines, "observation", _OBSERVATION_COLUMNS)

    def _as_rows(
        self, lines: DataFrame, section: str, columns: Mapping[str, str]
    ) -> DataFrame:
        # Splitting copies the whole row, so do it before joining the wide layout columns.
        split_lines = lines.withColumn("fields", split_fields(col("text")))
        rows = self._layouts.attach(split_lines, spread=["block_hash", "line_no"])
        raw_cols = (
            get("fields", f"{section}.index.{role}").alias(columns[role])
            for role in columns
        )
        return rows.select("source_file", "line_no", "fields", *_LAYOUT, *raw_cols)

    @cached_property
    def _blocks(self) -> Lookup:
        """Per-block lookup of the offset from ``serial`` to line number, plus file line counts."""
        blocks = self._copy.groupBy(*_BLOCK_KEY, *_BLOCK_NAME).agg(
            F.min("serial").alias("first_serial"),
            F.min(when(col("is_empty"), col("serial"))).alias("first_empty"),
            count("*").alias("n_lines"),
            count_if("is_empty").alias("n_empty"),
        )
        file_window = Window.partitionBy("source_file")
        first_line_no = (
            F.sum("n_lines").over(file_window.orderBy("block")) - col("n_lines") + 1
        )
        line_offset = col("first_no") - col("first_serial")
        block_stats = blocks.withColumn("first_no", first_line_no).select(
            *_BLOCK_KEY,
            *_BLOCK_NAME,
            "first_no",
            line_offset.alias("shift"),
            F.sum("n_lines").over(file_window).alias("n_lines"),
            F.sum("n_empty").over(file_window).alias("n_empty"),
            F.min(col("first_empty") + line_offset)
            .over(file_window)
            .alias("separator_no"),
        )
        last_preamble_block = zeroifnull(
            F.max(when(_is_in_preamble(col("first_no")), col("block")))
        )
        excluded_cols = (*_BLOCK_NAME, "first_no", "n_lines")
        return Lookup(
            block_stats, _BLOCK_KEY, excluded_cols, last_head_block=last_preamble_block
        )

    @cached_property
    def _heads(self) -> DataFrame:
        """The non-empty lines up to each observation header. The scan skips all later blocks."""
        candidate_lines = self._copy.filter(
            col("block") <= self._blocks.figures["last_head_block"]
        )
        preamble_lines = _with_line_numbers(candidate_lines, self._blocks).filter(
            _is_in_preamble(col("line_no")) & ~col("is_empty")
        )
        return checkpoint(preamble_lines.drop("block", "is_empty", "n_empty"))

    @cached_property
    def _sections(self) -> Lookup:
        """Per-block lookup of line offset, ``header_no`` and layout for exports with sections."""
        line_no = col("line_no")
        observation_line_no = when(line_no > col("separator_no"), line_no)
        headers = self._heads.groupBy("source_file").agg(
            min_by("text", line_no).alias("location_header"),
            min_by("text", observation_line_no).alias("observation_header"),
            F.min(observation_line_no).alias("header_no"),
        )
        layout_id = xxhash64(*_HEADERS).alias("layout_id")
        blocks = headers.join(self._blocks.rows.hint("merge"), "source_file").select(
            *_BLOCK_KEY, *_BLOCK_NAME, *_HEADERS, "shift", "header_no", layout_id
        )
        excluded_cols = (*_BLOCK_NAME, *_HEADERS)
        return Lookup(
            blocks, _BLOCK_KEY, excluded_cols, n_files=count_if(_is_first_block())
        )

    @cached_property
    def _layouts(self) -> Lookup:
        """Lookup of the parsed column layout for each distinct header pair."""
        headers = self._sections.rows.select("layout_id", *_HEADERS).distinct()
        layouts = reduce(DataFrame.withColumns, _build_layout_steps(), headers)
        role_counts = {
            role: count(f"observation.index.{role}")
            for role in OBSERVATION_COLUMN_ALIASES
        }
        return Lookup(
            layouts.select("layout_id", *_LAYOUT), ["layout_id"], **role_counts
        )


def has_sections(separator_no: Column) -> Column:
    """Return whether a header and at least one location row precede a file's first empty line."""
    return separator_no > 2


def missing_sections_reason() -> Column:
    """Return why an export, outer-joined to `Exports.files`, lacks sections; otherwise null."""
    return (
        when(isnull("n_lines"), "empty")
        .when(isnull("separator_no"), "no_separator")
        .when(~has_sections(col("separator_no")), "no_locations")
    )


def _is_in_preamble(line_no: Column) -> Column:
    """Return whether a line in a sectioned export may be at or before the observation header."""
    separator_no = col("separator_no")
    return has_sections(separator_no) & (line_no <= separator_no + col("n_empty"))


def _is_first_block() -> Column:
    return col("block") == 0


def _with_line_numbers(lines: DataFrame, blocks: Lookup) -> DataFrame:
    joined_df = blocks.attach(lines, spread=["serial"])
    return joined_df.withColumn("line_no", col("serial") + col("shift")).drop(
        "serial", "shift"
    )


@cache
def _build_layout_steps() -> list[dict[str, Column]]:
    """Build the projections that parse a header pair into a layout. Cached because this is slow."""
    sections = {
        "location": LOCATION_COLUMN_ALIASES,
        "observation": OBSERVATION_COLUMN_ALIASES,
    }
    typed_roles = ("id", "temperature", "precipitation", UTC_OFFSET_COLUMN)
    names = col("observation_names")
    indexes = [col(f"observation.index.{role}") for role in typed_roles]
    text_cols = with_json_keys(columns_except(names, indexes))
    return [
        {
            f"{section}_names": parse_header_names(col(f"{section}_header"))
            for section in sections
        },
        {
            section: _build_section_layout(section, aliases)
            for section, aliases in sections.items()
        },
        {"columns": columns_except(names), "text_columns": text_cols},
    ]


def _build_section_layout(section: str, aliases: Mapping[str, Sequence[str]]) -> Column:
    names = col(f"{section}_names")
    candidates = {**aliases, UTC_OFFSET_COLUMN: [UTC_OFFSET_COLUMN]}
    indexes = (
        find_column_index(names, candidates[role]).alias(role) for role in candidates
    )
    return struct(
        col(f"{section}_header").alias("header"),
        names.alias("names"),
        struct(*indexes).alias("index"),
    )
