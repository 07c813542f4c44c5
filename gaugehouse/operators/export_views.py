"""Diagnostic views for auditing how a load processed the files in a landing folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
    xxhash64,
)

from gaugehouse.functions.fields import (
    LOCATION_COLUMN_ALIASES,
    OBSERVATION_COLUMN_ALIASES,
    parse_header_names,
    split_fields,
)
from gaugehouse.functions.parsing import null_if_missing
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.ordering import first_per_key
from gaugehouse.operators.readings import (
    FILE_ORDER,
    STATION_KEY,
    parse_locations,
    parse_observations,
)
from gaugehouse.sources.exports import Exports, has_sections, missing_sections_reason
from gaugehouse.sources.landing import is_export


def audit_files(listing: DataFrame, exports: Exports) -> DataFrame:
    """Report row counts and status (first failed check, or ``ok``) for each listed ``file_path``."""
    file_metadata = exports.files.join(exports.layouts, "source_file", "left")
    files = listing.join(file_metadata, col("file_path") == col("source_file"), "left")
    separator = col("separator_no")
    index = col("observation.index")
    n_rows = when(isnotnull("header_no"), _observation_row_count())
    status = (
        when(~is_export(col("file_path")), "ignored")
        .when(missing_sections_reason().isNotNull(), missing_sections_reason())
        .when(isnull("header_no"), "no_observation_header")
        .when(index["time"].isNull(), "no_time")
        .when(
            index["temperature"].isNull() & index["precipitation"].isNull(),
            "no_measure",
        )
        .when(n_rows == 0, "no_rows")
        .otherwise("ok")
    )
    return files.select(
        "file_path",
        status.alias("status"),
        when(has_sections(separator), separator - 2)
        .otherwise(0)
        .alias("n_location_rows"),
        n_rows.otherwise(0).alias("n_observation_rows"),
        (col("header_no") - 1).alias("preamble_lines"),
    )


def _observation_row_count() -> Column:
    """Count observation rows as non-empty lines minus the two headers and the location rows."""
    return col("n_lines") - col("n_empty") - col("separator_no")


def map_header_roles(exports: Exports) -> DataFrame:
    """List every header field with its normalised name and assigned role, if any."""

    def explode_header(section: str, roles: Iterable[str]) -> DataFrame:
        layout, position = col(section), col("at")
        exploded = exports.layouts.select(
            "*", posexplode(split_fields(layout["header"])).alias("at", "header_text")
        )
        return exploded.select(
            "source_file",
            lit(section).alias("section"),
            (position + 1).alias("column_position"),
            "header_text",
            layout["names"][position].alias("column_name"),
            coalesce(*(when(layout["index"][r] == position, r) for r in roles)).alias(
                "role_name"
            ),
        )

    return explode_header("location", LOCATION_COLUMN_ALIASES).unionByName(
        explode_header("observation", OBSERVATION_COLUMN_ALIASES)
    )


def summarise_layouts(exports: Exports) -> DataFrame:
    """Summarise data volume and missing roles for each distinct list of observation columns."""
    missing_roles = (
        when(isnull(f"observation.index.{role}"), role)
        for role in OBSERVATION_COLUMN_ALIASES
    )
    return (
        exports.files.join(exports.layouts.dropna(subset="header_no"), "source_file")
        .groupBy(
            array_join("observation.names", ",").alias("column_names"),
            concat_ws(",", *missing_roles).alias("lacking_roles"),
        )
        .agg(
            count("*").alias("n_files"),
            count_distinct("observation.header").alias("n_spellings"),
            F.sum(_observation_row_count()).alias("n_rows"),
            F.min("source_file").alias("first_file"),
        )
    )


def build_location_table(exports: Exports) -> DataFrame:
    """Parse all location rows. ``is_first`` flags the row that supplies its station's metadata."""
    rows = parse_locations(exports.location_rows())
    first_rows = first_per_key(
        rows.select(STATION_KEY, *FILE_ORDER), [STATION_KEY], FILE_ORDER
    )
    first_rows = first_rows.select(
        *FILE_ORDER, isnotnull(STATION_KEY).alias("is_first")
    )
    return rows.join(first_rows, list(FILE_ORDER), "left").select(
        "source_file",
        (col("line_no") - 1).alias("row_position"),
        col("local_id").alias("location_id"),
        "latitude",
        "longitude",
        "elevation",
        "utc_offset_seconds",
        "timezone",
        "timezone_abbreviation",
        STATION_KEY,
        coalesce("is_first", lit(False)).alias("is_first"),
    )


def build_observation_table(exports: Exports) -> DataFrame:
    """Parse all observation rows, serialising unmapped fields as ``name=value`` pairs."""
    mapped_indices = array(
        *(f"observation.index.{role}" for role in OBSERVATION_COLUMN_ALIASES)
    )

    def format_unmapped_field(column: Column) -> Column:
        text = null_if_missing(get("fields", column["index"]))
        is_unmapped = array_position("winners", column["index"]) == 0
        return when(is_unmapped, concat(column["name"], lit("="), text))

    return parse_observations(
        exports.observation_rows().withColumn("winners", mapped_indices)
    ).select(
        "source_file",
        col("local_id").alias("location_id"),
        null_if_missing(col("time_text")).alias("time_text"),
        "observed_at",
        "temperature",
        "precipitation",
        array_join(transform("columns", format_unmapped_field), ";").alias(
            "other_fields"
        ),
    )


def unpivot_observations(exports: Exports, rows: DataFrame) -> DataFrame:
    """Unpivot the given observation rows of ``exports`` into ``column_name`` and ``field_text``.

    Every column in any observation header appears at least once, possibly with only a null value.
    """
    cells = rows.select("fields", inline("columns")).select(
        col("name").alias("column_name"),
        null_if_missing(get("fields", "index")).alias("field_text"),
    )
    column_names = exports.layouts.select(
        explode("observation.names").alias("column_name")
    )
    return cells.unionByName(column_names, allowMissingColumns=True)


def unpivot_plain_csv(exports: Exports) -> DataFrame:
    """Unpivot plain single-header CSV files (those with no empty line) into one row per cell."""
    lines = exports.lines.filter(isnull("separator_no"))
    line_no = col("line_no")
    headers = lines.filter(line_no == 1).select(
        "source_file", parse_header_names(col("text")).alias("names")
    )
    rows = lookup_join(
        lines.filter(line_no > 1), headers, ["source_file"], spread=["line_no"]
    )
    cells = rows.withColumn("fields", split_fields(col("text"))).select(
        "*", posexplode("names").alias("at", "column_name")
    )
    return cells.select(
        "source_file",
        (line_no - 1).alias("row_position"),
        (col("at") + 1).alias("column_position"),
        "column_name",
        null_if_missing(get("fields", "at")).alias("field_text"),
    )


def find_duplicate_files(listing: DataFrame, exports: Exports) -> DataFrame:
    """Report each export's copy count and earliest copy in a listing (``file_path``, ``landed_at``).

    A file's fingerprint is the XOR of a 128-bit hash of each numbered line. It is sensitive to
    line order, but can be computed under any partitioning without shuffling the text.
    """
    fingerprint_cols = ["n_lines", "high", "low"]
    fingerprints = exports.lines.groupBy("source_file").agg(
        count("*").alias("n_lines"),
        bit_xor(xxhash64("line_no", "text")).alias("high"),
        bit_xor(xxhash64(-col("line_no"), "text")).alias("low"),
    )
    files = (
        listing.filter(is_export(col("file_path")))
        .withColumnRenamed("file_path", "source_file")
        .join(fingerprints, "source_file", "left")
        .fillna(0, fingerprint_cols)
    )
    groups = files.groupBy(*fingerprint_cols).agg(
        count("*").alias("n_copies"),
        F.min(struct("landed_at", "source_file"))["source_file"].alias("original_file"),
    )
    return lookup_join(files, groups, fingerprint_cols, spread=["source_file"]).select(
        "source_file",
        "n_lines",
        "n_copies",
        "original_file",
        (col("source_file") != col("original_file")).alias("is_redundant"),
    )
