"""Removing repeated runs of lines from a corpus, in built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    lag,
    lead,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from gaugehouse.functions.parsing import bind_once
from gaugehouse.llm.frames import map_span_gaps, pack_columns, unpack_columns
from gaugehouse.operators.joins import salted_join

_WHITESPACE_CHARS = " \t\r\x0b\x0c"


def remove_repeated_lines(docs: DataFrame, *, window: int = 3) -> DataFrame:
    """``docs`` without the lines of every later occurrence of ``window`` consecutive lines.

    Windows overlap, and are compared by a 128-bit hash of their trimmed lines. Blank lines are
    passed over; they go only if a removed window surrounds them. An occurrence is later if the same
    window starts in a document with a lower ``doc_id``, or further up in the same one. ``text`` is
    replaced, and ``removed_spans`` (merged, half-open ranges of line numbers from 0) and
    ``n_removed_lines`` are added, in place of any columns of those names.

    Every row is returned. A null text stays null, and one of too few lines is unchanged. Null ids
    come last, and different texts with one id are ordered by their hash. Rows with the same id and
    text are one document and get the same result.
    """
    if window < 1:
        raise ValueError("A window needs at least one line")
    document = struct(
        col("doc_id").isNull().alias("has_no_id"),
        "doc_id",
        xxhash64("text").alias("hash"),
    )
    rows = pack_columns(docs, document=document)
    spans = _merge_overlapping_windows(_find_duplicate_windows(_windows(rows, window)))
    # A hash join spares the texts from being sorted.
    marked = rows.join(spans.hint("shuffle_hash"), "document", "left")
    removed = coalesce("spans", array())

    def kept(lines: Column) -> Column:
        pieces = map_span_gaps(
            removed["start"],
            removed["end"],
            size(lines),
            lambda at, n: F.slice(lines, at, n),
        )
        return array_join(flatten(pieces), "\n")

    text = col("row.text")
    return unpack_columns(
        marked,
        text=when(col("spans").isNull(), text).otherwise(
            bind_once(split(text, "\n"), kept)
        ),
        removed_spans=removed,
        n_removed_lines=aggregate(
            removed, lit(0), lambda n, span: n + span.end - span.start
        ),
    )


def _windows(rows: DataFrame, window: int) -> DataFrame:
    """Each window's two hashes, ``document``, and lines from ``start`` up to ``end``."""

    def hashed(line: Column, number: Column) -> Column:
        halves = xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low")
        return when(line != "", struct(number.alias("number"), *halves))

    def overlapping(lines: Column) -> Column:
        n_windows = greatest(size(lines) - window + 1, lit(0))
        return arrays_zip(*(F.slice(lines, at + 1, n_windows) for at in range(window)))

    trimmed = transform(
        split("row.text", "\n"), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
    )
    lines = array_compact(transform(trimmed, hashed))
    members = [col("lines")[str(at)] for at in range(window)]
    windows = rows.select(
        "document", explode(bind_once(lines, overlapping)).alias("lines")
    )
    return windows.select(
        *(
            xxhash64(*(line[half] for line in members)).alias(half)
            for half in ("high", "low")
        ),
        "document",
        members[0]["number"].alias("start"),
        (members[-1]["number"] + 1).alias("end"),
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    place = struct("document", "start")
    firsts = windows.groupBy("high", "low").agg(
        F.min(place).alias("first"), count("*").alias("n_occurrences")
    )
    repeated = salted_join(
        windows,
        firsts.filter("n_occurrences > 1"),
        ["high", "low"],
        spread=["document", "start"],
        counted="n_occurrences",
    )
    return repeated.filter(place != col("first")).select("document", "start", "end")


def _merge_overlapping_windows(occurrences: DataFrame) -> DataFrame:
    """Each document's ``spans``: its windows, joined wherever they touch or overlap."""
    downwards = Window.partitionBy("document").orderBy("start")
    start, end = col("start"), col("end")
    edges = occurrences.distinct().select(
        "document",
        when(lag(end, default=-1).over(downwards) < start, start).alias("start"),
        when(coalesce(lead(start).over(downwards) > end, lit(True)), end).alias("end"),
    )
    bounds = edges.groupBy("document").agg(
        *(sort_array(collect_list(name)).alias(name) for name in ("start", "end"))
    )
    return bounds.select("document", arrays_zip("start", "end").alias("spans"))
