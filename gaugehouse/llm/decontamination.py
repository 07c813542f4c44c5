"""Detect benchmark contamination in a corpus with one FM-index per shard of training text.

Each task splits its documents into shards, indexes each shard's words, searches it for all
benchmark windows, and merges the matches into spans. The corpus is read once and never shuffled.
Words are compared byte for byte, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_union,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    substr,
    when,
    xxhash64,
)

from gaugehouse.functions.parsing import bind_once
from gaugehouse.llm import arrays
from gaugehouse.llm.frames import map_span_gaps, pack_columns, unpack_columns
from gaugehouse.llm.suffixes import FMIndex
from gaugehouse.llm.texts import ALPHANUMERICS, TokenizedTexts, text_udf
from gaugehouse.scratch import create_scratch_folder, stored

_SPANS_SCHEMA = (
    "array<struct<start_word: int, end_word: int, start_byte: int, end_byte: int>>"
)
_MATCHES_SCHEMA = f"n_words long, spans {_SPANS_SCHEMA}, item_ids array<string>"
# Terminates each document in a shard's symbol sequence. Word ids start above this value.
_DOCUMENT_SEPARATOR = 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shard_bytes: int = 2**21,
    max_benchmark_bytes: int = 2**24,
) -> DataFrame:
    """Annotate ``docs`` where ``text`` shares ``window`` consecutive words with a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, ASCII digits and
    characters from any other script, with A-Z lower-cased. A shorter item forms a single window.
    Adds or replaces the columns ``n_words``, ``n_hit`` (words covered by a match), ``item_ids``
    (sorted strings) and ``spans`` (merged matches as half-open word and UTF-8 byte ranges).

    Every row, including duplicates, is returned and matched on its text alone. Null texts and texts
    without words match nothing, on either side. An item with a null id produces spans but is
    omitted from ``item_ids``, which is deduplicated. A text larger than ``shard_bytes`` is indexed
    without splitting. A benchmark larger than ``max_benchmark_bytes`` is sent to the tasks in
    chunks of that size, with one pass per chunk.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    packed_docs = pack_columns(
        docs, spans=array().cast(_SPANS_SCHEMA), item_ids=array().cast("array<string>")
    )
    for chunk_idx, items in enumerate(
        _iter_benchmark_chunks(benchmark, max_benchmark_bytes)
    ):
        if chunk_idx:
            packed_docs = stored(
                packed_docs,
                create_scratch_folder(docs.sparkSession, "contamination") / "rows",
            )
        search_udf = text_udf(
            partial(_find_window_matches, _BenchmarkWindows.of(items, window)),
            _MATCHES_SCHEMA,
            shard_bytes,
        )
        packed_docs = packed_docs.withColumn(
            "found", search_udf("row.text", "spans")
        ).select(
            "row",
            "found.n_words",
            "found.spans",
            array_union("item_ids", "found.item_ids").alias("item_ids"),
        )
    n_hit = aggregate(
        "spans", lit(0), lambda acc, span: acc + span.end_word - span.start_word
    )
    return unpack_columns(
        packed_docs,
        n_words=col("n_words"),
        n_hit=n_hit.cast("long"),
        item_ids=sort_array("item_ids"),
        spans=col("spans"),
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the ``spans`` found by `find_contamination`, leaving all other text unchanged."""

    def concat_gaps(text_bytes: Column) -> Column:
        def decode_slice(position: Column, size: Column) -> Column:
            return substr(text_bytes, position, size).cast("string")

        segments = map_span_gaps(
            spans["start_byte"], spans["end_byte"], length(text_bytes), decode_slice
        )
        return array_join(segments, "")

    return when(
        F.size(spans) > 0, bind_once(text.cast("binary"), concat_gaps)
    ).otherwise(text)


def _iter_benchmark_chunks(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = items.distinct()
    n_bytes = items.agg(F.sum(octet_length(concat_ws(" ", "item_id", "text")))).first()[
        0
    ]
    n_chunks = (n_bytes or 0) // max_bytes + 1
    for chunk_idx in range(n_chunks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), n_chunks) == chunk_idx
        ).toArrow()


class _BenchmarkWindows(NamedTuple):
    """Benchmark windows: each is ``words[end - length:end]``, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkWindows:
        words = TokenizedTexts.of(items["text"].combine_chunks(), ALPHANUMERICS)
        encoded = words.spellings().dictionary_encode()
        sizes = np.diff(words.offsets)
        n_windows = np.maximum(sizes - window + 1, sizes > 0)
        lengths = np.minimum(sizes, window)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            arrays.concat_ranges(words.offsets[:-1] + lengths, n_windows).astype(
                np.int32
            ),
            np.repeat(lengths, n_windows).astype(np.int32),
            np.repeat(np.arange(len(items), dtype=np.int32), n_windows),
            items["item_id"].combine_chunks().cast(pa.string()),
        )


def _find_window_matches(
    windows: _BenchmarkWindows, texts: pa.Array, existing_spans: pa.Array
) -> pa.Array:
    """Build an FM-index for one shard and search it for the benchmark windows."""
    words = TokenizedTexts.of(texts, ALPHANUMERICS)
    encoded = words.spellings().dictionary_encode()
    word_ids = encoded.indices.to_numpy() + _DOCUMENT_SEPARATOR + 1
    index = FMIndex(np.insert(word_ids, words.offsets[1:], _DOCUMENT_SEPARATOR))

    shard_vocab_idx = (
        pc.index_in(windows.vocabulary, encoded.dictionary).fill_null(-1).to_numpy()
    )
    symbols = shard_vocab_idx[windows.words] + _DOCUMENT_SEPARATOR + 1
    n_unknown = arrays.sizes_to_offsets(symbols == _DOCUMENT_SEPARATOR)
    candidates = np.flatnonzero(
        n_unknown[windows.ends] == n_unknown[windows.ends - windows.lengths]
    )
    first_row, end_row = index.search(
        symbols, windows.ends[candidates], windows.lengths[candidates]
    )
    matched_windows, first_row, end_row = (
        a[first_row < end_row] for a in (candidates, first_row, end_row)
    )

    # Deduplicate identical windows, within and across items, so each phrase is located only once.
    matches = np.stack(
        [first_row, end_row - first_row, windows.lengths[matched_windows]]
    )
    (first_row, n_rows, phrase_lengths), window_to_phrase = np.unique(
        matches, axis=1, return_inverse=True
    )
    phrase_idx = np.repeat(np.arange(len(n_rows)), n_rows)
    positions = index.locate(arrays.concat_ranges(first_row, n_rows))
    doc_idx = (
        np.searchsorted(words.offsets + np.arange(len(texts) + 1), positions, "right")
        - 1
    )
    starts = positions - doc_idx

    item_ids = _group_item_ids_by_text(
        pa.table({"doc": doc_idx, "phrase": phrase_idx}),
        pa.table(
            {
                "phrase": window_to_phrase.ravel(),
                "id": windows.item_ids.take(windows.items[matched_windows]),
            }
        ),
        len(texts),
    )
    spans = _merge_spans(
        words, starts, starts + phrase_lengths[phrase_idx], existing_spans
    )
    return arrays.to_arrow_struct(
        n_words=np.diff(words.offsets), spans=spans, item_ids=item_ids
    )


def _group_item_ids_by_text(
    occurrences: pa.Table, items: pa.Table, n_texts: int
) -> pa.Array:
    def deduplicate(table: pa.Table) -> pa.Table:
        return table.group_by(table.column_names, use_threads=False).aggregate([])

    pairs = deduplicate(occurrences).join(
        deduplicate(items), "phrase", use_threads=False
    )
    pairs = deduplicate(pairs.select(["doc", "id"])).drop_null().sort_by("doc")
    offsets = np.searchsorted(pairs["doc"].to_numpy(), np.arange(n_texts + 1))
    return arrays.to_arrow_lists(offsets, pairs["id"].combine_chunks())


def _merge_spans(
    words: TokenizedTexts,
    starts: np.ndarray,
    ends: np.ndarray,
    existing_spans: pa.Array,
) -> pa.Array:
    """Merge shard-level word ranges with ``existing_spans`` and return the spans of each text."""
    first_word = words.offsets[existing_spans.value_parent_indices().to_numpy()]
    spans = existing_spans.flatten()
    is_hit = arrays.interval_mask(
        np.concatenate([starts, first_word + spans.field("start_word").to_numpy()]),
        np.concatenate([ends, first_word + spans.field("end_word").to_numpy()]),
        len(words.starts),
    )
    starts, ends = arrays.runs(is_hit, words.offsets)
    doc_idx = np.searchsorted(words.offsets, starts, "right") - 1
    fields = {
        "start_word": starts - words.offsets[doc_idx],
        "end_word": ends - words.offsets[doc_idx],
        "start_byte": words.starts[starts] - words.text_starts[doc_idx],
        "end_byte": words.ends[ends - 1] - words.text_starts[doc_idx],
    }
    merged_spans = arrays.to_arrow_struct(
        **{name: values.astype(np.int32) for name, values in fields.items()}
    )
    return arrays.to_arrow_lists(np.searchsorted(starts, words.offsets), merged_spans)
