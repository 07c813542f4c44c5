"""Vectorized word tokenization over the UTF-8 bytes of text batches."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from gaugehouse.llm.arrays import (
    RaggedArray,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
)

SPACE = ord(" ")
BATCH_BYTES = 2**19


def _build_translation_table(is_separator: Callable[[str], bool]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII separators to spaces."""
    ascii_part = "".join(
        " " if is_separator(c) else c.lower() for c in map(chr, range(128))
    )
    return ascii_part.encode() + bytes(range(128, 256))


# Word character classes. Non-ASCII characters always count as word characters.
NON_WHITESPACE = _build_translation_table(lambda c: c in string.whitespace)
ALPHANUMERICS = _build_translation_table(lambda c: not c.isalnum())
LETTERS = _build_translation_table(lambda c: not c.isalpha())


def iter_batches(
    *columns: pa.Array, max_bytes: int = BATCH_BYTES
) -> Iterator[list[pa.Array]]:
    """Yield batches of whole rows with about ``max_bytes`` of text in the first column."""
    sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // max_bytes)) + 1
    for start, end in zip([0, *starts], [*starts, len(sizes)]):
        yield [column[start:end] for column in columns]


def text_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    max_bytes: int = BATCH_BYTES,
    *,
    is_reused: bool = False,
) -> Callable[..., Column]:
    """Create an Arrow UDF whose memory use scales with ``max_bytes``, not Spark's batch size.

    The UDF is marked nondeterministic so Spark does not re-evaluate it for filters on its result.
    This also prevents shuffle reuse, so set ``is_reused`` if a shuffle of the result is shared.
    """

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(*batch) for batch in iter_batches(*columns, max_bytes=max_bytes)]
        )

    udf = arrow_udf(apply_in_batches, result_type)
    return udf if is_reused else udf.asNondeterministic()


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Pad each text with a space on both sides and return the concatenated bytes and offsets."""
    space, empty = (pa.scalar(value, pa.large_binary()) for value in (b" ", b""))
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    padded = pc.binary_join_element_wise(space, filled, space, empty)
    offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
    # Trailing padding keeps an 8-byte read in bounds at any text position.
    return padded.buffers()[2][: offsets[-1]].to_pybytes() + b" " * 8, offsets


class TokenizedTexts(NamedTuple):
    """The words in a batch, as byte ranges in the concatenated texts. Null texts have no words."""

    original: np.ndarray
    translated: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        data, text_offsets = concat_texts(texts)
        translated = np.frombuffer(data.translate(translation_table), np.uint8)
        boundaries = np.flatnonzero(np.diff(translated != SPACE))
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            np.frombuffer(data, np.uint8),
            translated,
            text_offsets + 1,
            starts,
            ends,
            offsets,
        )

    def spellings(self) -> pa.Array:
        """Return the lowercased bytes of each word."""
        word_bytes = self.translated.compress(self.translated != SPACE)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(self.ends - self.starts)),
            pa.py_buffer(word_bytes),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self.starts), buffers)

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each full lowercased word, grouped by text."""
        chunks = np.ndarray(
            len(self.translated) - 7, "<u8", self.translated, strides=(1,)
        )

        def hash_chunk(start: np.ndarray, n_remaining: np.ndarray) -> np.ndarray:
            n_excess = np.maximum(8 - n_remaining, 0).view(np.uint64)
            return splitmix64(
                splitmix64(chunks[start] << (n_excess << 3))
                + n_remaining.view(np.uint64)
            )

        lengths = self.ends - self.starts
        hashes = hash_chunk(self.starts, lengths)
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_chunks)
        offset = 8 * concat_ranges(1, n_extra_chunks)
        np.add.at(
            hashes,
            word_idx,
            hash_chunk(self.starts[word_idx] + offset, lengths[word_idx] - offset),
        )
        return RaggedArray(hashes, self.offsets)
