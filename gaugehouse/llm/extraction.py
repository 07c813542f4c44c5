"""Extract main text by removing boilerplate that is repeated across a host's pages.

A host's pages are concatenated into one token stream, whose suffix array groups the occurrences of
each token n-gram. N-grams shared by enough distinct pages are removed, and the unique text between
them is kept. Adverts, comments and other non-content elements (page furniture) can differ on every
page, so they are removed based on markup. If no element marks the article, it extends from its
title to the first repeated block after its body.

A large host is partitioned into groups of bounded size, each with its own suffix array. Each group
reports by how many pages an n-gram exceeds half the required share. An n-gram can only be frequent
across the host if those excesses sum to at least the other half. These few candidates are counted
in all the host's groups, so the result does not depend on the partitioning. Pages are parsed and
shuffled only once.

A notice specific to one site section may be too rare to appear twice in any group. Every
full-length n-gram in unmarked text is therefore also counted across the whole host, and repeated
ones are sent back to the groups that contain them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    when,
    xxhash64,
)

from gaugehouse.llm import arrays
from gaugehouse.llm.arrays import RaggedArray
from gaugehouse.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    UNMARKED,
    Block,
    extract_blocks,
)
from gaugehouse.llm.suffixes import build_suffix_array
from gaugehouse.llm.texts import NON_WHITESPACE, TokenizedTexts, text_udf
from gaugehouse.operators.joins import lookup_join

_BLOCKS_SCHEMA = "array<struct<text: string, zone: tinyint, path: int, kind: int, is_title: boolean>>"
_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_HOST_COLUMNS = "host", "n_groups", "host_pages"
_PAGE_COUNT_COLUMNS = "n_pages", "n_unmarked"


@dataclass(frozen=True)
class BoilerplateRule:
    """Boilerplate thresholds for an n-gram of ``min_tokens`` tokens, or an entire shorter block.

    Outside an article, it must appear on at least ``min_share`` of the host's pages, with a minimum
    of two. Articles quote and copy each other, so inside an article it must appear on at least
    ``template_share`` of the pages, with a minimum of ``template_pages``.

    Outside an unmarked body, a full-length n-gram is also removed if it appears in the unmarked
    text of at least ``notice_pages`` pages, regardless of host size, and on more pages than the
    body itself.
    """

    min_tokens: int = 8
    min_share: float = 0.1
    template_share: float = 0.6
    template_pages: int = 10
    notice_pages: int = 3


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    *,
    group_pages: int = 128,
    group_bytes: int = 2**23,
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each page's full ``html``.

    Blocks are separated by a blank line. Of the page's ``n_tokens``, ``n_repeated_tokens`` were
    removed as repeated text, and another ``n_furniture_tokens`` based on markup or position.

    Null, empty or textless markup yields empty text, and malformed markup is parsed best-effort.
    A page with no host, or the only page on its host, is filtered by markup alone. Duplicate rows
    count as one page and are all returned. A marked article that is duplicated in full on its host
    is kept. Other columns are ignored, and empty input yields an empty result.
    """
    host = coalesce(regexp_extract(lower("url"), _HOST_PATTERN, 1), lit(""))
    page_hash = xxhash64("page_id", "url", "html").alias("page")
    with_hosts = pages.select(
        "page_id", col("url").cast("string"), "html", host.alias("host"), page_hash
    )
    host_stats = with_hosts.groupBy("host").agg(
        count_distinct("page").alias("host_pages"),
        F.sum(octet_length("html")).alias("n_bytes"),
    )
    n_groups = ceil(
        greatest(col("host_pages") / group_pages, col("n_bytes") / group_bytes)
    )
    large_hosts = host_stats.select(
        "host", "host_pages", n_groups.alias("n_groups")
    ).filter("n_groups > 1")
    with_group_counts = lookup_join(
        with_hosts, large_hosts, ["host"], "left", spread=["page"]
    )
    parsed_pages = with_group_counts.fillna({"n_groups": 1, "host_pages": 0}).select(
        *_HOST_COLUMNS,
        pmod("page", "n_groups").alias("group"),
        "page",
        "page_id",
        "url",
        text_udf(_parse_pages, _BLOCKS_SCHEMA, is_reused=True)(
            col("html").cast("string")
        ).alias("blocks"),
    )
    page_groups = parsed_pages.repartition("host", "group").groupBy("host", "group")

    def cogroup_with_pages(ngrams: DataFrame):
        exploded_ngrams = ngrams.withColumn("group", explode("groups")).drop("groups")
        return page_groups.cogroup(exploded_ngrams.groupBy("host", "group"))

    def collect_nonzero_groups(count_column: str) -> Column:
        return collect_list(when(col(count_column) > 0, col("group"))).alias("groups")

    ngram_schema = "host string, n_groups long, host_pages long, run long, n_unmarked long, group long"
    ngram_keys = [*_HOST_COLUMNS, "run"]
    is_notice = col("n_unmarked") >= rule.notice_pages
    group_ngrams = page_groups.applyInArrow(
        lambda group: _find_frequent_ngrams(group, rule),
        f"{ngram_schema}, excess double",
    )
    host_ngrams = group_ngrams.groupBy(*ngram_keys).agg(
        *(F.sum(name).alias(name) for name in ("excess", "n_unmarked")),
        collect_nonzero_groups("n_unmarked"),
    )
    may_be_common = col("excess") + 1e-6 >= col("host_pages") * rule.min_share / 2
    all_groups = when(may_be_common, sequence(lit(0), col("n_groups") - 1))
    candidates = host_ngrams.filter(may_be_common | is_notice).select(
        *ngram_keys, "n_unmarked", coalesce(all_groups, "groups").alias("groups")
    )
    page_counts = cogroup_with_pages(candidates).applyInArrow(
        lambda group, ngrams: _count_ngram_pages(group, ngrams, rule),
        f"{ngram_schema}, n_pages long",
    )
    repeated_ngrams = page_counts.groupBy(*ngram_keys, "n_unmarked").agg(
        F.sum("n_pages").alias("n_pages"), collect_nonzero_groups("n_pages")
    )
    is_common = col("n_pages") >= greatest(lit(2), col("host_pages") * rule.min_share)
    repeated_ngrams = repeated_ngrams.filter(is_common | is_notice).withColumn(
        "is_common", is_common
    )
    return cogroup_with_pages(repeated_ngrams).applyInArrow(
        lambda group, ngrams: _extract_group_texts(group, ngrams, rule),
        f"page_id {parsed_pages.schema['page_id'].dataType.simpleString()}, url string, text string, "
        "n_tokens long, n_repeated_tokens long, n_furniture_tokens long",
    )


def _parse_pages(pages: pa.Array) -> pa.Array:
    fields = zip(
        Block._fields, (pa.string(), pa.int8(), pa.int32(), pa.int32(), pa.bool_())
    )
    markup = pages.cast(pa.large_binary()).fill_null(b"").to_pylist()
    blocks = [extract_blocks(page.decode(errors="replace")) for page in markup]
    return pa.array(blocks, pa.list_(pa.struct(fields)))


class _TokenStream:
    """The flattened blocks, token hashes and n-gram hashes (``runs``) of a group's pages."""

    def __init__(self, group: pa.Table, min_tokens: int) -> None:
        block_lists = group["blocks"].combine_chunks()
        self.blocks = block_lists.flatten()
        self.row_of_block = block_lists.value_parent_indices().to_numpy()
        self.tokens = TokenizedTexts.of(
            self.blocks.field("text"), NON_WHITESPACE
        ).hashes()
        self.runs = arrays.hash_ngrams(self.tokens, min_tokens)
        pages, self._page_of_row = np.unique(group["page"], return_inverse=True)
        self.n_rows, self.n_pages = len(group), len(pages)

    def count_pages(
        self, ngram_idx: np.ndarray, labels: np.ndarray, n_labels: int
    ) -> np.ndarray:
        """Count the distinct pages containing the given n-grams, grouped by label."""
        pages = np.repeat(self._page_of_row[self.row_of_block], self.runs.sizes)[
            ngram_idx
        ]
        label_page_keys = arrays.distinct(labels * self.n_pages + pages)
        return np.bincount(label_page_keys // self.n_pages, minlength=n_labels)

    def find(self, hashes: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching n-grams and their positions in ``hashes``."""
        hash_idx = pc.index_in(self.runs.values.view(np.int64), hashes.combine_chunks())
        hash_idx = hash_idx.fill_null(-1).to_numpy()
        ngram_idx = np.flatnonzero(hash_idx >= 0)
        return ngram_idx, hash_idx[ngram_idx].astype(np.int64)

    def cover(self, ngram_idx: np.ndarray, min_tokens: int) -> np.ndarray:
        """Return a mask of the tokens covered by the given n-grams."""
        block_idx = np.searchsorted(self.runs.offsets, ngram_idx, "right") - 1
        starts = (
            ngram_idx - self.runs.offsets[block_idx] + self.tokens.offsets[block_idx]
        )
        ends = np.minimum(starts + min_tokens, self.tokens.offsets[block_idx + 1])
        return arrays.interval_mask(starts, ends, len(self.tokens.values))

    def field(self, name: str) -> np.ndarray:
        """Return the named field of every `Block` as a NumPy array."""
        return self.blocks.field(name).to_numpy(zero_copy_only=False)

    def row_maximum(self, block_values: np.ndarray) -> np.ndarray:
        """Return, for each block, the maximum value among the blocks in its row."""
        is_first = arrays.run_start_mask(self.row_of_block)
        return np.maximum.reduceat(block_values, np.flatnonzero(is_first))[
            np.cumsum(is_first) - 1
        ]

    def per_row(self, block_values: np.ndarray) -> np.ndarray:
        """Sum the block values for each row."""
        return np.bincount(self.row_of_block, block_values, self.n_rows).astype(
            np.int64
        )


def _find_frequent_ngrams(group: pa.Table, rule: BoilerplateRule) -> pa.Table:
    """Find a group's frequent n-grams and full-length unmarked n-grams using its suffix array."""
    stream = _TokenStream(group, rule.min_tokens)
    # Terminate each block with a zero, and zero-pad short blocks to the n-gram length.
    sizes = stream.tokens.sizes
    padded_offsets = arrays.sizes_to_offsets(np.maximum(sizes, rule.min_tokens) + 1)
    symbols = np.zeros(padded_offsets[-1], np.int64)
    position_to_ngram = np.full(padded_offsets[-1], -1)
    token_ids = pa.array(stream.tokens.values).dictionary_encode().indices.to_numpy()
    symbols[arrays.concat_ranges(padded_offsets[:-1], sizes)] = token_ids + 1
    position_to_ngram[arrays.concat_ranges(padded_offsets[:-1], stream.runs.sizes)] = (
        np.arange(len(stream.runs.values))
    )

    suffixes = build_suffix_array(symbols)
    suffixes = suffixes.compress(position_to_ngram.take(suffixes) >= 0)
    duplicate_idx = np.arange(1, len(suffixes))
    for depth in reversed(range(rule.min_tokens)):
        current, previous = (
            symbols.take(suffixes.take(duplicate_idx - lag) + depth) for lag in (0, 1)
        )
        duplicate_idx = duplicate_idx.compress(current == previous)
    is_first = np.ones(len(suffixes), bool)
    is_first[duplicate_idx] = False
    ngram_idx = position_to_ngram.take(suffixes)
    labels = np.cumsum(is_first) - 1
    n_pages = stream.count_pages(ngram_idx, labels, is_first.sum())
    may_be_notice = (stream.field("zone") == UNMARKED) & (sizes >= rule.min_tokens)
    is_unmarked = np.repeat(may_be_notice, stream.runs.sizes)[ngram_idx]
    n_unmarked = stream.count_pages(
        ngram_idx[is_unmarked], labels[is_unmarked], len(n_pages)
    )

    # The page count is only precomputed for hosts that span multiple groups.
    host_pages = group["host_pages"][0].as_py() or stream.n_pages
    excess = np.maximum(n_pages - rule.min_share / 2 * stream.n_pages, 0)
    may_repeat = (n_pages > 1) | (stream.n_pages < host_pages)
    is_candidate = (
        ((excess > 0) | (n_unmarked > 0))
        & may_repeat
        & (group["host"][0].as_py() != "")
    )
    hashes = stream.runs.values[ngram_idx[is_first][is_candidate]].view(np.int64)
    host_columns = {
        name: pa.repeat(group[name][0], len(hashes))
        for name in ("host", "n_groups", "group")
    }
    host_columns["host_pages"] = np.full(len(hashes), host_pages)
    count_columns = {
        "n_unmarked": n_unmarked[is_candidate],
        "excess": excess[is_candidate],
    }
    return pa.table({**host_columns, "run": hashes, **count_columns})


def _count_ngram_pages(
    group: pa.Table, candidates: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """Count the pages in a group that contain each of its host's candidate n-grams."""
    stream = _TokenStream(group if len(candidates) else group[:0], rule.min_tokens)
    n_pages = stream.count_pages(*stream.find(candidates["run"]), len(candidates))
    return candidates.append_column("n_pages", pa.array(n_pages))


def _extract_group_texts(
    group: pa.Table, repeated_ngrams: pa.Table, rule: BoilerplateRule
) -> pa.Table:
    """Extract the text of a group's pages, removing repeated n-grams and non-content blocks."""
    stream = _TokenStream(group, rule.min_tokens)
    sizes = stream.tokens.sizes
    zone = stream.field("zone")
    best_zone = stream.row_maximum(np.maximum(zone, UNMARKED))
    is_selected = (zone == best_zone) | (stream.field("is_title") & (zone != FURNITURE))
    is_marked = is_selected & (best_zone > UNMARKED)

    ngram_idx, repeat_idx = stream.find(repeated_ngrams["run"])
    is_common = repeated_ngrams["is_common"].to_numpy()[repeat_idx]
    # Only common n-grams were counted in all groups, so use the unmarked count for the rest.
    n_pages = np.where(
        is_common,
        *(repeated_ngrams[name].to_numpy()[repeat_idx] for name in _PAGE_COUNT_COLUMNS),
    )
    host_pages = pc.max(repeated_ngrams["host_pages"]).as_py() or 1
    idf = np.full(len(stream.runs.values), np.log(host_pages + 1))
    idf[ngram_idx] -= np.log(n_pages + 0.9)
    is_body = _find_body_blocks(stream, idf, is_selected)
    is_template = n_pages >= max(rule.template_pages, rule.template_share * host_pages)
    may_be_notice = np.repeat(
        (best_zone == UNMARKED) & ~stream.field("is_title"), stream.runs.sizes
    )
    n_copies = _count_body_copies(
        stream, ngram_idx, n_pages, is_body & (sizes >= rule.min_tokens)
    )
    is_notice = may_be_notice[ngram_idx] & (n_pages > n_copies)
    is_repeated = np.where(
        np.repeat(is_marked | is_body, sizes),
        stream.cover(ngram_idx[is_template], rule.min_tokens),
        stream.cover(ngram_idx[is_common | is_notice], rule.min_tokens),
    )
    is_unique, n_unique = _select_unique_tokens(
        stream.tokens, is_repeated, rule.min_tokens
    )
    is_duplicate_article = is_marked & (stream.row_maximum(n_unique * is_selected) == 0)
    n_unique[is_duplicate_article] = sizes[is_duplicate_article]
    is_selected &= (best_zone == ARTICLE) | _article_range_mask(
        stream, is_body, n_unique == 0
    )
    return pa.table(
        {
            "page_id": group["page_id"],
            "url": group["url"],
            "text": _concat_blocks(stream, is_unique, n_unique * is_selected),
            "n_tokens": stream.per_row(sizes),
            "n_repeated_tokens": stream.per_row(sizes - n_unique),
            "n_furniture_tokens": stream.per_row(n_unique * ~is_selected),
        }
    )


def _find_body_blocks(
    stream: _TokenStream, idf: np.ndarray, is_selected: np.ndarray
) -> np.ndarray:
    """Flag selected blocks on the same DOM path as the page's siblings with the most total IDF."""
    sibling_group = np.searchsorted(
        stream.row_of_block, stream.row_of_block
    ) + stream.field("kind")
    scores = np.bincount(
        sibling_group, RaggedArray(idf, stream.runs.offsets).sums() * is_selected
    )[sibling_group]
    path = stream.field("path")
    return is_selected & (
        path == stream.row_maximum(path * (scores == stream.row_maximum(scores)))
    )


def _count_body_copies(
    stream: _TokenStream,
    ngram_idx: np.ndarray,
    n_pages: np.ndarray,
    is_body: np.ndarray,
) -> np.ndarray:
    """For each repeated n-gram, return the page count of the rarest n-gram in its page's body."""
    page_counts = np.ones(len(stream.runs.values))
    page_counts[ngram_idx] = n_pages
    row_idx, in_body = (
        np.repeat(v, stream.runs.sizes) for v in (stream.row_of_block, is_body)
    )
    min_page_counts = np.full(stream.n_rows, np.inf)
    np.minimum.at(min_page_counts, row_idx[in_body], page_counts[in_body])
    return np.nan_to_num(min_page_counts, posinf=1)[row_idx[ngram_idx]]


def _select_unique_tokens(
    tokens: RaggedArray, is_repeated: np.ndarray, min_tokens: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the tokens to keep and their count per block.

    Fragments left after removing repeated text, such as the date in a templated line, are kept only
    if they have at least ``min_tokens`` tokens.
    """
    starts, ends = arrays.runs(~is_repeated, tokens.offsets)
    block_idx = np.searchsorted(tokens.offsets, starts, "right") - 1
    is_kept = ends - starts >= np.minimum(tokens.sizes[block_idx], min_tokens)
    counts = np.bincount(
        block_idx[is_kept], (ends - starts)[is_kept], len(tokens.sizes)
    )
    return arrays.interval_mask(
        starts[is_kept], ends[is_kept], len(is_repeated)
    ), counts.astype(np.int64)


def _article_range_mask(
    stream: _TokenStream, is_body: np.ndarray, is_removed: np.ndarray
) -> np.ndarray:
    """Flag the blocks from the title before the body up to the first repeated block after it."""
    block_idx = np.arange(len(is_body))
    is_content = stream.field("zone") != FURNITURE

    def find_last(mask: np.ndarray) -> np.ndarray:
        return stream.row_maximum(np.where(mask, block_idx, -1))

    def find_first(mask: np.ndarray) -> np.ndarray:
        return -stream.row_maximum(np.where(mask, -block_idx, -len(block_idx)))

    start = find_last(
        is_content & stream.field("is_title") & (block_idx <= find_first(is_body))
    )
    return (start <= block_idx) & (
        block_idx
        < find_first(is_content & is_removed & (block_idx > find_last(is_body)))
    )


def _concat_blocks(
    stream: _TokenStream, is_kept: np.ndarray, n_kept: np.ndarray
) -> pa.Array:
    """Build each row's text from the kept tokens, skipping blocks that have none."""
    texts, tokens = stream.blocks.field("text"), stream.tokens
    is_partial = (n_kept > 0) & (n_kept < tokens.sizes)
    filtered_texts = [
        " ".join(
            compress(
                texts[block_idx].as_py().split(" "),
                is_kept[tokens.offsets[block_idx] :],
            )
        )
        for block_idx in np.flatnonzero(is_partial)
    ]
    texts = pc.replace_with_mask(
        texts, is_partial, pa.array(filtered_texts, texts.type)
    ).filter(n_kept > 0)
    texts_by_row = arrays.to_arrow_lists(
        arrays.sizes_to_offsets(stream.per_row(n_kept > 0)), texts
    )
    return pc.binary_join(texts_by_row, pa.scalar("\n\n", texts.type))
