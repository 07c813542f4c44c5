"""Near-duplicate detection with an LSH forest over MinHash signatures.

Based on Bawa, Condie and Ganesan, "LSH Forest: Self-Tuning Indexes for Similarity Search" (2005).

1. Documents with identical shingle sets are deduplicated.
2. Each tree sorts the remaining documents by a different rotation of their signature. Documents
   with the same signature prefix (``root``) form a *bucket*. A bucket is split until its leaves are
   small, so the depth adapts to its density. Neighbours within a leaf become candidate pairs.
3. Candidate pairs are verified on their full shingle sets, and the resulting edges are grouped
   into connected components.
4. A bucket that had to be split is a *hot bucket*, and splitting can separate a similar pair. Its
   documents are therefore also verified against its most central one. Any that are still outside
   the largest component are then compared with the whole bucket, in tiles.

Any two documents that share a bucket are thus resolved exactly, without generating all pairs within
a large group of duplicates. A pair with Jaccard similarity ``s`` is missed with probability
``(1 - s ** root_depth) ** n_trees``: 5e-8 at 0.8 with the defaults.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lead,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from gaugehouse.llm import arrays, shingles
from gaugehouse.llm.frames import compact_partitions, pack_columns, unpack_columns
from gaugehouse.llm.shingles import TAIL_DEPTH, build_shingle_sets
from gaugehouse.llm.texts import text_udf
from gaugehouse.operators.components import to_star_edges, connected_components
from gaugehouse.operators.joins import Lookup, lookup_join, salted_join
from gaugehouse.operators.ordering import first_per_key
from gaugehouse.scratch import (
    checkpoint,
    checkpoint_with_metrics,
    stored,
    temporary_folder,
)

_SKETCH_SCHEMA = (
    "n_shingles long, high long, low long, roots array<long>, tails array<long>"
)
# Buckets larger than this are salted into slices, each sorted by its own task.
_DOCS_PER_BATCH = 256
# Number of longest-prefix neighbours in hot buckets to verify per document in the first pass.
_HOT_BUCKET_NEIGHBOURS = 2
# Per-document overhead added to the shingle count, so that tiles of short texts stay small too.
_DOC_WEIGHT = 256


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity threshold and index parameters for near-duplicate detection."""

    shingle_words: int = 5
    min_percent: int = 80
    n_trees: int = 32
    root_depth: int = 4
    leaf_size: int = 4
    tile_shingles: int = 2**18

    def links(self, overlap: Column | np.ndarray, total_size: Column | np.ndarray):
        """Return whether two sets meet the Jaccard threshold, given their overlap and summed sizes."""
        return 100 * overlap >= self.min_percent * (total_size - overlap)


def find_near_duplicate_groups(
    docs: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    The full ``text`` is tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than one
    shingle yields a single shingle of all its words. The lowest id in a component is its
    ``component_id`` and identifies the document that is kept.

    Null texts and texts without words have no shingles and never match. Rows with the same id are
    treated as one document, which can match on any of its texts. Rows with a null id never match,
    have a null component and are kept. Other columns are ignored. Empty input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    with temporary_folder(docs.sparkSession, "near-duplicates") as temp_dir:
        sketches = stored(_compute_sketches(texts, config), temp_dir / "sketches")
        unique_sketches, duplicate_edges = _deduplicate_shingle_sets(sketches)
        buckets, metrics = checkpoint_with_metrics(
            _find_shared_buckets(unique_sketches), n_rows=count("*")
        )
        buckets = compact_partitions(buckets, **metrics)
        candidate_ids = buckets.select("doc_id").distinct()
        texts = lookup_join(texts, candidate_ids, ["doc_id"], "semi", spread=["doc_id"])
        texts = stored(texts.distinct(), temp_dir / "texts")

        members = checkpoint(_find_hot_bucket_members(buckets, texts, config))
        pairs = _join_pair_texts(_generate_candidate_pairs(buckets, config), texts)
        pairs = pairs.unionByName(_pair_with_centres(members, texts, config))
        components = connected_components(_verify_candidate_pairs(pairs, config))
        hot_bucket_edges = _link_hot_bucket_members(
            _with_component(members, components, "group"), texts, config
        )
        components = connected_components(
            hot_bucket_edges.union(components).union(duplicate_edges)
        )
        result = _with_component(
            sketches.select("doc_id", "n_shingles"), components, "component_id"
        )
        is_canonical = col("doc_id").eqNullSafe(col("component_id"))
        return checkpoint(result.withColumn("kept", is_canonical))


def drop_near_duplicates(
    docs: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep one row per component of `find_near_duplicate_groups`, plus all rows with a null id.

    If several rows share the kept id, the one with the longest text is retained.
    """
    groups = find_near_duplicate_groups(docs, config).dropna(subset="doc_id")
    duplicates = (
        groups.groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1")
        .drop("count")
    )
    duplicate_lookup = Lookup(duplicates, ["doc_id"], n_repeated=count_if("kept"))
    rows = pack_columns(docs, doc_id=col("doc_id").cast("long"))
    rows = duplicate_lookup.attach(rows, "left", spread=["doc_id"])
    deduplicated = rows.filter(col("kept").isNull())
    if duplicate_lookup.figures["n_repeated"]:
        longest_first = [-zeroifnull(length("row.text")), to_json("row")]
        deduplicated = deduplicated.unionByName(
            first_per_key(rows.filter("kept"), ["doc_id"], longest_first)
        )
    return unpack_columns(deduplicated)


def _compute_sketches(texts: DataFrame, config: LSHForestConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(batch, config.shingle_words)
        return shingles.compute_minhash_sketch(
            shingle_sets, config.n_trees, config.root_depth
        )

    sketches = texts.select(
        "doc_id", text_udf(sketch_batch, _SKETCH_SCHEMA)("text").alias("sketch")
    )
    return sketches.select("doc_id", "sketch.*")


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document per shingle set, and the edges to it from its duplicates."""
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    set_counts = valid_sketches.groupBy("high", "low").agg(
        F.min("doc_id").alias("lowest"), count("*").alias("n")
    )
    duplicate_sets = set_counts.filter("n > 1").drop("n")
    joined = lookup_join(
        valid_sketches, duplicate_sets, ["high", "low"], "left", spread=["doc_id"]
    )
    is_duplicate = coalesce(col("doc_id") != col("lowest"), lit(False))
    return joined.filter(~is_duplicate), joined.filter(is_duplicate).select(
        "doc_id", "lowest"
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return the entries of non-singleton buckets, with the bucket size as ``region_size``."""
    entries = sketches.select(
        "doc_id",
        "n_shingles",
        inline(arrays_zip("roots", "tails")).alias("root", "tail"),
    )
    roots = sketches.select(explode("roots").alias("root"))
    bucket_sizes = (
        roots.groupBy("root")
        .agg(count("*").alias("region_size"))
        .filter("region_size > 1")
    )
    return salted_join(
        entries, bucket_sizes, ["root"], spread=["doc_id"], counted="region_size"
    )


def _common_prefix_depth(tail: Column, other: Column) -> Column:
    """Return the common prefix length of two signature tails, in tree levels below the root."""
    diff_bits = tail.bitwiseXOR(other)
    shifts = range(0, 8 * TAIL_DEPTH, 8)
    return sum(
        (shiftrightunsigned(diff_bits, shift) == 0).cast("int") for shift in shifts
    )


def _generate_candidate_pairs(buckets: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return candidate pairs (``doc_id``, ``other``) that share a leaf in at least one tree."""
    row_hash = xxhash64("root", "doc_id")
    salt = pmod(
        row_hash, ceil(col("region_size") / max(_DOCS_PER_BATCH, config.leaf_size))
    )
    window = Window.partitionBy("root", "slice").orderBy("tail", row_hash)
    # A node overflows if it contains both an entry and the one leaf_size rows after it.
    overflow_depth = _common_prefix_depth(col("tail"), col("beyond"))
    leaf_depth = zeroifnull(
        F.max(overflow_depth).over(window.rowsBetween(-config.leaf_size, 0)) + 1
    )
    entry = struct("doc_id", "n_shingles", "tail")
    next_entries = array(
        *(lead(entry, n).over(window) for n in range(1, config.leaf_size))
    )
    leaves = (
        buckets.withColumn("slice", salt)
        .withColumns(
            {
                "beyond": lead("tail", config.leaf_size).over(window),
                "next": next_entries,
            }
        )
        .withColumn("leaf_depth", least(leaf_depth, lit(TAIL_DEPTH)))
    )
    sizes = col("n_shingles"), col("next.n_shingles")
    pairs = (
        leaves.withColumn("next", explode(array_compact("next")))
        .withColumn("depth", _common_prefix_depth(col("tail"), col("next.tail")))
        .filter(
            (col("depth") >= col("leaf_depth"))
            & config.links(least(*sizes), sum(sizes))
        )
        .groupBy("doc_id", col("next.doc_id").alias("other"))
        .agg(F.max("depth").alias("depth"), F.min("region_size").alias("region_size"))
    )
    rank_window = Window.partitionBy("doc_id").orderBy(
        desc("depth"), xxhash64("doc_id", "other")
    )
    candidates = pairs.withColumn("place", row_number().over(rank_window)).filter(
        (col("region_size") <= config.leaf_size)
        | (col("place") <= _HOT_BUCKET_NEIGHBOURS)
    )
    ordered_ids = least("doc_id", "other").alias("doc_id"), greatest(
        "doc_id", "other"
    ).alias("other")
    return candidates.select(*ordered_ids).filter("doc_id != other").distinct()


def _join_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    with_text = pairs.join(texts.hint("merge"), "doc_id")
    return with_text.join(texts.toDF("other", "other_text").hint("merge"), "other")


def _verify_candidate_pairs(pairs: DataFrame, config: LSHForestConfig) -> DataFrame:
    def is_match(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        left, right = (
            build_shingle_sets(batch, config.shingle_words)
            for batch in (left_texts, right_texts)
        )
        overlaps = shingles.count_paired_overlaps(left, right)
        return pa.array(config.links(overlaps, left.sizes + right.sizes))

    matches = pairs.filter(text_udf(is_match, "boolean")("text", "other_text"))
    return matches.select(col("doc_id").alias("node"), "other")


def _find_hot_bucket_members(
    buckets: DataFrame, texts: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Return hot-bucket documents that may have a match, with their ``centrality`` and ``family``.

    Hot buckets that share documents are merged into one ``family``, to avoid comparing the same
    pair once per tree.
    """
    hot_buckets = buckets.filter(col("region_size") > config.leaf_size)
    centrality = F.sum("region_size").alias("centrality")
    centrality_lookup = Lookup(
        hot_buckets.groupBy("doc_id").agg(centrality), ["doc_id"]
    )
    texts = centrality_lookup.attach(texts, "semi", spread=["doc_id"])
    candidates = Lookup(
        _filter_by_shared_shingles(texts, config), ["doc_id"], n_rows=count("*")
    )
    memberships = candidates.attach(hot_buckets, "semi", spread=["root"])
    families = connected_components(
        memberships.select("doc_id", "root").toDF("node", "other")
    )
    members = centrality_lookup.attach(
        compact_partitions(candidates.rows, candidates.figures["n_rows"]),
        spread=["doc_id"],
    )
    return _with_component(members, families, "family")


def _pair_with_centres(
    members: DataFrame, texts: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Pair each member with the most central document in its ``family``.

    Variants of one original are often similar to it but not to each other. The result has the same
    columns as that of `_join_pair_texts`.
    """
    centre = F.max(struct("centrality", "doc_id", "n_shingles"))
    centres = members.groupBy("family").agg(
        centre["doc_id"].alias("other"),
        centre["n_shingles"].alias("other_shingles"),
        count("*").alias("n_members"),
    )
    centres = centres.join(texts.toDF("other", "other_text").hint("merge"), "other")
    members = members.join(texts.hint("merge"), "doc_id")
    pairs = salted_join(
        members, centres, ["family"], spread=["doc_id"], counted="n_members"
    )
    sizes = col("n_shingles"), col("other_shingles")
    candidates = pairs.filter(config.links(least(*sizes), sum(sizes)))
    return candidates.select("doc_id", "other", "text", "other_text")


def _link_hot_bucket_members(
    members: DataFrame, texts: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Return the edges between the components within each ``family``.

    Outliers (``is_stray``), the members outside the largest component, are compared with all members.
    """
    group_stats = members.groupBy("family", "group").agg(
        F.sum(col("n_shingles") + _DOC_WEIGHT).alias("weight"),
        count("*").alias("n_members"),
    )
    tile_grids = group_stats.groupBy("family").agg(
        F.max(struct("weight", "group"))["group"].alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / config.tile_shingles).alias(
            "n_rows"
        ),
        ceil(F.sum("weight") / config.tile_shingles).alias("n_columns"),
        F.sum("n_members").alias("n_members"),
    )
    unresolved = salted_join(
        members,
        tile_grids.filter("n_rows > 0"),
        ["family"],
        spread=["doc_id"],
        counted="n_members",
    )

    def assign_tiles(
        is_outlier: bool, hashed_axis: str, replicated_axis: str
    ) -> Column:
        def build_tile(index: Column) -> Column:
            coords = {
                hashed_axis: pmod(xxhash64("doc_id"), col(f"n_{hashed_axis}s")),
                replicated_axis: index,
            }
            fields = (coords[axis].alias(axis) for axis in ("row", "column"))
            return struct(*fields, lit(is_outlier).alias("is_stray"))

        return transform(sequence(lit(0), col(f"n_{replicated_axis}s") - 1), build_tile)

    outlier_tiles = when(
        col("group") != col("largest"), assign_tiles(True, "row", "column")
    )
    all_tiles = concat(
        coalesce(outlier_tiles, array()), assign_tiles(False, "column", "row")
    )
    tiled = unresolved.join(texts.hint("merge"), "doc_id").select(
        "family", "group", "text", inline(all_tiles)
    )
    return tiled.groupBy("family", "row", "column").applyInArrow(
        lambda tile: _links_in_tile(config, tile), "node long, other long"
    )


def _filter_by_shared_shingles(
    members: DataFrame, config: LSHForestConfig
) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles`` for the members that could still match another member.

    A text cannot match if too many of its shingles are unique to it. This prunes, in linear time,
    hot buckets whose documents have only a passage in common.
    """

    def to_shingle_lists(batch: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(batch, config.shingle_words)
        return arrays.to_arrow_lists(
            shingle_sets.offsets, shingle_sets.values.view(np.int64)
        )

    shingle_sets = members.select(
        "doc_id",
        xxhash64("text").alias("version"),
        text_udf(to_shingle_lists, "array<long>")("text").alias("set"),
    )
    key_cols = ["doc_id", "version", "n_shingles"]
    # Add a unique sentinel shingle so that texts with no unique shingles still appear in the counts.
    exploded = shingle_sets.withColumn("n_shingles", size("set").cast("long")).select(
        *key_cols,
        explode(array_append("set", xxhash64("doc_id", "version"))).alias("shingle"),
    )
    doc_frequencies = exploded.groupBy("shingle").agg(
        count("*").alias("n_holders"), *(F.min(name).alias(name) for name in key_cols)
    )
    unique_counts = doc_frequencies.filter("n_holders = 1").groupBy(*key_cols).count()
    n_shared = col("n_shingles") - (col("count") - 1)
    candidates = unique_counts.filter(
        config.links(n_shared, col("n_shingles") + n_shared)
    )
    return candidates.groupBy("doc_id").agg(F.sum("n_shingles").alias("n_shingles"))


def _links_in_tile(config: LSHForestConfig, tile: pa.Table) -> pa.Table:
    """Return a minimal set of edges connecting the components with matching documents in a tile."""
    is_outlier = tile["is_stray"].to_numpy()
    group_ids = tile["group"].to_numpy()
    outliers, members = (
        build_shingle_sets(
            tile["text"].filter(mask).combine_chunks(), config.shingle_words
        )
        for mask in (is_outlier, ~is_outlier)
    )
    overlaps = shingles.compute_overlap_matrix(outliers, members)
    outlier_idx, member_idx = np.nonzero(
        config.links(overlaps, outliers.sizes[:, None] + members.sizes)
    )
    node, other = to_star_edges(
        group_ids[is_outlier][outlier_idx], group_ids[~is_outlier][member_idx]
    )
    return pa.table({"node": node, "other": other})


def _with_component(rows: DataFrame, components: DataFrame, name: str) -> DataFrame:
    component_ids = components.toDF("doc_id", name)
    joined = lookup_join(rows, component_ids, ["doc_id"], "left", spread=["doc_id"])
    return joined.withColumn(name, coalesce(name, "doc_id"))
