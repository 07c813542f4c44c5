"""Maximum inner product search with stable projections, kd-trees and a chi-square stopping test.

Based on Sun et al., "SRS: Solving c-Approximate Nearest Neighbor Queries in High Dimensional
Euclidean Space with a Tiny Index" (2014). An extra coordinate lifts a shard's vectors onto a sphere,
where the nearest neighbour has the largest inner product. Under ``m`` Gaussian projections, a
squared distance is multiplied by a chi-square variable with ``m`` degrees of freedom. Each query
therefore verifies candidates in order of projected distance, one kd-tree leaf at a time. It stops
once the rest are so far away that any vector beating its k-th result would, with the given
confidence, already have been found.

The top levels of the kd-tree partition the projected directions into *cells*. A cell maps to one
*shard*, or is hash-partitioned by id into several if it is oversized, for example due to duplicates.
A query first searches one shard of its own cell. The k-th score found there lets the same test prune
whole cells, so the query is routed only to the remaining ones, which return only results that beat
that score. Pruning depends on the data: it is most effective when near neighbours are much closer
than other vectors, and saves almost nothing when vectors are spread evenly in all directions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from gaugehouse.llm import arrays
from gaugehouse.llm.arrays import RaggedArray
from gaugehouse.llm.frames import uniform
from gaugehouse.operators.joins import Lookup
from gaugehouse.operators.ordering import top_per_key
from gaugehouse.scratch import checkpoint

# Relative tolerance, well above the rounding difference between a matrix product and the final sum.
_ROUNDING_TOLERANCE = 1e-9
# Minimum and target number of sampled vectors used to fit each cell.
_LEAST_CELL_SAMPLE, _CELL_SAMPLE = 32, 256
# Number of (query, shard) pairs routed per batch.
_ROUTING_BATCH_SIZE = 2**20


@dataclass(frozen=True)
class ProjectionIndex:
    """A sharded kd-tree: the routing tree (``top``), cell ``bounds`` and all shards' ``leaves``."""

    top: _RoutingTree
    bounds: _CellBounds
    leaves: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        n_projections: int = 8,
        shard_rows: int = 8192,
        leaf_rows: int = 32,
        sample_rows: int = 2**18,
    ) -> ProjectionIndex:
        """Index every valid ``embedding`` in ``vectors`` by its ``vec_id``.

        Cell boundaries are fitted on the projections of at most ``sample_rows`` vectors, which also
        limits the number of cells.

        A row is skipped if its id is null, or if its vector is null, empty, all zeros, or contains
        a null or non-finite element. For duplicate ids, the lexicographically smallest vector is
        used. Other columns are ignored.
        """
        tree = _RoutingTree.fit(vectors, n_projections, shard_rows, sample_rows)
        sharded = _prepare_vectors(vectors).withColumn("shard", tree.shard())
        leaves = sharded.groupBy("length", "shard").applyInArrow(
            lambda shard: _build_shard_leaves(shard, tree, leaf_rows),
            "length int, shard long, cell long, radius double, lows array<double>, "
            "highs array<double>, ids array<long>, "
            f"vectors {sharded.schema['vector'].dataType.simpleString()}",
        )
        leaves = checkpoint(leaves)
        return cls(tree, _CellBounds.of(leaves, n_projections), leaves)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        confidence: float = 0.95,
        block_rows: int = 4096,
    ) -> DataFrame:
        """Return the top ``k`` results per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

        Queries are filtered and deduplicated like the indexed rows, and never match their own id.
        The score is the double-precision inner product, summed in order; ties go to the lower id.
        Vectors of different dimensions are not compared. If there are fewer than ``k`` candidates,
        all are returned; with no candidates or queries, the result is empty. Each true neighbour is
        found with probability at least ``confidence``.
        """
        if k < 1 or not 0 < confidence < 1:
            raise ValueError("k must be positive and the confidence between 0 and 1")
        chi2_quantile = chi_square_quantile(confidence, self.top.n_projections)
        sharded_queries = checkpoint(
            _prepare_vectors(queries).withColumn("shard", self.top.shard())
        )
        unbounded = sharded_queries.withColumn("floor", lit(-math.inf))
        initial_hits = checkpoint(self._visit(unbounded, k, chi2_quantile, block_rows))
        min_scores = initial_hits.groupBy(col("query_id").alias("id")).agg(
            when(count("*") == k, F.min("score")).alias("floor")
        )
        bounded = sharded_queries.join(min_scores, "id", "left").fillna(
            {"floor": -math.inf}
        )
        fanout_hits = self._visit(
            self._onward(bounded, chi2_quantile), k, chi2_quantile, block_rows
        )
        hits = initial_hits.union(fanout_hits)
        top_k = top_per_key(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
        return top_k.select("query_id", "rank", "vec_id", "score")

    def _onward(self, queries: DataFrame, chi2_quantile: float) -> DataFrame:
        """Fan out each query to every other ``shard`` that may contain a score above its ``floor``."""
        tree, bounds = self.top, self.bounds
        chunk_size = max(1, _ROUTING_BATCH_SIZE // int(tree.first_shards[-1]))

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in (
                b[i : i + chunk_size]
                for b in batches
                for i in range(0, len(b), chunk_size)
            ):
                points, norms = _project_normalised(chunk["vector"], tree.n_projections)
                cells = bounds.in_reach(
                    points, chunk["floor"].to_numpy() / norms, chi2_quantile
                )
                yield chunk.append_column("shards", tree.shards_of(cells))

        routed = queries.mapInArrow(
            route, f"{queries.schema.toDDL()}, shards array<long>"
        )
        other_shards = explode(array_remove("shards", col("shard")))
        return routed.withColumn("shard", other_shards).drop("shards")

    def _visit(
        self, queries: DataFrame, k: int, chi2_quantile: float, block_rows: int
    ) -> DataFrame:
        """Return each query's top results in its ``shard``. Hot shards are salted across tasks."""
        n_blocks = ceil(count("*") / block_rows).alias("n_blocks")
        block_counts = Lookup(queries.groupBy("shard").agg(n_blocks), ["shard"])
        salt = pmod(xxhash64("id", "shard"), "n_blocks")
        all_salts = explode(sequence(lit(0), col("n_blocks") - 1))
        salted_queries = block_counts.attach(queries, spread=["id"]).withColumn(
            "block", salt
        )
        replicated_leaves = block_counts.attach(self.leaves, spread=["ids"]).withColumn(
            "block", all_salts
        )
        group_keys = ("length", "shard", "block")
        n_projections = self.top.n_projections
        cogrouped = replicated_leaves.groupBy(*group_keys).cogroup(
            salted_queries.groupBy(*group_keys)
        )
        return cogrouped.applyInArrow(
            lambda leaves, block: _search_shard(
                leaves, block, k, n_projections, chi2_quantile
            ),
            "query_id long, vec_id long, score double",
        )


@dataclass(frozen=True)
class _RoutingTree:
    """Split axis and value per node, and first shard per cell. Node n has children 2n and 2n + 1."""

    n_projections: int
    axes: np.ndarray
    cuts: np.ndarray
    first_shards: np.ndarray

    @classmethod
    def fit(
        cls, vectors: DataFrame, n_projections: int, shard_rows: int, sample_rows: int
    ) -> _RoutingTree:
        @arrow_udf("array<double>")
        def project_vector(vector: pa.Array) -> pa.Array:
            return arrays.matrix_to_arrow(_project_normalised(vector, n_projections)[0])

        fraction = min(
            1, _CELL_SAMPLE / shard_rows, sample_rows / max(vectors.count(), 1)
        )
        sampled = (
            _filter_valid_vectors(vectors)
            .filter(uniform("id") < fraction)
            .groupBy("id")
        )
        sampled = sampled.agg(F.min("vector").alias("vector")).select(
            project_vector("vector")
        )
        sample_points = arrays.matrix_of(
            sampled.limit(sample_rows).toArrow().column(0), n_projections
        )
        target_cells = min(
            len(sample_points) / fraction / shard_rows,
            len(sample_points) / _LEAST_CELL_SAMPLE / 2,
        )
        n_cells = 2 ** int(target_cells).bit_length()
        axes = np.zeros(n_cells, np.int64)
        splits = np.zeros(n_cells)
        node_points = {1: sample_points}
        for node in range(1, n_cells):
            points = node_points.pop(node)
            if len(points):
                axes[node] = points.var(axis=0).argmax()
                # Offset the split so that rounding cannot move duplicates of the median across it.
                splits[node] = np.median(points[:, axes[node]]) + _ROUNDING_TOLERANCE
            is_right = points[:, axes[node]] > splits[node]
            node_points[2 * node], node_points[2 * node + 1] = (
                points[~is_right],
                points[is_right],
            )
        n_rows = (
            np.array([len(points) + 1 for points in node_points.values()]) / fraction
        )
        n_shards = np.maximum(np.rint(n_rows / shard_rows), 1).astype(np.int64)
        return cls(n_projections, axes, splits, arrays.sizes_to_offsets(n_shards))

    def shard(self) -> Column:
        """Return a column that assigns each row to a shard based on its ``vector`` and ``id``."""

        @arrow_udf("long")
        def assign_shard(vector: pa.Array, id_hash: pa.Array) -> pa.Array:
            points, _ = _project_normalised(vector, self.n_projections)
            node, row_idx = np.ones(len(points), np.int64), np.arange(len(points))
            for _ in range(len(self.cuts).bit_length() - 1):
                node = 2 * node + (points[row_idx, self.axes[node]] > self.cuts[node])
            start, end = (self.first_shards[node - len(self.cuts) + n] for n in (0, 1))
            return pa.array(start + id_hash.to_numpy() % (end - start))

        return assign_shard("vector", xxhash64("id"))

    def shards_of(self, cells: RaggedArray) -> pa.Array:
        """Expand each list of cells into the list of their shards."""
        counts = np.diff(self.first_shards)[cells.values]
        shards = arrays.concat_ranges(self.first_shards[cells.values], counts)
        return arrays.to_arrow_lists(
            arrays.sizes_to_offsets(counts)[cells.offsets], shards
        )


@dataclass(frozen=True)
class _CellBounds:
    """Bounding box and minimum and maximum radius over the leaves of each non-empty cell."""

    cells: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    radii: np.ndarray

    @classmethod
    def of(cls, leaves: DataFrame, n_projections: int) -> _CellBounds:
        bounds = leaves.groupBy("cell").agg(
            array(*(F.min(col("lows")[axis]) for axis in range(n_projections))),
            array(*(F.max(col("highs")[axis]) for axis in range(n_projections))),
            array(F.min("radius"), F.max("radius")),
        )
        cells, *bound_cols = bounds.toArrow().columns
        widths = n_projections, n_projections, 2
        return cls(cells.to_numpy(), *map(arrays.matrix_of, bound_cols, widths))

    def in_reach(
        self, points: np.ndarray, min_scores: np.ndarray, chi2_quantile: float
    ) -> RaggedArray:
        """Return, for each unit-norm query, the cells that the stopping test cannot prune."""
        cosines = np.minimum(*(min_scores[:, None] / radius for radius in self.radii.T))
        in_range = _squared_box_distances(
            points, self.lows, self.highs
        ) <= _squared_search_radius(cosines, chi2_quantile)
        return RaggedArray(
            self.cells[np.nonzero(in_range)[1]],
            arrays.sizes_to_offsets(in_range.sum(axis=1)),
        )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the inverse chi-square CDF at ``probability``, for ``dof`` degrees of freedom."""

    def cdf(value: float) -> float:
        shapes = (dof / 2 + n for n in range(int(value) + 100))
        log_terms = (
            a * math.log(value / 2) - value / 2 - math.lgamma(a + 1) for a in shapes
        )
        return sum(map(math.exp, log_terms))

    low, high = 0.0, 10.0 * dof + 100
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _squared_search_radius(cosines: np.ndarray, chi2_quantile: float) -> np.ndarray:
    """Return the squared projected distance beyond which a higher cosine similarity is unlikely."""
    return chi2_quantile * (2 - 2 * cosines + _ROUNDING_TOLERANCE)


def _squared_box_distances(
    points: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the squared distance from every point to every bounding box."""
    return sum(
        np.square(np.clip(values[:, None], low, high) - values[:, None])
        for values, low, high in zip(points.T, lows.T, highs.T)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(col("vec_id").cast("long"), "embedding").toDF("id", "vector")
    is_finite = forall("vector", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    """Return one valid ``vector`` and its ``length`` per ``id``.

    Only the vectors of duplicate ids are shuffled.
    """
    id_counts = vectors.groupBy(col("vec_id").cast("long").alias("id")).count()
    duplicate_ids = Lookup(
        id_counts.filter("count > 1").select("id"), ["id"], n_ids=count("id")
    )
    df = _filter_valid_vectors(vectors)
    if duplicate_ids.figures["n_ids"]:
        unique, duplicates = (
            duplicate_ids.attach(df, how, spread=["vector"]) for how in ("anti", "semi")
        )
        df = unique.union(duplicates.groupBy("id").agg(F.min("vector")))
    return df.withColumn("length", size("vector"))


def _norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _project(
    vectors: np.ndarray, n_projections: int, is_lifted: bool = True
) -> np.ndarray:
    """Project vectors of norm at most 1, first lifting them onto the unit sphere if ``is_lifted``."""
    lift = np.sqrt(np.maximum(1 - np.square(vectors).sum(axis=1), 0)) * is_lifted
    directions = np.random.default_rng(0).standard_normal(
        (vectors.shape[1] + 1, n_projections)
    )
    # All low-norm vectors lie along the lift axis, so an extreme random scale would bias every query.
    directions[-1] *= n_projections**0.5 / np.linalg.norm(directions[-1])
    return np.column_stack([vectors, lift]) @ directions


def _project_normalised(
    vectors: pa.Array, n_projections: int
) -> tuple[np.ndarray, np.ndarray]:
    """Normalise vectors of any dimension, and return their projections and original norms."""
    dims = vectors.value_lengths().to_numpy()
    points = np.empty((len(dims), n_projections))
    norms = np.empty(len(dims))
    for dim in np.unique(dims):
        mask = dims == dim
        matrix = arrays.matrix_of(vectors.filter(mask), dim).astype(float)
        norms[mask] = _norms(matrix)
        points[mask] = _project(
            matrix / norms[mask, None], n_projections, is_lifted=False
        )
    return points, norms


def _split_kd_leaves(
    points: np.ndarray, indices: np.ndarray, leaf_rows: int
) -> list[np.ndarray]:
    """Recursively split ``indices`` into leaves on the widest axis, at multiples of ``leaf_rows``."""
    n_leaves = -(-len(indices) // leaf_rows)
    if n_leaves == 1:
        return [indices]
    axis = np.ptp(points[indices], axis=0).argmax()
    ordered = indices[np.argsort(points[indices, axis], kind="stable")]
    halves = np.split(ordered, [n_leaves // 2 * leaf_rows])
    return [
        leaf for half in halves for leaf in _split_kd_leaves(points, half, leaf_rows)
    ]


def _build_shard_leaves(
    shard: pa.Table, tree: _RoutingTree, leaf_rows: int
) -> pa.Table:
    shard, dim = shard.sort_by("id"), shard["length"][0].as_py()
    vectors = arrays.matrix_of(shard["vector"], dim)
    radius = _norms(vectors.astype(float)).max()
    points = _project(vectors.astype(float) / radius, tree.n_projections)
    leaves = _split_kd_leaves(points, np.arange(len(points)), leaf_rows)
    order = np.concatenate(leaves)
    offsets = arrays.sizes_to_offsets([len(leaf) for leaf in leaves])
    shard_ids = shard["shard"][: len(leaves)]
    return pa.table(
        {
            "length": shard["length"][: len(leaves)],
            "shard": shard_ids,
            "cell": np.searchsorted(tree.first_shards, shard_ids.to_numpy(), "right")
            - 1,
            "radius": np.full(len(leaves), radius),
            "lows": arrays.matrix_to_arrow(
                np.minimum.reduceat(points[order], offsets[:-1])
            ),
            "highs": arrays.matrix_to_arrow(
                np.maximum.reduceat(points[order], offsets[:-1])
            ),
            "ids": arrays.to_arrow_lists(offsets, shard["id"].to_numpy()[order]),
            "vectors": arrays.to_arrow_lists(offsets * dim, vectors[order].ravel()),
        }
    )


class _ShardSearch:
    """Top-k search over one shard's leaves for a block of queries."""

    def __init__(
        self, leaves: pa.Table, block: pa.Table, k: int, n_projections: int
    ) -> None:
        dim = block["length"][0].as_py()
        leaves = leaves.take(np.argsort(pc.list_element(leaves["ids"], 0)))
        ids = leaves["ids"].combine_chunks()
        self.ids = ids.flatten().to_numpy()
        self.offsets = arrays.sizes_to_offsets(ids.value_lengths())
        self.vectors = arrays.matrix_of(leaves["vectors"], dim).astype(float)
        radius = leaves["radius"][0].as_py()
        self.points = _project(self.vectors / radius, n_projections)
        self.boxes = [
            arrays.matrix_of(leaves[name], n_projections) for name in ("lows", "highs")
        ]
        self.query_ids = block["id"].to_numpy()
        self.queries = arrays.matrix_of(block["vector"], dim).astype(float)
        self.query_points, norms = _project_normalised(
            block["vector"].combine_chunks(), n_projections
        )
        self.scale = norms * radius
        self.k = k
        self.kth_score = block["floor"].to_numpy().copy()
        self.n_verified = 0
        self.best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def run(self, chi2_quantile: float) -> None:
        """Scan leaves nearest first, in doubling batches, until all queries meet the stopping test."""
        distances = _squared_box_distances(self.query_points, *self.boxes)
        leaf_order = np.argsort(distances, axis=1, kind="stable")
        n_visited = 0
        while True:
            squared_radii = _squared_search_radius(
                self.kth_score / self.scale, chi2_quantile
            )
            next_leaves = leaf_order[:, n_visited : 2 * n_visited + 1]
            query_idx, position = np.nonzero(
                np.take_along_axis(distances, next_leaves, 1) <= squared_radii[:, None]
            )
            if not len(query_idx):
                return
            leaf_idx = next_leaves[query_idx, position]
            queries_by_leaf = RaggedArray(
                query_idx[np.argsort(leaf_idx)],
                arrays.sizes_to_offsets(np.bincount(leaf_idx)),
            )
            candidates = [
                self._verify(i, indices, squared_radii)
                for i, indices in enumerate(queries_by_leaf.lists())
            ]
            self._keep_best(*np.concatenate(candidates, axis=1))
            n_visited = 2 * n_visited + 1

    def _verify(
        self, leaf_idx: int, query_idx: np.ndarray, squared_radii: np.ndarray
    ) -> np.ndarray:
        """Score one leaf and return the (query, row) index pairs that may enter a query's top k."""
        rows = slice(*self.offsets[leaf_idx : leaf_idx + 2])
        query_points = self.query_points[query_idx]
        points = self.points[rows]
        partial_distance = (
            np.square(points).sum(axis=1) - 2 * query_points @ points.T
        ).min(axis=1)
        query_idx = query_idx[
            partial_distance + np.square(query_points).sum(axis=1)
            <= squared_radii[query_idx]
        ]
        scores = self.queries[query_idx] @ self.vectors[rows].T
        self.n_verified += scores.size
        min_scores = (
            self.kth_score[query_idx] - _ROUNDING_TOLERANCE * self.scale[query_idx]
        )
        query_pos, row_pos = np.nonzero(scores >= min_scores[:, None])
        pairs = np.stack([query_idx[query_pos], rows.start + row_pos])
        return pairs[:, self.query_ids[pairs[0]] != self.ids[pairs[1]]]

    def _keep_best(self, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        # Sum in a fixed order so that identical vectors get identical scores wherever they are stored.
        scores = np.zeros(len(query_idx))
        for left, right in zip(self.queries.T, self.vectors.T):
            scores += left.take(query_idx) * right.take(row_idx)
        query_idx, row_idx, scores = map(
            np.concatenate, zip(self.best, (query_idx, row_idx, scores))
        )
        order = np.lexsort((self.ids[row_idx], -scores, query_idx))
        rank = arrays.concat_ranges(1, np.bincount(query_idx))
        kth = order[rank == self.k]
        top_k = order[rank <= self.k]
        self.kth_score[query_idx[kth]] = scores[kth]
        self.best = query_idx[top_k], row_idx[top_k], scores[top_k]


def _search_shard(
    leaves: pa.Table, block: pa.Table, k: int, n_projections: int, chi2_quantile: float
) -> pa.Table:
    query_id = np.empty(0, np.int64)
    vec_id = np.empty(0, np.int64)
    score = np.empty(0)
    if len(leaves) and len(block):
        search = _ShardSearch(leaves, block, k, n_projections)
        search.run(chi2_quantile)
        query_idx, row_idx, score = search.best
        query_id = search.query_ids[query_idx]
        vec_id = search.ids[row_idx]
    return pa.table({"query_id": query_id, "vec_id": vec_id, "score": score})
