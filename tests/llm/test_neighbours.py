from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from gaugehouse.llm.arrays import matrix_to_arrow
from gaugehouse.llm.neighbours import ProjectionIndex, _ShardSearch, chi_square_quantile
from gaugehouse.llm.plans import find_nearest_embeddings
from tests.llm.support import sample_rows, with_conflicting_columns
from tests.support import make_df, to_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(
    results: list[tuple], vectors: dict[int, np.ndarray], k: int
) -> float:
    """Validate all scores and ranks, then return recall@k against the exact neighbours."""
    expected = set()
    for query_id in (n for n in vectors if n % 20 == 0):
        scores = {
            n: np.cumsum(vectors[query_id] * v)[-1]
            for n, v in vectors.items()
            if n != query_id
        }
        expected |= {
            (query_id, n) for n in sorted(scores, key=lambda n: (-scores[n], n))[:k]
        }
        query_rows = [row for row in results if row[0] == query_id]
        assert [row[1] for row in query_rows] == list(range(1, k + 1))
        assert query_rows == sorted(query_rows, key=lambda row: (-row[3], row[2]))
        assert [row[3] for row in query_rows] == [scores[row[2]] for row in query_rows]
    return len(expected & {(row[0], row[2]) for row in results}) / len(expected)


def generate_clustered_vectors(n: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 32))
    vectors = centres[rng.integers(40, size=n)] + 0.2 * rng.standard_normal((n, 32))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_recall_on_sample(spark, sample_dir):
    vectors = {
        r["vec_id"]: np.array(r["embedding"])
        for r in sample_rows(sample_dir, "embeddings")
    }
    assert (
        compute_recall(
            to_sorted_tuples(find_nearest_embeddings(spark, sample_dir)), vectors, 20
        )
        >= 0.95
    )


def test_recall_with_unequal_norms_duplicates_and_multiple_shards(strained_spark):
    vectors = generate_clustered_vectors(1500) * np.random.default_rng(2).uniform(
        0.2, 3, (1500, 1)
    )
    vectors[::3] = vectors[0]
    vectors_df = make_df(strained_spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = ProjectionIndex.build(vectors_df, shard_rows=400)
    result_df = index.search(vectors_df.filter("vec_id % 20 = 0"), 10, block_rows=30)
    assert (
        compute_recall(to_sorted_tuples(result_df), dict(enumerate(vectors)), 10)
        >= 0.95
    )


def test_recall_with_large_norm_outlier(spark):
    vectors = np.random.default_rng(3).standard_normal((2000, 64))
    vectors[7] *= 1e6
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = ProjectionIndex.build(vectors_df).search(
        vectors_df.filter("vec_id % 20 = 0"), 10
    )
    assert (
        compute_recall(to_sorted_tuples(result_df), dict(enumerate(vectors)), 10) >= 0.9
    )


def test_early_stopping_skips_most_vectors_in_clustered_shard(spark):
    vectors = generate_clustered_vectors(4000)
    leaves_df = ProjectionIndex.build(
        make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    ).leaves
    queries = matrix_to_arrow(vectors[:200])
    query_block = pa.table(
        {"id": np.arange(200), "vector": queries, "length": [32] * 200}
    )
    query_block = query_block.append_column("floor", pa.repeat(-math.inf, 200))
    search = _ShardSearch(leaves_df.toArrow(), query_block, 10, 8)
    search.run(chi_square_quantile(0.95, 8))
    assert search.n_verified < 0.2 * 200 * 4000
    exact_kth_scores = np.sort(vectors[:200] @ vectors.T)[:, -11]
    assert np.isclose(search.kth_score, exact_kth_scores).mean() >= 0.95


def test_queries_skip_most_shards_of_clustered_vectors(spark, monkeypatch):
    vectors = generate_clustered_vectors(4000)
    visit_counts = []
    original_visit = ProjectionIndex._visit

    def count_visits(index, visits_df, *options):
        visit_counts.append(visits_df.count())
        return original_visit(index, visits_df, *options)

    monkeypatch.setattr(ProjectionIndex, "_visit", count_visits)
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = ProjectionIndex.build(vectors_df, shard_rows=64)
    result_df = index.search(vectors_df.filter("vec_id % 20 = 0"), 5)
    assert (
        compute_recall(to_sorted_tuples(result_df), dict(enumerate(vectors)), 5) >= 0.95
    )
    assert (
        sum(visit_counts) < 0.4 * 200 * index.leaves.select("shard").distinct().count()
    )


@pytest.mark.parametrize("sample_rows", [300, 2**18])
def test_duplicates_are_spread_across_bounded_shards_regardless_of_sample_size(
    spark, sample_rows
):
    vectors = generate_clustered_vectors(3000)
    vectors[::3] = vectors[0]
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    leaves_df = ProjectionIndex.build(
        vectors_df, shard_rows=100, sample_rows=sample_rows
    ).leaves
    assignments = to_sorted_tuples(leaves_df.selectExpr("explode(ids)", "shard"))
    assert [vec_id for vec_id, _ in assignments] == list(range(3000))
    assert np.bincount([shard for _, shard in assignments]).max() <= 200


def test_no_pruning_when_initial_shard_has_fewer_than_k_rows(spark):
    vectors = generate_clustered_vectors(300)
    vectors_df = make_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    result_df = ProjectionIndex.build(vectors_df, shard_rows=40).search(
        vectors_df.filter("vec_id % 20 = 0"), 299
    )
    assert (
        compute_recall(to_sorted_tuples(result_df), dict(enumerate(vectors)), 299) == 1
    )


def test_chi_square_quantiles_match_reference_values():
    quantiles = [
        chi_square_quantile(*case) for case in ((0.95, 8), (0.5, 1), (0.99, 30))
    ]
    assert quantiles == pytest.approx([15.507, 0.455, 50.892], abs=1e-3)


def test_handles_edge_cases(spark):
    valid_rows = [
        (0, [1, 0]),
        (0, [1, 0]),
        (3, [2, 5]),
        (2, [2, -1]),
        (1, [-1, 0]),
        (4, [1, 1, 1]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [-math.inf, 1]]
    vectors_df = make_df(
        spark,
        [*valid_rows, (None, [9, 9]), *enumerate(invalid_vectors, 10)],
        VECTORS_SCHEMA,
    )
    vectors_df = with_conflicting_columns(vectors_df, "id", "vector", "shard", "rank")
    index = ProjectionIndex.build(vectors_df)
    result_df = index.search(vectors_df.filter("vec_id = 0 OR vec_id > 3"), 20)
    assert to_sorted_tuples(result_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
    assert index.search(vectors_df.limit(0), 1).isEmpty()
    assert ProjectionIndex.build(vectors_df.limit(0)).search(vectors_df, 1).isEmpty()
