from __future__ import annotations

import math
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from gaugehouse.llm.plans import assign_balanced_shards
from gaugehouse.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    prose,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df


def shard_bytes(rows: list) -> dict[int, int]:
    """Return each shard's size in bytes, after asserting that its slots are contiguous from zero."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    assert all(
        sorted(r.slot for r in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in sorted(rows_by_shard.items())
    }


def test_sample_is_balanced_across_forty_shards(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in sample_rows(sample_dir, "documents")
    }
    rows = assign_balanced_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    sizes = shard_bytes(rows)
    max_row_size = max(row.size for row in rows)
    assert sizes == pytest.approx(
        dict.fromkeys(range(40), sum(sizes.values()) / 40), abs=max_row_size
    )


def test_splits_grid_along_widest_dimension_at_weighted_median(spark):
    # The cells at x = 0 hold as many bytes as the other three grid columns combined.
    cells = [(n, str(n).ljust(44 if n < 4 else 4), *divmod(n, 4)) for n in range(16)]
    docs_df = make_df(spark, cells, "doc_id long, text string, x int, y int")
    rows = assign_shards(docs_df, ["x", "y"], target_bytes=120).collect()
    assert all(row.shard == 2 * (row.x > 0) + (row.y > 1) for row in rows)


def test_balances_skewed_source_and_text_regardless_of_partitioning(
    spark, strained_spark
):
    docs = [
        (n, prose(8, n if n % 3 else 0), "aa", f"s{n % 20}" if n % 3 else "hot")
        for n in range(3000)
    ]
    rows, rerun_rows = (
        sorted(
            assign_shards(
                make_df(session, docs, DOCUMENTS_SCHEMA), ["lang", "source"], n_shards=7
            ).collect()
        )
        for session in (spark, strained_spark)
    )
    assert rows == rerun_rows
    sizes = shard_bytes(rows)
    assert sizes == pytest.approx(
        dict.fromkeys(range(7), sum(sizes.values()) / 7), rel=0.015
    )


def test_assigns_and_writes_all_edge_case_rows(spark, tmp_path):
    docs = [
        (None, None, None),
        (1, "", math.nan),
        (2, "é", math.inf),
        (2, "é", math.inf),
    ]
    docs += [(3, "x" * 10**6, -1e308), (4, "y", 1e308)]
    docs = make_df(spark, docs, "doc_id long, text string, x double")
    sharded_df = assign_shards(
        with_conflicting_columns(docs, "shard", "values"), ["x"], n_shards=8
    )
    rows = sharded_df.collect()
    assert sorted(row.size for row in rows) == [16, 16, 17, 18, 18, 10**6 + 16]
    assert set(shard_bytes(rows)) <= set(range(8))
    assert len({row.shard for row in rows if row.doc_id == 2}) == 1
    assert_conflicting_columns_preserved(rows)
    assert assign_shards(docs.limit(0), ["x"]).isEmpty()

    write_shards(sharded_df, str(tmp_path / "shards"))
    slots_per_file = [
        pq.ParquetFile(file).read()["slot"]
        for file in tmp_path.glob("shards/*/*.parquet")
    ]
    assert len(slots_per_file) == len(shard_bytes(rows))
    assert all(slots.to_pylist() == list(range(len(slots))) for slots in slots_per_file)
