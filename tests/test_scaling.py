"""Tests for the operators that mitigate data skew, and for physical query plans."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from gaugehouse.operators.joins import lookup_join, salted_join
from gaugehouse.operators.ordering import (
    Running,
    top_per_key,
    with_global_row_number,
    with_running_aggregates,
)
from gaugehouse.operators.report import filter_by_label
from gaugehouse.plans.index import discover_plans
from gaugehouse.plans.snapshot import Snapshot
from gaugehouse.scratch import temporary_folder
from tests.support import make_df, get_physical_plan, to_sorted_tuples


def skewed_facts(spark):
    """Build a fact table where a third of the rows have key 0 and another third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 1 + id % 1000 END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    lookup_df = spark.range(1000).selectExpr("id % 500 AS key", "id AS value")
    salted_df = salted_join(skewed_facts(spark), lookup_df, ["key"], how, spread=["id"])
    assert to_sorted_tuples(salted_df) == to_sorted_tuples(
        skewed_facts(spark).join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_keys_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    lookup_df = session.range(500).toDF("key")
    joined_df = salted_join(
        skewed_facts(session), lookup_df, ["key"], "left", spread=["id"]
    )
    assert (
        max(to_sorted_tuples(joined_df.groupBy(spark_partition_id()).count(), "count"))[
            0
        ]
        < 30_000 / 8
    )


def test_lookup_join_broadcasts_only_within_size_limit(spark, strained_spark):
    def get_join_plan(session):
        lookup_df = session.range(5).toDF("key")
        return get_physical_plan(
            lookup_join(skewed_facts(session), lookup_df, ["key"], spread=["id"])
        )

    assert "SortMergeJoin" not in get_join_plan(spark)
    assert "SortMergeJoin" in get_join_plan(strained_spark)


def test_global_row_numbers_are_consecutive_across_partitions(strained_spark):
    numbered_df = with_global_row_number(
        strained_spark.range(1000), [desc("id")], "position"
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert to_sorted_tuples(numbered_df) == [(n, 1000 - n) for n in range(1000)]


@pytest.mark.parametrize("limit", [3, 2000])
def test_top_per_key_is_exact_for_hot_key(spark, limit):
    top_df = top_per_key(skewed_facts(spark), ["key"], ["id"], limit, "rank").filter(
        "key = 0"
    )
    assert to_sorted_tuples(top_df, "rank", "id") == [
        (n + 1, 3 * n) for n in range(limit)
    ]


def test_running_aggregates_by_day_match_single_window_per_key(strained_spark):
    rng = random.Random(1)
    start = datetime(2024, 3, 8)
    rows = [
        (key, start + timedelta(hours=hour), rng.choice([None, *range(9)]))
        for key in (1, 2)
        for hour in rng.sample(range(300), 80)
    ]
    df = make_df(strained_spark, rows, "key long, time timestamp_ntz, value long")
    preceding_aggs = {"a": Running(F.sum, col("value"))}
    following_aggs = {"b": Running(F.max, col("value"))}
    window = Window.partitionBy("key").orderBy("time")
    expected_df = df.select(
        "*",
        F.sum("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.max("value").over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    actual_df = with_running_aggregates(
        df, "key", "time", earlier=preceding_aggs, later=following_aggs
    )
    assert to_sorted_tuples(actual_df) == to_sorted_tuples(expected_df)


def test_daily_statistics_avoid_python_udfs_and_prune_columns(spark, sample_dir):
    plan = get_physical_plan(
        discover_plans()["daily_station_statistics"](spark, sample_dir)
    )
    assert "partial_sum" in plan
    assert not any(
        token in plan for token in ("Python", "Arrow", "remark", "received_at")
    )


def test_filters_are_pushed_down_to_scan(spark, sample_dir):
    tables = Snapshot(spark, sample_dir)
    assert "EqualTo(period_level,day)" in get_physical_plan(tables.days())
    filtered_df = filter_by_label(tables["climate_metrics_staging"], "10.000, 20.000")
    assert "GreaterThanOrEqual(latitude,9.999)" in get_physical_plan(filtered_df)


def test_temporary_folder_is_removed_after_failure(spark):
    with pytest.raises(KeyError), temporary_folder(spark, "test") as temp_dir:
        (temp_dir / "file").write_text("x")
        raise KeyError
    assert not temp_dir.exists() and Path(str(temp_dir)).parent.exists()
