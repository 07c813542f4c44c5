"""Tests that sketch-based estimates stay within their stated error bounds of the exact results."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from gaugehouse.functions.parsing import NULL_MARKERS
from gaugehouse.operators.profile import unpivot_columns
from gaugehouse.operators.sketches import QUANTILE_LEVELS, estimate_profile
from gaugehouse.plans import archive, warehouse
from gaugehouse.plans.snapshot import Snapshot
from tests.support import query_duckdb, to_sorted_tuples


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def table_dir(request):
    return request.getfixturevalue(request.param)


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_profile_within_tolerance(profile, source_table):
    for column, n_values, n_unique, top_value, top_count in to_sorted_tuples(profile):
        counts = Counter(
            v
            for v in source_table[column].to_pylist()
            if v not in (None, *NULL_MARKERS)
        )
        assert (n_values, n_unique) == (counts.total(), approx_count(len(counts)))
        if counts:
            assert counts[top_value] >= max(1, max(counts.values()) - n_values / 1000)
            assert top_count == pytest.approx(counts[top_value], abs=n_values / 1000)
        else:
            assert (n_unique, top_value, top_count) == (0, None, None)


def test_column_profile(spark, table_dir):
    profile = archive.approx_column_profile(spark, table_dir).toArrow()
    assert profile.num_rows == 7
    assert_profile_within_tolerance(
        profile, query_duckdb(table_dir, "FROM observation_rows")
    )


def test_column_profile_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(200_000).selectExpr(
        "string(id) AS unique",
        "if(id % 400 = 0, 'common', string(id % 70000)) AS skewed",
    )
    assert_profile_within_tolerance(
        estimate_profile(unpivot_columns(df), df.columns), df.toArrow()
    )


def test_temperature_quantiles(spark, table_dir):
    readings_df = Snapshot(spark, table_dir).readings().dropna(subset="temperature")
    values_by_scope = defaultdict(list)
    for station, temperature in to_sorted_tuples(
        readings_df, "raw_location_hash", "temperature"
    ):
        values_by_scope[station].append(temperature)
        values_by_scope["all"].append(temperature)

    quantiles = to_sorted_tuples(archive.approx_temperature_quantiles(spark, table_dir))
    assert [row[:2] for row in quantiles] == [
        (s, q) for s in sorted(values_by_scope) for q in QUANTILE_LEVELS
    ]
    for scope, level, n, temperature in quantiles:
        values = np.array(values_by_scope[scope])
        assert n == len(values) and temperature in values
        assert (values < temperature).sum() <= (level + 0.005) * n + 1
        assert (values <= temperature).sum() >= (level - 0.005) * n - 1


def test_reporting_coverage(spark, table_dir):
    rows_by_period = defaultdict(list)
    for row in to_sorted_tuples(
        query_duckdb(table_dir, "SELECT location_id, observed_at FROM raw_climate")
    ):
        day = row[1].date()
        period_starts = {
            "day": day,
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
        }
        for period in period_starts.items():
            rows_by_period[period].append(row)

    assert to_sorted_tuples(warehouse.approx_reporting_stations(spark, table_dir)) == [
        (
            *period,
            len(rows),
            approx_count(len({row[0] for row in rows})),
            approx_count(len(set(rows))),
        )
        for period, rows in sorted(rows_by_period.items())
    ]
