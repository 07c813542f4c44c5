"""Check that plans match their SQL definitions on sample, edge-case and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from gaugehouse.plans.definitions import SQL_DIR, load_sql_definition
from gaugehouse.plans.index import discover_plans
from tests.support import assert_same_rows, query_duckdb

PLANS = discover_plans()
SQL_DEFINITION_NAMES = sorted(path.stem for path in SQL_DIR.glob("*.sql"))

# SparkSession fixture to use for each snapshot fixture.
SESSION_BY_SNAPSHOT = {
    "sample_dir": "spark",
    "odd_dir": "strained_spark",
    "empty_dir": "spark",
}

# Columns whose values the SQL definition does not specify; other tests cover them.
NONDETERMINISTIC_COLUMNS = {
    "etl_raw_load_job": ["id", "payload"],
    "curated_metrics_merge": ["metric_id"],
    "stream_location_upsert": ["location_id"],
}

# When there are no exports, these jobs must fail rather than return an empty result.
JOBS_REQUIRING_EXPORTS = [
    "daily_anomaly_job",
    "station_anomaly_job",
    "sampled_profile_job",
    "full_profile_job",
]
CASES = [
    (name, snapshot)
    for name in SQL_DEFINITION_NAMES
    for snapshot in SESSION_BY_SNAPSHOT
    if not (name in JOBS_REQUIRING_EXPORTS and snapshot == "empty_dir")
]


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently, since scheduling overhead dominates on small tables."""

    def run_plan(name, session, table_dir):
        return PLANS[name](session, table_dir).toArrow()

    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_items]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["snapshot"]): pool.submit(
                run_plan,
                case["name"],
                request.getfixturevalue(SESSION_BY_SNAPSHOT[case["snapshot"]]),
                request.getfixturevalue(case["snapshot"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "snapshot"), CASES)
def test_plan_matches_sql_definition(request, results, name, snapshot):
    actual = (
        results.pop((name, snapshot))
        .result()
        .drop_columns(NONDETERMINISTIC_COLUMNS.get(name, []))
    )
    expected = query_duckdb(
        request.getfixturevalue(snapshot), load_sql_definition(name)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("snapshot", ["empty_dir"])
@pytest.mark.parametrize("name", JOBS_REQUIRING_EXPORTS)
def test_job_fails_when_required_exports_are_missing(results, name, snapshot):
    with pytest.raises(FileNotFoundError, match="no export"):
        results.pop((name, snapshot)).result()
