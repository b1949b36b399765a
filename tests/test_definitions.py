"""Tests that every query with a SQL definition returns the same result as that SQL."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from plumeline.cli import discover_queries
from plumeline.definitions import build_query_sql, has_definition
from tests.support import assert_matches_sql

QUERIES = discover_queries()
QUERIES_WITH_DEFINITIONS = sorted(filter(has_definition, QUERIES))

# Source fallback raises an error when all sources are empty; that case is tested separately.
CASES = [
    (name, dir_fixture)
    for dir_fixture in ("odd_dir", "sample_dir", "empty_dir")
    for name in QUERIES_WITH_DEFINITIONS
    if not (name.endswith("source_fallback") and dir_fixture == "empty_dir")
]


@pytest.fixture(scope="module")
def comparisons(spark, request) -> dict[tuple[str, str], Future]:
    """Return a future per selected case. Small queries are latency-bound, so they run concurrently."""

    def compare(name: str, data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), build_query_sql(name), data_dir
        )

    tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    selected_cases = [
        (test.callspec.params["name"], test.callspec.params["folder"]) for test in tests
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            (name, dir_fixture): pool.submit(
                compare, name, request.getfixturevalue(dir_fixture)
            )
            for name, dir_fixture in selected_cases
        }


@pytest.mark.parametrize(
    "name",
    [
        "publish_selected_stations",
        "enriched",
        "lookup_station_meta",
        "run_request_kpis",
    ],
)
def test_salted_joins_match_sql_definition(spark, odd_dir, no_broadcast, name):
    assert_matches_sql(QUERIES[name](spark, odd_dir), build_query_sql(name), odd_dir)
