"""Test that every query with a SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from storelytics.definitions import discover_queries, load_sql_definitions
from tests.support import assert_matches_definition, without_broadcasts

QUERIES = discover_queries()


@pytest.fixture(
    scope="module", params=["sample", "messy", "messy-unbroadcast", "empty"]
)
def comparisons(spark, request) -> dict[str, Future]:
    """Check the selected queries on one store, concurrently for speed, and return their futures."""
    store, _, disable_broadcast = request.param.partition("-")
    folder = request.getfixturevalue(store)
    tests = request.session.items
    cases = [test.callspec.params for test in tests if test.module is request.module]
    selected = [case["name"] for case in cases if case["comparisons"] == request.param]

    def compare(name: str) -> None:
        assert_matches_definition(QUERIES[name](spark, folder), name, folder)

    with (
        without_broadcasts(spark) if disable_broadcast else nullcontext()
    ), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in selected}


@pytest.mark.parametrize("name", load_sql_definitions())
def test_query_matches_sql_definition(comparisons, name):
    comparisons[name].result()
