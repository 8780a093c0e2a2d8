"""Tests that queries match their reference SQL, where defined, on sample, dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sproutcast.queries.catalog import all_queries, get_reference_sql
from tests.support import assert_matches_sql

QUERIES = all_queries()
PLAIN_SQL_QUERY_NAMES = [
    name for name, query in QUERIES.items() if get_reference_sql(query)
]


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected cases by dataset and query. They run concurrently, as one query leaves cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLAIN_SQL_QUERY_NAMES)
@pytest.mark.parametrize("tables", ["small_dir", "untidy_dir", "empty_dir"])
def test_query_matches_reference_sql(results, request, tables, name):
    assert_matches_sql(
        results[tables, name].result(),
        get_reference_sql(QUERIES[name]),
        request.getfixturevalue(tables),
    )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
