"""Check that each built-in query with a SQL definition returns exactly the same rows as the SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import PACKAGE, assert_same_rows, run_sql
from viewloom.definitions import sql_definition
from viewloom.queries import discover_queries

QUERIES = discover_queries()
SQL_DEFINED_QUERIES = sorted(
    QUERIES.keys() & {path.stem for path in PACKAGE.glob("*/sql/*.sql")}
)
ORDER_DEPENDENT = ["episode_drop_off", "stream_user_visits"]


@pytest.fixture(scope="module")
def results(spark, request):
    """Return a future per selected case. Small queries are latency-bound, so run them concurrently."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            (data, name): pool.submit(run_query, name, request.getfixturevalue(data))
            for data, name in sorted((case["data"], case["name"]) for case in cases)
        }


@pytest.mark.parametrize("name", SQL_DEFINED_QUERIES)
@pytest.mark.parametrize("data", ["sample_dir", "messy_dir", "empty_dir"])
def test_query_matches_sql_definition(results, request, data, name):
    expected = run_sql(request.getfixturevalue(data), sql_definition(name))
    assert_same_rows(results[data, name].result(), expected)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - SQL_DEFINED_QUERIES))
@pytest.mark.parametrize("data", ["empty_dir"])
def test_queries_without_sql_definition_accept_empty_tables(results, data, name):
    assert results[data, name].result().column_names


@pytest.mark.parametrize("name", ORDER_DEPENDENT)
def test_slicing_hot_keys_preserves_results(spark, messy_dir, tiny_slices, name):
    assert_same_rows(
        QUERIES[name](spark, messy_dir), run_sql(messy_dir, sql_definition(name))
    )
