"""Check that each built-in query with an exact result returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_tables_equal, run_sql, get_reference_sql
from textgate.plans.catalog import discover_queries

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}


@pytest.fixture(scope="module", params=QUERIES_WITH_SQL)
def results(request, spark, supplied_data, awkward_data, empty_data):
    """Return a future of one query's (actual, expected) rows per dataset. The small datasets run concurrently."""
    query = QUERIES_WITH_SQL[request.param]

    def run_query_and_reference(data_dir):
        return query(spark.newSession(), data_dir).toArrow(), run_sql(
            get_reference_sql(query), data_dir
        )

    data_dirs = {
        "supplied": supplied_data,
        "awkward": awkward_data,
        "empty": empty_data,
    }
    with ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(run_query_and_reference, data_dir)
            for name, data_dir in data_dirs.items()
        }


@pytest.mark.parametrize("data", ["supplied", "awkward", "empty"])
def test_query_matches_reference_sql(results, data):
    actual, expected = results[data].result()
    assert_tables_equal(actual, expected)
    assert data == "empty" or len(expected) > 0, "the comparison proves nothing"
