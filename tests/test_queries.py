"""Check each built-in query that has reference SQL against the output of that SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from farelane import queries
from tests.support.frames import assert_matches_sql


def discover_queries_with_sql():
    for module_info in pkgutil.iter_modules(queries.__path__):
        members = vars(
            importlib.import_module(f"{queries.__name__}.{module_info.name}")
        )
        for name, query in members.items():
            if callable(query) and f"{name.upper()}_SQL" in members:
                yield pytest.param(query, members[f"{name.upper()}_SQL"], id=name)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since a single query on small tables leaves most cores idle."""
    selected_queries = [
        test.callspec.params["query"]
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(lambda query_fn: query_fn(spark, data_dir).toArrow(), query)
        for query in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("query", "sql"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(results, duck, query, sql):
    rows = results[query].result()
    assert rows.num_rows > 0, "the tables must give the query something to find"
    assert_matches_sql(rows, duck, sql)
