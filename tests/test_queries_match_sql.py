"""Tests that each query with a reference SQL statement returns exactly the same rows as that statement."""

from __future__ import annotations

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from basketworks.queries import learning
from basketworks.queries.catalog import QUERIES
from tests.support import assert_matches_sql


def _queries_with_sql():
    for name, query in QUERIES.items():
        if query.__module__ != learning.__name__:
            sql_module = importlib.import_module(f"{query.__module__}_sql")
            if statement := getattr(sql_module, f"{name.upper()}_SQL", None):
                yield pytest.param(query, statement, id=name)


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield a future per selected test, keyed by name. Comparisons run concurrently as they mostly wait on Spark."""

    def compare(query, statement: str, data_dir: str) -> None:
        assert_matches_sql(query(spark.newSession(), data_dir), data_dir, statement)

    params_by_test = {
        test.name: test.callspec.params
        for test in request.session.items
        if test.module is request.module
    }
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(
            compare,
            params["query"],
            params["statement"],
            request.getfixturevalue(params["tables"]),
        )
        for name, params in params_by_test.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize(("query", "statement"), list(_queries_with_sql()))
def test_query_matches_reference_sql(comparisons, request, query, statement, tables):
    comparisons[request.node.name].result()
