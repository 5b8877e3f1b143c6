"""Check that every exact query matches the SQL statement of the same name run in DuckDB.

Each query is compared on sample tables, empty tables, and edge-case tables with hot keys split.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from importlib import import_module

import pytest

from tests.support import assert_matches_sql, large_table_paths


def discover_queries_with_sql():
    for package in ("plans.catalog", "plans.shop", "plans.store", "streaming"):
        statements = vars(import_module(f"tillstone.{package}.sql"))
        for name, query in vars(import_module(f"tillstone.{package}.queries")).items():
            if (
                callable(query)
                and not name.startswith("_")
                and name.upper() in statements
            ):
                yield f"{package}.{name}", (query, statements[name.upper()])


QUERIES = dict(discover_queries_with_sql())


@pytest.fixture(scope="module", params=["small_dir", "empty_dir", "odd_dir"])
def comparisons(spark, request):
    """Run the selected comparisons concurrently, as each job is tiny; return completed futures."""
    data_dir = request.getfixturevalue(request.param)
    test_params = (
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    )
    selected = [
        params["name"]
        for params in test_params
        if params["comparisons"] == request.param
    ]

    def compare(query, sql):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)

    context = large_table_paths(spark) if request.param == "odd_dir" else nullcontext()
    with context, ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare, *QUERIES[name]) for name in selected}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
