"""Compare each exact query with its reference SQL on the supplied, edge-case and empty datasets."""

from importlib import import_module

import pytest

from tests.comparison import (
    assert_same_rows,
    run_queries_concurrently,
    run_sql,
    get_selected_query_names,
)
from wingledger.queries import estimates
from wingledger.queries.catalog import all_queries

EXACT_QUERIES = {
    name: query
    for name, query in all_queries().items()
    if query.__module__ != estimates.__name__
}


@pytest.fixture(scope="module", params=["sf0.001", "odd", "empty"])
def data_dir(request, datasets):
    return datasets[request.param]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    names = get_selected_query_names(request.session.items, request.module)
    return run_queries_concurrently(
        spark,
        {name: query for name, query in EXACT_QUERIES.items() if name in names},
        data_dir,
    )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(name, results, data_dir):
    sql = getattr(import_module(f"{EXACT_QUERIES[name].__module__}_sql"), name.upper())
    assert_same_rows(results[name].result(), run_sql(sql, data_dir))
