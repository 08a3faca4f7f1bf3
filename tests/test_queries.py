"""Test every catalog query against its reference SQL on sample data, edge-case rows and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.comparison import assert_matches_sql
from tickgrove.queries.catalog import get_all_queries

QUERIES = get_all_queries()
SQL = {
    name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
    for name, query in QUERIES.items()
}

CASES = [
    (name, folder)
    for folder in ("sample_dir", "odd_dir")
    for name in QUERIES
    if SQL[name]
]
CASES += [(name, "empty_dir") for name in QUERIES]


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield a future for each selected case. Cases run in a thread pool because query planning uses only one core."""

    def check_query(name: str, folder: str) -> None:
        result_df = QUERIES[name](spark, folder)
        if SQL[name]:
            assert_matches_sql(result_df, folder, SQL[name])
        else:
            assert result_df.collect() == []

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    case_paths = {
        (case["name"], case["folder"]): request.getfixturevalue(case["folder"])
        for case in selected_params
    }
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(check_query, case[0], path)
        for case, path in case_paths.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "folder"), CASES)
def test_query_returns_expected_rows(outcomes, name, folder):
    outcomes[name, folder].result()
