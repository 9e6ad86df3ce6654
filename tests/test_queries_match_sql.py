"""Test that every query with a ``_SQL`` constant returns the same result as that statement run in DuckDB."""

import importlib
import pkgutil
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from quakehouse import queries
from tests.comparison import assert_matches_sql, connect_duckdb


def collect_queries_with_sql() -> dict[str, tuple[Callable, str]]:
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for attr_name, sql in vars(module).items():
            if attr_name.endswith("_SQL"):
                name = attr_name.removesuffix("_SQL").lower()
                queries_by_name[f"{module_info.name}.{name}"] = (
                    getattr(module, name),
                    sql,
                )
    return queries_by_name


QUERIES_WITH_SQL = collect_queries_with_sql()


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, since on small tables each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected_names = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]
    publish_lock = Lock()

    def run_comparison(name: str) -> None:
        query, sql = QUERIES_WITH_SQL[name]
        with publish_lock if "publish" in name else nullcontext():
            assert_matches_sql(query(spark, data_dir), connection.cursor(), sql)

    with connect_duckdb(data_dir) as connection, ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_comparison, name) for name in selected_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
