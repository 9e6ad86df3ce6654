"""Helpers for comparing a DataFrame with independently computed reference results."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

from quakehouse.queries.common_sql import CATALOG_CTE

TABLES = (
    "sismos_raw",
    "archivos",
    "avisos",
    "estados",
    "ciudades",
    "filtros",
    "corte_previo",
    "corte_nuevo",
)

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the Parquet tables in ``data_dir`` loaded by name."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def load_reference_events(data_dir: str | Path) -> pd.DataFrame:
    """Return the Silver events that the DuckDB reference SQL computes from ``data_dir``."""
    return connect_duckdb(data_dir).sql(f"WITH {CATALOG_CTE} FROM silver").df()


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so floating-point error in an aggregate cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.8g}") for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame,
    expected: Iterable[Sequence],
    ordered: bool = False,
    tolerance: float = 1e-9,
) -> None:
    actual_rows = [tuple(row) for row in actual.collect()]
    expected_rows = [tuple(row) for row in expected]
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _is_close(*pair, tolerance) for pair in zip(row, expected_row, strict=True)
        ), f"{row} should be {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows should be {len(expected_rows)}"


def assert_matches_sql(
    actual: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that the schema and rows match the SQL result, including row order if the query ends in ``ORDER BY``."""
    expected = connection.sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(
        zip(expected.columns, expected_types)
    ), f"{actual.dtypes} should have the types {expected_types}"
    assert_rows_equal(
        actual, expected.fetchall(), ordered=bool(re.search(r"ORDER BY [^()]*\Z", sql))
    )


def get_data_file_mtimes(directory: str | Path) -> dict[Path, int]:
    """Return the modification time of each data file under a directory, for detecting rewrites."""
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}
