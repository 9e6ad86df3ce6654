"""Test that analyses of the persisted Silver table match the same analyses of the raw catalog."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from quakehouse.cli import main
from quakehouse.plans import analyses, layers
from quakehouse.queries import geography, seismology
from quakehouse.queries.common import create_lake_with_silver
from quakehouse.queries.common_sql import CATALOG_CTE, EVENT_KEY_SQL
from quakehouse.schemas import EVENT_KEY
from quakehouse.session import run_concurrently
from quakehouse.sources.inputs import InputReader
from tests.comparison import assert_matches_sql, assert_rows_equal, connect_duckdb


@pytest.fixture(scope="module")
def stored(spark, odd_dir):
    return create_lake_with_silver(spark, odd_dir)


def test_silver_row_ids_are_unique_and_stable_across_file_splits(stored, set_conf):
    rows = layers.read_silver_events(stored).select("fila", *EVENT_KEY).collect()
    assert len({row.fila for row in rows}) == len(rows) == stored.silver.read().count()
    set_conf("spark.sql.files.maxPartitionBytes", 8192)
    assert_rows_equal(
        layers.read_silver_events(stored).select("fila", *EVENT_KEY), rows
    )


def test_every_analysis_writes_a_result_table(spark, stored, odd_dir):
    names = [*analyses.ANALYSES, *analyses.TOWN_ANALYSES]
    towns = InputReader(spark, odd_dir).towns()
    tables = run_concurrently(
        spark, *(partial(analyses.run_analysis, stored, name, towns) for name in names)
    )
    assert [table.name for table in tables if not table.read().isEmpty()] == names

    results = {table.name: table.read() for table in tables}
    connection = connect_duckdb(odd_dir)
    assert_matches_sql(
        results["recurrence_intervals"], connection, seismology.RECURRENCE_INTERVALS_SQL
    )
    dependent_events_sql = (
        f"SELECT fila FROM ({seismology.DECLUSTER_SQL}) WHERE dependiente"
    )
    expected = connection.sql(
        f"WITH {CATALOG_CTE} SELECT {EVENT_KEY_SQL} FROM silver WHERE fila IN ({dependent_events_sql})"
    ).fetchall()
    assert_rows_equal(
        results["decluster"].where(F.col("dependiente")).select(*EVENT_KEY), expected
    )


def test_cli_runs_town_analysis_only_with_towns_table(spark, stored, odd_dir):
    command = ["--lake", stored.root, "analyse", "town_exposure"]
    with pytest.raises(ValueError, match="needs a table of towns"):
        main(command, spark)
    main([*command, "--towns", f"{odd_dir}/ciudades.parquet"], spark)
    result = spark.read.parquet(f"{stored.root}/analyses/town_exposure")
    assert_matches_sql(result, connect_duckdb(odd_dir), geography.TOWN_EXPOSURE_SQL)
