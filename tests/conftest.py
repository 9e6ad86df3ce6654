import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from quakehouse.operators import range_join, relational
from quakehouse.session import start_session
from quakehouse.sources.lake import Lake
from quakehouse.sources.lookups import build_mexican_states_df
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    # A time zone with DST and a half-hour offset exposes any result that depends on the session time zone.
    conf = {
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def states(spark):
    return build_mexican_states_df(spark)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return builders.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "the lake"))


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark session configs for the duration of one test."""
    original_conf = {}

    def override_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(monkeypatch, set_conf):
    """Force small inputs through the large-data code paths: many partitions, salted joins and grid cell splitting."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr(relational, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(relational, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(range_join, "CROWDED_POINTS", 25)
    monkeypatch.setattr(range_join, "CROWDED_SEARCHES", 1)
    monkeypatch.setattr(range_join, "CROWDED_PAIRS", 1)


@pytest.fixture(params=["small", "as_if_large"])
def any_size(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
