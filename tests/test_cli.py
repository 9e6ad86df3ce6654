"""CLI tests on a synthetic catalog for another country, with its own date format, bounding box and state codes."""

import pyarrow.parquet as pq
import pytest

from quakehouse import schemas
from quakehouse.cli import main
from quakehouse.streaming.monitors import DailyActivity, SignificantAlerts
from tests import builders
from tests.comparison import assert_rows_equal

EVENT = builders.record(
    fecha="27/02/2010",
    magnitud=7.5,
    latitud=-36.1,
    longitud=-72.9,
    referencia_de_localizacion="CALETA UNO, SUR",
)
HAZARD_COLUMNS = ("distancia_cdmx_km", "tsunami_probable")


@pytest.fixture
def table(tmp_path):
    """Return a helper that writes a single-row Parquet table and returns its path."""

    def write_table(name: str, schema: schemas.Schema, *values) -> str:
        path = str(tmp_path / f"{name}.parquet")
        pq.write_table(
            builders.make_arrow_table([dict(zip(schema, values, strict=True))], schema),
            path,
        )
        return path

    return write_table


@pytest.fixture
def command(spark, lake, table):
    states_path = table(
        "states", schemas.STATES, "SUR", "PROVINCIA SUR", "Litoral", "Austral"
    )
    geo_options = "--box -56 -17 -80 -66 0 700 --origin -35.1 -72.9 --tsunami-regions Fiordos,Litoral"
    options = [*geo_options.split(), "--date-format", "d/M/yyyy"]
    return lambda *args: main(
        ["--lake", lake.root, "--states", states_path, *options, *args], spark
    )


def test_batch_commands_end_to_end(spark, lake, command, table, tmp_path, capsys):
    source = tmp_path / "export.csv"
    source.write_bytes(builders.export([EVENT, builders.record(fecha="1/6/2020")]))
    command("run", str(source))
    assert_rows_equal(lake.quarantine().read().select("latitud"), [(16.5,)])
    assert_rows_equal(
        lake.gold["significant"].read().select(*HAZARD_COLUMNS), [(111.19, True)]
    )

    command(
        "analyse",
        "nearest_town",
        "--towns",
        table("towns", schemas.TOWNS, 1, "CALETA UNO", "SUR", -36.1, -72.9),
    )
    nearest_df = spark.read.parquet(f"{lake.root}/analyses/nearest_town")
    assert_rows_equal(
        nearest_df.select("latitud", "nombre", "distancia_km"),
        [(-36.1, "CALETA UNO", 0.0)],
    )

    spark.sql(f"CREATE DATABASE southern LOCATION '{tmp_path}/database'")
    command("publish", "--database", "southern")
    regional_df = spark.table("southern.gold_sismicidad_regional")
    assert_rows_equal(
        regional_df.select("estado", "anio", "total_sismos"),
        [("PROVINCIA SUR", 2010, 1)],
    )

    command(
        "sync",
        table(
            "export", schemas.RAW_CATALOG, 1, *(EVENT | {"latitud": "-37.1"}).values()
        ),
    )
    assert_rows_equal(
        spark.table("southern.gold_sismos_significativos").select(*HAZARD_COLUMNS),
        [(222.39, True)],
    )
    capsys.readouterr()
    command("audit")
    assert capsys.readouterr().out.count("true") == 5


def test_follow_notices_runs_streaming_monitors(lake, command, table):
    notices_path = table(
        "notices", schemas.NOTICES, *builders.make_notice(1, 0, EVENT).values()
    )
    command("follow-notices", "daily_activity", notices_path, "--period-days", "1")
    assert_rows_equal(
        DailyActivity(lake).result().select("region_sismica", "magnitud_maxima"),
        [("Litoral", 7.5)],
    )
    command("follow-notices", "alerts", notices_path)
    assert_rows_equal(
        SignificantAlerts(lake).result().select(*HAZARD_COLUMNS), [(111.19, True)]
    )


def test_unknown_step_error_lists_valid_steps(command):
    with pytest.raises(SystemExit, match="manifest, bronze, silver"):
        command("run", "anywhere", "--step", "copper")
