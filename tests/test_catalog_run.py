"""End-to-end pipeline tests on a small export with hand-calculated expected results."""

from datetime import date
from pathlib import Path

import pytest

from quakehouse.cli import main
from quakehouse.operators import dashboard, reports
from quakehouse.plans import layers, publishing
from quakehouse.plans.catalog_run import CatalogRun, StepFailedError, control_totals
from quakehouse.sources.lake import Lake
from quakehouse.sources.table import MissingTableError
from tests import builders
from tests.comparison import assert_rows_equal, get_data_file_mtimes

# Synthetic records, several of them intentionally malformed.
EDGE_CASES = """\
2017-09-19,13:00:00,7.1,18.50,-98.50,51.0,"8 km al NORTE de VILLA UNO, PUE",2017-09-19,18:00:00,revisado
2017-09-07,23:50:00,8.2,15.00,-94.00,45.0,"140 km al SUR de PEÑA, CHIS",2017-09-08,04:50:00,revisado
1985-09-19,07:00:00,7.0,18.00,-102.00,15.0,"VILLA DOS,MICH  ",1985-09-19,13:00:00,revisado
1985-09-19,07:00:00,6.0,18.0,-102.0,20.0,"VILLA DOS, MICH",1985-09-19,13:00:00,verificado
1900-01-20,00:00:00,5.0,14.0,-119.0,0,"MAR, BCS",1900-01-20,06:00:00,revisado
2016-03-01,12:00:00,5.5,33.0,-86.0,700,"MAR, QROO",2016-03-01,18:00:00,revisado
2020-06-01,10:00:00,4.0,13.99,-95.0,10,"MAR, OAX",2020-06-01,15:00:00,revisado
2020-06-02,10:00:00,4.0,16.0,-95.0,en revision,"MAR, OAX",2020-06-02,15:00:00,verificado
2020-06-02,10:00:00,4.0,16.0,-95.0,10,"MAR, OAX",2020-06-02,15:00:00,revisado
2020-12-01,10:00:00,no calculable,19.4,-99.1,5,"CENTRO, DF",2020-12-01,16:00:00,revisado
2020-12-02,sin hora,2.0,17.0,-100.0,5,"COSTA, gro",2020-12-02,16:00:00,revisado
sin fecha,10:00:00,3.0,17.0,-100.0,5,"COSTA, GRO",,,revisado
2021-05-31,01:00:00,10.0,17.0,-100.0,5,"COSTA, GRO",2021-05-31,06:00:00,revisado
2021-05-31,02:00:00,NaN,17.0,-100.0,5,,2021-05-31,07:00:00,revisado
2021-05-31,03:00:00,1.9,17.0,-100.0,5,"FRONTERA, GUAT",2021-05-31,08:00:00,revisado
Fin del catalogo"""

EXPECTED_TOTALS = [
    ("manifest", 1, 1, None),
    ("bronze", 16, 16, None),
    ("sismos_rechazados", 3, 3, None),
    ("sismos_clean", 11, 11, 50.7),
    ("gold_sismicidad_regional", 10, 11, 50.7),
    ("gold_patrones_temporales", 11, 11, 50.7),
    ("gold_sismos_significativos", 6, 6, 42.8),
    ("gold_evolucion_historica_anual", 6, 11, 39.7),
    ("gold_evolucion_historica_mensual", 7, 11, 41.7),
]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("exports") / "catalogo.csv"
    path.write_bytes(builders.export(EDGE_CASES.splitlines(), "\r\n"))
    return str(path)


@pytest.fixture(scope="module")
def loaded(spark, source, tmp_path_factory) -> Lake:
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    main(["--lake", lake.root, "run", source], spark)
    return lake


def test_every_layer_has_expected_control_totals(loaded):
    assert_rows_equal(control_totals(loaded), EXPECTED_TOTALS)


def test_significant_events(loaded):
    columns = (
        "magnitud",
        "clasificacion_magnitud",
        "estado",
        "distancia_cdmx_km",
        "tsunami_probable",
    )
    expected = [
        (10.0, "Sin magnitud", "GUERRERO", 285.56, True),
        (8.2, "Gran sismo", "CHIAPAS", 734.83, True),
        (7.1, "Mayor", "PUEBLA", 123.24, False),
        (7.0, "Mayor", "MICHOACAN", 341.35, True),
        (5.5, "Moderado", "QUINTANA ROO", 1994.24, False),
        (5.0, "Moderado", "BAJA CALIFORNIA SUR", 2198.46, False),
    ]
    assert_rows_equal(
        layers.read_gold_sorted(loaded, "significant").select(*columns),
        expected,
        ordered=True,
    )
    known_df = reports.known_events(
        loaded.gold["significant"].read(), [date(1900, 1, 20), date(1900, 1, 21)]
    )
    assert_rows_equal(
        known_df, [(date(1900, 1, 20), 5.0, "BAJA CALIFORNIA SUR", "Norte")]
    )


def test_quarantine_records_rejected_line_numbers(loaded):
    expected = [
        (12, "2020-06-01", 10.0),
        (13, "2020-06-02", None),
        (21, "Fin del catalogo", None),
    ]
    assert_rows_equal(
        loaded.quarantine().read().select("linea", "Fecha", "profundidad_km"), expected
    )


def test_reports_are_published_with_all_columns(loaded):
    expected = [
        (1, "Primavera", 4, 5.8),
        (2, "Invierno", 3, 3.5),
        (3, "Otono", 3, 7.43),
        (4, "Verano", 1, 4.0),
    ]
    assert_rows_equal(
        publishing.get_report_table(loaded, "q03_by_season").read(), expected
    )


def test_sql_command_joins_silver_and_gold_on_year(spark, loaded, capsys):
    statement = "SELECT sum(total_sismos) + 1000 FROM fact_sismos JOIN gold_evolucion_historica_anual USING (anio)"
    main(["--lake", loaded.root, "sql", statement], spark)
    assert "|1025" in capsys.readouterr().out


def test_report_row_order_is_preserved_across_partitions(loaded, as_if_large):
    publishing.publish_reports(loaded)
    hours_df = (
        publishing.get_report_table(loaded, "q02_by_hour")
        .read()
        .select("posicion", "hora_del_dia")
    )
    assert_rows_equal(hours_df, enumerate([-1, 0, 1, 2, 3, 7, 10, 12, 13, 23], start=1))


def test_every_report_runs_on_stored_gold(spark, loaded, capsys):
    row_counts = [
        publishing.run_report(loaded, name).count() for name in publishing.REPORTS
    ]
    assert row_counts == [7, 10, 4, 5, 6, 4, 6, 6, 3, 3]
    main(["--lake", loaded.root, "report", "q10_known_events", "--rows", "1"], spark)
    assert "|1985-09-19 |7.0     |MICHOACAN|" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("filters", "expected"),
    [
        (dashboard.DashboardFilters(), (2000, 2021, 6, 3, 2, 8.2, 3)),
        (
            dashboard.DashboardFilters((1950, 2020), (3.0, 7.0), ["Pacifico", "Costa"]),
            (1950, 2020, 3, 1, 1, 7.0, 1),
        ),
        (dashboard.DashboardFilters(regions=[]), (2000, 2021, 0, 0, 0, 0.0, 0)),
    ],
)
def test_headline_metrics_respect_filters(loaded, filters, expected):
    assert_rows_equal(publishing.headline(loaded, filters), [expected])


def test_dashboard_panels_are_written(spark, loaded):
    main(
        [
            "--lake",
            loaded.root,
            "dashboard",
            "--years",
            "1900",
            "2026",
            "--magnitudes",
            "5",
            "10",
        ],
        spark,
    )
    bins = (
        spark.read.parquet(f"{loaded.root}/dashboard/magnitude_bins")
        .orderBy("bin")
        .collect()
    )
    assert [row["count"] for row in bins] == [2, 0, 0, 1, 1, 0, 1]
    assert spark.read.parquet(f"{loaded.root}/dashboard/recent_top_states").count() == 6


def test_data_dictionary_describes_every_stored_column(spark, loaded):
    main(["--lake", loaded.root, "dictionary"], spark)
    entries = {
        (row.tabla, row.columna): row for row in loaded.dictionary.read().collect()
    }
    assert len(entries) == 16 + 22 + 10 + 7 + 14 + 7 + 5
    assert entries["bronze", "Magnitud"][2:7] == (5, "string", False, 16, 2)
    assert entries["sismos_clean", "magnitud"][2:7] == (5, "double", False, 11, 2)
    partition_columns = {key for key, row in entries.items() if row.particion}
    assert partition_columns == {("bronze", "anio_evento"), ("sismos_clean", "anio")}
    for (_, column), row in entries.items():
        assert row.significado and row.regla_nulos
        assert row.unidad or not column.lower().startswith(
            ("latitud", "longitud", "profundidad", "distancia")
        )
        assert row.nulos == 0 or row.regla_nulos != "Never null."


def test_star_schema_is_loaded_from_stored_silver(spark, loaded):
    main(["--lake", loaded.root, "star"], spark)
    assert loaded.facts.read().select("id_sismo").distinct().count() == 11


def test_dashboard_error_names_missing_table(lake):
    with pytest.raises(MissingTableError, match="sismos_clean"):
        publishing.headline(lake)


def test_publish_skips_missing_tables_and_is_idempotent(spark, loaded, lake, tmp_path):
    spark.sql(f"CREATE DATABASE served LOCATION '{tmp_path}/database'")
    layers.build_gold(lake, ["annual"], loaded.silver.read())
    mtimes_before = get_data_file_mtimes(lake.root)
    for _ in range(2):
        status_df = publishing.publish_gold(lake, "served").select("publicada", "filas")
        assert_rows_equal(status_df, [(True, 6), *[(False, None)] * 4])
    assert (
        spark.newSession().table("served.gold_evolucion_historica_anual").count() == 6
    )
    assert get_data_file_mtimes(lake.root) == mtimes_before


def test_publish_does_not_drop_managed_table(spark, loaded, tmp_path):
    spark.sql(f"CREATE DATABASE taken LOCATION '{tmp_path}/database'")
    spark.range(3).write.saveAsTable("taken.gold_sismicidad_regional")
    with pytest.raises(ValueError, match="not an external table"):
        publishing.publish_gold(loaded, "taken")
    assert spark.table("taken.gold_sismicidad_regional").count() == 3


def test_missing_source_fails_run_before_writing(lake, states):
    with pytest.raises(FileNotFoundError):
        CatalogRun(lake, f"{lake.root}-nowhere", states).run()
    assert not Path(lake.root).exists()


def test_run_resumes_at_failed_step_despite_stale_output(
    lake, states, source, tmp_path
):
    previous_source = tmp_path / "older.csv"
    previous_source.write_bytes(builders.export([builders.record(magnitud=6.0)]))
    CatalogRun(lake, str(previous_source), states).run()

    def fail_mid_write() -> None:
        Path(lake.gold["temporal"].path, "part-half-written.parquet").write_bytes(
            b"PAR1"
        )
        raise OSError("disk full")

    failing_run = CatalogRun(lake, source, states)
    assert failing_run.finished_steps() == []
    failing_run.steps["gold_temporal"] = failing_run.steps["gold_temporal"]._replace(
        action=fail_mid_write
    )
    with pytest.raises(StepFailedError, match="gold_temporal") as exc_info:
        failing_run.run()
    assert (
        list(exc_info.value.outcomes.values())
        == ["ok"] * 4 + ["failed"] + ["not_run"] * 3
    )

    completed_tables = [lake.manifest, lake.bronze, lake.silver, lake.gold["regional"]]
    mtimes_before = [get_data_file_mtimes(table.path) for table in completed_tables]
    assert (
        list(CatalogRun(lake, source, states).run(resume=True).values())
        == ["kept"] * 4 + ["ok"] * 4
    )
    assert [
        get_data_file_mtimes(table.path) for table in completed_tables
    ] == mtimes_before
    assert_rows_equal(control_totals(lake), EXPECTED_TOTALS)

    single_step_run = CatalogRun(lake, source, states)
    single_step_run.run_step("silver")
    assert single_step_run.finished_steps() == ["manifest", "bronze", "silver"]
