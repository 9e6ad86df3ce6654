"""Tests for building Silver and incrementally updating Silver and Gold."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quakehouse import schemas
from quakehouse.cli import main
from quakehouse.config import BoundingBox, Settings
from quakehouse.operators import gold, quality, reports, silver
from quakehouse.plans import audits, layers, maintenance, publishing
from quakehouse.queries import revisions
from quakehouse.sources.lake import Lake
from quakehouse.sources.table import MissingTableError
from tests import builders
from tests.builders import make_notice, record
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    get_data_file_mtimes,
)
from tests.failures import crash_in_mid_swap

OLD = record(fecha="1999-01-01", magnitud=4.0)
RECENT = record(fecha="2020-01-01", magnitud=7.5)


@pytest.fixture
def stored(spark, lake, states):
    layers.build_silver(lake, builders.catalog(spark, [OLD, RECENT]), states)
    return lake


def merge(lake, states, *notices: dict) -> list[int]:
    return maintenance.merge_notices(
        lake, builders.make_df(lake.spark, notices, schemas.NOTICES), states
    )


def assert_outputs_are_current(lake: Lake) -> None:
    assert_rows_equal(audits.audit_gold_staleness(lake).select("al_dia"), [(True,)] * 5)
    for name in publishing.STANDARD_REPORT_SCHEMAS:
        report_df = publishing.get_report_table(lake, name).read().drop("posicion")
        assert_rows_equal(report_df, publishing.run_report(lake, name).collect())


def test_repeated_undated_record_counts_as_duplicate(spark, lake, states):
    raw_df = builders.catalog(
        spark,
        [
            OLD,
            record(fecha="sin fecha"),
            record(fecha=None),
            record(fecha="", hora=None),
        ],
    )
    assert layers.build_silver(lake, raw_df, states) == layers.SilverReport(
        4, rejected=0, undated=2, duplicates=1, kept=1
    )
    row_counts = quality.reconcile_row_counts(silver.parse_records(raw_df)).groupBy()
    assert_rows_equal(
        row_counts.sum("bronze", "rechazados", "sin_fecha", "duplicados", "silver"),
        [(4, 0, 2, 1, 1)],
    )


def test_silver_counts_reconcile_and_rerun_overwrites_silver_and_quarantine(
    spark, lake, states
):
    records = [
        OLD | {"profundidad": None},
        OLD,
        OLD | {"latitud": "16.50", "magnitud": "9"},
        record(fecha="sin fecha"),
    ]
    report = layers.build_silver(lake, builders.catalog(spark, records), states)
    assert report == layers.SilverReport(
        read=4, rejected=1, undated=1, duplicates=1, kept=1
    )
    assert_rows_equal(lake.silver.read().select("anio", "magnitud"), [(1999, 4.0)])

    layers.build_silver(lake, builders.catalog(spark, [RECENT]), states)
    assert {
        path.parent.name for path in Path(lake.silver.path).glob("*/*.snappy.parquet")
    } == {"anio=2020"}
    assert lake.quarantine(schemas.CATALOG_ORDER_COLUMNS).read().isEmpty()


def test_silver_filters_by_custom_bounding_box(spark, lake, states):
    andes_settings = Settings(
        box=BoundingBox(latitude=(-56, -17), longitude=(-80, -66))
    )
    raw_df = builders.catalog(spark, [OLD, record(latitud=-33.4, longitud=-70.6)])
    layers.build_silver(lake, raw_df, states, settings=andes_settings)
    assert_rows_equal(lake.silver.read().select("latitud"), [(-33.4,)])


def test_top_states_uses_unweighted_average_of_yearly_means(spark):
    records = [
        record(fecha="2016-01-01", magnitud=6.0),
        record(fecha="2018-01-01", magnitud=None),
    ]
    records += [record(fecha=f"2017-01-0{day}", magnitud=3.0) for day in range(1, 10)]
    assert_rows_equal(
        reports.top_states(gold.regional(builders.events(spark, records))),
        [("OAXACA", 11, 4.5, 6.0, 1)],
    )


def test_reprocess_overwrites_selected_partitions_and_clears_years_without_events(
    spark, stored, states
):
    mtimes_before = get_data_file_mtimes(f"{stored.silver.path}/anio=1999")
    raw_df = builders.catalog(
        spark, [OLD | {"magnitud": "9"}, record(fecha="2021-05-05")]
    )
    for _ in range(2):
        maintenance.reprocess_years(stored, raw_df, states, [2020, 2021, 2022])
        assert_rows_equal(
            stored.silver.read().select("anio", "magnitud"), [(1999, 4.0), (2021, 3.5)]
        )
    assert get_data_file_mtimes(f"{stored.silver.path}/anio=1999") == mtimes_before


def test_reprocess_from_bronze_refreshes_gold(spark, stored, tmp_path):
    layers.build_gold(stored)
    (tmp_path / "late.csv").write_bytes(
        builders.export([OLD | {"magnitud": "9"}, RECENT | {"magnitud": "2"}])
    )
    layers.build_manifest(stored, str(tmp_path / "late.csv"))
    layers.build_bronze(stored)
    main(["--lake", stored.root, "reprocess", "2020"], spark)
    assert_rows_equal(
        stored.gold["annual"].read().select("anio", "magnitud_maxima"),
        [(1999, 4.0), (2020, 2.0)],
    )
    assert_outputs_are_current(stored)


def test_merge_is_order_independent_and_idempotent(stored, states, any_size):
    new_event = record(fecha="2026-04-01", hora=None)
    too_deep = make_notice(5, 10, RECENT | {"profundidad": "999"})
    later_batch = [
        make_notice(2, 9, RECENT | {"magnitud": None}),
        make_notice(4, 9, new_event),
        too_deep,
        too_deep,
    ]
    earlier_batch = [
        make_notice(1, 9, RECENT | {"magnitud": "6"}),
        make_notice(7, 1, new_event | {"magnitud": "6"}),
    ]
    mtimes_before = get_data_file_mtimes(f"{stored.silver.path}/anio=1999")
    for notices in (later_batch, earlier_batch, later_batch):
        assert merge(stored, states, *notices) == [2020, 2026]
        assert_rows_equal(
            stored.revised_silver.read().select(
                "anio", "magnitud", "id_aviso", "accion"
            ),
            [
                (1999, 4.0, None, None),
                (2020, None, 2, "actualizado"),
                (2026, 3.5, 4, "insertado"),
            ],
        )
        assert_rows_equal(
            stored.rejected_notices.read().select("id_aviso", "profundidad_km"),
            [(5, 999.0)],
        )
    assert get_data_file_mtimes(f"{stored.silver.path}/anio=1999") == mtimes_before


def test_refreshed_gold_matches_full_rebuild(spark, stored, tmp_path):
    layers.build_gold(stored)
    revised = RECENT | {"magnitud": "3", "referencia_de_localizacion": "X, SON"}
    notices_path = str(tmp_path / "notices.parquet")
    pq.write_table(
        builders.make_arrow_table([make_notice(1, 0, revised)], schemas.NOTICES),
        notices_path,
    )
    main(["--lake", stored.root, "merge", notices_path], spark)

    assert_rows_equal(
        stored.gold["regional"].read().select("estado", "magnitud_maxima"),
        [("OAXACA", 4.0), ("SONORA", 3.0)],
    )
    for name, spec in layers.GOLD_SPECS.items():
        assert_rows_equal(
            stored.gold[name].read(), spec.compute(stored.silver.read()).collect()
        )
    assert_outputs_are_current(stored)


def test_merge_crash_during_partition_swap_fails_reads_until_rerun(stored, states):
    notice = make_notice(1, 0, record(fecha="2020-02-02", magnitud=2.0))
    with crash_in_mid_swap():
        merge(stored, states, notice)
    for read in (
        stored.silver.read,
        stored.revised_silver.read_so_far,
        lambda: layers.build_gold(stored),
    ):
        with pytest.raises(MissingTableError, match="half updated"):
            read()
    merge(stored, states, notice)
    assert_rows_equal(
        stored.silver.read().select("anio", "magnitud"),
        [(1999, 4.0), (2020, 7.5), (2020, 2.0)],
    )


def test_audit_counts_stale_gold_rows_after_merge(stored, states):
    layers.build_gold(stored)
    merge(
        stored,
        states,
        make_notice(1, 0, RECENT | {"magnitud": None}),
        make_notice(2, 0, record(fecha="2026-04-01")),
    )
    assert_rows_equal(
        audits.audit_gold_staleness(stored).drop("tabla"),
        [(0, 1, 0, 0, False), *[(1, 0, 1, 1, False)] * 4],
    )


def test_sync_export_applies_inserts_updates_and_deletes_after_crash(
    spark, lake, states
):
    deleted = record(fecha="2005-01-01", magnitud=6.0)
    inserted = record(fecha="2021-01-01", hora=None)
    layers.build_silver(lake, builders.catalog(spark, [OLD, deleted, RECENT]), states)
    maintenance.refresh_outputs(lake)
    mtimes_before = get_data_file_mtimes(f"{lake.silver.path}/anio=1999")
    updated = RECENT | {"referencia_de_localizacion": "X, SON"}
    reformatted = OLD | {"fecha": "1999-1-1"}
    invalid = deleted | {"latitud": "0"}
    export_df = builders.catalog(
        spark, [inserted, updated, RECENT, reformatted, invalid]
    )
    with crash_in_mid_swap():
        maintenance.sync_export(lake, export_df, states)

    assert maintenance.sync_export(lake, export_df, states).isEmpty()
    assert_rows_equal(
        lake.silver.read(),
        silver.clean_records(silver.parse_records(export_df), states)
        .select(*schemas.SILVER)
        .collect(),
    )
    assert_rows_equal(
        lake.quarantine(schemas.CATALOG_ORDER_COLUMNS).read().select("fila"), [(5,)]
    )
    assert get_data_file_mtimes(f"{lake.silver.path}/anio=1999") == mtimes_before
    assert_outputs_are_current(lake)


def test_tables_and_views_return_new_rows_after_refresh_and_restore(
    spark, stored, states
):
    def count_rows(
        session, table_name: str = "kept.gold_evolucion_historica_anual"
    ) -> int:
        return len(session.sql(f"SELECT anio FROM {table_name}").collect())

    layers.build_gold(stored)
    publishing.publish_gold(stored, "kept")
    publishing.register_views(stored)
    assert count_rows(spark) == count_rows(spark, "fact_sismos") == 2
    merge(stored, states, make_notice(1, 0, record(fecha="2026-04-01")))
    maintenance.refresh_outputs(stored)
    assert (
        count_rows(spark)
        == count_rows(spark, "fact_sismos")
        == count_rows(spark, "gold_evolucion_historica_anual")
        == 3
    )

    spark.sql("DROP DATABASE kept CASCADE")
    Path(stored.gold["monthly"].path, "_SUCCESS").unlink()
    new_session = spark.newSession()
    mtimes_before = get_data_file_mtimes(stored.root)
    status_df = publishing.restore_published_tables(Lake(new_session, stored.root))
    assert_rows_equal(
        status_df.where("NOT publicada"),
        [("gold_evolucion_historica_mensual", False, None)],
    )
    assert (
        count_rows(new_session) == 3
        and get_data_file_mtimes(stored.root) == mtimes_before
    )


@pytest.mark.parametrize("change_rate", [0.01, 0.5])
def test_revision_history_when_event_notices_span_many_chunks(
    spark, tmp_path, as_if_large, change_rate
):
    rng = random.Random(4)
    null_time_event = RECENT | {"hora": None}
    notices, magnitude = [], "7.5"
    for notice_id in range(400):
        if rng.random() < change_rate:
            magnitude = rng.choice(["7.5", "6", None])
        notices.append(
            make_notice(
                notice_id, notice_id // 90, null_time_event | {"magnitud": magnitude}
            )
        )
    data_dir = builders.write_tables(
        tmp_path,
        [OLD, null_time_event],
        [*notices, *notices[::7], make_notice(999, 0, RECENT)],
    )
    assert_matches_sql(
        revisions.revision_history(spark, data_dir),
        connect_duckdb(data_dir),
        revisions.REVISION_HISTORY_SQL,
    )
