"""Tests that loading exports incrementally produces the same result as a full load."""

from pathlib import Path

import pytest

from quakehouse import schemas
from quakehouse.cli import main
from quakehouse.plans import increments, maintenance, publishing
from quakehouse.plans.catalog_run import CatalogRun, control_totals
from quakehouse.queries.common_sql import EXPORTED_CATALOG_CTE, SILVER_COLUMNS
from quakehouse.queries.layers import CATALOG_FULL_RUN_SQL
from quakehouse.sources import exports
from quakehouse.streaming.layers import CatalogIngest
from tests import builders
from tests.comparison import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    get_data_file_mtimes,
)


def write_source_files(directory: Path, contents: list[bytes]) -> str:
    directory.mkdir()
    for index, content in enumerate(contents):
        (directory / f"export {index}.csv").write_bytes(content)
    return str(directory)


def test_second_batch_is_ingested_exactly_once_after_failure(
    spark, lake, states, tmp_path, monkeypatch
):
    contents = builders.make_edge_case_exports(3)
    CatalogRun(lake, write_source_files(tmp_path / "first", contents[:2]), states).run()
    mtimes_before = get_data_file_mtimes(lake.bronze.path) | get_data_file_mtimes(
        lake.silver.path
    )
    second_source = write_source_files(tmp_path / "second", contents[2:])

    def raise_disk_full(*_) -> None:
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(increments, "refresh_outputs", raise_disk_full)
        increments.ingest_exports(lake, second_source, states)
    main(["--lake", lake.root, "add", second_source], spark)

    connection = connect_duckdb(builders.write_tables(tmp_path, exports=contents))
    assert_matches_sql(control_totals(lake), connection, CATALOG_FULL_RUN_SQL)
    assert_matches_sql(
        lake.silver.read(),
        connection,
        f"WITH {EXPORTED_CATALOG_CTE} SELECT {SILVER_COLUMNS} FROM silver",
    )
    assert_rows_equal(
        lake.set_aside.read().select("id_archivo"), [(2,), (4,), (7,), (8,)]
    )
    assert get_data_file_mtimes(lake.root).items() > mtimes_before.items()


def test_source_table_ingests_only_new_file_ids(lake, states, tmp_path):
    old_export, new_export = (
        builders.export([builders.record(fecha=f"{year}-01-01")])
        for year in (1999, 2020)
    )
    source = f"{builders.write_tables(tmp_path, exports=[old_export])}/archivos.parquet"
    CatalogRun(lake, source, states).run()
    builders.write_tables(tmp_path, exports=[old_export, new_export])
    assert [increments.ingest_exports(lake, source, states) for _ in range(2)] == [
        [2020],
        [],
    ]
    assert_rows_equal(
        lake.gold["annual"].read().select("anio", "total_sismos"),
        [(1999, 1), (2020, 1)],
    )
    by_decade_df = publishing.get_report_table(lake, "q06_by_decade").read()
    assert_rows_equal(by_decade_df.select("decada", "total"), [(1990, 1), (2020, 1)])


def test_late_export_with_lower_file_id_overrides_exports_but_not_notices(
    spark, lake, states
):
    def ingest_export(file_id: int, *records: dict) -> None:
        export = {
            "id_archivo": file_id,
            "archivo": "export.csv",
            "contenido": builders.export(records),
        }
        increments.ingest_exports(
            lake, builders.make_df(spark, [export], schemas.SOURCE_FILES), states
        )

    duplicated, revised, other_year = (
        builders.after(days=days, magnitud=4.0) for days in (0, 1, 400)
    )
    ingest_export(3, duplicated, revised, other_year)
    notices_df = builders.make_df(
        spark,
        [builders.make_notice(1, 0, revised | {"magnitud": "5"})],
        schemas.NOTICES,
    )
    maintenance.merge_notices(lake, notices_df, states)
    mtimes_before = get_data_file_mtimes(f"{lake.silver.path}/anio=2021")
    ingest_export(2, duplicated | {"magnitud": "7"}, revised | {"magnitud": "7"})
    assert_rows_equal(
        lake.silver.read().select("dia", "magnitud"), [(1, 7.0), (2, 5.0), (6, 4.0)]
    )
    assert_rows_equal(
        lake.gold["significant"].read().select("magnitud"), [(7.0,), (5.0,)]
    )
    assert get_data_file_mtimes(f"{lake.silver.path}/anio=2021") == mtimes_before


@pytest.mark.parametrize("streamed", [False, True])
def test_large_batch_skips_loaded_files_with_interleaved_ids(
    spark, lake, states, monkeypatch, streamed
):
    content = builders.export([builders.record()])
    files = [
        {"id_archivo": file_id, "archivo": "export.csv", "contenido": content}
        for file_id in range(-3, 15)
    ]
    files_df = builders.make_df(spark, files, schemas.SOURCE_FILES)
    increments.land_exports(lake, files_df)
    lake.loaded.append(files_df.where("pmod(id_archivo, 3) != 0"))
    scanned_ids = set()
    original_index = exports.Exports.index

    def spy_index(scanned_df, *args) -> exports.Exports:
        scanned_ids.update(row.id_archivo for row in scanned_df.collect())
        return original_index(scanned_df, *args)

    monkeypatch.setattr(increments, "_MOST_NAMED_FILES", 2)
    monkeypatch.setattr(increments, "load_exports", lambda *_: [])
    monkeypatch.setattr(exports.Exports, "index", spy_index)
    if streamed:
        job = CatalogIngest(lake, states)
        job.catch_up(job.landed_lines())
    else:
        increments.ingest_exports(lake, files_df, states)
    assert scanned_ids == set(range(-3, 15, 3))


def test_landed_exports_are_loaded_exactly_once_by_stream_or_batch(
    spark, lake, tmp_path
):
    for year, commands in {
        1999: ["land"],
        2005: ["add"],
        2020: ["land", "follow-exports"],
    }.items():
        source = write_source_files(
            tmp_path / str(year),
            [builders.export([builders.record(fecha=f"{year}-01-01")]), b""],
        )
        for command in commands:
            main(
                [
                    "--lake",
                    lake.root,
                    command,
                    *[source] * (command != "follow-exports"),
                ],
                spark,
            )
    assert_rows_equal(
        lake.bronze.read().select("id_archivo", "anio_evento"),
        [(1, 1999), (3, 2005), (5, 2020)],
    )
    assert_rows_equal(lake.set_aside.read().select("id_archivo"), [(2,), (4,), (6,)])
    assert_rows_equal(
        publishing.get_report_table(lake, "q06_by_decade").read().select("total"),
        [(1,)] * 3,
    )
