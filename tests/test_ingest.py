"""Tests for landing and Bronze ingestion. All exports, including the corrupt ones, are synthetic."""

import hashlib
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quakehouse.config import Settings
from quakehouse.plans import layers
from quakehouse.queries.layers import bronze_ingest, source_manifest
from quakehouse.schemas import EXPORT_FIELDS
from quakehouse.sources import landing
from tests import brute_force, builders
from tests.comparison import assert_rows_equal

RECORD_COLUMNS = ("id_archivo", "linea", *EXPORT_FIELDS, "linea_corrupta")


def delivered(data_dir: str) -> dict[int, dict]:
    return {
        row["id_archivo"]: row
        for row in pq.read_table(f"{data_dir}/archivos.parquet").to_pylist()
    }


def write_export_files(path: Path, *contents: bytes) -> str:
    path.mkdir()
    for index, content in enumerate(contents):
        (path / f"entrega nº {index} 100%.csv").write_bytes(content)
    return str(path)


def load(lake, source: str, **options) -> int:
    layers.build_manifest(lake, source, Settings(**options))
    return layers.build_bronze(lake, Settings(**options))


@settings(database=None)
@given(st.text("a\r\n\x85", max_size=12), st.integers(1, 5))
def test_fingerprint_is_independent_of_block_size(text, block_bytes):
    content = text.encode("latin-1")
    assert list(
        landing.fingerprint(pa.BufferReader(content), block_bytes).values()
    ) == [
        len(content),
        hashlib.md5(content).hexdigest(),
        hashlib.sha256(content).hexdigest(),
        len(brute_force.split_lines(content)),
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_manifest_and_landed_files_match_source_bytes(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    files = delivered(data_dir)
    manifest = source_manifest(spark, data_dir).collect()
    assert sorted(row.id_archivo for row in manifest) == sorted(files)
    assert len({row.ruta for row in manifest}) == len(files)
    assert len({(row.fecha_ingesta, row.fuente, row.doi) for row in manifest}) <= 1
    for row in manifest:
        content = files[row.id_archivo]["contenido"]
        line_count = len(brute_force.split_lines(content))
        assert Path(row.ruta.removeprefix("file:")).read_bytes() == content
        assert (row.archivo, row.tamano_bytes) == (
            files[row.id_archivo]["archivo"],
            len(content),
        )
        assert row.hash_md5 == hashlib.md5(content).hexdigest()
        assert row.hash_sha256 == hashlib.sha256(content).hexdigest()
        assert (
            row.total_lineas_archivo,
            row.lineas_header_omitidas,
            row.registros_esperados,
        ) == (line_count, 4, line_count - 5)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir", "empty_dir"])
def test_bronze_matches_reference_csv_parser(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (file_id, *row)
        for file_id, file in delivered(data_dir).items()
        for row in brute_force.parse_export_rows(file["contenido"])
    ]
    assert_rows_equal(bronze_ingest(spark, data_dir).select(*RECORD_COLUMNS), expected)


def test_load_preserves_correctly_quoted_fields(lake, tmp_path):
    # Build synthetic fields from characters that CSV parsers treat specially.
    tokens = ["", '"', '""', ",", " ", "\t", "\\", "#", "'", "ñ", "\x85", "\x00", "NA"]
    fields = [a + b + c for a in tokens for b in tokens for c in tokens]
    lines = [
        builders.to_csv_line(fields[start : start + 9 + start % 3])
        for start in range(len(fields) - 11)
    ]
    content = builders.export(
        [*lines, builders.to_csv_line(["x" * 100_000] * 10), "," * 30_000]
    )
    load(lake, write_export_files(tmp_path / "in", content))
    assert_rows_equal(
        lake.bronze.read().select(*RECORD_COLUMNS[1:]),
        brute_force.parse_export_rows(content),
    )


def test_line_numbers_are_correct_across_input_splits(lake, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 64)
    contents = [
        builders.export([f"{line},x" * (line % 4) for line in range(70)], eol)
        for eol in ("\r\n", "\r", "\n")
    ]
    load(lake, write_export_files(tmp_path / "in", *contents))
    set_conf("spark.sql.files.maxPartitionBytes", "128m")
    expected = [
        (file_id, *row)
        for file_id, file in enumerate(contents, 1)
        for row in brute_force.parse_export_rows(file)
    ]
    assert_rows_equal(lake.bronze.read().select(*RECORD_COLUMNS), expected)


def test_files_without_valid_header_are_rejected_with_reason(lake, tmp_path, caplog):
    valid = builders.export([builders.record()])
    shifted_header = b"\n" + builders.export([builders.record()])
    assert (
        load(
            lake,
            write_export_files(tmp_path / "in", valid, b"", b"Error\n", shifted_header),
        )
        == 1
    )
    reasons = [(2, "archivo vacio"), (3, "sin cabecera"), (4, "cabecera distinta")]
    assert_rows_equal(lake.set_aside.read().select("id_archivo", "motivo"), reasons)
    assert "3 files" in caplog.text


def test_reload_with_fewer_files_overwrites_manifest_and_bronze(lake, tmp_path):
    old_export = builders.export([builders.record(fecha="1999-01-01")])
    new_export = builders.export([builders.record(), "Fin"])
    load(lake, write_export_files(tmp_path / "old", old_export, old_export))
    load(
        lake,
        write_export_files(tmp_path / "new", new_export),
        source_label="Red Sísmica",
    )

    bronze_df = lake.bronze.read().select("id_archivo", "anio_evento", "capa")
    assert_rows_equal(bronze_df, [(1, 2020, "bronze"), (1, -1, "bronze")])
    data_files = Path(lake.bronze.path).glob("*/*.snappy.parquet")
    assert {path.parent.name for path in data_files} == {
        "anio_evento=2020",
        "anio_evento=-1",
    }
    (entry,) = "".join(
        path.read_text("utf-8") for path in Path(lake.manifest.path).glob("*.json")
    ).splitlines()
    assert (
        json.loads(entry).items()
        >= {"archivo": "entrega nº 0 100%.csv", "fuente": "Red Sísmica"}.items()
    )


def test_loads_export_with_custom_format(lake, tmp_path):
    line = builders.to_csv_line(
        builders.record(fecha="19/09/2017", estatus="revisión").values()
    )
    source = tmp_path / "one.csv"
    source.write_text(f"{builders.HEADER}\n{line}\n", "utf-8")
    load(lake, str(source), preamble_lines=0, encoding="UTF-8", date_format="d/M/yyyy")
    assert_rows_equal(
        lake.bronze.read().select("linea", "anio_evento", "Estatus"),
        [(2, 2017, "revisión")],
    )


def test_missing_source_fails_before_writing(lake, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        layers.build_manifest(lake, str(tmp_path / "nowhere"))
    assert not Path(lake.root).exists()
