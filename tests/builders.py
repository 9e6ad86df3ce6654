"""Test data builders. All events, towns and malformed values are synthetic."""

import csv
import io
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from quakehouse import schemas
from quakehouse.operators import silver
from quakehouse.sources.lookups import MEXICAN_STATES, build_mexican_states_df

HEADER = "Fecha,Hora,Magnitud,Latitud,Longitud,Profundidad,Referencia de localizacion,Fecha UTC,Hora UTC,Estatus"
PREAMBLE = [
    "Catálogo de prueba",
    '"Datos inventados, solo para pruebas"',
    "",
    "Fin del preámbulo",
]
START_TIME = datetime(2020, 6, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

# Deliberately malformed and boundary field values.
EDGE_CASE_DATES = [
    None,
    "",
    "sin fecha",
    "2017",
    "19/09/2017",
    "2019-02-30",
    "2017-09-19 aprox",
    "2017-9-7",
    "0000-01-01",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "sin hora",
    "07:05",
    "24:00:00",
    "07:05:09.5",
    "7:5:9",
    "07:05:09\n",
    " 07:05:09",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "NaN",
    "inf",
    "4,5",
    "4.5d",
    "1e999",
    "0x1p4",
    "no calculable",
    "\n17",
]
EDGE_CASE_VALUES_BY_FIELD = {
    "fecha": [
        *EDGE_CASE_DATES,
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
        "1985-09-19",
        "1913-01-01",
    ],
    "hora": EDGE_CASE_TIMES,
    "magnitud": [
        *EDGE_CASE_NUMBERS,
        "-0.3",
        "0",
        "10.0",
        " 5.0\t",
        "4.99",
        "5.5",
        "8.5",
        "8.6",
        "+.7e1",
    ],
    "latitud": [*EDGE_CASE_NUMBERS, "14", "33.0", "13.99", "-17.5"],
    "longitud": [*EDGE_CASE_NUMBERS, "-119", "-86.0", "-85.99", "99.1"],
    "profundidad": [*EDGE_CASE_NUMBERS, "0", "-0.0", "700", "701.0", "-1.0", "1e1"],
    "referencia_de_localizacion": [
        *(
            None,
            "",
            ",",
            "X, gro",
            "X GRO",
            "OAX",
            "X, GUAT",
            "X, ABCDE",
            "X,\tNL ",
            "A, B,DF  ",
            "X, GRO.",
        ),
        "ñ" * 300 + ", SON",
    ],
    "fecha_utc": EDGE_CASE_DATES,
    "hora_utc": EDGE_CASE_TIMES,
    "estatus": [None, "", "REVISADO", "pendiente de una segunda revision"],
}


def record(utc_time: datetime = START_TIME, **fields) -> dict:
    """Build a valid raw event record at a UTC time, with optional field overrides. Numbers are converted to strings."""
    local_time = utc_time - timedelta(hours=6)
    defaults = {
        "fecha": local_time.date().isoformat(),
        "hora": local_time.strftime("%H:%M:%S"),
        "magnitud": "3.5",
        "latitud": "16.5",
        "longitud": "-98.5",
        "profundidad": "10",
        "referencia_de_localizacion": "5 km al SUR de VILLA UNO, OAX",
        "fecha_utc": utc_time.date().isoformat(),
        "hora_utc": utc_time.strftime("%H:%M:%S"),
        "estatus": "revisado",
    }
    return defaults | {
        name: None if value is None else str(value) for name, value in fields.items()
    }


def after(seconds: float = 0, days: float = 0, **fields) -> dict:
    return record(START_TIME + timedelta(days=days, seconds=seconds), **fields)


def make_notice(notice_id: int, issued_minute: int, fields: dict) -> dict:
    return {
        "id_aviso": notice_id,
        "emitido": datetime(2026, 4, 1) + timedelta(minutes=issued_minute),
    } | fields


def add_row_numbers(records: Iterable[dict]) -> list[dict]:
    return [
        {"fila": row_number} | fields
        for row_number, fields in enumerate(records, start=1)
    ]


def make_arrow_table(rows: Iterable[dict], schema: schemas.Schema) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: schemas.Schema
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schemas.to_ddl(schema))


def catalog(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_df(spark, add_row_numbers(records), schemas.RAW_CATALOG)


def events(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return silver.with_state_columns(
        silver.catalog_events(catalog(spark, records)), build_mexican_states_df(spark)
    )


def to_csv_line(fields: Iterable[str | None]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        field and field.replace("\n", " ") for field in fields
    )
    return buffer.getvalue()


def export(
    lines: Iterable[str | dict], line_end: str = "\n", header: str = HEADER
) -> bytes:
    """Build a CSV export from records or raw text lines."""
    body = [
        line if isinstance(line, str) else to_csv_line(line.values()) for line in lines
    ]
    return line_end.join([*PREAMBLE, header, *body, ""]).encode("latin-1")


def write_tables(
    data_dir: Path,
    records=(),
    notices=(),
    exports=(),
    towns=(),
    filters=(),
    older=(),
    newer=(),
) -> str:
    """Write the given rows and the Mexican states lookup as Parquet tables, and return the directory path."""
    states = [
        dict(zip(schemas.STATES, (code, state, *region_attributes)))
        for region_attributes, states_by_code in MEXICAN_STATES.items()
        for code, state in states_by_code.items()
    ]
    files = [
        dict(zip(schemas.SOURCE_FILES, (7 * n - 10, "../año 1.csv", content)))
        for n, content in enumerate(exports)
    ]
    for name, rows, schema in (
        ("sismos_raw", add_row_numbers(records)[::-1], schemas.RAW_CATALOG),
        ("corte_previo", add_row_numbers(older), schemas.RAW_CATALOG),
        ("corte_nuevo", add_row_numbers(newer), schemas.RAW_CATALOG),
        ("avisos", notices, schemas.NOTICES),
        ("archivos", files, schemas.SOURCE_FILES),
        ("estados", states, schemas.STATES),
        ("ciudades", [dict(zip(schemas.TOWNS, town)) for town in towns], schemas.TOWNS),
        (
            "filtros",
            [
                dict(zip(schemas.SAVED_FILTERS, saved_filter))
                for saved_filter in filters
            ],
            schemas.SAVED_FILTERS,
        ),
    ):
        pq.write_table(make_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def make_clustered_records(seed: int, count: int) -> list[dict]:
    """Generate events in roughly equal thirds: one swarm across grid cell boundaries, loose clusters, and scattered."""
    rng = random.Random(seed)
    clusters = [
        (rng.uniform(15, 20), rng.uniform(-104, -94), rng.uniform(-1800, 1800))
        for _ in range(4)
    ]
    clusters.append((17.2, -98.3, 0))
    records = []
    for kind in rng.choices(["swarm", "cluster", "scattered"], k=count):
        (latitude, longitude, mean_day), stddev_degrees, stddev_days = {
            "swarm": ((16.5, -98.0, 0), 0.03, 3),
            "cluster": (rng.choice(clusters), 0.3, 8),
            "scattered": ((23, -102, -1000), 5, 1500),
        }[kind]
        state_code = (
            "OAX"
            if kind == "swarm"
            else rng.choice(["GRO", "MICH", "PUE", "SON", "VER", "FSUR"])
        )
        records.append(
            after(
                seconds=round(rng.gauss(mean_day, stddev_days) * 86400),
                latitud=round(rng.gauss(latitude, stddev_degrees), 3),
                longitud=round(rng.gauss(longitude, stddev_degrees), 3),
                magnitud=round(min(2.5 + rng.expovariate(0.6), 9.0), 1),
                profundidad=round(rng.uniform(0, 120), 1),
                referencia_de_localizacion=f"{rng.randrange(4)} km al SUR de PEÑA {rng.randrange(9)}, {state_code}",
            )
        )
    return records


def make_edge_case_records(seed: int, count: int) -> list[dict]:
    """Generate clustered records, two records per edge-case value, and duplicates that vary in formatting or values."""
    rng = random.Random(seed)
    records = make_clustered_records(seed, count)
    for name, values in EDGE_CASE_VALUES_BY_FIELD.items():
        records += [rng.choice(records[:count]) | {name: value} for value in values * 2]
    for original in rng.choices(records, k=count // 4):
        reformatted = {"latitud": f"{original['latitud']}0"}
        overrides = [
            {},
            reformatted,
            {"magnitud": "7.3"},
            {"magnitud": None},
            {"estatus": "x"},
        ]
        records.append(original | rng.choice(overrides))
    records += [
        after(days=day, magnitud=2.0, referencia_de_localizacion="X, YUC")
        for day in (400, 401)
    ]
    rng.shuffle(records)
    return records


def make_edge_case_notices(seed: int, existing_records: list[dict]) -> list[dict]:
    """Generate out-of-order notices of new and revised events, with duplicates and tied issue times."""
    rng = random.Random(seed)
    reports = make_edge_case_records(seed, 250) + rng.sample(existing_records, 60)
    reports += [
        report
        | {
            "magnitud": rng.choice(["4.0", "6.1"]),
            "referencia_de_localizacion": rng.choice(["X, OAX", "X, NL"]),
        }
        for report in rng.choices(reports[:8] + reports[-8:], k=120)
    ]
    rng.shuffle(reports)
    notices = []
    for notice_id, report in enumerate(reports):
        delay = timedelta(
            minutes=25 * rng.randrange(-100, 200), days=rng.choice([0, 40])
        )
        notices.append({"id_aviso": notice_id, "emitido": START_TIME + delay} | report)
    notices += rng.choices(notices, k=80)
    rng.shuffle(notices)
    return notices


def make_edge_case_exports(seed: int) -> list[bytes]:
    records = make_edge_case_records(seed, 120)
    malformed_lines = [
        "",
        " \t",
        "2020-01-01,10:00:00,NA",
        to_csv_line([*record().values(), "extra", "a,b"]),
        ",,,,,,,,,",
        "Fin",
    ]
    first_export = export([*records[:150], *malformed_lines], "\r\n")
    unnormalized_header = HEADER.replace("Estatus", " Estatus ").replace(
        "Hora,", '"Hora",'
    )
    return [
        first_export,
        b"",
        export([*malformed_lines, *records[100:], HEADER], "\r", unnormalized_header),
        "Error de exportación\n".encode("latin-1"),
        first_export,
        export([])[:-1],
        export(records[:5], header=HEADER + ",Extra"),
        b"",
        export([record(magnitud="#N/A", estatus='dijo "no"')])[:-1],
    ]


def make_revised_export(seed: int, older: list[dict]) -> list[dict]:
    """Generate a shuffled newer snapshot with 2018 removed and events added, deleted, updated, relocated or split."""
    rng, newer = random.Random(seed), make_clustered_records(seed, 30)
    for fields in older:
        relocated = [fields | {"latitud": latitude} for latitude in ("16.5", "16.6")]
        revised = fields | {
            (name := rng.choice(list(EDGE_CASE_VALUES_BY_FIELD))): rng.choice(
                EDGE_CASE_VALUES_BY_FIELD[name]
            )
        }
        newer += rng.choice(
            [[fields], [fields], [fields], [], [revised], relocated[:1], relocated]
        )
    rng.shuffle(newer)
    return [
        fields for fields in newer if not (fields["fecha"] or "").startswith("2018")
    ]


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(5)
    records = make_edge_case_records(1, 600)
    time_format_variants = [
        record(hora="06:00:00"),
        record(hora="6:0:0", magnitud=None),
        record(hora="6:00:00", magnitud=4),
    ]
    locations = [
        "53 km al OESTE de GEMELA, GRO",
        "5 km al OESTE de GEMELA, GRO",
        "1 km al SUR de VILLA 0, OAX",
    ]
    location_records = [
        after(second, referencia_de_localizacion=location)
        for second, location in enumerate(locations, start=1)
    ]
    towns = [
        (10 + n, f"VILLA {n // 2}", "OAX", rng.uniform(15, 22), rng.uniform(-104, -94))
        for n in range(60)
    ]
    towns += [
        (3, "GEMELA", None, 16.51, -98.0),
        (2, "GEMELA", "GRO", 16.51, -98.0),
        (4, "AL BORDE", "GRO", 17.4, -98.0),
        (5, "SIN LUGAR", "GRO", None, -98.0),
        (6, "IMPOSIBLE", "GRO", 16.5, 262.0),
        (7, "INDEFINIDA", "GRO", float("nan"), -98.0),
        (8, "POLO", None, 90.0, 0.0),
    ]
    regions = [
        "Costa",
        "Centro",
        "Norte",
        "Pacifico",
        "Golfo",
        "Sureste",
        "Desconocida",
    ]
    filters = [
        (1, 1, 9999, 3.0, 10.0, regions),
        (2, 1, 9999, 3.0, 10.0, regions),
        (3, 2000, 2026, 5.0, 8.5, []),
        (4, 2020, 2020, 5.5, 5.5, ["Costa", None, "Costa", "norte"]),
        (5, 2026, 2000, 5.0, 8.5, regions),
        (6, 2000, 2026, 8.5, 5.0, ["Desconocida"]),
    ]
    catalog_and_feeds = (
        records + time_format_variants + location_records,
        make_edge_case_notices(2, records),
        make_edge_case_exports(3),
    )
    return write_tables(
        data_dir,
        *catalog_and_feeds,
        towns,
        filters,
        older=records,
        newer=make_revised_export(6, records),
    )
