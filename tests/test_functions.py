"""Unit tests for column expressions. The malformed input strings are synthetic."""

import math
import re
from datetime import date, datetime, timedelta
from decimal import Decimal
from string import ascii_uppercase

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quakehouse.functions import dates, geo, magnitude, parsing, places
from tests import builders

hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def apply(spark, column_fn, values, data_type="string") -> list:
    df = builders.make_df(
        spark, ({"value": value} for value in values), {"value": data_type}
    )
    return [
        row[0] for row in df.coalesce(1).select(column_fn(F.col("value"))).collect()
    ]


def assert_cases(spark, column_fn, cases: dict, data_type="string") -> None:
    assert dict(zip(cases, apply(spark, column_fn, cases, data_type))) == cases


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_number(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    valid = {
        "4.5": 4.5,
        "\t-0.3 ": -0.3,
        "5.": 5.0,
        ".5": 0.5,
        "+1e1": 10.0,
        "1E-1": 0.1,
        "007": 7.0,
    }
    invalid = [
        *builders.EDGE_CASE_NUMBERS,
        "-Infinity",
        "4.5f",
        "4.5\n",
        ".",
        "-",
        "1e",
        "1 2",
        "٤",
        "9" * 400,
    ]
    assert_cases(spark, parsing.parse_number, valid | dict.fromkeys(invalid))


@hypothesis_settings
@given(st.lists(st.text("0159.+-eEdxp \t\n", max_size=6), min_size=150, max_size=150))
def test_parse_number_accepts_only_finite_numeric_strings(spark, texts):
    def reference_parse(text: str) -> float | None:
        match = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text.strip(" \t")
        )
        return float(text) if match and math.isfinite(float(text)) else None

    assert apply(spark, parsing.parse_number, texts) == list(
        map(reference_parse, texts)
    )


def test_parse_date(spark):
    invalid = dict.fromkeys(
        [
            *builders.EDGE_CASE_DATES,
            " 2017-09-19",
            "2017-09-19\n",
            "12017-09-19",
            "1900-02-29",
        ]
    )
    assert_cases(
        spark,
        parsing.parse_date,
        invalid | {"2017-9-7": date(2017, 9, 7), "2000-02-29": date(2000, 2, 29)},
    )


def test_parse_date_with_custom_format(spark):
    valid = {"19/09/2017": date(2017, 9, 19), "7/9/2017": date(2017, 9, 7)}
    invalid = dict.fromkeys(
        ["2017-09-19", "31/02/2017", "19/09/2017 aprox", "19/09/17", None]
    )
    assert_cases(
        spark, lambda col: parsing.parse_date(col, "d/M/yyyy"), valid | invalid
    )


def test_parse_time_and_hour(spark):
    invalid = dict.fromkeys(
        [*builders.EDGE_CASE_TIMES, "10:60:00", "10:00:60", "007:00:00"]
    )
    assert_cases(
        spark, parsing.parse_time, invalid | {"7:5:9": 25509, "23:59:59": 86399}
    )
    assert_cases(spark, parsing.parse_hour, invalid | {"7:5:9": 7, "00:30:00": 0})


def test_calendar_columns_match_standard_library(spark):
    days = [date(1899, 12, 25) + timedelta(days=13 * step) for step in range(400)]
    actual = apply(
        spark,
        lambda col: F.struct(*dates.calendar_columns(col.cast("date")).values()),
        map(str, days),
    )
    seasons = "Invierno Invierno Primavera Primavera Primavera Verano Verano Verano Otono Otono Otono Invierno".split()
    assert actual == [
        (
            d.year,
            d.month,
            d.day,
            d.strftime("%A"),
            seasons[d.month - 1],
            d.year // 10 * 10,
        )
        for d in days
    ]


def test_timestamp_conversion_ignores_dst_gap(spark):
    timestamps = [datetime(2021, 3, 14, 2, 30), datetime(1901, 1, 1, 0, 0, 1)]
    seconds = [
        int((timestamp - datetime(1970, 1, 1)).total_seconds())
        for timestamp in timestamps
    ]
    assert apply(spark, dates.to_timestamp, seconds, "bigint") == timestamps
    assert (
        apply(
            spark,
            lambda col: dates.to_epoch_seconds(dates.to_timestamp(col)),
            seconds,
            "bigint",
        )
        == seconds
    )


def test_state_code_extraction(spark):
    invalid = dict.fromkeys(
        [None, "", "GRO", "X GRO", "X, gro", "X, N", "X, GRO.", "X, ABCDE", "X, GRO,"]
    )
    assert_cases(
        spark,
        places.state_code,
        invalid | {"X, NL": "NL", "A, B,MICH  ": "MICH", "X,\t AÑ \n": "AÑ"},
    )


def test_state_code_keys_have_no_collisions(spark):
    letters = F.lit([*ascii_uppercase, "Ñ", ""])
    codes_df = spark.range(1).select(
        F.explode(F.array(F.lit(""), F.lit(None))).alias("code")
    )
    for _ in range(4):
        codes_df = codes_df.withColumn("letter", F.explode(letters)).select(
            F.concat("code", "letter").alias("code")
        )
    assert (
        codes_df.select(places.code_key(F.col("code"))).distinct().count()
        == 2 + 27 + 27**2 + 27**3 + 27**4
    )


def test_location_suffix_and_place_name_extraction(spark):
    assert_cases(
        spark, places.suffix, {None: None, "X": None, "X,": "", "A, B, g  o ": "g  o"}
    )
    name_cases = {
        "9 km al SUR de RÍO de ORO, GRO": "RÍO de ORO, GRO",
        "X DE Y ": "X DE Y ",
        "a de ": "",
    }
    assert_cases(spark, places.place_name, name_cases)


def test_magnitude_bands_include_lower_bound(spark):
    names = ["Micro", "Menor", "Ligero", "Moderado", "Fuerte", "Mayor", "Gran sismo"]
    bounds = [0.0, 2.0, 4.0, 5.0, 6.0, 7.0, 8.0]
    invalid = [-0.1, 10.0, None]
    assert_cases(
        spark,
        magnitude.band_name,
        dict(zip(bounds, names)) | dict.fromkeys(invalid, "Sin magnitud"),
        "double",
    )
    assert_cases(
        spark,
        magnitude.band_id,
        dict(zip(bounds, range(1, 8))) | dict.fromkeys(invalid),
        "double",
    )


def test_tenths_match_decimal_truncation(spark):
    values = [hundredths / 100 for hundredths in range(1000)] + [
        math.nextafter(step / 10, 0) for step in range(1, 100)
    ]
    assert apply(spark, magnitude.tenths, values, "double") == [
        int(Decimal(repr(value)) * 10) for value in values
    ]


def test_haversine_and_chord_distances(spark):
    def compute_distances(*coordinates: float) -> list[float]:
        lat, lon, other_lat, other_lon = map(F.lit, coordinates)
        chord = geo.chord_distance(
            geo.unit_vector_columns(lat, lon).values(),
            geo.unit_vector_columns(other_lat, other_lon).values(),
        )
        haversine = geo.haversine_km(lat, lon, other_lat, other_lon)
        return list(spark.range(1).select(haversine, geo.chord_to_km(chord)).first())

    assert compute_distances(18.5, -98.5, 19.4326, -99.1332) == pytest.approx(
        [123.24] * 2, abs=0.005
    )
    assert compute_distances(10.0, 20.0, -10.0, -160.0) == pytest.approx(
        [math.pi * 6371] * 2
    )
    assert compute_distances(16.3, -95.3, 16.3, -95.3) == [0, 0]
