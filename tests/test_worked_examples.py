"""Edge-case tests for the queries, using small synthetic datasets and hand-computed expected results."""

import math
from datetime import date

import pytest

from quakehouse.queries import (
    changes,
    dashboard,
    geography,
    quality,
    revisions,
    seismology,
)
from tests import builders
from tests.builders import after, export, make_notice, record
from tests.comparison import assert_rows_equal

DAY_SECONDS = 86_400
NORTH = {"referencia_de_localizacion": "X, SON"}
SAMPLE_EVENT_KEY = (date(2020, 6, 1), "06:00:00", 16.5, -98.5)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given records and tables to a temporary directory and runs a query on it."""
    return lambda query, records=(), **tables: query(
        spark, builders.write_tables(tmp_path, records, **tables)
    )


def make_records_with_magnitudes(*magnitudes, **fields) -> list[dict]:
    return [
        after(second, magnitud=magnitude, **fields)
        for second, magnitude in enumerate(magnitudes)
    ]


def test_completeness_magnitude_is_lowest_modal_bin_and_b_value_requires_fifty_events(
    run,
):
    sufficient_records = make_records_with_magnitudes(
        *[4.39] * 25, *[4.5] * 25, 4.29, 10.0, -0.1, None
    )
    insufficient_records = make_records_with_magnitudes(*[3.0] * 49, days=1, **NORTH)
    b_value = math.log10(math.e) / 0.15
    a_value = math.log10(50) + 4.3 * b_value
    expected = [
        ("Costa", 2020, 51, 4.3, 50, b_value, a_value),
        ("Norte", 2020, 49, 3.0, 49, None, None),
    ]
    assert_rows_equal(
        run(
            seismology.frequency_magnitude_fit,
            sufficient_records + insufficient_records,
        ),
        expected,
    )


def test_energy_release_accumulates_across_years_and_excludes_invalid_magnitudes(run):
    records = make_records_with_magnitudes(
        2.8, 0.8, 10.0, None
    ) + make_records_with_magnitudes(0.8, days=800)
    expected = [
        ("Costa", 2020, 2, 1.001e9, 1.001e9, 100 / 1.001),
        ("Costa", 2022, 1, 1e6, 1.002e9, 100.0),
    ]
    assert_rows_equal(run(seismology.energy_release, records), expected)


def test_activity_spikes_use_ninety_day_lookback_window(run):
    events_by_day = {0: 90, 90: 5, 91: 4, 181: 5}
    records = [
        after(second, day)
        for day, count in events_by_day.items()
        for second in range(count)
    ]
    records += [
        after(second, day, latitud=30, **NORTH)
        for day, count in ((0, 91), (1, 5))
        for second in range(count)
    ]
    spikes_df = run(seismology.activity_spikes, records).select(
        "estado", "eventos", "previos", "razon"
    )
    expected_oaxaca = [
        ("OAXACA", 90, 0, None),
        ("OAXACA", 5, 90, 5.0),
        ("OAXACA", 5, 4, 112.5),
    ]
    assert_rows_equal(spikes_df, [*expected_oaxaca, ("SONORA", 91, 0, None)])


def test_independent_activity_excludes_aftershocks(run):
    mainshock = after(magnitud=6.0)
    foreshock = after(-1)
    same_magnitude = after(1, magnitud=6.0)
    aftershock = after(2, magnitud=5.0)
    outside_window = after(days=500)
    records = [
        mainshock,
        foreshock,
        same_magnitude,
        aftershock,
        after(days=499),
        outside_window,
        after(3, latitud=17.0, **NORTH),
    ]
    assert_rows_equal(
        run(seismology.independent_activity, records),
        [("OAXACA", 6, 4, 3, 2), ("SONORA", 1, 1, 0, 0)],
        True,
    )


def test_duplicate_conflicts_use_null_safe_numeric_comparison(run):
    conflicting = [
        record(magnitud=None),
        record(magnitud=5),
        record(magnitud=9, profundidad=701),
    ]
    reformatted = [
        record(hora=None),
        record(hora=None, magnitud="3.50", profundidad="1e1"),
    ]
    conflicts_df = run(
        quality.duplicate_conflicts, [*conflicting, *reformatted, after(1)]
    )
    expected = [
        (*SAMPLE_EVENT_KEY, 2, 1, None, 5.0, 5.0, True, True),
        (
            SAMPLE_EVENT_KEY[0],
            None,
            *SAMPLE_EVENT_KEY[2:],
            2,
            4,
            3.5,
            3.5,
            3.5,
            False,
            False,
        ),
    ]
    assert_rows_equal(conflicts_df, expected)


def test_detects_duplicates_with_different_time_formats(run):
    magnitude_by_time = {"7:5:9": 4, "07:05:09": 3, "07:05:10": 9, "sin hora": 9, "": 9}
    duplicates_df = run(
        quality.respelled_duplicates,
        [
            record(hora=time, magnitud=magnitude)
            for time, magnitude in magnitude_by_time.items()
        ],
    )
    assert_rows_equal(
        duplicates_df,
        [(SAMPLE_EVENT_KEY[0], 25_509, *SAMPLE_EVENT_KEY[2:], 2, 1, 3.0, 4.0)],
    )


def test_utc_offsets_may_be_zero_negative_or_null(run):
    records = [
        after(),
        after(-8 * 3600),
        *(after(second, hora_utc="6:0:1") for second in (1, 2)),
        after(3, fecha_utc=""),
    ]
    expected = [
        (2020, 21_600, 2, 40.0),
        (2020, 0, 1, 20.0),
        (2020, -1, 1, 20.0),
        (2020, None, 1, 20.0),
    ]
    assert_rows_equal(run(quality.utc_offsets, records), expected)


def test_field_profile_distinguishes_nulls_from_unparseable_values(run):
    records = make_records_with_magnitudes(
        None,
        "",
        "NaN",
        "NaN",
        "4,5",
        "4,5",
        " 99",
        "99",
        estatus=None,
        profundidad="ññ",
    )
    profile_df = run(quality.raw_field_profile, records).where(
        "campo IN ('magnitud', 'estatus', 'profundidad')"
    )
    expected = [
        ("magnitud", 1, 5, 3, 5, "4,5"),
        ("estatus", 8, 0, None, 0, None),
        ("profundidad", 0, 1, 2, 8, "ññ"),
    ]
    assert_rows_equal(profile_df, expected)


def test_row_count_reconciliation_assigns_first_matching_category(run):
    dated = [record(profundidad=None), record(), record(latitud="16.50")]
    undated = [
        record(fecha=None, latitud=0),
        record(fecha="2020"),
        record(fecha="sin fecha"),
    ]
    assert_rows_equal(
        run(quality.row_balance, dated + undated),
        [(2020, 3, 1, 1, 0, 1), (-1, 3, 1, 1, 1, 0)],
    )


def test_unknown_state_suffixes_are_trimmed_and_preserve_case(run):
    locations = ["A, B,\tgro ", "C, gro", "D,", None, "GRO", "E, GRO"]
    records = [
        after(i, magnitud=4 + i, referencia_de_localizacion=location)
        for i, location in enumerate(locations)
    ]
    expected = [("gro", 2, 1, locations[0]), ("", 1, 1, "D,"), (None, 2, 2, None)]
    assert_rows_equal(run(quality.unknown_state_suffixes, records), expected)


def test_manifest_reconciliation_counts_short_long_and_blank_lines_and_detects_duplicate_exports(
    run,
):
    malformed_export = export(
        [record(), " \t", "", '"a,b,c,d,e,f,g,h,i,j"', "," * 9, "," * 10]
    )
    reconciliation_df = run(
        quality.manifest_reconciliation,
        exports=[
            malformed_export,
            b"",
            export([record()], header="x"),
            malformed_export,
        ],
    )
    expected_malformed = (6, True, 4, 1, 1, 2)
    expected_rejected = (False, 0, 0, 0, 0, None)
    assert_rows_equal(
        reconciliation_df,
        [
            (-10, *expected_malformed, None),
            (-3, -5, *expected_rejected),
            (4, 1, *expected_rejected),
            (11, *expected_malformed, -10),
        ],
    )


def test_export_contributions_attribute_events_to_first_reporting_export(run):
    exports = [
        export([after(), after(days=2, latitud=0), after(fecha="")]),
        export([after(), after(days=2)]),
    ]
    june_1 = date(2020, 6, 1)
    june_3 = date(2020, 6, 3)
    expected = [
        (-10, 3, 1, 1, 1, june_1, june_1, 1),
        (-3, 2, 0, 0, 2, june_1, june_3, 1),
    ]
    assert_rows_equal(run(quality.export_contributions, exports=exports), expected)


def test_filter_total_ignores_magnitude_range(run):
    records = [
        *make_records_with_magnitudes(None, 4.9, 5.0, 7.0, 7.1),
        after(days=400, magnitud=6),
        after(9, magnitud=6, **NORTH),
    ]
    filters = [
        (1, 2020, 2020, 3.0, 7.0, ["Costa", "Costa", "norte"]),
        (2, 2020, 2021, 8.0, 9.0, ["Costa"]),
    ]
    kpis_df = run(
        dashboard.headline_by_filter,
        records,
        filters=[*filters, (3, 1, 9999, 0.0, 9.0, [])],
    )
    assert_rows_equal(
        kpis_df, [(1, 5, 2, 1, 7.0, 1), (2, 6, 0, 0, 0.0, 0), (3, 0, 0, 0, 0.0, 0)]
    )


def test_pivot_counts_non_null_magnitudes_and_includes_every_observed_hour(run):
    counted = [
        record(fecha="2000-01-01", hora="0:0:0"),
        record(fecha="2020-12-31", hora="00:59:59"),
    ]
    uncounted = [
        record(fecha="1999-12-31", hora="1:0:0"),
        record(hora="24:00:00"),
        record(hora="23:0:0", magnitud=None),
    ]
    assert_rows_equal(
        run(dashboard.hour_month_pivot, counted + uncounted),
        [(0, 1, *[0] * 10, 1), (23, *[0] * 12)],
    )


def test_grid_cell_includes_southern_and_western_boundaries(run):
    records = [
        *make_records_with_magnitudes(5.0, 8.5, 8.6, 4.9),
        record(magnitud=6, latitud=16.49, longitud=-98.51),
    ]
    assert_rows_equal(
        run(geography.density_grid, records), [(33, -197, 2, 13.5), (32, -198, 1, 6.0)]
    )


def test_clusters_split_at_higher_zoom_levels(run):
    records = [
        record(magnitud=5, latitud=16.875, longitud=-101.25),
        record(magnitud=6, latitud=16, longitud=-100),
    ]
    clusters_df = run(geography.epicentre_clusters, records)
    expected_zoom_5 = (5, 1, -9, 2, 16.4375, -100.625, 6.0)
    expected_zoom_6 = [
        (6, 3, -18, 1, 16.875, -101.25, 5.0),
        (6, 2, -18, 1, 16.0, -100.0, 6.0),
    ]
    assert_rows_equal(
        clusters_df.where("zoom <= 6"), [expected_zoom_5, *expected_zoom_6]
    )
    assert clusters_df.count() == 1 + 2 * 7


def test_event_is_misplaced_when_stated_distance_is_off_by_over_ten_km(run):
    locations = [
        "101 km al SUR de UNO, OAX",
        "102 km al SUR de UNO, OAX",
        "1 km al SUR de DOS, OAX",
        "1 km al SUR de UNO",
    ]
    records = [
        after(second, referencia_de_localizacion=location)
        for second, location in enumerate(locations)
    ]
    towns = [
        (1, "UNO", "OAX", 17.5, -98.5),
        (2, "DOS", "OAX", 20.0, -98.5),
        (3, "DOS", "OAX", 21.0, -98.5),
    ]
    misplaced_df = run(geography.misplaced_events, records, towns=towns)
    assert_rows_equal(
        misplaced_df, [(1, 16.5, -98.5, "UNO, OAX", 101.0, math.radians(6371))]
    )


def test_drift_compares_initial_and_latest_magnitudes(run):
    upgraded, nulled, unchanged = make_records_with_magnitudes(4.9, 5.0, 4.0)
    revised = [
        upgraded | {"magnitud": "7"},
        upgraded | {"magnitud": "5.0"},
        nulled | {"magnitud": None},
        unchanged,
    ]
    notices = [make_notice(i, i, fields) for i, fields in enumerate(revised)]
    drift_df = run(
        revisions.magnitude_drift, [upgraded, nulled, unchanged], notices=notices
    )
    assert_rows_equal(
        drift_df, [("Ligero", 1, 0.1, 0.1, 1, 0), ("Moderado", 1, None, None, 0, 1)]
    )


def test_export_changes_ignore_formatting_differences_and_dropped_duplicates(run):
    unchanged = after(hora=None)
    revised = after(1)
    deleted = after(2)
    newer = [
        revised | {"magnitud": None, "estatus": "REVISADO"},
        unchanged
        | {"fecha": "2020-6-1", "fecha_utc": "2020-6-1", "profundidad": "1e1"},
        unchanged | {"magnitud": "9"},
        deleted | {"profundidad": "701"},
        after(3),
    ]
    changes_df = run(
        changes.export_changes, older=[unchanged, revised, deleted], newer=newer
    )
    expected = [
        ("revisado", "magnitud,estatus", 2, 1),
        ("eliminado", None, 3, None),
        ("agregado", None, None, 5),
    ]
    assert_rows_equal(
        changes_df.select("cambio", "campos", "fila_antes", "fila_despues"), expected
    )


def test_relocated_events_require_mutual_best_match(run, any_size):
    older = [
        after(0),
        after(DAY_SECONDS),
        after(2 * DAY_SECONDS),
        after(2 * DAY_SECONDS + 12),
        after(3 * DAY_SECONDS),
        after(4 * DAY_SECONDS),
    ]
    newer = [
        after(-30),
        after(DAY_SECONDS + 31),
        after(2 * DAY_SECONDS + 10),
        after(3 * DAY_SECONDS, latitud=16.95),
    ]
    newer += [
        after(4 * DAY_SECONDS + 5, latitud=16.6),
        after(4 * DAY_SECONDS - 5),
        after(4 * DAY_SECONDS - 5, hora=None),
    ]
    matches_df = run(changes.relocated_events, older=older, newer=newer)
    expected = [(1, 1, -30, False), (4, 3, -2, True), (6, 6, -5, True)]
    assert_rows_equal(
        matches_df.select("fila_antes", "fila_despues", "desfase_segundos", "ambiguo"),
        expected,
    )
