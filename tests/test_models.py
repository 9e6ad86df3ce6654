"""Test fitted models against simple baselines on held-out events and against synthetic catalogues with known labels."""

import os
from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from quakehouse.operators import forecast, surfaces, triggering, zoning
from quakehouse.operators.grid import stage_timed_points
from quakehouse.operators.parents import (
    KernelConfig,
    count_parents,
    decode_parent_counts,
)
from quakehouse.operators.relational import estimate_size_in_bytes
from quakehouse.queries import models
from quakehouse.queries.common import events
from quakehouse.sources.scratch import stage
from tests import builders
from tests.builders import after, record
from tests.comparison import assert_rows_equal, load_reference_events
from tests.workloads import make_dense_events, count_shuffled_rows

EPICENTRE_COLUMNS = ["latitud", "longitud"]


@pytest.fixture(scope="module")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


def with_degree_cell(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.assign(cell=1000 * np.floor(pdf.latitud) + np.floor(pdf.longitud))


@pytest.mark.parametrize(
    "query",
    [
        models.epicentre_zones,
        models.suggested_states,
        models.expected_depths,
        models.monthly_forecast,
        models.aftershock_probabilities,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir"])
def test_zones_converge_and_are_more_compact_than_longitude_strips(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    result = models.epicentre_zones(spark, input_dir).toPandas()
    assert sorted(result.fila) == sorted(load_reference_events(input_dir).fila)
    assert set(result.zona) == set(range(12))

    centroids = (
        result[["zona", "centro_lat", "centro_lon"]]
        .drop_duplicates()
        .set_index("zona")
        .sort_index()
        .to_numpy()
    )
    sq_distances = (
        (result[EPICENTRE_COLUMNS].to_numpy()[:, None] - centroids) ** 2
    ).sum(axis=2)
    assert np.array_equal(
        sq_distances[result.index, result.zona], sq_distances.min(axis=1)
    )
    assert (
        np.hypot(
            *(result.groupby("zona")[EPICENTRE_COLUMNS].mean().to_numpy() - centroids).T
        ).max()
        <= 0.01
    )

    strips = np.array_split(
        result.sort_values(["longitud", "fila"])[EPICENTRE_COLUMNS].to_numpy(), 12
    )
    assert sq_distances.min(axis=1).sum() <= sum(
        ((strip - strip.mean(axis=0)) ** 2).sum() for strip in strips
    )


@pytest.mark.parametrize(("epicentres", "zones"), [(1, 1), (3, 3), (9, 4)])
def test_zone_count_is_capped_by_distinct_epicentres(spark, epicentres, zones):
    latitudes = [32.0, *(16.1 + step / 10_000 for step in range(epicentres - 1))]
    events_df = builders.events(
        spark,
        [
            after(second, latitud=latitude)
            for latitude in latitudes
            for second in range(3)
        ],
    )
    assert {
        row.zona for row in zoning.epicentre_zones(events_df, zones=4).collect()
    } == set(range(zones))


def test_suggested_states_beat_per_cell_mode_baseline(spark, data_dir):
    result = with_degree_cell(models.suggested_states(spark, data_dir).toPandas())
    reference = load_reference_events(data_dir)
    splits = np.select(
        [reference.estado == "DESCONOCIDO", reference.dia % 5 == 0],
        ["unknown", "test"],
        "train",
    )
    assert sorted(zip(result.fila, result.uso)) == sorted(zip(reference.fila, splits))

    train = result[result.uso == "train"]
    test = result[result.uso == "test"]
    baseline = test.cell.map(
        train.groupby("cell").estado.agg(lambda states: states.mode()[0])
    )
    assert set(result.estado_predicho) <= set(train.estado)
    assert result.groupby(EPICENTRE_COLUMNS).estado_predicho.nunique().max() == 1
    assert (test.estado_predicho == test.estado).mean() > (
        baseline == test.estado
    ).mean()


def test_expected_depths_beat_per_cell_mean_baseline(spark, data_dir):
    result = with_degree_cell(models.expected_depths(spark, data_dir).toPandas())
    train = result[result.uso == "train"]
    test = result[result.uso == "test"]
    baseline = test.cell.map(train.groupby("cell").profundidad_km.mean()).fillna(
        train.profundidad_km.mean()
    )
    assert len(result) == len(load_reference_events(data_dir))
    assert result.esperada_km.between(0, 700).all()
    assert result.groupby(EPICENTRE_COLUMNS).esperada_km.nunique().max() == 1
    assert test.residuo_km.abs().mean() < (test.profundidad_km - baseline).abs().mean()


def test_surface_models_do_not_train_on_held_out_events(spark):
    distant_record = record(
        fecha="2020-01-05",
        latitud=30,
        profundidad=90,
        referencia_de_localizacion="X, SON",
    )
    held_out = [distant_record | {"hora": f"0{hour}:00:00"} for hour in range(5)]
    events_df = builders.events(spark, [record(fecha="2020-01-04"), *held_out])
    assert surfaces.fit_states(events_df)[1:] == (5, 0.0)
    assert surfaces.fit_depths(events_df)[1:] == (5, 80.0)
    untrained_df = surfaces.fit_depths(builders.events(spark, held_out)).predictions
    assert_rows_equal(
        untrained_df.select("esperada_km", "residuo_km"), [(None, None)] * 5
    )


def test_forecast_error_is_at_most_ten_percent_above_three_year_mean_baseline(
    spark, data_dir
):
    result = models.monthly_forecast(spark, data_dir).toPandas()
    reference = load_reference_events(data_dir)
    target_year = reference.anio.max() - 1
    observed = Counter(zip(reference.region_sismica, reference.anio, reference.mes))
    regions = set(reference.region_sismica[reference.anio < target_year])
    keys = [
        (region, target_year, month) for region in regions for month in range(1, 13)
    ]
    assert sorted(map(tuple, result.to_numpy()[:, :4])) == sorted(
        (*key, observed[key]) for key in keys
    )

    recent_counts = reference.region_sismica[
        reference.anio.between(target_year - 3, target_year - 1)
    ].value_counts()
    baseline = result.region_sismica.map(recent_counts).fillna(0) / 36
    assert (result.pronostico >= 0).all()
    assert (result.pronostico - result.observado).abs().sum() <= 1.1 * (
        baseline - result.observado
    ).abs().sum()


def test_forecast_follows_trend_without_leaking_future_data(spark):
    past = [
        record(datetime(year, month, 10, hour))
        for year in range(2014, 2020)
        for month in range(1, 13)
        for hour in range(year - 2010)
    ]
    future = [record(datetime(2020, 3, 10, hour)) for hour in range(20)] + [
        record(referencia_de_localizacion="X, SON")
    ]
    past_only_df, with_future_df = (
        forecast.monthly_forecast(builders.events(spark, rows), 2020)
        for rows in (past, past + future)
    )
    assert_rows_equal(
        with_future_df.drop("observado"), past_only_df.drop("observado").collect()
    )
    assert all(8.5 < row.pronostico < 10 for row in past_only_df.collect())


def test_parent_counts_match_brute_force(spark, odd_dir):
    config = KernelConfig(minutes=(60, 1440, 2000))
    points_df = config.place(stage_timed_points(events(spark, odd_dir)))
    points = points_df.collect()
    all_steps = config.steps
    ring_by_offset = {
        (cell.spot, cell.dy, cell.dx): cell.ring for cell in config.neighbours
    }
    expected = []
    for (y, x, minute), count in Counter(
        (point.cell_y, point.cell_x, point.minute) for point in points
    ).items():
        step_counts = Counter(
            index
            for point in points
            if (
                ring := ring_by_offset.get(
                    (point.spot, y - point.cell_y, x - point.cell_x)
                )
            )
            is not None
            for index, step in enumerate(all_steps)
            if (step.size, step.ring) == (point.size, ring)
            and step.after < minute - point.minute <= step.until
        )
        expected.append(
            [
                y,
                x,
                minute,
                count,
                *(step_counts[index] for index in range(len(all_steps))),
            ]
        )
    *bin_columns, encoded_counts = (
        count_parents(points_df, config, len(points)).toArrow().columns
    )
    assert sorted(
        np.column_stack([*bin_columns, decode_parent_counts(encoded_counts)]).tolist()
    ) == sorted(expected)


def test_count_parents_does_not_shuffle_events_per_neighbouring_cell(spark):
    points_df = KernelConfig().place(
        stage_timed_points(make_dense_events(spark, 20_000))
    )
    assert (
        count_shuffled_rows(
            spark, lambda: stage(count_parents(points_df, KernelConfig(), 20_000))
        )
        < 4 * 20_000
    )


def test_parent_counts_are_independent_of_tile_size(spark, monkeypatch):
    points_df = KernelConfig().place(
        stage_timed_points(make_dense_events(spark, 3000, strong_every=10))
    )
    expected = sorted(count_parents(points_df, KernelConfig(), 3000).collect())
    monkeypatch.setattr("quakehouse.operators.parents._TICKS_PER_TILE", 300)
    assert sorted(count_parents(points_df, KernelConfig(), 3000).collect()) == expected


def test_fit_iteration_reads_few_rows_and_bytes(spark):
    points_df = KernelConfig().place(
        stage_timed_points(make_dense_events(spark, 20_000, strong_every=30))
    )
    ticks_df = triggering._Likelihood(points_df, KernelConfig()).ticks
    assert ticks_df.count() < 200 and estimate_size_in_bytes(ticks_df) < 30 * 20_000


def test_triggering_model_separates_synthetic_aftershocks_from_background(spark):
    rng = np.random.default_rng(0)
    records, aftershock_ids = [], set()
    for _ in range(3000):
        day = rng.uniform(0, 3000)
        latitude = rng.uniform(16, 18)
        longitude = rng.uniform(-100, -98)
        is_mainshock = rng.random() < 0.03
        records.append(
            after(
                round(day * 86400),
                latitud=latitude,
                longitud=longitude,
                magnitud=6.5 if is_mainshock else 3,
            )
        )
        for delay in rng.exponential(1.0, 20 if is_mainshock else 0):
            dlat, dlon = rng.normal(0, 0.05, 2)
            records.append(
                after(
                    round((day + delay) * 86400),
                    latitud=latitude + dlat,
                    longitud=longitude + dlon,
                )
            )
            aftershock_ids.add(len(records))

    fit = triggering.fit_triggering(
        builders.events(spark, [*records, after(hora_utc="sin hora")])
    )
    scored = fit.events.toPandas()
    assert len(scored) == len(records)
    assert scored.prob_replica.between(0, 1).all()
    assert (
        (scored.prob_replica > 0.5) == scored.fila.isin(aftershock_ids)
    ).mean() > 0.95
    assert scored.prob_replica.sum() == pytest.approx(len(aftershock_ids), rel=0.15)
    assert scored.tasa_fondo.median() == pytest.approx(1 / 64, rel=0.25)
    assert fit.kernel.where(
        "magnitud_desde = 6"
    ).toPandas().replicas_esperadas.sum() == pytest.approx(20, rel=0.15)
    assert fit.log_likelihoods == sorted(fit.log_likelihoods)
    assert fit.converged and scored.convergio.all()


def test_triggering_model_detects_distant_and_late_aftershocks_of_major_events(
    spark, tmp_path
):
    rng = np.random.default_rng(1)
    origins = rng.uniform([0, 15, -112], [20_000, 30, -92], (2000, 3))
    records = [
        after(days=day, latitud=latitude, longitud=longitude)
        for day, latitude, longitude in origins
    ]
    records[:12] = [fields | {"magnitud": "7.8"} for fields in records[:12]]
    distant_ids, late_ids = [], []
    for day, latitude, longitude in origins[:12]:
        for aftershock_ids, km_range, delay_range in (
            (distant_ids, (70, 95), (0, 7)),
            (late_ids, (0, 30), (31, 400)),
        ):
            for km, bearing, delay in rng.uniform(
                *zip(km_range, (0, 2 * np.pi), delay_range), (20, 3)
            ):
                dlat = km / 111.2 * np.sin(bearing)
                dlon = km / 111.2 * np.cos(bearing) / np.cos(np.radians(latitude))
                records.append(
                    after(
                        days=day + delay,
                        latitud=latitude + dlat,
                        longitud=longitude + dlon,
                    )
                )
                aftershock_ids.append(len(records))

    data_dir = builders.write_tables(tmp_path, records)
    is_triggered = (
        models.aftershock_probabilities(spark, data_dir)
        .toPandas()
        .set_index("fila")
        .prob_replica
        > 0.5
    )
    assert (
        is_triggered[distant_ids].mean() > 0.9
        and is_triggered[late_ids].mean() > 0.9
        and is_triggered.drop(distant_ids + late_ids).mean() < 0.05
    )
    kernel = (
        models.triggering_kernel(spark, data_dir).where("magnitud_desde = 7").toPandas()
    )
    assert kernel.replicas_esperadas[kernel.hasta_grados > 0.5].sum() == pytest.approx(
        20, rel=0.25
    )
    assert kernel.convergio.all()


@pytest.mark.parametrize(
    ("size", "km", "days"), [(1, 53.2, 499.4), (2, 70.8, 930.8), (3, 166.4, 1145.3)]
)
def test_kernel_covers_largest_declustering_window_of_each_magnitude_class(
    size, km, days
):
    config = KernelConfig()
    step = config.outermost[size]
    min_cell_width_km = 23.3
    centre_offset = 0.85
    assert (
        config.rings[step.ring] - centre_offset
    ) * min_cell_width_km >= km and step.until >= days * 1440


def test_fit_reports_non_convergence_at_max_iterations(spark, odd_dir):
    assert not triggering.fit_triggering(
        events(spark, odd_dir), max_iterations=1
    ).converged
