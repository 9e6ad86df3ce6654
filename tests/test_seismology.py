"""Test spatiotemporal searches against brute-force results, on both the small-input and large-input code paths."""

import math
import random
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quakehouse import schemas
from quakehouse.config import BoundingBox, Settings
from quakehouse.operators import (
    aftershocks,
    components,
    seismicity,
    sequences,
    silver,
    towns,
)
from quakehouse.operators.grid import Grid, stage_timed_points
from quakehouse.operators.range_join import range_join
from quakehouse.queries import geography, seismology
from quakehouse.queries.common import events
from tests import brute_force, builders
from tests.brute_force import km
from tests.builders import after
from tests.comparison import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.workloads import make_dense_events, count_shuffled_rows

DAY_SECONDS = 86400
GLOBAL_BOUNDS = BoundingBox(latitude=(-90, 90), longitude=(-180, 180))


def collect_timestamped_events(df) -> list:
    return (
        df.where("t IS NOT NULL")
        .select("fila", "t", "latitud", "longitud", "magnitud")
        .collect()
    )


def expected_sequences(event_rows: list) -> list[tuple]:
    edges = [
        (a, b)
        for a, b in combinations(event_rows, 2)
        if abs(a.t - b.t) <= DAY_SECONDS and km(a, b) <= 20
    ]
    expected = []
    for component in brute_force.connected_components(event_rows, edges):
        times = [event.t for event in component]
        max_magnitude = max(
            (event.magnitud for event in component if event.magnitud is not None),
            default=None,
        )
        summary = (
            min(event.fila for event in component),
            len(component),
            max(times) - min(times),
            max_magnitude,
        )
        expected += [(event.fila, *summary) for event in component]
    return expected


def estimate_exponent_mle(delays: list[float]) -> float:
    """Return the maximum likelihood estimate of the Omori decay exponent, using an iteratively refined grid search."""
    low, high = 0.1, 3.0
    log_delays = np.log(np.array(delays) + 0.05)
    for _ in range(8):
        p = np.linspace(low, high, 41)
        one_minus_p = np.where(p == 1, 1e-15, 1 - p)
        integral = (
            np.expm1(one_minus_p * math.log(30.05))
            - np.expm1(one_minus_p * math.log(0.05))
        ) / one_minus_p
        best_index = int(np.argmax(-p * log_delays.mean() - np.log(integral)))
        low = p[max(best_index - 1, 0)]
        high = p[min(best_index + 1, 40)]
    return float(p[best_index])


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            seismology.aftershock_counts,
            seismology.AFTERSHOCK_COUNTS_SQL,
            id="aftershock_counts",
        ),
        pytest.param(seismology.decluster, seismology.DECLUSTER_SQL, id="decluster"),
        pytest.param(
            seismology.source_zones, seismology.SOURCE_ZONES_SQL, id="source_zones"
        ),
        pytest.param(
            geography.town_exposure, geography.TOWN_EXPOSURE_SQL, id="town_exposure"
        ),
    ],
)
def test_cell_splitting_and_salting_preserve_results(
    spark, odd_dir, as_if_large, query, sql
):
    assert_matches_sql(query(spark, odd_dir), connect_duckdb(odd_dir), sql)


def test_range_join_mostly_uses_cell_aggregates_for_dense_swarm(spark, as_if_large):
    points_df = stage_timed_points(
        builders.events(spark, [after(second) for second in range(1500)])
    )
    centres_df = points_df.select(
        "latitud",
        "longitud",
        (F.col("t") + 1).alias("start"),
        (F.col("t") + 2000).alias("end"),
    )
    grid = Grid(1.0, 1024)
    matches = range_join(grid.searches(centres_df, F.lit(10.0)), points_df, grid)
    cell_count, aggregated_point_count = (
        matches.whole_cells().agg(F.count("*"), F.sum("points")).first()
    )
    single_point_count = matches.single_points().count()
    assert aggregated_point_count + single_point_count == math.comb(1500, 2)
    assert cell_count + single_point_count < math.comb(1500, 2) / 40


def test_range_join_splits_cells_spatially_for_swarm_on_search_boundary(
    spark, as_if_large
):
    rng = random.Random(2)

    def make_swarm(latitude: float, count: int) -> list[dict]:
        return [
            after(latitud=rng.gauss(latitude, 0.01), longitud=rng.gauss(-98.5, 0.01))
            for _ in range(count)
        ]

    points_df = stage_timed_points(builders.events(spark, make_swarm(16.5, 1500)))
    centres_df = stage_timed_points(builders.events(spark, make_swarm(17.4, 100)))
    expected = Counter(
        centre.fila
        for centre, point in product(
            collect_timestamped_events(centres_df),
            collect_timestamped_events(points_df),
        )
        if km(centre, point) <= 100
    )

    grid = Grid(1.0, 1024)
    centres_df = centres_df.selectExpr(
        "fila AS centre", "latitud", "longitud", "t AS start", "t AS end"
    )
    matches_df = range_join(
        grid.searches(centres_df, F.lit(100.0)), points_df, grid
    ).cells_and_points()
    assert_rows_equal(matches_df.groupBy("centre").sum("points"), expected.items())
    assert matches_df.count() < expected.total() / 5


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_sequences_match_brute_force_connected_components(
    spark, request, tables, any_size
):
    data_dir = request.getfixturevalue(tables)
    assert_rows_equal(
        seismology.seismic_sequences(spark, data_dir),
        expected_sequences(collect_timestamped_events(events(spark, data_dir))),
    )


def test_dense_sequence_edges_are_not_shuffled(spark):
    events_df = make_dense_events(spark, 20_000, days=20)
    sizes = []
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: sizes.extend(
            sequences.sequences(events_df).select("eventos").collect()
        ),
    )
    assert sizes == [(20_000,)] * 20_000
    assert shuffled_rows < 2 * 20_000


def test_sequences_at_link_thresholds_and_across_date_line(spark):
    chain = [after(days=day) for day in range(200)] + [after(seconds=1, days=200)]
    date_line = [
        after(latitud=-20, longitud=longitude)
        for longitude in (179.95, -179.95, 180, -179.6)
    ]
    pole = [after(latitud=89.95, longitud=longitude) for longitude in (0, 180)]
    events_df = silver.catalog_events(
        builders.catalog(spark, chain + date_line + pole), Settings(box=GLOBAL_BOUNDS)
    )
    expected = expected_sequences(collect_timestamped_events(events_df))
    assert sorted({row[1:3] for row in expected}) == [
        (1, 200),
        (201, 1),
        (202, 3),
        (205, 1),
        (206, 2),
    ]
    assert_rows_equal(sequences.sequences(events_df), expected)


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_decay_exponent_matches_maximum_likelihood_estimate(
    spark, request, tables, any_size
):
    data_dir = request.getfixturevalue(tables)
    event_rows = collect_timestamped_events(events(spark, data_dir))
    expected = []
    for mainshock in (event for event in event_rows if 7 <= (event.magnitud or 0) < 10):
        delays = [
            (event.t - mainshock.t) / DAY_SECONDS
            for event in event_rows
            if 0 < event.t - mainshock.t <= 30 * DAY_SECONDS
            and (event.magnitud or 0) < mainshock.magnitud
            and km(mainshock, event) <= 100
        ]
        if len(delays) >= 10:
            expected.append(
                (
                    mainshock.fila,
                    mainshock.magnitud,
                    len(delays),
                    estimate_exponent_mle(delays),
                )
            )
    assert bool(expected) == bool(event_rows)
    assert_rows_equal(
        seismology.aftershock_decay_fit(spark, data_dir), expected, tolerance=1e-6
    )


def test_decay_exponent_is_clamped_to_bounds(spark):
    immediate = [
        after(magnitud=7),
        *(after(1, latitud=16.5 + step / 1000) for step in range(10)),
    ]
    delayed = [
        after(days=100, magnitud=7),
        *(after(step, days=129) for step in range(10)),
    ]
    fits_df = aftershocks.decay_fit(builders.events(spark, immediate + delayed))
    assert_rows_equal(fits_df, [(1, 7.0, 10, 3.0), (12, 7.0, 10, 0.1)])


def test_simultaneous_events_have_zero_recurrence_interval(spark):
    records = [
        after(days=day, latitud=latitude, magnitud=5)
        for day, latitude in [(0, 16), (0, 17), (0, 18), (30, 16)]
    ]
    intervals_df = seismicity.recurrence_intervals(
        builders.events(spark, records)
    ).drop("ultimo")
    assert_rows_equal(intervals_df, [("OAXACA", 5, 4, 10.0, 0.0, 30.0)])


def test_nearest_town_matches_brute_force_with_custom_bounding_box(spark):
    rng = random.Random(3)
    coordinates = [
        (-20.0, -179.9),
        (-20.0, 178.0),
        (-22.5, 176.0),
        (-21.5, 176.0),
        (80.0, 10.0),
    ]
    town_rows = [
        dict(zip(schemas.TOWNS, (9 - i, "X", None, *lat_lon)))
        for i, lat_lon in enumerate(coordinates)
    ]
    towns_df = builders.make_df(spark, town_rows, schemas.TOWNS)
    box = BoundingBox(latitude=(-25, -15), longitude=(170, 180))
    records = [
        after(latitud=rng.uniform(-25, -15), longitud=rng.uniform(170, 180))
        for _ in range(300)
    ]
    equidistant_record = after(latitud=-22, longitud=176)
    events_df = silver.catalog_events(
        builders.catalog(spark, [equidistant_record, *records]), Settings(box=box)
    )

    candidates, expected = towns_df.collect(), []
    for event in collect_timestamped_events(events_df):
        nearest = min(
            candidates, key=lambda town: (round(km(event, town), 8), town.id_ciudad)
        )
        expected.append((event.fila, nearest.id_ciudad, "X", km(event, nearest)))
    assert_rows_equal(towns.nearest_town(events_df, towns_df, box), expected)
    assert (
        towns.nearest_town(events_df, towns_df.limit(0), box)
        .where("distancia_km IS NULL")
        .count()
        == 301
    )
    with pytest.raises(SparkRuntimeException, match="outside"):
        towns.nearest_town(events_df, towns_df).collect()


def test_long_chain_converges_in_few_passes_across_many_partitions(
    spark, as_if_large, monkeypatch
):
    calls = []
    original_fn = components.connected_components
    monkeypatch.setattr(components, "EDGES_PER_TASK", 200)
    monkeypatch.setattr(
        components,
        "connected_components",
        lambda edges: calls.append(edges) or original_fn(edges),
    )
    result_df = components.connected_components(
        spark.range(3200).selectExpr("id AS a", "id + 1 AS b")
    )
    assert_rows_equal(result_df.groupBy("component").count(), [(0, 3201)])
    assert len(calls) == 2


def test_connected_components_of_permuted_chain_star_and_cycles(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 100)
    chain = random.Random(1).sample(range(-300, 300), 600)
    star = [(2000, leaf) for leaf in range(1000, 1400)]
    edges = [*zip(chain, chain[1:]), *star, (5000, 5000), (7000, 6000), (6000, 7000)]
    nodes = {node for edge in edges for node in edge}
    expected = [
        (node, min(component))
        for component in brute_force.connected_components(nodes, edges)
        for node in component
    ]
    edges_df = builders.make_df(
        spark, ({"a": a, "b": b} for a, b in edges), {"a": "bigint", "b": "bigint"}
    )
    assert_rows_equal(components.connected_components(edges_df), expected)
