"""Tests that sketches and samples stay within their error bounds relative to exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quakehouse.operators import quality, sketches
from quakehouse.queries import geography, models
from tests import builders
from tests.comparison import assert_rows_equal, load_reference_events


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir", "empty_dir"])
def tables(request) -> tuple[str, pd.DataFrame]:
    data_dir = request.getfixturevalue(request.param)
    return data_dir, load_reference_events(data_dir)


def test_quantiles_are_within_rank_error_bound(spark, tables):
    data_dir, reference_pdf = tables
    values = reference_pdf.melt(
        ["region_sismica", "decada"], ["magnitud", "profundidad_km"]
    ).dropna()
    groups = {
        key: sorted(rows)
        for key, rows in values.groupby(["region_sismica", "decada", "variable"]).value
    }
    estimates = models.regional_quantiles(spark, data_dir).collect()
    assert sorted((*row[:3], row.n) for row in estimates) == sorted(
        (*key, len(rows)) for key, rows in groups.items()
    )
    for row in estimates:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            ranks = range(
                bisect_left(groups[row[:3]], estimate) + 1,
                bisect_right(groups[row[:3]], estimate) + 1,
            )
            assert any(
                abs(rank - quantile * row.n) <= 0.001 * row.n + 1 for rank in ranks
            )


def test_distinct_location_counts_are_within_five_percent(spark, tables):
    data_dir, reference_pdf = tables
    periods_pdf = reference_pdf.assign(total=-1)
    expected = {
        (level, period): (len(locations), locations.nunique())
        for level in ("anio", "decada", "total")
        for period, locations in periods_pdf.groupby(level).referencia
    }
    estimates = models.distinct_locations(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(expected)
    for row in estimates:
        event_count, distinct_count = expected[row[:2]]
        assert (row.eventos, row.ubicaciones) == (
            event_count,
            pytest.approx(distinct_count, rel=0.05, abs=2),
        )


def test_frequent_places_includes_all_heavy_hitters_and_excludes_rare_places(
    spark, tables
):
    data_dir, reference_pdf = tables
    counts = Counter(
        text.split(" de ", 1)[-1] for text in reference_pdf.referencia.dropna()
    )
    estimates = models.frequent_places(spark, data_dir).collect()
    heavy_hitters = {
        place for place, count in counts.items() if count >= 0.005 * counts.total()
    }
    assert {row.lugar for row in estimates} >= heavy_hitters
    for row in estimates:
        assert counts[row.lugar] >= 0.004 * row.total
        assert (row.total, row.eventos) == (
            counts.total(),
            pytest.approx(counts[row.lugar], abs=0.001 * row.total),
        )


def test_frequent_places_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 1000
    place = (
        F.when(bucket < 333, "swarm")
        .when(bucket < 338, "enough")
        .when(bucket < 341, "too rare")
    )
    location = F.coalesce(place, F.col("id").cast("string"))
    locations_df = spark.range(300_000, numPartitions=6).select(
        location.alias("referencia")
    )
    actual = {
        row.lugar: row.eventos
        for row in sketches.frequent_places(locations_df).collect()
    }
    assert actual == pytest.approx({"swarm": 99_900, "enough": 1_500}, abs=150)


def test_stratified_sample_is_complete_unbiased_and_deterministic(
    spark, tables, set_conf
):
    data_dir, reference_pdf = tables
    cells = (
        reference_pdf.groupby(
            [reference_pdf.latitud // 0.5, reference_pdf.longitud // 0.5]
        )
        .fila.apply(sorted)
        .to_dict()
    )
    sample = geography.stratified_sample(spark, data_dir).collect()
    assert len({row.fila for row in sample}) == len(sample)
    assert Counter(row[1:3] for row in sample) == {
        cell: min(len(row_ids), 20) for cell, row_ids in cells.items()
    }
    assert sum(row.peso for row in sample) == pytest.approx(len(reference_pdf))

    offsets = [
        (cells[row[1:3]].index(row.fila) + 0.5) / len(cells[row[1:3]]) - 0.5
        for row in sample
        if row.peso > 1
    ]
    assert abs(sum(offsets)) <= 1.5 * math.sqrt(len(offsets))

    set_conf("spark.sql.shuffle.partitions", 3)
    assert_rows_equal(geography.stratified_sample(spark, data_dir), sample)


def test_histogram_of_single_magnitude_has_one_bin(spark):
    events_df = builders.events(
        spark, [builders.after(0), builders.after(1), builders.after(2, magnitud=None)]
    )
    assert_rows_equal(quality.magnitude_histogram(events_df), [(1, 3.5, 3.5, 2)])


def test_histogram_handles_extreme_magnitude(spark):
    events_df = builders.events(
        spark, [builders.after(0), builders.after(1, magnitud="1e308")]
    )
    assert_rows_equal(
        quality.magnitude_histogram(events_df)
        .where("count > 0")
        .select("bin", "count"),
        [(1, 1), (40, 1)],
    )
