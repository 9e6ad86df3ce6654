"""Test that the star schema neither drops nor duplicates events, and that its constraint checks detect violations."""

import pytest
from pyspark.sql import functions as F

from quakehouse.config import MAGNITUDE_BANDS
from quakehouse.operators import star
from quakehouse.plans.warehouse import write_star_schema
from quakehouse.queries import star as queries
from quakehouse.queries.common import load_events_with_state
from quakehouse.queries.common_sql import CATALOG_CTE
from quakehouse.sources.scratch import stage
from tests import builders
from tests.comparison import assert_rows_equal, connect_duckdb

EVENT_COLUMNS_SQL = """fecha_local, hora_local, fecha_utc, hora_utc, magnitud, latitud, longitud, profundidad_km, estatus,
    referencia, estado, hora_del_dia"""


def is_one_to_one(pairs) -> bool:
    pairs = set(pairs)
    return (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({value for _, value in pairs})
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_joining_facts_to_dimensions_reconstructs_every_event(
    spark, request, tables, any_size
):
    data_dir = request.getfixturevalue(tables)
    denormalized_df = queries.load(spark, data_dir)
    expected = (
        connect_duckdb(data_dir)
        .sql(f"WITH {CATALOG_CTE} SELECT {EVENT_COLUMNS_SQL} FROM silver")
        .fetchall()
    )
    assert_rows_equal(
        denormalized_df.drop(
            "id_sismo", "id_ubicacion", "id_tiempo", "id_clasificacion"
        ),
        expected,
    )

    facts = denormalized_df.collect()
    assert len({fact.id_sismo for fact in facts}) == len(facts)
    assert is_one_to_one(
        (fact.id_ubicacion, fact.referencia_original) for fact in facts
    )
    assert is_one_to_one(
        (fact.id_tiempo, (fact.fecha_local, fact.hora_del_dia)) for fact in facts
    )
    for fact in facts:
        band_ids = (
            []
            if fact.magnitud is None
            else [b.id for b in MAGNITUDE_BANDS if b.lower <= fact.magnitud < b.upper]
        )
        assert [fact.id_clasificacion] == (band_ids or [None])


def test_location_dimension_has_one_row_per_distinct_reference(spark, odd_dir):
    expected_sql = f"WITH {CATALOG_CTE} SELECT DISTINCT referencia, estado, region_sismica, zona_geografica FROM silver"
    assert_rows_equal(
        queries.location_dimension(spark, odd_dir).drop("id_ubicacion"),
        connect_duckdb(odd_dir).sql(expected_sql).fetchall(),
    )


def test_location_keys_stay_unique_when_hashes_collide(spark, odd_dir):
    events_df = stage(load_events_with_state(spark, odd_dir))
    locations_df = stage(star.build_location_dimension(events_df, hashes=7))
    joined_df = star.build_fact_table(events_df, locations_df, hashes=7).join(
        locations_df, "id_ubicacion"
    )
    assert_rows_equal(
        joined_df.select("id_sismo", "referencia_original"),
        events_df.select("fila", "referencia").collect(),
    )


def test_constraint_violations_are_counted(spark, lake):
    write_star_schema(
        lake, builders.events(spark, builders.make_clustered_records(1, 20))
    )
    valid_star = write_star_schema(
        lake, builders.events(spark, [builders.after(days=day) for day in range(3)])
    )
    corrupted_star = star.StarSchema(
        facts=valid_star.facts.withColumn("id_sismo", F.nullif("id_sismo", F.lit(1))),
        locations=valid_star.locations.union(valid_star.locations),
        times=valid_star.times.where(F.col("dia") == 1).withColumn(
            "estacion", F.lit("ñ" * 11)
        ),
        classes=valid_star.classes.withColumn("categoria", F.lit("ñ" * 20)),
    )
    expected = [
        ("pk_fact_sismos", 1),
        ("pk_dim_ubicacion", 2),
        ("fk_id_tiempo", 2),
        ("width_estacion", 1),
    ]
    assert_rows_equal(star.violations(corrupted_star).where("violations > 0"), expected)
