"""Load, query and validate the star schema."""

from pyspark.sql import DataFrame, SparkSession

from quakehouse.config import MAGNITUDE_BANDS
from quakehouse.operators import star
from quakehouse.plans.warehouse import write_star_schema
from quakehouse.queries.common import (
    events,
    load_events_with_state,
    summary_only,
    load_full_events,
)
from quakehouse.queries.common_sql import CATALOG_CTE
from quakehouse.sources.lake import Lake
from quakehouse.sources.scratch import stage


def _build_star_schema(spark: SparkSession, data_dir: str) -> star.StarSchema:
    return write_star_schema(
        Lake.temporary(spark),
        stage(load_full_events(spark, data_dir).select(*star.EVENT_COLUMNS)),
    )


def load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table and its three dimensions, and return the facts joined to their dimension attributes."""
    return star.denormalize_facts(_build_star_schema(spark, data_dir))


def location_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the location dimension, with one row and surrogate key per distinct location string."""
    return star.build_location_dimension(load_events_with_state(spark, data_dir))


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension, with one row and surrogate key per local date and hour that has an event."""
    return star.build_time_dimension(events(spark, data_dir))


TIME_DIMENSION_SQL = f"""WITH {CATALOG_CTE}
SELECT DISTINCT ((fecha_local - DATE '0001-01-01') * 25 + hora_del_dia + 1)::INT AS id_tiempo, fecha_local AS fecha,
    anio::SMALLINT AS anio, mes::TINYINT AS mes, dia::TINYINT AS dia, hora_del_dia::TINYINT AS hora_del_dia,
    dia_semana, estacion, decada::SMALLINT AS decada
FROM silver"""


def band_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the persisted star schema for the event count, state count and year range of each magnitude band."""
    return star.band_totals(_build_star_schema(spark, data_dir))


BAND_TOTALS_SQL = f"""WITH {CATALOG_CTE},
bands (id_clasificacion, categoria, rango_min, rango_max, descripcion) AS (
    VALUES {", ".join(str(tuple(band)) for band in MAGNITUDE_BANDS)}
)
SELECT id_clasificacion, categoria, rango_min::DOUBLE AS rango_min, rango_max::DOUBLE AS rango_max, descripcion,
    count(fila) AS eventos, count(DISTINCT estado) AS estados, min(anio) AS anio_min, max(anio) AS anio_max
FROM bands LEFT JOIN silver ON clasificacion_magnitud = categoria GROUP BY ALL ORDER BY 1"""


@summary_only
def integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each primary key, foreign key and string length constraint in the persisted star schema."""
    return star.violations(_build_star_schema(spark, data_dir))


INTEGRITY_SQL = f"""WITH {CATALOG_CTE},
places AS (SELECT DISTINCT referencia, estado, region_sismica, zona_geografica FROM silver)
SELECT unnest(['pk_fact_sismos', 'pk_dim_ubicacion', 'pk_dim_tiempo', 'pk_dim_clasificacion_magnitud',
    'fk_id_ubicacion', 'fk_id_tiempo', 'fk_id_clasificacion',
    'width_dia_semana', 'width_estacion', 'width_categoria', 'width_descripcion']) AS check_name,
    0::BIGINT AS violations
UNION ALL SELECT 'width_referencia_original', count(*) FILTER (length(referencia) > 200) FROM places
UNION ALL SELECT 'width_estado', count(*) FILTER (length(estado) > 50) FROM places
UNION ALL SELECT 'width_region_sismica', count(*) FILTER (length(region_sismica) > 50) FROM places
UNION ALL SELECT 'width_zona_geografica', count(*) FILTER (length(zona_geografica) > 50) FROM places
UNION ALL SELECT 'width_hora_local', count(*) FILTER (length(hora_local) > 8) FROM silver
UNION ALL SELECT 'width_hora_utc', count(*) FILTER (length(hora_utc) > 8) FROM silver
UNION ALL SELECT 'width_estatus', count(*) FILTER (length(estatus) > 20) FROM silver"""
