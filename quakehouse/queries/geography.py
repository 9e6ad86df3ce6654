"""Queries for map layers and spatial joins between events and towns."""

from pyspark.sql import DataFrame, SparkSession

from quakehouse.operators import dashboard, maps, towns
from quakehouse.queries.common import events, load_significant_events, summary_only
from quakehouse.queries.common_sql import (
    CATALOG_CTE,
    FILTERED_CTE,
    STRONGEST_FIRST_ORDER,
    distance_between_sql,
)
from quakehouse.queries.dashboard import DEFAULT_YEARS, load_filtered_events
from quakehouse.sources.inputs import InputReader

_VALID_COORDINATES_PREDICATE = "abs(town.latitud) <= 90 AND abs(town.longitud) <= 180"


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marker layer: the 3,000 strongest events matching the default filter, with tier and radius."""
    return maps.markers(load_filtered_events(spark, data_dir))


MAP_MARKERS_SQL = f"""WITH {FILTERED_CTE}
SELECT *, 1 + (magnitud >= 6)::INT + (magnitud >= 7)::INT AS tier, greatest(3, (magnitud - 4) * 3) AS radius
FROM shown ORDER BY {STRONGEST_FIRST_ORDER} LIMIT 3000"""


def heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the epicentre and magnitude of each event matching the default filter."""
    return maps.heatmap_points(
        dashboard.filter_significant(
            load_significant_events(spark, data_dir, DEFAULT_YEARS)
        )
    )


HEAT_POINTS_SQL = f"WITH {FILTERED_CTE} SELECT latitud, longitud, magnitud FROM shown"


def density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heatmap layer: event count and magnitude sum per half-degree grid cell."""
    return maps.density_grid(heat_points(spark, data_dir))


DENSITY_GRID_SQL = f"""WITH {FILTERED_CTE}
SELECT floor(latitud / 0.5)::BIGINT AS cell_y, floor(longitud / 0.5)::BIGINT AS cell_x, count(*) AS eventos,
    sum(magnitud) AS weight
FROM shown GROUP BY ALL"""


def epicentre_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cluster layer: event count, centroid and maximum magnitude per grid cell at zoom levels 5 to 12."""
    return maps.marker_clusters(heat_points(spark, data_dir))


EPICENTRE_CLUSTERS_SQL = f"""WITH {FILTERED_CTE}
SELECT zoom::INT AS zoom, floor(latitud / (360 / pow(2, zoom)))::BIGINT AS cell_y,
    floor(longitud / (360 / pow(2, zoom)))::BIGINT AS cell_x,
    count(*) AS eventos, avg(latitud) AS latitud, avg(longitud) AS longitud, max(magnitud) AS mag_max
FROM (SELECT *, unnest(range(5, 13)) AS zoom FROM shown) GROUP BY 1, 2, 3"""


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to 20 events per half-degree grid cell, with sampling weights.

    Stratifying by cell keeps earthquake swarms from crowding out low-activity areas.
    """
    return maps.stratified_sample(events(spark, data_dir))


def nearest_town(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest town to each epicentre."""
    return towns.nearest_town(
        events(spark, data_dir), InputReader(spark, data_dir).towns()
    )


NEAREST_TOWN_SQL = f"""WITH {CATALOG_CTE},
distances AS NOT MATERIALIZED (
    SELECT fila, id_ciudad, {distance_between_sql("silver", "town")} AS km FROM silver JOIN ciudades town ON {_VALID_COORDINATES_PREDICATE}
),
winners AS (
    SELECT fila, min(id_ciudad) AS id_ciudad, arg_min(km, id_ciudad) AS distancia_km
    FROM distances JOIN (SELECT fila, min(km) AS least_km FROM distances GROUP BY fila) USING (fila)
    WHERE km <= least_km + 1e-9 GROUP BY fila
)
SELECT fila, id_ciudad, nombre, distancia_km
FROM silver LEFT JOIN winners USING (fila) LEFT JOIN ciudades USING (id_ciudad)"""


@summary_only
def town_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the events within 100 km of each town."""
    return towns.exposure(events(spark, data_dir), InputReader(spark, data_dir).towns())


TOWN_EXPOSURE_SQL = f"""WITH {CATALOG_CTE},
near AS (
    SELECT id_ciudad, fila, magnitud, fecha_local
    FROM ciudades town JOIN silver ON silver.latitud BETWEEN town.latitud - 1 AND town.latitud + 1
    WHERE {_VALID_COORDINATES_PREDICATE} AND {distance_between_sql("silver", "town")} <= 100
)
SELECT id_ciudad, nombre, count(fila) AS eventos, count(*) FILTER (magnitud >= 5) AS mag5,
    count(*) FILTER (magnitud >= 7) AS mag7, max(magnitud) AS mag_max,
    max(fecha_local) FILTER (magnitud >= 5) AS ultimo_significativo
FROM ciudades LEFT JOIN near USING (id_ciudad) GROUP BY ALL"""


def misplaced_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose computed and reported distances to the town in their location text differ by over 10 km."""
    return towns.misplaced_events(
        events(spark, data_dir), InputReader(spark, data_dir).towns()
    )


MISPLACED_EVENTS_SQL = rf"""WITH {CATALOG_CTE},
named AS (
    FROM (SELECT DISTINCT nombre || ', ' || codigo AS lugar, latitud, longitud FROM ciudades town WHERE {_VALID_COORDINATES_PREDICATE})
    QUALIFY count(*) OVER (PARTITION BY lugar) = 1
)
SELECT fila, silver.latitud, silver.longitud, lugar,
    TRY_CAST(regexp_extract(referencia, '^(\d{{1,5}}) km al ', 1) AS INT) AS declarada_km,
    {distance_between_sql("silver", "named")} AS calculada_km
FROM silver JOIN named ON lugar = regexp_extract(referencia, '(?s) de (.*)', 1)
WHERE abs(calculada_km - declarada_km) > 10"""
