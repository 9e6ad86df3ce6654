"""The ten business reports, and the job that publishes the first six from the persisted Gold tables."""

from pyspark.sql import DataFrame, SparkSession

from quakehouse.operators import gold, reports
from quakehouse.plans import layers, publishing
from quakehouse.queries.common import (
    events,
    create_lake_with_silver,
    regional,
    significant,
)
from quakehouse.queries.common_sql import (
    CATALOG_CTE,
    STRONGEST_FIRST_ORDER,
    rounded_mean_sql,
)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten states with the most earthquakes since 2016."""
    return reports.top_states(regional(spark, data_dir, reports.RECENT_YEARS))


TOP_STATES_SQL = f"""WITH {CATALOG_CTE}
SELECT estado, sum(total_sismos)::BIGINT AS total_sismos, {rounded_mean_sql("magnitud_promedio")} AS mag_prom,
    max(magnitud_maxima) AS mag_max, sum(sismos_mag5_plus)::BIGINT AS eventos_mag5_plus
FROM regional WHERE anio >= 2016 GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 10"""


def by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earthquake count and mean magnitude per local hour of the day."""
    return reports.by_hour(gold.temporal(events(spark, data_dir)))


_TEMPORAL_MEASURES = f"sum(total_sismos)::BIGINT AS total, {rounded_mean_sql('magnitud_promedio')} AS mag_prom"
BY_HOUR_SQL = f"WITH {CATALOG_CTE} SELECT hora_del_dia, {_TEMPORAL_MEASURES} FROM temporal GROUP BY ALL ORDER BY 1"


def by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earthquake count and mean magnitude per season."""
    return reports.by_season(gold.temporal(events(spark, data_dir)))


BY_SEASON_SQL = f"WITH {CATALOG_CTE} SELECT estacion, {_TEMPORAL_MEASURES} FROM temporal GROUP BY ALL ORDER BY 2 DESC, 1"


def region_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank seismic regions by their number of significant events."""
    return reports.region_risk(significant(spark, data_dir))


REGION_RISK_SQL = f"""WITH {CATALOG_CTE}
SELECT region_sismica, count(*) AS eventos_significativos, {rounded_mean_sql("magnitud")} AS mag_prom,
    max(magnitud) AS mag_max
FROM significant GROUP BY ALL ORDER BY 2 DESC, 1"""


def strongest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten strongest earthquakes on record."""
    return reports.strongest(significant(spark, data_dir))


STRONGEST_SQL = f"""WITH {CATALOG_CTE}
SELECT fecha_local, magnitud, estado, region_sismica, profundidad_km, distancia_cdmx_km
FROM significant ORDER BY {STRONGEST_FIRST_ORDER} LIMIT 10"""


def by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly activity by decade."""
    return reports.by_decade(gold.annual(events(spark, data_dir)))


BY_DECADE_SQL = f"""WITH {CATALOG_CTE}
SELECT decada, count(*) AS total, count(*) FILTER (magnitud >= 5) AS mag5_plus,
    count(*) FILTER (magnitud >= 7) AS mag7_plus, max(magnitud) AS mag_max
FROM silver GROUP BY ALL ORDER BY 1"""


def depth_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted average of state-year mean depths and the earthquake count per geographic zone."""
    return reports.depth_by_zone(regional(spark, data_dir))


DEPTH_BY_ZONE_SQL = f"""WITH {CATALOG_CTE}
SELECT zona_geografica, {rounded_mean_sql("profundidad_promedio")} AS prof_prom_km, sum(total_sismos)::BIGINT AS total
FROM regional GROUP BY ALL ORDER BY 3 DESC, 1"""


def by_year_and_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count significant events per year and region for a heat map."""
    return reports.by_year_and_region(significant(spark, data_dir))


BY_YEAR_AND_REGION_SQL = f"""WITH {CATALOG_CTE}
SELECT anio, region_sismica, count(*) AS eventos FROM significant GROUP BY ALL ORDER BY 1 DESC, 3 DESC, 2"""


def tsunami_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events flagged as probable tsunami sources, in descending order of magnitude."""
    return reports.tsunami_events(significant(spark, data_dir))


TSUNAMI_EVENTS_SQL = f"""WITH {CATALOG_CTE}
SELECT fecha_local, magnitud, estado, profundidad_km, latitud, longitud
FROM silver WHERE tsunami_probable ORDER BY {STRONGEST_FIRST_ORDER}"""


def known_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the significant events on three well-known dates as a sanity check of the catalogue."""
    year_ranges = {
        (known_date.year, known_date.year) for known_date in reports.KNOWN_DATES
    }
    return reports.known_events(significant(spark, data_dir, *year_ranges))


KNOWN_EVENTS_SQL = f"""WITH {CATALOG_CTE}
SELECT fecha_local, magnitud, estado, region_sismica FROM significant
WHERE fecha_local IN ('1985-09-19', '2017-09-07', '2017-09-19') ORDER BY fecha_local, {STRONGEST_FIRST_ORDER}"""


def business_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and Gold, publish the six standard reports from them, and return a summary of each report row."""
    lake = create_lake_with_silver(spark, data_dir)
    silver_df = lake.silver.read()
    layers.build_gold(lake, publishing.REPORT_SOURCE_TABLES, silver_df)
    publishing.publish_reports(lake, silver_df)
    return publishing.build_report_summary(lake)


BUSINESS_REPORT_RUN_SQL = f"""WITH {CATALOG_CTE},
digest (informe, posicion, clave, valor) AS (
    SELECT 'q01_top_states', row_number() OVER (ORDER BY count(*) DESC, estado) AS place, estado, count(*)
    FROM silver WHERE anio >= 2016 GROUP BY estado QUALIFY place <= 10
    UNION ALL SELECT 'q02_by_hour', row_number() OVER (ORDER BY hora_del_dia), hora_del_dia::VARCHAR, count(*)
    FROM silver GROUP BY hora_del_dia
    UNION ALL SELECT 'q03_by_season', row_number() OVER (ORDER BY count(*) DESC, estacion), estacion, count(*)
    FROM silver GROUP BY estacion
    UNION ALL SELECT 'q04_region_risk', row_number() OVER (ORDER BY count(*) DESC, region_sismica), region_sismica,
        count(*)
    FROM significant GROUP BY region_sismica
    UNION ALL SELECT 'q05_strongest', row_number() OVER (ORDER BY {STRONGEST_FIRST_ORDER}) AS place, fecha_local::VARCHAR,
        magnitud
    FROM significant QUALIFY place <= 10
    UNION ALL SELECT 'q06_by_decade', row_number() OVER (ORDER BY decada), decada::VARCHAR, count(*)
    FROM silver GROUP BY decada
)
SELECT informe, posicion::INT AS posicion, clave, valor::DOUBLE AS valor FROM digest ORDER BY 1, 2"""
