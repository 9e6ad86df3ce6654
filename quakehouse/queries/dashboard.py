"""Queries for dashboard KPIs and charts, using the default filter or each saved filter."""

from pyspark.sql import DataFrame, SparkSession

from quakehouse.operators import dashboard, gold, saved_filters
from quakehouse.operators.reports import RECENT_YEARS
from quakehouse.plans import layers, publishing
from quakehouse.queries.common import (
    events,
    create_lake_with_silver,
    load_events_with_state,
    regional,
    significant,
    load_significant_events,
    summary_only,
)
from quakehouse.queries.common_sql import (
    CATALOG_CTE,
    FILTERED_CTE,
    STRONGEST_FIRST_ORDER,
)
from quakehouse.sources.inputs import InputReader

DEFAULT_YEARS = dashboard.DEFAULT_FILTERS.years

_FILTER_PREDICATE = (
    "anio BETWEEN anio_min AND anio_max AND list_contains(regiones, region_sismica)"
)


def region_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region filter options: regions with a significant event in any year."""
    return dashboard.region_options(significant(spark, data_dir))


REGION_OPTIONS_SQL = (
    f"WITH {CATALOG_CTE} SELECT DISTINCT region_sismica FROM significant ORDER BY 1"
)


@summary_only
def headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default year range and the five KPIs, read from the stored layers."""
    lake = create_lake_with_silver(spark, data_dir)
    layers.build_gold(lake, ["regional", "significant"])
    return publishing.headline(lake)


HEADLINE_SQL = f"""WITH {FILTERED_CTE}
SELECT (SELECT min(greatest(anio, 2000)) FROM silver) AS anio_desde, (SELECT max(anio) FROM silver) AS anio_hasta,
    (SELECT coalesce(sum(total_sismos), 0)::BIGINT FROM shown_regional) AS total_filtrado,
    count(*) AS mag5_filtrado, count(*) FILTER (magnitud >= 7) AS mag7_filtrado,
    coalesce(max(magnitud), 0) AS mag_max_filtrado, count(DISTINCT estado) AS estados_activos
FROM shown"""


def headline_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each saved filter."""
    return saved_filters.kpis_by_filter(
        load_events_with_state(spark, data_dir),
        InputReader(spark, data_dir).saved_filters(),
    )


HEADLINE_BY_FILTER_SQL = f"""WITH {CATALOG_CTE},
selected AS (
    SELECT id_filtro, fila, estado, magnitud, magnitud >= 5 AND magnitud BETWEEN mag_min AND mag_max AS shown
    FROM filtros LEFT JOIN silver ON {_FILTER_PREDICATE}
)
SELECT id_filtro, count(fila) AS total_filtrado, count(*) FILTER (shown) AS mag5_filtrado,
    count(*) FILTER (shown AND magnitud >= 7) AS mag7_filtrado,
    coalesce(max(magnitud) FILTER (shown), 0) AS mag_max_filtrado,
    count(DISTINCT estado) FILTER (shown) AS estados_activos
FROM selected GROUP BY id_filtro"""


def significant_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the significant events matching each saved filter."""
    return saved_filters.significant_by_filter(
        significant(spark, data_dir), InputReader(spark, data_dir).saved_filters()
    )


SIGNIFICANT_BY_FILTER_SQL = f"""WITH {CATALOG_CTE}
SELECT id_filtro, significant.* FROM filtros JOIN significant ON {_FILTER_PREDICATE} AND magnitud BETWEEN mag_min AND mag_max"""


def regional_by_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity by state and year for each saved filter."""
    return saved_filters.regional_by_filter(
        regional(spark, data_dir), InputReader(spark, data_dir).saved_filters()
    )


REGIONAL_BY_FILTER_SQL = f"WITH {CATALOG_CTE} SELECT id_filtro, regional.* FROM filtros JOIN regional ON {_FILTER_PREDICATE}"


def recent_top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 states by event count since 2016 for each saved filter."""
    recent_df = regional(spark, data_dir, RECENT_YEARS)
    return saved_filters.recent_top_states(
        recent_df, InputReader(spark, data_dir).saved_filters()
    )


RECENT_TOP_STATES_SQL = f"""WITH {CATALOG_CTE}
SELECT id_filtro, (row_number() OVER (PARTITION BY id_filtro ORDER BY count(*) DESC, estado))::INT AS posicion,
    estado, count(*) AS total, max(magnitud) AS mag_max, count(*) FILTER (magnitud >= 5) AS mag5
FROM filtros JOIN silver ON {_FILTER_PREDICATE} WHERE anio >= 2016 GROUP BY id_filtro, estado QUALIFY posicion <= 10"""


def annual_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total and significant event counts for each year in the default range."""
    return dashboard.annual_series(gold.annual(events(spark, data_dir, DEFAULT_YEARS)))


ANNUAL_SERIES_SQL = f"""WITH {CATALOG_CTE}
SELECT anio, total_sismos, sismos_mag5_plus FROM annual WHERE anio >= 2000 ORDER BY 1"""


def temporal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input for the time charts: calendar columns and magnitude of events in the default year range."""
    return dashboard.filter_temporal(events(spark, data_dir, DEFAULT_YEARS))


TEMPORAL_EVENTS_SQL = f"""WITH {CATALOG_CTE}
SELECT anio, mes, hora_del_dia, estacion, magnitud, dia_semana FROM silver WHERE anio >= 2000"""


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count and mean magnitude per local hour."""
    return dashboard.hourly_profile(temporal_events(spark, data_dir))


HOURLY_PROFILE_SQL = f"""WITH {CATALOG_CTE}
SELECT hora_del_dia, count(*) AS total, avg(magnitud) AS mag
FROM silver WHERE anio >= 2000 AND hora_del_dia >= 0 GROUP BY ALL ORDER BY 1"""


def season_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of events per season."""
    return dashboard.season_share(temporal_events(spark, data_dir))


SEASON_SHARE_SQL = f"""WITH {CATALOG_CTE}
SELECT estacion, count(*) AS total, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM silver WHERE anio >= 2000 GROUP BY estacion ORDER BY 1"""


def hour_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot event counts by hour and month, counting only events with a non-null magnitude."""
    return dashboard.hour_month_pivot(temporal_events(spark, data_dir))


_MONTH_COUNTS = ", ".join(
    f'count(magnitud) FILTER (mes = {month}) AS "{label}"'
    for month, label in enumerate(
        "Ene Feb Mar Abr May Jun Jul Ago Sep Oct Nov Dic".split(), start=1
    )
)
HOUR_MONTH_PIVOT_SQL = f"""WITH {CATALOG_CTE}
SELECT hora_del_dia, {_MONTH_COUNTS} FROM silver WHERE anio >= 2000 AND hora_del_dia >= 0 GROUP BY ALL ORDER BY 1"""


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, significant and major event counts per region."""
    return dashboard.region_totals(dashboard.filter_regional(regional(spark, data_dir)))


REGION_TOTALS_SQL = f"""WITH {FILTERED_CTE}
SELECT region_sismica, sum(total_sismos)::BIGINT AS total, sum(sismos_mag5_plus)::BIGINT AS mag5,
    sum(sismos_mag7_plus)::BIGINT AS mag7
FROM shown_regional GROUP BY ALL"""


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 states by event count."""
    return dashboard.top_states(dashboard.filter_regional(regional(spark, data_dir)))


TOP_STATES_SQL = f"""WITH {FILTERED_CTE},
busiest AS (
    SELECT estado, sum(total_sismos)::BIGINT AS total, max(magnitud_maxima) AS mag_max,
        avg(magnitud_promedio) AS mag_prom
    FROM shown_regional GROUP BY ALL ORDER BY total DESC, estado LIMIT 15
)
SELECT * FROM busiest ORDER BY total, estado DESC"""


def load_filtered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the significant events matching the default filter."""
    return dashboard.filter_significant(significant(spark, data_dir, DEFAULT_YEARS))


def region_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean magnitude and maximum magnitude of the filtered significant events per region."""
    return dashboard.region_risk(load_filtered_events(spark, data_dir))


REGION_RISK_SQL = f"""WITH {FILTERED_CTE}
SELECT region_sismica, count(*) AS eventos, avg(magnitud) AS mag_prom, max(magnitud) AS mag_max
FROM shown GROUP BY ALL ORDER BY 2 DESC, 1"""


def strongest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 filtered events by magnitude."""
    return dashboard.strongest(load_filtered_events(spark, data_dir))


STRONGEST_SQL = f"""WITH {FILTERED_CTE}
SELECT fecha_local, magnitud, clasificacion_magnitud, estado, region_sismica, profundidad_km, distancia_cdmx_km,
    tsunami_probable
FROM shown ORDER BY {STRONGEST_FIRST_ORDER} LIMIT 25"""


def magnitude_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a magnitude histogram of the filtered events, with a bin width of 0.5."""
    return dashboard.magnitude_bins(
        dashboard.filter_significant(
            load_significant_events(spark, data_dir, DEFAULT_YEARS)
        )
    )


MAGNITUDE_BINS_SQL = f"""WITH {FILTERED_CTE},
bins (bin, above, up_to) AS (
    VALUES ('(4.999, 5.5]', 0, 5.5), ('(5.5, 6.0]', 5.5, 6), ('(6.0, 6.5]', 6, 6.5), ('(6.5, 7.0]', 6.5, 7),
        ('(7.0, 7.5]', 7, 7.5), ('(7.5, 8.0]', 7.5, 8), ('(8.0, 8.5]', 8, 8.5)
)
SELECT bin, count(magnitud) AS count FROM bins LEFT JOIN shown ON magnitud > above AND magnitud <= up_to
GROUP BY bin ORDER BY 1"""


def magnitude_depth_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return magnitude vs. depth scatter plot points for the filtered events."""
    return dashboard.magnitude_depth_points(load_filtered_events(spark, data_dir))


MAGNITUDE_DEPTH_POINTS_SQL = f"""WITH {FILTERED_CTE}
SELECT profundidad_km, magnitud, region_sismica, fecha_local, estado, distancia_cdmx_km FROM shown"""
