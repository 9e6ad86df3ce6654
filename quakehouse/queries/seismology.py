"""Seismicity, aftershock and sequence statistics."""

from pyspark.sql import DataFrame, SparkSession

from quakehouse.operators import aftershocks, seismicity, sequences, silver
from quakehouse.queries.common import (
    events,
    load_events_with_state,
    load_significant_events,
    summary_only,
)
from quakehouse.queries.common_sql import (
    CATALOG_CTE,
    distance_between_sql,
    timestamp_sql,
)
from quakehouse.sources.inputs import InputReader


def frequency_magnitude_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the magnitude of completeness and Gutenberg-Richter parameters per region and decade."""
    return seismicity.frequency_magnitude_fit(load_events_with_state(spark, data_dir))


FREQUENCY_MAGNITUDE_FIT_SQL = f"""WITH {CATALOG_CTE},
steps AS (
    SELECT region_sismica, decada, floor(magnitud::VARCHAR::DECIMAL(30, 20) * 10)::INT / 10 AS step
    FROM silver WHERE magnitud >= 0 AND magnitud < 10
),
modes AS (
    SELECT region_sismica, decada, first(step ORDER BY n DESC, step) AS mc
    FROM (SELECT *, count(*) AS n FROM steps GROUP BY ALL) GROUP BY ALL
)
SELECT region_sismica, decada, count(*) AS eventos, mc, count(*) FILTER (step >= mc) AS completos,
    if(completos >= 50, log10(exp(1)) / (avg(step) FILTER (step >= mc) - mc + 0.05), NULL) AS valor_b,
    log10(completos) + valor_b * mc AS valor_a
FROM steps JOIN modes USING (region_sismica, decada) GROUP BY region_sismica, decada, mc"""


def energy_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual and cumulative seismic energy released per region."""
    return seismicity.energy_release(load_events_with_state(spark, data_dir))


ENERGY_RELEASE_SQL = f"""WITH {CATALOG_CTE}
SELECT region_sismica, anio, count(*) AS eventos, sum(joules) AS energia_j,
    sum(sum(joules)) OVER (PARTITION BY region_sismica ORDER BY anio) AS acumulada_j,
    100 * max(joules) / sum(joules) AS pct_mayor
FROM (SELECT *, pow(10, 1.5 * magnitud + 4.8) AS joules FROM silver WHERE magnitud >= 0 AND magnitud < 10)
GROUP BY region_sismica, anio"""


def recurrence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recurrence interval statistics per state for earthquakes of at least magnitude 5, 6 and 7."""
    states_df = InputReader(spark, data_dir).states()
    return seismicity.recurrence_intervals(
        silver.with_state_columns(load_significant_events(spark, data_dir), states_df)
    )


RECURRENCE_INTERVALS_SQL = f"""WITH {CATALOG_CTE},
waits AS (
    SELECT estado, umbral, t, (t - lag(t) OVER (PARTITION BY estado, umbral ORDER BY t)) / 86400 AS days_waited
    FROM (SELECT *, unnest([5, 6, 7]) AS umbral FROM silver) WHERE t IS NOT NULL AND magnitud >= umbral
)
SELECT estado, umbral, count(*) AS eventos, {timestamp_sql("max(t)")} AS ultimo, avg(days_waited) AS media_dias,
    median(days_waited) AS mediana_dias, max(days_waited) AS max_dias
FROM waits GROUP BY ALL"""


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a state had at least five events and at least five times its trailing 90-day average."""
    return seismicity.activity_spikes(load_events_with_state(spark, data_dir))


ACTIVITY_SPIKES_SQL = f"""WITH {CATALOG_CTE},
busy AS (
    SELECT estado, fecha_local, count(*) AS eventos, max(magnitud) AS mag_max
    FROM silver GROUP BY ALL HAVING count(*) >= 5
),
compared AS (
    SELECT busy.*, count(fila) AS previos
    FROM busy LEFT JOIN silver ON silver.estado = busy.estado
        AND silver.fecha_local BETWEEN busy.fecha_local - 90 AND busy.fecha_local - 1
    GROUP BY ALL
)
SELECT estado, fecha_local, eventos, previos, 90 * eventos / nullif(previos, 0) AS razon, mag_max
FROM compared WHERE 90 * eventos >= 5 * previos"""


@summary_only
def aftershock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the aftershocks within 1, 7 and 30 days of each major earthquake."""
    return aftershocks.aftershock_counts(events(spark, data_dir))


AFTERSHOCK_COUNTS_SQL = f"""WITH {CATALOG_CTE},
major AS (FROM silver WHERE t IS NOT NULL AND magnitud >= 7 AND magnitud < 10),
followers AS (
    SELECT major.fila, silver.t - major.t AS delay, silver.magnitud AS follower
    FROM major JOIN silver ON silver.t > major.t AND silver.t <= major.t + 30 * 86400
    WHERE coalesce(silver.magnitud < major.magnitud, true) AND {distance_between_sql("major", "silver")} <= 100
)
SELECT fila, fecha_local, magnitud, count(*) FILTER (delay <= 86400) AS replicas_1d,
    count(*) FILTER (delay <= 7 * 86400) AS replicas_7d, count(delay) AS replicas_30d, max(follower) AS mag_max_replica
FROM major LEFT JOIN followers USING (fila) GROUP BY ALL"""


@summary_only
def aftershock_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the decay of the aftershock rate after each major earthquake."""
    return aftershocks.decay_fit(events(spark, data_dir))


@summary_only
def decluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event as independent or as an aftershock of a stronger event."""
    return aftershocks.decluster(events(spark, data_dir))


DECLUSTER_SQL = f"""WITH {CATALOG_CTE},
covers AS (
    SELECT *, pow(10, 0.1238 * magnitud + 0.983) AS km,
        t + floor(86400 * pow(10, if(magnitud < 6.5, 0.5409 * magnitud - 0.547, 0.032 * magnitud + 2.7389)))::BIGINT
            AS ends
    FROM silver WHERE magnitud >= 5 AND magnitud < 10
),
covered AS (
    SELECT silver.fila, first(covers.fila ORDER BY covers.magnitud DESC, covers.t, covers.fila) AS fila_principal
    FROM covers JOIN silver ON silver.t > covers.t AND silver.t <= covers.ends
    WHERE coalesce(silver.magnitud < covers.magnitud, true) AND {distance_between_sql("covers", "silver")} <= km
    GROUP BY silver.fila
)
SELECT fila, magnitud, fila_principal IS NOT NULL AS dependiente, fila_principal
FROM silver LEFT JOIN covered USING (fila) WHERE t IS NOT NULL"""


def independent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by earthquake count, excluding aftershocks."""
    return aftershocks.independent_activity(load_events_with_state(spark, data_dir))


INDEPENDENT_ACTIVITY_SQL = f"""WITH {CATALOG_CTE}
SELECT estado, count(*) AS eventos, count(*) FILTER (NOT dependiente) AS independientes,
    count(*) FILTER (magnitud >= 5) AS mag5, count(*) FILTER (magnitud >= 5 AND NOT dependiente) AS mag5_independientes
FROM silver JOIN (SELECT fila, dependiente FROM ({DECLUSTER_SQL})) USING (fila) GROUP BY estado ORDER BY 3 DESC, 1"""


@summary_only
def seismic_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each event to a sequence by transitively linking events within 20 km and 24 hours of each other."""
    return sequences.sequences(events(spark, data_dir))


@summary_only
def source_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify source zones as connected components of high-density grid cells, regardless of state borders."""
    return seismicity.source_zones(events(spark, data_dir))


SOURCE_ZONES_SQL = f"""WITH RECURSIVE {CATALOG_CTE},
dense AS MATERIALIZED (
    SELECT floor(latitud / 0.125)::BIGINT AS cell_y, floor(longitud / 0.125)::BIGINT AS cell_x, count(*) AS eventos
    FROM silver GROUP BY ALL HAVING 2000 * count(*) >= (SELECT count(*) FROM silver)
),
reached AS (
    SELECT cell_y, cell_x, cell_y AS y, cell_x AS x FROM dense
    UNION
    SELECT reached.cell_y, reached.cell_x, dense.cell_y, dense.cell_x
    FROM reached JOIN dense ON abs(dense.cell_y - y) <= 1 AND abs(dense.cell_x - x) <= 1
),
zones AS (SELECT cell_y, cell_x, min(y) AS zona_y, first(x ORDER BY y, x) AS zona_x FROM reached GROUP BY ALL)
SELECT cell_y, cell_x, eventos, zona_y, zona_x, count(*) OVER same_zone AS zona_celdas,
    (sum(eventos) OVER same_zone)::BIGINT AS zona_eventos
FROM dense JOIN zones USING (cell_y, cell_x) WINDOW same_zone AS (PARTITION BY zona_y, zona_x)"""
