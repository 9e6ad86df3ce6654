"""Run each streaming job until it has processed all available notices in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from quakehouse.queries.common_sql import (
    ACTIVITY_AGGREGATES,
    EVENT_KEY_SQL,
    NOTICES_CTE,
    SILVER_COLUMNS,
    distance_between_sql,
    timestamp_sql,
)
from quakehouse.sources.inputs import InputReader
from quakehouse.sources.lake import Lake
from quakehouse.streaming.job import StreamJob, read_notice_stream
from quakehouse.streaming.layers import FirstReports
from quakehouse.streaming.monitors import DailyActivity, FeedHealth, SignificantAlerts
from quakehouse.streaming.shocks import AftershockMonitor, SwarmSessions

_SHOCKS_CTE = f"""{NOTICES_CTE},
shocks AS (SELECT t, latitud, longitud, max(magnitud) AS magnitud FROM notices WHERE t IS NOT NULL GROUP BY ALL)"""


def _run_stream_job(
    job_cls: type[StreamJob], spark: SparkSession, data_dir: str, *, with_states: bool
) -> DataFrame:
    inputs = InputReader(spark, data_dir)
    states_df = inputs.states() if with_states else None
    return job_cls(Lake.temporary(spark), states_df).catch_up(
        read_notice_stream(spark, inputs.path("avisos"))
    )


def first_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Silver table containing the first valid notice for each event."""
    return _run_stream_job(FirstReports, spark, data_dir, with_states=True)


FIRST_REPORTS_SQL = f"""WITH {NOTICES_CTE}
SELECT {SILVER_COLUMNS}, id_aviso FROM notices
QUALIFY row_number() OVER (PARTITION BY {EVENT_KEY_SQL} ORDER BY emitido, id_aviso) = 1"""


def significant_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per notice of magnitude 5 or more, with the distance to Mexico City and a tsunami flag."""
    return _run_stream_job(SignificantAlerts, spark, data_dir, with_states=True)


SIGNIFICANT_ALERTS_SQL = f"""WITH {NOTICES_CTE}
SELECT id_aviso, emitido, fecha_local, hora_local, magnitud, clasificacion_magnitud, latitud, longitud, profundidad_km,
    estado, region_sismica, distancia_cdmx_km, tsunami_probable
FROM notices WHERE magnitud >= 5"""


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily totals per region using the latest revision of each event."""
    return _run_stream_job(DailyActivity, spark, data_dir, with_states=True)


DAILY_ACTIVITY_SQL = f"""WITH {NOTICES_CTE}
SELECT fecha_local, region_sismica, {ACTIVITY_AGGREGATES}, count(*) FILTER (magnitud >= 5) AS sismos_mag5_plus
FROM (FROM notices QUALIFY row_number() OVER (PARTITION BY {EVENT_KEY_SQL} ORDER BY emitido DESC, id_aviso DESC) = 1)
GROUP BY ALL"""


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly feed metrics: row count and the number of distinct, rejected, undated and late notices."""
    return _run_stream_job(FeedHealth, spark, data_dir, with_states=False)


FEED_HEALTH_SQL = f"""WITH {NOTICES_CTE}
SELECT date_trunc('hour', emitido) AS hora_emision, count(*) AS filas, count(DISTINCT id_aviso) AS avisos,
    count(DISTINCT id_aviso) FILTER (NOT inside) AS rechazados,
    count(DISTINCT id_aviso) FILTER (inside AND NOT is_valid) AS sin_fecha,
    count(DISTINCT id_aviso) FILTER (is_valid AND emitido > {timestamp_sql("(t + 86400)")}) AS tardios
FROM delivered GROUP BY ALL"""


def swarm_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect swarms: sessions of at least three shocks in a quarter-degree grid cell with no gap over six hours."""
    return _run_stream_job(SwarmSessions, spark, data_dir, with_states=False)


SWARM_SESSIONS_SQL = f"""WITH {_SHOCKS_CTE},
placed AS (SELECT *, floor(latitud / 0.25)::BIGINT AS cell_y, floor(longitud / 0.25)::BIGINT AS cell_x FROM shocks),
paused AS (SELECT *, t - lag(t) OVER (PARTITION BY cell_y, cell_x ORDER BY t) > 6 * 3600 AS opens FROM placed),
bursts AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY cell_y, cell_x ORDER BY t) AS burst FROM paused)
SELECT cell_y, cell_x, {timestamp_sql("min(t)")} AS inicio, {timestamp_sql("max(t)")} AS fin, count(*) AS eventos,
    max(magnitud) AS mag_max
FROM bursts GROUP BY cell_y, cell_x, burst HAVING count(*) >= 3"""


def aftershock_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each notice of magnitude 6 or more, count the shocks within 100 km in the 24 hours after the event."""
    return _run_stream_job(AftershockMonitor, spark, data_dir, with_states=False)


AFTERSHOCK_WATCH_SQL = f"""WITH {_SHOCKS_CTE},
strong AS (FROM notices WHERE magnitud >= 6 AND t IS NOT NULL),
followers AS (
    SELECT id_aviso, count(*) AS replicas, max(shocks.magnitud) AS mag_max
    FROM strong JOIN shocks ON shocks.t > strong.t AND shocks.t <= strong.t + 86400
    WHERE {distance_between_sql("strong", "shocks")} <= 100 GROUP BY id_aviso
)
SELECT id_aviso, {timestamp_sql("t")} AS instante, magnitud, coalesce(replicas, 0) AS replicas, mag_max
FROM strong LEFT JOIN followers USING (id_aviso)"""
