"""Queries that diff two full catalogue snapshots and sync the stored layers to the newer one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.operators import changes, silver
from quakehouse.operators.relational import union_all
from quakehouse.plans import layers, maintenance
from quakehouse.queries.common import summary_only
from quakehouse.queries.common_sql import (
    EVENT_KEY_SQL,
    distance_between_sql,
    events_sql,
)
from quakehouse.sources.inputs import InputReader
from quakehouse.sources.lake import Lake
from quakehouse.sources.scratch import stage

_COMPARED_FIELDS = (
    "magnitud",
    "profundidad_km",
    "fecha_utc",
    "hora_utc",
    "referencia",
    "estatus",
)
_CHANGED_FIELDS_SQL = ", ".join(
    f"if(a.{name} IS DISTINCT FROM b.{name}, '{name}', NULL)"
    for name in _COMPARED_FIELDS
)
_CHANGES_CTE = f"""
older AS MATERIALIZED ({events_sql("corte_previo")}),
newer AS MATERIALIZED ({events_sql("corte_nuevo")}),
compared AS (
    SELECT {", ".join(f"coalesce(a.{name}, b.{name}) AS {name}" for name in EVENT_KEY_SQL.split(", "))},
        CASE WHEN a.fila IS NULL THEN 'agregado' WHEN b.fila IS NULL THEN 'eliminado' ELSE 'revisado' END AS cambio,
        if(cambio = 'revisado', concat_ws(',', {_CHANGED_FIELDS_SQL}), NULL) AS campos,
        {", ".join(f"a.{name} AS {name}_antes, b.{name} AS {name}_despues" for name in ("fila", *_COMPARED_FIELDS))}
    FROM older a FULL JOIN newer b ON a.fecha_local = b.fecha_local AND a.hora_local IS NOT DISTINCT FROM b.hora_local
        AND a.latitud = b.latitud AND a.longitud = b.longitud
),
changes AS (FROM compared WHERE campos IS DISTINCT FROM '')"""


def export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events inserted, deleted and updated between the older and newer exports."""
    inputs = InputReader(spark, data_dir)
    return changes.diff_snapshots(
        *(
            silver.filter_valid(silver.parse_records(raw_df))
            for raw_df in (inputs.older_export(), inputs.newer_export())
        )
    )


EXPORT_CHANGES_SQL = f"WITH {_CHANGES_CTE} FROM changes"


@summary_only
def relocated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect relocations by matching deleted events to inserted events within 30 seconds and 50 km."""
    return changes.find_relocations(stage(export_changes(spark, data_dir)))


RELOCATED_EVENTS_SQL = f"""WITH {_CHANGES_CTE},
candidates AS (
    SELECT a.fila AS fila_antes, b.fila AS fila_despues, a.magnitud AS magnitud_antes, b.magnitud AS magnitud_despues,
        b.t - a.t AS desfase_segundos, {distance_between_sql("a", "b")} AS distancia_km
    FROM older a JOIN newer b ON b.t BETWEEN a.t - 30 AND a.t + 30
    WHERE distancia_km <= 50 AND a.fila IN (SELECT fila_antes FROM changes WHERE cambio = 'eliminado')
        AND b.fila IN (SELECT fila_despues FROM changes WHERE cambio = 'agregado')
)
SELECT *, count(*) OVER (PARTITION BY fila_antes) + count(*) OVER (PARTITION BY fila_despues) > 2 AS ambiguo
FROM candidates
QUALIFY 1 = rank() OVER (
        PARTITION BY fila_antes ORDER BY abs(desfase_segundos), round(1000 * distancia_km), fila_despues)
    AND 1 = rank() OVER (
        PARTITION BY fila_despues ORDER BY abs(desfase_segundos), round(1000 * distancia_km), fila_antes)"""


@summary_only
def export_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers from the older export, sync to the newer one, and return yearly change counts and table stats."""
    inputs = InputReader(spark, data_dir)
    lake = Lake.temporary(spark)
    layers.build_silver(lake, inputs.older_export(), inputs.states())
    maintenance.refresh_outputs(lake)
    change_counts_df = maintenance.sync_export(
        lake, inputs.newer_export(), inputs.states()
    )

    tables = {
        "eventos": lake.silver,
        "estados": lake.gold["regional"],
        "meses": lake.gold["monthly"],
        "significativos": lake.gold["significant"],
    }
    row_count_dfs = [
        table.read().groupBy("anio").agg(F.count("*").alias(name))
        for name, table in tables.items()
    ]
    grouped_by_year = union_all(
        [change_counts_df, *row_count_dfs, lake.gold["annual"].read()]
    ).groupBy("anio")
    return grouped_by_year.agg(
        *(
            F.zeroifnull(F.max(name)).alias(name)
            for name in change_counts_df.drop("anio").columns
        ),
        (F.count("agregados") > 0).alias("reescrito"),
        *(F.zeroifnull(F.max(name)).alias(name) for name in tables),
        *(F.max(name).alias(name) for name in ("magnitud_promedio", "magnitud_maxima")),
    )


EXPORT_SYNC_SQL = f"""WITH {_CHANGES_CTE}
SELECT year(fecha_local)::INT AS anio, count(*) FILTER (cambio = 'agregado') AS agregados,
    count(*) FILTER (cambio = 'eliminado') AS eliminados, count(*) FILTER (cambio = 'revisado') AS revisados,
    count(cambio) > 0 AS reescrito, count(fila) AS eventos, count(DISTINCT estado) AS estados,
    count(DISTINCT mes) AS meses, count(*) FILTER (magnitud >= 5) AS significativos,
    avg(magnitud) AS magnitud_promedio, max(magnitud) AS magnitud_maxima
FROM (FROM newer UNION ALL BY NAME FROM changes) GROUP BY 1"""
