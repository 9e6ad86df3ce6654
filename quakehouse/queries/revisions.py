"""Incremental updates to the persisted layers from notices, and the version history of revised events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.operators import gold, quality, revisions, silver
from quakehouse.operators.relational import union_all
from quakehouse.plans import audits, layers, maintenance, publishing
from quakehouse.queries.common import (
    events,
    create_lake_with_silver,
    get_persistent_lake,
    summary_only,
)
from quakehouse.queries.common_sql import (
    CATALOG_CTE,
    EVENT_KEY_SQL,
    MAGNITUDE_CLASS_SQL,
    NOTICES_CTE,
    REGIONAL_COLUMNS,
    SILVER_COLUMNS,
    gold_sql,
    gold_totals_sql,
)
from quakehouse.sources.inputs import InputReader
from quakehouse.sources.lake import Lake
from quakehouse.sources.scratch import stage

_MERGED_CTE = f"""{CATALOG_CTE}, {NOTICES_CTE},
merged AS (
    SELECT *, CASE WHEN id_aviso IS NULL THEN 'intacto'
        WHEN count(fila) OVER (PARTITION BY {EVENT_KEY_SQL}) > 0 THEN 'actualizado' ELSE 'insertado' END AS accion
    FROM (FROM silver UNION ALL BY NAME FROM notices)
    QUALIFY row_number() OVER (PARTITION BY {EVENT_KEY_SQL} ORDER BY emitido DESC NULLS LAST, id_aviso DESC) = 1
)"""


@summary_only
def reprocess_years(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = (1913, 2017, 2025)
) -> DataFrame:
    """Rebuild the given years of Silver with notices as late-arriving records, then summarise all years."""
    inputs = InputReader(spark, data_dir)
    lake = create_lake_with_silver(spark, data_dir)
    raw_df, order_columns = maintenance.union_late_records(
        inputs.catalog(), inputs.notices()
    )
    maintenance.reprocess_years(lake, raw_df, inputs.states(), years, order_columns)
    count_agg, *magnitude_aggs = gold.activity_measures()
    grouped_by_year = lake.silver.read().groupBy(
        "anio", F.col("anio").isin(*years).alias("reprocesado")
    )
    return grouped_by_year.agg(
        count_agg, F.count("magnitud").alias("con_magnitud"), *magnitude_aggs
    )


REPROCESS_YEARS_SQL = f"""WITH {CATALOG_CTE}, {NOTICES_CTE},
rebuilt AS (
    FROM (FROM silver UNION ALL BY NAME FROM notices WHERE anio IN (1913, 2017, 2025))
    QUALIFY row_number() OVER (PARTITION BY {EVENT_KEY_SQL} ORDER BY fila NULLS LAST, emitido, id_aviso) = 1
)
SELECT anio, anio IN (1913, 2017, 2025) AS reprocesado, count(*) AS total_sismos, count(magnitud) AS con_magnitud,
    avg(magnitud) AS magnitud_promedio, max(magnitud) AS magnitud_maxima
FROM rebuilt GROUP BY anio"""


def merge_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the notices into the Silver table and return every event with its merge action."""
    inputs = InputReader(spark, data_dir)
    lake = create_lake_with_silver(spark, data_dir)
    maintenance.merge_notices(lake, inputs.notices(), inputs.states())
    return (
        lake.revised_silver.read()
        .drop("emitido")
        .fillna({"accion": revisions.UNTOUCHED})
    )


MERGE_REVISIONS_SQL = (
    f"WITH {_MERGED_CTE} SELECT {SILVER_COLUMNS}, id_aviso, accion FROM merged"
)


@summary_only
def refresh_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the notices, recompute the affected years of the regional Gold table, and return the full table."""
    inputs = InputReader(spark, data_dir)
    lake = create_lake_with_silver(spark, data_dir)
    layers.build_gold(lake, ["regional"])
    affected_years = maintenance.merge_notices(lake, inputs.notices(), inputs.states())
    maintenance.refresh_gold(lake, affected_years, ["regional"])
    return (
        lake.gold["regional"]
        .read()
        .withColumn("recalculado", F.col("anio").isin(affected_years))
    )


REFRESH_REGIONAL_SQL = f"""WITH {_MERGED_CTE}
SELECT *, anio IN (SELECT anio FROM notices) AS recalculado FROM (SELECT {REGIONAL_COLUMNS} FROM merged GROUP BY ALL)"""


@summary_only
def gold_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the notices into Silver without refreshing Gold, then count missing, extra and stale rows per Gold table."""
    inputs = InputReader(spark, data_dir)
    lake = create_lake_with_silver(spark, data_dir)
    layers.build_gold(lake)
    maintenance.merge_notices(lake, inputs.notices(), inputs.states())
    return audits.audit_gold_staleness(lake)


def _staleness_sql(
    table_name: str,
    cte_name: str,
    key_columns: str,
    exact_columns: str,
    double_columns: str,
) -> str:
    def build_null_safe_equals(columns: str) -> list[str]:
        return [
            f"a.{column} IS NOT DISTINCT FROM b.{column}"
            for column in columns.split(", ")
        ]

    tolerance_checks = [
        f"coalesce(abs(a.{column} - b.{column}) <= 1e-9 * greatest(1, abs(a.{column}), abs(b.{column})), {null_fallback})"
        for column, null_fallback in zip(
            double_columns.split(", "), build_null_safe_equals(double_columns)
        )
    ]
    match_condition = " AND ".join(
        [*build_null_safe_equals(exact_columns), *tolerance_checks]
    )
    return f"""SELECT '{table_name}' AS tabla, count(*) - count(stored) AS faltantes, count(*) - count(expected) AS sobrantes,
    count(*) FILTER (stored AND expected AND NOT ({match_condition})) AS distintas,
    count(*) - faltantes - sobrantes - distintas AS iguales, iguales = count(*) AS al_dia
FROM (SELECT *, true AS stored FROM {cte_name}) a
FULL JOIN (SELECT *, true AS expected FROM fresh_{cte_name}) b ON {" AND ".join(build_null_safe_equals(key_columns))}"""


_MAGNITUDES = "magnitud_promedio, magnitud_maxima"
_COUNTS = "total_sismos, sismos_mag5_plus, sismos_mag7_plus"
GOLD_STALENESS_SQL = (
    f"WITH {_MERGED_CTE}, {gold_sql('merged', 'fresh_')} "
    + " UNION ALL ".join(
        _staleness_sql(*table_spec)
        for table_spec in (
            (
                "gold_sismicidad_regional",
                "regional",
                "estado, anio",
                _COUNTS,
                f"{_MAGNITUDES}, profundidad_promedio",
            ),
            (
                "gold_patrones_temporales",
                "temporal",
                "hora_del_dia, dia_semana, mes",
                "total_sismos",
                _MAGNITUDES,
            ),
            (
                "gold_sismos_significativos",
                "significant",
                EVENT_KEY_SQL,
                "estado, estatus",
                "magnitud, profundidad_km",
            ),
            ("gold_evolucion_historica_anual", "annual", "anio", _COUNTS, _MAGNITUDES),
            (
                "gold_evolucion_historica_mensual",
                "monthly",
                "anio, mes",
                "total_sismos",
                _MAGNITUDES,
            ),
        )
    )
)


@summary_only
def reopen_published(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return control totals for the published Gold tables after publishing, merging, and restoring in a new session."""
    inputs = InputReader(spark, data_dir)
    lake = get_persistent_lake(spark, data_dir, "revised", location)
    database = spark.catalog.currentDatabase()

    def snapshot_control_totals(session: SparkSession, phase: str) -> DataFrame:
        gold_dfs = {
            table.name: session.table(publishing.qualified_table_name(database, table))
            for table in lake.gold.values()
        }
        totals_df = union_all(
            [quality.compute_control_totals(df, name) for name, df in gold_dfs.items()]
        )
        return stage(totals_df.select(F.lit(phase).alias("fase"), "*"))

    layers.build_silver(lake, inputs.catalog(), inputs.states())
    layers.build_gold(lake)
    publishing.publish_gold(lake)
    published_totals_df = snapshot_control_totals(spark, "publicado")

    maintenance.refresh_gold(
        lake, maintenance.merge_notices(lake, inputs.notices(), inputs.states())
    )
    refreshed_totals_df = snapshot_control_totals(spark, "actualizado")

    # Sessions in the same Spark application share a catalog, so the tables must be unregistered first.
    publishing.unregister_published_tables(lake)
    reopened_lake = Lake(spark.newSession(), lake.root)
    publishing.restore_published_tables(reopened_lake)
    return union_all(
        [
            published_totals_df,
            refreshed_totals_df,
            snapshot_control_totals(reopened_lake.spark, "reabierto"),
        ]
    )


REOPEN_PUBLISHED_SQL = f"""WITH {_MERGED_CTE}, {gold_sql("merged", "fresh_")}
SELECT 'publicado' AS fase, * FROM ({gold_totals_sql()})
UNION ALL SELECT unnest(['actualizado', 'reabierto']), * FROM ({gold_totals_sql("fresh_")})"""


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each revised or newly reported event with its validity interval (SCD Type 2)."""
    valid_notices_df = silver.filter_valid(
        silver.parse_records(InputReader(spark, data_dir).notices())
    )
    return revisions.build_version_history(events(spark, data_dir), valid_notices_df)


REVISION_HISTORY_SQL = f"""WITH {CATALOG_CTE}, {NOTICES_CTE},
entries AS (
    SELECT *, row(magnitud, profundidad_km, referencia, estatus) AS reported
    FROM (FROM silver UNION ALL BY NAME FROM notices) QUALIFY count(id_aviso) OVER (PARTITION BY {EVENT_KEY_SQL}) > 0
),
changes AS (
    FROM entries
    QUALIFY reported IS DISTINCT FROM lag(reported) OVER (PARTITION BY {EVENT_KEY_SQL} ORDER BY emitido NULLS FIRST, id_aviso)
)
SELECT {EVENT_KEY_SQL}, (row_number() OVER issued)::INT AS version, id_aviso, magnitud, profundidad_km, referencia, estatus,
    emitido AS valido_desde, lead(emitido) OVER issued AS valido_hasta
FROM changes WINDOW issued AS (PARTITION BY {EVENT_KEY_SQL} ORDER BY emitido NULLS FIRST, id_aviso)"""


@summary_only
def magnitude_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the change from initial to latest magnitude and how often it crosses the alert threshold."""
    return revisions.magnitude_drift(revision_history(spark, data_dir))


MAGNITUDE_DRIFT_SQL = f"""WITH revised AS (
    SELECT first(magnitud ORDER BY version) AS magnitud, last(magnitud ORDER BY version) AS latest
    FROM ({REVISION_HISTORY_SQL}) GROUP BY {EVENT_KEY_SQL} HAVING max(version) > 1
)
SELECT {MAGNITUDE_CLASS_SQL} AS clasificacion_inicial, count(*) AS revisados, avg(latest - magnitud) AS cambio_medio,
    avg(abs(latest - magnitud)) AS cambio_absoluto_medio,
    count(*) FILTER (latest >= 5 AND coalesce(magnitud, 0) < 5) AS suben,
    count(*) FILTER (magnitud >= 5 AND coalesce(latest, 0) < 5) AS bajan
FROM revised GROUP BY 1"""
