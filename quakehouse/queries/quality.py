"""Data-quality reports on the exports, the raw catalogue and Silver."""

from pyspark.sql import DataFrame, SparkSession

from quakehouse.operators import quality, silver
from quakehouse.plans import layers
from quakehouse.queries.common import (
    events,
    create_lake_with_landed_files,
    load_events_with_state,
    summary_only,
    load_typed_catalog,
)
from quakehouse.queries.common_sql import (
    CATALOG_CTE,
    EXPORTED_CATALOG_CTE,
    EXPORTS_CTE,
    EVENT_KEY_SQL,
    date_sql,
    number_sql,
    time_sql,
)
from quakehouse.sources.inputs import InputReader


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Silver's row count, magnitude and state completeness, and year range."""
    return quality.silver_profile(load_events_with_state(spark, data_dir))


SILVER_PROFILE_SQL = f"""WITH {CATALOG_CTE}
SELECT count(*) AS total, count(magnitud) AS con_magnitud, 100 * con_magnitud / nullif(total, 0) AS pct_magnitud,
    count(*) FILTER (estado <> 'DESCONOCIDO') AS estados_ok, 100 * estados_ok / nullif(total, 0) AS pct_estados,
    min(anio) AS anio_min, max(anio) AS anio_max
FROM silver"""


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness percentage of magnitude, state, coordinates and date in Silver."""
    return quality.field_completeness(load_events_with_state(spark, data_dir))


FIELD_COMPLETENESS_SQL = f"""WITH {CATALOG_CTE}
SELECT 'Magnitud' AS campo, 100 * avg((magnitud IS NOT NULL)::INT) AS cobertura_pct FROM silver
UNION ALL SELECT 'Estado', 100 * avg((estado <> 'DESCONOCIDO')::INT) FROM silver
UNION ALL SELECT 'Coordenadas', 100 * avg((latitud + longitud IS NOT NULL)::INT) FROM silver
UNION ALL SELECT 'Fecha', 100 * avg((fecha_local IS NOT NULL)::INT) FROM silver"""


def magnitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of magnitudes with 40 equal-width bins."""
    return quality.magnitude_histogram(events(spark, data_dir))


MAGNITUDE_HISTOGRAM_SQL = f"""WITH {CATALOG_CTE},
binned AS (
    SELECT min(magnitud) OVER () AS a, max(magnitud) OVER () AS b, magnitud,
        if(a = b, 1, least(40, floor(40 * (magnitud - a) / (b - a)) + 1))::INT AS bin
    FROM silver WHERE magnitud IS NOT NULL
),
bins AS (SELECT a, b, unnest(range(1, if(a = b, 2, 41)))::INT AS bin FROM (SELECT DISTINCT a, b FROM binned))
SELECT bin, round(a + (bin - 1) * (b - a) / 40, 9) AS lo, round(a + bin * (b - a) / 40, 9) AS hi,
    count(magnitud) AS count
FROM bins LEFT JOIN binned USING (a, b, bin) GROUP BY ALL ORDER BY 1"""


def row_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each year's raw row count by outcome: rejected, duplicate, undated or loaded into Silver."""
    return quality.reconcile_row_counts(load_typed_catalog(spark, data_dir))


ROW_BALANCE_SQL = f"""WITH {CATALOG_CTE},
fates AS (
    SELECT coalesce(anio, -1) AS anio_evento,
        CASE WHEN NOT inside THEN 'rejected'
            WHEN row_number() OVER (PARTITION BY inside, {EVENT_KEY_SQL} ORDER BY fila) > 1 THEN 'duplicate'
            WHEN fecha_local IS NULL THEN 'undated' ELSE 'kept' END AS fate
    FROM records
)
SELECT anio_evento, count(*) AS bronze, count(*) FILTER (fate = 'rejected') AS rechazados,
    count(*) FILTER (fate = 'duplicate') AS duplicados, count(*) FILTER (fate = 'undated') AS sin_fecha,
    count(*) FILTER (fate = 'kept') AS silver
FROM fates GROUP BY ALL"""


@summary_only
def manifest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and actual record counts per export, flagging malformed and duplicate files."""
    lake = create_lake_with_landed_files(spark, data_dir)
    landed_exports = layers.read_landed_exports(lake)
    return quality.reconcile_manifest(
        lake.manifest.read(), landed_exports.accepted_splits, landed_exports.body()
    )


MANIFEST_RECONCILIATION_SQL = f"""WITH {EXPORTS_CTE},
files AS (
    SELECT id_archivo,
        (SELECT count(*) FROM lines WHERE lines.id_archivo = texts.id_archivo) - 5 AS registros_esperados,
        id_archivo IN (FROM accepted) AS cabecera_ok,
        nullif(min(id_archivo) OVER (PARTITION BY bytes), id_archivo) AS copia_de
    FROM texts
)
SELECT id_archivo, registros_esperados, cabecera_ok, count(*) FILTER (NOT blank) AS cargados,
    count(*) FILTER (NOT blank AND len(fields) < 10) AS cortos, count(*) FILTER (len(fields) > 10) AS largos,
    count(*) FILTER (blank) AS en_blanco, copia_de
FROM files LEFT JOIN body USING (id_archivo) GROUP BY ALL"""


@summary_only
def export_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports into Bronze and count the Silver events first reported by each export."""
    lake = create_lake_with_landed_files(spark, data_dir)
    layers.build_bronze(lake)
    return quality.summarize_export_contributions(
        silver.parse_records(silver.bronze_to_raw_records(lake.bronze.read()))
    )


EXPORT_CONTRIBUTIONS_SQL = f"""WITH {EXPORTED_CATALOG_CTE}
SELECT id_archivo, count(*) AS registros, count(*) FILTER (NOT inside) AS rechazados,
    count(*) FILTER (inside AND NOT is_valid) AS sin_fecha, count(*) FILTER (is_valid) AS validos,
    min(fecha_local) FILTER (is_valid) AS desde, max(fecha_local) FILTER (is_valid) AS hasta,
    (SELECT count(*) FROM silver WHERE silver.id_archivo = records.id_archivo) AS aportados
FROM records GROUP BY id_archivo"""


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw field: nulls, distinct values and values that lenient parsing silently converts to null."""
    return quality.profile_raw_fields(InputReader(spark, data_dir).catalog())


_FIELD_PARSE_SQL = {
    **{field: date_sql(field) for field in ("fecha", "fecha_utc")},
    **{field: time_sql(field) for field in ("hora", "hora_utc")},
    **{
        field: number_sql(field)
        for field in ("magnitud", "latitud", "longitud", "profundidad")
    },
    **{field: field for field in ("referencia_de_localizacion", "estatus")},
}
RAW_FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{field}' AS campo, count(*) - count({field}) AS nulos, count(DISTINCT {field}) AS distintos,
        max(length({field}))::INT AS largo_max, count({field}) - count({parse_expr}) AS ilegibles,
        (SELECT {field} FROM sismos_raw WHERE {field} IS NOT NULL AND {parse_expr} IS NULL
            GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS ilegible_comun
    FROM sismos_raw"""
    for field, parse_expr in _FIELD_PARSE_SQL.items()
)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicated events, flagging those whose dropped records conflict with the retained one."""
    return quality.find_duplicate_conflicts(load_typed_catalog(spark, data_dir))


DUPLICATE_CONFLICTS_SQL = f"""WITH {CATALOG_CTE}
SELECT kept.fecha_local, kept.hora_local, kept.latitud, kept.longitud, count(*) AS copias, kept.fila, kept.magnitud,
    min(other.magnitud) AS mag_min, max(other.magnitud) AS mag_max,
    bool_or(other.magnitud IS DISTINCT FROM kept.magnitud OR other.profundidad_km <> kept.profundidad_km)
        AS en_conflicto,
    bool_or(coalesce(other.magnitud, 0) >= 5 AND coalesce(kept.magnitud, 0) < 5) AS significativo_perdido
FROM silver kept JOIN records other ON other.is_valid AND other.hora_local IS NOT DISTINCT FROM kept.hora_local
    AND other.fecha_local = kept.fecha_local AND other.latitud = kept.latitud AND other.longitud = kept.longitud
GROUP BY ALL HAVING count(*) > 1"""


def respelled_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicates that deduplication misses because their times are formatted differently."""
    return quality.respelled_duplicates(events(spark, data_dir))


RESPELLED_DUPLICATES_SQL = f"""WITH {CATALOG_CTE}
SELECT fecha_local, local_seconds::INT AS segundo_del_dia, latitud, longitud, count(*) AS copias, min(fila) AS fila,
    min(magnitud) AS mag_min, max(magnitud) AS mag_max
FROM silver WHERE local_seconds IS NOT NULL GROUP BY ALL HAVING count(*) > 1"""


def unknown_state_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location suffixes that have no match in the state lookup table."""
    return quality.unknown_state_suffixes(load_events_with_state(spark, data_dir))


UNKNOWN_STATE_SUFFIXES_SQL = f"""WITH {CATALOG_CTE}
SELECT sufijo, count(*) AS eventos, count(*) FILTER (magnitud >= 5) AS significativos,
    first(referencia ORDER BY fila) AS ejemplo
FROM silver WHERE estado = 'DESCONOCIDO' GROUP BY sufijo"""


def utc_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly distribution of offsets between local and UTC event times."""
    return quality.utc_offsets(events(spark, data_dir))


UTC_OFFSETS_SQL = f"""WITH {CATALOG_CTE}
SELECT anio, t - (fecha_local - DATE '1970-01-01') * 86400 - local_seconds AS desfase_segundos, count(*) AS eventos,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY anio) AS pct
FROM silver GROUP BY 1, 2"""
