"""Queries that build and publish the layers: manifest, Bronze, Silver, quarantine and Gold."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from quakehouse.plans import audits, layers, publishing
from quakehouse.plans.catalog_run import CatalogRun, control_totals
from quakehouse.queries.common import (
    create_lake_with_landed_files,
    create_lake_with_silver,
    get_persistent_lake,
    summary_only,
    load_typed_catalog,
)
from quakehouse.queries.common_sql import (
    CATALOG_CTE,
    EXPORTED_CATALOG_CTE,
    SILVER_COLUMNS,
    STRONGEST_FIRST_ORDER,
    gold_totals_sql,
)
from quakehouse.schemas import CATALOG_ORDER_COLUMNS, EVENT_KEY
from quakehouse.sources.inputs import InputReader
from quakehouse.sources.lake import Lake
from quakehouse.sources.lookups import create_literal_df
from quakehouse.sources.scratch import scratch_scope


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the export files unchanged and return the stored manifest of checksums and expected record counts."""
    return create_lake_with_landed_files(spark, data_dir).manifest.read()


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed exports into Bronze as strings with source line numbers, and return the stored rows."""
    lake = create_lake_with_landed_files(spark, data_dir)
    layers.build_bronze(lake)
    return lake.bronze.read()


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parsed records before filtering and deduplication, with a flag for the bounding box check."""
    non_key_columns = (
        "fecha_utc",
        "hora_utc",
        "magnitud",
        "profundidad_km",
        "referencia",
        "estatus",
    )
    return load_typed_catalog(spark, data_dir).select(
        "fila", *EVENT_KEY, *non_key_columns, "en_rango"
    )


TYPED_RECORDS_SQL = f"""WITH {CATALOG_CTE}
SELECT fila, fecha_local, hora_local, latitud, longitud, fecha_utc, hora_utc, magnitud, profundidad_km, referencia,
    estatus, inside AS en_rango
FROM records"""


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver and quarantine tables from the raw catalogue, and return the stored Silver events."""
    inputs = InputReader(spark, data_dir)
    lake = Lake.temporary(spark)
    layers.build_silver(lake, inputs.catalog(), inputs.states())
    return lake.silver.read()


SILVER_CLEAN_SQL = f"WITH {CATALOG_CTE} SELECT {SILVER_COLUMNS} FROM silver"


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records with missing or out-of-range coordinates or depth for auditing, and return them."""
    lake = Lake.temporary(spark)
    layers.build_quarantine(lake, load_typed_catalog(spark, data_dir))
    return lake.quarantine(CATALOG_ORDER_COLUMNS).read()


SILVER_QUARANTINE_SQL = f"""WITH {CATALOG_CTE}
SELECT fila, fecha_texto AS Fecha, hora_local AS Hora, latitud, longitud, profundidad_km, referencia
FROM records WHERE NOT inside"""


def _build_gold_only(lake: Lake, data_dir: str, table_names: tuple[str, ...]) -> None:
    """Build Gold tables from a temporary Silver table that is deleted afterwards."""
    with scratch_scope(lake.spark):
        layers.build_gold(
            lake,
            table_names,
            create_lake_with_silver(lake.spark, data_dir).silver.read(),
        )


def _build_and_read_gold(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    lake = Lake.temporary(spark)
    _build_gold_only(lake, data_dir, (table_name,))
    return layers.read_gold_sorted(lake, table_name)


def gold_regional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold table of activity per state and year from the Silver table."""
    return _build_and_read_gold(spark, data_dir, "regional")


GOLD_REGIONAL_SQL = f"WITH {CATALOG_CTE} SELECT * FROM regional ORDER BY total_sismos DESC, estado, anio"


def gold_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold table of activity per hour, weekday and month from the Silver table."""
    return _build_and_read_gold(spark, data_dir, "temporal")


GOLD_TEMPORAL_SQL = (
    f"WITH {CATALOG_CTE} SELECT * FROM temporal ORDER BY hora_del_dia, dia_semana, mes"
)


def gold_significant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold table of events of magnitude 5 or more from the Silver table."""
    return _build_and_read_gold(spark, data_dir, "significant")


GOLD_SIGNIFICANT_SQL = (
    f"WITH {CATALOG_CTE} SELECT * FROM significant ORDER BY {STRONGEST_FIRST_ORDER}"
)


def gold_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold table of activity per year from the Silver table."""
    return _build_and_read_gold(spark, data_dir, "annual")


GOLD_ANNUAL_SQL = f"WITH {CATALOG_CTE} SELECT * FROM annual ORDER BY anio"


def gold_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Gold table of activity per year and month from the Silver table."""
    return _build_and_read_gold(spark, data_dir, "monthly")


GOLD_MONTHLY_SQL = f"WITH {CATALOG_CTE} SELECT * FROM monthly ORDER BY anio, mes"


@summary_only
def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and Gold, and return the row counts reported by the jobs: read, dropped (by reason) and written."""
    inputs = InputReader(spark, data_dir)
    lake = Lake.temporary(spark)
    counts = asdict(layers.build_silver(lake, inputs.catalog(), inputs.states()))
    counts |= {
        lake.gold[name].name: row_count
        for name, row_count in layers.build_gold(lake).items()
    }
    return create_literal_df(
        spark, counts.items(), {"stage": "string", "rows": "bigint"}
    )


LAYER_COUNTS_SQL = f"""WITH {CATALOG_CTE},
keys AS (SELECT fecha_local, hora_local, latitud, longitud, count(*) AS copies FROM records WHERE inside GROUP BY ALL)
SELECT 'read' AS stage, count(*) AS "rows" FROM records
UNION ALL SELECT 'rejected', count(*) FROM records WHERE NOT inside
UNION ALL SELECT 'undated', count(*) FROM keys WHERE fecha_local IS NULL
UNION ALL SELECT 'duplicates', coalesce(sum(copies - 1), 0)::BIGINT FROM keys
UNION ALL SELECT 'kept', count(*) FROM silver
UNION ALL SELECT 'gold_sismicidad_regional', count(*) FROM regional
UNION ALL SELECT 'gold_patrones_temporales', count(*) FROM temporal
UNION ALL SELECT 'gold_sismos_significativos', count(*) FROM significant
UNION ALL SELECT 'gold_evolucion_historica_anual', count(*) FROM annual
UNION ALL SELECT 'gold_evolucion_historica_mensual', count(*) FROM monthly"""


@summary_only
def catalog_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from CSV exports to reports, and return control totals for the stored tables."""
    inputs = InputReader(spark, data_dir)
    lake = Lake.temporary(spark)
    CatalogRun(lake, inputs.path("archivos"), inputs.states()).run()
    return control_totals(lake)


CATALOG_FULL_RUN_SQL = f"""WITH {EXPORTED_CATALOG_CTE}
SELECT 'manifest' AS tabla, count(*) AS filas, count(*) AS eventos, NULL::DOUBLE AS suma_magnitud FROM texts
UNION ALL SELECT 'bronze', count(*), count(*), NULL FROM records
UNION ALL SELECT 'sismos_rechazados', count(*), count(*), NULL FROM records WHERE NOT inside
UNION ALL SELECT 'sismos_clean', count(*), count(*), sum(magnitud) FROM silver
UNION ALL {gold_totals_sql()}"""


@summary_only
def column_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and return a data dictionary (type, description, unit, nulls) for Bronze, Silver and Gold."""
    inputs = InputReader(spark, data_dir)
    lake = Lake.temporary(spark)
    CatalogRun(lake, inputs.path("archivos"), inputs.states()).run()
    return audits.build_data_dictionary(lake)


@summary_only
def publish_gold(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the five Gold tables to a persistent location, publish them by name and return their row counts."""
    lake = get_persistent_lake(spark, data_dir, "gold", location)
    _build_gold_only(lake, data_dir, tuple(lake.gold))
    return publishing.publish_gold(lake)


PUBLISH_GOLD_SQL = f"""WITH {CATALOG_CTE}
SELECT 'gold_sismicidad_regional' AS tabla, true AS publicada, count(*) AS filas FROM regional
UNION ALL SELECT 'gold_patrones_temporales', true, count(*) FROM temporal
UNION ALL SELECT 'gold_sismos_significativos', true, count(*) FROM significant
UNION ALL SELECT 'gold_evolucion_historica_anual', true, count(*) FROM annual
UNION ALL SELECT 'gold_evolucion_historica_mensual', true, count(*) FROM monthly"""
