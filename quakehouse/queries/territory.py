"""Build the layers and alerts for a user-defined territory from a single Settings object."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.config import BoundingBox, Settings
from quakehouse.operators.relational import union_all
from quakehouse.plans import layers
from quakehouse.queries.common import summary_only
from quakehouse.queries.common_sql import (
    CATALOG_CTE,
    EVENT_KEY_SQL,
    NOTICES_CTE,
    distance_sql,
)
from quakehouse.schemas import EVENT_KEY
from quakehouse.sources.inputs import InputReader
from quakehouse.sources.lake import Lake
from quakehouse.streaming.job import read_notice_stream
from quakehouse.streaming.monitors import SignificantAlerts

# Shallow earthquakes in mainland Mexico, with distances measured from Oaxaca.
MAINLAND_SETTINGS = Settings(
    box=BoundingBox(
        latitude=(15.0, 30.0), longitude=(-112.0, -92.0), depth_km=(0.0, 100.0)
    ),
    origin=(17.0, -96.5),
    tsunami_regions=("Pacifico", "Golfo"),
)


@summary_only
def territory_run(
    spark: SparkSession, data_dir: str, settings: Settings = MAINLAND_SETTINGS
) -> DataFrame:
    """Build Silver and Gold and run the alert job for a territory, then return its significant events and alerts."""
    inputs = InputReader(spark, data_dir)
    lake = Lake.temporary(spark)
    layers.build_silver(lake, inputs.catalog(), inputs.states(), settings=settings)
    layers.build_gold(lake, settings=settings)
    alerts_df = SignificantAlerts(lake, inputs.states(), settings).catch_up(
        read_notice_stream(spark, inputs.path("avisos"))
    )
    source_dfs = {"catalogo": lake.gold["significant"].read(), "aviso": alerts_df}
    return union_all(
        [df.withColumn("fuente", F.lit(source)) for source, df in source_dfs.items()]
    ).select(
        "fuente",
        "id_aviso",
        *EVENT_KEY,
        "magnitud",
        "profundidad_km",
        "estado",
        "region_sismica",
        F.col("distancia_cdmx_km").alias("distancia_origen_km"),
        "tsunami_probable",
    )


_MAINLAND_PREDICATE = "is_valid AND latitud BETWEEN 15 AND 30 AND longitud BETWEEN -112 AND -92 AND profundidad_km <= 100"
TERRITORY_RUN_SQL = f"""WITH {CATALOG_CTE}, {NOTICES_CTE}
SELECT if(id_aviso IS NULL, 'catalogo', 'aviso') AS fuente, id_aviso, {EVENT_KEY_SQL}, magnitud, profundidad_km, estado,
    region_sismica, round({distance_sql("latitud", "longitud", "17.0", "-96.5")}, 2) AS distancia_origen_km,
    magnitud >= 7 AND region_sismica IN ('Pacifico', 'Golfo') AS tsunami_probable
FROM (
    (FROM records WHERE {_MAINLAND_PREDICATE} QUALIFY row_number() OVER (PARTITION BY {EVENT_KEY_SQL} ORDER BY fila) = 1)
    UNION ALL BY NAME FROM notices WHERE {_MAINLAND_PREDICATE}
)
WHERE magnitud >= 5"""
