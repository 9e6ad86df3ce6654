"""Storage layout of a catalog's lake layers."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from quakehouse import schemas
from quakehouse.schemas import Schema
from quakehouse.sources.scratch import new_scratch_path
from quakehouse.sources.table import Table

_ORDER_COLUMN_TYPES = schemas.RAW_CATALOG | schemas.BRONZE | schemas.NOTICES


class Lake:
    """Table definitions under one root folder, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.landing = f"{self.root}/raw"
        # Marker files: the Silver years awaiting a Gold refresh, and the names the Gold tables are published under.
        self.stale_years = f"{self.root}/stale_years.json"
        self.published_names = f"{self.root}/published_names.json"

        self.manifest = Table(
            spark, f"{self.root}/bronze/manifest", schemas.MANIFEST, file_format="json"
        )
        self.bronze = self.table("bronze/sismos_raw", schemas.BRONZE, "anio_evento")
        self.set_aside = self.table("bronze/archivos_apartados", schemas.REJECTED_FILES)
        self.loaded = self.table(
            "bronze/archivos_cargados",
            schemas.select_fields(schemas.MANIFEST, "id_archivo"),
        )

        self.silver = self.table("silver/sismos_clean", schemas.SILVER, "anio")
        # Same files as Silver, plus the columns added by the notice merge, which are null for years never merged.
        self.revised_silver = self.table(
            "silver/sismos_clean", schemas.REVISED_SILVER, "anio"
        )
        self.rejected_notices = self.quarantine(
            schemas.NOTICE_ORDER_COLUMNS, "avisos_rechazados"
        )

        self.gold = {
            "regional": self.table(
                "gold/gold_sismicidad_regional", schemas.GOLD_REGIONAL
            ),
            "temporal": self.table(
                "gold/gold_patrones_temporales", schemas.GOLD_TEMPORAL
            ),
            "significant": self.table(
                "gold/gold_sismos_significativos", schemas.GOLD_SIGNIFICANT
            ),
            "annual": self.table(
                "gold/gold_evolucion_historica_anual", schemas.GOLD_ANNUAL
            ),
            "monthly": self.table(
                "gold/gold_evolucion_historica_mensual", schemas.GOLD_MONTHLY
            ),
        }
        self.temporal_by_year = self.table(
            "gold/patrones_por_anio", schemas.TEMPORAL_BY_YEAR
        )
        self.dictionary = self.table("diccionario", schemas.DATA_DICTIONARY)

        self.facts = self.table("star/fact_sismos", schemas.FACTS)
        self.locations = self.table("star/dim_ubicacion", schemas.DIM_LOCATION)
        self.times = self.table("star/dim_tiempo", schemas.DIM_TIME)
        self.classes = self.table(
            "star/dim_clasificacion_magnitud", schemas.DIM_MAGNITUDE
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in shared scratch storage."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def table(self, relative_path: str, schema: Schema, *partition_by: str) -> Table:
        """Define a Parquet table under the lake root."""
        return Table(self.spark, f"{self.root}/{relative_path}", schema, partition_by)

    def label(self, table: Table) -> str:
        """Return the table's display name for reports."""
        return "bronze" if table is self.bronze else table.name

    def quarantine(
        self,
        order_columns: Sequence[str] = schemas.EXPORT_ORDER_COLUMNS,
        name: str = "sismos_rechazados",
    ) -> Table:
        """Define a quarantine table whose leading columns give each rejected record's position in the source."""
        return self.table(
            f"silver/{name}",
            schemas.select_fields(_ORDER_COLUMN_TYPES, *order_columns)
            | schemas.QUARANTINE,
        )
