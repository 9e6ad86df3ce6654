"""Read the input tables in a data folder, each stored as a Parquet file or folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from quakehouse import schemas


@dataclass(frozen=True)
class InputReader:
    """Reads each input table with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table_name}.parquet"

    def _read(self, table_name: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(
            self.path(table_name)
        )

    def catalog(self) -> DataFrame:
        """Read the raw catalog, with one row per source record and all fields as unparsed strings."""
        return self._read("sismos_raw", schemas.RAW_CATALOG)

    def older_export(self) -> DataFrame:
        """Read the previous full catalog snapshot, which has the same schema as ``catalog``."""
        return self._read("corte_previo", schemas.RAW_CATALOG)

    def newer_export(self) -> DataFrame:
        """Read the newer full catalog snapshot. Its ``fila`` values are unrelated to those of the previous one."""
        return self._read("corte_nuevo", schemas.RAW_CATALOG)

    def notices(self) -> DataFrame:
        """Read the notices of new, late-arriving and revised events issued after the catalog snapshot."""
        return self._read("avisos", schemas.NOTICES)

    def states(self) -> DataFrame:
        """Read the lookup from state code to state, seismic region and geographic zone."""
        return self._read("estados", schemas.STATES)

    def towns(self) -> DataFrame:
        """Read the towns with their state codes and coordinates."""
        return self._read("ciudades", schemas.TOWNS)

    def saved_filters(self) -> DataFrame:
        """Read the saved dashboard filters: year range, magnitude range and list of regions."""
        return self._read("filtros", schemas.SAVED_FILTERS)
