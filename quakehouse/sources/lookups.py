"""Built-in lookup tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quakehouse import schemas
from quakehouse.config import MAGNITUDE_BANDS

# (seismic region, geographic zone) -> {state code: state name}. The state code is the suffix of the location text.
MEXICAN_STATES = {
    ("Norte", "Frontera Norte"): {
        "BC": "BAJA CALIFORNIA",
        "BCS": "BAJA CALIFORNIA SUR",
        "CHIH": "CHIHUAHUA",
        "COAH": "COAHUILA",
        "NL": "NUEVO LEON",
        "SON": "SONORA",
        "TAMS": "TAMAULIPAS",
    },
    ("Pacifico", "Pacifico"): {
        "COL": "COLIMA",
        "JAL": "JALISCO",
        "MICH": "MICHOACAN",
        "NAY": "NAYARIT",
        "SIN": "SINALOA",
    },
    ("Costa", "Pacifico Sur"): {"CHIS": "CHIAPAS", "GRO": "GUERRERO", "OAX": "OAXACA"},
    ("Centro", "Altiplano Central"): {
        "AGS": "AGUASCALIENTES",
        "CDMX": "CIUDAD DE MEXICO",
        "DF": "CIUDAD DE MEXICO",
        "DGO": "DURANGO",
        "GTO": "GUANAJUATO",
        "HGO": "HIDALGO",
        "MEX": "ESTADO DE MEXICO",
        "MOR": "MORELOS",
        "PUE": "PUEBLA",
        "QRO": "QUERETARO",
        "SLP": "SAN LUIS POTOSI",
        "TLAX": "TLAXCALA",
        "ZAC": "ZACATECAS",
    },
    ("Golfo", "Golfo de Mexico"): {"TAB": "TABASCO", "VER": "VERACRUZ"},
    ("Sureste", "Peninsula de Yucatan"): {
        "CAMP": "CAMPECHE",
        "QROO": "QUINTANA ROO",
        "YUC": "YUCATAN",
    },
}


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: schemas.Schema
) -> DataFrame:
    """Create a DataFrame as a local relation, so Spark knows its size and does not start Python workers for it."""
    columns = list(zip(*rows)) or [()] * len(schema)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), names=list(schema)),
        schemas.to_ddl(schema),
    )


def build_mexican_states_df(spark: SparkSession) -> DataFrame:
    """Build the default state lookup, for callers that do not provide their own."""
    rows = (
        (code, state, region, zone)
        for (region, zone), states in MEXICAN_STATES.items()
        for code, state in states.items()
    )
    return create_literal_df(spark, rows, schemas.STATES)


def build_magnitude_classes_df(spark: SparkSession) -> DataFrame:
    """Build the magnitude class dimension table."""
    return create_literal_df(spark, MAGNITUDE_BANDS, schemas.DIM_MAGNITUDE)
