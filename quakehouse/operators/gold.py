"""The five Gold tables, each computed from Silver rows.

The four summary tables have at most states x years, or hours x weekdays x months, rows regardless of the size of
Silver, so nearly all of their work happens in the map-side partial aggregation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.config import (
    DEFAULT_SETTINGS,
    MAJOR_MAGNITUDE,
    SIGNIFICANT_MAGNITUDE,
    Settings,
)
from quakehouse.functions.geo import distance_to_capital
from quakehouse.functions.magnitude import count_at_least, tsunami_probable
from quakehouse.schemas import (
    EVENT_KEY,
    GOLD_SIGNIFICANT,
    LOCATION_FIELDS,
    TEMPORAL_DIMENSIONS,
)


def activity_measures() -> list[Column]:
    """Return aggregates for event count and mean and maximum magnitude. Only the count includes null magnitudes."""
    return [
        F.count("*").alias("total_sismos"),
        F.avg("magnitud").alias("magnitud_promedio"),
        F.max("magnitud").alias("magnitud_maxima"),
    ]


def severity_counts() -> list[Column]:
    """Return aggregates that count significant and major events."""
    return [
        count_at_least(SIGNIFICANT_MAGNITUDE).alias("sismos_mag5_plus"),
        count_at_least(MAJOR_MAGNITUDE).alias("sismos_mag7_plus"),
    ]


def strongest_first() -> list[Column]:
    """Return a total order by descending magnitude. The event key breaks ties and avoids sort skew on common magnitudes."""
    return [F.desc("magnitud"), *map(F.asc_nulls_last, EVENT_KEY)]


def regional(silver: DataFrame) -> DataFrame:
    """Aggregate activity by state and year."""
    avg_depth = F.avg("profundidad_km").alias("profundidad_promedio")
    return silver.groupBy(*LOCATION_FIELDS, "anio").agg(
        *activity_measures(), avg_depth, *severity_counts()
    )


def temporal(silver: DataFrame) -> DataFrame:
    """Aggregate activity by local hour, weekday and month over all years."""
    return silver.groupBy(*TEMPORAL_DIMENSIONS).agg(*activity_measures())


def temporal_by_year(silver: DataFrame) -> DataFrame:
    """Compute per-year partial aggregates for ``temporal``, so a changed year can be refreshed without reading the rest."""
    total, _, maximum = activity_measures()
    partial_aggs = F.count("magnitud").alias("con_magnitud"), F.sum("magnitud").alias(
        "suma_magnitud"
    )
    return silver.groupBy("anio", *TEMPORAL_DIMENSIONS).agg(
        total, *partial_aggs, maximum
    )


def rollup_temporal(yearly_df: DataFrame) -> DataFrame:
    """Roll up the output of ``temporal_by_year`` into the ``temporal`` table."""
    return yearly_df.groupBy(*TEMPORAL_DIMENSIONS).agg(
        F.sum("total_sismos").alias("total_sismos"),
        F.try_divide(F.sum("suma_magnitud"), F.sum("con_magnitud")).alias(
            "magnitud_promedio"
        ),
        F.max("magnitud_maxima").alias("magnitud_maxima"),
    )


def annual(silver: DataFrame) -> DataFrame:
    """Aggregate activity by year."""
    return silver.groupBy("anio", "decada").agg(
        *activity_measures(), *severity_counts()
    )


def monthly(silver: DataFrame) -> DataFrame:
    """Aggregate activity by year and month."""
    return silver.groupBy("anio", "mes").agg(*activity_measures())


def with_hazard_columns(
    events: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add each event's distance to the origin and its tsunami flag. The distance column name is the same for any origin."""
    return events.withColumns(
        {
            "distancia_cdmx_km": distance_to_capital(
                F.col("latitud"), F.col("longitud"), settings.origin
            ),
            "tsunami_probable": tsunami_probable(
                F.col("magnitud"), F.col("region_sismica"), settings.tsunami_regions
            ),
        }
    )


def significant(silver: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return events of magnitude 5 or more, with hazard columns."""
    return with_hazard_columns(
        silver.where(F.col("magnitud") >= SIGNIFICANT_MAGNITUDE), settings
    ).select(*GOLD_SIGNIFICANT)
