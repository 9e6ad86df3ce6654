"""The ten business reports, each computed from a single Gold table.

Averages over Gold summary rows are unweighted: the result is a mean of yearly or hourly means, not a mean over
events.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.operators.gold import strongest_first

# First year included in rankings of recent activity.
RECENT_SINCE = 2016
RECENT_YEARS = (RECENT_SINCE, date.max.year)

STRONGEST_COLUMNS = (
    "fecha_local",
    "magnitud",
    "estado",
    "region_sismica",
    "profundidad_km",
    "distancia_cdmx_km",
)

# Local dates of three well-known earthquakes that any complete catalogue of Mexico should contain.
KNOWN_DATES = (date(1985, 9, 19), date(2017, 9, 7), date(2017, 9, 19))


def rounded_mean(column: str) -> Column:
    """Return the mean to two decimals. Rounding to eight first stops summation order from affecting ties."""
    return F.round(F.round(F.avg(column), 8), 2)


def top_states(
    regional: DataFrame, since: int = RECENT_SINCE, top: int = 10
) -> DataFrame:
    """Return the states with the most earthquakes from the year ``since`` onwards."""
    return (
        regional.where(F.col("anio") >= since)
        .groupBy("estado")
        .agg(
            F.sum("total_sismos").alias("total_sismos"),
            rounded_mean("magnitud_promedio").alias("mag_prom"),
            F.max("magnitud_maxima").alias("mag_max"),
            F.sum("sismos_mag5_plus").alias("eventos_mag5_plus"),
        )
        .orderBy(F.desc("total_sismos"), "estado")
        .limit(top)
    )


def _aggregate_activity_by(temporal: DataFrame, group_column: str) -> DataFrame:
    return temporal.groupBy(group_column).agg(
        F.sum("total_sismos").alias("total"),
        rounded_mean("magnitud_promedio").alias("mag_prom"),
    )


def by_hour(temporal: DataFrame) -> DataFrame:
    """Aggregate activity by local hour. Events with an unparseable time are grouped under hour -1."""
    return _aggregate_activity_by(temporal, "hora_del_dia").orderBy("hora_del_dia")


def by_season(temporal: DataFrame) -> DataFrame:
    """Aggregate activity by season, ordered by descending event count."""
    return _aggregate_activity_by(temporal, "estacion").orderBy(
        F.desc("total"), "estacion"
    )


def region_risk(significant: DataFrame) -> DataFrame:
    """Rank seismic regions by their number of significant events."""
    return (
        significant.groupBy("region_sismica")
        .agg(
            F.count("*").alias("eventos_significativos"),
            rounded_mean("magnitud").alias("mag_prom"),
            F.max("magnitud").alias("mag_max"),
        )
        .orderBy(F.desc("eventos_significativos"), "region_sismica")
    )


def strongest(significant: DataFrame, top: int = 10) -> DataFrame:
    """Return the strongest events on record."""
    return significant.orderBy(*strongest_first()).limit(top).select(*STRONGEST_COLUMNS)


def by_decade(annual: DataFrame) -> DataFrame:
    """Roll up yearly activity to decades."""
    return (
        annual.groupBy("decada")
        .agg(
            F.sum("total_sismos").alias("total"),
            F.sum("sismos_mag5_plus").alias("mag5_plus"),
            F.sum("sismos_mag7_plus").alias("mag7_plus"),
            F.max("magnitud_maxima").alias("mag_max"),
        )
        .orderBy("decada")
    )


def depth_by_zone(regional: DataFrame) -> DataFrame:
    """Return the average depth and event count per geographic zone."""
    return (
        regional.groupBy("zona_geografica")
        .agg(
            rounded_mean("profundidad_promedio").alias("prof_prom_km"),
            F.sum("total_sismos").alias("total"),
        )
        .orderBy(F.desc("total"), "zona_geografica")
    )


def by_year_and_region(significant: DataFrame) -> DataFrame:
    """Count significant events per year and region, latest year first."""
    return (
        significant.groupBy("anio", "region_sismica")
        .agg(F.count("*").alias("eventos"))
        .orderBy(F.desc("anio"), F.desc("eventos"), "region_sismica")
    )


def tsunami_events(significant: DataFrame) -> DataFrame:
    """Return the events flagged as probable tsunami sources, strongest first."""
    return (
        significant.where("tsunami_probable")
        .orderBy(*strongest_first())
        .select(
            "fecha_local", "magnitud", "estado", "profundidad_km", "latitud", "longitud"
        )
    )


def known_events(
    significant: DataFrame, dates: Sequence[date] = KNOWN_DATES
) -> DataFrame:
    """Return the significant events on the given local dates, as a spot check of the catalogue."""
    return (
        significant.where(
            F.col("fecha_local").isin(
                [F.lit(day.isoformat()).cast("date") for day in dates]
            )
        )
        .orderBy("fecha_local", *strongest_first())
        .select("fecha_local", "magnitud", "estado", "region_sismica")
    )
