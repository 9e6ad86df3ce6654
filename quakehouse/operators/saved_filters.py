"""Compute dashboard panels for a table of saved filters in one batch.

Each filter is exploded to one row per selected region, which turns a cross join into an equi-join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.config import MAJOR_MAGNITUDE, SIGNIFICANT_MAGNITUDE
from quakehouse.operators.dashboard import state_ranking_order, state_measures
from quakehouse.operators.relational import broadcast_if_small
from quakehouse.operators.reports import RECENT_SINCE


def _join_matching_filters(df: DataFrame, filters: DataFrame) -> DataFrame:
    """Join each row to every filter that matches its year and region."""
    filters_by_region = filters.withColumn(
        "region_sismica", F.explode(F.array_distinct("regiones"))
    ).drop("regiones")
    joined = df.join(broadcast_if_small(filters_by_region), "region_sismica")
    return joined.where(F.col("anio").between(F.col("anio_min"), F.col("anio_max")))


def _in_magnitude_range() -> Column:
    return F.col("magnitud").between(F.col("mag_min"), F.col("mag_max"))


def significant_by_filter(significant: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the significant events matching each filter, tagged with its ``id_filtro``."""
    return (
        _join_matching_filters(significant, filters)
        .where(_in_magnitude_range())
        .select("id_filtro", *significant.columns)
    )


def regional_by_filter(regional: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the rows of the regional table matching each filter. The filter's magnitude range does not apply."""
    return _join_matching_filters(regional, filters).select(
        "id_filtro", *regional.columns
    )


def kpis_by_filter(silver: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the five KPIs for each filter, defaulting to 0 when nothing matches.

    Events are pre-aggregated by state, year and significant magnitude, so that filters join only to those counts.
    """
    magnitude = F.col("magnitud")
    significant_magnitude = F.when(magnitude >= SIGNIFICANT_MAGNITUDE, magnitude).alias(
        "magnitud"
    )
    counts = silver.groupBy(
        "region_sismica", "estado", "anio", significant_magnitude
    ).count()
    in_range = _in_magnitude_range()
    per_filter = _join_matching_filters(counts, filters).groupBy("id_filtro")
    kpis = per_filter.agg(
        F.sum("count").alias("total_filtrado"),
        F.sum(F.when(in_range, F.col("count"))).alias("mag5_filtrado"),
        F.sum(F.when(in_range & (magnitude >= MAJOR_MAGNITUDE), F.col("count"))).alias(
            "mag7_filtrado"
        ),
        F.max(F.when(in_range, magnitude)).alias("mag_max_filtrado"),
        F.count_distinct(F.when(in_range, F.col("estado"))).alias("estados_activos"),
    )
    return filters.select("id_filtro").join(kpis, "id_filtro", "left").fillna(0)


def recent_top_states(
    regional: DataFrame, filters: DataFrame, since: int = RECENT_SINCE, top: int = 10
) -> DataFrame:
    """Rank the most active states for each filter, using only its years from ``since`` onwards."""
    rank = F.row_number().over(
        Window.partitionBy("id_filtro").orderBy(*state_ranking_order())
    )
    return (
        _join_matching_filters(regional.where(F.col("anio") >= since), filters)
        .groupBy("id_filtro", "estado")
        .agg(*state_measures())
        .select(
            "id_filtro", rank.alias("posicion"), "estado", "total", "mag_max", "mag5"
        )
        .where(F.col("posicion") <= top)
    )
