"""Dashboard KPIs and chart data for a given set of filters.

The three filters differ in scope: years apply to all tables, regions to the regional and significant tables, and
magnitudes to significant events only. Each panel takes the output of the matching ``filter_*`` function.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.config import MAJOR_MAGNITUDE, MONTH_LABELS
from quakehouse.functions.magnitude import count_at_least
from quakehouse.operators.gold import strongest_first
from quakehouse.operators.relational import combine_aggregates
from quakehouse.operators.reports import RECENT_SINCE

# Bin edges for the magnitude histogram of significant events.
BIN_EDGES = (5.0, 5.5, 6.0, 6.5, 7.0, 7.5, 8.0, 8.5)


@dataclass(frozen=True)
class DashboardFilters:
    """Filter settings. Ranges are inclusive, and ``regions=None`` selects every region with any significant event."""

    years: tuple[int, int] = (2000, 9999)
    magnitudes: tuple[float, float] = (5.0, 8.5)
    regions: Sequence[str] | None = None


DEFAULT_FILTERS = DashboardFilters()


def _in_year_range(filters: DashboardFilters) -> Column:
    return F.col("anio").between(*filters.years)


def region_options(significant: DataFrame) -> DataFrame:
    """Return the options for the region filter, all of which are selected by default."""
    return significant.select("region_sismica").distinct().orderBy("region_sismica")


def filter_significant(
    significant: DataFrame, filters: DashboardFilters = DEFAULT_FILTERS
) -> DataFrame:
    """Filter significant events by year, magnitude and region."""
    filtered_df = significant.where(
        _in_year_range(filters) & F.col("magnitud").between(*filters.magnitudes)
    )
    return (
        filtered_df
        if filters.regions is None
        else filtered_df.where(F.col("region_sismica").isin(*filters.regions))
    )


def filter_regional(
    regional: DataFrame, filters: DashboardFilters = DEFAULT_FILTERS
) -> DataFrame:
    """Filter the regional table by year and region. Default regions come from the same table to avoid reading another."""
    if filters.regions is None:
        is_selected = (
            F.max("sismos_mag5_plus").over(Window.partitionBy("region_sismica")) > 0
        )
    else:
        is_selected = F.col("region_sismica").isin(*filters.regions)
    return (
        regional.withColumn("chosen", is_selected)
        .where(F.col("chosen") & _in_year_range(filters))
        .drop("chosen")
    )


def filter_temporal(
    silver: DataFrame, filters: DashboardFilters = DEFAULT_FILTERS
) -> DataFrame:
    """Filter events by year and select their calendar columns and magnitude."""
    return silver.where(_in_year_range(filters)).select(
        "anio", "mes", "hora_del_dia", "estacion", "magnitud", "dia_semana"
    )


def annual_series(
    annual: DataFrame, filters: DashboardFilters = DEFAULT_FILTERS
) -> DataFrame:
    """Return total and significant event counts for each selected year."""
    return (
        annual.where(_in_year_range(filters))
        .select("anio", "total_sismos", "sismos_mag5_plus")
        .orderBy("anio")
    )


def headline(
    silver: DataFrame,
    regional: DataFrame,
    significant: DataFrame,
    filters: DashboardFilters = DEFAULT_FILTERS,
) -> DataFrame:
    """Return one row with five KPIs and the year range clamped to the catalogue. Takes unfiltered tables."""
    first_year, last_year = map(F.lit, filters.years)
    year_range = silver.agg(
        F.min(F.greatest("anio", first_year)).alias("anio_desde"),
        F.max(F.least("anio", last_year)).alias("anio_hasta"),
    )
    total = filter_regional(regional, filters).agg(
        F.sum("total_sismos").alias("total_filtrado")
    )
    significant_stats = filter_significant(significant, filters).agg(
        F.count("*").alias("mag5_filtrado"),
        count_at_least(MAJOR_MAGNITUDE).alias("mag7_filtrado"),
        F.max("magnitud").alias("mag_max_filtrado"),
        F.count_distinct("estado").alias("estados_activos"),
    )
    return combine_aggregates(year_range, total.fillna(0), significant_stats.fillna(0))


def _filter_known_hour(temporal: DataFrame) -> DataFrame:
    return temporal.where(F.col("hora_del_dia") >= 0)


def hourly_profile(temporal: DataFrame) -> DataFrame:
    """Return the event count and mean magnitude per local hour, weighting every event equally."""
    return (
        _filter_known_hour(temporal)
        .groupBy("hora_del_dia")
        .agg(F.count("*").alias("total"), F.avg("magnitud").alias("mag"))
        .orderBy("hora_del_dia")
    )


def season_share(temporal: DataFrame) -> DataFrame:
    """Return the event count and percentage of the total for each season."""
    season_counts = temporal.groupBy("estacion").agg(F.count("*").alias("total"))
    totals = season_counts.agg(
        F.collect_list(F.struct("estacion", "total")).alias("four"),
        F.sum("total").alias("all"),
    )
    return (
        totals.select(F.inline("four"), "all")
        .select("estacion", "total", (100 * F.col("total") / F.col("all")).alias("pct"))
        .orderBy("estacion")
    )


def hour_month_pivot(temporal: DataFrame) -> DataFrame:
    """Count events with a non-null magnitude per hour, pivoted by month. All twelve month columns are always present."""
    month_counts = [
        F.count(F.when(F.col("mes") == month, F.col("magnitud"))).alias(label)
        for month, label in enumerate(MONTH_LABELS, start=1)
    ]
    return (
        _filter_known_hour(temporal)
        .groupBy("hora_del_dia")
        .agg(*month_counts)
        .orderBy("hora_del_dia")
    )


def region_totals(regional: DataFrame) -> DataFrame:
    """Return total, significant and major event counts per region."""
    return regional.groupBy("region_sismica").agg(
        F.sum("total_sismos").alias("total"),
        F.sum("sismos_mag5_plus").alias("mag5"),
        F.sum("sismos_mag7_plus").alias("mag7"),
    )


def state_measures() -> list[Column]:
    """Return the aggregate expressions over regional rows that are used to rank states."""
    return [
        F.sum("total_sismos").alias("total"),
        F.max("magnitud_maxima").alias("mag_max"),
        F.sum("sismos_mag5_plus").alias("mag5"),
    ]


def state_ranking_order() -> list[Column]:
    """Return the sort order for a ranking by ``state_measures``, breaking ties by state name."""
    return [F.desc("total"), F.asc("estado")]


def top_states(regional: DataFrame, top: int = 15) -> DataFrame:
    """Return the most active states, in ascending order for a horizontal bar chart."""
    return (
        regional.groupBy("estado")
        .agg(*state_measures(), F.avg("magnitud_promedio").alias("mag_prom"))
        .drop("mag5")
        .orderBy(*state_ranking_order())
        .limit(top)
        .orderBy("total", F.desc("estado"))
    )


def recent_top_states(
    regional: DataFrame, since: int = RECENT_SINCE, top: int = 10
) -> DataFrame:
    """Return the most active states over the selected years from ``since`` onwards."""
    recent = regional.where(F.col("anio") >= since)
    return (
        recent.groupBy("estado")
        .agg(*state_measures())
        .orderBy(*state_ranking_order())
        .limit(top)
    )


def region_risk(significant: DataFrame) -> DataFrame:
    """Rank regions by significant event count. Means are not rounded."""
    return (
        significant.groupBy("region_sismica")
        .agg(
            F.count("*").alias("eventos"),
            F.avg("magnitud").alias("mag_prom"),
            F.max("magnitud").alias("mag_max"),
        )
        .orderBy(F.desc("eventos"), "region_sismica")
    )


def strongest(significant: DataFrame, top: int = 25) -> DataFrame:
    """Return the top events by magnitude."""
    ranked = significant.orderBy(*strongest_first()).limit(top)
    return ranked.select(
        "fecha_local",
        "magnitud",
        "clasificacion_magnitud",
        "estado",
        "region_sismica",
        "profundidad_km",
        "distancia_cdmx_km",
        "tsunami_probable",
    )


def magnitude_depth_points(significant: DataFrame) -> DataFrame:
    """Return the points and labels for the magnitude vs. depth scatter plot."""
    label_columns = "region_sismica", "fecha_local", "estado", "distancia_cdmx_km"
    return significant.select("profundidad_km", "magnitud", *label_columns)


def magnitude_bins(
    significant: DataFrame, edges: Sequence[float] = BIN_EDGES
) -> DataFrame:
    """Count events per magnitude bin, including empty bins. Bins are right-closed; the first is closed on both sides."""
    magnitude = F.col("magnitud")
    bins = []
    for lower, upper in pairwise(edges):
        is_first = lower == edges[0]
        label = f"({round(lower - 0.001, 3) if is_first else lower}, {upper}]"
        in_bin = (magnitude >= lower if is_first else magnitude > lower) & (
            magnitude <= upper
        )
        bins.append(
            F.struct(F.lit(label).alias("bin"), F.count_if(in_bin).alias("count"))
        )
    return significant.agg(F.array(*bins).alias("bins")).select(F.inline("bins"))
