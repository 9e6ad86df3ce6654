"""Forecasting of monthly recorded earthquake counts per region."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.operators.relational import union_all
from quakehouse.sources.scratch import stage


def _mean_median_average(value: Column) -> Column:
    """Average the mean and the median, which halves the effect of an outlier such as an aftershock sequence."""
    return (F.avg(value) + F.median(value)) / 2


def monthly_forecast(
    silver: DataFrame,
    year: int | None = None,
    level_months: int = 36,
    trend_months: int = 60,
    damping: float = 0.6,
) -> DataFrame:
    """Forecast a year's monthly counts from earlier events, alongside the actuals. Defaults to the last full year.

    Recorded counts grow with the seismic network and have no seasonality, so the forecast extrapolates the recent
    level along a damped trend. The trend is the median year-over-year change in monthly counts.
    """
    counts = stage(silver.groupBy("region_sismica", "anio", "mes").count())
    target_year = (
        counts.agg(F.max("anio") - 1).scalar() if year is None else F.lit(year)
    )
    month, count = F.col("month"), F.col("count")
    # Month 1 is January of the target year, so training months have an index of 0 or below.
    month_index = (F.col("anio") - F.col("target")) * 12 + F.col("mes")
    indexed_counts = counts.withColumn("target", target_year).withColumn(
        "month", month_index
    )

    first_month = 1 - max(level_months, trend_months + 12)
    series_key = ["region_sismica", "target"]
    known_regions = indexed_counts.where(month <= 0).select(*series_key).distinct()
    month_spine = known_regions.select(
        *series_key,
        F.explode(F.sequence(F.lit(first_month), F.lit(12))).alias("month"),
        F.lit(True).alias("known")
    )
    series = (
        union_all([month_spine, indexed_counts])
        .groupBy(*series_key, month)
        .agg(
            F.coalesce(F.sum(count), F.lit(0)).alias("count"),
            F.max("known").alias("known"),
        )
        .where("known")
        .withColumn(
            "change",
            count
            - F.lag(count, 12).over(Window.partitionBy(*series_key).orderBy(month)),
        )
    )
    fitted_params = (
        series.where(month <= 0)
        .groupBy(*series_key)
        .agg(
            _mean_median_average(F.when(month > -level_months, count)).alias("level"),
            F.median(F.when(month > -trend_months, F.col("change"))).alias(
                "yearly_change"
            ),
        )
    )
    years_from_level_midpoint = (month + (level_months - 1) / 2) / 12
    forecast = F.greatest(
        F.col("level") + damping * F.col("yearly_change") * years_from_level_midpoint,
        F.lit(0.0),
    )
    return (
        series.where(month >= 1)
        .join(fitted_params, series_key)
        .select(*series_key, month, count, forecast)
        .toDF("region_sismica", "anio", "mes", "observado", "pronostico")
    )
