"""Aftershock counts, Omori-Utsu decay fitting and catalogue declustering.

Events without a timestamp are excluded.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.config import MAJOR_MAGNITUDE, SECONDS_PER_DAY, SIGNIFICANT_MAGNITUDE
from quakehouse.functions.magnitude import is_significant, is_valid_magnitude
from quakehouse.operators.grid import Grid, stage_timed_points
from quakehouse.operators.range_join import RangeJoinResult, range_join
from quakehouse.operators.relational import union_all
from quakehouse.sources.scratch import stage

AFTERSHOCK_RADIUS_KM = 100.0

_AFTERSHOCK_GRID = Grid(1.0, 32 * SECONDS_PER_DAY)
_DECLUSTER_GRID = Grid(0.5, 128 * SECONDS_PER_DAY)
_DECLUSTER_BLOCK_SIZE = 4

# A cell's sum of log delays is approximated by a Taylor series around the midpoint of its time range. If every delay
# is within 10% of the midpoint delay, ten terms keep the error below 1e-12 per event.
_SERIES_TERMS = 10
_SERIES_RATIO = 0.1
_BISECTION_ITERATIONS = 52


def _filter_mainshocks(points: DataFrame) -> DataFrame:
    return points.where(is_valid_magnitude(F.col("magnitud"), MAJOR_MAGNITUDE))


def _search_aftershocks(
    points: DataFrame, days: Sequence[int], radius_km: float, **join_kwargs
) -> RangeJoinResult:
    """Range-join mainshocks to weaker events, with one query per mainshock and interval between consecutive ``days``."""
    intervals = [
        F.struct(F.lit(low).alias("after"), F.lit(high).alias("until"))
        for low, high in pairwise([0, *days])
    ]
    mainshocks = _filter_mainshocks(points).select("*", F.inline(F.array(*intervals)))
    centres = mainshocks.select(
        F.col("fila").alias("main"),
        F.col("magnitud").alias("main_magnitude"),
        "until",
        "latitud",
        "longitud",
        (F.col("t") + F.col("after") * SECONDS_PER_DAY + 1).alias("start"),
        (F.col("t") + F.col("until") * SECONDS_PER_DAY).alias("end"),
    )
    # Only a major event can be too strong to be an aftershock, so all the others share one stratum.
    magnitude_stratum = F.when(
        F.col("magnitud") >= MAJOR_MAGNITUDE, F.col("magnitud")
    ).otherwise(0.0)
    return range_join(
        _AFTERSHOCK_GRID.searches(centres, F.lit(radius_km)),
        points.withColumn("strength", magnitude_stratum),
        _AFTERSHOCK_GRID,
        strata=["strength"],
        admits=F.col("strength") < F.col("main_magnitude"),
        **join_kwargs,
    )


def aftershock_counts(
    events: DataFrame,
    days: Sequence[int] = (1, 7, 30),
    radius_km: float = AFTERSHOCK_RADIUS_KM,
) -> DataFrame:
    """Count the weaker events near each major event within each number of days, and report their maximum magnitude."""
    points = stage_timed_points(events, "fecha_local")
    matches = _search_aftershocks(
        points, days, radius_km, measures=[F.max("magnitud").alias("magnitud")]
    )
    partial_counts = matches.cells_and_points()
    count_exprs = {
        f"replicas_{day}d": F.sum(F.when(F.col("until") <= day, F.col("points")))
        for day in days
    }
    totals = partial_counts.groupBy(F.col("main").alias("fila")).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max("magnitud").alias("mag_max_replica"),
    )
    mainshocks = _filter_mainshocks(points).select("fila", "fecha_local", "magnitud")
    return mainshocks.join(totals, "fila", "left").fillna(0, list(count_exprs))


def decay_fit(
    events: DataFrame,
    days: int = 30,
    radius_km: float = AFTERSHOCK_RADIUS_KM,
    offset_days: float = 0.05,
    exponents: tuple[float, float] = (0.1, 3.0),
    min_aftershocks: int = 10,
) -> DataFrame:
    """Fit the exponent p of the Omori-Utsu law ``(delay + offset) ** -p`` for each major event by maximum likelihood.

    The likelihood depends on the delays only through the sum of their logarithms, so they are never collected to a list.
    """

    def shifted_delay(timestamp: Column) -> Column:
        return (timestamp - F.col("start") + 1) / SECONDS_PER_DAY + offset_days

    powers = range(1, _SERIES_TERMS + 1)
    deviation = (F.col("t") - F.col("middle_t")) / SECONDS_PER_DAY
    max_deviation = (
        F.greatest(
            F.col("middle_t") - F.col("low_t"), F.col("high_t") - F.col("middle_t")
        )
        / SECONDS_PER_DAY
    )
    midpoint_delay = shifted_delay(F.col("middle_t"))
    matches = _search_aftershocks(
        stage_timed_points(events),
        [days],
        radius_km,
        measures=[
            F.sum(F.pow(deviation, power)).alias(f"moment_{power}") for power in powers
        ],
        summary_suffices=max_deviation <= _SERIES_RATIO * midpoint_delay,
    )
    corrections = sum(
        F.col(f"moment_{power}") / (power * F.pow(-midpoint_delay, power))
        for power in powers
    )
    cell_delays = matches.whole_cells().withColumn(
        "log_delays", F.col("points") * F.log(midpoint_delay) - corrections
    )
    point_delays = matches.single_points().withColumn(
        "log_delays", F.log(shifted_delay(F.col("t")))
    )
    mean_log_delay = F.col("log_delays") / F.col("replicas")
    exponent = _estimate_omori_exponent(
        mean_log_delay, math.log(offset_days), math.log(days + offset_days), exponents
    )
    return (
        union_all([cell_delays, point_delays])
        .groupBy(F.col("main").alias("fila"), F.col("main_magnitude").alias("magnitud"))
        .agg(F.sum("points").alias("replicas"), F.sum("log_delays").alias("log_delays"))
        .where(F.col("replicas") >= min_aftershocks)
        .select("fila", "magnitud", "replicas", exponent.alias("exponente"))
    )


def _estimate_omori_exponent(
    mean_log_delay: Column,
    log_start: float,
    log_end: float,
    bounds: tuple[float, float],
) -> Column:
    """Bisect for the maximum-likelihood p, where the expected mean log delay (decreasing in p) equals the observed one."""
    log_range = log_end - log_start

    def is_too_low(exponent: Column) -> Column:
        rate = (1 - exponent) * log_range
        taylor_approx = 0.5 + rate / 12 - F.pow(rate, 3) / 720
        normalized_mean = F.when(F.abs(rate) < 0.01, taylor_approx).otherwise(
            -1 / F.expm1(-rate) - 1 / rate
        )
        return log_start + log_range * normalized_mean > mean_log_delay

    def bisect_step(estimate: Column, step: Column) -> Column:
        return estimate + F.when(is_too_low(estimate), step).otherwise(-step)

    lower, upper = bounds
    steps = F.transform(
        F.sequence(F.lit(2), F.lit(_BISECTION_ITERATIONS)),
        lambda i: (upper - lower) / F.pow(2, i),
    )
    root = F.aggregate(steps, F.lit((lower + upper) / 2), bisect_step)
    return (
        F.when(~is_too_low(F.lit(lower)), lower)
        .when(is_too_low(F.lit(upper)), upper)
        .otherwise(root)
    )


def _window_km(magnitude: Column) -> Column:
    return F.pow(10.0, 0.1238 * magnitude + 0.983)


def _window_days(magnitude: Column) -> Column:
    return F.pow(
        10.0,
        F.when(magnitude < 6.5, 0.5409 * magnitude - 0.547).otherwise(
            0.032 * magnitude + 2.7389
        ),
    )


def decluster(events: DataFrame, *kept: str) -> DataFrame:
    """Flag events inside the window of a stronger event (Gardner and Knopoff, 1974) and identify their mainshock.

    Only the strongest event whose window contains an event is looked up: if that one is not stronger, no other is.
    Columns in ``kept`` are passed through alongside ``fila`` and ``magnitud``.
    """
    points = stage_timed_points(events, *kept)
    magnitude = F.col("magnitud")
    candidates = points.where(
        is_valid_magnitude(magnitude, SIGNIFICANT_MAGNITUDE)
    ).orderBy(magnitude.desc(), "t", "fila")
    windows = stage(
        candidates.select(
            F.monotonically_increasing_id().alias("rank"),
            F.col("fila").alias("main"),
            magnitude.alias("main_magnitude"),
            _window_km(magnitude).alias("radius_km"),
            "latitud",
            "longitud",
            (F.col("t") + 1).alias("start"),
            (F.col("t") + F.floor(_window_days(magnitude) * SECONDS_PER_DAY)).alias(
                "end"
            ),
        )
    )
    queries = (
        _DECLUSTER_GRID.blocks(_DECLUSTER_BLOCK_SIZE)
        .searches(windows, F.col("radius_km"))
        .drop("radius_km")
    )
    matches = range_join(
        queries, points, _DECLUSTER_GRID, rank="rank", block=_DECLUSTER_BLOCK_SIZE
    )
    mainshock_id = F.when(
        magnitude.isNull() | (magnitude < F.col("main_magnitude")), F.col("main")
    )
    return matches.best_per_point("main", "main_magnitude").select(
        "fila",
        "magnitud",
        *kept,
        mainshock_id.isNotNull().alias("dependiente"),
        mainshock_id.alias("fila_principal"),
    )


def independent_activity(events: DataFrame) -> DataFrame:
    """Rank states by declustered event count, so that one long aftershock sequence cannot dominate the ranking."""
    independent = ~F.col("dependiente")
    significant = is_significant(F.col("magnitud"))
    return (
        decluster(events, "estado")
        .groupBy("estado")
        .agg(
            F.count("*").alias("eventos"),
            F.count_if(independent).alias("independientes"),
            F.count_if(significant).alias("mag5"),
            F.count_if(significant & independent).alias("mag5_independientes"),
        )
        .orderBy(F.desc("independientes"), "estado")
    )
