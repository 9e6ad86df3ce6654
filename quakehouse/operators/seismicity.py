"""Seismicity statistics: frequency-magnitude fits, energy, recurrence intervals, activity spikes and source zones."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.config import SECONDS_PER_DAY
from quakehouse.functions.dates import to_timestamp
from quakehouse.functions.geo import grid_cell_columns
from quakehouse.functions.magnitude import energy_joules, is_valid_magnitude, tenths
from quakehouse.operators.components import connected_components, map_to_components
from quakehouse.operators.relational import union_all
from quakehouse.sources.scratch import stage

_GAP_SLOT_SECONDS = 7 * SECONDS_PER_DAY


def frequency_magnitude_fit(silver: DataFrame, min_events: int = 50) -> DataFrame:
    """Fit the Gutenberg-Richter law for each region and decade.

    The magnitude of completeness ``mc`` is the modal magnitude (maximum curvature method). The b-value is Aki's (1965)
    estimate, corrected for magnitude bins of width 0.1.
    """
    group_columns = ["region_sismica", "decada"]
    mag_bin, count = F.col("step"), F.col("count")
    histogram = (
        silver.where(is_valid_magnitude(F.col("magnitud")))
        .groupBy(*group_columns, tenths(F.col("magnitud")).alias("step"))
        .count()
    )
    modal_bin = F.first(mag_bin).over(
        Window.partitionBy(*group_columns).orderBy(count.desc(), mag_bin)
    )
    complete_count = F.when(mag_bin >= F.col("commonest"), count)
    mean_excess = (
        F.sum(complete_count * (mag_bin - F.col("commonest")))
        / F.sum(complete_count)
        / 10
    )
    return (
        histogram.withColumn("commonest", modal_bin)
        .groupBy(*group_columns)
        .agg(
            F.sum(count).alias("eventos"),
            (F.min("commonest") / 10).alias("mc"),
            F.sum(complete_count).alias("completos"),
            F.when(
                F.sum(complete_count) >= min_events,
                math.log10(math.e) / (mean_excess + 0.05),
            ).alias("valor_b"),
        )
        .withColumn("valor_a", F.log10("completos") + F.col("valor_b") * F.col("mc"))
    )


def energy_release(silver: DataFrame) -> DataFrame:
    """Compute the energy released per region and year, its running total, and the strongest event's share."""
    energy = energy_joules(F.col("magnitud"))
    return (
        silver.where(is_valid_magnitude(F.col("magnitud")))
        .groupBy("region_sismica", "anio")
        .agg(
            F.count("*").alias("eventos"),
            F.sum(energy).alias("energia_j"),
            F.max("magnitud").alias("magnitud"),
        )
        .withColumn(
            "acumulada_j",
            F.sum("energia_j").over(
                Window.partitionBy("region_sismica").orderBy("anio")
            ),
        )
        .withColumn("pct_mayor", 100 * energy / F.col("energia_j"))
        .drop("magnitud")
    )


def recurrence_intervals(
    events: DataFrame, thresholds: Sequence[int] = (5, 6, 7)
) -> DataFrame:
    """Compute the mean, median and maximum inter-event time per state and minimum magnitude.

    Intervals are computed within weeks and then across weeks, so a high-volume state is never sorted by a single task.
    The exact median needs little memory: intervals are whole seconds that sum to the catalogue's time span, so there
    are few distinct values.
    """
    group_columns = ["estado", "umbral"]
    event_time = F.col("t")
    counts_by_time = stage(
        events.where(F.col("magnitud") >= min(thresholds))
        .select(
            "estado",
            "magnitud",
            event_time,
            F.explode(F.lit(list(thresholds))).alias("umbral"),
        )
        .where(event_time.isNotNull() & (F.col("magnitud") >= F.col("umbral")))
        .groupBy(
            *group_columns,
            F.floor(event_time / _GAP_SLOT_SECONDS).alias("week"),
            event_time
        )
        .agg(F.count("*").alias("eventos"))
    )
    week_bounds = counts_by_time.groupBy(*group_columns, "week").agg(
        F.min(event_time).alias("first"), F.max(event_time).alias("last")
    )
    intra_week_gap = event_time - F.lag(event_time).over(
        Window.partitionBy(*group_columns, "week").orderBy(event_time)
    )
    inter_week_gap = F.col("first") - F.lag("last").over(
        Window.partitionBy(*group_columns).orderBy("week")
    )
    simultaneous = counts_by_time.where(F.col("eventos") > 1)
    intervals = union_all(
        [
            counts_by_time.select(
                *group_columns,
                event_time,
                "eventos",
                intra_week_gap.alias("wait"),
                F.lit(1).alias("times")
            ),
            week_bounds.select(
                *group_columns, inter_week_gap.alias("wait"), F.lit(1).alias("times")
            ),
            simultaneous.select(
                *group_columns,
                F.lit(0).alias("wait"),
                (F.col("eventos") - 1).alias("times")
            ),
        ]
    )
    return intervals.groupBy(*group_columns).agg(
        F.sum("eventos").alias("eventos"),
        to_timestamp(F.max(event_time)).alias("ultimo"),
        (
            F.try_divide(F.max(event_time) - F.min(event_time), F.sum("eventos") - 1)
            / SECONDS_PER_DAY
        ).alias("media_dias"),
        (F.percentile("wait", 0.5, F.col("times")) / SECONDS_PER_DAY).alias(
            "mediana_dias"
        ),
        (F.max("wait") / SECONDS_PER_DAY).alias("max_dias"),
    )


def activity_spikes(
    silver: DataFrame, days: int = 90, factor: int = 5, min_events: int = 5
) -> DataFrame:
    """Find the days on which a state's event count was at least ``factor`` times its trailing daily mean."""
    daily_count = F.col("eventos")
    trailing_count = F.col("previos")
    trailing_window = (
        Window.partitionBy("estado")
        .orderBy(F.unix_date("fecha_local"))
        .rangeBetween(-days, -1)
    )
    return (
        silver.groupBy("estado", "fecha_local")
        .agg(F.count("*").alias("eventos"), F.max("magnitud").alias("mag_max"))
        .withColumn(
            "previos", F.coalesce(F.sum(daily_count).over(trailing_window), F.lit(0))
        )
        .where(
            (daily_count >= min_events)
            & (days * daily_count >= factor * trailing_count)
        )
        .select(
            "estado",
            "fecha_local",
            daily_count,
            trailing_count,
            F.try_divide(days * daily_count, trailing_count).alias("razon"),
            "mag_max",
        )
    )


def source_zones(
    silver: DataFrame, degrees: float = 0.125, one_in: int = 2000
) -> DataFrame:
    """Group adjacent dense grid cells into zones. A cell is dense if it holds at least ``1 / one_in`` of all events.

    There are at most ``one_in`` dense cells, so every step after the initial count runs on a small dataset.
    """
    cell_y, cell_x = F.col("cell_y"), F.col("cell_x")
    row_stride = 2 * math.ceil(360 / degrees)
    counts = stage(
        silver.groupBy(*grid_cell_columns(degrees)).agg(F.count("*").alias("eventos"))
    )
    dense_cells = counts.where(
        one_in * F.col("eventos") >= counts.agg(F.sum("eventos")).scalar()
    )
    dense_cells = dense_cells.withColumn("zone", cell_y * row_stride + cell_x)

    forward_neighbours = [
        F.col("zone") + offset
        for offset in (1, row_stride - 1, row_stride, row_stride + 1)
    ]
    candidate_edges = dense_cells.select(
        F.col("zone").alias("a"), F.explode(F.array(*forward_neighbours)).alias("b")
    )
    edges = stage(
        candidate_edges.join(
            dense_cells.select(F.col("zone").alias("b")), "b", "left_semi"
        )
    )

    zone_window = Window.partitionBy("zone")
    min_cell = F.min(F.struct(cell_y, cell_x)).over(zone_window)
    return map_to_components(dense_cells, "zone", connected_components(edges)).select(
        cell_y,
        cell_x,
        "eventos",
        min_cell["cell_y"].alias("zona_y"),
        min_cell["cell_x"].alias("zona_x"),
        F.count("*").over(zone_window).alias("zona_celdas"),
        F.sum("eventos").over(zone_window).alias("zona_eventos"),
    )
