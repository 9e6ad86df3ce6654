"""Map layers, aggregated or sampled in Spark to a size that a browser can render."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.functions.geo import grid_cell_columns
from quakehouse.functions.magnitude import marker_radius, severity_tier
from quakehouse.operators.gold import strongest_first
from quakehouse.sources.scratch import stage

CELL_COLUMNS = ["cell_y", "cell_x"]


def markers(significant_events: DataFrame, limit: int = 3000) -> DataFrame:
    """Return the ``limit`` strongest events with their colour tier and marker radius."""
    style_columns = {
        "tier": severity_tier(F.col("magnitud")),
        "radius": marker_radius(F.col("magnitud")),
    }
    return (
        significant_events.orderBy(*strongest_first())
        .limit(limit)
        .withColumns(style_columns)
    )


def heatmap_points(significant_events: DataFrame) -> DataFrame:
    """Return epicentres with magnitude as the heatmap weight, dropping rows with nulls."""
    return significant_events.select("latitud", "longitud", "magnitud").dropna()


def density_grid(points: DataFrame, degrees: float = 0.5) -> DataFrame:
    """Build the heatmap layer: event count and total magnitude per grid cell."""
    return points.groupBy(*grid_cell_columns(degrees)).agg(
        F.count("*").alias("eventos"), F.sum("magnitud").alias("weight")
    )


def marker_clusters(
    points: DataFrame, zooms: Sequence[int] = range(5, 13)
) -> DataFrame:
    """Build the cluster layer: count, centroid and maximum magnitude per cell of ``360 / 2 ** zoom`` degrees.

    Events are aggregated once, at the highest zoom level. Cells nest, so lower levels are rolled up from those sums.
    """
    max_zoom = max(zooms)
    max_zoom_cells = points.groupBy(*grid_cell_columns(360 / 2**max_zoom)).agg(
        F.count("*").alias("eventos"),
        F.sum("latitud").alias("latitud"),
        F.sum("longitud").alias("longitud"),
        F.max("magnitud").alias("mag_max"),
    )
    scale_factor = F.pow(2, max_zoom - F.col("zoom"))
    return (
        max_zoom_cells.withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy(
            "zoom",
            *(F.floor(F.col(name) / scale_factor).alias(name) for name in CELL_COLUMNS)
        )
        .agg(
            F.sum("eventos").alias("eventos"),
            (F.sum("latitud") / F.sum("eventos")).alias("latitud"),
            (F.sum("longitud") / F.sum("eventos")).alias("longitud"),
            F.max("mag_max").alias("mag_max"),
        )
    )


def stratified_sample(
    events: DataFrame, degrees: float = 0.5, per_cell: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``per_cell`` events per cell, with the sampling weight (events represented) in ``peso``.

    The sample takes the lowest hashes of ``fila``, so it is deterministic across retries and repartitioning. Spark
    applies the limit within each task before the shuffle, so dense cells such as swarms do not cause skew.
    """
    points = stage(
        events.select(
            "fila", *grid_cell_columns(degrees), "latitud", "longitud", "magnitud"
        )
    )
    sample_rank = F.row_number().over(
        Window.partitionBy(*CELL_COLUMNS).orderBy(
            F.xxhash64("fila", F.lit(seed)), "fila"
        )
    )
    sampled = points.withColumn("ticket", sample_rank).where(
        F.col("ticket") <= per_cell
    )
    weight = F.count("*") / F.least(F.count("*"), F.lit(per_cell))
    return sampled.join(
        points.groupBy(*CELL_COLUMNS).agg(weight.alias("peso")), CELL_COLUMNS
    ).select(*points.columns, "peso")
