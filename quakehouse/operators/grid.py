"""A spatiotemporal grid index for points and range queries, which turns a proximity join into an equi-join on cells.

*Points* have ``latitud``, ``longitud``, a time ``t`` in seconds and the unit vector ``x``, ``y``, ``z``. *Range queries*
have a centre ``from_x``, ``from_y``, ``from_z``, a chord radius ``reach`` and inclusive ``start`` and ``end`` times.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.config import EARTH_RADIUS_KM
from quakehouse.functions import geo
from quakehouse.sources.scratch import stage

CELL_COLUMNS = ("row", "col", "slot")
BOUNDS_COLUMNS = tuple(
    f"{side}_{axis}" for side in ("low", "high") for axis in (*geo.AXES, "t")
)

_MARGIN_DEGREES = 1e-9


@dataclass(frozen=True)
class Grid:
    """A grid of square cells, split into time buckets. The cell size must divide 360 degrees."""

    degrees: float
    seconds: float

    @property
    def columns(self) -> int:
        return round(360 / self.degrees)

    def blocks(self, block_size: int) -> "Grid":
        """Return a coarser grid that merges ``block_size`` cells along each axis. ``block_size`` must divide ``columns``."""
        return Grid(self.degrees * block_size, self.seconds * block_size)

    def place(self, points: DataFrame) -> DataFrame:
        """Assign each point to its grid cell. The column index wraps around in longitude."""
        return points.withColumns(
            {
                "row": F.floor(F.col("latitud") / self.degrees),
                "col": F.pmod(
                    F.floor(F.col("longitud") / self.degrees), F.lit(self.columns)
                ),
                "slot": F.floor(F.col("t") / self.seconds),
            }
        )

    def spread(self, centres: DataFrame, radius_km: Column) -> DataFrame:
        """Explode each row to every cell within ``radius_km`` of its epicentre between its ``start`` and ``end``."""
        latitude = F.col("latitud")
        longitude = F.col("longitud")
        angular_radius = radius_km / EARTH_RADIUS_KM
        lat_delta = F.degrees(angular_radius) + _MARGIN_DEGREES
        excludes_poles = F.abs(latitude) + lat_delta < 90
        lon_delta = F.when(
            excludes_poles,
            F.degrees(F.asin(F.sin(angular_radius) / F.cos(F.radians(latitude)))),
        ).otherwise(180)
        west = F.floor((longitude - lon_delta - _MARGIN_DEGREES) / self.degrees)
        east = F.least(
            F.floor((longitude + lon_delta + _MARGIN_DEGREES) / self.degrees),
            west + self.columns - 1,
        )

        def explode_buckets(low: Column, high: Column, bucket_size: float) -> Column:
            return F.explode(
                F.sequence(F.floor(low / bucket_size), F.floor(high / bucket_size))
            )

        return (
            centres.withColumn("col", F.explode(F.sequence(west, east)))
            .withColumn("col", F.pmod("col", F.lit(self.columns)))
            .withColumn(
                "row",
                explode_buckets(
                    latitude - lat_delta, latitude + lat_delta, self.degrees
                ),
            )
            .withColumn(
                "slot", explode_buckets(F.col("start"), F.col("end"), self.seconds)
            )
        )

    def searches(self, centres: DataFrame, radius_km: Column) -> DataFrame:
        """Build a range query around each row's epicentre, replicated for every cell it overlaps."""
        return to_range_queries(self.spread(centres, radius_km), radius_km)


def max_cell_size(max_distance_km: float) -> float:
    """Return the largest power-of-two cell size at which any two points in a cell are within ``max_distance_km``."""
    return 2.0 ** min(
        math.floor(math.log2(max_distance_km / (2 * geo.cell_radius_km(1.0)))), 0
    )


def with_unit_vector(df: DataFrame) -> DataFrame:
    """Add the unit vector of each row's epicentre."""
    return df.withColumns(geo.unit_vector_columns(F.col("latitud"), F.col("longitud")))


def stage_timed_points(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Stage events with a non-null timestamp as points, keeping ``fila``, ``magnitud`` and any ``extra_columns``."""
    points = events.select(
        "fila", "magnitud", *extra_columns, "latitud", "longitud", "t"
    )
    return with_unit_vector(stage(points.where(F.col("t").isNotNull())))


def to_range_queries(centres: DataFrame, radius_km: Column) -> DataFrame:
    """Replace each epicentre with a range query's centre and chord radius. Rows must have ``start`` and ``end``."""
    query_cols = geo.unit_vector_columns(
        F.col("latitud"), F.col("longitud"), "from_"
    ) | {"reach": geo.km_to_chord(radius_km)}
    return centres.withColumns(query_cols).drop("latitud", "longitud")


def bounding_box_aggregates() -> list[Column]:
    """Return the min and max aggregates over points that produce ``BOUNDS_COLUMNS``."""
    axes = (*geo.AXES, "t")
    return [F.min(axis).alias(f"low_{axis}") for axis in axes] + [
        F.max(axis).alias(f"high_{axis}") for axis in axes
    ]
