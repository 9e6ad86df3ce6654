"""Distances and grid cells on a spherical Earth.

Spatial joins that compare many pairs of points use unit vectors: chord length increases monotonically with
great-circle distance, and needs three multiplications instead of five trigonometric calls.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from quakehouse.config import CAPITAL_COORDINATES, EARTH_RADIUS_KM

KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
AXES = ("x", "y", "z")

Vector = Sequence[Column]


def haversine_km(
    latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column
) -> Column:
    """Compute the great-circle distance in km using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(other_latitude - latitude) / 2)
    sin_half_dlon = F.sin(F.radians(other_longitude - longitude) / 2)
    cos_lat_product = F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude))
    return chord_to_km(
        2
        * F.sqrt(
            sin_half_dlat * sin_half_dlat
            + cos_lat_product * sin_half_dlon * sin_half_dlon
        )
    )


def distance_to_capital(
    latitude: Column,
    longitude: Column,
    capital: tuple[float, float] = CAPITAL_COORDINATES,
) -> Column:
    """Return the distance in km from an epicentre to the capital, rounded to two decimals."""
    return F.round(haversine_km(latitude, longitude, *map(F.lit, capital)), 2)


def unit_vector_columns(
    latitude: Column, longitude: Column, prefix: str = ""
) -> dict[str, Column]:
    """Convert coordinates to a unit vector as three named columns, which ``vector_columns`` reads back."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    components = (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )
    return {prefix + axis: component for axis, component in zip(AXES, components)}


def vector_columns(prefix: str = "") -> Vector:
    """Return the x, y and z columns with the given prefix."""
    return [F.col(prefix + axis) for axis in AXES]


def length(vector: Vector) -> Column:
    """Return the Euclidean norm of a vector."""
    x, y, z = vector
    return F.sqrt(x * x + y * y + z * z)


def chord_distance(left: Vector, right: Vector) -> Column:
    """Return the Euclidean distance between two unit vectors."""
    return length([a - b for a, b in zip(left, right)])


def km_to_chord(km: Column) -> Column:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * F.sin(F.least(km / (2 * EARTH_RADIUS_KM), F.lit(math.pi / 2)))


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in km."""
    return 2 * EARTH_RADIUS_KM * F.nanvl(F.asin(chord / 2), F.lit(math.pi / 2))


def grid_cell_columns(cell_size_degrees: float | Column) -> list[Column]:
    """Return ``cell_y`` and ``cell_x`` for a row's epicentre. Cells include their southern and western edges."""
    return [
        F.floor(F.col("latitud") / cell_size_degrees).alias("cell_y"),
        F.floor(F.col("longitud") / cell_size_degrees).alias("cell_x"),
    ]


def cell_radius_km(cell_size_degrees: float) -> float:
    """Return an upper bound on the distance from a square cell's centre to any point in it, at any latitude."""
    return cell_size_degrees * KM_PER_DEGREE / math.sqrt(2)
