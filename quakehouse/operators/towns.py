"""Spatial joins between events and towns: nearest town, exposure per town and validation of location strings."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.config import (
    DEFAULT_SETTINGS,
    MAJOR_MAGNITUDE,
    SIGNIFICANT_MAGNITUDE,
    BoundingBox,
)
from quakehouse.functions import geo
from quakehouse.functions.places import place_name, extract_distance_km
from quakehouse.operators.grid import Grid, with_unit_vector
from quakehouse.operators.range_join import range_join
from quakehouse.operators.relational import skew_join, first_per_key
from quakehouse.sources.scratch import stage

TIE_TOLERANCE_KM = 1e-9

_CELL_KEY = ["cell_y", "cell_x"]
_INDEX_DEGREES = (4.0, 1.0, 0.25)
# Well above the tie tolerance and the rounding error, both of which are about 1e-13 on the unit sphere.
_INDEX_TOLERANCE = 1e-11
_EXPOSURE_GRID = Grid(0.5, 1)


def _filter_valid_coordinates(towns: DataFrame) -> DataFrame:
    return towns.where(
        F.col("latitud").between(-90, 90) & F.col("longitud").between(-180, 180)
    )


def _build_candidate_index(towns: DataFrame, box: BoundingBox) -> DataFrame:
    """Build a spatial index that lists, for each cell of the box, the towns that could be nearest to a point in it.

    Cells are subdivided level by level and inherit their parent's candidates. A town is pruned from a cell if the
    whole cell is closer to the town nearest the cell's centre. The index does not depend on the events.
    """
    deduplicated_towns = first_per_key(
        _filter_valid_coordinates(towns), ["latitud", "longitud"], ["id_ciudad"]
    )
    candidates = with_unit_vector(deduplicated_towns).select(
        "id_ciudad", "nombre", *geo.AXES
    )
    parent_degrees = None
    for degrees in _INDEX_DEGREES:
        for name, bounds in zip(_CELL_KEY, (box.latitude, box.longitude)):
            first_cell, last_cell = (
                F.lit(math.floor(bound / degrees)).cast("bigint") for bound in bounds
            )
            if parent_degrees:
                splits = round(parent_degrees / degrees)
                first_cell = F.greatest(first_cell, F.col(name) * splits)
                last_cell = F.least(last_cell, F.col(name) * splits + splits - 1)
            candidates = candidates.withColumn(
                name, F.explode(F.sequence(first_cell, last_cell))
            )
        candidates = _prune_dominated_candidates(candidates, degrees)
        parent_degrees = degrees
    town = F.struct("id_ciudad", "nombre", *geo.AXES)
    return candidates.groupBy(*_CELL_KEY).agg(
        F.sort_array(F.collect_list(town)).alias("candidates")
    )


def _prune_dominated_candidates(candidates: DataFrame, degrees: float) -> DataFrame:
    town = geo.vector_columns()
    centre = geo.vector_columns("centre_")
    nearest_to_centre = F.min_by(
        F.struct(*geo.AXES), geo.chord_distance(town, centre)
    ).over(Window.partitionBy(*_CELL_KEY))
    bisector_normal = [F.col(axis) - F.col("rival")[axis] for axis in geo.AXES]
    margin_at_centre = sum(
        component * coordinate for component, coordinate in zip(bisector_normal, centre)
    )
    max_margin_gain = geo.length(bisector_normal) * geo.km_to_chord(
        F.lit(geo.cell_radius_km(degrees))
    )
    return (
        candidates.withColumns(
            geo.unit_vector_columns(
                *((F.col(name) + 0.5) * degrees for name in _CELL_KEY), "centre_"
            )
        )
        .withColumn("rival", nearest_to_centre)
        .where(margin_at_centre + max_margin_gain >= -_INDEX_TOLERANCE)
        .select(*candidates.columns)
    )


def compute_bounding_box(events: DataFrame) -> BoundingBox:
    """Return the smallest bounding box that contains all epicentres."""
    bounds = events.agg(
        *(
            agg_func(name)
            for name in ("latitud", "longitud")
            for agg_func in (F.min, F.max)
        )
    )
    south, north, west, east = (bound or 0.0 for bound in bounds.first())
    return BoundingBox(latitude=(south, north), longitude=(west, east))


def nearest_town(
    events: DataFrame, towns: DataFrame, box: BoundingBox = DEFAULT_SETTINGS.box
) -> DataFrame:
    """Find the nearest town to each event in the box, with no distance limit. Ties are broken by the lowest town ID."""
    index = stage(_build_candidate_index(towns, box))
    is_inside_box = F.col("latitud").between(*box.latitude) & F.col("longitud").between(
        *box.longitude
    )
    validated_id = (
        F.when(is_inside_box, F.col("fila"))
        .otherwise(F.raise_error(f"An event lies outside {box}"))
        .alias("fila")
    )
    points = with_unit_vector(events).select(
        validated_id, *geo.AXES, *geo.grid_cell_columns(_INDEX_DEGREES[-1])
    )
    chords = F.transform(
        "candidates",
        lambda town: geo.chord_distance(
            [town[axis] for axis in geo.AXES], geo.vector_columns()
        ),
    )
    tie_threshold = geo.km_to_chord(
        geo.chord_to_km(F.array_min("chords")) + TIE_TOLERANCE_KM
    )
    thresholds = F.array_repeat(
        F.greatest(tie_threshold, F.array_min("chords")), F.size("chords")
    )
    nearest_position = F.array_position(
        F.zip_with("chords", thresholds, lambda chord, threshold: chord <= threshold),
        True,
    )
    town = F.get("candidates", "winner")
    return (
        skew_join(points, index, _CELL_KEY, "left")
        .withColumn("chords", chords)
        .withColumn("winner", (nearest_position - 1).cast("int"))
        .select(
            "fila",
            town["id_ciudad"].alias("id_ciudad"),
            town["nombre"].alias("nombre"),
            geo.chord_to_km(F.get("chords", "winner")).alias("distancia_km"),
        )
    )


def exposure(
    events: DataFrame, towns: DataFrame, radius_km: float = 100.0
) -> DataFrame:
    """Aggregate all events within a radius of each town: counts, maximum magnitude and latest significant event date."""
    magnitude = F.col("magnitud")
    event_metrics = events.select(
        "latitud",
        "longitud",
        F.lit(1).alias("eventos"),
        (magnitude >= SIGNIFICANT_MAGNITUDE).cast("int").alias("mag5"),
        (magnitude >= MAJOR_MAGNITUDE).cast("int").alias("mag7"),
        magnitude.alias("mag_max"),
        F.when(magnitude >= SIGNIFICANT_MAGNITUDE, F.col("fecha_local")).alias(
            "ultimo_significativo"
        ),
    )
    count_cols = ["eventos", "mag5", "mag7"]
    max_cols = ["mag_max", "ultimo_significativo"]
    aggregations = [F.sum(name).alias(name) for name in count_cols] + [
        F.max(name).alias(name) for name in max_cols
    ]

    dummy_time = F.lit(0)
    epicentres = with_unit_vector(
        stage(event_metrics.groupBy("latitud", "longitud").agg(*aggregations))
    ).withColumn("t", dummy_time)
    time_range = dummy_time.alias("start"), dummy_time.alias("end")
    centres = _filter_valid_coordinates(towns).select(
        "id_ciudad", "latitud", "longitud", *time_range
    )
    searches = _EXPOSURE_GRID.searches(centres, F.lit(radius_km))
    matches = range_join(searches, epicentres, _EXPOSURE_GRID, measures=aggregations)
    totals = matches.cells_and_points().groupBy("id_ciudad").agg(*aggregations)
    return (
        towns.select("id_ciudad", "nombre")
        .join(totals, "id_ciudad", "left")
        .fillna(0, count_cols)
    )


def misplaced_events(
    events: DataFrame, towns: DataFrame, tolerance_km: float = 10.0
) -> DataFrame:
    """Return events whose computed distance to a town disagrees with the distance stated in their location string.

    This catches mistyped coordinates that still pass the bounding box check. Only strings ending in exactly
    ``NAME, CODE`` are checked, and only if all towns with that name and code have the same coordinates.
    """
    unambiguous_towns = (
        _filter_valid_coordinates(towns)
        .select(
            F.concat("nombre", F.lit(", "), "codigo").alias("lugar"),
            "latitud",
            "longitud",
        )
        .distinct()
        .groupBy("lugar")
        .agg(
            F.count("*").alias("points"),
            F.min("latitud").alias("town_lat"),
            F.min("longitud").alias("town_lon"),
        )
        .where(F.col("points") == 1)
    )
    location = F.col("referencia")
    reported = events.select(
        "fila",
        "latitud",
        "longitud",
        place_name(location).alias("lugar"),
        extract_distance_km(location).alias("km"),
    )
    actual_km = geo.haversine_km(
        F.col("latitud"), F.col("longitud"), F.col("town_lat"), F.col("town_lon")
    )
    return (
        skew_join(reported.dropna(), stage(unambiguous_towns), ["lugar"])
        .where(F.abs(actual_km - F.col("km")) > tolerance_km)
        .select(*reported.columns, actual_km.alias("calculada_km"))
        .withColumnRenamed("km", "declarada_km")
    )
