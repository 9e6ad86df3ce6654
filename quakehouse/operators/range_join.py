"""Exact spatiotemporal range join between queries, each a circle and a time interval, and the points they contain.

Testing every query against every nearby point is quadratic in a swarm, where both are numerous. Instead, points are
pre-aggregated per cell of a space-time grid, and each query is compared with the cell's bounding box. Most cells are
either disjoint from the query or fully contained in it, in which case the cell summary covers all their points. Only
boundary cells, which partially overlap the query, need refinement: they are scanned point by point if they have few
points or queries, and are otherwise split into subcells and compared again.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions import geo
from quakehouse.operators.grid import (
    BOUNDS_COLUMNS,
    CELL_COLUMNS,
    Grid,
    bounding_box_aggregates,
    with_unit_vector,
)
from quakehouse.operators.relational import (
    skew_join,
    broadcast_if_small,
    many_to_many_join,
    partition_into_tiles,
    union_all,
)
from quakehouse.sources.scratch import stage

# A cell is crowded if it has at least CROWDED_POINTS points and is a boundary cell of at least CROWDED_SEARCHES queries.
# Crowded cells are split if scanning them all would test at least CROWDED_PAIRS query-point pairs.
CROWDED_POINTS = 1024
CROWDED_SEARCHES = 32
CROWDED_PAIRS = 50_000_000

# A split yields 4 x 4 x 4 subcells in space or up to as many in time. The ``part`` column can encode ten nested splits.
_SUBDIVISIONS_PER_AXIS = 4
_SUBCELLS_PER_CELL = _SUBDIVISIONS_PER_AXIS ** len(geo.AXES)
_MAX_SPLIT_DEPTH = 10
# Staging one more query-subcell pair costs about as much as testing the query against this many points.
_POINTS_PER_PAIR = 32


class _CellLevel(NamedTuple):
    """One split depth: query-cell pairs for contained (``whole``) and boundary (``edges``) cells, and the cells' points."""

    whole: DataFrame
    edges: DataFrame
    points: DataFrame


@dataclass(frozen=True)
class RangeJoinResult:
    """The matches of a range join. Each query-point match is covered once, by either ``whole_cells`` or ``single_points``."""

    levels: Sequence[_CellLevel]
    key: Sequence[str]
    summary: Sequence[str]
    rank: str | None

    def whole_cells(self) -> DataFrame:
        """Return queries joined to the summaries of their contained cells: the ``points`` count and the requested measures."""
        return union_all([level.whole for level in self.levels])

    def single_points(self) -> DataFrame:
        """Return queries joined to their matching points in boundary cells, each with a ``points`` count of 1."""
        return union_all(
            [
                _filter_matching_points(self._opened(level.edges, level.points))
                for level in self.levels
            ]
        )

    def cells_and_points(self) -> DataFrame:
        """Union ``whole_cells`` and ``single_points``. To aggregate the result, name each measure after its source column."""
        return union_all([self.whole_cells(), self.single_points()])

    def best_per_point(self, *query_columns: str) -> DataFrame:
        """Return one row per point with the ``query_columns`` of its matching query of lowest ``rank``, or nulls if unmatched.

        Points are shuffled once, and their matches are aggregated in the same partition. Unit vectors compress poorly,
        so they are recomputed after that shuffle.
        """
        # Hash the cell key into a single join key. Collisions only add candidate pairs, and every pair is tested exactly.
        levels_with_id = [
            (level, F.xxhash64(*self.key, F.lit(depth)))
            for depth, level in enumerate(self.levels)
        ]
        point_columns = [
            name
            for name in self.levels[0].points.columns
            if name not in (*self.key, *geo.AXES, "middle_t")
        ]
        points = union_all(
            [
                level.points.select(cell_id.alias("cell"), *point_columns)
                for level, cell_id in levels_with_id
            ]
        )
        pairs = union_all(
            [
                level.whole.unionByName(level.edges).withColumn("cell", cell_id)
                for level, cell_id in levels_with_id
            ]
        )
        tiles = partition_into_tiles(points, pairs.drop(*self.summary), ["cell"])

        queries = tiles.table.withColumnsRenamed(
            {name: f"searched_{name}" for name in tiles.key}
        ).hint("merge")
        same_tile = [F.col(name) == F.col(f"searched_{name}") for name in tiles.key]
        return (
            with_unit_vector(tiles.rows)
            .join(queries, [*same_tile, _is_in_range()], "left")
            .groupBy(*point_columns, *([] if tiles.repeated else tiles.key))
            .agg(*(F.min_by(name, self.rank).alias(name) for name in query_columns))
            .select(*point_columns, *query_columns)
        )

    def _opened(self, pairs: DataFrame, points: DataFrame) -> DataFrame:
        return many_to_many_join(points, pairs.drop(*self.summary), self.key)


def _is_in_range() -> Column:
    in_period = F.col("t").between(F.col("start"), F.col("end"))
    in_circle = geo.chord_distance(
        geo.vector_columns("from_"), geo.vector_columns()
    ) <= F.col("reach")
    return in_period & in_circle


def _filter_matching_points(joined: DataFrame) -> DataFrame:
    return joined.where(_is_in_range()).withColumn("points", F.lit(1))


def range_join(
    queries: DataFrame,
    points: DataFrame,
    grid: Grid,
    *,
    measures: Sequence[Column] = (),
    strata: Sequence[str] = (),
    admits: Column | None = None,
    summary_suffices: Column | None = None,
    prune: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None,
    rank: str | None = None,
    block: int = 1,
) -> RangeJoinResult:
    """Join range queries, already exploded to one row per grid cell, with staged points.

    :param measures: aggregates to add to each cell's summary. They may use ``middle_t``, the midpoint of its time interval.
    :param strata: point columns to add to the grouping key, so that each stratum is summarised separately.
    :param admits: an additional join predicate on a query and a stratum.
    :param summary_suffices: an additional predicate that a contained cell must meet to be summarised rather than scanned.
    :param prune: a function that takes query-cell pairs and the cell key columns, and drops the pairs that can no longer
        affect the caller's result.
    :param rank: a query column, if only the query with its lowest value is needed for each point. A query that fully
        contains a cell then prunes all queries with higher values from that cell.
    :param block: the block size, if the queries were exploded over ``grid.blocks(block)`` instead. A query that spans many
        cells is then shuffled once per block, and compared there with all of the block's cells.
    """
    key = [*CELL_COLUMNS, *strata, "part"]
    is_candidate = _intersects_bbox() if admits is None else _intersects_bbox() & admits
    is_contained = (
        F.col("in_circle")
        & (F.col("low_t") >= F.col("start"))
        & (F.col("high_t") <= F.col("end"))
    )
    if summary_suffices is not None:
        is_contained &= summary_suffices

    def build_candidate_pairs(queries: DataFrame, cells: DataFrame) -> DataFrame:
        pairs = (
            _join_subcells(queries, cells, key)
            if levels
            else _join_cells(queries, cells, block)
        )
        return (
            pairs.where(is_candidate)
            .withColumn("in_circle", _bbox_within_radius())
            .withColumn("whole", is_contained)
            .drop(*BOUNDS_COLUMNS)
        )

    root_cell_columns = {
        "part": F.lit(0).cast("bigint"),
        "middle_t": (F.col("slot") + 0.5) * grid.seconds,
    }
    points = grid.place(points).withColumns(root_cell_columns)
    levels: list[_CellLevel] = []
    while True:
        cells = stage(
            points.groupBy(*key, "middle_t").agg(
                F.count("*").alias("points"), *bounding_box_aggregates(), *measures
            )
        )
        summary_columns = [name for name in cells.columns if name not in key]

        pairs = build_candidate_pairs(queries, cells)
        if rank:
            # Join the best rank to the cells rather than to the pairs, which are too many to shuffle.
            best_ranks = (
                pairs.where("whole").groupBy(*key).agg(F.min(rank).alias("best"))
            )
            pairs = build_candidate_pairs(
                queries, stage(cells.join(best_ranks, key, "left"))
            )
            pairs = pairs.where(
                F.col("best").isNull() | (F.col(rank) <= F.col("best"))
            ).drop("best")
        pairs = stage(prune(pairs, key) if prune else pairs)
        level = _CellLevel(pairs.where("whole"), pairs.where(~F.col("whole")), points)

        cells_to_split = (
            _select_cells_to_split(level.edges, cells, key)
            if len(levels) < _MAX_SPLIT_DEPTH
            else None
        )
        if cells_to_split is None:
            return RangeJoinResult([*levels, level], key, summary_columns, rank)
        subcell_points = (
            points.join(cells_to_split, key)
            .withColumns(_subcell_columns())
            .select(*points.columns)
        )
        if rank:
            # Defer all of a split cell's queries to the next level, so that each point's candidates are at a single level.
            levels.append(
                _CellLevel(*(df.join(cells_to_split, key, "left_anti") for df in level))
            )
            pairs_to_refine = pairs
            points = with_unit_vector(stage(subcell_points.drop(*geo.AXES)))
        else:
            levels.append(
                level._replace(edges=level.edges.join(cells_to_split, key, "left_anti"))
            )
            pairs_to_refine = level.edges
            points = stage(subcell_points)
        queries = pairs_to_refine.join(cells_to_split, key, "left_semi").drop(
            "in_circle", "whole", *summary_columns
        )


def _intersects_bbox() -> Column:
    axis_bounds = zip(
        geo.vector_columns("from_"),
        geo.vector_columns("low_"),
        geo.vector_columns("high_"),
    )
    min_distance = geo.length(
        [
            F.greatest(low - centre, centre - high, F.lit(0.0))
            for centre, low, high in axis_bounds
        ]
    )
    return (
        (F.col("high_t") >= F.col("start"))
        & (F.col("low_t") <= F.col("end"))
        & (min_distance <= F.col("reach"))
    )


def _bbox_within_radius() -> Column:
    axis_bounds = zip(
        geo.vector_columns("from_"),
        geo.vector_columns("low_"),
        geo.vector_columns("high_"),
    )
    max_distance = geo.length(
        [F.greatest(centre - low, high - centre) for centre, low, high in axis_bounds]
    )
    return max_distance <= F.col("reach")


def _select_cells_to_split(
    edges: DataFrame, cells: DataFrame, key: list[str]
) -> DataFrame | None:
    """Return the crowded cells with their bounding boxes, or None if scanning them is cheaper than splitting.

    A cell is split by time (``in_time``) if at least half of its queries contain it spatially, and otherwise by space. The
    number of ``periods`` balances the subcells that a query is joined to against the points in the one it must scan.
    """
    crowded_cells = (
        edges.where(F.col("points") >= CROWDED_POINTS)
        .groupBy(*key)
        .agg(
            F.count("*").alias("searches"),
            F.sum(F.col("points").cast("double")).alias("pairs"),
            (2 * F.count_if("in_circle") >= F.count("*")).alias("in_time"),
        )
        .where(F.col("searches") >= CROWDED_SEARCHES)
    )
    if (crowded_cells.agg(F.sum("pairs")).first()[0] or 0) < CROWDED_PAIRS:
        return None
    optimal_periods = F.ceil(F.sqrt(F.col("points") / _POINTS_PER_PAIR))
    periods = F.least(
        F.greatest(optimal_periods, F.lit(_SUBDIVISIONS_PER_AXIS)),
        F.lit(_SUBCELLS_PER_CELL),
    ).alias("periods")
    return broadcast_if_small(
        stage(
            crowded_cells.join(cells, key).select(
                *key, *BOUNDS_COLUMNS, "in_time", periods
            )
        )
    )


def _subcell_columns() -> dict[str, Column]:
    """Return a point's new ``part`` and ``middle_t`` after its cell's bounding box is split into equal subcells."""

    def bucket_index(axis: str, num_buckets: int | Column) -> Column:
        fraction = F.try_divide(
            F.col(axis) - F.col(f"low_{axis}"),
            F.col(f"high_{axis}") - F.col(f"low_{axis}"),
        )
        return F.least(F.floor(fraction * num_buckets), F.lit(num_buckets - 1))

    time_index = bucket_index("t", F.col("periods"))
    spatial_index = sum(
        bucket_index(axis, _SUBDIVISIONS_PER_AXIS) * _SUBDIVISIONS_PER_AXIS**i
        for i, axis in enumerate(geo.AXES)
    )
    midpoint_fraction = F.when(
        F.col("in_time"), (time_index + 0.5) / F.col("periods")
    ).otherwise(0.5)
    return {
        "part": F.col("part") * _SUBCELLS_PER_CELL
        + F.when(F.col("in_time"), time_index).otherwise(spatial_index),
        "middle_t": F.col("low_t")
        + midpoint_fraction * (F.col("high_t") - F.col("low_t")),
    }


def _join_cells(queries: DataFrame, cells: DataFrame, block: int) -> DataFrame:
    """Join queries, keyed by block, to the cells in that block."""
    if block == 1:
        return skew_join(queries, cells, CELL_COLUMNS)
    block_columns = {name: f"block_{name}" for name in CELL_COLUMNS}
    cells = cells.withColumns(
        {
            block_column: F.floor(F.col(name) / block)
            for name, block_column in block_columns.items()
        }
    )
    return skew_join(
        queries.withColumnsRenamed(block_columns), cells, list(block_columns.values())
    ).drop(*block_columns.values())


def _join_subcells(
    queries: DataFrame, subcells: DataFrame, key: list[str]
) -> DataFrame:
    """Join queries, keyed by a cell that was split, to the subcells of that cell."""
    subcells = subcells.withColumn("cut_from", F.expr(f"part div {_SUBCELLS_PER_CELL}"))
    parent_cell_key = [*(name for name in key if name != "part"), "cut_from"]
    return skew_join(
        queries.withColumnRenamed("part", "cut_from"), subcells, parent_cell_key
    ).drop("cut_from")
