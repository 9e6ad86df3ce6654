"""Cluster events into seismic sequences: connected components of events linked by proximity in distance and time.

Event-level links are never materialized, since their number is quadratic in the size of a swarm. Instead, the graph is
built on grid cells small enough that all events in a cell are linked. Checking a single pair of events usually confirms
a link between neighbouring cells. Their events are searched only if that check fails and the two cells are not already
in the same component.

The grid is partitioned into blocks, each of which computes local components from its confirmed links. Only the edges
across block boundaries and the unconfirmed candidate pairs are left for the global graph.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.config import EARTH_RADIUS_KM, SECONDS_PER_DAY
from quakehouse.functions import geo
from quakehouse.operators.components import (
    connected_components,
    find_component_roots,
    map_to_components,
)
from quakehouse.operators.grid import (
    CELL_COLUMNS,
    Grid,
    to_range_queries,
    max_cell_size,
    stage_timed_points,
    with_unit_vector,
)
from quakehouse.operators.range_join import range_join
from quakehouse.operators.relational import skew_join, may_match, union_all
from quakehouse.session import register_pickle_by_value
from quakehouse.sources.scratch import stage

register_pickle_by_value(__name__)

# A block has at most 64 x 64 x 64 cells, regardless of event count. Its width must evenly divide 360 degrees.
_BLOCK_CELLS = 64
_BLOCK_SLOTS = 64
_MAX_BLOCK_WIDTH = 8.0
_EVENTS_PER_GROUP = 20_000
_CELL_BATCH_SIZE = 2048
# Distances within this angle of the radius are deferred to the exact search, so rounding cannot give conflicting links.
_TOLERANCE = 1e-11

_COORDINATE_COLUMNS = ("latitud", "longitud")
_SUMMARY_COLUMNS = ("secuencia", "eventos", "low_t", "high_t", "mag_max")
_MEMBER, _SEAM, _DOUBTFUL = range(3)
_LOCAL_COMPONENTS_SCHEMA = dict.fromkeys(
    ("kind", "a", "b", "node", *CELL_COLUMNS, *_SUMMARY_COLUMNS), "long"
) | {"mag_max": "double"}


def sequences(
    events: DataFrame, radius_km: float = 20.0, seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Label each timestamped event with its sequence's ID (the lowest ``fila``), size, duration and peak magnitude."""
    grid = Grid(max_cell_size(radius_km), seconds)
    points = grid.place(stage_timed_points(events)).withColumn("node", _cell_id(grid))
    local_components = stage(_compute_local_components(points, grid, radius_km))
    members, boundary_edges, candidates = (
        local_components.where(F.col("kind") == kind)
        for kind in (_MEMBER, _SEAM, _DOUBTFUL)
    )
    roots = members.select(F.col("a").alias("node"), F.col("b").alias("component"))

    confirmed_components = connected_components(
        stage(
            map_to_components(boundary_edges.select("a", "b"), "a", roots)
            .where("a != b")
            .distinct()
        )
    )
    partial_totals = _aggregate_totals(
        members.withColumnRenamed("b", "root"), "root"
    ).withColumn("component", F.col("root"))
    partial_totals = map_to_components(
        partial_totals, "component", confirmed_components
    )

    candidates = map_to_components(
        map_to_components(
            candidates.select("a", "b", "node", *CELL_COLUMNS),
            "a",
            confirmed_components,
        ),
        "b",
        confirmed_components,
    )
    candidates = stage(candidates.where(F.col("a") != F.col("b")))
    if not candidates.isEmpty():
        partial_totals = map_to_components(
            partial_totals,
            "component",
            connected_components(
                _verify_candidate_links(candidates, points, grid, radius_km)
            ),
        )

    partial_totals = stage(partial_totals)
    duration = (F.col("high_t") - F.col("low_t")).alias("duracion_segundos")
    per_root = partial_totals.select("root", "component").join(
        _aggregate_totals(partial_totals, "component"), "component"
    )
    per_root = stage(
        per_root.select(
            F.col("root").alias("component"),
            "secuencia",
            "eventos",
            duration,
            "mag_max",
        )
    )
    per_cell = skew_join(roots, per_root, ["component"]).drop("component")
    return skew_join(points.select("fila", "node"), stage(per_cell), ["node"]).drop(
        "node"
    )


def _aggregate_totals(df: DataFrame, key: str) -> DataFrame:
    agg_funcs = (F.min, F.sum, F.min, F.max, F.max)
    return df.groupBy(key).agg(
        *(
            agg_func(name).alias(name)
            for agg_func, name in zip(agg_funcs, _SUMMARY_COLUMNS)
        )
    )


def _cell_id(grid: Grid) -> Column:
    """Return a cell ID ordered by time slot first, so that linked cells have nearby IDs."""
    return (F.col("slot") * grid.columns + F.col("row")) * grid.columns + F.col("col")


def _compute_local_components(
    points: DataFrame, grid: Grid, radius_km: float
) -> DataFrame:
    """Replicate each cell to its home block and all blocks in range, then find components per small group of blocks."""
    cells = points.groupBy("node").agg(
        F.count("*").alias("eventos"),
        F.min("fila").alias("secuencia"),
        F.max("magnitud").alias("mag_max"),
        *(F.min_by(name, "t").alias(f"first_{name}") for name in _COORDINATE_COLUMNS),
        *(F.max_by(name, "t").alias(f"last_{name}") for name in _COORDINATE_COLUMNS),
        *(F.min(name).alias(f"low_{name}") for name in (*_COORDINATE_COLUMNS, "t")),
        *(F.max(name).alias(f"high_{name}") for name in (*_COORDINATE_COLUMNS, "t")),
    )
    block_grid = Grid(
        min(grid.degrees * _BLOCK_CELLS, _MAX_BLOCK_WIDTH), grid.seconds * _BLOCK_SLOTS
    )
    centre = {
        name: (F.floor(F.col(f"low_{name}") / grid.degrees) + 0.5) * grid.degrees
        for name in _COORDINATE_COLUMNS
    }
    time_range = {
        "t": F.col("low_t"),
        "start": F.col("low_t"),
        "end": F.col("high_t") + grid.seconds,
    }
    cells_with_block = block_grid.place(
        cells.withColumns(centre | time_range)
    ).withColumns({f"own_{name}": F.col(name) for name in CELL_COLUMNS})
    is_local = F.expr(" AND ".join(f"own_{name} = `{name}`" for name in CELL_COLUMNS))
    num_columns = grid.columns
    seconds = grid.seconds
    radius_rad = min(radius_km / EARTH_RADIUS_KM, math.pi)
    num_groups = max(
        math.ceil(points.count() / _EVENTS_PER_GROUP),
        4 * points.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        block_grid.spread(
            cells_with_block, F.lit(radius_km + geo.cell_radius_km(grid.degrees))
        )
        .select(
            F.pmod(F.xxhash64(*CELL_COLUMNS), F.lit(num_groups)).alias("group"),
            *cells.columns,
            is_local.alias("at_home"),
        )
        .groupBy("group")
        .applyInArrow(
            lambda group: _compute_group_components(
                group, num_columns, seconds, radius_rad
            ),
            ", ".join(
                f"`{name}` {dtype}" for name, dtype in _LOCAL_COMPONENTS_SCHEMA.items()
            ),
        )
    )


def _compute_group_components(
    group: pa.Table, num_columns: int, seconds: float, radius_rad: float
) -> pa.Table:
    """Assign each cell a root, the lowest cell ID reachable through confirmed links, and return three kinds of rows.

    - ``_MEMBER``: a local cell ``a`` (one whose home block is in this group), with its root ``b`` and its totals.
    - ``_SEAM``: a boundary edge from a ghost cell ``a`` (replicated from another group) to its root ``b`` here.
    - ``_DOUBTFUL``: an unconfirmed candidate link between roots ``a`` and ``b``, via two cells whose bounding boxes
      are in range. ``node`` is the cell with fewer events; ``row``, ``col`` and ``slot`` identify the other.
    """
    # A cell may be replicated to several blocks in the group. Deduplicate, preferring the row from its home block.
    local_first_order = np.argsort(~group["at_home"].to_numpy(), kind="stable")
    unique_idx = local_first_order[
        np.unique(group["node"].to_numpy()[local_first_order], return_index=True)[1]
    ]
    cells = {name: group[name].to_numpy()[unique_idx] for name in group.column_names}
    cell_ids = cells["node"]
    is_local = cells["at_home"]
    a, b, is_confirmed = map(
        np.concatenate,
        zip(*_find_candidate_cell_pairs(cells, num_columns, seconds, radius_rad)),
    )

    roots = np.arange(len(cell_ids))
    linked_idx, linked_roots = find_component_roots(a[is_confirmed], b[is_confirmed])
    roots[linked_idx] = linked_roots
    roots_differ = roots[a] != roots[b]
    a = a[roots_differ]
    b = b[roots_differ]
    roots = cell_ids[roots]
    has_edge = np.zeros(len(cell_ids), bool)
    has_edge[np.concatenate([linked_idx, a, b])] = True
    is_boundary = has_edge & ~is_local

    smaller_cell, larger_cell = np.where(
        cells["eventos"][a] <= cells["eventos"][b],
        [cell_ids[a], cell_ids[b]],
        [cell_ids[b], cell_ids[a]],
    )
    slot, row = np.divmod(larger_cell // num_columns + num_columns // 2, num_columns)
    target_cell = dict(
        zip(CELL_COLUMNS, (row - num_columns // 2, larger_cell % num_columns, slot))
    )
    rows_by_kind = {
        _MEMBER: {"a": cell_ids[is_local], "b": roots[is_local]}
        | {name: cells[name][is_local] for name in _SUMMARY_COLUMNS},
        _SEAM: {"a": cell_ids[is_boundary], "b": roots[is_boundary]},
        _DOUBTFUL: {"a": roots[a], "b": roots[b], "node": smaller_cell} | target_cell,
    }
    zero_filled = [
        dict.fromkeys(_LOCAL_COMPONENTS_SCHEMA, np.zeros_like(rows["a"]))
        | rows
        | {"kind": np.full_like(rows["a"], kind)}
        for kind, rows in rows_by_kind.items()
    ]
    output_columns = {
        name: np.concatenate([rows[name] for rows in zero_filled])
        for name in _LOCAL_COMPONENTS_SCHEMA
    }
    return pa.table(
        {
            name: pa.array(values, from_pandas=True)
            for name, values in output_columns.items()
        }
    )


def _find_candidate_cell_pairs(
    cells: Mapping[str, np.ndarray], num_columns: int, seconds: float, radius_rad: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of cell pairs whose bounding boxes are in range, flagging those confirmed by one pair of events."""

    def haversine(radians: np.ndarray | float) -> np.ndarray:
        return np.sin(radians / 2) ** 2

    bbox_min, bbox_max, first_coords, last_coords = (
        np.radians([cells[f"{prefix}_{name}"] for name in _COORDINATE_COLUMNS])
        for prefix in ("low", "high", "first", "last")
    )
    centre = (bbox_min + bbox_max) / 2
    half_extent = (bbox_max - bbox_min) / 2
    max_abs_lat = np.maximum(-bbox_min[0], bbox_max[0])
    min_cos_lat, first_cos_lat, last_cos_lat = np.cos(
        [max_abs_lat, first_coords[0], last_coords[0]]
    )
    for a, b in _find_nearby_cells(
        cells["node"],
        cells["at_home"],
        max_abs_lat,
        num_columns,
        radius_rad + _TOLERANCE,
    ):
        in_time_range = cells["low_t"][b] - cells["high_t"][a] <= seconds
        a, b = a[in_time_range], b[in_time_range]
        centre_delta = np.abs(centre.take(a, 1) - centre.take(b, 1)) % math.tau
        gaps = (
            np.minimum(centre_delta, math.tau - centre_delta)
            - half_extent.take(a, 1)
            - half_extent.take(b, 1)
        )
        hav_lat, hav_lon = haversine(gaps.clip(0))
        is_candidate = hav_lat + min_cos_lat[a] * min_cos_lat[b] * hav_lon <= haversine(
            min(radius_rad + _TOLERANCE, math.pi)
        ) * (1 + _TOLERANCE)
        a, b = a[is_candidate], b[is_candidate]
        # If any event pair is within the time limit, a's last and b's first are, so only their distance needs checking.
        hav_lat, hav_lon = haversine(last_coords.take(a, 1) - first_coords.take(b, 1))
        yield a, b, hav_lat + last_cos_lat[a] * first_cos_lat[b] * hav_lon <= haversine(
            radius_rad - _TOLERANCE
        )


def _find_nearby_cells(
    cell_ids: np.ndarray,
    is_local: np.ndarray,
    latitude: np.ndarray,
    num_columns: int,
    radius_rad: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each cell with the local cells of higher ID within ``radius_rad`` of it, in the same or next time slot."""
    cells_per_radian = num_columns / math.tau
    local_idx = np.flatnonzero(is_local)
    row_radius = math.ceil(radius_rad * cells_per_radian)
    col = cell_ids % num_columns
    lon_radius = np.where(
        latitude + radius_rad < math.pi / 2,
        np.arcsin((np.sin(radius_rad) / np.cos(latitude)).clip(-1, 1)),
        math.pi,
    )
    col_radius = np.ceil(lon_radius * cells_per_radian).astype(np.int64)
    wrap_offsets = np.array([[-num_columns], [0], [num_columns]])
    west_offsets = np.maximum(col - col_radius + wrap_offsets, 0) - col
    east_offsets = np.minimum(col + col_radius + wrap_offsets, num_columns - 1) - col
    wrap_idx, query_idx = np.nonzero(west_offsets <= east_offsets)
    row_offsets = (
        np.r_[
            0 : row_radius + 1, num_columns - row_radius : num_columns + row_radius + 1
        ][:, None]
        * num_columns
    )
    local_ids = cell_ids[local_idx]
    for start in range(0, len(query_idx), _CELL_BATCH_SIZE):
        batch_wrap_idx = wrap_idx[start : start + _CELL_BATCH_SIZE]
        batch_idx = query_idx[start : start + _CELL_BATCH_SIZE]
        range_starts = local_ids.searchsorted(
            cell_ids[batch_idx]
            + np.maximum(row_offsets + west_offsets[batch_wrap_idx, batch_idx], 1)
        ).ravel()
        range_ends = local_ids.searchsorted(
            cell_ids[batch_idx] + row_offsets + east_offsets[batch_wrap_idx, batch_idx],
            "right",
        ).ravel()
        match_counts = np.maximum(range_ends - range_starts, 0)
        match_idx = np.arange(match_counts.sum()) + (
            range_starts + match_counts - match_counts.cumsum()
        ).repeat(match_counts)
        yield np.tile(batch_idx, len(row_offsets)).repeat(match_counts), local_idx[
            match_idx
        ]


def _verify_candidate_links(
    candidates: DataFrame, points: DataFrame, grid: Grid, radius_km: float
) -> DataFrame:
    """Return the candidate component pairs that are linked, by range-joining one cell's events to the other's."""
    candidate_cells = union_all(
        [candidates.select("node"), candidates.select(_cell_id(grid).alias("node"))]
    )
    points = stage(
        may_match(
            points.select("node", *_COORDINATE_COLUMNS, "t"), candidate_cells, ["node"]
        )
    )
    query_points = skew_join(points, candidates, ["node"]).select(
        "a",
        "b",
        *CELL_COLUMNS,
        "latitud",
        "longitud",
        (F.col("t") - grid.seconds).alias("start"),
        (F.col("t") + grid.seconds).alias("end"),
    )
    target_points = with_unit_vector(
        stage(
            skew_join(
                grid.place(points),
                stage(candidates.select(*CELL_COLUMNS).distinct()),
                CELL_COLUMNS,
            )
        )
    )
    matches = range_join(
        to_range_queries(query_points, F.lit(radius_km)),
        target_points,
        grid,
        prune=_prune_linked_pairs,
    )
    return stage(matches.cells_and_points().select("a", "b").distinct())


def _prune_linked_pairs(pairs: DataFrame, _cell: Sequence[str]) -> DataFrame:
    """Keep one row for a component pair once a query fully covers a cell, as that already confirms the link."""
    linked = pairs.where("whole").dropDuplicates(["a", "b"])
    return linked.unionByName(pairs.join(linked, ["a", "b"], "left_anti"))
