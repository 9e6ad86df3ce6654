"""Count each event's candidate parents (earlier nearby events) by magnitude, distance and time lag, without a self-join.

Each event is added to the timeline of its own cell and of the neighbouring cells. The count for a lag range is then
the difference of two cumulative sums along a timeline. Strong events are rare, so their larger trigger windows add
little cost. Time has minute resolution: events in the same clock minute do not count as parents of each other.

Events are partitioned by tiles of many cells, so most are shuffled once however many timelines they contribute to.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.geo import grid_cell_columns
from quakehouse.functions.magnitude import is_valid_magnitude
from quakehouse.session import register_pickle_by_value

register_pickle_by_value(__name__)

MINUTES_PER_DAY = 1440
CELL_COLUMNS = ["cell_y", "cell_x"]
TICK_COLUMNS = [*CELL_COLUMNS, "minute"]

# A parent event's position within its cell is quantised to one of 4 x 4 subcells.
_SUBCELLS_PER_SIDE = 4
_WINDOWS_PER_TIME_BUCKET = 8
_EVENTS_PER_GROUP = 20_000
_TICK_SCHEMA = "cell_y long, cell_x long, minute long, eventos long, parents binary"
_COUNT_DTYPE = np.float32

_TILE_SIDES = (8, 4, 2)
_TICKS_PER_TILE = 1_500_000
# Sized so that a block's counts fit in the CPU cache as doubles.
_TICKS_PER_BLOCK = 2048
_BLOCKS_PER_BATCH = 8
_BLOCK_SCHEMA = "ticks binary, parents binary"
_PACKED_DTYPES = (np.uint8, np.int16, np.int32, np.int64)
_CODEC = "zstd"


class KernelBin(NamedTuple):
    """A bin of parent events, defined by a magnitude class, a distance ring and a time lag range in minutes."""

    size: int
    ring: int
    after: int
    until: int

    @property
    def days(self) -> float:
        return (self.until - self.after) / MINUTES_PER_DAY


class NeighbourCell(NamedTuple):
    """The offset of a cell whose centre lies in a given distance ring around a subcell (``spot``)."""

    spot: int
    dy: int
    dx: int
    ring: int


class TriggerWindow(NamedTuple):
    """The maximum distance (in cell widths) and time lag at which an event can trigger others."""

    cells: float
    days: float


@dataclass(frozen=True)
class KernelConfig:
    """Cell size, bin edges for magnitude, distance (in cell widths) and time lag, and a trigger window per magnitude class.

    From magnitude 5, the default trigger windows cover the declustering windows up to latitude 33, where a cell is 23 km wide.
    """

    degrees: float = 0.25
    magnitudes: Sequence[float] = (5.0, 6.0, 7.0)
    rings: Sequence[float] = (0.5, 1.0, 1.5, 2.5, 4.0, 5.5, 8.0)
    minutes: Sequence[int] = (
        60,
        360,
        *(days * MINUTES_PER_DAY for days in (1, 7, 30, 120, 500, 1150)),
    )
    reaches: Sequence[TriggerWindow] = (
        TriggerWindow(1.5, 30),
        TriggerWindow(4.0, 500),
        TriggerWindow(4.0, 1150),
        TriggerWindow(8.0, 1150),
    )

    def __post_init__(self) -> None:
        if len(self.reaches) != len(self.magnitudes) + 1:
            raise ValueError("Each magnitude class needs a reach")
        if any(
            self.rings[kernel_bin.ring] < math.sqrt(0.5)
            for kernel_bin in self.outermost
        ):
            raise ValueError(
                "The last ring of each class must reach from any point of a cell to its centre"
            )

    @cached_property
    def steps(self) -> list[KernelBin]:
        """The kernel bins within each magnitude class's trigger window, in model parameter order."""
        combinations = product(
            enumerate(self.reaches), enumerate(self.rings), pairwise([0, *self.minutes])
        )
        return [
            KernelBin(mag_class, ring, min_lag, max_lag)
            for (mag_class, window), (ring, radius), (min_lag, max_lag) in combinations
            if radius <= window.cells and max_lag <= window.days * MINUTES_PER_DAY
        ]

    @property
    def outermost(self) -> list[KernelBin]:
        """The kernel bin with the largest distance and time lag for each magnitude class."""
        return [
            max(kernel_bin for kernel_bin in self.steps if kernel_bin.size == mag_class)
            for mag_class in range(len(self.reaches))
        ]

    @cached_property
    def neighbours(self) -> list[NeighbourCell]:
        """For each subcell, the cells within the largest distance ring."""
        subcell_centres = [
            (index + 0.5) / _SUBCELLS_PER_SIDE - 0.5
            for index in range(_SUBCELLS_PER_SIDE)
        ]
        offsets = range(-math.ceil(self.rings[-1]), math.ceil(self.rings[-1]) + 1)
        cells = (
            NeighbourCell(
                subcell, dy, dx, bisect_left(self.rings, math.hypot(dy - y, dx - x))
            )
            for subcell, (y, x) in enumerate(product(subcell_centres, repeat=2))
            for dy, dx in product(offsets, repeat=2)
        )
        return [cell for cell in cells if cell.ring < len(self.rings)]

    @cached_property
    def offsets(self) -> list[np.ndarray]:
        """For each ring, a lookup table of ``dy`` and ``dx`` with a column per subcell, padded with an out-of-range sentinel."""
        tables = []
        for ring in range(len(self.rings)):
            cells = [cell for cell in self.neighbours if cell.ring == ring]
            row_counts = Counter()
            table = np.full((2, len(cells), _SUBCELLS_PER_SIDE**2), 2**30, np.int32)
            for cell in cells:
                table[:, row_counts[cell.spot], cell.spot] = cell.dy, cell.dx
                row_counts[cell.spot] += 1
            tables.append(table[:, : max(row_counts.values(), default=0)].copy())
        return tables

    @cached_property
    def slab_minutes(self) -> int:
        """The length in minutes of the time buckets (``slab``) that timelines are partitioned into."""
        return self.outermost[0].until * _WINDOWS_PER_TIME_BUCKET

    def mean_cells(self, ring: int) -> float:
        """Return the number of cells in a ring, averaged over the subcells."""
        return (
            sum(cell.ring == ring for cell in self.neighbours) / _SUBCELLS_PER_SIDE**2
        )

    def place(self, points: DataFrame) -> DataFrame:
        """Assign cell, subcell (``spot``), ``minute`` and magnitude class (``size``). Null or invalid magnitudes get class 0."""
        mag_class = sum(
            F.coalesce(
                is_valid_magnitude(F.col("magnitud"), edge).cast("int"), F.lit(0)
            )
            for edge in self.magnitudes
        )
        y, x = (
            F.pmod(index, F.lit(_SUBCELLS_PER_SIDE))
            for index in grid_cell_columns(self.degrees / _SUBCELLS_PER_SIDE)
        )
        return points.select(
            "fila",
            "t",
            "magnitud",
            *grid_cell_columns(self.degrees),
            (y * _SUBCELLS_PER_SIDE + x).alias("spot"),
            F.floor(F.col("t") / 60).alias("minute"),
            mag_class.alias("size"),
        )


class TickBlock(NamedTuple):
    """A block of ticks with their event counts. ``parents`` has a column per tick and a row per kernel bin in ``steps``."""

    cell_y: np.ndarray
    cell_x: np.ndarray
    minute: np.ndarray
    eventos: np.ndarray
    steps: np.ndarray
    parents: np.ndarray

    def ticks(self, **columns: np.ndarray | pa.Array) -> pa.RecordBatch:
        """Return a record batch with one row per tick, holding its key and the given columns."""
        return pa.record_batch(dict(zip(TICK_COLUMNS, self)) | columns)


class _TilingConfig(NamedTuple):
    """The kernel and tiling settings sent to each task. ``ages`` maps (magnitude class, ring) to its time lag bin edges."""

    side: int
    slab_minutes: int
    ages: dict[tuple[int, int], list[int]]
    offsets: list[np.ndarray]


def count_parents(
    points: DataFrame, config: KernelConfig, point_count: int, in_blocks: bool = False
) -> DataFrame:
    """Count events and parents per tick (a cell and minute with events). Read ``parents`` with ``decode_parent_counts``.

    ``in_blocks`` packs many ticks into each row instead, to be read with ``read_blocks``. This suits iterative fitting.

    Timelines are partitioned into time buckets, each overlapping the end of the previous one, and events are
    pre-aggregated by minute, subcell and magnitude class. This bounds a timeline to a few million rows, even in a swarm.
    """
    tile_side = (
        _choose_tile_side(points, config)
        if point_count > _TICKS_PER_TILE
        else _TILE_SIDES[0]
    )
    minute = F.col("minute")
    outer_bins = config.outermost
    max_offsets = [
        max(cell.dy for cell in config.neighbours if cell.ring <= kernel_bin.ring)
        for kernel_bin in outer_bins
    ]
    max_offset, max_lag = (
        F.lit(limits)[F.col("size")]
        for limits in (max_offsets, [kernel_bin.until for kernel_bin in outer_bins])
    )

    def explode_buckets(low: Column, high: Column, bucket_size: int) -> Column:
        return F.explode(
            F.sequence(
                F.floor(low / bucket_size).cast("int"),
                F.floor(high / bucket_size).cast("int"),
            )
        )

    lag_edges = {}
    for kernel_bin in config.steps:
        lag_edges.setdefault((kernel_bin.size, kernel_bin.ring), [0]).append(
            kernel_bin.until
        )
    tiling = _TilingConfig(tile_side, config.slab_minutes, lag_edges, config.offsets)
    num_bins = len(config.steps)
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    num_groups = max(math.ceil(point_count / _EVENTS_PER_GROUP), 4 * parallelism)
    blocks = (
        points.groupBy(*TICK_COLUMNS, "spot", "size")
        .count()
        .withColumn(
            "slab", explode_buckets(minute, minute + max_lag, config.slab_minutes)
        )
        .withColumn(
            "tile_y",
            explode_buckets(
                F.col("cell_y") - max_offset, F.col("cell_y") + max_offset, tile_side
            ),
        )
        .withColumn(
            "tile_x",
            explode_buckets(
                F.col("cell_x") - max_offset, F.col("cell_x") + max_offset, tile_side
            ),
        )
        .groupBy(F.pmod(F.xxhash64("tile_y", "tile_x", "slab"), F.lit(num_groups)))
        .applyInArrow(
            lambda tiles: _count_parents_in_tiles(tiling, tiles), _BLOCK_SCHEMA
        )
    )
    return (
        blocks
        if in_blocks
        else blocks.mapInArrow(
            lambda batches: _blocks_to_tick_rows(num_bins, batches), _TICK_SCHEMA
        )
    )


def decode_parent_counts(parents: pa.Array) -> np.ndarray:
    """Decode the binary ``parents`` column into a count matrix with a row per tick and a column per kernel bin."""
    packed = b"".join(parents.to_numpy(zero_copy_only=False))
    return np.frombuffer(packed, _COUNT_DTYPE).reshape(len(parents), -1)


def read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[TickBlock]:
    """Decompress the output of ``count_parents(..., in_blocks=True)``, yielding one block per row."""
    for batch in batches:
        for ticks, parents in zip(batch["ticks"], batch["parents"]):
            row_indices, rows = _decompress_matrix(ticks.as_buffer(), np.int64)
            columns = np.zeros((len(TICK_COLUMNS) + 1, rows.shape[1]), np.int64)
            columns[row_indices] = rows
            yield TickBlock(
                *columns, *_decompress_matrix(parents.as_buffer(), np.float64)
            )


def _blocks_to_tick_rows(
    num_bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in read_blocks(batches):
        counts = np.zeros((len(block.minute), num_bins), _COUNT_DTYPE)
        counts[:, block.steps] = block.parents.T
        yield block.ticks(
            eventos=block.eventos,
            parents=pa.array([row.tobytes() for row in counts], pa.binary()),
        )


def _compress_matrix(matrix: np.ndarray) -> bytes:
    """Compress an integer matrix, downcasting each row to the narrowest dtype that fits. All-zero rows are omitted."""
    row_min = matrix.min(axis=1)
    row_max = matrix.max(axis=1)
    unassigned = (row_min != 0) | (row_max != 0)
    rows_by_dtype = []
    for limits in map(np.iinfo, _PACKED_DTYPES):
        rows_by_dtype.append(
            np.flatnonzero(
                unassigned & (row_min >= limits.min) & (row_max <= limits.max)
            )
        )
        unassigned[rows_by_dtype[-1]] = False
    parts = [
        np.concatenate(rows_by_dtype),
        *(
            matrix[indices].astype(dtype)
            for indices, dtype in zip(rows_by_dtype, _PACKED_DTYPES)
        ),
    ]
    body = b"".join(part.tobytes() for part in parts)
    header = np.array([len(body), matrix.shape[1], *map(len, rows_by_dtype)], np.int64)
    return header.tobytes() + pa.compress(body, _CODEC, asbytes=True)


def _decompress_matrix(packed: pa.Buffer, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Return the original indices and the values of the rows stored by ``_compress_matrix``."""
    header = np.frombuffer(packed, np.int64, 2 + len(_PACKED_DTYPES))
    body_size, num_columns, *row_counts = header.tolist()
    body = pa.decompress(packed[header.nbytes :], body_size, _CODEC)
    row_indices = np.frombuffer(body, np.int64, sum(row_counts))
    parts, offset = [], row_indices.nbytes
    for num_rows, packed_dtype in zip(row_counts, _PACKED_DTYPES):
        parts.append(
            np.frombuffer(body, packed_dtype, num_rows * num_columns, offset).reshape(
                num_rows, num_columns
            )
        )
        offset += parts[-1].nbytes
    return row_indices, np.concatenate(parts, dtype=dtype)


def _choose_tile_side(points: DataFrame, config: KernelConfig) -> int:
    """Return the largest tile side, in cells, within the tick limit per tile and time bucket. Affects partitioning only."""
    cell_counts = points.groupBy(
        *CELL_COLUMNS, F.floor(F.col("minute") / config.slab_minutes).alias("slab")
    ).count()
    tile_counts = (
        cell_counts.withColumn("side", F.explode(F.lit(list(_TILE_SIDES))))
        .groupBy(
            "side",
            "slab",
            *(F.floor(F.col(name) / F.col("side")) for name in CELL_COLUMNS),
        )
        .agg(F.sum(F.least("count", F.lit(config.slab_minutes))).alias("ticks"))
    )
    max_ticks_by_side = tile_counts.groupBy("side").max("ticks").collect()
    return max(
        (side for side, ticks in max_ticks_by_side if ticks <= _TICKS_PER_TILE),
        default=1,
    )


def _count_parents_in_tiles(tiling: _TilingConfig, tiles: pa.Table) -> pa.Table:
    """Count parents for a group of tiles and time buckets from the events in range, and return compressed blocks."""
    side = tiling.side
    bucket_minutes = tiling.slab_minutes
    names = (*TICK_COLUMNS, "tile_y", "tile_x", "slab", "spot", "size", "count")
    cell_y, cell_x, minute, tile_y, tile_x, time_bucket, subcell, mag_class, count = (
        tiles[name].to_numpy() for name in names
    )
    y = (cell_y - tile_y * side).astype(np.int32)
    x = (cell_x - tile_x * side).astype(np.int32)
    minute_offset = minute - time_bucket.astype(np.int64) * bucket_minutes

    def in_tile(row: np.ndarray, column: np.ndarray) -> np.ndarray:
        return (row >= 0) & (row < side) & (column >= 0) & (column < side)

    # Concatenate the timelines on one axis, padded by the maximum lag so that no lag range crosses into another timeline.
    stride = bucket_minutes + max(lag_edges[-1] for lag_edges in tiling.ages.values())
    axes = [values - values.min() for values in (time_bucket, tile_y, tile_x)]
    tile_index = np.ravel_multi_index(axes, [values.max() + 1 for values in axes])
    position = ((tile_index * side + y) * side + x) * stride + minute_offset

    timelines = []
    for (parent_class, ring), lag_edges in tiling.ages.items():
        parent_rows = np.flatnonzero(mag_class == parent_class)
        dy, dx = tiling.offsets[ring][:, :, subcell[parent_rows]]
        in_bounds = in_tile(y[parent_rows] + dy, x[parent_rows] + dx)
        parent_rows = np.broadcast_to(parent_rows, in_bounds.shape)[in_bounds]
        parent_positions = (
            position[parent_rows]
            + (dy[in_bounds].astype(np.int64) * side + dx[in_bounds]) * stride
        )
        order = np.argsort(parent_positions)
        timelines.append(
            (
                parent_positions[order],
                np.r_[0, np.cumsum(count[parent_rows[order]])],
                lag_edges,
            )
        )

    local_rows = np.flatnonzero(in_tile(y, x) & (minute_offset >= 0))
    ticks, first_indices, tick_indices = np.unique(
        position[local_rows], return_index=True, return_inverse=True
    )
    event_counts = np.bincount(tick_indices, count[local_rows]).astype(np.int64)
    tick_matrix = np.stack(
        [
            *(values[local_rows[first_indices]] for values in (cell_y, cell_x, minute)),
            event_counts,
        ]
    )

    blocks = {"ticks": [], "parents": []}
    batch_size = _BLOCKS_PER_BATCH * _TICKS_PER_BLOCK
    for start in range(0, len(ticks), batch_size):
        batch = slice(start, start + batch_size)
        parent_counts = [
            end_total - start_total
            for parent_positions, totals, lag_edges in timelines
            for end_total, start_total in pairwise(
                _cumulative_total_before(ticks[batch] - lag, parent_positions, totals)
                for lag in lag_edges
            )
        ]
        for name, rows in (
            ("ticks", tick_matrix[:, batch]),
            ("parents", parent_counts),
        ):
            for offset in range(0, len(rows[0]), _TICKS_PER_BLOCK):
                blocks[name].append(
                    _compress_matrix(
                        np.array(
                            [row[offset : offset + _TICKS_PER_BLOCK] for row in rows]
                        )
                    )
                )
    return pa.table(
        {name: pa.array(packed, pa.binary()) for name, packed in blocks.items()}
    )


def _cumulative_total_before(
    query_times: np.ndarray, event_times: np.ndarray, totals: np.ndarray
) -> np.ndarray:
    """Return the cumulative event count before each query time.

    Both time arrays must be sorted. The shorter one is binary-searched in the longer one.
    """
    low, high = event_times.searchsorted(query_times[[0, -1]])
    event_times = event_times[low:high]
    totals = totals[low : high + 1]
    if len(event_times) >= len(query_times):
        return totals[event_times.searchsorted(query_times)]
    return totals.repeat(
        np.diff(
            query_times.searchsorted(event_times, "right"),
            prepend=0,
            append=len(query_times),
        )
    )
