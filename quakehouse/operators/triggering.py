"""A self-exciting space-time model in which every earthquake raises the rate of later ones nearby (Ogata, 1998).

The rate in a grid cell is a background rate plus a contribution from each earlier event in or near that cell. The
triggering kernel is non-parametric: piecewise constant over bins of the earlier event's magnitude, distance and time
lag (Marsan and Lengline, 2008). An event's rate therefore depends only on the number of earlier events in each bin.
These counts are computed once, and each expectation-maximisation (EM) iteration is a single aggregation over them.
"""

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.functions.dates import to_timestamp
from quakehouse.operators.grid import stage_timed_points
from quakehouse.operators.parents import (
    CELL_COLUMNS,
    MINUTES_PER_DAY,
    TICK_COLUMNS,
    TickBlock,
    KernelConfig,
    KernelBin,
    count_parents,
    read_blocks,
)
from quakehouse.operators.relational import skew_join
from quakehouse.session import register_pickle_by_value, run_concurrently
from quakehouse.sources.lookups import create_literal_df
from quakehouse.sources.scratch import stage

log = logging.getLogger(__name__)

register_pickle_by_value(__name__)

KERNEL_SCHEMA = {
    "magnitud_desde": "double",
    "hasta_grados": "double",
    "desde_minutos": "int",
    "hasta_minutos": "int",
    "tasa_diaria": "double",
    "replicas_esperadas": "double",
}

_PARTIAL_SUMS_SCHEMA = "parameter long, gradient double, logs double"
_TICK_RATES_SCHEMA = (
    "cell_y long, cell_x long, minute long, tasa_fondo double, tasa_inducida double"
)
_DAYS_PER_YEAR = 365.25
_EPSILON = 1e-300


class TriggeringFit(NamedTuple):
    """The fitted triggering model.

    ``events`` holds, for each event with an event time, the background and triggered rates of its cell at that time, in
    events per day, and its aftershock probability. ``kernel`` holds, for each bin, the rate that one earlier event adds
    to a cell and its expected number of aftershocks. ``log_likelihoods`` is the log-likelihood history. If the fit was
    still improving at the last iteration, ``converged`` is false, as is the ``convergio`` column of both tables.
    """

    events: DataFrame
    kernel: DataFrame
    log_likelihoods: list[float]
    converged: bool


def fit_triggering(
    events: DataFrame,
    design: KernelConfig = KernelConfig(),
    tolerance: float = 1e-4,
    max_iterations: int = 100,
) -> TriggeringFit:
    """Fit the model, stopping when an iteration improves the log-likelihood per event by less than ``tolerance``."""
    points = design.place(stage_timed_points(events))
    likelihood = _Likelihood(points, design)
    parameters, history, converged = _maximise_likelihood(
        likelihood, tolerance, max_iterations
    )

    background_rate = F.col("tasa_fondo")
    triggered_rate = F.col("tasa_inducida")
    rates = stage(
        likelihood.ticks.mapInArrow(
            partial(_compute_tick_rates, likelihood.background, parameters),
            _TICK_RATES_SCHEMA,
        )
    )
    scored_events = skew_join(points, rates, TICK_COLUMNS).select(
        "fila",
        to_timestamp(F.col("t")).alias("instante"),
        "magnitud",
        *CELL_COLUMNS,
        background_rate,
        triggered_rate,
        (triggered_rate / (background_rate + triggered_rate)).alias("prob_replica"),
    )
    kernel_rows = (
        _build_kernel_row(design, kernel_bin, rate)
        for kernel_bin, rate in zip(design.steps, parameters.tolist())
    )
    tables = scored_events, create_literal_df(
        events.sparkSession, kernel_rows, KERNEL_SCHEMA
    )
    return TriggeringFit(
        *(table.withColumn("convergio", F.lit(converged)) for table in tables),
        history,
        converged,
    )


def _build_kernel_row(
    design: KernelConfig, kernel_bin: KernelBin, rate: float
) -> tuple:
    min_magnitude = design.magnitudes[kernel_bin.size - 1] if kernel_bin.size else None
    expected_aftershocks = rate * kernel_bin.days * design.mean_cells(kernel_bin.ring)
    return (
        min_magnitude,
        design.rings[kernel_bin.ring] * design.degrees,
        kernel_bin.after,
        kernel_bin.until,
        rate,
        expected_aftershocks,
    )


def _compute_exposure_days(points: DataFrame, design: KernelConfig) -> np.ndarray:
    """Return each kernel bin's exposure in days, summed over all events and cells and truncated at the catalogue end."""
    with_remaining = points.withColumn(
        "left", points.agg(F.max("minute")).scalar() - F.col("minute")
    )
    cumulative_exposure = (
        F.sum(F.least("left", F.lit(lag))) for lag in (0, *design.minutes)
    )
    days = np.zeros(
        (len(design.magnitudes) + 1, len(design.rings), len(design.minutes))
    )
    # Safe to collect: the kernel config bounds the result to one row per magnitude class and sub-cell position.
    for magnitude_class, subcell, *minutes in (
        with_remaining.groupBy("size", "spot").agg(*cumulative_exposure).collect()
    ):
        cells_per_ring = np.bincount(
            [cell.ring for cell in design.neighbours if cell.spot == subcell],
            minlength=len(design.rings),
        )
        days[magnitude_class] += np.outer(
            cells_per_ring, np.diff(minutes) / MINUTES_PER_DAY
        )
    return np.array(
        [
            days[
                kernel_bin.size, kernel_bin.ring, design.minutes.index(kernel_bin.until)
            ]
            for kernel_bin in design.steps
        ]
    )


def _compute_daily_shares(points: DataFrame) -> dict[int, float]:
    """Return, for each year, the average fraction of all events per day. The first and last years may be partial."""
    timestamp = to_timestamp(F.col("minute") * 60)
    day = F.dayofyear(timestamp)
    per_year = points.groupBy(F.year(timestamp).alias("anio")).agg(
        F.count("*").alias("eventos"), F.min(day), F.max(day)
    )
    year_stats = sorted(per_year.collect())
    total = sum(row.eventos for row in year_stats)
    shares = {}
    for year, count, first_day, last_day in year_stats:
        period_start = first_day - 1 if year == year_stats[0].anio else 0
        period_end = (
            last_day if year == year_stats[-1].anio else max(_DAYS_PER_YEAR, last_day)
        )
        shares[year] = count / total / (period_end - period_start)
    return shares


class _BackgroundLookup:
    """Maps each tick to its cell's parameter index and its year's daily share. ``cells`` must be sorted."""

    def __init__(self, first_parameter: int, cells: pa.Table, shares: dict[int, float]):
        self.first_parameter = first_parameter
        self.cells = self._key(*(cells[name].to_numpy() for name in CELL_COLUMNS))
        years = (np.array(list(shares), np.int64) - 1970).astype("datetime64[Y]")
        self.first_minutes = years.astype("datetime64[m]").astype(np.int64)
        self.shares = np.array(list(shares.values()))

    @staticmethod
    def _key(cell_y: np.ndarray, cell_x: np.ndarray) -> np.ndarray:
        return cell_y * 2**32 + cell_x

    def of(self, block: TickBlock) -> tuple[np.ndarray, np.ndarray]:
        param_index = self.first_parameter + self.cells.searchsorted(
            self._key(block.cell_y, block.cell_x)
        )
        return (
            param_index,
            self.shares[self.first_minutes.searchsorted(block.minute, "right") - 1],
        )


def _compute_tick_rates(
    background: _BackgroundLookup,
    parameters: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in read_blocks(batches):
        param_index, share = background.of(block)
        yield block.ticks(
            tasa_fondo=parameters[param_index] * share,
            tasa_inducida=parameters[block.steps] @ block.parents,
        )


def _compute_partial_sums(
    background: _BackgroundLookup,
    parameters: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the sum of log rates per cell for one partition's events, and the gradient of their total."""
    gradient = np.zeros(len(parameters))
    log_rate_sums = np.zeros(len(parameters))
    for block in read_blocks(batches):
        param_index, share = background.of(block)
        rate = parameters[param_index] * share + parameters[block.steps] @ block.parents
        weight = block.eventos / rate
        run_starts = np.flatnonzero(np.r_[True, param_index[1:] != param_index[:-1]])
        gradient[block.steps] += block.parents @ weight
        np.add.at(
            gradient,
            param_index[run_starts],
            np.add.reduceat(weight * share, run_starts),
        )
        np.add.at(
            log_rate_sums,
            param_index[run_starts],
            np.add.reduceat(block.eventos * np.log(rate), run_starts),
        )
    (nonzero_indices,) = gradient.nonzero()
    yield pa.record_batch(
        {
            "parameter": nonzero_indices,
            "gradient": gradient[nonzero_indices],
            "logs": log_rate_sums[nonzero_indices],
        }
    )


class _Likelihood:
    """The catalogue's likelihood for a parameter vector: one rate per kernel bin, then one background count per cell.

    Seismic networks detect more events as they grow, so each cell's background follows the yearly distribution of all
    events. Only parameter-sized results are collected to the driver, and their length is bounded by the grid.
    """

    def __init__(self, points: DataFrame, design: KernelConfig):
        self.spark = points.sparkSession
        self.steps = design.steps
        cells, exposure_days, shares = run_concurrently(
            self.spark,
            points.groupBy(*CELL_COLUMNS).count().toArrow,
            partial(_compute_exposure_days, points, design),
            partial(_compute_daily_shares, points),
        )
        cells = cells.sort_by([(name, "ascending") for name in CELL_COLUMNS])
        self.cell_events = cells["count"].to_numpy()
        self.events = int(self.cell_events.sum())
        # Total expected event count per unit of each parameter.
        self.exposure = np.concatenate([exposure_days, np.ones(len(cells))])

        self.background = _BackgroundLookup(len(self.steps), cells, shares)
        self.ticks = stage(count_parents(points, design, self.events, in_blocks=True))

    def _from_expected(self, expected_events: np.ndarray) -> np.ndarray:
        return (
            expected_events / np.where(self.exposure > 0, self.exposure, np.inf)
        ).clip(_EPSILON)

    def start(self) -> np.ndarray:
        """Return initial parameters, with half of the events as background and half split evenly across kernel bins."""
        events_per_bin = np.full(len(self.steps), self.events / len(self.steps))
        return self._from_expected(
            np.concatenate([events_per_bin, self.cell_events]) / 2
        )

    def iterate(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Run one EM iteration and return the log-likelihood of ``parameters`` and the updated parameters."""
        partial_sums = self.ticks.mapInArrow(
            partial(_compute_partial_sums, self.background, parameters),
            _PARTIAL_SUMS_SCHEMA,
        )
        sums = partial_sums.groupBy("parameter").sum("gradient", "logs").toArrow()
        param_index, gradient, log_rate_sums = (
            column.to_numpy() for column in sums.columns
        )
        expected_events = parameters * np.bincount(
            param_index, gradient, len(parameters)
        )
        return float(
            log_rate_sums.sum() - parameters @ self.exposure
        ), self._from_expected(expected_events)


def _maximise_likelihood(
    likelihood: _Likelihood, tolerance: float, max_iterations: int
) -> tuple[np.ndarray, list[float], bool]:
    """Run adaptive overrelaxed EM, whose step size grows while the likelihood improves (Salakhutdinov and Roweis, 2003)."""
    trial_params = accepted_params = likelihood.start()
    history: list[float] = []
    step_size = 1.0
    for _ in range(max_iterations if likelihood.events else 0):
        log_likelihood, em_params = likelihood.iterate(trial_params)
        if step_size > 1 and log_likelihood < history[-1]:
            trial_params, step_size = accepted_params, 1.0
            continue
        history.append(log_likelihood)
        accepted_params = em_params
        if (
            len(history) > 1
            and log_likelihood - history[-2] < tolerance * likelihood.events
        ):
            return accepted_params, history, True
        step_size = min(step_size * 1.25, 1.8)
        trial_params = (
            em_params * (em_params / trial_params).clip(0.1, 10) ** (step_size - 1)
        ).clip(_EPSILON)
    if history:
        log.warning(
            "The triggering model was still improving after %d iterations",
            max_iterations,
        )
    return accepted_params, history, not history
