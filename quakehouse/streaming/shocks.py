"""Spatiotemporal pattern detection on the notice feed: swarms, and aftershocks of strong events.

A shock is keyed by timestamp and epicenter, so duplicate and revised notices of the same shock count once.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quakehouse.config import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    STRONG_MAGNITUDE,
    Settings,
)
from quakehouse.functions.dates import to_timestamp
from quakehouse.functions.geo import grid_cell_columns
from quakehouse.operators import silver
from quakehouse.operators.aftershocks import AFTERSHOCK_RADIUS_KM
from quakehouse.operators.grid import Grid, with_unit_vector
from quakehouse.operators.range_join import range_join
from quakehouse.sources.scratch import stage
from quakehouse.sources.table import Table
from quakehouse.streaming.job import (
    DAY_COLUMN,
    Journal,
    StreamJob,
    to_epoch_day,
    overwrite_days,
)

_SHOCK_KEY_SCHEMA = {"t": "bigint", "latitud": "double", "longitud": "double"}
_CELL_KEY = ["cell_y", "cell_x"]


def _parse_timestamped_notices(stream: DataFrame, settings: Settings) -> DataFrame:
    return silver.filter_valid(silver.parse_records(stream, settings)).where(
        F.col("t").isNotNull()
    )


def _deduplicate_shocks(notices: DataFrame, *extra_keys: str) -> DataFrame:
    return notices.groupBy("periodo", DAY_COLUMN, *_SHOCK_KEY_SCHEMA, *extra_keys).agg(
        F.max("magnitud").alias("magnitud")
    )


class SwarmSessions(StreamJob):
    """Detects swarms by sessionizing the shocks in each grid cell with an inactivity gap.

    Sessions are stored per day, and those that span midnight are merged on read.
    """

    name = "swarms"
    cell_degrees = 0.25
    pause_seconds = 6 * SECONDS_PER_HOUR
    min_shocks = 3

    @cached_property
    def shocks(self) -> Journal:
        """Journal of each micro-batch's shocks, partitioned by event time period."""
        return self._journal(
            "journal", _SHOCK_KEY_SCHEMA | {"magnitud": "double"}, "periodo"
        )

    @cached_property
    def bursts(self) -> Table:
        """Table of each day's swarms, plus smaller sessions that may extend into an adjacent day."""
        schema = dict.fromkeys((*_CELL_KEY, "inicio", "fin", "eventos"), "bigint") | {
            "mag_max": "double"
        }
        return self._daily_table("rachas", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _parse_timestamped_notices(stream, self.settings).select(
            *self._day_and_period(F.col("t")), *_SHOCK_KEY_SCHEMA, "magnitud"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changed = self.shocks.record(_deduplicate_shocks(batch), batch_id)
        if not changed.days:
            return
        # A time bucket as wide as the session gap cannot contain a session boundary, so pre-aggregate before sorting.
        time_buckets = (
            _deduplicate_shocks(self.shocks.read_days(changed))
            .groupBy(
                "periodo",
                DAY_COLUMN,
                *grid_cell_columns(self.cell_degrees),
                F.floor(F.col("t") / self.pause_seconds)
            )
            .agg(
                F.min("t").alias("inicio"),
                F.max("t").alias("fin"),
                F.count("*").alias("eventos"),
                F.max("magnitud").alias("mag_max"),
            )
        )
        padded_start = F.col("inicio") - self.pause_seconds
        padded_end = F.col("fin") + self.pause_seconds
        may_span_midnight = to_epoch_day(padded_start) != to_epoch_day(padded_end)
        sessions = self._joined(
            time_buckets, ["periodo", DAY_COLUMN, *_CELL_KEY]
        ).where(self._is_swarm() | may_span_midnight)
        overwrite_days(self.bursts, sessions, changed)

    def result(self) -> DataFrame:
        swarms = self._joined(self.bursts.read_so_far(), _CELL_KEY).where(
            self._is_swarm()
        )
        return swarms.withColumns(
            {name: to_timestamp(F.col(name)) for name in ("inicio", "fin")}
        )

    def _is_swarm(self) -> Column:
        return F.col("eventos") >= self.min_shocks

    def _joined(self, intervals: DataFrame, partition_keys: Sequence[str]) -> DataFrame:
        """Merge consecutive intervals at most ``pause_seconds`` apart into sessions."""
        window = Window.partitionBy(*partition_keys).orderBy("inicio")
        return (
            intervals.withColumn(
                "after_pause",
                F.col("inicio") - F.lag("fin").over(window) > self.pause_seconds,
            )
            .withColumn("burst", F.count_if("after_pause").over(window))
            .groupBy(*partition_keys, "burst")
            .agg(
                F.min("inicio").alias("inicio"),
                F.max("fin").alias("fin"),
                F.sum("eventos").alias("eventos"),
                F.max("mag_max").alias("mag_max"),
            )
            .drop("burst")
        )


class AftershockMonitor(StreamJob):
    """For each notice of a strong event, counts nearby shocks in the next 24 hours, regardless of arrival order."""

    name = "aftershock_watch"
    _GRID = Grid(1.0, 2 * SECONDS_PER_DAY)
    _WATCHES = {
        "id_aviso": "bigint",
        "instante": "timestamp_ntz",
        "magnitud": "double",
        "replicas": "bigint",
        "mag_max": "double",
    }

    @cached_property
    def shocks(self) -> Journal:
        """Journal of shocks. Notices of strong events stay distinct by ``id_aviso``; the rest are deduplicated by shock key."""
        return self._journal(
            "journal",
            _SHOCK_KEY_SCHEMA | {"id_aviso": "bigint", "magnitud": "double"},
            "periodo",
        )

    @cached_property
    def watches(self) -> Table:
        """Table of the current aftershock count for each monitored notice."""
        return self._daily_table("vigilancia", self._WATCHES)

    def prepare(self, stream: DataFrame) -> DataFrame:
        mainshock_id = F.when(
            F.col("magnitud") >= STRONG_MAGNITUDE, F.col("id_aviso")
        ).alias("id_aviso")
        notices = _parse_timestamped_notices(stream, self.settings)
        return notices.select(
            *self._day_and_period(F.col("t")),
            *_SHOCK_KEY_SCHEMA,
            mainshock_id,
            "magnitud"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changed = self.shocks.record(_deduplicate_shocks(batch, "id_aviso"), batch_id)
        if not changed.days:
            return
        # The aftershock window is 24 hours long, so it extends at most into the next day.
        affected = self._touching(
            {day - offset for day in changed.days for offset in (0, 1)}
        )
        stored_shocks = self.shocks.read_days(
            self._touching({day + offset for day in affected.days for offset in (0, 1)})
        )
        mainshocks = stage(
            stored_shocks.where(F.col("id_aviso").isNotNull() & affected.condition)
            .drop("lote")
            .distinct()
        )
        overwrite_days(
            self.watches,
            self._with_followers(
                mainshocks, with_unit_vector(stage(_deduplicate_shocks(stored_shocks)))
            ),
            affected,
        )

    def _with_followers(self, mainshocks: DataFrame, shocks: DataFrame) -> DataFrame:
        time_bounds = (F.col("t") + 1).alias("start"), (
            F.col("t") + SECONDS_PER_DAY
        ).alias("end")
        searches = self._GRID.searches(
            mainshocks.select("id_aviso", "latitud", "longitud", *time_bounds),
            F.lit(AFTERSHOCK_RADIUS_KM),
        )
        max_magnitude = F.max("magnitud").alias("magnitud")
        matches = range_join(searches, shocks, self._GRID, measures=[max_magnitude])
        aftershock_stats = (
            matches.cells_and_points()
            .groupBy("id_aviso")
            .agg(F.sum("points").alias("replicas"), F.max("magnitud").alias("mag_max"))
        )
        monitored_notices = mainshocks.withColumn("instante", to_timestamp(F.col("t")))
        return monitored_notices.join(aftershock_stats, "id_aviso", "left").fillna(
            0, "replicas"
        )

    def result(self) -> DataFrame:
        return self.watches.read_so_far().select(*self._WATCHES)
