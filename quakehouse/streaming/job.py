"""Shared infrastructure for streaming jobs: starting and resuming queries, and journaling micro-batches."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from quakehouse.config import DEFAULT_SETTINGS, SECONDS_PER_DAY, Settings
from quakehouse.operators.relational import isin_integers, union_all
from quakehouse.schemas import NOTICES, Schema, to_ddl
from quakehouse.sources.lake import Lake
from quakehouse.sources.lookups import build_mexican_states_df
from quakehouse.sources.scratch import scratch_scope, stage
from quakehouse.sources.table import Partition, Table

# Each micro-batch recomputes its affected days, so a backlog is cheaper to process in a few large batches.
MAX_BATCH_BYTES = 1024**4
PERIOD_DAYS = 32
FOLDERS_PER_PERIOD = 16

# Column holding the row's epoch day (days since 1970-01-01).
DAY_COLUMN = "jornada"


def create_file_stream_reader(
    spark: SparkSession, batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Create a reader that ingests every new file. By default, Spark skips files a week older than the newest one."""
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="365000d"
    )


def read_notice_stream(
    spark: SparkSession, path: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream notices from a single Parquet file, or from a folder that may receive new files."""
    folder, separator, name = path.rstrip("/").rpartition("/")
    # The file source requires a folder or a glob, and this glob matches either a file or a folder with that name.
    glob_pattern = f"{folder}{separator}{{{name}}}"
    return (
        create_file_stream_reader(spark, batch_bytes)
        .schema(to_ddl(NOTICES))
        .parquet(glob_pattern)
    )


def to_epoch_day(seconds: Column) -> Column:
    return F.floor(seconds / SECONDS_PER_DAY).cast("int").alias(DAY_COLUMN)


class AffectedPartitions(NamedTuple):
    """Affected days and the partitions that contain them. Both sets are bounded by the date range, not the row count."""

    days: set[int]
    periods: set[Partition]

    @property
    def condition(self) -> Column:
        return isin_integers(DAY_COLUMN, self.days)


@dataclass(frozen=True)
class Journal:
    """An append-only table partitioned by period and batch. A retried batch overwrites its own partitions.

    When a period has too many batch partitions, the earlier ones are compacted into a single snapshot sorted by day.
    This bounds the number of folders each batch reads and lets it skip the row groups of unaffected days.
    """

    table: Table

    def record(self, rows: DataFrame, batch_id: int) -> AffectedPartitions:
        """Write a batch's rows and return the affected days and partitions."""
        self.table.finish_update()
        written_partitions = self.table.replace_partitions(
            rows.withColumn("lote", F.lit(batch_id).cast("bigint")), noting=[DAY_COLUMN]
        )
        affected = AffectedPartitions(
            {values[-1] for values in written_partitions},
            {values[:-2] for values in written_partitions},
        )
        if batch_id >= FOLDERS_PER_PERIOD:
            self._fold_crowded(affected.periods, batch_id)
        return affected

    def record_unseen(self, rows: DataFrame, key: str, batch_id: int) -> None:
        """Write one row per key not seen in an earlier batch. Rows that share a key must be exact duplicates."""
        self.table.finish_update()
        deduplicated_df = stage(rows.distinct())
        partition_days = (
            deduplicated_df.select(*self.table.partition_by[:-1], DAY_COLUMN)
            .distinct()
            .collect()
        )
        existing_df = self.read_days(
            AffectedPartitions(
                {row[-1] for row in partition_days},
                {row[:-1] for row in partition_days},
            )
        )
        self.record(
            deduplicated_df.join(
                existing_df.where(F.col("lote") < batch_id), key, "left_anti"
            ),
            batch_id,
        )

    def read(self, periods: Iterable[Partition] = ((),)) -> DataFrame:
        """Read the given periods (all by default). ``lote`` is the row's batch ID, or the last one in its snapshot."""
        return self.table.read_partitions(periods)

    def read_days(self, affected: AffectedPartitions) -> DataFrame:
        return self.read(affected.periods).where(affected.condition)

    def _fold_crowded(self, periods: set[Partition], batch_id: int) -> None:
        """Compact periods with too many folders. The current batch stays separate because it may still be retried."""
        if periods_to_compact := {
            period
            for period in periods
            if self.table.entries(period) > FOLDERS_PER_PERIOD
        }:
            compacted_df = self.read(periods_to_compact).withColumn(
                "lote", F.greatest("lote", F.lit(batch_id - 1))
            )
            self.table.update_partitions(compacted_df, periods_to_compact)


def overwrite_days(table: Table, rows: DataFrame, affected: AffectedPartitions) -> None:
    """Overwrite the affected days of a table with ``rows``, preserving all other days."""
    table.finish_update()
    if table.entries():
        unaffected_df = table.read_partitions(affected.periods).where(
            ~affected.condition
        )
        table.update_partitions(union_all([unaffected_df, rows]), affected.periods)
    else:
        table.replace_partitions(rows)


class StreamJob(ABC):
    """Base class for streaming jobs, which store their tables and checkpoint under ``streams/<name>`` in a lake.

    A restarted job resumes from its checkpoint. A smaller ``period_days`` rewrites less data per batch but creates more
    files. It must not change after the job's first run.
    """

    name: str

    def __init__(
        self,
        lake: Lake,
        states: DataFrame | None = None,
        settings: Settings = DEFAULT_SETTINGS,
        period_days: int = PERIOD_DAYS,
    ):
        self.lake = lake
        self.settings = settings
        self.period_days = period_days
        self._states = states

    @property
    def states(self) -> DataFrame:
        """The state lookup table, defaulting to the built-in Mexican states."""
        return (
            build_mexican_states_df(self.lake.spark)
            if self._states is None
            else self._states
        )

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the stateless, row-level transformations to the stream."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's currently stored result."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or with ``availableNow`` if none is given."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self._apply_and_tidy)
            .option(
                "checkpointLocation", f"{self.lake.root}/streams/{self.name}/checkpoint"
            )
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _apply_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.lake.spark):
            self.apply(batch_df, batch_id)

    def _table(self, name: str, schema: Schema, *partition_by: str) -> Table:
        full_schema = schema | dict.fromkeys(partition_by, "int")
        return self.lake.table(
            f"streams/{self.name}/{name}", full_schema, *partition_by
        )

    def _daily_table(self, name: str, schema: Schema) -> Table:
        """Define a table with a day column, partitioned by period, for use with ``overwrite_days``."""
        return self._table(name, schema | {DAY_COLUMN: "int"}, "periodo")

    def _journal(self, name: str, schema: Schema, *period_columns: str) -> Journal:
        full_schema = (
            schema
            | dict.fromkeys((DAY_COLUMN, *period_columns), "int")
            | {"lote": "bigint"}
        )
        table = self.lake.table(
            f"streams/{self.name}/{name}", full_schema, *period_columns, "lote"
        )
        return Journal(replace(table, sort_by=(DAY_COLUMN,)))

    def _day_and_period(self, seconds: Column) -> tuple[Column, Column]:
        return to_epoch_day(seconds), F.floor(
            to_epoch_day(seconds) / self.period_days
        ).cast("int").alias("periodo")

    def _touching(self, days: set[int]) -> AffectedPartitions:
        return AffectedPartitions(days, {(day // self.period_days,) for day in days})
