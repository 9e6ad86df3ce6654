"""File-based tables with a declared schema."""

import logging
import secrets
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    Observation,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F

from quakehouse.schemas import Schema, to_ddl
from quakehouse.sources import files

log = logging.getLogger(__name__)

Partition = tuple[int, ...]

_MAX_ROWS_PER_FILE = 2**36


class MissingTableError(FileNotFoundError):
    """Raised when a table does not exist or its last write did not complete."""


@dataclass(frozen=True)
class Table:
    """A table stored in one folder. Partition columns are integers, and a prefix of their values identifies a partition.

    Rows are sorted by ``sort_by`` within each partition, so filters on those columns can skip most row groups.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    sort_by: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    def is_complete(self) -> bool:
        """Return whether the last ``replace`` and all subsequent ``update_partitions`` calls completed."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS") and not self._pending()

    def require(self) -> None:
        """Raise ``MissingTableError`` unless the table is complete."""
        self._refuse_if_pending()
        if not self.is_complete():
            raise MissingTableError(
                f"{self.name} is missing or half written at {self.path}; run the job that builds it"
            )

    def read(self) -> DataFrame:
        """Read all rows, including the partition columns. The table must be complete."""
        self.require()
        return self._reader().load(self.path).select(*self.schema)

    def read_numbered(self, id_column: str) -> DataFrame:
        """Read all rows with a unique ID derived from the file and row index, so it is stable across scans."""
        self.require()
        df = self._reader().load(self.path)
        path_depth = len(self.partition_by) + 1
        files_df = files.list_input_files(df).select(
            F.substring_index("uri", "/", -path_depth).alias("file")
        )
        numbered_files_df = files_df.withColumn(
            "file_number", F.row_number().over(Window.orderBy("file")) - 1
        )
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -path_depth
        ).alias("file")
        row_id = F.col("file_number") * _MAX_ROWS_PER_FILE + F.col("row_index")
        indexed_df = df.select("*", relative_path, "_metadata.row_index")
        return indexed_df.join(numbered_files_df, "file").select(
            row_id.alias(id_column), *self.schema
        )

    def read_so_far(self) -> DataFrame:
        """Read the rows committed so far, or an empty DataFrame if a stream has not written any yet."""
        return self.read_partitions([()])

    def read_partitions(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the given partitions without listing the files of other partitions."""
        self._refuse_if_pending()
        folders = [
            folder
            for folder in map(self._folder, sorted(set(partitions)))
            if files.exists(self.spark, folder)
        ]
        if not folders:
            return self._no_rows()
        return (
            self._reader()
            .option("basePath", self.path)
            .load(folders)
            .select(*self.schema)
        )

    def entries(self, partition: Partition = ()) -> int:
        """Count the files and subfolders directly under a partition folder."""
        file_system, hadoop_path = files.resolve_path(
            self.spark, self._folder(partition)
        )
        return (
            len(file_system.listStatus(hadoop_path))
            if file_system.exists(hadoop_path)
            else 0
        )

    def replace(self, rows: DataFrame, laid_out: bool = False) -> int:
        """Overwrite the whole table, even if ``rows`` is empty, and return the number of rows written.

        Set ``laid_out`` to skip the shuffle when each task already holds only a few table partitions.
        """
        observation = Observation()
        rows = rows.select(*self.schema) if laid_out else self._laid_out(rows)
        observed_df = rows.observe(observation, F.count(F.lit(1)).alias("rows"))
        self._writer(observed_df, "static").partitionBy(*self.partition_by).save(
            self.path
        )
        row_count = observation.get["rows"]
        log.info("%s: %d rows written", self.name, row_count)
        return row_count

    def append(self, rows: DataFrame) -> None:
        """Append rows, creating the table if it does not exist."""
        writer = (
            self._writer(self._laid_out(rows), "static")
            .mode("append")
            .partitionBy(*self.partition_by)
        )
        # With the default attempt ID, this job would also commit task output left behind by a crashed job.
        writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        ).save(self.path)

    def append_missing(
        self, rows: DataFrame, key_columns: Sequence[str], among: Column | None = None
    ) -> None:
        """Idempotently append the rows whose key is not yet in the table. Key comparison is null-safe.

        ``among`` is a filter that prunes the scan of existing rows. It must match every stored row that shares a key
        with ``rows``.
        """
        existing_df = (
            self.read_so_far() if among is None else self.read_so_far().where(among)
        )
        existing_keys_df = existing_df.select(
            F.struct(*key_columns).alias("stored_key")
        )
        self.append(
            rows.join(
                existing_keys_df,
                F.struct(*key_columns) == F.col("stored_key"),
                "left_anti",
            )
        )

    def replace_partitions(
        self, rows: DataFrame, noting: Sequence[str] = ()
    ) -> set[Partition]:
        """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite.

        Returns the distinct tuples of partition values written, extended with the integer columns in ``noting``. A
        crash can lose these partitions, so ``rows`` must not be derived from them; see ``update_partitions``.
        """
        observation = Observation()
        partition_names = F.collect_set(
            F.concat_ws("/", *self.partition_by, *noting)
        ).alias("names")
        observed_df = self._laid_out(rows).observe(observation, partition_names)
        self._writer(observed_df, "dynamic").partitionBy(*self.partition_by).save(
            self.path
        )
        return {tuple(map(int, name.split("/"))) for name in observation.get["names"]}

    def update_partitions(
        self, rows: DataFrame, partitions: Iterable[Partition]
    ) -> None:
        """Overwrite partitions with rows that may be derived from them. Partitions that get no rows are truncated.

        The rows are first written to a staging table, and a marker file records the pending swap. Reads fail until the
        swap completes; after a crash, ``finish_update`` replays it from the staging table.
        """
        self.finish_update()
        self._spare.replace(rows)
        files.write_json_marker(self.spark, self._pending_note, sorted(partitions))
        self.finish_update()

    def finish_update(self) -> None:
        """Complete any partition swap left pending by ``update_partitions``."""
        if not (pending_partitions := self._pending()):
            return
        leaf_partitions = {
            partition
            for partition in pending_partitions
            if len(partition) == len(self.partition_by)
        }
        for partition in pending_partitions - leaf_partitions:
            self._empty(partition)
        for partition in leaf_partitions - self.replace_partitions(self._spare.read()):
            self._empty(partition)
        files.write_json_marker(self.spark, self._pending_note, [])
        self._spare.replace(self._no_rows())
        log.info("%s: %d partitions replaced", self.name, len(pending_partitions))

    @property
    def _spare(self) -> "Table":
        return Table(self.spark, f"{self.path}_pendiente", self.schema)

    @property
    def _pending_note(self) -> str:
        return f"{self.path}/_pending.json"

    def _pending(self) -> set[Partition]:
        """Return the partitions with a pending swap.

        A partially written marker counts as empty, because it is only written before a swap starts or after it ends.
        """
        return set(
            map(tuple, files.read_json_marker(self.spark, self._pending_note) or [])
        )

    def _refuse_if_pending(self) -> None:
        if self._pending():
            raise MissingTableError(
                f"{self.name} is half updated at {self.path}; run the job that was updating it again"
            )

    def _empty(self, partition: Partition) -> None:
        prefix_columns = self.partition_by[: len(partition)]
        subpartition_columns = self.partition_by[len(partition) :]
        if self.entries(partition):
            self._writer(self._no_rows().drop(*prefix_columns), "static").partitionBy(
                *subpartition_columns
            ).save(self._folder(partition))

    def _folder(self, partition: Partition) -> str:
        return "/".join(
            [
                self.path,
                *(
                    f"{name}={value:d}"
                    for name, value in zip(self.partition_by, partition)
                ),
            ]
        )

    def _no_rows(self) -> DataFrame:
        return self.spark.range(0).select(
            *(
                F.lit(None).cast(data_type).alias(name)
                for name, data_type in self.schema.items()
            )
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Rebalance and sort rows for writing, so small partitions get one file and large ones span several tasks."""
        rows = rows.select(*self.schema)
        rows = rows.hint("rebalance", *self.partition_by) if self.partition_by else rows
        return (
            rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
            if self.sort_by
            else rows
        )

    def _reader(self) -> DataFrameReader:
        return self.spark.read.format(self.file_format).schema(to_ddl(self.schema))

    def _writer(self, rows: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        return (
            rows.write.format(self.file_format)
            .mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .option(
                "compression", "snappy" if self.file_format == "parquet" else "none"
            )
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        )
