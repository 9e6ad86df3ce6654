"""Streaming ingestion of landed exports into the medallion layers, and of notices into a Silver table."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse import schemas
from quakehouse.functions.dates import to_epoch_seconds
from quakehouse.operators import silver
from quakehouse.operators.relational import first_per_key, union_all
from quakehouse.plans import increments
from quakehouse.plans.layers import now
from quakehouse.schemas import EVENT_KEY, NOTICE_ORDER_COLUMNS
from quakehouse.session import run_concurrently
from quakehouse.sources import exports, files
from quakehouse.sources.table import Table
from quakehouse.streaming.job import (
    MAX_BATCH_BYTES,
    DAY_COLUMN,
    Journal,
    StreamJob,
    create_file_stream_reader,
)

_NOTICE_ORDER_SCHEMA = schemas.select_fields(schemas.NOTICES, *NOTICE_ORDER_COLUMNS)


class BronzeIngest(StreamJob):
    """Loads each ``<id_archivo>.csv`` file in the landing folder into the Bronze layer exactly once.

    Files already loaded by a batch job are skipped, and files without the catalog header are rejected.
    """

    name = "bronze"

    def landed_lines(self, batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
        """Return the source stream of export lines. A file is never split across micro-batches."""
        files.make_folder(self.lake.spark, self.lake.landing)
        return exports.scan_lines(
            create_file_stream_reader(self.lake.spark, batch_bytes),
            self.lake.landing,
            self.settings,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where(~increments.already_loaded_predicate(self.lake))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch_exports = exports.Exports.index(batch, self.settings)
        manifest = self.lake.manifest.read_so_far()
        # A file may land before the manifest lists it, and empty files appear only in the manifest.
        non_empty_files = batch_exports.line_counts().join(
            manifest.select("id_archivo", "archivo"), "id_archivo", "left"
        )
        pending_files = increments.find_pending_files(
            self.lake, union_all([non_empty_files, manifest.where("tamano_bytes = 0")])
        )
        self._load(batch_exports.only(pending_files), pending_files)

    def _load(self, batch_exports: exports.Exports, pending_files: DataFrame) -> None:
        increments.append_to_bronze(
            self.lake,
            batch_exports.records(now()),
            batch_exports.set_aside(pending_files),
            pending_files,
        )

    def result(self) -> DataFrame:
        return self.lake.bronze.read_so_far()


class CatalogIngest(BronzeIngest):
    """Runs each landed file through the same pipeline as a batch job, including quarantine, Silver, Gold and reports."""

    name = "catalog"

    def _load(self, batch_exports: exports.Exports, pending_files: DataFrame) -> None:
        increments.load_exports(
            self.lake, batch_exports, pending_files, self.states, now()
        )

    def result(self) -> DataFrame:
        return self.lake.silver.read_so_far()


class FirstReports(StreamJob):
    """Maintains a Silver table of each event's earliest valid notice, by issue order rather than arrival order.

    The table is partitioned by year and month, so a micro-batch rewrites only the months containing its events.
    """

    name = "silver"

    @cached_property
    def reports(self) -> Journal:
        """Journal of the earliest valid notice per event in each micro-batch."""
        return self._journal(
            "journal", schemas.SILVER | _NOTICE_ORDER_SCHEMA, "anio", "mes"
        )

    @cached_property
    def events(self) -> Table:
        """The Silver table."""
        return self._table(
            "sismos_clean",
            schemas.SILVER | schemas.select_fields(_NOTICE_ORDER_SCHEMA, "id_aviso"),
            "anio",
            "mes",
        )

    @cached_property
    def quarantine(self) -> Journal:
        return self._journal(
            "avisos_rechazados", _NOTICE_ORDER_SCHEMA | schemas.QUARANTINE, "periodo"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return silver.parse_records(stream, self.settings)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        def upsert_first_reports() -> None:
            earliest = silver.clean_records(
                batch, self.states, NOTICE_ORDER_COLUMNS
            ).withColumn(DAY_COLUMN, F.unix_date("fecha_local"))
            if months := self.reports.record(earliest, batch_id).periods:
                self.events.replace_partitions(
                    first_per_key(
                        self.reports.read(months), EVENT_KEY, NOTICE_ORDER_COLUMNS
                    )
                )

        def quarantine_rejected() -> None:
            """Quarantine notices outside the bounding box, deduplicated by notice ID."""
            issue_date_columns = self._day_and_period(
                to_epoch_seconds(F.col("emitido"))
            )
            rejected = silver.rejected(batch, NOTICE_ORDER_COLUMNS).select(
                "*", *issue_date_columns
            )
            self.quarantine.record_unseen(rejected, "id_aviso", batch_id)

        run_concurrently(self.lake.spark, upsert_first_reports, quarantine_rejected)

    def result(self) -> DataFrame:
        return self.events.read_so_far()
