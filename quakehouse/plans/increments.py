"""Ingest exports incrementally, in any order, with the same result as a full load.

Bronze and the quarantine are append-only. Silver is too when the new exports have higher file IDs than those already
loaded, because deduplication keeps each event's first record. A late-arriving export with a lower ID may contain a
first record, so its year partitions are rebuilt from Bronze. Every write is idempotent, and files are marked as loaded
only at the very end, so a failed load is recovered by rerunning it on the same source.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.config import DEFAULT_SETTINGS, Settings
from quakehouse.operators import revisions, silver
from quakehouse.operators.relational import isin_integers, union_all
from quakehouse.plans.layers import now
from quakehouse.plans.maintenance import (
    mark_stale,
    partitions,
    recover_silver,
    refresh_outputs,
    overwrite_years,
    get_distinct_years,
)
from quakehouse.plans.publishing import refresh_table_metadata
from quakehouse.schemas import EVENT_KEY, EXPORT_ORDER_COLUMNS
from quakehouse.session import run_concurrently
from quakehouse.sources import exports, landing
from quakehouse.sources.lake import Lake
from quakehouse.sources.scratch import scratch_scope, stage

_MOST_NAMED_FILES = 10_000
# Above that limit, file IDs are encoded in a bitmap of at most 1 MB. Using seven bits keeps each byte valid ASCII.
_FLAGS_PER_BYTE = 7
_MAX_BITMAP_FLAGS = _FLAGS_PER_BYTE * 2**20


def land_exports(
    lake: Lake, source: str | DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> None:
    """Land new exports and append them to the manifest, for the stream or the next ``ingest_exports`` to load."""
    with scratch_scope(lake.spark):
        lake.manifest.append(_land_new_exports(lake, source, settings, now()))


def ingest_exports(
    lake: Lake,
    source: str | DataFrame,
    states: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[int]:
    """Load new exports, and any landed but not yet loaded, through every layer. Return the affected years.

    ``source`` is a path or a DataFrame as returned by ``landing.deliveries``. The lake may be empty.
    """
    run_time = now()
    with scratch_scope(lake.spark):
        new_files = _land_new_exports(lake, source, settings, run_time)
        files = find_pending_files(
            lake, union_all([lake.manifest.read_so_far(), new_files])
        )
        years = []
        if not (files.isEmpty() and lake.loaded.is_complete()):
            lines = exports.scan_lines(lake.spark.read, lake.landing, settings).where(
                _file_pruning_predicate(files)
            )
            years = load_exports(
                lake,
                exports.Exports.index(lines, settings, files),
                files,
                states,
                run_time,
            )
        lake.manifest.append(new_files)
    return years


def find_pending_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Return the files that have not been loaded yet, as a staged DataFrame."""
    return stage(files.join(lake.loaded.read_so_far(), "id_archivo", "left_anti"))


def append_to_bronze(
    lake: Lake, rows: DataFrame, rejected_files: DataFrame, files: DataFrame
) -> None:
    """Append the files' rows to Bronze and record the rejected files, skipping what an earlier attempt wrote."""
    run_concurrently(
        lake.spark,
        lambda: lake.bronze.append_missing(
            rows, EXPORT_ORDER_COLUMNS, among=_file_pruning_predicate(files)
        ),
        lambda: lake.set_aside.append_missing(rejected_files, ["id_archivo"]),
    )


def load_exports(
    lake: Lake,
    landed: exports.Exports,
    files: DataFrame,
    states: DataFrame,
    run_time: str,
) -> list[int]:
    """Load landed files through every layer and refresh the reports. Return the affected years."""
    if lake.loaded.is_complete():
        recover_silver(lake)
    settings = landed.settings
    bronze = stage(landed.records(run_time))
    records = silver.parse_records(silver.bronze_to_raw_records(bronze), settings)
    rejected = silver.rejected(records, EXPORT_ORDER_COLUMNS)
    years, *_ = run_concurrently(
        lake.spark,
        lambda: get_distinct_years(
            silver.with_derived_columns(silver.filter_valid(records))
        ),
        lambda: append_to_bronze(lake, bronze, landed.set_aside(files), files),
        lambda: lake.quarantine().append_missing(
            rejected, EXPORT_ORDER_COLUMNS, among=_file_pruning_predicate(files)
        ),
    )
    if _are_latest_files(lake, files, years):
        mark_stale(lake, years)
        events = silver.clean_records(records, states, EXPORT_ORDER_COLUMNS)
        lake.silver.append_missing(
            events, EVENT_KEY, among=isin_integers("anio", years)
        )
        refresh_table_metadata(lake, lake.silver)
    else:
        _rebuild_years(lake, years, states, settings)
    refresh_outputs(lake, settings)
    lake.loaded.append(files)
    return years


def already_loaded_predicate(lake: Lake) -> Column:
    """Build a predicate on ``id_archivo`` that matches only already loaded files, so that a scan can skip them."""
    loaded = lake.loaded.read_so_far()
    min_id, max_id = loaded.agg(F.min("id_archivo"), F.max("id_archivo")).first()
    return (
        F.lit(False)
        if min_id is None
        else _is_in_file_bitmap(loaded, min_id, max_id).otherwise(False)
    )


def _is_in_file_bitmap(files: DataFrame, min_id: int, max_id: int) -> Column:
    """Test whether ``id_archivo`` is in ``files``. Chain ``otherwise`` to handle IDs outside the bitmap's range."""
    file_id = F.col("id_archivo")
    max_id = min(max_id, min_id + _MAX_BITMAP_FLAGS - 1)
    byte = F.floor((file_id - min_id) / _FLAGS_PER_BYTE)
    bit = ((file_id - min_id) % _FLAGS_PER_BYTE).cast("int")
    mask = F.call_function("shiftleft", F.lit(1), bit)
    offsets, values = (
        files.where(file_id.between(min_id, max_id))
        .groupBy(byte)
        .agg(F.bit_or(mask))
        .toArrow()
        .columns
    )
    bitmap = np.zeros((max_id - min_id) // _FLAGS_PER_BYTE + 1, np.uint8)
    bitmap[offsets.to_numpy()] = values.to_numpy()
    flags = F.ascii(
        F.substring(F.lit(bitmap.tobytes()), byte.cast("int") + 1, 1).cast("string")
    )
    return F.when(file_id.between(min_id, max_id), F.getbit(flags, bit) == 1)


def _file_pruning_predicate(files: DataFrame) -> Column:
    """Build a predicate that matches these files and prunes others, including those in gaps in the ID range."""
    min_id, max_id, count = files.agg(
        F.min("id_archivo"), F.max("id_archivo"), F.count("id_archivo")
    ).first()
    if count > _MOST_NAMED_FILES:
        return F.col("id_archivo").between(min_id, max_id) & _is_in_file_bitmap(
            files, min_id, max_id
        ).otherwise(True)
    return isin_integers(
        "id_archivo", [file_id for (file_id,) in files.select("id_archivo").collect()]
    )


def _are_latest_files(lake: Lake, files: DataFrame, years: list[int]) -> bool:
    """Return whether no other file with records in these years has an ID above the lowest ID in ``files``."""
    min_id = files.agg(F.min("id_archivo")).first()[0]
    later_rows = lake.bronze.read_partitions(partitions(years)).where(
        F.col("id_archivo") > min_id
    )
    return later_rows.join(files, "id_archivo", "left_anti").isEmpty()


def _rebuild_years(
    lake: Lake, years: list[int], states: DataFrame, settings: Settings
) -> None:
    """Rebuild Silver's year partitions from Bronze, preserving revisions from previously merged notices."""
    raw = silver.bronze_to_raw_records(lake.bronze.read_partitions(partitions(years)))
    events = silver.clean_records(
        silver.parse_records(raw, settings), states, EXPORT_ORDER_COLUMNS
    )
    revised = lake.revised_silver.read_partitions(partitions(years)).where(
        F.col("id_aviso").isNotNull()
    )
    overwrite_years(
        lake,
        events if revised.isEmpty() else revisions.latest_per_event(events, revised),
        years,
    )


def _land_new_exports(
    lake: Lake, source: str | DataFrame, settings: Settings, run_time: str
) -> DataFrame:
    """Land the exports whose IDs are not in the manifest, and return their manifest rows as a staged DataFrame."""
    manifest = lake.manifest.read_so_far()
    if isinstance(source, str):
        source = landing.deliveries(
            lake.spark,
            source,
            first_id=(manifest.agg(F.max("id_archivo")).first()[0] or 0) + 1,
        )
    if "contenido" in source.columns:
        source = source.join(manifest, "id_archivo", "left_anti")
    return stage(
        landing.land(source, lake.landing, run_time, settings).hint("rebalance")
    )
