"""Jobs that update the layers incrementally by rewriting only the affected years.

All records of an event share its date, so each year partition of Silver can be rebuilt independently.

After a crash, rerun the job to recover. Reads of Silver fail while a partition swap is in progress, and years are
marked stale before they change, so that Gold and the reports cannot silently fall out of date.
"""

from collections.abc import Callable, Collection, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quakehouse.config import DEFAULT_SETTINGS, Settings
from quakehouse.operators import changes, gold, revisions, silver
from quakehouse.operators.relational import union_all
from quakehouse.plans import publishing
from quakehouse.plans.layers import (
    GOLD_SPECS,
    build_gold,
    build_quarantine,
    get_gold_specs,
    write_gold,
)
from quakehouse.schemas import (
    CATALOG_ORDER_COLUMNS,
    EXPORT_ORDER_COLUMNS,
    NOTICE_ORDER_COLUMNS,
)
from quakehouse.session import run_concurrently
from quakehouse.sources import files
from quakehouse.sources.lake import Lake
from quakehouse.sources.scratch import scratch_scope, stage, stage_result
from quakehouse.sources.table import Partition, Table


def partitions(years: Collection[int]) -> list[Partition]:
    return [(year,) for year in years]


def get_distinct_years(events: DataFrame) -> list[int]:
    """Return the sorted distinct event years. Safe to collect: there are fewer than 10,000 four-digit years."""
    return sorted(events.agg(F.collect_set("anio")).first()[0])


def union_late_records(
    catalog: DataFrame, notices: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Union the raw catalogue records with the notices, and return them with a sort order that puts notices last."""
    return union_all([catalog, notices]), [
        F.asc_nulls_last(name)
        for name in (*CATALOG_ORDER_COLUMNS, *NOTICE_ORDER_COLUMNS)
    ]


def recover_silver(lake: Lake) -> None:
    """Complete a partition swap interrupted by a crash. Raise ``MissingTableError`` if Silver was never built."""
    lake.revised_silver.finish_update()
    lake.silver.require()


def mark_stale(lake: Lake, years: Collection[int]) -> None:
    """Mark years as stale before they change in Silver. A marker corrupted by a crash means all years are stale."""
    if (
        stale_years := files.read_json_marker(lake.spark, lake.stale_years, [])
    ) is not None:
        files.write_json_marker(
            lake.spark, lake.stale_years, sorted({*stale_years, *years})
        )


def overwrite_years(lake: Lake, events: DataFrame, years: Collection[int]) -> None:
    """Overwrite Silver's year partitions with ``events``, which may be derived from those same partitions."""
    if years:
        mark_stale(lake, years)
        empty_revisions = lake.revised_silver.read_partitions([])
        lake.revised_silver.update_partitions(
            union_all([events, empty_revisions]), partitions(years)
        )
        publishing.refresh_table_metadata(lake, lake.silver)


def reprocess_years(
    lake: Lake,
    raw: DataFrame,
    states: DataFrame,
    years: Collection[int],
    order: Sequence[str | Column] = CATALOG_ORDER_COLUMNS,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Rebuild Silver's year partitions from raw records. A partition with no remaining events is emptied.

    Notices previously merged into those years are not part of the raw records; merge them again afterwards.
    """
    recover_silver(lake)
    raw = silver.prefilter_years(raw, zip(years, years), settings)
    records = silver.parse_records(raw, settings).where(
        F.year("fecha_local").isin(*years)
    )
    overwrite_years(lake, silver.clean_records(records, states, order), years)


def reprocess_from_bronze(
    lake: Lake,
    states: DataFrame,
    years: Collection[int],
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Rebuild Silver's year partitions from the matching Bronze partitions."""
    lake.bronze.require()
    raw = silver.bronze_to_raw_records(lake.bronze.read_partitions(partitions(years)))
    reprocess_years(lake, raw, states, years, EXPORT_ORDER_COLUMNS, settings)


def merge_notices(
    lake: Lake,
    notices: DataFrame,
    states: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> list[int]:
    """Upsert each event's latest valid notice into Silver, and quarantine notices outside the bounding box.

    Return the affected years.
    """
    recover_silver(lake)
    records = silver.parse_records(notices, settings)

    def upsert() -> list[int]:
        latest = stage(
            silver.clean_records(records, states, revisions.latest_first_order())
        )
        years = get_distinct_years(latest)
        existing = lake.revised_silver.read_partitions(partitions(years))
        overwrite_years(lake, revisions.merged(existing, latest), years)
        return years

    def quarantine() -> None:
        lake.rejected_notices.append_missing(
            silver.rejected(records, NOTICE_ORDER_COLUMNS).distinct(), ["id_aviso"]
        )

    with scratch_scope(lake.spark):
        years, _ = run_concurrently(lake.spark, upsert, quarantine)
    return years


def sync_export(
    lake: Lake,
    snapshot: DataFrame,
    states: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Sync Silver, the quarantine, Gold and the reports with a full snapshot export, given as raw records.

    Events missing from the snapshot are deleted, including those inserted by a notice. Return change counts by year.
    """
    recover_silver(lake)
    records = silver.parse_records(snapshot, settings)

    def apply_changes() -> DataFrame:
        diff = stage(
            changes.diff_snapshots(
                lake.silver.read().withColumn("fila", F.lit(0)),
                silver.filter_valid(records),
            )
        )
        years = get_distinct_years(changes.count_changes_by_year(diff))
        overwrite_years(
            lake,
            changes.applied(
                lake.silver.read_partitions(partitions(years)), diff, states
            ),
            years,
        )
        return changes.count_changes_by_year(diff)

    counts, _ = run_concurrently(
        lake.spark,
        lambda: stage_result(lake.spark, apply_changes),
        lambda: build_quarantine(lake, records),
    )
    refresh_outputs(lake, settings)
    return counts


def refresh_gold(
    lake: Lake,
    years: Collection[int],
    names: Sequence[str] = tuple(GOLD_SPECS),
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Recompute the given years of Gold tables from Silver, leaving other rows unchanged.

    A maximum is not an invertible aggregate, so affected years are recomputed rather than adjusted. The temporal table
    has no year column and is rolled up again from its yearly aggregates. A missing or incomplete table is fully rebuilt.
    """
    lake.silver.require()
    affected_events = lake.silver.read_partitions(partitions(years))

    def recompute_years(
        table: Table, compute: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        return stage(
            table.read()
            .where(~F.col("anio").isin(*years))
            .unionByName(compute(affected_events))
        )

    def refresh_table(name: str) -> None:
        yearly_table = lake.temporal_by_year if name == "temporal" else lake.gold[name]
        if not (yearly_table.is_complete() and lake.gold[name].is_complete()):
            build_gold(lake, [name], settings=settings)
        elif years and name == "temporal":
            yearly_table.replace(recompute_years(yearly_table, gold.temporal_by_year))
            write_gold(lake, name, gold.rollup_temporal(yearly_table.read()))
        elif years:
            write_gold(
                lake,
                name,
                recompute_years(yearly_table, get_gold_specs(settings)[name].compute),
            )

    with scratch_scope(lake.spark):
        run_concurrently(lake.spark, *(partial(refresh_table, name) for name in names))


def refresh_outputs(lake: Lake, settings: Settings = DEFAULT_SETTINGS) -> None:
    """Refresh Gold and the reports for every year of Silver that changed since the last refresh."""
    stale_years = files.read_json_marker(lake.spark, lake.stale_years, [])
    if stale_years is None:
        build_gold(lake, settings=settings)
    else:
        refresh_gold(lake, stale_years, settings=settings)
    reports = [
        publishing.get_report_table(lake, name)
        for name in publishing.STANDARD_REPORT_SCHEMAS
    ]
    if stale_years != [] or not all(report.is_complete() for report in reports):
        publishing.write_reports(lake)
        files.write_json_marker(lake.spark, lake.stale_years, [])
