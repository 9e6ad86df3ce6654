"""Jobs that build the Bronze, Silver and Gold layers. Each fully overwrites its output, so reruns are idempotent."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from datetime import datetime, timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quakehouse.config import DEFAULT_SETTINGS, Settings
from quakehouse.operators import gold, silver
from quakehouse.plans.publishing import refresh_table_metadata
from quakehouse.schemas import CATALOG_ORDER_COLUMNS, EVENT_KEY, LOCATION_FIELDS
from quakehouse.session import run_concurrently
from quakehouse.sources import exports, landing
from quakehouse.sources.lake import Lake
from quakehouse.sources.scratch import scratch_scope, stage

log = logging.getLogger(__name__)


def now() -> str:
    """Return the current UTC time as an ISO 8601 string."""
    return datetime.now(timezone.utc).isoformat()


def build_manifest(
    lake: Lake,
    source: str,
    settings: Settings = DEFAULT_SETTINGS,
    run_time: str | None = None,
) -> int:
    """Land the exports at ``source`` and record their fingerprints in the manifest. Return the file count."""
    source_files = landing.deliveries(lake.spark, source)
    return lake.manifest.replace(
        landing.land(source_files, lake.landing, run_time or now(), settings)
    )


def read_landed_exports(
    lake: Lake, settings: Settings = DEFAULT_SETTINGS
) -> exports.Exports:
    """Read the files in the current manifest, ignoring any left in the landing directory by an earlier, larger load."""
    manifest = lake.manifest.read()
    return exports.Exports.index(
        exports.scan_lines(lake.spark.read, lake.landing, settings), settings, manifest
    )


def build_bronze(
    lake: Lake, settings: Settings = DEFAULT_SETTINGS, run_time: str | None = None
) -> int:
    """Load the landed exports into Bronze as strings and record the rejected files. Return the loaded row count."""
    with scratch_scope(lake.spark):
        landed = read_landed_exports(lake, settings)
        row_count, rejected_file_count, _ = run_concurrently(
            lake.spark,
            lambda: lake.bronze.replace(landed.records(run_time or now())),
            lambda: lake.set_aside.replace(landed.set_aside(lake.manifest.read())),
            lambda: lake.loaded.replace(lake.manifest.read()),
        )
    if rejected_file_count:
        log.warning(
            "%d files lack the catalogue header and were set aside; see %s",
            rejected_file_count,
            lake.set_aside.path,
        )
    return row_count


@dataclass(frozen=True)
class SilverReport:
    """Record counts for a Silver build. Every record read falls into exactly one of the other four counts.

    Deduplication comes before dropping undated records, so a repeated undated record counts as a duplicate.
    """

    read: int
    rejected: int
    undated: int
    duplicates: int
    kept: int


def build_quarantine(
    lake: Lake, records: DataFrame, order: Sequence[str] = CATALOG_ORDER_COLUMNS
) -> int:
    """Write the parsed records outside the bounding box to the quarantine. Return the row count."""
    return lake.quarantine(order).replace(silver.rejected(records, order))


def build_silver(
    lake: Lake,
    raw: DataFrame,
    states: DataFrame,
    order: Sequence[str] = CATALOG_ORDER_COLUMNS,
    settings: Settings = DEFAULT_SETTINGS,
) -> SilverReport:
    """Write Silver and the quarantine, collecting record counts without an extra pass over the input."""
    observation = Observation()

    def write_events() -> int:
        return lake.silver.replace(
            silver.clean_records_by_year(raw, states, order, settings), laid_out=True
        )

    def process_invalid_records() -> list[int]:
        observed = silver.parse_records(raw, settings).observe(
            observation, F.count(F.lit(1)).alias("read")
        )
        invalid = stage(
            observed.where(~silver.is_valid()).drop(
                "fecha_utc", "hora_utc", "t", "magnitud", "code_key"
            )
        )
        undated_keys = invalid.where(silver.is_undated()).select(*EVENT_KEY).distinct()
        return run_concurrently(
            lake.spark,
            lambda: build_quarantine(lake, invalid, order),
            undated_keys.count,
        )

    with scratch_scope(lake.spark):
        written, (rejected, undated) = run_concurrently(
            lake.spark, write_events, process_invalid_records
        )
    refresh_table_metadata(lake, lake.silver)
    total = observation.get["read"]
    report = SilverReport(
        total, rejected, undated, total - rejected - undated - written, written
    )
    log.info(
        "Of %d records, %d were rejected, %d undated, %d duplicates and %d kept",
        *astuple(report)
    )
    return report


def read_silver_events(lake: Lake) -> DataFrame:
    """Read Silver with the row ID and event time that the analyses and the star schema require."""
    return silver.with_event_time(lake.silver.read_numbered("fila"))


class GoldTableSpec(NamedTuple):
    """A Gold table's transformation from Silver, its primary key and its sort order."""

    compute: Callable[[DataFrame], DataFrame]
    key: Sequence[str]
    order: Callable[[], Sequence[str | Column]]


def _shuffle_significant_for_sort(settings: Settings, events: DataFrame) -> DataFrame:
    """Shuffle the few significant events so that the sort's sampling pass does not scan Silver a second time."""
    return gold.significant(events, settings).hint("rebalance")


def get_gold_specs(settings: Settings) -> dict[str, GoldTableSpec]:
    temporal_key = ("hora_del_dia", "dia_semana", "mes")
    return {
        "regional": GoldTableSpec(
            gold.regional,
            (*LOCATION_FIELDS, "anio"),
            lambda: [F.desc("total_sismos"), "estado", "anio"],
        ),
        "temporal": GoldTableSpec(gold.temporal, temporal_key, lambda: temporal_key),
        "significant": GoldTableSpec(
            partial(_shuffle_significant_for_sort, settings),
            EVENT_KEY,
            gold.strongest_first,
        ),
        "annual": GoldTableSpec(gold.annual, ("anio",), lambda: ["anio"]),
        "monthly": GoldTableSpec(
            gold.monthly, ("anio", "mes"), lambda: ["anio", "mes"]
        ),
    }


GOLD_SPECS = get_gold_specs(DEFAULT_SETTINGS)


def write_gold(lake: Lake, name: str, df: DataFrame) -> int:
    """Overwrite a Gold table and refresh its view and catalog entries. Return the row count."""
    count = lake.gold[name].replace(df.orderBy(*GOLD_SPECS[name].order()))
    refresh_table_metadata(lake, lake.gold[name])
    return count


def build_gold(
    lake: Lake,
    names: Sequence[str] = tuple(GOLD_SPECS),
    events: DataFrame | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> dict[str, int]:
    """Build Gold tables from Silver and return the row count of each.

    Pass an existing Silver DataFrame as ``events`` to avoid listing its files again.
    """
    events = lake.silver.read() if events is None else events

    def build_table(name: str) -> int:
        if name != "temporal":
            return write_gold(
                lake, name, get_gold_specs(settings)[name].compute(events)
            )
        lake.temporal_by_year.replace(gold.temporal_by_year(events))
        return write_gold(
            lake, name, gold.rollup_temporal(lake.temporal_by_year.read())
        )

    return dict(
        zip(
            names,
            run_concurrently(
                lake.spark, *(partial(build_table, name) for name in names)
            ),
        )
    )


def read_gold_sorted(lake: Lake, name: str) -> DataFrame:
    """Read a Gold table in presentation order, which a multi-file scan does not preserve."""
    return lake.gold[name].read().orderBy(*GOLD_SPECS[name].order())
