"""The full-load pipeline, from CSV exports to reports, as a resumable sequence of named steps."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame

from quakehouse.config import DEFAULT_SETTINGS, Settings
from quakehouse.operators import quality
from quakehouse.operators.relational import union_all
from quakehouse.operators.silver import bronze_to_raw_records
from quakehouse.plans import layers, publishing
from quakehouse.schemas import EXPORT_ORDER_COLUMNS
from quakehouse.session import run_concurrently
from quakehouse.sources import files, landing
from quakehouse.sources.lake import Lake
from quakehouse.sources.table import Table

log = logging.getLogger(__name__)


class Step(NamedTuple):
    """An idempotent pipeline step and its output tables."""

    action: Callable[[], object]
    outputs: Sequence[Table]


class StepFailedError(RuntimeError):
    """Raised when a step fails. ``outcomes`` maps every step to its status: ok, kept, failed or not_run."""

    def __init__(self, step: str, outcomes: dict[str, str]):
        super().__init__(f"The catalogue run stopped because step '{step}' failed")
        self.step = step
        self.outcomes = outcomes


@dataclass
class CatalogRun:
    """Loads the exports at ``source`` into a lake.

    Steps share data only through persisted tables. The steps completed in this run are checkpointed in the lake,
    because success markers alone cannot distinguish this run's output from an earlier run's.
    """

    lake: Lake
    source: str
    states: DataFrame
    settings: Settings = DEFAULT_SETTINGS
    run_time: str = field(default_factory=layers.now)
    _open_silver: DataFrame | None = field(default=None, init=False, repr=False)

    @cached_property
    def steps(self) -> dict[str, Step]:
        """The steps keyed by name, in execution order."""
        lake = self.lake
        reports = [
            publishing.get_report_table(lake, name)
            for name in publishing.STANDARD_REPORT_SCHEMAS
        ]
        return {
            "manifest": Step(self._build_manifest, [lake.manifest]),
            "bronze": Step(self._build_bronze, [lake.bronze, lake.set_aside]),
            "silver": Step(self._build_silver, [lake.silver, lake.quarantine()]),
            "gold_regional": self._gold_step("regional"),
            "gold_temporal": self._gold_step("temporal"),
            "gold_significant": self._gold_step("significant"),
            "gold_historical": self._gold_step("annual", "monthly"),
            "reports": Step(self._deliver_reports, reports),
        }

    def run(self, resume: bool = False) -> dict[str, str]:
        """Run the steps in order and return each one's status. ``resume`` skips those the last attempt completed."""
        skipped = self.finished_steps() if resume else []
        if not skipped:
            landing.require_source(self.lake.spark, self.source)
        outcomes = dict.fromkeys(self.steps, "not_run") | dict.fromkeys(skipped, "kept")
        for name in list(self.steps)[len(skipped) :]:
            try:
                self.run_step(name)
            except Exception as error:
                raise StepFailedError(name, outcomes | {name: "failed"}) from error
            outcomes[name] = "ok"
        return outcomes

    def run_step(self, name: str) -> None:
        """Run one step on the persisted output of upstream steps, and mark downstream steps as unfinished."""
        step = self.steps[name]
        upstream = list(takewhile(lambda step_name: step_name != name, self.steps))
        finished = [
            step_name for step_name in self._recorded_steps() if step_name in upstream
        ]
        log.info("Running step %s", name)
        self._record(finished)
        step.action()
        self._record([*finished, name])

    def finished_steps(self) -> list[str]:
        """Return the leading steps that are checkpointed for this source and whose outputs are still complete."""
        recorded = self._recorded_steps()

        def is_finished(name: str) -> bool:
            return name in recorded and all(
                table.is_complete() for table in self.steps[name].outputs
            )

        return list(takewhile(is_finished, self.steps))

    def stored_silver(self) -> DataFrame:
        """Return the Silver DataFrame, reused across steps so that its files are listed only once."""
        if self._open_silver is None:
            self._open_silver = self.lake.silver.read()
        return self._open_silver

    def _build_manifest(self) -> None:
        layers.build_manifest(self.lake, self.source, self.settings, self.run_time)

    def _build_bronze(self) -> None:
        layers.build_bronze(self.lake, self.settings, self.run_time)

    def _build_silver(self) -> None:
        self._open_silver = None
        raw = bronze_to_raw_records(self.lake.bronze.read())
        layers.build_silver(
            self.lake, raw, self.states, EXPORT_ORDER_COLUMNS, self.settings
        )

    def _gold_step(self, *names: str) -> Step:
        tables = [self.lake.gold[name] for name in names]
        return Step(
            lambda: layers.build_gold(
                self.lake, names, self.stored_silver(), self.settings
            ),
            tables,
        )

    def _deliver_reports(self) -> None:
        publishing.publish_reports(self.lake, self.stored_silver())

    @property
    def _progress_path(self) -> str:
        return f"{self.lake.root}/finished_steps.txt"

    def _record(self, finished: Sequence[str]) -> None:
        files.write_text(
            self.lake.spark, self._progress_path, "\n".join([self.source, *finished])
        )

    def _recorded_steps(self) -> list[str]:
        if not files.exists(self.lake.spark, self._progress_path):
            return []
        source, *finished = files.read_text(self.lake.spark, self._progress_path).split(
            "\n"
        )
        return finished if source == self.source else []


def control_totals(lake: Lake) -> DataFrame:
    """Return each layer's row count, event count and magnitude sum, for reconciling runs or layers."""

    def compute_totals(table: Table) -> DataFrame:
        return quality.compute_control_totals(table.read(), lake.label(table))

    tables = (
        lake.manifest,
        lake.bronze,
        lake.quarantine(),
        lake.silver,
        *lake.gold.values(),
    )
    return union_all(
        run_concurrently(
            lake.spark, *(partial(compute_totals, table) for table in tables)
        )
    )
