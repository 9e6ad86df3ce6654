"""Streaming monitors for the notice feed: alerts, daily totals and feed health metrics."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quakehouse.config import SECONDS_PER_DAY, SECONDS_PER_HOUR, SIGNIFICANT_MAGNITUDE
from quakehouse.functions.dates import to_epoch_seconds, to_timestamp
from quakehouse.operators import gold, silver
from quakehouse.operators.relational import first_per_key
from quakehouse.operators.revisions import latest_first_order
from quakehouse.schemas import (
    ACTIVITY_METRICS,
    EVENT_KEY,
    GOLD_SIGNIFICANT,
    NOTICE_ORDER_COLUMNS,
    NOTICES,
    REVISED_SILVER,
    SILVER,
    select_fields,
)
from quakehouse.sources.table import Table
from quakehouse.streaming.job import DAY_COLUMN, Journal, StreamJob, overwrite_days

ALERTS_SCHEMA = select_fields(NOTICES, "id_aviso", "emitido") | {
    name: dtype
    for name, dtype in GOLD_SIGNIFICANT.items()
    if name not in ("zona_geografica", "estatus", "anio")
}
DAILY_TOTALS_SCHEMA = (
    select_fields(SILVER, "fecha_local", "region_sismica")
    | ACTIVITY_METRICS
    | {"sismos_mag5_plus": "bigint"}
)
FEED_HEALTH_SCHEMA = {"hora_emision": "timestamp_ntz"} | dict.fromkeys(
    ("filas", "avisos", "rechazados", "sin_fecha", "tardios"), "bigint"
)

LATE_AFTER_SECONDS = SECONDS_PER_DAY


class SignificantAlerts(StreamJob):
    """Emits one alert per valid notice of a significant event, ignoring duplicate deliveries."""

    name = "alerts"

    @cached_property
    def alerts(self) -> Journal:
        """Journal of the alerts raised by each micro-batch, partitioned by issue period."""
        return self._journal("alertas", ALERTS_SCHEMA, "periodo")

    def prepare(self, stream: DataFrame) -> DataFrame:
        notices = silver.filter_valid(
            silver.parse_records(stream, self.settings)
        ).where(F.col("magnitud") >= SIGNIFICANT_MAGNITUDE)
        alerts = gold.with_hazard_columns(
            silver.with_derived_columns(
                silver.with_state_columns(notices, self.states)
            ),
            self.settings,
        )
        return alerts.select(
            *ALERTS_SCHEMA, *self._day_and_period(to_epoch_seconds(F.col("emitido")))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.alerts.record_unseen(batch, "id_aviso", batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read().select(*ALERTS_SCHEMA)


class DailyActivity(StreamJob):
    """Aggregates activity by local date and region, counting each event once using its latest notice."""

    name = "daily_activity"
    _VERSIONS = select_fields(
        REVISED_SILVER, *EVENT_KEY, *NOTICE_ORDER_COLUMNS, "region_sismica", "magnitud"
    )

    @cached_property
    def versions(self) -> Journal:
        """Journal of the latest valid notice per event in each micro-batch, partitioned by event date period."""
        return self._journal("journal", self._VERSIONS, "periodo")

    @cached_property
    def totals(self) -> Table:
        """Table of current daily totals."""
        return self._daily_table("actividad_diaria", DAILY_TOTALS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        notices = silver.with_state_columns(
            silver.filter_valid(silver.parse_records(stream, self.settings)),
            self.states,
        )
        day_start_seconds = F.unix_date("fecha_local").cast("bigint") * SECONDS_PER_DAY
        return notices.select(*self._VERSIONS, *self._day_and_period(day_start_seconds))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        changed = self.versions.record(
            first_per_key(batch, EVENT_KEY, latest_first_order()), batch_id
        )
        if changed.days:
            latest_notices = first_per_key(
                self.versions.read_days(changed), EVENT_KEY, latest_first_order()
            )
            daily_groups = latest_notices.groupBy(
                "periodo", DAY_COLUMN, "fecha_local", "region_sismica"
            )
            overwrite_days(
                self.totals,
                daily_groups.agg(*gold.activity_measures(), *gold.severity_counts()),
                changed,
            )

    def result(self) -> DataFrame:
        return self.totals.read_so_far().select(*DAILY_TOTALS_SCHEMA)


class FeedHealth(StreamJob):
    """Counts delivered rows, distinct notices, and rejected, undated and late notices per issue hour."""

    name = "feed_health"
    _FAULTS = ("rechazados", "sin_fecha", "tardios")
    _NOTICE = {"hora_emision": "timestamp_ntz", "id_aviso": "bigint"} | dict.fromkeys(
        _FAULTS, "boolean"
    )

    @cached_property
    def deliveries(self) -> Journal:
        """Journal of each micro-batch's notices with quality flags and delivery counts, partitioned by issue period."""
        return self._journal("journal", self._NOTICE | {"filas": "bigint"}, "periodo")

    @cached_property
    def hours(self) -> Table:
        """Table of current hourly metrics."""
        return self._daily_table("salud_del_canal", FEED_HEALTH_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        issued_seconds = to_epoch_seconds(F.col("emitido"))
        return silver.parse_records(stream, self.settings).select(
            *self._day_and_period(issued_seconds),
            to_timestamp(
                F.floor(issued_seconds / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
            ).alias("hora_emision"),
            "id_aviso",
            (~F.col("en_rango")).alias("rechazados"),
            silver.is_undated().alias("sin_fecha"),
            (
                silver.is_valid() & (issued_seconds - F.col("t") > LATE_AFTER_SECONDS)
            ).alias("tardios"),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        notice_key = ["periodo", DAY_COLUMN, *self._NOTICE]
        total_rows = F.sum("filas").alias("filas")
        changed = self.deliveries.record(
            batch.groupBy(*notice_key).agg(F.count("*").alias("filas")), batch_id
        )
        if changed.days:
            notices = (
                self.deliveries.read_days(changed).groupBy(*notice_key).agg(total_rows)
            )
            flag_counts = (F.count_if(name).alias(name) for name in self._FAULTS)
            hourly_metrics = notices.groupBy("periodo", DAY_COLUMN, "hora_emision").agg(
                total_rows, F.count("*").alias("avisos"), *flag_counts
            )
            overwrite_days(self.hours, hourly_metrics, changed)

    def result(self) -> DataFrame:
        return self.hours.read_so_far().select(*FEED_HEALTH_SCHEMA)
