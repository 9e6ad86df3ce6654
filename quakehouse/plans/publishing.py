"""The serving layer: temporary views, external tables, standard reports and dashboard panels."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quakehouse.operators import dashboard, maps, quality, reports
from quakehouse.operators.relational import union_all
from quakehouse.schemas import GOLD_SIGNIFICANT, Schema, select_fields
from quakehouse.session import run_concurrently
from quakehouse.sources import files
from quakehouse.sources.lake import Lake
from quakehouse.sources.lookups import create_literal_df
from quakehouse.sources.scratch import scratch_scope
from quakehouse.sources.table import Table

log = logging.getLogger(__name__)

SILVER_VIEW = "fact_sismos"

# Session config key that records which lake the temporary views point to.
_VIEW_LAKE_CONF_KEY = "quakehouse.viewed.lake"
_PUBLISH_STATUS_SCHEMA = {"tabla": "string", "publicada": "boolean", "filas": "bigint"}


class Report(NamedTuple):
    """A business report and its source Gold table."""

    gold_table: str
    compute: Callable[[DataFrame], DataFrame]


REPORTS = {
    "q01_top_states": Report("regional", reports.top_states),
    "q02_by_hour": Report("temporal", reports.by_hour),
    "q03_by_season": Report("temporal", reports.by_season),
    "q04_region_risk": Report("significant", reports.region_risk),
    "q05_strongest": Report("significant", reports.strongest),
    "q06_by_decade": Report("annual", reports.by_decade),
    "q07_depth_by_zone": Report("regional", reports.depth_by_zone),
    "q08_year_region": Report("significant", reports.by_year_and_region),
    "q09_tsunami_events": Report("significant", reports.tsunami_events),
    "q10_known_events": Report("significant", reports.known_events),
}

# Schemas of the reports that every run writes.
_MAGNITUDE_SCHEMA = dict(mag_prom="double", mag_max="double")
STANDARD_REPORT_SCHEMAS: dict[str, Schema] = {
    "q01_top_states": dict(
        estado="string",
        total_sismos="bigint",
        **_MAGNITUDE_SCHEMA,
        eventos_mag5_plus="bigint",
    ),
    "q02_by_hour": dict(hora_del_dia="int", total="bigint", mag_prom="double"),
    "q03_by_season": dict(estacion="string", total="bigint", mag_prom="double"),
    "q04_region_risk": dict(
        region_sismica="string", eventos_significativos="bigint", **_MAGNITUDE_SCHEMA
    ),
    "q05_strongest": select_fields(GOLD_SIGNIFICANT, *reports.STRONGEST_COLUMNS),
    "q06_by_decade": dict(
        decada="int",
        total="bigint",
        mag5_plus="bigint",
        mag7_plus="bigint",
        mag_max="double",
    ),
}
REPORT_SOURCE_TABLES = tuple(
    dict.fromkeys(report.gold_table for report in REPORTS.values())
)


def run_report(lake: Lake, name: str) -> DataFrame:
    """Compute one of the ``REPORTS`` from its Gold table."""
    report = REPORTS[name]
    return report.compute(lake.gold[report.gold_table].read())


def register_views(lake: Lake, events: DataFrame | None = None) -> None:
    """Register Silver and Gold as temporary views. Gold tables that no report reads may be missing."""
    (lake.silver.read() if events is None else events).createOrReplaceTempView(
        SILVER_VIEW
    )
    for name, table in lake.gold.items():
        if name in REPORT_SOURCE_TABLES or table.is_complete():
            table.read().createOrReplaceTempView(table.name)
    lake.spark.conf.set(_VIEW_LAKE_CONF_KEY, lake.root)


def refresh_table_metadata(lake: Lake, table: Table) -> None:
    """Refresh a table's temporary view and catalog entries in this session, because Spark caches file listings."""
    spark = lake.spark
    if spark.conf.get(_VIEW_LAKE_CONF_KEY, None) == lake.root:
        table.read().createOrReplaceTempView(
            SILVER_VIEW if table is lake.silver else table.name
        )
    for database, published_table in _list_published_tables(lake):
        if published_table is table and spark.catalog.tableExists(
            name := qualified_table_name(database, table)
        ):
            spark.catalog.refreshTable(name)


def get_report_table(lake: Lake, name: str) -> Table:
    """Return a standard report's output table, whose schema is the row number ``posicion`` plus the report columns."""
    return lake.table(
        f"reports/{name}", {"posicion": "int"} | STANDARD_REPORT_SCHEMAS[name]
    )


def _with_row_number(report: DataFrame) -> DataFrame:
    """Number sorted rows in one partition. Reports are small: a top ten, or a row per hour, season, region or decade."""
    ordered = (
        report.withColumn("arrival", F.monotonically_increasing_id())
        .coalesce(1)
        .sortWithinPartitions("arrival")
    )
    return ordered.withColumn(
        "posicion", (F.monotonically_increasing_id() + 1).cast("int")
    )


def publish_reports(lake: Lake, events: DataFrame | None = None) -> dict[str, int]:
    """Register the temporary views and write the standard reports. Return their row counts."""
    register_views(lake, events)
    return write_reports(lake)


def write_reports(lake: Lake) -> dict[str, int]:
    """Write each standard report as a single file. Return their row counts."""

    def write_report(name: str) -> int:
        return get_report_table(lake, name).replace(
            _with_row_number(run_report(lake, name))
        )

    return dict(
        zip(
            STANDARD_REPORT_SCHEMAS,
            run_concurrently(
                lake.spark,
                *(partial(write_report, name) for name in STANDARD_REPORT_SCHEMAS),
            ),
        )
    )


def build_report_summary(lake: Lake) -> DataFrame:
    """Union the standard reports into one DataFrame with each row's label and first metric."""
    summaries = []
    for name, columns in STANDARD_REPORT_SCHEMAS.items():
        label, metric, *_ = map(F.col, columns)
        summary_cols = label.cast("string").alias("clave"), metric.cast("double").alias(
            "valor"
        )
        summaries.append(
            get_report_table(lake, name)
            .read()
            .select(F.lit(name).alias("informe"), "posicion", *summary_cols)
        )
    return union_all(summaries).orderBy("informe", "posicion")


def _drop_external_table(spark: SparkSession, name: str) -> None:
    """Drop an external table if it exists. Other types are rejected, since dropping them could delete data."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table, so it is left as it is"
            )
        spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": name})


def _register_external_table(table: Table, name: str) -> None:
    """Create or replace an external table at the table's path."""
    spark = table.spark
    _drop_external_table(spark, name)
    spark.catalog.createTable(
        name,
        files.qualify_path(spark, table.path),
        table.file_format,
        table.read().schema,
    )


def qualified_table_name(database: str, table: Table) -> str:
    """Return the database-qualified name under which a table is published."""
    return f"`{database}`.{table.name}"


def _list_published_tables(lake: Lake) -> list[tuple[str, Table]]:
    """Return the (database, Gold table) pairs that the lake has recorded as published."""
    tables_by_name = {table.name: table for table in lake.gold.values()}
    return [
        (database, tables_by_name[name])
        for database, name in files.read_json_marker(lake.spark, lake.published_names)
        or []
    ]


def _register_tables(lake: Lake, entries: Sequence[tuple[str, Table]]) -> DataFrame:
    spark = lake.spark

    def register_table(database: str, table: Table) -> DataFrame:
        if not table.is_complete():
            log.warning(
                "%s is not published: nothing is stored at %s", table.name, table.path
            )
            return create_literal_df(
                spark, [(table.name, False, None)], _PUBLISH_STATUS_SCHEMA
            )
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database)",
            args={"database": f"`{database}`"},
        )
        _register_external_table(table, name := qualified_table_name(database, table))
        return (
            spark.table(name)
            .select(F.lit(table.name), F.lit(True), F.count("*"))
            .toDF(*_PUBLISH_STATUS_SCHEMA)
        )

    return union_all(
        [
            create_literal_df(spark, [], _PUBLISH_STATUS_SCHEMA),
            *(register_table(*entry) for entry in entries),
        ]
    )


def publish_gold(lake: Lake, database: str | None = None) -> DataFrame:
    """Register Gold as external tables in the session catalog, and return each table's status and row count.

    A missing or incomplete table is skipped and reported with ``publicada`` false. The names are recorded in the lake
    so that ``restore_published_tables`` can re-register them when the catalog does not persist across sessions.
    """
    entries = [
        (database or lake.spark.catalog.currentDatabase(), table)
        for table in lake.gold.values()
    ]
    published_names = {
        (db_name, table.name)
        for db_name, table in (*_list_published_tables(lake), *entries)
    }
    status_df = _register_tables(lake, entries)
    files.write_json_marker(lake.spark, lake.published_names, sorted(published_names))
    return status_df


def restore_published_tables(lake: Lake) -> DataFrame:
    """Re-register every previously published table, and return statuses in the same format as ``publish_gold``."""
    return _register_tables(lake, _list_published_tables(lake))


def unregister_published_tables(lake: Lake) -> None:
    """Drop the published tables from the catalog, keeping their data files and the lake's record of their names."""
    for database, table in _list_published_tables(lake):
        _drop_external_table(lake.spark, qualified_table_name(database, table))


def headline(
    lake: Lake, filters: dashboard.DashboardFilters = dashboard.DEFAULT_FILTERS
) -> DataFrame:
    """Compute the dashboard's headline metrics. Raise ``MissingTableError`` if a source table has not been built."""
    tables = lake.silver, lake.gold["regional"], lake.gold["significant"]
    return dashboard.headline(*(table.read() for table in tables), filters)


def build_dashboard_panels(
    lake: Lake, filters: dashboard.DashboardFilters = dashboard.DEFAULT_FILTERS
) -> dict[str, DataFrame]:
    """Return the DataFrame for each dashboard metric, chart and map layer, keyed by panel name."""
    events = lake.silver.read()
    regional, significant, annual = (
        lake.gold[name].read() for name in ("regional", "significant", "annual")
    )
    filtered_significant = dashboard.filter_significant(significant, filters)
    filtered_regional = dashboard.filter_regional(regional, filters)
    filtered_temporal = dashboard.filter_temporal(events, filters)
    return {
        "headline": dashboard.headline(events, regional, significant, filters),
        "region_options": dashboard.region_options(significant),
        "map_markers": maps.markers(filtered_significant),
        "map_density": maps.density_grid(filtered_significant),
        "map_clusters": maps.marker_clusters(filtered_significant),
        "annual_series": dashboard.annual_series(annual, filters),
        "hourly_profile": dashboard.hourly_profile(filtered_temporal),
        "season_share": dashboard.season_share(filtered_temporal),
        "hour_month_pivot": dashboard.hour_month_pivot(filtered_temporal),
        "top_states": dashboard.top_states(filtered_regional),
        "recent_top_states": dashboard.recent_top_states(filtered_regional),
        "region_totals": dashboard.region_totals(filtered_regional),
        "region_risk": dashboard.region_risk(filtered_significant),
        "magnitude_depth_points": dashboard.magnitude_depth_points(
            filtered_significant
        ),
        "magnitude_bins": dashboard.magnitude_bins(filtered_significant),
        "strongest": dashboard.strongest(filtered_significant),
        "silver_profile": quality.silver_profile(events),
        "field_completeness": quality.field_completeness(events),
        "magnitude_histogram": quality.magnitude_histogram(events),
    }


def publish_dashboard(
    lake: Lake, filters: dashboard.DashboardFilters = dashboard.DEFAULT_FILTERS
) -> dict[str, int]:
    """Write each panel to ``dashboard/<name>`` for a front end to render. Return their row counts."""

    def write_panel(name: str, df: DataFrame) -> int:
        return lake.table(f"dashboard/{name}", dict(df.dtypes)).replace(df)

    with scratch_scope(lake.spark):
        panels = build_dashboard_panels(lake, filters)
        counts = run_concurrently(
            lake.spark, *(partial(write_panel, name, df) for name, df in panels.items())
        )
    return dict(zip(panels, counts))
