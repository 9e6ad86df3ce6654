"""Command-line interface: ``python -m quakehouse --lake FOLDER COMMAND``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from quakehouse import schemas
from quakehouse.config import DEFAULT_SETTINGS, BoundingBox, Settings
from quakehouse.operators.dashboard import DEFAULT_FILTERS, DashboardFilters
from quakehouse.plans import (
    analyses,
    audits,
    increments,
    layers,
    maintenance,
    publishing,
    warehouse,
)
from quakehouse.plans.catalog_run import CatalogRun, control_totals
from quakehouse.session import start_session
from quakehouse.sources.lake import Lake
from quakehouse.sources.lookups import build_mexican_states_df
from quakehouse.streaming.job import PERIOD_DAYS, read_notice_stream
from quakehouse.streaming.layers import CatalogIngest, FirstReports
from quakehouse.streaming.monitors import DailyActivity, FeedHealth, SignificantAlerts
from quakehouse.streaming.shocks import AftershockMonitor, SwarmSessions

_MAX_PRINTED_ROWS = 50

NOTICE_JOBS = {
    job.name: job
    for job in (
        FirstReports,
        SignificantAlerts,
        DailyActivity,
        FeedHealth,
        SwarmSessions,
        AftershockMonitor,
    )
}


def _settings_from_args(args: argparse.Namespace) -> Settings:
    return Settings(
        box=BoundingBox(*batched(args.box, 2)) if args.box else DEFAULT_SETTINGS.box,
        origin=tuple(args.origin),
        tsunami_regions=tuple(filter(None, args.tsunami_regions.split(","))),
        date_format=args.date_format,
        preamble_lines=args.preamble_lines,
        encoding=args.encoding,
        source_label=args.source_label,
        doi=args.doi,
    )


def _states(lake: Lake, args: argparse.Namespace) -> DataFrame:
    return (
        lake.spark.read.parquet(args.states)
        if args.states
        else build_mexican_states_df(lake.spark)
    )


def _run(lake: Lake, args: argparse.Namespace) -> None:
    """Load CSV exports into Bronze, Silver and Gold, and build the standard reports."""
    catalog_run = CatalogRun(
        lake, args.source, _states(lake, args), _settings_from_args(args)
    )
    if args.step is None:
        catalog_run.run(args.resume)
        control_totals(lake).show(truncate=False)
        for name in publishing.STANDARD_REPORT_SCHEMAS:
            print(name)
            publishing.get_report_table(lake, name).read().orderBy("posicion").show(
                _MAX_PRINTED_ROWS, truncate=False
            )
    elif args.step in catalog_run.steps:
        catalog_run.run_step(args.step)
    else:
        raise SystemExit(
            f"There is no step '{args.step}'; the steps are {', '.join(catalog_run.steps)}"
        )


def _add(lake: Lake, args: argparse.Namespace) -> None:
    """Incrementally load new exports into every layer, without reloading earlier ones."""
    increments.ingest_exports(
        lake, args.source, _states(lake, args), _settings_from_args(args)
    )


def _land(lake: Lake, args: argparse.Namespace) -> None:
    """Land further exports in the lake's raw folder, where follow-exports or the next add picks them up."""
    increments.land_exports(lake, args.source, _settings_from_args(args))


def _reprocess(lake: Lake, args: argparse.Namespace) -> None:
    """Rebuild the given years of Silver from Bronze, and refresh Gold and the reports."""
    maintenance.reprocess_from_bronze(
        lake, _states(lake, args), args.years, _settings_from_args(args)
    )
    maintenance.refresh_outputs(lake, _settings_from_args(args))


def _merge(lake: Lake, args: argparse.Namespace) -> None:
    """Upsert a Parquet table of notices into Silver, and refresh Gold and the reports."""
    notices_df = lake.spark.read.schema(schemas.to_ddl(schemas.NOTICES)).parquet(
        args.notices
    )
    maintenance.merge_notices(
        lake, notices_df, _states(lake, args), _settings_from_args(args)
    )
    maintenance.refresh_outputs(lake, _settings_from_args(args))


def _sync(lake: Lake, args: argparse.Namespace) -> None:
    """Sync Silver, Gold and the reports with a full export, and print the changes per year."""
    export_df = lake.spark.read.schema(schemas.to_ddl(schemas.RAW_CATALOG)).parquet(
        args.export
    )
    maintenance.sync_export(
        lake, export_df, _states(lake, args), _settings_from_args(args)
    ).orderBy("anio").show(args.rows)


def _audit(lake: Lake, args: argparse.Namespace) -> None:
    """Reconcile every Gold table against Silver, and print the discrepancies."""
    audits.audit_gold_staleness(lake, _settings_from_args(args)).show(truncate=False)


def _dictionary(lake: Lake, args: argparse.Namespace) -> None:
    """Write and print the data dictionary: type, description, unit and nulls of each Bronze, Silver and Gold column."""
    dictionary_df = audits.build_data_dictionary(lake)
    dictionary_df.orderBy("tabla", "posicion").show(
        dictionary_df.count(), truncate=False
    )


def _star(lake: Lake, args: argparse.Namespace) -> None:
    """Load the star schema from Silver."""
    warehouse.write_star_schema(lake, layers.read_silver_events(lake))


def _publish(lake: Lake, args: argparse.Namespace) -> None:
    """Register the Gold tables in the catalog, and record their names in the lake for later sessions."""
    publishing.publish_gold(lake, args.database).show(truncate=False)


def _sql(lake: Lake, args: argparse.Namespace) -> None:
    """Run a Spark SQL statement over Silver (fact_sismos) and the Gold tables, and print its first rows."""
    publishing.restore_published_tables(lake)
    publishing.register_views(lake)
    lake.spark.sql(args.statement).show(args.rows, truncate=False)


def _report(lake: Lake, args: argparse.Namespace) -> None:
    """Run a business report against Gold, and print its first rows."""
    publishing.run_report(lake, args.name).show(args.rows, truncate=False)


def _analyse(lake: Lake, args: argparse.Namespace) -> None:
    """Run an analysis on Silver, and store its result in the lake."""
    towns_df = (
        lake.spark.read.schema(schemas.to_ddl(schemas.TOWNS)).parquet(args.towns)
        if args.towns
        else None
    )
    analyses.run_analysis(lake, args.name, towns_df)


def _dashboard(lake: Lake, args: argparse.Namespace) -> None:
    """Write the data for every dashboard panel using the given filters."""
    publishing.publish_dashboard(
        lake, DashboardFilters(tuple(args.years), tuple(args.magnitudes), args.regions)
    )


def _follow_exports(lake: Lake, args: argparse.Namespace) -> None:
    """Stream exports into every layer as they land in the lake's raw folder."""
    job = CatalogIngest(lake, _states(lake, args), _settings_from_args(args))
    job.start(job.landed_lines(), args.every).awaitTermination()


def _follow_notices(lake: Lake, args: argparse.Namespace) -> None:
    """Run a streaming job that updates one live table from a folder of Parquet notices."""
    job = NOTICE_JOBS[args.job](
        lake, _states(lake, args), _settings_from_args(args), args.period_days
    )
    job.start(
        read_notice_stream(lake.spark, args.notices), args.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="quakehouse", description="Build and serve an earthquake catalogue."
    )
    parser.add_argument("--lake", required=True, help="folder of the stored layers")
    parser.add_argument(
        "--states", help="Parquet table of state codes; by default those of Mexico"
    )
    parser.add_argument(
        "--box",
        type=float,
        nargs=6,
        metavar=("SOUTH", "NORTH", "WEST", "EAST", "TOP", "BOTTOM"),
        help="plausible latitudes, longitudes and depths in km; by default those of Mexico",
    )
    parser.add_argument(
        "--origin",
        type=float,
        nargs=2,
        default=DEFAULT_SETTINGS.origin,
        metavar=("LATITUDE", "LONGITUDE"),
        help="the point that distances are measured to; by default Mexico City",
    )
    parser.add_argument(
        "--tsunami-regions",
        default=",".join(DEFAULT_SETTINGS.tsunami_regions),
        help="regions in which a major event is a probable tsunami source, parted by commas",
    )
    parser.add_argument(
        "--date-format", help="Spark pattern of the dates; by default year-month-day"
    )
    parser.add_argument(
        "--preamble-lines",
        type=int,
        default=DEFAULT_SETTINGS.preamble_lines,
        help="lines before the header",
    )
    parser.add_argument(
        "--encoding",
        default=DEFAULT_SETTINGS.encoding,
        help="character set of the exports",
    )
    parser.add_argument(
        "--source-label",
        default=DEFAULT_SETTINGS.source_label,
        help="publisher to record in the manifest",
    )
    parser.add_argument(
        "--doi",
        default=DEFAULT_SETTINGS.doi,
        help="identifier to record in the manifest",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[Lake, argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command_parser.set_defaults(action=action)
        return command_parser

    run_parser = add_command("run", _run)
    for subparser in (run_parser, add_command("add", _add), add_command("land", _land)):
        subparser.add_argument(
            "source",
            help="a CSV export, a folder of them, or a .parquet table of their bytes",
        )
    run_mode_group = run_parser.add_mutually_exclusive_group()
    run_mode_group.add_argument(
        "--resume",
        action="store_true",
        help="keep the steps that the last attempt finished",
    )
    run_mode_group.add_argument("--step", help="run only this step")

    add_command("reprocess", _reprocess).add_argument("years", type=int, nargs="+")
    add_command("merge", _merge).add_argument("notices")
    add_command("star", _star)
    add_command("audit", _audit)
    add_command("dictionary", _dictionary)
    add_command("publish", _publish).add_argument("--database")

    sql_parser = add_command("sql", _sql)
    report_parser = add_command("report", _report)
    sync_parser = add_command("sync", _sync)
    sync_parser.add_argument(
        "export", help="a Parquet table of raw records, numbered by fila"
    )
    sql_parser.add_argument("statement")
    report_parser.add_argument("name", choices=publishing.REPORTS)
    for subparser in (sql_parser, report_parser, sync_parser):
        subparser.add_argument(
            "--rows", type=int, default=_MAX_PRINTED_ROWS, help="rows to print"
        )

    analyse_parser = add_command("analyse", _analyse)
    analyse_parser.add_argument(
        "name", choices=[*analyses.ANALYSES, *analyses.TOWN_ANALYSES]
    )
    analyse_parser.add_argument(
        "--towns", help="Parquet table of towns, for the analyses that need one"
    )

    dashboard_parser = add_command("dashboard", _dashboard)
    dashboard_parser.add_argument(
        "--years", type=int, nargs=2, default=DEFAULT_FILTERS.years
    )
    dashboard_parser.add_argument(
        "--magnitudes", type=float, nargs=2, default=DEFAULT_FILTERS.magnitudes
    )
    dashboard_parser.add_argument("--regions", nargs="*")

    exports_parser = add_command("follow-exports", _follow_exports)
    notices_parser = add_command("follow-notices", _follow_notices)
    notices_parser.add_argument("job", choices=NOTICE_JOBS)
    notices_parser.add_argument("notices")
    notices_parser.add_argument(
        "--period-days",
        type=int,
        default=PERIOD_DAYS,
        help="days that are stored in one partition",
    )
    for subparser in (exports_parser, notices_parser):
        subparser.add_argument(
            "--every",
            help='run at an interval such as "1 minute"; by default catch up and stop',
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, starting a Spark session if none is given."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quakehouse").setLevel(logging.INFO)
    args.action(Lake(spark or start_session(), args.lake), args)
