"""Command-line interface. See ``python -m veleta --help`` for usage."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from veleta.conventions import (
    BAND_THRESHOLDS_CONF_KEY,
    LANG_CONF_KEY,
    UNIT_SYMBOLS,
    UNITS_CONF_KEY,
)
from veleta.functions.times import utc_now
from veleta.jobs import get_all_jobs
from veleta.jobs.context import Run
from veleta.operators import polling
from veleta.plans import imports, ingestion, reports, runs
from veleta.schemas import CITIES_SCHEMA
from veleta.session import build_session, tune_shuffle_partitions
from veleta.sources import records
from veleta.sources.datasets import get_largest_table_bytes
from veleta.sources.folders import Folder
from veleta.sources.http_service import HttpService
from veleta.sources.service import build_requests
from veleta.sources.store import Store
from veleta.streaming.monitor import LiveMonitor


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and write its result to ``--output``, or show its first rows."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        summaries = {
            name: inspect.getdoc(job).splitlines()[0]
            for name, job in get_all_jobs().items()
        }
        sys.stdout.write(
            "".join(f"{name:28}{summary}\n" for name, summary in summaries.items())
        )
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("veleta").setLevel(logging.INFO)
    overrides = {
        UNITS_CONF_KEY: args.units,
        LANG_CONF_KEY: args.lang,
        BAND_THRESHOLDS_CONF_KEY: args.cuts,
    }
    settings = dict(args.conf) | {
        key: value for key, value in overrides.items() if value
    }
    result = args.action(build_session(settings), args)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=40)


def _build_run(args: argparse.Namespace) -> Run:
    label_kwargs = {"label": args.label} if args.label else {}
    run = Run(args.store, args.now or utc_now().replace(microsecond=0), **label_kwargs)
    logging.getLogger(__name__).info(
        "To resume this run after a stop, add --label %s --now %s",
        run.label,
        run.now.isoformat(),
    )
    return run


def _cities(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(names, 1)), CITIES_SCHEMA)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = get_all_jobs()[args.job]
    source_dir = args.data or args.store
    writes_tables = "run" in inspect.signature(job).parameters
    if not source_dir or (args.data and args.store and not writes_tables):
        raise SystemExit(f"{args.job} reads from either --data or --store")
    input_bytes = (
        get_largest_table_bytes(spark, source_dir)
        if args.data
        else Folder(spark, source_dir).size()
    )
    tune_shuffle_partitions(spark, input_bytes)
    return (
        job(spark, source_dir, _build_run(args))
        if writes_tables
        else job(spark, source_dir)
    )


def _run_live_monitor(
    store: Store, names: Sequence[str], start: datetime, args: argparse.Namespace
) -> None:
    cities = _cities(store.spark, names)
    service = HttpService.from_settings(store.spark)
    sessions = polling.create_sessions(cities, args.minutes, args.interval, start)
    monitor_name = start.strftime("%Y%m%dT%H%M%S")
    LiveMonitor(store, service, sessions, cities, monitor_name, args.catch_up).run()


def _run_collect(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = Store(spark, args.store)
    run = _build_run(args)
    requests = build_requests(_cities(spark, args.cities), run.now)
    monitor = (
        partial(_run_live_monitor, store, args.monitor, run.now, args)
        if args.monitor
        else None
    )
    runs.run_weather(
        store, HttpService.from_settings(spark), requests, run.label, run.now, monitor
    )
    return reports.read_report(store, "climate", "city_summary")


def _run_monitor(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = Store(spark, args.store)
    start = args.start or utc_now().replace(microsecond=0)
    logging.getLogger(__name__).info(
        "To resume after a stop, add --start %s", start.isoformat()
    )
    _run_live_monitor(store, args.cities, start, args)
    reports.write_hourly_report(store)
    return reports.read_report(store, "hourly", "profile")


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = Store(spark, args.store)
    run = _build_run(args)
    if args.to_history:
        return imports.import_records(
            store, {args.format: args.path}, run.label, run.now
        )
    return ingestion.load_records(store, args.path, args.format, run.label)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return reports.read_report(Store(spark, args.store), args.report, args.table)


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "veleta", description="Weather analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe every job")

    def add_command(
        name: str,
        action: Callable[..., DataFrame],
        help_text: str,
        needs_store: bool = True,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "--store", required=needs_store, help="folder of the stored tables"
        )
        subparser.add_argument(
            "--output", help="new folder to write the result to, as Parquet"
        )
        subparser.add_argument(
            "--rows", type=int, default=25, help="rows to show without --output"
        )
        subparser.add_argument(
            "--units", choices=UNIT_SYMBOLS, help="metric by default"
        )
        subparser.add_argument(
            "--lang", help="language of descriptions and weekdays; es by default"
        )
        subparser.add_argument(
            "--cuts", help="temperatures between the bands, such as 10,18,25,30"
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
        return subparser

    run = add_command(
        "run", _run_job, "run one job over input tables or a store", needs_store=False
    )
    run.add_argument(
        "job", choices=get_all_jobs(), metavar="JOB", help="a name from 'list'"
    )
    run.add_argument(
        "--data", help="folder of input tables; without it, the store is read"
    )

    collect = add_command(
        "collect", _run_collect, "fetch cities now, store them and write every report"
    )
    collect.add_argument("cities", nargs="+", metavar="CITY")
    collect.add_argument(
        "--monitor", nargs="+", metavar="CITY", help="cities to poll afterwards"
    )

    load = add_command("load", _load, "load record files, quarantining bad lines")
    load.add_argument("path", help="a file or a folder of files")
    load.add_argument("--format", choices=records.FILE_FORMATS, required=True)
    load.add_argument(
        "--to-history", action="store_true", help="clean them into the history too"
    )

    for subparser in (run, collect, load):
        subparser.add_argument("--label", help="label of a stopped run to resume")
        subparser.add_argument(
            "--now", type=datetime.fromisoformat, help="UTC time of the run"
        )

    monitor = add_command(
        "monitor", _run_monitor, "poll cities on a timer, then report by hour of day"
    )
    monitor.add_argument("cities", nargs="+", metavar="CITY")
    monitor.add_argument(
        "--start", type=datetime.fromisoformat, help="start of a stopped monitor"
    )

    for subparser in (collect, monitor):
        subparser.add_argument("--minutes", type=int, default=polling.DEFAULT_MINUTES)
        subparser.add_argument(
            "--interval",
            type=int,
            default=polling.DEFAULT_INTERVAL_S,
            help="seconds between polls",
        )
        subparser.add_argument(
            "--catch-up", action="store_true", help="make overdue polls at once"
        )

    report = add_command("report", _run_report, "read one table of a written report")
    report.add_argument("report", help="such as climate, daytime or hourly")
    report.add_argument("table", help="such as city_summary, extremes or profile")
    return parser
