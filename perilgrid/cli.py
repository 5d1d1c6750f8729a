"""Command-line interface for scheduled lake maintenance and for running any job by name."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from perilgrid.feeds import FEEDS, FIRMS, OPENAQ, POPULATION_SOURCE, USGS, Feed
from perilgrid.functions.times import utc_now
from perilgrid.jobs import (
    analyses,
    audits,
    dashboards,
    ingest,
    layers,
    spatial,
    streams,
)
from perilgrid.plans import quality, run_log
from perilgrid.plans.bronze import PerFeed
from perilgrid.plans.ingest import backfill, run_pipeline
from perilgrid.plans.lake import Lake, refresh_layers
from perilgrid.plans.publish import publish
from perilgrid.plans.views import Views
from perilgrid.session import build_session, run_concurrently
from perilgrid.sources.files import make_folder
from perilgrid.sources.inputs import read_input
from perilgrid.sources.raw import RETENTION_DAYS
from perilgrid.sources.schemas import RAW
from perilgrid.streaming import activity, loads, severe
from perilgrid.streaming.runner import read_stream, wait_for

Arguments = argparse.Namespace

STREAMS = (
    "ingest",
    "landing",
    "upsert",
    "notices",
    "daily-exposure",
    "hourly-air",
    "fire-counts",
    "station-uptime",
)


def discover_jobs() -> dict[str, Callable]:
    """Return the public functions of all job modules, keyed by name."""
    return {
        name: job
        for module in (ingest, layers, spatial, dashboards, audits, analyses, streams)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _utc_time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc).replace(tzinfo=None)
        if parsed.tzinfo
        else parsed
    )


def _audit(lake: Lake, as_of: datetime) -> None:
    lake.audit.append(
        quality.run_checks(lake.bronze[USGS].read(), lake.events(), as_of)
    )
    lake.audit.register(lake.database)


def _ingest(lake: Lake, args: Arguments) -> None:
    """Load saved responses through the raw, landing, bronze and silver layers into the marts."""
    responses_df = read_input(lake.spark, args.input, "feed_responses")
    population_df = read_input(lake.spark, args.input, "population_cells")
    run_pipeline(lake, responses_df, population_df, args.as_of)
    _audit(lake, args.as_of)


def _refresh(lake: Lake, args: Arguments) -> None:
    """Refresh bronze, silver and gold from landed rows, and run the data quality checks."""
    if args.input:
        views = Views(lake.spark, args.input, args.as_of)
        landed = views.all_landed(new_columns=True)
        population_df = views.table("population_cells")
    else:
        landed = lake.landed()
        population_df = lake.landing(POPULATION_SOURCE).typed()
        if lake.population.exists() and population_df.isEmpty():
            population_df = None
    lookback = timedelta(hours=args.lookback_hours)
    refresh_layers(lake, landed, population_df, args.as_of, args.full, lookback)
    _audit(lake, args.as_of)


def _backfill(lake: Lake, args: Arguments) -> None:
    """Load missed or manually added raw files into landing, and show any not fully loaded."""
    backfill(lake, args.source, args.first, args.last, args.new_columns)
    for source in args.source:
        lake.raw.refresh(source)
        lake.landing(source).unloaded_files(lake.raw, args.first, args.last).show(
            truncate=False
        )


def _expire(lake: Lake, args: Arguments) -> None:
    """Expire old polls from the raw store, and print the partition paths that can be deleted."""
    for source, day in lake.raw.expire(args.as_of.date(), args.days):
        print(f"{lake.raw.folder(source)}/date={day}")


def _compact(lake: Lake, args: Arguments) -> None:
    """Compact the small files left in bronze and silver by repeated merges."""
    existing_tables = [
        table for table in (*lake.bronze.values(), lake.silver) if table.exists()
    ]
    run_concurrently(lake.spark, [table.compact for table in existing_tables])
    lake.register(existing_tables)


def _publish(lake: Lake, args: Arguments) -> None:
    """Export the stored exposure and summary marts as open Parquet data."""
    marts = {mart.name: mart.read() for mart in (lake.exposure, lake.summary)}
    publish(marts, args.to, args.mirror)


def _stream(lake: Lake, args: Arguments) -> None:
    """Run a stream over incoming files, either until it has caught up or continuously."""
    interval = timedelta(seconds=args.every) if args.every else None
    inbox = args.inbox or f"{lake.root}/inbox"

    def read_inbox(table: str) -> DataFrame:
        make_folder(lake.spark, f"{inbox}/{table}")
        return read_stream(lake.spark, f"{inbox}/{table}", table)

    def read_feeds(*feeds: Feed) -> PerFeed:
        return {feed: read_inbox(feed.table) for feed in feeds}

    match args.name:
        case "ingest":
            queries = [loads.start_ingest(lake, read_inbox("feed_responses"), interval)]
        case "landing":
            queries = [loads.start_landing(lake, feed.name, interval) for feed in FEEDS]
        case "upsert":
            queries = [loads.start_upsert(lake, read_feeds(*FEEDS), every=interval)]
        case "notices":
            queries = [
                severe.start_notices(lake, read_feeds(*severe.MEASURED_FEEDS), interval)
            ]
        case "daily-exposure":
            landed = read_feeds(*severe.MEASURED_FEEDS)
            population_df = lake.population.read()
            queries = [
                severe.start_daily_exposure(lake, landed, population_df, interval)
            ]
        case "hourly-air":
            queries = [
                activity.start_hourly_air(lake, read_inbox(OPENAQ.table), interval)
            ]
        case "fire-counts":
            queries = [
                activity.start_fire_counts(lake, read_inbox(FIRMS.table), interval)
            ]
        case "station-uptime":
            queries = [
                activity.start_station_uptime(lake, read_inbox(OPENAQ.table), interval)
            ]
    wait_for(queries)


def _alert(spark: SparkSession, args: Arguments) -> int:
    """Show the polls and runs that failed in the past hour, and exit with 1 if there are any."""
    runs_df = read_input(spark, args.input, "poller_runs")
    if args.lake and (lake_runs := Lake(spark, args.lake).runs).exists():
        runs_df = runs_df.unionByName(lake_runs.read())
    failures_df = run_log.find_recent_failures(runs_df, args.as_of)
    failures_df.show(truncate=False)
    return 0 if failures_df.isEmpty() else 1


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run one job, and either preview the result or save it as Parquet."""
    job = discover_jobs()[args.job]
    kwargs = {"as_of": args.as_of, "cutoff": args.cutoff, "out_dir": args.lake}
    job_params = inspect.signature(job).parameters
    if args.lake and "out_dir" not in job_params:
        raise SystemExit(
            f"{args.job} neither reads nor writes a lake; leave out --lake."
        )
    result_df = job(
        spark, args.input, **{k: v for k, v in kwargs.items() if v and k in job_params}
    )
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def _on_lake(
    step: Callable[[Lake, Arguments], None], spark: SparkSession, args: Arguments
) -> None:
    lake = Lake(spark, args.lake, args.database)
    with run_log.logged_run(lake, args.command):
        step(lake, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="perilgrid", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    input_help = "folder of input tables"

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        command.add_argument(
            "--as-of", type=_utc_time, default=utc_now(), help="default: now"
        )
        return command

    def add_lake_command(name: str, step: Callable) -> argparse.ArgumentParser:
        command = add_command(name, step)
        command.set_defaults(action=partial(_on_lake, step))
        command.add_argument(
            "--lake", required=True, help="root folder of the stored tables"
        )
        command.add_argument(
            "--database", help="catalog database that names the tables"
        )
        return command

    command = add_lake_command("ingest", _ingest)
    command.add_argument("--input", required=True, help=input_help)

    command = add_lake_command("refresh", _refresh)
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help=input_help)
    source.add_argument(
        "--from-landing", action="store_true", help="read the lake's own landing"
    )
    command.add_argument(
        "--full", action="store_true", help="rebuild instead of merging"
    )
    command.add_argument(
        "--lookback-hours", type=float, default=0, help="re-read recent loads"
    )

    command = add_lake_command("backfill", _backfill)
    command.add_argument("--source", nargs="+", choices=list(RAW), default=list(RAW))
    command.add_argument("--first", type=date.fromisoformat, help="first poll date")
    command.add_argument("--last", type=date.fromisoformat, help="last poll date")
    command.add_argument(
        "--new-columns", action="store_true", help="land undeclared fields too"
    )

    command = add_lake_command("expire", _expire)
    command.add_argument(
        "--days", type=int, default=RETENTION_DAYS, help="days of polls to keep"
    )

    add_lake_command("compact", _compact)

    command = add_lake_command("publish", _publish)
    command.add_argument("--to", required=True, help="folder of the export")
    command.add_argument(
        "--mirror", nargs="*", default=[], help="folders of further copies"
    )

    command = add_lake_command("stream", _stream)
    command.add_argument("name", choices=STREAMS)
    command.add_argument(
        "--inbox", help="holds a folder per input table; default: in the lake"
    )
    command.add_argument(
        "--every", type=float, help="stay up, and look every so many seconds"
    )

    command = add_command("alert", _alert)
    command.add_argument("--input", required=True, help=input_help)
    command.add_argument("--lake", help="a lake whose own runs count too")

    command = add_command("run", _run)
    command.add_argument(
        "job", choices=list(discover_jobs()), metavar="job", help="%(choices)s"
    )
    command.add_argument("--input", required=True, help=input_help)
    command.add_argument("--lake", help="the lake that the job writes or reads")
    command.add_argument(
        "--cutoff", type=_utc_time, help="end of the history or training data"
    )
    command.add_argument("--save", help="a new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the process's exit code."""
    args = _build_parser().parse_args(argv)
    return args.action(build_session(), args) or 0
