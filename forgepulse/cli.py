"""Command-line interface with one subcommand per job. Exits with 1 if a stage has no output."""

import argparse
import logging
import time
from argparse import Namespace
from collections.abc import Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forgepulse.catalog import dataset_queries
from forgepulse.errors import EmptyStageError
from forgepulse.functions.times import utc_now
from forgepulse.operators.literals import literal_dataframe
from forgepulse.operators.packages import DEFAULT_PACKAGES
from forgepulse.operators.watchlist import DEFAULT_WATCH_LIST, build_watch_list
from forgepulse.plans import collection, loading, runs
from forgepulse.plans.analysis import (
    STANDARD_REPORTS,
    publish_reports,
    build_report_catalogue,
)
from forgepulse.plans.charts import publish_chart_data
from forgepulse.plans.training import MODELS
from forgepulse.schema import API_PAGE_SCHEMA
from forgepulse.scratch import scratch_scope
from forgepulse.session import build_session
from forgepulse.sources.archive import ArchiveFolder
from forgepulse.sources.event_table import EventTable
from forgepulse.sources.outputs import RunOutput
from forgepulse.sources.snapshots import export_array_files, read_snapshot
from forgepulse.sources.staging import StagingFolder
from forgepulse.streaming import arrivals, revisions
from forgepulse.streaming.ingest import ArchiveIngest
from forgepulse.streaming.job import BATCH_BYTES

log = logging.getLogger(__name__)


def _open_archive(spark: SparkSession, args: Namespace) -> ArchiveFolder:
    return ArchiveFolder(spark, args.archive, args.on_damage)


def _events(spark: SparkSession, path: str) -> DataFrame:
    table = EventTable(spark, path)
    if not table.exists():
        raise EmptyStageError(f"there is no event table at {path}")
    return table.read()


def _create_run_output(spark: SparkSession, args: Namespace) -> RunOutput:
    output = RunOutput.start(spark, args.output)
    print(output.folder)
    return output


def _poll_loop(interval_seconds: float | None) -> Iterator[None]:
    """Yield once, then keep yielding after each ``interval_seconds`` sleep if one is set."""
    yield
    while interval_seconds:
        time.sleep(interval_seconds)
        yield


def _live_health(
    spark: SparkSession, args: Namespace
) -> revisions.LiveRepositoryHealth:
    job = revisions.LiveRepositoryHealth(spark, args.state, args.as_of)
    if args.start_from:
        job.seed(_events(spark, args.start_from))
    return job


_STREAMS = {
    "dedup": lambda spark, args: arrivals.Deduplicator(spark, args.state),
    "packages": lambda spark, args: arrivals.PackageActivity(
        spark, args.state, args.packages
    ),
    "trending": lambda spark, args: arrivals.TrendingRepositories(spark, args.state),
    "sessions": lambda spark, args: arrivals.ContributorSessions(spark, args.state),
    "daily": lambda spark, args: revisions.LiveDailyAggregates(spark, args.state),
    "health": _live_health,
}


def run(spark: SparkSession, args: Namespace) -> None:
    """Load the whole archive into the event table and publish the standard reports."""
    table = EventTable(spark, args.table)
    reports = runs.run_full_pipeline(
        _open_archive(spark, args), table, _create_run_output(spark, args), args.as_of
    )
    reports["insights"].show(truncate=False, vertical=True)


def daily(spark: SparkSession, args: Namespace) -> None:
    """Load yesterday's hour 15 and publish the package comparison and headline reports."""
    table = EventTable(spark, args.table)
    output = _create_run_output(spark, args)
    runs.run_daily_pipeline(
        _open_archive(spark, args), table, output, args.as_of, args.packages
    ).show()


def collect(spark: SparkSession, args: Namespace) -> None:
    """Save a raw snapshot of collected records and print its path."""
    archive = _open_archive(spark, args)
    pages = literal_dataframe(spark, [], API_PAGE_SCHEMA)
    if args.api_pages:
        pages = spark.read.schema(API_PAGE_SCHEMA).parquet(args.api_pages)
    api_args = (pages, build_watch_list(spark, args.watch))
    target_args = () if args.target is None else (args.target or None,)
    sample_args = (archive, args.as_of, args.output, *target_args)
    collectors = {
        "complete": lambda: collection.collect_everything(pages, archive, args.output),
        "fast": lambda: collection.collect_busy_hours(*sample_args),
        "single": lambda: collection.collect_single_hour(*sample_args),
        "standard": lambda: collection.collect_watched(*api_args, *sample_args),
        "fallback": lambda: collection.collect_with_fallback(*api_args, *sample_args),
    }
    snapshot = collectors[args.method]()
    RunOutput.start(spark, args.output).report_damage(archive.damaged)
    records = snapshot.require()
    if args.json:
        export_array_files(records, args.json, snapshot.method)
    print(snapshot.path)


def process(spark: SparkSession, args: Namespace) -> None:
    """Clean a raw snapshot, merge it into the event table and validate the table."""
    records = read_snapshot(spark, args.snapshot)
    loading.process(
        records, EventTable(spark, args.table), _create_run_output(spark, args)
    ).require()


def load(spark: SparkSession, args: Namespace) -> None:
    """Merge an archive into the event table, tolerating corrupt files, and show file statuses."""
    table = EventTable(spark, args.table)
    output = _create_run_output(spark, args)
    file_report = loading.load_archive_folder(args.archive, table, output)
    file_report.orderBy("status", "file_name").show(truncate=False)
    if file_report.filter("usable_events > 0").isEmpty():
        raise EmptyStageError("no record is usable")


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild an event table from a folder of files that each contain a JSON array of events."""
    table = EventTable(spark, args.table)
    loading.restore_table(
        args.snapshot, table, _create_run_output(spark, args)
    ).require()


def fold(spark: SparkSession, args: Namespace) -> None:
    """Compact the event table, removing superseded rows to speed up reports."""
    EventTable(spark, args.table).fold()


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Merge archive files added or repaired since the last run, once or continuously."""
    job = ArchiveIngest(EventTable(spark, args.table), args.state)
    for _ in _poll_loop(args.every):
        job.work_off(_open_archive(spark, args), args.step_bytes)


def backlog(spark: SparkSession, args: Namespace) -> None:
    """Merge pending staged loads into the event table one at a time and show the load log."""
    staged_df = StagingFolder(spark, args.staging).read()
    loading.apply_backlog(staged_df, EventTable(spark, args.table)).show()


def stream(spark: SparkSession, args: Namespace) -> None:
    """Update a live table from the staged loads, once or continuously."""
    job = _STREAMS[args.live_table](spark, args)
    for _ in _poll_loop(args.every):
        job.work_off(StagingFolder(spark, args.staging), args.step_bytes)
    job.result().show()


def analyze(spark: SparkSession, args: Namespace) -> None:
    """Publish reports from the event table."""
    events = _events(spark, args.table)
    publish_reports(
        events, args.as_of, _create_run_output(spark, args), args.reports, args.packages
    )


def charts(spark: SparkSession, args: Namespace) -> None:
    """Publish the chart data."""
    events = _events(spark, args.table)
    publish_chart_data(
        events, args.packages, args.as_of, _create_run_output(spark, args)
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit a model on the event table and publish it with its predictions and evaluation metrics."""
    MODELS[args.model](
        _events(spark, args.table), args.as_of, _create_run_output(spark, args)
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run one query on a dataset folder, save its result and show the first rows."""
    result = dataset_queries()[args.name](spark, args.data)
    _create_run_output(spark, args).write(args.name, result).show()


_COMMANDS = {
    run: "--archive --on-damage --table --output --as-of",
    daily: "--archive --on-damage --table --output --as-of --packages",
    collect: "method --archive --on-damage --output --as-of --api-pages --watch --target --json",
    process: "--snapshot --table --output",
    load: "--archive --table --output",
    rebuild: "--snapshot --table --output",
    fold: "--table",
    ingest: "--archive --on-damage --table --state --every --step-bytes",
    backlog: "--staging --table",
    stream: "live_table --staging --state --every --step-bytes --as-of --packages --start-from",
    analyze: "--table --output --as-of --reports --packages",
    charts: "--table --output --as-of --packages",
    train: "model --table --output --as-of",
    query: "name --data --output",
}


def _build_argument_specs() -> dict[str, dict]:
    today = utc_now().date()
    report_spec = dict(
        choices=list(build_report_catalogue(today)), metavar="NAME", help="%(choices)s"
    )
    return {
        "name": dict(
            choices=sorted(dataset_queries()), metavar="name", help="%(choices)s"
        ),
        "method": dict(choices=["complete", "fast", "single", "standard", "fallback"]),
        "live_table": dict(choices=list(_STREAMS)),
        "model": dict(choices=list(MODELS)),
        "--data": dict(required=True, help="folder of Parquet tables"),
        "--archive": dict(required=True, help="folder of YYYY-MM-DD-H.json.gz files"),
        "--on-damage": dict(choices=["skip", "salvage", "fail"], default="skip"),
        "--json": dict(help="folder to which the run is also added as JSON arrays"),
        "--api-pages": dict(help="Parquet table of API responses"),
        "--snapshot": dict(required=True, help="folder to read"),
        "--staging": dict(required=True, help="folder in which flattened loads arrive"),
        "--start-from": dict(help="event table from which the health counters start"),
        "--table": dict(required=True, help="folder of the event table"),
        "--output": dict(
            required=True, help="folder in which each run gets a folder of its own"
        ),
        "--state": dict(required=True, help="folder that keeps the job's progress"),
        "--every": dict(
            type=float, metavar="SECONDS", help="keep looking for new files"
        ),
        "--step-bytes": dict(
            type=int, default=BATCH_BYTES, help="input to commit at a time"
        ),
        "--as-of": dict(type=date.fromisoformat, default=today, help="default: today"),
        "--target": dict(
            type=int, help="records, 0 for all; each collector has its default"
        ),
        "--watch": dict(nargs="+", default=DEFAULT_WATCH_LIST, metavar="OWNER/NAME"),
        "--packages": dict(nargs="+", default=DEFAULT_PACKAGES, metavar="NAME"),
        "--reports": dict(nargs="+", default=STANDARD_REPORTS, **report_spec),
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="forgepulse")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    arg_specs = _build_argument_specs()
    for job, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for name in arg_names.split():
            subparser.add_argument(name, **arg_specs[name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("forgepulse").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        with scratch_scope(spark):
            args.job(spark, args)
    except EmptyStageError as error:
        log.error("%s stopped: %s", args.job.__name__, error)
        return 1
    return 0
