"""Idempotent end-to-end pipelines that collect, process and analyse events.

Each stage can also run independently. Stages communicate only through persisted data: the raw
snapshot, then the event table.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.packages import DEFAULT_PACKAGES, match_packages
from forgepulse.plans.analysis import DAILY_REPORTS, STANDARD_REPORTS, publish_reports
from forgepulse.plans.collection import (
    collect_archive,
    collect_single_hour,
    collect_watched,
)
from forgepulse.plans.loading import load_records, publish_checks
from forgepulse.reports.calendar import register_views
from forgepulse.reports.overview import quality_by_type
from forgepulse.scratch import materialize, scratch_scope
from forgepulse.session import run_concurrently
from forgepulse.sources.archive import Archive
from forgepulse.sources.event_table import EventTable
from forgepulse.sources.outputs import RunOutput

# Columns not used by these pipelines' quality checks or reports.
_REPORT_EXCLUDED_COLUMNS = (
    "event_id",
    "repo_owner",
    "is_public",
    "payload",
    "raw_event",
    "processed_at",
)


def _check_and_report(
    table: EventTable,
    output: RunOutput,
    as_of: date,
    names: Sequence[str],
    packages: Sequence[str] = DEFAULT_PACKAGES,
) -> dict[str, DataFrame]:
    """Publish checks and reports from a shared column-pruned copy, scanning the table only once."""
    events = table.read()
    with scratch_scope(table.spark):
        setup_tasks = [
            partial(materialize, events.drop(*_REPORT_EXCLUDED_COLUMNS)),
            partial(register_views, events),
        ]
        pruned_events = run_concurrently(table.spark, setup_tasks)[0]
        report_task = partial(
            publish_reports,
            pruned_events,
            as_of,
            output.section("reports"),
            names,
            packages,
        )
        check_task = partial(publish_checks, pruned_events, output.section("load"))
        return run_concurrently(table.spark, [report_task, check_task])[0]


def run_full_pipeline(
    archive: Archive,
    table: EventTable,
    output: RunOutput,
    as_of: date,
    processed_at: datetime | None = None,
) -> dict[str, DataFrame]:
    """Load the entire archive, publish the standard reports and return them keyed by name.

    Raises ``EmptyStageError`` if no records are collected or none are valid.
    """
    collection = collect_archive(archive, output.path("raw"))
    output.report_damage(archive.damaged)
    load_records(
        collection.require(), table, output.section("load"), processed_at
    ).require()
    return _check_and_report(table, output, as_of, STANDARD_REPORTS)


def run_daily_pipeline(
    archive: Archive,
    table: EventTable,
    output: RunOutput,
    as_of: date,
    packages: Sequence[str] = DEFAULT_PACKAGES,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Load the previous day's hour-15 file and publish the daily reports, even if it is missing.

    Returns the package comparison with ``loaded_events``, the number of events this run wrote.
    """
    load_output = output.section("load")
    collection = collect_single_hour(archive, as_of, output.path("raw"), target=None)
    output.report_damage(archive.damaged)
    load_records(collection.records, table, load_output, processed_at)
    reports = _check_and_report(table, output, as_of, DAILY_REPORTS, packages)
    loaded_counts = (
        match_packages(load_output.read("lineage"), packages)
        .groupBy("package_name")
        .agg(F.count("*").alias("loaded_events"))
    )
    comparison = reports["package_comparison"]
    return comparison.join(loaded_counts, "package_name", "left").fillna(
        0, "loaded_events"
    )


def run_watchlist_pipeline(
    api_pages: DataFrame,
    watch_list: DataFrame,
    archive: Archive,
    table: EventTable,
    output: RunOutput,
    as_of: date,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Load watched repositories with archive backfill and return the table's quality profile.

    Raises ``EmptyStageError`` if no records are collected or none are valid.
    """
    load_output = output.section("load")
    collection = collect_watched(
        api_pages, watch_list, archive, as_of, output.path("raw"), None
    )
    output.report_damage(archive.damaged)
    load_records(collection.require(), table, load_output, processed_at).require()
    events = table.read()
    register_views(events)
    return load_output.write("quality_by_type", quality_by_type(events))
