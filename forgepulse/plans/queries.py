"""Batch jobs that run on a dataset folder. Loads merge into a copy of its event table."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.operators.parsing import get_parsed_json, with_parsed_json
from forgepulse.plans import analysis, charts, collection, loading, runs
from forgepulse.plans.aggregates import DailyAggregates, diff_aggregates
from forgepulse.reports.audits import count_outcomes
from forgepulse.schema import STAGING_ORDER
from forgepulse.session import run_concurrently
from forgepulse.sources.archive import HOUR_PRESETS
from forgepulse.sources.records import api_records, archive_records
from forgepulse.sources.snapshots import (
    export_array_files,
    get_export_positions,
    write_array_files,
)


def _with_event_id(result: collection.CollectionResult) -> DataFrame:
    return with_parsed_json(result.records).withColumn(
        "event_id", get_parsed_json()["id"].text()
    )


def collect_archive_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fast collector and return the source file and line of each sampled record."""
    data = Dataset(spark, data_dir)
    result = collection.collect_busy_hours(data.archive, data.as_of, data.raw_folder)
    return _with_event_id(result).select(
        "position",
        F.col("origin").alias("file_name"),
        F.col("origin_position").alias("line_no"),
        "event_id",
    )


def collect_single_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect and return records from the previous day's hour-15 file."""
    data = Dataset(spark, data_dir)
    archive = data.land_archive(HOUR_PRESETS["single"])
    result = collection.collect_single_hour(archive, data.as_of, data.raw_folder)
    return _with_event_id(result).select(
        "position",
        "event_id",
        get_parsed_json()["type"].text().alias("event_type"),
        get_parsed_json()["repo"]["name"].text().alias("repo_name"),
    )


def collect_watched_with_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard collector and return the provenance of each saved record."""
    data = Dataset(spark, data_dir)
    pages = data.pages
    watch_list = data.table("watched_repos")
    result = collection.collect_watched(
        pages, watch_list, data.archive, data.as_of, data.raw_folder
    )
    result.require()
    return _with_event_id(result).select(
        "position", "source", "origin", "origin_position", "event_id"
    )


def ingest_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which collector uncapped ingestion uses on the reporting date and a week later."""
    data = Dataset(spark, data_dir)
    pages = data.pages
    watch_list = data.table("watched_repos")

    def ingest(as_of: date) -> DataFrame:
        result = collection.collect_with_fallback(
            pages, watch_list, data.archive, as_of, data.raw_folder, target=None
        )
        return _with_event_id(result).agg(
            F.lit(as_of).alias("as_of"),
            F.lit(result.method).alias("method"),
            F.count("*").alias("records"),
            F.count_distinct("event_id").alias("distinct_ids"),
        )

    return ingest(data.as_of).unionByName(ingest(data.as_of + timedelta(weeks=1)))


def raw_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save all archive and API records as a raw snapshot, then read them back and count them."""
    data = Dataset(spark, data_dir)
    result = collection.collect_everything(data.pages, data.archive, data.raw_folder)
    return (
        _with_event_id(result)
        .groupBy("source", "event_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(~get_parsed_json()["org"].is_missing()).alias("with_org_key"),
        )
    )


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the archive into valid events and quarantined lines, and count lines by outcome."""
    data = Dataset(spark, data_dir)
    return count_outcomes(loading.split_lines(data.lines, data.output, data.load_time))


def load_archive_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every archive file and return the event table without the ``payload`` column."""
    data = Dataset(spark, data_dir)
    archive, table = run_concurrently(spark, [data.land_archive, data.copy_event_table])
    loading.process(
        archive_records(archive.lines()), table, data.output, data.load_time
    )
    return table.read().drop("payload")


def rebuild_from_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the event table from JSON-array snapshots and return its events with lineage."""
    data = Dataset(spark, data_dir)
    folder = f"{data.workspace}/snapshots"
    table = data.new_event_table()
    write_array_files(data.table("raw_snapshots"), folder)
    loading.restore_table(folder, table, data.output, data.load_time)
    return (
        table.read()
        .join(data.output.read("lineage").drop("repo_name"), "event_id")
        .select(
            "event_id",
            "event_type",
            "repo_name",
            "actor_login",
            "org_login",
            "created_at",
            F.col("origin").alias("file_name"),
            F.col("origin_position").cast("int").alias("position"),
        )
    )


def json_backup_and_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the API and archive records as JSON files, then restore a table from them.

    The archive export gets the later timestamp. Each returned event includes the last run that
    exported it and its position in that run.
    """
    data = Dataset(spark, data_dir)
    folder = f"{data.workspace}/backup"
    table = data.new_event_table()
    pages = data.pages
    records_by_run = {"api": api_records(pages), "archive": archive_records(data.lines)}
    export_tasks = [
        partial(
            export_array_files,
            records,
            folder,
            run,
            data.load_time + timedelta(hours=offset),
        )
        for offset, (run, records) in enumerate(records_by_run.items())
    ]
    run_concurrently(spark, export_tasks)
    loading.restore_table(folder, table, data.output, data.load_time)
    return (
        table.read()
        .join(get_export_positions(data.output.read("lineage")), "event_id")
        .select(
            "event_id",
            "run",
            "position",
            "event_type",
            "repo_name",
            "actor_login",
            "org_login",
            "created_at",
            "raw_event",
        )
    )


def upsert_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all staged events in one batch and return the table without ``raw_event``."""
    data = Dataset(spark, data_dir)
    table = data.copy_event_table()
    table.upsert(data.table("staged_events"), STAGING_ORDER)
    return table.read().drop("raw_event")


def revised_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged events and report which existing events changed, and in which columns."""
    data = Dataset(spark, data_dir)
    table = data.copy_event_table()
    previous_version = table.version()
    return table.revisions(
        previous_version, table.upsert(data.table("staged_events"), STAGING_ORDER)
    )


def resume_interrupted_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the staged loads in order, simulating a mid-load restart, and return the load log."""
    data = Dataset(spark, data_dir)
    staged = data.table("staged_events")
    table = data.copy_event_table()
    midpoint = staged.agg(F.avg("load_no")).first()[0]
    for load_no, _ in loading.iter_backlog_steps(staged, table):
        if load_no >= midpoint:
            break
    return loading.apply_backlog(staged, table)


def refresh_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged events, refresh the daily aggregates and return those that changed."""
    data = Dataset(spark, data_dir)
    table = data.copy_event_table()
    aggregates = DailyAggregates(table, f"{data.workspace}/daily_aggregates")
    aggregates.refresh()
    before = aggregates.read()
    table.upsert(data.table("staged_events"), STAGING_ORDER)
    aggregates.refresh()
    return diff_aggregates(before, aggregates.read())


def analysis_report_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine standard reports and return the report index."""
    data = Dataset(spark, data_dir)
    return analysis.build_report_index(
        analysis.publish_reports(data.events, data.as_of, data.output)
    )


def chart_data_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the chart datasets and return all their data points."""
    data = Dataset(spark, data_dir)
    return charts.publish_chart_data(
        data.events, data.packages, data.as_of, data.output
    )


def archive_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline, from gzipped archive files to reports, and return the key insights."""
    data = Dataset(spark, data_dir)
    archive, table = run_concurrently(spark, [data.land_archive, data.copy_event_table])
    reports = runs.run_full_pipeline(
        archive, table, data.output, data.as_of, data.load_time
    )
    return reports["insights"].select(
        "total_events",
        "date_range_days",
        "top_event_type",
        "top_event_count",
        "top_repo",
        "top_repo_events",
        "top_repo_contributors",
        "busiest_hour",
        "busiest_hour_events",
        "busiest_day",
        "busiest_day_percentage",
    )


def scheduled_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline and return each package's metrics and loaded event count."""
    data = Dataset(spark, data_dir)
    archive = data.land_archive(HOUR_PRESETS["single"])
    table = data.copy_event_table()
    comparison = runs.run_daily_pipeline(
        archive, table, data.output, data.as_of, data.packages, data.load_time
    )
    return comparison.select(
        "package_name",
        "total_events",
        "loaded_events",
        "events_last_30_days",
        "unique_contributors",
    )


def collect_load_and_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the watchlist pipeline with archive backfill and return the table's quality profile."""
    data = Dataset(spark, data_dir)
    return runs.run_watchlist_pipeline(
        data.pages,
        data.table("watched_repos"),
        data.archive,
        data.copy_event_table(),
        data.output,
        data.as_of,
        data.load_time,
    )
