"""Queries that run the source readers and writers against a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.operators.cleaning import with_typed_event
from forgepulse.operators.parsing import is_json, get_parsed_json, with_parsed_json
from forgepulse.reports import audits
from forgepulse.reports.calendar import register_views
from forgepulse.reports.overview import storage_profile
from forgepulse.sources.archive import HOUR_PRESETS, file_hour
from forgepulse.sources.records import explode_api_pages
from forgepulse.sources.snapshots import (
    filter_intact_files,
    scan_array_files,
    write_array_files,
)


def scan_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive as gzipped files and read back every valid JSON line."""
    lines = Dataset(spark, data_dir).land_archive().lines()
    return (
        with_parsed_json(lines)
        .filter(is_json())
        .select(
            "file_name",
            F.col("line_no").alias("line_position"),
            file_hour(F.col("file_name")).alias("file_hour"),
            get_parsed_json().kind().alias("json_kind"),
            get_parsed_json()["id"].text().alias("event_id"),
            "line",
        )
    )


def scan_archive_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the archive data matched by each collector hour preset."""
    dataset = Dataset(spark, data_dir)
    return audits.selection_report(dataset.archive, dataset.as_of, HOUR_PRESETS)


def scan_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per API response element. Count failed and malformed responses separately."""
    dataset = Dataset(spark, data_dir)
    pages, event = dataset.pages, get_parsed_json()
    dataset.output.write("response_outcomes", audits.response_outcomes(pages))
    return with_parsed_json(explode_api_pages(pages)).select(
        "request_id",
        "position",
        F.col("repo_name").alias("requested_repo"),
        event["id"].text().alias("event_id"),
        event["type"].text().alias("event_type"),
        event["repo"]["name"].text().alias("repo_name"),
        event["actor"]["login"].text().alias("actor_login"),
        event["created_at"].text().alias("created_at_text"),
    )


def api_response_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, malformed and empty responses per polled repository."""
    return audits.response_outcomes(Dataset(spark, data_dir).table("api_pages"))


def scan_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshots as JSON files and read back the array elements of well-formed files."""
    dataset = Dataset(spark, data_dir)
    folder = f"{dataset.workspace}/snapshots"
    write_array_files(dataset.table("raw_snapshots"), folder)
    return with_parsed_json(
        filter_intact_files(scan_array_files(spark, folder))
    ).select(
        "file_name",
        "saved_at",
        "position",
        get_parsed_json()["id"].text().alias("event_id"),
        get_parsed_json()["type"].text().alias("event_type"),
        get_parsed_json()["repo"]["name"].text().alias("repo_name"),
    )


def snapshot_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which saved snapshots are usable for a rebuild, with their record counts."""
    return audits.snapshot_inventory(Dataset(spark, data_dir).table("raw_snapshots"))


def read_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archive events with their declared nested schema, including numeric ids and URLs."""
    field_paths = {
        "event_id": "id",
        "event_type": "type",
        "repo_id": "repo.id",
        "repo_name": "repo.name",
        "repo_url": "repo.url",
        "actor_id": "actor.id",
        "actor_login": "actor.login",
        "org_login": "org.login",
        "is_public": "public",
        "created_at": "created_at",
    }
    fields = [F.col(f"event.{path}").alias(name) for name, path in field_paths.items()]
    return with_typed_event(Dataset(spark, data_dir).lines).select(
        "file_name", "line_no", *fields
    )


def event_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a new event table, rerun its creation, and return control totals of its contents."""
    table = Dataset(spark, data_dir).copy_event_table()
    table.create()
    events = table.read()
    register_views(events)
    return storage_profile(events)
