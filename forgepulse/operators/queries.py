"""Queries that run the cleaning and sampling operators on a dataset directory's archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.operators.cleaning import normalize, validate
from forgepulse.operators.dedup import deduplicate_events
from forgepulse.operators.parsing import parse_or_default, get_parsed_json
from forgepulse.operators.sampling import FileCap
from forgepulse.plans.collection import BACKFILL_CAP, BUSY_HOUR_CAP
from forgepulse.reports.audits import cap_report
from forgepulse.sources.archive import file_hour

PREVIEW_CAPS = (FileCap("lines", 10), FileCap("records", 10))


def parse_json_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line as canonical JSON, defaulting to an empty object for malformed lines."""
    return parse_or_default(Dataset(spark, data_dir).lines, "{}").drop("line")


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each line is JSON and a valid event, with its first validation error."""
    return validate(Dataset(spark, data_dir).lines).drop("line")


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every valid line to the event table schema."""
    dataset = Dataset(spark, data_dir)
    return normalize(dataset.lines, dataset.load_time)


def dedup_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first line of each distinct valid event, with its occurrence count."""
    lines = Dataset(spark, data_dir).lines
    columns = [
        file_hour(F.col("file_name")).alias("file_hour"),
        "file_name",
        "line_no",
        get_parsed_json()["id"].text().alias("event_id"),
    ]
    return deduplicate_events(lines, ["file_hour", "line_no"], columns).select(
        "file_name", "line_no", "event_id", "copies", "fingerprint"
    )


def cap_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each archive file the collector caps and two preview caps retain."""
    lines = Dataset(spark, data_dir).archive.lines()
    return cap_report(lines, [BUSY_HOUR_CAP, BACKFILL_CAP, *PREVIEW_CAPS])
