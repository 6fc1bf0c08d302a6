"""A folder of Parquet exports that any job can run against without extra setup.

Each package's ``queries`` module exposes its jobs as functions that take a Spark session and this
folder. The folder is read-only: jobs that write use a workspace in scratch storage.
"""

from datetime import date, datetime, time
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from forgepulse import schema
from forgepulse.operators.partitioning import repartition_small_scan
from forgepulse.scratch import scratch_folder
from forgepulse.sources.archive import ArchiveFolder, ArchiveTable, HourSelection
from forgepulse.sources.event_table import EventTable
from forgepulse.sources.outputs import RunOutput

TABLES = {
    "archive_lines": schema.ARCHIVE_LINE_SCHEMA,
    "api_pages": schema.API_PAGE_SCHEMA,
    "raw_snapshots": schema.SNAPSHOT_FILE_SCHEMA,
    "stored_events": schema.EVENT_SCHEMA,
    "staged_events": schema.STAGED_EVENT_SCHEMA,
    "watched_repos": schema.WATCHED_REPO_SCHEMA,
    "package_list": schema.LISTED_PACKAGE_SCHEMA,
}

# Spark config key and default for the reference date of lookback windows.
AS_OF_SETTING = "spark.forgepulse.asOf"
DEFAULT_AS_OF = "2024-04-30"


class Dataset:
    """The tables in ``folder``, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.as_of = date.fromisoformat(spark.conf.get(AS_OF_SETTING, DEFAULT_AS_OF))
        self.load_time = datetime.combine(self.as_of, time.min)

    @cached_property
    def workspace(self) -> str:
        """The scratch path, allocated lazily so that read-only jobs need no shared storage."""
        return scratch_folder(self.spark)

    @property
    def raw_folder(self) -> str:
        return f"{self.workspace}/raw"

    @cached_property
    def output(self) -> RunOutput:
        return RunOutput.start(self.spark, f"{self.workspace}/output")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    @cached_property
    def events(self) -> DataFrame:
        return self.table("stored_events")

    @cached_property
    def archive(self) -> ArchiveTable:
        return ArchiveTable(self.table("archive_lines"))

    @cached_property
    def lines(self) -> DataFrame:
        """All archive lines, partitioned for parallel parsing."""
        return repartition_small_scan(self.archive.lines(), "file_name", "line_no")

    @cached_property
    def pages(self) -> DataFrame:
        """All API responses, partitioned for parallel parsing."""
        return repartition_small_scan(self.table("api_pages"), "request_id")

    @cached_property
    def packages(self) -> list[str]:
        """The manually maintained package list, passed to reports as a parameter."""
        packages_df = self.table("package_list").select("package_name").distinct()
        return sorted(row.package_name for row in packages_df.collect())

    def new_event_table(self) -> EventTable:
        """Create an empty event table in the workspace."""
        table = EventTable(self.spark, f"{self.workspace}/events")
        table.create()
        return table

    def copy_event_table(self) -> EventTable:
        """Copy the stored events to a workspace table that can be used as a merge target."""
        table = self.new_event_table()
        table.append(self.events)
        return table

    def land_archive(self, selection: HourSelection | None = None) -> ArchiveFolder:
        """Write the archive, or only the selected hours, to the workspace as gzipped files."""
        archive_folder = ArchiveFolder(self.spark, f"{self.workspace}/archive")
        archive_folder.land(
            self.archive.lines(list(selection.files(self.as_of)) if selection else None)
        )
        return archive_folder
