"""Run the streaming jobs by replaying a dataset folder.

The input is delivered in order, in two halves. Each job stops after the first half and restarts
for the second, recovering only from its checkpointed progress.
"""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.operators.partitioning import choose_partition_count
from forgepulse.session import run_concurrently
from forgepulse.sources.archive import ArchiveFolder, file_hour
from forgepulse.sources.staging import StagingFolder
from forgepulse.streaming.arrivals import (
    ContributorSessions,
    Deduplicator,
    PackageActivity,
    TrendingRepositories,
)
from forgepulse.streaming.ingest import ArchiveIngest
from forgepulse.streaming.job import StreamJob
from forgepulse.streaming.revisions import LiveDailyAggregates, LiveRepositoryHealth


def _split_in_half(
    df: DataFrame, key_col: str, order_by: Column
) -> Iterator[DataFrame]:
    """Yield the rows of the first, then the second half of the loads or files identified by ``key_col``."""
    key_rows = df.select(key_col).distinct().select(order_by, key_col).collect()
    keys = [key for _, key in sorted(key_rows)]
    for half in (keys[: len(keys) // 2], keys[len(keys) // 2 :]):
        yield df.filter(F.col(key_col).isin(half))


def _replay_loads(
    dataset: Dataset, job_factory: Callable[[SparkSession, str], StreamJob]
) -> DataFrame:
    staging = StagingFolder(dataset.spark, f"{dataset.workspace}/staging")
    staged_df = dataset.table("staged_events")
    state_partitions = choose_partition_count(
        dataset.spark, staged_df.count(), rows_per_partition=10_000
    )
    for loads_df in _split_in_half(staged_df, "load_no", F.col("load_no")):
        staging.land(loads_df)
        job = job_factory(dataset.spark, f"{dataset.workspace}/job")
        job.work_off(staging, state_partitions=state_partitions)
    return job.result()


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive into the event table and return the table's rows."""
    dataset = Dataset(spark, data_dir)
    archive = ArchiveFolder(spark, f"{dataset.workspace}/archive")
    halves = _split_in_half(
        dataset.archive.lines(), "file_name", file_hour(F.col("file_name"))
    )

    def land_next_half() -> None:
        archive.land(next(halves))

    def ingest() -> None:
        ArchiveIngest(table, f"{dataset.workspace}/job", dataset.load_time).catch_up(
            archive.stream()
        )

    table, _ = run_concurrently(spark, [dataset.copy_event_table, land_next_half])
    ingest()
    land_next_half()
    ingest()
    return table.read().select(
        "event_id",
        "event_type",
        "repo_name",
        "actor_login",
        "org_login",
        "created_at",
        "month",
        "raw_event",
    )


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged events, keeping the first delivery of each event version."""
    return _replay_loads(Dataset(spark, data_dir), Deduplicator)


def stream_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily aggregates of the staged events, using the latest row for each event ID."""
    return _replay_loads(Dataset(spark, data_dir), LiveDailyAggregates)


def stream_repository_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repository health counters seeded from stored events and updated with staged events."""
    dataset = Dataset(spark, data_dir)

    def create_seeded_job(spark: SparkSession, folder: str) -> StreamJob:
        job = LiveRepositoryHealth(spark, folder, dataset.as_of)
        job.seed(dataset.events)
        return job

    return _replay_loads(dataset, create_seeded_job)


def stream_package_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly delivery, event and star counts for each listed package."""
    dataset = Dataset(spark, data_dir)
    return _replay_loads(
        dataset, lambda spark, folder: PackageActivity(spark, folder, dataset.packages)
    )


def stream_trending_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 repositories in each 24-hour window, sliding every six hours."""
    return _replay_loads(Dataset(spark, data_dir), TrendingRepositories)


def stream_contributor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's sessions, split on inactivity gaps of more than 30 minutes."""
    return _replay_loads(Dataset(spark, data_dir), ContributorSessions)
