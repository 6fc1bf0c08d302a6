"""Tests for streaming correctness after each micro-batch, across restarts, and on batch replay."""

import gzip
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.schema import ARCHIVE_LINE_SCHEMA, STAGED_EVENT_SCHEMA
from forgepulse.sources.archive import ArchiveFolder
from forgepulse.sources.staging import StagingFolder
from forgepulse.sources.tables import ParquetTable
from forgepulse.streaming.arrivals import (
    ContributorSessions,
    Deduplicator,
    PackageActivity,
    TrendingRepositories,
)
from forgepulse.streaming.ingest import ArchiveIngest
from forgepulse.streaming.revisions import LiveDailyAggregates, LiveRepositoryHealth
from tests.awkward import generate_edge_case_tables
from tests.support import (
    AS_OF,
    archive_rows,
    assert_matches_definition,
    event,
    create_df,
    raw_event,
    staged_rows,
    collect_tuples,
    write_dataset,
)


def seeded_health(data, folder):
    job = LiveRepositoryHealth(data.spark, folder, AS_OF)
    job.seed(data.events)
    return job


JOBS = {
    "stream_dedup_events": lambda data, folder: Deduplicator(data.spark, folder),
    "stream_daily_aggregates": lambda data, folder: LiveDailyAggregates(
        data.spark, folder
    ),
    "stream_repository_health": seeded_health,
    "stream_package_activity": lambda data, folder: PackageActivity(
        data.spark, folder, data.packages
    ),
    "stream_trending_repositories": lambda data, folder: TrendingRepositories(
        data.spark, folder
    ),
    "stream_contributor_sessions": lambda data, folder: ContributorSessions(
        data.spark, folder
    ),
}


def crash_after_first_commit(monkeypatch, run_job):
    """Fail a job after one table commits the batch, before other tables and the checkpoint do."""
    original_commit = ParquetTable.commit

    def commit_then_fail(*args):
        original_commit(*args)
        raise OSError("made-up outage")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="outage"
    ):
        patch.setattr(ParquetTable, "commit", commit_then_fail)
        run_job()


def test_late_event_merges_sessions_across_midnight_in_active_stream(spark, tmp_path):
    timestamps = ["2024-04-01T23:20", "2024-04-02T00:20", "2024-04-01T23:50"]
    staged_df = create_df(
        spark, staged_rows(*([event(at=ts)] for ts in timestamps)), STAGED_EVENT_SCHEMA
    )
    (tmp_path / "staging").mkdir()
    staging = StagingFolder(spark, str(tmp_path / "staging"))
    job = ContributorSessions(spark, str(tmp_path / "job"))
    query = job.start(staging.stream(), interval="100 milliseconds")
    try:
        for load_no, expected in enumerate([[(1,)], [(1,), (1,)], [(3,)]], start=1):
            staging.land(staged_df.filter(f"load_no = {load_no}"))
            query.processAllAvailable()
            assert collect_tuples(job.result(), "events") == expected
    finally:
        query.stop()


def test_health_counters_are_rebuilt_for_new_as_of_date_without_new_input(
    spark, tmp_path
):
    staging = StagingFolder(spark, str(tmp_path / "staging"))
    staging.land(
        create_df(spark, staged_rows([event() for _ in range(10)]), STAGED_EVENT_SCHEMA)
    )
    for as_of, expected_recent in [(AS_OF, 10), (date(2024, 6, 1), 0)]:
        job = LiveRepositoryHealth(spark, str(tmp_path / "job"), as_of)
        job.catch_up(staging.stream())
        assert collect_tuples(job.result(), "total_events", "recent_activity") == [
            (10, expected_recent)
        ]


def test_state_is_stored_on_disk_without_changing_session_config(spark, tmp_path):
    conf_before = spark.conf.getAll
    staging = StagingFolder(spark, str(tmp_path / "staging"))
    staging.land(create_df(spark, staged_rows([event()]), STAGED_EVENT_SCHEMA))
    Deduplicator(spark, str(tmp_path / "job")).catch_up(
        staging.stream(), state_partitions=2
    )
    assert len(list(tmp_path.glob("job/progress/state/0/*/1.changelog"))) == 2
    assert spark.conf.getAll == conf_before


def test_ingest_reads_each_file_once_and_in_order(spark, table, tmp_path, monkeypatch):
    archive = ArchiveFolder(spark, str(tmp_path / "archive"))

    def land_hours(*hours):
        files = {
            f"2024-04-29-{hour}.json.gz": [
                raw_event(type=f"hour {hour}"),
                raw_event(id=hour),
            ]
            for hour in hours
        }
        archive.land(create_df(spark, archive_rows(files), ARCHIVE_LINE_SCHEMA))

    def ingest():
        ArchiveIngest(table, str(tmp_path / "job")).catch_up(archive.stream())

    land_hours(10, 9)
    ingest()
    assert table.version().number == 1
    assert table.read().filter("event_id = '1'").first().event_type == "hour 10"

    processed_file = tmp_path / "archive/2024-04-29-9.json.gz"
    processed_file.write_bytes(gzip.compress(raw_event(id="x").encode()))
    land_hours(11)
    crash_after_first_commit(monkeypatch, ingest)
    ingest()
    assert table.version().number == 2
    assert sorted(collect_tuples(table.read(), "event_id")) == [
        ("1",),
        ("10",),
        ("11",),
        ("9",),
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_repository_health",
        "stream_trending_repositories",
        "stream_contributor_sessions",
    ],
)
def test_small_load_updates_state_incrementally(spark, data_root, tmp_path, name):
    data = Dataset(spark, f"{data_root}/sf0.1")
    staging = StagingFolder(spark, f"{tmp_path}/in")
    staged_df = data.table("staged_events")
    updates_df = (
        staged_df.orderBy("staging_id").limit(20).withColumn("load_no", F.lit(99))
    )
    updates_df = updates_df.withColumns(
        {"actor_login": F.lit("new"), "repo_name": F.lit("new/new")}
    )
    row_counts = []
    for load_df in (staged_df, updates_df):
        staging.land(load_df)
        JOBS[name](data, f"{tmp_path}/job").work_off(staging, state_partitions=2)
        files = [
            f
            for f in tmp_path.glob("job/**/data/*/*.parquet")
            if "ranking" not in f.parts
        ]
        row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))
    assert 0 < row_counts[1] - row_counts[0] <= 120 < row_counts[0] / 30


def test_backlog_is_processed_in_order_and_resumes_from_failed_batch(
    spark, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables()
    staged_df = create_df(spark, tables["staged_events"], STAGED_EVENT_SCHEMA)
    load_numbers = sorted({row["load_no"] for row in tables["staged_events"]})
    staging = StagingFolder(spark, str(tmp_path / "staging"))
    for load_no in reversed(load_numbers):
        staging.land(staged_df.filter(f"load_no = {load_no}"))
    original_apply = Deduplicator.apply
    attempted_loads = []

    def fail_once(job, batch_df, marks):
        attempted_loads.append(
            {load_no for (load_no,) in collect_tuples(batch_df, "load_no")}
        )
        if len(attempted_loads) == 2:
            raise OSError("made-up outage")
        original_apply(job, batch_df, marks)

    monkeypatch.setattr(Deduplicator, "apply", fail_once)
    job = Deduplicator(spark, str(tmp_path / "job"))
    with pytest.raises(StreamingQueryException, match="outage"):
        job.work_off(staging, step_bytes=1, state_partitions=2)
    job.work_off(staging, step_bytes=1)
    assert attempted_loads == [
        {load_no} for load_no in [*load_numbers[:2], *load_numbers[1:]]
    ]
    data_dir = write_dataset(tmp_path, **tables)
    assert_matches_definition(job.result(), "stream_dedup_events", data_dir)


def test_duplicate_deliveries_do_not_grow_state(spark, tmp_path):
    staging = StagingFolder(spark, str(tmp_path / "staging"))
    staging.land(create_df(spark, staged_rows([event()] * 50), STAGED_EVENT_SCHEMA))
    job = PackageActivity(spark, str(tmp_path / "job"), ["widget"])
    query = job.start(staging.stream(), state_partitions=1)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    assert collect_tuples(job.result(), "deliveries", "events") == [(50, 1)]
