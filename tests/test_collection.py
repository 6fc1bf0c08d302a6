"""Tests for collector limits and source failures. Malformed input is synthetic."""

import pytest
from pyspark.sql import functions as F

from forgepulse.errors import EmptyStageError
from forgepulse.operators.watchlist import build_watch_list
from forgepulse.plans import collection
from forgepulse.schema import API_PAGE_SCHEMA, ARCHIVE_LINE_SCHEMA
from forgepulse.sources.archive import ArchiveFolder, ArchiveTable
from tests.support import (
    AS_OF,
    api_page,
    archive_rows,
    create_df,
    json_array,
    raw_event,
    collect_tuples,
)

A, B, C, D = (raw_event(id=name) for name in "abcd")


def create_archive_table(spark, lines_by_file):
    return ArchiveTable(
        create_df(spark, archive_rows(lines_by_file), ARCHIVE_LINE_SCHEMA)
    )


def collect_origins(snapshot):
    return collect_tuples(
        snapshot.records.orderBy("position"), "position", "origin", "origin_position"
    )


@pytest.fixture
def polled(spark):
    pages = [
        api_page(1, "second/repo", json_array(C, A)),
        api_page(10, "first/repo", json_array(B)),
        api_page(9, "first/repo", json_array("5", A)),
        api_page(2, "first/repo", json_array(D)[:-1]),
        api_page(3, "first/repo", json_array(D), status=403),
        api_page(4, "not/watched", json_array(D)),
    ]
    return create_df(spark, pages, API_PAGE_SCHEMA), build_watch_list(
        spark, ["first/repo", "second/repo"]
    )


def test_sampling_prioritizes_busy_hours_over_extra_hours(spark, tmp_path):
    lines_by_file = {
        "2024-04-30-10.json.gz": [A, B],
        "2024-04-28-12.json.gz": ["{", "null"],
        "2024-04-30-15.json.gz": [A, A],
        "2024-04-30-9.json.gz": [C],
    }
    snapshot = collection.collect_busy_hours(
        create_archive_table(spark, lines_by_file), AS_OF, str(tmp_path), target=4
    )
    assert collect_origins(snapshot) == [
        (1, "2024-04-30-15.json.gz", 1),
        (2, "2024-04-30-15.json.gz", 2),
        (3, "2024-04-28-12.json.gz", 2),
        (4, "2024-04-30-10.json.gz", 1),
    ]


def test_malformed_lines_do_not_count_towards_single_hour_target(spark, tmp_path):
    archive = create_archive_table(spark, {"2024-04-29-15.json.gz": ["", A, "{", B, C]})
    snapshot = collection.collect_single_hour(archive, AS_OF, str(tmp_path), target=2)
    assert sorted(collect_tuples(snapshot.records, "position", "line")) == [
        (1, A),
        (2, B),
    ]


def test_archive_backfills_quota_and_may_duplicate_api_records(spark, polled, tmp_path):
    archive = create_archive_table(
        spark, {"2024-04-29-13.json.gz": [D, B], "2024-04-30-13.json.gz": [A, A]}
    )
    snapshot = collection.collect_watched(
        *polled, archive, AS_OF, str(tmp_path), quota=5
    )
    assert collect_origins(snapshot) == [
        (1, "9", 2),
        (2, "10", 1),
        (3, "1", 1),
        (4, "2024-04-30-13.json.gz", 1),
        (5, "2024-04-29-13.json.gz", 1),
    ]


def test_archive_is_not_read_when_api_meets_quota(spark, polled, tmp_path):
    (tmp_path / "2024-04-30-13.json.gz").write_bytes(b"not gzip")
    archive = ArchiveFolder(spark, str(tmp_path))
    snapshot = collection.collect_watched(
        *polled, archive, AS_OF, str(tmp_path / "raw"), quota=3
    )
    assert snapshot.records.count() == 3


@pytest.mark.parametrize(
    ("busy_line", "method", "records"), [("5", "fast", 1), ("{", "standard", 3)]
)
def test_falls_back_only_if_busy_hours_yield_no_records(
    spark, polled, tmp_path, busy_line, method, records
):
    archive = create_archive_table(spark, {"2024-04-30-12.json.gz": [busy_line]})
    snapshot = collection.collect_with_fallback(*polled, archive, AS_OF, str(tmp_path))
    assert (snapshot.method, snapshot.records.count()) == (method, records)
    assert list(map(str, tmp_path.iterdir())) == [snapshot.path]


def test_empty_collection_fails_and_writes_no_output(spark, polled, tmp_path):
    pages_df, _ = polled
    snapshot = collection.collect_with_fallback(
        pages_df,
        build_watch_list(spark),
        create_archive_table(spark, {}),
        AS_OF,
        str(tmp_path),
    )
    assert (snapshot.method, list(tmp_path.iterdir())) == ("none", [])
    with pytest.raises(EmptyStageError):
        snapshot.require()


def create_large_archive(spark, file_names, lines_per_file):
    line = F.format_string(raw_event(id="%s/%d"), "file_name", "line_no")
    line_numbers_df = (
        spark.range(lines_per_file)
        .toDF("line_no")
        .withColumn("file_name", F.explode(F.lit(file_names)))
    )
    return ArchiveTable(
        line_numbers_df.select("file_name", "line_no", line.alias("line"))
    )


def sizes(snapshot):
    return dict(collect_tuples(snapshot.records.groupBy("origin").count()))


def test_fast_collector_applies_default_limits(spark, tmp_path):
    file_names = [f"2024-04-30-{hour}.json.gz" for hour in (12, 10, 11)]
    snapshot = collection.collect_busy_hours(
        create_large_archive(spark, file_names, 26_000), AS_OF, str(tmp_path)
    )
    assert sizes(snapshot) == dict(zip(file_names, (20_000, 25_000, 5_000)))


def test_standard_collector_applies_default_limits(spark, polled, tmp_path):
    file_names = [f"2024-04-{day}-13.json.gz" for day in (30, 29, 28)]
    archive = create_large_archive(spark, file_names, 50_100)
    snapshot = collection.collect_watched(*polled, archive, AS_OF, str(tmp_path))
    assert sizes(snapshot) == {
        "9": 1,
        "10": 1,
        "1": 1,
        **dict(zip(file_names, (50_000, 50_000, 49_997))),
    }


def test_keeps_first_records_when_api_exceeds_quota(spark, polled, tmp_path):
    snapshot = collection.collect_watched(
        *polled, create_archive_table(spark, {}), AS_OF, str(tmp_path), 2
    )
    assert collect_origins(snapshot) == [(1, "9", 2), (2, "10", 1)]
