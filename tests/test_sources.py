"""Tests for archive files and raw snapshots on disk. All corrupt files are synthetic."""

import gzip
import json
import random
from datetime import date, datetime
from pathlib import Path

import pytest

from forgepulse.files import FileSystemClient
from forgepulse.plans.collection import collect_archive
from forgepulse.plans.loading import load_archive_folder, rebuild_table
from forgepulse.plans.runs import run_full_pipeline
from forgepulse.schema import ARCHIVE_LINE_SCHEMA
from forgepulse.sources.archive import HOUR_PRESETS, ArchiveFolder, HourSelection
from forgepulse.sources.event_table import EventTable
from forgepulse.sources.records import archive_records
from forgepulse.sources.snapshots import (
    export_array_files,
    get_export_positions,
    read_array_files,
    read_snapshot,
    save_snapshot,
)
from forgepulse.streaming.ingest import ArchiveIngest
from tests.support import (
    AS_OF,
    archive_rows,
    assert_same_rows,
    event,
    create_df,
    get_last_execution_id,
    get_plans_since,
    raw_event,
    collect_tuples,
)

FILES = {
    "2024-04-29-15.json.gz": [raw_event(id="ö🌱"), "", "  ", "{", ""],
    "2024-04-29-2.json.gz": [raw_event(id=event_id) for event_id in range(50)],
}


def create_landed_archive(spark, folder, **options):
    archive = ArchiveFolder(spark, str(folder))
    rows = archive_rows(FILES, step=7)
    archive.land(
        create_df(spark, random.Random(1).sample(rows, len(rows)), ARCHIVE_LINE_SCHEMA),
        **options,
    )
    return archive


def test_hour_selection_lists_newest_day_first_with_unpadded_hours():
    assert list(HourSelection(range(2), (5, 13)).files(date(2024, 3, 1)).items()) == [
        ("2024-03-01-5.json.gz", 0),
        ("2024-03-01-13.json.gz", 0),
        ("2024-02-29-5.json.gz", 1),
        ("2024-02-29-13.json.gz", 1),
    ]


@pytest.mark.parametrize("lines_per_part", [4, 20, 1000])
def test_land_writes_one_gzip_file_per_hour_for_any_part_size(
    spark, tmp_path, lines_per_part
):
    archive = create_landed_archive(spark, tmp_path, lines_per_part=lines_per_part)
    assert_same_rows(
        archive.lines().collect(), [row.values() for row in archive_rows(FILES)]
    )
    files = sorted(tmp_path.glob("[!.]*"))
    assert [path.name for path in files] == sorted(FILES)
    for path in files:
        assert (
            gzip.decompress(path.read_bytes()).decode().splitlines() == FILES[path.name]
        )


def test_hourly_files_are_published_in_chronological_order(
    spark, tmp_path, monkeypatch
):
    published = []
    monkeypatch.setattr(
        FileSystemClient,
        "publish",
        lambda _, temp_path, path: published.append(Path(path).name),
    )
    create_landed_archive(spark, tmp_path)
    assert published == ["2024-04-29-2.json.gz", "2024-04-29-15.json.gz"]


def test_multipart_hour_is_read_as_one_file(spark, tmp_path):
    archive = create_landed_archive(spark, tmp_path, lines_per_part=4, as_parts=True)
    assert len(list((tmp_path / "2024-04-29-2.json.gz").glob("part=*/*.gz"))) == 13
    assert_same_rows(
        archive.lines().collect(), [row.values() for row in archive_rows(FILES)]
    )


def test_part_files_are_balanced_despite_line_number_gap(spark, tmp_path):
    rows = archive_rows({"2024-04-29-2.json.gz": map(str, range(100))})
    rows[-1]["line_no"] = 10**15
    ArchiveFolder(spark, str(tmp_path)).land(
        create_df(spark, rows, ARCHIVE_LINE_SCHEMA), 20, as_parts=True
    )
    parts = tmp_path.glob("*/part=*/*.gz")
    assert [len(gzip.decompress(part.read_bytes()).split()) for part in parts] == [
        20
    ] * 5


def test_land_does_not_overwrite_existing_files(spark, tmp_path):
    create_landed_archive(spark, tmp_path)
    with pytest.raises(FileExistsError):
        create_landed_archive(spark, tmp_path)


def test_reads_only_selected_files_and_skips_missing_files(spark, tmp_path):
    (tmp_path / "2024-04-29-15.json.gz").write_bytes(gzip.compress(b"1\n2\n"))
    (tmp_path / "2024-04-29-16.json.gz").write_bytes(b"not gzip")
    archive = ArchiveFolder(spark, str(tmp_path))
    assert (
        archive.lines(list(HOUR_PRESETS["busy"].files(date(2024, 4, 30)))).count() == 2
    )
    assert (
        archive.lines(list(HOUR_PRESETS["busy"].files(date(2025, 1, 1)))).count() == 0
    )


def test_non_archive_files_are_ignored(spark, tmp_path):
    (tmp_path / "2024-04-29-15.json.gz").write_bytes(gzip.compress(b"1"))
    (tmp_path / "notes.txt").write_text("2")
    assert collect_tuples(ArchiveFolder(spark, str(tmp_path)).lines(), "line") == [
        ("1",)
    ]


def write_truncated_archive(folder):
    compressed = gzip.compress("\n".join(map(str, range(100_000))).encode())
    (folder / "2024-04-29-15.json.gz").write_bytes(compressed[: len(compressed) // 2])


def test_corrupt_file_fails_read_unless_skipped_or_salvaged(spark, tmp_path):
    write_truncated_archive(tmp_path)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ArchiveFolder(spark, str(tmp_path)).lines().count()
    skip_archive, salvage_archive = (
        ArchiveFolder(spark, str(tmp_path), mode) for mode in ("skip", "salvage")
    )
    assert 0 == skip_archive.lines().count() < salvage_archive.lines().count() < 100_000
    assert skip_archive.damaged == salvage_archive.damaged
    assert list(skip_archive.damaged) == ["2024-04-29-15.json.gz"]


@pytest.mark.parametrize("pieces_per_batch", [10_000, 3])
def test_detects_gzip_corruption_for_any_batch_and_partition_size(
    spark, tmp_path, pieces_per_batch
):
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", pieces_per_batch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 100 * pieces_per_batch)
    compressed = gzip.compress("".join(f"{i}\n" for i in range(30_000)).encode())
    valid = [compressed, compressed + compressed, gzip.compress(b"")]
    wrong_checksum = compressed[:-8] + bytes(4) + compressed[-4:]
    corrupt = [
        b"",
        b"oops",
        compressed[:-1],
        compressed + compressed[:40],
        compressed + bytes(20),
        wrong_checksum,
    ]
    for hour, content in enumerate(valid + corrupt):
        (tmp_path / f"2024-04-29-{hour}.json.gz").write_bytes(content)
    archive = ArchiveFolder(spark, str(tmp_path), "skip")
    assert archive.lines().count() == 90_000
    assert sorted(archive.damaged) == archive.names()[len(valid) :]
    assert all(archive.damaged.values())


def test_stored_checksum_mismatch_marks_file_as_corrupt(spark, tmp_path):
    create_landed_archive(spark, tmp_path)
    corrupt_file = tmp_path / "2024-04-29-15.json.gz"
    corrupt_file.write_bytes(corrupt_file.read_bytes()[:30])
    archive = ArchiveFolder(spark, str(tmp_path), "skip")
    assert archive.lines().count() == 50 and list(archive.damaged) == [
        corrupt_file.name
    ]


def test_load_reports_every_file_and_skips_corrupt_files_entirely(
    spark, table, output, tmp_path
):
    def compress_lines(*lines):
        return gzip.compress("".join(f"{line}\n" for line in lines).encode())

    table.create()
    table.append(
        create_df(
            spark, [event(event_id="1", kind="old"), event(event_id="9", kind="old")]
        )
    )
    content_by_hour = {
        2: compress_lines(
            raw_event(id=1, type="early"), "", "{", raw_event(id=2), raw_event(id=2)
        ),
        10: compress_lines(raw_event(id="1", type="late")),
        11: compress_lines(raw_event(id=1, type="lost"), raw_event(id=3))[:-4],
        12: compress_lines(),
    }
    for hour, content in content_by_hour.items():
        (tmp_path / f"2024-04-29-{hour}.json.gz").write_bytes(content)
    assert_same_rows(
        load_archive_folder(str(tmp_path), table, output).collect(),
        [
            ("2024-04-29-2.json.gz", "loaded", 5, 3, 1, 0),
            ("2024-04-29-10.json.gz", "loaded", 1, 1, 0, 1),
            ("2024-04-29-11.json.gz", "damaged", 0, 0, 0, 0),
            ("2024-04-29-12.json.gz", "loaded", 0, 0, 0, 0),
        ],
    )
    event_types_by_id = dict(collect_tuples(table.read(), "event_id", "event_type"))
    assert event_types_by_id == {"1": "late", "2": "PushEvent", "9": "old"}
    assert json.loads(Path(output.path("damaged_files.json")).read_text()) == {
        "2024-04-29-11.json.gz": "The file ends before its compressed data does"
    }


def test_loading_only_corrupt_files_leaves_table_unchanged(
    spark, table, output, tmp_path
):
    table.create()
    table.append(create_df(spark, [event()]))
    version_before = table.version()
    write_truncated_archive(tmp_path)
    assert collect_tuples(
        load_archive_folder(str(tmp_path), table, output), "status"
    ) == [("damaged",)]
    assert table.version() == version_before


def test_batch_and_streaming_runs_skip_and_report_corrupt_files(
    spark, table, output, tmp_path
):
    folder = tmp_path / "archive"
    folder.mkdir()
    write_truncated_archive(folder)
    (folder / "2024-04-29-16.json.gz").write_bytes(b"not gzip, but long enough to tell")
    (folder / "2024-04-29-17.json.gz").write_bytes(gzip.compress(raw_event().encode()))
    run_full_pipeline(ArchiveFolder(spark, str(folder), "skip"), table, output, AS_OF)
    corrupt_files = json.loads(Path(output.path("damaged_files.json")).read_text())
    assert list(corrupt_files) == ["2024-04-29-15.json.gz", "2024-04-29-16.json.gz"]

    streaming_table = EventTable(spark, str(tmp_path / "streamed"))
    archive = ArchiveFolder(spark, str(folder), "skip")
    ArchiveIngest(streaming_table, str(tmp_path / "job")).work_off(
        archive, step_bytes=1
    )
    assert (
        table.read().count() == streaming_table.read().count() == 1
        and archive.damaged == corrupt_files
    )


def test_collect_archive_writes_snapshot_once_without_shuffle(spark, tmp_path):
    archive = create_landed_archive(
        spark, tmp_path / "archive", lines_per_part=20, as_parts=True
    )
    (tmp_path / "archive/2024-04-29-16.json.gz").write_bytes(
        gzip.compress(b"1\n2\n")[:-3]
    )
    spark = spark.newSession()
    spark.conf.set("spark.sql.files.maxPartitionBytes", 50)
    last_execution_id = get_last_execution_id(spark)
    snapshot = collect_archive(
        ArchiveFolder(spark, archive.folder, "skip"), str(tmp_path / "raw")
    )
    [write_plan] = [
        plan
        for plan in get_plans_since(spark, last_execution_id)
        if "InsertInto" in plan
    ]
    assert "Scan text" in write_plan and "Exchange" not in write_plan
    expected = [row.values() for row in archive_rows(FILES)]
    records_df = read_snapshot(spark, snapshot.path)
    assert_same_rows(
        collect_tuples(records_df, "origin", "origin_position", "line"), expected
    )


def test_corrupt_part_file_skips_entire_hour(spark, tmp_path):
    create_landed_archive(spark, tmp_path, lines_per_part=20, as_parts=True)
    (tmp_path / "2024-04-29-2.json.gz/part=99999999").mkdir()
    (tmp_path / "2024-04-29-2.json.gz/part=99999999/cut.gz").write_bytes(
        gzip.compress(b"1")[:-1]
    )
    archive = ArchiveFolder(spark, str(tmp_path), "skip")
    assert archive.lines().count() == 5 and list(archive.damaged) == [
        "2024-04-29-2.json.gz"
    ]


def test_rebuilds_table_from_exported_json_arrays(spark, table, output, tmp_path):
    lines = [raw_event(id=i % 3, type=f"version {i}") for i in range(25)]
    rows = archive_rows({"2024-04-29-2.json.gz": ["{", *lines]})
    folder = str(tmp_path / "arrays")
    export_array_files(
        archive_records(create_df(spark, rows, ARCHIVE_LINE_SCHEMA)), folder, per_file=2
    )
    assert rebuild_table(read_array_files(spark, folder), table, output).kept == 25
    assert sorted(collect_tuples(table.read(), "event_type")) == [
        (f"version {n}",) for n in (22, 23, 24)
    ]


def test_exports_are_valid_json_and_isolated_per_run(spark, table, output, tmp_path):
    folder = tmp_path / "backup"

    def export_lines(lines, run_name, hour, **limits):
        lines_df = create_df(
            spark,
            archive_rows({"2024-04-29-2.json.gz": lines}, step=7),
            ARCHIVE_LINE_SCHEMA,
        )
        run_time = datetime(2024, 3, 10, hour)
        return export_array_files(
            archive_records(lines_df), str(folder), run_name, run_time, **limits
        )

    def read_part_files(path):
        return [file.read_bytes() for file in sorted(Path(path).glob("*/part-*"))]

    lines = [
        "null",
        raw_event(id="ö🌱", payload=None),
        "[1]",
        raw_event(id=2),
        raw_event(id=3),
    ]
    first_path = export_lines(
        ["{", *lines], "weekly_100%", 2, per_file=4, file_bytes=100
    )
    first_contents = read_part_files(first_path)
    assert [len(json.loads(content)) for content in first_contents] == [2, 2, 1]
    assert [value for content in first_contents for value in json.loads(content)] == [
        json.loads(line) for line in lines
    ]
    assert export_lines(["7", raw_event(id=3)], "daily", 3) and not export_lines(
        ["{"], "broken", 4
    )
    with pytest.raises(FileExistsError):
        export_lines(["7"], "weekly_100%", 2)
    assert (
        read_part_files(first_path) == first_contents
        and len(list(folder.iterdir())) == 2
    )

    assert (
        rebuild_table(read_array_files(spark, str(folder)), table, output).skipped == 3
    )
    assert_same_rows(
        get_export_positions(output.read("lineage")).collect(),
        [("ö🌱", "weekly_100%", 2), ("2", "weekly_100%", 4), ("3", "daily", 2)],
    )


def test_saves_one_snapshot_per_run_and_skips_empty_runs(spark, tmp_path):
    records_df = archive_records(
        create_df(spark, archive_rows(FILES), ARCHIVE_LINE_SCHEMA)
    )
    first_path = save_snapshot(records_df, str(tmp_path), datetime(2024, 4, 30, 6))
    second_path = save_snapshot(records_df.limit(1), str(tmp_path))
    assert save_snapshot(records_df.limit(0), str(tmp_path)) is None
    assert Path(first_path).name.startswith("events_20240430_060000")
    assert sorted(map(str, tmp_path.iterdir())) == [first_path, second_path]
    assert_same_rows(read_snapshot(spark, first_path).collect(), records_df.collect())


def test_read_array_files_returns_full_text_and_filename_timestamp(spark, tmp_path):
    (tmp_path / "quick_sample_20240310_023000.json").write_text("[\n 1,\n 2\n]")
    (tmp_path / "undated.json").write_text("[]")
    assert sorted(collect_tuples(read_array_files(spark, str(tmp_path)))) == [
        (
            "quick_sample_20240310_023000.json",
            datetime(2024, 3, 10, 2, 30),
            "[\n 1,\n 2\n]",
        ),
        ("undated.json", None, "[]"),
    ]
