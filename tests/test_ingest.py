"""Tests for ingesting late, corrupt and repaired hourly archives. All corruption is synthetic."""

import gzip
import json

import pytest

from forgepulse.plans.loading import load_archive_folder
from forgepulse.sources.archive import ArchiveFolder
from forgepulse.sources.event_table import EventTable
from forgepulse.sources.splitting import INCOMPLETE_READ_ERROR
from forgepulse.sources.tables import ParquetTable
from forgepulse.streaming.ingest import ArchiveIngest, IngestState
from tests.support import assert_same_rows, event, create_df, raw_event, collect_tuples


def archive_file_name(hour):
    return f"2024-04-29-{hour}.json.gz"


class IngestHarness:
    """Manage a test archive folder and create a new ingest job for each run."""

    def __init__(self, table, root):
        self.table = table
        self.root = root
        self.folder = root / "archive"
        self.folder.mkdir()

    def land(self, hour, *ids, is_cut=False):
        lines = "".join(
            f"{raw_event(id=event_id, type=f'hour {hour}')}\n" for event_id in ids
        )
        content = gzip.compress(lines.encode())
        (self.folder / archive_file_name(hour)).write_bytes(
            content[:-4] if is_cut else content
        )

    def archive(self, on_damage="skip"):
        return ArchiveFolder(self.table.spark, str(self.folder), on_damage)

    def job(self):
        return ArchiveIngest(self.table, str(self.root / "job"))

    def run(self, **options):
        return self.job().work_off(self.archive(), **options)

    def types(self):
        return dict(collect_tuples(self.table.read(), "event_id", "event_type"))


@pytest.fixture
def site(table, tmp_path):
    return IngestHarness(table, tmp_path)


def test_incremental_ingest_matches_batch_load_after_repairs(
    spark, site, output, tmp_path
):
    site.table.append(create_df(spark, [event(event_id="stored")]))
    site.land(2, "early", "all")
    site.land(9, "early", "late", "all", "stored", "between", "own", is_cut=True)
    site.land(10, "late", "all", "overtaken")
    site.land(12, "all")
    assert list(site.run()) == [archive_file_name(9)] and "own" not in site.types()

    site.table.compact()
    site.land(9, "early", "late", "all", "stored", "between", "own")
    site.land(11, "all", "between", "overtaken")
    assert site.run() == {}
    expected_hours = dict(
        early=9, stored=9, own=9, late=10, between=11, overtaken=11, all=12
    )
    assert site.types() == {
        event_id: f"hour {hour}" for event_id, hour in expected_hours.items()
    }
    batch_table = EventTable(spark, str(tmp_path / "at once"))
    load_archive_folder(str(site.folder), batch_table, output)
    assert_same_rows(
        *(t.read().drop("processed_at").collect() for t in (site.table, batch_table))
    )


def test_corrupt_file_is_reported_every_run_but_reread_only_when_changed(
    site, monkeypatch
):
    site.land(4, "a", is_cut=True)
    (site.folder / archive_file_name(5)).touch()
    errors = site.run()
    assert list(errors) == [archive_file_name(4), archive_file_name(5)]
    version = site.table.version()
    with monkeypatch.context() as patch:
        patch.delattr(ArchiveFolder, "unpack")
        assert site.run() == errors and site.table.version() == version
    reports = site.root.glob("job/loads/*/damaged_files.json")
    assert [json.loads(report.read_text()) for report in reports] == [errors, errors]

    site.land(4, "a", "b", is_cut=True)
    site.land(5, "c")
    assert list(site.run()) == [archive_file_name(4)] and site.types() == {
        "c": "hour 5"
    }


@pytest.mark.parametrize("commits_first", [False, True])
def test_retry_after_commit_failure_loads_each_hour_exactly_once(
    site, monkeypatch, commits_first
):
    original_commit = ParquetTable.commit

    def failing_commit(*args):
        if commits_first:
            original_commit(*args)
        raise OSError("made-up outage")

    site.land(1, "a", "b")
    site.land(2, "a")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(ParquetTable, "commit", failing_commit)
        site.run(step_bytes=1)
    site.run(step_bytes=1)
    assert site.table.version().number == 2 and site.types() == {
        "a": "hour 2",
        "b": "hour 1",
    }


def test_stream_preserves_archive_order_and_defers_repairs_to_next_run(site):
    site.land(7, "a", "c", is_cut=True)
    site.land(8, "a")
    site.job().catch_up(site.archive().stream())
    site.land(6, "a", "b")
    site.job().catch_up(site.archive().stream())
    assert site.types() == {"a": "hour 8", "b": "hour 6"}
    site.land(7, "a", "c")
    assert site.run() == {} and site.types() == {
        "a": "hour 8",
        "b": "hour 6",
        "c": "hour 7",
    }


def test_salvaged_file_is_fully_loaded_after_repair(site):
    site.land(3, "a", is_cut=True)
    assert list(site.job().work_off(site.archive("salvage"))) == [archive_file_name(3)]
    assert site.types() == {"a": "hour 3"}
    site.land(3, "a", "b")
    assert site.run() == {} and site.types() == {"a": "hour 3", "b": "hour 3"}


def test_ingest_state_merges_contiguous_ranges_and_tracks_failed_files():
    errors = {
        archive_file_name(3): "cut off",
        archive_file_name(7): INCOMPLETE_READ_ERROR,
    }
    fingerprints = dict.fromkeys(errors, [10, 1])
    state = IngestState().after(
        [archive_file_name(hour) for hour in (0, 1, 2, 4, 5)], errors, fingerprints
    )
    assert len(state.loaded) == 2 and not state.holds(archive_file_name(3))
    assert [entry["stamp"] for entry in state.damaged.values()] == [[10, 1], None]
    repaired_state = state.after([archive_file_name(3)], {}, {})
    assert len(repaired_state.loaded) == 1 and list(repaired_state.damaged) == [
        archive_file_name(7)
    ]
