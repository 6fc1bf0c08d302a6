"""Incrementally ingest archive files into the event table, including late and repaired files.

The ingest state, which tracks loaded and corrupt hours, is committed atomically with the rows.
Whenever the job stops, the table therefore matches a single batch load of the recorded hours.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.files import FileSystemClient
from forgepulse.plans.loading import load_records
from forgepulse.scratch import scratch_scope
from forgepulse.sources.archive import (
    ArchiveFolder,
    UnpackedArchive,
    hour_number,
    with_positions,
)
from forgepulse.sources.event_table import EventTable
from forgepulse.sources.outputs import RunOutput
from forgepulse.sources.records import archive_records
from forgepulse.sources.splitting import INCOMPLETE_READ_ERROR
from forgepulse.streaming.job import BATCH_BYTES, StreamJob, split_backlog


@dataclass(frozen=True)
class IngestState:
    """The progress of an ingest job.

    ``loaded`` holds the first and last ``hour_number`` of each contiguous range of loaded hours, so
    it grows only with the number of gaps. ``damaged`` maps the name of each corrupt file awaiting
    repair to its ``error`` and, if known, its ``stamp`` (size and modification time) when it failed.
    """

    loaded: list[list[int]] = field(default_factory=list)
    damaged: dict[str, dict[str, Any]] = field(default_factory=dict)

    def holds(self, file_name: str) -> bool:
        hour = hour_number(file_name)
        return any(first <= hour <= last for first, last in self.loaded)

    def is_late(self, file_name: str) -> bool:
        """Return whether a later hour has already been read."""
        seen_hours = [
            *(last for _, last in self.loaded),
            *map(hour_number, self.damaged),
        ]
        return hour_number(file_name) < max(seen_hours, default=0)

    def after(
        self,
        valid_files: Collection[str],
        errors: Mapping[str, str],
        file_stats: Mapping[str, list[int]],
    ) -> IngestState:
        """Return the state after reading more hours. Incompletely read files get no ``stamp``."""
        ranges: list[list[int]] = []
        for first, last in sorted(
            [*self.loaded, *([hour_number(name)] * 2 for name in valid_files)]
        ):
            if ranges and first <= ranges[-1][1] + 1:
                ranges[-1][1] = max(ranges[-1][1], last)
            else:
                ranges.append([first, last])
        corrupt_files = {
            name: entry
            for name, entry in self.damaged.items()
            if name not in valid_files
        }
        for name, error in errors.items():
            file_stat = None if error == INCOMPLETE_READ_ERROR else file_stats.get(name)
            corrupt_files[name] = {"error": error, "stamp": file_stat}
        return IngestState(ranges, corrupt_files)


class ArchiveIngest(StreamJob):
    """Loads each valid hourly archive file exactly once, with the same result as a batch load.

    ``start`` and ``catch_up`` consume ``ArchiveFolder.stream()``. Spark's file source never rereads
    a path, so repaired files are picked up by the next ``work_off``. Each load writes its counts,
    quarantined records and lineage under ``<folder>/loads``.
    """

    table: EventTable

    def __init__(
        self, table: EventTable, folder: str, processed_at: datetime | None = None
    ) -> None:
        super().__init__(table, folder)
        self.processed_at = processed_at

    def ledger(self) -> IngestState:
        return IngestState(**self.table.version().marks.get(self._mark, {}))

    def settle(self, batch_df: DataFrame) -> DataFrame:
        return super().settle(with_positions(batch_df))

    def apply(self, batch_df: DataFrame, marks: Mapping[str, int]) -> None:
        self._load(UnpackedArchive.of(batch_df), {}, marks)

    def work_off(
        self, archive: ArchiveFolder, step_bytes: int = BATCH_BYTES
    ) -> dict[str, str]:
        """Load all hours missing from the table, in order and in batches of about ``step_bytes``.

        A corrupt file is retried once its size or modification time changes. Files that are still
        corrupt are returned with their errors and reported under ``<folder>/loads``.
        """
        fs = FileSystemClient(self.spark)
        state = self.ledger()
        pending_files = [name for name in archive.names() if not state.holds(name)]
        file_stats = {
            name: fs.stamp(f"{archive.folder}/{name}") for name in pending_files
        }
        known_errors = {
            name: entry["error"]
            for name, entry in state.damaged.items()
            if name in file_stats and entry["stamp"] == file_stats[name]
        }
        archive.note_damage(known_errors)
        sizes = {
            name: file_stats[name][0]
            for name in pending_files
            if name not in known_errors
        }
        try:
            for file_names in split_backlog(sizes, step_bytes):
                with scratch_scope(self.spark):
                    self._load(archive.unpack(file_names), file_stats, {})
        finally:
            corrupt_files = self.ledger().damaged
            errors = {
                name: corrupt_files[name]["error"]
                for name in pending_files
                if name in corrupt_files
            }
            RunOutput.start(self.spark, f"{self.folder}/loads").report_damage(errors)
        return errors

    @cached_property
    def _mark(self) -> str:
        """The key for this job's state in ``marks``. A new folder starts a new job with empty state."""
        fs = FileSystemClient(self.spark)
        path = f"{self.folder}/job.json"
        if not fs.exists(path):
            fs.write_json(path, uuid4().hex)
        return f"ingest {fs.read_json(path)}"

    def _load(
        self,
        unpacked: UnpackedArchive,
        file_stats: Mapping[str, list[int]],
        marks: Mapping[str, int],
    ) -> None:
        old_state = self.ledger()
        lines_df = unpacked.lines()
        file_names = {*unpacked.intact, *unpacked.errors}
        if already_loaded := set(filter(old_state.holds, file_names)):
            lines_df = lines_df.filter(~F.col("file_name").isin(already_loaded))
        errors = {
            name: error
            for name, error in unpacked.errors.items()
            if name not in already_loaded
        }
        new_state = old_state.after(unpacked.intact, errors, file_stats)
        if new_state == old_state:
            return
        marks = {**marks, self._mark: asdict(new_state)}
        output = RunOutput.start(self.spark, f"{self.folder}/loads")
        is_backfill = any(map(old_state.is_late, file_names - already_loaded))
        records = archive_records(lines_df)
        load_records(records, self.table, output, self.processed_at, marks, is_backfill)
