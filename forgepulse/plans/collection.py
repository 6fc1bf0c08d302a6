"""Collection stage: select raw records from the landed sources and save them unchanged.

Missing files and failed API responses are not treated as errors. If the sources fall short of the
target, the result is never padded with synthetic events.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from forgepulse.errors import EmptyStageError
from forgepulse.operators.dedup import deduplicate_events
from forgepulse.operators.literals import literal_dataframe
from forgepulse.operators.parsing import filter_valid_json
from forgepulse.operators.sampling import (
    FileCap,
    apply_file_cap,
    fill_quota,
    apply_quota,
)
from forgepulse.scratch import materialize, scratch_scope
from forgepulse.sources.archive import (
    HOUR_PRESETS,
    Archive,
    ArchiveFolder,
    HourSelection,
)
from forgepulse.sources.records import RECORD_SCHEMA, api_records, archive_records
from forgepulse.sources.snapshots import read_snapshot, save_archive, save_snapshot

log = logging.getLogger(__name__)

# Default sampling limits: records per run, and lines or records per archive file.
SAMPLE_TARGET = 50_000
WATCHED_QUOTA = 150_000
BUSY_HOUR_CAP = FileCap("lines", 20_000)
EXTRA_HOUR_CAP = FileCap("lines", 25_000)
BACKFILL_CAP = FileCap("records", 50_000)


@dataclass(frozen=True)
class CollectionResult:
    """A collector's saved output. If empty, ``method`` is ``"none"`` and ``path`` is None."""

    method: str
    path: str | None
    records: DataFrame

    def require(self) -> DataFrame:
        """Return the saved records, or raise ``EmptyStageError`` if none were collected."""
        if self.path is None:
            raise EmptyStageError("no records were collected")
        return self.records


def _save_collection(
    method: str, records: DataFrame, raw_folder: str
) -> CollectionResult:
    return _read_collection(
        method, records.sparkSession, save_snapshot(records, raw_folder)
    )


def _read_collection(
    method: str, spark: SparkSession, path: str | None
) -> CollectionResult:
    if path is None:
        log.warning("the %s collector found no records", method)
        return CollectionResult(
            "none", None, literal_dataframe(spark, [], RECORD_SCHEMA)
        )
    log.info("the %s collector saved its records in %s", method, path)
    return CollectionResult(method, path, read_snapshot(spark, path))


def _read_hour_selections(
    archive: Archive,
    as_of: date,
    selections: Sequence[tuple[HourSelection, FileCap | None]],
) -> DataFrame:
    """Read the records of each hour selection in order, applying that selection's per-file cap."""
    file_order = [
        name for selection, _ in selections for name in selection.files(as_of)
    ]
    capped_lines = [
        apply_file_cap(archive.lines(list(hours.files(as_of))), cap)
        for hours, cap in selections
    ]
    return archive_records(reduce(DataFrame.unionByName, capped_lines), file_order)


def collect_archive(archive: Archive, raw_folder: str) -> CollectionResult:
    """Collect all archive lines unparsed, so the load can count and quarantine malformed ones."""
    if isinstance(archive, ArchiveFolder):
        return _read_collection(
            "archive", archive.spark, save_archive(archive, raw_folder)
        )
    return _save_collection("archive", archive_records(archive.lines()), raw_folder)


def collect_everything(
    api_pages: DataFrame, archive: Archive, raw_folder: str
) -> CollectionResult:
    """Collect all well-formed records from the API responses and the archive."""
    with scratch_scope(archive.spark):
        records = api_records(api_pages).unionByName(
            archive_records(filter_valid_json(archive.lines()))
        )
        return _save_collection("complete", records, raw_folder)


def collect_busy_hours(
    archive: Archive, as_of: date, raw_folder: str, target: int | None = SAMPLE_TARGET
) -> CollectionResult:
    """Run the fast collector: sample three days of peak hours, adding extra hours if needed.

    Records are not validated or deduplicated. If ``target`` is None, the hours are read in full.
    """
    is_sampled = target is not None
    selections = [
        (HOUR_PRESETS["busy"], BUSY_HOUR_CAP if is_sampled else None),
        (HOUR_PRESETS["extra"], EXTRA_HOUR_CAP if is_sampled else None),
    ]
    with scratch_scope(archive.spark):
        return _save_collection(
            "fast",
            fill_quota(_read_hour_selections(archive, as_of, selections), target),
            raw_folder,
        )


def collect_single_hour(
    archive: Archive, as_of: date, raw_folder: str, target: int | None = SAMPLE_TARGET
) -> CollectionResult:
    """Collect the first ``target`` records (all if None) from the previous day's hour-15 file."""
    selections = [
        (HOUR_PRESETS["single"], None if target is None else FileCap("records", target))
    ]
    with scratch_scope(archive.spark):
        return _save_collection(
            "single",
            fill_quota(_read_hour_selections(archive, as_of, selections), target),
            raw_folder,
        )


def collect_watched(
    api_pages: DataFrame,
    watch_list: DataFrame,
    archive: Archive,
    as_of: date,
    raw_folder: str,
    quota: int | None = WATCHED_QUOTA,
) -> CollectionResult:
    """Run the standard collector: API events for watched repositories, then archive backfill.

    Each source is validated and deduplicated separately, so cross-source duplicates remain until
    the load. The archive is read only if the API events fall short of the quota. If ``quota`` is
    None, both sources are read without a cap.
    """

    def deduplicate(records: DataFrame) -> DataFrame:
        return deduplicate_events(records, ["arrival"]).select(RECORD_SCHEMA.names)

    with scratch_scope(archive.spark):
        records = materialize(deduplicate(api_records(api_pages, watch_list)))
        if quota is None or (api_count := records.count()) < quota:
            selections = [
                (HOUR_PRESETS["backfill"], None if quota is None else BACKFILL_CAP)
            ]
            records = records.unionByName(
                deduplicate(_read_hour_selections(archive, as_of, selections))
            )
        elif api_count > quota:
            records = apply_quota(records, quota)
        return _save_collection("standard", fill_quota(records, quota), raw_folder)


def collect_with_fallback(
    api_pages: DataFrame,
    watch_list: DataFrame,
    archive: Archive,
    as_of: date,
    raw_folder: str,
    target: int | None = SAMPLE_TARGET,
) -> CollectionResult:
    """Run the fast collector, falling back to the standard collector if it finds no records."""
    fast_result = collect_busy_hours(archive, as_of, raw_folder, target)
    if fast_result.path:
        return fast_result
    return collect_watched(api_pages, watch_list, archive, as_of, raw_folder, target)
