"""Processing stage: clean collected records and merge them into the event table."""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from forgepulse.errors import EmptyStageError
from forgepulse.operators.cleaning import (
    KEPT,
    REJECT_REASONS,
    get_valid_events,
    get_rejected_lines,
    validate_and_flatten,
)
from forgepulse.operators.dedup import last_per_key
from forgepulse.operators.joins import null_safe_anti_join
from forgepulse.operators.literals import literal_dataframe
from forgepulse.operators.parsing import explode_json_array
from forgepulse.reports.calendar import register_views
from forgepulse.reports.overview import quality_profile, quality_type_counts
from forgepulse.schema import INT, LONG, STAGING_ORDER, TEXT, struct_of
from forgepulse.scratch import materialize, scratch_scope
from forgepulse.session import run_concurrently
from forgepulse.sources.archive import ArchiveFolder
from forgepulse.sources.event_table import ARCHIVE_HOUR, EventTable
from forgepulse.sources.outputs import RunOutput
from forgepulse.sources.records import (
    PROVENANCE_COLUMNS,
    archive_records,
    snapshot_records,
)
from forgepulse.sources.snapshots import scan_array_files
from forgepulse.sources.tables import TableVersion

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = struct_of(outcome=TEXT, records=LONG)
LOAD_LOG_SCHEMA = struct_of(
    load_no=INT,
    rows_received=LONG,
    inserted=LONG,
    replaced=LONG,
    superseded=LONG,
    table_rows=LONG,
)


@dataclass(frozen=True)
class LoadResult:
    """Record counts for a load, keyed by validation outcome."""

    outcomes: Mapping[str, int]

    @property
    def kept(self) -> int:
        return self.outcomes.get(KEPT, 0)

    @property
    def skipped(self) -> int:
        return sum(self.outcomes.values()) - self.kept

    def require(self) -> None:
        if not self.kept:
            raise EmptyStageError(f"no record is usable: {dict(self.outcomes)}")


def split_lines(
    lines: DataFrame, output: RunOutput, processed_at: datetime | None = None
) -> DataFrame:
    """Route lines to the ``kept`` or ``quarantine`` output and return all with their outcomes."""
    validated = materialize(validate_and_flatten(lines, processed_at))
    output.write_all(
        {
            "kept": get_valid_events(validated),
            "quarantine": get_rejected_lines(validated),
        }
    )
    return validated


def load_records(
    records: DataFrame,
    table: EventTable,
    output: RunOutput,
    processed_at: datetime | None = None,
    marks: Mapping[str, Any] | None = None,
    backfill: bool = False,
) -> LoadResult:
    """Upsert the latest valid record for each event ID, creating the table if needed.

    With ``backfill``, an existing row from a later archive hour is not overwritten.
    Writes the outcome counts, the rejected records with their reasons, and the lineage of each
    written event to ``output``. If no record is valid, the table's rows are unchanged.
    """
    with scratch_scope(table.spark):
        return _load_validated(
            _validate_and_materialize(records, processed_at),
            table,
            output,
            marks,
            backfill,
        )


def _validate_and_materialize(
    records: DataFrame, processed_at: datetime | None
) -> DataFrame:
    metadata_columns = {
        "serial": F.monotonically_increasing_id(),
        ARCHIVE_HOUR: F.when(F.col("source") == "archive", F.col("arrival.time")),
    }
    return materialize(
        validate_and_flatten(records, processed_at).withColumns(metadata_columns)
    )


def _quarantine_and_count(screened: DataFrame, output: RunOutput) -> LoadResult:
    """Quarantine rejected records and count the validation outcomes in a single pass."""
    observation = Observation()
    metrics = [
        F.count_if(F.col("outcome") == name).alias(name)
        for name in (KEPT, *REJECT_REASONS)
    ]
    rejected = get_rejected_lines(screened.observe(observation, *metrics))
    output.write("quarantine", rejected.select(*PROVENANCE_COLUMNS, "reason", "line"))
    outcomes = {name: count for name, count in observation.get.items() if count}
    output.write(
        "outcomes", literal_dataframe(output.spark, outcomes.items(), OUTCOME_SCHEMA)
    )
    return LoadResult(outcomes)


def _drop_stale_records(incoming: DataFrame, table: EventTable) -> DataFrame:
    existing = table.lookup(incoming).select(
        "event_id", F.col(ARCHIVE_HOUR).alias("stored_hour")
    )
    is_stale = F.col("stored_hour") > F.col(ARCHIVE_HOUR)
    joined = incoming.join(existing, "event_id", "left")
    return materialize(joined.filter(~is_stale.eqNullSafe(True)).drop("stored_hour"))


def _load_validated(
    screened: DataFrame,
    table: EventTable,
    output: RunOutput,
    marks: Mapping[str, Any] | None = None,
    backfill: bool = False,
) -> LoadResult:
    def prepare_version() -> TableVersion | None:
        # Deduplicate once, without the raw text, and reuse the result for lineage and the merge.
        valid_events = get_valid_events(screened)
        lineage_columns = ["event_id", "repo_name", *PROVENANCE_COLUMNS]
        candidates = valid_events.select(
            *lineage_columns, "arrival", "serial", ARCHIVE_HOUR
        )
        latest = materialize(
            last_per_key(candidates, ["event_id"], ["arrival"]).drop("arrival")
        )
        if backfill:
            latest = _drop_stale_records(latest, table)
        prepare_merge = partial(
            table.prepare_merge, valid_events.join(latest, "serial", "semi"), latest
        )
        write_lineage = partial(output.write, "lineage", latest.select(lineage_columns))
        return run_concurrently(table.spark, [prepare_merge, write_lineage])[0]

    table.create()
    # Commit last, so a load is never visible before its audit outputs have been written.
    version, result = run_concurrently(
        table.spark, [prepare_version, partial(_quarantine_and_count, screened, output)]
    )
    if version:
        table.commit(version, marks)
    elif marks:
        table.mark(marks)
    log.info(
        "loaded %d records into %s and skipped %d",
        result.kept,
        table.path,
        result.skipped,
    )
    return result


def publish_checks(events: DataFrame, output: RunOutput) -> None:
    """Publish the post-load data quality checks."""
    checks = {
        "quality_profile": quality_profile(events),
        "quality_type_counts": quality_type_counts(events),
    }
    output.write_all(checks)


def process(
    records: DataFrame,
    table: EventTable,
    output: RunOutput,
    processed_at: datetime | None = None,
) -> LoadResult:
    """Load the records, register session views over the table and publish the quality checks."""
    result = load_records(records, table, output, processed_at)
    events = table.read()
    register_views(events)
    publish_checks(events, output)
    return result


def load_archive_folder(
    folder: str,
    table: EventTable,
    output: RunOutput,
    processed_at: datetime | None = None,
) -> DataFrame:
    """Load a folder of hourly files, skipping corrupt ones, and return per-file load statistics.

    A file is corrupt if it can't be fully decompressed; malformed JSON only rejects that line.
    Corrupt files and their errors are reported to ``output``. The statistics are also written
    there as ``files``: each file's ``status``, ``lines`` and ``usable_events``, and the number of
    table rows it ``inserted`` or ``replaced``. All counts are zero for a corrupt file.
    """
    archive = ArchiveFolder(table.spark, folder, on_damage="skip")
    file_names = archive.names()
    lines = archive.lines(file_names)
    output.report_damage(archive.damaged)
    previous_version = table.version()
    load_records(archive_records(lines), table, output, processed_at)
    lineage = output.read("lineage")
    existing_ids = table.lookup(lineage, previous_version).select(
        "event_id", F.lit(True).alias("is_known")
    )

    statuses = [
        (name, "damaged" if name in archive.damaged else "loaded")
        for name in file_names
    ]
    file_name = F.col("origin").alias("file_name")
    line_counts = lines.groupBy("file_name").agg(F.count("*").alias("lines"))
    rejected_counts = (
        output.read("quarantine").groupBy(file_name).agg(F.count("*").alias("rejected"))
    )
    written_counts = (
        lineage.join(existing_ids, "event_id", "left")
        .groupBy(file_name)
        .agg(F.count("*").alias("written"), F.count("is_known").alias("replaced"))
    )
    files = literal_dataframe(
        table.spark, statuses, struct_of(file_name=TEXT, status=TEXT)
    )
    for counts in (line_counts, rejected_counts, written_counts):
        files = files.join(counts, "file_name", "left")
    file_stats = files.fillna(0).select(
        "file_name",
        "status",
        "lines",
        (F.col("lines") - F.col("rejected")).alias("usable_events"),
        (F.col("written") - F.col("replaced")).alias("inserted"),
        "replaced",
    )
    return output.write("files", file_stats)


def restore_table(
    folder: str,
    table: EventTable,
    output: RunOutput,
    processed_at: datetime | None = None,
) -> LoadResult:
    """Load a folder of JSON-array snapshots of any size, oldest first.

    A file that isn't a single well-formed array is skipped and listed in ``damaged_files``.
    """
    return _load_members(
        scan_array_files(table.spark, folder), table, output, processed_at
    )


def rebuild_table(
    snapshot_files: DataFrame,
    table: EventTable,
    output: RunOutput,
    processed_at: datetime | None = None,
) -> LoadResult:
    """Load JSON-array snapshots from a ``body`` column, with the same rules as ``restore_table``.

    Each array is exploded in the partition that reads it.
    """
    elements = explode_json_array(snapshot_files, mark_damaged=True)
    return _load_members(elements, table, output, processed_at)


def _load_members(
    elements: DataFrame,
    table: EventTable,
    output: RunOutput,
    processed_at: datetime | None,
) -> LoadResult:
    """Load JSON array elements, parsing once to both flatten them and detect corrupt files."""
    with scratch_scope(table.spark):
        validated = _validate_and_materialize(snapshot_records(elements), processed_at)
        file_keys = {"file_name": F.col("origin"), "saved_at": F.col("arrival.time")}
        validated = validated.withColumns(file_keys)
        malformed = validated.filter(F.col("outcome") == "malformed_json")
        corrupt_files = output.write(
            "damaged_files", malformed.select(*file_keys).distinct()
        )
        return _load_validated(
            null_safe_anti_join(validated, corrupt_files, list(file_keys)),
            table,
            output,
        )


def iter_backlog_steps(
    staged: DataFrame, table: EventTable
) -> Iterator[tuple[int, str]]:
    """Apply pending staged loads in order, yielding progress.

    Yields each ``load_no`` with ``"written"`` and then ``"committed"``. A load's log entry is
    committed atomically with its rows, so the job can be safely rerun after any interruption.
    """
    table.create()
    entries = list(table.version().marks.get("loads", []))
    pending = (
        staged.filter(~F.col("load_no").isin([entry["load_no"] for entry in entries]))
        .groupBy("load_no")
        .agg(F.count("*"), F.count_distinct("event_id"))
    )
    table_rows = table.count()
    for load_no, received, distinct_ids in sorted(pending.collect()):
        version = table.prepare_upsert(
            staged.filter(F.col("load_no") == load_no), STAGING_ORDER
        )
        inserted = table.count(version) - table_rows
        table_rows += inserted
        metrics = (
            received,
            inserted,
            distinct_ids - inserted,
            received - distinct_ids,
            table_rows,
        )
        entries.append(dict(zip(LOAD_LOG_SCHEMA.names, (load_no, *metrics))))
        yield load_no, "written"
        table.commit(version, {"loads": entries})
        yield load_no, "committed"


def apply_backlog(staged: DataFrame, table: EventTable) -> DataFrame:
    """Apply all pending staged loads and return the table's load log."""
    for load_no, step in iter_backlog_steps(staged, table):
        log.info("load %d %s", load_no, step)
    return read_load_log(table)


def read_load_log(table: EventTable) -> DataFrame:
    """Return the row counts recorded for each committed staged load."""
    entries = table.version().marks.get("loads", [])
    rows = [[entry[name] for name in LOAD_LOG_SCHEMA.names] for entry in entries]
    return literal_dataframe(table.spark, rows, LOAD_LOG_SCHEMA)
