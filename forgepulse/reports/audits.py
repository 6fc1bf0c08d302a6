"""Data quality audits of raw sources: volumes and malformed, missing, late or conflicting data."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.times import seconds_between
from forgepulse.operators.cleaning import KEPT, normalize, validate_and_flatten
from forgepulse.operators.dedup import fingerprint
from forgepulse.operators.literals import literal_dataframe
from forgepulse.operators.parsing import is_json, with_parsed_json, with_member_count
from forgepulse.operators.sampling import FileCap, read_file_prefixes
from forgepulse.operators.watchlist import filter_watched_repos, deduplicate_watch_list
from forgepulse.schema import INT, TEXT, struct_of
from forgepulse.scratch import materialize
from forgepulse.sources.archive import Archive, HourSelection, file_hour
from forgepulse.sources.records import HTTP_OK, explode_api_pages


def selection_report(
    archive: Archive, as_of: date, selections: Mapping[str, HourSelection]
) -> DataFrame:
    """Count lines and records per file for each named hour selection.

    Only the selected files are read. Missing files get zero counts.
    """
    expected_files = [
        (preset, name, days_back)
        for preset, selection in selections.items()
        for name, days_back in selection.files(as_of).items()
    ]
    lines = archive.lines([name for _, name, _ in expected_files])
    file_counts = (
        with_parsed_json(lines)
        .groupBy("file_name")
        .agg(
            F.lit(True).alias("present"),
            F.count("*").alias("lines"),
            F.count_if(is_json()).alias("records"),
        )
    )
    schema = struct_of(preset=TEXT, file_name=TEXT, days_back=INT)
    return (
        literal_dataframe(lines.sparkSession, expected_files, schema)
        .join(file_counts, "file_name", "left")
        .fillna({"present": False, "lines": 0, "records": 0})
        .select(*schema.names, "present", "lines", "records")
    )


def cap_report(lines: DataFrame, caps: Sequence[FileCap]) -> DataFrame:
    """Return the retained record count and line number range for each cap and file."""
    cap_results = [
        F.struct(
            F.lit(cap.mode).alias("mode"),
            F.lit(cap.size).alias("cap"),
            F.when(cap.admits(), F.col("line_no")).alias("kept_line"),
        )
        for cap in dict.fromkeys(caps)
    ]
    return (
        read_file_prefixes(lines, FileCap("records", max(cap.size for cap in caps)))
        .select("file_name", F.inline(F.array(*cap_results)))
        .groupBy("mode", "cap", "file_name")
        .agg(
            F.count("kept_line").alias("kept"),
            F.min("kept_line").alias("first_line_no"),
            F.max("kept_line").alias("last_line_no"),
        )
    )


def count_outcomes(validated_lines: DataFrame) -> DataFrame:
    """Count archive lines per file and validation outcome, with each group's first line number."""
    return validated_lines.groupBy("file_name", "outcome").agg(
        F.count("*").alias("lines"), F.min("line_no").alias("first_line_no")
    )


def archive_coverage(lines: DataFrame) -> DataFrame:
    """Report file presence and late-arriving events for each hour from the first to last file."""
    hour = F.col("file_hour")
    lines_with_hour = lines.withColumn("file_hour", file_hour(F.col("file_name")))
    is_valid = F.col("outcome") == KEPT
    late_event_time = F.when(
        is_valid & (F.col("created_at") < hour), F.col("created_at")
    )
    hourly_stats = (
        validate_and_flatten(lines_with_hour)
        .groupBy(hour)
        .agg(
            F.lit(True).alias("present"),
            F.count("*").alias("lines"),
            F.count_if(is_valid).alias("usable_events"),
            F.count(late_event_time).alias("late_events"),
            seconds_between(F.min(late_event_time), hour)
            .cast("long")
            .alias("max_delay_seconds"),
        )
    )
    span_hours = (seconds_between(F.min(hour), F.max(hour)) / 3600).cast("int")
    all_hours = (
        lines_with_hour.agg(
            F.min(hour).alias("start"), F.sequence(F.lit(0), span_hours).alias("steps")
        )
        .select("start", F.explode("steps").alias("step"))
        .select(F.timestamp_add("HOUR", "step", "start").alias("file_hour"))
    )
    return (
        all_hours.join(hourly_stats, "file_hour", "left")
        .fillna({"present": False, "lines": 0, "usable_events": 0, "late_events": 0})
        .orderBy(hour)
    )


def find_conflicting_versions(lines: DataFrame) -> DataFrame:
    """Find event ids with conflicting content, which an upsert would silently overwrite.

    The flags compare an id's first and last delivery in archive order. Comparing JSON values
    costs several times as much as parsing them, so it is done only for ids whose raw text differs.
    """
    flag_cols = {
        "type_changed": "event_type",
        "repo_changed": "repo_name",
        "month_changed": "month",
    }
    delivery = F.struct(
        file_hour(F.col("file_name")).alias("hour"),
        "line_no",
        "file_name",
        *flag_cols.values(),
    )
    raw_versions = materialize(
        normalize(lines)
        .groupBy("event_id", F.unhex(F.sha2("raw_event", 256)).alias("digest"))
        .agg(
            F.count("*").alias("deliveries"),
            F.min(delivery).alias("first"),
            F.max(delivery).alias("last"),
        )
        .drop("digest")
    )
    candidate_ids = raw_versions.groupBy("event_id").count().filter(F.col("count") > 1)
    candidate_versions = materialize(
        raw_versions.join(candidate_ids, "event_id", "semi").select(
            "*", "first.file_name", "first.line_no"
        )
    )
    first, last = F.min("first"), F.max("last")
    return (
        with_parsed_json(lines.join(candidate_versions, ["file_name", "line_no"]))
        .groupBy("event_id")
        .agg(
            F.count_distinct(fingerprint()).alias("versions"),
            F.sum("deliveries").alias("deliveries"),
            first["file_name"].alias("first_file"),
            last["file_name"].alias("last_file"),
            *(
                (~first[name].eqNullSafe(last[name])).alias(flag)
                for flag, name in flag_cols.items()
            ),
        )
        .filter(F.col("versions") > 1)
    )


def source_reconciliation(
    api_pages: DataFrame,
    archive_lines: DataFrame,
    watch_list: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Reconcile API and archive event ids for each watched repository.

    Counts the ids found in both sources, found in only one, and already stored.
    """

    def tag_source(df: DataFrame, from_api: bool) -> DataFrame:
        return df.select(F.lit(from_api).alias("from_api"), "line")

    source_lines = tag_source(explode_api_pages(api_pages), True).unionByName(
        tag_source(archive_lines, False)
    )
    in_api = F.col("in_api")
    in_archive = F.col("in_archive")
    counts = (
        filter_watched_repos(normalize(source_lines), watch_list)
        .groupBy("event_id", "repo_name")
        .agg(
            F.max("from_api").alias("in_api"),
            F.max(~F.col("from_api")).alias("in_archive"),
        )
        .join(
            events.select("event_id", F.lit(True).alias("is_stored")),
            "event_id",
            "left",
        )
        .groupBy("repo_name")
        .agg(
            F.count_if(in_api & in_archive).alias("in_both"),
            F.count_if(in_api & ~in_archive).alias("api_only"),
            F.count_if(in_archive & ~in_api).alias("archive_only"),
            F.count_if("is_stored").alias("already_stored"),
        )
    )
    return (
        deduplicate_watch_list(watch_list)
        .select("repo_name")
        .join(counts, "repo_name", "left")
        .fillna(0)
    )


def response_outcomes(api_pages: DataFrame) -> DataFrame:
    """Summarize request outcomes and the lowest remaining rate limit per polled repository."""
    member_count = F.col("members")
    succeeded = F.col("status_code") == HTTP_OK
    return (
        with_member_count(api_pages)
        .groupBy("repo_name")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~succeeded).alias("failed"),
            F.count_if(succeeded & member_count.isNull()).alias("damaged"),
            F.count_if(succeeded & (member_count == 0)).alias("empty"),
            F.zeroifnull(F.sum(F.when(succeeded, member_count))).alias("records"),
            F.min("rate_remaining").alias("lowest_rate_remaining"),
        )
    )


def snapshot_inventory(snapshot_files: DataFrame) -> DataFrame:
    """List JSON array files with their record counts, flagging malformed ones as ``is_damaged``."""
    return with_member_count(snapshot_files).select(
        "file_name",
        "saved_at",
        F.col("members").isNull().alias("is_damaged"),
        F.zeroifnull("members").cast("long").alias("records"),
    )
