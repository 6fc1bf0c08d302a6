"""The hourly event archive: gzipped JSON lines in files named ``YYYY-MM-DD-H.json.gz``."""

from __future__ import annotations

import logging
import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime, timedelta
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from forgepulse.files import FileSystemClient
from forgepulse.operators.literals import literal_dataframe
from forgepulse.operators.partitioning import spread
from forgepulse.schema import BOOLEAN, LONG, TEXT, TIMESTAMP, struct_of
from forgepulse.scratch import materialize
from forgepulse.sources.splitting import INCOMPLETE_READ_ERROR, FileSplitter, gzip_lines

log = logging.getLogger(__name__)

_FILE_NAME_PATTERN = r"\d{4}-\d\d-\d\d-\d\d?\.json\.gz"
# Matches the path suffix of a single hourly file, or of one part of a multipart hour.
_FILE_PATH_PATTERN = rf"/({_FILE_NAME_PATTERN}(/part=\d+/[^/]+)?)$"

_GZIP_LINE_SPLITTER = FileSplitter(gzip_lines, ".gz", common_byte="\n")

# Reader output: one row per line, with a position that increases within its file. Except in
# "fail" mode, each file also emits a row with a null position that holds its read status.
READ_ROW_SCHEMA = struct_of(
    file=TEXT, position=LONG, line=TEXT, error=TEXT, is_skipped=BOOLEAN
)

# An empty gzip member without its trailing zero byte.
_EMPTY_GZIP_MEMBER = bytes.fromhex("1f8b0800000000000003 0300 00000000 000000")


def file_hour(file_name: Column) -> Column:
    """Parse the UTC hour from an archive file name as a timestamp."""
    day = F.substring(file_name, 1, 10)
    hour = F.substring_index(F.substring(file_name, 12, 3), ".", 1)
    return F.concat(day, F.lit(" "), hour, F.lit(":00:00")).try_cast(TIMESTAMP)


def hour_number(file_name: str) -> int:
    """Convert an archive file name to a sequential hour index."""
    timestamp = datetime.strptime(file_name, "%Y-%m-%d-%H.json.gz")
    return 24 * timestamp.toordinal() + timestamp.hour


def sort_archive_files(file_names: Sequence[str]) -> list[str]:
    """Sort file names chronologically, which differs from their lexicographic order."""
    return sorted(file_names, key=hour_number)


@dataclass(frozen=True)
class HourSelection:
    """A fixed set of hours on each of several days, counted back from a reference date."""

    days_back: Sequence[int]
    hours: Sequence[int]

    def files(self, as_of: date) -> dict[str, int]:
        """Map each selected file name to its days before ``as_of``, in processing order."""
        return {
            f"{as_of - timedelta(days=day_offset):%Y-%m-%d}-{hour}.json.gz": day_offset
            for day_offset in self.days_back
            for hour in self.hours
        }


# The UTC hours that the collectors sample.
HOUR_PRESETS = {
    "busy": HourSelection(days_back=(0, 1, 2), hours=(12, 15, 18)),
    "extra": HourSelection(days_back=(0,), hours=(10, 11, 13, 14)),
    "single": HourSelection(days_back=(1,), hours=(15,)),
    "backfill": HourSelection(days_back=(0, 1, 2), hours=(13,)),
}


class Archive(Protocol):
    """Interface for reading lines from archive files."""

    @property
    def spark(self) -> SparkSession: ...

    @property
    def damaged(self) -> dict[str, str]:
        """Errors for the files skipped or partially read so far, keyed by file name."""

    def lines(self, file_names: Sequence[str] | None = None) -> DataFrame:
        """Return ``file_name``, ``line_no`` and ``line`` for the given files (default: all).

        Missing files are ignored.
        """


@dataclass(frozen=True)
class ArchiveTable:
    """An archive backed by a table of decompressed lines."""

    rows: DataFrame
    damaged: dict[str, str] = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def lines(self, file_names: Sequence[str] | None = None) -> DataFrame:
        if file_names is None:
            return self.rows
        return self.rows.filter(F.col("file_name").isin(list(file_names)))


@dataclass(frozen=True)
class UnpackedArchive:
    """Archive files decompressed once into Parquet, so that each can be parsed in parallel.

    ``starts`` maps each included file to the offset that converts a position to a line number
    within its hour. Each hour is listed in either ``intact`` or ``errors``.
    """

    rows: DataFrame
    starts: Mapping[str, int]
    intact: Sequence[str] = ()
    errors: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: DataFrame) -> UnpackedArchive:
        """Build an archive from stored ``READ_ROW_SCHEMA`` rows without scanning ``line``."""
        summaries = rows.groupBy("file").agg(
            F.min("position"), F.count("position"), F.max("error"), F.max("is_skipped")
        )
        file_stats = [
            (row.file.partition("/")[0], *row) for row in sorted(summaries.collect())
        ]
        errors = {hour: error for hour, *_, error, _ in file_stats if error}
        skipped_hours = {hour for hour, *_, is_skipped in file_stats if is_skipped}
        offsets, line_counts = {}, Counter()
        for hour, file, min_position, count, *_ in file_stats:
            if count and hour not in skipped_hours:
                offsets[file] = line_counts[hour] + 1 - min_position
            line_counts[hour] += count
        return cls(
            rows, offsets, [hour for hour in line_counts if hour not in errors], errors
        )

    def lines(self) -> DataFrame:
        """Return ``file_name``, 1-based ``line_no`` and ``line``."""
        schema = struct_of(file=TEXT, start=LONG)
        offsets = literal_dataframe(self.rows.sparkSession, self.starts.items(), schema)
        return (
            self.rows.filter(F.col("position").isNotNull())
            .join(offsets, "file")
            .select(
                F.substring_index("file", "/", 1).alias("file_name"),
                (F.col("start") + F.col("position")).alias("line_no"),
                "line",
            )
        )


@dataclass(frozen=True)
class ArchiveFolder:
    """An archive backed by a directory of gzipped files.

    Gzip is not splittable, so an hour may instead be a directory of the same name, with its lines
    ordered across ``part=NNNNNNNN`` subdirectories. ``on_damage`` controls how a corrupt or
    truncated hour is handled: ``fail`` the read, ``skip`` the hour, or ``salvage`` the lines
    before the corruption. The last two modes record the hour in ``damaged``. Each file is
    decompressed once, as a stream, regardless of its size or the number of corrupt files.
    """

    spark: SparkSession
    folder: str
    on_damage: Literal["fail", "skip", "salvage"] = "fail"
    damaged: dict[str, str] = field(default_factory=dict)

    def names(self) -> list[str]:
        """List the available hourly file names in chronological order."""
        entries = FileSystemClient(self.spark).names_in(self.folder)
        return sort_archive_files(
            [name for name in entries if re.fullmatch(_FILE_NAME_PATTERN, name)]
        )

    def lines(self, file_names: Sequence[str] | None = None) -> DataFrame:
        return self.unpack(file_names).lines()

    def unpack(
        self, file_names: Sequence[str] | None = None, path: str | None = None
    ) -> UnpackedArchive:
        """Decompress the given files (default: all) to ``path`` or scratch space.

        Missing files are ignored.
        """
        available = self.names()
        selected = set(available).intersection(
            available if file_names is None else file_names
        )
        if not selected:
            return UnpackedArchive(
                literal_dataframe(self.spark, [], READ_ROW_SCHEMA), {}
            )
        paths = (
            self.folder
            if file_names is None
            else [f"{self.folder}/{n}" for n in selected]
        )
        unpacked = UnpackedArchive.of(
            materialize(with_positions(self._read(self.spark.read, paths)), path)
        )
        unpacked = self._with_silent(
            unpacked, selected - {*unpacked.intact, *unpacked.errors}
        )
        for name in unpacked.intact:
            self.damaged.pop(name, None)
        self.note_damage(unpacked.errors)
        return unpacked

    def stream(self) -> DataFrame:
        """Stream new files as ``READ_ROW_SCHEMA`` rows. Each batch needs ``with_positions``."""
        return self._read(
            self.spark.readStream.option("maxFileAge", "36500d"), self.folder
        )

    def note_damage(self, errors: Mapping[str, str]) -> None:
        for name, error in sorted(errors.items()):
            log.warning("the archive file %s is damaged: %s", name, error)
            self.damaged[name] = error

    def _read(
        self, reader: DataFrameReader | DataStreamReader, paths: str | list
    ) -> DataFrame:
        reader = reader.option("recursiveFileLookup", True)
        path = F.col("_metadata.file_path")
        base_name = F.col("_metadata.file_name")
        part_path = F.regexp_extract(
            F.substring_index(path, "/", -4), _FILE_PATH_PATTERN, 1
        )
        file = F.when(path.contains("/part="), part_path).otherwise(base_name)
        if self.on_damage == "fail":
            raw_lines = reader.options(lineSep="\n", ignoreCorruptFiles=False).text(
                paths
            )
            columns = [file, F.lit(None), "value", F.lit(None), F.lit(False)]
            lines = raw_lines.filter(path.rlike(_FILE_PATH_PATTERN)).select(columns)
            return lines.toDF(*READ_ROW_SCHEMA.names).to(READ_ROW_SCHEMA)
        # With ignoreCorruptFiles, a filesystem checksum failure only truncates the read,
        # which can be detected from the file size.
        reader = reader.options(ignoreCorruptFiles=True, **_GZIP_LINE_SPLITTER.options)
        chunks = reader.text(paths).filter(path.rlike(_FILE_PATH_PATTERN))
        is_skipped = F.col("error").isNotNull() & F.lit(self.on_damage == "skip")
        return (
            _GZIP_LINE_SPLITTER.records(chunks, file)
            .select("*", is_skipped)
            .toDF(*READ_ROW_SCHEMA.names)
        )

    def _with_silent(
        self, unpacked: UnpackedArchive, file_names: set[str]
    ) -> UnpackedArchive:
        """Classify hours that produced no rows as intact or corrupt.

        An intact hour can produce no rows only with Spark's built-in reader (``fail`` mode).
        """
        fs = FileSystemClient(self.spark)
        errors = (
            {}
            if self.on_damage == "fail"
            else dict.fromkeys(file_names, INCOMPLETE_READ_ERROR)
        )
        errors |= {
            n: "The file is empty"
            for n in file_names
            if not fs.size(f"{self.folder}/{n}")
        }
        intact = [*unpacked.intact, *file_names - errors.keys()]
        return replace(unpacked, intact=intact, errors=errors | unpacked.errors)

    def land(
        self, lines: DataFrame, lines_per_part: int = 100_000, as_parts: bool = False
    ) -> None:
        """Write archive lines, publishing each hour atomically and in chronological order.

        Each task sorts and compresses at most roughly ``lines_per_part`` lines. Each hour becomes
        one gzipped file or, with ``as_parts``, a directory of parts that can be read in parallel.
        """
        fs = FileSystemClient(self.spark)
        line_counts = dict(lines.groupBy("file_name").count().collect())
        multipart_files = {
            name
            for name, count in line_counts.items()
            if as_parts or count > lines_per_part
        }
        is_multipart = F.col("file_name").isin(multipart_files)
        with fs.temporary_folder(self.folder) as staging_dir:
            _write_gzipped(
                spread(lines.filter(~is_multipart), "file_name"), f"{staging_dir}/short"
            )
            if multipart_files:
                num_parts = math.ceil(
                    sum(line_counts[name] for name in multipart_files) / lines_per_part
                )
                part_id = F.lpad(F.spark_partition_id().cast("string"), 8, "0")
                partitioned = lines.filter(is_multipart).repartitionByRange(
                    num_parts, "file_name", "line_no"
                )
                _write_gzipped(
                    partitioned.withColumn("part", part_id),
                    f"{staging_dir}/parts",
                    "part",
                )
                if not as_parts:
                    self._join_parts(f"{staging_dir}/parts", f"{staging_dir}/long")
            for name in sort_archive_files(line_counts):
                subdir = (
                    "parts"
                    if as_parts
                    else "long" if name in multipart_files else "short"
                )
                staged_path = f"{staging_dir}/{subdir}/file_name={name}"
                if not as_parts:
                    [data_file] = fs.names_in(staged_path)
                    staged_path = f"{staged_path}/{data_file}"
                fs.publish(staged_path, f"{self.folder}/{name}")

    def _join_parts(self, source_dir: str, target_dir: str) -> None:
        """Concatenate each hour's gzip parts into a single file.

        Concatenated gzip members form a valid gzip file, so this only copies bytes. The text
        writer appends a separator to every row, used here as the last byte of an empty member.
        """
        parts = self.spark.read.format("binaryFile").load(source_dir)
        content = F.concat("content", F.lit(_EMPTY_GZIP_MEMBER)).cast("string")
        sorted_parts = spread(parts, "file_name").sortWithinPartitions(
            "file_name", "part"
        )
        writer = sorted_parts.select("file_name", content).write.partitionBy(
            "file_name"
        )
        writer.option("maxRecordsPerFile", 0).text(target_dir, lineSep="\0")


def with_positions(rows: DataFrame) -> DataFrame:
    """Assign increasing positions to lines from Spark's built-in reader, directly after the read.

    This is a separate step because streams don't support ``monotonically_increasing_id``.
    """
    generated_position = F.when(
        F.col("line").isNotNull(), F.monotonically_increasing_id()
    )
    return rows.withColumn("position", F.coalesce("position", generated_position))


def _write_gzipped(
    lines: DataFrame, output_dir: str, *extra_partition_cols: str
) -> None:
    partition_cols = ["file_name", *extra_partition_cols]
    writer = (
        lines.sortWithinPartitions(*partition_cols, "line_no")
        .select(*partition_cols, "line")
        .write
    )
    writer.partitionBy(partition_cols).option("maxRecordsPerFile", 0).text(
        output_dir, "gzip", lineSep="\n"
    )
