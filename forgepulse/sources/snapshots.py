"""Raw snapshots: ingested records stored unmodified so that the table can be rebuilt."""

from datetime import datetime
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.files import FileSystemClient
from forgepulse.functions.times import utc_now
from forgepulse.operators.joins import null_safe_anti_join
from forgepulse.operators.literals import literal_dataframe
from forgepulse.operators.parsing import is_json, filter_valid_json, with_parsed_json
from forgepulse.operators.partitioning import spread
from forgepulse.operators.ranking import add_row_numbers
from forgepulse.schema import SNAPSHOT_FILE_SCHEMA, TEXT, TIMESTAMP, struct_of
from forgepulse.scratch import materialize
from forgepulse.sources.archive import READ_ROW_SCHEMA, ArchiveFolder, UnpackedArchive
from forgepulse.sources.outputs import format_run_label, write_unless_empty
from forgepulse.sources.records import RECORD_SCHEMA, archive_records
from forgepulse.sources.splitting import FileSplitter, array_items

_FILE_COLUMNS = ("file_name", "saved_at")
_FILE_TIMESTAMP_PATTERN = r".*_(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)\.json$"
# Captures the run and the position of the first record from an exported file's name.
_FILE_POSITION_PATTERN = r"^(.*)_(\d{15})_\d{8}_\d{6}\.json$"

# Manifest of an unpacked archive snapshot: which files to include and their line number offsets.
_OFFSETS_FILE = "_starts.json"

# Spark lists folders in parallel once there are more than 32 of them.
_MIN_FOLDER_BUCKETS = 64


def save_snapshot(
    records: DataFrame, folder: str, run_time: datetime | None = None
) -> str | None:
    """Save records to a new folder named after the run time and return its path.

    Each record's text is stored unchanged in Parquet, along with its provenance and order. The
    folder is published only when complete. If there are no records, save nothing and return None.
    """
    name = f"events_{format_run_label(run_time)}"
    is_saved = write_unless_empty(records.select(RECORD_SCHEMA.names), folder, name)
    return f"{folder}/{name}" if is_saved else None


def save_archive(
    archive: ArchiveFolder, folder: str, run_time: datetime | None = None
) -> str | None:
    """Save a whole archive like ``save_snapshot``, decompressing it directly into the snapshot."""
    fs = FileSystemClient(archive.spark)
    name = f"events_{format_run_label(run_time)}"
    with fs.temporary_folder(folder) as staging_dir:
        offsets = archive.unpack(path=f"{staging_dir}/{name}").starts
        if not offsets:
            return None
        fs.write_json(f"{staging_dir}/{name}/{_OFFSETS_FILE}", offsets)
        fs.publish(f"{staging_dir}/{name}", f"{folder}/{name}")
    return f"{folder}/{name}"


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read the records written by ``save_snapshot`` or ``save_archive``."""
    fs = FileSystemClient(spark)
    if not fs.exists(f"{path}/{_OFFSETS_FILE}"):
        return spark.read.schema(RECORD_SCHEMA).parquet(path)
    offsets = fs.read_json(f"{path}/{_OFFSETS_FILE}")
    return archive_records(
        UnpackedArchive(
            spark.read.schema(READ_ROW_SCHEMA).parquet(path), offsets
        ).lines()
    )


def _file_metadata_columns(label: Column, is_partitioned: bool) -> list[Column]:
    """Derive ``file_name`` and ``saved_at`` from a file's partition value or its name."""
    if is_partitioned:
        parts = F.split(label, "_", 2)
        saved_at, file_name = parts[0], parts[1]
    else:
        saved_at = F.regexp_replace(label, _FILE_TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6")
        file_name = label
    return [
        file_name.alias("file_name"),
        saved_at.try_cast(TIMESTAMP).alias("saved_at"),
    ]


def _label_column(is_partitioned: bool) -> Column:
    return F.col("snapshot" if is_partitioned else "_metadata.file_name")


def scan_array_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read snapshots with one JSON array per file, splitting them incrementally into elements.

    The folder contains either files named ``PREFIX_YYYYMMDD_HHMMSS.json`` or the output of
    ``write_array_files`` or ``export_array_files``. Files are never fully loaded into memory, so
    their size and layout don't matter. Returns ``file_name``, ``saved_at``, a 1-based ``position``
    and the element's raw text as ``line``. A file is corrupt if any line is null or invalid JSON.
    """
    fs = FileSystemClient(spark)
    is_partitioned = any(
        name.startswith(("shelf=", "run=")) for name in fs.names_in(folder)
    )
    splitter = FileSplitter(
        array_items, ".txt" if is_partitioned else ".json", common_byte="}"
    )
    chunks = spark.read.options(ignoreCorruptFiles=False, **splitter.options).text(
        folder
    )
    elements = splitter.records(chunks, _label_column(is_partitioned)).dropna(
        "all", subset=["line", "error"]
    )
    if empty_files := [
        [name] for name in fs.empty_files(folder) if name.endswith(".json")
    ]:
        elements = elements.unionByName(
            literal_dataframe(spark, empty_files, struct_of(label=TEXT)), True
        )
    return elements.select(
        *_file_metadata_columns(F.col("label"), is_partitioned), "position", "line"
    )


def filter_intact_files(elements: DataFrame) -> DataFrame:
    """Filter the output of ``scan_array_files`` to rows from entirely well-formed files."""
    flagged_df = with_parsed_json(elements).select(
        *elements.columns, is_json().alias("is_json")
    )
    flagged_df = materialize(flagged_df)
    corrupt_files = materialize(
        flagged_df.filter(~F.col("is_json")).select(*_FILE_COLUMNS).distinct()
    )
    return null_safe_anti_join(flagged_df, corrupt_files, _FILE_COLUMNS).drop("is_json")


def read_array_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each small JSON-array snapshot as a row of ``file_name``, ``saved_at`` and ``body``."""
    documents = spark.read.text(folder, wholetext=True)
    is_partitioned = "snapshot" in documents.columns
    columns = [
        *_file_metadata_columns(_label_column(is_partitioned), is_partitioned),
        "value",
    ]
    return documents.select(columns).toDF(*SNAPSHOT_FILE_SCHEMA.names)


def write_array_files(snapshot_files: DataFrame, folder: str) -> None:
    """Write each snapshot body to its own file, in a partition named after the snapshot.

    Partitions are grouped into hash buckets (``shelf``), so commits and listings run per bucket.
    """
    num_buckets = max(
        _MIN_FOLDER_BUCKETS, snapshot_files.sparkSession.sparkContext.defaultParallelism
    )
    bucketed_df = snapshot_files.select(
        F.pmod(F.xxhash64("file_name"), F.lit(num_buckets)).alias("shelf"),
        F.concat_ws("_", F.col("saved_at").cast("string"), "file_name").alias(
            "snapshot"
        ),
        "body",
    )
    spread(bucketed_df, "shelf").write.partitionBy("shelf", "snapshot").text(folder)


def export_array_files(
    records: DataFrame,
    folder: str,
    run: str = "events",
    run_time: datetime | None = None,
    per_file: int = 10_000,
    file_bytes: int = 32 * 1024 * 1024,
) -> str | None:
    """Export a run's valid JSON records to ``folder`` in arrival order, one JSON array per file.

    Record text is copied unchanged. A file ends after ``per_file`` records, or with the record
    that reaches ``file_bytes``. Return the path of the run's timestamped subfolder, which is
    published only when complete. If there are no records, save nothing and return None.
    """
    run_time = run_time or utc_now()
    numbered_df = add_row_numbers(
        filter_valid_json(records.select("arrival", "line")), ["arrival"], "number"
    )
    batch = F.floor((F.col("number") - 1) / per_file).alias("batch")
    line_bytes = F.octet_length("line")
    byte_offset = (
        F.sum(line_bytes).over(Window.partitionBy("batch").orderBy("number"))
        - line_bytes
    )
    label = F.format_string(
        f"{run_time}_%s_%015d_{run_time:%Y%m%d_%H%M%S}.json",
        F.lit(run),
        F.min("number"),
    )
    elements = F.sort_array(F.collect_list(F.struct("number", "line")))["line"]
    body = F.concat(F.lit("["), F.array_join(elements, ",\n"), F.lit("]"))
    arrays_df = (
        spread(numbered_df.select(batch, "number", "line"), "batch")
        .withColumn("file", F.floor(byte_offset / file_bytes))
        .groupBy("batch", "file")
        .agg(label.alias("snapshot"), body.alias("body"))
        .select("snapshot", "body")
    )
    fs = FileSystemClient(records.sparkSession)
    name = f"run={format_run_label(run_time)}_{quote(run, safe='')}"
    with fs.temporary_folder(folder) as staging_dir:
        arrays_df.write.partitionBy("snapshot").text(f"{staging_dir}/{name}")
        if not fs.partition_values(f"{staging_dir}/{name}"):
            return None
        fs.publish(f"{staging_dir}/{name}", f"{folder}/{name}")
    return f"{folder}/{name}"


def get_export_positions(lineage: DataFrame) -> DataFrame:
    """Return the ``run`` and ``position`` within it for each event loaded from exported files."""
    run, start_position = (
        F.regexp_extract("origin", _FILE_POSITION_PATTERN, group) for group in (1, 2)
    )
    position = start_position.try_cast("long") + F.col("origin_position") - 1
    return lineage.select("event_id", run.alias("run"), position.alias("position"))
