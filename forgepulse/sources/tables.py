"""Versioned Parquet tables with atomic merges.

Plain Parquet has no ``MERGE``, and overwriting partitions in place loses rows if a job fails
midway. Each change therefore writes new folders, then commits a small JSON manifest listing the
table's current folders. Readers see either the old or the new snapshot, and existing files are
never modified or deleted. A table supports only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse.errors import CommitConflictError
from forgepulse.files import FileSystemClient
from forgepulse.operators.joins import null_safe_semi_join, null_safe_anti_join
from forgepulse.operators.literals import literal_dataframe

Transform = Callable[[DataFrame], DataFrame]

SOURCE_VERSION = "source_version"


@dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table.

    ``marks`` are progress markers recording the loads or batches it contains. They are committed with
    the data and carried into later versions, so jobs can apply their input exactly once. ``superseded``
    maps each of a keyed table's lists of superseded rows to its row counts by folder.
    """

    number: int = 0
    folders: Sequence[str] = ()
    marks: Mapping[str, Any] = field(default_factory=dict)
    superseded: Mapping[str, Mapping[str, int]] = field(default_factory=dict)


def get_folder_name(path_col: str) -> Column:
    """Extract a data file's folder name as it appears in version manifests."""
    encoded = F.regexp_extract(path_col, r".*/(write=.*)/", 1)
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B"))).alias("folder")


class ParquetTable:
    """A table with a fixed schema. Each write creates one folder per ``partition_by`` value."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partitioning = list(partition_by)
        self._files = FileSystemClient(spark)

    def exists(self) -> bool:
        return self._files.exists(f"{self.path}/versions")

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""
        self._files.make_folder(f"{self.path}/versions")

    def version(self, number: int | None = None) -> TableVersion:
        """Return a committed version (default: latest). Version 0 is the empty table."""
        if number is None:
            number = self._latest_number()
        return (
            TableVersion(**self._files.read_json(self._version_path(number)))
            if number
            else TableVersion()
        )

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the snapshot at ``version`` (default: latest). Later commits don't affect it."""
        version = version or self.version()
        return self._live(version, version.folders)

    def changes(
        self, from_version: TableVersion, to_version: TableVersion
    ) -> DataFrame:
        """Return the rows added (``sign`` 1) and removed (``sign`` -1) between two versions.

        A row that was only copied to a new folder appears with both signs.
        """
        old_folders = set(from_version.folders)
        new_folders = set(to_version.folders)
        added_df = self._live(to_version, new_folders - old_folders).withColumn(
            "sign", F.lit(1)
        )
        removed_df = self._live(from_version, old_folders - new_folders).withColumn(
            "sign", F.lit(-1)
        )
        return added_df.unionByName(removed_df)

    def changes_to_follow(
        self, source: ParquetTable
    ) -> tuple[DataFrame, dict[str, int]] | None:
        """Return the ``source`` changes not yet applied to this derived table, and the markers to commit.

        Return None if this table already reflects the latest version of ``source``.
        """
        last_applied = self.version().marks.get(SOURCE_VERSION, 0)
        latest = source.version()
        if last_applied == latest.number:
            return None
        return source.changes(source.version(last_applied), latest), {
            SOURCE_VERSION: latest.number
        }

    def prepare(
        self, transform: Transform, affected: Transform | None = None
    ) -> TableVersion:
        """Write the next version without committing it.

        ``affected`` filters the stored rows to those that may change; if omitted, the write is
        append-only. ``transform`` receives all rows in the folders containing an affected row and
        returns their replacements. No other folder is rewritten.
        """
        base = self.version()
        affected_folders: set[str] = set()
        if affected and base.folders:
            stored_df = self._scan(base.folders).withColumn(
                "_file", F.col("_metadata.file_path")
            )
            affected_files_df = affected(stored_df).select("_file").distinct()
            folders_df = affected_files_df.select(get_folder_name("_file")).distinct()
            affected_folders = {folder for (folder,) in folders_df.collect()}
        return self._successor(
            base, affected_folders, transform(self._live(base, affected_folders))
        )

    def prepare_replace(
        self,
        keys_df: DataFrame,
        replacement_df: DataFrame,
        predicate: Column | None = None,
    ) -> TableVersion:
        """Prepare a version that replaces the rows matching ``keys_df`` with ``replacement_df``.

        The optional ``predicate`` prunes the scan and must hold for every matching row.
        """

        def find_matches(df: DataFrame) -> DataFrame:
            return null_safe_semi_join(
                df if predicate is None else df.filter(predicate),
                keys_df,
                keys_df.columns,
            )

        return self.prepare(
            lambda df: null_safe_anti_join(df, keys_df, keys_df.columns).unionByName(
                replacement_df
            ),
            find_matches,
        )

    def commit(
        self, version: TableVersion, marks: Mapping[str, Any] | None = None
    ) -> TableVersion:
        """Atomically commit a prepared version with any additional progress markers."""
        version = replace(version, marks={**version.marks, **(marks or {})})
        try:
            self._files.write_json(self._version_path(version.number), asdict(version))
        except FileExistsError as error:
            raise CommitConflictError(
                f"{self.path} was changed by another writer"
            ) from error
        return version

    def mark(self, marks: Mapping[str, Any]) -> TableVersion:
        """Commit only progress markers, for processed input that changes no rows."""
        base = self.version()
        return self.commit(replace(base, number=base.number + 1), marks)

    def append(
        self, df: DataFrame, marks: Mapping[str, Any] | None = None
    ) -> TableVersion:
        """Append rows without checking for duplicate keys."""
        return self.commit(self.prepare(lambda _: df), marks)

    def compact(self, affected: Transform = lambda df: df) -> TableVersion:
        """Compact the small files left by frequent loads into fewer, larger files."""
        return self.commit(self.prepare(lambda df: df, affected))

    def retired_folders(self, keep_versions: int = 1) -> list[str]:
        """Return the folders referenced only by older versions, for a retention policy to expire.

        Keep enough versions for active readers and for derived tables that have yet to catch up.
        """
        oldest_retained = max(self._latest_number() - keep_versions + 1, 0)
        old_paths = {
            path
            for number in range(oldest_retained)
            for path in self._paths(self.version(number))
        }
        return sorted(old_paths - self._paths(self.version(oldest_retained)))

    def _paths(self, version: TableVersion) -> set[str]:
        return set(map(self._data_path, version.folders))

    def _latest_number(self) -> int:
        """Find the latest version by exponential search. Relies on contiguous version numbers."""
        number, stride = 0, 1
        while stride:
            if self._files.exists(self._version_path(number + stride)):
                number, stride = number + stride, stride * 2
            else:
                stride //= 2
        return number

    def _version_path(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _data_path(self, folder: str = "") -> str:
        return f"{self.path}/data/{folder}"

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return literal_dataframe(self.spark, [], self.schema).limit(0)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self._data_path()
        )
        return reader.parquet(*map(self._data_path, folders))

    def _stored(self, folders: Sequence[str]) -> DataFrame:
        return self._scan(folders).select(self.schema.names)

    def _live(self, version: TableVersion, folders: Collection[str]) -> DataFrame:
        """Read a version's live rows from the given folders."""
        return self._stored(sorted(folders))

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance to even out file sizes, splitting large partitions and coalescing small ones."""
        return df.hint("rebalance", *self._partitioning)

    def _successor(
        self, base: TableVersion, replaced_folders: Collection[str], df: DataFrame
    ) -> TableVersion:
        """Write ``df`` in place of ``replaced_folders`` and return the next, uncommitted version."""
        new_folders = [f"write=w{uuid4().hex}"]
        output_df = self._arrange(df.select(self.schema.names).to(self.schema))
        output_df.write.partitionBy(self._partitioning).parquet(
            self._data_path(new_folders[0])
        )
        for column in self._partitioning:
            new_folders = [
                f"{parent}/{column}={value}"
                for parent in new_folders
                for value in self._files.partition_values(self._data_path(parent))
            ]
        retained_folders = [
            folder for folder in base.folders if folder not in replaced_folders
        ]
        return replace(
            base, number=base.number + 1, folders=[*retained_folders, *new_folders]
        )
