"""A merge-on-read table with one row per key, where upsert cost scales with the batch size.

A merge appends its rows and a delete list of the stored rows they supersede, which readers filter
out. Compaction later rewrites folders without those rows: either during a merge, within a budget
set by the batch size, or through ``fold``.

Superseded rows are located through a key index, stored under ``directory``. Each write records its
key prefixes (``stem``), i.e. the keys without their last few characters. Sequential keys have few
distinct prefixes, so a merge opens only the folders with keys close to its own, however widely
those are spread. The key ranges are pushed down to the Parquet scan to skip files and pages.
"""

from collections import Counter
from collections.abc import Collection, Iterable
from contextlib import suppress
from dataclasses import replace
from functools import partial, reduce
from math import ceil
from operator import or_
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse.operators.joins import null_safe_semi_join, null_safe_anti_join
from forgepulse.schema import LONG, TEXT, struct_of
from forgepulse.scratch import materialize
from forgepulse.session import run_concurrently
from forgepulse.sources.tables import ParquetTable, TableVersion, get_folder_name

_KEY_INDEX_SCHEMA = struct_of(stem=TEXT, folder=TEXT, rows=LONG)
_STEM_TRIM_LENGTH = 6
_MAX_RANGES_PER_FILTER = 16

# A merge compacts a folder only if at least this fraction of its rows is superseded.
_COMPACTION_THRESHOLD = 0.25


class KeyedTable(ParquetTable):
    """A table with one row for each value of the string column ``key``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        partition_by: list[str],
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self.key = key

    def count(self, version: TableVersion | None = None) -> int:
        """Return the row count, using the key index instead of scanning the data."""
        version = version or self.version()
        if not version.folders:
            return 0
        row_counts = dict(
            self._directory(version).groupBy("folder").sum("rows").collect()
        )
        return (
            sum(row_counts[folder] for folder in version.folders)
            - _count_superseded_rows(version).total()
        )

    def lookup(
        self, keys_df: DataFrame, version: TableVersion | None = None
    ) -> DataFrame:
        """Return the full rows matching ``keys_df`` in ``version`` (default: latest)."""
        return self._search(version or self.version(), keys_df)[1].select(
            self.schema.names
        )

    def prepare_merge(
        self, source_df: DataFrame, keys_df: DataFrame
    ) -> TableVersion | None:
        """Write an uncommitted version that upserts ``source_df``, which must be unique by key.

        ``keys_df`` holds the same keys and is read several times. If it is empty, write nothing
        and return None. Compaction rewrites at most as many stored rows as there are new ones.
        """
        rewrite_budget = keys_df.count()
        if not rewrite_budget:
            return None
        base = self.version()
        delete_list = f"list=l{uuid4().hex}"
        with self._files.temporary_folder(f"{self.path}/superseded") as staging_dir:
            write_deletes = partial(
                self._list_superseded, base, keys_df, f"{staging_dir}/{delete_list}"
            )
            append_rows = partial(self._successor, base, (), source_df)
            (row_counts, delete_counts), version = run_concurrently(
                self.spark, [write_deletes, append_rows]
            )
            version = replace(
                version, superseded={**version.superseded, delete_list: delete_counts}
            )
            to_compact = _due_to_fold(version, row_counts, rewrite_budget)
            if delete_counts.keys() - to_compact:
                self._files.publish(
                    f"{staging_dir}/{delete_list}",
                    f"{self.path}/superseded/{delete_list}",
                )
        if to_compact:
            remaining_df = null_safe_anti_join(
                self._live(base, to_compact), keys_df, [self.key]
            )
            version = replace(
                self._successor(version, to_compact, remaining_df),
                number=version.number,
            )
        return _prune_superseded_lists(version)

    def fold(self) -> TableVersion:
        """Compact all folders that contain superseded rows, so reads need no anti join."""
        base = self.version()
        to_compact = _count_superseded_rows(base)
        return (
            self.commit(self._successor(base, to_compact, self._live(base, to_compact)))
            if to_compact
            else base
        )

    def changes(self, since: TableVersion, until: TableVersion) -> DataFrame:
        delete_lists = until.superseded.keys() - since.superseded.keys()
        folders = {folder for name in delete_lists for folder in until.superseded[name]}
        changes = super().changes(since, until)
        if not (folders := folders & set(since.folders)):
            return changes
        deleted_df = null_safe_semi_join(
            self._scan(sorted(folders)), self._listed(delete_lists), [self.key, "write"]
        )
        return changes.unionByName(
            deleted_df.select(*self.schema.names, F.lit(-1).alias("sign"))
        )

    def _live(self, version: TableVersion, folders: Collection[str]) -> DataFrame:
        if _count_superseded_rows(version).keys().isdisjoint(folders):
            return super()._live(version, folders)
        return self._located(version, folders).select(self.schema.names)

    def _located(self, version: TableVersion, folders: Collection[str]) -> DataFrame:
        """Return the live rows in ``folders`` with their ``write`` and ``file`` columns.

        Only folders that contain superseded rows are anti-joined with the delete lists.
        """

        def scan_with_path(selected_folders: set[str]) -> DataFrame:
            return self._scan(sorted(selected_folders)).withColumn(
                "file", F.col("_metadata.file_path")
            )

        dirty_folders = _count_superseded_rows(version).keys() & set(folders)
        clean_folders = set(folders) - dirty_folders
        if not dirty_folders:
            return scan_with_path(clean_folders)
        delete_lists = [
            name
            for name, counts in version.superseded.items()
            if dirty_folders & counts.keys()
        ]
        live_df = null_safe_anti_join(
            scan_with_path(dirty_folders),
            self._listed(delete_lists),
            [self.key, "write"],
        )
        return (
            live_df.unionByName(scan_with_path(clean_folders))
            if clean_folders
            else live_df
        )

    def _listed(self, delete_lists: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(struct_of(**{self.key: TEXT}, write=TEXT))
        return reader.parquet(
            *(f"{self.path}/superseded/{name}" for name in sorted(delete_lists))
        )

    def _folders_near(self, version: TableVersion, keys_df: DataFrame) -> list[Row]:
        """Return each ``folder`` sharing a key prefix with ``keys_df``, with its ``rows`` count.

        ``low`` and ``high`` bound the requested keys it may contain, treating null as an empty
        string. A bound that is invalid UTF-8 is None, since Spark would alter it during pushdown.
        """
        if not version.folders:
            return []
        key = F.coalesce(self.key, F.lit(""))
        prefix_ranges = keys_df.groupBy(self._stem()).agg(
            F.min(key).alias("low"), F.max(key).alias("high")
        )
        candidates_df = (
            self._directory(version)
            .join(prefix_ranges, "stem", "left")
            .groupBy("folder")
            .agg(F.sum("rows"), F.min("low"), F.max("high"))
            .toDF("folder", "rows", "low", "high")
            .dropna(subset="low")
            .withColumns(
                {bound: F.try_validate_utf8(bound) for bound in ("low", "high")}
            )
        )
        active_folders = set(version.folders)
        return [row for row in candidates_df.collect() if row.folder in active_folders]

    def _search(
        self, version: TableVersion, keys_df: DataFrame
    ) -> tuple[dict[str, int], DataFrame]:
        """Return the row count of each candidate folder and the rows matching ``keys_df``."""
        candidates = self._folders_near(version, keys_df)
        if not candidates:
            return {}, self._stored([])
        row_counts = {row.folder: row.rows for row in candidates}
        key = F.col(self.key)
        df = self._located(version, row_counts)
        ranges = [(row.low, row.high) for row in candidates]
        if not any(None in bounds for bounds in ranges):
            predicates = (
                key.between(*bounds)
                for bounds in coalesce_ranges(ranges, _MAX_RANGES_PER_FILTER)
            )
            df = df.filter(reduce(or_, predicates, key.isNull()))
        return row_counts, null_safe_semi_join(df, keys_df, [self.key])

    def _list_superseded(
        self, base: TableVersion, keys_df: DataFrame, path: str
    ) -> tuple[dict[str, int], dict[str, int]]:
        """Write the delete list and return total and superseded row counts per searched folder."""
        row_counts, matched_df = self._search(base, keys_df)
        if not row_counts:
            return {}, {}
        matched_df = matched_df.select(self.key, "write", get_folder_name("file"))
        deletes_df = materialize(matched_df.hint("rebalance"), path)
        return row_counts, dict(deletes_df.groupBy("folder").count().collect())

    def _successor(
        self, base: TableVersion, removed_folders: Collection[str], df: DataFrame
    ) -> TableVersion:
        version = super()._successor(base, removed_folders, df)
        for write_id in _get_write_ids(version) - _get_write_ids(base):
            self._entries(write_id).write.parquet(f"{self.path}/directory/{write_id}")
        return _prune_superseded_lists(version)

    def _entries(self, write_id: str) -> DataFrame:
        prefix_counts = (
            self._scan([write_id]).groupBy(self._stem(), "_metadata.file_path").count()
        )
        return prefix_counts.select("stem", get_folder_name("file_path"), "count").toDF(
            *_KEY_INDEX_SCHEMA.names
        )

    def _paths(self, version: TableVersion) -> set[str]:
        delete_list_paths = {
            f"{self.path}/superseded/{name}" for name in version.superseded
        }
        index_paths = {
            f"{self.path}/directory/{write_id}" for write_id in _get_write_ids(version)
        }
        return super()._paths(version) | delete_list_paths | index_paths

    def _directory(self, version: TableVersion) -> DataFrame:
        """Read a version's key index, rebuilding it from the data for any write that lacks one."""
        root = f"{self.path}/directory"
        reader = self.spark.read.schema(_KEY_INDEX_SCHEMA)
        paths = [f"{root}/{write_id}" for write_id in sorted(_get_write_ids(version))]
        with suppress(AnalysisException):
            return reader.parquet(*paths)
        for write_id in _get_write_ids(version) - set(self._files.names_in(root)):
            with self._files.temporary_folder(root) as staging_dir, suppress(
                FileExistsError
            ):
                self._entries(write_id).write.parquet(f"{staging_dir}/{write_id}")
                self._files.publish(f"{staging_dir}/{write_id}", f"{root}/{write_id}")
        return reader.parquet(*paths)

    def _stem(self) -> Column:
        prefix = F.left(self.key, F.length(self.key) - _STEM_TRIM_LENGTH)
        return F.coalesce(prefix, F.lit("")).alias("stem")


def coalesce_ranges(
    ranges: Iterable[tuple[str, str]], max_ranges: int
) -> list[tuple[str, str]]:
    """Merge inclusive ranges into at most ``max_ranges`` sorted, disjoint ranges covering them."""
    merged: list[list[str]] = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    step = max(1, ceil(len(merged) / max_ranges))
    return [
        (merged[i][0], merged[i : i + step][-1][1]) for i in range(0, len(merged), step)
    ]


def _get_write_ids(version: TableVersion) -> set[str]:
    return {folder.partition("/")[0] for folder in version.folders}


def _count_superseded_rows(version: TableVersion) -> Counter[str]:
    """Return the number of superseded rows in each folder."""
    delete_counts: Counter[str] = Counter()
    for counts in version.superseded.values():
        delete_counts.update(counts)
    return delete_counts


def _prune_superseded_lists(version: TableVersion) -> TableVersion:
    active_folders = set(version.folders)
    delete_lists = {
        name: {
            folder: count
            for folder, count in counts.items()
            if folder in active_folders
        }
        for name, counts in version.superseded.items()
    }
    return replace(
        version,
        superseded={name: counts for name, counts in delete_lists.items() if counts},
    )


def _due_to_fold(
    version: TableVersion, row_counts: dict[str, int], rewrite_budget: int
) -> list[str]:
    """Select the most superseded folders to compact, up to ``rewrite_budget`` total live rows."""
    delete_counts = _count_superseded_rows(version)
    to_compact = []
    for folder in sorted(
        row_counts,
        key=lambda folder: (-delete_counts[folder] / row_counts[folder], folder),
    ):
        live_count = row_counts[folder] - delete_counts[folder]
        if (
            delete_counts[folder] >= _COMPACTION_THRESHOLD * row_counts[folder]
            and live_count <= rewrite_budget
        ):
            to_compact.append(folder)
            rewrite_budget -= live_count
    return to_compact
