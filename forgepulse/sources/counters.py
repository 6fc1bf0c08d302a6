"""Counter tables stored as append-only signed deltas, so each batch writes only its own changes.

Reads aggregate the deltas. To keep reads fast, the most recent folders are compacted into one once
their combined size reaches that of the preceding folder. Each row is therefore rewritten a
logarithmic number of times, and a small batch never triggers a rewrite of a large, old folder.
"""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse.operators.joins import null_safe_semi_join
from forgepulse.schema import LONG, struct_of
from forgepulse.scratch import materialize
from forgepulse.sources.tables import ParquetTable, Transform, TableVersion

_MIN_FOLDERS_TO_COMPACT = 4


class CounterTable(ParquetTable):
    """Running totals for each combination of ``keys``. Rows whose totals are all 0 are omitted."""

    def __init__(
        self, spark: SparkSession, path: str, keys: StructType, counters: Sequence[str]
    ) -> None:
        counter_schema = struct_of(**dict.fromkeys(counters, LONG))
        super().__init__(spark, path, StructType([*keys, *counter_schema]))
        self.keys = keys.names
        self.counters = counters

    def read(self, version: TableVersion | None = None) -> DataFrame:
        return self.lookup(lambda df: df, version)

    def lookup(
        self, key_filter: Transform, version: TableVersion | None = None
    ) -> DataFrame:
        """Return totals for the keys selected by ``key_filter``, aggregating only their deltas."""
        return self._net(key_filter(super().read(version)))

    def add(
        self, deltas: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> TableVersion:
        """Add ``deltas`` to the totals and commit a new version."""
        base = self.version()
        to_compact = self._due_to_fold(base.folders)
        net_df = self._net(
            self._stored(to_compact).unionByName(deltas.select(self.schema.names))
        )
        return self.commit(self._successor(base, to_compact, net_df), metadata)

    def changes(self, since: TableVersion, until: TableVersion) -> DataFrame:
        """Return the new (``sign`` 1) and old (``sign`` -1) values of the totals that changed."""
        deltas = self._deltas(since, until)
        if not since.folders:
            return deltas.withColumn("sign", F.lit(1))
        deltas = materialize(deltas)
        old_df = materialize(
            self.lookup(lambda df: null_safe_semi_join(df, deltas, self.keys), since)
        )
        new_df = self._net(old_df.unionByName(deltas))
        return new_df.withColumn("sign", F.lit(1)).unionByName(
            old_df.withColumn("sign", F.lit(-1))
        )

    def _deltas(self, since: TableVersion, until: TableVersion) -> DataFrame:
        signed_counters = {name: F.col(name) * F.col("sign") for name in self.counters}
        return self._net(super().changes(since, until).withColumns(signed_counters))

    def _net(self, df: DataFrame) -> DataFrame:
        totals = df.groupBy(self.keys).agg(
            *(F.sum(name).alias(name) for name in self.counters)
        )
        return totals.filter(sum(F.abs(name) for name in self.counters) > 0)

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Skip repartitioning, since the aggregation has already distributed the rows evenly."""
        return df

    def _due_to_fold(self, folders: Sequence[str]) -> Sequence[str]:
        sizes = [self._files.size(self._data_path(folder)) for folder in folders]
        for start in range(len(folders) - _MIN_FOLDERS_TO_COMPACT + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                return folders[start:]
        return ()


class RowSet(CounterTable):
    """A set of distinct rows supporting inserts and deletes. A delete is stored as a -1 delta."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        super().__init__(spark, path, schema, ["presence"])

    def lookup(
        self, key_filter: Transform, version: TableVersion | None = None
    ) -> DataFrame:
        return super().lookup(key_filter, version).drop("presence")

    def append(
        self, df: DataFrame, metadata: Mapping[str, Any] | None = None
    ) -> TableVersion:
        return self.add(self._counted(df, 1), metadata)

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, metadata: Mapping[str, Any]
    ) -> TableVersion:
        """Replace the stored rows ``old_df`` with ``new_df``. Rows in both are not written."""
        return self.add(
            self._counted(old_df, -1).unionByName(self._counted(new_df, 1)), metadata
        )

    def changes(self, since: TableVersion, until: TableVersion) -> DataFrame:
        """Return the inserted (``sign`` 1) and deleted (``sign`` -1) rows."""
        return self._deltas(since, until).withColumnRenamed("presence", "sign")

    def _counted(self, df: DataFrame, delta: int) -> DataFrame:
        return df.select(*self.keys, F.lit(delta).alias("presence"))
