"""The persistent event table, which loads merge into and reports read."""

from collections.abc import Collection, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from forgepulse.operators.dedup import last_per_key
from forgepulse.schema import EVENT_SCHEMA, TIMESTAMP
from forgepulse.scratch import materialize, scratch_scope
from forgepulse.sources.keyed_table import KeyedTable
from forgepulse.sources.tables import TableVersion

# Stored with each archive event so that it can take precedence over a late-arriving hour.
ARCHIVE_HOUR = "archive_hour"


class EventTable(KeyedTable):
    """One row per ``event_id``, partitioned by month and week and sorted by time within files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        storage_schema = StructType(
            [*EVENT_SCHEMA, StructField(ARCHIVE_HOUR, TIMESTAMP)]
        )
        super().__init__(
            spark, path, storage_schema, "event_id", partition_by=["month", "week"]
        )

    def read(self, version: TableVersion | None = None) -> DataFrame:
        return super().read(version).drop(ARCHIVE_HOUR)

    def prepare_upsert(
        self, source_df: DataFrame, order_by: Sequence[str]
    ) -> TableVersion | None:
        """Write an uncommitted version that upserts the last ``source_df`` row for each event id.

        If the input is empty, write nothing and return None.
        """
        required_columns = dict.fromkeys([*order_by, *EVENT_SCHEMA.names])
        latest_df = last_per_key(
            source_df.select(*required_columns), ["event_id"], order_by
        )
        with scratch_scope(self.spark):
            return self.prepare_merge(
                latest_df, materialize(source_df.select("event_id").distinct())
            )

    def upsert(
        self,
        source_df: DataFrame,
        order_by: Sequence[str],
        metadata: Mapping[str, Any] | None = None,
    ) -> TableVersion:
        """Insert new events and fully replace existing ones. An empty batch writes nothing."""
        version = self.prepare_upsert(source_df, order_by)
        return self.commit(version, metadata) if version else self.version()

    def revisions(self, since: TableVersion, until: TableVersion) -> DataFrame:
        """Return the events updated between two versions, for consumers that copied the old rows.

        ``changed_columns`` lists the columns that differ, ignoring ``processed_at``. Only the newly
        loaded rows and the folders containing the rows they replaced are read.
        """
        changes = self.changes(since, until)
        old_df = changes.filter("sign < 0").alias("old")
        new_df = changes.filter("sign > 0").alias("new")
        changed_columns = (
            F.when(~F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")), name)
            for name in EVENT_SCHEMA.names
            if name not in ("event_id", "processed_at")
        )
        revisions_df = old_df.join(new_df, "event_id").select(
            "event_id",
            F.concat_ws(",", *changed_columns).alias("changed_columns"),
            F.col("old.created_at").alias("old_created_at"),
            F.col("new.created_at").alias("new_created_at"),
        )
        return revisions_df.filter(F.col("changed_columns") != "")

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Partition by week so that updating recent events does not rewrite older folders."""
        partitioned_df = super()._arrange(
            df.withColumn("week", F.weekofyear("created_at"))
        )
        return partitioned_df.sortWithinPartitions("month", "week", "created_at")

    def _successor(
        self, base: TableVersion, removed_folders: Collection[str], df: DataFrame
    ) -> TableVersion:
        if ARCHIVE_HOUR not in df.columns:
            df = df.withColumn(ARCHIVE_HOUR, F.lit(None).cast(TIMESTAMP))
        return super()._successor(base, removed_folders, df)
