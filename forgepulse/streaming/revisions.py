"""Streaming jobs over staged events, where a newer row replaces the older row with the same ID.

A ledger table stores the latest row for each event ID, without the JSON columns. Published metrics
are updated incrementally from the ledger's changes, which include both inserted and retracted rows.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse.operators.dedup import last_per_key
from forgepulse.operators.joins import null_safe_semi_join
from forgepulse.plans.aggregates import DailyAggregates, HealthCounters
from forgepulse.schema import STAGED_EVENT_SCHEMA, STAGING_ORDER
from forgepulse.scratch import materialize
from forgepulse.sources.counters import RowSet
from forgepulse.streaming.job import StreamJob

_FACT_COLUMNS = (
    "event_id",
    "event_type",
    "repo_name",
    "actor_login",
    "created_at",
    "month",
)
LEDGER_SCHEMA = StructType(
    [STAGED_EVENT_SCHEMA[name] for name in (*STAGING_ORDER, *_FACT_COLUMNS)]
)


class _LedgerJob(StreamJob):
    """Upserts events into the ledger. Rows carry their load order, so they can arrive out of order."""

    table: RowSet

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(RowSet(spark, f"{folder}/ledger", LEDGER_SCHEMA), folder)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(LEDGER_SCHEMA.names)

    def settle(self, batch_df: DataFrame) -> DataFrame:
        return super().settle(last_per_key(batch_df, ["event_id"], STAGING_ORDER))

    def apply(self, batch_df: DataFrame, marks: Mapping[str, int]) -> None:
        existing_df = materialize(
            self.table.lookup(
                lambda df: null_safe_semi_join(df, batch_df, ["event_id"])
            )
        )
        latest_df = last_per_key(
            existing_df.unionByName(batch_df), ["event_id"], STAGING_ORDER
        )
        self.table.exchange(existing_df, latest_df, marks)


class LiveDailyAggregates(_LedgerJob):
    """Event, repository and actor counts per date and event type, exact after every micro-batch."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.aggregates = DailyAggregates(self.table, f"{folder}/daily_aggregates")

    def refresh(self) -> None:
        self.aggregates.refresh()

    def result(self) -> DataFrame:
        return self.aggregates.read()


class LiveRepositoryHealth(_LedgerJob):
    """Health counters for each sufficiently active repository, exact after every micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, as_of: date) -> None:
        super().__init__(spark, folder)
        self.counters = HealthCounters(self.table, f"{folder}/health", as_of)

    def seed(self, events_df: DataFrame) -> None:
        """Bootstrap the ledger from stored events and refresh the counters.

        Staged rows always take precedence over seeded rows. The initial load is skipped on restart.
        """
        if self.table.version().number == 0:
            null_order_cols = {
                name: F.lit(None).cast(LEDGER_SCHEMA[name].dataType)
                for name in STAGING_ORDER
            }
            self.table.append(events_df.withColumns(null_order_cols))
        self.refresh()

    def refresh(self) -> None:
        self.counters.refresh()

    def result(self) -> DataFrame:
        return self.counters.read()
