"""Streaming jobs that treat staged events as append-only: revisions don't retract earlier rows.

The state store tracks previously seen events, so a batch's cost scales with its new data.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.functions.events import STAR, is_non_empty, is_type
from forgepulse.functions.measures import ranking_order
from forgepulse.functions.times import HOUR, floor_time
from forgepulse.operators.joins import null_safe_semi_join
from forgepulse.operators.packages import match_packages
from forgepulse.operators.ranking import top_per_group
from forgepulse.operators.sequences import merge_sessions, build_session_fragments
from forgepulse.schema import (
    INT,
    LONG,
    STAGED_EVENT_SCHEMA,
    STAGING_ORDER,
    TEXT,
    TIMESTAMP,
    struct_of,
)
from forgepulse.scratch import materialize
from forgepulse.sources.counters import CounterTable, RowSet
from forgepulse.sources.tables import ParquetTable
from forgepulse.streaming.job import StreamJob, deduplicate_stream


class Deduplicator(StreamJob):
    """Deduplicates events by ID and payload. A known ID with a new payload is emitted as a new version."""

    COLUMNS = (
        "staging_id",
        "load_no",
        "event_id",
        "event_type",
        "repo_name",
        "created_at",
    )

    def __init__(
        self, spark: SparkSession, folder: str, columns: Sequence[str] = COLUMNS
    ) -> None:
        schema = struct_of(
            **{name: STAGED_EVENT_SCHEMA[name].dataType for name in columns}
        )
        super().__init__(ParquetTable(spark, f"{folder}/passed", schema), folder)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        columns = dict.fromkeys([*self.table.schema.names, "event_id", *STAGING_ORDER])
        hashed_df = stream_df.select(
            *columns, F.unhex(F.sha2("raw_event", 256)).alias("digest")
        )
        return deduplicate_stream(hashed_df, ["event_id", "digest"], STAGING_ORDER)

    def apply(self, batch_df: DataFrame, marks: Mapping[str, int]) -> None:
        self.table.append(batch_df, marks)


class PackageActivity(StreamJob):
    """Counts deliveries, distinct events and distinct stars per package and event-time hour."""

    table: CounterTable

    def __init__(
        self, spark: SparkSession, folder: str, packages: Sequence[str]
    ) -> None:
        key_schema = struct_of(package_name=TEXT, hour_start=TIMESTAMP)
        counters = ["deliveries", "events", "star_events"]
        super().__init__(
            CounterTable(spark, f"{folder}/counts", key_schema, counters), folder
        )
        self.packages = packages

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Emit one row per increment, tagged with its ``counter``. Counting deliveries is stateless."""
        hour = floor_time(F.col("created_at"), HOUR)
        matched_df = match_packages(stream_df, self.packages).withColumn(
            "hour_start", hour
        )
        deliveries_df = matched_df.select(
            *self.table.keys, F.lit("deliveries").alias("counter")
        )
        counters = F.array_compact(
            F.array(F.lit("events"), F.when(is_type(STAR), "star_events"))
        )
        events_df = matched_df.withColumn("counter", F.explode(counters))
        new_events_df = deduplicate_stream(
            events_df, [*deliveries_df.columns, "event_id"]
        )
        return deliveries_df.unionByName(new_events_df.drop("event_id"))

    def apply(self, batch_df: DataFrame, marks: Mapping[str, int]) -> None:
        increments = {
            name: (F.col("counter") == name).cast("long")
            for name in self.table.counters
        }
        self.table.add(batch_df.withColumns(increments), marks)


class TrendingRepositories(StreamJob):
    """Ranks the top repositories by distinct event count in each sliding event-time window."""

    table: CounterTable

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        top_n: int = 15,
        length: timedelta = 24 * HOUR,
        slide: timedelta = 6 * HOUR,
    ) -> None:
        if length % slide or timedelta(days=1) % slide:
            raise ValueError("the slide must divide both the window's length and a day")
        key_schema = struct_of(window_start=TIMESTAMP, repo_name=TEXT)
        ranking_schema = struct_of(
            window_start=TIMESTAMP, repo_name=TEXT, repo_rank=INT, events=LONG
        )
        super().__init__(
            CounterTable(spark, f"{folder}/counts", key_schema, ["events"]), folder
        )
        self.ranking = ParquetTable(spark, f"{folder}/ranking", ranking_schema)
        self.top_n = top_n
        self.length = length
        self.slide = slide

    def transform(self, stream_df: DataFrame) -> DataFrame:
        latest_start = floor_time(F.col("created_at"), self.slide)
        window_starts = [
            latest_start - F.lit(i * self.slide)
            for i in range(self.length // self.slide)
        ]
        windowed_df = stream_df.filter(is_non_empty("repo_name")).select(
            F.explode(F.array(*window_starts)).alias("window_start"),
            "repo_name",
            "event_id",
        )
        return deduplicate_stream(windowed_df, [*self.table.keys, "event_id"])

    def apply(self, batch_df: DataFrame, marks: Mapping[str, int]) -> None:
        self.table.add(batch_df.withColumn("events", F.lit(1)), marks)

    def refresh(self) -> None:
        """Rerank just the previous top N and the changed rows, which suffices as counts only increase."""
        pending = self.ranking.changes_to_follow(self.table)
        if pending is None:
            return
        changes_df, marks = pending
        updated_df = changes_df.filter(F.col("sign") > 0).drop("sign")

        def rerank(ranking_df: DataFrame) -> DataFrame:
            candidates_df = (
                ranking_df.drop("repo_rank")
                .unionByName(updated_df)
                .groupBy(*self.table.keys)
                .agg(F.max("events").alias("events"))
            )
            order_by = ranking_order("events", "repo_name")
            return top_per_group(
                candidates_df, ["window_start"], order_by, self.top_n, "repo_rank"
            )

        self.ranking.commit(self.ranking.prepare(rerank, affected=lambda df: df), marks)

    def result(self) -> DataFrame:
        return self.ranking.read()


class ContributorSessions(StreamJob):
    """Sessionizes events per account. A late event may merge two existing sessions."""

    table: RowSet

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_pause: timedelta = timedelta(minutes=30),
    ) -> None:
        schema = struct_of(
            actor_login=TEXT,
            session_start=TIMESTAMP,
            session_end=TIMESTAMP,
            events=LONG,
        )
        super().__init__(RowSet(spark, f"{folder}/sessions", schema), folder)
        self.max_pause = max_pause

    def transform(self, stream_df: DataFrame) -> DataFrame:
        actor_events_df = stream_df.filter(is_non_empty("actor_login"))
        return deduplicate_stream(
            actor_events_df, ["event_id", "actor_login", "created_at"]
        )

    def apply(self, batch_df: DataFrame, marks: Mapping[str, int]) -> None:
        fragments_df = materialize(
            build_session_fragments(batch_df, "actor_login", self.max_pause)
        )
        active_days_df = fragments_df.withColumn(
            "day", F.col("session_start").cast("date")
        )

        def find_merge_candidates(stored_df: DataFrame) -> DataFrame:
            session_days_df = stored_df.withColumn("day", self._days_in_reach())
            return null_safe_semi_join(
                session_days_df, active_days_df, ["actor_login", "day"]
            )

        candidates_df = materialize(self.table.lookup(find_merge_candidates))
        merged_df = merge_sessions(
            candidates_df.unionByName(fragments_df), "actor_login", self.max_pause
        )
        self.table.exchange(candidates_df, merged_df, marks)

    def _days_in_reach(self) -> Column:
        """Explode a stored session into one row per day on which a new event could extend it."""
        start_date = (F.col("session_start") - F.lit(self.max_pause)).cast("date")
        end_date = (F.col("session_end") + F.lit(self.max_pause)).cast("date")
        return F.explode(F.sequence(start_date, end_date))
