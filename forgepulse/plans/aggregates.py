"""Materialized aggregates that are refreshed incrementally from an event table.

Each aggregate tracks the source version it reflects. A refresh processes the changes since that
version and is idempotent.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.events import (
    MIN_EVENTS,
    TYPE_COUNTERS,
    event_date,
    is_recent,
    is_type,
)
from forgepulse.functions.times import month_label
from forgepulse.operators.joins import null_safe_semi_join
from forgepulse.reports.calendar import compute_daily_metrics
from forgepulse.schema import DATE, LONG, TEXT, struct_of
from forgepulse.scratch import materialize, scratch_scope
from forgepulse.sources.counters import CounterTable
from forgepulse.sources.tables import SOURCE_VERSION, ParquetTable

DAILY_GROUP_KEYS = ("date", "event_type")
DAILY_METRICS = ("event_count", "unique_repos", "unique_actors")


class DailyAggregates:
    """Materialized event, repository and actor counts per date and event type."""

    def __init__(self, events: ParquetTable, path: str) -> None:
        self.events = events
        schema = struct_of(
            date=DATE, event_type=TEXT, **dict.fromkeys(DAILY_METRICS, LONG)
        )
        self.table = ParquetTable(events.spark, path, schema)

    def read(self) -> DataFrame:
        return self.table.read()

    def refresh(self) -> None:
        """Recompute the groups that gained or lost events, as distinct counts are not additive."""
        pending = self.table.changes_to_follow(self.events)
        if pending is None:
            return
        changes, metadata = pending
        events = self.events.read(self.events.version(metadata[SOURCE_VERSION]))
        if not self.table.version().folders:
            self.table.append(compute_daily_metrics(events), metadata)
            return
        with scratch_scope(self.events.spark):
            stale = materialize(_find_changed_groups(changes))
            months = stale.select(month_label(F.col("date"))).distinct().collect()
            pruned = events.filter(F.col("month").isin([month for (month,) in months]))
            affected = null_safe_semi_join(
                pruned.withColumn("date", event_date()), stale, DAILY_GROUP_KEYS
            )
            self.table.commit(
                self.table.prepare_replace(stale, compute_daily_metrics(affected)),
                metadata,
            )


def _find_changed_groups(changes: DataFrame) -> DataFrame:
    """Return the keys of the daily groups whose inserts and deletes don't cancel out."""
    return (
        changes.withColumn("date", event_date())
        .groupBy(*DAILY_GROUP_KEYS, "repo_name", "actor_login")
        .agg(F.sum("sign").alias("net"))
        .filter(F.col("net") != 0)
        .select(*DAILY_GROUP_KEYS)
        .distinct()
    )


def diff_aggregates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the daily groups ``inserted``, ``updated`` or ``removed`` between two snapshots."""

    def sum_metrics(state: str) -> Column:
        is_state = F.col("state") == state
        sums = [
            F.sum(F.when(is_state, F.col(n)).otherwise(0)).alias(n)
            for n in DAILY_METRICS
        ]
        return F.struct(*sums).alias(state)

    change_type = (
        F.when(F.col("old.event_count") == 0, "inserted")
        .when(F.col("new.event_count") == 0, "removed")
        .otherwise("updated")
    )
    return (
        before.withColumn("state", F.lit("old"))
        .unionByName(after.withColumn("state", F.lit("new")))
        .groupBy(*DAILY_GROUP_KEYS)
        .agg(sum_metrics("old"), sum_metrics("new"))
        .filter(F.col("old") != F.col("new"))
        .select(
            *DAILY_GROUP_KEYS,
            change_type.alias("change"),
            F.col("old.event_count").alias("old_event_count"),
            "new.*",
        )
    )


class HealthCounters:
    """Materialized health counters for every repository.

    Counters are stored at two grains: per (repository, account) and per repository. An account's
    row exists only while it has events in the repository, so tracking row inserts and deletes
    keeps the contributor count exact without rescanning a busy repository's history.
    """

    def __init__(self, events: ParquetTable, path: str, as_of: date) -> None:
        self.events = events
        self._counted = {
            "total_events": F.lit(True),
            **{name: is_type(event_type) for name, event_type in TYPE_COUNTERS.items()},
            "recent_activity": is_recent(as_of),
        }
        # Recent activity depends on the as-of date, so each date has its own counter tables.
        base_path = f"{path}/as_of_{as_of:%Y%m%d}"
        self._per_account = CounterTable(
            events.spark,
            f"{base_path}/per_account",
            keys=struct_of(repo_name=TEXT, actor_login=TEXT),
            counters=list(self._counted),
        )
        self._per_repo = CounterTable(
            events.spark,
            f"{base_path}/per_repository",
            keys=struct_of(repo_name=TEXT),
            counters=["unique_contributors", *self._counted],
        )

    def read(self, min_events: int = MIN_EVENTS) -> DataFrame:
        total_col, *other_columns = self._counted
        eligible_repos = self._per_repo.read().filter(F.col(total_col) >= min_events)
        return eligible_repos.select(
            "repo_name", total_col, "unique_contributors", *other_columns
        )

    def refresh(self) -> None:
        sign = F.col("sign")
        if pending := self._per_account.changes_to_follow(self.events):
            changes, metadata = pending
            deltas = {
                name: sign * cond.cast("long") for name, cond in self._counted.items()
            }
            self._per_account.add(changes.withColumns(deltas), metadata)
        if pending := self._per_repo.changes_to_follow(self._per_account):
            changes, metadata = pending
            deltas = {name: sign * F.col(name) for name in self._counted}
            deltas["unique_contributors"] = sign * F.col(
                "actor_login"
            ).isNotNull().cast("long")
            self._per_repo.add(changes.withColumns(deltas), metadata)
