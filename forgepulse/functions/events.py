"""Predicates and derived columns for the event table."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgepulse.functions.times import timestamp_literal

# Event type names used by the hosting site, which reports a star as a WatchEvent.
PUSH = "PushEvent"
ISSUE = "IssuesEvent"
PULL_REQUEST = "PullRequestEvent"
STAR = "WatchEvent"
FORK = "ForkEvent"
RELEASE = "ReleaseEvent"

# Report columns that count a single event type.
TYPE_COUNTERS = {
    "push_events": PUSH,
    "issue_events": ISSUE,
    "pr_events": PULL_REQUEST,
    "star_events": STAR,
}

# Lookback windows for recent activity and trends, and the minimum event count for scoring.
RECENT_DAYS = 30
TREND_DAYS = 90
MIN_EVENTS = 10


def is_type(event_type: str) -> Column:
    return F.col("event_type").eqNullSafe(event_type)


def is_non_empty(column: str) -> Column:
    """Return true where the column is neither null nor empty."""
    return F.col(column).isNotNull() & (F.col(column) != "")


def is_declared_bot() -> Column:
    return F.col("actor_login").endswith("[bot]")


def is_contribution() -> Column:
    """Return true for events with a non-empty repository and actor, excluding declared bots."""
    return is_non_empty("repo_name") & is_non_empty("actor_login") & ~is_declared_bot()


def event_date() -> Column:
    return F.col("created_at").cast("date")


def is_recent(as_of: date, days: int = RECENT_DAYS) -> Column:
    """Return true for events since midnight ``days`` days before ``as_of``, with no upper bound."""
    return F.col("created_at") >= timestamp_literal(as_of - timedelta(days=days))


def created_between(start: date | None, end: date | None = None) -> Column:
    """Build a filter for ``created_at`` in ``[start, end)`` that also prunes month partitions."""
    created_at = F.col("created_at")
    month = F.col("month")
    in_range = F.lit(True)
    if start:
        in_range &= (created_at >= timestamp_literal(start)) & (
            month >= f"{start:%Y-%m}"
        )
    if end:
        in_range &= (created_at < timestamp_literal(end)) & (month <= f"{end:%Y-%m}")
    return in_range


def extract_owner(repo_name: Column) -> Column:
    """Return the text before the first slash, or ``''`` if there is no slash."""
    return F.when(
        repo_name.contains("/"), F.substring_index(repo_name, "/", 1)
    ).otherwise("")
