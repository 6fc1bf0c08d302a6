"""Rankings of event types, repositories and contributors."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.events import MIN_EVENTS, RECENT_DAYS, is_non_empty, is_recent
from forgepulse.functions.measures import (
    ranking_order,
    distinct_counts,
    percentage,
    time_range_aggs,
    type_counters,
)
from forgepulse.operators.ranking import top_per_group, sum_subquery
from forgepulse.reports.trends import latest_trend

# Maximum number of keys considered small enough to broadcast.
_MAX_BROADCAST_KEYS = 50_000


def count_by(events: DataFrame, key: str, count_col: str = "total_events") -> DataFrame:
    return events.groupBy(key).agg(F.count("*").alias(count_col))


def _filter_to_top_keys(events: DataFrame, key: str, top_n: int) -> DataFrame:
    """Filter events to the ``top_n`` most frequent keys.

    Counting a single column first is cheap and avoids distinct counts for all other keys.
    """
    top_keys = (
        count_by(events, key).orderBy(ranking_order("total_events", key)).limit(top_n)
    )
    return events.join(
        F.broadcast(top_keys) if top_n <= _MAX_BROADCAST_KEYS else top_keys, key, "semi"
    )


def event_types(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most frequent event types with their share of all events."""
    counts = count_by(events, "event_type", "count")
    return (
        counts.orderBy(ranking_order("count", "event_type"))
        .limit(top_n)
        .withColumn(
            "percentage", percentage(F.col("count"), sum_subquery(counts, "count"))
        )
    )


def event_type_shares(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each top event type's share of the ``top_n`` total, for use in a pie chart."""
    top_types = event_types(events, top_n).drop("percentage")
    share = percentage(F.col("count"), sum_subquery(top_types, "count"), places=1)
    return top_types.withColumn("share_of_shown", share)


def top_repositories(events: DataFrame, top_n: int = 15) -> DataFrame:
    """Return the top named repositories with contributor count, time range and share of events."""
    valid_events = events.filter(is_non_empty("repo_name"))
    grand_total = sum_subquery(count_by(valid_events, "repo_name"), "total_events")
    return (
        _filter_to_top_keys(valid_events, "repo_name", top_n)
        .groupBy("repo_name")
        .agg(
            F.count("*").alias("total_events"),
            *distinct_counts(
                event_types_count="event_type", unique_contributors="actor_login"
            ),
            *time_range_aggs(),
        )
        .orderBy(ranking_order("total_events", "repo_name"))
        .limit(top_n)
        .withColumn("percentage", percentage(F.col("total_events"), grand_total))
    )


def top_contributors(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top named accounts, including bots, with event type and repository counts."""
    return (
        _filter_to_top_keys(
            events.filter(is_non_empty("actor_login")), "actor_login", top_n
        )
        .groupBy("actor_login")
        .agg(
            F.count("*").alias("total_events"),
            *distinct_counts(
                event_types_count="event_type", repos_contributed_to="repo_name"
            ),
            *time_range_aggs("first_activity", "last_activity"),
        )
        .orderBy(ranking_order("total_events", "actor_login"))
        .limit(top_n)
    )


def top_contributors_per_repository(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the most active accounts per repository, with their share of its events."""
    valid_events = events.filter(
        is_non_empty("repo_name") & is_non_empty("actor_login")
    )
    activity = valid_events.groupBy("repo_name", "actor_login").agg(
        F.count("*").alias("total_events"),
        *time_range_aggs("first_activity", "last_activity"),
    )
    order = ranking_order("total_events", "actor_login")
    ranked = top_per_group(activity, ["repo_name"], order, top_n, "contributor_rank")
    repo_totals = count_by(valid_events, "repo_name", "repo_events")
    return ranked.join(repo_totals, "repo_name").select(
        "repo_name",
        "actor_login",
        "contributor_rank",
        "total_events",
        "first_activity",
        "last_activity",
        percentage(F.col("total_events"), F.col("repo_events")).alias("percentage"),
    )


def repository_health(
    events: DataFrame,
    as_of: date,
    top_n: int = 50,
    min_events: int = MIN_EVENTS,
    recent_days: int = RECENT_DAYS,
) -> DataFrame:
    """Return contributor counts, event mix and recent activity for the top repositories."""
    total = F.col("total_events")
    repo_metrics = (
        _filter_to_top_keys(
            events.filter(F.col("repo_name").isNotNull()), "repo_name", top_n
        )
        .withColumn("is_recent", is_recent(as_of, recent_days))
        .groupBy("repo_name")
        .agg(
            F.count("*").alias("total_events"),
            *distinct_counts(
                unique_contributors="actor_login", activity_diversity="event_type"
            ),
            *type_counters(),
            F.count_if("is_recent").alias("recent_activity"),
        )
    )
    collaboration_count = F.col("issue_events") + F.col("pr_events")
    return (
        repo_metrics.filter(total >= min_events)
        .orderBy(ranking_order("total_events", "repo_name"))
        .limit(top_n)
        .select(
            *repo_metrics.drop("recent_activity").columns,
            percentage(F.col("push_events"), total).alias("push_percentage"),
            percentage(collaboration_count, total).alias("collaboration_percentage"),
            "recent_activity",
        )
    )


def repository_scorecard(
    events: DataFrame, as_of: date, min_events: int = MIN_EVENTS
) -> DataFrame:
    """Return rank, contributor count and latest trend for repositories meeting ``min_events``."""
    has_min_events = F.col("total_events") >= min_events
    repo_metrics = (
        events.groupBy("repo_name")
        .agg(
            F.count("*").alias("total_events"),
            *distinct_counts(unique_contributors="actor_login"),
            F.count_if(is_recent(as_of)).alias("recent_activity"),
        )
        .filter(has_min_events)
    )
    # N events yield fewer than sqrt(2N) distinct totals, so the totals are cheap to rank and
    # broadcast. This avoids sorting all repositories in a single-partition window.
    higher_ranked_count = F.sum("count").over(
        Window.orderBy(F.desc("total_events"))
    ) - F.col("count")
    ranks = (
        count_by(events, "repo_name")
        .filter(has_min_events)
        .groupBy("total_events")
        .count()
        .select("total_events", (higher_ranked_count + 1).alias("activity_rank"))
    )
    trend = latest_trend(events, as_of)
    return (
        repo_metrics.join(trend, "repo_name", "left")
        .join(F.broadcast(ranks), "total_events")
        .select(
            "repo_name",
            "total_events",
            "activity_rank",
            "unique_contributors",
            "recent_activity",
            *trend.drop("repo_name").columns,
        )
    )
