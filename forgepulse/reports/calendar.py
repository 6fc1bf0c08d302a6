"""Activity by hour, weekday, day and month. Periods without events are omitted."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.events import event_date
from forgepulse.functions.measures import ranking_order, distinct_counts, percentage
from forgepulse.functions.times import day_number
from forgepulse.operators.ranking import sum_subquery

EVENTS_VIEW = "activity_events"
DAILY_VIEW = "daily_aggregates"


def _activity_aggregates() -> list[Column]:
    distinct_aggs = distinct_counts(
        unique_repos="repo_name", unique_actors="actor_login"
    )
    return [F.count("*").alias("event_count"), *distinct_aggs]


def hourly_pattern(events: DataFrame) -> DataFrame:
    """Count events and distinct event types per UTC hour of the day."""
    return (
        events.groupBy("hour_of_day")
        .agg(
            F.count("*").alias("event_count"),
            *distinct_counts(unique_event_types="event_type")
        )
        .orderBy("hour_of_day")
    )


def weekday_pattern(events: DataFrame) -> DataFrame:
    """Return the event count and percentage of total per weekday, starting with Monday."""
    weekday_counts = events.groupBy("day_of_week").agg(
        F.count("*").alias("event_count")
    )
    return weekday_counts.select(
        "day_of_week",
        day_number(F.col("day_of_week")).alias("day_number"),
        "event_count",
        percentage(
            F.col("event_count"), sum_subquery(weekday_counts, "event_count")
        ).alias("percentage"),
    ).orderBy("day_number")


def monthly_pattern(events: DataFrame) -> DataFrame:
    """Count events, distinct repositories and distinct actors per month."""
    return events.groupBy("month").agg(*_activity_aggregates()).orderBy("month")


def compute_daily_metrics(events: DataFrame) -> DataFrame:
    """Count events, distinct repositories and distinct actors per date and event type, unsorted."""
    return events.groupBy(event_date().alias("date"), "event_type").agg(
        *_activity_aggregates()
    )


def daily_aggregates(events: DataFrame) -> DataFrame:
    """Return daily metrics sorted for display by date, then event count, both descending."""
    sort_cols = [F.desc("date"), *ranking_order("event_count", "event_type")]
    return compute_daily_metrics(events).orderBy(sort_cols)


def register_views(events: DataFrame) -> None:
    """Register the events and their daily aggregates as session-scoped temporary views."""
    events.createOrReplaceTempView(EVENTS_VIEW)
    daily_aggregates(events).createOrReplaceTempView(DAILY_VIEW)


def owner_activity_rollup(events: DataFrame) -> DataFrame:
    """Aggregate activity per owner and month, with owner subtotals and a grand total.

    ``rollup`` with two distinct counts would expand every event into nine rows. Instead, each
    level is aggregated from the distinct names of the previous, finer-grained level.
    """
    levels = {
        "owner_month": ["repo_owner", "month"],
        "owner": ["repo_owner"],
        "total": [],
    }
    exploded_names = F.posexplode(F.array("repo_name", "actor_login")).alias(
        "role", "name"
    )
    is_repo = F.col("role") == 0
    has_name = F.col("name").isNotNull()
    name_counts = events.select(
        "repo_owner", "month", F.lit(1).alias("events"), exploded_names
    )
    summaries = []
    for level, keys in levels.items():
        name_counts = name_counts.groupBy(*keys, "role", "name").agg(
            F.sum("events").alias("events")
        )
        summary = name_counts.groupBy(keys).agg(
            F.zeroifnull(F.sum(F.when(is_repo, F.col("events")))).alias("event_count"),
            F.count_if(is_repo & has_name).alias("unique_repos"),
            F.count_if(~is_repo & has_name).alias("unique_actors"),
        )
        summaries.append(summary.select(F.lit(level).alias("level"), "*"))
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
