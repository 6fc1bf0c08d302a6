"""Single-row summaries of the event table and post-load data quality checks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.measures import (
    ranking_order,
    distinct_counts,
    percentage,
    time_range_aggs,
)
from forgepulse.functions.times import day_number, whole_days_between
from forgepulse.reports.rankings import count_by, top_repositories

# Columns whose completeness is tracked.
TRACKED_COLUMNS = ("event_type", "repo_name", "repo_owner", "actor_login", "org_login")

_REPO_LABEL_LENGTH = 15


def basic_statistics(events: DataFrame) -> DataFrame:
    """Return the row count, time range and distinct counts.

    A missing organization counts as one distinct value.
    """
    distinct_cols = {
        "repositories": "repo_name",
        "actors": "actor_login",
        "event_types": "event_type",
        "organizations": "org_login",
    }
    totals = events.agg(
        F.count("*").alias("total_events"),
        *time_range_aggs(),
        *distinct_counts(**distinct_cols),
    )
    return totals.select(
        "total_events", "first_event", "last_event", _date_range_days(), *distinct_cols
    )


def _date_range_days() -> Column:
    return whole_days_between(F.col("first_event"), F.col("last_event")).alias(
        "date_range_days"
    )


def _profile_aggregates() -> list[Column]:
    distinct_aggs = distinct_counts(
        unique_repos="repo_name", unique_actors="actor_login"
    )
    return [F.count("*").alias("total_events"), *time_range_aggs(), *distinct_aggs]


def quality_profile(events: DataFrame) -> DataFrame:
    """Compute the post-load profile: row count, time range and distinct key counts."""
    return events.agg(
        *_profile_aggregates(), *distinct_counts(unique_event_types="event_type")
    )


def quality_type_counts(events: DataFrame) -> DataFrame:
    """Count events by type to expose rare and misspelled types."""
    return count_by(events, "event_type", "count").orderBy(
        ranking_order("count", "event_type")
    )


def quality_by_type(events: DataFrame) -> DataFrame:
    """Compute the post-load profile per event type, plus a grand total flagged by ``is_total``."""
    is_total = (F.grouping("event_type") == 1).alias("is_total")
    profiles = events.rollup("event_type").agg(is_total, *_profile_aggregates())
    return profiles.select("is_total", *profiles.drop("is_total").columns)


def storage_profile(events: DataFrame) -> DataFrame:
    """Compute monthly control totals to detect lost or altered data in a copy of the table."""
    return events.groupBy("month").agg(
        F.count("*").alias("events"),
        *time_range_aggs(),
        F.count_if(F.col("actor_login").isNull()).alias("null_actors"),
        F.count_if(F.col("actor_login") == "").alias("blank_actors"),
        F.sum(F.length("payload")).alias("payload_chars"),
        F.sum(F.length("raw_event")).alias("raw_event_chars"),
    )


def column_completeness(events: DataFrame) -> DataFrame:
    """Count null and blank values per column and load date to detect source degradation."""
    value, row_count = F.col("value"), F.col("count")

    def count_rows_if(condition: Column) -> Column:
        return F.sum(F.when(condition, row_count).otherwise(0))

    return (
        events.withColumn("load_date", F.col("processed_at").cast("date"))
        .unpivot("load_date", list(TRACKED_COLUMNS), "column_name", "value")
        .groupBy("load_date", "column_name", "value")
        .count()
        .groupBy("load_date", "column_name")
        .agg(
            F.sum(row_count).alias("total_rows"),
            count_rows_if(value.isNull()).alias("null_rows"),
            count_rows_if(value == "").alias("blank_rows"),
            F.count_if(value != "").alias("distinct_values"),
            percentage(count_rows_if(value != ""), F.sum(row_count)).alias(
                "filled_percentage"
            ),
        )
    )


def _compute_summary_metrics(
    events: DataFrame, leaders: DataFrame | None = None
) -> DataFrame:
    """Return one row with totals and structs for the top ``type``, ``hour``, ``day`` and ``repo``.

    Everything except the top repository comes from a single scan, pre-aggregated into a small
    table by event type, hour and weekday.
    """
    dimensions = ("event_type", "hour_of_day", "day_of_week")
    counts = events.groupBy(*dimensions).agg(
        F.count("*").alias("events"), *time_range_aggs()
    )
    subtotals = counts.groupingSets([[name] for name in dimensions], *dimensions).agg(
        F.sum("events").alias("events"),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        *((F.grouping(name) == 0).alias(f"by_{name}") for name in dimensions),
    )

    def get_top_value(dimension: str, tie_breaker: Column) -> Column:
        sort_key = F.struct(-F.col("events"), tie_breaker.isNull(), tie_breaker)
        value_with_count = F.struct(F.col(dimension).alias("name"), "events")
        return F.min_by(value_with_count, F.when(F.col(f"by_{dimension}"), sort_key))

    totals = subtotals.agg(
        F.zeroifnull(F.sum(F.when(F.col("by_event_type"), F.col("events")))).alias(
            "total_events"
        ),
        F.min("first_event").alias("first_event"),
        F.max("last_event").alias("last_event"),
        get_top_value("event_type", F.col("event_type")).alias("type"),
        get_top_value("hour_of_day", F.col("hour_of_day")).alias("hour"),
        get_top_value("day_of_week", day_number(F.col("day_of_week"))).alias("day"),
    )
    if leaders is None:
        top_repo = top_repositories(events, top_n=1)
    else:
        top_repo = leaders.orderBy(*ranking_order("total_events", "repo_name")).limit(1)
    repo_summary = top_repo.select(
        F.struct("repo_name", "total_events", "unique_contributors")
    )
    return totals.withColumn("repo", repo_summary.scalar())


def _percentage_of_total(struct_col: str) -> Column:
    return percentage(F.col(f"{struct_col}.events"), F.col("total_events"))


def insights(events: DataFrame, leaders: DataFrame | None = None) -> DataFrame:
    """Return overall totals and the top event type, hour, repository and weekday.

    Pass the events' precomputed ``top_repositories`` as ``leaders`` to avoid an extra scan.
    """
    return _compute_summary_metrics(events, leaders).select(
        "total_events",
        _date_range_days(),
        F.col("type.name").alias("top_event_type"),
        F.col("type.events").alias("top_event_count"),
        _percentage_of_total("type").alias("top_event_percentage"),
        F.col("hour.name").alias("busiest_hour"),
        F.col("hour.events").alias("busiest_hour_events"),
        F.col("repo.repo_name").alias("top_repo"),
        F.col("repo.total_events").alias("top_repo_events"),
        F.col("repo.unique_contributors").alias("top_repo_contributors"),
        F.col("day.name").alias("busiest_day"),
        _percentage_of_total("day").alias("busiest_day_percentage"),
    )


def dashboard_summary(events: DataFrame) -> DataFrame:
    """Return the summary metrics formatted for dashboard tiles."""
    short_name = F.substring_index("repo.repo_name", "/", -1)
    peak_hour = F.lpad(F.col("hour.name").cast("string"), 2, "0")
    return _compute_summary_metrics(events).select(
        F.format_number("total_events", 0).alias("total_events_label"),
        F.col("first_event").cast("date").cast("string").alias("start_date"),
        F.col("last_event").cast("date").cast("string").alias("end_date"),
        F.col("type.name").alias("top_event_type"),
        _percentage_of_total("type").alias("top_event_percentage"),
        F.substring(short_name, 1, _REPO_LABEL_LENGTH).alias("top_repo_label"),
        F.col("repo.total_events").alias("top_repo_events"),
        F.concat(peak_hour, F.lit(":00 UTC")).alias("peak_hour_label"),
        F.col("hour.events").alias("peak_hour_events"),
    )
