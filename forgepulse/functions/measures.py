"""Count, percentage and growth metrics shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgepulse.functions.events import TYPE_COUNTERS, is_type

# Week-over-week growth thresholds, in percent, for classifying trends.
RAPID_GROWTH_ABOVE = 50
STEADY_GROWTH_ABOVE = 20
DECLINING_BELOW = -20


def percentage(part: Column, total: Column, places: int = 2) -> Column:
    """Return ``100 * part / total``, rounded half away from zero, or null if ``total`` is 0."""
    return F.round(F.try_divide(part * 100.0, total), places)


def growth_percentage(current: Column, previous: Column) -> Column:
    """Return the percentage change from the previous period, or 0 if it is undefined."""
    return F.coalesce(percentage(current - previous, previous), F.lit(0.0))


def trend_category(growth: Column) -> Column:
    return (
        F.when(growth > RAPID_GROWTH_ABOVE, "Rapid Growth")
        .when(growth > STEADY_GROWTH_ABOVE, "Steady Growth")
        .when(growth < DECLINING_BELOW, "Declining")
        .otherwise("Stable")
    )


def type_counters() -> list[Column]:
    """Return aggregates that count pushes, issues, pull requests and stars."""
    return [
        F.count_if(is_type(event_type)).alias(name)
        for name, event_type in TYPE_COUNTERS.items()
    ]


def time_range_aggs(
    min_alias: str = "first_event", max_alias: str = "last_event"
) -> list[Column]:
    """Return aggregates for the earliest and latest event time."""
    return [F.min("created_at").alias(min_alias), F.max("created_at").alias(max_alias)]


def distinct_counts(**columns: str) -> list[Column]:
    """Return an exact distinct count per ``alias=column``. Nulls are ignored, but ``''`` counts."""
    return [F.count_distinct(column).alias(name) for name, column in columns.items()]


def ranking_order(metric: str, *tie_breakers: str) -> list[Column]:
    """Return sort keys: ``metric`` descending, then ``tie_breakers`` ascending with nulls last."""
    return [F.desc(metric), *(F.asc_nulls_last(column) for column in tie_breakers)]
