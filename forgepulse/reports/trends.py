"""Weekly activity trends and daily spike detection per repository."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.events import (
    MIN_EVENTS,
    RECENT_DAYS,
    STAR,
    TREND_DAYS,
    created_between,
    event_date,
    is_non_empty,
    is_type,
)
from forgepulse.functions.measures import (
    ranking_order,
    growth_percentage,
    trend_category,
)
from forgepulse.functions.times import week_start


def weekly_growth(
    events: DataFrame, key: str, start_date: date, *aggregates: Column
) -> DataFrame:
    """Count events per ``key`` and week, with growth over the key's previous active week."""
    prev_week_events = F.lag("weekly_events").over(
        Window.partitionBy(key).orderBy("week_start")
    )
    growth = growth_percentage(F.col("weekly_events"), F.col("prev_week_events"))
    return (
        events.filter(created_between(start_date))
        .groupBy(key, week_start(F.col("created_at")).alias("week_start"))
        .agg(F.count("*").alias("weekly_events"), *aggregates)
        .withColumn("prev_week_events", prev_week_events)
        .withColumn("growth_percentage", growth)
        .withColumn("trend_category", trend_category(F.col("growth_percentage")))
    )


def weekly_activity(
    events: DataFrame, as_of: date, trend_days: int = TREND_DAYS
) -> DataFrame:
    """Return weekly growth, moving average and trend category per repository.

    The moving average covers the last four active weeks.
    """
    weekly_metrics = weekly_growth(
        events, "repo_name", as_of - timedelta(days=trend_days)
    )
    moving_avg_window = (
        Window.partitionBy("repo_name").orderBy("week_start").rowsBetween(-3, 0)
    )
    return weekly_metrics.select(
        *weekly_metrics.drop("trend_category").columns,
        F.avg("weekly_events").over(moving_avg_window).alias("moving_avg_4_weeks"),
        "trend_category",
    )


def weekly_trends(
    events: DataFrame,
    as_of: date,
    top_n: int = 20,
    recent_days: int = RECENT_DAYS,
    trend_days: int = TREND_DAYS,
) -> DataFrame:
    """Return the recent repository-weeks with the highest growth.

    Growth and moving averages also use weeks before the ``recent_days`` cutoff.
    """
    return (
        weekly_activity(events, as_of, trend_days)
        .filter(F.col("week_start") >= as_of - timedelta(days=recent_days))
        .drop("prev_week_events")
        .orderBy(ranking_order("growth_percentage", "repo_name", "week_start"))
        .limit(top_n)
    )


def latest_trend(
    events: DataFrame, as_of: date, trend_days: int = TREND_DAYS
) -> DataFrame:
    """Return each repository's latest active week with its growth and trend category."""
    next_week = F.lead("week_start").over(
        Window.partitionBy("repo_name").orderBy("week_start")
    )
    return (
        weekly_growth(events, "repo_name", as_of - timedelta(days=trend_days))
        .withColumn("next_week", next_week)
        .filter(F.col("next_week").isNull())
        .drop("next_week", "prev_week_events")
        .withColumnRenamed("week_start", "latest_week")
    )


def activity_spikes(
    events: DataFrame,
    baseline_days: int = 30,
    sigmas: int = 3,
    min_events: int = MIN_EVENTS,
) -> DataFrame:
    """Detect daily counts over ``sigmas`` standard deviations above a repository's trailing mean.

    Days without events count as 0 in the baseline, without generating rows for them. Days whose
    baseline window starts before the table's first date are excluded.
    """
    count = F.col("event_count").cast("decimal(15,0)")
    baseline_window = (
        Window.partitionBy("repo_name")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    daily_metrics = (
        events.filter(is_non_empty("repo_name"))
        .groupBy("repo_name", event_date().alias("date"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(is_type(STAR)).alias("star_events"),
        )
        .withColumn("total", F.zeroifnull(F.sum(count).over(baseline_window)))
        .withColumn("squares", F.zeroifnull(F.sum(count * count).over(baseline_window)))
    )
    # Scale the deviation from the mean and the variance to integers, so that floating-point
    # error can't misclassify a day that is exactly on the threshold.
    scaled_deviation = count * baseline_days - F.col("total")
    scaled_variance = F.col("squares") * baseline_days - F.col("total") * F.col("total")
    first_date = events.agg(F.min("created_at").cast("date")).scalar()
    return daily_metrics.filter(
        (F.col("date") >= F.date_add(first_date, baseline_days))
        & (count >= min_events)
        & (scaled_deviation > 0)
        & (scaled_deviation * scaled_deviation > scaled_variance * sigmas**2)
    ).select(
        "repo_name",
        "date",
        "event_count",
        "star_events",
        (F.col("total").cast("double") / baseline_days).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline_days).alias("baseline_stddev"),
    )
