"""Contributor activity, retention, concentration and conversion reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.events import (
    FORK,
    MIN_EVENTS,
    PULL_REQUEST,
    PUSH,
    STAR,
    event_date,
    is_contribution,
    is_non_empty,
)
from forgepulse.functions.measures import percentage
from forgepulse.functions.times import seconds_between
from forgepulse.operators.medians import exact_median
from forgepulse.scratch import materialize


def contributor_retention(events: DataFrame) -> DataFrame:
    """Compute monthly cohort retention, grouping accounts by their first active month."""

    def month_start(month_col: str) -> Column:
        return F.concat(month_col, F.lit("-01")).cast("date")

    months_since = F.months_between(
        month_start("active_month"), month_start("cohort_month")
    )
    # Every account is active in its first month, so the maximum monthly count is the cohort size.
    cohort_size = F.max("active_contributors").over(Window.partitionBy("cohort_month"))
    return (
        events.filter(is_non_empty("actor_login"))
        .select("actor_login", F.col("month").alias("active_month"))
        .distinct()
        .withColumn(
            "cohort_month",
            F.min("active_month").over(Window.partitionBy("actor_login")),
        )
        .groupBy("cohort_month", "active_month")
        .agg(F.count("*").alias("active_contributors"))
        .select(
            "cohort_month",
            "active_month",
            F.round(months_since).cast("int").alias("months_since"),
            cohort_size.alias("cohort_size"),
            "active_contributors",
            percentage(F.col("active_contributors"), cohort_size).alias(
                "retention_percentage"
            ),
        )
    )


def rolling_active_contributors(
    events: DataFrame, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count exact distinct accounts per trailing window, and new accounts, for every calendar day.

    Each active day starts an interval that ends before the account's next active day, so an account
    counts at most once per date. Intervals are pre-aggregated by start date and length, and only
    those aggregates, a few per date, are exploded into the dates they cover.
    """
    account_window = Window.partitionBy("actor_login").orderBy("active_on")
    days_until_next = F.datediff(F.lead("active_on").over(account_window), "active_on")
    active_days = events.filter(is_non_empty("actor_login")).select(
        "actor_login", event_date().alias("active_on")
    )
    exploded_intervals = (
        active_days.distinct()
        .withColumn("stands_for", F.least(days_until_next, F.lit(max(spans))))
        .withColumn("is_debut", F.lag("active_on").over(account_window).isNull())
        .groupBy("active_on", "stands_for", "is_debut")
        .agg(F.count("*").alias("accounts"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1)))
        .withColumn("date", F.date_add("active_on", "age"))
    )
    date_spine = active_days.agg(
        F.explode(F.sequence(F.min("active_on"), F.max("active_on"))).alias("date")
    )

    def count_accounts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("accounts")).otherwise(0))

    return (
        date_spine.join(exploded_intervals, "date", "left")
        .groupBy("date")
        .agg(
            *(
                count_accounts_if(F.col("age") < span).alias(f"active_{span}d")
                for span in spans
            ),
            count_accounts_if(F.col("is_debut") & (F.col("age") == 0)).alias(
                "new_contributors"
            ),
        )
        .orderBy("date")
    )


def contributor_concentration(
    events: DataFrame, min_events: int = MIN_EVENTS
) -> DataFrame:
    """Measure contributor concentration per repository, excluding declared bots.

    Returns the top account's share, the fewest accounts that make up half the events, and the
    Gini coefficient. Accounts are grouped into tiers by event count. N events produce fewer than
    sqrt(2N) tiers, so the sort stays small even for the largest repository.
    """
    events_per_account = F.col("each")
    tier_size = F.col("accounts")
    repo_window = Window.partitionBy("repo_name")
    running_window = repo_window.orderBy(events_per_account.desc())
    tiers = (
        events.filter(is_contribution())
        .groupBy("repo_name", "actor_login")
        .agg(F.count("*").alias("each"))
        .groupBy("repo_name", events_per_account)
        .agg(F.count("*").alias("accounts"))
        .withColumns(
            {
                "total_events": F.sum(events_per_account * tier_size).over(repo_window),
                "contributors": F.sum(tier_size).over(repo_window),
                "busier_accounts": F.sum(tier_size).over(running_window) - tier_size,
                "busier_events": F.sum(events_per_account * tier_size).over(
                    running_window
                )
                - events_per_account * tier_size,
            }
        )
    )
    total_events = F.col("total_events")
    contributors = F.col("contributors")
    accounts_above = F.col("busier_accounts")
    accounts_below = contributors - accounts_above - tier_size
    events_to_half = total_events / 2 - F.col("busier_events")
    core_accounts = F.when(
        events_to_half > 0,
        F.least(tier_size, F.ceil(events_to_half / events_per_account)),
    )
    gini_term = (events_per_account * tier_size).cast("decimal(19,0)") * (
        accounts_below - accounts_above
    )
    return (
        tiers.filter(total_events >= min_events)
        .groupBy("repo_name", total_events, contributors)
        .agg(
            (F.max(events_per_account) / total_events).alias("top_share"),
            F.sum(core_accounts).alias("core_contributors"),
            (F.sum(gini_term).cast("double") / contributors / total_events).alias(
                "gini"
            ),
        )
    )


def contributor_funnel(events: DataFrame) -> DataFrame:
    """Compute the contributor conversion funnel per repository, excluding declared bots.

    ``prospects`` counts accounts that starred or forked before making any push or pull request.
    ``converted`` counts those that later made one, and ``returned`` those that did so on more than
    one date. ``median_hours`` is the median time to convert. Only three timestamps per account are
    needed, so events are partially aggregated before the shuffle.
    """

    def event_time(*event_types: str) -> Column:
        return F.when(F.col("event_type").isin(*event_types), F.col("created_at"))

    interest_at = F.col("interest")
    first_contrib_at = F.col("first")
    last_contrib_at = F.col("last")
    prospects = materialize(
        events.filter(
            is_contribution() & F.col("event_type").isin(STAR, FORK, PUSH, PULL_REQUEST)
        )
        .groupBy("repo_name", "actor_login")
        .agg(
            F.min(event_time(STAR, FORK)).alias("interest"),
            F.min(event_time(PUSH, PULL_REQUEST)).alias("first"),
            F.max(event_time(PUSH, PULL_REQUEST)).alias("last"),
        )
        .filter(
            interest_at.isNotNull()
            & (first_contrib_at.isNull() | (first_contrib_at > interest_at))
        )
        .select(
            "repo_name",
            (
                seconds_between(interest_at, first_contrib_at).cast("double") / 3600
            ).alias("hours"),
            (last_contrib_at.cast("date") > first_contrib_at.cast("date")).alias(
                "has_returned"
            ),
        )
    )
    medians = exact_median(prospects, ["repo_name"], "hours")
    return (
        prospects.groupBy("repo_name")
        .agg(
            F.count("*").alias("prospects"),
            F.count("hours").alias("converted"),
            F.count_if("has_returned").alias("returned"),
        )
        .withColumn(
            "conversion_percentage", percentage(F.col("converted"), F.col("prospects"))
        )
        .join(medians.withColumnRenamed("median", "median_hours"), "repo_name", "left")
    )
