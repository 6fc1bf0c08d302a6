"""Package comparisons based on activity in all repositories whose names contain the package."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.events import RECENT_DAYS, TREND_DAYS, is_non_empty, is_recent
from forgepulse.functions.measures import (
    ranking_order,
    distinct_counts,
    percentage,
    type_counters,
)
from forgepulse.operators.packages import (
    DEFAULT_PACKAGES,
    match_packages,
    build_packages_df,
)
from forgepulse.reports.trends import weekly_growth

# The layers of the stacked activity chart, from the bottom up.
COMPOSITION_COLUMNS = ("push_events", "star_events", "issue_events", "pr_events")


def package_comparison(
    events: DataFrame,
    as_of: date,
    packages: Sequence[str] = DEFAULT_PACKAGES,
    recent_days: int = RECENT_DAYS,
    rate_days: int = TREND_DAYS,
) -> DataFrame:
    """Return one row of activity metrics per package, sorted by total events descending.

    Packages without events are included, with null per-type counts. ``events_per_day`` is total
    events divided by ``rate_days``, regardless of the table's actual date range.
    """
    package_metrics = (
        match_packages(events, packages)
        .groupBy("package_name")
        .agg(
            F.count("*").alias("total_events"),
            *distinct_counts(
                event_types="event_type", unique_contributors="actor_login"
            ),
            *type_counters(),
            F.count_if(is_recent(as_of, recent_days)).alias("events_last_30_days"),
        )
    )
    total_cols = ["total_events", "event_types", "unique_contributors"]
    return (
        build_packages_df(events.sparkSession, packages)
        .join(package_metrics, "package_name", "left")
        .fillna(0, [*total_cols, "events_last_30_days"])
        .select(
            "package_name",
            *total_cols,
            *COMPOSITION_COLUMNS,
            percentage(F.col("push_events"), F.col("total_events")).alias(
                "push_percentage"
            ),
            "events_last_30_days",
            (F.col("total_events") / rate_days).alias("events_per_day"),
        )
        .orderBy(ranking_order("total_events", "package_name"))
    )


def package_composition(comparison: DataFrame) -> DataFrame:
    """A ``package_comparison`` as stacked bars: each layer's events and where it starts."""
    layers, offset = [], F.lit(0).cast("long")
    for category in COMPOSITION_COLUMNS:
        event_count = F.zeroifnull(category)
        layer = {
            "category": F.lit(category),
            "events": event_count,
            "stack_offset": offset,
        }
        layers.append(F.struct(*(value.alias(name) for name, value in layer.items())))
        offset = offset + event_count
    return comparison.select("package_name", F.inline(F.array(*layers)))


def package_weekly_trends(
    events: DataFrame,
    as_of: date,
    packages: Sequence[str] = DEFAULT_PACKAGES,
    trend_days: int = TREND_DAYS,
) -> DataFrame:
    """Return weekly activity per package, with contributor counts, growth and trend class."""
    return weekly_growth(
        match_packages(events, packages),
        "package_name",
        as_of - timedelta(days=trend_days),
        *distinct_counts(unique_contributors="actor_login"),
    ).drop("prev_week_events")


def package_contributor_overlap(
    events: DataFrame, packages: Sequence[str] = DEFAULT_PACKAGES
) -> DataFrame:
    """Compute the shared contributor count and Jaccard index for every pair of listed packages.

    Accounts are grouped by the set of packages they work on before pairs are generated, so the
    number of pairs is bounded by the package list rather than the data volume.
    """
    package_sets = (
        match_packages(events.filter(is_non_empty("actor_login")), packages)
        .groupBy("actor_login")
        .agg(F.sort_array(F.collect_set("package_name")).alias("packages"))
        .groupBy("packages")
        .agg(F.count("*").alias("accounts"))
    )
    # Add the full package list with a zero count so that pairs with no overlap still get a row.
    all_packages = build_packages_df(events.sparkSession, packages).agg(
        F.collect_list("package_name").alias("packages"), F.lit(0).alias("accounts")
    )
    package_a = F.col("package_a")
    package_b = F.col("package_b")
    pair_counts = (
        package_sets.unionByName(all_packages)
        .withColumn("package_a", F.explode("packages"))
        .withColumn("package_b", F.explode("packages"))
        .filter(package_a <= package_b)
        .groupBy(package_a, package_b)
        .agg(F.sum("accounts").alias("shared_contributors"))
    )

    def count_contributors(package: Column) -> Column:
        self_pair_count = F.when(package_a == package_b, F.col("shared_contributors"))
        return F.max(self_pair_count).over(Window.partitionBy(package))

    union_size = (
        F.col("contributors_a") + F.col("contributors_b") - F.col("shared_contributors")
    )
    return (
        pair_counts.select(
            package_a,
            package_b,
            count_contributors(package_a).alias("contributors_a"),
            count_contributors(package_b).alias("contributors_b"),
            "shared_contributors",
        )
        .filter(package_a < package_b)
        .withColumn("jaccard", F.try_divide("shared_contributors", union_size))
    )
