"""Analysis stage: publish a set of reports from a single version of the event table."""

from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.times import day_number
from forgepulse.graph import communities, components, forks, influence, similarity
from forgepulse.operators.packages import DEFAULT_PACKAGES
from forgepulse.reports import (
    calendar,
    community,
    estimates,
    feeds,
    overview,
    payloads,
    rankings,
    releases,
    trends,
)
from forgepulse.reports.packages import (
    package_comparison,
    package_contributor_overlap,
    package_weekly_trends,
)
from forgepulse.session import run_concurrently
from forgepulse.sources.outputs import RunOutput

STANDARD_REPORTS = (
    "basic_statistics",
    "event_types",
    "top_repositories",
    "top_contributors",
    "hourly",
    "weekday",
    "monthly",
    "repository_health",
    "insights",
)
DAILY_REPORTS = (
    "basic_statistics",
    "event_types",
    "top_repositories",
    "package_comparison",
    "insights",
)


def build_report_catalogue(
    as_of: date, packages: Sequence[str] = DEFAULT_PACKAGES
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return the report builders that take only an events DataFrame, keyed by output name."""
    return {
        "basic_statistics": overview.basic_statistics,
        "insights": overview.insights,
        "column_completeness": overview.column_completeness,
        "event_types": rankings.event_types,
        "top_repositories": rankings.top_repositories,
        "top_contributors": rankings.top_contributors,
        "top_contributors_per_repository": rankings.top_contributors_per_repository,
        "repository_health": partial(rankings.repository_health, as_of=as_of),
        "repository_scorecard": partial(rankings.repository_scorecard, as_of=as_of),
        "hourly": calendar.hourly_pattern,
        "weekday": calendar.weekday_pattern,
        "monthly": calendar.monthly_pattern,
        "daily_aggregates": calendar.daily_aggregates,
        "owner_activity_rollup": calendar.owner_activity_rollup,
        "weekly_activity": partial(trends.weekly_activity, as_of=as_of),
        "weekly_trends": partial(trends.weekly_trends, as_of=as_of),
        "activity_spikes": trends.activity_spikes,
        "package_comparison": partial(
            package_comparison, as_of=as_of, packages=packages
        ),
        "package_weekly_trends": partial(
            package_weekly_trends, as_of=as_of, packages=packages
        ),
        "package_contributor_overlap": partial(
            package_contributor_overlap, packages=packages
        ),
        "latest_per_repository": feeds.latest_per_repository,
        "contributor_retention": community.contributor_retention,
        "rolling_active_contributors": community.rolling_active_contributors,
        "contributor_concentration": community.contributor_concentration,
        "contributor_funnel": community.contributor_funnel,
        "payload_field_profile": payloads.payload_field_profile,
        "commit_volume": payloads.commit_volume,
        "commit_history": payloads.commit_history,
        "release_history": releases.release_history,
        "issue_and_pr_resolution": payloads.issue_and_pr_resolution,
        "repository_name_history": payloads.repository_name_history,
        "approx_repository_reach": partial(
            estimates.approx_repository_reach, as_of=as_of
        ),
        "approx_heavy_hitters": estimates.approx_heavy_hitters,
        "approx_event_gap_quantiles": estimates.approx_event_gap_quantiles,
        "daily_sketches": estimates.daily_sketches,
        "collaboration_components": components.collaboration_components,
        "repository_communities": communities.repository_communities,
        "repository_influence": influence.influence,
        "related_repositories": similarity.related_repositories,
        "similar_repositories": similarity.similar_repositories,
        "fork_lineage": forks.fork_lineage,
    }


def publish_reports(
    events: DataFrame,
    as_of: date,
    output: RunOutput,
    names: Sequence[str] = STANDARD_REPORTS,
    packages: Sequence[str] = DEFAULT_PACKAGES,
) -> dict[str, DataFrame]:
    """Write the requested reports and return the written DataFrames. Raises if any report fails.

    A DataFrame from ``EventTable.read`` is pinned to one table version, so the reports stay
    consistent even if a load commits concurrently.
    """
    catalogue = build_report_catalogue(as_of, packages)
    if unknown := set(names) - set(catalogue):
        raise ValueError(
            f"unknown reports {sorted(unknown)}; choose from {sorted(catalogue)}"
        )
    reuse_top_repos = {"insights", "top_repositories"} <= set(names)

    def publish(name: str) -> dict[str, DataFrame]:
        written = {name: output.write(name, catalogue[name](events))}
        if reuse_top_repos and name == "top_repositories":
            written["insights"] = output.write(
                "insights", overview.insights(events, written[name])
            )
        return written

    standalone = [
        name
        for name in dict.fromkeys(names)
        if name != "insights" or not reuse_top_repos
    ]
    published = ChainMap(
        *run_concurrently(output.spark, [partial(publish, name) for name in standalone])
    )
    return {name: published[name] for name in names}


def build_report_index(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return the position, grouping key and event count of each row in the standard reports."""
    total = F.col("total_events")
    count = F.col("count")
    period_count = F.col("event_count")
    # Report name -> (item label, event count, sort key). Ties are broken by item label.
    report_columns = {
        "basic_statistics": (F.lit("all"), total, F.lit(0)),
        "insights": (F.lit("all"), total, F.lit(0)),
        "event_types": (F.col("event_type"), count, -count),
        "top_repositories": (F.col("repo_name"), total, -total),
        "top_contributors": (F.col("actor_login"), total, -total),
        "repository_health": (F.col("repo_name"), total, -total),
        "hourly": (F.col("hour_of_day"), period_count, F.col("hour_of_day")),
        "weekday": (
            F.col("day_of_week"),
            period_count,
            day_number(F.col("day_of_week")),
        ),
        "monthly": (F.col("month"), period_count, F.lit(0)),
    }
    entries = [
        reports[name]
        .select(F.lit(name), item.cast("string"), event_count, sort_key.cast("long"))
        .toDF("report", "item", "events", "precedence")
        for name, (item, event_count, sort_key) in report_columns.items()
    ]
    report_window = Window.partitionBy("report").orderBy(
        "precedence", F.asc_nulls_last("item")
    )
    return reduce(DataFrame.unionByName, entries).select(
        "report", F.row_number().over(report_window).alias("position"), "item", "events"
    )
