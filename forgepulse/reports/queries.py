"""Entry points that run each report on a dataset directory with default settings."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.dataset import Dataset
from forgepulse.reports import (
    audits,
    calendar,
    community,
    estimates,
    feeds,
    overview,
    packages,
    payloads,
    rankings,
    releases,
    trends,
)


def basic_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, time range and distinct repository, actor, type and org counts."""
    return overview.basic_statistics(Dataset(spark, data_dir).events)


def quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the post-load data profile: row count, time range and distinct key counts."""
    return overview.quality_profile(Dataset(spark, data_dir).events)


def quality_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by type, including rare and misspelled types."""
    return overview.quality_type_counts(Dataset(spark, data_dir).events)


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and blank values per column and load date."""
    return overview.column_completeness(Dataset(spark, data_dir).events)


def insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset size and the top event type, hour, repository and weekday."""
    return overview.insights(Dataset(spark, data_dir).events)


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return formatted metrics for the summary dashboard."""
    return overview.dashboard_summary(Dataset(spark, data_dir).events)


def event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent event types with their share of all events."""
    return rankings.event_types(Dataset(spark, data_dir).events)


def event_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent event types with their share of the top-ten total."""
    return rankings.event_type_shares(Dataset(spark, data_dir).events)


def top_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most active repositories."""
    return rankings.top_repositories(Dataset(spark, data_dir).events)


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most active accounts."""
    return rankings.top_contributors(Dataset(spark, data_dir).events)


def top_contributors_per_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most active accounts per repository."""
    return rankings.top_contributors_per_repository(Dataset(spark, data_dir).events)


def repository_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contributor counts, event mix and recent activity for the top 50 repositories."""
    dataset = Dataset(spark, data_dir)
    return rankings.repository_health(dataset.events, dataset.as_of)


def repository_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rank, contributor count and latest trend of repositories with 10+ events."""
    dataset = Dataset(spark, data_dir)
    scorecard = rankings.repository_scorecard(dataset.events, dataset.as_of)
    return dataset.output.write("repository_scorecard", scorecard)


def hourly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by UTC hour of the day."""
    return calendar.hourly_pattern(Dataset(spark, data_dir).events)


def weekday_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity by day of the week."""
    return calendar.weekday_pattern(Dataset(spark, data_dir).events)


def monthly_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity and community size by month."""
    return calendar.monthly_pattern(Dataset(spark, data_dir).events)


def daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the daily view in the session and read it."""
    calendar.register_views(Dataset(spark, data_dir).events)
    return spark.table(calendar.DAILY_VIEW)


def owner_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up activity by owner and month, with subtotals and a grand total."""
    return calendar.owner_activity_rollup(Dataset(spark, data_dir).events)


def weekly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly activity per repository for the last 90 days."""
    dataset = Dataset(spark, data_dir)
    return trends.weekly_activity(dataset.events, dataset.as_of)


def weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 repository-weeks with the highest growth in the last 30 days."""
    dataset = Dataset(spark, data_dir)
    return trends.weekly_trends(dataset.events, dataset.as_of)


def activity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days when a repository's activity far exceeds its trailing 30-day baseline."""
    return trends.activity_spikes(Dataset(spark, data_dir).events)


def package_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metrics across the listed packages."""
    dataset = Dataset(spark, data_dir)
    return packages.package_comparison(dataset.events, dataset.as_of, dataset.packages)


def package_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stacked push, star, issue and pull request counts per listed package."""
    return packages.package_composition(package_comparison(spark, data_dir))


def package_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly activity per listed package for the last 90 days."""
    dataset = Dataset(spark, data_dir)
    return packages.package_weekly_trends(
        dataset.events, dataset.as_of, dataset.packages
    )


def package_contributor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contributor overlap for each pair of listed packages."""
    dataset = Dataset(spark, data_dir)
    return packages.package_contributor_overlap(dataset.events, dataset.packages)


def latest_per_repository(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 events per repository."""
    return feeds.latest_per_repository(Dataset(spark, data_dir).events)


def watchlist_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events for the watched repositories."""
    dataset = Dataset(spark, data_dir)
    return feeds.watchlist_events(dataset.events, dataset.table("watched_repos"))


def watchlist_activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each watched repository's activity by weekday and hour."""
    dataset = Dataset(spark, data_dir)
    return feeds.watchlist_activity_heatmap(
        dataset.events, dataset.table("watched_repos")
    )


def contributor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute contributor retention by monthly cohort."""
    return community.contributor_retention(Dataset(spark, data_dir).events)


def rolling_active_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling daily, weekly and monthly active account counts for each day."""
    return community.rolling_active_contributors(Dataset(spark, data_dir).events)


def contributor_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each repository's activity is among its top contributors."""
    return community.contributor_concentration(Dataset(spark, data_dir).events)


def contributor_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report conversion from starring or forking to contributing, and the time to convert."""
    return community.contributor_funnel(Dataset(spark, data_dir).events)


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the payload fields of each event type, including when each field appeared."""
    return payloads.payload_field_profile(Dataset(spark, data_dir).events)


def commit_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count commits per repository and month."""
    return payloads.commit_volume(Dataset(spark, data_dir).events)


def commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of each repository's commits in arrival order."""
    dataset = Dataset(spark, data_dir)
    return dataset.output.write(
        "commit_history", payloads.commit_history(dataset.events)
    )


def release_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's releases with their commit, merge and contributor counts."""
    return releases.release_history(Dataset(spark, data_dir).events)


def issue_and_pr_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed issue and pull request counts and resolution times per repository."""
    return payloads.issue_and_pr_resolution(Dataset(spark, data_dir).events)


def repository_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of each repository ID."""
    return payloads.repository_name_history(Dataset(spark, data_dir).events)


def archive_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing archive hours, and event lateness for the available hours."""
    return audits.archive_coverage(Dataset(spark, data_dir).lines)


def conflicting_event_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event IDs that appear in the archive with conflicting content."""
    return audits.find_conflicting_versions(Dataset(spark, data_dir).lines)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile API and archive events for the watched repositories."""
    dataset = Dataset(spark, data_dir)
    pages = dataset.table("api_pages")
    watchlist = dataset.table("watched_repos")
    return audits.source_reconciliation(pages, dataset.lines, watchlist, dataset.events)


def approx_repository_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all-time and recent distinct contributor counts per repository."""
    dataset = Dataset(spark, data_dir)
    return estimates.approx_repository_reach(dataset.events, dataset.as_of)


def approx_period_uniques(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate distinct counts per period from the sketches alone."""
    dataset = Dataset(spark, data_dir)
    sketches = dataset.output.write(
        "daily_sketches", estimates.daily_sketches(dataset.events)
    )
    return estimates.approx_period_uniques(sketches)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repositories, accounts and organizations with roughly 0.5% or more of all events."""
    return estimates.approx_heavy_hitters(Dataset(spark, data_dir).events)


def approx_event_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the time between events for each repository."""
    return estimates.approx_event_gap_quantiles(Dataset(spark, data_dir).events)
