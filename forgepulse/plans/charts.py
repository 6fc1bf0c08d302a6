"""Presentation stage: publish chart datasets for use with any visualization tool."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.reports import calendar, overview, rankings
from forgepulse.reports.packages import package_comparison, package_composition
from forgepulse.sources.outputs import RunOutput

HEALTH_CHART_REPOS = 10

# Chart name -> (label column, {series name: value column}).
CHART_SERIES = {
    "event_types": ("event_type", {"events": "count"}),
    "top_repositories": ("repo_name", {"events": "total_events"}),
    "hourly": ("hour_of_day", {"events": "event_count"}),
    "weekday": ("day_of_week", {"events": "event_count"}),
    "monthly": (
        "month",
        {
            "events": "event_count",
            "actors": "unique_actors",
            "repositories": "unique_repos",
        },
    ),
    "health": (
        "repo_name",
        {
            "events": "total_events",
            "actors": "unique_contributors",
            "event_types": "activity_diversity",
        },
    ),
    "packages": (
        "package_name",
        {
            "events": "total_events",
            "actors": "unique_contributors",
            "recent_events": "events_last_30_days",
        },
    ),
}


def publish_chart_data(
    events: DataFrame, packages: Sequence[str], as_of: date, output: RunOutput
) -> DataFrame:
    """Write each non-empty chart dataset and return all data points in long format.

    The health dataset includes the push and collaboration percentages. Also writes the event type
    shares (pie chart), the package composition (stacked chart) and the dashboard summary.
    """
    datasets = {
        "event_types": rankings.event_types(events),
        "event_type_shares": rankings.event_type_shares(events),
        "top_repositories": rankings.top_repositories(events),
        "hourly": calendar.hourly_pattern(events),
        "weekday": calendar.weekday_pattern(events),
        "monthly": calendar.monthly_pattern(events),
        "health": rankings.repository_health(events, as_of, top_n=HEALTH_CHART_REPOS),
        "packages": package_comparison(events, as_of, packages),
        "dashboard_summary": overview.dashboard_summary(events),
    }
    written = output.write_all(datasets, skip_empty=True)
    output.write(
        "package_composition", package_composition(written["packages"]), skip_empty=True
    )

    def unpivot_chart(chart: str) -> DataFrame:
        label_column, series = CHART_SERIES[chart]
        value_columns = [F.col(column).alias(name) for name, column in series.items()]
        return (
            written[chart]
            .select(F.col(label_column).cast("string").alias("label"), *value_columns)
            .unpivot("label", list(series), "series", "value")
            .select(F.lit(chart).alias("chart"), "series", "label", "value")
        )

    return reduce(DataFrame.unionByName, map(unpivot_chart, CHART_SERIES))
