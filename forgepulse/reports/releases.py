"""Release history per repository, with contribution metrics for each release."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.events import (
    PULL_REQUEST,
    PUSH,
    RELEASE,
    is_non_empty,
    is_type,
)
from forgepulse.functions.times import seconds_between
from forgepulse.operators.parsing import get_parsed_json, with_parsed_json
from forgepulse.operators.ranking import add_row_numbers
from forgepulse.operators.sequences import with_next_milestone
from forgepulse.scratch import frees_scratch, materialize

_RELEASE_KEY = ["repo_name", "release_no"]
_METRIC_COLUMNS = [
    "commits",
    "merged_pull_requests",
    "contributors",
    "new_contributors",
]
_DAY_SECONDS = 24 * 3600


def number_releases(events: DataFrame) -> DataFrame:
    """Return one row per repository and string tag, numbered by first release time, then tag."""
    release_events = with_parsed_json(
        events.filter(is_type(RELEASE) & is_non_empty("repo_name")), "payload"
    )
    tags = (
        release_events.groupBy(
            "repo_name",
            get_parsed_json()["release"]["tag_name"].string().alias("tag_name"),
        )
        .agg(F.min("created_at").alias("released_at"))
        .filter(F.col("tag_name").isNotNull())
    )
    return add_row_numbers(
        tags, ["released_at", "tag_name"], "release_no", ["repo_name"]
    )


def _assign_events_to_releases(events: DataFrame, releases: DataFrame) -> DataFrame:
    """Assign each push and pull request event to the first release at or after it."""
    payload = get_parsed_json()
    contributions = events.filter(
        F.col("event_type").isin(PUSH, PULL_REQUEST) & is_non_empty("repo_name")
    )
    is_merge = is_type(PULL_REQUEST) & payload["merged"].boolean()
    facts = with_parsed_json(contributions, "payload").select(
        "repo_name",
        "created_at",
        "event_id",
        "actor_login",
        F.when(is_type(PUSH), payload["size"].integer()).alias("commits"),
        F.when(is_merge, payload["number"].integer()).alias("merged"),
    )
    facts = materialize(
        facts.join(releases.filter("release_no = 1"), "repo_name", "semi")
    )
    milestones = releases.withColumnRenamed("released_at", "created_at")
    return materialize(
        with_next_milestone(facts, milestones, "repo_name", "release_no")
    )


@frees_scratch
def release_history(events: DataFrame) -> DataFrame:
    """Return each release with its contribution metrics and days since the previous release.

    Push and pull request events are attributed to the first release at or after them. ``commits``
    sums the reported push sizes, and merged pull requests are deduplicated within each release.
    Contributors are all accounts with a non-empty login, including bots. They count as new in the
    first release they contributed to in each repository. Events after the last release are excluded.
    """
    releases = materialize(number_releases(events))
    contributions = _assign_events_to_releases(events, releases)
    contributor_events = contributions.filter(is_non_empty("actor_login"))
    previous_releases = releases.select(
        "repo_name", F.col("release_no") + 1, "released_at"
    )
    first_contributions = contributor_events.groupBy("repo_name", "actor_login").agg(
        F.min("release_no").alias("release_no")
    )
    metric_dfs = [
        previous_releases.toDF(*_RELEASE_KEY, "since"),
        contributions.groupBy(_RELEASE_KEY).agg(
            F.sum("commits").alias("commits"),
            F.count_distinct("merged").alias("merged_pull_requests"),
        ),
        contributor_events.groupBy(_RELEASE_KEY).agg(
            F.count_distinct("actor_login").alias("contributors")
        ),
        first_contributions.groupBy(_RELEASE_KEY).agg(
            F.count("*").alias("new_contributors")
        ),
    ]
    for metric_df in metric_dfs:
        releases = releases.join(metric_df, _RELEASE_KEY, "left")
    seconds_since_previous = seconds_between(F.col("since"), F.col("released_at")).cast(
        "double"
    )
    return releases.fillna(0, _METRIC_COLUMNS).select(
        "repo_name",
        "tag_name",
        F.col("release_no").cast("int"),
        "released_at",
        (seconds_since_previous / _DAY_SECONDS).alias("days_since_previous"),
        *_METRIC_COLUMNS,
    )
