"""Reports parsed from the stored JSON: commits, tickets, repository renames and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.events import ISSUE, PULL_REQUEST, PUSH, is_non_empty
from forgepulse.functions.json_values import JsonValue
from forgepulse.functions.measures import percentage, time_range_aggs
from forgepulse.functions.times import seconds_between
from forgepulse.operators.dedup import first_per_key
from forgepulse.operators.medians import exact_median
from forgepulse.operators.parsing import get_parsed_json, with_parsed_json
from forgepulse.operators.ranking import add_row_numbers
from forgepulse.operators.sequences import find_value_runs
from forgepulse.scratch import materialize


def payload_field_profile(events: DataFrame) -> DataFrame:
    """Profile top-level payload fields per event type: JSON type, frequency and first/last seen."""
    field_stats = (
        with_parsed_json(events, "payload")
        .select(
            "event_type",
            "created_at",
            F.explode(get_parsed_json().entries()).alias("field", "value"),
        )
        .withColumn("json_kind", JsonValue(F.col("value")).kind())
        .groupBy("event_type", "field", "json_kind")
        .agg(F.count("*").alias("events"), *time_range_aggs("first_seen", "last_seen"))
    )
    totals = events.groupBy(F.col("event_type").alias("of_type")).count()
    return field_stats.join(
        totals, F.col("event_type").eqNullSafe(F.col("of_type"))
    ).select(
        *field_stats.columns,
        percentage(F.col("events"), F.col("count")).alias("percentage"),
    )


def commit_volume(events: DataFrame) -> DataFrame:
    """Count commits per repository and month from both the push ``size`` and ``commits`` fields.

    The ``commits`` array is truncated for large pushes, so the two counts can differ.
    """
    payload = get_parsed_json()
    pushes = events.filter((F.col("event_type") == PUSH) & is_non_empty("repo_name"))
    exploded_commits = F.posexplode_outer(payload["commits"].members()).alias(
        "index", "commit"
    )
    push_commits = (
        with_parsed_json(pushes, "payload")
        .withColumn("size", payload["size"].integer())
        .select("repo_name", "month", "size", exploded_commits)
    )
    # Count each push once: on its first commit's row, or on its only row if it lists no commits.
    is_first_row = F.zeroifnull("index") == 0
    push_size = F.when(is_first_row, F.col("size"))
    return push_commits.groupBy("repo_name", "month").agg(
        F.count_if(is_first_row).alias("pushes"),
        F.count_if(is_first_row & push_size.isNull()).alias("unsized_pushes"),
        F.zeroifnull(F.sum(push_size)).alias("commits"),
        F.max(push_size).alias("largest_push"),
        F.count_distinct(JsonValue(F.col("commit"))["sha"].text()).alias(
            "listed_commits"
        ),
    )


def commit_history(events: DataFrame) -> DataFrame:
    """Return one row per repository and commit, numbered by ``commit_no`` in arrival order.

    Commits are deduplicated, keeping the first occurrence by push time, event id (as a string),
    then position in the push. Commits without a string ``sha`` are dropped; other payload fields
    are null unless they are JSON strings.
    """
    payload = get_parsed_json()
    commit = JsonValue(F.col("commit"))
    pushes = events.filter((F.col("event_type") == PUSH) & is_non_empty("repo_name"))
    push_cols = ["event_id", "pushed_at", "pusher_login", "ref"]
    push_commits = (
        with_parsed_json(pushes, "payload")
        .withColumnsRenamed({"created_at": "pushed_at", "actor_login": "pusher_login"})
        .withColumn("ref", payload["ref"].string())
        .select(
            "*", F.posexplode(payload["commits"].members()).alias("place", "commit")
        )
        .select(
            "repo_name",
            *push_cols,
            "place",
            commit["sha"].string().alias("sha"),
            commit["author"]["name"].string().alias("author_name"),
            commit["message"].string().alias("message"),
        )
        .filter(F.col("sha").isNotNull())
    )
    sort_cols = ["pushed_at", "event_id", "place"]
    unique_commits = first_per_key(push_commits, ["repo_name", "sha"], sort_cols)
    return add_row_numbers(
        unique_commits, sort_cols, "commit_no", ["repo_name"]
    ).select("repo_name", "sha", "commit_no", *push_cols, "author_name", "message")


def build_tickets(events: DataFrame) -> DataFrame:
    """Return one row per opened issue or pull request, with ``hours_to_close`` and ``is_merged``.

    A ticket opens at its first ``opened`` event and closes at the first ``closed`` event at or
    after that time. Reopen events are ignored.
    """
    payload = get_parsed_json()
    ticket_keys = ["repo_name", "event_type", "number"]
    ticket_events = events.filter(
        F.col("event_type").isin(ISSUE, PULL_REQUEST) & is_non_empty("repo_name")
    )
    actions = materialize(
        with_parsed_json(ticket_events, "payload")
        .select(
            "repo_name",
            "event_type",
            "created_at",
            payload["number"].integer().alias("number"),
            payload["action"].text().alias("action"),
            payload["merged"].boolean().alias("merged"),
        )
        .filter(F.col("action").isin("opened", "closed") & F.col("number").isNotNull())
    )
    opened_tickets = materialize(
        actions.filter(F.col("action") == "opened")
        .groupBy(ticket_keys)
        .agg(F.min("created_at").alias("opened_at"))
        .withColumn("ticket_id", F.monotonically_increasing_id())
    )
    is_close_event = (F.col("action") == "closed") & (
        F.col("created_at") >= F.col("opened_at")
    )
    seconds_to_close = seconds_between(
        F.min("opened_at"), F.min(F.when(is_close_event, F.col("created_at")))
    )
    # Group by a key other than the join key so Spark can split skewed join partitions.
    return (
        actions.join(opened_tickets, ticket_keys)
        .groupBy("ticket_id", "repo_name", "event_type")
        .agg(
            F.min("number").alias("number"),
            (seconds_to_close.cast("double") / 3600).alias("hours_to_close"),
            (F.count_if(is_close_event & F.col("merged")) > 0).alias("is_merged"),
        )
        .drop("ticket_id")
    )


def issue_and_pr_resolution(events: DataFrame) -> DataFrame:
    """Return issue and PR resolution counts and the exact median time to close per repository."""
    group_keys = ["repo_name", "event_type"]
    tickets = materialize(build_tickets(events))
    medians = exact_median(tickets, group_keys, "hours_to_close")
    return (
        tickets.groupBy(group_keys)
        .agg(
            F.count("*").alias("opened"),
            F.count("hours_to_close").alias("closed"),
            F.count_if("is_merged").alias("merged"),
        )
        .join(medians.withColumnRenamed("median", "median_hours"), group_keys, "left")
    )


def repository_name_history(events: DataFrame) -> DataFrame:
    """Return the name history of each numeric repository id, with the time range of each name."""
    repo_id = get_parsed_json()["repo"]["id"].integer().alias("repo_id")
    events_with_repo_id = materialize(
        with_parsed_json(events.filter(is_non_empty("repo_name")), "raw_event")
        .select(repo_id, "repo_name", "created_at", "event_id")
        .filter(F.col("repo_id").isNotNull())
    )
    return find_value_runs(events_with_repo_id, "repo_id", "repo_name")
