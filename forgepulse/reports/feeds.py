"""Per-repository reports: latest events, watch list events and weekly activity heatmaps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.measures import percentage
from forgepulse.functions.times import DAY_NAMES, day_number
from forgepulse.operators.ranking import top_per_group
from forgepulse.operators.watchlist import filter_watched_repos

# A repository's event feed returns up to 5 pages of 100 events.
FEED_PAGES = 5
FEED_PAGE_SIZE = 100


def latest_per_repository(
    events: DataFrame, pages: int = FEED_PAGES, page_size: int = FEED_PAGE_SIZE
) -> DataFrame:
    """Return each repository's latest events, ranked and paginated to match its event feed."""
    sort_cols = [F.desc("created_at"), F.asc("event_id")]
    detail_cols = ["event_type", "actor_login", "created_at"]
    projected = events.select("event_id", "repo_name", *detail_cols)
    latest = top_per_group(
        projected, ["repo_name"], sort_cols, pages * page_size, "recency_rank"
    )
    page_no = F.ceil(F.col("recency_rank") / page_size).cast("int").alias("page_no")
    return latest.select("event_id", "repo_name", "recency_rank", page_no, *detail_cols)


def watchlist_events(events: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Return the events for repositories on the watch list."""
    return filter_watched_repos(events, watch_list).select(
        "event_id",
        "repo_name",
        "event_type",
        "actor_login",
        "created_at",
        "list_position",
    )


def watchlist_activity_heatmap(events: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Count events for all 168 hours of the week per watched repository, flagging the peak hour.

    Repositories without events are omitted.
    """
    keys = ["repo_name", "day_of_week", "hour_of_day"]
    counts = (
        filter_watched_repos(events, watch_list)
        .groupBy(keys)
        .agg(F.count("*").alias("event_count"))
    )
    grid = (
        counts.groupBy("repo_name")
        .agg(F.sum("event_count").alias("repo_events"))
        .withColumn("day_of_week", F.explode(F.lit(list(DAY_NAMES))))
        .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23))))
    )
    rank_window = Window.partitionBy("repo_name").orderBy(
        F.desc("event_count"), day_number(F.col("day_of_week")), "hour_of_day"
    )
    return (
        grid.join(counts, keys, "left")
        .fillna(0, "event_count")
        .select(
            *keys,
            "event_count",
            percentage(F.col("event_count"), F.col("repo_events")).alias("percentage"),
            (F.row_number().over(rank_window) == 1).alias("is_peak"),
        )
    )
