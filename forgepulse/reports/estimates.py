"""Approximate aggregates from mergeable sketches, for when exact results would shuffle too much."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.events import MIN_EVENTS, event_date, is_non_empty, is_recent
from forgepulse.functions.times import week_start
from forgepulse.operators.sequences import compute_event_gaps

# 2**14 registers give a standard error of 0.8% in at most 16 KB; small sets take far less.
_HLL_PRECISION = 14

# The relative rank error of a group's quantiles is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 1000

# Tracking this many names bounds the count error at about 0.02% of the table's rows.
_MAX_TRACKED_NAMES = 10_000
_MERGE_GROUPS = 256

HEAVY_HITTER_DIMENSIONS = {
    "repository": "repo_name",
    "actor": "actor_login",
    "organization": "org_login",
}


def _distinct_sketch(column: Column) -> Column:
    """Build an HLL sketch of non-null values, hashed first because the sketch would skip ``''``."""
    return F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), _HLL_PRECISION
    )


def approx_repository_reach(events: DataFrame, as_of: date) -> DataFrame:
    """Estimate overall and recent distinct contributors per repository in a single shuffle."""
    actor = F.col("actor_login")
    recent_actor = F.when(is_recent(as_of), actor)
    return (
        events.filter(is_non_empty("repo_name"))
        .groupBy("repo_name")
        .agg(
            F.count("*").alias("total_events"),
            F.hll_sketch_estimate(_distinct_sketch(actor)).alias("approx_contributors"),
            F.hll_sketch_estimate(_distinct_sketch(recent_actor)).alias(
                "approx_recent_contributors"
            ),
        )
    )


def daily_sketches(events: DataFrame) -> DataFrame:
    """Build daily event counts and bounded-size repository and actor HLL sketches for storage."""
    return events.groupBy(event_date().alias("date")).agg(
        F.count("*").alias("event_count"),
        _distinct_sketch(F.col("repo_name")).alias("repos"),
        _distinct_sketch(F.col("actor_login")).alias("actors"),
    )


def approx_period_uniques(sketches: DataFrame) -> DataFrame:
    """Estimate distinct repositories and actors from daily sketches.

    Returns one row per day, week and month, plus an overall row.
    """
    day = F.col("date")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "month": F.trunc(day, "month"),
        "all": sketches.agg(F.min("date")).scalar(),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(
            ["event_count", "repos", "actors"],
            list(period_starts),
            "period_kind",
            "period_start",
        )
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("event_count").alias("event_count"),
            F.hll_sketch_estimate(F.hll_union_agg("repos")).alias("approx_repos"),
            F.hll_sketch_estimate(F.hll_union_agg("actors")).alias("approx_actors"),
        )
    )


def approx_heavy_hitters(events: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find repositories, accounts and organizations with at least ``min_share`` of all events.

    A single scan builds frequent-item sketches, which are merged in two levels without shuffling
    by name. Names slightly below ``min_share`` are also included to avoid false negatives.
    """
    if not 0.002 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.002 and 1")
    threshold = 0.9 * min_share
    max_tracked = F.lit(_MAX_TRACKED_NAMES)
    top_k = F.lit(int(1 / threshold) + 1)
    partial_sketches = events.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.count("*").alias("events"),
        *(
            F.call_function(
                "approx_top_k_accumulate", F.col(column), max_tracked
            ).alias(dimension)
            for dimension, column in HEAVY_HITTER_DIMENSIONS.items()
        ),
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    return (
        partial_sketches.unpivot(
            "events", list(HEAVY_HITTER_DIMENSIONS), "dimension", "sketch"
        )
        .groupBy("dimension")
        .agg(
            F.sum("events").alias("table_events"),
            F.call_function("approx_top_k_estimate", merged_sketch, top_k).alias(
                "leaders"
            ),
        )
        .select(
            "dimension",
            F.inline("leaders").alias("name", "approx_events"),
            "table_events",
        )
        .filter(
            is_non_empty("name")
            & (F.col("approx_events") >= F.col("table_events") * threshold)
        )
    )


def approx_event_gap_quantiles(
    events: DataFrame, min_events: int = MIN_EVENTS
) -> DataFrame:
    """Estimate the p50, p90 and p99 time between consecutive events for each repository."""
    percentiles = (50, 90, 99)
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        compute_event_gaps(events.filter(is_non_empty("repo_name")), "repo_name")
        .groupBy("repo_name")
        .agg(
            F.count("*").alias("gaps"),
            F.percentile_approx("gap_seconds", fractions, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .filter(F.col("gaps") >= min_events - 1)
        .select(
            "repo_name",
            "gaps",
            *(
                F.col("quantiles")[i].alias(f"p{p}_seconds")
                for i, p in enumerate(percentiles)
            ),
        )
    )
