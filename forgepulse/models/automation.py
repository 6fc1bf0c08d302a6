"""Classify accounts by their behaviour to distinguish undeclared bots from human users."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.events import (
    FORK,
    MIN_EVENTS,
    TYPE_COUNTERS,
    event_date,
    is_declared_bot,
    is_non_empty,
    is_type,
)
from forgepulse.models.linear import fit_classifier, evaluate_ranking
from forgepulse.scratch import materialize, scratch_scope
from forgepulse.session import run_concurrently
from forgepulse.sources.outputs import RunOutput

_FEATURE_EVENT_TYPES = (
    *TYPE_COUNTERS.values(),
    FORK,
    "IssueCommentEvent",
    "CreateEvent",
    "DeleteEvent",
)


def _periodicity_score(time_part: Column, period: int) -> Column:
    """Return the mean resultant length: 1 if all events share a phase, near 0 if spread evenly."""
    angle = time_part * (2 * math.pi / period)
    return F.hypot(F.avg(F.cos(angle)), F.avg(F.sin(angle)))


def _behaviour_aggregates() -> dict[str, Column]:
    """Return feature aggregates over an account's events. None uses the account name or ID."""
    created_at = F.col("created_at")
    event_count = F.count("*")
    return {
        "volume": F.log(event_count),
        "lifetime": F.log1p(F.datediff(F.max(event_date()), F.min(event_date()))),
        "weekend_share": F.count_if(F.weekday(event_date()) >= 5) / event_count,
        "same_hour": _periodicity_score(F.hour(created_at), 24),
        "same_minute": _periodicity_score(F.minute(created_at), 60),
        "same_second": _periodicity_score(F.second(created_at), 60),
        **{
            f"{event_type}_share": F.sqrt(F.count_if(is_type(event_type)) / event_count)
            for event_type in _FEATURE_EVENT_TYPES
        },
    }


def _distinct_count_aggregates() -> dict[str, Column]:
    """Return distinct-count features, kept separate because they multiply an aggregation's rows."""
    return {
        "repositories": F.log(F.count_distinct("repo_name")),
        "active_days": F.log(F.count_distinct(event_date())),
    }


def build_account_features(
    events: DataFrame, min_events: int = MIN_EVENTS
) -> DataFrame:
    """Build the features and label for each account with at least ``min_events`` events.

    ``lot`` is a pseudorandom hash used for fold assignment, independent of the account name.
    """
    by_account = events.filter(is_non_empty("actor_login")).groupBy("actor_login")
    behaviour_features = by_account.agg(
        F.count("*").alias("total_events"),
        F.min(F.xxhash64("event_id")).alias("lot"),
        *(feature.alias(name) for name, feature in _behaviour_aggregates().items()),
    )
    distinct_counts = by_account.agg(
        *(feature.alias(name) for name, feature in _distinct_count_aggregates().items())
    )
    return (
        behaviour_features.filter(F.col("total_events") >= min_events)
        .join(distinct_counts, "actor_login")
        .withColumn("declared_bot", is_declared_bot())
    )


def score_accounts(
    events: DataFrame, output: RunOutput, num_folds: int = 5
) -> DataFrame:
    """Compute an out-of-fold ``bot_probability`` for each account.

    Accounts are split into folds, and each fold is scored by a model trained on the others. Writes
    the scores, their evaluation metrics, and a model trained on all accounts for scoring new ones.
    """
    spark = events.sparkSession
    fold = F.pmod("lot", F.lit(num_folds)).cast("int")
    with scratch_scope(spark):
        accounts = materialize(build_account_features(events))
        fit = partial(
            fit_classifier,
            features=[*_behaviour_aggregates(), *_distinct_count_aggregates()],
            label="declared_bot",
        )
        training_sets = [
            accounts,
            *(accounts.filter(fold != held_out) for held_out in range(num_folds)),
        ]
        full_model, *fold_models = run_concurrently(
            spark, [partial(fit, df) for df in training_sets]
        )
        probability = F.array(*(model.predict() for model in fold_models))[fold]
        predictions = accounts.select(
            "actor_login",
            "total_events",
            "declared_bot",
            probability.alias("bot_probability"),
        )
        scored = output.write("automation_scores", predictions)
    full_model.save(spark, output.path("automation_model.json"))
    output.report(
        "automation_quality",
        evaluate_ranking(scored, "bot_probability", "declared_bot"),
    )
    return scored
