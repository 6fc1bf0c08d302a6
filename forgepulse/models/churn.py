"""Predict churn among recently active accounts."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.events import (
    TYPE_COUNTERS,
    created_between,
    event_date,
    is_non_empty,
)
from forgepulse.functions.measures import type_counters
from forgepulse.models.linear import LinearModel, fit_classifier, evaluate_ranking
from forgepulse.scratch import materialize, scratch_scope
from forgepulse.sources.outputs import RunOutput

# An account has churned if it was active during HISTORY but has no events during HORIZON.
HISTORY = timedelta(days=90)
HORIZON = timedelta(days=30)


def _feature_aggregates() -> dict[str, Column]:
    """Return feature aggregates over an account's active days (``age`` is days before cutoff)."""
    age, event_count = F.col("age"), F.sum("events")
    return {
        "volume": F.log(event_count),
        "active_days": F.log(F.count("*")),
        "came_once": (F.count("*") == 1).cast("double"),
        "silence": F.min(age) / HISTORY.days,
        "log_silence": F.log(F.min(age)),
        "tenure": F.max(age) / HISTORY.days,
        "active_span": F.log1p(F.max(age) - F.min(age)),
        **{
            f"days_of_last_{days}": F.log1p(F.count_if(age <= days)) for days in (7, 30)
        },
        **{f"{name}_share": F.sum(name) / event_count for name in TYPE_COUNTERS},
    }


def build_churn_features(events: DataFrame, cutoff: date) -> DataFrame:
    """Build features for each account active in the ``HISTORY`` window before ``cutoff``."""
    return (
        events.filter(
            is_non_empty("actor_login") & created_between(cutoff - HISTORY, cutoff)
        )
        .groupBy("actor_login", F.datediff(F.lit(cutoff), event_date()).alias("age"))
        .agg(F.count("*").alias("events"), *type_counters())
        .groupBy("actor_login")
        .agg(
            F.sum("events").alias("past_events"),
            *(feature.alias(name) for name, feature in _feature_aggregates().items()),
        )
    )


def _build_labelled_examples(events: DataFrame, cutoff: date) -> DataFrame:
    retained_accounts = (
        events.filter(
            is_non_empty("actor_login") & created_between(cutoff, cutoff + HORIZON)
        )
        .select("actor_login", F.lit(False).alias("churned"))
        .distinct()
    )
    features = build_churn_features(events, cutoff)
    return features.join(retained_accounts, "actor_login", "left").fillna(
        True, "churned"
    )


def train(events: DataFrame, cutoff: date) -> LinearModel:
    """Train on the latest period whose labels are fully observed at ``cutoff``."""
    with scratch_scope(events.sparkSession):
        examples = materialize(_build_labelled_examples(events, cutoff - HORIZON))
        return fit_classifier(examples, list(_feature_aggregates()), "churned")


def backtest(events: DataFrame, cutoff: date, output: RunOutput) -> DataFrame:
    """Evaluate predictions at ``cutoff`` against actual churn. Save model, scores and metrics."""
    model = train(events, cutoff)
    model.save(events.sparkSession, output.path("churn_model.json"))
    predictions = _build_labelled_examples(events, cutoff).select(
        "actor_login",
        "past_events",
        "churned",
        model.predict().alias("churn_probability"),
    )
    scored = output.write("churn_scores", predictions)
    output.report(
        "churn_quality", evaluate_ranking(scored, "churn_probability", "churned")
    )
    return scored
