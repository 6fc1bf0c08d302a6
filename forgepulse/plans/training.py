"""Training stage: fit a model, evaluate it on the latest data and publish its predictions."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from forgepulse.functions.events import RECENT_DAYS
from forgepulse.models import automation, churn, forecast, recommendations, segments
from forgepulse.sources.outputs import RunOutput

Trainer = Callable[[DataFrame, date, RunOutput], DataFrame]


def train_churn(events: DataFrame, as_of: date, output: RunOutput) -> DataFrame:
    """Backtest the churn model, holding out the latest fully observed churn horizon."""
    return churn.backtest(events, as_of - churn.HORIZON, output)


def train_forecast(events: DataFrame, as_of: date, output: RunOutput) -> DataFrame:
    """Backtest the forecast model, holding out the last full week."""
    return forecast.backtest(
        events, as_of - timedelta(weeks=1, days=as_of.weekday()), output
    )


def train_recommendations(
    events: DataFrame, as_of: date, output: RunOutput
) -> DataFrame:
    """Backtest the recommendation model, holding out the last ``RECENT_DAYS`` days."""
    return recommendations.backtest(events, as_of - timedelta(days=RECENT_DAYS), output)


MODELS: dict[str, Trainer] = {
    "churn": train_churn,
    "forecast": train_forecast,
    "recommendations": train_recommendations,
    "automation": lambda events, _, output: automation.score_accounts(events, output),
    "segments": lambda events, _, output: segments.segment_repositories(events, output),
}
