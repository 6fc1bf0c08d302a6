"""Entry points that train and evaluate each model on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.dataset import Dataset
from forgepulse.models import automation, segments
from forgepulse.plans import training


def repository_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active repository's activity mix and its assignment to one of five segments."""
    dataset = Dataset(spark, data_dir)
    return segments.segment_repositories(dataset.events, dataset.output)


def contributor_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's predicted and actual churn for the last 30 days."""
    dataset = Dataset(spark, data_dir)
    return training.train_churn(dataset.events, dataset.as_of, dataset.output)


def weekly_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's forecast and actual event counts for the last full week."""
    dataset = Dataset(spark, data_dir)
    return training.train_forecast(dataset.events, dataset.as_of, dataset.output)


def repository_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new repositories per account, holding out the last 30 days from training."""
    dataset = Dataset(spark, data_dir)
    return training.train_recommendations(dataset.events, dataset.as_of, dataset.output)


def automation_account_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each active account by how closely its behaviour resembles that of declared bots."""
    dataset = Dataset(spark, data_dir)
    return automation.score_accounts(dataset.events, dataset.output)
