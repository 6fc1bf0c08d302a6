"""Filter data to the repositories on a watch list."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forgepulse.operators.literals import literal_dataframe
from forgepulse.schema import WATCHED_REPO_SCHEMA

# Repositories that are watched when no list is given, in order of priority.
DEFAULT_WATCH_LIST = (
    "pandas-dev/pandas",
    "matplotlib/matplotlib",
    "numpy/numpy",
    "scikit-learn/scikit-learn",
    "scipy/scipy",
    "pytorch/pytorch",
    "tensorflow/tensorflow",
    "plotly/plotly",
    "seaborn/seaborn",
    "polars/polars",
    "psf/requests",
    "python/cpython",
)


def build_watch_list(
    spark: SparkSession, repo_names: Sequence[str] = DEFAULT_WATCH_LIST
) -> DataFrame:
    """Build a watch list DataFrame from repository names in priority order."""
    return literal_dataframe(spark, enumerate(repo_names, start=1), WATCHED_REPO_SCHEMA)


def deduplicate_watch_list(watch_list: DataFrame) -> DataFrame:
    """Deduplicate by ``repo_name``, keeping the lowest ``list_position``."""
    return watch_list.groupBy("repo_name").agg(
        F.min("list_position").alias("list_position")
    )


def filter_watched_repos(df: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Filter to watched repositories and add ``list_position``, without duplicating rows.

    The planner broadcasts the watch list if it is small enough.
    """
    return df.join(deduplicate_watch_list(watch_list), "repo_name")
