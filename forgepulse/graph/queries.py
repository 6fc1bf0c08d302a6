"""Entry points that run the graph analyses on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from forgepulse.dataset import Dataset
from forgepulse.graph import (
    communities,
    components,
    distance,
    forks,
    influence,
    similarity,
)


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of repositories linked by shared contributors."""
    return components.collaboration_components(Dataset(spark, data_dir).events)


def watchlist_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each repository's distance from the watch list in shared-contributor hops."""
    dataset = Dataset(spark, data_dir)
    return distance.watchlist_distance(dataset.events, dataset.table("watched_repos"))


def repository_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely linked communities of repositories within the connected components."""
    return communities.repository_communities(Dataset(spark, data_dir).events)


def repository_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score repositories and contributors by PageRank on the activity graph."""
    return influence.influence(Dataset(spark, data_dir).events)


def related_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each repository's ten nearest neighbours by contributor overlap."""
    return similarity.related_repositories(Dataset(spark, data_dir).events)


def approx_similar_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find repository pairs with a contributor Jaccard index >= 0.2, with no false negatives."""
    pairs = similarity.similar_repositories(Dataset(spark, data_dir).events)
    return pairs.withColumnRenamed("similarity", "approx_similarity")


def fork_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every fork back to its root repository."""
    return forks.fork_lineage(Dataset(spark, data_dir).events)
