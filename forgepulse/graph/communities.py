"""Community detection on the bipartite graph of repositories and contributors.

Communities are chosen to increase bipartite modularity (Barber, 2007): the fraction of
account-repository edges within communities, minus the fraction expected at random. This uses the
bipartite edges directly, so no repository-to-repository projection is needed.

Each account is first assigned to one of its repositories. These seed communities are merged level
by level, coarsening the graph. Finally, account and repository labels are refined alternately.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.activity import (
    ActivityGraph,
    symmetrize_pairs,
    apply_label_mappings,
)
from forgepulse.scratch import frees_scratch, materialize

log = logging.getLogger(__name__)

# A community joins a merging pair if its normalized gain is at least this fraction of the pair's.
_FOLLOWER_GAIN_RATIO = 0.5


@dataclass(frozen=True)
class _CommunityLevel:
    """A community graph whose ``links`` run from repositories in ``a`` to accounts in ``b``."""

    links: DataFrame
    sizes: DataFrame
    modularity: float


def _build_level(edges: DataFrame, total_edges: int) -> _CommunityLevel:
    edges = materialize(edges.groupBy("a", "b").agg(F.sum("links").alias("links")))
    edge_share = F.col("links") / total_edges
    endpoint_shares = edges.select(
        "a", "b", edge_share.alias("repo_share"), F.lit(0.0).alias("account_share")
    )
    internal_share = F.when(F.col("a") == F.col("b"), F.col("repo_share")).otherwise(0)
    sizes = materialize(
        symmetrize_pairs(endpoint_shares, ("a", "b"), ("repo_share", "account_share"))
        .groupBy("a")
        .agg(
            F.sum("repo_share").alias("repo_share"),
            F.sum("account_share").alias("account_share"),
            F.sum(internal_share).alias("inside"),
        )
    )
    modularity_term = F.col("inside") - F.col("repo_share") * F.col("account_share")
    return _CommunityLevel(
        edges, sizes.drop("inside"), sizes.agg(F.sum(modularity_term)).first()[0] or 0.0
    )


def _select_merges(level: _CommunityLevel, total_edges: int) -> DataFrame:
    """Map each community (``node``) that merges at this level to its new ``label``.

    Mutual best matches merge. Communities whose best match is in such a pair also join it if their
    gain is high enough.
    """
    expected_share = F.col("repos_a") * F.col("accounts_b") + F.col("repos_b") * F.col(
        "accounts_a"
    )
    size_product = (F.col("repos_a") + F.col("accounts_a")) * (
        F.col("repos_b") + F.col("accounts_b")
    )
    # Normalize the modularity gain by size, or the largest community would absorb all the others.
    normalized_gain = F.round(
        (F.col("links") / total_edges - expected_share) / F.sqrt(size_product), 9
    )
    tie_break = F.xxhash64(F.least("a", "b"), F.greatest("a", "b"))
    best_matches = materialize(
        symmetrize_pairs(level.links.filter(F.col("a") != F.col("b")), ("a", "b"))
        .groupBy("a", "b")
        .agg(F.sum("links").alias("links"))
        .join(level.sizes.toDF("a", "repos_a", "accounts_a"), "a")
        .join(level.sizes.toDF("b", "repos_b", "accounts_b"), "b")
        .withColumn("pull", normalized_gain)
        .filter(F.col("pull") > 0)
        .groupBy("a")
        .agg(
            F.max_by("b", F.struct("pull", tie_break)).alias("b"),
            F.max("pull").alias("pull"),
        )
    )
    mutual_pairs = best_matches.join(
        best_matches.select("b", "a").toDF("a", "b"), ["a", "b"], "semi"
    ).select(
        F.col("a").alias("b"),
        F.least("a", "b").alias("label"),
        F.col("pull").alias("pair_pull"),
    )
    return (
        best_matches.join(mutual_pairs, "b")
        .filter(F.col("pull") >= _FOLLOWER_GAIN_RATIO * F.col("pair_pull"))
        .select(F.col("a").alias("node"), "label")
    )


def _merge_communities(
    seed_edges: DataFrame, total_edges: int, min_gain: float
) -> list[DataFrame]:
    """Merge the seed communities and return a label mapping per level that improves modularity."""
    level = _build_level(seed_edges, total_edges)
    mappings = []
    while True:
        mapping = materialize(_select_merges(level, total_edges))
        relabelled = apply_label_mappings(
            apply_label_mappings(level.links, "a", [mapping]), "b", [mapping]
        )
        next_level = _build_level(relabelled, total_edges)
        gain = next_level.modularity - level.modularity
        if gain > 0:
            level = next_level
            mappings.append(mapping)
        if gain <= min_gain:
            log.info(
                "modularity is %.3f after %d levels of merging",
                level.modularity,
                len(mappings),
            )
            return mappings


def _assign_best_labels(
    node_col: str, labelled_edges: DataFrame, total_edges: int
) -> DataFrame:
    """Assign each ``repo`` or ``account`` the ``label`` with the highest modularity gain."""
    degree = F.col(f"{node_col}_degree")
    edge_counts = materialize(labelled_edges.groupBy(node_col, degree, "label").count())
    sizes = materialize(edge_counts.groupBy("label").agg(F.sum("count").alias("size")))
    gain = F.col("count") - degree * (F.col("size") / total_edges)
    best_label = F.max_by("label", F.struct(gain, -F.col("label")))
    return materialize(
        edge_counts.join(sizes, "label")
        .groupBy(node_col)
        .agg(best_label.alias("label"))
    )


@frees_scratch
def repository_communities(events: DataFrame, min_gain: float = 0.005) -> DataFrame:
    """Assign every repository to a community, named after the member with the most contributors.

    ``community_contributors`` counts the distinct accounts across the community's repositories.
    ``inside_share`` is the fraction of a repository's contributors assigned to the same community.
    Merging stops once a level improves modularity by no more than ``min_gain``.
    """
    graph = ActivityGraph.of(events)
    edges = graph.edges
    total_edges = max(graph.edges.count(), 1)

    account_labels = _assign_best_labels(
        "account", edges.withColumn("label", F.col("repo")), total_edges
    )
    seed_edges = edges.join(account_labels, "account").select("repo", "label", F.lit(1))
    mappings = _merge_communities(
        seed_edges.toDF("a", "b", "links"), total_edges, min_gain
    )
    repo_labels = apply_label_mappings(
        graph.repos.select("node", "node").toDF("repo", "label"), "label", mappings
    )

    account_labels = _assign_best_labels(
        "account", edges.join(materialize(repo_labels), "repo"), total_edges
    )
    repo_labels = _assign_best_labels(
        "repo", edges.join(account_labels, "account"), total_edges
    )
    account_labels = _assign_best_labels(
        "account", edges.join(repo_labels, "repo"), total_edges
    )
    return _summarize_communities(
        graph, repo_labels, account_labels.withColumnRenamed("label", "account_label")
    )


def _summarize_communities(
    graph: ActivityGraph, repo_labels: DataFrame, account_labels: DataFrame
) -> DataFrame:
    labelled_edges = graph.edges.join(repo_labels, "repo").join(
        account_labels, "account"
    )
    communities = labelled_edges.groupBy("label").agg(
        F.max_by("repo", F.struct("repo_degree", -F.col("repo"))).alias("leader"),
        F.count_distinct("repo").alias("community_repos"),
        F.count_distinct("account").alias("community_contributors"),
    )
    is_internal = (F.col("account_label") == F.col("label")).cast("int")
    members = labelled_edges.groupBy("repo", "label").agg(
        F.avg(is_internal).alias("inside_share")
    )
    named_communities = materialize(graph.with_names(communities, leader="community"))
    return graph.with_names(
        members.join(named_communities, "label"), repo="repo_name"
    ).select(
        "repo_name",
        "community",
        "community_repos",
        "community_contributors",
        "inside_share",
    )
