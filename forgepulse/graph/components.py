"""Connected components of repositories linked by shared contributors."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.activity import (
    ENDPOINT_COLUMNS,
    REPOSITORY,
    ActivityGraph,
    symmetrize_pairs,
    apply_label_mappings,
)
from forgepulse.scratch import frees_scratch, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign every ``node`` in ``edges`` a ``label`` that identifies its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node is mapped to the node
    with the lowest hash in its neighbourhood, which shrinks the graph by a constant factor. The
    number of iterations is logarithmic in the graph's size, regardless of its diameter.
    """
    mappings = []
    for salt in count():
        arcs = symmetrize_pairs(edges, ENDPOINT_COLUMNS)
        node_hash, neighbour_hash = (
            F.xxhash64(endpoint, F.lit(salt)) for endpoint in ENDPOINT_COLUMNS
        )
        lower_hash_node = F.when(node_hash <= neighbour_hash, F.col("node")).otherwise(
            F.col("neighbour")
        )
        representative = F.min_by(lower_hash_node, F.least(node_hash, neighbour_hash))
        mapping = materialize(arcs.groupBy("node").agg(representative.alias("label")))
        mappings.append(mapping)
        edges = materialize(
            edges.join(mapping.toDF("node", "a"), "node")
            .join(mapping.toDF("neighbour", "b"), "neighbour")
            .filter(F.col("a") != F.col("b"))
            .select(
                F.least("a", "b").alias("node"), F.greatest("a", "b").alias("neighbour")
            )
            .distinct()
        )
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = apply_label_mappings(mapping, "label", [labels])
    return labels


@frees_scratch
def collaboration_components(events: DataFrame) -> DataFrame:
    """Group repositories into components, each named after its alphabetically first repository."""
    graph = ActivityGraph.of(events)
    is_repo = F.col("node_kind") == REPOSITORY
    labels = connected_components(
        graph.edges.select("repo", "account").toDF(*ENDPOINT_COLUMNS)
    )
    members = materialize(graph.nodes.join(labels, "node"))
    components = members.groupBy("label").agg(
        F.min(F.when(is_repo, F.col("name"))).alias("component"),
        F.count_if(is_repo).alias("component_repos"),
        F.count_if(~is_repo).alias("component_contributors"),
    )
    repos = members.filter(is_repo).select("label", F.col("name").alias("repo_name"))
    return repos.join(materialize(components), "label").drop("label")
