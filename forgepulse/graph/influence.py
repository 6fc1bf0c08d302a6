"""Influence in the activity graph: PageRank, weighted by event count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.activity import ActivityGraph, symmetrize_pairs
from forgepulse.operators.partitioning import choose_partition_count
from forgepulse.scratch import frees_scratch, materialize

_CHECKPOINT_INTERVAL = 5


@frees_scratch
def influence(
    events: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    arcs_per_shard: int = 100_000,
) -> DataFrame:
    """Compute a PageRank ``score`` for every repository and contributor. The scores sum to 1.

    Arcs are partitioned once and persisted, so each iteration shuffles only scores. To limit skew,
    the arcs of a high-degree node are split into shards and its score is replicated to each one.
    """
    graph = ActivityGraph.of(events)
    uniform_score = 1 / max(graph.nodes.count(), 1)

    def count_shards(degree_col: str) -> Column:
        return F.ceil(F.col(degree_col) / arcs_per_shard).cast("int")

    # After symmetrizing, the repo columns describe an arc's source, whether repository or account.
    column_pairs = [
        (f"repo{suffix}", f"account{suffix}") for suffix in ("", "_degree", "_events")
    ]
    arcs = symmetrize_pairs(graph.edges, *column_pairs).select(
        F.col("repo").alias("node"),
        F.pmod(F.hash("account"), count_shards("repo_degree")).alias("shard"),
        (F.col("events") / F.col("repo_events")).alias("portion"),
        F.col("account").alias("target"),
        count_shards("account_degree").alias("target_shards"),
    )
    num_partitions = choose_partition_count(
        events.sparkSession, 2 * graph.edges.count()
    )
    arcs = arcs.repartition(num_partitions, "node", "shard").persist()

    scores = graph.nodes.select(
        "node",
        count_shards("degree").alias("shards"),
        F.lit(uniform_score).alias("score"),
    )
    next_score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("portion")
    )
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    try:
        for iteration in range(1, iterations + 1):
            replicated_scores = scores.withColumn("shard", shard_ids).hint(
                "shuffle_hash"
            )
            scores = (
                arcs.join(replicated_scores, ["node", "shard"])
                .groupBy(
                    F.col("target").alias("node"),
                    F.col("target_shards").alias("shards"),
                )
                .agg(next_score.alias("score"))
            )
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                scores = materialize(scores)
    finally:
        arcs.unpersist()
    return graph.nodes.join(scores, "node").select(
        "node_kind", "name", "total_events", "score"
    )
