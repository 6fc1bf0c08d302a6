"""Recommend repositories to contributors using item-to-item collaborative filtering.

Each account links its primary repository to every other one it contributes to, in both directions.
This uses every edge while keeping the model size linear in the number of edges, even for very
high-degree accounts. A candidate is scored by its highest weighted similarity to any of the
account's repositories, or by popularity alone if that is higher.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.events import created_between, is_contribution
from forgepulse.graph.activity import ActivityGraph, symmetrize_pairs
from forgepulse.operators.ranking import add_row_numbers, top_per_group
from forgepulse.scratch import materialize, scratch_scope
from forgepulse.session import run_concurrently
from forgepulse.sources.outputs import RunOutput

_ROUNDING_SCALE = 1e10

_EDGE_KEYS = ["account", "repo"]
_NAME_COLUMNS = {"account": "actor_login", "repo": "repo_name"}


def _round_score(total: Column) -> Column:
    """Round a total so that floating-point summation order does not affect tie-breaking."""
    return F.rint(total * _ROUNDING_SCALE) / _ROUNDING_SCALE


def _compute_edge_weights(graph: ActivityGraph) -> DataFrame:
    """Compute each edge's ``weight``, ``share`` of the account total, and account's ``main`` edge."""
    edges = graph.edges.select(
        *_EDGE_KEYS, "repo_degree", F.log1p("events").alias("weight")
    )
    # On equal weights, prefer the lower-degree repository: it is more informative about the account.
    precedence = F.struct("weight", -F.col("repo_degree"), -F.col("repo"))
    accounts = edges.groupBy("account").agg(
        _round_score(F.sum("weight")).alias("total"),
        F.max_by(F.struct("repo", "repo_degree", "weight"), precedence).alias("main"),
    )
    share = (F.col("weight") / F.col("total")).alias("share")
    return materialize(edges.join(materialize(accounts), "account").select("*", share))


def _compute_repo_similarities(
    weighted_edges: DataFrame, popularity: Column
) -> DataFrame:
    """Compute each ``source`` repo's similarities (``strength``) and neighbour count (``ties``)."""
    pairs = weighted_edges.filter(F.col("repo") != F.col("main.repo")).select(
        F.col("main.repo").alias("source"),
        F.col("main.repo_degree").alias("source_degree"),
        "repo",
        "repo_degree",
        (F.col("share") * F.col("main.weight")).alias("vote"),
    )
    pairs = materialize(
        symmetrize_pairs(pairs, ("source", "repo"), ("source_degree", "repo_degree"))
        .groupBy("source", "repo", "repo_degree")
        .agg(_round_score(F.sum("vote")).alias("votes"))
    )
    source_totals = pairs.groupBy("source").agg(
        F.sum("votes").alias("cast"), F.count("*").alias("ties")
    )
    # Adding 1 to the denominator shrinks the scores of sources with little total weight.
    similarity = _round_score(F.col("votes") / (F.col("cast") + 1) + popularity).alias(
        "strength"
    )
    pairs_with_totals = pairs.join(materialize(source_totals), "source")
    return materialize(pairs_with_totals.select("source", "repo", "ties", similarity))


def _get_similar_candidates(
    graph: ActivityGraph, popularity: Column, top_n: int
) -> DataFrame:
    """For each edge, return at least the ``top_n`` most similar repositories new to the account.

    Less similar neighbours cannot reach the account's final list. If an edge's nearest neighbours
    are already in the account's history, the search widens until it has enough or exhausts them.
    """
    weighted_edges = _compute_edge_weights(graph)
    similarities = _compute_repo_similarities(weighted_edges, popularity)
    pending_edges = weighted_edges.select(
        "account", F.col("repo").alias("source"), "share"
    )
    known_edges = graph.edges.select(*_EDGE_KEYS, F.lit(True).alias("is_known"))
    candidate_dfs, max_rank = [], 3 * top_n
    while True:
        neighbours = top_per_group(
            similarities, ["source"], [F.desc("strength"), "repo"], max_rank, "rank"
        )
        candidates = pending_edges.join(materialize(neighbours), "source")
        candidates = materialize(candidates.join(known_edges, _EDGE_KEYS, "left"))
        is_new = F.col("is_known").isNull()
        score = (F.col("share") * F.col("strength")).alias("score")
        candidate_dfs.append(candidates.filter(is_new).select(*_EDGE_KEYS, score))
        pending_edges = materialize(
            candidates.filter(F.col("ties") > max_rank)
            .groupBy(pending_edges.columns)
            .agg(F.count_if(is_new).alias("new"))
            .filter(F.col("new") < top_n)
            .drop("new")
        )
        if pending_edges.isEmpty():
            return reduce(DataFrame.unionByName, candidate_dfs)
        max_rank *= 8


def _get_popular_candidates(graph: ActivityGraph, top_n: int) -> DataFrame:
    """Return the ``top_n`` repositories by contributor count that are new to each account.

    In the popularity ranking, these lie within ``top_n`` positions after the start or after one of
    the account's own repositories. Their rank is at most ``top_n`` plus the account's degree.
    """
    repos = graph.repos.select("node", "degree").toDF("repo", "repo_degree")
    ranking = materialize(
        add_row_numbers(repos, [F.desc("repo_degree"), "repo"], "rank")
    )
    within_limit = F.col("rank") <= F.col("account_degree") + top_n
    rank_cols = ("account", "account_degree", "rank")
    known_ranks = (
        graph.edges.join(ranking, "repo").filter(within_limit).select(*rank_cols)
    )
    start_ranks = (
        graph.accounts.select("node", "degree", F.lit(0))
        .toDF(*rank_cols)
        .unionByName(known_ranks)
    )
    next_ranks = F.explode(F.sequence(F.col("rank") + 1, F.col("rank") + top_n))
    candidate_ranks = (
        start_ranks.withColumn("rank", next_ranks)
        .filter(within_limit)
        .subtract(known_ranks)
    )
    top_ranks = top_per_group(candidate_ranks, ["account"], ["rank"], top_n, "position")
    return materialize(
        top_ranks.join(ranking, "rank").select(*_EDGE_KEYS, "repo_degree")
    )


def recommend(events: DataFrame, top_n: int = 10) -> tuple[DataFrame, DataFrame]:
    """Return ``top_n`` new repositories per account, along with a popularity-only baseline."""
    graph = ActivityGraph.of(events)
    popularity = F.col("repo_degree") / max(graph.edges.count(), 1)
    similar, popular = run_concurrently(
        events.sparkSession,
        [
            lambda: _get_similar_candidates(graph, popularity, top_n),
            lambda: _get_popular_candidates(graph, top_n),
        ],
    )
    candidates = similar.unionByName(
        popular.select(*_EDGE_KEYS, popularity.alias("score"))
    )
    scored = candidates.groupBy(_EDGE_KEYS).agg(F.max("score").alias("score"))
    top_candidates = top_per_group(
        scored, ["account"], [F.desc("score"), "repo"], top_n, "position"
    )
    return (
        graph.with_names(top_candidates, **_NAME_COLUMNS).select(
            "actor_login", "position", "repo_name", "score"
        ),
        graph.with_names(popular, **_NAME_COLUMNS).select("actor_login", "repo_name"),
    )


def _count_hits(
    events: DataFrame, cutoff: date, **recommendations: DataFrame
) -> dict[str, int]:
    """Count existing accounts that contributed to a repository new to them from ``cutoff`` onward.

    For each set of ``recommendations``, also count how many of these accounts had at least one hit.
    """
    join_keys = list(_NAME_COLUMNS.values())

    def get_interactions(start: date | None, end: date | None) -> DataFrame:
        contributions = events.filter(is_contribution() & created_between(start, end))
        return contributions.select(join_keys).distinct()

    history = get_interactions(None, cutoff)
    new_interactions = materialize(
        get_interactions(cutoff, None)
        .join(history, join_keys, "anti")
        .join(
            materialize(history.select("actor_login").distinct()), "actor_login", "semi"
        )
    )
    metric_dfs = {"testable_accounts": new_interactions}
    metric_dfs |= {
        name: df.join(new_interactions, join_keys, "semi")
        for name, df in recommendations.items()
    }
    account_counts = [
        df.agg(F.count_distinct("actor_login")).scalar() for df in metric_dfs.values()
    ]
    return dict(
        zip(metric_dfs, events.sparkSession.range(1).select(account_counts).first())
    )


def backtest(events: DataFrame, cutoff: date, output: RunOutput) -> DataFrame:
    """Generate recommendations from events before ``cutoff`` and report hits on later events."""
    with scratch_scope(events.sparkSession):
        recommendations, baseline = recommend(
            events.filter(created_between(None, cutoff))
        )
        recommendations = output.write("recommendations", recommendations)
        metrics = _count_hits(
            events, cutoff, hits=recommendations, popularity_hits=baseline
        )
    output.report("recommendation_quality", metrics)
    return recommendations
