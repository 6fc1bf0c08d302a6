"""Shortest-path distance from each repository to the watch list, via shared contributors.

Breadth-first search takes one iteration per step, and an activity graph usually needs only a few.
A long search indicates chains of low-degree nodes. These are contracted by a constant factor per
iteration, preserving all distances, and the search finishes on the contracted graph.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.graph.activity import ENDPOINT_COLUMNS, ActivityGraph, symmetrize_pairs
from forgepulse.operators.dedup import first_per_key
from forgepulse.scratch import frees_scratch, materialize, scratch_folder

# Sort key for the routes to a node: shortest first, with ties broken by the lowest source id.
_ROUTE_COLUMNS = ("steps", "source")

# Contraction stops once an iteration would remove no more than this fraction of the nodes.
_MIN_CONTRACTION_RATIO = 0.05


def _extend_routes(routes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Extend each route along every outgoing arc of its last node."""
    steps = F.col("steps") + F.col("length")
    return (
        arcs.join(routes, "node")
        .select("neighbour", steps, "source")
        .toDF("node", *_ROUTE_COLUMNS)
    )


def _remove_nodes(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    for endpoint in ENDPOINT_COLUMNS:
        edges = edges.join(
            nodes.select(F.col("node").alias(endpoint)), endpoint, "anti"
        )
    return edges


def _breadth_first_search(
    edges: DataFrame, sources: DataFrame, max_steps: int
) -> DataFrame:
    """Return the shortest route to every node within ``max_steps`` of a source.

    The graph is bipartite, so a level's neighbours are all in the previous or next level and no
    visited set is needed.
    """
    arcs = symmetrize_pairs(edges, ENDPOINT_COLUMNS)
    levels_dir = scratch_folder(edges.sparkSession)
    frontier = materialize(
        sources.select("node", F.col("node").alias("source")), f"{levels_dir}/steps=0"
    )
    prev_frontier = frontier.limit(0)
    for steps in range(1, max_steps + 1):
        if frontier.isEmpty():
            break
        next_frontier = (
            arcs.join(frontier, "node")
            .groupBy(F.col("neighbour").alias("node"))
            .agg(F.min("source").alias("source"))
            .join(prev_frontier, "node", "anti")
        )
        prev_frontier = frontier
        frontier = materialize(next_frontier, f"{levels_dir}/steps={steps}")
    return edges.sparkSession.read.parquet(levels_dir)


def _contract_chains(
    edges: DataFrame, protected_nodes: DataFrame
) -> tuple[DataFrame, list[DataFrame]]:
    """Contract nodes with at most two neighbours, except for ``protected_nodes``.

    Returns the remaining edges and, for each iteration, the arcs into the nodes it removed. A node
    is removed only if its hash is below its neighbours', so adjacent nodes are never removed in
    the same iteration.
    """
    incoming_arcs_by_iteration = []
    for salt in count():
        arc = F.struct("neighbour", "length")
        node_hash, neighbour_hash = (
            F.xxhash64(endpoint, F.lit(salt)) for endpoint in ENDPOINT_COLUMNS
        )
        is_removable = (F.count("*") <= 2) & (node_hash < F.min(neighbour_hash))
        nodes = materialize(
            symmetrize_pairs(edges, ENDPOINT_COLUMNS)
            .groupBy("node")
            .agg(
                F.min(arc).alias("a"), F.max(arc).alias("b"), is_removable.alias("goes")
            )
            .join(protected_nodes, "node", "anti")
        )
        removable_nodes = nodes.filter("goes")
        if removable_nodes.count() <= _MIN_CONTRACTION_RATIO * nodes.count():
            return edges, incoming_arcs_by_iteration
        outgoing_arcs = removable_nodes.select(
            F.col("node").alias("gone"), F.inline(F.array("a", "b"))
        )
        incoming_arcs_by_iteration.append(
            outgoing_arcs.toDF("neighbour", "node", "length")
        )
        shortcuts = removable_nodes.filter(F.col("a") != F.col("b")).select(
            "a.neighbour", "b.neighbour", F.col("a.length") + F.col("b.length")
        )
        edges = materialize(
            _remove_nodes(edges, removable_nodes)
            .select(F.least(*ENDPOINT_COLUMNS), F.greatest(*ENDPOINT_COLUMNS), "length")
            .union(shortcuts)
            .toDF(*ENDPOINT_COLUMNS, "length")
            .groupBy(*ENDPOINT_COLUMNS)
            .agg(F.min("length").alias("length"))
        )


def _finish_search(edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the shortest route to every node reachable from the routes in ``frontier``."""
    edges, incoming_arcs_by_iteration = _contract_chains(
        materialize(edges.withColumn("length", F.lit(1))), frontier
    )
    arcs = symmetrize_pairs(edges, ENDPOINT_COLUMNS)
    routes = improved_routes = frontier
    while not improved_routes.isEmpty():
        extended_routes = _extend_routes(improved_routes, arcs).withColumn(
            "is_new", F.lit(True)
        )
        candidates = routes.withColumn("is_new", F.lit(False)).unionByName(
            extended_routes
        )
        routes = materialize(
            first_per_key(candidates, ["node"], [*_ROUTE_COLUMNS, "is_new"])
        )
        improved_routes = routes.filter("is_new")
    routes = routes.drop("is_new")
    for incoming_arcs in reversed(incoming_arcs_by_iteration):
        restored_routes = first_per_key(
            _extend_routes(routes, incoming_arcs), ["node"], _ROUTE_COLUMNS
        )
        routes = materialize(routes.unionByName(restored_routes))
    return routes


@frees_scratch
def watchlist_distance(
    events: DataFrame, watch_list: DataFrame, plain_steps: int = 30
) -> DataFrame:
    """Return each repository's ``nearest_watched`` repository and the distance to it in ``hops``.

    A hop is two steps: repository to account to repository. Chains are contracted after
    ``plain_steps`` steps of breadth-first search, which affects performance but not the result.
    """
    graph = ActivityGraph.of(events)
    edges = (
        graph.edges.filter(F.col("account_degree") > 1)
        .select("repo", "account")
        .toDF(*ENDPOINT_COLUMNS)
    )
    sources = graph.repos.join(
        watch_list.select(F.col("repo_name").alias("name")), "name", "semi"
    )

    routes = _breadth_first_search(edges, sources, plain_steps)
    frontier = routes.filter(F.col("steps") == plain_steps)
    if not frontier.isEmpty():
        visited = routes.filter(F.col("steps") < plain_steps)
        routes = visited.unionByName(
            _finish_search(_remove_nodes(edges, visited), frontier)
        )

    named_routes = graph.with_names(routes, source="nearest_watched")
    return graph.repos.join(named_routes, "node", "left").select(
        F.col("name").alias("repo_name"),
        (F.col("steps") / 2).cast("int").alias("hops"),
        "nearest_watched",
    )
