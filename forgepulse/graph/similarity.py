"""Exact set-similarity join on repositories' contributors, without an all-pairs comparison.

A self-join on account is quadratic in the highest account degree, so accounts are split in two.
*Ordinary* accounts have a low degree, so their self-join is linear in the number of edges.

The repositories of high-degree accounts (*hubs*) are grouped instead. Each repository belongs to a
*subset group* (``team``) for every subset of its ``TEAM_HUBS`` highest-degree hubs. Two that share
no other hubs are both in the group for exactly the hubs they share, so no comparison is needed and
the cost is linear for any combination of hubs.

To cover the remaining hubs, a repository belongs to one *prefix group* (``circle``) per hub: the
repositories with that hub and the same higher-degree hubs. Only prefix groups are compared, in
tiles, regardless of how many repositories they contain. No pair is missed, because two repositories
match on their lowest-degree common hub, and their prefixes up to it contain all their shared hubs.
"""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.graph.activity import ActivityGraph, symmetrize_pairs
from forgepulse.operators.partitioning import spread
from forgepulse.operators.ranking import top_per_group
from forgepulse.scratch import frees_scratch, materialize

# An account in more repositories than this is a hub. Affects performance but not the result.
HUB_DEGREE = 128
# Hubs per repository used for subset groups, and prefix groups per tile side. Performance only.
TEAM_HUBS = 8
_TILE_CIRCLES = 512

_PAIR_COLUMNS = ("a", "b", "size_a", "size_b")
_GROUP_COLUMNS = ("circle_a", "circle_b")


def _jaccard() -> Column:
    return F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))


def _alias_pair_side(rows: DataFrame, side: str) -> DataFrame:
    """Rename columns for one side of a pair, e.g. ``repo`` to ``a`` and ``size`` to ``size_a``."""
    renames = {"repo": side, "size": f"size_{side}", "circle": f"circle_{side}"}
    return rows.withColumnsRenamed(renames)


class _ContributorOverlaps:
    """Counts shared contributors between repositories with at least ``min_size`` contributors.

    The search targets pairs with at least ``min_shared`` common contributors and a Jaccard index
    of at least ``min_similarity``.
    """

    def __init__(
        self,
        graph: ActivityGraph,
        min_size: int,
        min_shared: int,
        hub_degree: int,
        min_similarity: float = 0.0,
    ):
        edges = graph.edges.withColumnRenamed("repo_degree", "size").filter(
            (F.col("size") >= min_size) & (F.col("account_degree") > 1)
        )
        self._min_shared = min_shared
        self._min_similarity = min_similarity
        self._ordinary_edges = edges.filter(F.col("account_degree") <= hub_degree)
        self._hub_edges = edges.filter(F.col("account_degree") > hub_degree)
        self.has_hubs = not self._hub_edges.isEmpty()

    @cached_property
    def _placed_edges(self) -> DataFrame:
        """Hub edges with their rank in the repository (``place``) and prefix group (``circle``).

        A group id is a ``(place, repo)`` struct that denotes the first ``place`` hubs of ``repo``.
        Prefixes are matched by a 128-bit digest, so their hubs are never collected into one row.
        """
        degree_window = Window.partitionBy("repo").orderBy(
            F.desc("account_degree"), "account"
        )
        digest_parts = [
            F.bit_xor(F.xxhash64(F.lit(salt), "account")).over(degree_window)
            for salt in (0, 1)
        ]
        hashed_edges = materialize(
            self._hub_edges.select(
                "repo",
                "size",
                "account",
                F.row_number().over(degree_window).alias("place"),
                F.lead("account").over(degree_window).isNull().alias("is_quietest"),
                F.struct(*digest_parts).alias("digest"),
            )
        )
        group_ids = hashed_edges.groupBy("digest").agg(
            F.min(F.struct("place", "repo")).alias("circle")
        )
        return materialize(
            hashed_edges.join(materialize(group_ids), "digest").drop("digest")
        )

    def _could_suffice(self, overlap: Column) -> Column:
        return (overlap >= self._min_shared) & (
            overlap / F.col("size") >= self._min_similarity
        )

    @cached_property
    def _team_members(self) -> DataFrame:
        """Members of the subset groups that contain more than one repository.

        ``shared`` is the group's hub count. ``circle`` is its id: a representative ``repo`` and,
        stored as a negative ``place``, the bitmask that selects the subset from that repo's hubs.
        """
        sorted_hubs = F.sort_array(F.collect_list(F.struct("place", "account")))[
            "account"
        ]
        bitmask = F.col("bits")
        num_subsets = F.pow(2, F.size("hubs")).cast("int")
        hub_subsets = materialize(
            self._placed_edges.filter(F.col("place") <= TEAM_HUBS)
            .groupBy("repo", "size")
            .agg(sorted_hubs.alias("hubs"))
            .withColumn("bits", F.explode(F.sequence(F.lit(1), num_subsets - 1)))
            .filter(self._could_suffice(F.bit_count(bitmask)))
            .withColumn(
                "hubs", F.filter("hubs", lambda _, index: F.getbit(bitmask, index) == 1)
            )
        )
        group_id = F.min(F.struct((-bitmask).alias("place"), "repo")).alias("circle")
        subset_groups = (
            hub_subsets.groupBy("hubs")
            .agg(group_id, F.count("*").alias("repos"))
            .filter("repos > 1")
        )
        members = hub_subsets.join(materialize(subset_groups), "hubs")
        return materialize(
            members.select("circle", "repo", "size", F.size("hubs").alias("shared"))
        )

    @property
    def members(self) -> DataFrame:
        """Every prefix or subset group (``circle``) with each member ``repo`` and its ``size``."""
        columns = ["circle", "repo", "size"]
        return self._placed_edges.select(columns).unionByName(
            self._team_members.select(columns)
        )

    def _shared_hubs(self, group_pairs: DataFrame) -> DataFrame:
        """Count each pair's common hubs by looking up the shorter prefix's hubs in the longer."""
        shorter = F.least(*_GROUP_COLUMNS)
        longer = F.greatest(*_GROUP_COLUMNS)
        hubs = self._placed_edges.select("repo", "place", "account")
        return (
            group_pairs.select(*_GROUP_COLUMNS)
            .distinct()
            .withColumn("repo", shorter["repo"])
            .withColumn("place", F.explode(F.sequence(F.lit(1), shorter["place"])))
            .join(hubs, ["repo", "place"])
            .select(*_GROUP_COLUMNS, longer["repo"].alias("repo"), "account")
            .join(hubs, ["repo", "account"])
            .filter(F.col("place") <= longer["place"])
            .groupBy(*_GROUP_COLUMNS)
            .agg(F.count("*").alias("shared_hubs"))
        )

    def ordinary_pairs(self) -> DataFrame:
        """Return pairs ``a < b`` with a common non-hub account; ``shared`` also counts hubs."""
        edges = self._ordinary_edges.select("repo", "size", "account")
        pairs = (
            _alias_pair_side(edges, "a")
            .join(_alias_pair_side(edges, "b"), "account")
            .filter(F.col("a") < F.col("b"))
            .groupBy(*_PAIR_COLUMNS)
            .agg(F.count("*").alias("shared"))
        )
        if self.has_hubs:
            full_prefixes = self._placed_edges.filter("is_quietest").select(
                "repo", "circle"
            )
            pairs_with_groups = materialize(
                pairs.join(_alias_pair_side(full_prefixes, "a"), "a", "left").join(
                    _alias_pair_side(full_prefixes, "b"), "b", "left"
                )
            )
            hub_counts = materialize(self._shared_hubs(pairs_with_groups.dropna()))
            pairs = pairs_with_groups.join(
                hub_counts, list(_GROUP_COLUMNS), "left"
            ).select(
                *_PAIR_COLUMNS,
                (F.col("shared") + F.zeroifnull("shared_hubs")).alias("shared"),
            )
        return pairs.filter(F.col("shared") >= self._min_shared)

    def circle_candidates(self) -> DataFrame:
        """Return candidate pairs of prefix groups that end in the same hub.

        The first prefix is longer than ``TEAM_HUBS``, so subset groups don't cover it. Each side is
        hashed into blocks, and every pair of blocks (a tile) gets its own join key.
        """
        eligible_edges = self._placed_edges.filter(self._could_suffice(F.col("place")))
        min_repo_size = F.min("size").alias("size")
        prefix_groups = materialize(
            eligible_edges.groupBy("circle", "account").agg(min_repo_size)
        )
        is_long_prefix = F.col("circle.place") > TEAM_HUBS
        block_counts = prefix_groups.groupBy("account").agg(
            F.ceil(F.count_if(is_long_prefix) / _TILE_CIRCLES).alias("blocks_a"),
            F.ceil(F.count("*") / _TILE_CIRCLES).alias("blocks_b"),
        )
        prefix_groups = prefix_groups.join(
            materialize(block_counts.filter(F.col("blocks_a") > 0)), "account"
        )
        tile_keys = ["account", "block_a", "block_b"]

        def replicate_to_tiles(
            rows: DataFrame, side: str, other_side: str
        ) -> DataFrame:
            block_id = F.pmod(F.xxhash64("circle"), f"blocks_{side}").alias(
                f"block_{side}"
            )
            other_block_ids = F.explode(
                F.sequence(F.lit(0), F.col(f"blocks_{other_side}") - 1)
            )
            rows = rows.select(
                "account",
                "circle",
                "size",
                block_id,
                other_block_ids.alias(f"block_{other_side}"),
            )
            return spread(_alias_pair_side(rows, side), *tile_keys)

        return (
            replicate_to_tiles(prefix_groups.filter(is_long_prefix), "a", "b")
            .join(replicate_to_tiles(prefix_groups, "b", "a"), tile_keys)
            .withColumn("shared", F.least("circle_a.place", "circle_b.place"))
            .filter(
                (F.col("circle_a") >= F.col("circle_b"))
                & (_jaccard() >= self._min_similarity)
            )
        )

    def circle_pairs(self) -> DataFrame:
        """Return ordered prefix group pairs with enough ``shared`` hubs, plus subset self-pairs."""
        hub_counts = self._shared_hubs(self.circle_candidates()).toDF(
            *_GROUP_COLUMNS, "shared"
        )
        prefix_pairs = symmetrize_pairs(
            hub_counts.filter(F.col("shared") >= self._min_shared), _GROUP_COLUMNS
        )
        subset_pairs = self._team_members.select("circle", "circle", "shared").toDF(
            *prefix_pairs.columns
        )
        return materialize(prefix_pairs.unionByName(subset_pairs).distinct())


def _merge_hub_pairs(pairs: DataFrame, hub_pairs: DataFrame) -> DataFrame:
    """Union and deduplicate pairs, keeping the highest ``shared`` count; lower ones are partial."""
    all_pairs = pairs.unionByName(hub_pairs.select(pairs.columns))
    return all_pairs.groupBy(*_PAIR_COLUMNS).agg(F.max("shared").alias("shared"))


@frees_scratch
def related_repositories(
    events: DataFrame,
    top_n: int = 10,
    min_shared: int = 2,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return each repository's nearest neighbours by the Jaccard index of their contributors."""
    graph = ActivityGraph.of(events)
    overlaps = _ContributorOverlaps(graph, min_shared, min_shared, hub_degree)
    pairs = symmetrize_pairs(
        overlaps.ordinary_pairs(), ("a", "b"), ("size_a", "size_b")
    )
    if overlaps.has_hubs:
        # Among repositories sharing the same number of hubs with a group, the smallest are the most
        # similar. Keeping top_n + 1 is enough, as one of them may be the repository itself.
        def keep_smallest_repos(rows: DataFrame, *keys: str) -> DataFrame:
            return materialize(
                top_per_group(rows, keys, ["size_b", "b"], top_n + 1, "rank")
            )

        smallest_members = keep_smallest_repos(
            _alias_pair_side(overlaps.members, "b"), "circle_b"
        )
        candidates = keep_smallest_repos(
            overlaps.circle_pairs().join(smallest_members, "circle_b"),
            "circle_a",
            "shared",
        )
        hub_pairs = _alias_pair_side(overlaps.members, "a").join(candidates, "circle_a")
        pairs = _merge_hub_pairs(pairs, hub_pairs.filter(F.col("a") != F.col("b")))

    order_cols = [F.desc("jaccard"), F.desc("shared"), "b"]
    ranked = top_per_group(
        pairs.withColumn("jaccard", _jaccard()), ["a"], order_cols, top_n, "rank"
    )
    return graph.with_names(ranked, a="repo_name", b="related_repo").select(
        "repo_name",
        "related_repo",
        F.col("rank").alias("neighbour_rank"),
        F.col("shared").alias("shared_contributors"),
        "jaccard",
    )


@frees_scratch
def similar_repositories(
    events: DataFrame,
    min_similarity: float = 0.2,
    min_contributors: int = 5,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return all repository pairs with a Jaccard index of at least ``min_similarity``.

    Repositories with fewer than ``min_contributors`` contributors are excluded.
    """
    overlap_lower_bound = 2 * min_contributors * min_similarity / (1 + min_similarity)
    is_similar = _jaccard() >= min_similarity
    graph = ActivityGraph.of(events)
    min_shared = math.ceil(round(overlap_lower_bound, 9))
    overlaps = _ContributorOverlaps(
        graph, min_contributors, min_shared, hub_degree, min_similarity
    )
    pairs = overlaps.ordinary_pairs().filter(is_similar)
    if overlaps.has_hubs:
        # Filter on similarity per group and size, so only qualifying repository pairs are built.
        members = overlaps.members
        sizes = materialize(members.drop("repo").distinct())
        repo_group_pairs = (
            overlaps.circle_pairs()
            .join(_alias_pair_side(sizes, "a"), "circle_a")
            .filter(F.col("shared") / F.col("size_a") >= min_similarity)
            .join(_alias_pair_side(sizes, "b"), "circle_b")
            .filter(is_similar)
            .join(_alias_pair_side(members, "a"), ["circle_a", "size_a"])
        )
        hub_pairs = spread(repo_group_pairs, "a").join(
            _alias_pair_side(members, "b"), ["circle_b", "size_b"]
        )
        pairs = _merge_hub_pairs(pairs, hub_pairs.filter(F.col("a") < F.col("b")))

    return graph.with_names(pairs, a="repo_a", b="repo_b").select(
        "repo_a",
        "repo_b",
        F.col("size_a").alias("contributors_a"),
        F.col("size_b").alias("contributors_b"),
        _jaccard().alias("similarity"),
    )
