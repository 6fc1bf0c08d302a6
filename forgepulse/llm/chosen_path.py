"""Jaccard self-join of documents using Chosen Path (Christiani, Pagh and Sivertsen, 2018).

Each run starts with all shingle sets in one bucket and splits it on a few sampled tokens, so
collision probability tracks similarity. Oversized buckets are split recursively, on tokens
resampled per bucket. Small buckets are compared by brute force: first by signature, then exactly.
All runs needed for the target recall share the same Spark jobs.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.batches import as_matrix, as_ragged
from forgepulse.llm.classes import assign_clusters, collapse_exact_duplicates
from forgepulse.llm.frames import filter_by_keys, text_bytes
from forgepulse.llm.shingles import (
    SIGNATURE_LENGTH,
    count_signature_matches,
    compute_intersection_sizes,
    compute_text_sketch,
    with_shingles,
)
from forgepulse.llm.templates import assign_cliques
from forgepulse.llm.tiles import (
    NO_CLIQUE,
    count_clique_links,
    assign_tiles,
    filter_candidate_rows,
    verify_candidate_links,
)
from forgepulse.scratch import frees_scratch, materialize

_BRANCHES = 2
# Path depth is chosen to break up a bucket of all sets even at this pairwise similarity.
_BACKGROUND_SIMILARITY = 0.5
_MIN_DEPTH = 3
# A set occupies one block slot per this many shingles, which bounds a tile's memory.
_SHINGLES_PER_SLOT = 1024
_SLOTS_PER_BLOCK = 256


@dataclass(frozen=True)
class PathPlan:
    """Bucket split parameters and run count for a target recall at a similarity threshold."""

    tokens_per_step: int
    depth: int
    runs: int
    min_agreement: int

    @classmethod
    def reaching(
        cls, recall: float, threshold: float, n_sets: int, bucket_limit: int
    ) -> "PathPlan":
        """Build a plan that meets ``recall`` for pairs at ``threshold`` split to full depth."""
        matches = np.arange(SIGNATURE_LENGTH + 1)
        binom_coeffs = np.array(
            [math.comb(SIGNATURE_LENGTH, int(k)) for k in matches], float
        )
        match_pmf = binom_coeffs * threshold**matches * (1 - threshold) ** matches[::-1]
        min_agreement = int(np.argmax(np.cumsum(match_pmf) > (1 - recall) / 100))

        # Use the most tokens for which a pair at the threshold averages at least one shared branch.
        n_tokens = max(
            (n for n in range(1, 9) if _BRANCHES * threshold**n >= 1), default=1
        )
        steps = math.log(
            bucket_limit / max(n_sets, 1), _BACKGROUND_SIMILARITY**n_tokens
        )
        depth = max(_MIN_DEPTH, math.ceil(steps))

        p_survival = 1.0
        for _ in range(depth):
            p_survival = (
                1
                - (1 - (matches / SIGNATURE_LENGTH) ** n_tokens * p_survival)
                ** _BRANCHES
            )
        p_survival[:min_agreement] = 0
        for runs in range(1, 1000):
            if match_pmf @ (1 - p_survival) ** runs <= 1 - recall:
                return cls(n_tokens, depth, runs, min_agreement)
        raise ValueError(
            f"a recall of {recall} is out of reach at a threshold of {threshold}"
        )

    def children(self, bucket: Column, signature: Column) -> Column:
        """Return the child buckets of ``bucket`` that a set with ``signature`` is assigned to."""

        def hash_branch(branch: int) -> Column:
            draws = (
                F.hash(bucket, F.lit(branch), F.lit(n))
                for n in range(self.tokens_per_step)
            )
            sampled = (
                F.get(signature, F.pmod(draw, F.lit(SIGNATURE_LENGTH)))
                for draw in draws
            )
            return F.xxhash64(bucket, F.lit(branch), *sampled)

        return F.array(*map(hash_branch, range(_BRANCHES)))

    def candidates(
        self, bucket: int, left: pa.RecordBatch, right: pa.RecordBatch
    ) -> np.ndarray:
        """Return a mask of pairs with similar signatures whose first shared bucket is this one."""
        signatures = (as_matrix(side["signature"]) for side in (left, right))
        is_similar = count_signature_matches(*signatures) >= self.min_agreement
        return is_similar & (
            compute_intersection_sizes(
                *_get_column_pair("leaves", left, right), below=bucket
            )
            == 0
        )


def _get_column_pair(
    name: str, left: pa.RecordBatch, right: pa.RecordBatch
) -> tuple[pa.Array, pa.Array]:
    column = left[name]
    return column, column if left is right else right[name]


def _row_locator(id_col: str, text_col: str) -> Column:
    """Hash the id and text into a row lookup key that works with duplicate or null ids."""
    return F.xxhash64(id_col, text_col)


def _build_leaf_buckets(
    items: DataFrame, plan: PathPlan, bucket_limit: int
) -> DataFrame:
    """Return the leaf bucket memberships for brute-force comparison, excluding singletons.

    Clique members need no comparison with each other, so they don't count towards ``bucket_limit``.
    Buckets still oversized at maximum depth hold mutually similar sets and also become leaves.
    """
    run_id = F.explode(F.sequence(F.lit(1), F.lit(plan.runs)))
    to_split = items.withColumn("bucket", run_id)
    non_clique_count = F.count_if(F.col("clique") == NO_CLIQUE).alias("loose")
    leaves = []
    for depth in count(1):
        children = plan.children(F.col("bucket"), F.col("signature"))
        members = to_split.select(
            F.explode(children).alias("bucket"), "id", "clique", "places"
        )
        bucket_stats = materialize(
            members.groupBy("bucket")
            .agg(F.count("*").alias("size"), non_clique_count)
            .filter(F.col("size") > 1)
        )
        members_with_stats = materialize(members.join(bucket_stats, "bucket"))
        needs_split = (F.col("loose") > bucket_limit) & F.lit(depth < plan.depth)
        leaves.append(members_with_stats.filter(~needs_split).select(members.columns))
        if bucket_stats.filter(needs_split).isEmpty():
            return reduce(DataFrame.union, leaves)
        to_split = (
            members_with_stats.filter(needs_split)
            .select("bucket", "id")
            .join(items, "id")
        )
        to_split = materialize(to_split)


@frees_scratch
def _cluster_documents(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    bucket_limit: int = 1024,
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 < recall < 1 and width > 0):
        raise ValueError("need 0 < threshold <= 1, 0 < recall < 1 and a positive width")
    locator = _row_locator(id_col, text_col).alias("locator")
    text = text_bytes(text_col)
    texts = docs.select(locator, text.alias("text"))
    rows = docs.select(
        F.col(id_col).alias("key"),
        locator,
        compute_text_sketch(text, width).alias("sketch"),
    )
    rows = materialize(rows.select("key", "locator", "sketch.*"))

    items = collapse_exact_duplicates(rows, "locator", "size", "signature")
    n_items = items.count()
    items = assign_cliques(items, n_items, texts, width, threshold)
    plan = PathPlan.reaching(recall, threshold, n_items, bucket_limit)
    slots = F.ceil(F.col("size") / _SHINGLES_PER_SLOT).alias("places")
    leaves = _build_leaf_buckets(
        items.select("id", "clique", "signature", slots), plan, bucket_limit
    )

    sketches = leaves.groupBy("id").agg(F.collect_list("bucket").alias("leaves"))
    sketches = sketches.join(items.select("id", "signature"), "id")
    tile_members = assign_tiles(leaves, min(bucket_limit, _SLOTS_PER_BLOCK))
    candidates = filter_candidate_rows(
        tile_members.join(sketches, "id"), plan.candidates
    )
    to_verify = materialize(
        items.select("id", "locator", "weight").join(candidates, "id", "semi")
    )

    def meets_threshold(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        left_sets, right_sets = _get_column_pair("shingles", left, right)
        intersection = compute_intersection_sizes(left_sets, right_sets)
        union = (
            as_ragged(left_sets)[1][:, None] + as_ragged(right_sets)[1] - intersection
        )
        return intersection / union >= threshold

    candidates = candidates.join(
        with_shingles(to_verify, texts, width).drop("locator"), "id"
    )
    links = verify_candidate_links(candidates, plan.candidates, meets_threshold).union(
        count_clique_links(items)
    )
    return assign_clusters(rows.select("key", "locator", "fingerprint"), items, links)


def jaccard_join(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Link documents with similar word shingle sets and cluster them by connected component.

    Returns one row per input row: its id, ``class_id`` (the smallest id in its cluster, including
    its own) and ``n_links`` (the number of directly linked rows, including exact duplicates).
    Every link is verified exactly, up to 64-bit hash collisions. The options are:

    * ``width`` (5): words per shingle. Case and punctuation are preserved.
    * ``threshold`` (0.8): the minimum Jaccard similarity for a link.
    * ``recall`` (0.999): the minimum probability of finding a link. It is far higher for most.
    * ``bucket_limit`` (1024): the size above which a bucket is split.

    A text shorter than one shingle matches only texts with the same words, and long texts are
    never truncated. Null and empty texts match nothing. Duplicate rows are counted individually,
    and ``class_id`` is null only if every id in the cluster is null. Other columns are ignored,
    and empty input returns no rows.
    """
    clusters = _cluster_documents(docs, id_col, text_col, **options)
    return clusters.select(F.col("key").alias(id_col), "class_id", "n_links")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Keep one row per ``jaccard_join`` cluster, the one with the smallest id, with all columns."""
    linked = _cluster_documents(docs, id_col, text_col, **options).filter(
        F.col("n_links") > 0
    )
    row_counts = linked.groupBy("label", "key", "locator").count()
    min_row = F.min(F.struct(F.col("key").isNull(), "key", "locator", "count")).alias(
        "first"
    )
    canonical = row_counts.groupBy("label").agg(min_row)
    canonical = materialize(canonical.select("first.locator", "first.count"))

    locator = _row_locator(id_col, text_col)
    to_drop = linked.select("locator").join(
        canonical.filter(F.col("count") == 1), "locator", "anti"
    )
    unique_docs = filter_by_keys(docs, locator, materialize(to_drop.distinct()), "anti")
    duplicated = canonical.filter(F.col("count") > 1).select("locator")
    if duplicated.isEmpty():
        return unique_docs
    deduped = filter_by_keys(docs, locator, duplicated, "semi").dropDuplicates(
        [id_col, text_col]
    )
    return unique_docs.unionByName(deduped)
