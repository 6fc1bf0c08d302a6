"""Group near-duplicates of common templates into cliques that need no pairwise comparison."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.batches import as_matrix, iter_text_slices
from forgepulse.llm.samples import bounded_sample
from forgepulse.llm.shingles import (
    SIGNATURE_LENGTH,
    count_signature_matches,
    compute_shingle_sets,
    signature,
    with_shingles,
    join_texts,
)
from forgepulse.llm.tiles import NO_CLIQUE
from forgepulse.scratch import materialize

# Limits on the signatures sampled to find templates and the texts used to build each one. They
# affect only performance: sets with no clique are still compared in tiles as usual.
_TEMPLATE_SAMPLE_SIZE = 2048
_REPRESENTATIVES_PER_TEMPLATE = 9
_MAX_TEMPLATES = 32
_MAX_TEMPLATE_SHINGLES = 30_000


def _sample_representatives(
    items: DataFrame, n_items: int, radius: float
) -> list[tuple[int, int]]:
    """Return (clique, id) pairs for a few representatives of each large cluster in a sample."""
    eligible = items.filter(F.col("size") <= _MAX_TEMPLATE_SHINGLES)
    eligible = eligible.select("id", "signature", "fingerprint")
    sample = bounded_sample(
        eligible, F.col("fingerprint"), _TEMPLATE_SAMPLE_SIZE, n_items
    )
    if not len(sample):
        return []
    ids = sample["id"].to_numpy()
    signatures = as_matrix(sample["signature"].combine_chunks())
    is_similar = (
        count_signature_matches(signatures, signatures)
        >= (1 - 2 * radius) * SIGNATURE_LENGTH
    )
    representatives = []
    for clique in range(1, _MAX_TEMPLATES + 1):
        cluster = np.flatnonzero(is_similar[is_similar.sum(axis=1).argmax()])
        if len(cluster) < max(
            _REPRESENTATIVES_PER_TEMPLATE, _TEMPLATE_SAMPLE_SIZE // 100
        ):
            break
        representatives += [
            (clique, int(member_id))
            for member_id in ids[cluster[:_REPRESENTATIVES_PER_TEMPLATE]]
        ]
        is_similar[cluster] = is_similar[:, cluster] = False
    return representatives


def _build_templates(
    items: DataFrame,
    representatives: list[tuple[int, int]],
    texts: DataFrame,
    width: int,
) -> list[np.ndarray]:
    """Return, for each cluster, the shingles present in a majority of its representatives."""
    selected = items.sparkSession.createDataFrame(
        representatives, "clique int, id long"
    )
    selected = items.select("id", "locator").join(F.broadcast(selected), "id")
    exploded = with_shingles(selected, texts, width).withColumn(
        "shingle", F.explode("shingles")
    )
    shingle_counts = exploded.groupBy("clique", "shingle").count()
    majority = shingle_counts.filter(
        2 * F.col("count") > _REPRESENTATIVES_PER_TEMPLATE
    ).groupBy("clique")
    majority = (
        majority.agg(F.collect_list("shingle").alias("shingles"))
        .toArrow()
        .sort_by("clique")
    )
    return [np.sort(shingles.values.to_numpy()) for shingles in majority["shingles"]]


def assign_cliques(
    items: DataFrame, n_items: int, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Assign a ``clique`` to sets close enough to a common template to all match each other.

    Jaccard distance satisfies the triangle inequality, so two sets within half the maximum
    distance of a template are guaranteed to be linked.
    """
    radius = (1 - threshold) / 2
    representatives = _sample_representatives(items, n_items, radius)
    templates = (
        _build_templates(items, representatives, texts, width)
        if representatives
        else []
    )
    if not templates:
        return items.withColumn("clique", F.lit(NO_CLIQUE))
    broadcast_templates = items.sparkSession.sparkContext.broadcast(templates)
    template_signatures = np.array([signature(template) for template in templates])

    @F.arrow_udf("int")
    def find_candidate_clique(signatures: pa.Array) -> pa.Array:
        match_counts = count_signature_matches(
            as_matrix(signatures), template_signatures
        )
        is_similar = match_counts.max(axis=1) >= threshold * SIGNATURE_LENGTH
        return pa.array(
            np.where(is_similar, match_counts.argmax(axis=1) + 1, NO_CLIQUE), pa.int32()
        )

    def is_within_radius(clique: int, shingles: np.ndarray) -> bool:
        template = broadcast_templates.value[clique - 1]
        n_shared = len(np.intersect1d(template, shingles, assume_unique=True))
        return n_shared / (len(template) + len(shingles) - n_shared) > 1 - radius

    @F.arrow_udf("boolean")
    def verify_membership(cliques: pa.Array, text_array: pa.Array) -> pa.Array:
        shingle_sets = (
            shingles
            for batch in iter_text_slices([text_array])
            for shingles in compute_shingle_sets(batch, width)
        )
        return pa.array(
            map(is_within_radius, cliques.to_pylist(), shingle_sets), pa.bool_()
        )

    candidates = items.select(
        "id", "locator", find_candidate_clique("signature").alias("clique")
    )
    candidates = materialize(candidates).filter(F.col("clique") != NO_CLIQUE)
    is_member = verify_membership.asNondeterministic()("clique", "text")
    members = (
        join_texts(candidates, texts)
        .withColumn("confirmed", is_member)
        .filter("confirmed")
    )
    assigned = items.join(members.select("id", "clique"), "id", "left")
    return materialize(assigned.fillna({"clique": NO_CLIQUE}))
