"""Near-duplicate embedding detection using binary codes, verified on the original vectors.

Every distinct vector is indexed in several hash tables, each keyed by a substring of its code
(multi-index hashing; Norouzi, Punjani and Fleet, 2012). Only codes are shuffled to the buckets. A
full vector is joined in only where its code is within the Hamming radius of another.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.batches import as_lists, as_matrix
from forgepulse.llm.binary_codes import BinaryCoder, extract_bit_substrings
from forgepulse.llm.classes import (
    LINK_SCHEMA,
    assign_clusters,
    collapse_exact_duplicates,
)
from forgepulse.llm.samples import bounded_sample
from forgepulse.llm.tiles import (
    NO_CLIQUE,
    CandidateFilter,
    count_clique_links,
    assign_tiles,
    filter_candidate_rows,
    verify_candidate_links,
)
from forgepulse.llm.vectors import (
    split_by_dimension,
    is_valid_vector,
    l2_normalize,
    to_scaled_matrix,
)
from forgepulse.scratch import frees_scratch, materialize

# The key width targets about this many vectors per bucket. A bucket id's top bits identify its table.
_BUCKET_ROWS = 32
_TABLE_SHIFT = 48

_ROW_BATCH_SIZE = 2048
_MAX_CLIQUES = 64
_MIN_CLIQUE_SAMPLE = 8


def _find_clique_centres(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized centres of the largest near-duplicate groups in the sample."""
    sample_f32 = sample.astype(np.float32)
    adjacency = np.vstack(
        [chunk @ sample_f32.T >= threshold for chunk in np.array_split(sample_f32, 8)]
    )
    centres = []
    while len(centres) < _MAX_CLIQUES:
        members = np.flatnonzero(adjacency[adjacency.sum(axis=1).argmax()])
        if len(members) < _MIN_CLIQUE_SAMPLE:
            break
        centres.append(sample[members].mean(axis=0))
        adjacency[members] = adjacency[:, members] = False
    return l2_normalize(np.reshape(centres, (-1, sample.shape[1])))


def _assign_cliques(
    unit_vectors: np.ndarray, centres: np.ndarray, threshold: float
) -> np.ndarray:
    """Assign each vector to the first centre within half the threshold angle, if any.

    All vectors assigned to the same centre are guaranteed to be pairwise linked.
    """
    cliques = np.full(len(unit_vectors), NO_CLIQUE, np.int32)
    if len(centres):
        in_clique = unit_vectors @ centres.T > math.sqrt((1 + threshold) / 2) + 1e-9
        cliques[:] = np.where(
            in_clique.any(axis=1), in_clique.argmax(axis=1) + 1, NO_CLIQUE
        )
    return cliques


def _encode(
    vector: Column, coder: BinaryCoder, centres: np.ndarray, threshold: float
) -> Column:
    @F.arrow_udf("code array<tinyint>, buckets array<long>, clique int")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                unit_vectors = l2_normalize(
                    to_scaled_matrix(batch[start : start + _ROW_BATCH_SIZE])
                )
                bits = coder.bits(unit_vectors)
                codes = np.packbits(bits, axis=1).view(np.int8)
                buckets = coder.keys(bits) | np.arange(coder.tables) << _TABLE_SHIFT
                fields = {
                    "code": as_lists(
                        codes.ravel(), [codes.shape[1]] * len(unit_vectors)
                    ),
                    "buckets": as_lists(
                        buckets.ravel(), [coder.tables] * len(unit_vectors)
                    ),
                    "clique": _assign_cliques(unit_vectors, centres, threshold),
                }
                yield pa.record_batch(fields).to_struct_array()

    return encode.asNondeterministic()(vector)


def _hamming_candidates(key_width: int, radius: int) -> CandidateFilter:
    def find_candidates(
        bucket: int, left: pa.RecordBatch, right: pa.RecordBatch
    ) -> np.ndarray:
        left_bits, right_bits = (
            np.unpackbits(as_matrix(side["code"]).view(np.uint8), axis=1)
            for side in (left, right)
        )
        left_signs, right_signs = (
            np.float32(2) * side - 1 for side in (left_bits, right_bits)
        )
        is_candidate = left_signs @ right_signs.T >= left_bits.shape[1] - 2 * radius
        if left is right:
            np.fill_diagonal(is_candidate, False)
        if is_candidate.any():
            table = bucket >> _TABLE_SHIFT
            earlier_table_keys = (
                extract_bit_substrings(side, table, key_width).T
                for side in (left_bits, right_bits)
            )
            for left_keys, right_keys in zip(*earlier_table_keys):
                is_candidate &= left_keys[:, None] != right_keys
        return is_candidate

    return find_candidates


def _find_similarity_links(
    items: DataFrame,
    threshold: float,
    recall: float,
    sample_size: int,
    block_rows: int,
    seed: int,
) -> DataFrame:
    n_items = items.count()
    sample = bounded_sample(
        items.select("vector"), F.col("vector"), sample_size, n_items
    )
    sample = l2_normalize(to_scaled_matrix(sample["vector"].combine_chunks()))
    centres = _find_clique_centres(sample, threshold)
    # Replace each clique with its centre so it can't dominate the principal components and bias the bits.
    sample = np.vstack(
        [sample[_assign_cliques(sample, centres, threshold) == NO_CLIQUE], centres]
    )
    key_width = max(0, round(math.log2(n_items / _BUCKET_ROWS)))
    coder = BinaryCoder.fit(sample, key_width, threshold, recall, seed)

    encoded = _encode(F.col("vector"), coder, centres, threshold).alias("encoded")
    codes = materialize(
        items.select("id", "weight", encoded).select("id", "weight", "encoded.*")
    )
    bucket_members = codes.select(
        F.explode("buckets").alias("bucket"), "id", "clique", F.lit(1).alias("places")
    )
    candidate_filter = _hamming_candidates(coder.width, coder.radius)
    tiled = assign_tiles(bucket_members, block_rows).join(
        codes.select("id", "code"), "id"
    )
    candidates = filter_candidate_rows(tiled, candidate_filter).join(
        items.select("id", "weight", "vector"), "id"
    )

    def is_similar(left: pa.RecordBatch, right: pa.RecordBatch) -> np.ndarray:
        left_vectors = to_scaled_matrix(left["vector"])
        right_vectors = to_scaled_matrix(right["vector"])
        norm_products = np.outer(
            np.linalg.norm(left_vectors, axis=1), np.linalg.norm(right_vectors, axis=1)
        )
        return left_vectors @ right_vectors.T / norm_products >= threshold

    return verify_candidate_links(candidates, candidate_filter, is_similar).union(
        count_clique_links(codes)
    )


@frees_scratch
def embedding_near_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.95,
    recall: float = 0.999,
    sample_size: int = 4096,
    block_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``threshold`` and find connected components.

    Returns one row per input row: its id, ``n_links`` (the number of other rows directly linked to
    it), ``component_id`` (the smallest id in its component) and ``kept`` (whether that id is its
    own). Every link is verified in double precision. A pair exactly at the threshold is found with
    probability of about ``recall``, and more similar pairs with higher probability. The codes are
    learned from at most ``sample_size`` vectors, and all vectors are indexed.

    Vectors that are null, zero or contain a null or non-finite component are never linked. Cosine
    similarity is undefined across dimensions, so each dimension gets its own codes and hash tables.
    Duplicate rows count individually. ``component_id`` is null only if all ids in the component are
    null. Extra columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall <= 1):
        raise ValueError("need 0 < threshold < 1 and 0 < recall <= 1")
    vector = F.col(vector_col)
    hash_halves = (
        F.xxhash64(F.lit(half), vector).alias(half) for half in ("high", "low")
    )
    fingerprinted = vectors.select(
        F.col(id_col).alias("key"),
        F.when(is_valid_vector(vector), F.struct(*hash_halves)).alias("fingerprint"),
        vector.alias("vector"),
    )
    items = collapse_exact_duplicates(fingerprinted, "vector")
    links = vectors.sparkSession.createDataFrame([], LINK_SCHEMA).limit(0)
    for group in split_by_dimension(items, F.col("vector"), F.count("*") > 1):
        links = links.union(
            _find_similarity_links(
                group, threshold, recall, sample_size, block_rows, seed
            )
        )
    return assign_clusters(fingerprinted.drop("vector"), items, links).select(
        F.col("key").alias(id_col),
        "n_links",
        F.col("class_id").alias("component_id"),
        F.col("key").eqNullSafe(F.col("class_id")).alias("kept"),
    )
