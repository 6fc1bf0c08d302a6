"""Word shingle sets, their MinHash signatures, and exact pairwise intersection sizes."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from forgepulse.llm.batches import as_lists, as_ragged, run_starts, iter_text_slices
from forgepulse.llm.frames import filter_by_keys
from forgepulse.llm.hashing import mix64, window_hashes

SIGNATURE_LENGTH = 128

_PERMUTATIONS = (
    mix64(np.arange(SIGNATURE_LENGTH, dtype=np.uint64)).astype(np.uint32) | 1
)
_SHINGLE_BATCH_SIZE = 1024
_COLUMN_BATCH_SIZE = 4096


def compute_shingle_sets(texts: Sequence[bytes | None], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    A text with fewer words yields a single shingle, and a text with no words yields none.
    """

    def pad_words(words: list[bytes]) -> list[bytes]:
        return words + [b""] * (width - len(words)) if 0 < len(words) < width else words

    (hashes,), n_words = window_hashes(
        (pad_words((t or b"").split()) for t in texts), width, lanes=1
    )
    ends = np.cumsum(np.maximum(n_words - width + 1, 0))
    sorted_hashes = map(np.sort, np.split(hashes.view(np.int64), ends)[:-1])
    return [shingles[run_starts(shingles)] for shingles in sorted_hashes]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature. The share of matching positions estimates Jaccard similarity."""
    values = shingles.astype(np.uint32)[:, None]
    min_hashes = np.full(SIGNATURE_LENGTH, 2**32 - 1, np.uint32)
    for start in range(0, len(values), _SHINGLE_BATCH_SIZE):
        permuted = values[start : start + _SHINGLE_BATCH_SIZE] * _PERMUTATIONS
        np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
    return (min_hashes ^ min_hashes >> 16).astype(np.int16)


def compute_text_sketch(text: Column, width: int) -> Column:
    """Compute the shingle set's ``size``, ``signature`` and ``fingerprint`` (null if empty)."""

    @F.arrow_udf("fingerprint binary, size int, signature array<smallint>")
    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            shingle_sets = compute_shingle_sets(texts, width)
            fingerprints = [
                xxh3_128_digest(s.tobytes()) if len(s) else None for s in shingle_sets
            ]
            signatures = np.concatenate(
                [signature(shingles) for shingles in shingle_sets]
            )
            fields = {
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "size": pa.array(map(len, shingle_sets), pa.int32()),
                "signature": as_lists(
                    signatures, [SIGNATURE_LENGTH] * len(shingle_sets)
                ),
            }
            yield pa.record_batch(fields).to_struct_array()

    return compute_sketches.asNondeterministic()(text)


def _shingle_column(text: Column, width: int) -> Column:
    @F.arrow_udf("array<long>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_slices(batches):
            shingle_sets = compute_shingle_sets(texts, width)
            yield as_lists(
                np.concatenate(shingle_sets),
                [len(shingles) for shingles in shingle_sets],
            )

    return compute_shingles.asNondeterministic()(text)


def join_texts(items: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each item to its ``text`` on ``locator``."""
    matched_texts = filter_by_keys(
        texts, F.col("locator"), items.select("locator"), "semi"
    )
    return items.join(matched_texts.dropDuplicates(["locator"]), "locator")


def with_shingles(items: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Add a ``shingles`` column with each item's full shingle set."""
    joined = join_texts(items, texts)
    return joined.withColumn("shingles", _shingle_column(F.col("text"), width)).drop(
        "text"
    )


def count_signature_matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching positions for every pair of ``left`` and ``right`` signatures."""
    counts = np.empty((len(left), len(right)), np.uint8)
    for start in range(0, len(left), 32):
        matches = left[start : start + 32, None] == right
        counts[start : start + 32] = matches.view(np.uint8).sum(axis=2, dtype=np.uint8)
    return counts


def compute_intersection_sizes(
    left: pa.Array, right: pa.Array, below: int | None = None
) -> np.ndarray:
    """Compute pairwise intersection sizes, counting only elements less than ``below`` if given.

    Multiplies two incidence matrices, restricted to the elements that occur on both sides.
    """
    (left_values, left_sizes), (right_values, right_sizes) = as_ragged(left), as_ragged(
        right
    )
    sorted_values = np.sort(left_values)
    if left is right:
        shared = sorted_values[1:][sorted_values[1:] == sorted_values[:-1]]
    else:
        shared = sorted_values[
            _find_sorted_indices(sorted_values, np.sort(right_values)) >= 0
        ]
    shared = shared[run_starts(shared)]
    if below is not None:
        shared = shared[shared < below]

    counts = np.zeros((len(left_sizes), len(right_sizes)), np.int32)
    if len(shared):
        left_entries = _entries(left_values, left_sizes, shared)
        right_entries = (
            left_entries
            if left is right
            else _entries(right_values, right_sizes, shared)
        )
        for start in range(0, len(shared), _COLUMN_BATCH_SIZE):
            stop = min(start + _COLUMN_BATCH_SIZE, len(shared))
            left_block = _build_incidence_matrix(
                *left_entries, len(left_sizes), start, stop
            )
            right_block = _build_incidence_matrix(
                *right_entries, len(right_sizes), start, stop
            )
            counts += (left_block @ right_block.T).astype(np.int32)
    return counts


def _find_sorted_indices(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def _entries(
    values: np.ndarray, sizes: np.ndarray, shared: np.ndarray
) -> tuple[np.ndarray, ...]:
    rows = np.repeat(np.arange(len(sizes)), sizes)
    columns = _find_sorted_indices(values, shared)
    return rows[columns >= 0], columns[columns >= 0]


def _build_incidence_matrix(
    rows: np.ndarray, columns: np.ndarray, n_sets: int, start: int, stop: int
) -> np.ndarray:
    in_range = (columns >= start) & (columns < stop)
    matrix = np.zeros((n_sets, stop - start), np.float32)
    matrix[rows[in_range], columns[in_range] - start] = 1
    return matrix
