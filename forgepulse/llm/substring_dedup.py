"""Substring deduplication: remove passages that occur more than once in a corpus.

Documents are shuffled once into partitions of a few megabytes, which are then read in three
passes:

1. Each partition counts its windows in a count-min sketch. The merged sketch can only
   overestimate, so a window with a count of one is unique.
2. The remaining windows are grouped by a 128-bit fingerprint to eliminate false positives.
3. The words covered by confirmed duplicate windows are removed.

Each partition emits a window at most once, however often it occurs there. Sketches and fingerprints
are merged through ``relays``, which limits fan-out to about the square root of the partition
count. Results are independent of row order, so task retries are deterministic.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forgepulse.llm.batches import run_starts
from forgepulse.llm.count_min import BLOCK_COLUMNS, ShardedCountMin, range_partition_ids
from forgepulse.llm.frames import column_named, filter_by_keys, text_bytes, word_count
from forgepulse.llm.hashing import window_hashes
from forgepulse.llm.packing import split_bytes, concat_bytes
from forgepulse.llm.relays import MESSAGE_SCHEMA, Network, group_keys, unpack_replies
from forgepulse.scratch import materialize

_SMALL_PARTITION_COUNT = 32
_ROW_BYTES = 32
_DUPLICATE_GROUP_COLUMNS = ("hash", "rows", "bytes")
_RESULT_COLUMNS = ("n_words", "n_removed", "removed_spans")
_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed_spans array<struct<start: long, stop: long>>"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@dataclass(frozen=True)
class _FingerprintQuery:
    """A ``relays.KeyPredicate`` that checks other partitions for the same 128-bit fingerprint."""

    nodes: int

    def homes(self, keys: np.ndarray) -> np.ndarray:
        return range_partition_ids(keys, self.nodes)

    def pack(self, receivers: np.ndarray, keys: np.ndarray) -> pa.Array:
        return split_bytes(keys.T, 16 * run_starts(receivers))

    def unpack(self, payloads: pa.ChunkedArray) -> np.ndarray:
        return concat_bytes(payloads).view(np.uint64).reshape(-1, 2).T

    def answer(self, keys: np.ndarray, is_duplicate: np.ndarray) -> np.ndarray:
        return is_duplicate


def _hash_windows(docs: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    return window_hashes(
        ((t or b"").split() for t in docs["text"].to_pylist()), width, lanes=2
    )


def _flag_candidate_duplicates(
    windows: np.ndarray, estimates: pa.Table, sketch: ShardedCountMin
) -> np.ndarray:
    """Flag a partition's distinct windows that the merged sketch estimates also occur elsewhere."""
    return unpack_replies(estimates)[group_keys(sketch.entries(windows))[2]]


def _find_repeated_spans(is_duplicate: np.ndarray, width: int) -> list[tuple[int, int]]:
    """Return the word spans covered by a text's duplicate windows."""
    starts = np.flatnonzero(is_duplicate)
    if not len(starts):
        return []
    gaps = np.flatnonzero(np.diff(starts) > width)
    first_starts = starts[np.append(0, gaps + 1)]
    last_starts = starts[np.append(gaps, -1)]
    return list(zip(first_starts.tolist(), (last_starts + width).tolist()))


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    return b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )


def _remove_repeated_windows(
    docs: pa.Table, replies: pa.Table, sketch: ShardedCountMin, width: int
) -> pa.Table:
    keys, n_words = _hash_windows(docs, width)
    distinct_keys, is_duplicate, inverse_indices = group_keys(keys)
    is_exact = replies["is_exact"].to_numpy()
    is_candidate = _flag_candidate_duplicates(
        distinct_keys, replies.filter(~is_exact), sketch
    )
    is_duplicate[is_candidate] |= unpack_replies(replies.filter(is_exact))
    masks_by_text = np.split(
        is_duplicate[inverse_indices], np.cumsum(np.maximum(n_words - width + 1, 0))
    )[:-1]
    removed_spans = [_find_repeated_spans(mask, width) for mask in masks_by_text]
    texts_with_spans = zip(docs["text"].to_pylist(), removed_spans)
    return pa.table(
        {
            "others": docs["others"],
            "text": pa.array(
                [
                    _remove_spans(t, spans) if spans else t
                    for t, spans in texts_with_spans
                ],
                "binary",
            ),
            "n_words": n_words,
            "n_removed": [
                sum(stop - start for start, stop in spans) for spans in removed_spans
            ],
            "removed_spans": pa.array(removed_spans, _SPANS_TYPE),
        }
    )


def _deduplicate_in_three_passes(
    rows: DataFrame, network: Network, sketch: ShardedCountMin, width: int
) -> DataFrame:
    node = F.pmod("hash", F.lit(network.nodes)).alias("node")
    partitioned = rows.select(node, "others", "text").repartition(network.nodes, "node")
    fingerprint_query = _FingerprintQuery(network.nodes)

    def cogroup_with_docs(replies: DataFrame):
        return (
            partitioned.toDF(*partitioned.columns)
            .groupBy("node")
            .cogroup(replies.groupBy("node"))
        )

    def send_sketch(docs: pa.Table) -> pa.Table:
        entries = np.sort(sketch.entries(_hash_windows(docs, width)[0]))
        return network.ask(
            sketch, docs["node"][0].as_py(), entries[:, run_starts(*entries)]
        )

    def send_candidates(docs: pa.Table, estimates: pa.Table) -> pa.Table:
        distinct_keys = group_keys(_hash_windows(docs, width)[0])[0]
        candidates = distinct_keys[
            :, _flag_candidate_duplicates(distinct_keys, estimates, sketch)
        ]
        return network.ask(fingerprint_query, docs["node"][0].as_py(), candidates)

    # The final pass reuses the estimates, which take one bit per window.
    sketches = partitioned.groupBy("node").applyInArrow(send_sketch, MESSAGE_SCHEMA)
    estimates = network.replies(sketch, sketches).repartition(network.nodes, "node")
    exact_replies = network.replies(
        fingerprint_query,
        cogroup_with_docs(estimates).applyInArrow(send_candidates, MESSAGE_SCHEMA),
    )
    replies = estimates.withColumn("is_exact", F.lit(False)).union(
        exact_replies.select("*", F.lit(True))
    )
    schema = StructType(
        [*partitioned.drop("node").schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return cogroup_with_docs(replies).applyInArrow(
        lambda docs, node_replies: _remove_repeated_windows(
            docs, node_replies, sketch, width
        ),
        schema,
    )


def _deduplicate_with_skew_handling(
    rows: DataFrame,
    skewed_hashes: DataFrame,
    network: Network,
    sketch: ShardedCountMin,
    width: int,
) -> DataFrame:
    """Deduplicate while avoiding partition skew from many rows with the same id and text.

    Every window in such rows is a duplicate, so they bypass the search. One representative per
    group is enough to detect the passages that other documents share with it.
    """
    skewed, non_skewed = (
        filter_by_keys(rows, F.col("hash"), skewed_hashes, how)
        for how in ("semi", "anti")
    )
    representatives = skewed.select("hash", "text").distinct()
    search_rows = non_skewed.unionByName(representatives, allowMissingColumns=True)
    search_rows = _deduplicate_in_three_passes(search_rows, network, sketch, width)

    text = F.col("text").cast("string")
    n_words = F.col("n_words")
    has_window = n_words >= width
    full_span = F.struct(F.lit(0).cast("long").alias("start"), n_words.alias("stop"))
    skewed_results = skewed.withColumn("n_words", word_count(text)).select(
        "others",
        F.when(has_window, F.regexp_extract(text, r"^[ \t-\r]*", 0))
        .otherwise(text)
        .cast("binary"),
        n_words,
        F.when(has_window, n_words).otherwise(0),
        F.array_compact(F.array(F.when(has_window, full_span))),
    )
    return search_rows.filter(F.col("others").isNotNull()).union(skewed_results)


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 35,
    sketch_depth: int = 2,
    cells_per_byte: float = 1.0,
    partition_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that occurs more than once.

    All occurrences are removed, including those within one document, and duplicates are detected on
    the original input. Each row is returned with its remaining text plus ``n_words``, ``n_removed``
    and ``removed_spans`` (zero-based word indices, ``stop`` exclusive). Whitespace following a
    removed word is also removed; everything else is preserved.

    The sketch has ``sketch_depth`` rows of ``cells_per_byte`` cells per byte of text. These
    settings and ``partition_bytes`` affect performance but never the result.

    Null and empty texts are unchanged and have zero words. Texts shorter than a window are never
    modified, and even a very long text is processed in a single task. Duplicate rows count as
    repeated passages, and ids may be null. Other columns are passed through unless their names
    collide with a result column. Empty input returns no rows.
    """
    if min(width, sketch_depth, cells_per_byte, partition_bytes) <= 0:
        raise ValueError("the width and all sizes must be positive")
    retained_cols = [
        name for name in docs.columns if name.lower() not in _RESULT_COLUMNS
    ]
    passthrough_cols = [
        name for name in retained_cols if name.lower() != text_col.lower()
    ]
    rows = docs.select(
        F.xxhash64(id_col, text_col).alias("hash"),
        F.struct(*map(column_named, passthrough_cols)).alias("others"),
        text_bytes(text_col).alias("text"),
    )
    row_size = F.zeroifnull(F.length("text")) + _ROW_BYTES
    group_stats = materialize(
        rows.groupBy("hash")
        .agg(F.count("*"), F.sum(row_size))
        .toDF(*_DUPLICATE_GROUP_COLUMNS)
    )
    is_skewed = (F.col("rows") > 1) & (F.col("bytes") > partition_bytes)
    total_bytes, n_skewed_groups = group_stats.agg(
        F.sum("bytes"), F.count_if(is_skewed)
    ).first()

    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        min(parallelism, _SMALL_PARTITION_COUNT),
        math.ceil((total_bytes or 0) / partition_bytes),
    )
    network = Network.of_at_least(n_partitions)
    n_blocks = math.ceil(
        cells_per_byte * (total_bytes or 1) / network.nodes / BLOCK_COLUMNS
    )
    sketch = ShardedCountMin(network.nodes, n_blocks, sketch_depth)
    if n_skewed_groups:
        deduplicated = _deduplicate_with_skew_handling(
            rows, group_stats.filter(is_skewed).select("hash"), network, sketch, width
        )
    else:
        deduplicated = _deduplicate_in_three_passes(rows, network, sketch, width)

    text = F.col("text").cast("string")
    restored_cols = [
        (F.col("others")[name] if name in passthrough_cols else text).alias(name)
        for name in retained_cols
    ]
    return deduplicated.select(*restored_cols, *_RESULT_COLUMNS)
