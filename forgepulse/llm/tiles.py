"""Compare bucket members pairwise, in tiles of bounded size.

Both near-duplicate operators hash their items into overlapping buckets. Each bucket is split into
blocks, and a tile compares two blocks as matrices, so a large bucket is spread over many tasks.
Pairs are never materialized as rows: a tile emits a count and one spanning link per linked item.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.batches import iter_sorted_groups
from forgepulse.llm.classes import LINK_SCHEMA, find_component_roots
from forgepulse.operators.partitioning import spread
from forgepulse.scratch import materialize

NO_CLIQUE = 0

_TILE_KEYS = ("bucket", "low_block", "high_block")

# Takes a bucket and the rows of two blocks, and returns a boolean matrix of candidate pairs to
# verify. A pair that shares several buckets must be flagged in only one of them.
CandidateFilter = Callable[[int, pa.RecordBatch, pa.RecordBatch], np.ndarray]
# Takes the rows of two blocks and returns a boolean matrix of pairs that are similar enough.
Verifier = Callable[[pa.RecordBatch, pa.RecordBatch], np.ndarray]


def assign_tiles(members: DataFrame, block_capacity: int) -> DataFrame:
    """Explode each (``bucket``, ``id``) membership into one row per tile it belongs to.

    ``places`` is the block capacity a member uses. Members of the same ``clique`` are known to be
    linked and are never compared with each other. Buckets that contain only one clique or a
    single member produce no tiles.
    """
    groups = members.groupBy("bucket", "clique").agg(
        F.count("*").alias("count"),
        F.ceil(F.sum("places") / block_capacity).alias("blocks"),
    )
    other_groups = groups.toDF("bucket", "other_clique", "other_count", "other_blocks")
    needs_self_comparison = (F.col("clique") == NO_CLIQUE) & (F.col("count") > 1)
    group_pairs = groups.join(other_groups, "bucket").filter(
        needs_self_comparison | (F.col("clique") != F.col("other_clique"))
    )
    block_id, other_block_id = (
        F.shiftleft(F.col(clique_col).cast("long"), 32) + block
        for clique_col, block in (
            ("clique", F.pmod(F.xxhash64("id"), F.col("blocks"))),
            ("other_clique", F.col("other_block")),
        )
    )
    return (
        members.join(materialize(group_pairs), ["bucket", "clique"])
        .withColumn(
            "other_block", F.explode(F.sequence(F.lit(0), F.col("other_blocks") - 1))
        )
        .select(
            "bucket",
            F.least(block_id, other_block_id).alias("low_block"),
            F.greatest(block_id, other_block_id).alias("high_block"),
            (block_id > other_block_id).alias("in_high_block"),
            "id",
        )
    )


def _partition_by_tile(rows: DataFrame) -> DataFrame:
    return spread(rows, *_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "in_high_block")


def _iter_tile_pairs(
    batches: Iterable[pa.RecordBatch], pair_filter: CandidateFilter
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield the rows and the left and right pair indices of each tile with matching pairs."""
    for (bucket, low_block, high_block), tile_batches in iter_sorted_groups(
        batches, _TILE_KEYS
    ):
        first, *rest = tile_batches
        rows = pa.concat_batches([first, *rest]) if rest else first
        if low_block == high_block:
            left, right = np.nonzero(pair_filter(bucket, rows, rows))
            left, right = left[left < right], right[left < right]
        else:
            split_index = rows["in_high_block"].false_count
            if split_index in (0, len(rows)):
                continue
            left, right = np.nonzero(
                pair_filter(bucket, rows[:split_index], rows[split_index:])
            )
            right = right + split_index
        if len(left):
            yield rows, left, right


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int = 4096
) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def filter_candidate_rows(
    tiled_rows: DataFrame, candidate_filter: CandidateFilter
) -> DataFrame:
    """Keep rows with a candidate match in their tile. Only these need their full content loaded."""

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, left, right in _iter_tile_pairs(batches, candidate_filter):
            is_candidate = np.zeros(len(rows), bool)
            is_candidate[left] = is_candidate[right] = True
            yield rows.take(np.flatnonzero(is_candidate))

    candidate_rows = _partition_by_tile(tiled_rows).mapInArrow(
        lambda batches: _coalesce_batches(filter_batches(batches)), tiled_rows.schema
    )
    return materialize(candidate_rows)


def verify_candidate_links(
    candidate_rows: DataFrame, candidate_filter: CandidateFilter, verifier: Verifier
) -> DataFrame:
    """Verify candidate pairs and summarize their links. Each row represents ``weight`` copies."""

    def verify_pairs(
        bucket: int, left: pa.RecordBatch, right: pa.RecordBatch
    ) -> np.ndarray:
        return candidate_filter(bucket, left, right) & verifier(left, right)

    def summarize_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, left, right in _iter_tile_pairs(batches, verify_pairs):
            ids = rows["id"].to_numpy()
            weights = rows["weight"].to_numpy()
            n_links = np.zeros(len(rows), np.int64)
            np.add.at(n_links, left, weights[right])
            np.add.at(n_links, right, weights[left])
            order = np.argsort(ids)
            rank = np.argsort(order)
            root_ids = ids[order][
                find_component_roots(len(rows), rank[left], rank[right])
            ][rank]
            is_linked = n_links > 0
            columns = {"id": ids, "n_links": n_links, "reaches": root_ids}
            yield pa.record_batch(
                {name: values[is_linked] for name, values in columns.items()}
            )

    return _partition_by_tile(candidate_rows).mapInArrow(
        lambda batches: _coalesce_batches(summarize_links(batches)), LINK_SCHEMA
    )


def count_clique_links(items: DataFrame) -> DataFrame:
    """Count intra-clique links from (``id``, ``weight``, ``clique``) without comparing pairs."""
    members = items.filter(F.col("clique") != NO_CLIQUE).select(
        "id", "weight", "clique"
    )
    cliques = members.groupBy("clique").agg(
        F.sum("weight").alias("size"), F.min("id").alias("reaches")
    )
    return members.join(materialize(cliques), "clique").select(
        "id", (F.col("size") - F.col("weight")).alias("n_links"), "reaches"
    )
