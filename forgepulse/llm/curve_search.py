"""Approximate nearest neighbours from shifted space-filling curves (Liao, Lopez and Leutenegger).

All vectors are sorted along several Hilbert curves. A query's candidates are the rows in a window
around its key on each curve, merged and reranked by exact distance. The required window size
depends on the data, so it is calibrated against a brute-force search on a sample of the queries.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.llm.batches import as_lists, run_starts, iter_sorted_groups
from forgepulse.llm.hilbert import Curves
from forgepulse.llm.samples import bounded_sample
from forgepulse.llm.vectors import (
    split_by_dimension,
    to_float64_matrix,
    is_valid_vector,
)
from forgepulse.operators.partitioning import spread
from forgepulse.scratch import frees_scratch, materialize

_BLOCK_ROWS = 2048
_QUERY_BATCH_SIZE = 256
_VALUE_BATCH_SIZE = 1 << 21
_MIN_WINDOW = 64

# ``query`` and ``candidate`` are surrogate keys, which distinguish rows with duplicate ids.
_MATCH_SCHEMA = "query long, query_id long, candidate long, id long, score double"


def _compute_curve_keys(vector: Column, curves: Curves) -> Column:
    @F.arrow_udf("array<long>")
    def compute_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in _slice_batches(batches, _BLOCK_ROWS):
            keys = curves.keys(to_float64_matrix(vectors))
            yield as_lists(keys.ravel(), [keys.shape[1]] * len(keys))

    return compute_keys(vector)


def _slice_batches(batches: Iterable, max_rows: int) -> Iterator:
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch[start : start + max_rows]


def _rerank(
    queries: pa.RecordBatch,
    candidates: pa.RecordBatch,
    k: int,
    window: int | None = None,
) -> pa.RecordBatch:
    """Return each query's ``k`` nearest candidates, optionally within ``window`` of its position.

    A matrix product prunes the candidates, with a tolerance for rounding error. Final scores are
    computed directly from the vector differences.
    """
    query_vectors = to_float64_matrix(queries["vector"])
    vectors = to_float64_matrix(candidates["vector"])
    query_ids = queries["id"].to_numpy()
    ids = candidates["id"].to_numpy()
    eligible = query_ids[:, None] != ids
    if window is not None:
        gaps = (
            queries["position"].to_numpy()[:, None] - candidates["position"].to_numpy()
        )
        eligible &= np.abs(gaps) <= window

    sq_norms = (query_vectors**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
    approx_sq_dist = np.where(
        eligible, sq_norms - 2 * query_vectors @ vectors.T, np.inf
    )
    tolerance = 1e-12 * sq_norms
    kth = min(k, len(ids)) - 1
    upper_bound = np.partition(approx_sq_dist + tolerance, kth, axis=1)[:, kth, None]
    query_idx, row_idx = np.nonzero(
        eligible & ~(approx_sq_dist - tolerance > upper_bound)
    )

    scores = np.empty(len(row_idx))
    chunk_size = max(1, _VALUE_BATCH_SIZE // query_vectors.shape[1])
    for start in range(0, len(row_idx), chunk_size):
        chunk = slice(start, start + chunk_size)
        scores[chunk] = np.sqrt(
            ((query_vectors[query_idx[chunk]] - vectors[row_idx[chunk]]) ** 2).sum(
                axis=1
            )
        )

    serials = candidates["serial"].to_numpy()
    order = np.lexsort((serials[row_idx], ids[row_idx], scores, query_idx))
    starts = run_starts(query_idx)
    rank = np.arange(len(row_idx)) - np.repeat(
        starts, np.diff(starts, append=len(row_idx))
    )
    top_k = order[rank < k]
    return pa.record_batch(
        {
            "query": queries["serial"].to_numpy()[query_idx[top_k]],
            "query_id": query_ids[query_idx[top_k]],
            "candidate": serials[row_idx[top_k]],
            "id": ids[row_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _merge_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches per query. Each task prunes its matches locally first."""
    nearest_first = Window.partitionBy("query").orderBy("score", "id", "candidate")
    ranked = matches.withColumn("rank", F.dense_rank().over(nearest_first))
    return ranked.filter(F.col("rank") <= k).distinct()


def _compute_curve_positions(points: DataFrame) -> DataFrame:
    """Count the corpus rows that precede each point on each ``curve``."""
    sort_cols = ("key", "id", "serial")
    entries = points.select(
        "serial", "id", "is_query", F.posexplode("keys").alias("curve", "key")
    )
    partitioned = entries.repartitionByRange("curve", *sort_cols).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned)
    corpus_count = F.count_if(~F.col("is_query"))

    def preceding_rows(*keys: str) -> Window:
        return Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)

    sizes = partitioned.groupBy("curve", "range").agg(corpus_count.alias("size"))
    offset = F.coalesce(
        F.sum("size").over(preceding_rows("curve").orderBy("range")), F.lit(0)
    )
    offsets = materialize(sizes.select("curve", "range", offset.alias("offset")))
    ranked = partitioned.withColumn(
        "place", corpus_count.over(preceding_rows("curve", "range").orderBy(*sort_cols))
    )
    position = (F.col("offset") + F.col("place")).alias("position")
    return materialize(
        ranked.join(offsets, ["curve", "range"]).select("serial", "curve", position)
    )


def _calibrate_window(
    points: DataFrame, positions: DataFrame, k: int, recall: float, probes: int
) -> int:
    """Return the smallest window that reaches the target ``recall`` on a sample of the queries."""
    queries = points.filter("is_query").select("serial", "id", "vector")
    sample = bounded_sample(queries, F.struct("id", "vector"), probes, queries.count())
    sample = sample.combine_chunks().to_batches()

    def search_brute_force(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for candidates in _slice_batches(batches, 2 * _BLOCK_ROWS):
            yield from (
                _rerank(query_batch, candidates, k)
                for query_batch in _slice_batches(sample, _QUERY_BATCH_SIZE)
            )

    corpus = points.filter(~F.col("is_query")).select("serial", "id", "vector")
    ground_truth = materialize(
        _merge_top_k(corpus.mapInArrow(search_brute_force, _MATCH_SCHEMA), k)
    )
    # At most ``probes`` times ``k`` rows for each curve are broadcast.
    query_positions = positions.toDF("query", "curve", "start").join(
        F.broadcast(ground_truth), "query"
    )
    pair_positions = positions.toDF("candidate", "curve", "end").join(
        F.broadcast(query_positions), ["candidate", "curve"]
    )
    min_gap = F.min(F.abs(F.col("start") - F.col("end"))).alias("gap")
    gaps = (
        pair_positions.groupBy("query", "candidate")
        .agg(min_gap)
        .toArrow()["gap"]
        .to_numpy()
    )
    return int(np.quantile(gaps, recall, method="higher")) if len(gaps) else 0


def _search(
    points: DataFrame, positions: DataFrame, corpus_size: int, k: int, window: int
) -> DataFrame:
    """Split the curves into blocks and score each against the queries whose windows overlap it."""
    radius = F.when(F.col("is_query"), window).otherwise(0)
    first_block = F.floor(
        F.greatest(F.col("position") - radius, F.lit(0)) / _BLOCK_ROWS
    )
    last_block = F.floor(
        F.least(F.col("position") + radius, F.lit(corpus_size - 1)) / _BLOCK_ROWS
    )
    assignments = points.drop("keys").join(positions, "serial")
    assignments = assignments.withColumn(
        "block", F.explode(F.sequence(first_block, last_block))
    )

    def search_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_block, candidates = None, None
        for (*block, is_query), group_batches in iter_sorted_groups(
            batches, ["curve", "block", "is_query"]
        ):
            if not is_query:
                buffered_block = block
                candidates = pa.concat_batches(list(group_batches))
            elif block == buffered_block:
                for queries in _slice_batches(group_batches, _QUERY_BATCH_SIZE):
                    yield _rerank(queries, candidates, k, window)

    assignments = spread(
        assignments.withColumn("is_query", F.col("is_query").cast("int")),
        "curve",
        "block",
    )
    return assignments.sortWithinPartitions("curve", "block", "is_query").mapInArrow(
        search_blocks, _MATCH_SCHEMA
    )


@frees_scratch
def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    curves: int = 8,
    window: int | None = None,
    recall: float = 0.97,
    probes: int = 256,
    sample_size: int = 4096,
    seed: int = 0,
) -> DataFrame:
    """Find each query's approximate ``k`` nearest neighbours in ``corpus`` by Euclidean distance.

    Returns ``query_id``, a 1-based ``rank``, the neighbour's integer id, and ``score``, the exact
    distance in double precision. Ties are broken by the smaller id. Rows with the query's own id
    are excluded, and a query has fewer than ``k`` results only if there are too few eligible rows.

    ``window`` is the number of rows searched on either side on each curve. By default it is
    calibrated to reach ``recall`` on a sample of at most ``probes`` queries. The curves are fitted
    on at most ``sample_size`` vectors, and all vectors are indexed.

    Rows are skipped if the id is null, or if the vector is null, zero or contains a null or
    non-finite component. Distance is undefined across dimensions, so vectors of each dimension are
    indexed and searched separately. Duplicate rows count individually. Extra columns are ignored,
    and empty input returns no rows.
    """
    if min(k, curves, probes, sample_size) < 1:
        raise ValueError("k, curves, probes and sample_size must be positive")
    corpus, queries = (
        df.select(
            F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
        )
        .filter(F.col("id").isNotNull())
        .withColumn("is_query", F.lit(is_query))
        for df, is_query in ((corpus, False), (queries, True))
    )
    vector = F.col("vector")
    valid_df = corpus.union(queries).filter(is_valid_vector(vector))
    neighbours = _merge_top_k(
        corpus.sparkSession.createDataFrame([], _MATCH_SCHEMA).limit(0), k
    )
    for group in split_by_dimension(
        valid_df, vector, F.max("is_query") & ~F.min("is_query")
    ):
        group_corpus = group.filter(~F.col("is_query"))
        corpus_size = group_corpus.count()
        sample = bounded_sample(
            group_corpus, F.struct("id", vector), sample_size, corpus_size
        )
        fitted_curves = Curves.fit(
            to_float64_matrix(sample["vector"].combine_chunks()), curves, seed
        )
        index_cols = {
            "keys": _compute_curve_keys(vector, fitted_curves),
            "serial": F.monotonically_increasing_id(),
        }
        points = materialize(group.withColumns(index_cols))
        positions = _compute_curve_positions(points)
        radius = window
        if radius is None:
            radius = max(
                _MIN_WINDOW, _calibrate_window(points, positions, k, recall, probes)
            )
        neighbours = neighbours.union(
            _merge_top_k(
                _search(points, positions, corpus_size, k, max(radius, k + 1)), k
            )
        )
    return neighbours.select("query_id", "rank", F.col("id").alias(id_col), "score")
