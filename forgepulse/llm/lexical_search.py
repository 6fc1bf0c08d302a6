"""Exact BM25 top-k search that uses sketch-based upper bounds to prune documents.

The index has one row per document: its distinct terms, their impacts, and a max-sketch of the
impacts. Queries are broadcast in blocks of bounded size. Each task looks up all query terms in a
batch of sketches at once to get an upper bound on every score. It then computes exact scores in
descending order of upper bound, until no remaining bound reaches the query's k-th best score.

A large index is searched in parts of increasing size, and each part uses the k-th best scores from
earlier parts as its initial thresholds. The number of documents that reach a threshold therefore
grows logarithmically with the corpus size, rather than with the number of tasks.

Postings are never shuffled by term, so a term that occurs in every document causes no skew.
All scores are integers, so they don't depend on summation order.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgepulse.llm import max_sketch
from forgepulse.llm.batches import as_lists, as_ragged, iter_slice_bounds, run_starts
from forgepulse.llm.chunks import iter_text_batches
from forgepulse.llm.frames import text_bytes
from forgepulse.llm.packing import split_bytes, concat_bytes
from forgepulse.operators.ranking import top_per_group
from forgepulse.scratch import frees_scratch, materialize

# Terms are runs of ASCII letters, ASCII digits and non-ASCII bytes. Only A-Z are lowercased.
# This byte translation table maps separators to 0.
_TERM_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0
    for byte in bytes(range(256)).lower()
)

_BOUND_BATCH_SIZE = 1 << 23
_ENTRY_BATCH_SIZE = 1 << 20
_PART_GROWTH_FACTOR = 8
_MATCH_SCHEMA = "query long, id long, score long"


@dataclass(frozen=True)
class LexicalIndex:
    """Materialized index ``rows`` and the number of ``documents`` with at least one term."""

    rows: DataFrame
    documents: int

    def parts(self, first_documents: int) -> list[DataFrame]:
        """Split the rows by file into parts of geometrically increasing size."""
        steps = int(
            math.log(max(self.documents / first_documents, 1), _PART_GROWTH_FACTOR)
        )
        ends = [_PART_GROWTH_FACTOR**step for step in range(steps + 1)]
        bucket = F.pmod(F.xxhash64("_metadata.file_name"), F.lit(ends[-1]))
        return [
            self.rows.filter((bucket >= lo) & (bucket < hi))
            for lo, hi in pairwise([0, *ends])
        ]


class _Query(NamedTuple):
    """A query's distinct terms, their indices in the block's vocabulary, and their weights."""

    serial: int
    terms: pa.Array
    places: np.ndarray
    weights: np.ndarray


def _find_term_starts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the lowercased bytes, a mask of term starts, and the term count of each text."""
    data = np.frombuffer(
        concat_bytes(pa.chunked_array([texts])).tobytes().translate(_TERM_BYTES),
        np.uint8,
    )
    offsets = np.append(0, np.cumsum(pc.binary_length(texts).to_numpy()))
    follows_boundary = np.append(True, data == 0)
    follows_boundary[offsets] = True
    is_start = follows_boundary[:-1] & (data > 0)
    return data, is_start, np.diff(np.searchsorted(np.flatnonzero(is_start), offsets))


def _count_terms(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct terms, term frequencies, and distinct and total term counts."""
    data, is_start, lengths = _find_term_starts(texts)
    in_term = data > 0
    encoded = split_bytes(
        data[in_term], np.flatnonzero(is_start[in_term])
    ).dictionary_encode()
    keys = np.repeat(np.arange(len(texts)) << 32, lengths) | encoded.indices.to_numpy()
    keys.sort()
    starts = run_starts(keys)
    terms = pa.DictionaryArray.from_arrays(
        keys[starts].astype(np.int32), encoded.dictionary
    )
    n_distinct = np.bincount(keys[starts] >> 32, minlength=len(texts))
    return terms, np.diff(starts, append=len(keys)), n_distinct, lengths


def _corpus_size(texts: DataFrame) -> tuple[int, int]:
    """Count the documents with at least one term, and the total term occurrences."""

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_batches(batches):
            yield pa.array(_find_term_starts(batch)[2])

    lengths = texts.select(count_tokens("text").alias("n"))
    return tuple(
        lengths.agg(F.count_if(F.col("n") > 0), F.zeroifnull(F.sum("n"))).first()
    )


def build_index(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    k1_tenths: int = 8,
    b_percent: int = 75,
    cells_per_term: float = 8,
) -> LexicalIndex:
    """Build a BM25 index over the full text of each document, without a shuffle.

    A term that occurs ``tf`` times in a document of ``n`` terms has the impact
    ``10**9 * tf // (1000 * tf + k1_tenths * m)``. Here ``m`` is ``100 - b_percent`` plus
    ``b_percent * n`` divided by the corpus's mean ``n``, rounded down. Increasing
    ``cells_per_term`` gives a larger index with tighter bounds, but never changes the results.

    Null and empty texts have no terms and are excluded from the statistics. Duplicate rows are
    counted separately. Ids are integers; a document with a null id contributes to the statistics
    but is never returned. Extra columns are ignored, and the input may be empty.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100 or cells_per_term <= 0:
        raise ValueError(
            "need k1_tenths >= 0, 0 <= b_percent <= 100 and cells_per_term > 0"
        )
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), text_bytes(text_col).alias("text")
    )
    n_docs, total_terms = _corpus_size(texts)

    @F.arrow_udf("terms array<binary>, impacts array<int>, sketch binary")
    def build_entries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_batches(batches):
            terms, counts, n_distinct, lengths = _count_terms(batch)
            penalties = [
                b_percent * n * n_docs // max(total_terms, 1) for n in lengths.tolist()
            ]
            norms = np.repeat(100 - b_percent + np.array(penalties), n_distinct)
            impacts = (10**9 * counts // (1000 * counts + k1_tenths * norms)).astype(
                np.int32
            )
            hashes = max_sketch.term_hashes(terms.dictionary).take(
                terms.indices.to_numpy(), axis=1
            )
            fields = {
                "terms": as_lists(terms.dictionary_decode(), n_distinct),
                "impacts": as_lists(impacts, n_distinct),
                "sketch": max_sketch.fold(hashes, impacts, n_distinct, cells_per_term),
            }
            yield pa.record_batch(fields).to_struct_array()

    rows = texts.select(
        "id", build_entries.asNondeterministic()("text").alias("entries")
    )
    rows = rows.select("id", "entries.*").filter(F.size("terms") > 0)
    return LexicalIndex(materialize(rows), n_docs)


def _compute_term_weights(queries: DataFrame, index: LexicalIndex) -> DataFrame:
    """Weight each query's distinct terms by TF-IDF, dropping those that can't affect a score."""

    @F.arrow_udf("array<struct<term: binary, uses: long>>")
    def extract_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_text_batches(batches):
            terms, counts, n_distinct, _ = _count_terms(batch)
            term_counts = pa.record_batch(
                {"term": terms.dictionary_decode(), "uses": counts}
            )
            yield as_lists(term_counts.to_struct_array(), n_distinct)

    tokenized = queries.select(
        "query", extract_terms.asNondeterministic()("text").alias("terms")
    )
    query_terms = materialize(tokenized.select("query", F.inline("terms")))
    doc_freqs = (
        index.rows.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    doc_freqs = materialize(doc_freqs.join(query_terms, "term", "semi"))
    idf = F.floor(
        1000 * F.log(F.lit(2.0 * index.documents + 2) / (2 * F.col("count") + 1))
    )
    weighted = query_terms.join(doc_freqs, "term").withColumn(
        "weight", F.col("uses") * idf
    )
    return materialize(
        weighted.filter(F.col("weight") > 0).select("query", "term", "weight")
    )


class _TopKCollector:
    """Tracks a query's top ``k`` documents scoring at least ``floor``. The smaller id wins ties."""

    def __init__(self, k: int, min_score: int = 1) -> None:
        self.k, self.floor = k, min_score
        self.ids = self.scores = np.zeros(0, np.int64)

    @property
    def threshold(self) -> int:
        """The minimum score a document needs to enter the top ``k``."""
        return self.scores[-1] if len(self.scores) == self.k else self.floor

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        eligible = scores >= self.threshold
        ids = np.append(self.ids, ids[eligible])
        scores = np.append(self.scores, scores[eligible])
        top_k = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[top_k], scores[top_k]


def _exact_scores(docs: pa.RecordBatch, query: _Query) -> np.ndarray:
    impacts, n_terms = as_ragged(docs["impacts"])
    term_indices = (
        pc.index_in(docs["terms"].flatten(), query.terms).fill_null(-1).to_numpy()
    )
    products = np.append(query.weights, 0)[term_indices] * impacts
    return np.add.reduceat(products, np.cumsum(n_terms) - n_terms)


def _rescore(
    docs: pa.RecordBatch, bounds: np.ndarray, query: _Query, collector: _TopKCollector
) -> None:
    """Score candidates in growing batches, highest bound first, until none can enter the top k."""
    candidates = np.flatnonzero(bounds >= collector.threshold)
    candidates = candidates[np.argsort(-bounds[candidates])]
    batch_size = collector.k
    while len(candidates):
        batch = docs.take(candidates[:batch_size])
        collector.offer(batch["id"].to_numpy(), _exact_scores(batch, query))
        candidates = candidates[batch_size:]
        batch_size = 2 * batch_size
        candidates = candidates[bounds[candidates] >= collector.threshold]


def _find_top_k_matches(
    batches: Iterable[pa.RecordBatch],
    block: pa.Table,
    k: int,
    min_scores: dict[int, int],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` matches in the index batches that reach its minimum score."""
    [block] = block.sort_by("query").combine_chunks().to_batches()
    encoded = block["term"].dictionary_encode()
    query_ids = block["query"].to_numpy()
    hashes = max_sketch.term_hashes(encoded.dictionary)
    starts = run_starts(query_ids)
    term_indices = encoded.indices.to_numpy()
    weights = block["weight"].to_numpy()
    queries = [
        _Query(
            query_ids[span.start],
            block["term"][span],
            term_indices[span],
            weights[span],
        )
        for span in map(slice, starts, [*starts[1:], len(block)])
    ]
    collectors = [
        _TopKCollector(k, min_scores.get(query.serial, 1)) for query in queries
    ]

    min_cost = _ENTRY_BATCH_SIZE * hashes.shape[1] // _BOUND_BATCH_SIZE
    for batch in batches:
        costs = pc.max_element_wise(batch["terms"].value_lengths(), min_cost)
        for start, stop in iter_slice_bounds(costs, _ENTRY_BATCH_SIZE):
            levels, order = max_sketch.lookup_impact_bounds(
                batch["sketch"][start:stop], hashes
            )
            docs = batch[start:stop].drop_columns("sketch")
            bounds = np.empty(len(order), np.int64)
            for query, collector in zip(queries, collectors):
                quantized_bounds = np.einsum(
                    "t,td->d", query.weights, levels[query.places]
                )
                bounds[order] = max_sketch.IMPACT_STEP * quantized_bounds
                _rescore(docs, bounds, query, collector)

    yield pa.record_batch(
        {
            "query": np.repeat(
                query_ids[starts], [len(collector.ids) for collector in collectors]
            ),
            "id": np.concatenate([collector.ids for collector in collectors]),
            "score": np.concatenate([collector.scores for collector in collectors]),
        }
    )


def _search_part(
    part: DataFrame, block: Broadcast, k: int, top_k: DataFrame | None
) -> DataFrame:
    """Search one index part and merge its matches into each query's running ``top_k``."""
    min_scores = {}
    if top_k is not None:
        min_scores = dict(
            top_k.filter(F.col("rank") == k).select("query", "score").collect()
        )
    docs = part.filter(F.col("id").isNotNull() & F.lit(len(block.value) > 0))
    matches = docs.mapInArrow(
        lambda batches: _find_top_k_matches(batches, block.value, k, min_scores),
        _MATCH_SCHEMA,
    )
    if top_k is not None:
        matches = matches.unionByName(top_k.drop("rank"))
    return materialize(
        top_per_group(matches, ["query"], [F.desc("score"), "id"], k, "rank")
    )


def _search_block(parts: list[DataFrame], block: pa.Table, k: int) -> DataFrame:
    broadcast_block = parts[0].sparkSession.sparkContext.broadcast(block)
    top_k = None
    try:
        for part in parts:
            top_k = _search_part(part, broadcast_block, k, top_k)
        return top_k
    finally:
        broadcast_block.unpersist()


@frees_scratch
def search(
    queries: DataFrame,
    index: LexicalIndex,
    k: int = 10,
    id_col: str = "item_id",
    text_col: str = "text",
    block_terms: int = 1 << 16,
    first_part_documents: int = 1 << 14,
) -> DataFrame:
    """Return the exact top ``k`` documents for each query by BM25 score.

    A document's score is the sum of weight times impact over the query's terms, including repeats.
    A term that occurs in ``df`` of the ``N`` indexed documents has the weight
    ``floor(1000 * ln((2N+2) / (2df+1)))``. The output has the query id, a 1-based ``rank``,
    ``doc_id`` and ``score``. Only positive scores are returned, and ties are broken by ascending
    ``doc_id``.

    The index is scanned once per query block. A block has about ``block_terms`` terms, or more if
    a single query exceeds that. Neither this nor ``first_part_documents`` affects the results.

    Null and empty queries have no matches, and long queries are not truncated. Each row is a
    separate query, even if its id is null or duplicated. Extra columns are ignored, and empty input
    returns no rows.
    """
    if min(k, block_terms, first_part_documents) < 1:
        raise ValueError("k, block_terms and first_part_documents must be positive")
    query_id = F.monotonically_increasing_id()
    queries = queries.select(query_id, id_col, text_bytes(text_col)).toDF(
        "query", "name", "text"
    )
    queries = materialize(queries)
    terms = _compute_term_weights(queries, index)
    n_blocks = max(1, math.ceil(terms.count() / block_terms))
    block = F.pmod(F.xxhash64("query"), F.lit(n_blocks))
    parts = index.parts(first_part_documents)
    block_results = [
        _search_block(parts, terms.filter(block == block_id).toArrow(), k)
        for block_id in range(n_blocks)
    ]
    return (
        reduce(DataFrame.union, block_results)
        .join(queries, "query")
        .select(
            F.col("name").alias(id_col), "rank", F.col("id").alias("doc_id"), "score"
        )
    )
