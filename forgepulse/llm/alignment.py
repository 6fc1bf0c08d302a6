"""Token alignment between two tokenizers, e.g. for cross-vocabulary model distillation.

A is a byte-level BPE tokenizer and B a SentencePiece model. Both encode the text with one space
prepended. Their common token boundaries split the text into *groups*, which cover the same bytes
on both sides. The last A token and last B token of a group form a *link*.

Two tokens can end at the same offset only if one's bytes are a suffix of the other's. Regardless of
corpus size, the number of distinct pairs is therefore bounded by the total bytes in the two
vocabularies, plus one per token of A. This bound makes it safe to broadcast the pair counts.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forgepulse.llm.batches import as_ragged, iter_slice_bounds
from forgepulse.llm.chunks import (
    ChunkCache,
    cache_per_worker,
    iter_text_batches,
    read_tokenizer_file,
)
from forgepulse.llm.frames import text_bytes, with_struct_fields
from forgepulse.llm.packing import split_bytes, concat_bytes
from forgepulse.llm.token_spans import ByteLevelSpans, PieceSpans, TokenBatch

# The ids of both sides; each group's number of A tokens, B tokens and bytes; and each group's link.
_CHUNK_FIELDS = ("a_ids", "b_ids", "a_sizes", "b_sizes", "byte_sizes")
FIELDS = (*_CHUNK_FIELDS, "links")
_ALIGNMENT_SCHEMA = (
    ", ".join(f"{name} array<int>" for name in _CHUNK_FIELDS) + ", links array<long>"
)

# A link packs both token ids into one integer: a_id << LINK_SHIFT | b_id.
LINK_SHIFT = 32

MAX_PAIRS = 8_000_000
_LINK_BATCH_SIZE = 1 << 20

_SPACE = ord(" ")
# Bytes that can't start whitespace. In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
_IS_WORD_START = (np.arange(256) > _SPACE) & ~np.isin(
    np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3]
)


def _chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each non-empty text and split before each single space preceding a word.

    No token of either side crosses these boundaries. Also returns each text's chunk offsets.
    """
    prefixed = pc.if_else(
        pc.equal(texts, b""), texts, pc.binary_join_element_wise(b"", texts, b" ")
    )
    data = concat_bytes(pa.chunked_array([prefixed]))
    text_offsets = np.append(0, np.cumsum(pc.binary_length(prefixed).to_numpy()))
    is_chunk_start = np.zeros(len(data) + 1, bool)
    space_offsets = np.flatnonzero((data[1:-1] == _SPACE) & (data[:-2] != _SPACE)) + 1
    is_chunk_start[space_offsets[_IS_WORD_START[data[space_offsets + 1]]]] = (
        is_chunk_start[text_offsets]
    ) = True
    chunk_starts = np.flatnonzero(is_chunk_start[:-1])
    return split_bytes(data, chunk_starts), np.searchsorted(chunk_starts, text_offsets)


def _build_alignment_groups(
    a_tokens: TokenBatch, b_tokens: TokenBatch
) -> pa.StructArray:
    """Build the groups of each chunk that both sides encode losslessly, as packed int32 values."""
    is_lossless = a_tokens.is_whole & b_tokens.is_whole
    sides = []
    for tokens in (a_tokens, b_tokens):
        chunk_indices = np.repeat(np.arange(len(is_lossless)), np.diff(tokens.offsets))
        valid_mask = is_lossless[chunk_indices]
        sides.append(
            (tokens.ids[valid_mask], (chunk_indices << 32 | tokens.ends)[valid_mask])
        )
    (a_ids, a_ends), (b_ids, b_ends) = sides
    group_ends, a_last_indices, b_last_indices = np.intersect1d(
        a_ends, b_ends, assume_unique=True, return_indices=True
    )
    group_starts = np.maximum(np.append(0, group_ends)[:-1], group_ends >> 32 << 32)

    def pack_by_chunk(values: np.ndarray, ends: np.ndarray) -> pa.Array:
        offsets = np.searchsorted(ends, np.arange(len(is_lossless)) << 32)
        return split_bytes(values.astype(np.int32), 4 * offsets)

    sizes = (
        np.diff(a_last_indices, prepend=-1),
        np.diff(b_last_indices, prepend=-1),
        group_ends - group_starts,
    )
    columns = [pack_by_chunk(a_ids, a_ends), pack_by_chunk(b_ids, b_ends)]
    columns += [pack_by_chunk(values, group_ends) for values in sizes]
    return pa.StructArray.from_arrays(
        [*columns, is_lossless], [*_CHUNK_FIELDS, "is_whole"]
    )


def _unpack_per_text(packed: pa.Array, chunk_offsets: np.ndarray) -> pa.ListArray:
    """Return a zero-copy view of the chunks' packed integers as one list per text."""
    _, value_offsets, data = packed.buffers()
    value_offsets = np.frombuffer(value_offsets, np.int32)[chunk_offsets] // 4
    return pa.ListArray.from_arrays(
        value_offsets, np.frombuffer(data, np.int32, value_offsets[-1])
    )


class _Aligner:
    """Aligns whole texts by concatenating the alignments of their chunks."""

    def __init__(self, a_content: bytes, b_content: bytes, memo_bytes: int) -> None:
        self._a = ByteLevelSpans(a_content)
        self._b = PieceSpans(b_content)
        self._memo = ChunkCache(self._align_chunks, memo_bytes)

    def _align_chunks(self, chunks: pa.Array) -> pa.StructArray:
        texts = chunks.to_numpy(zero_copy_only=False).tolist()
        return _build_alignment_groups(self._a.encode(texts), self._b.encode(texts))

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        chunks, chunk_offsets = _chunks(texts)
        aligned = self._memo(chunks)
        lossy_indices = np.flatnonzero(
            ~aligned.field("is_whole").to_numpy(zero_copy_only=False)
        )
        if len(lossy_indices):
            return self(
                pc.if_else(
                    np.diff(np.searchsorted(lossy_indices, chunk_offsets)) > 0,
                    b"",
                    texts,
                )
            )

        fields = {
            name: _unpack_per_text(aligned.field(name), chunk_offsets)
            for name in _CHUNK_FIELDS
        }
        a_ids, b_ids, a_sizes, b_sizes, _ = (
            list_array.values.to_numpy() for list_array in fields.values()
        )
        a_last_ids = a_ids[np.cumsum(a_sizes) - 1]
        b_last_ids = b_ids[np.cumsum(b_sizes) - 1]
        links = a_last_ids.astype(np.int64) << LINK_SHIFT | b_last_ids
        fields["links"] = pa.ListArray.from_arrays(fields["a_sizes"].offsets, links)
        return pa.record_batch(fields).to_struct_array()


class TokenizerPair:
    """Tokenizers A and B, loaded from paths or from file names in ``TOKENIZER_DIR``.

    Each worker caches about ``memo_bytes`` of word alignments.
    """

    def __init__(
        self, spark: SparkSession, a_path: str, b_path: str, memo_bytes: int = 48 << 20
    ) -> None:
        a_content = read_tokenizer_file(a_path)
        b_content = read_tokenizer_file(b_path)
        self._aligner = cache_per_worker(
            spark, lambda: _Aligner(a_content, b_content, memo_bytes)
        )

    def alignment(self, text_col: str = "text") -> Column:
        """Return the columns that ``align_tokens`` adds as a single struct column."""
        get_aligner = self._aligner

        @F.arrow_udf(_ALIGNMENT_SCHEMA)
        def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(get_aligner(), iter_text_batches(batches))

        return align.asNondeterministic()(text_bytes(text_col))


def align_tokens(
    docs: DataFrame, tokenizer_pair: TokenizerPair, text_col: str = "text"
) -> DataFrame:
    """Tokenize each full text with both tokenizers and add the token ids and their alignment.

    ``a_ids`` and ``b_ids`` are the token ids. ``a_sizes``, ``b_sizes`` and ``byte_sizes`` are the
    token and byte counts per group, and ``links`` holds each group's ``a << LINK_SHIFT | b``.

    All arrays are empty if the text is null or empty, or if either side can't encode it losslessly,
    e.g. when it contains U+2581 or invalid UTF-8. Rows of any length are aligned independently,
    without a shuffle. Existing columns with these names are replaced; empty input returns no rows.
    """
    return with_struct_fields(
        docs, tokenizer_pair.alignment(text_col), dict(zip(FIELDS, FIELDS))
    )


def count_links(aligned: DataFrame) -> DataFrame:
    """Count the occurrences of each linked ``a_id`` and ``b_id`` pair in the corpus.

    ``is_best`` marks the pairs with the highest ``count`` for their ``b_id``, including ties.
    """
    link = F.col("link")
    counts = aligned.select(F.explode("links").alias("link")).groupBy(link).count()
    a_id = F.shiftright(link, LINK_SHIFT).cast("int")
    b_id = (link % 2**LINK_SHIFT).cast("int")
    is_best = F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    pairs = counts.select(a_id.alias("a_id"), b_id.alias("b_id"), "count")
    return pairs.withColumn("is_best", is_best)


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each row's ``links`` by frequency, using ``counts`` from this or another corpus.

    Adds or replaces ``n_links``, ``n_best`` (the number of ``is_best`` links) and ``count_sum``.
    Pairs missing from ``counts`` score zero, as do rows without links. No rows are shuffled.
    """
    link = F.shiftleft(F.col("a_id").cast("long"), LINK_SHIFT) + F.col("b_id")
    pairs = (
        counts.select(link.alias("link"), "is_best", "count")
        .limit(MAX_PAIRS + 1)
        .toArrow()
    )
    if len(pairs) > MAX_PAIRS:
        raise ValueError(
            f"more than {MAX_PAIRS} pairs can't come from two vocabularies"
        )
    broadcast_pairs = aligned.sparkSession.sparkContext.broadcast(pairs)

    @F.arrow_udf("n_links long, n_best long, count_sum long")
    def compute_scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = broadcast_pairs.value
        measures = {
            output_name: np.append(lookup[input_name].to_numpy().astype(np.int64), 0)
            for output_name, input_name in (
                ("n_best", "is_best"),
                ("count_sum", "count"),
            )
        }
        for batch in batches:
            for start, stop in iter_slice_bounds(
                batch.value_lengths(), _LINK_BATCH_SIZE
            ):
                links, sizes = as_ragged(batch[start:stop])
                indices = pc.index_in(links, lookup["link"]).fill_null(-1).to_numpy()
                fields = {"n_links": sizes.astype(np.int64)}
                offsets = np.cumsum(np.append(0, sizes))
                for output_name, values in measures.items():
                    fields[output_name] = np.diff(
                        np.append(0, np.cumsum(values[indices]))[offsets]
                    )
                yield pa.record_batch(fields).to_struct_array()

    score_cols = ("n_links", "n_best", "count_sum")
    return with_struct_fields(
        aligned,
        compute_scores.asNondeterministic()("links"),
        dict(zip(score_cols, score_cols)),
    )


def _format_groups(aligned: pa.StructArray) -> Iterator[memoryview]:
    """Yield each text's groups serialized as ``a1,a2|b1;a3|b2,b3``."""
    (a_ids, n_a), (b_ids, n_b), (a_sizes, _), (b_sizes, _) = (
        as_ragged(aligned.field(name)) for name in _CHUNK_FIELDS[:4]
    )
    run_lengths = np.column_stack([a_sizes, b_sizes]).ravel()
    is_b = np.repeat(np.tile([False, True], len(a_sizes)), run_lengths)
    codes = np.empty(len(is_b), np.int32)
    codes[~is_b], codes[is_b] = 3 * a_ids, 3 * b_ids
    codes[np.cumsum(run_lengths) - 1] += np.tile(np.int32([1, 2]), len(a_sizes))

    all_codes = np.arange(codes.max(initial=0) + 1)
    id_strings = pa.array(all_codes // 3).cast(pa.string())
    delimiters = pa.array(list(",|;")).take(all_codes % 3)
    _, offsets, data = (
        pc.binary_join_element_wise(id_strings, delimiters, "").take(codes).buffers()
    )
    offsets = np.frombuffer(offsets, np.int32)[np.cumsum(np.append(0, n_a + n_b))]
    for start, stop in pairwise(offsets.tolist()):
        yield memoryview(data)[start:stop][:-1]


def summary(alignment: Column) -> Column:
    """Reduce an alignment to ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256`` and ``links``.

    The digest covers the groups serialized as ``a1,a2|b1;a3|b2,b3`` and is empty if there are none.
    When applied directly to ``TokenizerPair.alignment``, both UDFs run in the same Python worker.
    """

    @F.arrow_udf(
        "n_a long, n_b long, n_groups long, groups_sha256 string, links array<long>"
    )
    def summarise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for aligned in batches:
            fields = {
                output_name: aligned.field(input_name).value_lengths().cast(pa.int64())
                for output_name, input_name in (
                    ("n_a", "a_ids"),
                    ("n_b", "b_ids"),
                    ("n_groups", "a_sizes"),
                )
            }
            digests = (
                hashlib.sha256(s).hexdigest() if s else ""
                for s in _format_groups(aligned)
            )
            fields |= {
                "groups_sha256": pa.array(digests),
                "links": aligned.field("links"),
            }
            yield pa.record_batch(fields).to_struct_array()

    return summarise.asNondeterministic()(alignment)
