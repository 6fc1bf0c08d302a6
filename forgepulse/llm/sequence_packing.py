"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than a sequence are split, into full windows plus a remainder. The pieces are
sorted by length and assigned round-robin to pools of bounded size. Each pool thus follows the
corpus's length distribution, so packing pools in parallel adds little padding over a global pass.

Tokens are stored as 4-byte little-endian ids, the format that trainers memory-map from disk.
They are not shuffled until the placements are computed: only lengths are sorted and distributed.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.best_fit import best_fit
from forgepulse.llm.chunks import (
    ChunkCache,
    decode_chunks,
    encode_separately,
    cache_per_worker,
    load_plain_tokenizer,
    iter_text_batches,
    read_tokenizer_file,
)
from forgepulse.llm.frames import text_bytes, unique_column_name
from forgepulse.llm.packing import split_bytes
from forgepulse.llm.word_encoder import WordEncoder
from forgepulse.operators.ranking import add_row_numbers
from forgepulse.scratch import frees_scratch, materialize

ID_BYTES = 4


def _id_bytes(token_id: int) -> Column:
    return F.lit(token_id.to_bytes(ID_BYTES, "little"))


def _build_encoder(
    tokenizer_json: bytes, cache_bytes: int
) -> Callable[[pa.Array], pa.Array]:
    """Build an encoder that works per word if the tokenizer drops whitespace, else per text."""
    tokenizer = load_plain_tokenizer(tokenizer_json)

    def encode(chunks: pa.Array) -> pa.Array:
        encoding, offsets = encode_separately(tokenizer, decode_chunks(chunks))
        return split_bytes(np.array(encoding.ids, "<u4"), ID_BYTES * offsets[:-1])

    text_tokens, *word_tokens = encode(
        pa.array([b" a. \t\n\v\f\r b ", b"a.", b"b"])
    ).to_pylist()
    if text_tokens != b"".join(word_tokens):
        return encode
    cache = ChunkCache(WordEncoder(tokenizer), cache_bytes)

    def encode_words(texts: pa.Array) -> pa.Array:
        words = pc.ascii_split_whitespace(texts.view(pa.string()))
        tokens = cache(words.values.view(pa.binary()))
        return pc.binary_join(pa.ListArray.from_arrays(words.offsets, tokens), b"")

    return encode_words


def with_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    text_col: str = "text",
    cache_bytes: int = 48 << 20,
) -> DataFrame:
    """Add or replace ``tokens`` with the token ids of each full text, followed by ``end_id``.

    The tokenizer is loaded from a ``tokenizers`` JSON file and adds no special tokens. A null or
    empty text yields only ``end_id``, and invalid UTF-8 bytes are treated as U+FFFD.
    """
    tokenizer_json = read_tokenizer_file(tokenizer_path)
    get_encoder = cache_per_worker(
        docs.sparkSession, lambda: _build_encoder(tokenizer_json, cache_bytes)
    )

    @F.arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(get_encoder(), iter_text_batches(batches))

    encoded = tokenize.asNondeterministic()(text_bytes(text_col))
    return docs.withColumn("tokens", F.concat(encoded, _id_bytes(end_id)))


def split_into_pieces(docs: DataFrame, capacity: int) -> DataFrame:
    """Explode each row into pieces: full windows of ``capacity`` tokens, then the remainder.

    ``tokens`` is replaced with the piece's tokens. ``doc_tokens``, ``start`` and ``length`` are
    added or replaced. Rows with null or empty tokens are dropped.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    n_tokens = (F.length("tokens") / ID_BYTES).cast("long")
    start = F.col("start")
    piece_columns = {
        "doc_tokens": n_tokens,
        "length": F.least(n_tokens - start, F.lit(capacity)),
        "tokens": F.substring(
            "tokens", (ID_BYTES * start + 1).cast("int"), ID_BYTES * capacity
        ),
    }
    starts = F.when(n_tokens > 0, F.sequence(F.lit(0), n_tokens - 1, F.lit(capacity)))
    return docs.withColumn("start", F.explode(starts)).withColumns(piece_columns)


@frees_scratch
def _compute_placements(sizes: DataFrame, capacity: int, pool_pieces: int) -> DataFrame:
    """Compute the ``sequence_id`` and ``offset`` of each piece, keyed by ``serial``."""
    n_pools = max(1, math.ceil(sizes.count() / pool_pieces))
    ranked = add_row_numbers(sizes, [F.desc("length"), "ticket", "serial"], "rank")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("rank")
        bin_ids, offsets = np.array(
            list(best_fit(pool["length"].to_pylist(), capacity))
        ).T
        sequence_ids = bin_ids * n_pools + pool["pool"][0].as_py()
        return pa.table(
            {"serial": pool["serial"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pooled = ranked.select(
        ((F.col("rank") - 1) % n_pools).alias("pool"), "rank", "serial", "length"
    )
    return pooled.groupBy("pool").applyInArrow(
        pack_pool, "serial long, sequence_id long, offset long"
    )


def place_pieces(
    pieces: DataFrame,
    capacity: int,
    id_col: str = "doc_id",
    pool_pieces: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Add or replace each piece's ``sequence_id`` and ``offset``, packing contiguously from 0.

    Each pool holds at most ``pool_pieces`` pieces and adds about one sequence of overhead compared
    with global packing. Ties in length are broken by a hash of ``seed``, id and start, so the
    result is deterministic and independent of input partitioning. Ids may be null or duplicated,
    and duplicate rows are packed separately. Other columns are passed through, and empty input
    returns no rows.
    """
    row_id_col = unique_column_name(pieces, "serial")
    placement_col = unique_column_name(pieces, "place")
    pieces = materialize(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    tie_breaker = F.xxhash64(F.lit(seed), id_col, "start").alias("ticket")
    sizes = pieces.select(F.col(row_id_col).alias("serial"), "length", tie_breaker)
    placements = _compute_placements(sizes, capacity, pool_pieces).select(
        F.struct("*").alias(placement_col)
    )
    return (
        pieces.join(placements, F.col(row_id_col) == F.col(placement_col)["serial"])
        .withColumns(
            {name: F.col(placement_col)[name] for name in ("sequence_id", "offset")}
        )
        .drop(row_id_col, placement_col)
    )


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int, pad_id: int = 0, id_col: str = "doc_id"
) -> DataFrame:
    """Return one row per sequence, with ``tokens`` padded to ``capacity`` and the unpadded count.

    ``pieces`` records each piece's source and position, for masking attention between documents.
    """
    piece = F.struct("offset", "length", id_col, "start")
    concatenated = F.expr("listagg(tokens) WITHIN GROUP (ORDER BY `offset`)")
    return placed_pieces.groupBy("sequence_id").agg(
        F.call_function(
            "rpad", concatenated, F.lit(ID_BYTES * capacity), _id_bytes(pad_id)
        ).alias("tokens"),
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(piece)).alias("pieces"),
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 2048,
    pad_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents into padded training sequences that contain every token exactly once.

    Documents may be any length and are split only if they exceed ``capacity``. Null and empty
    texts yield only ``end_id``. Duplicate rows are packed separately and ids may be null. Other
    columns are ignored, and empty input returns no rows.
    """
    tokenized = with_tokens(
        docs.select(id_col, text_col), tokenizer_path, end_id, text_col
    )
    pieces = split_into_pieces(tokenized.select(id_col, "tokens"), capacity)
    return assemble_sequences(
        place_pieces(pieces, capacity, id_col), capacity, pad_id, id_col
    )
