import math
import os
import string
import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forgepulse.llm.best_fit import best_fit
from forgepulse.llm.chunks import ChunkCache, load_plain_tokenizer, read_tokenizer_file
from forgepulse.llm.queries import VOCABULARY_FILE, packed_pieces
from forgepulse.llm.sequence_packing import (
    split_into_pieces,
    pack_documents,
    place_pieces,
    with_tokens,
)
from forgepulse.llm.word_encoder import WordEncoder
from tests.llm.support import (
    create_documents_df,
    read_table,
    create_df_from_tuples,
    with_conflicting_columns,
)
from tests.support import collect_tuples

CHUNK_SCHEMA = "doc_id long, start long, length long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's <|endoftext|>Ünï\u0301code\u00a0🦜 12",
    "word " * 30_000,
]


def reference_token_ids(texts, file=VOCABULARY_FILE):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], file))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 1] for encoding in encodings]


def brute_force_packing(lengths, capacity):
    """Run best-fit bin packing by linear scan and return item offsets and final bin loads."""
    offsets, bin_loads = [], []
    for length in lengths:
        candidate_bins = [
            n for n, load in enumerate(bin_loads) if load + length <= capacity
        ]
        if not candidate_bins:
            bin_loads.append(0)
        best_bin = max(candidate_bins, key=bin_loads.__getitem__, default=-1)
        offsets.append(bin_loads[best_bin])
        bin_loads[best_bin] += length
    return offsets, bin_loads


def get_sequence_lengths(placements, capacity):
    """Return each sequence's token count.

    Also assert that its pieces are contiguous from offset 0 and fit within `capacity`.
    """
    sequence_lengths = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@settings(suppress_health_check=[HealthCheck.function_scoped_fixture], deadline=None)
@given(st.integers(1, 70), st.lists(st.integers(0, 1000), max_size=80))
def test_best_fit_matches_brute_force(capacity, numbers):
    lengths = [number % capacity + 1 for number in numbers]
    placements = list(best_fit(lengths, capacity))
    expected_offsets, bin_loads = brute_force_packing(lengths, capacity)
    assert [offset for _, offset in placements] == expected_offsets
    assert {bin_id for bin_id, _ in placements} == set(range(len(bin_loads)))


def test_best_fit_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError):
        list(best_fit([9], 8))


def test_query_packs_each_token_once_and_matches_global_best_fit(spark, data_root):
    docs = read_table(data_root, "documents")
    expected = [
        (doc["doc_id"], start, len(piece), zlib.crc32(np.array(piece, "<u4")), len(ids))
        for doc, ids in zip(docs, reference_token_ids(doc["text"] for doc in docs))
        for start in range(0, len(ids), 2048)
        for piece in [ids[start : start + 2048]]
    ]
    result_df = packed_pieces(spark, f"{data_root}/sf0.01")
    expected_columns = (
        "doc_id start length ids_crc32 doc_tokens sequence_id offset".split()
    )
    assert result_df.dtypes == [(name, "bigint") for name in expected_columns]
    placements = result_df.collect()
    assert sorted(row[:5] for row in placements) == sorted(expected)
    sequence_lengths = get_sequence_lengths(placements, 2048)
    descending_lengths = sorted((row.length for row in placements), reverse=True)
    assert sorted(sequence_lengths) == sorted(
        brute_force_packing(descending_lengths, 2048)[1]
    )
    assert sum(sequence_lengths) > 0.99 * 2048 * len(sequence_lengths)


def test_pooled_packing_has_low_padding_and_is_independent_of_partitioning(spark):
    rng = Random(3)
    lengths = sorted(min(512, math.ceil(rng.expovariate(1 / 150))) for _ in range(6000))
    pieces_df = create_df_from_tuples(
        spark, [(n, 0, length) for n, length in enumerate(lengths)], CHUNK_SCHEMA
    )
    placements, repartitioned_placements = (
        place_pieces(df, 512, pool_pieces=500).collect()
        for df in (pieces_df, pieces_df.repartition(5))
    )
    assert sorted(placements) == sorted(repartitioned_placements)
    assert (
        len(get_sequence_lengths(placements, 512)) <= math.ceil(sum(lengths) / 512) + 12
    )


def test_duplicate_rows_are_distributed_evenly_across_pools(spark):
    placements_df = place_pieces(
        create_df_from_tuples(spark, [(7, 0, 3)] * 100, CHUNK_SCHEMA),
        100,
        pool_pieces=10,
    )
    assert get_sequence_lengths(placements_df.collect(), 100) == [30] * 10


@pytest.mark.parametrize("file", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_packed_sequences_preserve_all_document_tokens(spark, file):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "tokens start length offset serial place a`b"
    )
    pieces_by_doc = defaultdict(dict)
    for sequence in pack_documents(
        docs_df, file, end_id=1, capacity=64, pad_id=7
    ).collect():
        ids = np.frombuffer(sequence.tokens, "<u4").tolist()
        assert ids[sequence.n_tokens :] == [7] * (64 - sequence.n_tokens)
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.start] = ids[
                piece.offset : piece.offset + piece.length
            ]
    for (doc_id, _), ids in zip(
        rows, reference_token_ids([text for _, text in rows], file)
    ):
        assert pieces_by_doc[doc_id] == {
            n: ids[n : n + 64] for n in range(0, len(ids), 64)
        }


def test_packing_preserves_duplicate_rows_and_input_columns(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, "a b c")] * 3), "serial place rank a`b"
    )
    placements_df = place_pieces(
        split_into_pieces(with_tokens(docs_df, VOCABULARY_FILE, 1), 3), 3
    )
    assert get_sequence_lengths(placements_df.collect(), 3) == [3] * 4
    assert set(collect_tuples(placements_df, "serial", "place", "rank", "`a``b`")) == {
        ("mine",) * 4
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(create_documents_df(spark, []), VOCABULARY_FILE, 1).collect()
        == []
    )


@pytest.mark.parametrize("added", [[], ["the"], ["s!"]])
@pytest.mark.parametrize("file", [VOCABULARY_FILE, "byte_bpe_50k.json"])
def test_word_encoder_matches_reference_tokenizer(file, added):
    tokenizer = load_plain_tokenizer(read_tokenizer_file(file))
    rng = Random(5)
    tokenizer.add_tokens(added)
    letters = [
        *map(chr, range(0xA1, 0x260)),
        *string.ascii_letters * 8,
        *["the", "THE"] * 40,
    ]
    suffixes = [*string.punctuation, "'s", "7", "Σ", "\u0301", "<|endoftext|>", "!" * 9]
    words = [
        "".join(rng.choices(letters, k=n % 5) + rng.choices(suffixes, k=n % 3))
        for n in range(6000)
    ]
    encoded = WordEncoder(tokenizer)(pa.array(words).cast(pa.binary())).to_pylist()
    expected = tokenizer.encode_batch(words, add_special_tokens=False)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        e.ids for e in expected
    ]


def test_full_cache_evicts_rare_chunks_and_returns_correct_results():
    cache_misses = []

    def to_uppercase(chunks):
        cache_misses.extend(chunks.to_pylist())
        return pa.array([chunk.upper() for chunk in chunks.to_pylist()], pa.binary())

    cache = ChunkCache(to_uppercase, capacity=400)
    for batch_index in range(30):
        chunks = [
            b"common",
            *(f"rare{batch_index}.{n}".encode() for n in range(3)),
            b"common",
        ]
        assert cache(pa.array(chunks)).to_pylist() == [
            chunk.upper() for chunk in chunks
        ]
    cache(pa.array([b"rare15.0"]))
    assert (cache_misses.count(b"common"), cache_misses.count(b"rare15.0")) == (1, 2)
