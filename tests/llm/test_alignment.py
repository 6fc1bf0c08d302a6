import hashlib
import os
from collections import Counter
from functools import cache
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from forgepulse.llm.alignment import (
    TokenizerPair,
    align_tokens,
    count_links,
    score_links,
)
from forgepulse.llm.chunks import read_tokenizer_file
from forgepulse.llm.queries import ALIGNED_TOKENIZERS, VOCABULARY_FILE, token_alignments
from forgepulse.llm.token_spans import ByteLevelSpans, PieceSpans
from tests.llm.support import (
    create_documents_df,
    read_table,
    create_df_from_tuples,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

EDGE_CASE_TEXTS = [
    *[None, "", " ", "  ", "a ", " a", "a  b   ", "a \n b\t \r\n", "x \u00a0 \u3000 y"],
    *[
        "it 's <|endoftext|> <s></s> <0x41>",
        "naïve 🦜🦜 日本語 ᚠᚢ \ufffd",
        "lost ▁ text",
    ],
    *[" " * 40 + "indented", "long words " * 20_000 + "z" * 5000, "\0 \x1c z"],
]


@cache
def libraries():
    a_path, b_path = (
        os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ALIGNED_TOKENIZERS
    )
    a_tokenizer = Tokenizer.from_file(a_path)
    a_tokenizer.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(non_printable)
    }
    return a_tokenizer, SentencePieceProcessor(model_file=b_path), char_to_byte


def index_tokens_by_end_offset(text):
    """Encode the full text with each tokenizer and map end byte offsets to token IDs."""
    a_tokenizer, b_tokenizer, char_to_byte = libraries()
    if not text:
        return {}, {}
    a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
    b_ids = b_tokenizer.encode(text)
    a_bytes = [bytes(map(char_to_byte.get, a_tokenizer.id_to_token(n))) for n in a_ids]
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if b_tokenizer.is_byte(n)
            else piece.replace("▁", " ").encode()
        )
        for n, piece in zip(b_ids, b_tokenizer.id_to_piece(b_ids))
    ]
    if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return {}, {}
    encodings = ((a_bytes, a_ids), (b_bytes, b_ids))
    return [
        dict(zip(accumulate(map(len, token_bytes)), ids))
        for token_bytes, ids in encodings
    ]


def expected_alignment_groups(text):
    a_ends, b_ends = index_tokens_by_end_offset(text)
    groups, a_ids, b_ids, start = [], [], [], 0
    for end in sorted(a_ends | b_ends):
        a_ids += [a_ends[end]] if end in a_ends else []
        b_ids += [b_ends[end]] if end in b_ends else []
        if end in a_ends and end in b_ends:
            groups.append((a_ids, b_ids, end - start))
            a_ids, b_ids, start = [], [], end
    return groups


def brute_force_alignment(rows):
    aligned = [(doc_id, expected_alignment_groups(text)) for doc_id, text in rows]
    link_counts = Counter((a[-1], b[-1]) for _, groups in aligned for a, b, _ in groups)
    max_counts = Counter()
    for (_, b_id), count in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, groups in aligned:
        links = [(a[-1], b[-1]) for a, b, _ in groups]
        serialized = ";".join(
            "|".join(",".join(map(str, ids)) for ids in g[:2]) for g in groups
        )
        yield (
            doc_id,
            sum(len(a) for a, _, _ in groups),
            sum(len(b) for _, b, _ in groups),
            len(groups),
            len(links),
            sum(link_counts[link] == max_counts[link[1]] for link in links),
            sum(link_counts[link] for link in links),
            hashlib.sha256(serialized.encode()).hexdigest() if groups else "",
        )


def test_query_matches_brute_force(spark, data_root):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table(data_root, "documents", "sf0.001")
    ]
    result_df = token_alignments(spark, f"{data_root}/sf0.001")
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 7 + ["string"]
    assert_same_rows(result_df.collect(), brute_force_alignment(rows))


@pytest.mark.parametrize(
    "rows",
    [[*enumerate(EDGE_CASE_TEXTS), (None, "twice"), (None, "twice")], [(1, None)], []],
    ids=len,
)
def test_query_handles_edge_cases(spark, tmp_path, rows):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "links summary fields a`b"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        token_alignments(spark, str(tmp_path)).collect(), brute_force_alignment(rows)
    )


def test_per_word_alignment_matches_full_text_alignment(spark):
    rng = Random(5)
    fragments = [*"   \n\t\u00a0\u2003\u0085'sa1.é€語🦜\u0301ᚠ", "the", "'ll", "Привет"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "a_ids fields"
    )
    tokenizer_pair = TokenizerPair(spark, *ALIGNED_TOKENIZERS, memo_bytes=2000)
    for row in align_tokens(docs_df, tokenizer_pair).collect():
        a_ids, b_ids = iter(row.a_ids), iter(row.b_ids)
        actual = [
            (
                [next(a_ids) for _ in range(n_a)],
                [next(b_ids) for _ in range(n_b)],
                n_bytes,
            )
            for n_a, n_b, n_bytes in zip(row.a_sizes, row.b_sizes, row.byte_sizes)
        ]
        assert actual == expected_alignment_groups(row.text) and row["fields"] == "mine"


def test_tokens_within_multibyte_characters_have_exact_byte_offsets():
    text = "🦜ᚠ語é a"
    for spans_cls, name, expected in zip(
        (ByteLevelSpans, PieceSpans),
        ALIGNED_TOKENIZERS,
        index_tokens_by_end_offset(text),
    ):
        tokens = spans_cls(read_tokenizer_file(name)).encode([f" {text}".encode()])
        assert dict(zip(tokens.ends.tolist(), tokens.ids.tolist())) == expected
        assert {3, 4} <= expected.keys()


def test_invalid_utf8_produces_no_tokens(spark):
    # Synthetic text containing a truncated multibyte character.
    docs_df = spark.range(1).select(
        F.lit(b"caf\xc3 au lait").cast("string").alias("text")
    )
    aligned_df = align_tokens(docs_df, TokenizerPair(spark, *ALIGNED_TOKENIZERS))
    assert collect_tuples(aligned_df, "a_ids", "b_ids", "links") == [([], [], [])]


def test_tied_links_all_rank_best_and_unseen_links_score_zero(spark):
    def create_links_df(*pairs):
        return create_df_from_tuples(
            spark, [([a << 32 | b for a, b in pairs],)], "links array<long>"
        )

    counts_df = count_links(create_links_df((1, 9), (1, 9), (2, 9), (2, 9), (3, 9)))
    assert sorted(collect_tuples(counts_df)) == [
        (1, 9, 2, True),
        (2, 9, 2, True),
        (3, 9, 1, False),
    ]
    scored_df = score_links(create_links_df((1, 9), (2, 9), (3, 9), (4, 8)), counts_df)
    assert collect_tuples(scored_df, "n_links", "n_best", "count_sum") == [(4, 2, 5)]


def test_rejects_tokenizer_that_modifies_text():
    with pytest.raises(ValueError):
        ByteLevelSpans(read_tokenizer_file(VOCABULARY_FILE))
