import hashlib
import os
from functools import cache
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forgepulse.llm import bpe
from forgepulse.llm.merge_table import MergeTable
from forgepulse.llm.queries import VOCABULARY_FILE, token_round_trip
from tests.llm.support import (
    create_documents_df,
    read_table,
    create_df_from_tuples,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

VOCABULARY_FILES = [VOCABULARY_FILE, "byte_bpe_50k.json"]
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u2028\u3000\u200b\0'!1İΣßǅ\u0301",
    *"the|ing|'s|'LL|  |ΟΔΟΣ|日本語|👩‍👩‍👧|</w>|aaaaaaa".split("|"),
    *["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
]
LATIN = st.from_regex(r" [A-Za-z\xaa-\u024f]{1,6}[!-@]{0,3} ", fullmatch=True)


@cache
def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@cache
def vocabulary(name):
    return bpe.Vocabulary(name)


def reference_round_trip(name, text):
    ids = library(name).encode(text or "", add_special_tokens=False).ids
    return ids, library(name).decode(ids, skip_special_tokens=False)


def test_query_matches_reference_tokenizer(spark, data_root):
    def build_expected_row(row):
        ids, decoded = reference_round_trip(VOCABULARY_FILE, row["text"])
        texts = (" ".join(map(str, ids)), decoded)
        return (
            row["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in texts),
        )

    result_df = token_round_trip(spark, f"{data_root}/sf0.01")
    assert_same_rows(
        result_df.collect(), map(build_expected_row, read_table(data_root, "documents"))
    )


@pytest.mark.parametrize("name", VOCABULARY_FILES)
@settings(max_examples=400, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.sampled_from(FRAGMENTS) | LATIN | st.text(max_size=4)).map("".join))
def test_token_ids_match_reference_for_arbitrary_text(name, text):
    [ids] = vocabulary(name).encoder()(pa.array([text.encode()])).to_pylist()
    assert ids == reference_round_trip(name, text)[0]


@pytest.mark.parametrize("name", VOCABULARY_FILES)
def test_round_trip_handles_edge_cases(spark, name):
    texts = [
        None,
        "",
        " \n",
        "".join(FRAGMENTS),
        "ab" * 20_000,
        "word " * 300_000,
        "x",
        "x",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, enumerate(texts)), "ids decoded"
    )
    result_df = bpe.decode(
        bpe.encode(docs_df, vocabulary(name)), vocabulary(name)
    ).orderBy("doc_id")
    assert collect_tuples(result_df, "ids", "decoded") == [
        reference_round_trip(name, text) for text in texts
    ]
    assert (
        bpe.round_trip(docs_df, vocabulary(name)).orderBy("doc_id").collect()
        == result_df.collect()
    )
    assert bpe.encode(create_documents_df(spark, []), vocabulary(name)).collect() == []


def test_decode_skips_invalid_token_ids(spark):
    ids_df = create_df_from_tuples(
        spark, [[None], [[-1, 64, None, 10**6, 65]], [[66]]], "ids array<int>"
    )
    decoded_df = bpe.decode(ids_df.coalesce(1), vocabulary(VOCABULARY_FILE))
    assert collect_tuples(decoded_df, "decoded") == [("",), ("a b",), ("c",)]


@pytest.mark.parametrize("seed", range(5))
def test_merge_table_matches_naive_bpe(seed):
    rng = Random(seed)
    merges = {}
    while len(merges) < 40:
        pair = (
            rng.randrange(2 + len(merges) // 3),
            rng.randrange(2 + len(merges) // 3),
        )
        merges.setdefault(pair, 2 + len(merges))
    table = MergeTable(
        {"a": 0, "b": 1}, [(*pair, merged_id) for pair, merged_id in merges.items()]
    )
    for _ in range(300):
        word = "".join(rng.choices("ab", k=rng.randrange(1, 30)))
        ids = ["ab".index(letter) for letter in word]
        while candidates := [
            (merges[p], n) for n, p in enumerate(pairwise(ids)) if p in merges
        ]:
            merged_id, index = min(candidates)
            ids[index : index + 2] = [merged_id]
        assert table.encode(word) == ids
