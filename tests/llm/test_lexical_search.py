import math
import re
from collections import Counter
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from forgepulse.definitions import load_sql_definition
from forgepulse.llm import lexical_search, max_sketch
from forgepulse.llm.lexical_search import LexicalIndex, build_index, search
from forgepulse.llm.queries import benchmark_matches
from forgepulse.scratch import materialize
from tests.llm.support import (
    create_documents_df,
    random_text,
    create_df_from_tuples,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows_scanned

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_search(docs, items, k):
    doc_term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in docs if tokenize(text)
    ]
    total_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freqs = Counter(term for _, tf in doc_term_freqs for term in tf)
    idf = {
        term: math.floor(
            1000 * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freq + 1))
        )
        for term, doc_freq in doc_freqs.items()
    }
    for item_id, text in items:
        query_tf, scored = Counter(tokenize(text)), []
        for doc_id, tf in doc_term_freqs:
            length_norm = 25 + 75 * tf.total() * len(doc_term_freqs) // total_terms
            score = sum(
                query_tf[term]
                * idf[term]
                * (10**9 * tf[term] // (1000 * tf[term] + 8 * length_norm))
                for term in query_tf.keys() & tf.keys()
            )
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scored)[:k], 1):
            yield item_id, rank, doc_id, -score


@pytest.mark.parametrize("cells_per_term, block_terms", [(8, 1 << 16), (0.01, 400)])
def test_search_matches_brute_force_regardless_of_sketch_size(
    spark, cells_per_term, block_terms
):
    rng = Random(2)
    duplicate_text = random_text(rng, 30, 900)
    docs = [(n, random_text(rng, rng.randrange(200), 900)) for n in range(300)]
    docs += [(1000 - n, duplicate_text) for n in range(150)] + [
        (-4, "Éa ÉA_éa,x\u00a0Y\x7fz")
    ] * 2
    docs += [(400, None), (401, ""), (402, "?!"), (None, duplicate_text)]
    docs += [(403, random_text(rng, 200_000, 900))]
    items = [(n, random_text(rng, 12, 1200)) for n in range(20)] + [
        (20, duplicate_text)
    ] * 2
    items += [(21, None), (22, ""), (23, "unheard"), (None, "ÉA Z z")]
    items += [(24, random_text(rng, 5000, 900))]
    conflicting_columns = "id terms sketch query score rank name a`b"
    index = build_index(
        with_conflicting_columns(create_documents_df(spark, docs), conflicting_columns),
        cells_per_term=cells_per_term,
    )
    queries_df = with_conflicting_columns(
        create_df_from_tuples(spark, items, ITEM_SCHEMA), conflicting_columns
    )
    result_df = search(queries_df, index, k=5, block_terms=block_terms)
    assert_same_rows(result_df.collect(), brute_force_search(docs, items, 5))


def test_index_parts_scan_each_file_once_and_break_ties_globally(spark):
    rng = Random(6)
    duplicate_text = random_text(rng, 30, 900)
    docs = [
        (n, duplicate_text if n % 3 == 0 else random_text(rng, 60, 900))
        for n in range(640)
    ]
    items = [
        (0, duplicate_text),
        (1, "unheard"),
        *((n, random_text(rng, n, 1200)) for n in range(2, 12)),
    ]
    base_index = build_index(create_documents_df(spark, docs))
    index = LexicalIndex(
        materialize(base_index.rows.repartition(64)), base_index.documents
    )
    parts = [part.select("id") for part in index.parts(first_documents=9)]
    assert sorted(row.id for part in parts for row in part.collect()) == list(
        range(640)
    )
    assert len(parts) == 3 and sum(map(rows_scanned, parts)) == 640
    result_df = search(
        create_df_from_tuples(spark, items, ITEM_SCHEMA),
        index,
        k=3,
        first_part_documents=9,
    )
    assert_same_rows(result_df.collect(), brute_force_search(docs, items, 3))


def test_zero_idf_term_returns_no_matches(spark):
    index = build_index(
        create_documents_df(spark, [(n, "everywhere") for n in range(600)])
    )
    assert (
        search(
            create_df_from_tuples(spark, [(1, "everywhere")], ITEM_SCHEMA), index
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1,)])]
)
def test_empty_input_returns_no_rows(spark, docs, items):
    assert (
        search(
            create_df_from_tuples(spark, items, ITEM_SCHEMA),
            build_index(create_documents_df(spark, docs)),
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_sql_definition("benchmark_matches")).fetchall()
    result_df = benchmark_matches(spark, data_dir)
    assert result_df.columns == ["item_id", "rank", "doc_id", "score"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert len(expected) == 400
    assert_same_rows(result_df.collect(), expected)


def test_sketch_never_underestimates_and_has_few_false_positives():
    hashes = max_sketch.term_hashes(pa.array([str(n).encode() for n in range(3000)]))
    impacts = np.random.default_rng(0).integers(0, 10**6 + 1, 3000)
    n_terms = np.array([2000, 1, 999])
    levels, doc_order = max_sketch.lookup_impact_bounds(
        max_sketch.fold(hashes, impacts, n_terms, 8), hashes
    )
    term_in_doc = np.repeat(np.arange(3), n_terms)[:, None] == doc_order
    assert (max_sketch.IMPACT_STEP * levels[term_in_doc].astype(int) >= impacts).all()
    assert (levels[~term_in_doc] > 0).mean() < 0.04


def test_pruning_skips_exact_scoring_for_most_documents(spark, monkeypatch):
    rng = Random(4)
    texts = [random_text(rng, 150, 5000) for _ in range(2000)]
    index_table = (
        build_index(create_documents_df(spark, enumerate(texts)))
        .rows.toArrow()
        .combine_chunks()
    )
    terms = sorted(set(tokenize(texts[77])))[:20]
    query_block = pa.table({"query": [0] * 20, "term": terms, "weight": [1000] * 20})
    original_exact_scores = lexical_search._exact_scores
    scored_counts = []

    def exact_scores_spy(docs, query):
        scored_counts.append(len(docs))
        return original_exact_scores(docs, query)

    monkeypatch.setattr(lexical_search, "_exact_scores", exact_scores_spy)
    [matches] = lexical_search._find_top_k_matches(
        index_table.to_batches(), query_block, 10, {}
    )
    assert matches["id"][0].as_py() == 77 and sum(scored_counts) < 200
    scored_counts.clear()
    score_thresholds = {0: matches["score"][0].as_py()}
    [matches] = lexical_search._find_top_k_matches(
        index_table.to_batches(), query_block, 10, score_thresholds
    )
    assert matches["id"].to_pylist() == [77] and sum(scored_counts) == 1
