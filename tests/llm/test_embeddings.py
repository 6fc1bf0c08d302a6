import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgepulse.llm.binary_codes import BinaryCoder, learn_rotation
from forgepulse.llm.curve_search import nearest_neighbours
from forgepulse.llm.embedding_dedup import embedding_near_duplicates
from forgepulse.llm.hilbert import hilbert_keys
from forgepulse.llm.queries import embedding_neighbours, near_duplicate_embeddings
from forgepulse.llm.vectors import l2_normalize
from tests.llm.support import (
    expected_components,
    read_table,
    create_embeddings_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_tuples

INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def compute_recall(results, points, query_ids, k=10):
    """Return recall@k against the exact nearest neighbours, validating each score and rank."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(points - points[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = sorted(
            (row.rank, row.vec_id, row.score)
            for row in results
            if row.query_id == query_id
        )
        ranks, ids, scores = map(list, zip(*neighbours))
        assert ranks == list(range(1, k + 1)) and scores == sorted(scores)
        assert scores == pytest.approx(distances[ids], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:k]))
    return hits / (k * len(query_ids))


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_search_query_meets_recall_target(spark, data_root):
    points = np.array(
        [row["embedding"] for row in read_table(data_root, "embeddings", "sf0.1")]
    )
    result_df = embedding_neighbours(spark, f"{data_root}/sf0.1")
    assert result_df.columns == ["query_id", "rank", "vec_id", "score"]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    assert (
        compute_recall(result_df.collect(), points, range(0, len(points), 100)) >= 0.95
    )


def test_window_calibrated_on_sample_generalizes_to_other_queries(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(6000, 6)) @ rng.normal(size=(6, 32))
    points[4000:] = points[0] + 0.05 * points[2000:4000]
    corpus_df = create_embeddings_df(spark, enumerate(points))
    result_df = nearest_neighbours(
        corpus_df, corpus_df.filter(F.col("vec_id") % 20 == 0), probes=60
    )
    assert compute_recall(result_df.collect(), points, range(0, 6000, 20)) >= 0.9


def test_search_handles_edge_cases(spark):
    rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 1.0]),
        (2, [1.0, -1.0]),
        (1, [1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [(4, [4.0, 4.0])] * 2 + list(enumerate(INVALID_EMBEDDINGS, 10))
    corpus_df = with_conflicting_columns(
        create_embeddings_df(spark, rows), "id vector score rank query_id"
    )
    result_df = nearest_neighbours(
        corpus_df, corpus_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(collect_tuples(result_df)) == [
        (0, 1, 1, 0.0),
        (0, 2, 2, 1.0),
        (0, 3, 3, 1.0),
        (0, 4, 4, 5.0),
        (0, 5, 4, 5.0),
    ]


def test_search_and_deduplication_handle_mixed_dimensions(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [-1.0, 0.0]), (3, [0.0, -3.0])]
    rows += [(100, [1.0, 2.0, 3.0]), (101, [1.0, 2.0, 3.0]), (102, [1.0, 2.0, 3.5])]
    rows += [(200, [5.0]), (301, [1.0] * 4), (302, [2.0] * 4)]
    embeddings_df = create_embeddings_df(spark, rows)
    neighbours_df = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 100 = 0"), k=2
    )
    expected = [
        (0, 1, 1, math.sqrt(2)),
        (0, 2, 2, 2.0),
        (100, 1, 101, 0.0),
        (100, 2, 102, 0.5),
    ]
    assert_same_rows(neighbours_df.collect(), expected)
    duplicates_df = embedding_near_duplicates(embeddings_df).filter("n_links > 0")
    assert sorted(
        collect_tuples(duplicates_df, "vec_id", "n_links", "component_id")
    ) == [
        *((n, 2, 100) for n in (100, 101, 102)),
        *((n, 1, 301) for n in (301, 302)),
    ]


def test_search_returns_no_rows_for_empty_corpus_or_queries(spark):
    empty_df = create_embeddings_df(spark, [])
    single_row_df = create_embeddings_df(spark, [(1, [1.0])])
    assert nearest_neighbours(empty_df, single_row_df).collect() == []
    assert nearest_neighbours(single_row_df, empty_df).collect() == []


def test_learned_rotation_reduces_quantisation_error():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(2000, 8)) * np.geomspace(3, 0.1, 8)
    rotation = learn_rotation(points, rng)
    assert rotation @ rotation.T == pytest.approx(np.eye(8), abs=1e-9)
    random_rotations = [np.linalg.qr(rng.normal(size=(8, 8)))[0] for _ in range(20)]
    assert np.abs(points @ rotation).sum() > max(
        np.abs(points @ r).sum() for r in random_rotations
    )


def test_binary_codes_are_balanced_for_vectors_with_nonzero_mean():
    sample = l2_normalize(np.random.default_rng(3).normal(size=(2000, 24)) + 1)
    bit_means = BinaryCoder.fit(sample, 8, 0.95, 0.99, seed=0).bits(sample).mean(axis=0)
    assert 0.4 < bit_means.min() and bit_means.max() < 0.6


def test_near_duplicates_match_brute_force_with_large_clusters_and_chains(spark):
    rng = np.random.default_rng(4)
    points = l2_normalize(rng.normal(size=(1500, 32)))
    points[500:1000] = points[0] + rng.normal(size=(500, 32)) * rng.uniform(
        0, 0.04, (500, 1)
    )
    points[1000:1100] = points[1]
    points[1100:1300] = 3 * points[100:300] + rng.normal(size=(200, 32)) * 0.17
    angles = np.arange(12)[:, None] * 0.25
    points[1300:1312] = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    unit_vectors = l2_normalize(points)
    result_df = embedding_near_duplicates(
        create_embeddings_df(spark, enumerate(points)), recall=1, block_rows=64
    )
    expected = expected_components(range(1500), unit_vectors @ unit_vectors.T >= 0.95)
    assert_same_rows(
        collect_tuples(result_df, "vec_id", "component_id", "n_links"), expected
    )


def test_near_duplicate_detection_handles_edge_cases(spark):
    rows = [
        (2, [1.0, 0.0]),
        (1, [1e300, 1e299]),
        (None, [1e-300, 0.0]),
        (3, [-1.0, 0.0]),
    ]
    rows += [(4, [0.0, 1.0])] * 2 + list(enumerate(INVALID_EMBEDDINGS * 2, 10))
    result_df = embedding_near_duplicates(
        with_conflicting_columns(create_embeddings_df(spark, rows), "key vector kept")
    )
    expected = [(2, 2, 1, False), (1, 2, 1, True), (None, 2, 1, False), (3, 0, 3, True)]
    expected += [(4, 1, 4, True)] * 2 + [(n, 0, n, True) for n in range(10, 22)]
    assert_same_rows(result_df.collect(), expected)
    assert embedding_near_duplicates(create_embeddings_df(spark, [])).collect() == []


def test_near_duplicate_query_finds_injected_pairs_down_to_threshold(spark, tmp_path):
    rng = np.random.default_rng(5)
    points = l2_normalize(rng.normal(size=(3000, 48)))
    orthogonal = (
        points[2000:]
        - (points[2000:] * points[:1000]).sum(axis=1)[:, None] * points[:1000]
    )
    cosines = rng.uniform(0.93, 1, (1000, 1))
    points[2000:] = cosines * points[:1000] + np.sqrt(1 - cosines**2) * l2_normalize(
        orthogonal
    )
    # The second vector has norm 20, so the pair's cosine similarity is exactly 19 / 20.
    points[1500:1502] = np.pad([[1, 0, 0, 0, 0], [19, 5, 3, 2, 1]], [(0, 0), (0, 43)])
    create_embeddings_df(spark, enumerate(points)).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = near_duplicate_embeddings(spark, str(tmp_path))
    actual = sorted(collect_tuples(actual, "vec_id", "component_id", "n_links"))
    expected = expected_components(
        range(3000), l2_normalize(points) @ l2_normalize(points).T >= 0.95
    )
    assert actual[1501] == (1501, 1500, 1) and sum(row[2] for row in expected) > 1300
    assert all(
        actual_row[2] <= expected_row[2]
        for actual_row, expected_row in zip(actual, expected)
    )
    assert (
        sum(
            actual_row != expected_row
            for actual_row, expected_row in zip(actual, expected)
        )
        <= 4
    )


def test_near_duplicate_query_finds_no_matches_among_unrelated_vectors(
    spark, data_root
):
    result_df = near_duplicate_embeddings(spark, f"{data_root}/sf0.001")
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert sorted(collect_tuples(result_df)) == [(n, 0, n, True) for n in range(500)]
