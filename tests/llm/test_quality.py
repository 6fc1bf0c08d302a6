import codecs
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgepulse.llm.quality import score_quality, shrink_by_site, extract_site
from forgepulse.llm.queries import document_quality
from tests.llm.support import (
    create_documents_df,
    read_table,
    create_df_from_tuples,
    with_conflicting_columns,
)
from tests.support import collect_tuples

SCORED_SCHEMA = "id string, host string, path string, text_score double"
LABEL_SCHEMA = "doc_id long, quality int"


def site(host, path, n_good, n_bad):
    return [("other", host, path, 0.95)] * n_good + [
        ("other", host, path, 0.05)
    ] * n_bad


def test_held_out_accuracy(spark, data_root):
    docs_df = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels_df = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    train_labels_df = labels_df.filter(F.col("doc_id") % 3 > 0)
    scored_df = score_quality(docs_df, train_labels_df, F.col("source"), F.col("lang"))
    predictions = dict(collect_tuples(scored_df, "doc_id", "keep"))
    held_out = [
        row
        for row in read_table(data_root, "labels", "sf0.1")
        if row["doc_id"] % 3 == 0
    ]
    for quality, min_recall in ((1, 0.99), (0, 0.9)):
        is_correct = [
            predictions[row["doc_id"]] == quality
            for row in held_out
            if row["quality"] == quality
        ]
        assert sum(is_correct) / len(is_correct) > min_recall


def test_site_prior_shifts_borderline_scores_in_proportion_to_evidence(spark):
    rows = (
        site("good", "/", 95, 5)
        + site("good", "/news/", 95, 5)
        + site("good", "/spam/", 4, 36)
    )
    rows += (
        site("bad", "/", 10, 190) + site("small", "/", 0, 2) + site(None, None, 50, 50)
    )
    host_paths = [
        ("good", "/"),
        ("good", "/spam/"),
        ("good", "/new/"),
        ("bad", "/"),
        ("small", "/"),
    ]
    rows += [
        (host + path, host, path, 0.5) for host, path in [*host_paths, ("alone", "/")]
    ]
    rows += [("sure", "bad", "/", 0.9999), ("empty", "good", "/", None)]
    rows_by_id = {
        row.id: row
        for row in shrink_by_site(
            create_df_from_tuples(spark, rows, SCORED_SCHEMA)
        ).collect()
    }
    scores = {row_id: row.score for row_id, row in rows_by_id.items()}
    assert scores["good/"] > scores["good/new/"] > 0.6 and scores["good/spam/"] < 0.3
    assert scores["bad/"] < scores["small/"] < scores["alone/"] == pytest.approx(0.5)
    assert scores["sure"] > 0.99 and scores["empty"] == 0
    assert 0.2 < rows_by_id["small/"].host_posterior < 0.48
    assert rows_by_id["bad/"].host_posterior == pytest.approx(0.1, abs=0.02)


def test_sites_within_sampling_noise_use_global_prior(spark):
    rows = [row for n in range(20) for row in site(f"h{n}", "/", 15 + n % 2, 5 - n % 2)]
    for row in shrink_by_site(
        create_df_from_tuples(spark, rows, SCORED_SCHEMA)
    ).collect():
        assert row.score == pytest.approx(row.text_score)


def generate_synthetic_sites(rng, strength):
    """Generate scored rows for hosts with heavily skewed sizes.

    Each path's quality rate is drawn from a beta prior centered on its host's rate,
    with concentration `strength`.
    """
    rows = []
    for host in range(40):
        host_rate = rng.beta(12, 8)
        for path in range(1 + host % 25):
            path_rate = rng.beta(strength * host_rate, strength * (1 - host_rate))
            n_docs = 6000 if host == 0 else rng.integers(1, 60)
            rows += [
                (f"h{host}", f"/{path}", float(x))
                for x in rng.random(n_docs) < path_rate
            ]
    return [
        (str(n), host, path, 0.05 + 0.9 * x) for n, (host, path, x) in enumerate(rows)
    ]


def expected_prior_strength(groups_by_parent):
    groups_by_parent = [
        [np.array(group) for group in groups]
        for groups in groups_by_parent
        if len(groups) > 1
    ]
    groups = [group for siblings in groups_by_parent for group in siblings]
    within_variance = sum(g.var() * len(g) for g in groups) / sum(
        len(g) - 1 for g in groups
    )
    excess_sum_squares = effective_size = 0
    for siblings in groups_by_parent:
        sizes, pooled_scores = np.array(list(map(len, siblings))), np.concatenate(
            siblings
        )
        excess_sum_squares += sizes @ [
            (g.mean() - pooled_scores.mean()) ** 2 for g in siblings
        ]
        excess_sum_squares -= (len(siblings) - 1) * within_variance
        effective_size += len(pooled_scores) - sizes @ sizes / len(pooled_scores)
    return within_variance / (excess_sum_squares / effective_size)


def test_posteriors_match_reference_that_recovers_true_prior_strength(spark):
    rows = generate_synthetic_sites(np.random.default_rng(1), strength=10)
    scores_by_host = defaultdict(list)
    scores_by_host_path = defaultdict(lambda: defaultdict(list))
    for _, host, path, score in rows:
        scores_by_host[host].append(score)
        scores_by_host_path[host][path].append(score)
    host_strength = expected_prior_strength([scores_by_host.values()])
    path_strength = expected_prior_strength(
        [scores_by_path.values() for scores_by_path in scores_by_host_path.values()]
    )
    assert path_strength == pytest.approx(10, rel=0.2)

    global_mean = np.mean([score for *_, score in rows])
    result_rows = (
        shrink_by_site(create_df_from_tuples(spark, rows, SCORED_SCHEMA))
        .drop("id")
        .distinct()
        .collect()
    )
    for row in result_rows:
        host = scores_by_host[row.host]
        path = scores_by_host_path[row.host][row.path]
        host_posterior = (sum(host) + host_strength * global_mean) / (
            len(host) + host_strength
        )
        path_posterior = (sum(path) + path_strength * host_posterior) / (
            len(path) + path_strength
        )
        assert row[3:5] == pytest.approx((host_posterior, path_posterior))
        host_leave_one_out = (
            sum(host) - row.text_score + host_strength * global_mean
        ) / (len(host) - 1 + host_strength)
        prior = (sum(path) - row.text_score + path_strength * host_leave_one_out) / (
            len(path) - 1 + path_strength
        )
        good_weight = row.text_score * prior / global_mean
        bad_weight = (1 - row.text_score) * (1 - prior) / (1 - global_mean)
        assert row.score == pytest.approx(good_weight / (good_weight + bad_weight))


def test_large_single_path_host_does_not_mask_spam_on_another_host(spark):
    rows = site("mixed", "/", 95, 5) + site("mixed", "/spam/", 2, 38)
    rows = create_df_from_tuples(
        spark, [*rows, ("doubtful", "mixed", "/spam/", 0.5)], SCORED_SCHEMA
    )
    score = F.when(F.col("id") % 10 < 7, 0.95).otherwise(0.05)
    large_host_df = spark.range(400_000).select(
        F.lit("other"), F.lit("huge"), F.lit("/"), score
    )
    assert (
        shrink_by_site(rows.union(large_host_df))
        .filter("id = 'doubtful'")
        .first()
        .score
        < 0.11
    )


def test_word_features_distinguish_texts_with_identical_structure(spark):
    rng = Random(2)
    words = (
        "the a of river hills walked quietly through morning light and old town".split()
    )
    texts = [" ".join(rng.choices(words, k=rng.randrange(20, 60))) for _ in range(200)]
    rows = list(enumerate(texts + [codecs.encode(text, "rot13") for text in texts]))
    labels_df = create_df_from_tuples(
        spark, [(n, int(n < 200)) for n in range(400) if n % 4], LABEL_SCHEMA
    )
    scored_df = score_quality(
        create_documents_df(spark, rows), labels_df, F.col("source"), F.col("lang")
    )
    assert sorted(collect_tuples(scored_df, "doc_id", "keep")) == [
        (n, n < 200) for n in range(400)
    ]


@pytest.mark.parametrize("labels", [[], [(3, 1), (3, 1), (1, 0), (4, None), (None, 0)]])
def test_handles_null_blank_duplicate_and_long_documents(spark, labels):
    rows = [
        (1, None),
        (2, " "),
        *[(3, "Fine words.", "en", "a")] * 2,
        (None, "long " * 300_000),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "id host path features score"
    )
    scored_df = score_quality(
        docs_df,
        create_df_from_tuples(spark, labels, LABEL_SCHEMA),
        F.col("source"),
        F.col("lang"),
    )
    assert collect_tuples(scored_df.orderBy("doc_id"), "doc_id", "host", "keep") == [
        (None, None, True),
        (1, None, False),
        (2, None, False),
        (3, "a", True),
        (3, "a", True),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    create_df_from_tuples(spark, [], LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert document_quality(spark, str(tmp_path)).collect() == []


def test_extract_site_returns_host_and_top_level_directory(spark):
    urls = [("http://A.example/en/x/1?y",), ("http://a.example/1",), (None,)]
    sites_df = create_df_from_tuples(spark, urls, "url string").select(
        *extract_site(F.col("url"))
    )
    assert collect_tuples(sites_df) == [
        ("a.example", "/en/"),
        ("a.example", ""),
        ("", ""),
    ]
