"""Tests for model quality on held-out data and for target leakage."""

import json
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.functions.events import created_between
from forgepulse.models import automation, churn, forecast, recommendations, segments
from forgepulse.models.linear import LinearModel
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    event,
    create_df,
    collect_tuples,
)

CUTOFF = date(2024, 3, 31)
TARGET_WEEK = date(2024, 4, 22)


@pytest.fixture(scope="module")
def events(spark, data_root):
    return Dataset(spark, f"{data_root}/sf0.1").events


@pytest.fixture(scope="module")
def sql(data_root):
    with connect_duckdb(f"{data_root}/sf0.1") as connection:
        yield lambda query: connection.sql(query).fetchall()


@pytest.fixture(scope="module")
def awkward(spark):
    rng = random.Random(6)
    random_events = [
        event(f"r{rng.randrange(25)}", f"u{n}", random_timestamp(rng, 120))
        for n in range(80)
        for _ in range(rng.choice([1, 2, 12]))
    ]
    return create_df(
        spark, generate_edge_case_tables()["stored_events"] + random_events
    )


def random_timestamp(rng, days):
    return datetime(2024, 1, 1) + timedelta(days=rng.random() * days)


def read_report(output, name):
    return json.loads(Path(output.path(f"{name}.json")).read_text())


def area_under_roc(scores_and_labels):
    scores, labels = map(np.array, zip(*scores_and_labels))
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_churn_meets_auc_threshold_and_saved_model_reproduces_scores(
    spark, events, sql, output
):
    scored = churn.backtest(events, CUTOFF, output)
    expected = sql("""
        SELECT actor_login, count(*) FILTER (created_at < '2024-03-31') AS past, count(*) = past
        FROM stored_events
        WHERE actor_login <> '' AND created_at >= '2024-01-01' AND created_at < '2024-04-30'
        GROUP BY actor_login HAVING past > 0""")
    assert_same_rows(
        collect_tuples(scored, "actor_login", "past_events", "churned"), expected
    )
    auc = area_under_roc(collect_tuples(scored, "churn_probability", "churned"))
    assert auc >= 0.72
    assert read_report(output, "churn_quality")["area_under_roc"] == pytest.approx(auc)

    saved_model = LinearModel.load(spark, output.path("churn_model.json"))
    rescored = churn.build_churn_features(events, CUTOFF).select(
        "actor_login", saved_model.predict()
    )
    assert_same_rows(
        rescored.collect(), collect_tuples(scored, "actor_login", "churn_probability")
    )


def test_bot_classifier_meets_auc_threshold(events, sql, output):
    scored = automation.score_accounts(events, output)
    expected = sql("""
        SELECT actor_login, count(*), ends_with(actor_login, '[bot]') FROM stored_events
        WHERE actor_login <> '' GROUP BY actor_login HAVING count(*) >= 10""")
    assert_same_rows(
        collect_tuples(scored, "actor_login", "total_events", "declared_bot"), expected
    )
    auc = area_under_roc(collect_tuples(scored, "bot_probability", "declared_bot"))
    assert auc >= 0.85
    assert read_report(output, "automation_quality")["area_under_roc"] == pytest.approx(
        auc
    )
    assert "automation_model.json" in output.names()


def test_bot_classifier_cannot_predict_labels_unrelated_to_behaviour(spark, output):
    rng = random.Random(8)
    event_types = ["PushEvent", "WatchEvent", "IssuesEvent", "ForkEvent", None]
    rows = [
        event(f"r{rng.randrange(9)}", login, random_timestamp(rng, 99), event_type)
        for login in [f"u{n}" + "[bot]" * (n % 2) for n in range(80)]
        for event_type in rng.choices(event_types, k=12)
    ]
    scored = automation.score_accounts(create_df(spark, rows), output)
    assert (
        area_under_roc(collect_tuples(scored, "bot_probability", "declared_bot")) < 0.65
    )


def test_account_score_is_independent_of_its_own_label(awkward, output):
    actor = F.col("actor_login")
    events_with_bots = awkward.withColumn(
        "actor_login", F.regexp_replace(actor, r"^(u\d*[0-4])$", "$1[bot]")
    )
    scores = [
        automation.score_accounts(
            events_with_bots.replace("ann", login, "actor_login"),
            output.section(run_name),
        )
        .filter(actor == login)
        .first()
        .bot_probability
        for run_name, login in {"as person": "ann", "as bot": "renamed[bot]"}.items()
    ]
    assert scores[0] == pytest.approx(scores[1], rel=1e-4)


def test_single_class_input_yields_valid_probability(spark, output):
    scored = automation.score_accounts(
        create_df(spark, [event() for _ in range(10)]), output
    )
    assert 0 < scored.first().bot_probability < 1


def test_forecast_beats_previous_week_and_zero_baselines(events, sql, output):
    result = forecast.backtest(events, TARGET_WEEK, output)
    expected = sql("""
        SELECT repo_name, count(*) FILTER (created_at::DATE BETWEEN '2024-04-15' AND '2024-04-21'),
               count(*) FILTER (created_at::DATE BETWEEN '2024-04-22' AND '2024-04-28')
        FROM stored_events WHERE repo_name <> ''
        GROUP BY repo_name HAVING count(*) FILTER (created_at < '2024-04-22') >= 10""")
    assert_same_rows(
        collect_tuples(result, "repo_name", "previous_events", "actual_events"),
        expected,
    )
    previous, actual, predicted = np.array(collect_tuples(result.drop("repo_name"))).T
    mae = np.abs(actual - predicted).mean()
    assert predicted.min() >= 0
    assert mae < min(np.abs(actual - previous).mean(), actual.mean())
    assert read_report(output, "forecast_quality")["model_error"] == pytest.approx(mae)


def test_recommendations_exclude_seen_repos_and_beat_popularity_baseline(
    events, sql, output
):
    seen_repos = defaultdict(set)
    holdout_repos = defaultdict(set)
    actor_counts = defaultdict(int)
    for actor, repo, is_before_cutoff in sql("""
        SELECT actor_login, repo_name, min(created_at) < '2024-03-31' FROM stored_events
        WHERE repo_name <> '' AND actor_login <> '' AND NOT ends_with(actor_login, '[bot]')
        GROUP BY 1, 2"""):
        (seen_repos if is_before_cutoff else holdout_repos)[actor].add(repo)
        actor_counts[repo] += is_before_cutoff
    recs_by_actor = defaultdict(list)
    for row in (
        recommendations.backtest(events, CUTOFF, output).orderBy("position").collect()
    ):
        recs_by_actor[row.actor_login].append(row)
    assert recs_by_actor.keys() == seen_repos.keys()

    popular_repos = sorted(actor_counts, key=lambda repo: (-actor_counts[repo], repo))[
        :200
    ]
    metrics = {"testable_accounts": 0, "hits": 0, "popularity_hits": 0}
    for actor, rows in recs_by_actor.items():
        recommended = {
            row.repo_name for row in rows if actor_counts[row.repo_name]
        } - seen_repos[actor]
        assert len(recommended) == 10 and [row.position for row in rows] == list(
            range(1, 11)
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        baseline = [repo for repo in popular_repos if repo not in seen_repos[actor]][
            :10
        ]
        metrics["testable_accounts"] += bool(holdout_repos[actor])
        metrics["hits"] += bool(holdout_repos[actor] & recommended)
        metrics["popularity_hits"] += bool(holdout_repos[actor] & set(baseline))
    assert read_report(output, "recommendation_quality") == metrics
    assert metrics["hits"] > metrics["popularity_hits"]


def test_recommends_all_unseen_repos_when_fewer_than_top_n_remain(spark):
    rows = [event(f"r{n:02d}", "nearly") for n in range(40) if n not in (0, 17, 39)]
    rows += [event(f"r{n:02d}", "everywhere") for n in range(40)]
    recs, _ = recommendations.recommend(create_df(spark, rows))
    assert sorted(collect_tuples(recs, "actor_login", "repo_name")) == [
        ("nearly", name) for name in ("r00", "r17", "r39")
    ]


@pytest.mark.parametrize(
    ("model", "cutoff", "columns"),
    [
        (churn, CUTOFF, ["actor_login", "churn_probability"]),
        (forecast, TARGET_WEEK, ["repo_name", "forecast_events"]),
        (recommendations, CUTOFF, ["actor_login", "position", "repo_name", "score"]),
    ],
)
def test_events_after_cutoff_do_not_leak_into_predictions(
    awkward, output, model, cutoff, columns
):
    pre_cutoff_events = awkward.filter(created_between(None, cutoff)).repartition(3)
    full_result = model.backtest(awkward, cutoff, output.section("whole"))
    pre_cutoff_result = model.backtest(pre_cutoff_events, cutoff, output.section("cut"))
    assert (
        sorted(collect_tuples(full_result, *columns))
        == sorted(collect_tuples(pre_cutoff_result, *columns))
        != []
    )


def test_segments_are_compact_and_saved_centroids_reproduce_assignments(
    spark, events, output
):
    result = segments.segment_repositories(events, output)
    matrix = np.array(collect_tuples(result, *segments.SHARE_EVENT_TYPES, "segment"))
    shares = matrix[:, :4]
    labels = matrix[:, 4].astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array([shares[labels == label].mean(axis=0) for label in range(5)])
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((shares - centroids[labels]) ** 2).sum() <= 0.6 * len(shares) * shares.var(
        axis=0
    ).sum()

    saved_model = segments.SegmentModel.load(spark, output.path("segment_centres.json"))
    assert result.filter(F.col("segment") != saved_model.nearest()).isEmpty()


@pytest.mark.parametrize("mixes", [1, 5, 6])
def test_segment_count_matches_distinct_feature_vectors_up_to_k(spark, output, mixes):
    rows = [
        event(f"{push_count}/{suffix}", kind="PushEvent" if n < push_count else None)
        for push_count in range(mixes)
        for suffix in "ab"
        for n in range(10)
    ]
    result = segments.segment_repositories(create_df(spark, rows), output)
    assignments = set(collect_tuples(result, "push_share", "segment"))
    assert len(assignments) == mixes
    assert {segment for _, segment in assignments} == set(range(min(mixes, 5)))


def test_least_used_repo_of_account_contributes_recommendations(spark):
    rows = [event(f"own{n}", "ann") for n in range(6) for _ in range(7 - n)]
    rows += [event(repo, "bob") for repo in ("own5", "hidden")]
    rows += [
        event(f"popular{n}", f"fan{n}/{user_index}")
        for n in range(60)
        for user_index in range(2)
    ]
    recs, baseline = recommendations.recommend(create_df(spark, rows))
    assert ("ann", 1, "hidden") in collect_tuples(
        recs, "actor_login", "position", "repo_name"
    )
    assert ("ann", "hidden") not in collect_tuples(baseline)


def test_recommends_weakly_related_repo_when_stronger_candidates_are_seen(spark):
    rows = [event("hub", actor) for actor in ("ann", "bob") for _ in range(99)]
    rows += [event(f"known{n}", actor) for n in range(40) for actor in ("ann", "bob")]
    rows += [event("weakest", "bob")]
    rows += [
        event(f"popular{n}", f"fan{n}/{user_index}")
        for n in range(2000)
        for user_index in range(2)
    ]
    recs, _ = recommendations.recommend(create_df(spark, rows), top_n=1)
    assert ("ann", "weakest") in collect_tuples(recs, "actor_login", "repo_name")


def test_forecast_training_data_includes_oldest_weeks(spark, output, monkeypatch):
    training_rows = []

    def fake_fit(examples, start, label):
        training_rows.extend(collect_tuples(examples, "back", label))
        return start

    monkeypatch.setattr(forecast, "fit_median_regression", fake_fit)
    monday = datetime(2024, 4, 22)
    counts = {40: 10, 39: 3, 1: 2, 0: 7}
    rows = [
        event(at=monday - timedelta(weeks=n)) for n in counts for _ in range(counts[n])
    ]
    forecast.backtest(create_df(spark, rows), TARGET_WEEK, output)
    assert sorted(training_rows) == [
        (weeks_ago, counts.get(weeks_ago, 0)) for weeks_ago in range(1, 40)
    ]
