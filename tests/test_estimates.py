"""Check that approximate aggregations stay within their documented error bounds."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest

from forgepulse.reports import estimates, queries
from tests.support import event, create_df, write_dataset


@pytest.fixture(scope="module")
def events():
    """Generate skewed events with blanks, nulls and more distinct names than any sketch holds exactly."""
    rng = random.Random(3)

    def generate_name(prefix, *edge_cases):
        head = f"{prefix}{int(rng.paretovariate(0.7))}"
        tail = f"{prefix}-{rng.randrange(10**6)}"
        return rng.choices([head, tail, *edge_cases], [50, 48, *[1] * len(edge_cases)])[
            0
        ]

    start = datetime(2024, 2, 20)
    return [
        event(
            generate_name("repo", ""),
            generate_name("user", "", None),
            start + timedelta(seconds=rng.randrange(60 * 86400) // 30 * 30.5),
            org_login=generate_name("org", "", None),
        )
        for _ in range(60_000)
    ]


@pytest.fixture(scope="module")
def data_dir(events, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("estimates"), stored_events=events)


def group_by(events, get_keys):
    groups = defaultdict(list)
    for row in events:
        for key in get_keys(row):
            groups[key].append(row)
    return groups


def distinct(rows, column):
    return len({row[column] for row in rows} - {None})


def assert_close(pairs):
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert all(error <= max(2, 0.05 * exact) for error, exact in errors)


def test_repository_reach(spark, events, data_dir):
    events_by_repo = group_by(events, lambda row: {row["repo_name"]} - {""})
    result = queries.approx_repository_reach(spark, data_dir).collect()
    assert dict(row[:2] for row in result) == {
        name: len(rows) for name, rows in events_by_repo.items()
    }
    for name, _, total_reach, recent_reach in result:
        recent_events = [
            row
            for row in events_by_repo[name]
            if row["created_at"] >= datetime(2024, 3, 31)
        ]
        exact = distinct(events_by_repo[name], "actor_login"), distinct(
            recent_events, "actor_login"
        )
        assert_close(zip((total_reach, recent_reach), exact))


def test_reach_counts_blank_logins_and_ignores_nulls(spark):
    rows = [event("blank", ""), event("null", None)]
    reach_df = estimates.approx_repository_reach(
        create_df(spark, rows), datetime(2025, 1, 1).date()
    )
    assert sorted(map(tuple, reach_df.collect())) == [
        ("blank", 1, 1, 0),
        ("null", 1, 0, 0),
    ]


def test_period_uniques(spark, events, data_dir):
    first_date = min(row["created_at"] for row in events).date()

    def get_period_keys(row):
        day = row["created_at"].date()
        week_start = day - timedelta(days=day.weekday())
        return {
            "day": day,
            "week": week_start,
            "month": day.replace(day=1),
            "all": first_date,
        }.items()

    events_by_period = group_by(events, get_period_keys)
    result = queries.approx_period_uniques(spark, data_dir).collect()
    assert {row[:2]: row.event_count for row in result} == {
        k: len(r) for k, r in events_by_period.items()
    }
    for granularity, start, _, *estimated in result:
        exact = [
            distinct(events_by_period[granularity, start], column)
            for column in ("repo_name", "actor_login")
        ]
        assert_close(zip(estimated, exact))


@pytest.mark.parametrize("partitions", [1, 20])
def test_heavy_hitters(spark, events, partitions):
    total = len(events)
    result = estimates.approx_heavy_hitters(
        create_df(spark, events).repartition(partitions)
    ).collect()
    exact = Counter(
        (dimension, row[column])
        for row in events
        for dimension, column in estimates.HEAVY_HITTER_DIMENSIONS.items()
        if row[column]
    )
    assert {row[:2] for row in result} >= {
        key for key, n in exact.items() if n >= 0.005 * total
    }
    for dimension, name, estimate, table_events in result:
        assert exact[dimension, name] >= 0.004 * total
        assert abs(estimate - exact[dimension, name]) <= 0.001 * total
        assert table_events == total


def test_gap_quantiles(spark, events, data_dir):
    events_by_repo = group_by(events, lambda row: {row["repo_name"]} - {""})
    result = queries.approx_event_gap_quantiles(spark, data_dir).collect()
    assert {row.repo_name for row in result} == {
        n for n, rows in events_by_repo.items() if len(rows) >= 10
    }
    for name, gap_count, *quantiles in result:
        timestamps = sorted(row["created_at"] for row in events_by_repo[name])
        gaps = sorted(
            (later - earlier).total_seconds() for earlier, later in pairwise(timestamps)
        )
        assert gap_count == len(gaps)
        for percentile, estimate in zip((50, 90, 99), quantiles):
            min_rank = max((percentile - 1) * gap_count // 100, 1)
            max_rank = min(math.ceil((percentile + 1) * gap_count / 100), gap_count)
            assert gaps[min_rank - 1] <= estimate <= gaps[max_rank - 1]
