"""Tests comparing distributed operators with plain Python implementations on skewed data."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F

from forgepulse.operators.medians import exact_median
from forgepulse.operators.ranking import add_row_numbers, top_per_group
from forgepulse.operators.sampling import FileCap, apply_file_cap, read_file_prefixes
from forgepulse.operators.sequences import (
    compute_event_gaps,
    merge_sessions,
    build_session_fragments,
    find_value_runs,
)
from forgepulse.schema import ARCHIVE_LINE_SCHEMA
from tests.support import (
    archive_rows,
    assert_same_rows,
    event,
    create_df,
    collect_tuples,
)

START = datetime(2024, 3, 9, 22)


def skewed_key(rng):
    return "hot" if rng.random() < 0.6 else f"key{rng.randrange(30)}"


def group_rows(rows, key):
    return {
        group_key: list(group)
        for group_key, group in groupby(sorted(rows, key=key), key)
    }


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session with AQE coalescing disabled so small shuffles cross partition boundaries."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="module")
def history():
    """Return skewed events, a third of which share the same timestamp."""
    rng = random.Random(1)
    timestamps = [
        START + timedelta(milliseconds=rng.randrange(10**8)) for _ in range(600)
    ]
    return [
        event(skewed_key(rng), rng.choice("aaab"), ts)
        for ts in timestamps + [START] * 300
    ]


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_per_group(spark, limit):
    df = spark.range(4000).select("id", (F.col("id") % 10 > 0).alias("is_hot"))
    expected = [
        (row_id, is_hot, rank)
        for is_hot, row_ids in group_rows(range(4000), lambda n: n % 10 > 0).items()
        for rank, row_id in enumerate(row_ids[::-1][:limit], start=1)
    ]
    result = top_per_group(df, ["is_hot"], [F.desc("id")], limit, "rank")
    assert_same_rows(result.collect(), expected)


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered = add_row_numbers(spark.range(1000), [F.desc("id")], "number")
    assert_same_rows(numbered.collect(), [(n, 1000 - n) for n in range(1000)])


@pytest.mark.parametrize("step", [1, 5000])
@pytest.mark.parametrize("mode", ["lines", "records"])
def test_apply_file_cap(spark, mode, step):
    # The malformed lines are synthetic.
    files = {
        "healthy": ["{", *["1"] * 60],
        "short": ["1"],
        "broken throughout": ["{"] * 40,
        "broken for long": ["1", *["{"] * 40, *["1"] * 30],
    }
    rows = archive_rows(files, step)
    expected = []
    for lines in group_rows(rows, lambda row: row["file_name"]).values():
        candidates = lines[:5] if mode == "lines" else lines
        expected += [row.values() for row in candidates if row["line"] != "{"][:5]
    result = apply_file_cap(
        create_df(spark, rows, ARCHIVE_LINE_SCHEMA), FileCap(mode, 5)
    )
    assert_same_rows(result.collect(), expected)


def test_read_file_prefixes_limits_rows_from_large_file(spark):
    lines = spark.range(200_000).select(
        F.lit("a").alias("file_name"),
        F.col("id").alias("line_no"),
        F.lit("1").alias("line"),
    )
    assert read_file_prefixes(lines, FileCap("records", 100)).count() < 10_000


@pytest.mark.parametrize("arguments", [("bytes", 5), ("lines", 0)])
def test_file_cap_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        FileCap(*arguments)


def test_compute_event_gaps(spark, history):
    expected = [
        (repo, (later - earlier).total_seconds())
        for repo, rows in group_rows(history, lambda row: row["repo_name"]).items()
        for earlier, later in pairwise(sorted(row["created_at"] for row in rows))
    ]
    assert sorted(
        collect_tuples(compute_event_gaps(create_df(spark, history), "repo_name"))
    ) == sorted(expected)


def test_find_value_runs(spark, history):
    expected = []
    for repo, rows in group_rows(history, lambda row: row["repo_name"]).items():
        rows.sort(key=lambda row: (row["created_at"], row["event_id"]))
        runs = [list(run) for _, run in groupby(rows, lambda row: row["actor_login"])]
        starts = [run[0]["created_at"] for run in runs] + [None]
        expected += [
            (repo, n + 1, run[0]["actor_login"], starts[n], starts[n + 1], len(run))
            for n, run in enumerate(runs)
        ]
    runs = find_value_runs(create_df(spark, history), "repo_name", "actor_login")
    assert_same_rows(runs.collect(), expected)


def test_gap_equal_to_timeout_continues_session(spark):
    timeout = timedelta(minutes=30)
    timestamps = [
        START,
        START + timeout,
        START + 2 * timeout + timedelta(microseconds=1),
    ]
    events = create_df(spark, [event(at=ts) for ts in timestamps])
    fragments = build_session_fragments(events, "actor_login", timeout)
    assert sorted(
        collect_tuples(merge_sessions(fragments, "actor_login", timeout))
    ) == [
        ("ann", timestamps[0], timestamps[1], 2),
        ("ann", timestamps[2], timestamps[2], 1),
    ]


def test_exact_median(spark):
    rng = random.Random(2)
    samplers = [
        lambda: 0.0,
        lambda: rng.uniform(-3, 3),
        lambda: 1 + rng.random() / 1e4,
        rng.random,
    ]
    rows = [(skewed_key(rng), rng.choice(samplers)()) for _ in range(600)]
    rows += [("far apart", 1.0), ("far apart", 1e9), ("tied", 2.0), ("tied", 2.0)]
    expected = [
        (key, statistics.median(value for _, value in group))
        for key, group in group_rows(rows, lambda row: row[0]).items()
    ]
    rows += [("hot", None), ("only nulls", None)]
    df = spark.createDataFrame(rows, "key string, value double")
    assert_same_rows(exact_median(df, ["key"], "value").collect(), expected)


def test_row_numbers_are_correct_for_group_spanning_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(900).selectExpr("id", "greatest(id div 3, 199) AS key")
    row_numbers = dict(
        collect_tuples(add_row_numbers(df, ["id"], "number", ["key"]), "id", "number")
    )
    assert row_numbers == {
        row_id: row_id + 1 if row_id < 600 else row_id % 3 + 1 for row_id in range(900)
    }
