"""Tests for attributing repository activity to releases."""

import json
from datetime import datetime, timedelta
from random import Random

from forgepulse.reports import queries
from forgepulse.reports.releases import release_history
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    event,
    create_df,
    write_dataset,
)

START = datetime(2024, 3, 9)


def at(hours, kind, actor="ann", repo="acme/widget", **payload):
    return event(
        repo, actor, START + timedelta(hours=hours), kind, payload=json.dumps(payload)
    )


def release(hours, tag, **kwargs):
    return at(hours, "ReleaseEvent", "releaser", release={"tag_name": tag}, **kwargs)


def test_release_history_matches_hand_computed_results(spark):
    rows = [release(10, "v1"), release(99, "v1"), release(46, "v2"), release(46, "V2")]
    rows += [
        release(5, 7),
        release(5, None),
        release(5, "v0", repo=""),
        release(1, "", repo="o/r"),
    ]
    rows += [
        at(1, "PushEvent", size=3),
        at(10, "PushEvent", "ci[bot]", size="4"),
        at(11, "PushEvent", size=2),
        at(12, "PullRequestEvent", "bo", number=8, merged=True),
        at(13, "PullRequestEvent", None, number=8, merged=True),
        at(46, "PullRequestEvent", "", number=9, merged="true", size=50),
        at(20, "IssuesEvent", "cy"),
        at(47, "PushEvent", "di", size=9),
    ]
    v2_released_at = START + timedelta(hours=46)
    assert_same_rows(
        release_history(create_df(spark, rows)).collect(),
        [
            ("acme/widget", "v1", 1, START + timedelta(hours=10), None, 3, 0, 2, 2),
            ("acme/widget", "V2", 2, v2_released_at, 1.5, 2, 1, 2, 1),
            ("acme/widget", "v2", 3, v2_released_at, 0.0, 0, 0, 0, 0),
            ("o/r", "", 1, START + timedelta(hours=1), None, 0, 0, 0, 0),
        ],
    )


def test_release_history_handles_skewed_repo_with_tied_timestamps(spark, tmp_path):
    rng = Random(2)
    rows = [release(rng.choice([0, 3, 3, 7, 30]), f"v{n}") for n in range(9)]
    for _ in range(1500):
        event_type = rng.choice(["PushEvent", "PullRequestEvent"])
        hours = rng.choice([3, 3, rng.randrange(40)])
        repo = rng.choice(["acme/widget"] * 9 + ["acme/gadget"])
        payload = {
            "size": rng.randrange(5),
            "number": rng.randrange(200),
            "merged": True,
        }
        rows.append(at(hours, event_type, f"user{rng.randrange(300)}", repo, **payload))
    data_dir = write_dataset(
        tmp_path, stored_events=[*rows, release(9, "v1", repo="acme/gadget")]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 24)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assert_matches_definition(
        queries.release_history(session, data_dir), "release_history", data_dir
    )
