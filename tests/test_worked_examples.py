"""Test report queries on small datasets against hand-calculated expected results."""

import json
from datetime import date, datetime

import pytest

from forgepulse.catalog import dataset_queries
from tests.support import (
    api_page,
    archive_rows,
    assert_same_rows,
    event,
    json_array,
    raw_event,
    write_dataset,
)


def listed(column, *names):
    return [{"list_position": index, column: name} for index, name in enumerate(names)]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        return dataset_queries()[name](
            spark, write_dataset(tmp_path, **tables)
        ).collect()

    return run_query


def test_retention_counts_contributors_returning_after_inactive_month(run):
    activity = [
        ("ann", "2023-12"),
        ("bob", "2023-12"),
        ("cy", "2023-12"),
        ("ann", "2024-02"),
    ]
    activity += [
        ("ann", "2024-02"),
        ("dee", "2024-02"),
        ("", "2024-01"),
        (None, "2024-01"),
    ]
    events = [event(actor=actor, at=f"{month}-05T00:00") for actor, month in activity]
    assert_same_rows(
        run("contributor_retention", stored_events=events),
        [
            ("2023-12", "2023-12", 0, 3, 3, 100.0),
            ("2023-12", "2024-02", 2, 3, 1, 33.33),
            ("2024-02", "2024-02", 0, 1, 1, 100.0),
        ],
    )


def test_rolling_windows_end_after_7_and_30_days(run):
    activity = [("ann", 1), ("bob", 1), ("bob", 2), ("cy", 31), ("", 7)]
    events = [event(actor=actor, at=datetime(2024, 1, day)) for actor, day in activity]
    days = {
        row[0].day: row[1:]
        for row in run("rolling_active_contributors", stored_events=events)
    }
    assert len(days) == 31
    assert [days[day] for day in (1, 7, 8, 9, 30, 31)] == [
        (2, 2, 2, 2),
        (0, 2, 2, 0),
        (0, 1, 2, 0),
        (0, 0, 2, 0),
        (0, 0, 2, 0),
        (1, 1, 2, 1),
    ]


def test_commit_volume_distinguishes_push_size_from_listed_commits(run):
    payloads = [
        {"size": 30, "commits": [{"sha": "a"}, {"sha": "b"}]},
        {"size": 2, "commits": [{"sha": "b"}, {"sha": None}]},
        {"size": "4", "commits": {"sha": "c"}},
        None,
    ]
    events = [event(payload=json.dumps(payload)) for payload in payloads]
    events += [event("a/b"), event(kind="ForkEvent", payload='{"size": 9}')]
    assert_same_rows(
        run("commit_volume", stored_events=events),
        [
            ("acme/widget", "2024-04", 4, 2, 32, 30, 2),
            ("a/b", "2024-04", 1, 1, 0, None, 0),
        ],
    )


def test_payload_field_percentages_are_relative_to_event_type_total(run):
    payloads = ['{"a": 1}', '{"a": 2.5, "b": null}', '{"a": []}', "{}", "null", "[1]"]
    times = [datetime(2024, 1, day) for day in range(1, 7)]
    events = [event(at=ts, payload=payload) for ts, payload in zip(times, payloads)]
    assert_same_rows(
        run("payload_field_profile", stored_events=events),
        [
            ("PushEvent", "a", "number", 2, times[0], times[1], 33.33),
            ("PushEvent", "b", "null", 1, times[1], times[1], 16.67),
            ("PushEvent", "a", "array", 1, times[2], times[2], 16.67),
        ],
    )


def test_coverage_reports_missing_hours_and_late_events(run):
    times = ["09:00:00Z", "08:58:29.5Z", "09:59:30+01:00"]
    files = {
        "2024-01-01-9.json.gz": [
            *(raw_event(created_at=f"2024-01-01T{t}") for t in times),
            "{",
        ],
        "2024-01-01-11.json.gz": ["5"],
    }
    assert_same_rows(
        run("archive_coverage", archive_lines=archive_rows(files)),
        [
            (datetime(2024, 1, 1, 9), True, 4, 3, 2, 90),
            (datetime(2024, 1, 1, 10), False, 0, 0, 0, None),
            (datetime(2024, 1, 1, 11), True, 1, 0, 0, None),
        ],
    )


def test_reconciliation_groups_by_event_repository(run):
    event_1, event_2, event_3, event_4 = (
        raw_event(id=event_id) for event_id in range(1, 5)
    )
    rows = run(
        "source_reconciliation",
        api_pages=[api_page(1, "quiet/repo", json_array(event_1, event_2, event_2))],
        archive_lines=archive_rows(
            {"2024-01-01-9.json.gz": [raw_event(id="1"), event_3, event_4]}
        ),
        stored_events=[event("else/where", event_id="3"), event(event_id="5")],
        watched_repos=listed("repo_name", "acme/widget", "quiet/repo", "acme/widget"),
    )
    assert_same_rows(rows, [("acme/widget", 1, 1, 2, 1), ("quiet/repo", 0, 0, 0, 0)])


def test_conflicts_compare_first_and_last_deliveries(run):
    early = "2024-01-01-9.json.gz"
    late = "2024-01-01-10.json.gz"
    reserialized = json.dumps(json.loads(raw_event(id="2")), sort_keys=True)
    files = {
        late: [raw_event(repo={"name": "a/b"}), raw_event(type=None), reserialized],
        early: [raw_event(), raw_event(), raw_event(id="2")],
    }
    rows = run("conflicting_event_versions", archive_lines=archive_rows(files))
    assert rows == [("1", 3, 4, early, late, True, False, False)]


def test_owner_subtotals_count_distinct_repositories_and_actors(run):
    events = [
        event("a/x", "ann", "2024-01-09T00:00"),
        event("a/x", "ann"),
        event("a/y", ""),
    ]
    assert_same_rows(
        run("owner_activity_rollup", stored_events=[*events, event("plain", None)]),
        [
            ("owner_month", "a", "2024-01", 1, 1, 1),
            ("owner_month", "a", "2024-04", 2, 2, 2),
            ("owner_month", "", "2024-04", 1, 1, 0),
            ("owner", "a", None, 3, 2, 2),
            ("owner", "", None, 1, 1, 0),
            ("total", None, None, 4, 3, 2),
        ],
    )


def test_completeness_distinguishes_null_empty_and_whitespace(run):
    events = [event(actor=actor) for actor in (None, "", " ", "ann", "ann", "Ann")]
    complete_stats = (6, 0, 0, 1, 100.0)
    day = date(2024, 4, 29)
    assert_same_rows(
        run("column_completeness", stored_events=events),
        [
            (day, name, *complete_stats)
            for name in ("event_type", "repo_name", "repo_owner")
        ]
        + [
            (day, "actor_login", 6, 1, 1, 3, 66.67),
            (day, "org_login", 6, 0, 6, 0, 0.0),
        ],
    )


def test_scorecard_ranks_ties_equally_and_skips_empty_weeks(run):
    counts = {
        ("up", "03-04"): 4,
        ("up", "04-17"): 6,
        ("old", "01-30"): 10,
        ("few", "04-17"): 9,
    }
    counts["top", "03-31"] = 11
    events = [
        event(r, at=f"2024-{day}T00:00")
        for (r, day), n in counts.items()
        for _ in range(n)
    ]
    assert_same_rows(
        run("repository_scorecard", stored_events=events),
        [
            ("top", 11, 1, 1, 11, date(2024, 3, 25), 11, 0.0, "Stable"),
            ("up", 10, 2, 1, 6, date(2024, 4, 15), 6, 50.0, "Steady Growth"),
            ("old", 10, 2, 1, 0, None, None, None, None),
        ],
    )


def test_heatmap_peak_breaks_ties_by_earliest_weekday(run):
    times = ["2024-04-14T01:00"] * 2 + ["2024-04-15T23:00"] * 2 + ["2024-04-15T02:00"]
    watchlist = listed("repo_name", "acme/widget", "acme/widget", "quiet/repo")
    events = [event(at=ts) for ts in times]
    rows = run(
        "watchlist_activity_heatmap", stored_events=events, watched_repos=watchlist
    )
    assert len(rows) == 168
    assert_same_rows(
        [row[1:] for row in rows if row.event_count or row.is_peak],
        [
            ("Sunday", 1, 2, 40.0, False),
            ("Monday", 23, 2, 40.0, True),
            ("Monday", 2, 1, 20.0, False),
        ],
    )


def test_package_overlap_includes_pairs_without_contributors(run):
    activity = [
        ("o/ab", "ann"),
        ("o/A", "bob"),
        ("o/b", "cy"),
        ("o/b", "cy"),
        ("o/ab", ""),
    ]
    events = [event(*args) for args in activity]
    packages = listed("package_name", *"abxy")
    assert_same_rows(
        run("package_contributor_overlap", stored_events=events, package_list=packages),
        [("a", "b", 2, 2, 1, 1 / 3), ("x", "y", 0, 0, 0, None)]
        + [(active, inactive, 2, 0, 0, 0.0) for active in "ab" for inactive in "xy"],
    )


def test_package_composition_stacks_categories_in_order(run):
    event_types = (
        ["PushEvent"] * 3 + ["WatchEvent"] * 2 + ["PullRequestEvent", "pushevent"]
    )
    events = [event(kind=t) for t in event_types]
    packages = listed("package_name", "w_dget")
    rows = run("package_composition", stored_events=events, package_list=packages)
    assert_same_rows(
        [row[1:] for row in rows],
        [
            ("push_events", 3, 0),
            ("star_events", 2, 3),
            ("issue_events", 0, 5),
            ("pr_events", 1, 5),
        ],
    )


def test_api_outcomes_distinguish_failed_malformed_and_empty_responses(run):
    responses = [
        ("[1, 2, 3]", 200, 50),
        ("[]", 200, None),
        ("[1,", 200, 9),
        ("[1]", 403, 12),
    ]
    pages = [
        api_page(index, "a/b", body, status, rate_remaining=remaining)
        for index, (body, status, remaining) in enumerate(responses)
    ]
    assert run("api_response_outcomes", api_pages=pages) == [("a/b", 4, 1, 1, 1, 3, 9)]


def test_package_comparison_handles_list_exceeding_batch_size(run):
    packages = listed("package_name", *(f"p{n:05d}" for n in range(10_001)), "p00000")
    events = [event("a/p00000"), event("a/p10000")]
    rows = run("package_comparison", stored_events=events, package_list=packages)
    assert len(rows) == 10_001
    assert [row[:2] for row in rows if row.total_events] == [
        ("p00000", 1),
        ("p10000", 1),
    ]


def test_commit_history_keeps_first_occurrence_of_each_commit(run):
    def make_push_event(event_id, commits, ref="main", **columns):
        payload = json.dumps({"ref": ref, "commits": commits})
        return event(event_id=event_id, payload=payload, **columns)

    valid_commit = {"sha": "b", "author": {"name": " Zoë "}, "message": 'one\n"two"'}
    malformed = {"sha": "A", "author": "ann", "message": 5}
    events = [
        make_push_event(
            "9", [{"sha": "a", "message": "again"}, malformed], ref=7, actor=None
        ),
        make_push_event(
            "10", [valid_commit, None, "c", {"sha": 4}, {"sha": "a"}, {"sha": "b"}]
        ),
        make_push_event("11", [{"sha": "a"}], repo="bob/widget"),
        make_push_event("12", {"sha": "d"}),
        make_push_event("13", [{"sha": "e"}], repo=""),
        make_push_event("14", [{"sha": "f"}], kind="pushevent"),
    ]
    noon = datetime(2024, 4, 15, 12)
    assert_same_rows(
        run("commit_history", stored_events=events),
        [
            ("acme/widget", "b", 1, "10", noon, "ann", "main", " Zoë ", 'one\n"two"'),
            ("acme/widget", "a", 2, "10", noon, "ann", "main", None, None),
            ("acme/widget", "A", 3, "9", noon, None, None, None, None),
            ("bob/widget", "a", 1, "11", noon, "ann", "main", None, None),
        ],
    )


def test_funnel_conversion_requires_interest_before_first_contribution(run):
    activity_by_actor = {
        "ann": [("Watch", "01T00:00"), ("Fork", "01T00:30"), ("Push", "01T01:00")],
        "bob": [
            ("Fork", "01T21:00"),
            ("PullRequest", "01T23:00:00.36"),
            ("Push", "02T00:00"),
        ],
        "cy": [("Watch", "01T00:00"), ("Issues", "02T00:00")],
        "dee": [("Watch", "01T00:00"), ("Push", "01T00:00"), ("Push", "03T00:00")],
        "eve": [("Push", "01T00:00")],
        "ci[bot]": [("Watch", "01T00:00"), ("Push", "02T00:00")],
        "": [("Watch", "01T00:00")],
    }
    events = [
        event(actor=actor, kind=f"{event_type}Event", at=f"2024-04-{time}")
        for actor, activity in activity_by_actor.items()
        for event_type, time in activity
    ]
    events += [
        event(at="2024-04-01T23:59"),
        event(repo="bob/widget", kind="WatchEvent"),
    ]
    assert_same_rows(
        run("contributor_funnel", stored_events=events),
        [("acme/widget", 3, 2, 1, 66.67, 1.50005), ("bob/widget", 1, 0, 0, 0.0, None)],
    )
