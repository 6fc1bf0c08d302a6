"""Tests for report thresholds, tie-breaking, rounding and row order using hand-computed cases."""

from datetime import date, datetime, timedelta

from forgepulse.dataset import AS_OF_SETTING
from forgepulse.reports import (
    calendar,
    community,
    overview,
    packages,
    payloads,
    queries,
    rankings,
    trends,
)
from tests.awkward import generate_edge_case_tables
from tests.support import (
    AS_OF,
    assert_same_rows,
    event,
    create_df,
    collect_tuples,
    write_dataset,
)

MONDAY = datetime(2024, 3, 4, 12)


def make_events(count, *args, **kwargs):
    return [event(*args, **kwargs) for _ in range(count)]


def make_event_series(counts, interval, repo="acme/widget"):
    return [
        e
        for n, count in enumerate(counts)
        for e in make_events(count, repo, at=MONDAY + n * interval)
    ]


def test_trend_categories_at_threshold_boundaries(spark):
    events = create_df(
        spark, make_event_series([100, 150, 180, 144, 72, 144], timedelta(weeks=1))
    )
    weekly_activity = trends.weekly_activity(events, AS_OF).orderBy("week_start")
    assert collect_tuples(weekly_activity, "growth_percentage", "trend_category") == [
        (0, "Stable"),
        (50, "Steady Growth"),
        (20, "Stable"),
        (-20, "Stable"),
        (-50, "Declining"),
        (100, "Rapid Growth"),
    ]
    assert collect_tuples(
        trends.weekly_trends(events, AS_OF), "week_start", "moving_avg_4_weeks"
    ) == [
        (date(2024, 4, 8), 135),
        (date(2024, 4, 1), 136.5),
    ]


def test_empty_weeks_are_skipped_instead_of_zero_filled(spark):
    events = create_df(spark, make_event_series([10, 0, 20], timedelta(weeks=1)))
    weekly_activity = trends.weekly_activity(events, AS_OF).orderBy("week_start")
    assert collect_tuples(
        weekly_activity, "growth_percentage", "moving_avg_4_weeks"
    ) == [(0, 10), (100, 15)]


def test_spike_must_strictly_exceed_threshold(spark):
    baseline, day = [6, 0] * 15, timedelta(days=1)
    rows = make_event_series([*baseline, 12], day, "on/threshold") + make_event_series(
        [*baseline, 13], day, "just/above"
    )
    rows += make_event_series([0] * 29 + [50], day, "too/early")
    spikes = trends.activity_spikes(create_df(spark, rows))
    assert collect_tuples(spikes, "repo_name", "baseline_mean", "baseline_stddev") == [
        ("just/above", 3, 3)
    ]


def test_health_requires_ten_events_and_recency_window_starts_at_midnight(spark):
    rows = make_events(9, "too/quiet") + make_events(
        9, "", at="2024-03-30T23:59:59.999999"
    )
    rows.append(event("", at="2024-03-31T00:00:00", kind="IssuesEvent"))
    [health] = rankings.repository_health(create_df(spark, rows), AS_OF).collect()
    assert (
        health.repo_name,
        health.recent_activity,
        health.collaboration_percentage,
    ) == ("", 1, 10)


def test_session_config_overrides_as_of_date(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(AS_OF_SETTING, "2024-06-01")
    data_dir = write_dataset(
        tmp_path, stored_events=make_events(10, at="2024-04-15T00:00")
    )
    assert queries.repository_health(spark, data_dir).first().recent_activity == 10
    assert queries.repository_health(session, data_dir).first().recent_activity == 0


def test_percentages_use_overall_total_and_shares_use_top_n_total(spark):
    events = create_df(
        spark,
        make_events(5, kind="a") + make_events(3, kind="b") + make_events(2, kind="c"),
    )
    assert collect_tuples(rankings.event_types(events, 2)) == [
        ("a", 5, 50),
        ("b", 3, 30),
    ]
    assert collect_tuples(rankings.event_type_shares(events, 2)) == [
        ("a", 5, 62.5),
        ("b", 3, 37.5),
    ]


def test_percentages_round_half_up(spark):
    events = create_df(
        spark, make_events(3977, kind="common") + make_events(23, kind="rare")
    )
    assert collect_tuples(rankings.event_types(events), "percentage") == [
        (99.43,),
        (0.58,),
    ]


def test_ties_are_ordered_by_code_point_with_nulls_last(spark):
    names = ["Z", "a", "ｚ", "🌱"]
    events = create_df(
        spark, [event("", None, kind=None), *(event(n, n, kind=n) for n in names[::-1])]
    )
    assert [row.event_type for row in rankings.event_types(events).collect()] == [
        *names,
        None,
    ]
    assert [
        row.repo_name for row in rankings.top_repositories(events, 3).collect()
    ] == names[:3]
    assert [
        row.actor_login for row in rankings.top_contributors(events, 3).collect()
    ] == names[:3]


def test_tied_peaks_resolve_to_earliest_hour_and_weekday(spark):
    repo = "owner/a-very-long-repository-name"
    timestamps = ["2024-04-05T03:00", "2024-04-08T15:00"] * 600
    events = create_df(spark, [event(repo, at=ts) for ts in timestamps])
    assert collect_tuples(overview.insights(events), "busiest_hour", "busiest_day") == [
        (3, "Monday")
    ]
    label_columns = ("total_events_label", "top_repo_label", "peak_hour_label")
    assert collect_tuples(overview.dashboard_summary(events), *label_columns) == [
        ("1,200", "a-very-long-rep", "03:00 UTC")
    ]


def test_date_range_counts_full_elapsed_days(spark):
    events = create_df(
        spark, [event(at="2024-04-01T23:00"), event(at="2024-04-02T01:00")]
    )
    assert overview.basic_statistics(events).first().date_range_days == 0


def test_calendar_reports_are_sorted_by_period(spark):
    timestamps = ["2024-04-05T10:00", "2023-12-31T09:00", "2024-04-01T23:00"]
    events = create_df(
        spark,
        [event(at=ts) for ts in timestamps]
        + make_events(2, at=timestamps[0], kind="Z"),
    )
    assert collect_tuples(calendar.hourly_pattern(events), "hour_of_day") == [
        (9,),
        (10,),
        (23,),
    ]
    assert collect_tuples(calendar.weekday_pattern(events), "day_number") == [
        (1,),
        (5,),
        (7,),
    ]
    assert collect_tuples(calendar.monthly_pattern(events), "month") == [
        ("2023-12",),
        ("2024-04",),
    ]
    assert collect_tuples(calendar.daily_aggregates(events), "date", "event_count") == [
        (date(2024, 4, 5), 2),
        (date(2024, 4, 5), 1),
        (date(2024, 4, 1), 1),
        (date(2023, 12, 31), 1),
    ]


def test_mixed_case_package_matches_only_with_dev_or_lib_suffix(spark):
    events = create_df(
        spark, [event("Zeta/Zeta"), event("Zeta-dev/tools"), event("x/Zetalib")]
    )
    comparison = packages.package_comparison(
        events, AS_OF, ["Zeta", "zeta", "z_ta/%a", "no", "no"]
    )
    assert collect_tuples(
        comparison, "package_name", "total_events", "push_events"
    ) == [
        ("zeta", 3, 3),
        ("Zeta", 2, 2),
        ("z_ta/%a", 1, 1),
        ("no", 0, None),
    ]


def test_package_matching_is_independent_of_list_size(spark):
    tables = generate_edge_case_tables()
    events = create_df(spark, tables["stored_events"])
    package_names = [row["package_name"] for row in tables["package_list"]]
    unmatched_names = [f"no_such{n}" for n in range(3000)]
    short_list_rows = packages.package_comparison(
        events, AS_OF, package_names
    ).collect()
    long_list_rows = packages.package_comparison(
        events, AS_OF, package_names + unmatched_names
    ).collect()
    assert [
        row for row in long_list_rows if row.package_name in package_names
    ] == short_list_rows
    assert {
        row.total_events
        for row in long_list_rows
        if row.package_name not in package_names
    } == {0}


def test_contributor_concentration_matches_pairwise_gini_definition(spark):
    counts_by_repo = {
        "solo": [10],
        "even": [3, 3, 3, 3],
        "half": [6, 3, 2, 1],
        "tail": [4, 4, *[1] * 15],
    }
    rows, expected = [], []
    for repo, counts in counts_by_repo.items():
        rows += [
            e
            for n, count in enumerate(counts)
            for e in make_events(count, repo, f"user{n}")
        ]
        total, num_contributors = sum(counts), len(counts)
        num_core_contributors = next(
            n for n in range(num_contributors + 1) if 2 * sum(counts[:n]) >= total
        )
        gini = sum(abs(a - b) for a in counts for b in counts) / (
            2 * num_contributors * total
        )
        expected.append(
            (
                repo,
                total,
                num_contributors,
                counts[0] / total,
                num_core_contributors,
                gini,
            )
        )
    rows += make_events(50, "even", "ci[bot]")
    assert_same_rows(
        community.contributor_concentration(create_df(spark, rows)).collect(), expected
    )


def test_ticket_uses_first_close_event_after_opening(spark):
    transitions = [
        ("closed", "true"),
        ("opened", "false"),
        ("opened", "false"),
        ("closed", "false"),
    ]
    rows = [
        event(
            at=MONDAY + timedelta(hours=hours),
            kind="PullRequestEvent",
            payload=f'{{"number": 7, "action": "{action}", "merged": {merged}}}',
        )
        for hours, (action, merged) in enumerate(
            [*transitions, ("reopened", "false"), transitions[-1]]
        )
    ]
    tickets = payloads.build_tickets(create_df(spark, rows))
    assert collect_tuples(tickets, "number", "hours_to_close", "is_merged") == [
        (7, 2, False)
    ]
