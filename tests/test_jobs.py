"""Tests for batch job outputs, idempotency, resumption and empty input handling."""

from itertools import islice

import pytest
from pyspark.sql import functions as F

from forgepulse.errors import EmptyStageError
from forgepulse.plans import loading, runs
from forgepulse.plans.aggregates import DailyAggregates, diff_aggregates
from forgepulse.plans.analysis import (
    DAILY_REPORTS,
    STANDARD_REPORTS,
    publish_reports,
    build_report_catalogue,
)
from forgepulse.plans.charts import CHART_SERIES, publish_chart_data
from forgepulse.reports.calendar import compute_daily_metrics
from forgepulse.schema import (
    ARCHIVE_LINE_SCHEMA,
    SNAPSHOT_FILE_SCHEMA,
    STAGED_EVENT_SCHEMA,
    STAGING_ORDER,
)
from forgepulse.sources.archive import ArchiveTable
from tests.support import (
    AS_OF,
    archive_rows,
    assert_same_rows,
    event,
    create_df,
    json_array,
    raw_event,
    staged_rows,
    collect_tuples,
)


def create_archive_table(spark, files):
    return ArchiveTable(create_df(spark, archive_rows(files), ARCHIVE_LINE_SCHEMA))


def test_full_pipeline_writes_all_outputs_and_reconciles_counts(spark, table, output):
    # The invalid lines are synthetic.
    files = {
        "2024-04-29-10.json.gz": [raw_event(type="later"), raw_event(id=None)],
        "2024-04-29-9.json.gz": ["{", raw_event(id=2), raw_event(type="earlier")],
    }
    runs.run_full_pipeline(create_archive_table(spark, files), table, output, AS_OF)
    load_output = output.section("load")
    assert output.names() == ["load", "raw", "reports"]
    assert output.section("reports").names() == sorted(STANDARD_REPORTS)
    assert dict(collect_tuples(table.read(), "event_id", "event_type")) == {
        "1": "later",
        "2": "PushEvent",
    }
    assert dict(collect_tuples(load_output.read("outcomes"))) == {
        "kept": 3,
        "null_id": 1,
        "malformed_json": 1,
    }
    assert sorted(collect_tuples(load_output.read("quarantine"))) == [
        ("archive", "2024-04-29-10.json.gz", 2, "null_id", raw_event(id=None)),
        ("archive", "2024-04-29-9.json.gz", 1, "malformed_json", "{"),
    ]
    assert load_output.read("quality_profile").first().total_events == 2
    assert load_output.read("quality_type_counts").count() == 2
    assert spark.sql("SELECT sum(event_count) FROM daily_aggregates").first()[0] == 2


def test_full_pipeline_raises_when_no_records_are_valid(spark, table, output):
    with pytest.raises(EmptyStageError, match="no record is usable"):
        runs.run_full_pipeline(
            create_archive_table(spark, {"2024-04-29-9.json.gz": ["5"]}),
            table,
            output,
            AS_OF,
        )
    assert table.version().number == 0
    assert "reports" not in output.names()


def test_daily_pipeline_is_idempotent(spark, table, output):
    table.append(create_df(spark, [event(event_id="1"), event()]))
    files = {
        "2024-04-29-15.json.gz": [raw_event()],
        "2024-04-29-14.json.gz": [raw_event(id=7)],
    }
    for attempt in ("first", "second"):
        run_output = output.section(attempt)
        result = runs.run_daily_pipeline(
            create_archive_table(spark, files), table, run_output, AS_OF, ["widget"]
        )
        assert collect_tuples(result, "total_events", "loaded_events") == [(2, 1)]
        assert run_output.section("reports").names() == sorted(DAILY_REPORTS)


def test_rebuild_reports_corrupt_files(spark, table, output):
    # The second file simulates a truncated snapshot.
    bodies = {
        "whole.json": json_array(raw_event(), "5"),
        "cut.json": json_array(raw_event(id=2))[:-1],
    }
    files = create_df(
        spark,
        [{"file_name": n, "body": b} for n, b in bodies.items()],
        SNAPSHOT_FILE_SCHEMA,
    )
    result = loading.rebuild_table(files, table, output)
    assert (result.kept, result.skipped, table.read().count()) == (1, 1, 1)
    assert collect_tuples(output.read("damaged_files"), "file_name") == [("cut.json",)]


@pytest.mark.parametrize("steps_before_the_stop", [0, 1, 2, 3, 6])
def test_backlog_resumes_after_interruption_at_any_step(
    spark, table, steps_before_the_stop
):
    table.append(create_df(spark, [event(event_id="a", kind="stored")]))
    loads = [
        [
            event(event_id=event_id, kind=f"{load_no}.{position}")
            for position, event_id in enumerate(ids)
        ]
        for load_no, ids in enumerate(["abb", "bc", "dd"], start=1)
    ]
    staged = create_df(spark, staged_rows(*loads), STAGED_EVENT_SCHEMA)
    list(islice(loading.iter_backlog_steps(staged, table), steps_before_the_stop))
    load_log = loading.apply_backlog(staged, table)
    assert collect_tuples(load_log) == [
        (1, 3, 1, 1, 1, 2),
        (2, 2, 1, 1, 0, 3),
        (3, 2, 1, 0, 1, 4),
    ]
    assert table.version().number == 4
    assert sorted(collect_tuples(table.read(), "event_id", "event_type")) == [
        ("a", "1.0"),
        ("b", "2.0"),
        ("c", "2.1"),
        ("d", "3.1"),
    ]


def test_aggregate_refresh_applies_multiple_pending_upserts(spark, table, tmp_path):
    initial_rows = [
        event(event_id="1", kind=None),
        event(event_id="2"),
        event(),
        event(kind="X"),
    ]
    table.append(create_df(spark, initial_rows))
    aggregates = DailyAggregates(table, str(tmp_path / "daily"))
    aggregates.refresh()
    before = aggregates.read()
    for row in (
        event(event_id="1", at="2024-01-01T00:00"),
        event(event_id="2", actor="bo"),
    ):
        table.upsert(
            create_df(spark, staged_rows([row]), STAGED_EVENT_SCHEMA), STAGING_ORDER
        )
    aggregates.refresh()
    aggregates.refresh()
    assert aggregates.table.version().number == 2
    assert_same_rows(
        aggregates.read().collect(), compute_daily_metrics(table.read()).collect()
    )
    changes = diff_aggregates(before, aggregates.read())
    assert sorted(
        collect_tuples(
            changes, "change", "event_type", "old_event_count", "unique_actors"
        )
    ) == [
        ("inserted", "PushEvent", 0, 1),
        ("removed", None, 1, 0),
        ("updated", "PushEvent", 2, 2),
    ]


def test_publish_reports_raises_on_failing_or_unknown_report(spark, output):
    events = create_df(spark, [event()]).withColumn(
        "hour_of_day", F.raise_error("month").cast("int")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        publish_reports(events, AS_OF, output, ["event_types", "hourly"])
    with pytest.raises(ValueError, match="unknown reports"):
        publish_reports(events, AS_OF, output, ["yearly"])


def test_publishes_every_report_in_catalogue(spark, table, output):
    table.append(create_df(spark, [event(), event("acme/gadget")]))
    report_names = list(build_report_catalogue(AS_OF))
    publish_reports(table.read(), AS_OF, output, report_names)
    assert output.names() == sorted(report_names)


def test_charts_without_data_are_skipped(spark, output):
    publish_chart_data(create_df(spark, [event()]), [], AS_OF, output)
    expected_charts = set(CHART_SERIES) - {"health", "packages"}
    assert set(output.names()) == expected_charts | {
        "event_type_shares",
        "dashboard_summary",
    }
