"""Tests for event table upserts: updated rows, unaffected data, and failure handling."""

import gzip
import shutil
from datetime import datetime, timedelta
from itertools import pairwise
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.errors import CommitConflictError
from forgepulse.plans.loading import load_archive_folder
from forgepulse.schema import (
    EVENT_SCHEMA,
    LONG,
    STAGED_EVENT_SCHEMA,
    STAGING_ORDER,
    TEXT,
    struct_of,
)
from forgepulse.sources.counters import CounterTable
from forgepulse.sources.event_table import EventTable
from forgepulse.sources.keyed_table import KeyedTable, coalesce_ranges
from tests.support import (
    event,
    get_final_plan,
    create_df,
    raw_event,
    rows_scanned,
    staged_rows,
    collect_tuples,
)


def row(event_id, event_type, month):
    return event(at=f"2024-{month:02d}-10T00:00:00", kind=event_type, event_id=event_id)


def batch(table, *rows):
    return create_df(table.spark, staged_rows(rows), STAGED_EVENT_SCHEMA)


def upsert(table, *rows):
    return table.upsert(batch(table, *rows), STAGING_ORDER)


def collect_sorted_events(events_df):
    return sorted(collect_tuples(events_df, "event_id", "event_type", "month"))


def test_upsert_keeps_latest_row_across_month_partitions(table):
    initial_rows = [row("1", "Push", 1), row("2", "Watch", 2)]
    for _ in range(2):
        upsert(table, *initial_rows)
        assert collect_sorted_events(table.read()) == [
            ("1", "Push", "2024-01"),
            ("2", "Watch", "2024-02"),
        ]
    upsert(table, row("2", None, 2), row("3", "Push", 2), row("3", "Issues", 2))
    upsert(table, row("1", "Push", 2))
    assert collect_sorted_events(table.read()) == [
        ("1", "Push", "2024-02"),
        ("2", None, "2024-02"),
        ("3", "Issues", "2024-02"),
    ]


def test_upsert_handles_special_characters_in_partition_values(table):
    for event_type in ("Push", "Fork"):
        upsert(
            table,
            *(
                row(month, event_type, 1) | {"month": month}
                for month in ("+10000-", "a: %")
            ),
        )
    assert (
        collect_tuples(table.read(), "event_type")
        == [("Fork",)] * table.count()
        == [("Fork",)] * 2
    )


def test_empty_batch_writes_no_files(table, tmp_path):
    upsert(table, row("1", "Push", 1))
    paths_before = sorted(tmp_path.rglob("*"))
    upsert(table)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_create_preserves_existing_rows(spark, table):
    table.create()
    assert table.read().schema.simpleString() == EVENT_SCHEMA.simpleString()
    upsert(table, row("1", "Push", 1))
    reopened_table = EventTable(spark, table.path)
    reopened_table.create()
    assert reopened_table.read().count() == 1


def test_upsert_rewrites_only_partitions_with_matched_ids(table):
    before = upsert(table, *(row(str(month), "Push", month) for month in (1, 2, 3)))
    after = upsert(table, row("2", "Fork", 2), row("9", "Push", 3))
    [retired_folder] = set(before.folders) - set(after.folders)
    assert "month=2024-02" in retired_folder
    assert table.retired_folders() == [f"{table.path}/data/{retired_folder}"]
    assert table.retired_folders(keep_versions=2) == []
    assert sorted(
        collect_tuples(table.changes(before, after), "event_id", "event_type", "sign")
    ) == [
        ("2", "Fork", 1),
        ("2", "Push", -1),
        ("9", "Push", 1),
    ]


def weekly_rows(num_weeks, rows_per_week):
    """Generate events whose IDs increase over time, like those assigned by the hosting site."""
    return [
        event(
            at=datetime(2024, 1, 1) + timedelta(weeks=week),
            event_id=str((week + 5) * 10**7 + n),
        )
        for week in range(num_weeks)
        for n in range(rows_per_week)
    ]


def count_rows_on_disk(folder):
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def test_upsert_limits_write_amplification_and_preserves_pruning(
    spark, table, data_root, tmp_path
):
    data = Dataset(spark, f"{data_root}/sf0.1")
    staged_df = data.table("staged_events")
    load_df = staged_df.filter(
        F.col("load_no") == staged_df.agg(F.min("load_no")).scalar()
    )
    before = table.append(data.events)
    initial_row_count = count_rows_on_disk(tmp_path)
    after = table.upsert(load_df, STAGING_ORDER)
    assert count_rows_on_disk(tmp_path) - initial_row_count < 1.5 * load_df.count()
    assert after.superseded and set(before.folders) < set(after.folders)
    ids_df = data.events.select("event_id").union(load_df.select("event_id")).distinct()
    assert table.count() == table.read().count() == ids_df.count()
    plan = get_final_plan(table.read().filter("month = '2024-03'").select("repo_name"))
    assert (
        plan.count("= 2024-03)], PushedFilters") == plan.count("repo_name:string") > 0
    )


def test_upsert_prunes_partitions_by_id_range(spark, table, monkeypatch):
    initial_rows = weekly_rows(12, 10)
    table.append(create_df(spark, initial_rows))
    upsert(
        table,
        initial_rows[5]
        | {"created_at": initial_rows[65]["created_at"], "month": "2024-02"},
    )
    original_located = table._located
    scanned_partitions = []

    def spy(version, folders):
        scanned_partitions.extend(folder.rpartition("/")[2] for folder in folders)
        return original_located(version, folders)

    monkeypatch.setattr(table, "_located", spy)
    upsert(table, initial_rows[10], initial_rows[-1], event(event_id="999000000000"))
    assert sorted(scanned_partitions) == ["week=12", "week=2"]
    assert table.count() == table.read().count() == 121


def test_lookup_skips_parquet_pages_outside_key_range(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), struct_of(key=TEXT, half=TEXT), "key", ["half"]
    )
    key_col = (F.col("id") + 10**7).cast(TEXT)
    partition_col = F.when(F.col("id") < 200_000, "a").otherwise("b")
    table.append(
        spark.range(400_000, numPartitions=1).select(
            key_col.alias("key"), partition_col.alias("half")
        )
    )
    matched_df = table.lookup(
        spark.createDataFrame([("10000007",), ("10000900",)], "key string")
    )
    assert sorted(map(tuple, matched_df.collect())) == [
        ("10000007", "a"),
        ("10000900", "a"),
    ]
    assert rows_scanned(matched_df) <= 40_000


def test_lookup_matches_null_short_and_malformed_keys(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), struct_of(key=TEXT, part=TEXT), "key", ["part"]
    )
    # The last key is synthetic and is not valid UTF-8.
    keys = [None, b"", b"7", "🦜".encode() * 8, b"12345678", b"\xff\xfe4567890"]
    df = spark.createDataFrame(list(zip(keys, "abcdef")), "key binary, part string")
    df = df.withColumn("key", F.col("key").cast(TEXT))
    table.append(df)
    for partitions in ("a", "f", "bcde"):
        matched_df = table.lookup(df.filter(F.col("part").isin(*partitions)))
        assert sorted(collect_tuples(matched_df, "part")) == [
            (partition,) for partition in partitions
        ]


@pytest.mark.parametrize("most", [1, 3, 16])
def test_coalesce_ranges_respects_limit_and_covers_all_inputs(most):
    rng = Random(most)
    lower_bounds = rng.choices(range(250), k=40)
    ranges = [(chr(low), chr(low + rng.randrange(5))) for low in lower_bounds]
    coalesced = coalesce_ranges(ranges, most)
    assert len(coalesced) <= most and all(a[1] < b[0] for a, b in pairwise(coalesced))
    assert all(
        any(a <= low and high <= b for a, b in coalesced) for low, high in ranges
    )


def test_load_report_does_not_scan_unrelated_partitions(
    spark, table, output, tmp_path, monkeypatch
):
    initial_rows = weekly_rows(4, 10)
    version = table.append(create_df(spark, initial_rows))
    lines = "".join(
        f"{raw_event(id=event_id)}\n"
        for event_id in (initial_rows[10]["event_id"], "999000000000")
    )
    (tmp_path / "archive").mkdir()
    (tmp_path / "archive/2024-04-29-1.json.gz").write_bytes(
        gzip.compress(lines.encode())
    )
    original_scan = table._scan
    scanned_folders = set()
    monkeypatch.setattr(
        table,
        "_scan",
        lambda folders: scanned_folders.update(folders) or original_scan(folders),
    )
    report_df = load_archive_folder(str(tmp_path / "archive"), table, output)
    assert collect_tuples(report_df, "inserted", "replaced") == [(1, 1)]
    assert [folder[-6:] for folder in scanned_folders & set(version.folders)] == [
        "week=2"
    ]


def test_upsert_rebuilds_missing_key_index(spark, table, tmp_path):
    initial_rows = weekly_rows(2, 10)
    table.append(create_df(spark, initial_rows))
    shutil.copytree(
        table.path, tmp_path / "bare", ignore=shutil.ignore_patterns("directory")
    )
    unindexed_table = EventTable(spark, str(tmp_path / "bare"))
    upsert(
        unindexed_table,
        initial_rows[0] | {"event_type": "revised"},
        event(event_id="new"),
    )
    assert unindexed_table.count() == unindexed_table.read().count() == 21
    assert len(list(tmp_path.glob("bare/directory/*"))) == 2


def test_inline_compaction_is_bounded_by_batch_size_and_can_finish_later(
    spark, table, tmp_path
):
    initial_rows = weekly_rows(2, 20)
    initial_version = table.append(create_df(spark, initial_rows))
    after_small_batch = upsert(table, *initial_rows[:6], initial_rows[20])
    assert set(initial_version.folders) < set(after_small_batch.folders)
    after_large_batch = upsert(table, initial_rows[6], *(event() for _ in range(12)))
    assert set(initial_version.folders) - set(after_large_batch.folders) == {
        initial_version.folders[0]
    }
    assert list(after_large_batch.superseded.values()) == [
        {initial_version.folders[1]: 1}
    ]

    compacted_version = table.fold()
    assert not compacted_version.superseded and table.fold() == compacted_version
    assert "Join" not in get_final_plan(table.read())
    assert collect_sorted_events(table.read()) == collect_sorted_events(
        table.read(after_large_batch)
    )
    [tombstone_dir] = tmp_path.glob("*/superseded/list=*")
    assert str(tombstone_dir) in table.retired_folders() and str(
        tombstone_dir
    ) not in table.retired_folders(2)


def test_random_upserts_match_dict_model_and_change_feed_reconciles(spark, table):
    rng, initial_rows = Random(3), weekly_rows(3, 15)
    expected = {
        row["event_id"]: (row["event_type"], row["month"]) for row in initial_rows
    }
    versions = [table.append(create_df(spark, initial_rows))]
    for batch_no in range(5):
        ids = rng.choices([*expected, "new", "", "ö" * 9], k=rng.choice([2, 12]))
        rows = [
            row(event_id, f"turn {batch_no}", rng.randint(1, 2)) for event_id in ids
        ]
        expected |= {row["event_id"]: (row["event_type"], row["month"]) for row in rows}
        versions.append(upsert(table, *rows))
        assert collect_sorted_events(table.read()) == sorted(
            (key, *values) for key, values in expected.items()
        )
    assert table.count() == len(expected)
    for start_version in versions[:-1:2]:
        base_df = table.read(start_version).withColumn("sign", F.lit(1))
        signed_df = table.changes(start_version, versions[-1]).unionByName(
            base_df, True
        )
        net_df = signed_df.groupBy("event_id", "event_type", "month").agg(
            F.sum("sign").alias("net")
        )
        assert set(collect_tuples(net_df, "net")) <= {(0,), (1,)}
        assert collect_sorted_events(net_df.filter("net = 1")) == collect_sorted_events(
            table.read()
        )
    assert collect_sorted_events(table.read(table.compact())) == collect_sorted_events(
        table.read(versions[-1])
    )


def test_reads_have_snapshot_isolation(table):
    upsert(table, row("1", "Push", 1))
    snapshot_df = table.read()
    upsert(table, row("1", "Fork", 1))
    assert collect_sorted_events(snapshot_df) == [("1", "Push", "2024-01")]


def test_failed_and_uncommitted_upserts_are_not_visible(table):
    upsert(table, row("1", "Push", 1))
    table.prepare_upsert(batch(table, row("1", "never committed", 1)), STAGING_ORDER)
    error_col = F.raise_error("event_id").cast("string")
    failing_df = batch(table, row("1", "Fork", 1)).withColumn("payload", error_col)
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.upsert(failing_df, STAGING_ORDER)
    upsert(table, row("2", "Push", 1))
    assert collect_sorted_events(table.read()) == [
        ("1", "Push", "2024-01"),
        ("2", "Push", "2024-01"),
    ]


def test_append_rejects_missing_column(table):
    with pytest.raises(AnalysisException):
        table.append(batch(table, row("1", "Push", 1)).drop("payload"))


def test_stale_commit_raises_conflict(table):
    stale_version = table.prepare_upsert(
        batch(table, row("1", "Push", 1)), STAGING_ORDER
    )
    upsert(table, row("2", "Push", 1))
    with pytest.raises(CommitConflictError):
        table.commit(stale_version)
    assert collect_sorted_events(table.read()) == [("2", "Push", "2024-01")]


def test_compaction_merges_files_and_preserves_rows_and_commit_metadata(table):
    for i in range(3):
        table.append(batch(table, row(str(i), "Push", 1)), {f"load {i}": True})
    before = table.version()
    after = table.compact()
    assert (len(before.folders), len(after.folders), after.marks) == (
        3,
        1,
        before.marks,
    )
    assert collect_sorted_events(table.read(after)) == collect_sorted_events(
        table.read(before)
    )


def test_version_metadata_does_not_grow_with_file_count(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", 1)
    table = EventTable(session, str(tmp_path))
    version = upsert(table, *(row(str(i), "Push", 1) for i in range(40)))
    assert (len(version.folders), len(table.read().inputFiles())) == (1, 40)


def test_small_deltas_are_compacted_without_rewriting_large_base(spark, tmp_path):
    counters = CounterTable(spark, str(tmp_path), struct_of(id=LONG), ["total"])
    initial_version = counters.add(spark.range(50_000).withColumn("total", F.lit(1)))
    for i in range(6):
        latest_version = counters.add(
            spark.range(i, i + 2).withColumn("total", F.lit(-1))
        )
    assert (
        latest_version.folders[0] == initial_version.folders[0]
        and len(latest_version.folders) == 3
    )
    totals = sorted(collect_tuples(counters.read().filter("id < 8")))
    assert totals == [*((n, -1) for n in range(1, 6)), (7, 1)]
    changes = sorted(
        collect_tuples(
            counters.changes(initial_version, latest_version), "sign", "id", "total"
        )
    )
    assert changes == [
        *((-1, n, 1) for n in range(7)),
        *((1, n, -1) for n in range(1, 6)),
    ]
