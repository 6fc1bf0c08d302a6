"""Tests for physical plan properties that affect job scalability."""

import re

import pytest
from pyspark.sql import functions as F

from forgepulse.dataset import Dataset
from forgepulse.operators.cleaning import normalize
from forgepulse.operators.dedup import last_per_key
from forgepulse.reports import queries, trends
from forgepulse.scratch import materialize
from tests.support import AS_OF, get_final_plan

FLAT_REPORTS = [
    queries.basic_statistics,
    queries.insights,
    queries.event_types,
    queries.top_repositories,
    queries.top_contributors,
    queries.repository_health,
    queries.daily_aggregates,
    queries.owner_activity_rollup,
    queries.weekly_trends,
    queries.activity_spikes,
    queries.package_comparison,
    queries.package_contributor_overlap,
    queries.watchlist_activity_heatmap,
    queries.rolling_active_contributors,
    queries.contributor_concentration,
]


@pytest.fixture
def data(spark, data_root):
    return Dataset(spark, f"{data_root}/sf0.01")


def get_executed_plan(df):
    return get_final_plan(df).split("== Initial Plan ==")[0]


@pytest.mark.parametrize("report", FLAT_REPORTS)
def test_reports_prune_json_columns_and_avoid_python_udfs_and_cross_joins(data, report):
    plan = get_final_plan(report(data.spark, data.folder))
    assert not re.search(
        "payload|raw_event|Python|CartesianProduct|NestedLoopJoin", plan
    )


def test_normalize_parses_json_once_without_shuffle(data):
    plan = get_final_plan(normalize(data.archive.lines()).filter("actor_login <> ''"))
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan


def test_archive_file_filter_is_pushed_down_to_scan(data):
    plan = get_final_plan(normalize(data.archive.lines(["2024-04-29-15.json.gz"])))
    assert "EqualTo(file_name,2024-04-29-15.json.gz)" in plan


def test_weekly_trends_prunes_month_partitions(data):
    plan = get_final_plan(trends.weekly_trends(data.copy_event_table().read(), AS_OF))
    assert re.search(r"PartitionFilters: \[[^\]]*month#\d+ >= 2024-01", plan)


@pytest.mark.parametrize(
    "report", [queries.latest_per_repository, queries.top_contributors_per_repository]
)
def test_per_repository_limits_apply_before_shuffle(data, report):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(report(data.spark, data.folder)),
    )


def test_rollup_levels_share_single_scan(data):
    assert (
        get_executed_plan(queries.owner_activity_rollup(data.spark, data.folder)).count(
            "FileScan"
        )
        == 1
    )


def test_deduplication_uses_partial_aggregation_before_shuffle(data):
    assert "partial_max_by" in get_executed_plan(
        last_per_key(data.events, ["event_id"], ["processed_at"])
    )


def test_materialized_lookup_uses_broadcast_if_small_and_skew_join_otherwise(spark):
    session = spark.newSession()
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    facts = session.range(60_000).select(
        join_key, F.sha2(F.col("id").cast("string"), 256).alias("text")
    )
    lookup = materialize(facts.groupBy("key").count())

    def build_join_query():
        return facts.join(lookup, "key").agg(F.max("text"), F.sum("count"))

    assert "BroadcastHashJoin" in get_executed_plan(build_join_query())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    assert "skew=true" in get_executed_plan(build_join_query())
