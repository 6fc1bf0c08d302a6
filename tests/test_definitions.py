"""Check query results against their reference SQL definitions."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from forgepulse.catalog import dataset_queries
from forgepulse.definitions import has_sql_definition
from forgepulse.errors import EmptyStageError
from forgepulse.scratch import scratch_scope
from tests.awkward import generate_edge_case_tables
from tests.support import assert_matches_definition, write_dataset

QUERIES = dataset_queries()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_sql_definition(name)]
QUERIES_REQUIRING_INPUT = [
    "archive_to_reports",
    "collect_load_and_profile",
    "collect_watched_with_backfill",
]


def check_queries_concurrently(spark, query_names, data_dir, spark_conf):
    """Check queries concurrently, each in its own session, since small queries mostly wait."""

    def check_query(name):
        session = spark.newSession()
        for key, value in spark_conf.items():
            session.conf.set(key, value)
        with scratch_scope(session):
            result_df = QUERIES[name](session, data_dir)
            if name in QUERIES_WITH_DEFINITIONS:
                assert_matches_definition(result_df, name, data_dir)
            else:
                assert result_df.collect() == []

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


@pytest.fixture(scope="module")
def on_sample_data(spark, data_root):
    return check_queries_concurrently(
        spark, QUERIES_WITH_DEFINITIONS, f"{data_root}/sf0.01", {}
    )


@pytest.fixture(scope="module")
def on_awkward_data(spark, tmp_path_factory):
    data_dir = write_dataset(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )
    return check_queries_concurrently(
        spark,
        QUERIES_WITH_DEFINITIONS,
        data_dir,
        {"spark.sql.autoBroadcastJoinThreshold": "-1"},
    )


@pytest.fixture(scope="module")
def on_empty_tables(spark, tmp_path_factory):
    return check_queries_concurrently(
        spark, QUERIES, write_dataset(tmp_path_factory.mktemp("empty")), {}
    )


@pytest.mark.parametrize("name", QUERIES_REQUIRING_INPUT)
def test_queries_requiring_input_raise_on_empty_tables(on_empty_tables, name):
    with pytest.raises(EmptyStageError):
        on_empty_tables[name].result()
