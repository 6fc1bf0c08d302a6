"""Helpers for building small inputs and comparing results. All events are synthetic."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forgepulse.dataset import TABLES
from forgepulse.definitions import load_sql_definition
from forgepulse.schema import EVENT_SCHEMA

AS_OF = date(2024, 4, 30)
MISSING = object()

# Queries whose last column is JSON text that must be normalized before comparison.
_JSON_NORMALIZED_QUERIES = ["json_backup_and_restore"]

_id_counter = count(1)


def event(
    repo="acme/widget",
    actor="ann",
    at="2024-04-15T12:00:00",
    kind="PushEvent",
    **overrides,
):
    """Build an event row with a unique ID and calendar columns derived from its timestamp."""
    created_at = datetime.fromisoformat(at) if isinstance(at, str) else at
    row = {
        "event_id": f"e{next(_id_counter)}",
        "event_type": kind,
        "repo_name": repo,
        "repo_owner": repo.partition("/")[0] if "/" in repo else "",
        "actor_login": actor,
        "org_login": "",
        "created_at": created_at,
        "is_public": True,
        "payload": "{}",
        "raw_event": "{}",
        "processed_at": datetime(2024, 4, 29, 2),
        "hour_of_day": created_at.hour,
        "day_of_week": f"{created_at:%A}",
        "month": f"{created_at:%Y-%m}",
        "year": created_at.year,
    }
    return row | overrides


def raw_event(**overrides) -> str:
    """Return a valid event as JSON with overrides applied. Pass ``MISSING`` to omit a key."""
    fields = {
        "id": "1",
        "type": "PushEvent",
        "repo": {"name": "acme/widget"},
        "actor": {"login": "ann"},
        "created_at": "2024-01-01T15:04:05Z",
    } | overrides
    present_fields = {
        key: value for key, value in fields.items() if value is not MISSING
    }
    return json.dumps(present_fields, ensure_ascii=False)


def archive_rows(
    lines_by_file: Mapping[str, Iterable[str]], step: int = 1
) -> list[dict]:
    """Build archive rows from each file's lines, with line numbers ``step`` apart."""
    return [
        {"file_name": name, "line_no": number * step, "line": line}
        for name, lines in lines_by_file.items()
        for number, line in enumerate(lines, start=1)
    ]


def staged_rows(*loads: Iterable[dict]) -> list[dict]:
    """Build staging rows from batches of events, with load numbers starting at 1."""
    numbered_rows = [
        (load_no, row) for load_no, rows in enumerate(loads, start=1) for row in rows
    ]
    return [
        row | {"load_no": n, "staging_id": i}
        for i, (n, row) in enumerate(numbered_rows)
    ]


def api_page(
    request_id: int, repo: str, body: str | None, status: int = 200, **overrides
) -> dict:
    page = {
        "request_id": request_id,
        "repo_name": repo,
        "status_code": status,
        "body": body,
    }
    return page | {"page_no": 1, "fetched_at": datetime(2024, 4, 30, 9)} | overrides


def json_array(*elements: str) -> str:
    return "[" + ",\n".join(elements) + "]"


def _to_arrow_table(rows: Sequence[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Sequence[dict], schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_dataset(folder: Path, **tables: Sequence[dict]) -> str:
    """Write each table as Parquet and return the dataset path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset table."""
    connection = duckdb.connect(config={"temp_directory": ""})
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def collect_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, preserving row order."""
    return [tuple(row) for row in rows.select(*columns or "*").collect()]


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match in any order, comparing floats with a small tolerance."""

    def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
        def get_sort_key(row: tuple) -> str:
            return repr([value for value in row if not isinstance(value, float)])

        return sorted(map(tuple, rows), key=get_sort_key)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return type(left) is type(right) and left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _normalize_json(text: str) -> str:
    return json.dumps(json.loads(text), sort_keys=True)


def assert_matches_definition(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(load_sql_definition(query_name))
        assert result_df.columns == expected.columns
        result_sets = result_df.collect(), expected.fetchall()
    if query_name in _JSON_NORMALIZED_QUERIES:
        result_sets = [
            [(*row[:-1], _normalize_json(row[-1])) for row in rows]
            for rows in result_sets
        ]
    assert_same_rows(*result_sets)


def get_final_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    rows.collect()
    return rows._jdf.queryExecution().executedPlan().toString()


def rows_scanned(rows: DataFrame) -> int:
    """Return the total row count output by file scans when ``rows`` was collected."""

    def count_scanned_rows(step) -> int:
        node_type = step.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            return step.metrics().apply("numOutputRows").value()
        if node_type == "AdaptiveSparkPlanExec":
            return count_scanned_rows(step.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_scanned_rows(step.plan())
        return sum(
            count_scanned_rows(step.children().apply(i))
            for i in range(step.children().size())
        )

    return count_scanned_rows(rows._jdf.queryExecution().executedPlan())


def _list_executions(spark: SparkSession):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return spark._jsparkSession.sharedState().statusStore().executionsList()


def get_last_execution_id(spark: SparkSession) -> int:
    spark.range(1).collect()
    return _list_executions(spark).last().executionId()


def get_plans_since(spark: SparkSession, execution_id: int) -> list[str]:
    """Return the physical plans executed after ``execution_id`` (see ``get_last_execution_id``)."""
    java_executions = _list_executions(spark)
    executions = (java_executions.apply(i) for i in range(java_executions.size()))
    return [
        e.physicalPlanDescription()
        for e in executions
        if e.executionId() > execution_id
    ]
