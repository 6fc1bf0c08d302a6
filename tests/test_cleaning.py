"""Tests for parsing, validation, flattening and content deduplication. Malformed lines are synthetic."""

import json
from datetime import datetime
from decimal import Decimal
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forgepulse.functions.json_text import exceeds_variant_limits
from forgepulse.operators.cleaning import (
    get_rejected_lines,
    validate_and_flatten,
    with_typed_event,
)
from forgepulse.operators.dedup import deduplicate_events
from forgepulse.operators.parsing import (
    explode_json_array,
    parse_or_default,
    with_member_count,
)
from forgepulse.schema import ARCHIVE_LINE_SCHEMA, EVENT_SCHEMA, SNAPSHOT_FILE_SCHEMA
from tests.support import MISSING, archive_rows, create_df, raw_event, collect_tuples

LOAD_TIME = datetime(2024, 4, 30)

ACCEPTED_CASES = {
    raw_event(): {
        "event_id": "1",
        "repo_owner": "acme",
        "org_login": "",
        "is_public": True,
        "payload": "{}",
        "raw_event": raw_event(),
        "processed_at": LOAD_TIME,
        "hour_of_day": 15,
        "day_of_week": "Monday",
        "month": "2024-01",
        "year": 2024,
    },
    raw_event(id=12): {"event_id": "12"},
    raw_event(id=2**70): {"event_id": str(2**70)},
    raw_event(type=None): {"event_type": None},
    raw_event(public=None): {"is_public": None},
    raw_event(public=False): {"is_public": False},
    raw_event(actor={}): {"actor_login": ""},
    raw_event(actor={"login": None}): {"actor_login": None},
    raw_event(org={"login": None}): {"org_login": None},
    raw_event(repo={"name": "widget"}): {"repo_owner": ""},
    raw_event(repo={"name": " A/b/c"}): {"repo_owner": " A"},
    raw_event(payload=None): {"payload": "null"},
    raw_event(payload="text"): {"payload": '"text"'},
    raw_event(payload={"z": None, "a": [1]}): {"payload": '{"z":null,"a":[1]}'},
    raw_event(created_at="2023-12-31T23:30:00-05:00"): {
        "created_at": datetime(2024, 1, 1, 4, 30),
        "day_of_week": "Monday",
        "year": 2024,
    },
    raw_event(created_at="2024-03-10T02:30:00.25"): {
        "created_at": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        "hour_of_day": 2,
    },
}

REJECTED_CASES = {
    "": "malformed_json",
    raw_event()[:-1]: "malformed_json",
    raw_event() + " trailing": "malformed_json",
    "5": "missing_field",
    raw_event(type=MISSING): "missing_field",
    raw_event(id=MISSING, repo=None): "missing_field",
    raw_event(repo=None): "invalid_repo",
    raw_event(repo="acme/widget"): "invalid_repo",
    raw_event(repo={}, id=None): "invalid_repo",
    raw_event(id=None, created_at=None): "null_id",
    raw_event(created_at=None, actor=None): "bad_timestamp",
    raw_event(created_at="Jan 5 2024"): "bad_timestamp",
    raw_event(created_at="2024"): "bad_timestamp",
    raw_event(created_at="0000-01-01T00:00:00Z"): "bad_timestamp",
    raw_event(created_at="2023-02-29T00:00:00Z"): "bad_timestamp",
    raw_event(created_at="2024-01-01T25:00:00Z"): "bad_timestamp",
    raw_event(repo={"name": None}): "invalid_nested",
    raw_event(actor="ann"): "invalid_nested",
    raw_event(org=None): "invalid_nested",
}

json_values = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text(st.characters() | st.sampled_from('\ud83d\\"1'), max_size=6),
    lambda children: st.lists(children)
    | st.dictionaries(st.text(max_size=3), children),
    max_leaves=6,
)


def create_archive_lines_df(spark, lines):
    return create_df(
        spark, archive_rows({"2024-01-01-0.json.gz": lines}), ARCHIVE_LINE_SCHEMA
    )


@pytest.fixture(scope="module")
def screened(spark):
    return validate_and_flatten(
        create_archive_lines_df(spark, [*ACCEPTED_CASES, *REJECTED_CASES]), LOAD_TIME
    )


@pytest.fixture(scope="module")
def by_text(screened):
    return {row.raw_event: row for row in screened.collect()}


@pytest.mark.parametrize("line", ACCEPTED_CASES)
def test_valid_line_is_flattened(by_text, line):
    expected = {"outcome": "kept", **ACCEPTED_CASES[line]}
    assert {name: by_text[line][name] for name in expected} == expected


@pytest.mark.parametrize("line", REJECTED_CASES)
def test_invalid_line_reports_first_rejection_reason(by_text, line):
    assert by_text[line].outcome == REJECTED_CASES[line]


def test_flattened_columns_match_event_schema(screened):
    assert (
        screened.select(EVENT_SCHEMA.names).schema.simpleString()
        == EVENT_SCHEMA.simpleString()
    )


def test_rejected_lines_preserve_text_and_source_location(screened):
    rejected_df = get_rejected_lines(screened)
    assert rejected_df.columns == ["file_name", "line_no", "reason", "line"]
    assert dict(collect_tuples(rejected_df, "line", "reason")) == REJECTED_CASES


def test_parsing_requires_exactly_one_json_value(spark):
    malformed = [
        "502 Bad Gateway",
        "1,2",
        "[1]]",
        "{}{}",
        "1],[2",
        "{'a':1}",
        '{"a":1,}',
        "NaN",
        " ",
    ]
    valid = {
        " null ": "null",
        '{"b":1, "a":"\\u00e9"}\r': '{"a":"é","b":1}',
        "[]": "[]",
    }
    result_df = parse_or_default(
        create_archive_lines_df(spark, [*malformed, *valid]), "default"
    )
    assert (
        dict(collect_tuples(result_df, "line", "json"))
        == dict.fromkeys(malformed, "default") | valid
    )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(values=st.lists(json_values, min_size=25, max_size=25))
def test_explode_preserves_array_element_values(spark, values):
    elements_df = explode_json_array(
        create_df(spark, [{"body": json.dumps(values, indent=2)}], SNAPSHOT_FILE_SCHEMA)
    )
    actual = [
        (position, json.loads(line))
        for position, line in collect_tuples(elements_df, "position", "line")
    ]
    assert actual == list(enumerate(values, start=1))


def test_explode_and_member_count_require_exactly_one_array(spark):
    malformed = [
        "",
        "[1",
        "[1,]",
        "[1]]",
        "[1],[2]",
        "[1] x",
        "['a']",
        "[NaN]",
        '[{"a":1},{"a":',
    ]
    non_arrays = [None, "{}", '{"a":[1]}', "null", '""', '"[1]"', "5"]
    bodies = [
        {"body": text, "file_name": text}
        for text in [*malformed, *non_arrays, "[]", "[null]"]
    ]
    documents_df = create_df(spark, bodies, SNAPSHOT_FILE_SCHEMA)
    assert collect_tuples(explode_json_array(documents_df), "line") == [("null",)]
    counts_df = with_member_count(documents_df).filter("members IS NOT NULL")
    assert dict(collect_tuples(counts_df, "file_name", "members")) == {
        "[]": 0,
        "[null]": 1,
    }


def test_explodes_array_exceeding_variant_size_limit(spark):
    element = raw_event(payload={"text": "x" * 2**20})
    repeated = F.repeat(F.lit(f"{element},"), (F.col("id") + 135).cast("int"))
    documents_df = spark.range(1).select(
        F.concat(F.lit("["), repeated, F.lit("1]")).alias("body")
    )
    assert explode_json_array(documents_df).count() == 136


def test_type_mismatch_nulls_only_the_affected_field(spark):
    line = raw_event(
        repo={"id": "x", "name": "a/b"}, actor="ann", public="yes", created_at="soon"
    )
    [row] = (
        with_typed_event(create_archive_lines_df(spark, [line, "[]", "{"]))
        .select("event.*")
        .collect()
    )
    assert (row.id, row.repo.name) == ("1", "a/b")
    assert (row.repo.id, row.actor, row.public, row.created_at) == (
        None,
        None,
        None,
        None,
    )


def test_deduplicates_by_content_ignoring_json_formatting(spark):
    original = raw_event(payload={"b": [1, 2], "a": "é/"})
    reformatted = json.dumps(json.loads(original), sort_keys=True).replace("/", "\\/")
    distinct_events = [
        raw_event(payload={"b": [2, 1], "a": "é/"}),
        raw_event(payload={"b": [1, 2], "a": "é/"}, id=1),
        raw_event(payload={"b": [1, 2], "a": "é/"}, org=None),
    ]
    lines_df = create_archive_lines_df(
        spark,
        [original, reformatted, *distinct_events, original, raw_event(actor=MISSING)],
    )
    deduplicated_df = deduplicate_events(lines_df.repartition(4), ["line_no"])
    assert sorted(collect_tuples(deduplicated_df, "line_no", "copies")) == [
        (1, 3),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


ROUND_TRIP_EDGE_CASES = [
    *"9007199254740993.5 1e999 -1.5E-400 0.1234567890123456789012345678901234567890123".split(),
    *[
        "1" + "0" * 50 + "1",
        "12.50",
        "-0.00125e+2",
        "7e-3",
        "0e5",
        "0.0001",
        "123456789.12",
    ],
    *[r'"\ud83d"', r'"\uDE00 😀"', r'"\\ud83d \" 1.5]"', r'{"\ud83d": [1.0, "2.0"]}'],
]


def exactly(text):
    return json.loads(text, parse_float=Decimal)


def with_payload(text):
    return raw_event(payload="here").replace('"here"', text)


def test_numbers_and_unpaired_surrogates_round_trip(spark):
    values = [
        *ROUND_TRIP_EDGE_CASES,
        *(f'{{"a": {value}}}' for value in ROUND_TRIP_EDGE_CASES),
    ]
    body = {"body": f"[{','.join(values)}]"}
    result_dfs = [
        explode_json_array(create_df(spark, [body], SNAPSHOT_FILE_SCHEMA)).select(
            "position", "line"
        ),
        validate_and_flatten(
            create_archive_lines_df(spark, map(with_payload, values))
        ).select("line_no", "payload"),
        parse_or_default(create_archive_lines_df(spark, values)).select(
            "line_no", "json"
        ),
    ]
    for result_df in result_dfs:
        assert [exactly(text) for _, text in sorted(collect_tuples(result_df))] == list(
            map(exactly, values)
        )


def test_deduplication_compares_numbers_and_escapes_by_exact_value(spark):
    duplicate_groups = [
        ["100", "1e2", "100.0", "0.1E+3"],
        ["0", "-0.0", "0e9"],
        ["0.05", "5e-2", "0.050", "0.05" + "0" * 40],
        ["[1.5, 2e0, -3.25]", "[15e-1, 2, -325E-2]", "[1.50, 2.0, -3.250]"],
        ["0." + "0" * 34 + "7", "7e-35", "0." + "0" * 34 + "700"],
        ["9" * 37, "9" * 37 + ".0", "9" * 37 + "0e-1"],
        ["9" * 38, "9" * 38 + "e0"],
        ["1e999", "10e998"],
        ["2e999"],
        ["1" + "0" * 45, "1e45"],
        ["1" + "0" * 20, "1e20"],
        ["9007199254740993.5"],
        ["9007199254740994"],
        [r'"\ud83d"', r'"\uD83D"'],
        [r'"\ud83e"'],
        ['"?"'],
        ['"100"'],
    ]
    lines_df = create_archive_lines_df(
        spark, [with_payload(value) for group in duplicate_groups for value in group]
    )
    deduplicated_df = deduplicate_events(lines_df, ["line_no"]).orderBy("line_no")
    assert collect_tuples(deduplicated_df, "line", "copies") == [
        (with_payload(g[0]), len(g)) for g in duplicate_groups
    ]


def test_flags_only_values_exceeding_variant_limits(spark):
    supported = [
        "1.5",
        "-0.001",
        "1" * 30,
        '"3e5, a1e7]"',
        '"v1.2.3"',
        r'"\u00e9 \ud83d\ude00"',
    ]
    unsupported = ["1e2", "[0, -1.5E-3 ]", "1" * 39, "0." + "1" * 38, r'"\ud83d"']
    for wrap in (str, with_payload):
        flagged_df = create_archive_lines_df(
            spark, map(wrap, supported + unsupported)
        ).filter(exceeds_variant_limits(F.col("line")))
        assert sorted(collect_tuples(flagged_df, "line")) == sorted(
            (wrap(text),) for text in unsupported
        )


def test_short_decimals_round_trip_without_escaping(spark):
    rng = Random(1)
    numbers = [
        Decimal(rng.randrange(10 ** rng.randint(1, 11))).scaleb(-rng.randint(1, 10))
        for _ in range(100_000)
    ]
    payload = f"[{','.join(format(number, 'f') for number in numbers)}]"
    assert (
        exactly(
            validate_and_flatten(
                create_archive_lines_df(spark, [with_payload(payload)])
            )
            .first()
            .payload
        )
        == numbers
    )


def test_malformed_numbers_are_rejected(spark):
    bodies = [
        {"body": f"[1.5, {text}]"}
        for text in ["01", "1.", "1e", "-", "{1: 2}", r'"\ud83x"']
    ]
    assert explode_json_array(create_df(spark, bodies, SNAPSHOT_FILE_SCHEMA)).isEmpty()
