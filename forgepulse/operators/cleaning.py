"""Validate raw JSON lines and flatten them to the event table schema.

Every operator reads a ``line`` column, preserves the other input columns and needs no shuffle.
"""

from datetime import datetime
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.functions.events import extract_owner
from forgepulse.functions.json_text import (
    mask_unsafe_values,
    unmask_json,
    unmask_scalar,
)
from forgepulse.functions.json_values import JsonValue
from forgepulse.functions.times import (
    day_name,
    month_label,
    parse_iso_timestamp,
    timestamp_literal,
    utc_now,
)
from forgepulse.operators.parsing import (
    PARSED_COLUMN,
    is_json,
    get_parsed_json,
    with_parsed_json,
)
from forgepulse.schema import EVENT_SCHEMA, RAW_EVENT_SCHEMA

# Keys that an event must have; their values may be null.
REQUIRED_KEYS = ("id", "type", "repo", "actor", "created_at")

KEPT = "kept"
REJECT_REASONS = (
    "malformed_json",
    "missing_field",
    "invalid_repo",
    "null_id",
    "bad_timestamp",
    "invalid_nested",
)


@cache
def validation_problem() -> Column:
    """Return the first validation error for a parsed line, or null if it is a valid event."""
    event = get_parsed_json()
    error = F.when(~is_json(), "malformed_json").when(~event.is_object(), "not_object")
    for key in REQUIRED_KEYS:
        error = error.when(event[key].is_missing(), f"missing_{key}")
    return error.when(event["repo"]["name"].is_missing(), "invalid_repo")


def validate(lines: DataFrame) -> DataFrame:
    """Add ``is_json``, ``is_valid`` and the first ``problem``. Checks keys only, not values."""
    validated = with_parsed_json(lines).withColumn("problem", validation_problem())
    return validated.select(
        *lines.columns,
        is_json().alias("is_json"),
        F.col("problem").isNull().alias("is_valid"),
        "problem",
    )


def with_typed_event(lines: DataFrame) -> DataFrame:
    """Filter to JSON objects and add an ``event`` struct that follows ``RAW_EVENT_SCHEMA``."""
    objects = with_parsed_json(lines).filter(get_parsed_json().is_object())
    return objects.withColumn("event", get_parsed_json().typed(RAW_EVENT_SCHEMA)).drop(
        PARSED_COLUMN
    )


def _extract_login(account: JsonValue) -> Column:
    login = account["login"]
    return F.coalesce(login.text(), F.when(login.is_missing(), ""))


def _payload(payload: JsonValue, masked_text: Column) -> Column:
    is_nested = payload.is_object() | payload.members().isNotNull()
    text = F.when(is_nested, unmask_json(masked_text)).otherwise(
        unmask_scalar(masked_text)
    )
    return F.coalesce(text, payload.canonical(), F.lit("{}"))


def _classify_outcome(event: JsonValue) -> Column:
    """Return ``kept`` or a rejection reason. Most lines are valid, so that is checked first."""
    is_valid = (
        F.col("event_id").isNotNull()
        & F.col("repo_name").isNotNull()
        & F.col("created_at").isNotNull()
        & (F.col("event_type").isNotNull() | ~event["type"].is_missing())
        & event["actor"].is_object()
        & (event["org"].is_object() | event["org"].is_missing())
    )
    has_missing_key = reduce(or_, (event[key].is_missing() for key in REQUIRED_KEYS))
    return (
        F.when(is_valid, KEPT)
        .when(~is_json(), "malformed_json")
        .when(has_missing_key, "missing_field")
        .when(event["repo"]["name"].is_missing(), "invalid_repo")
        .when(F.col("event_id").isNull(), "null_id")
        .when(F.col("created_at").isNull(), "bad_timestamp")
        .otherwise("invalid_nested")
    )


@cache
def _build_flattening_steps() -> tuple[dict[str, Column], ...]:
    """Build the ordered projections for ``validate_and_flatten``. Cached for reuse across loads."""
    event = get_parsed_json()
    created_at = F.col("created_at")
    base_columns = {
        "event_id": event["id"].text(),
        "event_type": event["type"].text(),
        "repo_name": event["repo"]["name"].text(),
        "actor_login": _extract_login(event["actor"]),
        "org_login": _extract_login(event["org"]),
        "created_at": parse_iso_timestamp(event["created_at"].text()),
        "is_public": event["public"].boolean() | event["public"].is_missing(),
        "payload": _payload(event["payload"], F.col("_payload")),
        "raw_event": F.col("line"),
    }
    derived_columns = {
        "repo_owner": extract_owner(F.col("repo_name")),
        "hour_of_day": F.hour(created_at),
        "day_of_week": day_name(created_at),
        "month": month_label(created_at),
        "year": F.year(created_at),
        "outcome": _classify_outcome(event),
    }
    # Copying the payload's tokens is far cheaper than serializing its variant, and keeps key order.
    masked_payload = F.get_json_object(mask_unsafe_values(F.col("line")), "$.payload")
    return {"_payload": masked_payload}, base_columns, derived_columns


def validate_and_flatten(
    lines: DataFrame, processed_at: datetime | None = None
) -> DataFrame:
    """Validate and flatten every line in a single pass.

    ``outcome`` is ``kept`` or the first rejection reason. ``line`` is replaced by the event table
    columns, of which only ``raw_event`` is meaningful for a rejected line.
    Missing optional keys get defaults, while null values stay null.
    """
    other_columns = [name for name in lines.columns if name != "line"]
    df = with_parsed_json(
        lines.withColumn("processed_at", timestamp_literal(processed_at or utc_now()))
    )
    for columns in _build_flattening_steps():
        df = df.withColumns(columns)
    return df.select(*other_columns, "outcome", *EVENT_SCHEMA.names)


def get_valid_events(validated: DataFrame) -> DataFrame:
    """Return the valid events from ``validate_and_flatten`` output, including duplicates."""
    return validated.filter(F.col("outcome") == KEPT).drop("outcome")


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the rejected lines unchanged, each with its rejection ``reason``."""
    rejected = validated.filter(F.col("outcome") != KEPT)
    return rejected.withColumnsRenamed({"outcome": "reason", "raw_event": "line"}).drop(
        *EVENT_SCHEMA.names
    )


def normalize(lines: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Flatten valid lines to the event table schema and drop invalid ones."""
    return get_valid_events(validate_and_flatten(lines, processed_at))
