"""Explicit schema definitions. Input schemas are never inferred from the data."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
# Timestamps are timezone-naive and always UTC, so results don't depend on the session time zone.
TIMESTAMP = TimestampNTZType()


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# A raw event from the hosting site. The payload is omitted because it varies by event type.
RAW_EVENT_SCHEMA = struct_of(
    id=TEXT,
    type=TEXT,
    repo=struct_of(id=LONG, name=TEXT, url=TEXT),
    actor=struct_of(id=LONG, login=TEXT, url=TEXT),
    org=struct_of(login=TEXT),
    public=BOOLEAN,
    created_at=TIMESTAMP,
)

# A row of the event table, keyed by event_id.
EVENT_SCHEMA = struct_of(
    event_id=TEXT,
    event_type=TEXT,
    repo_name=TEXT,
    repo_owner=TEXT,
    actor_login=TEXT,
    org_login=TEXT,
    created_at=TIMESTAMP,
    is_public=BOOLEAN,
    payload=TEXT,
    raw_event=TEXT,
    processed_at=TIMESTAMP,
    hour_of_day=INT,
    day_of_week=TEXT,
    month=TEXT,
    year=INT,
)

# A flattened event staged for merging. STAGING_ORDER sorts staged rows oldest first.
STAGED_EVENT_SCHEMA = StructType(
    [*struct_of(staging_id=LONG, load_no=INT), *EVENT_SCHEMA]
)
STAGING_ORDER = ("load_no", "staging_id")

ARCHIVE_LINE_SCHEMA = struct_of(file_name=TEXT, line_no=LONG, line=TEXT)

API_PAGE_SCHEMA = struct_of(
    request_id=LONG,
    repo_name=TEXT,
    page_no=INT,
    fetched_at=TIMESTAMP,
    status_code=INT,
    rate_remaining=INT,
    body=TEXT,
)

SNAPSHOT_FILE_SCHEMA = struct_of(file_name=TEXT, saved_at=TIMESTAMP, body=TEXT)

WATCHED_REPO_SCHEMA = struct_of(list_position=LONG, repo_name=TEXT)

LISTED_PACKAGE_SCHEMA = struct_of(list_position=LONG, package_name=TEXT)
