"""The common record schema for raw events from every source.

``line`` is the record's JSON text. ``source``, ``origin`` and ``origin_position`` hold its
provenance. ``arrival`` is the ingestion-order sort key, which determines the records a quota keeps
and the event version retained by deduplication. ``position`` is set when a quota numbers them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.operators.parsing import explode_json_array
from forgepulse.operators.watchlist import filter_watched_repos
from forgepulse.schema import INT, LONG, TEXT, TIMESTAMP, struct_of
from forgepulse.sources.archive import file_hour

HTTP_OK = 200

# Sources in ingestion order.
SOURCES = ("snapshot", "api", "archive")

PROVENANCE_COLUMNS = ("source", "origin", "origin_position")
ARRIVAL_SCHEMA = struct_of(
    source=INT, priority=LONG, time=TIMESTAMP, serial=LONG, origin=TEXT, place=LONG
)
RECORD_SCHEMA = struct_of(
    position=LONG,
    source=TEXT,
    origin=TEXT,
    origin_position=LONG,
    arrival=ARRIVAL_SCHEMA,
    line=TEXT,
)


def _as_records(
    df: DataFrame,
    source: str,
    *,
    origin: str,
    place: str,
    time: Column | str,
    priority: Column | int = 0,
    serial: Column | int = 0,
) -> DataFrame:
    source_rank = F.lit(SOURCES.index(source))
    arrival = F.struct(source_rank, F.lit(priority), time, F.lit(serial), origin, place)
    columns = (
        F.lit(None),
        F.lit(source),
        F.col(origin),
        F.col(place),
        arrival,
        F.col("line"),
    )
    return df.select(
        [c.cast(f.dataType).alias(f.name) for c, f in zip(columns, RECORD_SCHEMA)]
    )


def archive_records(lines: DataFrame, file_order: Sequence[str] = ()) -> DataFrame:
    """Convert archive lines to records, with ``arrival`` in ``file_order`` or by date and hour."""
    file_name = F.col("file_name")
    return _as_records(
        lines,
        "archive",
        origin="file_name",
        place="line_no",
        time=file_hour(file_name),
        priority=(
            F.array_position(F.lit(list(file_order)), file_name) if file_order else 0
        ),
    )


def explode_api_pages(api_pages: DataFrame) -> DataFrame:
    """Explode responses into one row per array element, dropping failed and malformed responses."""
    return explode_json_array(api_pages.filter(F.col("status_code") == HTTP_OK))


def api_records(api_pages: DataFrame, watch_list: DataFrame | None = None) -> DataFrame:
    """Convert API responses to records, with ``arrival`` in fetch order.

    If a watch list is given, only responses for its repositories are parsed, and its order takes
    precedence over fetch order.
    """
    has_watch_list = watch_list is not None
    return _as_records(
        explode_api_pages(
            filter_watched_repos(api_pages, watch_list) if has_watch_list else api_pages
        ),
        "api",
        origin="request_id",
        place="position",
        time="fetched_at",
        priority=F.col("list_position") if has_watch_list else 0,
        serial=F.col("request_id"),
    )


def snapshot_records(elements: DataFrame) -> DataFrame:
    """Convert elements of JSON-array files to records, with ``arrival`` oldest file first."""
    return _as_records(
        elements, "snapshot", origin="file_name", place="position", time="saved_at"
    )
