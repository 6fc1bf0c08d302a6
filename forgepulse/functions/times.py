"""Date and time expressions for timezone-naive UTC timestamps.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert these values using the session time
zone, which shifts times that fall in a daylight-saving gap. The expressions here avoid that.
"""

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from forgepulse.schema import TIMESTAMP

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
HOUR = timedelta(hours=1)

# Patterns for an ISO-8601 local datetime and its optional UTC offset.
_LOCAL_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d\d(:?\d\d)?)"


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a timestamp literal, treating a date as midnight and a naive datetime as UTC."""
    if isinstance(value, datetime) and value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(value.isoformat()).cast(TIMESTAMP)


def parse_iso_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text to a UTC timestamp, or null if invalid. A missing offset means UTC."""
    with_offset = F.when(text.rlike(rf"{_LOCAL_TIME}{_ZONE}\z"), text).when(
        text.rlike(rf"{_LOCAL_TIME}\z"), F.concat(text, F.lit("Z"))
    )
    epoch_micros = F.unix_micros(with_offset.try_cast("timestamp_ltz"))
    return F.timestamp_add(
        "MICROSECOND", epoch_micros, timestamp_literal(date(1970, 1, 1))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal."""
    return (end - start).cast("decimal(18,6)")


def whole_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods, not calendar days. Return 0 if either timestamp is null."""
    return F.coalesce(F.extract(F.lit("DAY"), end - start), F.lit(0)).cast("long")


def floor_time(timestamp: Column, interval: timedelta) -> Column:
    """Round a timestamp down to the start of its ``interval`` bucket, aligned to midnight."""
    bucket_seconds = int(interval.total_seconds())
    second_of_day = (
        F.hour(timestamp) * 3600 + F.minute(timestamp) * 60 + F.second(timestamp)
    )
    midnight = timestamp.cast("date").cast(TIMESTAMP)
    return F.timestamp_add(
        "SECOND", second_of_day - second_of_day % bucket_seconds, midnight
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week as a date."""
    return F.trunc(timestamp.cast("date"), "week")


def month_label(timestamp: Column) -> Column:
    """Format a timestamp as ``YYYY-MM``."""
    return F.substring(timestamp.cast("date").cast("string"), 1, 7)


def day_name(timestamp: Column) -> Column:
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(timestamp.cast("date")))


def day_number(name: Column) -> Column:
    """Return the ISO weekday number, from 1 for ``Monday`` to 7 for ``Sunday``."""
    return F.array_position(F.lit(list(DAY_NAMES)), name).cast("int")
