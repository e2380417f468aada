"""Arithmetic on timezone-naive UTC timestamps.

Spark's ``timestamp_diff`` and ``date_trunc`` convert these values through the session time zone,
which gives wrong results around DST transitions. These expressions are independent of that setting.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from opslake.schema import TIME

_DATE = r"\d{4}-\d\d-\d\d"
_TIME_OF_DAY = r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"
_UTC_OFFSET = r"[+-](?:0\d|1[0-4]):[0-5]\d"


def to_naive_utc(value: datetime) -> datetime:
    """Convert ``value`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def timestamp_literal(value: date) -> Column:
    """Build a timestamp literal. A date is interpreted as midnight."""
    if isinstance(value, datetime):
        value = to_naive_utc(value)
    return F.lit(value.isoformat()).cast(TIME)


def whole_seconds(start: Column, end: Column) -> Column:
    """Return elapsed seconds, truncated toward zero."""
    return (end - start).cast("bigint")


def whole_hours(start: Column, end: Column) -> Column:
    """Return elapsed hours, truncated toward zero: 00:50 to 02:10 gives 1."""
    return (whole_seconds(start, end) / 3600).cast("bigint")


def fractional_hours(start: Column, end: Column) -> Column:
    """Return elapsed hours with microsecond precision."""
    return (end - start).cast("decimal(18, 6)").cast("double") / 3600


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return timestamp.cast("date").cast(TIME) + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def week_start(timestamp: Column) -> Column:
    """Return the Monday on or before ``timestamp``."""
    return F.trunc(timestamp.cast("date"), "week")


def parse_time(text: Column) -> Column:
    """Parse ISO 8601 text to a UTC timestamp, or null if invalid. The offset defaults to UTC."""
    is_well_formed = text.rlike(rf"^{_DATE}({_TIME_OF_DAY}(Z|{_UTC_OFFSET})?)?\z")
    source_tz = F.coalesce(
        F.regexp_substr(text, F.lit(rf"{_UTC_OFFSET}\z")), F.lit("UTC")
    )
    return F.when(
        is_well_formed, F.convert_timezone(source_tz, F.lit("UTC"), text.try_cast(TIME))
    )


def parse_date(text: Column) -> Column:
    """Parse ISO 8601 text to a date, or null if invalid."""
    is_well_formed = text.rlike(rf"^{_DATE}({_TIME_OF_DAY}Z?)?\z")
    return F.when(is_well_formed, text.try_cast(TIME).cast("date"))
