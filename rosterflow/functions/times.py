"""Date and time parsing and conversion. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    convert_timezone,
    floor,
    hour,
    lit,
    minute,
    month,
    regexp_extract,
    substring,
    timestamp_add,
    trunc,
    when,
    year,
)

from rosterflow.functions.columns import ColumnOrName, as_column
from rosterflow.functions.text import empty_if_null

EPOCH = datetime(1970, 1, 1)

# A campaign's attribution window runs from one day before its send time to sixty days after.
WINDOW_BEFORE = timedelta(days=1)
WINDOW_AFTER = timedelta(days=60)

# Assumed campaign age when the send time is missing or cannot be parsed.
MISSING_SEND_TIME_AGE = timedelta(days=30)
INVALID_SEND_TIME_AGE = timedelta(days=60)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_SEND_TIME_PATTERN = (
    rf"\A{_DATE_PATTERN}([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"
)
_EVENT_TIME_PATTERN = rf"\A({_DATE_PATTERN}T\d\d:\d\d:\d\d(?:\.\d+)?)(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(timezone.utc).replace(tzinfo=None) if dt.tzinfo else dt


def timestamp_literal(dt: datetime) -> Column:
    """Build a `timestamp_ntz` literal. Passing the datetime to `F.lit` would interpret it in the system time zone."""
    return lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def epoch_seconds(dt: datetime) -> int:
    return (to_naive_utc(dt) - EPOCH) // timedelta(seconds=1)


def is_valid_epoch(seconds: ColumnOrName) -> Column:
    """Check whether epoch seconds fall within years 1 to 9999. This rejects milliseconds mistaken for seconds."""
    return as_column(seconds).between(
        epoch_seconds(datetime.min), epoch_seconds(datetime.max)
    )


def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC timestamp, or null outside years 1 to 9999 (the range of yyyy-MM-dd)."""
    return timestamp_add(
        "SECOND",
        when(is_valid_epoch(seconds), as_column(seconds)),
        timestamp_literal(EPOCH),
    )


def epoch_day(seconds: ColumnOrName, zone: str = "UTC") -> Column:
    """Convert epoch seconds to a date in the given time zone."""
    time = epoch_to_timestamp(seconds)
    return calendar_date(
        time if zone == "UTC" else convert_timezone(lit("UTC"), lit(zone), time)
    )


def calendar_date(time: ColumnOrName) -> Column:
    return as_column(time).cast("date")


def format_day(time: ColumnOrName) -> Column:
    return calendar_date(time).cast("string")


def format_month(time: ColumnOrName) -> Column:
    return substring(format_day(time), 1, len("yyyy-MM"))


def month_start(time: ColumnOrName) -> Column:
    return trunc(calendar_date(time), "month")


def month_number(time: ColumnOrName) -> Column:
    """Return the number of months since January 1970, for month arithmetic and ranges."""
    day = calendar_date(time)
    return (year(day) - EPOCH.year) * 12 + month(day) - 1


def month_from_number(month_index: ColumnOrName) -> Column:
    return add_months(lit(EPOCH.date()), month_index)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from `start` to `end`, rounded toward negative infinity."""
    return floor((as_column(end) - as_column(start)).cast("decimal(18,6)")).cast(
        "bigint"
    )


def time_bucket(time: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket containing `time`. `duration` must be in whole seconds."""
    return floor(
        seconds_between(timestamp_literal(EPOCH), time) / duration.total_seconds()
    )


def time_of_day_angle(time: ColumnOrName) -> Column:
    """Encode the time of day cyclically in radians, at minute precision, so that 23:59 is adjacent to 00:00."""
    return (hour(time) + minute(time) / 60) * (math.tau / 24)


def attribution_anchor(send_time: ColumnOrName, as_of: datetime) -> Column:
    """Return the timestamp that anchors a campaign's attribution window, at second precision.

    A UTC offset is dropped, not converted: 09:00-05:00 becomes 09:00.
    """
    text = empty_if_null(send_time)
    local_time = regexp_extract(text, r"\A.{10}([T ][\d:]+)?", 0)
    return coalesce(
        when(text.rlike(_SEND_TIME_PATTERN), local_time.try_cast("timestamp_ntz")),
        when(text == "", timestamp_literal(as_of - MISSING_SEND_TIME_AGE)),
        timestamp_literal(as_of - INVALID_SEND_TIME_AGE),
    )


def attribution_window(anchor: ColumnOrName) -> tuple[Column, Column]:
    """Return the inclusive start and exclusive end of a campaign's attribution window."""
    anchor = as_column(anchor)
    return anchor - lit(WINDOW_BEFORE), anchor + lit(WINDOW_AFTER)


def event_time(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp with seconds and either Z or an offset into UTC. Return null for any other format."""
    local_time = regexp_extract(text, _EVENT_TIME_PATTERN, 1).try_cast("timestamp_ntz")
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    minutes = substring(text, -5, 2).try_cast("int") * 60 + substring(
        text, -2, 2
    ).try_cast("int")
    offset = when(as_column(text).endswith("Z"), 0).otherwise(sign * minutes)
    return timestamp_add("MINUTE", -offset, local_time)
