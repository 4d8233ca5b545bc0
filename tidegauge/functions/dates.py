"""Date and timestamp helpers. All dates are in UTC, regardless of the session time zone."""

from __future__ import annotations

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    next_day,
    regexp_replace,
    substring,
    timestamp_seconds,
    unix_seconds,
    when,
)

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400

# Epoch seconds of 0001-01-02 and 9999-12-31. Timestamps out of range have no printable close date.
EPOCH_SECONDS_RANGE = (-62_135_510_400, 253_402_300_799)

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d(?::(?:[0-5]\d|60)(?:[.,]\d+)?)?"
_OFFSET_PATTERN = r"[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?"


def epoch_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / DAY_SECONDS).cast("int"))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return epoch_date(unix_seconds(instant))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(floor(unix_seconds(instant) / HOUR_SECONDS) * HOUR_SECONDS)


def close_date(instant: Column | str) -> Column:
    """Return a quote's close date. Feeds timestamp each daily close at the following midnight."""
    return date_sub(utc_date(instant), 1)


def week_end(day: Column | str) -> Column:
    """Return the Sunday that ends the Monday-to-Sunday week containing ``day``."""
    return next_day(date_sub(day, 1), "Sun")


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for invalid dates and other formats."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_iso_date(text: Column) -> Column:
    """Parse an ISO-8601 timestamp to a UTC date, or null if invalid. The offset defaults to UTC."""
    is_utc = text.rlike(rf"\A{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}Z?)?\z")
    has_offset = text.rlike(rf"\A{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_OFFSET_PATTERN}\z")
    # Spark only parses an offset after seconds. They are optional and never affect the date,
    # so always set them to :00.
    truncated_to_minute = regexp_replace(text, r"\A(.{16})[^+-]*", "$1:00")
    return when(is_utc, substring(text, 1, 10).try_cast("date")).when(
        has_offset, utc_date(truncated_to_minute.try_cast("timestamp"))
    )


def months_before(day: date, months: int) -> date:
    """Subtract ``months`` from ``day``, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    month = month_index + 1
    return date(year, month, min(day.day, calendar.monthrange(year, month)[1]))
