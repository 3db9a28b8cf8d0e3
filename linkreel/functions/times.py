"""Helpers for timezone-naive UTC timestamps, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamps are written with millisecond precision. Fractional seconds are optional on read.
WRITE_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
READ_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSSSSSSSS]"

_TIMESTAMP_REGEX = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,9})?\z"


def utc_today() -> str:
    """Return today's UTC date in the date partition format, ``YYYY-MM-DD``."""
    return datetime.now(UTC).date().isoformat()


def normalize_service_time(text: Column) -> Column:
    """The service's ``2020-01-01T10:00:00Z`` as the stores' ``2020-01-01 10:00:00``."""
    return F.translate(F.rtrim(text, F.lit("Z")), "T", " ")


def parse_time(text: Column) -> Column:
    """Parse a timestamp string in the storage format, returning null for any other format."""
    return F.when(text.rlike(_TIMESTAMP_REGEX), text.try_cast("timestamp_ntz"))


def format_time(time: Column) -> Column:
    """Format a timestamp for storage, truncated to milliseconds.

    ``date_format`` would convert through the session time zone and shift timestamps that fall in a
    daylight-saving gap. A cast avoids this but drops trailing zeros, so the fraction is padded.
    """
    text = time.cast("string")
    return F.concat(
        F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 3), 3, "0")
    )


def format_date(time: Column) -> Column:
    """Return a timestamp's date in the date partition format, ``YYYY-MM-DD``."""
    return time.cast("date").cast("string")


def count_whole_periods(duration: Column, period: timedelta) -> Column:
    """Divide a duration by a period, truncating toward zero."""
    return F.call_function("div", duration, F.lit(period))


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in whole seconds, truncated toward zero."""
    return count_whole_periods(end - start, timedelta(seconds=1))


def _calendar_start() -> Column:
    return F.lit("0001-01-01").cast("timestamp_ntz")


def time_slot(time: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains the timestamp."""
    return count_whole_periods(time - _calendar_start(), width)


def floor_time(time: Column, width: timedelta) -> Column:
    """Round a timestamp down to the start of its bucket, such as the hour or millisecond."""
    return _calendar_start() + F.lit(width) * time_slot(time, width)
