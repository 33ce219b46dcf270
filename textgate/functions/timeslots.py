"""Bucket timestamps into UTC days, hours and shorter slots, independent of the session time zone."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def microseconds(duration: timedelta) -> int:
    """Convert ``duration`` to whole microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for windows and watermarks."""
    return f"{microseconds(duration)} microseconds"


def slot_number(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index, counted from the epoch, of the slot containing ``timestamp``. ``width`` must be whole seconds."""
    return F.floor(F.unix_seconds(timestamp) / int(width.total_seconds()))


def slot_start(slot_index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the given slot."""
    return F.timestamp_seconds(slot_index * int(width.total_seconds()))


def day_start(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), UTC)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of ``timestamp``."""
    return F.date_from_unix_date(slot_number(timestamp, DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the UTC hour."""
    return slot_start(slot_number(timestamp, HOUR), HOUR)
