"""Helpers for run dates, date and timestamp parsing, and calendar months."""

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time zone used for all run dates, and its standard UTC offset (no daylight saving).
RUN_TIMEZONE = "America/Denver"
FIXED_OFFSET = "-07:00"

MINUTE, HOUR, DAY = 60, 3600, 86400

# Spark's casts accept lenient formats such as "2023" or "2023-1-5". These patterns reject them.
_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})\z"


def current_run_date() -> dt.date:
    """Return the current run date. Call once per job and pass the result to every stage."""
    return dt.datetime.now(ZoneInfo(RUN_TIMEZONE)).date()


def to_run_date(timestamp: Column | str, timezone: str = RUN_TIMEZONE) -> Column:
    """Convert ``timestamp`` to the local date in ``timezone``.

    Uses epoch days, because casting to date would apply the session time zone.
    """
    local_seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, timezone))
    return F.date_from_unix_date(F.floor(local_seconds / DAY).cast("int"))


def run_date_start(run_date: Column) -> Column:
    """Return the timestamp at which a run date begins."""
    local_seconds = F.unix_date(run_date).cast("long") * DAY
    return F.to_utc_timestamp(F.timestamp_seconds(local_seconds), RUN_TIMEZONE)


def parse_date_strict(text: Column | str) -> Column:
    """Parse an exact ``yyyy-MM-dd`` string as a date, returning null if it is invalid."""
    return F.when(F.rlike(text, F.lit(_DATE_PATTERN + r"\z")), F.try_to_date(text))


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the leading date of a string, ignoring any time or offset that follows."""
    return parse_date_strict(F.substring(text, 1, 10))


def epoch_seconds(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with ``Z`` or an offset to epoch seconds; null if invalid."""
    return F.when(
        F.rlike(text, F.lit(_TIMESTAMP_PATTERN)),
        F.unix_seconds(F.try_to_timestamp(text)),
    )


def local_hour(text: Column | str) -> Column:
    """Extract the local hour from a ``yyyy-MM-ddTHH`` string, ignoring any offset."""
    return F.substring(text, 12, 2).try_cast("int")


def local_minute_of_day(text: Column | str) -> Column:
    """Extract the local minute of the day, or null if ``epoch_seconds`` cannot parse the string."""
    minute = 60 * local_hour(text) + F.substring(text, 15, 2).try_cast("int")
    return F.when(epoch_seconds(text).isNotNull(), minute)


def is_calendar_month() -> Column:
    """Check whether the ``month`` column is between 1 and 12."""
    return F.col("month").between(1, 12)


def month_index() -> Column:
    """Combine the ``year`` and ``month`` columns into a consecutive month index."""
    return F.col("year") * 12 + F.col("month") - 1


def year_month(index: Column) -> Column:
    """Convert a month index to ``year * 100 + month``."""
    return F.floor(index / 12) * 100 + F.pmod(index, 12) + 1
