"""Key, status, delay and partition date expressions for cleaned flight records."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.functions.dates import parse_date_strict
from flightmart.functions.text import is_known

# Minimum delay for a flight to count as late, matching the monthly statistics.
DELAY_THRESHOLD_MINUTES = 15
# Minimum time a passenger needs to make a connection.
MIN_CONNECTION_MINUTES = 45

# Plausible year range for feed dates, and the default partition for all other dates.
_VALID_YEAR_RANGE = (2000, 2099)
_DEFAULT_PARTITION_DATE = dt.date(1970, 1, 1)


def has_flight_key() -> Column:
    """Check whether the record has a complete flight key: date, number and departure airport."""
    return (
        F.col("flight_date").isNotNull()
        & is_known("flight_icao")
        & is_known("departure_icao")
    )


def has_status(*statuses: str) -> Column:
    """Check whether the status is one of ``statuses``. Never null, so it is safe to negate."""
    return F.col("flight_status").isNotNull() & F.col("flight_status").isin(*statuses)


def is_finished() -> Column:
    """Check whether the flight has a terminal status."""
    return has_status("landed", "cancelled", "diverted")


def is_late(delay_col: str) -> Column:
    """Check whether the delay is at or above the threshold for a late flight."""
    return F.col(delay_col) >= DELAY_THRESHOLD_MINUTES


def landed_on_time() -> Column:
    """Check whether the flight reached its destination and was not late."""
    return has_status("landed") & ~is_late("arrival_delay")


def to_partition_date(date: Column) -> Column:
    """Return the partition date, using a default for null or out-of-range dates.

    This prevents bad dates from inflating the partition count.
    """
    return F.when(F.year(date).between(*_VALID_YEAR_RANGE), date).otherwise(
        F.lit(_DEFAULT_PARTITION_DATE)
    )


def flight_day() -> Column:
    """Return a flight's partition date, which is the same for all of its records."""
    return to_partition_date(parse_date_strict("flight_date"))
