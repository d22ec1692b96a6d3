"""Clean feed records. All transformations are row-level, so they work in batch and streaming."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.dates import parse_date_prefix
from flightmart.functions.text import UNKNOWN, strip_non_ascii
from flightmart.sources.tables import read_table

AIRPORT_NAME_COLUMNS = ("departure_airport", "arrival_airport")
DELAY_COLUMNS = ("departure_delay", "arrival_delay")
SCHEDULE_COLUMNS = ("departure_scheduled", "arrival_scheduled")

# Values that indicate missing data in each column. Matching is exact and case-sensitive.
PLACEHOLDERS = {
    "airline_name": ("", "empty"),
    "flight_icao": ("",),
    "departure_icao": ("",),
    "arrival_icao": ("",),
}


def has_unknown_status() -> Column:
    """Check whether the status is exactly ``unknown``. A null status evaluates to false."""
    return F.col("flight_status").eqNullSafe("unknown")


def is_valid_record() -> Column:
    """Check that the status is not ``unknown`` and neither airport name is null."""
    has_airports = (
        F.col("departure_airport").isNotNull() & F.col("arrival_airport").isNotNull()
    )
    return ~has_unknown_status() & has_airports


def is_placeholder(name: str) -> Column:
    """Check whether the column equals one of its missing-value placeholders."""
    return F.col(name).isin(*PLACEHOLDERS[name])


def normalize_records(records: DataFrame) -> DataFrame:
    """Normalize record values, passing other columns through unchanged.

    Fills missing delays with 0, converts scheduled times to local dates, replaces placeholders
    with ``Unknown`` and strips non-ASCII characters from airport names.
    """
    normalized = {name: parse_date_prefix(name) for name in SCHEDULE_COLUMNS}
    normalized |= {name: strip_non_ascii(name) for name in AIRPORT_NAME_COLUMNS}
    for name in PLACEHOLDERS:
        normalized[name] = F.when(is_placeholder(name), UNKNOWN).otherwise(F.col(name))
    return records.fillna(0.0, subset=list(DELAY_COLUMNS)).withColumns(normalized)


def clean_records(
    records: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Return valid, normalized records, optionally renaming columns. Duplicates are kept."""
    return normalize_records(records.filter(is_valid_record())).withColumnsRenamed(
        dict(renames or {})
    )


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw landed records from a data directory."""
    return read_table(spark, data_dir, "flight_records")


def flights_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid feed records with delays filled, dates parsed and names normalized."""
    return clean_records(read_records(spark, data_dir))
