"""Clean a monthly snapshot: drop incomplete rows, parse airport labels, add delay percentages."""

import math
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.measures import (
    PERCENTAGE_COUNTS,
    delay_percentage,
    round_two_decimals,
)
from flightmart.functions.text import parse_airport_label
from flightmart.schemas import MEASURES, MONTHLY_DELAYS
from flightmart.sources.tables import read_table

PREVIEW_ROWS = 20


def is_complete() -> Column:
    """Return a predicate that is true for rows with no null or NaN, and false or null otherwise."""
    not_null_checks = [
        F.col(name).isNotNull() for name in MONTHLY_DELAYS.names if name not in MEASURES
    ]
    # Null and NaN propagate through addition, so one check covers all measures.
    has_all_measures = sum(map(F.abs, MEASURES)) <= math.inf
    return reduce(and_, not_null_checks, has_all_measures)


def get_complete_rows(snapshot: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN and split the airport label into city, state and name."""
    return snapshot.filter(is_complete()).withColumns(
        parse_airport_label("airport_name")
    )


def fact_rows(snapshot: DataFrame) -> DataFrame:
    """Return the complete rows with a parsed airport name, which feed the fact table and reports."""
    return get_complete_rows(snapshot).filter(F.col("airport_name").isNotNull())


def with_percentages(df: DataFrame) -> DataFrame:
    """Add the eight percentages, rounded half up to two places; null where no flight arrived."""
    return df.withColumns(
        {name: round_two_decimals(delay_percentage(name)) for name in PERCENTAGE_COUNTS}
    )


def clean_snapshot(
    snapshot: DataFrame, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Clean the snapshot and optionally rename columns. Duplicates and anomalous values are kept."""
    return with_percentages(get_complete_rows(snapshot)).withColumnsRenamed(
        dict(renames or {})
    )


def preview(snapshot: DataFrame) -> DataFrame:
    """Return the first few cleaned rows, sorted deterministically, for manual inspection."""
    return (
        clean_snapshot(snapshot)
        .orderBy(*MONTHLY_DELAYS.names, "city", "state")
        .limit(PREVIEW_ROWS)
    )


def read_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly snapshot from ``data_dir`` and return its fact rows."""
    return fact_rows(read_table(spark, data_dir, "monthly_delays"))


def monthly_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete monthly rows with city, state, airport name and eight delay percentages."""
    return clean_snapshot(read_table(spark, data_dir, "monthly_delays"))


def monthly_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 cleaned monthly rows."""
    return preview(read_table(spark, data_dir, "monthly_delays"))
