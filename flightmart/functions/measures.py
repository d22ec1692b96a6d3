"""Column expressions for missing values, sums and delay percentages."""

import math
from collections.abc import Iterable
from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# Numerator of each percentage; the denominator is arr_flights. Cancelled and diverted flights
# are not subtracted from the on-time count, so the percentages may not sum to 100.
PERCENTAGE_COUNTS = {
    "ontime_per": "arr_flights - arr_del15",
    "aircarrierdelay_per": "carrier_ct",
    "weatherdelay_per": "weather_ct",
    "nasdelay_per": "nas_ct",
    "securitydelay_per": "security_ct",
    "airlate_per": "late_aircraft_ct",
    "cancelled_per": "arr_cancelled",
    "diverted_per": "arr_diverted",
}


def is_missing(field: StructField) -> Column:
    """Check whether the column is null or NaN."""
    is_null = F.col(field.name).isNull()
    return (
        is_null | F.isnan(field.name)
        if isinstance(field.dataType, DoubleType)
        else is_null
    )


def nan_as_null(schema: StructType) -> dict[str, Column]:
    """Return expressions that replace NaN with null in each double column of the schema."""
    double_cols = [
        field.name for field in schema if isinstance(field.dataType, DoubleType)
    ]
    return {name: F.when(~F.isnan(name), F.col(name)) for name in double_cols}


def is_finite_positive(value: Column) -> Column:
    """Check whether the value is positive and finite. One infinite value would corrupt a model."""
    return (value > 0) & (value < math.inf)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions)


def row_sum(col_names: Iterable[str]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, map(F.col, col_names))


def sum_aggregates(*col_names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in col_names]


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def round_two_decimals(value: Column) -> Column:
    """Round the value's decimal representation half up to two places: 1.005 becomes 1.01.

    Spark's ``round`` converts through a decimal string, which costs more than all other cleaning
    combined. It is only needed near a tie; elsewhere plain arithmetic gives the same double.
    """
    scaled = value * 100
    nearest = F.rint(scaled)
    use_fast_path = (F.abs(scaled - nearest) < 0.499) & (F.abs(value) < 1e9)
    # Adding 0.0 turns -0.0 into 0.0.
    rounded = F.when(use_fast_path, nearest / 100 + 0.0).otherwise(F.round(value, 2))
    # Repeating the expression makes codegen extract it into its own method. Inlining eight would
    # make the stage too large to JIT-compile, and the JVM would interpret it six times slower.
    return F.greatest(rounded, rounded)


def percent(part: Column, total: Column | str) -> Column:
    """Return ``part * 100 / total``, null if ``total`` is 0. Multiplying first keeps ties exact."""
    return F.try_divide(part * 100, total)


def delay_percentage(name: str) -> Column:
    """Compute the named delay percentage, unrounded, from row-level or aggregated counts."""
    return percent(F.expr(PERCENTAGE_COUNTS[name]), "arr_flights")
