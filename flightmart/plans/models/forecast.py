"""Forecast the monthly on-time rate of each carrier at each airport.

The late rate is modelled as the overall rate times one factor per grouping. Each factor is the
ratio of a group's observed late flights to those predicted by the preceding factors. Fitting takes
one aggregation per grouping, and the model remains a DataFrame regardless of key cardinality.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.dates import is_calendar_month
from flightmart.functions.measures import (
    clamp,
    is_finite_positive,
    delay_percentage,
    sum_aggregates,
)
from flightmart.operators.joins import lookup
from flightmart.plans.monthly.cleaning import read_fact_rows
from flightmart.schemas import REPORT_KEY
from flightmart.scratch import IterationCheckpointer, materialize

FORECAST_YEAR = 2023

GROUPINGS = (
    ["month"],
    ["carrier"],
    ["airport"],
    ["carrier", "airport"],
    ["airport", "month"],
)
# Exponential decay: the weight of each year relative to the following year.
YEARLY_DECAY = 0.9
# Smoothing prior: a factor stays near 1 until its group has about this many late flights.
PRIOR_LATE_FLIGHTS = 200
# Fallback late rate when there is no data for any earlier year.
DEFAULT_LATE_RATE = 0.2

_SERIES_KEY = ["carrier", "airport", "month"]


def forecast_ontime(facts: DataFrame, year: int) -> DataFrame:
    """Return the reports for ``year`` with a ``forecast_per`` fitted on earlier years only."""
    reports = materialize(
        facts.filter(is_calendar_month() & (F.col("year") <= year))
        .groupBy(*REPORT_KEY)
        .agg(*sum_aggregates("arr_flights", "arr_del15"))
        .filter(F.col("arr_flights") > 0)
    )
    rates = _estimate_late_rates(_weighted_history(reports, year))
    return lookup(reports.filter(F.col("year") == year), rates, _SERIES_KEY).select(
        *_SERIES_KEY,
        "arr_flights",
        delay_percentage("ontime_per").alias("ontime_per"),
        clamp((1 - F.col("late_rate")) * 100, 0.0, 100.0).alias("forecast_per"),
    )


def _weighted_history(reports: DataFrame, year: int) -> DataFrame:
    """Sum decay-weighted flights and late flights per series before ``year``; 0 for new series."""
    age = year - 1 - F.col("year")
    flights = F.col("arr_flights")
    weight = F.when(
        (age >= 0) & is_finite_positive(flights), F.pow(F.lit(YEARLY_DECAY), age)
    )
    late_flights = clamp(F.col("arr_del15"), 0.0, flights)
    return reports.groupBy(_SERIES_KEY).agg(
        F.zeroifnull(F.sum(weight * flights)).alias("flights"),
        F.zeroifnull(F.sum(weight * late_flights)).alias("late"),
    )


def _estimate_late_rates(history: DataFrame) -> DataFrame:
    overall_rate = history.agg(F.try_divide(F.sum("late"), F.sum("flights"))).scalar()
    series = history.withColumn(
        "late_rate", F.coalesce(overall_rate, F.lit(DEFAULT_LATE_RATE))
    )
    expected_late = F.sum(F.col("late_rate") * F.col("flights"))
    factor = (F.sum("late") + PRIOR_LATE_FLIGHTS) / (expected_late + PRIOR_LATE_FLIGHTS)
    checkpointer = IterationCheckpointer(history.sparkSession)
    for keys in GROUPINGS:
        series = checkpointer.advance(lambda: series)
        series = (
            lookup(series, series.groupBy(keys).agg(factor.alias("factor")), keys)
            .withColumn("late_rate", F.col("late_rate") * F.col("factor"))
            .drop("factor")
        )
    return series


def ontime_forecast(
    spark: SparkSession, data_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Return the forecast and actual on-time rates per carrier, airport and month of ``year``."""
    return forecast_ontime(read_fact_rows(spark, data_dir), year)
