"""Time-series reports on the monthly history: trends, rolling rates, outliers and reporting gaps.

Fact rows are aggregated before windowing, so each partition has one row per month, year or carrier.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions.dates import is_calendar_month, month_index, year_month
from flightmart.functions.measures import percent, delay_percentage, sum_aggregates
from flightmart.plans.monthly.cleaning import read_fact_rows
from flightmart.plans.reports.scorecards import (
    MIN_FLIGHTS,
    ontime_rank,
    compute_ontime_rates,
)
from flightmart.schemas import CAUSE_MINUTES, CAUSES

# A month is disrupted if its late-arrival rate exceeds this multiple of the seasonal median.
DISRUPTION_FACTOR = 2
# Minimum years of data required for a seasonal baseline.
MIN_SEASONS = 3


def compute_year_over_year(fact_df: DataFrame) -> DataFrame:
    """Compute the on-time rate, year-over-year change and rank per carrier code and year."""
    prev_year_window = (
        Window.partitionBy("carrier").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        compute_ontime_rates(fact_df, "carrier", "year")
        .withColumn(
            "change_points",
            F.col("ontime_per") - F.max("ontime_per").over(prev_year_window),
        )
        .withColumn("ontime_rank", ontime_rank("year"))
    )


def compute_trailing_year(fact_df: DataFrame) -> DataFrame:
    """Compute each airport's on-time rate and delay per flight over a rolling 12-month window."""
    keys = ("airport", "year", "month")
    measures = ("arr_flights", "arr_del15", "arr_delay")
    rolling_window = (
        Window.partitionBy("airport").orderBy(month_index()).rangeBetween(-11, 0)
    )
    monthly_df = (
        fact_df.filter(is_calendar_month())
        .groupBy(*keys)
        .agg(*sum_aggregates(*measures))
    )
    rolling_df = monthly_df.select(
        *keys,
        F.count("*").over(rolling_window).alias("months_reported"),
        *[F.sum(name).over(rolling_window).alias(name) for name in measures],
    )
    return rolling_df.select(
        *keys,
        "months_reported",
        "arr_flights",
        delay_percentage("ontime_per").alias("ontime_per"),
        F.try_divide("arr_delay", "arr_flights").alias("minutes_per_flight"),
    )


def find_seasonal_outliers(fact_df: DataFrame) -> DataFrame:
    """Find months with a late-arrival rate far above the airport's calendar-month median."""
    keys = ("airport", "year", "month")
    seasonal_window = Window.partitionBy("airport", "month")
    max_minutes = F.greatest(*CAUSE_MINUTES)
    main_cause = F.coalesce(
        *[
            F.when(F.col(name) == max_minutes, cause)
            for cause, name in zip(CAUSES, CAUSE_MINUTES)
        ]
    )
    return (
        fact_df.filter(is_calendar_month())
        .groupBy(*keys)
        .agg(*sum_aggregates("arr_flights", "arr_del15", *CAUSE_MINUTES))
        .filter(F.col("arr_flights") >= MIN_FLIGHTS)
        .withColumn("late_per", percent(F.col("arr_del15"), "arr_flights"))
        .withColumn("main_cause", main_cause)
        .withColumn("usual_late_per", F.median("late_per").over(seasonal_window))
        .withColumn("seasons", F.count("*").over(seasonal_window))
        .filter(F.col("seasons") >= MIN_SEASONS)
        .filter(F.col("late_per") > DISRUPTION_FACTOR * F.col("usual_late_per"))
        .select(*keys, "arr_flights", "late_per", "usual_late_per", "main_cause")
    )


def find_reporting_gaps(fact_df: DataFrame) -> DataFrame:
    """Find ranges of missing months between consecutive reports for each carrier and airport."""
    window = Window.partitionBy("carrier", "airport").orderBy("reported")
    report_month = F.col("reported")
    prev_report_month = F.col("before")
    return (
        fact_df.filter(is_calendar_month())
        .select("carrier", "airport", month_index().alias("reported"))
        .distinct()
        .withColumn("before", F.lag("reported").over(window))
        .filter(report_month - prev_report_month > 1)
        .select(
            "carrier",
            "airport",
            year_month(prev_report_month + 1).alias("first_missing"),
            year_month(report_month - 1).alias("last_missing"),
            (report_month - prev_report_month - 1).alias("missing_months"),
        )
    )


def carrier_yearly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each carrier's yearly on-time rate, year-over-year change and rank."""
    return compute_year_over_year(read_fact_rows(spark, data_dir))


def airport_rolling_ontime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airport's rolling 12-month on-time rate, which smooths out seasonality."""
    return compute_trailing_year(read_fact_rows(spark, data_dir))


def disrupted_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airport's months with unusually high late-arrival rates and their main cause."""
    return find_seasonal_outliers(read_fact_rows(spark, data_dir))


def monthly_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing months per carrier and airport, since these gaps distort trends."""
    return find_reporting_gaps(read_fact_rows(spark, data_dir))
