"""On-time rates and delay causes by carrier, location and month, over the full monthly history.

Every report takes monthly fact rows, either from a snapshot or from a published fact table with
its dimension keys resolved. Rates are always ratios of summed counts, never averages of row-level
percentages, and are null for groups with no arrivals.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions.dates import is_calendar_month
from flightmart.functions.measures import (
    PERCENTAGE_COUNTS,
    percent,
    delay_percentage,
    sum_aggregates,
    row_sum,
)
from flightmart.operators.ranking import top_n_per_group
from flightmart.plans.monthly.cleaning import read_fact_rows
from flightmart.schemas import CAUSE_FLIGHTS, CAUSE_MINUTES, CAUSES

# Count columns used to compute the eight percentage metrics.
COUNT_COLUMNS = (
    "arr_flights",
    "arr_del15",
    *CAUSE_FLIGHTS,
    "arr_cancelled",
    "arr_diverted",
)
# Minimum sample size. Rates based on fewer flights are too noisy for recommendations or warnings.
MIN_FLIGHTS = 100


def build_scorecard(fact_df: DataFrame, *keys: str) -> DataFrame:
    """Compute flight counts and the eight percentages per group. Input may be pre-aggregated."""
    return (
        fact_df.groupBy(*keys)
        .agg(*sum_aggregates(*COUNT_COLUMNS))
        .select(*keys, *_score_columns())
    )


def compute_ontime_rates(fact_df: DataFrame, *keys: str) -> DataFrame:
    """Compute ``arr_flights`` and ``ontime_per`` per group."""
    totals_df = fact_df.groupBy(*keys).agg(*sum_aggregates("arr_flights", "arr_del15"))
    return totals_df.select(
        *keys, "arr_flights", delay_percentage("ontime_per").alias("ontime_per")
    )


def ontime_rank(*partition_keys: str) -> Column:
    """Rank aggregated rows by descending ``ontime_per``. Ties share a rank; nulls are unranked."""
    window = Window.partitionBy(*partition_keys).orderBy(
        F.desc_nulls_last("ontime_per")
    )
    return F.when(F.col("ontime_per").isNotNull(), F.rank().over(window))


def score_locations(fact_df: DataFrame) -> DataFrame:
    """Roll up the scorecard by location. Location columns below a row's ``level`` are null."""
    location_keys = ("state", "city", "airport")
    level = (
        F.when(F.grouping("state") == 1, "total")
        .when(F.grouping("city") == 1, "state")
        .when(F.grouping("airport") == 1, "city")
        .otherwise("airport")
    )
    # Pre-aggregate so the rollup expands one row per airport instead of every fact row.
    airport_totals_df = fact_df.groupBy(*location_keys).agg(
        *sum_aggregates(*COUNT_COLUMNS)
    )
    rollup_df = airport_totals_df.rollup(*location_keys).agg(
        level.alias("level"), *sum_aggregates(*COUNT_COLUMNS)
    )
    return rollup_df.select("level", *location_keys, *_score_columns())


def rank_months(fact_df: DataFrame) -> DataFrame:
    """Build the scorecard per calendar month (at most twelve rows), ranked by on-time rate."""
    scorecard_df = build_scorecard(fact_df.filter(is_calendar_month()), "month")
    return scorecard_df.withColumn("ontime_rank", ontime_rank())


def summarize_delay_causes(fact_df: DataFrame) -> DataFrame:
    """Sum late flights and minutes by year and cause, with each cause's share of yearly minutes."""
    cause_structs = [
        F.struct(
            F.lit(cause).alias("cause"),
            F.col(flights_col).alias("flights"),
            F.col(minutes_col).alias("minutes"),
            percent(F.col(minutes_col), row_sum(CAUSE_MINUTES)).alias("minutes_per"),
        )
        for cause, flights_col, minutes_col in zip(CAUSES, CAUSE_FLIGHTS, CAUSE_MINUTES)
    ]
    yearly_df = fact_df.groupBy("year").agg(
        *sum_aggregates(*CAUSE_FLIGHTS, *CAUSE_MINUTES)
    )
    return yearly_df.select("year", F.inline(F.array(*cause_structs)))


def get_top_carriers(
    fact_df: DataFrame, top_n: int = 3, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Return top carriers by on-time rate per airport and month. Break ties by code, then name."""
    group_keys = ["airport", "month"]
    carrier_keys = ["carrier", "carrier_name"]
    rates_df = compute_ontime_rates(
        fact_df.filter(is_calendar_month()), *group_keys, *carrier_keys
    )
    eligible_df = rates_df.filter(F.col("arr_flights") >= min_flights)
    ranked_df = top_n_per_group(
        eligible_df, group_keys, [F.desc("ontime_per"), *carrier_keys], top_n
    )
    return ranked_df.select(
        *group_keys, "place", *carrier_keys, "arr_flights", "ontime_per"
    )


def get_best_and_worst_months(
    fact_df: DataFrame, min_flights: int = MIN_FLIGHTS
) -> DataFrame:
    """Return each city's best and worst month by on-time rate, using the earlier month on ties."""
    ontime_rate = F.col("ontime_per")
    return (
        compute_ontime_rates(
            fact_df.filter(is_calendar_month()), "state", "city", "month"
        )
        .filter(F.col("arr_flights") >= min_flights)
        .groupBy("state", "city")
        .agg(
            F.count("*").alias("months"),
            F.min_by("month", F.struct(-ontime_rate, "month")).alias("best_month"),
            F.max(ontime_rate).alias("best_ontime_per"),
            F.min_by("month", F.struct(ontime_rate, "month")).alias("worst_month"),
            F.min(ontime_rate).alias("worst_ontime_per"),
        )
    )


def _score_columns() -> list[Column]:
    return [
        F.col("arr_flights"),
        *[delay_percentage(name).alias(name) for name in PERCENTAGE_COUNTS],
    ]


def carrier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flight counts and the eight percentage metrics per carrier code and name."""
    return build_scorecard(read_fact_rows(spark, data_dir), "carrier", "carrier_name")


def location_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on-time rates and delay causes by airport, city and state, with a grand total."""
    return score_locations(read_fact_rows(spark, data_dir))


def travel_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calendar months ranked by on-time rate, with their delay causes."""
    return rank_months(read_fact_rows(spark, data_dir))


def delay_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late flights and delay minutes by year and cause."""
    return summarize_delay_causes(read_fact_rows(spark, data_dir))


def best_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three carriers by on-time rate per destination airport and calendar month."""
    return get_top_carriers(read_fact_rows(spark, data_dir))


def destination_best_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each destination city's best and worst calendar month by on-time rate."""
    return get_best_and_worst_months(read_fact_rows(spark, data_dir))
