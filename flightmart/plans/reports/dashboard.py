"""Pre-aggregated totals that serve any combination of dashboard filters from a single row."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.measures import delay_percentage, sum_aggregates
from flightmart.plans.monthly.cleaning import read_fact_rows
from flightmart.scratch import create_scratch_folder
from flightmart.sources.tables import overwrite

_MEASURES = ("arr_flights", "arr_del15", "arr_cancelled", "arr_diverted", "arr_delay")


def build_totals_cube(facts: DataFrame) -> DataFrame:
    """Build a cube of totals over year, month, carrier and state. Null means "all".

    An exact distinct count of airports requires aggregating by airport first. State adds no groups
    at that grain, so fact rows expand to eight grouping sets and only their totals to all sixteen.
    """
    filter_cols = ("year", "month", "carrier")
    subsets = [
        subset
        for size in range(len(filter_cols) + 1)
        for subset in combinations(filter_cols, size)
    ]
    location_cols = ("state", "airport")
    return (
        facts.groupingSets(
            [[*subset, *location_cols] for subset in subsets],
            *filter_cols,
            *location_cols,
        )
        .agg(*sum_aggregates(*_MEASURES))
        .groupingSets([[*filter_cols, "state"], filter_cols], *filter_cols, "state")
        .agg(F.count_distinct("airport").alias("airports"), *sum_aggregates(*_MEASURES))
        .withColumn("ontime_per", delay_percentage("ontime_per"))
    )


def dashboard_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard totals table and return it."""
    totals = build_totals_cube(read_fact_rows(spark, data_dir))
    return overwrite(
        totals, f"{output_dir or create_scratch_folder(spark)}/dashboard_totals"
    )
