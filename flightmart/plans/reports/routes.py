"""Traffic and on-time performance reports per route, built from raw flight-status feed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.flights import has_status, is_finished, landed_on_time
from flightmart.functions.measures import percent
from flightmart.functions.text import is_known
from flightmart.operators.ranking import top_n_per_group
from flightmart.plans.flights.cleaning import clean_records, read_records
from flightmart.plans.flights.latest import get_latest_flights
from flightmart.schemas import ROUTE

# Minimum fraction of all records for a route to count as busy.
BUSY_ROUTE_MIN_SHARE = 0.002

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of a route's flights.
QUANTILE_ACCURACY = 1000


def summarize_routes(records_df: DataFrame) -> DataFrame:
    """Compute record counts, cancellations and mean delays per route.

    Repeated polls are not deduplicated. Missing delays count as 0, which lowers the means.
    """
    grouped_by_route = clean_records(records_df).groupBy(*ROUTE)
    return grouped_by_route.agg(
        F.count("*").alias("records"),
        F.count_if(has_status("cancelled")).alias("cancellations"),
        F.avg("departure_delay").alias("mean_departure_delay"),
        F.avg("arrival_delay").alias("mean_arrival_delay"),
    )


def get_top_airlines(
    records_df: DataFrame, top_n: int = 3, min_flights: int = 10
) -> DataFrame:
    """Return the ``top_n`` airlines per route by on-time rate among finished flights."""
    airline_rates_df = (
        get_latest_flights(
            records_df, "flight_status", "arrival_icao", "airline_icao", "arrival_delay"
        )
        .filter(is_finished() & is_known("arrival_icao") & is_known("airline_icao"))
        .groupBy(*ROUTE, "airline_icao")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(landed_on_time()).alias("ontime_flights"),
        )
        .filter(F.col("flights") >= min_flights)
        .withColumn("ontime_per", percent(F.col("ontime_flights"), "flights"))
    )
    order_by = [F.desc("ontime_per"), F.desc("flights"), "airline_icao"]
    ranked_df = top_n_per_group(airline_rates_df, ROUTE, order_by, top_n)
    return ranked_df.select(
        *ROUTE, "place", "airline_icao", "flights", "ontime_flights", "ontime_per"
    )


def compute_delay_quantiles(records_df: DataFrame) -> DataFrame:
    """Compute approximate arrival delay quantiles for each route's landed flights.

    The quantiles use mergeable sketches, so no task has to hold all of a route's delays.
    """
    quantiles = F.percentile_approx(
        "arrival_delay", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        get_latest_flights(records_df, "flight_status", "arrival_icao", "arrival_delay")
        .filter(has_status("landed") & is_known("arrival_icao"))
        .groupBy(*ROUTE)
        .agg(
            F.count("*").alias("flights"),
            *[quantiles[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def find_busy_routes(
    records_df: DataFrame, min_share: float = BUSY_ROUTE_MIN_SHARE
) -> DataFrame:
    """Return routes with at least ``min_share`` of all records between known airports.

    The counts are exact. Partial aggregation keeps the shuffle small, so an approximate sketch
    would only add error.
    """
    route_counts_df = (
        clean_records(records_df)
        .filter(is_known("departure_icao") & is_known("arrival_icao"))
        .groupBy(*ROUTE)
        .agg(F.count("*").alias("estimated_records"))
    )
    total_records = route_counts_df.agg(F.sum("estimated_records")).scalar()
    is_busy = F.col("estimated_records") / F.col("total_records") >= min_share
    return route_counts_df.withColumn("total_records", total_records).filter(is_busy)


def route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts, cancellations and mean departure and arrival delays per route."""
    return summarize_routes(read_records(spark, data_dir))


def route_best_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three airlines per route by on-time rate."""
    return get_top_airlines(read_records(spark, data_dir))


def route_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approximate p50, p90 and p99 arrival delays per route."""
    return compute_delay_quantiles(read_records(spark, data_dir))


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report routes whose share of feed records is at least ``BUSY_ROUTE_MIN_SHARE``."""
    return find_busy_routes(read_records(spark, data_dir))
