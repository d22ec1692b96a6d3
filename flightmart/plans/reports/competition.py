"""Peer comparisons and market shares for carriers serving the same airports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.measures import sum_aggregates
from flightmart.plans.monthly.cleaning import read_fact_rows


def compare_with_peers(facts: DataFrame) -> DataFrame:
    """Compare each carrier's yearly late flights with the number expected at its peers' rates.

    Peers are the other carriers at the same airport in the same month, which controls for airport
    and seasonal effects. A ``late_index`` below 1 means the carrier outperforms its peers.
    """
    market_keys = ["airport", "year", "month"]
    measures = ("arr_flights", "arr_del15")
    carrier_totals = facts.groupBy(*market_keys, "carrier").agg(
        *sum_aggregates(*measures)
    )
    market_totals = carrier_totals.groupBy(market_keys).agg(
        *[F.sum(name).alias(f"all_{name}") for name in measures]
    )
    peer_flights, peer_late = (F.col(f"all_{name}") - F.col(name) for name in measures)
    return (
        carrier_totals.join(market_totals, market_keys)
        .filter((F.col("arr_flights") > 0) & (peer_flights > 0))
        .groupBy("carrier", "year")
        .agg(
            F.sum("arr_flights").alias("arr_flights"),
            F.sum("arr_del15").alias("late_flights"),
            F.sum(F.col("arr_flights") * peer_late / peer_flights).alias(
                "expected_late"
            ),
        )
        .withColumn("late_index", F.try_divide("late_flights", "expected_late"))
    )


def compute_market_shares(facts: DataFrame) -> DataFrame:
    """Compute the carrier count, top carrier and Herfindahl-Hirschman index per airport and year."""
    flights = F.col("flights")
    total_flights = F.sum(flights)
    return (
        facts.groupBy("airport", "year", "carrier")
        .agg(F.sum("arr_flights").alias("flights"))
        .filter(flights > 0)
        .groupBy("airport", "year")
        .agg(
            F.count("*").alias("carriers"),
            total_flights.alias("arr_flights"),
            F.min_by("carrier", F.struct(-flights, "carrier")).alias("top_carrier"),
            (F.max(flights) / total_flights).alias("top_share"),
            (F.sum(flights * flights) / total_flights / total_flights).alias(
                "concentration"
            ),
        )
    )


def carrier_versus_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier with its peers at the same airports in the same months."""
    return compare_with_peers(read_fact_rows(spark, data_dir))


def airport_carrier_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's yearly market concentration and top carrier."""
    return compute_market_shares(read_fact_rows(spark, data_dir))
