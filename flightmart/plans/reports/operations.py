"""Performance reports by airline, airport and flight number, using each flight's latest record."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions.dates import epoch_seconds, local_hour
from flightmart.functions.flights import (
    has_status,
    is_finished,
    is_late,
    landed_on_time,
)
from flightmart.functions.measures import percent, sum_aggregates
from flightmart.functions.text import is_known
from flightmart.plans.flights.cleaning import read_records
from flightmart.plans.flights.latest import get_latest_flights

STATUSES = ("scheduled", "active", "landed", "cancelled", "diverted")

_DIRECTIONS = ("departure", "arrival")


def status_by_airline(records_df: DataFrame) -> DataFrame:
    """Count each airline's daily flights by status, with delay metrics for landed flights."""
    flights_df = get_latest_flights(
        records_df, "airline_icao", "flight_status", "arrival_delay"
    )
    is_landed = has_status("landed")
    return flights_df.groupBy("airline_icao", "flight_date").agg(
        F.count("*").alias("flights"),
        *[F.count_if(has_status(status)).alias(status) for status in STATUSES],
        F.count_if(~has_status(*STATUSES)).alias("other_status"),
        F.count_if(is_landed & is_late("arrival_delay")).alias("late_arrivals"),
        F.avg(F.when(is_landed, F.col("arrival_delay"))).alias("mean_arrival_delay"),
    )


def traffic_by_airport(records_df: DataFrame) -> DataFrame:
    """Count total, cancelled and late departures and arrivals per airport and local date."""
    fields = ("icao", "scheduled", "delay")
    columns = [f"{direction}_{field}" for direction in _DIRECTIONS for field in fields]
    direction_structs = [
        F.struct(
            F.lit(direction).alias("end"),
            *[F.col(f"{direction}_{field}").alias(field) for field in fields],
        )
        for direction in _DIRECTIONS
    ]
    is_cancelled = has_status("cancelled")
    conditions = {
        "": F.lit(True),
        "cancelled_": is_cancelled,
        "late_": ~is_cancelled & is_late("delay"),
    }
    count_exprs = [
        F.count_if(condition & (F.col("end") == direction)).alias(
            f"{prefix}{direction}s"
        )
        for prefix, condition in conditions.items()
        for direction in _DIRECTIONS
    ]
    return (
        get_latest_flights(records_df, "flight_status", *columns)
        .select("flight_status", F.inline(F.array(*direction_structs)))
        .filter(is_known("icao") & F.col("scheduled").isNotNull())
        .groupBy("icao", F.col("scheduled").alias("day"))
        .agg(*count_exprs)
    )


def lateness_by_hour(records_df: DataFrame) -> DataFrame:
    """Aggregate delays of departed flights by airport, local weekday (1 is Monday) and hour."""
    flights_df = get_latest_flights(
        records_df,
        "flight_status",
        "departure_delay",
        "departure_scheduled",
        scheduled_text=F.col("departure_scheduled"),
    )
    weekday = F.weekday("departure_scheduled") + 1
    hour = local_hour("scheduled_text")
    return (
        flights_df.filter(has_status("active", "landed", "diverted"))
        .filter(epoch_seconds("scheduled_text").isNotNull())
        .groupBy("departure_icao", weekday.alias("weekday"), hour.alias("hour"))
        .agg(
            F.count("*").alias("flights"),
            percent(F.count_if(is_late("departure_delay")), F.count("*")).alias(
                "late_per"
            ),
            F.avg("departure_delay").alias("mean_delay"),
        )
    )


def find_unreliable_services(records_df: DataFrame, min_flights: int = 10) -> DataFrame:
    """Find flight numbers that are late, cancelled or diverted over half the time, per airport.

    Each window partition has one row per date, since a flight number departs an airport once a day.
    """
    service_keys = ("flight_icao", "departure_icao")
    # Gaps and islands: consecutive disrupted flights share a running count of on-time flights.
    streak_id = F.count_if(landed_on_time()).over(
        Window.partitionBy(*service_keys).orderBy("flight_date")
    )
    return (
        get_latest_flights(records_df, "flight_status", "arrival_delay")
        .filter(is_finished())
        .withColumn("streak", streak_id)
        .groupBy(*service_keys, "streak")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(~landed_on_time()).alias("bad_flights"),
        )
        .groupBy(*service_keys)
        .agg(
            *sum_aggregates("flights", "bad_flights"),
            F.max("bad_flights").alias("longest_streak"),
        )
        .filter(
            (F.col("flights") >= min_flights)
            & (F.col("bad_flights") * 2 > F.col("flights"))
        )
    )


def airline_daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily flight status counts and arrival delays per airline."""
    return status_by_airline(read_records(spark, data_dir))


def airport_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report departure and arrival counts per airport and local date."""
    return traffic_by_airport(read_records(spark, data_dir))


def departure_time_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report departure delays by airport, weekday and hour."""
    return lateness_by_hour(read_records(spark, data_dir))


def chronically_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flight numbers that are usually late, cancelled or diverted."""
    return find_unreliable_services(read_records(spark, data_dir))
