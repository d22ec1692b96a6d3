"""Derive the recurring timetable from individual flights in the feed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions.dates import MINUTE, epoch_seconds
from flightmart.functions.text import is_known
from flightmart.plans.flights.cleaning import read_records
from flightmart.plans.flights.latest import get_latest_flights
from flightmart.schemas import ROUTE

_SERVICE_KEY = ("flight_icao", *ROUTE, "departs", "block_minutes")


def find_recurring_services(records: DataFrame) -> DataFrame:
    """Return one row per service and run of consecutive weeks with the same ``weekdays``.

    A service is identified by flight number, route, local departure time and duration. Weekdays
    are encoded as digits (1 = Monday). Expanding the rows yields exactly the dates flown.
    """
    block_seconds = epoch_seconds("arrival_scheduled") - epoch_seconds(
        "departure_scheduled"
    )
    departure = F.col("departure_scheduled")
    flights = get_latest_flights(
        records,
        "arrival_icao",
        "departure_scheduled",
        seconds=block_seconds,
        departs=departure.substr(12, 5),
    )
    weekday_mask = F.bit_or(F.expr("shiftleft(1, weekday(departure_scheduled))")).alias(
        "flown"
    )
    weekly_patterns = (
        flights.filter(is_known("arrival_icao") & (F.col("seconds") > 0))
        .withColumn("block_minutes", F.expr(f"seconds DIV {MINUTE}"))
        .groupBy(*_SERVICE_KEY, F.trunc(departure, "week").alias("monday"))
        .agg(
            weekday_mask,
            F.min(departure).alias("first_day"),
            F.max(departure).alias("last_day"),
        )
    )
    # Gaps and islands: subtracting row_number weeks maps consecutive weeks to the same date.
    pattern_window = Window.partitionBy(*_SERVICE_KEY, "flown").orderBy("monday")
    weekday_digits = [
        F.when(F.getbit("flown", F.lit(n)) == 1, str(n + 1)) for n in range(7)
    ]
    return (
        weekly_patterns.withColumn(
            "run", F.date_sub("monday", 7 * F.row_number().over(pattern_window))
        )
        .groupBy(*_SERVICE_KEY, "flown", "run")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            F.concat_ws("", *weekday_digits).alias("weekdays"),
            F.sum(F.bit_count("flown")).alias("days"),
        )
        .drop("flown", "run")
    )


def flight_timetable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes, departure times, weekdays and operating periods of each flight number."""
    return find_recurring_services(read_records(spark, data_dir))
