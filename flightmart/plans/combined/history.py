"""Unified monthly history: reported statistics, extended to the present with feed data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.execution import run_concurrently
from flightmart.functions.dates import parse_date_strict, is_calendar_month
from flightmart.functions.flights import has_status, is_finished, is_late
from flightmart.functions.measures import delay_percentage, sum_aggregates
from flightmart.operators.joins import lookup
from flightmart.operators.ranking import first_per_group
from flightmart.plans.combined.dimensions import build_code_crosswalk
from flightmart.plans.flights.cleaning import read_records
from flightmart.plans.flights.latest import get_latest_flights
from flightmart.plans.monthly.cleaning import read_fact_rows
from flightmart.schemas import REPORT_KEY
from flightmart.scratch import materialize, create_scratch_folder, scratch_scope
from flightmart.sources.tables import overwrite, read_table

_COUNT_COLUMNS = (
    "arr_flights",
    "arr_del15",
    "arr_cancelled",
    "arr_diverted",
    "arr_delay",
)


def finished_flights(records: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Return finished flights with their report key, or a quarantine ``reason`` if unresolved."""
    columns = ("flight_status", "arrival_delay", "airline_icao", "arrival_icao")
    flights = get_latest_flights(records, *columns).filter(is_finished())
    for kind, icao, iata in ("airline", columns[2], "carrier"), (
        "airport",
        columns[3],
        "airport",
    ):
        codes = (
            crosswalk.filter(F.col("kind") == kind)
            .select("icao", "iata")
            .toDF(icao, iata)
        )
        flights = lookup(flights, codes, [icao], "left")
    flight_date = parse_date_strict("flight_date")
    reason = (
        F.when(flight_date.isNull(), "bad_date")
        .when(F.col("carrier").isNull(), "unknown_airline")
        .when(F.col("airport").isNull(), "unknown_airport")
    )
    period = {
        "year": F.year(flight_date).cast("long"),
        "month": F.month(flight_date).cast("long"),
    }
    return flights.withColumns({**period, "reason": reason})


def merge_history(facts: DataFrame, flights: DataFrame) -> DataFrame:
    """Return one row per report key, preferring ``reported`` totals over ``feed`` aggregates."""
    landed_late = has_status("landed") & is_late("arrival_delay")
    delay_minutes = F.when(landed_late, F.col("arrival_delay")).otherwise(0)
    measures = (
        F.lit(1),
        landed_late,
        has_status("cancelled"),
        has_status("diverted"),
        delay_minutes,
    )
    provisional = flights.filter("reason IS NULL").select(
        *REPORT_KEY,
        F.lit("feed").alias("source"),
        *[
            measure.cast("double").alias(name)
            for name, measure in zip(_COUNT_COLUMNS, measures)
        ],
    )
    reported = facts.filter(is_calendar_month()).withColumn("source", F.lit("reported"))
    combined = provisional.unionByName(reported.select(provisional.columns))
    totals = combined.groupBy(*REPORT_KEY, "source").agg(
        *sum_aggregates(*_COUNT_COLUMNS)
    )
    preferred = first_per_group(totals, REPORT_KEY, [F.col("source") != "reported"])
    return preferred.withColumn("ontime_per", delay_percentage("ontime_per"))


def unified_monthly_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the monthly statistics, extended with provisional rows from the feed."""
    root = output_dir or create_scratch_folder(spark)
    with scratch_scope():
        crosswalk = materialize(
            build_code_crosswalk(read_table(spark, data_dir, "flight_responses"))
        )
        flights = materialize(
            finished_flights(read_records(spark, data_dir), crosswalk)
        )
        tables = {
            "history": merge_history(read_fact_rows(spark, data_dir), flights),
            "quarantine": flights.filter("reason IS NOT NULL"),
        }
        writes = [
            partial(overwrite, df, f"{root}/{name}") for name, df in tables.items()
        ]
        return run_concurrently(spark, writes)[0]
