"""Conformed airport and airline dimensions linking ICAO and IATA codes across both star schemas."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart import schemas
from flightmart.execution import run_concurrently
from flightmart.functions.dates import is_calendar_month
from flightmart.functions.text import is_known
from flightmart.operators.ranking import first_per_group
from flightmart.plans.flights.cleaning import read_records
from flightmart.plans.monthly.cleaning import read_fact_rows
from flightmart.scratch import materialize, create_scratch_folder, scratch_scope
from flightmart.sources import feed_json
from flightmart.sources.tables import overwrite, read_table

# Maps each nested feed field that contains codes to its dimension type.
_KINDS = {"departure": "airport", "arrival": "airport", "airline": "airline"}


def build_code_crosswalk(responses: DataFrame) -> DataFrame:
    """Map each ``kind`` and ``icao`` to its most frequent ``iata`` code in the feed.

    Ties are broken by the lowest code. ``candidates`` counts the distinct IATA codes seen for it.
    """
    column_names = [f"{field}_{code}" for field in _KINDS for code in ("icao", "iata")]
    schema = schemas.struct(**dict.fromkeys(column_names, schemas.STRING))
    return (
        feed_json.usable_records(responses, schema)
        .select(_explode_codes("icao", "iata"))
        .filter(is_known("icao") & is_known("iata"))
        .groupBy("kind", "icao", "iata")
        .count()
        .groupBy("kind", "icao")
        .agg(
            F.min_by("iata", F.struct(-F.col("count"), "iata")).alias("iata"),
            F.count("*").alias("candidates"),
        )
    )


def build_conformed_members(
    responses: DataFrame, records: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return airports and airlines from both sources with their codes, latest name and location."""
    feed_codes = (
        records.select(_explode_codes("icao")).filter(is_known("icao")).distinct()
    )
    return (
        build_code_crosswalk(responses)
        .join(feed_codes, ["kind", "icao"], "full")
        .join(_latest_descriptions(facts), ["kind", "iata"], "full")
        .fillna({"candidates": 0})
        .select("kind", "icao", "iata", "candidates", "name", "state", "city")
    )


def _explode_codes(*codes: str) -> Column:
    members = [
        F.struct(
            F.lit(kind).alias("kind"), *[F.col(f"{field}_{c}").alias(c) for c in codes]
        )
        for field, kind in _KINDS.items()
    ]
    return F.inline(F.array(*members))


def _latest_descriptions(facts: DataFrame) -> DataFrame:
    columns = ["kind", "iata", "name", "state", "city"]
    airport_columns = F.lit("airport"), "airport", "airport_name", "state", "city"
    airline_columns = (
        F.lit("airline"),
        "carrier",
        "carrier_name",
        F.lit(None),
        F.lit(None),
    )
    unpivoted = F.stack(F.lit(2), *airport_columns, *airline_columns).alias(*columns)
    descriptions = facts.filter(is_calendar_month()).select("year", "month", unpivoted)
    latest_first = [F.bitwise_not("year"), -F.col("month"), "name", "state", "city"]
    return first_per_group(descriptions, ["kind", "iata"], latest_first, columns)


def conformed_dimensions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the conformed airport and airline dimensions and return their members."""
    root = output_dir or create_scratch_folder(spark)
    responses = read_table(spark, data_dir, "flight_responses")
    records = read_records(spark, data_dir)
    facts = read_fact_rows(spark, data_dir)
    with scratch_scope():
        members = materialize(build_conformed_members(responses, records, facts))
        writes = [
            partial(
                overwrite,
                members.filter(F.col("kind") == kind),
                f"{root}/conformed_{kind}_dim",
            )
            for kind in ("airport", "airline")
        ]
        airports, airlines = run_concurrently(spark, writes)
    return airports.unionByName(airlines)
