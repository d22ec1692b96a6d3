"""Comparison of the live feed with the monthly history, joined on the feed's IATA codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart import schemas
from flightmart.functions.dates import parse_date_strict
from flightmart.functions.flights import has_status, is_late
from flightmart.functions.measures import percent, sum_aggregates
from flightmart.plans.monthly.cleaning import read_fact_rows
from flightmart.schemas import DOUBLE, STRING
from flightmart.sources import feed_json
from flightmart.sources.tables import read_table

_ARRIVAL_SCHEMA = schemas.struct(
    flight_date=STRING,
    flight_status=STRING,
    airline_iata=STRING,
    arrival_iata=STRING,
    arrival_delay=DOUBLE,
)


def compare_with_history(responses_df: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Compare live and historical late-arrival rates per carrier, airport and calendar month."""
    join_keys = ["carrier", "airport", "month"]
    live_df = (
        feed_json.usable_records(responses_df, _ARRIVAL_SCHEMA)
        .fillna(0.0, subset=["arrival_delay"])
        .withColumnsRenamed({"airline_iata": "carrier", "arrival_iata": "airport"})
        .withColumn("month", F.month(parse_date_strict("flight_date")).cast("long"))
        .filter(has_status("landed") & F.col("month").isNotNull())
        .filter((F.col("carrier") != "") & (F.col("airport") != ""))
        .groupBy(join_keys)
        .agg(
            F.count("*").alias("live_records"),
            percent(F.count_if(is_late("arrival_delay")), F.count("*")).alias(
                "live_late_per"
            ),
        )
    )
    history_df = fact_df.groupBy(join_keys).agg(
        *sum_aggregates("arr_flights", "arr_del15")
    )
    return live_df.join(history_df, join_keys, "left").select(
        *live_df.columns,
        F.zeroifnull("arr_flights").alias("history_flights"),
        percent(F.col("arr_del15"), "arr_flights").alias("history_late_per"),
    )


def live_versus_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report carriers' live late-arrival rates against their history for the same month."""
    responses_df = read_table(spark, data_dir, "flight_responses")
    return compare_with_history(responses_df, read_fact_rows(spark, data_dir))
