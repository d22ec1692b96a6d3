"""Streaming arrival delay estimates for active flights with no reported arrival delay.

The model stores quantiles of the difference between a flight's final arrival delay and the
departure delay reported while it was active. Quantiles are computed per departure delay band and
airline, falling back to a coarser group when there are too few flights. The median gives the point
estimate, and the outer quantiles give an 80% prediction interval.
"""

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart import files
from flightmart.functions.flights import flight_day, has_status
from flightmart.functions.measures import is_missing
from flightmart.operators.joins import lookup, disable_broadcast
from flightmart.operators.ranking import first_per_group
from flightmart.plans.flights.cleaning import clean_records, read_records
from flightmart.plans.flights.latest import get_latest_flights
from flightmart.schemas import FEED, FLIGHT_KEY
from flightmart.scratch import create_scratch_folder
from flightmart.sources.batch_log import BatchLog
from flightmart.sources.partitioned import empty_dataframe
from flightmart.sources.tables import overwrite, stream_table
from flightmart.streaming.batches import for_each_batch

LIVE_FROM = dt.datetime(2023, 11, 10, tzinfo=dt.UTC)
QUANTILES = (0.1, 0.5, 0.9)
# Minimum sample size for a group to have its own quantiles.
MIN_FLIGHTS = 100
# Lower bounds of the departure delay bands, in minutes.
DELAY_BANDS = (0, 15, 45, 120)

# Grouping levels from finest to coarsest. The last level covers all flights.
_GROUPS = (["band", "airline_icao"], ["band"], [])
_RECORD_KEY = ("page_id", "pos")


def fit_arrival_model(records_df: DataFrame) -> DataFrame:
    """Fit per-group ``quantiles`` on flights that were observed as active and later landed."""
    actual_delay = F.when(F.abs("arrival_delay") < math.inf, F.col("arrival_delay"))
    landed_df = get_latest_flights(
        records_df, "flight_status", truth=actual_delay
    ).filter(has_status("landed"))
    landed_df = disable_broadcast(
        landed_df.dropna(subset="truth").drop("flight_status")
    )
    observations_df = (
        _get_active_records(records_df)
        .select(*FLIGHT_KEY, *_GROUPS[0], "known_delay")
        .distinct()
    )
    delay_change = F.col("truth") - F.col("known_delay")
    return (
        lookup(observations_df, landed_df, FLIGHT_KEY)
        .rollup(*_GROUPS[0])
        .agg(
            F.bit_count(F.grouping_id()).alias("breadth"),
            F.count("*").alias("flights"),
            F.percentile_approx(delay_change, QUANTILES).alias("quantiles"),
        )
        .filter(
            (F.col("flights") >= MIN_FLIGHTS) | (F.col("breadth") == len(_GROUPS) - 1)
        )
    )


def estimate_arrivals(records_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return an estimate and prediction interval for each active record with no arrival delay.

    If the model has no training data, the estimate falls back to the departure delay.
    """
    df = _get_active_records(records_df.filter(is_missing(FEED["arrival_delay"])))
    for level, group_columns in enumerate(_GROUPS):
        quantiles_df = model_df.select(
            "breadth", *group_columns, F.col("quantiles").alias(f"quantiles_{level}")
        )
        # Use explode to prevent constant folding, which would leave the last join with no join key.
        df = df.withColumn("breadth", F.explode(F.lit([level])))
        df = lookup(df, quantiles_df, ["breadth", *group_columns], "left")
    finest_quantiles = F.coalesce(
        *[f"quantiles_{level}" for level in range(len(_GROUPS))]
    )
    delay_columns = [
        (F.col("known_delay") + F.zeroifnull(finest_quantiles[index])).alias(
            f"{name}_delay"
        )
        for name, index in (("estimated", 1), ("low", 0), ("high", 2))
    ]
    return df.select(*_RECORD_KEY, *FLIGHT_KEY, *delay_columns)


def keep_estimates(
    records_df: DataFrame, model_df: DataFrame, state_dir: str, every: str | None = None
) -> DataFrame:
    """Append estimates to ``estimates/``, deduplicating by record key within and across batches."""

    def build_estimates(df: DataFrame) -> DataFrame:
        return estimate_arrivals(df, model_df).withColumn("flight_day", flight_day())

    spark = records_df.sparkSession
    schema = build_estimates(empty_dataframe(spark, records_df.schema)).schema
    estimates_log = BatchLog(spark, f"{state_dir}/estimates", schema, "flight_day")

    def append_estimates(batch_df: DataFrame, batch_id: int) -> None:
        existing_keys_df = disable_broadcast(
            estimates_log.matching(batch_df, batch_id, _RECORD_KEY).select(*_RECORD_KEY)
        )
        new_df = lookup(
            first_per_group(batch_df, _RECORD_KEY, ["fetched_at"]),
            existing_keys_df,
            _RECORD_KEY,
            "left_anti",
        )
        estimates_log.append(build_estimates(new_df), batch_id)

    active_df = records_df.filter(has_status("active")).withColumn(
        "flight_day", flight_day()
    )
    for_each_batch(active_df, append_estimates, state_dir, every)
    return estimates_log.read().drop("flight_day")


def _get_active_records(records_df: DataFrame) -> DataFrame:
    """Return cleaned active records with a finite ``known_delay`` and a ``band`` (null if unknown)."""
    delay = F.when(F.abs("departure_delay") < math.inf, F.col("departure_delay"))
    band = sum((delay >= lower_bound).cast("int") for lower_bound in DELAY_BANDS)
    banded_df = records_df.withColumns(
        {"known_delay": F.zeroifnull(delay), "band": band}
    )
    return clean_records(banded_df).filter(has_status("active"))


def stream_arrival_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Estimate arrival delays for active flights using a model trained on historical flights."""
    state_dir = output_dir or create_scratch_folder(spark)
    if not files.exists(spark, trained_marker := f"{state_dir}/learned"):
        training_df = read_records(spark, data_dir).filter(
            F.col("fetched_at") < LIVE_FROM
        )
        overwrite(fit_arrival_model(training_df), f"{state_dir}/model")
        files.write_text(spark, trained_marker)
    stream_df = stream_table(spark, data_dir, "flight_records").filter(
        F.col("fetched_at") >= LIVE_FROM
    )
    return keep_estimates(
        stream_df, spark.read.parquet(f"{state_dir}/model"), state_dir, every
    )
