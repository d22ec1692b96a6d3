"""Streaming jobs that append cleaned records, once per response or once per distinct record."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.flights import flight_day
from flightmart.operators.joins import lookup, disable_broadcast
from flightmart.operators.parallelism import ensure_parallelism
from flightmart.operators.ranking import first_per_group
from flightmart.plans.flights.cleaning import (
    clean_records,
    is_valid_record,
    normalize_records,
)
from flightmart.plans.flights.ingest import LANDED_COLUMNS, with_run_date
from flightmart.schemas import FEED
from flightmart.scratch import create_scratch_folder
from flightmart.sources import feed_json, landing
from flightmart.sources.batch_log import BatchLog
from flightmart.sources.partitioned import append_batch
from flightmart.sources.tables import stream_table
from flightmart.streaming.batches import for_each_batch


def ingest_responses(
    responses: DataFrame, state_dir: str, every: str | None = None
) -> DataFrame:
    """Append each response's cleaned records to a landing directory, partitioned by run date.

    Invalid response bodies are quarantined there and do not fail the stream.
    """
    landing_dir = f"{state_dir}/landing"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = _get_clean_and_rejected_rows(
            ensure_parallelism(batch_df, "response_id")
        )
        append_batch(
            landing.route_to_areas(parsed_df),
            landing_dir,
            landing.PARTITION_COLUMNS,
            batch_id,
        )

    for_each_batch(responses, write_batch, state_dir, every)
    records = _get_clean_and_rejected_rows(responses).select(
        "run_date", *LANDED_COLUMNS
    )
    return landing.get_area_table(landing_dir, landing.SNAPSHOTS, like=records).read()


def _get_clean_and_rejected_rows(responses: DataFrame) -> DataFrame:
    flattened_df = feed_json.flatten(with_run_date(responses))
    return normalize_records(
        flattened_df.filter(is_valid_record() | F.col("reason").isNotNull())
    )


def deduplicate_stream(
    records: DataFrame, state_dir: str, every: str | None = None
) -> DataFrame:
    """Append each distinct cleaned record to ``records/`` once, however late duplicates arrive.

    Duplicates share a flight date, so each batch reads only the partitions for its own dates and
    shuffles only the stored records that it might duplicate.
    """
    cleaned_df = clean_records(records).select(
        *FEED.names, "page_id", "pos", flight_day().alias("flight_day")
    )
    output_log = BatchLog(
        records.sparkSession, f"{state_dir}/records", cleaned_df.schema, "flight_day"
    )

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = output_log.matching(batch_df, batch_id, FEED.names)
        deduplicated_df = first_per_group(batch_df, FEED.names, ["page_id", "pos"])
        new_df = lookup(
            deduplicated_df,
            disable_broadcast(existing_df.select(FEED.names)),
            FEED.names,
            "left_anti",
        )
        output_log.append(new_df, batch_id)

    for_each_batch(cleaned_df, append_new_records, state_dir, every)
    return output_log.read().drop("flight_day")


def stream_flights_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Flatten and clean the feed responses as their files arrive."""
    responses = stream_table(spark, data_dir, "flight_responses")
    return ingest_responses(
        responses, output_dir or create_scratch_folder(spark), every
    )


def stream_new_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Emit each flight record once, dropping duplicates from overlapping polls and retries."""
    records = stream_table(spark, data_dir, "flight_records")
    return deduplicate_stream(
        records, output_dir or create_scratch_folder(spark), every
    )
