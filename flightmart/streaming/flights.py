"""Streaming jobs that maintain per-flight status history and landing confirmations.

A late-arriving record can change the results derived from earlier ones. Each job therefore logs
the few columns it needs and, after every micro-batch, recomputes only the flights in that batch.
The results are appended to the output table, where they supersede those flights' earlier rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.dates import HOUR
from flightmart.functions.flights import flight_day, has_status, has_flight_key
from flightmart.operators.joins import find_hot_keys, lookup, disable_broadcast
from flightmart.operators.ranking import first_per_group
from flightmart.operators.runs import find_run_starts
from flightmart.plans.flights.cleaning import clean_records
from flightmart.schemas import FLIGHT_KEY, POLL_ORDER
from flightmart.scratch import create_scratch_folder
from flightmart.sources.batch_log import BatchLog
from flightmart.sources.partitioned import empty_dataframe
from flightmart.sources.tables import stream_table
from flightmart.streaming.batches import for_each_batch

# Maximum time from a flight's first active poll to a report that confirms its landing.
CONFIRMATION_HOURS = 24


def status_history(polls: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per flight and status run, with its validity interval."""
    return find_run_starts(polls, FLIGHT_KEY, POLL_ORDER, "flight_status").select(
        *FLIGHT_KEY,
        F.col("run").cast("int").alias("version"),
        "flight_status",
        F.col("previous").alias("previous_status"),
        F.col("fetched_at").alias("valid_from"),
        F.col("until").alias("valid_to"),
    )


def confirmations(polls: DataFrame) -> DataFrame:
    """Left join flights seen airborne to their first landing report in the confirmation window."""
    airborne = polls.filter(has_status("active")).groupBy(*FLIGHT_KEY)
    airborne = airborne.agg(F.min("fetched_at").alias("active_at"))
    elapsed_micros = F.unix_micros("fetched_at") - F.unix_micros("active_at")
    reports = polls.filter(has_status("landed", "diverted"))
    hot_keys = find_hot_keys(reports, FLIGHT_KEY)
    reports = lookup(reports, disable_broadcast(airborne), FLIGHT_KEY, hot=hot_keys)
    reports_in_window = reports.filter(
        elapsed_micros.between(0, CONFIRMATION_HOURS * HOUR * 1_000_000)
    )
    first_reports = first_per_group(reports_in_window, FLIGHT_KEY, POLL_ORDER).select(
        *FLIGHT_KEY,
        F.col("fetched_at").alias("confirmed_at"),
        F.col("flight_status").alias("confirmed_status"),
        "arrival_delay",
    )
    return lookup(airborne, disable_broadcast(first_reports), FLIGHT_KEY, "left")


def maintain_status_history(
    records: DataFrame, state_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain each flight's status history, correcting it for late-arriving records."""
    polls = _select_polls(records, "flight_status")
    return _maintain_flight_table(polls, status_history, state_dir, every)


def maintain_landing_confirmations(
    records: DataFrame, state_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain the table of flights seen airborne and their landing confirmations, if any."""
    polls = _select_polls(records, "flight_status", "arrival_delay")
    relevant_polls = polls.filter(has_status("active", "landed", "diverted"))
    return _maintain_flight_table(relevant_polls, confirmations, state_dir, every)


def _select_polls(records: DataFrame, *columns: str) -> DataFrame:
    flights = clean_records(records).filter(has_flight_key())
    return flights.select(
        *FLIGHT_KEY, *POLL_ORDER, *columns, flight_day().alias("flight_day")
    )


def _maintain_flight_table(
    polls: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    state_dir: str,
    every: str | None,
) -> DataFrame:
    def build_flight_rows(logged_polls: DataFrame) -> DataFrame:
        return transform(logged_polls.drop("flight_day")).withColumn(
            "flight_day", flight_day()
        )

    spark = polls.sparkSession
    poll_log = BatchLog(spark, f"{state_dir}/polls", polls.schema, "flight_day")
    schema = build_flight_rows(empty_dataframe(spark, polls.schema)).schema
    table = BatchLog(
        spark, f"{state_dir}/flights", schema, "flight_day", replace_by=FLIGHT_KEY
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.prepare(batch_df, batch_id)
        previous_polls = poll_log.matching(batch_df, batch_id, FLIGHT_KEY)
        table.append(build_flight_rows(batch_df.unionByName(previous_polls)), batch_id)
        poll_log.append(batch_df, batch_id)

    for_each_batch(polls, upsert_batch, state_dir, every)
    return table.read().drop("flight_day")


def stream_status_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each flight's status history from the stream of polls."""
    records = stream_table(spark, data_dir, "flight_records")
    return maintain_status_history(
        records, output_dir or create_scratch_folder(spark), every
    )


def stream_landing_confirmations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join flights seen airborne to their landing reports, retaining unconfirmed flights."""
    records = stream_table(spark, data_dir, "flight_records")
    return maintain_landing_confirmations(
        records, output_dir or create_scratch_folder(spark), every
    )
