"""Deduplicate polled records to the latest known state of each flight."""

from pyspark.sql import Column, DataFrame, SparkSession

from flightmart import schemas
from flightmart.functions.flights import flight_day, has_flight_key
from flightmart.operators.ranking import last_per_group
from flightmart.plans.flights.cleaning import clean_records, read_records
from flightmart.plans.flights.loads import split_into_loads
from flightmart.schemas import (
    CLEAN_FEED,
    DATE,
    FLIGHT_KEY,
    INT,
    LONG,
    POLL_ORDER,
    TIMESTAMP,
)
from flightmart.scratch import create_scratch_folder
from flightmart.sources.merged import MergedTable

_STORED_SCHEMA = schemas.concat(
    CLEAN_FEED,
    schemas.struct(page_id=LONG, pos=INT, fetched_at=TIMESTAMP, flight_day=DATE),
)


def get_latest_flights(
    records: DataFrame, *columns: str, **raw_exprs: Column
) -> DataFrame:
    """Return the flight key and given ``columns`` from each flight's latest clean record.

    ``raw_exprs`` adds columns computed from that record before cleaning.
    Only the required columns are read and shuffled.
    """
    output_columns = list(dict.fromkeys([*FLIGHT_KEY, *columns, *raw_exprs]))
    polls = clean_records(records.withColumns(raw_exprs)).filter(has_flight_key())
    return last_per_group(polls, FLIGHT_KEY, POLL_ORDER, output_columns)


class LatestFlights:
    """A persisted table with one row per flight, partitioned by flight day.

    Each row records its source poll, so merges are idempotent and batches may arrive in any
    order. Only the partitions present in a batch are rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._table = MergedTable(spark, root, _STORED_SCHEMA, "flight_day")

    def merge(self, records: DataFrame) -> None:
        """Upsert the latest flight states from a batch of raw records."""
        flights = get_latest_flights(records, *CLEAN_FEED.names, *POLL_ORDER)
        self._table.merge(flights.withColumn("flight_day", flight_day()), _merge_latest)

    def read(self) -> DataFrame:
        """Return the stored flights."""
        return self._table.rows.read().drop("flight_day")


def _merge_latest(stored: DataFrame, flights: DataFrame) -> DataFrame:
    return last_per_group(stored.unionByName(flights), FLIGHT_KEY, POLL_ORDER)


def flights_latest_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the polled records into a table of latest flight states in batches, and return it."""
    table = LatestFlights(spark, output_dir or create_scratch_folder(spark))
    for records in split_into_loads(read_records(spark, data_dir)):
        table.merge(records)
    return table.read()
