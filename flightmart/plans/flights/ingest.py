"""Ingest saved feed responses as flattened snapshots, partitioned by run date."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.dates import to_run_date
from flightmart.functions.measures import nan_as_null
from flightmart.operators.parallelism import ensure_parallelism
from flightmart.operators.ranking import top_n_per_group
from flightmart.schemas import FEED
from flightmart.scratch import create_scratch_folder
from flightmart.sources import feed_json
from flightmart.sources.landing import Landed, land
from flightmart.sources.partitioned import collect_partition_values
from flightmart.sources.tables import read_table

LANDED_COLUMNS = ("response_id", "pos", *FEED.names)

# The number of records in a daily extract.
EXTRACT_SIZE = 100


def with_run_date(df: DataFrame) -> DataFrame:
    """Add the ``run_date`` on which each response or record was fetched."""
    return df.withColumn("run_date", to_run_date("fetched_at"))


def land_responses(
    responses: DataFrame,
    landing_dir: str,
    limit: int | None = None,
    run_date: dt.date | None = None,
) -> Landed:
    """Land the responses under ``run_date``, defaulting to each response's fetch date.

    The affected run dates are overwritten, so the input must contain all of their responses.
    With a ``limit``, each snapshot keeps only its first ``limit`` records by flight date.
    """
    if run_date is not None:
        dated = responses.withColumn("run_date", F.lit(run_date))
        return land_dated_responses(dated, [str(run_date)], landing_dir, limit)
    dated = with_run_date(responses)
    return land_dated_responses(
        dated, collect_partition_values(dated, "run_date"), landing_dir, limit
    )


def land_dated_responses(
    responses: DataFrame,
    run_dates: Sequence[str],
    landing_dir: str,
    limit: int | None = None,
) -> Landed:
    """Overwrite the snapshots of ``run_dates`` with responses that already have a ``run_date``."""
    flattened = feed_json.flatten(ensure_parallelism(responses, "response_id"))
    if limit is not None:
        accepted = flattened.filter("reason IS NULL")
        rejected = flattened.filter("reason IS NOT NULL")
        top_records = top_n_per_group(
            accepted, ["run_date"], ["flight_date", "response_id", "pos"], limit
        )
        flattened = top_records.drop("place").unionByName(rejected)
    return land(flattened, LANDED_COLUMNS, run_dates, landing_dir)


def extract_daily_records(
    records: DataFrame, limit: int = EXTRACT_SIZE, order_by: str = "flight_date"
) -> DataFrame:
    """Return the first ``limit`` raw records per run date by ``order_by``, page and position."""
    dated = with_run_date(records).withColumns(nan_as_null(FEED))
    top_records = top_n_per_group(
        dated, ["run_date"], [order_by, "page_id", "pos"], limit
    )
    return top_records.select("run_date", "place", "page_id", "pos", *FEED.names)


def flights_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the saved feed responses and return the stored snapshots."""
    responses = read_table(spark, data_dir, "flight_responses")
    return land_responses(
        responses, output_dir or create_scratch_folder(spark)
    ).accepted()


def flights_bounded_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 records of each daily run by flight date."""
    return extract_daily_records(read_table(spark, data_dir, "flight_records"))
