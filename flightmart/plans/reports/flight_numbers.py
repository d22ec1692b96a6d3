"""Estimate distinct flight numbers per departure airport from mergeable daily summaries.

Distinct counts are not additive across days, but HyperLogLog sketches can be merged. Records are
therefore read once, and longer periods are computed from the stored sketches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.text import is_known
from flightmart.plans.flights.cleaning import clean_records, read_records
from flightmart.plans.flights.ingest import with_run_date
from flightmart.scratch import create_scratch_folder
from flightmart.sources.partitioned import PartitionedTable

# 2**13 registers: about 8 KB per sketch at most, and a standard error near 1.2%.
SKETCH_BITS = 13


def store_daily_summaries(records: DataFrame, summaries_dir: str) -> DataFrame:
    """Overwrite the partitions for the run dates in ``records`` and return all stored summaries."""
    summaries = (
        clean_records(with_run_date(records))
        .filter(is_known("departure_icao") & is_known("flight_icao"))
        .groupBy("departure_icao", "run_date")
        .agg(
            F.count("*").alias("records"),
            F.hll_sketch_agg("flight_icao", SKETCH_BITS).alias("sketch"),
        )
    )
    table = PartitionedTable.like(summaries, summaries_dir, "run_date")
    table.replace(summaries)
    return table.read()


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """Roll up record counts and estimated distinct flight numbers per airport.

    Results are reported by day, by week (starting on Monday) and overall.
    """
    period_starts = {
        "day": F.col("run_date"),
        "week": F.date_sub("run_date", F.weekday("run_date")),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(period).alias("period"), start.alias("period_start"))
        for period, start in period_starts.items()
    ]
    return (
        summaries.select("*", F.inline(F.array(*periods)))
        .groupBy("departure_icao", "period", "period_start")
        .agg(
            F.sum("records").alias("records"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("flight_numbers"),
        )
    )


def airport_distinct_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the daily summaries and use them to estimate each airport's distinct flight numbers."""
    summaries_dir = f"{output_dir or create_scratch_folder(spark)}/summaries"
    return merge_summaries(
        store_daily_summaries(read_records(spark, data_dir), summaries_dir)
    )
