"""Detect gaps in the half-hourly polling of the feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.dates import MINUTE, to_run_date
from flightmart.operators.timeline import join_next_event
from flightmart.plans.flights.cleaning import read_records
from flightmart.scratch import materialize

SLOT_SECONDS = 30 * MINUTE

# Explode gaps in chunks of this many slots, so an outlier timestamp cannot create a huge array.
_SLOTS_PER_CHUNK = 10_000


def build_polling_slots(records: DataFrame) -> DataFrame:
    """Return every slot from the first poll to the last, with its page count or enclosing gap."""
    slot = (F.floor(F.unix_seconds("fetched_at") / SLOT_SECONDS) * SLOT_SECONDS).alias(
        "slot"
    )
    polled = materialize(
        records.groupBy(slot).agg(F.count_distinct("page_id").alias("pages"))
    )
    gaps = (
        join_next_event(polled, polled, [], "slot", [], "next")
        .select(
            (F.col("slot") + SLOT_SECONDS).alias("first"),
            (F.col("next.slot") - SLOT_SECONDS).alias("last"),
        )
        .filter("first <= last")
    )

    def explode_range(step: int, start: str, stop: Column) -> Column:
        return F.explode(F.sequence(start, stop, F.lit(step)))

    chunk_end = F.least("last", F.col("piece") + (_SLOTS_PER_CHUNK - 1) * SLOT_SECONDS)
    missing = gaps.withColumn(
        "piece", explode_range(_SLOTS_PER_CHUNK * SLOT_SECONDS, "first", F.col("last"))
    )
    missing = missing.withColumn(
        "slot", explode_range(SLOT_SECONDS, "piece", chunk_end)
    )
    return polled.unionByName(missing, allowMissingColumns=True).select(
        F.timestamp_seconds("slot").alias("slot_start"),
        to_run_date(F.timestamp_seconds("slot")).alias("run_date"),
        F.zeroifnull("pages").alias("pages"),
        F.col("pages").isNull().alias("is_missing"),
        F.timestamp_seconds("first").alias("gap_start"),
        F.expr(f"(last - first) DIV {SLOT_SECONDS} + 1").alias("gap_slots"),
    )


def feed_polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every half-hour slot of the feed and flag the missing polls that need refetching."""
    return build_polling_slots(read_records(spark, data_dir))
