"""Incrementally update the carrier scorecard from a stream of restated and late monthly reports.

Revisions are scattered over the whole history, so the snapshot's counts are stored once and never
rewritten. The latest revision of each report is stored separately and overrides those counts during
aggregation. Nothing is ever subtracted, so a replay cannot double-count and rounding errors cannot
accumulate.

Totals are stored per hash bucket of carrier and year (the ``cell`` column). The counts are sorted
by bucket, so a batch reads and aggregates only the buckets of the carriers and years it revises.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.measures import sum_aggregates
from flightmart.operators.joins import lookup
from flightmart.plans.monthly.cleaning import fact_rows
from flightmart.plans.monthly.revisions import RevisionLog
from flightmart.plans.reports.scorecards import COUNT_COLUMNS, build_scorecard
from flightmart.schemas import REPORT_KEY
from flightmart.scratch import create_scratch_folder
from flightmart.sources.progress import ProgressCheckpoint
from flightmart.sources.tables import overwrite, read_table, stream_table
from flightmart.streaming.batches import for_each_batch

_CARRIER_KEY = ("carrier", "carrier_name")
# Limits the number of bucket IDs that a batch collects to the driver.
_NUM_BUCKETS = 2**14


def maintain_scorecard(
    snapshot: DataFrame, revisions: DataFrame, state_dir: str, every: str | None = None
) -> DataFrame:
    """Build the carrier scorecard from ``snapshot`` and update it from the ``revisions`` stream."""
    spark = snapshot.sparkSession
    revision_log = RevisionLog(spark, f"{state_dir}/revisions")
    # New totals are computed from the previous ones, so writes alternate between two directories.
    # This checkpoint records which one is active.
    active_slot = ProgressCheckpoint(spark, state_dir, initial=None)

    def publish_totals(totals: DataFrame) -> None:
        next_slot = "b" if active_slot.value == "a" else "a"
        stored_totals = overwrite(totals, f"{state_dir}/totals/{next_slot}")
        overwrite(
            build_scorecard(stored_totals, *_CARRIER_KEY), f"{state_dir}/scorecard"
        )
        active_slot.save(next_slot)

    def apply_revisions(batch_df: DataFrame, batch_id: int) -> None:
        revision_log.append(batch_df, batch_id)
        buckets = [
            str(bucket)
            for (bucket,) in batch_df.select(_hash_bucket()).distinct().collect()
        ]
        is_affected = F.expr(f"cell IN ({', '.join(buckets)})" if buckets else "false")
        revised_df = (
            revision_log.newest().withColumn("cell", _hash_bucket()).filter(is_affected)
        )
        original_df = spark.read.parquet(f"{state_dir}/original").filter(is_affected)
        unrevised_df = lookup(
            original_df, revised_df.select(*REPORT_KEY), REPORT_KEY, "left_anti"
        )
        updated_totals = _sum_counts_by_bucket(
            unrevised_df.unionByName(
                fact_rows(revised_df).select(unrevised_df.columns)
            ),
            *_CARRIER_KEY,
        )
        unchanged_totals = spark.read.parquet(
            f"{state_dir}/totals/{active_slot.value}"
        ).filter(~is_affected)
        publish_totals(unchanged_totals.unionByName(updated_totals).hint("rebalance"))

    if active_slot.value is None:
        facts = fact_rows(snapshot).withColumn("cell", _hash_bucket())
        reports = _sum_counts_by_bucket(facts, *REPORT_KEY, "carrier_name").orderBy(
            "cell", "airport"
        )
        publish_totals(
            _sum_counts_by_bucket(
                overwrite(reports, f"{state_dir}/original"), *_CARRIER_KEY
            )
        )
    for_each_batch(revisions, apply_revisions, state_dir, every)
    return spark.read.parquet(f"{state_dir}/scorecard")


def _hash_bucket() -> Column:
    return F.pmod(F.xxhash64("carrier", "year"), F.lit(_NUM_BUCKETS))


def _sum_counts_by_bucket(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy("cell", *keys).agg(*sum_aggregates(*COUNT_COLUMNS))


def stream_revised_scorecard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the carrier scorecard from streaming revisions to the monthly statistics."""
    snapshot = read_table(spark, data_dir, "monthly_delays")
    revisions = stream_table(spark, data_dir, "monthly_revisions")
    return maintain_scorecard(
        snapshot, revisions, output_dir or create_scratch_folder(spark), every
    )
