"""Streaming jobs for airport monitoring: sliding-window delay metrics and disruption episodes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions.dates import to_run_date
from flightmart.functions.flights import has_status, is_late
from flightmart.functions.measures import sum_aggregates
from flightmart.functions.text import is_known
from flightmart.plans.flights.cleaning import clean_records
from flightmart.scratch import create_scratch_folder
from flightmart.sources.merged import MergedTable
from flightmart.sources.partitioned import collect_partition_values
from flightmart.sources.tables import stream_table
from flightmart.streaming.batches import for_each_batch

WINDOW_LENGTH, WINDOW_SLIDE = "3 hours", "1 hour"

# Minimum departure delay that counts as a disruption. Cancellations also count.
DISRUPTION_MINUTES = 60
# Maximum gap between consecutive disruptions in the same episode.
EPISODE_GAP = "2 hours"


def maintain_delay_windows(
    records_df: DataFrame, state_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain sliding-window departure delay and cancellation metrics for each airport.

    The table stores counts, sums and maxima, so late-arriving records can be merged incrementally.
    """
    departures_df = _select_departures(records_df)
    schema = _aggregate_windows(departures_df).schema
    table = MergedTable(records_df.sparkSession, f"{state_dir}/windows", schema, "day")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            _aggregate_windows(batch_df),
            lambda old, new: _merge_window_totals(old.unionByName(new)),
            batch_id,
        )

    for_each_batch(departures_df, upsert_batch, state_dir, every)
    return table.rows.read().select(
        "departure_icao",
        "window_start",
        "records",
        "cancelled",
        "late_records",
        (F.col("total_delay") / F.col("records")).alias("mean_delay"),
        "max_delay",
    )


def maintain_disruption_episodes(
    records_df: DataFrame, state_dir: str, every: str | None = None
) -> DataFrame:
    """Maintain disruption episodes per airport. A late-arriving record can merge two episodes.

    Episodes are partitioned by end date. A batch cannot affect episodes that ended more than
    ``EPISODE_GAP`` before its earliest record, so those partitions are skipped.
    """
    is_disruption = has_status("cancelled") | (
        F.col("departure_delay") >= DISRUPTION_MINUTES
    )
    disruptions_df = _select_departures(records_df).filter(is_disruption)
    schema = _sessionize_disruptions(disruptions_df).schema
    table = MergedTable(records_df.sparkSession, f"{state_dir}/episodes", schema, "day")

    def get_affected_partitions(episodes_df: DataFrame) -> list[str]:
        start_day = episodes_df.agg(
            to_run_date(F.min("started_at") - _episode_gap_interval()).cast("string")
        ).first()[0]
        existing_days = [
            day for day in table.rows.partitions() if start_day and day >= start_day
        ]
        return sorted({*existing_days, *collect_partition_values(episodes_df, "day")})

    def merge_episodes(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return _merge_intervals(existing_df.unionByName(new_df))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            _sessionize_disruptions(batch_df),
            merge_episodes,
            batch_id,
            get_affected_partitions,
        )

    for_each_batch(disruptions_df, upsert_batch, state_dir, every)
    return table.rows.read().drop("day")


def _select_departures(records_df: DataFrame) -> DataFrame:
    valid_df = clean_records(records_df).filter(is_known("departure_icao"))
    return valid_df.select(
        "departure_icao", "fetched_at", "flight_status", "departure_delay"
    )


def _record_aggregates() -> list[Column]:
    return [
        F.count("*").alias("records"),
        F.count_if(has_status("cancelled")).alias("cancelled"),
        F.max("departure_delay").alias("max_delay"),
    ]


def _rollup_aggregates() -> list[Column]:
    return [
        *sum_aggregates("records", "cancelled"),
        F.max("max_delay").alias("max_delay"),
    ]


def _aggregate_windows(departures_df: DataFrame) -> DataFrame:
    # Pre-aggregate by slide interval so only partial aggregates are replicated across windows.
    slide_totals_df = departures_df.groupBy(
        "departure_icao", F.window("fetched_at", WINDOW_SLIDE).start.alias("slide")
    ).agg(
        *_record_aggregates(),
        F.count_if(is_late("departure_delay")).alias("late_records"),
        F.sum("departure_delay").alias("total_delay"),
    )
    window_start = F.window("slide", WINDOW_LENGTH, WINDOW_SLIDE).start
    return _merge_window_totals(
        slide_totals_df.withColumn("window_start", window_start)
    )


def _merge_window_totals(totals_df: DataFrame) -> DataFrame:
    return (
        totals_df.groupBy("departure_icao", "window_start")
        .agg(*_rollup_aggregates(), *sum_aggregates("late_records", "total_delay"))
        .withColumn("day", to_run_date("window_start"))
    )


def _episode_gap_interval() -> Column:
    return F.expr(f"INTERVAL {EPISODE_GAP}")


def _sessionize_disruptions(disruptions_df: DataFrame) -> DataFrame:
    # Records in the same gap-sized tumbling window always share an episode. Pre-aggregating them
    # leaves at most 12 rows per airport per day, even for busy hubs.
    intervals_df = disruptions_df.groupBy(
        "departure_icao", F.window("fetched_at", EPISODE_GAP)
    ).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        *_record_aggregates(),
    )
    return _merge_intervals(intervals_df)


def _merge_intervals(intervals_df: DataFrame) -> DataFrame:
    """Merge each airport's intervals that overlap or are at most ``EPISODE_GAP`` apart."""
    airport_window = Window.partitionBy("departure_icao").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        airport_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals_df.withColumn(
            "after_gap",
            F.col("started_at") > previous_max_end + _episode_gap_interval(),
        )
        .withColumn("episode", F.count_if("after_gap").over(airport_window))
        .groupBy("departure_icao", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *_rollup_aggregates(),
        )
        .drop("episode")
        .withColumn("day", to_run_date("ended_at"))
    )


def stream_airport_delay_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Monitor each airport's departure delays over a three-hour sliding window."""
    records_df = stream_table(spark, data_dir, "flight_records")
    return maintain_delay_windows(
        records_df, output_dir or create_scratch_folder(spark), every
    )


def stream_disruption_episodes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each airport's cancellations and long delays into episodes as they arrive."""
    records_df = stream_table(spark, data_dir, "flight_records")
    return maintain_disruption_episodes(
        records_df, output_dir or create_scratch_folder(spark), every
    )
