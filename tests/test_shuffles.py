"""Tests that flight jobs shuffle full records once, and for the block partitioning behind this."""

import re

import pytest
from pyspark.sql import functions as F

from flightmart.operators import blocks, star
from flightmart.plans.flights import growing_star
from flightmart.plans.flights import star as flights
from flightmart.plans.flights.backfill import rebuild_daily_stars
from flightmart.plans.flights.compaction import LandedFeed
from flightmart.plans.flights.growing_star import IncrementalStar
from flightmart.scratch import materialize
from tests.compare import values
from tests.rows import parse_utc, make_flight_record, records


@pytest.fixture
def polls(spark):
    fetch_times = [parse_utc(f"2023-10-2{day}T20:00") for day in range(2)]
    rows = [
        make_flight_record(
            page_id=n, fetched_at=fetch_times[n // 6], flight_icao=f"F{n % 4}"
        )
        for n in range(12)
    ]
    return materialize(records(spark, *rows))


@pytest.fixture
def record_shuffles(spark, configure, monkeypatch) -> list[str]:
    """Capture full-record shuffles in the plan of every DataFrame written during a test."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    configure({"spark.sql.debug.maxToStringFields": "99"})
    df_class, shuffles = type(spark.range(0)), []
    get_writer = df_class.write.fget

    def explain_and_write(df):
        # Writes run in multiple threads, so their plans cannot be captured from stdout.
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan):
            is_full_record = (
                "departure_airport" in columns and "arrival_airport" in columns
            )
            if is_full_record and not re.search("dimension|grouping_id", columns):
                shuffles.append(columns)
        return get_writer(df)

    monkeypatch.setattr(df_class, "write", property(explain_and_write))
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 4)
    return shuffles


@pytest.mark.parametrize("most_blocks", [3, 70])
def test_skewed_input_gets_balanced_blocks_and_correct_keys(
    spark, monkeypatch, most_blocks
):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 100)
    monkeypatch.setattr(blocks, "MAX_BLOCKS", most_blocks)
    value_col = F.when(F.col("id") % 2 == 1, F.col("id") % 1000).alias("value")
    df = materialize(spark.range(14_000, numPartitions=1).select(value_col))
    partitioning = blocks.Blocks.cut(
        df, F.isnull("value").cast("int"), {0: 7000, 1: 7000}, ["value"]
    )
    dimension = star.Dimension("thing", "things", ("value",), "key", large=True)
    members_df = star.assign_surrogate_keys(
        star.distinct_members(df, [dimension], blocks=partitioning), ["value"]
    )
    keyed_df = star.attach_keys(
        df, {dimension: dimension.of(members_df, ["blocks"])}, blocks=partitioning
    )
    actual = keyed_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert (
        len(actual) == 14_000
        and (actual.key == (actual.value.fillna(-1) + 3) / 2).all()
    )
    assert actual.task.value_counts().max() < 1.5 * 14_000 / most_blocks


def test_incremental_star_shuffles_records_once_per_load(
    spark, polls, record_shuffles, tmp_path
):
    incremental_star = IncrementalStar(spark, str(tmp_path))
    incremental_star.append(polls, loads=2)
    assert len(record_shuffles) == 2
    expected = [(f"F{n}", n + 1) for n in range(4) for _ in range(3)]
    assert values(incremental_star.fact(), "flight_icao", "flight_key") == expected


def test_incremental_star_computes_weeks_per_day_not_per_record(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    original_week = growing_star._week

    @F.udf("date")
    def count_calls(day):
        call_count.add(1)
        return day

    monkeypatch.setattr(
        growing_star, "_week", lambda dimension: count_calls(original_week(dimension))
    )
    times = [f"2023-10-23T11:{minute:02}:00-05:00" for minute in range(60)]
    rows = [
        make_flight_record(pos=pos, arrival_scheduled=time)
        for pos, time in enumerate(times)
    ]
    rows.append(make_flight_record(flight_status="unknown", flight_date="2023-01-02"))
    [summary] = growing_star._summarize_run_dates(records(spark, *rows)).values()
    assert (
        set(summary.weeks) == {"2023-10-16", "2023-10-23"} and summary.extent.rows == 60
    )
    assert call_count.value == 3


def test_backfill_shuffles_records_once(polls, record_shuffles, tmp_path):
    fact_df = rebuild_daily_stars(polls, str(tmp_path))
    assert len(record_shuffles) == 1
    assert values(fact_df.where("flight_icao = 'F0'"), "flight_key") == [1, 1, 3]


def test_ingestion_and_compaction_shuffle_records_once(
    spark, polls, record_shuffles, tmp_path
):
    feed = LandedFeed(spark, f"{tmp_path}/feed")
    feed.deliver(polls)
    feed.deliver(polls)
    feed.compact()
    assert len(record_shuffles) == 1
    assert values(feed.read(), "page_id", "files") == [(n, 1) for n in range(12)]


def test_compacted_file_read_in_multiple_splits_counts_as_one_file(
    spark, configure, tmp_path
):
    feed = LandedFeed(spark, f"{tmp_path}/feed")
    feed.deliver(
        records(spark, *[make_flight_record(page_id=n // 2) for n in range(800)])
    )
    configure({"spark.sql.files.maxPartitionBytes": "2000"})
    spark.conf.set("parquet.block.size", "1")
    try:
        feed.compact()
    finally:
        spark.conf.unset("parquet.block.size")
    assert values(feed.read(), "page_id", "files") == [(n, 1) for n in range(400)]


def test_write_star_shuffles_records_once(spark, polls, record_shuffles, tmp_path):
    flights.write_star(polls, str(tmp_path))
    assert len(record_shuffles) == 1
    fact_df = spark.read.parquet(f"{tmp_path}/{flights.FACT_TABLE}")
    assert values(fact_df, "flight_key") == sorted([1, 2, 3, 4] * 3)
