"""Tests for gated releases, scheduled runs and compaction: failure recovery and idempotency."""

import datetime as dt
from pathlib import Path

import pytest

from flightmart.plans.flights import compaction, schedule
from flightmart.plans.flights.cleaning import read_records
from flightmart.plans.monthly.release import release_downloads
from flightmart.schemas import FEED, FLIGHT_RESPONSES, MONTHLY_DELAYS, MONTHLY_FILES
from flightmart.sources.progress import ProgressCheckpoint
from flightmart.sources.warehouse import Warehouse
from tests.compare import assert_tables_equal, values
from tests.failures import stopped_at
from tests.rows import (
    NAN,
    parse_utc,
    make_response_body,
    make_monthly_csv,
    make_df,
    make_flight_record,
    records,
    make_monthly_row,
)


def test_checkpoint_falls_back_to_previous_value_after_partial_write(spark, tmp_path):
    checkpoint = ProgressCheckpoint(spark, str(tmp_path), initial="start")
    checkpoint.save("first")
    checkpoint.save("second")
    assert ProgressCheckpoint(spark, str(tmp_path), "start").value == "second"
    (tmp_path / "_progress_0.json").write_text('[2, "sec')
    assert ProgressCheckpoint(spark, str(tmp_path), "start").value == "first"


def test_only_valid_downloads_are_published(spark, tmp_path):
    contents = [
        None,
        make_monthly_csv([make_monthly_row()] * 10),
        make_monthly_csv([make_monthly_row()] * 10, MONTHLY_DELAYS.names[:-1]),
        make_monthly_csv([make_monthly_row()] * 8),
        "\r\n" + make_monthly_csv([make_monthly_row()] * 9),
    ]
    rows = [
        (n, parse_utc(f"2023-10-01T1{n}:00"), content)
        for n, content in enumerate(contents)
    ]
    files_df = make_df(spark, MONTHLY_FILES, rows)
    warehouse = Warehouse.inside(spark, str(tmp_path))

    def is_fact_reload(self, star_dir: str, name: str) -> bool:
        return name == "flight_fact_tab" and self.has(name)

    with stopped_at(Warehouse, "_load", when=is_fact_reload):
        release_downloads(files_df, str(tmp_path), warehouse)
    assert warehouse.table("flight_fact_tab").count() == 10

    log_df = release_downloads(files_df, str(tmp_path), warehouse)
    log_rows = values(
        log_df, "downloaded_at", "fact_rows", "outcome", "live_rows", "complaint"
    )
    assert [row[1:] for row in log_rows] == [
        (0, "empty", None, None),
        (10, "published", 10, None),
        (0, "missing_column", 10, "File 2 lacks the columns late_aircraft_delay"),
        (8, "shrunk", 10, None),
        (9, "published", 9, None),
    ]
    restarted = Warehouse(spark, f"{warehouse.database}_again", warehouse.location)
    assert_tables_equal(
        log_df.toArrow(), release_downloads(files_df, str(tmp_path), restarted)
    )
    assert restarted.table("flight_fact_tab").count() == 9


def test_late_arriving_response_is_ingested_in_next_run_without_duplicates(
    spark, tmp_path
):
    warehouse = Warehouse.inside(spark, str(tmp_path))
    one_record_body = make_response_body([make_flight_record()])
    two_record_body = make_response_body(
        [make_flight_record(), make_flight_record(flight_status="unknown")]
    )
    responses = [
        (1, parse_utc("2023-10-05T12:00"), two_record_body),
        (2, parse_utc("2023-11-02T05:59"), one_record_body),
    ]
    responses += [
        (3, parse_utc("2023-11-02T06:00"), "not JSON"),
        (4, parse_utc("2023-11-09T12:00"), one_record_body),
    ]

    def run_until(day: int):
        responses_df = make_df(spark, FLIGHT_RESPONSES, responses)
        end_date = dt.date(2023, 11, day)
        return schedule.process_due_runs(
            responses_df, end_date, str(tmp_path), warehouse
        )

    run_until(2)
    responses.append((5, parse_utc("2023-10-06T12:00"), one_record_body))
    with stopped_at(ProgressCheckpoint, "save"):
        run_until(4)
    run_until(4)
    log_df = run_until(3)
    assert [(row[0].day, *row[1:]) for row in values(log_df, *log_df.columns)] == [
        (1, 2, 0, 3, 2, "landed", None),
        (2, 1, 1, 0, 0, "failed", None),
        (3, 1, 0, 1, 1, "landed", 1),
        (4, 0, 0, 0, 0, "failed", None),
    ]
    landed_df = spark.read.parquet(f"{tmp_path}/landing/area=snapshots")
    assert values(landed_df, "response_id") == [1, 1, 2, 5]


def test_compaction_deduplicates_and_writes_one_file_per_date(spark, data_dir):
    compacted_df = compaction.flights_landing_compaction(spark, data_dir)
    assert set(values(compacted_df, "files")) <= {1}
    delay_columns = [name for name in FEED.names if name.endswith("_delay")]
    expected_df = (
        read_records(spark, data_dir).distinct().replace(NAN, None, delay_columns)
    )
    assert_tables_equal(compacted_df.drop("run_date", "files"), expected_df)


@pytest.fixture
def feed(spark, tmp_path) -> compaction.LandedFeed:
    landed = compaction.LandedFeed(spark, f"{tmp_path}/feed")
    landed.deliver(
        records(
            spark,
            make_flight_record(page_id=9, fetched_at=parse_utc("2023-10-19T20:00")),
        )
    )
    for offset in (0, 10, 20):
        landed.deliver(
            records(
                spark,
                *[make_flight_record(pos=pos) for pos in range(offset, offset + 20)],
            )
        )
    return landed


def test_compaction_skips_compacted_partitions_and_splits_large_ones(
    feed, tmp_path, monkeypatch
):
    monkeypatch.setattr(compaction, "ROWS_PER_FILE", 25)

    def list_files(day: str = "*") -> set[Path]:
        return set(tmp_path.glob(f"feed/run_date=2023-10-{day}/*.parquet"))

    unaffected_files = list_files("19")
    feed.compact()
    compacted_files = list_files()
    feed.compact()
    assert (
        list_files("19") == unaffected_files
        and list_files() == compacted_files
        and len(list_files("20")) <= 2
    )


def test_compaction_recovers_partition_lost_during_overwrite(spark, feed, tmp_path):
    with stopped_at(compaction, "write_partitions"):
        feed.compact()
    records(spark).write.parquet(f"{tmp_path}/feed/run_date=2023-10-20", "overwrite")
    restarted = compaction.LandedFeed(spark, f"{tmp_path}/feed")
    restarted.deliver(records(spark, make_flight_record(pos=40)))
    restarted.compact()
    recovered_df = restarted.read().filter("page_id = 1")
    assert values(recovered_df, "pos", "files") == [(n, 1) for n in range(41)]
