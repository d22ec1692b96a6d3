"""Tests for streaming queries with multiple micro-batches, out-of-order data and restarts."""

import math
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from flightmart.catalog import QUERIES
from flightmart.plans.flights.cleaning import flights_clean
from flightmart.schemas import FEED
from flightmart.sources import batch_log, tables
from flightmart.streaming import airports, estimates, flights, ingest, scorecard, sql
from tests import awkward
from tests.compare import assert_matches_sql, values
from tests.failures import stopped_at, stopped_before_batch_commit
from tests.rows import (
    parse_utc,
    make_response_body,
    make_df,
    make_flight_record,
    make_monthly_row,
    write_table,
)

STREAM_CASES = {
    "stream_flights_ingest": ("flight_responses", sql.INGESTED_RECORDS),
    "stream_new_records": ("flight_records", sql.DISTINCT_RECORDS),
    "stream_airport_delay_windows": ("flight_records", sql.DELAY_WINDOWS),
    "stream_disruption_episodes": ("flight_records", sql.DISRUPTION_EPISODES),
    "stream_status_changes": ("flight_records", sql.STATUS_HISTORY),
    "stream_landing_confirmations": ("flight_records", sql.LANDING_CONFIRMATIONS),
    "stream_revised_scorecard": ("monthly_revisions", sql.REVISED_SCORECARD),
}


@pytest.mark.parametrize("name", STREAM_CASES)
def test_out_of_order_and_replayed_batches_match_sql(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(tables, "BYTES_PER_BATCH", 1)
    monkeypatch.setattr(batch_log, "MAX_BATCHES", 2)
    source, reference_sql = STREAM_CASES[name]
    inputs = awkward.generate_tables()
    write_table(tmp_path, "monthly_delays", inputs["monthly_delays"])

    def append_and_run(*parts: int):
        for part in parts:
            write_table(tmp_path, source, inputs[source][part::3])
        return QUERIES[name](spark, str(tmp_path), f"{tmp_path}/state")

    append_and_run(0)
    with stopped_before_batch_commit():
        append_and_run(1)
    write_table(tmp_path, source, [])
    result_df = append_and_run(2)
    if name == "stream_new_records":
        result_df = result_df.select(FEED.names)
    assert_matches_sql(result_df, str(tmp_path), reference_sql)


def test_running_stream_processes_new_files_until_stopped(spark, tmp_path):
    write_table(tmp_path, "flight_records", [make_flight_record()])
    stream_args = (spark, str(tmp_path), f"{tmp_path}/state", "100 milliseconds")
    with ThreadPoolExecutor() as pool:
        future = pool.submit(airports.stream_airport_delay_windows, *stream_args)
        while not (spark.streams.active or future.done()):
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            write_table(tmp_path, "flight_records", [make_flight_record(pos=1)])
            # The first call may return after a trigger that listed the folder before the write.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(future.result(), "records") == [2, 2, 2]


def test_stream_raises_on_missing_source_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="flight_records"):
        ingest.stream_new_records(spark, str(tmp_path))


def test_deduplicated_records_keep_source_position_of_one_duplicate(spark, data_dir):
    deduplicated_df = ingest.stream_new_records(spark, data_dir)
    assert_matches_sql(
        deduplicated_df.select(FEED.names), data_dir, sql.DISTINCT_RECORDS
    )
    assert deduplicated_df.exceptAll(
        flights_clean(spark, data_dir).select(deduplicated_df.columns)
    ).isEmpty()


def test_malformed_response_is_quarantined_without_failing_stream(spark, tmp_path):
    # The truncated response body is synthetic test data.
    for response_id, body in enumerate(
        ['{"data": [', make_response_body([make_flight_record()])]
    ):
        row = {
            "response_id": response_id,
            "fetched_at": parse_utc("2023-10-20T20:00"),
            "body": body,
        }
        write_table(tmp_path, "flight_responses", [row])
        ingested_df = ingest.stream_flights_ingest(
            spark, str(tmp_path), f"{tmp_path}/state"
        )
    assert values(ingested_df, "response_id") == [1]
    quarantine_df = spark.read.parquet(f"{tmp_path}/state/landing/area=quarantine")
    assert values(quarantine_df, "response_id", "reason") == [(0, "malformed")]


def test_late_record_merges_episodes_across_days(spark, tmp_path):
    def append_and_get_episode_sizes(*times: str) -> list[int]:
        rows = [
            make_flight_record(
                flight_status="cancelled", fetched_at=parse_utc(f"2023-10-21T{t}")
            )
            for t in times
        ]
        write_table(tmp_path, "flight_records", rows)
        episodes_df = airports.stream_disruption_episodes(
            spark, str(tmp_path), f"{tmp_path}/state"
        )
        return [count for _, count in values(episodes_df, "started_at", "records")]

    assert append_and_get_episode_sizes("05:00", "09:00", "11:00:00.000001") == [
        1,
        1,
        1,
    ]
    assert append_and_get_episode_sizes("07:00") == [3, 1]


def test_out_of_order_record_can_retract_landing_confirmation(spark, tmp_path):
    def append_and_get_confirmations(status: str, timestamp: str) -> list:
        record = make_flight_record(
            flight_status=status, fetched_at=parse_utc(timestamp)
        )
        write_table(tmp_path, "flight_records", [record])
        confirmations_df = flights.stream_landing_confirmations(
            spark, str(tmp_path), f"{tmp_path}/state"
        )
        return values(confirmations_df, "confirmed_status")

    assert append_and_get_confirmations("landed", "2023-10-21T12:00") == []
    assert append_and_get_confirmations("active", "2023-10-20T12:00") == ["landed"]
    assert append_and_get_confirmations("active", "2023-10-20T11:59") == [None]


def test_scorecard_drops_carrier_when_its_only_report_is_withdrawn(spark, tmp_path):
    write_table(
        tmp_path,
        "monthly_delays",
        [make_monthly_row(), make_monthly_row(year=2021, carrier="ZB")],
    )
    (tmp_path / "monthly_revisions.parquet").mkdir()
    before_df = scorecard.stream_revised_scorecard(
        spark, str(tmp_path), f"{tmp_path}/state"
    )
    assert values(before_df, "carrier") == ["ZA", "ZB"]
    withdrawal = make_monthly_row(
        arr_flights=None, revision_id=1, issued_at=parse_utc("2023-10-01T00:00")
    )
    write_table(tmp_path, "monthly_revisions", [withdrawal])
    after_df = scorecard.stream_revised_scorecard(
        spark, str(tmp_path), f"{tmp_path}/state"
    )
    assert values(after_df, "carrier") == ["ZB"]


def test_new_record_recomputes_only_affected_flight(
    spark, tmp_path, monkeypatch, capsys
):
    same_day_rows = [
        make_flight_record(pos=n, flight_icao=f"F{n}") for n in range(3000)
    ]
    write_table(tmp_path, "flight_records", same_day_rows)
    flights.stream_status_changes(spark, str(tmp_path), f"{tmp_path}/state")
    original_status_history = flights.status_history
    input_counts = []

    def status_history_spy(polls_df):
        input_counts.append(polls_df.count())
        polls_df.explain()
        return original_status_history(polls_df)

    monkeypatch.setattr(flights, "status_history", status_history_spy)
    earlier_record = make_flight_record(
        page_id=0, flight_icao="F7", flight_status="active"
    )
    write_table(tmp_path, "flight_records", [earlier_record])
    history_df = flights.stream_status_changes(
        spark, str(tmp_path), f"{tmp_path}/state"
    )
    assert (
        max(input_counts) == 2
        and "Exchange hashpartitioning" not in capsys.readouterr().out
    )
    assert (
        spark.read.parquet(f"{tmp_path}/state/flights").filter("batch_id = 1").count()
        == 2
    )
    assert history_df.count() == 3001


def test_batch_log_limits_file_count_and_recovers_from_interrupted_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_log, "MAX_BATCHES", 3)

    def append_batch(batch_id: int) -> batch_log.BatchLog:
        batch_df = make_df(
            spark, "day long, key long, value long", [(1, batch_id % 4, batch_id)]
        )
        log = batch_log.BatchLog(
            spark, f"{tmp_path}/log", batch_df.schema, "day", replace_by=["key"]
        )
        log.prepare(batch_df, batch_id)
        log.append(batch_df, batch_id)
        return log

    for batch_id in range(7):
        if batch_id == 3:
            with stopped_at(batch_log, "write_partitions"):
                append_batch(batch_id)
        log = append_batch(batch_id)
        assert len(list(tmp_path.glob("log/day=1/*/*.parquet"))) <= 3
        assert values(log.read(), "value") == list(range(batch_id + 1))[-4:]


def test_arrival_estimates_reuse_saved_model_and_deduplicate_records(spark, tmp_path):
    training_rows = [
        make_flight_record(
            page_id=page,
            pos=n,
            flight_icao=f"F{n}",
            flight_status=status,
            arrival_delay=delay,
        )
        for n in range(1, 101)
        for page, status, delay in ((1, "active", None), (2, "landed", 3.0 + n))
    ]

    def append_and_run(*rows: dict):
        write_table(tmp_path, "flight_records", rows)
        return estimates.stream_arrival_estimates(
            spark, str(tmp_path), f"{tmp_path}/state"
        )

    def make_active_record(pos: int, **overrides) -> dict:
        poll_metadata = {
            "page_id": 3,
            "pos": pos,
            "fetched_at": parse_utc("2023-11-10T00:00"),
        }
        return (
            make_flight_record(
                **poll_metadata, flight_status="active", arrival_delay=None
            )
            | overrides
        )

    append_and_run(
        *training_rows,
        make_active_record(0),
        make_active_record(0),
        make_active_record(1, arrival_delay=0.0),
    )
    unseen_airline_record = make_active_record(
        2, airline_icao="NEW", departure_delay=math.inf
    )
    with stopped_before_batch_commit():
        append_and_run(
            make_active_record(0),
            unseen_airline_record,
            *[row | {"page_id": 4, "arrival_delay": 0} for row in training_rows],
        )
    actual = values(
        append_and_run(), "pos", "low_delay", "estimated_delay", "high_delay"
    )
    assert actual == [(0, 13, 53, 93), (2, 10, 50, 90)]


def test_arrival_estimates_are_finite_and_within_bounds_for_any_history(
    spark, data_dir
):
    estimates_df = estimates.stream_arrival_estimates(spark, data_dir)
    for low, estimate, high in values(
        estimates_df, "low_delay", "estimated_delay", "high_delay"
    ):
        assert -math.inf < low <= estimate <= high < math.inf
