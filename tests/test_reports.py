"""Edge-case tests for reports, using small inputs with hand-computed expected results."""

import datetime as dt

from flightmart.plans.monthly import carriers, quality, star
from flightmart.plans.monthly.cleaning import fact_rows
from flightmart.plans.reports import (
    competition,
    connections,
    dashboard,
    operations,
    trends,
)
from flightmart.plans.reports.scorecards import rank_months, score_locations
from flightmart.plans.reports.sql import LOCATION_SCORECARD
from tests.compare import assert_matches_sql, assert_tables_equal, values
from tests.rows import (
    NAN,
    parse_utc,
    make_flight_record,
    records,
    make_monthly_row,
    make_monthly_df,
)


def make_facts_df(spark, *rows: dict):
    return fact_rows(make_monthly_df(spark, *rows))


def make_timestamp_after_noon(minutes: float) -> str:
    return (parse_utc("2023-10-20T12:00") + dt.timedelta(minutes=minutes)).isoformat()


def test_report_on_persisted_star_schema_matches_sql(spark, tiny_dir):
    star_df = star.monthly_star_build(spark, tiny_dir)
    assert_matches_sql(score_locations(star_df), tiny_dir, LOCATION_SCORECARD)


def test_months_are_ranked_by_summed_counts_with_ties(spark):
    rows = [
        make_monthly_row(month=1, arr_flights=10.0, arr_del15=10.0),
        make_monthly_row(month=1, arr_flights=90.0, arr_del15=0.0),
        make_monthly_row(month=2, arr_flights=10.0, arr_del15=1.0),
        make_monthly_row(month=3),
        make_monthly_row(month=4, arr_flights=0.0),
        make_monthly_row(month=13),
    ]
    ranked = values(
        rank_months(make_facts_df(spark, *rows)), "month", "ontime_per", "ontime_rank"
    )
    assert ranked == [(1, 90.0, 1), (2, 90.0, 1), (3, 75.0, 3), (4, None, None)]


def test_trailing_year_and_reporting_gaps_use_calendar_months(spark):
    periods = [(2021, 11), (2022, 10), (2022, 11)]
    facts_df = make_facts_df(
        spark, *[make_monthly_row(year=year, month=month) for year, month in periods]
    )
    trailing = values(
        trends.compute_trailing_year(facts_df), "year", "month", "months_reported"
    )
    assert trailing == [(2021, 11, 1), (2022, 10, 2), (2022, 11, 2)]
    gaps = values(
        trends.find_reporting_gaps(facts_df),
        "first_missing",
        "last_missing",
        "missing_months",
    )
    assert gaps == [(202112, 202209, 10)]


def test_peer_comparison_excludes_own_carrier_and_single_carrier_markets(spark):
    facts_df = make_facts_df(
        spark,
        make_monthly_row(),
        make_monthly_row(carrier="ZB", arr_del15=25.0),
        make_monthly_row(month=7),
    )
    comparison = values(
        competition.compare_with_peers(facts_df), "carrier", "arr_flights", "late_index"
    )
    assert comparison == [("ZA", 200.0, 2.0), ("ZB", 200.0, 0.5)]


def test_reverting_to_previous_carrier_name_creates_new_version(spark):
    names = {1: "Old", 3: "Old", 4: "New", 5: "Old"}
    facts_df = make_facts_df(
        spark,
        *[
            make_monthly_row(month=month, carrier_name=name)
            for month, name in names.items()
        ],
    )
    history_df = carriers.build_name_history(facts_df)
    assert values(history_df, *history_df.columns[1:]) == [
        (1, "Old", 202201, 202203, False),
        (2, "New", 202204, 202204, False),
        (3, "Old", 202205, 202205, True),
    ]


def test_every_dropped_monthly_row_is_quarantined_with_its_reason(spark, tmp_path):
    multi_error_row = make_monthly_row(month=3, nas_ct=NAN, airport_name="Lone Strip")
    rows = [
        make_monthly_row(month=1),
        make_monthly_row(month=2, airport_name="Pine, ID"),
        multi_error_row,
        multi_error_row,
    ]
    reconciliation_df = quality.reconcile(make_monthly_df(spark, *rows), str(tmp_path))
    assert values(reconciliation_df, *reconciliation_df.columns[2:]) == [
        (4, 2, 1, 1, 800.0, 200.0)
    ]
    quarantined = values(
        spark.read.parquet(f"{tmp_path}/quarantine"), "month", "reason"
    )
    assert quarantined == [(2, "unparsed"), (3, "incomplete"), (3, "incomplete")]


def test_dashboard_totals_are_overwritten_on_rerun(
    spark, awkward_dir, tiny_dir, tmp_path
):
    dashboard.dashboard_totals(spark, awkward_dir, str(tmp_path))
    dashboard.dashboard_totals(spark, tiny_dir, str(tmp_path))
    stored_df = spark.read.parquet(f"{tmp_path}/dashboard_totals")
    assert_tables_equal(stored_df, dashboard.dashboard_totals(spark, tiny_dir))


def test_connection_window_is_inclusive_and_risk_threshold_is_exclusive(spark):
    inbound_flight = make_flight_record(
        arrival_scheduled=make_timestamp_after_noon(0), arrival_delay=30.5
    )
    one_second = 1 / 60
    outbound_flights = [
        make_flight_record(
            departure_icao="XBIR",
            flight_icao=f"Y{n}",
            departure_scheduled=make_timestamp_after_noon(minutes),
        )
        for n, minutes in enumerate(
            [45 - one_second, 45, 75.5 - one_second, 75.5, 240, 240 + one_second]
        )
    ]
    result_df = connections.count_at_risk_connections(
        records(spark, inbound_flight, *outbound_flights)
    )
    assert values(result_df, "connections", "at_risk") == [(4, 2)]


def test_next_flight_is_strictly_later_and_may_be_weeks_away(spark):
    timetable = [
        ("A", "cancelled", 0),
        ("B", "landed", 0),
        ("C", "cancelled", 10),
        ("E", "landed", 30_000),
        ("D", None, 30_000),
        ("F", "cancelled", 30_000),
    ]
    rows = [
        make_flight_record(
            flight_icao=flight_icao,
            flight_status=status,
            departure_scheduled=make_timestamp_after_noon(minutes),
        )
        for flight_icao, status, minutes in timetable
    ]
    result_df = connections.find_next_flights(records(spark, *rows))
    assert values(result_df, "flight_icao", "next_flight_icao", "wait_minutes") == [
        ("A", "D", 30_000),
        ("C", "D", 29_990),
        ("F", None, None),
    ]


def test_only_on_time_arrival_resets_streak(spark):
    status_by_code = {"-": "scheduled", "c": "cancelled", "L": "landed", "o": "landed"}
    rows = [
        make_flight_record(
            flight_date=f"2023-10-{day:02}",
            flight_status=status_by_code[code],
            arrival_delay=15.0 if code == "L" else 14.0,
        )
        for day, code in enumerate("LLoLc-Loooc", start=1)
    ]
    result_df = operations.find_unreliable_services(records(spark, *rows))
    assert values(result_df, "flights", "bad_flights", "longest_streak") == [(10, 6, 3)]
