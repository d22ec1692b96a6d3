"""Test the monthly delay and flight feed cleaning rules with ANSI mode on and off."""

import datetime as dt

import pytest

from flightmart.plans.flights import cleaning as flights
from flightmart.plans.monthly import cleaning as monthly
from flightmart.schemas import MEASURES, MONTHLY_DELAYS
from tests.rows import (
    NAN,
    make_flight_record,
    records,
    make_monthly_row,
    make_monthly_df,
)

DROPPED = object()


@pytest.fixture(autouse=True, params=["true", "false"])
def ansi_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_drops_monthly_rows_with_null_or_nan_in_any_column(spark):
    incomplete_rows = [
        make_monthly_row(**{column: None}) for column in MONTHLY_DELAYS.names
    ]
    incomplete_rows += [make_monthly_row(**{column: NAN}) for column in MEASURES]
    assert (
        monthly.clean_snapshot(
            make_monthly_df(
                spark, make_monthly_row(), make_monthly_row(), *incomplete_rows
            )
        ).count()
        == 2
    )


def test_parses_airport_labels_into_city_state_and_name(spark):
    expected = {
        "Birch/Cedar, TX: Twin Regional": ("Birch/Cedar", "TX", "Twin Regional"),
        "Elm, OR: Elm Field, North": ("Elm", "OR", "Elm Field"),
        "Elm, ME: Elm Field: East": ("Elm", "ME", "Elm Field"),
        "Yew, UT: ": ("Yew", "UT", ""),
        "Fir, Oak, WA: Joint Field": ("Fir", "Oak", None),
        "Pine, ID": ("Pine", "ID", None),
        "Lone Strip": ("Lone Strip", None, None),
    }
    raw_df = make_monthly_df(
        spark, *[make_monthly_row(airport_name=label) for label in expected]
    )
    parsed = (
        monthly.clean_snapshot(raw_df).select("city", "state", "airport_name").collect()
    )
    assert list(map(tuple, parsed)) == list(expected.values())
    assert monthly.fact_rows(raw_df).count() == 4


def test_percentages_are_rounded_half_up_and_not_range_checked(spark):
    expected = {
        (200, 50, 20): (75.0, 10.0),
        (3, 1, 1): (66.67, 33.33),
        (800, 1, 1): (99.88, 0.13),
        (40, 1, 0.23): (97.5, 0.58),
        (0, 0, 0): (None, None),
        (10, 12, 12): (-20.0, 120.0),
    }
    rows = [
        make_monthly_row(arr_flights=total, arr_del15=delayed, carrier_ct=carrier_ct)
        for total, delayed, carrier_ct in expected
    ]
    cleaned_df = monthly.clean_snapshot(make_monthly_df(spark, *rows)).select(
        "ontime_per", "aircarrierdelay_per"
    )
    assert list(map(tuple, cleaned_df.collect())) == list(expected.values())


def test_each_percentage_uses_its_matching_count_column(spark):
    row = (
        monthly.clean_snapshot(make_monthly_df(spark, make_monthly_row()))
        .first()
        .asDict()
    )
    assert {
        column: value for column, value in row.items() if column.endswith("_per")
    } == {
        "ontime_per": 75.0,
        "aircarrierdelay_per": 10.0,
        "weatherdelay_per": 2.5,
        "nasdelay_per": 5.0,
        "securitydelay_per": 0.5,
        "airlate_per": 7.0,
        "cancelled_per": 2.0,
        "diverted_per": 1.0,
    }


def test_normalizes_feed_values_and_drops_invalid_records(spark):
    cases = [
        ("flight_status", "unknown", DROPPED),
        ("flight_status", "Unknown", "Unknown"),
        ("flight_status", None, None),
        ("flight_date", "2023/10/20", "2023/10/20"),
        ("departure_airport", None, DROPPED),
        ("arrival_airport", None, DROPPED),
        ("departure_airport", "unknown", "unknown"),
        ("departure_airport", "Zürich 🛫", "Zrich "),
        ("arrival_airport", "東京", ""),
        ("departure_delay", None, 0.0),
        ("arrival_delay", NAN, 0.0),
        ("arrival_delay", -4.0, -4.0),
        ("departure_scheduled", "2024-03-01T23:30:00-07:00", dt.date(2024, 3, 1)),
        ("arrival_scheduled", "", None),
        ("arrival_scheduled", "TBD", None),
        ("airline_name", "", "Unknown"),
        ("airline_name", "empty", "Unknown"),
        ("airline_name", "Empty", "Empty"),
        ("airline_name", None, None),
        ("flight_icao", "", "Unknown"),
        ("departure_icao", "empty", "empty"),
        ("arrival_icao", " ", " "),
        ("airline_icao", "", ""),
    ]
    rows = [
        make_flight_record(pos=pos, **{column: value})
        for pos, (column, value, _) in enumerate(cases)
    ]
    cleaned_by_pos = {
        row.pos: row for row in flights.clean_records(records(spark, *rows)).collect()
    }
    for pos, (column, value, expected) in enumerate(cases):
        assert (
            cleaned_by_pos[pos][column] if pos in cleaned_by_pos else DROPPED
        ) == expected, (column, value)


def test_renaming_cleaned_columns_preserves_column_order(spark):
    assert monthly.clean_snapshot(make_monthly_df(spark), {"year": "jahr"}).columns[
        :2
    ] == ["jahr", "month"]
    assert (
        flights.clean_records(records(spark), {"flight_icao": "number"}).columns[-1]
        == "number"
    )
