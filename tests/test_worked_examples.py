"""Test report tie-breaking and thresholds against hand-calculated results on small inputs."""

import datetime as dt

import pytest

from flightmart.catalog import QUERIES
from tests.compare import values
from tests.rows import (
    NAN,
    parse_utc,
    make_response_body,
    make_monthly_csv,
    make_flight_record,
    make_monthly_row,
    write_table,
)

DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")


@pytest.fixture
def result(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns sorted column values."""

    def run_query(query_name: str, columns: str, **tables: list[dict]) -> list:
        for name, rows in tables.items():
            write_table(tmp_path, name, rows)
        return values(QUERIES[query_name](spark, str(tmp_path)), *columns.split())

    return run_query


def make_monthly_row_with_counts(
    flight_count: float, late_count: float, **overrides
) -> dict:
    return make_monthly_row(arr_flights=flight_count, arr_del15=late_count, **overrides)


def make_distinct_flight_records(*overrides: dict) -> list[dict]:
    """Build one record per override dict, each for a different flight."""
    return [
        make_flight_record(pos=n, flight_icao=f"F{n}") | override
        for n, override in enumerate(overrides)
    ]


def make_response_row(rows: list[dict]) -> dict:
    return {
        "response_id": 1,
        "fetched_at": parse_utc("2023-10-20T20:00"),
        "body": make_response_body(rows),
    }


def test_location_scorecard_separates_same_named_cities_by_state(result):
    rows = [
        make_monthly_row_with_counts(100, 10),
        make_monthly_row_with_counts(300, 90, airport="AL2"),
    ]
    rows.append(
        make_monthly_row_with_counts(
            0, 0, airport="TEX", airport_name="Alder, TX: Strip"
        )
    )
    columns = "level state city airport arr_flights ontime_per"
    assert result("location_scorecard", columns, monthly_delays=rows) == [
        ("airport", "CO", "Alder", "AL2", 300, 70),
        ("airport", "CO", "Alder", "ALD", 100, 90),
        ("airport", "TX", "Alder", "TEX", 0, None),
        ("city", "CO", "Alder", None, 400, 75),
        ("city", "TX", "Alder", None, 0, None),
        ("state", "CO", None, None, 400, 75),
        ("state", "TX", None, None, 0, None),
        ("total", None, None, None, 400, 75),
    ]


def test_delay_cause_percentages_use_sum_of_cause_minutes(result):
    no_delay_row = make_monthly_row(
        year=2021, **{f"{cause}_delay": 0 for cause in DELAY_CAUSES}
    )
    rows = [make_monthly_row(arr_delay=1), make_monthly_row(), no_delay_row]
    actual = result(
        "delay_causes", "year cause flights minutes minutes_per", monthly_delays=rows
    )
    assert [row[3:] for row in actual[:5]] == [(0, None)] * 5
    assert actual[5:] == [
        (2022, "carrier", 40, 2400, 40),
        (2022, "late_aircraft", 28, 1680, 28),
        (2022, "nas", 20, 1200, 20),
        (2022, "security", 2, 120, 2),
        (2022, "weather", 10, 600, 10),
    ]


def test_best_carriers_require_100_flights_across_all_years(result):
    rows = [
        make_monthly_row_with_counts(99, 0, carrier="A"),
        make_monthly_row_with_counts(50, 0, carrier="E"),
        make_monthly_row_with_counts(50, 5, carrier="E", year=9),
    ]
    rows += [make_monthly_row_with_counts(200, 20, carrier=code) for code in "DCB"] + [
        make_monthly_row_with_counts(500, 0, month=13)
    ]
    actual = result(
        "best_carriers", "month place carrier ontime_per", monthly_delays=rows
    )
    assert actual == [(6, 1, "E", 95), (6, 2, "B", 90), (6, 3, "C", 90)]


def test_destination_best_months_break_ties_by_earliest_month(result):
    rows = [
        make_monthly_row_with_counts(100, late_count, month=n)
        for n, late_count in enumerate([30, 10, 10, 30], start=2)
    ]
    columns = "months best_month best_ontime_per worst_month worst_ontime_per"
    actual = result(
        "destination_best_months",
        columns,
        monthly_delays=[*rows, make_monthly_row_with_counts(99, 0)],
    )
    assert actual == [(4, 3, 90, 2, 70)]


def test_dashboard_totals_count_distinct_airports(result):
    rows = [
        make_monthly_row_with_counts(100, 10),
        make_monthly_row_with_counts(100, 30, carrier="ZB"),
        make_monthly_row_with_counts(200, 0, carrier="ZB", airport="B"),
    ]
    columns = "year month state carrier airports arr_flights ontime_per"
    actual = result("dashboard_totals", columns, monthly_delays=rows)
    expected_by_carrier = [(None, 2, 400, 90), ("ZA", 1, 100, 90), ("ZB", 2, 300, 90)]
    assert [row[3:] for row in actual] == expected_by_carrier * 8


def test_yearly_trend_ranks_ties_equally_and_has_null_change_after_missing_year(result):
    rows = [
        make_monthly_row_with_counts(100, late_count, year=year)
        for year, late_count in ((2019, 5), (2021, 20), (2022, 10))
    ]
    rows += [
        make_monthly_row_with_counts(200, 20, carrier="ZB"),
        make_monthly_row_with_counts(10, 5, carrier="ZC"),
        make_monthly_row_with_counts(0, 0, carrier="ZD"),
    ]
    columns = "carrier year change_points ontime_rank"
    assert result("carrier_yearly_trend", columns, monthly_delays=rows) == [
        ("ZA", 2019, None, 1),
        ("ZA", 2021, None, 1),
        ("ZA", 2022, 10, 1),
        ("ZB", 2022, None, 1),
        ("ZC", 2022, None, 3),
        ("ZD", 2022, None, None),
    ]


def test_disrupted_month_requires_late_rate_above_twice_the_median(result):
    late_counts_by_airport = {
        "OVER": [8, 10, 12, 23],
        "EXACTLY": [8, 10, 12, 22],
        "FEW": [0, 90],
    }
    rows = [
        make_monthly_row_with_counts(
            100, late_count, airport=airport, year=2000 + n, nas_delay=1200
        )
        for airport, yearly_counts in late_counts_by_airport.items()
        for n, late_count in enumerate(yearly_counts)
    ]
    columns = "airport year late_per usual_late_per main_cause"
    actual = result("disrupted_months", columns, monthly_delays=rows)
    assert actual == [("OVER", 2003, 23, 11, "carrier")]


def test_carrier_share_breaks_ties_by_lowest_code(result):
    rows = [
        make_monthly_row_with_counts(n, 0, carrier=code)
        for code, n in (("C", 30), ("B", 30), ("D", 20), ("A", 0))
    ]
    columns = "carriers top_carrier top_share concentration"
    actual = result("airport_carrier_share", columns, monthly_delays=rows)
    assert actual == [(3, "B", 0.375, 0.34375)]


def test_carrier_lineage_links_codes_and_names_transitively(result):
    pairs = [("C", "One"), ("C", "Two"), ("B", "Two"), ("B", "Three"), ("A", "three")]
    rows = [
        make_monthly_row(carrier=code, carrier_name=name)
        for code, name in [*pairs, pairs[0]]
    ]
    columns = "carrier lineage members lineage_flights"
    actual = result("carrier_lineage", columns, monthly_delays=rows)
    assert actual == [("A", "A", 1, 200), *[(code, "B", 4, 1000) for code in "BBCC"]]


def test_monthly_quality_rules_fail_just_beyond_thresholds(result):
    rows = [
        make_monthly_row(arr_delay=3000.5),
        make_monthly_row(arr_delay=3000.5),
        make_monthly_row(arr_delay=3000.6),
    ]
    rows += [
        make_monthly_row_with_counts(0, 1, month=13),
        make_monthly_row_with_counts(50, 50, month=1, nas_ct=NAN, airport_name="Strip"),
    ]
    actual = result("monthly_quality_report", "rule failed_rows", monthly_delays=rows)
    single_failure_rules = "bad_month late_over_flights minutes_mismatch missing_nas_ct repeated_row unparsed_label"
    expected = dict.fromkeys([*single_failure_rules.split(), "zero_flights"], 1) | {
        "repeated_key": 2
    }
    assert {
        rule: failure_count for rule, failure_count in actual if failure_count
    } == expected


def make_download_rows(*files: tuple[str, str]) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "downloaded_at": parse_utc(f"2023-10-{time}"),
            "content": content,
        }
        for file_id, (time, content) in enumerate(files)
    ]


def test_snapshot_changes_ignore_duplicates(result):
    old_csv = make_monthly_csv(
        [
            make_monthly_row_with_counts(10, 1, month=1),
            make_monthly_row_with_counts(20, 2, month=2),
            make_monthly_row_with_counts(30, 3, month=3),
        ]
    )
    new_csv = make_monthly_csv(
        [make_monthly_row_with_counts(10, 1, month=1)] * 2
        + [
            make_monthly_row_with_counts(25, 2, month=2),
            make_monthly_row_with_counts(40, 4, month=4),
        ]
    )
    files = make_download_rows(
        ("01T12:00", old_csv), ("02T12:00", ""), ("03T12:00", new_csv)
    )
    columns = "month change old_flights new_flights"
    actual = result("monthly_snapshot_changes", columns, monthly_files=files)
    assert actual == [
        (2, "changed", 20, 25),
        (3, "removed", 30, None),
        (4, "added", None, 40),
    ]


def test_rejected_lines_include_superseded_downloads_and_distinguish_headers_from_data_loss(
    result,
):
    superseded_csv = "year\nx\nyear\ny\n2023"
    latest_csv = "year\n1,2"
    files = make_download_rows(("01T12:00", superseded_csv), ("01T18:00", latest_csv))
    columns = "file_id reason lines example is_loss"
    assert result("monthly_rejected_lines", columns, monthly_files=files) == [
        (0, "bad_number:year", 2, "x", True),
        (0, "repeated_header", 1, "year", False),
        (1, "too_many_fields", 1, "1,2", True),
    ]


def test_revision_impact_counts_only_latest_revision(result):
    issued_at = parse_utc("2023-10-01T00:00")
    revisions = [
        make_monthly_row_with_counts(n, 30, revision_id=n, issued_at=issued_at)
        for n in (200, 300)
    ]
    tables = {
        "monthly_delays": [
            make_monthly_row_with_counts(100, 50),
            make_monthly_row_with_counts(100, 10, month=7),
        ]
    }
    columns = "old_flights new_flights old_ontime_per new_ontime_per"
    actual = result("revision_impact", columns, monthly_revisions=revisions, **tables)
    assert actual == [(200, 400, 70, 90)]


def test_route_summary_counts_duplicates_and_treats_null_delays_as_zero(result):
    rows = [make_flight_record(arrival_delay=20)] * 2 + [
        make_flight_record(flight_status="cancelled", arrival_delay=None)
    ]
    rows += [
        make_flight_record(flight_status="Cancelled", arrival_delay=-8),
        make_flight_record(flight_status="unknown"),
    ]
    columns = "arrival_icao records cancellations mean_arrival_delay"
    actual = result(
        "route_summary",
        columns,
        flight_records=[*rows, make_flight_record(arrival_icao="")],
    )
    assert actual == [("Unknown", 1, 0, 5), ("XBIR", 4, 1, 8)]


def test_best_airlines_require_10_flights_and_break_ties_by_flight_count(result):
    delays = {
        "A": [0] * 9,
        "B": [14.9] * 5 + [15] * 5,
        "C": [0, 15] * 6,
        "D": [0, 15] * 5,
    }
    delays["E"] = delays["D"]
    rows = make_distinct_flight_records(
        *[{"airline_icao": a, "arrival_delay": d} for a in delays for d in delays[a]]
    )
    actual = result(
        "route_best_airlines", "place airline_icao ontime_per", flight_records=rows
    )
    assert actual == [(1, "C", 50), (2, "B", 50), (3, "D", 50)]


def test_busiest_routes_require_2_records_per_1000(result):
    destinations = ["BIG"] * 997 + ["TWO"] * 2 + ["ONE", "", None]
    rows = [
        make_flight_record(arrival_icao=destination) for destination in destinations
    ]
    actual = result(
        "busiest_routes", "estimated_records total_records", flight_records=rows
    )
    assert actual == [(2, 1000), (997, 1000)]


def test_daily_status_uses_latest_record_per_flight(result):
    statuses = [{"flight_status": status} for status in ("Landed", None, "cancelled")]
    rows = make_distinct_flight_records(
        {"arrival_delay": 15}, {"arrival_delay": 14}, *statuses
    )
    rows.append(rows[0] | {"flight_status": "active", "page_id": 0})
    columns = (
        "flights active landed cancelled other_status late_arrivals mean_arrival_delay"
    )
    actual = result("airline_daily_status", columns, flight_records=rows)
    assert actual == [(5, 0, 2, 1, 2, 1, 14.5)]


def test_daily_traffic_uses_local_departure_and_arrival_dates(result):
    overnight = {"arrival_scheduled": "2023-10-21T00:10:00+09:00", "arrival_delay": 15}
    cancelled = {
        "flight_status": "cancelled",
        "departure_delay": 90,
        "arrival_scheduled": "soon",
    }
    columns = "icao day departures arrivals cancelled_departures late_departures late_arrivals"
    rows = make_distinct_flight_records(overnight, cancelled)
    assert result("airport_daily_traffic", columns, flight_records=rows) == [
        ("XALD", dt.date(2023, 10, 20), 2, 0, 1, 0, 0),
        ("XBIR", dt.date(2023, 10, 21), 0, 1, 0, 0, 1),
    ]


def test_departure_profile_uses_local_weekday_and_hour(result):
    sunday_night = {"departure_scheduled": "2023-10-22T23:59:00-07:00"}
    overrides = (
        {"departure_delay": 15},
        {"departure_delay": None},
        {"flight_status": "scheduled"},
    )
    rows = make_distinct_flight_records(
        *[sunday_night | override for override in overrides]
    )
    columns = "weekday hour flights late_per mean_delay"
    assert result("departure_time_profile", columns, flight_records=rows) == [
        (7, 23, 2, 50, 7.5)
    ]


def test_delays_propagate_to_next_leg_with_same_flight_number(result):
    inbound = make_distinct_flight_records(
        *[{"arrival_delay": delay} for delay in (15, 60, 14)]
    )
    outbound_overrides = {
        "departure_icao": "XBIR",
        "departure_scheduled": "2023-10-20T12:00:00-05:00",
    }
    outbound_overrides |= {"arrival_icao": "XCED", "page_id": 2}
    rows = inbound + [
        leg | outbound_overrides | {"departure_delay": d}
        for leg, d in zip(inbound, (15, 14, 0))
    ]
    columns = "icao turns late_arrivals late_after_late_per late_after_punctual_per"
    assert result("delay_propagation", columns, flight_records=rows) == [
        ("XBIR", 3, 2, 50, 0)
    ]


def test_flights_quality_report_counts_each_record_once_per_metric(result):
    rows = make_distinct_flight_records(
        {"flight_status": "unknown", "arrival_airport": None},
        {"flight_status": None, "arrival_airport": None},
        {
            "departure_delay": NAN,
            "arrival_delay": None,
            "airline_name": "empty",
            "flight_icao": "",
        },
        {"arrival_airport": "Zürich", "arrival_scheduled": "2023-02-30T00:00:00Z"},
        {"departure_scheduled": "", "airline_name": "Unknown"},
    )
    columns = "records repeated_rows unknown_status missing_airport kept filled_delay placeholder"
    columns += " stripped_name bad_schedule"
    actual = result("flights_quality_report", columns, flight_records=[*rows, rows[-1]])
    assert actual == [(6, 1, 1, 1, 4, 1, 1, 1, 1)]


def test_preferred_airport_name_breaks_ties_lexicographically(result):
    airport_codes = {"departure_icao": "Z", "arrival_icao": "Z"}
    rows = [
        make_flight_record(
            **airport_codes, departure_airport="Zürich", arrival_airport="Zurich"
        )
    ]
    columns = "name ascii_name mentions spellings preferred_name"
    actual = result("airport_name_variants", columns, flight_records=rows)
    assert actual == [
        ("Zurich", "Zurich", 1, 2, "Zurich"),
        ("Zürich", "Zrich", 1, 2, "Zurich"),
    ]


def test_landing_and_fixed_offset_dates_differ_for_one_hour_during_dst(result):
    times = [
        "10-20T05:59:59",
        "10-20T06:00",
        "10-20T06:59:59",
        "10-20T07:00",
        "11-20T06:30",
    ]
    rows = [make_flight_record(fetched_at=parse_utc(f"2023-{time}")) for time in times]
    assert result(
        "run_date_check", "landing_date fixed_date records", flight_records=rows
    ) == [
        ("2023-10-19", "2023-10-19", 1),
        ("2023-10-20", "2023-10-19", 2),
        ("2023-10-20", "2023-10-20", 1),
        ("2023-11-19", "2023-11-19", 1),
    ]


def test_live_versus_history_compares_same_month_across_all_years(result):
    landings = [("ZA", 15), ("ZA", 14), ("ZA", None), ("ZA", None), ("ZB", 15)]
    rows = [
        make_flight_record(airline_iata=c, arrival_iata="ALD", arrival_delay=d)
        for c, d in landings
    ]
    tables = {
        "flight_responses": [make_response_row(rows)],
        "monthly_delays": [
            make_monthly_row_with_counts(100, 10, month=10),
            make_monthly_row_with_counts(300, 70, month=10, year=2010),
            make_monthly_row(),
        ],
    }
    columns = "carrier live_late_per history_flights history_late_per"
    actual = result("live_versus_history", columns, **tables)
    assert actual == [("ZA", 25, 400, 20), ("ZB", 100, 0, None)]


def test_polling_gap_spans_midnight(result):
    times = ["04:59:59.999999", "05:00", "05:29", "06:30"]
    rows = [
        make_flight_record(page_id=n, fetched_at=parse_utc(f"2023-10-21T{time}"))
        for n, time in enumerate(times)
    ]
    columns = "slot_start run_date pages gap_slots"
    actual = result("feed_polling_gaps", columns, flight_records=rows * 2)
    assert [
        (run_date.day, pages, gap_slots) for _, run_date, pages, gap_slots in actual
    ] == [
        (20, 1, None),
        (20, 2, None),
        (20, 0, 2),
        (21, 0, 2),
        (21, 1, None),
    ]


def test_timetable_splits_on_weekday_pattern_change_or_missing_week(result):
    days = ["10-02", "10-08", "10-09", "10-15", "10-16", "10-30"]
    times = [
        (f"2023-{day}T08:00:00-06:00", f"2023-{day}T10:30:59-05:00") for day in days
    ]
    rows = [
        make_flight_record(flight_date=d, departure_scheduled=d, arrival_scheduled=a)
        for d, a in times
    ]
    columns = "first_day last_day weekdays days departs block_minutes"
    actual = result("flight_timetable", columns, flight_records=rows)
    assert [(first.day, last.day, *rest) for first, last, *rest in actual] == [
        (2, 15, "17", 4, "08:00", 90),
        (16, 16, "1", 1, "08:00", 90),
        (30, 30, "1", 1, "08:00", 90),
    ]


def make_related_tables() -> dict[str, list[dict]]:
    code_mapping_rows = [
        make_flight_record(airline_iata="ZA", arrival_iata=code)
        for code in ("BIX", "BIR", "")
    ]
    november_overrides = [
        {"arrival_delay": 15},
        {"arrival_delay": 14},
        {"flight_status": "cancelled"},
        {},
    ]
    november_overrides = [
        override | {"flight_date": "2023-11-01"} for override in november_overrides
    ]
    feed_rows = make_distinct_flight_records(
        {}, {"airline_icao": "NEW"}, *november_overrides
    )
    names_by_month = {
        10: "Birch, TX: New Name",
        9: "Birch, TX: Former Name",
        13: "Birch, TX: No Name",
    }
    monthly_rows = [
        make_monthly_row_with_counts(
            100, 10, year=2023, month=n, airport="BIR", airport_name=names_by_month[n]
        )
        for n in names_by_month
    ]
    return {
        "flight_responses": [make_response_row(code_mapping_rows)],
        "flight_records": feed_rows,
        "monthly_delays": monthly_rows,
    }


def test_conformed_dimensions_break_ties_by_lowest_code_and_use_latest_name(result):
    assert result(
        "conformed_dimensions",
        "kind icao iata candidates name",
        **make_related_tables(),
    ) == [
        ("airline", "NEW", None, 0, None),
        ("airline", "ZZZ", "ZA", 1, "Zephyr Air"),
        ("airport", "XALD", None, 0, None),
        ("airport", "XBIR", "BIR", 2, "New Name"),
    ]


def test_unified_history_uses_feed_only_for_unreported_months(result):
    columns = "month source arr_flights arr_cancelled arr_delay ontime_per"
    assert result("unified_monthly_history", columns, **make_related_tables()) == [
        (9, "reported", 100, 4, 3000, 90),
        (10, "reported", 100, 4, 3000, 90),
        (11, "feed", 4, 1, 15, 75),
    ]
