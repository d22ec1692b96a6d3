"""Test parsing and landing of feed responses. The malformed response bodies are synthetic."""

import json
from random import Random

import pytest

from flightmart.plans.flights.ingest import extract_daily_records, land_responses
from flightmart.plans.flights.quality import audit_responses
from flightmart.schemas import FEED, FLIGHT_RESPONSES
from tests.compare import assert_tables_equal, values
from tests.rows import (
    parse_utc,
    make_response_body,
    make_df,
    make_flight_record,
    records,
)


def make_responses_df(spark, *bodies: str | None, fetched: str = "2023-10-20T20:00"):
    return make_df(
        spark,
        FLIGHT_RESPONSES,
        [(i, parse_utc(fetched), body) for i, body in enumerate(bodies)],
    )


def test_json_round_trip_preserves_values_and_order(spark, tmp_path):
    rows = [
        make_flight_record(pos=pos, **{column: None})
        for pos, column in enumerate(FEED.names)
    ]
    rows.append(
        make_flight_record(
            pos=len(rows), arrival_airport='Zü"ri\\ch\n🛫', arrival_delay=0.1 + 0.2
        )
    )
    responses_df = make_responses_df(
        spark,
        make_response_body(rows),
        make_response_body(rows, indent=2, ensure_ascii=False),
    )
    accepted_df = land_responses(responses_df, str(tmp_path)).accepted()
    columns = ["pos", *FEED.names]
    assert_tables_equal(
        accepted_df.select(columns), records(spark, *rows * 2).select(columns)
    )


def test_schema_mismatch_does_not_affect_other_records(spark, tmp_path):
    body = """{"data": [5, null, [], {"departure": "x", "flight": {"icao": "A1"}},
               {"arrival": {"delay": "soon"}, "flight": {"icao": "A2"}}]}"""
    accepted_df = land_responses(
        make_responses_df(spark, body), str(tmp_path)
    ).accepted()
    assert values(accepted_df, "pos", "flight_icao") == list(
        enumerate([None, None, None, "A1", "A2"])
    )


def test_accepts_only_valid_json_objects_with_a_data_array(spark, tmp_path):
    expected = {
        ' {"data": [{}]}\n': "ok",
        '{"error": "x", "data": [{}]}': "ok",
        '{"data": []}': "empty",
        "{}": "no_data",
        '{"data": null}': "no_data",
        '{"data": {"a": [1]}}': "no_data",
        '{"data": "[]"}': "no_data",
        '{"Data": [{}]}': "no_data",
        '{"data": [{}]': "malformed",
        '{"data": [{}], "more": "cut': "malformed",
        '{"data": [{}]}}': "malformed",
        '{"data": [{}]}{"data": []}': "malformed",
        '{"data": [{},]}': "malformed",
        '{"data": [{}]},"pagination": {"limit": 100}': "malformed",
        '{"data": [{}]},{"data": [{}]}': "malformed",
        '{"data": [{}]},{"seal": "0"}],"x": [1': "malformed",
        '{}],"parts": [{},{"data": [{}]}': "malformed",
        "{'data': [{}]}": "malformed",
        '[{"data": [{}]}]': "malformed",
        "null": "malformed",
        "": "malformed",
        None: "malformed",
    }
    responses_df = make_responses_df(spark, *expected)
    outcomes = list(enumerate(expected.values()))
    assert values(audit_responses(responses_df), "response_id", "outcome") == outcomes
    landed = land_responses(responses_df, str(tmp_path))
    assert values(landed.accepted(), "response_id") == [0, 1]
    assert values(landed.rejected(), "response_id", "reason") == outcomes[3:]


def test_fuzzed_body_classification_matches_python_json_parser(spark):
    def classify_with_python(body: str) -> tuple[str, int]:
        try:
            data = json.loads(body).get("data")
        except (ValueError, AttributeError):
            return "malformed", 0
        if not isinstance(data, list):
            return "no_data", 0
        return "ok" if data else "empty", len(data)

    valid_body = r'{"a": {"b": [-1.5e3, true]}, "data": [{"c": "\u00e9\n"}, null, 20], "z": "\""}'
    rng = Random(1)
    bodies = [valid_body[:length] for length in range(len(valid_body) + 1)]
    for _ in range(3000):
        start = rng.randrange(len(valid_body) + 1)
        inserted = rng.choice(["", *'{}[]",:\\/ \n0e.x'])
        bodies.append(
            valid_body[:start] + inserted + valid_body[start + rng.randrange(3) :]
        )
    audit_df = audit_responses(make_responses_df(spark, *bodies))
    audit_rows = values(audit_df, "response_id", "outcome", "records")
    assert {bodies[i]: tuple(rest) for i, *rest in audit_rows} == {
        body: classify_with_python(body) for body in bodies
    }


def test_reingesting_a_run_date_overwrites_only_that_date(spark, tmp_path):
    land_responses(
        make_responses_df(
            spark,
            make_response_body([make_flight_record()]),
            fetched="2023-10-19T20:00",
        ),
        str(tmp_path),
    )
    land_responses(
        make_responses_df(
            spark, make_response_body([make_flight_record(), make_flight_record()])
        ),
        str(tmp_path),
    )
    landed = land_responses(
        make_responses_df(spark, make_response_body([])), str(tmp_path)
    )
    assert list(map(str, values(landed.snapshots.read(), "run_date"))) == ["2023-10-19"]


def test_limit_applies_to_snapshot_but_not_quarantine(spark, tmp_path):
    later_record = make_flight_record(flight_date="2023-10-21")
    earlier_record = make_flight_record(flight_date="2023-10-19")
    responses_df = make_responses_df(
        spark,
        make_response_body([later_record, earlier_record]),
        make_response_body([earlier_record, earlier_record]),
        "",
        "",
        "",
    )
    landed = land_responses(responses_df, str(tmp_path), limit=2)
    assert values(landed.accepted(), "response_id", "pos") == [(0, 1), (1, 0)]
    assert landed.rejected().count() == 3


@pytest.mark.parametrize("limit", [3, 1200])
def test_daily_extract_returns_first_records_up_to_limit(spark, limit):
    rows = [make_flight_record(pos=pos) for pos in range(1500)] + [
        make_flight_record(pos=1500, flight_date=None)
    ]
    extract_df = extract_daily_records(records(spark, *rows), limit)
    assert values(extract_df, "place", "pos") == list(
        enumerate([1500, *range(limit - 1)], start=1)
    )
