"""Test approximate percentiles and distinct counts against exact results."""

import math
from random import Random

import pytest

from flightmart.plans.flights.sql import CLEAN_RECORDS, FLIGHTS, RUN_DATE, is_known_code
from flightmart.plans.reports import flight_numbers, routes
from tests.compare import run_duckdb_query, values
from tests.rows import parse_utc, make_flight_record, records, write_table


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write a single-route dataset with more flights than the sketches can represent exactly."""
    dataset_dir = tmp_path_factory.mktemp("crowded")
    rng = Random(1)
    rows = [
        make_flight_record(
            page_id=page_id,
            fetched_at=parse_utc(f"2023-10-{rng.randint(20, 24)}T20:00"),
            flight_icao=f"ZZZ{rng.randrange(40_000)}",
            arrival_delay=rng.expovariate(0.05) - 10,
        )
        for page_id in range(60_000)
    ]
    for part in range(3):
        write_table(dataset_dir, "flight_records", rows[part::3])
    return str(dataset_dir)


@pytest.fixture(params=["sample", "awkward", "empty", "crowded"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_delay_percentile_rank_error_is_within_one_percent(spark, data_dir):
    sql = f"""
    SELECT departure_icao, arrival_icao, list_sort(list(arrival_delay)) FROM ({FLIGHTS})
    WHERE flight_status = 'landed' AND {is_known_code("arrival_icao")} GROUP BY ALL ORDER BY 1, 2"""
    exact_rows = [
        tuple(row.values()) for row in run_duckdb_query(data_dir, sql).to_pylist()
    ]
    approx_rows = sorted(routes.route_delay_percentiles(spark, data_dir).collect())
    for row, (*route, delays) in zip(approx_rows, exact_rows, strict=True):
        assert list(row[:3]) == [*route, len(delays)]
        assert row.p50 <= row.p90 <= row.p99
        for column, quantile in routes.QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.01) * len(delays)))
            assert (
                row[column]
                in delays[min_rank - 1 : math.ceil((quantile + 0.01) * len(delays))]
            )


def test_approx_distinct_flight_counts_are_within_tolerance(spark, data_dir):
    sql = f"""
    SELECT departure_icao, period, start, count(*), count(DISTINCT flight_icao) FROM (
        SELECT *, unnest(['day', 'week', 'all']) AS period,
               unnest([{RUN_DATE}, date_trunc('week', {RUN_DATE})::DATE, NULL]) AS start
        FROM ({CLEAN_RECORDS}) WHERE {is_known_code("departure_icao")} AND {is_known_code("flight_icao")})
    GROUP BY ALL ORDER BY 1, 2, 3"""
    exact_rows = [
        tuple(row.values()) for row in run_duckdb_query(data_dir, sql).to_pylist()
    ]
    approx_rows = sorted(
        flight_numbers.airport_distinct_flights(spark, data_dir).collect()
    )
    for row, (*keys_and_count, exact_distinct) in zip(
        approx_rows, exact_rows, strict=True
    ):
        assert list(row[:4]) == keys_and_count
        assert abs(row.flight_numbers - exact_distinct) <= max(2, 0.05 * exact_distinct)


def test_sketches_have_bounded_size_and_merge_across_runs(spark, crowded_dir, tmp_path):
    flight_numbers.airport_distinct_flights(spark, crowded_dir, str(tmp_path))
    next_day_df = records(
        spark, make_flight_record(fetched_at=parse_utc("2023-10-25T20:00"))
    )
    summaries_df = flight_numbers.store_daily_summaries(
        next_day_df, f"{tmp_path}/summaries"
    )
    assert max(map(len, values(summaries_df, "sketch"))) < 10_000
    overall_df = flight_numbers.merge_summaries(summaries_df).filter("period = 'all'")
    assert values(overall_df, "records") == [60_001]
