"""Test column expressions against Python's string, date and decimal handling."""

import datetime as dt
import itertools
import math
from decimal import ROUND_HALF_UP, Decimal
from random import Random
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from flightmart.functions import dates, measures, text
from tests.compare import values
from tests.rows import parse_utc, make_df


def evaluate(spark, data_type: str, inputs, *expressions) -> list:
    df = make_df(spark, f"x {data_type}", [(value,) for value in inputs])
    results = df.select(*expressions).collect()
    return [row[0] if len(expressions) == 1 else tuple(row) for row in results]


def test_label_parsing_matches_python_for_short_separator_combinations(spark):
    def parse_with_python(label: str) -> tuple:
        city, *rest = label.split(", ")
        state, name, *_ = [*(rest[0].split(": ") if rest else []), None, None]
        return city, state, name

    fragments = [", ", ": ", ",", " ", "é"]
    labels = [
        "".join(combo)
        for size in range(6)
        for combo in itertools.product(fragments, repeat=size)
    ]
    parsed_columns = text.parse_airport_label("x").values()
    assert evaluate(spark, "string", labels, *parsed_columns) == list(
        map(parse_with_python, labels)
    )


def test_rounding_is_half_up_on_decimal_representation(spark):
    rng = Random(1)
    ties = [thousandths / 1000 for thousandths in range(-20_005, 120_000, 10)]
    near_ties = [
        math.nextafter(tie, direction)
        for tie in ties[::7]
        for direction in (-math.inf, math.inf)
    ]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.randint(-4, 14) for _ in range(20_000)
    ]
    numbers = [1.005, -0.001, *ties, *near_ties, *random_values]
    expected = [
        float(Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for x in numbers
    ]
    rounded = evaluate(
        spark, "double", numbers, measures.round_two_decimals(F.col("x"))
    )
    assert rounded == expected
    assert list(map(repr, rounded[:2])) == ["1.01", "0.0"]


def test_rounding_preserves_null_and_infinity(spark):
    special_values = [None, math.inf, -math.inf]
    assert (
        evaluate(
            spark, "double", special_values, measures.round_two_decimals(F.col("x"))
        )
        == special_values
    )


@pytest.mark.parametrize("session_zone", ["UTC", "America/Denver", "Asia/Kathmandu"])
def test_run_dates_are_independent_of_session_time_zone(spark, configure, session_zone):
    configure({"spark.sql.session.timeZone": session_zone})
    starts = [
        parse_utc("1969-12-31T00:00"),
        parse_utc("2023-03-11T00:00"),
        parse_utc("2023-11-04T00:00"),
    ]
    timestamps = [
        start + dt.timedelta(minutes=30 * step)
        for start in starts
        for step in range(144)
    ]
    time_zones = [ZoneInfo("America/Denver"), dt.timezone(dt.timedelta(hours=-7))]
    run_date_columns = [
        dates.to_run_date("x"),
        dates.to_run_date("x", dates.FIXED_OFFSET),
    ]
    assert evaluate(spark, "timestamp", timestamps, *run_date_columns) == [
        tuple(timestamp.astimezone(tz).date() for tz in time_zones)
        for timestamp in timestamps
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_scheduled_times_are_parsed_strictly(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    day = dt.date(2024, 3, 1)
    midnight = int(parse_utc("2024-03-01T00:00").timestamp())
    expected = {
        "2024-03-01T00:00:00Z": (day, midnight),
        "2024-03-01T23:30:00-07:00": (day, midnight + 30 * 3600 + 1800),
        "2024-03-01T12:45:00+12:45": (day, midnight),
        "2024-03-01T24:00:00Z": (day, None),
        "2024-03-01T10:00:00+99:00": (day, None),
        "2024-03-01T10:00:00": (day, None),
        "2024-03-01": (day, None),
        "2023-02-29T10:00:00Z": (None, None),
        "0000-01-01T10:00:00Z": (None, None),
        "2024-3-1": (None, None),
        "2024/03/01": (None, None),
        " 2024-03-01": (None, None),
        "": (None, None),
        None: (None, None),
    }
    parsed = evaluate(
        spark,
        "string",
        expected,
        dates.parse_date_prefix("x"),
        dates.epoch_seconds("x"),
    )
    assert dict(zip(expected, parsed)) == expected


def test_month_index_handles_year_boundary(spark):
    months_df = make_df(spark, "year long, month long", [(2022, 12), (2023, 1)])
    next_month_df = months_df.select(
        dates.year_month(dates.month_index() + 1).alias("following")
    )
    assert values(next_month_df, "following") == [202301, 202302]
