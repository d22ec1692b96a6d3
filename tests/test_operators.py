"""Tests comparing distributed operators with brute force on data with key skew, ties and nulls."""

import re
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from flightmart.operators import joins, ranking, runs, timeline
from flightmart.scratch import materialize
from tests.compare import assert_tables_equal, values
from tests.rows import make_df

KEYS = ["hot", "hot", "a", "b", "", None]


@pytest.fixture(autouse=True)
def as_if_large(configure):
    """Disable automatic broadcast joins and partition coalescing to simulate large inputs."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


def test_lookup_is_null_safe_and_handles_hash_collisions(spark):
    # Spark's hash skips nulls, so the first two keys collide.
    keys = [("x", None), (None, "x"), (None, None), ("x", "x")]
    df = make_df(
        spark, "a string, b string, n int", [(*key, n) for n, key in enumerate(keys)]
    )
    lookup_df = df.filter("n < 3").withColumnRenamed("n", "found")
    joined_df = joins.lookup(df, lookup_df, ["a", "b"], "left")
    assert joined_df.columns == ["a", "b", "n", "found"]
    assert values(joined_df, "n", "found") == [(0, 0), (1, 1), (2, 2), (3, None)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 40)
    skewed_rows = [(key, n) for key in KEYS for n in range(50)]
    df = make_df(spark, "key string, n int", [*skewed_rows, ("c", 0)])
    lookup_df = make_df(
        spark, "key string, found int", [("hot", 1), (None, 2), ("c", 3)]
    )
    hot_keys = joins.find_hot_keys(df, ["key"])
    assert len(hot_keys) == 5
    salted_df = joins.lookup(df, lookup_df, ["key"], how, hot_keys)
    assert_tables_equal(salted_df, joins.lookup(df, lookup_df, ["key"], how))


@pytest.mark.parametrize("in_one_file", [False, True])
def test_salting_distributes_duplicate_rows_across_partitions(spark, in_one_file):
    key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(200_000, numPartitions=1 if in_one_file else 64).select(key)
    if in_one_file:
        df = materialize(df)

    def get_max_partition_rows(hot_keys: joins.HotKeys) -> int:
        joined_df = joins.lookup(df, df.distinct(), ["key"], hot=hot_keys)
        return max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))

    assert get_max_partition_rows({}) > 100_000
    assert get_max_partition_rows(joins.find_hot_keys(df, ["key"])) < 50_000


def test_row_numbers_are_consecutive_across_partitions(spark):
    rng = Random(1)
    rows = [
        (rng.choice(KEYS), value) for value in rng.sample(range(-(2**60), 2**60), 2000)
    ]
    schema = "key string, value long"
    expected = [
        (key, value, 1 + sum(k == key and v < value for k, v in rows))
        for key, value in rows
    ]
    numbered_df = ranking.with_row_number(
        make_df(spark, schema, rows), ["key"], ["value"], "number"
    )
    assert_tables_equal(numbered_df, make_df(spark, f"{schema}, number long", expected))


def generate_timeline_rows(seed: int, count: int) -> list[tuple]:
    rng = Random(seed)
    days = [-2, -1, 0, 1, 400]
    seconds = [0, 1, 5000, 86399]
    return [
        (n, rng.choice(KEYS), rng.choice(days) * 86400 + rng.choice(seconds))
        for n in range(count)
    ]


@pytest.mark.parametrize("event_count", [0, 12, 300])
def test_timeline_operators_match_brute_force(spark, event_count):
    probes = generate_timeline_rows(1, 200)
    events = generate_timeline_rows(2, event_count)
    dfs = [
        make_df(spark, "n int, key string, time long", rows)
        for rows in (probes, events)
    ]

    counts_df = timeline.count_prior_events(*dfs, ["key"], "time", "before")
    assert values(counts_df, "n", "before") == [
        (n, sum(k == key and t < time for _, k, t in events)) for n, key, time in probes
    ]
    next_events_df = timeline.join_next_event(*dfs, ["key"], "time", ["n"], "next")
    assert values(next_events_df, "n", "next") == [
        (n, min(((t, m) for m, k, t in events if k == key and t > time), default=None))
        for n, key, time in probes
    ]


@pytest.mark.parametrize(("hot_key_rows", "hot_count"), [(0, 5), (120, 1), (10_000, 0)])
def test_next_event_is_independent_of_hot_key_threshold(
    spark, monkeypatch, hot_key_rows, hot_count
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    probes = generate_timeline_rows(1, 100) * 2
    events = generate_timeline_rows(2, 300)
    dfs = [
        make_df(spark, "n int, key string, time long", rows)
        for rows in (probes, events)
    ]
    hot_keys = joins.find_hot_keys(dfs[0].union(dfs[1]), ["key"])
    assert len(hot_keys) == hot_count
    next_events_df = timeline.join_next_event(
        *dfs, ["key"], "time", ["n"], "next", hot_keys
    )
    assert values(next_events_df, "n", "next") == [
        (n, min(((t, m) for m, k, t in events if k == key and t > time), default=None))
        for n, key, time in sorted(probes)
    ]


def test_hot_keys_are_excluded_from_per_key_window(spark, monkeypatch, plan_of):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 75)
    df = materialize(
        make_df(spark, "n int, key string, time long", generate_timeline_rows(1, 300))
    )
    [key_hash] = hot_keys = joins.find_hot_keys(df, ["key"])

    def get_per_key_subplan() -> str:
        plan = plan_of(
            timeline.join_next_event(df, df, ["key"], "time", ["n"], "next", hot_keys)
        )
        return plan.partition("REPARTITION_BY_COL")[2]

    assert re.search(
        rf"NOT \(xxhash64\(key#\d+, 42\) = {key_hash}\)", get_per_key_subplan()
    )
    monkeypatch.setattr(timeline, "SALTED_KEYS", 1)
    assert not get_per_key_subplan()


@pytest.mark.parametrize("hot_key_rows", [0, 150, 10_000])
def test_run_starts_are_independent_of_hot_key_threshold(
    spark, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_key_rows)
    rng = Random(1)
    rows = [
        (rng.choice(KEYS), n, rng.choice(["x", "x", "y", None])) for n in range(600)
    ]
    expected = []
    for key in set(KEYS):
        group = [row for row in rows if row[0] == key]
        run_starts = [next(run) for _, run in groupby(group, lambda row: row[2])]
        padded = [(None,) * 3, *run_starts, (None,) * 3]
        expected += [
            (*row, padded[n][2], n + 1, padded[n + 2][1])
            for n, row in enumerate(run_starts)
        ]

    schema = "key string, time int, value string"
    actual_df = runs.find_run_starts(
        make_df(spark, schema, rows + rows[:50]), ["key"], ["time"], "value"
    )
    assert_tables_equal(
        actual_df,
        make_df(spark, f"{schema}, previous string, run long, until int", expected),
    )
