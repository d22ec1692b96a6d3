"""As-of joins and cumulative event counts, computed without a range join.

Events and probe rows are first aggregated to one row per key and second. A running aggregate within
each day is then combined with one over the preceding days. A window partition therefore holds at
most one row per second of a day or per calendar day, even if one key has a third of all events.

This takes four shuffles. Keys known not to be hot fit in a single window partition and need one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.dates import DAY
from flightmart.operators.joins import SALTED_KEYS, HotKeys, lookup


def count_prior_events(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], time: str, name: str
) -> DataFrame:
    """Add to each probe row the count of strictly earlier events with the same key.

    Both DataFrames must have the ``keys`` columns and a non-null ``time`` in whole seconds.
    """
    return _aggregate_before(
        probes.withColumn("_second", F.col(time)),
        events.withColumns({"_second": F.col(time), name: F.lit(1)}),
        keys,
        name,
        aggregate=F.sum,
        combine=lambda left, right: F.zeroifnull(left) + F.zeroifnull(right),
    )


def join_next_event(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    ties: Sequence[str],
    name: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each probe row to the first strictly later event with the same key, with no time limit.

    The new column is a struct of the event's ``time`` and ``ties`` columns, or null if there is no
    later event. Ties within a second are broken by the ``ties`` columns in ascending order.

    ``hot`` is the result of ``find_hot_keys`` over probes and events combined. If omitted, every
    key is treated as hot.
    """
    negated_time = -F.col(time)
    return _aggregate_before(
        probes.withColumn("_second", negated_time),
        events.withColumns({"_second": negated_time, name: F.struct(time, *ties)}),
        keys,
        name,
        aggregate=F.min,
        combine=F.least,
        hot=hot,
    )


def _aggregate_before(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    column: str,
    aggregate: Callable[[str], Column],
    combine: Callable[[str, str], Column],
    hot: HotKeys | None = None,
) -> DataFrame:
    second_keys = [*keys, "_second"]
    day_keys = [*keys, "_day"]

    def agg_by(df: DataFrame, *group_keys: str) -> DataFrame:
        has_probe = F.bool_or("_probed").alias("_probed")
        return df.groupBy(*group_keys).agg(aggregate(column).alias(column), has_probe)

    def agg_preceding(
        df: DataFrame, group_keys: Sequence[str], order: str, name: str
    ) -> DataFrame:
        window = Window.partitionBy(*group_keys).orderBy(order)
        total = aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.withColumn(name, total)
            .filter("_probed")
            .select(*group_keys, order, name)
        )

    def agg_two_level(df: DataFrame) -> DataFrame:
        per_second = agg_by(df, *second_keys).withColumn(
            "_day", F.floor(F.col("_second") / DAY)
        )
        return lookup(
            agg_preceding(per_second, day_keys, "_second", "_same_window"),
            agg_preceding(agg_by(per_second, *day_keys), keys, "_day", "_other_days"),
            day_keys,
        )

    def agg_single_window(df: DataFrame) -> DataFrame:
        return agg_preceding(
            agg_by(df.repartition(*keys), *second_keys), keys, "_second", "_same_window"
        )

    probe_markers = probes.select(*second_keys, F.lit(True).alias("_probed"))
    timeline = events.select(*second_keys, column).unionByName(
        probe_markers, allowMissingColumns=True
    )
    # A hot key list that has reached its size limit may be truncated.
    if hot is None or len(hot) >= SALTED_KEYS:
        totals = agg_two_level(timeline)
    else:
        is_hot = F.xxhash64(*keys).isin(list(hot))
        non_skewed = agg_single_window(timeline.filter(~is_hot))
        totals = agg_two_level(timeline.filter(is_hot)).unionByName(
            non_skewed, allowMissingColumns=True
        )
    results = totals.select(
        *second_keys, combine("_same_window", "_other_days").alias(column)
    )
    return lookup(probes, results, second_keys).drop("_second")
