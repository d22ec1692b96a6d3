"""Detect runs of consecutive equal values (gaps and islands) in ordered groups of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.joins import is_hot, lookup, disable_broadcast
from flightmart.operators.ranking import with_row_number
from flightmart.scratch import materialize

# A lead/lag implementation. Adds _place, the row number within the group, and _neighbour, a struct
# holding one column of the row at the given offset (null if there is no such row).
_NeighbourLookup = Callable[
    [DataFrame, Sequence[str], Sequence[str], str, int], DataFrame
]


def find_run_starts(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Return the first row of each run of equal ``column`` values, using null-safe equality.

    Adds ``run`` (the 1-based run number within the group), ``previous`` (the previous run's value)
    and ``until`` (the first ``order`` column at the start of the next run).

    Non-skewed groups use a window. Hot groups use ``with_row_number`` and a self-join to find
    adjacent rows, which gives the same result while spreading the work across tasks.
    """
    group_sizes = rows.groupBy(F.xxhash64(*keys).alias("_group")).count()
    hot_groups = materialize(group_sizes.filter(is_hot()).select("_group"))
    if hot_groups.isEmpty():
        return _find_run_starts(rows, keys, order, column, _neighbours_by_window)
    hashed = rows.withColumn("_group", F.xxhash64(*keys))
    non_skewed = lookup(hashed, hot_groups, ["_group"], "left_anti").drop("_group")
    skewed = (
        lookup(hashed, hot_groups, ["_group"], "left_semi").drop("_group").distinct()
    )
    return _find_run_starts(
        non_skewed, keys, order, column, _neighbours_by_window
    ).unionByName(_find_run_starts(skewed, keys, order, column, _neighbours_by_join))


def _find_run_starts(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    column: str,
    add_neighbours: _NeighbourLookup,
) -> DataFrame:
    neighbour = F.col("_neighbour")
    run_starts = (
        add_neighbours(rows, keys, order, column, -1)
        .filter(~neighbour.eqNullSafe(F.struct(column)))
        .select(*rows.columns, neighbour[column].alias("previous"))
    )
    return add_neighbours(run_starts, keys, order, order[0], 1).select(
        *run_starts.columns,
        F.col("_place").cast("long").alias("run"),
        neighbour[order[0]].alias("until"),
    )


def _neighbours_by_window(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, offset: int
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumns(
        {
            "_place": F.row_number().over(window),
            "_neighbour": F.lead(F.struct(column), offset).over(window),
        }
    )


def _neighbours_by_join(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, offset: int
) -> DataFrame:
    numbered = with_row_number(rows, keys, order, "_place")
    shifted = numbered.select(
        *keys,
        (F.col("_place") - offset).alias("_place"),
        F.struct(column).alias("_neighbour"),
    )
    return lookup(numbered, disable_broadcast(shifted), [*keys, "_place"], "left")
