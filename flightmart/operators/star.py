"""Dimension and surrogate key helpers shared by the monthly and flight star schemas.

All dimensions of a star schema are built together in one *members* table, with one row per
dimension and distinct attribute tuple, and nulls in the other dimensions' columns. This takes one
scan and one sort regardless of the number of dimensions.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.blocks import BLOCK_COLUMN, Blocks
from flightmart.operators.joins import lookup, disable_broadcast
from flightmart.operators.ranking import with_row_number


@dataclass(frozen=True)
class Dimension:
    """A dimension's short name, table name, attribute columns and optional surrogate key.

    A dimension is ``large`` if its cardinality grows with the fact table.
    """

    name: str
    table: str
    columns: tuple[str, ...]
    key: str | None = None
    large: bool = False

    def of(self, members: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
        """Extract this dimension's table from ``members`` after surrogate keys are assigned."""
        key = [F.col("dim_key").alias(self.key)] if self.key else []
        return members.filter(F.col("dimension") == self.name).select(
            *scope, *self.columns, *key
        )


def attribute_columns(dimensions: Sequence[Dimension]) -> list[str]:
    """Return the distinct attribute column names across all dimensions."""
    return list(
        dict.fromkeys(name for dimension in dimensions for name in dimension.columns)
    )


def distinct_members(
    df: DataFrame,
    dimensions: Sequence[Dimension],
    position: Column | None = None,
    scope: Sequence[str] = (),
    blocks: Blocks | None = None,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Return distinct members with their row ``count`` and minimum ``position`` as ``first_seen``.

    Null is treated as a regular value. Each combination of ``scope`` values is a separate star
    schema. If ``blocks`` is given, each member also lists the blocks that contain its rows. If
    ``stored`` is given, each member's existing surrogate key is returned as ``stored_key``. Both
    are computed in the same shuffle.
    """
    columns = attribute_columns(dimensions)

    def select_by_dimension(expr: Callable[[Dimension], Column | str]) -> Column:
        cases = [
            F.when(F.grouping_id() == _grouping_id(d, columns), expr(d))
            for d in dimensions
        ]
        return F.coalesce(*cases)

    def get_stored_key(dimension: Dimension) -> Column:
        return F.max(F.when(F.col("_stored_in") == dimension.name, F.col("dim_key")))

    df = df.withColumn("first_seen", F.lit(0) if position is None else position)
    is_input_row, extra_aggregates = F.lit(True), []
    if blocks:
        df = df.withColumn(BLOCK_COLUMN, blocks.number)
        extra_aggregates.append(blocks.occurrences())
    if stored is not None:
        stored = stored.withColumnRenamed("dimension", "_stored_in")
        df = df.unionByName(stored, allowMissingColumns=True)
        is_input_row = F.isnull("_stored_in")
        extra_aggregates.append(select_by_dimension(get_stored_key).alias("stored_key"))
    return (
        df.groupingSets([[*scope, *d.columns] for d in dimensions], *scope, *columns)
        .agg(
            select_by_dimension(lambda dimension: dimension.name).alias("dimension"),
            F.count_if(is_input_row).alias("count"),
            F.min("first_seen").alias("first_seen"),
            *extra_aggregates,
        )
        .filter(F.col("count") > 0)
    )


def assign_surrogate_keys(
    members: DataFrame, order: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``dim_key``, which numbers each dimension's members from 1 without gaps."""
    return with_row_number(members, ["dimension", *scope], order, "dim_key")


def union_dimensions(tables: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Union dimension tables that have surrogate keys into a single members table."""
    member_dfs = [
        table.withColumnRenamed(d.key, "dim_key").withColumn("dimension", F.lit(d.name))
        for d, table in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), member_dfs
    )


def attach_keys(
    df: DataFrame,
    tables: Mapping[Dimension, DataFrame],
    scope: Sequence[str] = (),
    blocks: Blocks | None = None,
) -> DataFrame:
    """Look up and add each row's surrogate key for every dimension that has one.

    Given the ``blocks`` used to build the members, the rows are shuffled once for all dimensions
    and stay partitioned by block. The tables must then include the members' ``blocks`` column.
    """
    if blocks:
        df = blocks.gather(df)
    for dimension, table in tables.items():
        join_keys = [*scope, *dimension.columns]
        if blocks and dimension.key:
            df = lookup(df, blocks.deliver(table), join_keys, within=BLOCK_COLUMN)
        elif dimension.large:
            df = lookup(df, disable_broadcast(table), join_keys)
        elif dimension.key:
            df = lookup(df, table, join_keys)
    return df.drop(BLOCK_COLUMN)


def join_dimensions(
    facts: DataFrame, tables: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Join dimension attributes onto the fact rows by surrogate key."""
    for dimension, table in tables.items():
        facts = lookup(facts, table, [dimension.key])
    return facts


def _grouping_id(dimension: Dimension, columns: Sequence[str]) -> int:
    """Return Spark's grouping ID for a dimension: one bit per column, set if it is excluded."""
    return int(
        "".join("0" if name in dimension.columns else "1" for name in columns), 2
    )
