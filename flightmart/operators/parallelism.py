"""Helpers for evaluating expensive expressions once per row and in parallel across all cores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pushdown_barrier(expr: Column) -> Column:
    """Wrap ``expr`` in a generator to block filter pushdown.

    The optimizer inlines an expression into every filter that references its column, which would
    parse the same text repeatedly. Filters on a generator's output cannot be pushed below it.
    """
    return F.explode(F.array(expr))


def repartition_scan(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition by ``columns`` into one partition per input split or core, whichever is more."""
    return df.repartition(max(_num_partitions(df), _default_parallelism(df)), *columns)


def ensure_parallelism(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a scan only if it would leave most cores idle. Large scans are not shuffled."""
    return (
        repartition_scan(df, *columns)
        if 2 * _num_partitions(df) < _default_parallelism(df)
        else df
    )


def _num_partitions(df: DataFrame) -> int:
    return df.rdd.getNumPartitions()


def _default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism
