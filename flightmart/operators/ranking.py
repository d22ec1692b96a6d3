"""Select and rank rows per group without shuffling an entire group to a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.joins import lookup
from flightmart.scratch import materialize

Order = Sequence[Column | str]


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the first row of each group by ``order``, optionally selecting only ``columns``."""
    return _select_per_group(df, keys, order, columns or df.columns, F.min_by)


def last_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the last row of each group by ``order``, optionally selecting only ``columns``."""
    return _select_per_group(df, keys, order, columns or df.columns, F.max_by)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``place``.

    For a small limit, Spark applies the limit per group in each task before the shuffle. Above
    its window group limit threshold it would shuffle whole groups, so ``with_row_number`` is used.
    """
    if limit <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        ranked = df.withColumn("place", row_number)
    else:
        ranked = with_row_number(df, keys, order, "place")
    return ranked.filter(F.col("place") <= limit).withColumn(
        "place", F.col("place").cast("int")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group, sorted by ``order``.

    A range sort produces evenly sized partitions regardless of group skew, and each partition
    numbers its own rows. Only the row counts go through a window, to compute partition offsets.
    The sorted rows are materialized first so that a retry cannot move a row to another partition.
    """
    # Break ties by source partition ID so that identical rows can still span several partitions.
    sorted_df = df.orderBy(*keys, *order, F.spark_partition_id())
    id_columns = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    partitioned = materialize(sorted_df.withColumns(id_columns))
    stats = partitioned.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_serial").alias("_last_serial")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = stats.select(
        *keys, "_slice", (running_count - F.col("_last_serial")).alias("_shift")
    )
    return (
        lookup(partitioned, materialize(offsets), [*keys, "_slice"])
        .withColumn(name, F.col("_serial") + F.col("_shift"))
        .drop("_slice", "_serial", "_shift")
    )


def _select_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    columns: Sequence[str],
    aggregate: Callable[[Column, Column], Column],
) -> DataFrame:
    # Partial aggregation shuffles only one row per group and task. The aggregate sorts by its
    # grouping columns, so a leading hash avoids comparing long, similar strings.
    values = F.struct(*[name for name in columns if name not in keys])
    return (
        df.groupBy(F.xxhash64(*keys), *keys)
        .agg(aggregate(values, F.struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
        .select(*columns)
    )
