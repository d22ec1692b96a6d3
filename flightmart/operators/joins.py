"""The many-to-one lookup join used by every job, with hot key detection and salting."""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key with more rows than this is worth spreading over several tasks.
HOT_KEY_ROWS = 50_000
# Maximum number of keys to salt. Any other key holds under a thousandth of the rows, and adaptive
# query execution (AQE) splits it if that is still too much for one task.
SALTED_KEYS = 1000
# Salt buckets are hashed to tasks, so several per task are needed to balance the load. Each bucket
# costs one copy of a lookup row, so replication is bounded by the task count, not the data size.
_PIECES_PER_TASK, _MIN_PIECE_ROWS = 8, 1000

# Maps each hot key's hash to its row count.
HotKeys = Mapping[int, int]


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    within: str | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which has at most one row per key, with null-safe equality.

    No broadcast hint is applied. Spark broadcasts the lookup table if it is under the session's
    threshold, and otherwise shuffles both sides. The ``hot`` keys from ``find_hot_keys`` are
    salted: their rows are spread over many tasks, and their lookup rows are replicated to each.

    The join key is a hash of the ``on`` columns, which are compared only to filter out collisions.
    A sort-merge join then sorts one number instead of several strings. This also stops adjacent
    aggregates and windows from reusing the join's shuffles, which would prevent AQE from splitting
    skewed partitions.

    If both sides were partitioned by ``repartitionById`` on ``within``, neither is reshuffled.
    """
    lookup_aliases = {name: f"_their_{name}" for name in on}
    lookup_keys = [
        F.col(lookup_aliases[name]).cast(df.schema[name].dataType) for name in on
    ]
    df = df.withColumn("_hash", F.xxhash64(*on))
    lookup_df = lookup_df.withColumnsRenamed(lookup_aliases).withColumn(
        "_hash", F.xxhash64(*lookup_keys)
    )
    if hot:
        df, lookup_df = _salt_join_keys(df, lookup_df, hot)
    # least() over booleans is a logical AND, in a form that Spark does not extract join keys from.
    keys_equal = F.least(
        F.lit(True),
        *[key.eqNullSafe(F.col(name)) for name, key in zip(on, lookup_keys)],
    )
    join_condition = (F.col("_hash") == F.col("_their_hash")) & keys_equal
    if within:
        lookup_df = lookup_df.withColumnRenamed(within, "_their_part")
        join_condition &= F.col(within) == F.col("_their_part")
    joined_df = df.join(
        lookup_df.withColumnRenamed("_hash", "_their_hash"), join_condition, how
    )
    return joined_df.drop(
        "_hash", "_their_hash", "_their_part", *lookup_aliases.values()
    )


def find_hot_keys(df: DataFrame, on: Sequence[str]) -> HotKeys:
    """Find the hot keys in ``df``. Only hashes and counts are shuffled."""
    return hot_keys_from_hashes(df.groupBy(F.xxhash64(*on).alias("hash")).count())


def hot_keys_from_counts(key_counts: DataFrame, on: Sequence[str]) -> HotKeys:
    """Find the hot keys in a DataFrame that already has one row per key with its ``count``."""
    return hot_keys_from_hashes(
        key_counts.select(F.xxhash64(*on).alias("hash"), "count")
    )


def hot_keys_from_hashes(hash_counts: DataFrame) -> HotKeys:
    """Find the hot keys in a DataFrame that already has each key's ``hash`` and ``count``."""
    sorted_hot_keys = (
        hash_counts.filter(is_hot()).select("hash", "count").orderBy(F.desc("count"))
    )
    return dict(sorted_hot_keys.take(SALTED_KEYS))


def is_hot() -> Column:
    """Return a predicate that is true when a key's row ``count`` exceeds ``HOT_KEY_ROWS``."""
    return F.col("count") > HOT_KEY_ROWS


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Force a sort-merge join for a table that grows with the fact data.

    Spark estimates a Parquet table's size from its compressed files, which can be a small fraction
    of the memory needed to broadcast it.
    """
    return df.hint("merge")


def origin(df: DataFrame) -> Column:
    """Return a per-row hash for salting that, unlike a random value, is stable across retries.

    It hashes the partition id and the Parquet row index, so it also distinguishes exact
    duplicates. Before a chain of salted lookups, store it in a column named ``_origin``.
    """
    if "_origin" in df.columns:
        return F.col("_origin")
    # Fall back to the column values if the rows are not read directly from Parquet.
    return F.xxhash64(F.spark_partition_id(), *(file_row_index(df) or df.columns))


def file_row_index(df: DataFrame) -> list[Column]:
    """Return the Parquet row index column in a list, or ``[]`` if not a direct Parquet scan."""
    try:
        index_cols = [df.metadataColumn("_metadata")["row_index"]]
        df.select(index_cols)
    except AnalysisException:
        return []
    return index_cols


def _salt_join_keys(
    df: DataFrame, lookup_df: DataFrame, hot: HotKeys
) -> tuple[DataFrame, DataFrame]:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_bucket = max(
        _MIN_PIECE_ROWS, sum(hot.values()) // (_PIECES_PER_TASK * num_partitions)
    )
    bucket_counts = [2 + count // rows_per_bucket for count in hot.values()]
    key_hash = F.col("_hash")
    buckets_by_hash = F.map_from_arrays(F.lit(list(hot)), F.lit(bucket_counts))
    num_buckets = F.when(key_hash.isin(*hot), buckets_by_hash[key_hash]).otherwise(1)
    salt = F.pmod(origin(df), num_buckets)
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        df.withColumn("_hash", key_hash.bitwiseXOR(salt)),
        replicated_df.withColumn("_hash", key_hash.bitwiseXOR(F.col("_salt"))).drop(
            "_salt"
        ),
    )
