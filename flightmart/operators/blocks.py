"""Partition rows into evenly sized blocks so that a chain of joins does not reshuffle them.

Rows are shuffled once, into their block. A lookup table derived from them records the blocks in
which each key occurs, and is replicated only to those blocks. The replicated table therefore never
has more rows than the input, and hot keys are distributed like any other key.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.joins import file_row_index

BLOCK_COLUMN = "_block"
# Target rows per block, small enough for the keys to fit in a task's hash tables.
BLOCK_ROWS = 300_000
# Each block costs one bitmap bit per key. Past this limit, blocks grow and use a sort-merge join.
MAX_BLOCKS = 2048
_MIN_BLOCK_ROWS, _WORD_BITS = 5000, 64


@dataclass(frozen=True)
class Blocks:
    """A partitioning into ``count`` blocks of about ``size`` rows; ``number`` is the block id."""

    number: Column
    count: int
    size: int

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        group_key: Column,
        group_sizes: Mapping[int, int],
        scatter: Sequence[str],
    ) -> "Blocks":
        """Assign rows to evenly sized blocks in ``group_key`` order, using ``group_sizes``.

        A group that spans several blocks is distributed by a hash of the ``scatter`` columns and
        the file row index, which distinguishes exact duplicates and is stable across scans.
        """
        total_rows = sum(group_sizes.values())
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_waves = math.ceil(total_rows / (BLOCK_ROWS * num_cores))
        num_blocks = min(
            num_waves * num_cores,
            math.ceil(total_rows / min(BLOCK_ROWS, _MIN_BLOCK_ROWS)),
            MAX_BLOCKS,
        )
        if num_blocks <= 1:
            return cls(F.lit(0), 1, total_rows)
        groups, counts = map(list, zip(*sorted(group_sizes.items())))
        group_offset, group_size = (
            F.map_from_arrays(F.lit(groups), F.lit(values))[group_key]
            for values in ([0, *accumulate(counts[:-1])], counts)
        )
        position = group_offset + F.pmod(
            F.xxhash64(*scatter, *file_row_index(df)), group_size
        )
        return cls(
            F.zeroifnull(F.floor(position * num_blocks / total_rows).cast("int")),
            num_blocks,
            total_rows // num_blocks,
        )

    def occurrences(self) -> Column:
        """Return an aggregate that collects ``BLOCK_COLUMN`` values into a ``blocks`` bitmap."""
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.col(BLOCK_COLUMN) % _WORD_BITS
        )
        bitmap_words = [
            F.bit_or(
                F.when(
                    F.col(BLOCK_COLUMN).between(start, start + _WORD_BITS - 1), bit_mask
                ).otherwise(0)
            )
            for start in range(0, self.count, _WORD_BITS)
        ]
        return F.array(*bitmap_words).alias("blocks")

    def gather(self, df: DataFrame) -> DataFrame:
        """Add ``BLOCK_COLUMN`` and repartition by it, with one partition per block."""
        return df.withColumn(BLOCK_COLUMN, self.number).repartitionById(
            self.count, BLOCK_COLUMN
        )

    def deliver(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row to the partitions in its ``blocks`` for a co-partitioned join."""
        bit_positions = F.sequence(F.lit(0), F.lit(min(self.count, _WORD_BITS) - 1))
        return (
            lookup_df.select("*", F.posexplode("blocks").alias("_word", "_bits"))
            .filter("_bits != 0")
            .withColumn("_bit", F.explode(bit_positions))
            .filter(F.getbit("_bits", "_bit") == 1)
            .withColumn(BLOCK_COLUMN, F.col("_word") * _WORD_BITS + F.col("_bit"))
            .drop("blocks", "_word", "_bits", "_bit")
            .repartitionById(self.count, BLOCK_COLUMN)
            .hint("shuffle_hash" if self.size <= BLOCK_ROWS else "merge")
        )
