"""A partitioned table for streaming appends, with compaction to bound the file count."""

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmart import files, schemas
from flightmart.execution import run_concurrently
from flightmart.operators.joins import lookup, disable_broadcast
from flightmart.scratch import materialize
from flightmart.sources.partitioned import (
    PartitionedTable,
    append_batch,
    empty_dataframe,
    collect_partition_values,
    rebalance,
    write_partitions,
)
from flightmart.sources.progress import ProgressCheckpoint

# A partition with this many batch directories is compacted before the next append.
MAX_BATCHES = 16


class BatchLog:
    """A log of replayable batches, stored in one directory per partition and batch ID.

    If ``replace_by`` is set, a batch's rows supersede all earlier rows with the same key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        column: str,
        replace_by: Sequence[str] = (),
    ):
        log_schema = schemas.concat(schema, schemas.struct(batch_id=schemas.LONG))
        self._spark = spark
        self._schema = schema
        self._replace_by = replace_by
        self._table = PartitionedTable(spark, path, log_schema, column)
        self._staged = PartitionedTable(spark, f"{path}_compacting", log_schema, column)
        self._compacting = ProgressCheckpoint(spark, path, initial=[])
        self._finish_compaction()

    def prepare(self, batch: DataFrame, batch_id: int) -> list[str]:
        """Return the existing partitions that a batch touches, compacting them if needed.

        Compaction replaces files, so call this before reading from the log for the batch.
        """
        if not (existing := set(self._table.partitions())):
            return []
        partitions = sorted(
            existing.intersection(collect_partition_values(batch, self._table.column))
        )
        if to_compact := [
            value for value in partitions if self._batches(value) >= MAX_BATCHES
        ]:
            compacted_df = self.read(to_compact, before=batch_id)
            self._staged.overwrite(
                compacted_df.withColumn("batch_id", F.lit(batch_id - 1).cast("long"))
            )
            self._compacting.save(to_compact)
            self._finish_compaction()
        return partitions

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch, overwriting any previous attempt with the same ID."""
        column = self._table.column
        append_batch(rebalance(df, column), self._table.path, [column], batch_id)

    def read(
        self, partitions: Collection[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current rows of the given partitions, or their state prior to batch ``before``."""
        df = self._table.read(partitions)
        if before is not None:
            df = df.filter(F.col("batch_id") < before)
        if self._replace_by:
            latest_df = df.groupBy(*self._replace_by).agg(
                F.max("batch_id").alias("batch_id")
            )
            df = lookup(
                df, disable_broadcast(latest_df), latest_df.columns, "left_semi"
            )
        return df.drop("batch_id")

    def matching(
        self, batch: DataFrame, batch_id: int, keys: Sequence[str]
    ) -> DataFrame:
        """Call ``prepare`` and return the earlier rows whose ``keys`` hash occurs in the batch.

        The hashes are materialized first so that Spark knows their size. For a small batch, it can
        then filter the log with a broadcast join instead of shuffling it.
        """
        if not (partitions := self.prepare(batch, batch_id)):
            return empty_dataframe(self._spark, self._schema)
        hashes_df = materialize(
            batch.select(F.xxhash64(*keys).alias("_key")).distinct()
        )
        previous_df = self.read(partitions, before=batch_id)
        return previous_df.join(
            hashes_df, F.xxhash64(*keys) == F.col("_key"), "left_semi"
        )

    def _batches(self, value: str) -> int:
        names = files.list_child_names(self._spark, self._table.folder(value))
        return sum(name.startswith("batch_id=") for name in names)

    def _finish_compaction(self) -> None:
        """Copy the staged partitions into the table. Safe to retry after an interruption."""

        def publish_partition(value: str) -> None:
            df = self._staged.read([value]).drop(self._table.column)
            write_partitions(
                df, self._table.folder(value), ["batch_id"], keep_others=False
            )

        if self._compacting.value:
            run_concurrently(
                self._spark,
                [partial(publish_partition, value) for value in self._compacting.value],
            )
            self._compacting.save([])
