"""Crash-safe upserts into partitioned Parquet tables."""

import json
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightmart import files
from flightmart.scratch import materialize, scratch_scope
from flightmart.sources.partitioned import PartitionedTable, collect_partition_values

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]
PartitionSelector = Callable[[DataFrame], list[str]]


class MergedTable:
    """A single-writer table that supports batch upserts.

    Only the affected partitions are read and rewritten. Their new contents are staged in
    ``pending/`` and then copied to ``rows/``, which any Parquet reader can query. An interrupted
    copy loses no data, because the next merge completes it first. ``applied/`` holds a marker for
    each committed batch.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, partition_column: str
    ):
        self.rows = PartitionedTable(spark, f"{root}/rows", schema, partition_column)
        self._spark = spark
        self._applied = f"{root}/applied"
        self._pending = f"{root}/pending"
        self._manifest = f"{root}/pending/_manifest.json"

    def is_started(self) -> bool:
        """Return whether at least one batch has been committed."""
        return files.find_any_child(self._spark, self._applied) is not None

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: MergeFunction,
        batch_id: int | str | None = None,
        partition_selector: PartitionSelector | None = None,
    ) -> list[str]:
        """Merge a batch and return the affected partitions.

        Args:
            changes_df: the batch, reduced to the rows that would be written to an empty table.
            merge_fn: computes the new partition contents from the existing rows and the changes.
            batch_id: idempotency key; the batch is skipped if this ID was already applied. Can be
                omitted if ``merge_fn`` is idempotent.
            partition_selector: returns the partitions that the changes can affect. Defaults to
                the partitions present in ``changes_df``.
        """
        batch_key = uuid4().hex if batch_id is None else str(batch_id)
        if not self.is_started():
            self.rows.overwrite(changes_df)
            self._mark_applied(batch_key)
            return self.rows.partitions()
        self._publish_pending()
        with scratch_scope():
            changes_df = materialize(changes_df)
            partitions = (
                partition_selector(changes_df)
                if partition_selector
                else collect_partition_values(changes_df, self.rows.column)
            )
            if partitions and not self._is_applied(batch_key):
                self._stage(
                    merge_fn(self.rows.read(partitions), changes_df),
                    batch_key,
                    partitions,
                )
                self._publish_pending()
        return partitions

    def _stage(
        self, merged_df: DataFrame, batch_key: str, partitions: list[str]
    ) -> None:
        merged_df.write.mode("overwrite").parquet(self._pending)
        manifest = json.dumps({"batch": batch_key, "partitions": partitions})
        files.write_text(self._spark, self._manifest, manifest)

    def _publish_pending(self) -> None:
        try:
            manifest = json.loads(files.read_text(self._spark, self._manifest))
        except json.JSONDecodeError:
            # A missing or truncated manifest means staging never finished, so rows/ is unchanged.
            return
        if not self._is_applied(manifest["batch"]):
            merged_df = self._spark.read.schema(self.rows.schema).parquet(self._pending)
            self.rows.replace(merged_df, manifest["partitions"])
            self._mark_applied(manifest["batch"])

    def _is_applied(self, batch_key: str) -> bool:
        return files.exists(self._spark, f"{self._applied}/{batch_key}")

    def _mark_applied(self, batch_key: str) -> None:
        files.write_text(self._spark, f"{self._applied}/{batch_key}")
