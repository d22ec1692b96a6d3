"""Partitioned Parquet tables with idempotent partition overwrites."""

from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmart import files


def collect_partition_values(df: DataFrame, column: str) -> list[str]:
    """Collect the sorted distinct values of a partition column, formatted as in directory names.

    Partition columns hold days or years, so the result is bounded by date range, not row count.
    """
    values_df = df.select(column).distinct().select(F.col(column).cast("string"))
    return sorted(value for (value,) in values_df.collect())


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).filter(F.lit(False))


def rebalance(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance for writing: small partitions produce one file, large ones are split across tasks."""
    return df.hint("rebalance", *columns)


def write_partitions(
    df: DataFrame, path: str, partition_columns: Sequence[str], keep_others: bool = True
) -> None:
    """Overwrite the partitions present in ``df``, or the whole table if ``keep_others`` is false."""
    writer = df.write.partitionBy(*partition_columns).mode("overwrite")
    writer.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    ).parquet(path)


def append_batch(
    df: DataFrame, path: str, partition_columns: Sequence[str], batch_id: int
) -> None:
    """Append rows in ``batch_id`` subpartitions, which are overwritten if the batch is replayed."""
    write_partitions(
        df.withColumn("batch_id", F.lit(batch_id)),
        path,
        [*partition_columns, "batch_id"],
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by ``column``, which must not be null."""

    spark: SparkSession
    path: str
    schema: StructType
    column: str

    @classmethod
    def like(cls, df: DataFrame, path: str, column: str) -> "PartitionedTable":
        """Return the table at ``path``, using the schema of ``df``."""
        return cls(df.sparkSession, path, df.schema, column)

    def partitions(self) -> list[str]:
        """List the existing partition values in sorted order."""
        prefix = f"{self.column}="
        names = files.list_child_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in the others."""
        selected = [
            value
            for value in self.partitions()
            if partitions is None or value in partitions
        ]
        if not selected:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self.folder, selected)).select(self.schema.names)

    def overwrite(self, df: DataFrame, shuffle: bool = True) -> None:
        """Overwrite the entire table with ``df``. For ``shuffle``, see ``replace``."""
        output_df = rebalance(df, self.column) if shuffle else df
        write_partitions(output_df, self.path, [self.column], keep_others=False)

    def replace(
        self, df: DataFrame, partitions: Collection[str] = (), shuffle: bool = True
    ) -> None:
        """Overwrite only the partitions present in ``df`` or listed in ``partitions``.

        Disable ``shuffle`` if the rows are already clustered by partition in evenly sized tasks.
        """
        output_df = rebalance(df, self.column) if shuffle else df
        with self.replacing(partitions):
            write_partitions(output_df, self.path, [self.column])

    @contextmanager
    def replacing(self, partitions: Collection[str]) -> Iterator[None]:
        """Truncate any of the given partitions that are not overwritten inside the block.

        Dynamic partition overwrite leaves stale data in partitions that receive no rows. Spark
        never reuses file names, so a remaining old file means its partition was not overwritten.
        """
        existing = set(partitions).intersection(self.partitions())
        old_files = {
            value: files.find_any_child(self.spark, self.folder(value))
            for value in existing
        }
        yield
        self._write_empty(
            value
            for value, path in old_files.items()
            if path and files.exists(self.spark, path)
        )

    def create_missing(self, partitions: Collection[str]) -> None:
        """Create any missing partitions as empty, to record that their input arrived with no rows."""
        self._write_empty(set(partitions).difference(self.partitions()))

    def folder(self, value: str) -> str:
        """Return the directory path for a partition value."""
        return f"{self.path}/{self.column}={value}"

    def _write_empty(self, partitions: Iterable[str]) -> None:
        for value in partitions:
            empty_df = empty_dataframe(self.spark, self.schema).drop(self.column)
            empty_df.write.mode("overwrite").parquet(self.folder(value))
