"""Compact the small files and remove the duplicate pages that polling leaves in the landed feed."""

import hashlib
import math
from collections.abc import Collection, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart import files, schemas
from flightmart.execution import run_concurrently
from flightmart.functions.measures import nan_as_null
from flightmart.plans.flights.cleaning import read_records
from flightmart.plans.flights.ingest import with_run_date
from flightmart.scratch import create_scratch_folder
from flightmart.sources.partitioned import (
    PartitionedTable,
    empty_dataframe,
    write_partitions,
)
from flightmart.sources.progress import ProgressCheckpoint, checksum
from flightmart.sources.tables import overwrite

ROWS_PER_FILE = 500_000

_STORAGE_SCHEMA = schemas.concat(
    schemas.struct(run_date=schemas.DATE), schemas.FLIGHT_RECORDS
)
_POSITION_COLUMNS = ("page_id", "pos")


class _PartitionStats(NamedTuple):
    records: int
    checksum: str
    copies: int


class LandedFeed:
    """Landing table of appended raw records, partitioned by run date. Single writer only."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = PartitionedTable(spark, path, _STORAGE_SCHEMA, "run_date")
        self._staged = f"{path}_compacting"
        # Tracks file listing hashes of compacted partitions and whether files are being replaced.
        self._progress = ProgressCheckpoint(
            spark, path, initial={"compact": {}, "replacing": False}
        )

    def deliver(self, records: DataFrame) -> None:
        """Append the records as new files, without cleaning or deduplication."""
        self._append(with_run_date(records))

    def compact(self) -> None:
        """Rewrite only the partitions that have duplicates or too many files.

        Compacted rows are staged and validated against the originals before any file is replaced.
        If a replacement was interrupted, the staged rows are first re-appended to avoid data loss.
        """
        if self._progress.value["replacing"]:
            self._append(self._spark.read.parquet(self._staged))
            self._progress.save(self._progress.value | {"replacing": False})
        saved_digests = self._progress.value["compact"]
        changed = [
            date
            for date, digest in self._listings().items()
            if saved_digests.get(date) != digest
        ]
        stats = _collect_partition_stats(self._table.read(changed))
        max_files = {
            date: math.ceil(stats[date].records / ROWS_PER_FILE) for date in stats
        }
        pending = [
            d
            for d in stats
            if stats[d].copies or len(self._data_files(d)) > max_files[d]
        ]
        if pending:
            self._rewrite({date: stats[date] for date in pending}, max_files)
        self._progress.save({"compact": self._listings(), "replacing": False})
        if pending:
            overwrite(empty_dataframe(self._spark, _STORAGE_SCHEMA), self._staged)

    def read(self) -> DataFrame:
        """Read the stored records, adding each partition's data file count as ``files``."""
        file_counts = {
            date: len(self._data_files(date)) for date in self._table.partitions()
        }
        return self._table.read().withColumn("files", _lookup_by_run_date(file_counts))

    def _append(self, df: DataFrame) -> None:
        df.write.parquet(self._table.path, "append", "run_date")

    def _rewrite(
        self, dates: Mapping[str, _PartitionStats], max_files: Mapping[str, int]
    ) -> None:
        staging = PartitionedTable(
            self._spark, self._staged, _STORAGE_SCHEMA, "run_date"
        )
        staging.overwrite(
            _deduplicate_and_repartition(self._table.read(dates), max_files),
            shuffle=False,
        )
        expected = {date: stats._replace(copies=0) for date, stats in dates.items()}
        if _collect_partition_stats(staging.read()) != expected:
            raise RuntimeError(
                "The compacted records differ from the stored ones, which are kept."
            )
        self._progress.save(self._progress.value | {"replacing": True})
        compacted = staging.read()

        def publish_partition(date: str) -> None:
            df = compacted.filter(F.col("run_date") == F.lit(date).cast("date"))
            write_partitions(df, self._table.path, ["run_date"])
            # A file with multiple row groups may be split across tasks, producing extra files.
            if len(self._data_files(date)) > max_files[date]:
                write_partitions(
                    _deduplicate_and_repartition(df, max_files),
                    self._table.path,
                    ["run_date"],
                )

        # Write each date separately: a single write would sort many files' rows per task and spill.
        run_concurrently(
            self._spark, [partial(publish_partition, date) for date in dates]
        )

    def _data_files(self, date: str) -> Collection[str]:
        names = files.list_child_names(self._spark, self._table.folder(date))
        return [name for name in names if not name.startswith(("_", "."))]

    def _listings(self) -> dict[str, str]:
        listings = {
            date: " ".join(self._data_files(date)) for date in self._table.partitions()
        }
        return {
            date: hashlib.sha256(text.encode()).hexdigest()
            for date, text in listings.items()
        }


def _deduplicate_and_repartition(
    df: DataFrame, max_files: Mapping[str, int]
) -> DataFrame:
    """Deduplicate and repartition records so each run date stays within its ``max_files`` limit.

    All rows of an output file go to one task. Duplicates hash to the same file, so a single
    shuffle covers both steps.
    """
    bucketed = df.withColumn(
        "_file", F.pmod(F.xxhash64(*_POSITION_COLUMNS), _lookup_by_run_date(max_files))
    )
    dedup_window = Window.partitionBy("run_date", *_POSITION_COLUMNS, "_file").orderBy(
        "fetched_at"
    )
    return (
        bucketed.repartition("run_date", "_file")
        .withColumn("_copy", F.row_number().over(dedup_window))
        .filter("_copy = 1")
        .select(df.columns)
    )


def _collect_partition_stats(df: DataFrame) -> dict[str, _PartitionStats]:
    key_counts = df.groupBy("run_date", *_POSITION_COLUMNS).count()
    duplicate_count = F.sum(F.col("count") - 1)
    stats = key_counts.groupBy("run_date").agg(
        F.count("*"), checksum(*_POSITION_COLUMNS), duplicate_count
    )
    return {str(date): _PartitionStats(*metrics) for date, *metrics in stats.collect()}


def _lookup_by_run_date(counts: Mapping[str, int]) -> Column:
    lookup_map = F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))
    return lookup_map.cast("map<string, int>")[F.col("run_date").cast("string")]


def flights_landing_compaction(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load feed records into the landing table, compact and deduplicate it, and return its rows."""
    root = output_dir or create_scratch_folder(spark)
    records = read_records(spark, data_dir)
    feed = LandedFeed(spark, f"{root}/records")
    checkpoint = ProgressCheckpoint(spark, root, initial=None)
    if (
        input_checksum := records.agg(checksum(*_POSITION_COLUMNS)).first()[0]
    ) != checkpoint.value:
        # Append pages in two batches, each of which adds its own files to every partition.
        for parity in (0, 1):
            feed.deliver(records.filter(F.pmod("page_id", F.lit(2)) == parity))
        checkpoint.save(input_checksum)
    feed.compact()
    return feed.read().withColumns(nan_as_null(schemas.FEED))
