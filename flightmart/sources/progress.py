"""Checkpoints for job state between runs, and checksums for detecting input changes."""

import json
from contextlib import suppress
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart import files


class ProgressCheckpoint:
    """A single-writer checkpoint that saves a small JSON ``value`` atomically.

    Writes alternate between two files, so an interrupted write leaves the previous version intact.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str, initial: Any):
        self._spark, self._folder = spark, checkpoint_dir
        checkpoints = [(0, initial)]
        for slot in (0, 1):
            with suppress(json.JSONDecodeError):
                checkpoints.append(json.loads(files.read_text(spark, self._path(slot))))
        self._saves, self.value = max(checkpoints, key=lambda checkpoint: checkpoint[0])

    def save(self, value: Any) -> None:
        """Save ``value`` as the latest version."""
        version = self._saves + 1
        files.write_text(
            self._spark, self._path(version % 2), json.dumps([version, value])
        )
        self._saves, self.value = version, value

    def _path(self, slot: int) -> str:
        return f"{self._folder}/_progress_{slot}.json"


def checksum(*columns: Column | str) -> Column:
    """Return an order-independent checksum aggregate that detects added, removed or changed rows."""
    hash_sum = F.sum(F.xxhash64(*columns).cast("decimal(20, 0)"))
    return F.concat_ws("_", F.count("*"), hash_sum)


def log_to_dataframe(
    spark: SparkSession, entries: list[dict], schema: str
) -> DataFrame:
    """Convert a small list of JSON-serializable job log entries to a DataFrame."""
    parsed = F.from_json(F.lit(json.dumps(entries)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
