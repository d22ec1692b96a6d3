"""Catalog tables that serve the dashboards."""

import hashlib
import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmart import files
from flightmart.execution import run_concurrently

_STATUS = "_STATUS"
_UNFINISHED = "unfinished"
_COMPLETE = "complete"


@contextmanager
def rebuilding(spark: SparkSession, star_dir: str) -> Iterator[None]:
    """Mark a star schema as unfinished until the block exits successfully.

    An interrupted build leaves new dimensions with a stale fact table whose foreign keys reference
    the wrong dimension rows, so the warehouse refuses to load it.
    """
    files.write_text(spark, f"{star_dir}/{_STATUS}", _UNFINISHED)
    yield
    files.write_text(spark, f"{star_dir}/{_STATUS}", _COMPLETE)


@dataclass(frozen=True)
class Warehouse:
    """A catalog database whose tables are stored under ``location``.

    Each table alternates between two directories (blue-green). A load writes to the inactive one
    before updating the catalog, so readers see the old or new data but never a partial write.
    """

    spark: SparkSession
    database: str
    location: str

    def __post_init__(self):
        if not re.fullmatch(r"\w+", self.database, re.ASCII):
            raise ValueError(f"Not a database name: {self.database!r}")

    @classmethod
    def inside(cls, spark: SparkSession, output_dir: str) -> "Warehouse":
        """Return the warehouse for ``output_dir``. Each output directory has its own database."""
        digest = hashlib.sha256(
            files.qualify_path(spark, output_dir).encode()
        ).hexdigest()
        return cls(spark, f"flightmart_{digest[:16]}", f"{output_dir}/warehouse")

    def table(self, name: str) -> DataFrame:
        """Read a published table."""
        return self.spark.table(f"{self.database}.{name}")

    def has(self, name: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def load_star(self, star_dir: str, dimensions: Sequence[str], fact: str) -> None:
        """Create or replace the tables of a star schema from ``star_dir``.

        All tables are copied before any is swapped, then dimensions go first and the fact table last.
        Other tables are unaffected, and an interrupted load is safe to retry.
        """
        if files.read_text(self.spark, f"{star_dir}/{_STATUS}") == _UNFINISHED:
            raise RuntimeError(
                f"The star in {star_dir} is unfinished. Build it again first."
            )
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
            {
                "database": self.database,
                "location": files.qualify_path(self.spark, self.location),
            },
        )
        names = [*dimensions, fact]
        staged = run_concurrently(
            self.spark, [partial(self._load, star_dir, name) for name in names]
        )
        for name, (path, schema) in zip(names, staged):
            self._switch(name, path, schema)

    def describe(self, names: Sequence[str]) -> DataFrame:
        """Return ``table_name``, ``row_count`` and ``column_count`` for each given table."""
        return reduce(DataFrame.unionByName, map(self._describe, names))

    def _load(self, star_dir: str, name: str) -> tuple[str, StructType]:
        """Copy a star schema table to its inactive directory."""
        source_df = self.spark.read.parquet(
            f"{star_dir}/{name}", pathGlobFilter="*.parquet"
        )
        inactive_slot = "b" if self._live_folder(name).endswith("/a") else "a"
        path = files.qualify_path(
            self.spark, f"{self.location}/{name}_copies/{inactive_slot}"
        )
        source_df.write.mode("overwrite").parquet(path)
        return path, source_df.schema

    def _live_folder(self, name: str) -> str:
        if not self.has(name):
            return ""
        metadata = self.spark.sql(
            f"DESCRIBE EXTENDED {self.database}.{name} AS JSON"
        ).first()[0]
        return json.loads(metadata)["location"]

    def _switch(self, name: str, path: str, schema: StructType) -> None:
        qualified_name = f"{self.database}.{name}"
        if self.has(name) and self.table(name).schema == schema:
            escaped_path = re.sub(r"['\\]", r"\\\g<0>", path)
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION '{escaped_path}'"
            )
        else:
            # A schema change needs a new catalog entry. Dropping an external table keeps its files.
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
            self.spark.catalog.createTable(qualified_name, path, "parquet", schema)

    def _describe(self, name: str) -> DataFrame:
        df = self.table(name)
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).alias("column_count"),
        )
