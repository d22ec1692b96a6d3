"""Landing directories with a Parquet snapshot per run date and a quarantine for malformed input.

Both are partitions of the same directory, ``area=snapshots`` and ``area=quarantine``. A single
write populates them, so each delivery is parsed only once without caching.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmart.sources.partitioned import PartitionedTable, rebalance, write_partitions
from flightmart.sources.tables import read_parquet

SNAPSHOTS, QUARANTINE = "snapshots", "quarantine"
PARTITION_COLUMNS = ("area", "run_date")


@dataclass(frozen=True)
class Landed:
    """The data written to a landing directory by a single run."""

    snapshots: PartitionedTable
    quarantine: PartitionedTable
    run_dates: Sequence[str]

    def accepted(self) -> DataFrame:
        """Read the snapshots for this run's dates."""
        return self.snapshots.read(self.run_dates)

    def rejected(self) -> DataFrame:
        """Read the quarantined rows for this run's dates."""
        return self.quarantine.read(self.run_dates)


def route_to_areas(df: DataFrame) -> DataFrame:
    """Assign an ``area`` and rebalance for writing. Rows with a ``reason`` are quarantined."""
    routed_df = df.withColumn(
        "area", F.nvl2("reason", F.lit(QUARANTINE), F.lit(SNAPSHOTS))
    )
    return rebalance(routed_df, *PARTITION_COLUMNS)


def get_area_table(landing_dir: str, area: str, like: DataFrame) -> PartitionedTable:
    """Return the table for a landing area, using the schema of ``like``."""
    return PartitionedTable.like(like, f"{landing_dir}/area={area}", "run_date")


def land(
    df: DataFrame,
    snapshot_columns: Sequence[str],
    run_dates: Sequence[str],
    landing_dir: str,
) -> Landed:
    """Overwrite the ``run_dates`` partitions in both areas, leaving other dates intact.

    ``snapshot_columns`` defines the snapshot schema. A delivery with no accepted rows is written
    as an empty snapshot.
    """
    snapshots = get_area_table(
        landing_dir, SNAPSHOTS, like=df.select("run_date", *snapshot_columns)
    )
    quarantine = get_area_table(landing_dir, QUARANTINE, like=df)
    with snapshots.replacing(run_dates), quarantine.replacing(run_dates):
        write_partitions(route_to_areas(df), landing_dir, PARTITION_COLUMNS)
    snapshots.create_missing(run_dates)
    return Landed(snapshots, quarantine, run_dates)


def read_snapshot(
    spark: SparkSession,
    location: str,
    run_date: dt.date | str | None,
    schema: StructType,
) -> DataFrame:
    """Read the ``run_date`` snapshot under ``location``, or ``location`` itself if no date is given.

    The partition path is read directly, so a missing date fails instead of returning no rows.
    """
    path = location if run_date is None else f"{location}/run_date={run_date}"
    return read_parquet(spark, path, schema)
