"""Backfill one flight star schema per run date, for any date range in a single pass."""

import datetime as dt
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.execution import run_concurrently
from flightmart.plans.flights.cleaning import clean_records, read_records
from flightmart.plans.flights.ingest import with_run_date
from flightmart.plans.flights.loads import filter_by_run_date_range
from flightmart.plans.flights.star import (
    DATED_FACT_SCHEMA,
    DIMENSIONS,
    FACT_TABLE,
    join_dimension_keys,
    keyed_members,
    build_key_layout,
)
from flightmart.scratch import create_scratch_folder, scratch_scope
from flightmart.sources.partitioned import PartitionedTable
from flightmart.sources.progress import ProgressCheckpoint, checksum

_SCOPE_COLUMNS = ("run_date",)


def rebuild_daily_stars(
    records: DataFrame, stars_dir: str, between: tuple[dt.date, dt.date] | None = None
) -> DataFrame:
    """Rebuild new, changed or incomplete run dates and return the result of ``read_daily_facts``.

    If ``between`` is given, all dates in that range are rebuilt and no others. Dates are processed
    in one pass, but each gets its own dimension members and surrogate keys as if built separately.
    """
    checkpoint = ProgressCheckpoint(records.sparkSession, stars_dir, initial={})
    dated_records = with_run_date(
        filter_by_run_date_range(records, *between) if between else records
    )
    checksums = (
        dated_records.groupBy("run_date").agg(checksum(*records.columns)).collect()
    )
    pending = {
        str(day): digest
        for day, digest in checksums
        if between or checkpoint.value.get(str(day)) != digest
    }
    if pending:
        checkpoint.save(
            {
                day: digest
                for day, digest in checkpoint.value.items()
                if day not in pending
            }
        )
        _rebuild_partitions(records, sorted(pending), stars_dir)
        checkpoint.save(checkpoint.value | pending)
    return read_daily_facts(records.sparkSession, stars_dir)


def read_daily_facts(spark: SparkSession, stars_dir: str) -> DataFrame:
    """Read the fact table, excluding partially rebuilt dates because their keys may be wrong."""
    return _fact_table(spark, stars_dir).read(
        ProgressCheckpoint(spark, stars_dir, initial={}).value
    )


def _fact_table(spark: SparkSession, stars_dir: str) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{stars_dir}/{FACT_TABLE}", DATED_FACT_SCHEMA, "run_date"
    )


def _rebuild_partitions(
    records: DataFrame, run_dates: Sequence[str], stars_dir: str
) -> None:
    spark = records.sparkSession
    dates = list(map(dt.date.fromisoformat, run_dates))
    dated_records = with_run_date(
        filter_by_run_date_range(records, dates[0], dates[-1])
    )
    cleaned = clean_records(dated_records.filter(F.col("run_date").isin(dates)))

    def write_table(df: DataFrame, name: str) -> None:
        # Facts and members are already sorted by run date, so no shuffle is needed.
        table = PartitionedTable.like(df, f"{stars_dir}/{name}", "run_date")
        table.replace(df, run_dates, shuffle=False)

    with scratch_scope():
        layout = build_key_layout(cleaned, by_run_date=True)
        members = keyed_members(cleaned, layout, _SCOPE_COLUMNS)
        tables = {
            dimension: dimension.of(members, _SCOPE_COLUMNS) for dimension in DIMENSIONS
        }
        facts = join_dimension_keys(cleaned, members, layout, _SCOPE_COLUMNS).select(
            DATED_FACT_SCHEMA.names
        )
        writes = [
            partial(write_table, df, dimension.table)
            for dimension, df in tables.items()
        ]
        run_concurrently(spark, [partial(write_table, facts, FACT_TABLE), *writes])


def flights_daily_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    between: tuple[dt.date, dt.date] | None = None,
) -> DataFrame:
    """Backfill the flight star schema for each run date and return all daily facts."""
    records = read_records(spark, data_dir)
    return rebuild_daily_stars(
        records, output_dir or create_scratch_folder(spark), between
    )
