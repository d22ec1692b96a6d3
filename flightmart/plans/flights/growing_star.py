"""Incremental loading of the flight star schema, with stable surrogate keys."""

import datetime as dt
from collections.abc import Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from flightmart import schemas
from flightmart.execution import run_concurrently
from flightmart.functions.dates import parse_date_strict, parse_date_prefix
from flightmart.functions.flights import to_partition_date
from flightmart.operators import star
from flightmart.operators.joins import lookup
from flightmart.operators.star import Dimension
from flightmart.plans.flights.cleaning import (
    SCHEDULE_COLUMNS,
    clean_records,
    is_valid_record,
    read_records,
)
from flightmart.plans.flights.ingest import with_run_date
from flightmart.plans.flights.loads import (
    BACKLOG_LOADS,
    filter_by_run_date_range,
    split_dates,
)
from flightmart.plans.flights.star import (
    DATED_FACT_SCHEMA,
    DIMENSIONS,
    FACT_TABLE,
    KeyLayout,
    extent,
    join_dimension_keys,
    build_key_layout,
)
from flightmart.scratch import materialize, create_scratch_folder, scratch_scope
from flightmart.sources.partitioned import (
    PartitionedTable,
    empty_dataframe,
    write_partitions,
)
from flightmart.sources.progress import ProgressCheckpoint, checksum


class LateRecordsError(ValueError):
    """Raised when late-arriving records would change surrogate keys that are already assigned."""


class IncrementalStar:
    """A persisted flight star schema, loaded incrementally in run date order.

    Each load writes facts partitioned by run date, and new members to ``load=<n>/week=<monday>`` of
    each dimension, based on the member's own date. Lookups of existing members are pruned to the
    weeks referenced by the incoming records. A load is committed once it is in the checkpoint.
    Until then this class ignores its files, and the next load overwrites them.
    """

    def __init__(self, spark: SparkSession, star_dir: str):
        self._spark = spark
        self._star_dir = star_dir
        self._facts = PartitionedTable(
            spark, f"{star_dir}/{FACT_TABLE}", DATED_FACT_SCHEMA, "run_date"
        )
        # One entry per load: run date checksums, referenced weeks and each dimension's last key.
        self._loads = ProgressCheckpoint(spark, star_dir, initial=[])

    def append(
        self, records: DataFrame, loads: int = 1, reload_late: bool = False
    ) -> None:
        """Load raw records for complete run dates, in at most ``loads`` batches.

        Dates already loaded with the same records are skipped. If a loaded date has changed, or a
        new date precedes a loaded one, this raises ``LateRecordsError``. With ``reload_late`` it
        reruns the loads from that date onward instead, and ``records`` must cover all their dates.
        """
        summaries = _summarize_run_dates(records)
        loaded_checksums = self._checksums()
        pending = sorted(
            date
            for date in summaries
            if summaries[date].checksum != loaded_checksums.get(date)
        )
        if pending and pending[0] <= max(loaded_checksums, default=""):
            retained_loads = [
                load for load in self._loads.value if max(load["dates"]) < pending[0]
            ]
            reload_dates = set(loaded_checksums).difference(
                *(load["dates"] for load in retained_loads)
            )
            if not reload_late or not reload_dates.issubset(summaries):
                raise LateRecordsError(
                    f"Run date {pending[0]} differs from what is loaded. Pass all records from "
                    f"{min(pending[0], *reload_dates)} on, with reload_late=True."
                )
            self._roll_back(retained_loads)
            pending = sorted(reload_dates.union(pending))
        for batch_dates in split_dates(pending, loads):
            self._load(records, {date: summaries[date] for date in batch_dates})

    def fact(self) -> DataFrame:
        """Return the fact rows of all committed loads."""
        return self._facts.read(self._checksums())

    def dimension(
        self, dimension: Dimension, weeks: Collection[str] | None = None
    ) -> DataFrame:
        """Return a dimension's committed members, optionally pruned to the given week partitions."""
        types = {
            name: DATED_FACT_SCHEMA[name].dataType
            for name in (*dimension.columns, dimension.key)
        }
        schema = schemas.struct(**types, load=schemas.LONG, week=schemas.DATE)
        table = PartitionedTable(
            self._spark, f"{self._star_dir}/{dimension.table}", schema, "load"
        )
        load_ids = [
            str(load_id)
            for load_id, load in enumerate(self._loads.value)
            if weeks is None or not set(weeks).isdisjoint(load["weeks"])
        ]
        members = table.read(load_ids)
        if weeks is not None:
            members = members.filter(F.col("week").cast("string").isin(*weeks))
        return members.drop("load", "week")

    def _checksums(self) -> dict[str, str]:
        return {
            date: value
            for load in self._loads.value
            for date, value in load["dates"].items()
        }

    def _roll_back(self, kept: list[dict]) -> None:
        stale_load_ids = range(len(kept), len(self._loads.value))
        self._loads.save(kept)
        for dimension in DIMENSIONS:
            empty_df = empty_dataframe(self._spark, self.dimension(dimension).schema)
            for load_id in stale_load_ids:
                self._write(empty_df, dimension, load_id)

    def _load(self, records: DataFrame, dates: Mapping[str, Row]) -> None:
        start_date, end_date = (
            dt.date.fromisoformat(bound(dates)) for bound in (min, max)
        )
        records = clean_records(
            with_run_date(filter_by_run_date_range(records, start_date, end_date))
        )
        weeks = sorted({week for summary in dates.values() for week in summary.weeks})
        uncommitted_dates = set(self._facts.partitions()).difference(self._checksums())
        layout = build_key_layout(
            records, by_run_date=True, extents=[day.extent for day in dates.values()]
        )
        with scratch_scope():
            members = self._keyed_members(records, layout, weeks)
            new_members = {
                dimension: dimension.of(members.filter("unseen"))
                for dimension in DIMENSIONS
            }

            def write_facts() -> None:
                facts = join_dimension_keys(records, members, layout)
                self._facts.replace(
                    facts.select(DATED_FACT_SCHEMA.names),
                    uncommitted_dates,
                    shuffle=False,
                )

            writes = [
                partial(self._write, new_members[d], d, len(self._loads.value))
                for d in DIMENSIONS
            ]
            _, *insert_counts = run_concurrently(self._spark, [write_facts, *writes])
        load = {
            "dates": {date: summary.checksum for date, summary in dates.items()},
            "weeks": weeks,
            "last_keys": {
                d.name: self._last_key(d) + n for d, n in zip(DIMENSIONS, insert_counts)
            },
        }
        self._loads.save([*self._loads.value, load])

    def _keyed_members(
        self, records: DataFrame, layout: KeyLayout, weeks: Sequence[str]
    ) -> DataFrame:
        """Return a load's members, reusing stored keys and assigning new keys to ``unseen`` ones."""
        tables = {d: self.dimension(d, weeks if d.large else None) for d in DIMENSIONS}
        existing_members = star.union_dimensions(tables)
        members = star.distinct_members(
            records,
            DIMENSIONS,
            layout.position,
            blocks=layout.blocks,
            stored=existing_members,
        ).withColumn("unseen", F.isnull("stored_key"))
        keyed_members = star.assign_surrogate_keys(
            members, ["first_seen"], scope=["unseen"]
        )
        last_keys = [
            F.when(F.col("dimension") == d.name, self._last_key(d)) for d in DIMENSIONS
        ]
        next_key = F.coalesce(*last_keys) + F.col("dim_key")
        return keyed_members.withColumn("dim_key", F.coalesce("stored_key", next_key))

    def _last_key(self, dimension: Dimension) -> int:
        return (
            self._loads.value[-1]["last_keys"][dimension.name]
            if self._loads.value
            else 0
        )

    def _write(self, members: DataFrame, dimension: Dimension, load: int) -> int:
        """Write a load's new members to a dimension and return the row count."""
        load_dir = f"{self._star_dir}/{dimension.table}/load={load}"
        observation = Observation()
        observed = members.observe(observation, F.count("*").alias("rows"))
        with_week = observed.withColumn("week", _week(dimension))
        write_partitions(with_week, load_dir, ["week"], keep_others=False)
        return observation.get["rows"]


def _week(dimension: Dimension) -> Column:
    date_columns = {
        "flight": parse_date_strict("flight_date"),
        "departure": F.col("departure_scheduled"),
        "arrival": F.col("arrival_scheduled"),
    }
    return F.trunc(
        to_partition_date(date_columns.get(dimension.name, F.lit(None).cast("date"))),
        "week",
    )


def _summarize_run_dates(records: DataFrame) -> dict[str, Row]:
    """Return the position ``checksum``, ``weeks`` and extent of each run date's valid records."""
    valid_records = with_run_date(records).filter(is_valid_record())
    position_stats = valid_records.groupBy("run_date").agg(
        checksum("page_id", "pos").alias("checksum"), extent("run_date")
    )
    with scratch_scope():
        summaries = lookup(
            position_stats, _weeks_by_run_date(valid_records), ["run_date"]
        )
        return {str(row.run_date): row for row in summaries.collect()}


def _weeks_by_run_date(records: DataFrame) -> DataFrame:
    """Return the ``weeks`` referenced by raw records per run date, deduplicating before parsing."""
    date_prefixes = [F.substring(name, 1, 10).alias(name) for name in SCHEDULE_COLUMNS]
    # Materialize so that Spark does not optimize away the distinct before collect_set.
    distinct_dates = materialize(
        records.select("run_date", "flight_date", *date_prefixes).distinct()
    )
    parsed_dates = distinct_dates.withColumns(
        {name: parse_date_prefix(name) for name in SCHEDULE_COLUMNS}
    )
    weeks = [
        F.collect_set(_week(dimension)) for dimension in DIMENSIONS if dimension.large
    ]
    return parsed_dates.groupBy("run_date").agg(
        F.concat(*weeks).cast("array<string>").alias("weeks")
    )


def flights_star_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally load the records into the flight star schema and return its fact table.

    A rerun on a larger input appends the new dates and reloads from the earliest late record.
    """
    incremental_star = IncrementalStar(
        spark, output_dir or create_scratch_folder(spark)
    )
    incremental_star.append(
        read_records(spark, data_dir), BACKLOG_LOADS, reload_late=True
    )
    return incremental_star.fact()
