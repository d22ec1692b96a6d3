"""Flight star schema: four dimensions keyed in first-seen order, a fact and a cleaned table."""

import datetime as dt
import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flightmart import schemas
from flightmart.execution import run_concurrently
from flightmart.functions.flights import flight_day
from flightmart.operators import star
from flightmart.operators.blocks import Blocks
from flightmart.operators.star import Dimension
from flightmart.plans.flights.cleaning import clean_records, flights_clean
from flightmart.schemas import FEED
from flightmart.scratch import create_scratch_folder, scratch_scope
from flightmart.sources.landing import read_snapshot
from flightmart.sources.tables import overwrite, table_path
from flightmart.sources.warehouse import Warehouse, rebuilding

_FLIGHT_COLUMNS = ("flight_date", "flight_status", "flight_icao")
_DEPARTURE_COLUMNS = (
    "departure_airport",
    "departure_icao",
    "departure_delay",
    "departure_scheduled",
)
_ARRIVAL_COLUMNS = (
    "arrival_airport",
    "arrival_icao",
    "arrival_delay",
    "arrival_scheduled",
)

# Dashboards depend on these table names, column names and the column order.
DIMENSIONS = (
    Dimension("flight", "flight_tab_dim", _FLIGHT_COLUMNS, "flight_key", large=True),
    Dimension("departure", "dep_tab_dim", _DEPARTURE_COLUMNS, "dep_key", large=True),
    Dimension("arrival", "av_arr_tab_dim", _ARRIVAL_COLUMNS, "arr_key", large=True),
    Dimension(
        "airline", "airline_tab_dim", ("airline_name", "airline_icao"), "airline_key"
    ),
)
DIMENSION_TABLES = tuple(dimension.table for dimension in DIMENSIONS)
FACT_TABLE = "aviation_fact_tab"
CLEAN_TABLE = "rawdata_tab"

# Schema of a fact table that spans multiple run dates.
DATED_FACT_SCHEMA = schemas.concat(
    schemas.struct(run_date=schemas.DATE),
    schemas.CLEAN_FEED,
    schemas.struct(**{dimension.key: schemas.LONG for dimension in DIMENSIONS}),
)


class KeyLayout(NamedTuple):
    """The numeric sort key and blocks used to assign surrogate keys to cleaned records."""

    position: Column
    blocks: Blocks


def extent(day: Column | str, page: str = "page_id") -> Column:
    """Aggregate one day's records into a row count and min/max bounds for day, page and ``pos``."""
    sort_cols = {"day": F.unix_date(day), "page": F.col(page), "pos": F.col("pos")}
    bounds = [
        F.array(F.min(col), F.max(col)).alias(name) for name, col in sort_cols.items()
    ]
    return F.struct(F.count("*").alias("rows"), *bounds).alias("extent")


def position(
    extents: Sequence[Row], page: str = "page_id", by_run_date: bool = False
) -> Column:
    """Build a numeric sort key from page and ``pos``, optionally ordering by run date first.

    A struct would give the same order, but its minimum requires a sort aggregate. A numeric key
    allows a hash aggregate, which is several times faster. The key is a long if the records'
    ``extents`` fit in one, since decimal comparisons are slow.
    """
    sort_cols = {"day": F.unix_date("run_date")} if by_run_date else {}
    sort_cols |= {"page": F.col(page), "pos": F.col("pos")}
    bounds = {
        name: {bound for stats in extents for bound in stats[name]} - {None} or {0}
        for name in sort_cols
    }
    widths = {name: max(bounds[name]) - min(bounds[name]) + 1 for name in sort_cols}
    dtype = "long" if math.prod(widths.values()) < 2**63 else "decimal(38, 0)"
    sort_key = F.lit(0).cast(dtype)
    for name, col in sort_cols.items():
        sort_key = sort_key * F.lit(str(widths[name])).cast(dtype) + (
            col.cast(dtype) - min(bounds[name])
        )
    return sort_key


def build_key_layout(
    records: DataFrame,
    page: str = "page_id",
    by_run_date: bool = False,
    extents: Sequence[Row] | None = None,
) -> KeyLayout:
    """Build the key layout for cleaned records from the ``extent`` of each run date or flight date.

    Blocks are split by day because records from the same day share many dimension members. The
    list of extents is bounded by the number of calendar days.
    """
    day = F.col("run_date") if by_run_date else flight_day()
    if extents is None:
        daily_extents = (
            records.withColumn("_day", day).groupBy("_day").agg(extent("_day", page))
        )
        extents = [row.extent for row in daily_extents.collect()]
    rows_per_day = {stats.day[0]: stats.rows for stats in extents}
    blocks = Blocks.cut(records, F.unix_date(day), rows_per_day, scatter=[page, "pos"])
    return KeyLayout(position(extents, page, by_run_date), blocks)


def keyed_members(
    records: DataFrame, layout: KeyLayout, scope: Sequence[str] = ()
) -> DataFrame:
    """Extract the members of all four dimensions and assign surrogate keys in first-seen order."""
    members = star.distinct_members(
        records, DIMENSIONS, layout.position, scope, layout.blocks
    )
    return star.assign_surrogate_keys(members, ["first_seen"], scope)


def join_dimension_keys(
    records: DataFrame, members: DataFrame, layout: KeyLayout, scope: Sequence[str] = ()
) -> DataFrame:
    """Join surrogate keys to cleaned records. ``members`` must be built with the same layout."""
    tables = {
        dimension: dimension.of(members, [*scope, "blocks"]) for dimension in DIMENSIONS
    }
    return star.attach_keys(records, tables, scope, blocks=layout.blocks)


def write_star(snapshot: DataFrame, star_dir: str, page: str = "page_id") -> None:
    """Overwrite all six tables. Fact and dimension keys come from the same materialized table."""
    spark = snapshot.sparkSession
    records = clean_records(snapshot)
    with rebuilding(spark, star_dir), scratch_scope():
        layout = build_key_layout(records, page)
        write_clean = partial(
            overwrite, records.select(FEED.names), f"{star_dir}/{CLEAN_TABLE}"
        )
        _, members = run_concurrently(
            spark, [write_clean, partial(keyed_members, records, layout)]
        )
        writes = [
            partial(overwrite, d.of(members), f"{star_dir}/{d.table}")
            for d in DIMENSIONS
        ]
        run_concurrently(spark, writes)
        columns = [*FEED.names, *(dimension.key for dimension in DIMENSIONS)]
        fact = join_dimension_keys(records, members, layout).select(columns)
        overwrite(fact, f"{star_dir}/{FACT_TABLE}")


def build_star(
    spark: SparkSession,
    location: str,
    run_date: dt.date | str | None,
    star_dir: str,
    page: str = "response_id",
) -> None:
    """Build the star schema from the ``run_date`` snapshot, or from ``location`` itself if None.

    Records are ordered by the ``page`` column and ``pos``. Fails before writing anything if the
    snapshot or one of its columns is missing.
    """
    schema = schemas.concat(
        schemas.struct(**{page: schemas.LONG}, pos=schemas.INT), FEED
    )
    write_star(read_snapshot(spark, location, run_date, schema), star_dir, page)


def publish(star_dir: str, warehouse: Warehouse) -> None:
    """Replace the five warehouse tables from ``star_dir``. The cleaned table is not loaded."""
    warehouse.load_star(star_dir, DIMENSION_TABLES, FACT_TABLE)


def flights_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all flight, departure, arrival and airline members with their surrogate keys."""
    records = flights_clean(spark, data_dir)
    return keyed_members(records, build_key_layout(records)).select(
        "dimension",
        "dim_key",
        "flight_date",
        "flight_status",
        F.coalesce("departure_airport", "arrival_airport", "airline_name").alias(
            "name"
        ),
        F.coalesce(
            "flight_icao", "departure_icao", "arrival_icao", "airline_icao"
        ).alias("icao"),
        F.coalesce("departure_delay", "arrival_delay").alias("delay"),
        F.coalesce("departure_scheduled", "arrival_scheduled").alias("scheduled"),
    )


def flights_star_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the flight star schema and return its fact table."""
    star_dir = output_dir or create_scratch_folder(spark)
    build_star(spark, table_path(data_dir, "flight_records"), None, star_dir, "page_id")
    return spark.read.parquet(f"{star_dir}/{FACT_TABLE}")


def flights_warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and publish the flight star schema, and report the size of each warehouse table."""
    root = output_dir or create_scratch_folder(spark)
    warehouse = Warehouse.inside(spark, root)
    build_star(
        spark, table_path(data_dir, "flight_records"), None, f"{root}/star", "page_id"
    )
    publish(f"{root}/star", warehouse)
    return warehouse.describe([*DIMENSION_TABLES, FACT_TABLE])
