"""Write and publish the monthly star schema: five dimensions and one fact table, in Parquet."""

import datetime as dt
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.execution import run_concurrently
from flightmart.functions.measures import PERCENTAGE_COUNTS
from flightmart.operators import star
from flightmart.operators.star import Dimension
from flightmart.plans.monthly import cleaning
from flightmart.schemas import MONTHLY_DELAYS
from flightmart.scratch import create_scratch_folder, scratch_scope
from flightmart.sources.landing import read_snapshot
from flightmart.sources.tables import overwrite, read_table, table_path
from flightmart.sources.warehouse import Warehouse, rebuilding

# Dashboards depend on these table names, column names and column order.
DIMENSIONS = (
    Dimension("time", "dim_timeper_tab", ("year", "month"), "time_key"),
    Dimension("carrier", "carrier_tab_dim", ("carrier", "carrier_name"), "carrier_key"),
    Dimension("airport", "airport_tab_dim", ("airport", "airport_name"), "airport_key"),
    Dimension("state", "state_tab_dim", ("state",)),
    Dimension("city", "city_tab_dim", ("city",)),
)
DIMENSION_TABLES = tuple(dimension.table for dimension in DIMENSIONS)
FACT_TABLE = "flight_fact_tab"
FACT_COLUMNS = (
    "time_key",
    "carrier_key",
    "carrier_ct",
    "carrier_delay",
    "airport_key",
    "state",
    "city",
    "nas_ct",
    "nas_delay",
    "arr_flights",
    "arr_del15",
    "arr_cancelled",
    "arr_diverted",
    "arr_delay",
    "security_ct",
    "security_delay",
    "weather_ct",
    "weather_delay",
    "late_aircraft_ct",
    "late_aircraft_delay",
    *PERCENTAGE_COUNTS,
)


def build_dimension_members(snapshot: DataFrame) -> DataFrame:
    """Return the members of all five dimensions, with surrogate keys assigned in attribute order.

    Keys therefore depend only on the snapshot's data, not its partitioning. Rows whose label has
    no parsable airport name also contribute members, although the fact table excludes them.
    """
    members = star.distinct_members(cleaning.get_complete_rows(snapshot), DIMENSIONS)
    return star.assign_surrogate_keys(members, order=star.attribute_columns(DIMENSIONS))


def write_star(snapshot: DataFrame, star_dir: str) -> None:
    """Overwrite all six tables, looking up the fact table's keys in the stored dimensions."""
    spark = snapshot.sparkSession
    with rebuilding(spark, star_dir), scratch_scope():
        members = build_dimension_members(snapshot)
        write_tasks = [
            partial(overwrite, d.of(members), f"{star_dir}/{d.table}")
            for d in DIMENSIONS
        ]
        dimension_dfs = dict(zip(DIMENSIONS, run_concurrently(spark, write_tasks)))
        fact = cleaning.with_percentages(
            star.attach_keys(cleaning.fact_rows(snapshot), dimension_dfs)
        )
        overwrite(fact.select(*FACT_COLUMNS), f"{star_dir}/{FACT_TABLE}")


def build_star(
    spark: SparkSession,
    location: str,
    run_date: dt.date | str | None,
    star_dir: str,
    show_preview: bool = False,
) -> None:
    """Build the star schema from the snapshot for ``run_date``.

    If ``run_date`` is None, ``location`` is the path of the snapshot itself.
    Fails before writing anything if the snapshot or one of its columns is missing.
    """
    snapshot = read_snapshot(spark, location, run_date, MONTHLY_DELAYS)
    if show_preview:
        cleaning.preview(snapshot).show(cleaning.PREVIEW_ROWS)
    write_star(snapshot, star_dir)


def publish(star_dir: str, warehouse: Warehouse) -> None:
    """Replace the six warehouse tables with the stored star schema."""
    warehouse.load_star(star_dir, DIMENSION_TABLES, FACT_TABLE)


def denormalize_fact(table_reader: Callable[[str], DataFrame]) -> DataFrame:
    """Join the fact table to the time, carrier and airport dimensions, read via ``table_reader``."""
    dimension_dfs = {
        dimension: table_reader(dimension.table)
        for dimension in DIMENSIONS
        if dimension.key
    }
    return star.join_dimensions(table_reader(FACT_TABLE), dimension_dfs)


def monthly_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all time, carrier, airport, state and city dimension members in one DataFrame."""
    has_surrogate_key = F.col("dimension").isin(
        [dimension.name for dimension in DIMENSIONS if dimension.key]
    )
    return build_dimension_members(
        read_table(spark, data_dir, "monthly_delays")
    ).select(
        "dimension",
        "year",
        "month",
        F.coalesce("carrier", "airport").alias("code"),
        F.coalesce("carrier_name", "airport_name", "state", "city").alias("name"),
        F.when(has_surrogate_key, F.col("dim_key")).alias("dim_key"),
    )


def monthly_star_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly star schema and return its denormalized fact table."""
    star_dir = output_dir or create_scratch_folder(spark)
    build_star(spark, table_path(data_dir, "monthly_delays"), None, star_dir)
    return denormalize_fact(lambda name: spark.read.parquet(f"{star_dir}/{name}"))


def monthly_warehouse_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and publish the monthly star schema, and return the size of each warehouse table."""
    root = output_dir or create_scratch_folder(spark)
    warehouse = Warehouse.inside(spark, root)
    build_star(spark, table_path(data_dir, "monthly_delays"), None, f"{root}/star")
    publish(f"{root}/star", warehouse)
    return warehouse.describe([*DIMENSION_TABLES, FACT_TABLE])
