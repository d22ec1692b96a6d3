"""End-to-end monthly pipeline: land the data, build the star schema and publish it."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.execution import run_stage
from flightmart.plans.monthly import ingest, star
from flightmart.scratch import create_scratch_folder
from flightmart.sources.landing import Landed
from flightmart.sources.tables import read_table
from flightmart.sources.warehouse import Warehouse


def run(
    land: Callable[[str], Landed], lake_dir: str, warehouse: Warehouse
) -> str | None:
    """Land a batch, publish its latest snapshot as a star schema and return that run date.

    ``land`` writes the batch to the given directory. Downstream stages take their run date from
    its result, never from the system clock, and the warehouse mirrors that snapshot even if it is
    empty. If a stage exhausts its retries, later stages do not run. Every stage overwrites its
    output, so the job is idempotent and can be rerun after a failure.
    """
    star_dir = f"{lake_dir}/star"
    landed = run_stage("landing", lambda: land(f"{lake_dir}/landing"))
    latest = landed.run_dates[-1:]
    run_stage(
        "star build", lambda: star.write_star(landed.snapshots.read(latest), star_dir)
    )
    run_stage("warehouse load", lambda: star.publish(star_dir, warehouse))
    return latest[0] if latest else None


def monthly_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the monthly job on the downloads and return the published fact table, denormalized."""
    root = output_dir or create_scratch_folder(spark)
    warehouse = Warehouse.inside(spark, root)
    csv_files = read_table(spark, data_dir, "monthly_files")
    run_date = run(partial(ingest.land_downloads, csv_files), root, warehouse)
    fact = star.denormalize_fact(warehouse.table)
    return fact.select(F.lit(run_date).cast("date").alias("run_date"), "*")
