"""End-to-end flight pipeline: land responses, build the star schema and publish it."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightmart.execution import run_stage
from flightmart.plans.flights import ingest, star
from flightmart.scratch import create_scratch_folder
from flightmart.sources.landing import Landed
from flightmart.sources.tables import read_table
from flightmart.sources.warehouse import Warehouse


def run(land: Callable[[str], Landed], lake_dir: str, warehouse: Warehouse) -> None:
    """Land a batch of responses, then build and publish one star schema from all its records.

    ``land`` writes the batch to the directory it is given. A failed stage is retried once; a second
    failure aborts the job. Every stage overwrites its output, so the job can be restarted by
    rerunning it.
    """
    star_dir = f"{lake_dir}/star"
    landed = run_stage("landing", lambda: land(f"{lake_dir}/landing"))
    run_stage(
        "star build",
        lambda: star.write_star(landed.accepted(), star_dir, "response_id"),
    )
    run_stage("warehouse load", lambda: star.publish(star_dir, warehouse))


def flights_end_to_end(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the flight job on the saved responses and return the published fact table."""
    root = output_dir or create_scratch_folder(spark)
    warehouse = Warehouse.inside(spark, root)
    responses = read_table(spark, data_dir, "flight_responses")
    run(partial(ingest.land_responses, responses), root, warehouse)
    return warehouse.table(star.FACT_TABLE)
