"""Process saved feed responses in scheduled daily runs and maintain a run log."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.execution import run_concurrently
from flightmart.functions.dates import to_run_date
from flightmart.plans.flights import ingest, star
from flightmart.plans.flights.cleaning import is_valid_record
from flightmart.schemas import DATE, LONG, struct
from flightmart.scratch import materialize, create_scratch_folder, scratch_scope
from flightmart.sources.landing import SNAPSHOTS
from flightmart.sources.partitioned import PartitionedTable
from flightmart.sources.progress import ProgressCheckpoint, log_to_dataframe
from flightmart.sources.tables import overwrite, read_table
from flightmart.sources.warehouse import Warehouse

FIRST_RUN_DATE = dt.date(2023, 11, 1)

_COUNT_COLUMNS = ("responses", "unusable", "records", "clean_records")
_LOG_SCHEMA = f"run_date: date, {': long, '.join(_COUNT_COLUMNS)}: long, outcome: string, published_rows: long"


def process_due_runs(
    responses: DataFrame,
    until: dt.date,
    lake_dir: str,
    warehouse: Warehouse,
    start_date: dt.date = FIRST_RUN_DATE,
) -> DataFrame:
    """Process all runs due through ``until`` in one pass, and return the persisted run log.

    Each run lands the unprocessed responses fetched on or before its date, under that date. It is
    marked ``failed`` if they contain no records. The latest landed snapshot is then published.
    Checkpointed runs are never reprocessed; a run interrupted before that is rerun in full.
    """
    spark = responses.sparkSession
    checkpoint = ProgressCheckpoint(spark, f"{lake_dir}/runs", initial=[])
    processed = [run["run_date"] for run in checkpoint.value]
    schedule = (
        start_date + dt.timedelta(offset)
        for offset in range((until - start_date).days + 1)
    )
    if due := [str(day) for day in schedule if str(day) > max(processed, default="")]:
        with scratch_scope():
            checkpoint.save(
                [
                    *checkpoint.value,
                    *_land_pending_responses(responses, processed, due, lake_dir),
                ]
            )

    latest_date = max(
        (run["run_date"] for run in checkpoint.value if run["records"]), default=None
    )
    published = (
        {latest_date: _publish_snapshot(spark, latest_date, lake_dir, warehouse)}
        if latest_date
        else {}
    )
    log = [
        run | {"published_rows": published.get(run["run_date"])}
        for run in checkpoint.value
    ]
    return overwrite(log_to_dataframe(spark, log, _LOG_SCHEMA), f"{lake_dir}/log")


def _land_pending_responses(
    responses: DataFrame, processed: Sequence[str], due: Sequence[str], lake_dir: str
) -> list:
    """Land the pending responses and return the log entries of the ``due`` runs."""
    spark, (start_date, end_date) = responses.sparkSession, map(
        dt.date.fromisoformat, (due[0], due[-1])
    )
    schema = struct(response_id=LONG, run_date=DATE)
    ingested_ids = PartitionedTable(spark, f"{lake_dir}/taken", schema, "run_date")
    pending = responses.withColumn(
        "run_date", F.greatest(to_run_date("fetched_at"), F.lit(start_date))
    )
    pending = pending.filter(F.col("run_date") <= end_date)
    # Anti-join only the IDs against the history, so bodies from earlier runs are never shuffled.
    new_ids = pending.select(schema.names).join(
        ingested_ids.read(processed), "response_id", "left_anti"
    )
    if processed:
        pending = materialize(
            pending.join(materialize(new_ids), "response_id", "left_semi")
        )
    landed, _ = run_concurrently(
        spark,
        [
            lambda: ingest.land_dated_responses(pending, due, f"{lake_dir}/landing"),
            lambda: ingested_ids.replace(new_ids, due),
        ],
    )
    records = landed.accepted()
    tables = (
        ingested_ids.read(due),
        landed.rejected(),
        records,
        records.filter(is_valid_record()),
    )
    count_actions = [table.groupBy("run_date").count().collect for table in tables]
    totals = [dict(rows) for rows in run_concurrently(spark, count_actions)]
    entries = []
    for day in due:
        entry = {
            name: counts.get(dt.date.fromisoformat(day), 0)
            for name, counts in zip(_COUNT_COLUMNS, totals)
        }
        outcome = "landed" if entry["records"] else "failed"
        entries.append({"run_date": day, **entry, "outcome": outcome})
    return entries


def _publish_snapshot(
    spark: SparkSession, run_date: str, lake_dir: str, warehouse: Warehouse
) -> int:
    """Publish a snapshot's star schema unless already published, and return the fact row count."""
    checkpoint = ProgressCheckpoint(spark, f"{lake_dir}/published", initial=None)
    if checkpoint.value != run_date or not warehouse.has(star.FACT_TABLE):
        star.build_star(
            spark, f"{lake_dir}/landing/area={SNAPSHOTS}", run_date, f"{lake_dir}/star"
        )
        star.publish(f"{lake_dir}/star", warehouse)
        checkpoint.save(run_date)
    return warehouse.table(star.FACT_TABLE).count()


def flights_scheduled_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    until: dt.date | None = None,
) -> DataFrame:
    """Land the saved responses in daily runs, publish the latest snapshot and return the run log.

    Runs are scheduled through ``until``, which defaults to the fetch date of the latest response.
    """
    root = output_dir or create_scratch_folder(spark)
    responses = read_table(spark, data_dir, "flight_responses")
    if until is None:
        last_fetch_date = to_run_date(F.max("fetched_at"))
        until = responses.agg(
            F.greatest(last_fetch_date, F.lit(FIRST_RUN_DATE))
        ).first()[0]
    return process_due_runs(responses, until, root, Warehouse.inside(spark, root))
