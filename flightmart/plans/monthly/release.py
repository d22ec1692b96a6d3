"""Publish monthly downloads to the warehouse only if they pass validation."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flightmart.execution import run_concurrently
from flightmart.plans.monthly import ingest, star
from flightmart.plans.monthly.cleaning import fact_rows
from flightmart.schemas import MONTHLY_DELAYS
from flightmart.scratch import create_scratch_folder, scratch_scope
from flightmart.sources import monthly_csv
from flightmart.sources.partitioned import PartitionedTable
from flightmart.sources.progress import ProgressCheckpoint, log_to_dataframe, checksum
from flightmart.sources.tables import overwrite, read_table
from flightmart.sources.warehouse import Warehouse

# A download needs at least this percentage of the live fact table's row count to replace it.
MIN_ROW_COUNT_PERCENT = 90

_LOG_SCHEMA = """download: long, fact_rows: long, outcome: string, complaint: string,
    live: struct<download: long, rows: long, flights: double>"""

_log = logging.getLogger(__name__)


def release_downloads(
    csv_files: DataFrame, lake_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Validate and publish downloads in chronological order, and return the stored release log.

    A download is rejected as ``missing_column`` (``complaint`` names the file and column), ``empty``
    or ``shrunk``; otherwise it is ``published``. Each row also records which release was live
    afterwards. A rerun resumes from the first download that is new or whose set of files changed.
    """
    spark = csv_files.sparkSession
    history, serving = (
        ProgressCheckpoint(spark, f"{lake_dir}/{name}", [])
        for name in ("offers", "serving")
    )
    keyed_files = csv_files.withColumn("download", F.unix_micros("downloaded_at"))
    checksums = keyed_files.groupBy("download").agg(checksum("file_id").alias("files"))
    downloads = sorted(checksums.collect())

    def publish_download(download_id: int) -> None:
        serving.save([])
        star.publish(f"{lake_dir}/stars/{download_id}", warehouse)
        serving.save([download_id])

    processed = {(entry["download"], entry["files"]) for entry in history.value}
    if unprocessed_ids := [
        row.download for row in downloads if tuple(row) not in processed
    ]:
        history.save(
            [entry for entry in history.value if entry["download"] < unprocessed_ids[0]]
        )
        pending_files = keyed_files.filter(
            F.col("downloaded_at") >= F.timestamp_micros(F.lit(unprocessed_ids[0]))
        )
        pending = [row for row in downloads if row.download >= unprocessed_ids[0]]
        for entry in _validate_and_build_stars(
            pending_files, pending, _get_live_release(history), f"{lake_dir}/stars"
        ):
            live_release = _get_live_release(history)
            if entry["outcome"] == "published":
                publish_download(entry["download"])
                aggregates = F.count("*").alias("rows"), F.sum("arr_flights").alias(
                    "flights"
                )
                metrics = (
                    warehouse.table(star.FACT_TABLE).agg(*aggregates).first().asDict()
                )
                live_release = {"download": entry["download"], **metrics}
            else:
                _log.warning(
                    "Refused a download: %s", entry["complaint"] or entry["outcome"]
                )
            history.save([*history.value, entry | {"live": live_release}])

    live_release = _get_live_release(history)
    if live_release and (
        serving.value != [live_release["download"]]
        or not warehouse.has(star.FACT_TABLE)
    ):
        publish_download(live_release["download"])
    release_log = log_to_dataframe(spark, history.value, _LOG_SCHEMA).select(
        F.timestamp_micros("download").alias("downloaded_at"),
        "fact_rows",
        "outcome",
        F.timestamp_micros("live.download").alias("live_download"),
        F.col("live.rows").alias("live_rows"),
        F.col("live.flights").alias("live_flights"),
        "complaint",
    )
    return overwrite(release_log, f"{lake_dir}/log")


def _get_live_release(history: ProgressCheckpoint) -> dict | None:
    return history.value[-1]["live"] if history.value else None


def _validate_and_build_stars(
    csv_files: DataFrame,
    downloads: Sequence[Row],
    live_release: dict | None,
    stars_dir: str,
) -> list[dict]:
    """Validate all downloads in one pass and write a star schema for each one that passes."""
    spark = csv_files.sparkSession
    csv_files = csv_files.select("download", "file_id", "content")
    missing_columns = monthly_csv.find_missing_columns(
        monthly_csv.extract_headers(csv_files)
    )
    missing_columns = missing_columns.select("download", ingest.complaint())
    schema_errors = dict(
        missing_columns.groupBy("download").agg(F.min("complaint")).collect()
    )
    with scratch_scope():
        lines = monthly_csv.parse_lines(monthly_csv.extract_lines(csv_files))
        valid_rows = lines.filter("reason IS NULL").select(
            "download", *MONTHLY_DELAYS.names
        )
        snapshots = PartitionedTable.like(
            valid_rows, f"{create_scratch_folder(spark)}/rows", "download"
        )
        snapshots.overwrite(valid_rows)
        row_counts = dict(
            fact_rows(snapshots.read()).groupBy("download").count().collect()
        )

        entries, build_tasks, live_row_count = (
            [],
            [],
            live_release["rows"] if live_release else 0,
        )
        for row in downloads:
            row_count, schema_error = row_counts.get(
                row.download, 0
            ), schema_errors.get(row.download)
            outcome = _decide_outcome(row_count, schema_error, live_row_count)
            entries.append(
                dict(
                    row.asDict(),
                    fact_rows=row_count,
                    outcome=outcome,
                    complaint=schema_error,
                )
            )
            if outcome == "published":
                snapshot, live_row_count = (
                    snapshots.read([str(row.download)]),
                    row_count,
                )
                build_tasks.append(
                    partial(star.write_star, snapshot, f"{stars_dir}/{row.download}")
                )
        run_concurrently(spark, build_tasks)
    return entries


def _decide_outcome(
    row_count: int, schema_error: str | None, live_row_count: int
) -> str:
    if schema_error:
        return "missing_column"
    if row_count == 0:
        return "empty"
    return (
        "shrunk"
        if 100 * row_count < MIN_ROW_COUNT_PERCENT * live_row_count
        else "published"
    )


def monthly_gated_release(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each monthly download that passes validation and return every download's outcome."""
    root = output_dir or create_scratch_folder(spark)
    csv_files = read_table(spark, data_dir, "monthly_files")
    return release_downloads(csv_files, root, Warehouse.inside(spark, root)).drop(
        "complaint"
    )
