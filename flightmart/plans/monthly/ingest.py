"""Ingest downloads of the monthly statistics as typed snapshots, one per run date."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.dates import to_run_date
from flightmart.schemas import MONTHLY_DELAYS
from flightmart.scratch import create_scratch_folder
from flightmart.sources import monthly_csv
from flightmart.sources.landing import Landed, land
from flightmart.sources.tables import read_table


def land_downloads(csv_files: DataFrame, landing_dir: str) -> Landed:
    """Land a table of downloaded files. Files with the same ``downloaded_at`` form one download.

    Each download contains the full history, so only the latest one per run date is read.
    """
    latest_downloads = dict(
        csv_files.groupBy(to_run_date("downloaded_at").cast("string"))
        .agg(F.unix_micros(F.max("downloaded_at")))
        .collect()
    )
    timestamps = [
        F.timestamp_micros(F.lit(micros)) for micros in latest_downloads.values()
    ]
    latest_files = csv_files.filter(F.col("downloaded_at").isin(timestamps)).select(
        to_run_date("downloaded_at").alias("run_date"), "file_id", "content"
    )
    return _land_lines(
        monthly_csv.extract_lines(latest_files), sorted(latest_downloads), landing_dir
    )


def land_csv(
    spark: SparkSession,
    path: str,
    run_date: dt.date,
    landing_dir: str,
    strict: bool = False,
) -> Landed:
    """Land the CSV file, directory or glob at ``path`` as the download for ``run_date``.

    Columns missing from a file are written as nulls, so cleaning later drops all of its rows.
    If ``strict``, missing columns raise a ``ValueError`` before anything is written.
    """
    if strict:
        invalid_files = monthly_csv.find_missing_columns(
            monthly_csv.read_headers(spark, path)
        )
        if (
            first_error := invalid_files.select(complaint())
            .orderBy("complaint")
            .first()
        ):
            raise ValueError(first_error.complaint)
    lines = monthly_csv.read_lines(spark, path).withColumn("run_date", F.lit(run_date))
    return _land_lines(lines, [str(run_date)], landing_dir)


def complaint() -> Column:
    """Build an error message listing the ``missing`` columns for a ``file_id``."""
    missing_names = F.array_join("missing", ", ")
    return F.format_string(
        "File %s lacks the columns %s", "file_id", missing_names
    ).alias("complaint")


def audit_lines(csv_files: DataFrame) -> DataFrame:
    """Count rejected ``lines`` per file and reason, with an ``example``. Includes superseded files.

    ``is_loss`` is false for repeated headers, which contain no data.
    """
    dated_files = csv_files.select(
        to_run_date("downloaded_at").alias("run_date"), "file_id", "content"
    )
    return (
        monthly_csv.parse_lines(monthly_csv.extract_lines(dated_files))
        .filter("reason IS NOT NULL")
        .groupBy("run_date", "file_id", "reason")
        .agg(F.count("*").alias("lines"), F.min("line").alias("example"))
        .withColumn("is_loss", F.col("reason") != monthly_csv.REPEATED_HEADER)
    )


def _land_lines(lines: DataFrame, run_dates: Sequence[str], landing_dir: str) -> Landed:
    return land(
        monthly_csv.parse_lines(lines), MONTHLY_DELAYS.names, run_dates, landing_dir
    )


def monthly_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the downloaded CSV files and return the stored snapshots."""
    csv_files = read_table(spark, data_dir, "monthly_files")
    return land_downloads(
        csv_files, output_dir or create_scratch_folder(spark)
    ).accepted()


def monthly_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected lines by file and rejection reason across all downloads."""
    return audit_lines(read_table(spark, data_dir, "monthly_files"))
