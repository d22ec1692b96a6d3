"""Merge restated and late-arriving reports into the stored monthly statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.dates import to_run_date
from flightmart.functions.measures import any_of, nan_as_null
from flightmart.operators.joins import lookup
from flightmart.operators.ranking import last_per_group
from flightmart.schemas import MONTHLY_DELAYS, MONTHLY_REVISIONS, REPORT_KEY
from flightmart.scratch import create_scratch_folder
from flightmart.sources.batch_log import BatchLog
from flightmart.sources.partitioned import empty_dataframe
from flightmart.sources.progress import ProgressCheckpoint, checksum
from flightmart.sources.tables import overwrite, read_parquet, read_table

_REVISION_ORDER = ("issued_at", "revision_id")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the most recently issued revision of each report, excluding rows with a null key."""
    return last_per_group(
        revisions.filter(~_has_null_key()), REPORT_KEY, _REVISION_ORDER
    )


class RevisionLog:
    """A log of each batch's latest revisions, partitioned by issue month.

    Writes are append-only, so their cost depends only on batch size. Revisions are deduplicated
    across batches on read, so they may arrive out of order or more than once.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = _with_issue_month(empty_dataframe(spark, MONTHLY_REVISIONS)).schema
        self._log = BatchLog(spark, path, schema, "issue_month")

    def append(self, revisions: DataFrame, batch_id: int) -> None:
        """Write one batch, replacing any earlier attempt with the same batch ID."""
        self._log.prepare(_with_issue_month(revisions), batch_id)
        self._log.append(_with_issue_month(get_latest_revisions(revisions)), batch_id)

    def newest(self) -> DataFrame:
        """Return the latest revision of each report across all batches."""
        return get_latest_revisions(self._log.read().drop("issue_month"))


class RevisedStatistics:
    """An immutable snapshot and a small table of revisions, merged on read."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self._revisions = RevisionLog(spark, f"{root}/revisions")
        # Checksums of the merged batches; None until the snapshot is stored.
        self._deliveries = ProgressCheckpoint(spark, root, initial=None)

    def start_from(self, snapshot: DataFrame) -> None:
        """Write the raw snapshot, unless an earlier run has already done so."""
        if self._deliveries.value is None:
            overwrite(snapshot, f"{self._root}/snapshot")
            self._deliveries.save([])

    def revise(self, revisions: DataFrame) -> None:
        """Merge a batch of revisions, skipping it if the same batch was already merged.

        Revisions with a null key go to a per-batch quarantine directory, ``delivery=<n>``.
        """
        merged_checksums = self._deliveries.value
        if merged_checksums is None:
            raise RuntimeError("Store a snapshot before merging revisions into it.")
        if (
            batch_checksum := revisions.agg(checksum("revision_id")).first()[0]
        ) not in merged_checksums:
            rejected = revisions.filter(_has_null_key()).withColumn(
                "reason", F.lit("null_key")
            )
            overwrite(
                rejected, f"{self._root}/quarantine/delivery={len(merged_checksums)}"
            )
            self._revisions.append(revisions, len(merged_checksums))
            self._deliveries.save([*merged_checksums, batch_checksum])

    def read(self) -> DataFrame:
        """Return the snapshot with revisions upserted, adding ``revision_id`` and ``outcome``."""
        snapshot = read_parquet(self._spark, f"{self._root}/snapshot", MONTHLY_DELAYS)
        latest_revisions = self._revisions.newest().drop("issued_at")
        revised_keys = latest_revisions.select(*REPORT_KEY)
        unchanged = lookup(snapshot, revised_keys, REPORT_KEY, "left_anti").withColumn(
            "outcome", F.lit("kept")
        )
        matched_keys = lookup(
            snapshot.select(*REPORT_KEY), revised_keys, REPORT_KEY, "left_semi"
        ).distinct()
        matched_keys = matched_keys.withColumn("outcome", F.lit("replaced"))
        upserts = lookup(latest_revisions, matched_keys, REPORT_KEY, "left").fillna(
            {"outcome": "inserted"}
        )
        merged = unchanged.unionByName(upserts, allowMissingColumns=True)
        merged = merged.withColumns(nan_as_null(MONTHLY_DELAYS))
        return merged.select(*MONTHLY_DELAYS.names, "revision_id", "outcome")


def _has_null_key() -> Column:
    return any_of(F.col(name).isNull() for name in REPORT_KEY)


def _with_issue_month(revisions: DataFrame) -> DataFrame:
    return revisions.withColumn(
        "issue_month", F.trunc(to_run_date("issued_at"), "month")
    )


def monthly_revision_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the monthly snapshot, merge the revisions into it and return the result."""
    statistics = RevisedStatistics(spark, output_dir or create_scratch_folder(spark))
    statistics.start_from(read_table(spark, data_dir, "monthly_delays"))
    statistics.revise(read_table(spark, data_dir, "monthly_revisions"))
    return statistics.read()
