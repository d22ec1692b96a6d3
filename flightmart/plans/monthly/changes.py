"""Detect changes between monthly snapshots and measure the impact of revisions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.measures import percent, sum_aggregates
from flightmart.plans.monthly.cleaning import fact_rows
from flightmart.plans.monthly.ingest import monthly_ingest
from flightmart.plans.monthly.revisions import get_latest_revisions
from flightmart.schemas import MONTHLY_DELAYS, REPORT_KEY
from flightmart.scratch import materialize
from flightmart.sources.partitioned import collect_partition_values
from flightmart.sources.tables import read_table


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the reports added, removed or changed in each snapshot relative to the previous one.

    Empty snapshots are skipped, and reports are compared by their sets of distinct rows.
    To avoid a join, each row is emitted twice: as the new side for its own run date and as the
    old side for the next. Two aggregations then compute all the diffs.
    """
    sides = F.inline(_comparison_sides(collect_partition_values(snapshots, "run_date")))
    versions = (
        snapshots.dropna(subset=list(REPORT_KEY))
        .select(*MONTHLY_DELAYS.names, sides)
        .filter(F.col("run_date").isNotNull())
        .groupBy("run_date", *MONTHLY_DELAYS.names)
        .agg(F.bool_or(~F.col("is_new")).alias("old"), F.bool_or("is_new").alias("new"))
    )
    change_type = (
        F.when(~F.bool_or("old"), "added")
        .when(~F.bool_or("new"), "removed")
        .when(F.bool_or(F.col("old") != F.col("new")), "changed")
    )
    totals = [
        F.sum(F.when(F.col(side), F.col(measure))).alias(f"{side}_{name}")
        for name, measure in (("flights", "arr_flights"), ("late", "arr_del15"))
        for side in ("old", "new")
    ]
    reports = versions.groupBy("run_date", *REPORT_KEY).agg(
        change_type.alias("change"), *totals
    )
    return reports.filter(F.col("change").isNotNull())


def _comparison_sides(run_dates: list[str]) -> Column:
    """Build a row's new-side and old-side entries, with a null date if there is no comparison."""
    dates = F.lit(run_dates).cast("array<date>")
    position = F.array_position(dates, F.col("run_date")).cast("int")
    new_side_date = F.when(position > 1, F.col("run_date"))
    old_side_date = F.get(dates, position)
    return F.array(
        F.struct(new_side_date.alias("run_date"), F.lit(True).alias("is_new")),
        F.struct(old_side_date.alias("run_date"), F.lit(False).alias("is_new")),
    )


def compare_with_revised(snapshot: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compare flights and on-time rates before and after revisions, per revised carrier and year.

    If a revision is not a valid fact row, its report is excluded from the revised totals.
    """

    def select_counts(df: DataFrame, side: str) -> DataFrame:
        flights = F.col("arr_flights")
        ontime = F.col("arr_flights") - F.col("arr_del15")
        count_cols = [flights.alias(f"{side}_flights"), ontime.alias(f"{side}_ontime")]
        return fact_rows(df).select(*REPORT_KEY, *count_cols)

    def sum_after_revisions(measure: str) -> Column:
        return F.sum(F.nvl2("revised", f"new_{measure}", f"old_{measure}"))

    latest_revisions = materialize(get_latest_revisions(revisions))
    revision_flags = latest_revisions.select(*REPORT_KEY, F.lit(1).alias("revised"))
    return (
        select_counts(snapshot, "old")
        .unionByName(select_counts(latest_revisions, "new"), allowMissingColumns=True)
        .unionByName(revision_flags, allowMissingColumns=True)
        .groupBy(*REPORT_KEY)
        .agg(
            *sum_aggregates(
                "old_flights", "old_ontime", "new_flights", "new_ontime", "revised"
            )
        )
        .groupBy("carrier", "year")
        .agg(
            F.count("revised").alias("revised_reports"),
            F.zeroifnull(F.sum("old_flights")).alias("old_flights"),
            F.zeroifnull(sum_after_revisions("flights")).alias("new_flights"),
            percent(F.sum("old_ontime"), F.sum("old_flights")).alias("old_ontime_per"),
            percent(
                sum_after_revisions("ontime"), sum_after_revisions("flights")
            ).alias("new_ontime_per"),
        )
        .filter(F.col("revised_reports") > 0)
    )


def monthly_snapshot_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the downloads and list the reports that each one added, removed or restated."""
    return diff_snapshots(monthly_ingest(spark, data_dir, output_dir))


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how revisions changed each carrier's yearly flight count and on-time rate."""
    snapshot = read_table(spark, data_dir, "monthly_delays")
    return compare_with_revised(
        snapshot, read_table(spark, data_dir, "monthly_revisions")
    )
