"""Data quality checks to run on a monthly snapshot before publishing it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.measures import nan_as_null, row_sum
from flightmart.functions.text import parse_airport_label
from flightmart.plans.monthly.cleaning import is_complete
from flightmart.schemas import CAUSE_MINUTES, MEASURES, MONTHLY_DELAYS, REPORT_KEY
from flightmart.scratch import create_scratch_folder
from flightmart.sources.tables import overwrite, read_table

# Maximum allowed difference between total delay minutes and the sum of per-cause minutes.
MINUTES_TOLERANCE = 0.5


def build_quality_report(snapshot: DataFrame) -> DataFrame:
    """Count the rows that fail each data quality rule. NaN is treated as null throughout."""
    df = snapshot.withColumns(nan_as_null(MONTHLY_DELAYS))
    row_failures = _count_failures(df, "repeated_row", _row_rules())
    return row_failures.unionByName(
        _count_failures(df.select(*REPORT_KEY), "repeated_key", {})
    )


def _count_failures(
    df: DataFrame, duplicate_rule: str, rules: dict[str, Column]
) -> DataFrame:
    """Count duplicate rows and rows that fail ``rules`` in a single scan."""
    row_count = F.col("count")
    failure_counts = {
        rule: F.when(condition, row_count) for rule, condition in rules.items()
    }
    metrics = {"total_rows": row_count, **failure_counts, duplicate_rule: row_count - 1}
    return (
        df.groupBy(df.columns)
        .count()
        .agg(
            *[F.zeroifnull(F.sum(count)).alias(name) for name, count in metrics.items()]
        )
        .unpivot("total_rows", None, "rule", "failed_rows")
        .select("rule", "failed_rows", "total_rows")
    )


def _row_rules() -> dict[str, Column]:
    """Return the failure condition for each row-level rule. Only missing_* rules fail on null."""
    unexplained_minutes = F.col("arr_delay") - row_sum(CAUSE_MINUTES)
    return {
        **{f"missing_{name}": F.col(name).isNull() for name in MONTHLY_DELAYS.names},
        "bad_month": ~F.col("month").between(1, 12),
        "zero_flights": F.col("arr_flights") == 0,
        "negative_measure": F.least(*MEASURES) < 0,
        "late_over_flights": F.col("arr_del15") > F.col("arr_flights"),
        "minutes_mismatch": F.abs(unexplained_minutes) > MINUTES_TOLERANCE,
        "unparsed_label": F.col("airport_name").isNotNull()
        & _is_airport_name_missing(),
    }


def _is_airport_name_missing() -> Column:
    return parse_airport_label("airport_name")["airport_name"].isNull()


def reconcile(snapshot: DataFrame, output_dir: str) -> DataFrame:
    """Reconcile row and flight counts by year and carrier, and quarantine the dropped rows.

    Cleaning drops ``incomplete`` rows, and the star schema build drops rows with an ``unparsed``
    airport label. Both are written to ``quarantine/`` with their ``reason``.
    """
    reason = F.col("reason")
    unparsed_reason = F.when(_is_airport_name_missing(), "unparsed")
    flagged_rows = snapshot.withColumn(
        "reason", F.when(is_complete(), unparsed_reason).otherwise("incomplete")
    )
    overwrite(flagged_rows.filter(reason.isNotNull()), f"{output_dir}/quarantine")
    flights = F.nanvl("arr_flights", F.lit(0.0))
    return flagged_rows.groupBy("year", "carrier").agg(
        F.count("*").alias("raw_rows"),
        F.count_if(reason == "incomplete").alias("incomplete_rows"),
        F.count_if(reason == "unparsed").alias("unparsed_rows"),
        F.count_if(reason.isNull()).alias("fact_rows"),
        F.zeroifnull(F.sum(flights)).alias("raw_flights"),
        F.zeroifnull(F.sum(F.when(reason.isNull(), flights))).alias("fact_flights"),
    )


def monthly_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, invalid, inconsistent and duplicate values in the monthly snapshot."""
    return build_quality_report(read_table(spark, data_dir, "monthly_delays"))


def monthly_reconciliation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report how many monthly rows and flights reach the fact table, and why others are dropped."""
    return reconcile(
        read_table(spark, data_dir, "monthly_delays"),
        output_dir or create_scratch_folder(spark),
    )
