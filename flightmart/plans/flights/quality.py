"""Data quality audits of the feed: failed fetches, cleaning impact, name variants and run dates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.dates import FIXED_OFFSET, parse_date_prefix, to_run_date
from flightmart.functions.measures import any_of, is_missing, sum_aggregates
from flightmart.functions.text import strip_non_ascii, has_non_ascii, is_known
from flightmart.operators.joins import find_hot_keys, lookup
from flightmart.operators.parallelism import ensure_parallelism
from flightmart.plans.flights import cleaning
from flightmart.plans.flights.cleaning import read_records
from flightmart.plans.flights.ingest import with_run_date
from flightmart.schemas import FEED
from flightmart.scratch import materialize
from flightmart.sources import feed_json
from flightmart.sources.tables import read_table


def build_cleaning_report(records: DataFrame) -> DataFrame:
    """Count the duplicates and the records affected by each cleaning step, per run date."""
    conditions = _cleaning_step_conditions()
    # Track each page's positions in bitmaps, so only one row per 64 records is shuffled.
    position_bit = F.expr("shiftleft(1L, pos & 63)")
    block_counts = (
        with_run_date(records)
        .groupBy("run_date", "page_id", F.shiftright("pos", 6))
        .agg(
            F.count("*").alias("records"),
            (F.count("*") - F.bit_count(F.bit_or(position_bit))).alias("repeated_rows"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )
    return block_counts.groupBy("run_date").agg(
        *sum_aggregates("records", "repeated_rows", *conditions)
    )


def _cleaning_step_conditions() -> dict[str, Column]:
    is_unknown = cleaning.has_unknown_status()
    is_valid = cleaning.is_valid_record()
    unparseable = [
        (F.col(name) != "") & parse_date_prefix(name).isNull()
        for name in cleaning.SCHEDULE_COLUMNS
    ]
    return {
        "unknown_status": is_unknown,
        "missing_airport": ~is_unknown & ~is_valid,
        "kept": is_valid,
        "filled_delay": is_valid
        & any_of(is_missing(FEED[name]) for name in cleaning.DELAY_COLUMNS),
        "placeholder": is_valid
        & any_of(map(cleaning.is_placeholder, cleaning.PLACEHOLDERS)),
        "stripped_name": is_valid
        & any_of(map(has_non_ascii, cleaning.AIRPORT_NAME_COLUMNS)),
        "bad_schedule": is_valid & any_of(unparseable),
    }


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return each response's outcome, record count, error code and the response it duplicates.

    Bodies are read once and compared by SHA-256 digest, so the comparison does not shuffle them.
    """
    error_code = F.get_json_object("body", "$.error.code")
    audited = materialize(
        feed_json.open_envelopes(
            with_run_date(ensure_parallelism(responses, "response_id"))
        ).select(
            "response_id",
            "run_date",
            "outcome",
            F.zeroifnull(F.array_size("records")).cast("long").alias("records"),
            F.when(F.col("outcome") == feed_json.NO_DATA, error_code).alias(
                "error_code"
            ),
            F.sha2("body", 256).alias("digest"),
        )
    )
    duplicate_groups = (
        audited.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("response_id").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    duplicate_of = F.nullif(F.col("original"), F.col("response_id"))
    return (
        lookup(
            audited,
            duplicate_groups,
            ["digest"],
            "left",
            find_hot_keys(audited, ["digest"]),
        )
        .withColumn("repeat_of", duplicate_of)
        .drop("digest", "original", "copies")
    )


def find_name_variants(records: DataFrame) -> DataFrame:
    """Return every name variant per airport code in raw records, along with the most frequent one."""
    airport_structs = [
        F.struct(
            F.col(f"{prefix}_icao").alias("icao"),
            F.col(f"{prefix}_airport").alias("name"),
        )
        for prefix in ("departure", "arrival")
    ]
    variants = (
        records.select(F.inline(F.array(*airport_structs)))
        .filter(is_known("icao") & F.col("name").isNotNull())
        .groupBy("icao", "name")
        .agg(
            strip_non_ascii("name").alias("ascii_name"), F.count("*").alias("mentions")
        )
    )
    airport_stats = variants.groupBy("icao").agg(
        F.count("*").alias("spellings"),
        F.min_by("name", F.struct(-F.col("mentions"), "name")).alias("preferred_name"),
    )
    return lookup(variants, airport_stats, ["icao"])


def compare_dst_run_dates(records: DataFrame) -> DataFrame:
    """Count pages and records per pair of DST-aware and fixed-offset run dates.

    During daylight saving time the two differ for an hour each night. A job that writes in one
    time zone and reads in the other would then look for the wrong day's snapshot.
    """
    date_pairs = records.groupBy(
        to_run_date("fetched_at").alias("landing"),
        to_run_date("fetched_at", FIXED_OFFSET).alias("fixed"),
    ).agg(F.count_distinct("page_id").alias("pages"), F.count("*").alias("records"))
    return date_pairs.select(
        F.col("landing").cast("string").alias("landing_date"),
        F.col("fixed").cast("string").alias("fixed_date"),
        "pages",
        "records",
        (F.col("landing") == F.col("fixed")).alias("same_day"),
    )


def flights_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed records that cleaning drops, fills, rewrites or cannot parse, per run date."""
    return build_cleaning_report(read_records(spark, data_dir))


def response_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every saved response to find failed, empty and duplicate fetches."""
    return audit_responses(read_table(spark, data_dir, "flight_responses"))


def airport_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the name variants that split one airport into several dimension members."""
    return find_name_variants(read_records(spark, data_dir))


def run_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fetches whose run date differs between the DST-aware and fixed-offset time zones."""
    return compare_dst_run_dates(read_records(spark, data_dir))
