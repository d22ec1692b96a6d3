"""Tests for physical plan properties that cannot be verified from query results."""

import re

import pytest
from pyspark.sql import functions as F

from flightmart.catalog import QUERIES
from flightmart.operators.joins import lookup
from flightmart.plans.flights.cleaning import clean_records, read_records
from flightmart.plans.flights.loads import split_into_loads
from flightmart.sources.tables import read_table
from tests.test_results_match_sql import REFERENCE_SQL, UNSCALABLE_OPERATOR_PATTERN

# Expected number of shuffles for each single-scan report.
EXPECTED_SHUFFLE_COUNTS = {
    "monthly_clean": 0,
    "monthly_preview": 0,
    "flights_clean": 0,
    "carrier_scorecard": 1,
    "delay_causes": 1,
    "route_summary": 1,
    "flights_bounded_extract": 1,
    "location_scorecard": 2,
    "best_carriers": 2,
    "airport_rolling_ontime": 2,
    "disrupted_months": 2,
    "flights_quality_report": 2,
    "airline_daily_status": 2,
    "airport_daily_traffic": 2,
    "chronically_late_flights": 2,
    "route_delay_percentiles": 2,
    "arrival_delay_regression": 2,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_reports_scan_once_and_stay_in_the_jvm(spark, tiny_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, tiny_dir))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search("Python|SinglePartition|Join", plan)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in REFERENCE_SQL]
)
def test_plans_have_no_cross_joins_or_python_udfs(explained, tiny_dir, name):
    """Queries with reference SQL get the same check in test_results_match_sql.py."""
    _, plans = explained(QUERIES[name], tiny_dir)
    assert not re.findall(UNSCALABLE_OPERATOR_PATTERN, plans)


@pytest.mark.parametrize("name", ["monthly_end_to_end", "flights_end_to_end"])
def test_codegen_methods_stay_below_jit_size_limit(
    explained, tiny_dir, configure, name
):
    configure({"spark.sql.adaptive.enabled": "false"})
    _, generated_code = explained(QUERIES[name], tiny_dir, "codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", generated_code)
    assert max(map(int, method_sizes)) < 8000


def test_report_prunes_unused_columns(spark, tiny_dir, plan_of):
    plan = plan_of(QUERIES["airline_daily_status"](spark, tiny_dir))
    [schema] = re.findall("ReadSchema: .*", plan)
    assert "airline_icao" in schema
    assert not re.search("airline_name|scheduled|departure_delay", schema)


def test_load_pushes_down_date_range_filter(spark, tiny_dir, plan_of):
    plan = plan_of(split_into_loads(read_records(spark, tiny_dir))[1])
    assert "GreaterThanOrEqual(fetched_at" in plan and "LessThan(fetched_at" in plan


def test_extract_applies_window_group_limit_before_shuffle(spark, tiny_dir, plan_of):
    plan = plan_of(QUERIES["flights_bounded_extract"](spark, tiny_dir))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*100, Partial", plan)


def test_next_flight_lookup_shuffles_unskewed_routes_once(
    spark, sample_dir, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = plan_of(QUERIES["cancellation_next_flight"](spark, sample_dir))
    # The other two exchanges shuffle only the cancelled flights and their next-flight matches.
    assert plan.count("Exchange") == 3
    assert plan.count("Window") == 1


def test_aqe_splits_skewed_join_between_aggregations(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
        }
    )
    df = spark.range(200_000, numPartitions=16).withColumn(
        "key", F.least("id", F.lit(1000))
    )
    joined_df = lookup(df, df.groupBy("key").count(), ["key"])
    result_df = joined_df.groupBy("key").agg(F.sum(F.col("id") / F.col("count")))
    assert len(result_df.collect()) == 1001
    assert "SortMergeJoin(skew=true)" in plan_of(result_df)
