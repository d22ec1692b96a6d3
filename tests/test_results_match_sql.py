"""Compare every query that can be expressed in SQL with its DuckDB reference result."""

import re

import pytest

from flightmart.catalog import QUERIES
from flightmart.operators import joins
from flightmart.plans.combined import sql as combined_sql
from flightmart.plans.flights import sql as flights_sql
from flightmart.plans.models import sql as models_sql
from flightmart.plans.monthly import sql as monthly_sql
from flightmart.plans.network import sql as network_sql
from flightmart.plans.reports import sql as reports_sql
from flightmart.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql

# Physical plan operators for nested loop joins, Cartesian products and Python UDFs.
UNSCALABLE_OPERATOR_PATTERN = "NestedLoop|Cartesian|Python|Pandas"

REFERENCE_SQL = {
    "monthly_ingest": monthly_sql.LANDED_SNAPSHOTS,
    "monthly_rejected_lines": monthly_sql.REJECTED_LINES,
    "monthly_clean": monthly_sql.CLEAN_ROWS,
    "monthly_preview": monthly_sql.PREVIEW_ROWS,
    "monthly_dimensions": monthly_sql.DIMENSION_MEMBERS,
    "monthly_star_build": monthly_sql.RESOLVED_FACT,
    "monthly_warehouse_load": monthly_sql.WAREHOUSE_SIZES,
    "monthly_end_to_end": monthly_sql.PUBLISHED_FACT,
    "monthly_revision_merge": monthly_sql.REVISED_ROWS,
    "monthly_snapshot_changes": monthly_sql.SNAPSHOT_CHANGES,
    "revision_impact": monthly_sql.REVISION_IMPACT,
    "monthly_quality_report": monthly_sql.RULE_FAILURES,
    "monthly_reconciliation": monthly_sql.ROW_RECONCILIATION,
    "carrier_name_history": monthly_sql.NAME_HISTORY,
    "carrier_lineage": monthly_sql.LINEAGES,
    "flights_ingest": flights_sql.LANDED_RECORDS,
    "flights_bounded_extract": flights_sql.DAILY_EXTRACTS,
    "flights_clean": flights_sql.CLEAN_RECORDS,
    "flights_dimensions": flights_sql.DIMENSION_MEMBERS,
    "flights_star_build": flights_sql.KEYED_FACT,
    "flights_warehouse_load": flights_sql.WAREHOUSE_SIZES,
    "flights_end_to_end": flights_sql.PUBLISHED_FACT,
    "flights_daily_backfill": flights_sql.DAILY_FACTS,
    "flights_star_append": flights_sql.GROWN_FACT,
    "flights_latest_merge": flights_sql.LATEST_STATES,
    "flights_quality_report": flights_sql.CLEANING_COUNTS,
    "response_audit": flights_sql.RESPONSE_OUTCOMES,
    "airport_name_variants": flights_sql.NAME_VARIANTS,
    "run_date_check": flights_sql.CLOCK_DATES,
    "monthly_gated_release": monthly_sql.RELEASE_LOG,
    "flights_scheduled_runs": flights_sql.RUN_LOG,
    "feed_polling_gaps": flights_sql.POLLING_SLOTS,
    "flight_timetable": flights_sql.RECURRING_SERVICES,
    "conformed_dimensions": combined_sql.CONFORMED_MEMBERS,
    "unified_monthly_history": combined_sql.UNIFIED_HISTORY,
    "carrier_scorecard": reports_sql.CARRIER_SCORECARD,
    "location_scorecard": reports_sql.LOCATION_SCORECARD,
    "travel_months": reports_sql.TRAVEL_MONTHS,
    "delay_causes": reports_sql.DELAY_CAUSES,
    "best_carriers": reports_sql.BEST_CARRIERS,
    "destination_best_months": reports_sql.DESTINATION_BEST_MONTHS,
    "dashboard_totals": reports_sql.DASHBOARD_TOTALS,
    "carrier_yearly_trend": reports_sql.CARRIER_YEARLY_TREND,
    "airport_rolling_ontime": reports_sql.AIRPORT_ROLLING_ONTIME,
    "disrupted_months": reports_sql.DISRUPTED_MONTHS,
    "monthly_reporting_gaps": reports_sql.REPORTING_GAPS,
    "carrier_versus_peers": reports_sql.CARRIER_VERSUS_PEERS,
    "airport_carrier_share": reports_sql.AIRPORT_CARRIER_SHARE,
    "route_summary": reports_sql.ROUTE_SUMMARY,
    "route_best_airlines": reports_sql.ROUTE_BEST_AIRLINES,
    "busiest_routes": reports_sql.BUSIEST_ROUTES,
    "airline_daily_status": reports_sql.AIRLINE_DAILY_STATUS,
    "airport_daily_traffic": reports_sql.AIRPORT_DAILY_TRAFFIC,
    "departure_time_profile": reports_sql.DEPARTURE_TIME_PROFILE,
    "chronically_late_flights": reports_sql.CHRONICALLY_LATE_FLIGHTS,
    "connections_at_risk": reports_sql.CONNECTIONS_AT_RISK,
    "cancellation_next_flight": reports_sql.NEXT_FLIGHTS,
    "delay_propagation": reports_sql.KNOCK_ON_DELAYS,
    "live_versus_history": reports_sql.LIVE_VERSUS_HISTORY,
    "route_network_components": network_sql.COMPONENTS,
    "arrival_delay_regression": models_sql.DELAY_CARRYOVER,
    "stream_flights_ingest": streaming_sql.INGESTED_RECORDS,
    "stream_airport_delay_windows": streaming_sql.DELAY_WINDOWS,
    "stream_disruption_episodes": streaming_sql.DISRUPTION_EPISODES,
    "stream_status_changes": streaming_sql.STATUS_HISTORY,
    "stream_landing_confirmations": streaming_sql.LANDING_CONFIRMATIONS,
    "stream_revised_scorecard": streaming_sql.REVISED_SCORECARD,
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_tables(explained, sample_dir, name):
    result_df, plans = explained(QUERIES[name], sample_dir)
    assert_matches_sql(result_df, sample_dir, REFERENCE_SQL[name])
    assert not re.findall(UNSCALABLE_OPERATOR_PATTERN, plans)


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_cases_with_non_default_config(
    spark, awkward_dir, configure, monkeypatch, name
):
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.sources.partitionOverwriteMode": "dynamic",
        }
    )
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), empty_dir, REFERENCE_SQL[name])
