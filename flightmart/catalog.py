"""Registry of the jobs and reports that run on a data directory, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from flightmart.plans.combined import dimensions, history
from flightmart.plans.flights import (
    backfill,
    compaction,
    growing_star,
    latest,
    polling,
    schedule,
    timetable,
)
from flightmart.plans.flights import cleaning as flights_cleaning
from flightmart.plans.flights import ingest as flights_ingest
from flightmart.plans.flights import job as flights_job
from flightmart.plans.flights import quality as flights_quality
from flightmart.plans.flights import star as flights_star
from flightmart.plans.models import airport_types, arrivals, forecast
from flightmart.plans.monthly import carriers, changes, release, revisions
from flightmart.plans.monthly import cleaning as monthly_cleaning
from flightmart.plans.monthly import ingest as monthly_ingest
from flightmart.plans.monthly import job as monthly_job
from flightmart.plans.monthly import quality as monthly_quality
from flightmart.plans.monthly import star as monthly_star
from flightmart.plans.network import journeys, structure, trips
from flightmart.plans.reports import (
    competition,
    connections,
    dashboard,
    flight_numbers,
    integrity,
    live,
    operations,
    routes,
    scorecards,
    trends,
)
from flightmart.streaming import airports as airport_streams
from flightmart.streaming import estimates as estimate_stream
from flightmart.streaming import flights as flight_streams
from flightmart.streaming import ingest as ingest_streams
from flightmart.streaming import scorecard as scorecard_stream

_QUERIES = (
    monthly_ingest.monthly_ingest,
    monthly_ingest.monthly_rejected_lines,
    monthly_cleaning.monthly_clean,
    monthly_cleaning.monthly_preview,
    monthly_star.monthly_dimensions,
    monthly_star.monthly_star_build,
    monthly_star.monthly_warehouse_load,
    monthly_job.monthly_end_to_end,
    release.monthly_gated_release,
    revisions.monthly_revision_merge,
    changes.monthly_snapshot_changes,
    changes.revision_impact,
    monthly_quality.monthly_quality_report,
    monthly_quality.monthly_reconciliation,
    carriers.carrier_name_history,
    carriers.carrier_lineage,
    flights_ingest.flights_ingest,
    flights_ingest.flights_bounded_extract,
    flights_cleaning.flights_clean,
    flights_star.flights_dimensions,
    flights_star.flights_star_build,
    flights_star.flights_warehouse_load,
    flights_job.flights_end_to_end,
    schedule.flights_scheduled_runs,
    compaction.flights_landing_compaction,
    backfill.flights_daily_backfill,
    growing_star.flights_star_append,
    latest.flights_latest_merge,
    flights_quality.flights_quality_report,
    flights_quality.response_audit,
    flights_quality.airport_name_variants,
    flights_quality.run_date_check,
    polling.feed_polling_gaps,
    timetable.flight_timetable,
    dimensions.conformed_dimensions,
    history.unified_monthly_history,
    integrity.star_integrity,
    scorecards.carrier_scorecard,
    scorecards.location_scorecard,
    scorecards.travel_months,
    scorecards.delay_causes,
    scorecards.best_carriers,
    scorecards.destination_best_months,
    dashboard.dashboard_totals,
    trends.carrier_yearly_trend,
    trends.airport_rolling_ontime,
    trends.disrupted_months,
    trends.monthly_reporting_gaps,
    competition.carrier_versus_peers,
    competition.airport_carrier_share,
    routes.route_summary,
    routes.route_best_airlines,
    routes.route_delay_percentiles,
    routes.busiest_routes,
    operations.airline_daily_status,
    operations.airport_daily_traffic,
    operations.departure_time_profile,
    operations.chronically_late_flights,
    connections.connections_at_risk,
    connections.cancellation_next_flight,
    connections.delay_propagation,
    flight_numbers.airport_distinct_flights,
    live.live_versus_history,
    structure.route_network_components,
    structure.airport_hub_rank,
    journeys.least_delay_paths,
    journeys.earliest_arrivals,
    trips.trip_recommendations,
    arrivals.late_arrival_classifier,
    arrivals.arrival_delay_regression,
    forecast.ontime_forecast,
    airport_types.airport_delay_clusters,
    ingest_streams.stream_flights_ingest,
    ingest_streams.stream_new_records,
    airport_streams.stream_airport_delay_windows,
    airport_streams.stream_disruption_episodes,
    flight_streams.stream_status_changes,
    flight_streams.stream_landing_confirmations,
    scorecard_stream.stream_revised_scorecard,
    estimate_stream.stream_arrival_estimates,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    query.__name__: query for query in _QUERIES
}
