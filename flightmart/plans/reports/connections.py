"""The impact of delays and cancellations on onward flights and passenger connections."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.dates import MINUTE, epoch_seconds
from flightmart.functions.flights import MIN_CONNECTION_MINUTES, has_status, is_late
from flightmart.functions.measures import percent
from flightmart.functions.text import is_known
from flightmart.operators.joins import find_hot_keys, lookup
from flightmart.operators.timeline import count_prior_events, join_next_event
from flightmart.plans.flights.cleaning import read_records
from flightmart.plans.flights.latest import get_latest_flights
from flightmart.schemas import FLIGHT_KEY, ROUTE
from flightmart.scratch import materialize

# Maximum time after an arrival for a departure to count as a connection.
MAX_CONNECTION_MINUTES = 240
# A flight number that departs again within this time is assumed to use the same aircraft.
MAX_TURN_MINUTES = 360


def count_at_risk_connections(records: DataFrame) -> DataFrame:
    """Count each late arrival's onward ``connections`` and those its delay puts ``at_risk``.

    To avoid a range join between arrivals and departures, each count is computed as the difference
    between the airport's cumulative departure counts at two timestamps.
    """
    flights = materialize(
        get_latest_flights(
            records,
            "flight_status",
            "arrival_icao",
            "arrival_delay",
            departs=epoch_seconds("departure_scheduled"),
            arrives=epoch_seconds("arrival_scheduled"),
        ).filter(~has_status("cancelled"))
    )
    departures = flights.filter(F.col("departs").isNotNull()).select(
        F.col("departure_icao").alias("arrival_icao"), F.col("departs").alias("instant")
    )
    bounds = (
        flights.filter(has_status("landed") & is_late("arrival_delay"))
        .filter(is_known("arrival_icao") & F.col("arrives").isNotNull())
        .select("*", F.explode(_connection_bounds()).alias("bound", "instant"))
    )
    # A flight that returns to its origin must not count as its own connection.
    includes_self = F.expr("departure_icao = arrival_icao AND departs < instant")
    other_departures = F.col("departures") - F.when(includes_self, 1).otherwise(0)

    def count_before(bound: str) -> Column:
        return F.max(F.when(F.col("bound") == bound, other_departures))

    return (
        count_prior_events(
            bounds, departures, ["arrival_icao"], "instant", "departures"
        )
        .groupBy(*FLIGHT_KEY, "arrival_icao", "arrival_delay")
        .agg(
            (count_before("closes") - count_before("opens")).alias("connections"),
            (count_before("safe") - count_before("opens")).alias("at_risk"),
        )
    )


def _connection_bounds() -> Column:
    """Return the connection window's start, first safe time and exclusive end in epoch seconds."""
    window_start = F.col("arrives") + MIN_CONNECTION_MINUTES * MINUTE
    window_end = F.col("arrives") + MAX_CONNECTION_MINUTES * MINUTE + 1
    safe_start = F.ceil(
        F.least(window_start + F.col("arrival_delay") * MINUTE, window_end)
    )
    return F.create_map(
        F.lit("opens"),
        window_start,
        F.lit("safe"),
        safe_start,
        F.lit("closes"),
        window_end,
    )


def find_next_flights(records: DataFrame) -> DataFrame:
    """For each cancellation, find the next flight on its route by any airline and the wait time."""
    departure_time = epoch_seconds("departure_scheduled")
    flights = get_latest_flights(
        records, "flight_status", "arrival_icao", departs=departure_time
    )
    flights = materialize(
        flights.filter(is_known("arrival_icao") & F.col("departs").isNotNull())
    )
    cancelled = flights.filter(has_status("cancelled"))
    operating = flights.filter(~has_status("cancelled"))
    tiebreakers = ["flight_icao", "flight_date"]
    hot_keys = find_hot_keys(flights, ROUTE)
    return join_next_event(
        cancelled, operating, ROUTE, "departs", tiebreakers, "next", hot_keys
    ).select(
        *FLIGHT_KEY,
        "arrival_icao",
        F.col("next.flight_date").alias("next_flight_date"),
        F.col("next.flight_icao").alias("next_flight_icao"),
        ((F.col("next.departs") - F.col("departs")) / MINUTE).alias("wait_minutes"),
    )


def compute_knock_on_delays(records: DataFrame) -> DataFrame:
    """Compute how often a flight number's next leg departs late, per airline and airport.

    A *turn* (turnaround) pairs a landed flight with the next operated leg of the same flight
    number, scheduled to leave its arrival airport within ``MAX_TURN_MINUTES``. Comparing turns
    after late and on-time arrivals shows where schedules propagate delays instead of absorbing them.
    """
    flights = materialize(
        get_latest_flights(
            records,
            "flight_status",
            "airline_icao",
            "arrival_icao",
            "departure_delay",
            "arrival_delay",
            departs=epoch_seconds("departure_scheduled"),
            arrives=epoch_seconds("arrival_scheduled"),
        ).filter(has_status("active", "landed", "diverted"))
    )
    inbound = flights.filter(has_status("landed") & F.col("arrives").isNotNull())
    inbound = inbound.withColumnsRenamed({"arrival_icao": "icao", "arrives": "instant"})
    outbound = flights.filter(F.col("departs").isNotNull())
    outbound = outbound.withColumnsRenamed(
        {"departure_icao": "icao", "departs": "instant"}
    )
    # Few flight numbers continue from their arrival airport, so semi joins prune most rows early.
    join_keys = ["flight_icao", "icao"]
    common_keys = materialize(
        inbound.select(join_keys)
        .distinct()
        .intersect(outbound.select(join_keys).distinct())
    )
    turns = join_next_event(
        lookup(inbound, common_keys, join_keys, "left_semi"),
        lookup(outbound, common_keys, join_keys, "left_semi"),
        keys=join_keys,
        time="instant",
        ties=["flight_date", "departure_delay"],
        name="next",
    ).filter(F.col("next.instant") - F.col("instant") <= MAX_TURN_MINUTES * MINUTE)

    def late_departure_percent(condition: Column) -> Column:
        return percent(
            F.count_if(condition & is_late("next.departure_delay")),
            F.count_if(condition),
        )

    is_late_arrival = is_late("arrival_delay")
    return turns.groupBy("airline_icao", "icao").agg(
        F.count("*").alias("turns"),
        F.count_if(is_late_arrival).alias("late_arrivals"),
        late_departure_percent(is_late_arrival).alias("late_after_late_per"),
        late_departure_percent(~is_late_arrival).alias("late_after_punctual_per"),
    )


def connections_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the onward connections that each late arrival puts at risk."""
    return count_at_risk_connections(read_records(spark, data_dir))


def cancellation_next_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next flight on the same route for each cancelled flight."""
    return find_next_flights(read_records(spark, data_dir))


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where arrival delays propagate to the same aircraft's next departure."""
    return compute_knock_on_delays(read_records(spark, data_dir))
