"""DuckDB SQL reference queries for the reports, run against views named after the input tables.

The queries are used only in tests and favor readability over scalability.
"""

from flightmart.plans.flights.sql import (
    CLEAN_RECORDS,
    FLIGHTS,
    JSON_RECORDS,
    parse_date,
    is_known_code,
)
from flightmart.plans.monthly.sql import PERCENTAGES, fact_rows_query
from flightmart.schemas import CAUSES, MEASURES

FACTS = fact_rows_query("monthly_delays")

_CALENDAR_FACTS = f"(SELECT * FROM {FACTS} WHERE month BETWEEN 1 AND 12)"
_SUMS = ", ".join(f"sum({name}) AS {name}" for name in MEASURES)
_SCORES = "arr_flights, " + ", ".join(
    f"{expr} AS {name}" for name, expr in PERCENTAGES.items()
)
_ONTIME = f"{PERCENTAGES['ontime_per']} AS ontime_per"
_FINISHED = "flight_status IN ('landed', 'cancelled', 'diverted')"
_NOT_CANCELLED = "flight_status IS DISTINCT FROM 'cancelled'"


def totals_query(keys: str, fact_query: str = FACTS) -> str:
    """Build a subquery that sums all measures per group."""
    return f"(SELECT {keys}, {_SUMS} FROM {fact_query} GROUP BY {keys})"


def scorecard_query(keys: str, fact_query: str = FACTS) -> str:
    """Build a query for the flight count and the eight percentage metrics per group."""
    return f"SELECT {keys}, {_SCORES} FROM {totals_query(keys, fact_query)}"


CARRIER_SCORECARD = scorecard_query("carrier, carrier_name")

LOCATION_SCORECARD = f"""
SELECT 'airport' AS level, * FROM ({scorecard_query("state, city, airport")})
UNION ALL BY NAME SELECT 'city' AS level, * FROM ({scorecard_query("state, city")})
UNION ALL BY NAME SELECT 'state' AS level, * FROM ({scorecard_query("state")})
UNION ALL BY NAME {scorecard_query("level", f"(SELECT 'total' AS level, * FROM {FACTS})")}"""

TRAVEL_MONTHS = f"""
WITH months AS ({scorecard_query("month", _CALENDAR_FACTS)})
SELECT *, CASE WHEN ontime_per IS NOT NULL THEN (
    SELECT 1 + count(*) FROM months o WHERE o.ontime_per > m.ontime_per)::INT END AS ontime_rank
FROM months m"""

_BY_CAUSE = " UNION ALL ".join(
    f"SELECT year, '{cause}' AS cause, {cause}_ct AS flights, {cause}_delay AS minutes FROM years"
    for cause in CAUSES
)

DELAY_CAUSES = f"""
WITH years AS {totals_query("year")}
SELECT *, minutes * 100 / nullif(sum(minutes) OVER (PARTITION BY year), 0) AS minutes_per
FROM ({_BY_CAUSE})"""

BEST_CARRIERS = f"""
SELECT airport, month, carrier, carrier_name, arr_flights, ontime_per, row_number() OVER (
    PARTITION BY airport, month ORDER BY ontime_per DESC, carrier, carrier_name)::INT AS place
FROM ({scorecard_query("airport, month, carrier, carrier_name", _CALENDAR_FACTS)})
WHERE arr_flights >= 100 QUALIFY place <= 3"""

DESTINATION_BEST_MONTHS = f"""
SELECT state, city, count(*) AS months,
       first(month ORDER BY ontime_per DESC, month) AS best_month,
       first(month ORDER BY ontime_per, month) AS worst_month,
       max(ontime_per) AS best_ontime_per, min(ontime_per) AS worst_ontime_per
FROM ({scorecard_query("state, city, month", _CALENDAR_FACTS)}) WHERE arr_flights >= 100 GROUP BY ALL"""

CARRIER_YEARLY_TREND = f"""
WITH years AS ({scorecard_query("carrier, year")})
SELECT y.carrier, y.year, y.arr_flights, y.ontime_per, y.ontime_per - p.ontime_per AS change_points,
       CASE WHEN y.ontime_per IS NOT NULL THEN (
           SELECT 1 + count(*) FROM years o WHERE o.year = y.year AND o.ontime_per > y.ontime_per
       )::INT END AS ontime_rank
FROM years y LEFT JOIN years p ON p.carrier = y.carrier AND p.year = y.year - 1"""

AIRPORT_ROLLING_ONTIME = f"""
WITH months AS {totals_query("airport, year, month", _CALENDAR_FACTS)},
periods AS (
    SELECT m.airport, m.year, m.month, count(*) AS months_reported, sum(e.arr_delay) AS arr_delay,
           sum(e.arr_flights) AS arr_flights, sum(e.arr_del15) AS arr_del15
    FROM months m JOIN months e
      ON e.airport = m.airport AND (m.year - e.year) * 12 + m.month - e.month BETWEEN 0 AND 11
    GROUP BY ALL)
SELECT airport, year, month, months_reported, arr_flights, {_ONTIME},
       arr_delay / nullif(arr_flights, 0) AS minutes_per_flight
FROM periods"""

DASHBOARD_TOTALS = f"""
SELECT year, month, carrier, state, airports,
       arr_flights, arr_del15, arr_cancelled, arr_diverted, arr_delay, {_ONTIME}
FROM (SELECT year, month, carrier, state, count(DISTINCT airport) AS airports, {_SUMS}
      FROM {FACTS} GROUP BY CUBE (year, month, carrier, state) HAVING count(*) > 0)"""

CARRIER_VERSUS_PEERS = f"""
WITH cells AS {totals_query("carrier, airport, year, month")},
kept AS (
    SELECT c.carrier, year, c.arr_flights, c.arr_del15,
           c.arr_flights * sum(p.arr_del15) / sum(p.arr_flights) AS expected
    FROM cells c JOIN cells p USING (airport, year, month) WHERE p.carrier <> c.carrier
    GROUP BY c.carrier, airport, year, month, c.arr_flights, c.arr_del15
    HAVING c.arr_flights > 0 AND sum(p.arr_flights) > 0)
SELECT carrier, year, sum(arr_flights) AS arr_flights, sum(arr_del15) AS late_flights,
       sum(expected) AS expected_late, sum(arr_del15) / nullif(sum(expected), 0) AS late_index
FROM kept GROUP BY ALL"""

AIRPORT_CARRIER_SHARE = f"""
WITH shares AS (
    SELECT *, arr_flights / sum(arr_flights) OVER (PARTITION BY airport, year) AS share
    FROM {totals_query("airport, year, carrier")} WHERE arr_flights > 0)
SELECT airport, year, count(*) AS carriers, sum(arr_flights) AS arr_flights,
       first(carrier ORDER BY share DESC, carrier) AS top_carrier, max(share) AS top_share,
       sum(share * share) AS concentration
FROM shares GROUP BY ALL"""

_CAUSE_MINUTES_LIST = "[" + ", ".join(f"{cause}_delay" for cause in CAUSES) + "]"

DISRUPTED_MONTHS = f"""
WITH months AS (
    SELECT *, arr_del15 * 100 / arr_flights AS late_per
    FROM {totals_query("airport, year, month", _CALENDAR_FACTS)} WHERE arr_flights >= 100),
seasons AS (
    SELECT airport, month, median(late_per) AS usual_late_per FROM months
    GROUP BY ALL HAVING count(*) >= 3)
SELECT airport, year, month, arr_flights, late_per, usual_late_per,
       {list(CAUSES)}[list_position({_CAUSE_MINUTES_LIST}, list_max({_CAUSE_MINUTES_LIST}))] AS main_cause
FROM months JOIN seasons USING (airport, month) WHERE late_per > 2 * usual_late_per"""

REPORTING_GAPS = f"""
WITH months AS (
    SELECT DISTINCT carrier, airport, make_date(year, month, 1) AS day FROM {_CALENDAR_FACTS})
SELECT a.carrier, a.airport, strftime(a.day + INTERVAL 1 MONTH, '%Y%m')::BIGINT AS first_missing,
       strftime(min(b.day) - INTERVAL 1 MONTH, '%Y%m')::BIGINT AS last_missing,
       date_diff('month', a.day, min(b.day)) - 1 AS missing_months
FROM months a JOIN months b ON a.carrier = b.carrier AND a.airport = b.airport AND b.day > a.day
GROUP BY a.carrier, a.airport, a.day HAVING missing_months > 0"""

ROUTE_SUMMARY = f"""
SELECT departure_icao, arrival_icao, count(*) AS records,
       count(*) FILTER (flight_status = 'cancelled') AS cancellations,
       avg(departure_delay) AS mean_departure_delay, avg(arrival_delay) AS mean_arrival_delay
FROM ({CLEAN_RECORDS}) GROUP BY ALL"""

ROUTE_BEST_AIRLINES = f"""
WITH airlines AS (
    SELECT departure_icao, arrival_icao, airline_icao, count(*) AS flights,
           count(*) FILTER (flight_status = 'landed' AND arrival_delay < 15) AS ontime_flights,
           ontime_flights * 100 / flights AS ontime_per
    FROM ({FLIGHTS}) WHERE {_FINISHED} AND {is_known_code("arrival_icao")} AND {is_known_code("airline_icao")}
    GROUP BY 1, 2, 3 HAVING flights >= 10)
SELECT *, row_number() OVER (PARTITION BY departure_icao, arrival_icao
    ORDER BY ontime_per DESC, flights DESC, airline_icao)::INT AS place
FROM airlines QUALIFY place <= 3"""

BUSIEST_ROUTES = f"""
SELECT departure_icao, arrival_icao, count(*) AS estimated_records,
       sum(count(*)) OVER ()::BIGINT AS total_records
FROM ({CLEAN_RECORDS}) WHERE {is_known_code("departure_icao")} AND {is_known_code("arrival_icao")}
GROUP BY 1, 2 QUALIFY estimated_records * 500 >= total_records"""

AIRLINE_DAILY_STATUS = f"""
SELECT airline_icao, flight_date, count(*) AS flights,
       count(*) FILTER (flight_status = 'scheduled') AS scheduled,
       count(*) FILTER (flight_status = 'active') AS active,
       count(*) FILTER (flight_status = 'landed') AS landed,
       count(*) FILTER (flight_status = 'cancelled') AS cancelled,
       count(*) FILTER (flight_status = 'diverted') AS diverted,
       flights - scheduled - active - landed - cancelled - diverted AS other_status,
       count(*) FILTER (flight_status = 'landed' AND arrival_delay >= 15) AS late_arrivals,
       avg(arrival_delay) FILTER (flight_status = 'landed') AS mean_arrival_delay
FROM ({FLIGHTS}) GROUP BY 1, 2"""

AIRPORT_DAILY_TRAFFIC = f"""
WITH flights AS ({FLIGHTS}),
d AS (
    SELECT departure_icao AS icao, departure_scheduled AS day, count(*) AS total,
           count(*) FILTER (flight_status = 'cancelled') AS cancelled,
           count(*) FILTER ({_NOT_CANCELLED} AND departure_delay >= 15) AS late
    FROM flights GROUP BY ALL),
a AS (
    SELECT arrival_icao AS icao, arrival_scheduled AS day, count(*) AS total,
           count(*) FILTER (flight_status = 'cancelled') AS cancelled,
           count(*) FILTER ({_NOT_CANCELLED} AND arrival_delay >= 15) AS late
    FROM flights GROUP BY ALL)
SELECT icao, day, coalesce(d.total, 0) AS departures, coalesce(a.total, 0) AS arrivals,
       coalesce(d.cancelled, 0) AS cancelled_departures,
       coalesce(a.cancelled, 0) AS cancelled_arrivals,
       coalesce(d.late, 0) AS late_departures, coalesce(a.late, 0) AS late_arrivals
FROM d FULL JOIN a USING (icao, day) WHERE {is_known_code("icao")} AND day IS NOT NULL"""

DEPARTURE_TIME_PROFILE = f"""
SELECT departure_icao, isodow(local)::INT AS weekday, hour(local)::INT AS hour, count(*) AS flights,
       count(*) FILTER (departure_delay >= 15) * 100 / count(*) AS late_per,
       avg(departure_delay) AS mean_delay
FROM (SELECT *, TRY_CAST(left(departure_text, 19) AS TIMESTAMP) AS local FROM ({FLIGHTS}))
WHERE flight_status IN ('active', 'landed', 'diverted') AND departs IS NOT NULL GROUP BY ALL"""

CHRONICALLY_LATE_FLIGHTS = f"""
WITH rated AS (
    SELECT *, NOT (flight_status = 'landed' AND arrival_delay < 15) AS bad
    FROM ({FLIGHTS}) WHERE {_FINISHED}),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY flight_icao, departure_icao ORDER BY flight_date)
            - row_number() OVER (PARTITION BY flight_icao, departure_icao, bad ORDER BY flight_date)
              AS island
    FROM rated),
streaks AS (
    SELECT *, count(*) OVER (PARTITION BY flight_icao, departure_icao, bad, island) AS streak
    FROM islands)
SELECT flight_icao, departure_icao, count(*) AS flights, count(*) FILTER (bad) AS bad_flights,
       max(streak) FILTER (bad) AS longest_streak
FROM streaks GROUP BY ALL HAVING flights >= 10 AND bad_flights > flights / 2"""

CONNECTIONS_AT_RISK = f"""
WITH flights AS ({FLIGHTS}), onward AS (SELECT * FROM flights WHERE {_NOT_CANCELLED})
SELECT f.flight_date, f.flight_icao, f.departure_icao, f.arrival_icao, f.arrival_delay,
       count(o.departs) AS connections,
       count(*) FILTER (o.departs - f.arrives < (f.arrival_delay + 45) * 60) AS at_risk
FROM flights f LEFT JOIN onward o
  ON o.departure_icao = f.arrival_icao AND (o.page_id, o.pos) <> (f.page_id, f.pos)
 AND o.departs BETWEEN f.arrives + 45 * 60 AND f.arrives + 240 * 60
WHERE f.flight_status = 'landed' AND f.arrival_delay >= 15 AND {is_known_code("f.arrival_icao")}
  AND f.arrives IS NOT NULL
GROUP BY ALL"""

NEXT_FLIGHTS = f"""
WITH flights AS (SELECT * FROM ({FLIGHTS}) WHERE {is_known_code("arrival_icao")} AND departs IS NOT NULL),
flying AS (SELECT * FROM flights WHERE {_NOT_CANCELLED})
SELECT c.flight_date, c.flight_icao, c.departure_icao, c.arrival_icao,
       n.flight_date AS next_flight_date, n.flight_icao AS next_flight_icao,
       (n.departs - c.departs) / 60 AS wait_minutes
FROM flights c LEFT JOIN flying n
  ON n.departure_icao = c.departure_icao AND n.arrival_icao = c.arrival_icao
 AND n.departs > c.departs
WHERE c.flight_status = 'cancelled'
QUALIFY row_number() OVER (
    PARTITION BY c.page_id, c.pos ORDER BY n.departs, n.flight_icao, n.flight_date) = 1"""

KNOCK_ON_DELAYS = f"""
WITH flights AS ({FLIGHTS}),
turns AS (
    SELECT a.airline_icao, a.arrival_icao AS icao, a.arrival_delay >= 15 AS came_late,
           if(d.departure_delay >= 15, 100, 0) AS left_late
    FROM flights a JOIN flights d
      ON d.flight_icao = a.flight_icao AND d.departure_icao = a.arrival_icao
     AND d.departs - a.arrives BETWEEN 1 AND 360 * 60
    WHERE a.flight_status = 'landed' AND d.flight_status IN ('active', 'landed', 'diverted')
    QUALIFY row_number() OVER (PARTITION BY a.page_id, a.pos ORDER BY d.departs, d.flight_date) = 1)
SELECT airline_icao, icao, count(*) AS turns, count(*) FILTER (came_late) AS late_arrivals,
       avg(left_late) FILTER (came_late) AS late_after_late_per,
       avg(left_late) FILTER (NOT came_late) AS late_after_punctual_per
FROM turns GROUP BY ALL"""

LIVE_VERSUS_HISTORY = f"""
WITH records AS (
    SELECT record ->> '$.airline.iata' AS carrier, record ->> '$.arrival.iata' AS airport,
           month({parse_date("(record ->> '$.flight_date')")}) AS month,
           coalesce(TRY_CAST(record ->> '$.arrival.delay' AS DOUBLE), 0) AS delay
    FROM ({JSON_RECORDS}) WHERE (record ->> '$.flight_status') = 'landed'),
live AS (
    SELECT carrier, airport, month, count(*) AS live_records,
           count(*) FILTER (delay >= 15 AND NOT isnan(delay)) * 100 / count(*) AS live_late_per
    FROM records WHERE carrier <> '' AND airport <> '' AND month IS NOT NULL GROUP BY ALL)
SELECT live.*, coalesce(arr_flights, 0) AS history_flights,
       arr_del15 * 100 / nullif(arr_flights, 0) AS history_late_per
FROM live LEFT JOIN {totals_query("carrier, airport, month")} USING (carrier, airport, month)"""
