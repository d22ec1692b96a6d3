"""DuckDB reference queries for the combined tables. Used only by tests."""

from flightmart.plans.flights.sql import (
    FLIGHTS,
    JSON_RECORDS,
    parse_date,
    is_known_code,
)
from flightmart.plans.monthly.sql import PERCENTAGES, fact_rows_query

_FACTS = f"(FROM {fact_rows_query('monthly_delays')} WHERE month BETWEEN 1 AND 12)"

_CODE_CROSSWALK = f"""
WITH records AS ({JSON_RECORDS}),
objects AS (
    SELECT 'airport' AS kind, record -> '$.departure' AS codes FROM records
    UNION ALL SELECT 'airport', record -> '$.arrival' FROM records
    UNION ALL SELECT 'airline', record -> '$.airline' FROM records),
pairs AS (
    SELECT kind, codes ->> '$.icao' AS icao, codes ->> '$.iata' AS iata, count(*) AS uses
    FROM objects GROUP BY ALL)
SELECT kind, icao, first(iata ORDER BY uses DESC, iata) AS iata, count(*) AS candidates
FROM pairs WHERE {is_known_code("icao")} AND {is_known_code("pairs.iata")} GROUP BY ALL"""

CONFORMED_MEMBERS = f"""
WITH landed AS (
    FROM (SELECT 'airport' AS kind, departure_icao AS icao FROM flight_records
          UNION SELECT 'airport', arrival_icao FROM flight_records
          UNION SELECT 'airline', airline_icao FROM flight_records)
    WHERE {is_known_code("icao")}),
coded AS (FROM ({_CODE_CROSSWALK}) FULL JOIN landed USING (kind, icao)),
described AS (
    FROM (SELECT 'airport' AS kind, airport AS iata, airport_name AS name, state, city, year, month
          FROM {_FACTS}
          UNION SELECT 'airline', carrier, carrier_name, NULL, NULL, year, month FROM {_FACTS})
    QUALIFY row_number() OVER (
        PARTITION BY kind, iata ORDER BY year DESC, month DESC, name, state, city) = 1)
SELECT kind, icao, iata, coalesce(candidates, 0) AS candidates, name, state, city
FROM coded FULL JOIN described USING (kind, iata)"""

UNIFIED_HISTORY = f"""
WITH links AS ({_CODE_CROSSWALK}),
flights AS (
    SELECT *, {parse_date("flight_date")} AS day,
           flight_status = 'landed' AND arrival_delay >= 15 AS late
    FROM ({FLIGHTS}) WHERE flight_status IN ('landed', 'cancelled', 'diverted')),
reported AS (
    SELECT year, month, carrier, airport, 'reported' AS source, sum(arr_flights) AS arr_flights,
           sum(arr_del15) AS arr_del15, sum(arr_cancelled) AS arr_cancelled,
           sum(arr_diverted) AS arr_diverted, sum(arr_delay) AS arr_delay
    FROM {_FACTS} GROUP BY ALL),
feed AS (
    SELECT year(day) AS year, month(day) AS month, c.iata AS carrier, a.iata AS airport, 'feed',
           count(*), count_if(late), count_if(flight_status = 'cancelled'),
           count_if(flight_status = 'diverted'), sum(if(late, arrival_delay, 0))
    FROM flights
    JOIN links c ON c.kind = 'airline' AND c.icao = airline_icao
    JOIN links a ON a.kind = 'airport' AND a.icao = arrival_icao
    WHERE day IS NOT NULL GROUP BY ALL)
SELECT *, {PERCENTAGES["ontime_per"]} AS ontime_per
FROM (FROM reported UNION ALL FROM feed ANTI JOIN reported USING (year, month, carrier, airport))"""
