"""DuckDB reference queries for the network jobs that can be expressed in SQL.

The queries read views named after the input tables. They favour readability over scalability
and are only run by tests.
"""

from flightmart.plans.flights.sql import CLEAN_RECORDS, FLIGHTS, is_known_code

COMPONENTS = f"""
WITH RECURSIVE routes AS (
    SELECT DISTINCT departure_icao AS a, arrival_icao AS b FROM ({CLEAN_RECORDS})
    WHERE {is_known_code("a")} AND {is_known_code("b")} AND a <> b),
links AS (SELECT a, b FROM routes UNION SELECT b, a FROM routes),
reach AS (
    SELECT a AS icao, a AS other FROM links
    UNION SELECT icao, b FROM reach JOIN links ON a = other)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size
FROM (SELECT icao, min(other) AS component FROM reach GROUP BY icao)"""

EARLIEST_ARRIVALS = f"""
WITH RECURSIVE legs AS (
    SELECT departure_icao, arrival_icao, departs, arrives FROM ({FLIGHTS})
    WHERE flight_status IS DISTINCT FROM 'cancelled' AND {is_known_code("arrival_icao")}
      AND arrives > departs),
hub AS (SELECT departure_icao AS origin FROM legs GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
reach AS (
    SELECT origin, origin AS icao, -1e15::BIGINT AS arrival FROM hub
    UNION
    SELECT origin, arrival_icao, min(arrives) FROM reach
    JOIN legs ON departure_icao = icao AND departs >= arrival + 45 * 60 GROUP BY ALL)
SELECT icao, origin, to_timestamp(min(arrival)) AS earliest_arrival
FROM reach WHERE icao <> origin GROUP BY ALL"""
