"""Reference queries for the models expressible in DuckDB SQL, over views named after the inputs.

These queries favor readability over scalability and are used only in tests.
"""

from flightmart.plans.flights.sql import FLIGHTS, is_known_code

DELAY_CARRYOVER = f"""
WITH points AS (
    SELECT airline_icao, departure_delay AS x, arrival_delay AS y FROM ({FLIGHTS})
    WHERE flight_status = 'landed' AND {is_known_code("airline_icao")} AND reported)
SELECT airline_icao, count(*) AS flights,
       CASE WHEN count(DISTINCT x) > 1 THEN covar_pop(x, y) / var_pop(x) END AS slope,
       avg(y) - slope * avg(x) AS intercept,
       CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) ^ 2 END
           AS r_squared
FROM points GROUP BY 1"""
