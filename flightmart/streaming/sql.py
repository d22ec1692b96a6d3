"""DuckDB reference queries over the input tables for each stream's output after all files arrive.

The queries favor simplicity over scalability and are only run by tests.
"""

from flightmart.plans.flights.sql import (
    CLEAN_RECORDS,
    COLUMNS,
    FLIGHT_KEY_COLUMNS,
    FLIGHT_POLLS,
    LANDED_RECORDS,
    clean_records_query,
    is_known_code,
)
from flightmart.plans.monthly.sql import REVISED_ROWS, fact_rows_query
from flightmart.plans.reports.sql import scorecard_query

INGESTED_RECORDS = clean_records_query(f"({LANDED_RECORDS})")

DISTINCT_RECORDS = f"SELECT DISTINCT {COLUMNS} FROM ({CLEAN_RECORDS})"

REVISED_SCORECARD = scorecard_query(
    "carrier, carrier_name", fact_rows_query(f"({REVISED_ROWS})")
)

DELAY_WINDOWS = f"""
SELECT departure_icao,
       to_timestamp((floor(epoch(fetched_at) / 3600) - hours_back) * 3600) AS window_start,
       count(*) AS records, count(*) FILTER (flight_status = 'cancelled') AS cancelled,
       count(*) FILTER (departure_delay >= 15) AS late_records,
       avg(departure_delay) AS mean_delay, max(departure_delay) AS max_delay
FROM (SELECT *, unnest([0, 1, 2]) AS hours_back FROM ({CLEAN_RECORDS}))
WHERE {is_known_code("departure_icao")} GROUP BY ALL"""

DISRUPTION_EPISODES = f"""
WITH gaps AS (
    SELECT *, epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (
        PARTITION BY departure_icao ORDER BY fetched_at) AS gap
    FROM ({CLEAN_RECORDS})
    WHERE {is_known_code("departure_icao")} AND (flight_status = 'cancelled' OR departure_delay >= 60)),
numbered AS (
    SELECT *, count(*) FILTER (gap > 7200e6) OVER (
        PARTITION BY departure_icao ORDER BY fetched_at) AS episode
    FROM gaps)
SELECT departure_icao, min(fetched_at) AS started_at, max(fetched_at) AS ended_at,
       count(*) AS records, count(*) FILTER (flight_status = 'cancelled') AS cancelled,
       max(departure_delay) AS max_delay
FROM numbered GROUP BY departure_icao, episode"""

_POLL_WINDOW = f"WINDOW polls AS (PARTITION BY {FLIGHT_KEY_COLUMNS} ORDER BY fetched_at, page_id, pos)"

STATUS_HISTORY = f"""
WITH starts AS (
    SELECT * FROM ({FLIGHT_POLLS}) {_POLL_WINDOW}
    QUALIFY row_number() OVER polls = 1
         OR lag(flight_status) OVER polls IS DISTINCT FROM flight_status)
SELECT {FLIGHT_KEY_COLUMNS}, (row_number() OVER polls)::INT AS version, flight_status,
       lag(flight_status) OVER polls AS previous_status,
       fetched_at AS valid_from, lead(fetched_at) OVER polls AS valid_to
FROM starts {_POLL_WINDOW}"""

LANDING_CONFIRMATIONS = f"""
WITH polls AS ({FLIGHT_POLLS}),
airborne AS (
    SELECT {FLIGHT_KEY_COLUMNS}, min(fetched_at) AS active_at FROM polls
    WHERE flight_status = 'active' GROUP BY ALL),
confirmed AS (
    SELECT {FLIGHT_KEY_COLUMNS}, fetched_at AS confirmed_at, flight_status AS confirmed_status, arrival_delay
    FROM polls JOIN airborne USING ({FLIGHT_KEY_COLUMNS})
    WHERE flight_status IN ('landed', 'diverted')
      AND epoch_us(fetched_at) - epoch_us(active_at) BETWEEN 0 AND 86400e6
    QUALIFY row_number() OVER (PARTITION BY {FLIGHT_KEY_COLUMNS} ORDER BY fetched_at, page_id, pos) = 1)
SELECT * FROM airborne LEFT JOIN confirmed USING ({FLIGHT_KEY_COLUMNS})"""
