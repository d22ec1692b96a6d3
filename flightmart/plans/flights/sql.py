"""DuckDB reference queries for the flight jobs, over views named after the input tables.

The queries favor readability over scalability and are only run by tests.
"""

from flightmart.plans.monthly.sql import number
from flightmart.schemas import FEED

COLUMNS = ", ".join(FEED.names)
FLIGHT_KEY_COLUMNS = "flight_date, flight_icao, departure_icao"
RUN_DATE = "timezone('America/Denver', fetched_at)::DATE"

_DIMENSION_COLUMNS = {
    "flight_key": "flight_date, flight_status, flight_icao",
    "dep_key": "departure_airport, departure_icao, departure_delay, departure_scheduled",
    "arr_key": "arrival_airport, arrival_icao, arrival_delay, arrival_scheduled",
    "airline_key": "airline_name, airline_icao",
}
_HAS_BOTH_DELAYS = (
    f"({number('departure_delay')} + {number('arrival_delay')} IS NOT NULL)"
)
_IS_USABLE = """flight_status IS DISTINCT FROM 'unknown'
    AND departure_airport IS NOT NULL AND arrival_airport IS NOT NULL"""


def is_known_code(code: str) -> str:
    """Return a SQL predicate checking that a code is not null, empty or the placeholder."""
    return f"{code} NOT IN ('', 'Unknown')"


def parse_date(expr: str) -> str:
    """Return a SQL expression that parses a ``yyyy-MM-dd`` string, yielding null if invalid."""
    matches_format = (
        rf"regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} NOT LIKE '0000%'"
    )
    return f"CASE WHEN {matches_format} THEN TRY_CAST({expr} AS DATE) END"


def _parse_epoch_seconds(expr: str) -> str:
    pattern = (
        r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-](0\d|1[0-8]):[0-5]\d)"
    )
    timestamp = f"TRY_CAST({expr} AS TIMESTAMPTZ)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN epoch({timestamp})::BIGINT END"


def _strip_non_ascii(expr: str) -> str:
    return f"regexp_replace({expr}, '[^[:ascii:]]', '', 'g')"


def clean_records_query(table: str) -> str:
    """Return a query that cleans the records of a table or subquery."""
    return f"""
    SELECT * REPLACE (
        coalesce({number("departure_delay")}, 0) AS departure_delay,
        coalesce({number("arrival_delay")}, 0) AS arrival_delay,
        {parse_date("left(departure_scheduled, 10)")} AS departure_scheduled,
        {parse_date("left(arrival_scheduled, 10)")} AS arrival_scheduled,
        if(airline_name IN ('', 'empty'), 'Unknown', airline_name) AS airline_name,
        if(flight_icao = '', 'Unknown', flight_icao) AS flight_icao,
        if(departure_icao = '', 'Unknown', departure_icao) AS departure_icao,
        if(arrival_icao = '', 'Unknown', arrival_icao) AS arrival_icao,
        {_strip_non_ascii("departure_airport")} AS departure_airport,
        {_strip_non_ascii("arrival_airport")} AS arrival_airport)
    FROM {table} WHERE {_IS_USABLE}"""


def _keyed_fact_query(
    table: str, order_by: str, output_columns: str = COLUMNS, scope: str = "true"
) -> str:
    first_seen_exprs = ", ".join(
        f"min(place) OVER (PARTITION BY star, {columns}) AS first_{key}"
        for key, columns in _DIMENSION_COLUMNS.items()
    )
    key_exprs = ", ".join(
        f"dense_rank() OVER (PARTITION BY star ORDER BY first_{key}) AS {key}"
        for key in _DIMENSION_COLUMNS
    )
    return f"""
    WITH placed AS (
        SELECT *, {scope} AS star, row_number() OVER (ORDER BY {order_by}) AS place
        FROM ({clean_records_query(table)}))
    SELECT {output_columns}, {key_exprs} FROM (SELECT *, {first_seen_exprs} FROM placed)"""


_RECORDS_WITH_RUN_DATE = f"(SELECT *, {RUN_DATE} AS run_date FROM flight_records)"

CLEAN_RECORDS = clean_records_query("flight_records")

KEYED_FACT = _keyed_fact_query("flight_records", "page_id, pos")

DAILY_FACTS = _keyed_fact_query(
    _RECORDS_WITH_RUN_DATE, "page_id, pos", f"run_date, {COLUMNS}", scope="run_date"
)

GROWN_FACT = _keyed_fact_query(
    _RECORDS_WITH_RUN_DATE, "run_date, page_id, pos", f"run_date, {COLUMNS}"
)

DIMENSION_MEMBERS = f"""
WITH fact AS ({KEYED_FACT})
SELECT 'flight' AS dimension, flight_key AS dim_key, flight_date, flight_status,
       NULL AS name, flight_icao AS icao, NULL AS delay, NULL AS scheduled FROM fact
UNION SELECT 'departure', dep_key, NULL, NULL, {_DIMENSION_COLUMNS["dep_key"]} FROM fact
UNION SELECT 'arrival', arr_key, NULL, NULL, {_DIMENSION_COLUMNS["arr_key"]} FROM fact
UNION SELECT 'airline', airline_key, NULL, NULL, airline_name, airline_icao, NULL, NULL FROM fact"""

WAREHOUSE_SIZES = f"""
WITH clean AS ({CLEAN_RECORDS})
SELECT 'aviation_fact_tab' AS table_name, count(*) AS row_count, 17 AS column_count FROM clean
UNION ALL SELECT 'flight_tab_dim', count(DISTINCT ({_DIMENSION_COLUMNS["flight_key"]})), 4 FROM clean
UNION ALL SELECT 'dep_tab_dim', count(DISTINCT ({_DIMENSION_COLUMNS["dep_key"]})), 5 FROM clean
UNION ALL SELECT 'av_arr_tab_dim', count(DISTINCT ({_DIMENSION_COLUMNS["arr_key"]})), 5 FROM clean
UNION ALL SELECT 'airline_tab_dim', count(DISTINCT ({_DIMENSION_COLUMNS["airline_key"]})), 3 FROM clean"""

# DuckDB's parser accepts trailing commas, which are not valid JSON.
_DOCUMENTS = rf"""(
    SELECT *, {RUN_DATE} AS run_date, CASE WHEN json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"(?:[^"\\]|\\.)*"', '0', 'g'), ',\s*[]}}]') THEN body END AS document
    FROM flight_responses)"""

JSON_RECORDS = f"""
SELECT run_date, response_id, (generate_subscripts(data, 1) - 1)::INT AS pos, unnest(data) AS record
FROM (SELECT *, json_extract(document, '$.data[*]') AS data FROM {_DOCUMENTS})"""

LANDED_RECORDS = f"""
SELECT run_date, response_id, pos,
       record ->> '$.flight_date' AS flight_date, record ->> '$.flight_status' AS flight_status,
       record ->> '$.departure.airport' AS departure_airport,
       record ->> '$.departure.icao' AS departure_icao,
       TRY_CAST(record ->> '$.departure.delay' AS DOUBLE) AS departure_delay,
       record ->> '$.departure.scheduled' AS departure_scheduled,
       record ->> '$.arrival.airport' AS arrival_airport,
       record ->> '$.arrival.icao' AS arrival_icao,
       TRY_CAST(record ->> '$.arrival.delay' AS DOUBLE) AS arrival_delay,
       record ->> '$.arrival.scheduled' AS arrival_scheduled,
       record ->> '$.airline.name' AS airline_name, record ->> '$.airline.icao' AS airline_icao,
       record ->> '$.flight.icao' AS flight_icao
FROM ({JSON_RECORDS})"""

PUBLISHED_FACT = _keyed_fact_query(f"({LANDED_RECORDS})", "response_id, pos")

RESPONSE_OUTCOMES = f"""
SELECT response_id, run_date,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_type(document, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
            WHEN json_array_length(document, '$.data') = 0 THEN 'empty' ELSE 'ok' END AS outcome,
       coalesce(json_array_length(document, '$.data'), 0)::BIGINT AS records,
       CASE WHEN outcome = 'no_data' THEN document ->> '$.error.code' END AS error_code,
       CASE WHEN body IS NOT NULL
            THEN nullif(min(response_id) OVER (PARTITION BY body), response_id) END AS repeat_of
FROM {_DOCUMENTS}"""

DAILY_EXTRACTS = f"""
SELECT * EXCLUDE (fetched_at) REPLACE (
           {number("departure_delay")} AS departure_delay,
           {number("arrival_delay")} AS arrival_delay),
       row_number() OVER (
           PARTITION BY run_date ORDER BY flight_date NULLS FIRST, page_id, pos)::INT AS place
FROM {_RECORDS_WITH_RUN_DATE} QUALIFY place <= 100"""

_WITH_RAW_VALUES = f"""(
    SELECT *, {_parse_epoch_seconds("departure_scheduled")} AS departs,
           {_parse_epoch_seconds("arrival_scheduled")} AS arrives, departure_scheduled AS departure_text,
           {_HAS_BOTH_DELAYS} AS reported
    FROM flight_records)"""

FLIGHT_POLLS = f"""
SELECT * FROM ({clean_records_query(_WITH_RAW_VALUES)})
WHERE flight_date IS NOT NULL AND {is_known_code("flight_icao")} AND {is_known_code("departure_icao")}"""

FLIGHTS = f"""
SELECT * FROM ({FLIGHT_POLLS}) QUALIFY row_number() OVER (
    PARTITION BY {FLIGHT_KEY_COLUMNS} ORDER BY fetched_at DESC, page_id DESC, pos DESC) = 1"""

LATEST_STATES = f"SELECT {COLUMNS}, page_id, pos, fetched_at FROM ({FLIGHTS})"

CLEANING_COUNTS = f"""
SELECT run_date, count(*) AS records, count(*) - count(DISTINCT (page_id, pos)) AS repeated_rows,
       count(*) FILTER (flight_status = 'unknown') AS unknown_status,
       count(*) FILTER (NOT is_kept AND flight_status IS DISTINCT FROM 'unknown')
           AS missing_airport,
       count(*) FILTER (is_kept) AS kept,
       count(*) FILTER (is_kept AND NOT {_HAS_BOTH_DELAYS}) AS filled_delay,
       count(*) FILTER (is_kept AND (airline_name IN ('', 'empty')
           OR '' IN (flight_icao, departure_icao, arrival_icao))) AS placeholder,
       count(*) FILTER (is_kept AND regexp_matches(
           departure_airport || arrival_airport, '[^[:ascii:]]')) AS stripped_name,
       count(*) FILTER (is_kept AND (
           departure_scheduled <> '' AND {parse_date("left(departure_scheduled, 10)")} IS NULL
           OR arrival_scheduled <> '' AND {parse_date("left(arrival_scheduled, 10)")} IS NULL))
           AS bad_schedule
FROM (SELECT *, {_IS_USABLE} AS is_kept FROM {_RECORDS_WITH_RUN_DATE}) GROUP BY ALL"""

NAME_VARIANTS = f"""
WITH spellings AS (
    SELECT icao, name, count(*) AS mentions
    FROM (SELECT departure_icao AS icao, departure_airport AS name FROM flight_records
          UNION ALL SELECT arrival_icao, arrival_airport FROM flight_records)
    WHERE {is_known_code("icao")} AND name IS NOT NULL GROUP BY ALL)
SELECT *, {_strip_non_ascii("name")} AS ascii_name, count(*) OVER (PARTITION BY icao) AS spellings,
       first_value(name) OVER (PARTITION BY icao ORDER BY mentions DESC, name) AS preferred_name
FROM spellings"""

CLOCK_DATES = f"""
SELECT landing_date, fixed_date, count(DISTINCT page_id) AS pages, count(*) AS records,
       landing_date = fixed_date AS same_day
FROM (SELECT page_id, {RUN_DATE}::VARCHAR AS landing_date,
             (timezone('UTC', fetched_at) - INTERVAL 7 HOUR)::DATE::VARCHAR AS fixed_date
      FROM flight_records)
GROUP BY landing_date, fixed_date"""

POLLING_SLOTS = """
WITH polled AS (
    SELECT floor(epoch(fetched_at) / 1800)::BIGINT AS slot, count(DISTINCT page_id) AS pages
    FROM flight_records GROUP BY ALL),
slots AS (
    SELECT *, to_timestamp(1800 * slot) AS slot_start, count(pages) OVER (ORDER BY slot) AS gap
    FROM (SELECT unnest(generate_series(min(slot), max(slot))) AS slot FROM polled)
    LEFT JOIN polled USING (slot))
SELECT slot_start, timezone('America/Denver', slot_start)::DATE AS run_date,
       coalesce(slots.pages, 0) AS pages, slots.pages IS NULL AS is_missing,
       if(is_missing, min(slot_start) OVER same_gap, NULL) AS gap_start,
       if(is_missing, count(*) OVER same_gap, NULL) AS gap_slots
FROM slots WINDOW same_gap AS (PARTITION BY gap, slots.pages IS NULL)"""

_SERVICE_KEY = "flight_icao, departure_icao, arrival_icao, departs, block_minutes"

RECURRING_SERVICES = f"""
WITH days AS (
    SELECT DISTINCT flight_icao, departure_icao, arrival_icao, departure_text[12:16] AS departs,
           (f.arrives - f.departs) // 60 AS block_minutes, departure_scheduled AS day
    FROM ({FLIGHTS}) f WHERE {is_known_code("arrival_icao")} AND f.arrives > f.departs),
weeks AS (
    SELECT {_SERVICE_KEY}, date_trunc('week', day)::DATE AS monday, min(day) AS first, max(day) AS last,
           string_agg(isodow(day)::VARCHAR, '' ORDER BY day) AS weekdays
    FROM days GROUP BY ALL),
breaks AS (
    SELECT *, (lag(monday) OVER w + 7, lag(weekdays) OVER w)
              IS DISTINCT FROM (monday, weekdays) AS is_break
    FROM weeks WINDOW w AS (PARTITION BY {_SERVICE_KEY} ORDER BY monday))
SELECT {_SERVICE_KEY}, min(first) AS first_day, max(last) AS last_day, weekdays,
       sum(length(weekdays))::BIGINT AS days
FROM (SELECT *, count_if(is_break) OVER (PARTITION BY {_SERVICE_KEY} ORDER BY monday) AS run
      FROM breaks)
GROUP BY {_SERVICE_KEY}, weekdays, run"""

RUN_LOG = f"""
WITH taken AS (
    SELECT greatest(run_date, DATE '2023-11-01') AS day, count(*) AS responses,
           count_if(outcome IN ('malformed', 'no_data')) AS unusable
    FROM ({RESPONSE_OUTCOMES}) GROUP BY ALL),
landed AS (
    SELECT greatest(run_date, DATE '2023-11-01') AS day, count(*) AS n, count_if({_IS_USABLE}) AS clean
    FROM ({LANDED_RECORDS}) GROUP BY ALL),
runs AS (
    SELECT DATE '2023-11-01'
           + unnest(generate_series(coalesce(max(day) - DATE '2023-11-01', 0)))::INT AS day
    FROM taken)
SELECT day AS run_date, coalesce(responses, 0) AS responses,
       coalesce(unusable, 0)::BIGINT AS unusable, coalesce(n, 0) AS records,
       coalesce(clean, 0)::BIGINT AS clean_records, if(n > 0, 'landed', 'failed') AS outcome,
       if(day = (SELECT max(day) FROM landed), clean_records, NULL) AS published_rows
FROM runs LEFT JOIN taken USING (day) LEFT JOIN landed USING (day)"""
