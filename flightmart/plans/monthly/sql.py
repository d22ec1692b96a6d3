"""DuckDB reference queries for the monthly jobs, over views named after the input tables.

The queries favour readability over scalability and are only run by tests.
"""

from flightmart.schemas import MEASURES, MONTHLY_DELAYS

_STRING_COLUMNS = ("carrier", "carrier_name", "airport", "airport_name")
_COLUMNS = ", ".join(MONTHLY_DELAYS.names)
_KEY = "year, month, carrier, airport"
_HAS_KEY = "year IS NOT NULL AND month IS NOT NULL AND carrier IS NOT NULL AND airport IS NOT NULL"
_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in MONTHLY_DELAYS.names)
_STATE_AND_NAME = "string_split(string_split(airport_name, ', ')[2], ': ')"

PERCENTAGES = {
    "ontime_per": "(arr_flights - arr_del15) * 100 / nullif(arr_flights, 0)",
    "aircarrierdelay_per": "carrier_ct * 100 / nullif(arr_flights, 0)",
    "weatherdelay_per": "weather_ct * 100 / nullif(arr_flights, 0)",
    "nasdelay_per": "nas_ct * 100 / nullif(arr_flights, 0)",
    "securitydelay_per": "security_ct * 100 / nullif(arr_flights, 0)",
    "airlate_per": "late_aircraft_ct * 100 / nullif(arr_flights, 0)",
    "cancelled_per": "arr_cancelled * 100 / nullif(arr_flights, 0)",
    "diverted_per": "arr_diverted * 100 / nullif(arr_flights, 0)",
}
# Cast via VARCHAR to round the decimal representation, so that 1.005 rounds to 1.01.
_ROUNDED_PERCENTAGES = ", ".join(
    f"round(({expr})::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS {name}"
    for name, expr in PERCENTAGES.items()
)


def number(column: str) -> str:
    """Return a SQL expression that replaces NaN in the column with null.

    The value is compared as a string because Parquet statistics exclude NaN, and DuckDB uses
    those statistics to optimize away a direct NaN check.
    """
    return f"if({column}::VARCHAR LIKE '%nan', NULL, {column})"


def _nan_to_null(table: str) -> str:
    replacements = ", ".join(f"{number(name)} AS {name}" for name in MEASURES)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def _clean_rows_query(table: str) -> str:
    return f"""
    SELECT * REPLACE ({_STATE_AND_NAME}[2] AS airport_name),
           string_split(airport_name, ', ')[1] AS city, {_STATE_AND_NAME}[1] AS state, {_ROUNDED_PERCENTAGES}
    FROM {_nan_to_null(table)} WHERE {_IS_COMPLETE}"""


def fact_rows_query(table: str) -> str:
    """Return a subquery that selects the fact rows of a table or subquery."""
    return (
        f"(SELECT * FROM ({_clean_rows_query(table)}) WHERE airport_name IS NOT NULL)"
    )


def _resolved_fact_query(table: str) -> str:
    return f"""
    SELECT *, dense_rank() OVER (ORDER BY year, month) AS time_key,
           dense_rank() OVER (ORDER BY carrier, carrier_name) AS carrier_key,
           dense_rank() OVER (ORDER BY airport, airport_name NULLS FIRST) AS airport_key
    FROM ({_clean_rows_query(table)}) QUALIFY airport_name IS NOT NULL"""


CLEAN_ROWS = _clean_rows_query("monthly_delays")

PREVIEW_ROWS = f"SELECT * FROM ({CLEAN_ROWS}) ORDER BY ALL NULLS FIRST LIMIT 20"

RESOLVED_FACT = _resolved_fact_query("monthly_delays")

DIMENSION_MEMBERS = f"""
WITH clean AS ({CLEAN_ROWS}),
members AS (
    SELECT 'time' AS dimension, year, month FROM clean
    UNION BY NAME SELECT 'carrier' AS dimension, carrier AS code, carrier_name AS name FROM clean
    UNION BY NAME SELECT 'airport' AS dimension, airport AS code, airport_name AS name FROM clean
    UNION BY NAME SELECT 'state' AS dimension, state AS name FROM clean
    UNION BY NAME SELECT 'city' AS dimension, city AS name FROM clean)
SELECT *, CASE WHEN dimension NOT IN ('state', 'city') THEN row_number() OVER (
    PARTITION BY dimension ORDER BY year, month, code, name NULLS FIRST) END AS dim_key
FROM members"""

WAREHOUSE_SIZES = f"""
WITH clean AS ({CLEAN_ROWS})
SELECT 'dim_timeper_tab' AS table_name, count(DISTINCT (year, month)) AS row_count,
       3 AS column_count FROM clean
UNION ALL SELECT 'carrier_tab_dim', count(DISTINCT (carrier, carrier_name)), 3 FROM clean
UNION ALL SELECT 'airport_tab_dim', count(DISTINCT (airport, airport_name)), 3 FROM clean
UNION ALL SELECT 'state_tab_dim', count(DISTINCT [state]), 1 FROM clean
UNION ALL SELECT 'city_tab_dim', count(DISTINCT [city]), 1 FROM clean
UNION ALL SELECT 'flight_fact_tab', count(airport_name), 28 FROM clean"""

_FIELDS_BY_HEADER = ", ".join(
    f"fields[list_position(header, '{n}')] AS {n}" for n in MONTHLY_DELAYS.names
)
_NUMERIC_CHECKS = {
    **{n: rf"regexp_full_match({n}, ' *[+-]?\d+ *')" for n in ("year", "month")},
    **{
        n: f"({n} IS NULL OR isfinite(TRY_CAST({n} AS DOUBLE)) IS TRUE)"
        for n in MEASURES
    },
}
_BAD_NUMBER_CASES = " ".join(
    f"WHEN NOT {check} THEN 'bad_number:{n}'" for n, check in _NUMERIC_CHECKS.items()
)
_TYPED_COLUMNS = ", ".join(
    [f"TRY_CAST({name} AS BIGINT) AS {name}" for name in ("year", "month")]
    + [*_STRING_COLUMNS]
    + [f"TRY_CAST({name} AS DOUBLE) AS {name}" for name in MEASURES]
)

_CHECKED_LINES = rf"""
WITH files AS (
    SELECT *, timezone('America/Denver', downloaded_at)::DATE AS run_date,
           list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '') AS lines,
           downloaded_at = max(downloaded_at) OVER (PARTITION BY run_date) AS is_last
    FROM monthly_files),
lines AS (
    SELECT run_date, downloaded_at, is_last, file_id,
           generate_subscripts(lines, 1) AS number, unnest(lines) AS line
    FROM files),
split AS (
    SELECT *, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)) AS texts
    FROM lines),
paired AS (
    SELECT d.*, h.texts AS header, d.line = h.line AS is_header,
    list_transform(d.texts, lambda f: if(
        f IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, f)
    ) AS fields
    FROM split d JOIN split h ON d.file_id = h.file_id AND h.number = 1 AND d.number > 1),
bound AS (SELECT *, {_FIELDS_BY_HEADER} FROM paired)
SELECT *, CASE WHEN len(fields) > len(header) THEN 'too_many_fields' {_BAD_NUMBER_CASES} END AS reason
FROM bound"""

LANDED_SNAPSHOTS = f"""
SELECT run_date, {_TYPED_COLUMNS} FROM ({_CHECKED_LINES}) WHERE is_last AND reason IS NULL"""

REJECTED_LINES = f"""
SELECT run_date, file_id, if(is_header, 'repeated_header', reason) AS reason,
       count(*) AS lines, min(line) AS example, NOT is_header AS is_loss
FROM (FROM ({_CHECKED_LINES}) WHERE reason IS NOT NULL) GROUP BY ALL"""

PUBLISHED_FACT = _resolved_fact_query(
    f"""(
    SELECT * FROM ({LANDED_SNAPSHOTS}) WHERE run_date = (
        SELECT timezone('America/Denver', max(downloaded_at))::DATE FROM monthly_files))"""
)

SNAPSHOT_CHANGES = f"""
WITH landed AS ({LANDED_SNAPSHOTS}),
dates AS (
    SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS earlier
    FROM (SELECT DISTINCT run_date FROM landed) QUALIFY earlier IS NOT NULL),
reports AS (
    SELECT run_date AS day, {_KEY}, list_sort(list(({_COLUMNS}))) AS versions,
           sum(arr_flights) AS flights, sum(arr_del15) AS late
    FROM (SELECT DISTINCT * FROM landed WHERE {_HAS_KEY}) GROUP BY ALL),
o AS (SELECT * FROM dates JOIN reports ON day = earlier),
n AS (SELECT * FROM dates JOIN reports ON day = run_date)
SELECT run_date, {_KEY},
       CASE WHEN o.day IS NULL THEN 'added' WHEN n.day IS NULL THEN 'removed' ELSE 'changed' END
           AS change,
       o.flights AS old_flights, n.flights AS new_flights, o.late AS old_late, n.late AS new_late
FROM o FULL JOIN n USING (run_date, {_KEY}) WHERE o.versions IS DISTINCT FROM n.versions"""

REVISED_ROWS = f"""
WITH winners AS (
    SELECT * FROM {_nan_to_null("monthly_revisions")} WHERE {_HAS_KEY}
    QUALIFY row_number() OVER (PARTITION BY {_KEY} ORDER BY issued_at DESC, revision_id DESC) = 1)
SELECT {_COLUMNS}, NULL::BIGINT AS revision_id, 'kept' AS outcome
FROM {_nan_to_null("monthly_delays")} ANTI JOIN winners USING ({_KEY})
UNION ALL
SELECT {_COLUMNS}, revision_id, 'replaced' FROM winners SEMI JOIN monthly_delays USING ({_KEY})
UNION ALL
SELECT {_COLUMNS}, revision_id, 'inserted' FROM winners ANTI JOIN monthly_delays USING ({_KEY})"""

_YEARLY_TOTALS = """SELECT carrier, year, sum(arr_flights) AS flights,
    sum(arr_flights - arr_del15) * 100 / nullif(sum(arr_flights), 0) AS ontime_per"""

REVISION_IMPACT = f"""
WITH merged AS ({REVISED_ROWS}),
revised AS (SELECT carrier, year, count(revision_id) AS revised_reports FROM merged GROUP BY ALL),
o AS ({_YEARLY_TOTALS} FROM {fact_rows_query("monthly_delays")} GROUP BY ALL),
n AS ({_YEARLY_TOTALS} FROM {fact_rows_query("merged")} GROUP BY ALL)
SELECT revised.*, coalesce(o.flights, 0) AS old_flights, coalesce(n.flights, 0) AS new_flights,
       o.ontime_per AS old_ontime_per, n.ontime_per AS new_ontime_per
FROM revised LEFT JOIN o USING (carrier, year) LEFT JOIN n USING (carrier, year)
WHERE revised_reports > 0"""

_FAILURE_COUNTS = {
    **{f"missing_{name}": f"count(*) - count({name})" for name in MONTHLY_DELAYS.names},
    "bad_month": "count(*) FILTER (month < 1 OR month > 12)",
    "zero_flights": "count(*) FILTER (arr_flights = 0)",
    "negative_measure": f"count(*) FILTER ({' OR '.join(f'{name} < 0' for name in MEASURES)})",
    "late_over_flights": "count(*) FILTER (arr_del15 > arr_flights)",
    "minutes_mismatch": """count(*) FILTER (abs(arr_delay - (carrier_delay + weather_delay
        + nas_delay + security_delay + late_aircraft_delay)) > 0.5)""",
    "unparsed_label": f"count(airport_name) - count({_STATE_AND_NAME}[2])",
    "repeated_row": f"count(*) - count(DISTINCT ({_COLUMNS}))",
    "repeated_key": f"count(*) - count(DISTINCT ({_KEY}))",
}

RULE_FAILURES = f"WITH snapshot AS {_nan_to_null('monthly_delays')}\n" + "\nUNION ALL ".join(
    f"SELECT '{rule}' AS rule, {count_expr} AS failed_rows, count(*) AS total_rows FROM snapshot"
    for rule, count_expr in _FAILURE_COUNTS.items()
)

ROW_RECONCILIATION = f"""
WITH checked AS (
    SELECT *, {_IS_COMPLETE} AS complete, {_STATE_AND_NAME}[2] IS NOT NULL AS parsed
    FROM {_nan_to_null("monthly_delays")})
SELECT year, carrier, count(*) AS raw_rows, count(*) FILTER (NOT complete) AS incomplete_rows,
       count(*) FILTER (complete AND NOT parsed) AS unparsed_rows,
       count(*) FILTER (complete AND parsed) AS fact_rows,
       coalesce(sum(arr_flights), 0) AS raw_flights,
       coalesce(sum(arr_flights) FILTER (complete AND parsed), 0) AS fact_flights
FROM checked GROUP BY ALL"""

NAME_HISTORY = f"""
WITH months AS (
    SELECT carrier, year * 100 + month AS period, carrier_name FROM ({CLEAN_ROWS})
    WHERE month BETWEEN 1 AND 12 GROUP BY carrier, period, carrier_name
    QUALIFY row_number() OVER (
        PARTITION BY carrier, period ORDER BY sum(arr_flights) DESC, carrier_name) = 1),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY carrier ORDER BY period)
            - row_number() OVER (PARTITION BY carrier, carrier_name ORDER BY period) AS island
    FROM months),
runs AS (
    SELECT carrier, carrier_name, min(period) AS first_month, max(period) AS last_month
    FROM islands GROUP BY carrier, carrier_name, island)
SELECT *, row_number() OVER (PARTITION BY carrier ORDER BY first_month)::INT AS version,
       last_month = max(last_month) OVER (PARTITION BY carrier) AS is_current
FROM runs"""

LINEAGES = f"""
WITH RECURSIVE pairs AS (
    SELECT carrier, carrier_name, sum(arr_flights) AS flights FROM ({CLEAN_ROWS}) GROUP BY ALL),
reach AS (
    SELECT carrier, carrier_name, carrier AS code FROM pairs
    UNION
    SELECT p.carrier, p.carrier_name, r.code FROM reach r
    JOIN pairs p ON p.carrier = r.carrier OR p.carrier_name = r.carrier_name),
linked AS (SELECT carrier, carrier_name, min(code) AS lineage FROM reach GROUP BY ALL)
SELECT carrier, carrier_name, lineage, count(*) OVER (PARTITION BY lineage) AS members,
       sum(flights) OVER (PARTITION BY lineage) AS lineage_flights
FROM pairs JOIN linked USING (carrier, carrier_name)"""

_ALL_DOWNLOADS = f"(SELECT downloaded_at, {_TYPED_COLUMNS} FROM ({_CHECKED_LINES}) WHERE reason IS NULL)"

RELEASE_LOG = rf"""
WITH RECURSIVE headers AS (
    SELECT downloaded_at, string_split(replace(
        list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: l <> '')[1], '"', ''), ','
    ) AS names FROM monthly_files),
sizes AS MATERIALIZED (
    SELECT downloaded_at, count(*) AS size, sum(arr_flights) AS flights
    FROM {fact_rows_query(_ALL_DOWNLOADS)} GROUP BY ALL),
downloads AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY downloaded_at) AS number
    FROM (SELECT downloaded_at, bool_or(NOT list_has_all(names, {MONTHLY_DELAYS.names})) AS lacks
          FROM headers GROUP BY ALL)
    LEFT JOIN sizes USING (downloaded_at)),
offers(number, outcome, live) AS (
    SELECT 0::BIGINT, '', 0::BIGINT
    UNION ALL
    SELECT d.number,
           CASE WHEN d.lacks THEN 'missing_column' WHEN d.size IS NULL THEN 'empty'
                WHEN d.size < 0.9 * l.size THEN 'shrunk' ELSE 'published' END AS verdict,
           if(verdict = 'published', d.number, o.live)
    FROM offers o JOIN downloads d ON d.number = o.number + 1
    LEFT JOIN downloads l ON l.number = o.live)
SELECT d.downloaded_at, coalesce(d.size, 0) AS fact_rows, outcome,
       l.downloaded_at AS live_download, l.size AS live_rows, l.flights AS live_flights
FROM offers o JOIN downloads d ON d.number = o.number LEFT JOIN downloads l ON l.number = o.live"""
