"""Test data factories with valid defaults. All airlines, airports and figures are synthetic."""

import csv
import datetime as dt
import io
import json
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightmart.schemas import FEED, FLIGHT_RECORDS, MONTHLY_DELAYS
from flightmart.sources.tables import INPUT_SCHEMAS, table_path

NAN = float("nan")


def parse_utc(timestamp: str) -> dt.datetime:
    """Parse an ISO 8601 timestamp and set its time zone to UTC."""
    return dt.datetime.fromisoformat(timestamp).replace(tzinfo=dt.UTC)


def make_monthly_row(**overrides) -> dict:
    """Build a fully populated monthly delay row, with optional field overrides."""
    return {
        "year": 2022,
        "month": 6,
        "carrier": "ZA",
        "carrier_name": "Zephyr Air",
        "airport": "ALD",
        "airport_name": "Alder, CO: Alder Field",
        "arr_flights": 200.0,
        "arr_del15": 50.0,
        "carrier_ct": 20.0,
        "weather_ct": 5.0,
        "nas_ct": 10.0,
        "security_ct": 1.0,
        "late_aircraft_ct": 14.0,
        "arr_cancelled": 4.0,
        "arr_diverted": 2.0,
        "arr_delay": 3000.0,
        "carrier_delay": 1200.0,
        "weather_delay": 300.0,
        "nas_delay": 600.0,
        "security_delay": 60.0,
        "late_aircraft_delay": 840.0,
    } | overrides


def make_flight_record(**overrides) -> dict:
    """Build a feed record for a flight that landed on time, with optional field overrides."""
    return {
        "page_id": 1,
        "pos": 0,
        "fetched_at": parse_utc("2023-10-20T20:00"),
        "flight_date": "2023-10-20",
        "flight_status": "landed",
        "departure_airport": "Alder Field",
        "departure_icao": "XALD",
        "departure_delay": 3.0,
        "departure_scheduled": "2023-10-20T08:00:00-06:00",
        "arrival_airport": "Birch Regional",
        "arrival_icao": "XBIR",
        "arrival_delay": 5.0,
        "arrival_scheduled": "2023-10-20T11:00:00-05:00",
        "airline_name": "Zephyr Air",
        "airline_icao": "ZZZ",
        "flight_icao": "ZZZ1",
    } | overrides


def make_monthly_csv(
    rows: Sequence[dict], columns: Sequence[str] = (), **csv_options
) -> str:
    """Serialize monthly delay rows to a CSV string with a header."""
    buffer = io.StringIO()
    writer = csv.DictWriter(
        buffer, columns or MONTHLY_DELAYS.names, extrasaction="ignore", **csv_options
    )
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


def make_response_body(flat_records: Sequence[dict], **json_options) -> str:
    """Serialize flat records, including any ``_iata`` fields, to a nested JSON feed response."""
    data = []
    for record in flat_records:
        nested = {name: record[name] for name in FEED.names[:2]}
        for name in [
            *FEED.names[2:],
            *[name for name in record if name.endswith("_iata")],
        ]:
            parent, field = name.split("_")
            nested.setdefault(parent, {})[field] = record[name]
        data.append(nested)
    return json.dumps(
        {"pagination": {"count": len(data)}, "data": data}, **json_options
    )


def make_df(spark: SparkSession, schema: StructType | str, rows: Sequence) -> DataFrame:
    """Create a DataFrame from dictionaries or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def make_monthly_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of monthly delay rows."""
    return make_df(spark, MONTHLY_DELAYS, rows)


def records(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of flight feed records."""
    return make_df(spark, FLIGHT_RECORDS, rows)


def write_table(data_dir: Path, table_name: str, rows: Sequence[dict]) -> None:
    """Append rows to an input table as a single Parquet file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(table, table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )
