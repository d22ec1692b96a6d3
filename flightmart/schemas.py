"""Explicit schemas for the two sources, and column groups shared across jobs.

Types are declared rather than inferred to prevent schema drift when a column contains only nulls
on a given day.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
BOOLEAN = BooleanType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def concat(*schemas: StructType) -> StructType:
    """Concatenate the fields of several schemas into one schema."""
    return StructType([field for schema in schemas for field in schema])


# Delay causes. Each has a late-flight count in <cause>_ct and delay minutes in <cause>_delay.
CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
CAUSE_FLIGHTS = tuple(f"{cause}_ct" for cause in CAUSES)
CAUSE_MINUTES = tuple(f"{cause}_delay" for cause in CAUSES)
MEASURES = (
    "arr_flights",
    "arr_del15",
    *CAUSE_FLIGHTS,
    "arr_cancelled",
    "arr_diverted",
    "arr_delay",
    *CAUSE_MINUTES,
)

# Natural key of a monthly report: one report per carrier, arrival airport and month.
REPORT_KEY = ("year", "month", "carrier", "airport")

MONTHLY_DELAYS = struct(
    year=LONG,
    month=LONG,
    carrier=STRING,
    carrier_name=STRING,
    airport=STRING,
    airport_name=STRING,
    **dict.fromkeys(MEASURES, DOUBLE),
)
MONTHLY_FILES = struct(file_id=LONG, downloaded_at=TIMESTAMP, content=STRING)
MONTHLY_REVISIONS = concat(
    struct(revision_id=LONG, issued_at=TIMESTAMP), MONTHLY_DELAYS
)

# A flight number can cover two legs in one day, so the key includes the departure airport.
FLIGHT_KEY = ("flight_date", "flight_icao", "departure_icao")
ROUTE = ("departure_icao", "arrival_icao")
# Sort key that orders records as the feed returned them.
POLL_ORDER = ("fetched_at", "page_id", "pos")

FEED = struct(
    flight_date=STRING,
    flight_status=STRING,
    departure_airport=STRING,
    departure_icao=STRING,
    departure_delay=DOUBLE,
    departure_scheduled=STRING,
    arrival_airport=STRING,
    arrival_icao=STRING,
    arrival_delay=DOUBLE,
    arrival_scheduled=STRING,
    airline_name=STRING,
    airline_icao=STRING,
    flight_icao=STRING,
)
FLIGHT_RESPONSES = struct(response_id=LONG, fetched_at=TIMESTAMP, body=STRING)
FLIGHT_RECORDS = concat(struct(page_id=LONG, pos=INT, fetched_at=TIMESTAMP), FEED)

# Cleaning converts the scheduled times to dates.
CLEAN_FEED = struct(
    **{
        field.name: DATE if field.name.endswith("_scheduled") else field.dataType
        for field in FEED
    }
)
