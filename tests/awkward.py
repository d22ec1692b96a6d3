"""Random input tables sampled from small value sets to produce ties, duplicates and edge cases.

All data is synthetic, including the deliberately malformed CSV and JSON.
"""

import csv
import datetime as dt
from random import Random

from flightmart.schemas import FEED, MEASURES, MONTHLY_DELAYS
from tests.rows import (
    NAN,
    parse_utc,
    make_response_body,
    make_monthly_csv,
    make_flight_record,
    make_monthly_row,
)

_CARRIERS = [
    ("ZA", "Zephyr Air"),
    ("ZA", "Zephyr"),
    ("ZB", "Zephyr"),
    ("za ", 'The "Other", Inc.'),
    ("É1", "Émeu"),
    ("𝐀1", "Émeu"),
]
_AIRPORTS = [
    *[("ALD", "Alder, CO: Alder Field")] * 6,
    *[("AL2", "Alder, ME: Alder Field: East")] * 2,
    ("ALD", "Alder, CO: Alder Field, North"),
    ("YEW", "Yew, CO: "),
    ("FIR", "Fir, Oak, WA: Joint Field"),
    ("PIN", "Pine, ID"),
    ("LON", "Lone Strip"),
    ("ZUR", " Zürich , : 東京"),
]
_AIRPORT_CODES = [*["XALD"] * 6, *["XBIR"] * 5, "XCED", "XDOG", "xald", "Unknown", ""]
_AIRPORT_NAMES = [
    "Alder Field",
    "alder field",
    "Zürich",
    "Zrich",
    "東京",
    "",
    "unknown",
]
_STATUSES = [
    *["landed"] * 8,
    *["active", "cancelled"] * 3,
    *["scheduled", "diverted", "unknown", "Unknown", "LANDED"],
]
_DATES = [*[f"2023-11-{day:02}" for day in range(1, 17)], "2023/11/05", ""]
_DELAYS = [
    0.0,
    -0.0,
    -7.0,
    14.99,
    15.0,
    15.0,
    30.0,
    45.5,
    60.0,
    195.0,
    900.0,
    NAN,
    None,
]
_BAD_TIMES = [
    "",
    "TBD",
    "2023",
    "2023-11-5",
    "2023-11-05",
    "2023-11-31T10:00:00+00:00",
    "2023-11-05T25:00:00Z",
    "2023-11-05T10:00:00",
    "2023-11-05 10:00:00Z",
    "2023-11-05T10:00:00.5Z",
    "2023-11-05T10:00:00Z\n",
]
_BAD_BODIES = [
    None,
    None,
    "",
    "",
    "null",
    "[]",
    "<html>Bad gateway</html>",
    '{"data": []}',
    '{"data": []} trailing',
    '{"data": [],}',
    '{"data": null}',
    '{"data": {"flight_date": "2023-11-05"}}',
    '{"error": {"code": "too_fast"}}',
    '{"error": "too_fast"}',
    '{"error": {"code": "partial"}, "data": [null, {}, {"departure": null}]}',
]
# Daylight saving time ends on the second day in the run time zone.
_START = parse_utc("2023-11-04T04:00")


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all five input tables, keyed by table name."""
    rng = Random(seed)
    revisions = [
        _random_report(rng)
        | {
            "revision_id": revision_id,
            "issued_at": _START + dt.timedelta(days=rng.randrange(3)),
        }
        for revision_id in range(150)
    ]
    polls = [
        _random_record(rng) | {"page_id": i % 9 - 2, "pos": i // 9 - 3}
        for i in range(1500)
    ]
    return {
        "monthly_delays": _with_duplicates(
            rng, [_random_report(rng) for _ in range(700)]
        ),
        "monthly_revisions": _with_duplicates(rng, revisions),
        "monthly_files": _random_files(rng),
        "flight_records": _with_duplicates(rng, polls),
        "flight_responses": _random_responses(rng),
    }


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    """Return shuffled rows with duplicates and skew: one row makes up a third of the result."""
    rows = rows + rng.sample(rows, len(rows) // 20)
    rows += [next(row for row in rows if None not in row.values())] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _random_report(rng: Random) -> dict:
    carrier = rng.choice(_CARRIERS)
    airport = rng.choice(_AIRPORTS)
    row = make_monthly_row(
        **{
            name: rng.choice([0.0, 0.25, 1.0, 10.0, 10.0, 75.0, -2.0])
            for name in MEASURES
        },
        year=rng.choice([2018, 2020, 2021, 2022, 2023]),
        month=rng.choice([0, 1, 1, 2, 7, 11, 12, 12, 13]),
        **dict(
            zip(
                ("carrier", "carrier_name", "airport", "airport_name"),
                carrier + airport,
            )
        ),
    )
    row["arr_flights"] = (
        0.0 if airport[0] == "YEW" else rng.choice([0.0, 40.0, 100.0, 800.0])
    )
    if rng.random() < 0.1:
        row[rng.choice(MONTHLY_DELAYS.names)] = None
    if rng.random() < 0.03:
        row[rng.choice(MEASURES)] = NAN
    return row


def _random_record(rng: Random) -> dict:
    def format_scheduled_time(timestamp: dt.datetime) -> str:
        tz = dt.timezone(dt.timedelta(minutes=rng.choice([0, -420, 765])))
        text = timestamp.astimezone(tz).isoformat().replace("+00:00", "Z")
        return rng.choice(_BAD_TIMES) if rng.random() < 0.1 else text

    departure_time = _START + dt.timedelta(
        days=rng.choice([0, 7]), minutes=15 * rng.randrange(130)
    )
    arrival_time = departure_time + dt.timedelta(minutes=rng.choice([-60, 0, 45, 90]))
    offset_hours = rng.choice([0, 1, 2, 2.5, 4]) * rng.randrange(25)
    row = make_flight_record(
        fetched_at=_START + dt.timedelta(hours=offset_hours),
        flight_date=rng.choice(_DATES),
        flight_status=rng.choice(_STATUSES),
        departure_scheduled=format_scheduled_time(departure_time),
        arrival_scheduled=format_scheduled_time(arrival_time),
        airline_name=rng.choice(["Zephyr Air", "", "empty", "Empty", "Unknown"]),
        airline_icao=rng.choice(["ZZZ", "ZZZ", "YYY", "YYY", ""]),
        flight_icao=rng.choice(["ZZZ1", "ZZZ1", "ZZZ2", "YYY1", "YYY10", "YYY2", ""]),
    )
    for prefix in ("departure", "arrival"):
        row[f"{prefix}_airport"] = rng.choice(_AIRPORT_NAMES)
        row[f"{prefix}_icao"] = rng.choice(_AIRPORT_CODES)
        row[f"{prefix}_delay"] = rng.choice(_DELAYS)
    if rng.random() < 0.3:
        row[rng.choice(FEED.names)] = None
    return row


def _random_files(rng: Random) -> list[dict]:
    history = [_random_report(rng) for _ in range(60)]
    download_times = [
        "2023-09-01T12:00",
        "2023-10-16T06:30",
        "2023-10-17T05:59",
        "2023-11-15T03:20",
    ]
    files = [
        ("2023-11-01T12:00", None),
        ("2023-11-01T12:00", make_monthly_csv([])),
        (download_times[0], ""),
    ]
    for timestamp in download_times * 3:
        columns = rng.sample([*MONTHLY_DELAYS.names, "note"], 22)
        rows = rng.choices(history, k=20) + [
            _random_report(rng) | {rng.choice(columns): value}
            for value in ("N/A", "#N/A", "None", "12x", "1,5", "1e2", "2.5", "12d")
        ]
        newline = rng.choice(["\n", "\r\n"])
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        header, *lines = make_monthly_csv(
            rows, columns, quoting=quoting, lineterminator=newline
        ).split(newline)
        files.append(
            (
                timestamp,
                newline.join([header, *lines, header, "", "7", f"{lines[0]},,"]),
            )
        )
    return [
        {"file_id": file_id, "downloaded_at": parse_utc(timestamp), "content": content}
        for file_id, (timestamp, content) in enumerate(files)
    ]


def _random_responses(rng: Random) -> list[dict]:
    def make_feed_record() -> dict:
        row = {
            name: None if value is NAN else value
            for name, value in _random_record(rng).items()
        }
        airports = ["ALD", "ALD", "AL2", "YEW", "NEW", "", None]
        return row | {
            "airline_iata": rng.choice(["ZA", "ZB", "NW", "", None]),
            "departure_iata": rng.choice(airports),
            "arrival_iata": rng.choice(airports),
        }

    bodies = [
        make_response_body(
            [make_feed_record() for _ in range(20)],
            indent=indent,
            ensure_ascii=ensure_ascii,
        )
        for indent in (None, 2)
        for ensure_ascii in (True, False) * 5
    ]
    bodies += [bodies[0], bodies[0], bodies[1][:-1], bodies[2][:500], *_BAD_BODIES]
    response_ids = rng.sample(range(-50, 50), len(bodies))
    return [
        {
            "response_id": response_id,
            "fetched_at": _random_record(rng)["fetched_at"],
            "body": body,
        }
        for response_id, body in zip(response_ids, bodies)
    ]
