"""Tests for parsing and ingesting monthly CSV files. The malformed lines are synthetic."""

import csv
import datetime as dt
from contextlib import suppress
from random import Random

import pytest

from flightmart.plans.monthly.ingest import land_csv, land_downloads
from flightmart.schemas import MEASURES, MONTHLY_DELAYS, MONTHLY_FILES
from flightmart.sources.monthly_csv import MISSING_TOKENS, extract_lines, parse_lines
from flightmart.sources.tables import read_table
from tests.compare import assert_tables_equal, values
from tests.rows import (
    parse_utc,
    make_monthly_csv,
    make_df,
    make_monthly_row,
    make_monthly_df,
)


def make_downloads_df(spark, *files: tuple[str, str | None]):
    rows = [
        (file_id, parse_utc(timestamp), content)
        for file_id, (timestamp, content) in enumerate(files)
    ]
    return make_df(spark, MONTHLY_FILES, rows)


def generate_edge_case_rows(count: int) -> list[dict]:
    rng = Random(3)

    def random_text() -> str:
        return "".join(
            rng.choices(['"', ",", " ", "\\", "#", "é", "𝐀", "x", "\t"], k=6)
        )

    rows = [
        make_monthly_row(
            carrier=random_text(),
            airport_name=random_text(),
            nas_ct=rng.uniform(-1, 1) * 1e-7,
            month=None,
        )
        for _ in range(count)
    ]
    return [*rows, make_monthly_row(airport_name='a "long", label ' * 5000)]


def test_csv_writer_output_round_trips(spark, tmp_path):
    rows = generate_edge_case_rows(100)
    columns = MONTHLY_DELAYS.names
    contents = [
        make_monthly_csv(rows, lineterminator="\n"),
        make_monthly_csv(rows, columns[::-1], quoting=csv.QUOTE_ALL),
        make_monthly_csv(rows, ["note", *columns, "Year"]).removesuffix("\r\n"),
    ]
    files_df = make_downloads_df(
        spark, *[("2023-10-01T12:00", content) for content in contents]
    )
    landed = land_downloads(files_df, str(tmp_path))
    assert_tables_equal(
        landed.accepted().drop("run_date"), make_monthly_df(spark, *rows * 3)
    )
    assert landed.rejected().isEmpty()


def test_parser_matches_python_csv_module_on_sample_files(spark, sample_dir):
    def parse_field(name: str, text: str | None):
        convert = (
            int if name in ("year", "month") else float if name in MEASURES else str
        )
        return None if text is None or text in MISSING_TOKENS else convert(text)

    files_df = read_table(spark, sample_dir, "monthly_files")
    expected = []
    for content in filter(None, values(files_df, "content")):
        for row in csv.DictReader(content.split("\n"), restkey="surplus"):
            if "surplus" not in row:
                with suppress(ValueError):
                    expected.append(
                        {
                            name: parse_field(name, row[name])
                            for name in MONTHLY_DELAYS.names
                        }
                    )
    accepted_df = parse_lines(extract_lines(files_df)).filter("reason IS NULL")
    assert_tables_equal(
        accepted_df.select(MONTHLY_DELAYS.names), make_monthly_df(spark, *expected)
    )


def test_missing_tokens_and_absent_fields_are_null(spark, tmp_path):
    lines = [f'2023,{token},"{token}"' for token in MISSING_TOKENS]
    content = "\n".join(["year,carrier,arr_flights", *lines, "", "2023"])
    landed = land_downloads(
        make_downloads_df(spark, ("2023-10-01T12:00", content)), str(tmp_path)
    )
    rows = values(landed.accepted(), "year", "carrier", "arr_flights", "airport")
    assert rows == [(2023, None, None, None)] * (len(lines) + 1)


def test_rejected_lines_are_quarantined_with_file_and_reason(spark, tmp_path):
    expected = {
        "2023,1,": "too_many_fields",
        "2023.5,1": "bad_number:year",
        "99999999999999999999,1": "bad_number:year",
        "year,nas_ct": "repeated_header",
        '2023,"1,5"': "bad_number:nas_ct",
        "2023,12d": "bad_number:nas_ct",
        "2023,inf": "bad_number:nas_ct",
    }
    content = "\n".join(["year,nas_ct", *expected, "2023,1e2"])
    files_df = make_downloads_df(
        spark, ("2023-10-01T12:00", None), ("2023-10-01T12:00", content)
    )
    landed = land_downloads(files_df, str(tmp_path))
    assert dict(values(landed.rejected(), "line", "reason")) == expected
    assert set(values(landed.rejected(), "file_id")) == {1}
    assert values(landed.accepted(), "nas_ct") == [100.0]


@pytest.mark.parametrize(
    "again, months", [("month\n3", [1, 3]), ("month", [1]), (None, [1])]
)
def test_reingesting_date_overwrites_only_its_partition(spark, tmp_path, again, months):
    initial_df = make_downloads_df(
        spark, ("2023-10-01T12:00", "month\n1"), ("2023-10-02T12:00", "month\n2\nx")
    )
    land_downloads(initial_df, str(tmp_path))
    landed = land_downloads(
        make_downloads_df(spark, ("2023-10-03T05:59", again)), str(tmp_path)
    )
    assert landed.snapshots.partitions() == ["2023-10-01", "2023-10-02"]
    assert values(landed.snapshots.read(), "month") == months
    assert landed.quarantine.read().isEmpty()


def test_input_splits_are_parsed_with_their_source_file_header(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    rows = generate_edge_case_rows(200)
    input_dir = tmp_path / "download"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(make_monthly_csv(rows), encoding="utf-8-sig")
    (input_dir / "b.csv").write_text(
        make_monthly_csv(rows, MONTHLY_DELAYS.names[::-1]) + "x", "utf-8"
    )
    (input_dir / "c.csv").write_text("")
    landed = land_csv(
        spark, str(input_dir), dt.date(2023, 10, 1), str(tmp_path / "landing")
    )
    assert_tables_equal(
        landed.accepted().drop("run_date"), make_monthly_df(spark, *rows * 2)
    )
    [(file_id, line)] = values(landed.rejected(), "file_id", "line")
    assert file_id.endswith("b.csv") and line == "x"


def test_repeated_header_in_csv_file_is_quarantined(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\nyear\n2023\nyear\n")
    landed = land_csv(
        spark, f"{tmp_path}/a.csv", dt.date(2023, 10, 1), f"{tmp_path}/landing"
    )
    assert values(landed.rejected(), "line", "reason") == [("year", "repeated_header")]
