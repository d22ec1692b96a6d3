"""Tests that incremental merges tolerate out-of-order batches, replays and interruptions."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmart import files
from flightmart.plans.flights import sql as flights_sql
from flightmart.plans.flights.cleaning import read_records
from flightmart.plans.flights.latest import LatestFlights
from flightmart.plans.flights.loads import split_into_loads
from flightmart.plans.monthly import sql as monthly_sql
from flightmart.plans.monthly.revisions import RevisedStatistics
from flightmart.schemas import REPORT_KEY
from flightmart.sources.merged import MergedTable
from flightmart.sources.partitioned import PartitionedTable, empty_dataframe
from flightmart.sources.tables import read_table
from tests.compare import assert_matches_sql, values
from tests.failures import stopped_at
from tests.rows import parse_utc, make_df, make_flight_record, records


class MergedTotalsTable:
    """A merged table of daily totals, used to detect lost or double-counted batches."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.schema = StructType.fromDDL("day long, total long")
        self.table = MergedTable(spark, str(root), self.schema, "day")

    def add(self, batch_id: int, *rows: tuple[int, int]) -> list[str]:
        def merge_totals(existing_df, updates_df):
            return (
                existing_df.unionByName(updates_df)
                .groupBy("day")
                .agg(F.sum("total").alias("total"))
            )

        return self.table.merge(
            make_df(self.spark, self.schema, rows), merge_totals, batch_id
        )

    def read(self) -> dict[int, int]:
        return dict(values(self.table.rows.read(), "day", "total"))


@pytest.fixture
def totals(spark, tmp_path) -> MergedTotalsTable:
    return MergedTotalsTable(spark, tmp_path)


def test_merge_rewrites_only_affected_partitions(totals, tmp_path):
    totals.add(0, (1, 10), (2, 20))
    unaffected_files = set((tmp_path / "rows" / "day=1").iterdir())
    assert totals.add(1, (2, 1), (3, 1)) == ["2", "3"]
    assert totals.add(1, (2, 1), (3, 1)) == ["2", "3"]
    assert totals.add(2) == []
    assert totals.read() == {1: 10, 2: 21, 3: 1}
    assert set((tmp_path / "rows" / "day=1").iterdir()) == unaffected_files


@pytest.mark.parametrize("marker", ["_manifest.json", "applied/1"])
def test_interrupted_batch_is_applied_exactly_once_on_retry(totals, marker):
    with stopped_at(files, "write_text"):
        totals.add(0, (1, 10))
    totals.add(0, (1, 10))
    with stopped_at(
        files, "write_text", when=lambda spark, path, *text: path.endswith(marker)
    ):
        totals.add(1, (1, 1))
    totals.add(1, (1, 1))
    assert totals.read() == {1: 11}


def test_merge_recovers_partition_lost_during_overwrite(spark, totals):
    totals.add(0, (1, 10), (2, 20))
    with stopped_at(PartitionedTable, "replace"):
        totals.add(1, (1, 1))
    totals.table.rows.replace(empty_dataframe(spark, totals.schema), ["1"])
    totals.add(2, (2, 2))
    assert totals.read() == {1: 11, 2: 22}


def test_loads_split_at_midnight_across_dst_transition(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Kathmandu"})
    days = [
        ["1969-12-31T12:00"],
        ["2023-11-05T05:59:59.999999"],
        ["2023-11-05T06:00", "2023-11-06T06:59:59.999999"],
        ["2023-11-06T07:00"],
        ["9999-12-31T23:59"],
    ]
    rows = [
        make_flight_record(pos=n, fetched_at=parse_utc(ts))
        for n, day in enumerate(days)
        for ts in day
    ]
    loads = split_into_loads(records(spark, *rows), count=len(days))
    assert [values(load_df, "pos") for load_df in loads] == [[0], [1], [2, 2], [3], [4]]


def test_flight_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    first_df, second_df, third_df = split_into_loads(read_records(spark, awkward_dir))
    table = LatestFlights(spark, str(tmp_path))
    for load_df in (third_df, first_df, second_df, first_df):
        table.merge(load_df)
    assert_matches_sql(table.read(), awkward_dir, flights_sql.LATEST_STATES)


def test_revisions_are_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    snapshot_df = read_table(spark, awkward_dir, "monthly_delays")
    revisions_df = read_table(spark, awkward_dir, "monthly_revisions")
    statistics = RevisedStatistics(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="Store a snapshot"):
        statistics.revise(revisions_df)
    statistics.start_from(snapshot_df)
    snapshot_files = set((tmp_path / "snapshot").iterdir())
    for day in (5, 6, 4, 5):
        statistics.start_from(snapshot_df)
        statistics.revise(revisions_df.filter(F.day("issued_at") == day))

    assert_matches_sql(statistics.read(), awkward_dir, monthly_sql.REVISED_ROWS)
    assert set((tmp_path / "snapshot").iterdir()) == snapshot_files
    null_key_df = revisions_df.exceptAll(revisions_df.dropna(subset=list(REPORT_KEY)))
    quarantined_ids = values(
        spark.read.parquet(f"{tmp_path}/quarantine"), "revision_id"
    )
    assert quarantined_ids and quarantined_ids == values(null_key_df, "revision_id")
