"""End-to-end tests for jobs and warehouse loads: step ordering, retries and restarts."""

from functools import partial

import pytest

from flightmart.plans.flights import job as flights_job
from flightmart.plans.flights import sql as flights_sql
from flightmart.plans.flights import star as flights_star
from flightmart.plans.flights.ingest import land_responses
from flightmart.plans.monthly import job as monthly_job
from flightmart.plans.monthly import sql as monthly_sql
from flightmart.plans.monthly import star as monthly_star
from flightmart.plans.monthly.ingest import land_downloads
from flightmart.sources.tables import read_table
from flightmart.sources.warehouse import Warehouse
from tests.compare import assert_matches_sql, values
from tests.failures import InjectedFailure, stopped_at


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse.inside(spark, str(tmp_path))


def write_warehouse_tables(spark, output_dir, **row_counts: int) -> str:
    for name, row_count in row_counts.items():
        spark.range(row_count).write.parquet(f"{output_dir}/{name}")
    return str(output_dir)


def get_row_counts(warehouse: Warehouse, *table_names: str) -> dict[str, int]:
    return dict(values(warehouse.describe(table_names), "table_name", "row_count"))


def test_load_overwrites_only_target_tables_and_ignores_non_parquet_files(
    spark, warehouse, tmp_path
):
    old_dir = write_warehouse_tables(spark, tmp_path / "old", a=5, other=7, fact=9)
    warehouse.load_star(old_dir, ["a", "other"], "fact")
    new_dir = write_warehouse_tables(spark, tmp_path / "new", a=0, fact=2)
    (tmp_path / "new" / "fact" / "notes.txt").write_text("not Parquet")
    warehouse.load_star(new_dir, ["a"], "fact")
    assert get_row_counts(warehouse, "a", "other", "fact") == {
        "a": 0,
        "other": 7,
        "fact": 2,
    }


def test_fact_table_is_not_loaded_if_dimension_load_fails(spark, warehouse, tmp_path):
    source_dir = write_warehouse_tables(spark, tmp_path / "star", a=1, b=2, fact=3)
    with stopped_at(Warehouse, "_load", when=lambda self, star_dir, name: name == "a"):
        warehouse.load_star(source_dir, ["a", "b"], "fact")
    assert not spark.catalog.tableExists(f"{warehouse.database}.fact")
    warehouse.load_star(source_dir, ["a", "b"], "fact")
    assert get_row_counts(warehouse, "a", "b", "fact") == {"a": 1, "b": 2, "fact": 3}


def test_partially_failed_load_leaves_all_tables_unchanged(spark, warehouse, tmp_path):
    for size in (1, 2):
        warehouse.load_star(
            write_warehouse_tables(spark, tmp_path / str(size), a=size, fact=size),
            ["a"],
            "fact",
        )
    corrupt_dir = write_warehouse_tables(spark, tmp_path / "broken", a=3, fact=3)
    # The corrupt file is synthetic test data.
    (tmp_path / "broken" / "fact" / "part-99999.parquet").write_text(
        "not Parquet at all"
    )
    with pytest.raises(Exception, match="part-99999"):
        warehouse.load_star(corrupt_dir, ["a"], "fact")
    assert get_row_counts(warehouse, "a", "fact") == {"a": 2, "fact": 2}


def test_load_allows_schema_changes(spark, warehouse, tmp_path):
    warehouse.load_star(
        write_warehouse_tables(spark, tmp_path / "old", fact=3), [], "fact"
    )
    spark.range(2).toDF("renamed").write.parquet(f"{tmp_path}/new/fact")
    warehouse.load_star(f"{tmp_path}/new", [], "fact")
    assert values(warehouse.table("fact"), "renamed") == [0, 1]


def test_load_overwrites_files_not_registered_in_catalog(spark, warehouse, tmp_path):
    source_dir = write_warehouse_tables(spark, tmp_path / "star", fact=3)
    warehouse.load_star(source_dir, [], "fact")
    restarted = Warehouse(spark, f"{warehouse.database}_again", warehouse.location)
    restarted.load_star(source_dir, [], "fact")
    assert get_row_counts(restarted, "fact") == {"fact": 3}


def test_rejects_invalid_database_name(spark):
    with pytest.raises(ValueError, match="Not a database name"):
        Warehouse(spark, "a.b c", "anywhere")


def test_failed_monthly_stage_blocks_publishing_until_rerun(
    spark, tiny_dir, warehouse, tmp_path
):
    ingest = partial(land_downloads, read_table(spark, tiny_dir, "monthly_files"))
    with stopped_at(
        monthly_star, "overwrite", when=lambda df, path: path.endswith("fact_tab")
    ):
        monthly_job.run(ingest, str(tmp_path), warehouse)
    with pytest.raises(RuntimeError, match="unfinished"):
        monthly_star.publish(f"{tmp_path}/star", warehouse)
    assert not spark.catalog.databaseExists(warehouse.database)
    published_df = monthly_job.monthly_end_to_end(spark, tiny_dir, str(tmp_path))
    assert_matches_sql(published_df, tiny_dir, monthly_sql.PUBLISHED_FACT)


@pytest.mark.parametrize("failures", [1, 2])
def test_failed_flight_stage_is_retried_once(
    spark, tiny_dir, warehouse, tmp_path, monkeypatch, failures
):
    write_star, attempts = flights_star.write_star, []

    def flaky_write_star(*args):
        attempts.append(args)
        if len(attempts) <= failures:
            raise InjectedFailure
        write_star(*args)

    monkeypatch.setattr(flights_star, "write_star", flaky_write_star)
    ingest = partial(land_responses, read_table(spark, tiny_dir, "flight_responses"))
    run_job = partial(flights_job.run, ingest, str(tmp_path))
    if failures == 2:
        with pytest.raises(InjectedFailure):
            run_job(warehouse)
        assert not spark.catalog.databaseExists(warehouse.database)
    run_job(warehouse)
    assert len(attempts) == failures + 1
    assert_matches_sql(
        warehouse.table("aviation_fact_tab"), tiny_dir, flights_sql.PUBLISHED_FACT
    )
