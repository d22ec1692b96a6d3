"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from flightmart import execution
from flightmart.session import build_session
from flightmart.sources.tables import INPUT_SCHEMAS
from tests import awkward
from tests.rows import write_table

# Tests run thousands of tiny jobs. Enlarge the JVM code cache for their generated code, and
# disable checksum files, since Hadoop spawns a process for each one.
SMALL_JOB_SPARK_CONFIG = {
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}
SLOW_MODULES = "cli jobs merges models network plans releases results_match_sql stars streams trips"


def pytest_collection_modifyitems(items) -> None:
    for item in items:
        if item.path.stem.removeprefix("test_") in SLOW_MODULES.split():
            item.add_marker("slow")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            **SMALL_JOB_SPARK_CONFIG,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def plan_of(configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    configure({"spark.sql.debug.maxToStringFields": "99"})

    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def explained(spark, plan_of, monkeypatch):
    """Run a query and return its result, plus the query plans for every write and the result."""
    dataframe_cls = type(spark.range(0))
    original_write_getter = dataframe_cls.write.fget

    def run_query(query, data_dir: str, mode: str = "simple"):
        plans = []

        def explain_and_write(df):
            plans.append(plan_of(df, mode))
            return original_write_getter(df)

        monkeypatch.setattr(dataframe_cls, "write", property(explain_and_write))
        result = query(spark, data_dir)
        return result, "".join([*plans, plan_of(result, mode)])

    return run_query


@pytest.fixture(autouse=True)
def retry_at_once(monkeypatch) -> None:
    monkeypatch.setattr(execution, "RETRY_DELAY_SECONDS", 0)


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.generate_tables().items():
        write_table(directory, name, rows)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    for name in INPUT_SCHEMAS:
        write_table(directory, name, [])
    return str(directory)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
