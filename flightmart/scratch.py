"""Intermediate tables materialized to shared storage so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.files import TempDirectory

_scope: ContextVar[list[TempDirectory] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if root := configured_dir or spark.sparkContext.getCheckpointDir():
        return root
    if spark.sparkContext.master.startswith("local"):
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared directory, deleted on scope exit or, if unscoped, on application exit."""
    return _create_scoped_folder(spark).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track scratch directories created inside the block and delete them on exit.

    Jobs that write out their full result use this to keep intermediate tables from accumulating in
    a long-lived session. DataFrames backed by these tables must not be used after the block exits.
    """
    temp_dirs: list[TempDirectory] = []
    token = _scope.set(temp_dirs)
    try:
        yield
    finally:
        _scope.reset(token)
        for temp_dir in temp_dirs:
            temp_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This avoids recomputation, truncates the lineage and gives the planner accurate size
    statistics, so downstream joins broadcast the result only if it is actually small.
    """
    return _write_and_reload(df, _create_scoped_folder(df.sparkSession))


class IterationCheckpointer:
    """Checkpoints the state of an iterative computation, retaining only the latest checkpoint."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._latest: TempDirectory | None = None

    def advance(self, build_state: Callable[[], DataFrame]) -> DataFrame:
        """Checkpoint the next state, then delete the old one and ``build_state``'s scratch data."""
        checkpoint_dir = _create_scoped_folder(self._spark)
        with scratch_scope():
            state_df = _write_and_reload(build_state(), checkpoint_dir)
        if self._latest is not None:
            self._latest.remove()
        self._latest = checkpoint_dir
        return state_df


def materialize_single_row(spark: SparkSession, **values: object) -> DataFrame:
    """Materialize a one-row join input so constant folding cannot eliminate the join key."""
    columns = [F.lit(value).alias(name) for name, value in values.items()]
    return materialize(spark.range(1, numPartitions=1).select(columns))


def _create_scoped_folder(spark: SparkSession) -> TempDirectory:
    temp_dir = TempDirectory(spark, get_scratch_root(spark))
    if (temp_dirs := _scope.get()) is not None:
        temp_dirs.append(temp_dir)
    return temp_dir


def _write_and_reload(df: DataFrame, temp_dir: TempDirectory) -> DataFrame:
    path = f"{temp_dir.path}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
