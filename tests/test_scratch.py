"""Tests for the storage location and cleanup of intermediate tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from flightmart.execution import run_concurrently
from flightmart.scratch import (
    IterationCheckpointer,
    materialize,
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = create_scratch_folder(spark)
    with pytest.raises(KeyError), scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark),
            *run_concurrently(spark, [lambda: create_scratch_folder(spark)]),
        ]
        assert all(Path(folder).exists() for folder in scoped_folders)
        raise KeyError
    assert Path(unscoped_folder).exists()
    assert not any(Path(folder).exists() for folder in scoped_folders)


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_unconfigured_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=context)

    assert get_scratch_root(make_unconfigured_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_unconfigured_session("yarn"))


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpointer = IterationCheckpointer(spark)
    existing_paths = set(root.iterdir())
    first_df = checkpointer.advance(lambda: spark.range(3))
    second_df = checkpointer.advance(lambda: materialize(first_df.filter("id > 0")))
    assert len(set(root.iterdir()) - existing_paths) == 1 and second_df.count() == 2
