"""Concurrency, caching and retry helpers for Spark actions."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

RETRY_DELAY_SECONDS = 5.0

_log = logging.getLogger(__name__)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently so that small ones do not leave the cluster idle.

    Results are returned in input order. The first failure is raised after all actions finish.
    Threads inherit the caller's job group and tags, so job cancellation propagates to them.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Lineage is kept, so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_stage(name: str, stage: Callable[[], T]) -> T:
    """Run an idempotent job stage, retrying once and raising if the retry also fails."""
    _log.info("Starting stage: %s", name)
    try:
        return stage()
    except Exception:
        _log.warning("Stage %s failed and will be tried again", name, exc_info=True)
    time.sleep(RETRY_DELAY_SECONDS)
    return stage()
