"""Micro-batch execution of streaming queries with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from flightmart.scratch import scratch_scope


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    state_dir: str,
    every: str | None = None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, blocking until the query terminates.

    On restart, Spark replays the uncommitted batch with the same rows and batch ID, so
    ``process_batch`` must be idempotent.
    """

    def process_in_scratch_scope(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    query = (
        stream_df.writeStream.foreachBatch(process_in_scratch_scope)
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
