"""Helpers for running NumPy and Arrow code on a task's texts in batches of a few megabytes."""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

BATCH_BYTES, BATCH_ROWS = 2 * 2**20, 256

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_WINDOW_BLOCK_SIZE = 2**13
# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(BATCH_BYTES))


def batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that calls it on size-limited slices of each batch."""
    limit_arrow_batch_size(spark)

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        batches = [
            [column[rows] for column in columns]
            for rows in iter_batch_slices(columns[0])
        ]
        return pa.concat_arrays([func(*batch) for batch in batches])

    return F.arrow_udf(apply_in_batches, return_type)


def iter_batch_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of strings or lists within the batch limits. Oversized values get their own."""
    is_list = pa.types.is_list(values.type)
    offsets = (
        values.offsets.to_numpy().astype(np.int64)
        if is_list
        else flatten_bytes(values)[1]
    )
    start = 0
    while start < len(values):
        max_end = np.searchsorted(offsets, offsets[start] + BATCH_BYTES, "right") - 1
        end = int(np.clip(max_end, start + 1, start + BATCH_ROWS))
        yield slice(start, end)
        start = end


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values' concatenated bytes and their offsets, including the final end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def byte_masks(patterns: Sequence[Sequence[int]]) -> np.ndarray:
    """Build masks for ``count_patterns`` that select the given positions in an 8-byte window."""
    return np.array(
        [[sum(0xFF << 8 * pos for pos in positions)] for positions in patterns], "<u8"
    )


def count_patterns(data: bytes, masks: np.ndarray, bits: int) -> np.ndarray:
    """Slide a window over ``data`` and count its masked bytes in ``2 ** bits`` hash buckets.

    The data is zero-padded on both sides, so even a single byte produces patterns.
    """
    padded = bytes(1) + data + bytes(7)
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    multipliers = np.cumprod(np.full(masks.shape, _FIBONACCI_HASH_MULTIPLIER), axis=0)
    counts = np.zeros(2**bits, np.int64)
    for start in range(0, len(windows), _WINDOW_BLOCK_SIZE):
        hashed = windows[start : start + _WINDOW_BLOCK_SIZE].copy() & masks
        hashed *= multipliers
        hashed >>= 64 - bits
        counts += np.bincount(hashed.view(np.int64).ravel(), minlength=2**bits)
    return counts
