"""Sparse features and minibatch gradient descent for fitting small models on a bounded sample."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from flightmart.llm.batches import lengths_to_offsets

SPARSE_ROW_SCHEMA = "struct<index: array<smallint>, value: array<float>>"

_MINIBATCH_SIZE = 64


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 * (1 + np.tanh(0.5 * logits))


def hellinger_normalize(counts: np.ndarray) -> np.ndarray:
    """L1-normalize each row and take square roots, giving unit L2 norm. Zero rows stay zero."""
    frequencies = counts.astype(np.float32)
    frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
    return np.sqrt(frequencies, out=frequencies)


def to_sparse(matrix: np.ndarray) -> pa.StructArray:
    """Encode each row's nonzero entries as ``SPARSE_ROW_SCHEMA``. Supports up to 2^15 columns."""
    rows, columns = np.nonzero(matrix)
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(matrix)))
    fields = columns.astype(np.int16), matrix[rows, columns].astype(np.float32)
    list_arrays = [pa.ListArray.from_arrays(offsets, field) for field in fields]
    return pa.StructArray.from_arrays(list_arrays, ["index", "value"])


def to_dense(
    sparse_rows: pa.ChunkedArray, row_indices: np.ndarray, num_columns: int
) -> np.ndarray:
    """Convert selected rows of ``to_sparse`` output to a dense matrix without copying the rest."""
    matrix = np.zeros((len(row_indices), num_columns), np.float32)
    for dense_row, row_index in zip(matrix, row_indices.tolist()):
        indices, values = (
            field.values.to_numpy() for field in sparse_rows[row_index].values()
        )
        dense_row[indices] = values
    return matrix


def optimize_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[np.ndarray], Sequence[np.ndarray]],
    num_examples: int,
    steps: int,
    rate: float,
) -> None:
    """Update ``parameters`` in place with Adam (Kingma and Ba, 2015), decaying ``rate`` to 0.

    ``gradient_fn`` receives the row indices of a minibatch. Minibatches are deterministic.
    """
    rng = np.random.default_rng(0)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, steps + 1 if num_examples else 0):
        grads = gradient_fn(rng.integers(num_examples, size=_MINIBATCH_SIZE))
        step_size = (
            rate * (1 - step / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            parameters, grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad * grad - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
