"""Executor-side NumPy matrix helpers, including conversion to and from Arrow list columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def as_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert an Arrow list array to a matrix with one row per list. Every list must contain ``width`` numbers."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def divide_or_zero(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.where(denominator > 0, denominator, np.inf)


def normalize_row_sums(matrix: np.ndarray) -> np.ndarray:
    return divide_or_zero(matrix, matrix.sum(axis=1, keepdims=True))


def top_k_per_row(
    scores: np.ndarray, labels: pa.Array, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` positive scores. Scores must not greatly exceed 1.

    Scores are compared to nine decimal places, with ties broken by the smaller column label.
    """
    effective_k = min(k, len(labels))
    sort_keys = pc.rank(labels).to_numpy() - np.rint(scores * 1e9) * len(labels)
    columns = np.argpartition(sort_keys, effective_k - 1, axis=1)[
        :, :effective_k
    ].ravel()
    rows = np.repeat(np.arange(len(scores)), effective_k)
    is_positive = scores[rows, columns] > 0
    return rows[is_positive], columns[is_positive]
