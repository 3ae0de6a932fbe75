"""Embedding matrix helpers and double-precision cosine similarity."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_VALUES_PER_BATCH = 2**18


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and non-zero, with only finite, non-null components."""
    max_value = F.array_max(vector)
    min_value = F.array_min(vector)
    # Spark orders NaN above all numbers. array_contains returns null if nothing matches and the
    # array contains a null, which catches null components.
    all_finite = (
        ~F.array_contains(vector, math.inf)
        & (max_value < math.inf)
        & (min_value > -math.inf)
    )
    return F.ifnull(all_finite & ((max_value != 0) | (min_value != 0)), F.lit(False))


def as_matrix(values: np.ndarray, num_rows: int) -> np.ndarray:
    """Reshape values into float64 rows, each scaled by a power of two so no square overflows."""
    matrix = values.astype(np.float64).reshape(num_rows, -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def norms(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((matrix * matrix).sum(axis=1))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / norms(matrix)[:, None]


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the dot product of each given row pair. Equal rows give bitwise-identical results."""
    dots = np.empty(len(left_rows), left.dtype)
    batch_size = _VALUES_PER_BATCH // left.shape[1] + 1
    for start in range(0, len(dots), batch_size):
        batch = slice(start, start + batch_size)
        products = left.take(left_rows[batch], axis=0) * right.take(
            right_rows[batch], axis=0
        )
        dots[batch] = products.sum(axis=1)
    return dots


def paired_cosine_similarities(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity of each given row pair."""
    norm_products = norms(left)[left_rows] * norms(right)[right_rows]
    return paired_dot_products(left, right, left_rows, right_rows) / norm_products
