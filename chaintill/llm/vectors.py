"""Utilities for working with embedding columns as NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_vector(vector: Column) -> Column:
    """Return false if the vector is null, empty or all zeros, or has a null or non-finite value."""
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(all_finite & exists(vector, lambda value: value != 0), lit(False))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded to `width`."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width))
    value_mask = np.arange(width) < vectors.value_lengths().to_numpy()[:, None]
    matrix[value_mask] = vectors.flatten().to_numpy()
    return matrix


def rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to keep its squares in range, preserving cosine similarity."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = rescale_rows(matrix)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
