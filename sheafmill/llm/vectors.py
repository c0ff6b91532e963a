"""Helpers for embeddings, as Spark columns and as NumPy matrices within tasks."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null, is non-zero and has only finite components."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more valid, equal-length vectors to the rows of a float64 matrix."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
