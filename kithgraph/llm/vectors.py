"""Shared helpers for validating, converting and normalizing the ``embedding`` column."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from kithgraph.llm.tasks import offsets_within_runs


def is_valid_vector(vector: Column) -> Column:
    """Return a predicate that rejects null, empty or zero vectors and those with a null or non-finite component."""
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def flat(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list column into values and row offsets. Null lists are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.r_[0, np.cumsum(lengths)]


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, num_dims: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert a list column to a matrix, zero-padding or truncating each row to ``num_dims``."""
    values, offsets = flat(vectors)
    lengths = np.diff(offsets)
    if (lengths == num_dims).all():
        return values.astype(dtype).reshape(len(lengths), num_dims)
    matrix = np.zeros((len(lengths), num_dims), dtype)
    matrix[np.arange(num_dims) < lengths[:, None]] = values[
        offsets_within_runs(lengths) < num_dims
    ]
    return matrix


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two (an exact operation) to avoid overflow or underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    scaled = rescale_rows(vectors)
    return scaled / np.maximum(
        np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny
    )
