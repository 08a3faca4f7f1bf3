"""Helpers for embeddings stored as Spark columns and NumPy matrices."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is finite, non-zero and has no null elements.

    Spark orders NaN above infinity, and ``array_contains`` returns null if the array has a null and no match.
    """
    min_value = F.array_min(vector)
    max_value = F.array_max(vector)
    return (
        (min_value > -math.inf)
        & (max_value < math.inf)
        & ((min_value < 0) | (max_value > 0))
        & ~F.array_contains(vector, math.inf)
    )


def iter_matrices_by_dimension(
    table: pa.Table,
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the rows and float64 matrix for each dimension, with vectors scaled by powers of two to avoid overflow."""
    dimensions = pc.list_value_length(table["vector"])
    for dimension in pc.unique(dimensions).to_pylist():
        group = table.filter(pc.equal(dimensions, dimension))
        vectors = (
            pc.list_flatten(group["vector"])
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        yield group, np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity between every row of ``left`` and every row of ``right``."""
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )
