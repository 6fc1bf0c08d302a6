"""Validate embeddings, group them by dimension and convert them to NumPy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgepulse.llm.batches import as_matrix
from forgepulse.scratch import materialize


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null, non-zero and has only finite components."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def split_by_dimension(
    df: DataFrame, vector: Column, group_filter: Column
) -> list[DataFrame]:
    """Return one DataFrame per vector dimension that satisfies the aggregate ``group_filter``.

    Only vectors of the same dimension are comparable. Rows with the less common dimensions are
    materialized in one pass to avoid a full table scan for each dimension.
    """
    dimension = F.size(vector)
    groups = df.groupBy(dimension.alias("length")).agg(
        F.count("*").alias("rows"), group_filter
    )
    ranked = sorted(groups.collect(), key=lambda group: (-group.rows, group.length))
    dims = [dim for dim, _, is_selected in ranked if is_selected]
    rare_df = materialize(df.filter(dimension.isin(dims[1:]))) if dims[1:] else None
    return [
        (rare_df if i else df).filter(dimension == dim) for i, dim in enumerate(dims)
    ]


def to_float64_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector."""
    return as_matrix(vectors).astype(np.float64)


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert to float64 rows scaled by powers of two, so squaring won't overflow or underflow."""
    matrix = to_float64_matrix(vectors)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Zero rows stay zero."""
    return matrix / np.maximum(np.linalg.norm(matrix, axis=-1, keepdims=True), 1e-300)
