"""Shared helpers for embedding operators: vector validation, quantization and batch Arrow/NumPy conversion."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, floor, forall, lit, transform

from inventmap.llm import ragged


def is_complete(vector: Column) -> Column:
    """Return whether a vector is non-null and all its components are finite. The result is never null."""
    return coalesce(
        forall(vector, lambda value: F.abs(value.cast("double")) < float("inf")),
        lit(False),
    )


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it to an integer, so that sums and products are exact."""
    return transform(vector, lambda value: floor(value.cast("double") * scale))


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack complete vectors as matrix rows of the same dtype, zero-padding or truncating them to ``dimensions``."""
    vectors = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros(
        (len(lengths), max(dimensions, lengths.max(initial=0))), values.dtype
    )
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    return ragged.list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
