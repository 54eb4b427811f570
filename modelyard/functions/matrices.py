"""Batch inference with NumPy models over array columns."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

MatrixModel = Callable[[np.ndarray], np.ndarray]

INFERENCE_BATCH_SIZE = 512


def to_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    """Convert vectors to a matrix with one row each. Requires at least one vector, all of equal length."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.astype(dtype, copy=False).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one ``array<double>`` value per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, np.asarray(matrix, dtype=np.float64).ravel()
    )


def apply_to_vectors(
    model: MatrixModel,
    vector: Column | str,
    return_type: str,
    to_arrow: Callable[[np.ndarray], pa.Array],
) -> Column:
    """Apply a model to equal-length vectors. ``to_arrow`` converts its output to the SQL type ``return_type``."""

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), INFERENCE_BATCH_SIZE):
                yield to_arrow(
                    model(to_matrix(batch.slice(start, INFERENCE_BATCH_SIZE)))
                )

    return arrow_udf(predict_batches, return_type)(vector)


def map_vectors(model: MatrixModel, vector: Column | str) -> Column:
    """Apply a model that maps an (n, d) matrix to an (n, m) matrix."""
    return apply_to_vectors(model, vector, "array<double>", to_vectors)


def score_vectors(model: MatrixModel, vector: Column | str) -> Column:
    """Apply a model that maps an (n, d) matrix to n scores."""
    return apply_to_vectors(
        model,
        vector,
        "double",
        lambda scores: pa.array(np.ravel(scores).astype(np.float64)),
    )
