"""Product quantization (Jegou et al., 2011): each subvector is encoded as the index of its nearest centroid."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from modelyard.functions.matrices import (
    INFERENCE_BATCH_SIZE,
    apply_to_vectors,
    to_matrix,
    to_vectors,
)
from modelyard.functions.randomness import DEFAULT_SEED
from modelyard.models.training import TrainingSet
from modelyard.operators.sampling import sample_exact

CODE_BYTES = 16
NUM_CENTROIDS = 256
# Only centroid initialization uses a sample. Each k-means iteration scans all vectors.
INIT_SAMPLE_SIZE = 4096
KMEANS_ITERATIONS = 6


def _init_kmeans_plus_plus(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Sample initial centroids, weighting points by squared distance to the nearest chosen centroid (k-means++)."""
    centroids = [points[0]]
    min_sq_dists = np.full(len(points), np.inf)
    while len(centroids) < NUM_CENTROIDS:
        min_sq_dists = np.minimum(
            min_sq_dists, np.square(points - centroids[-1]).sum(axis=1)
        )
        cumulative = min_sq_dists.cumsum()
        centroids.append(points[cumulative.searchsorted(rng.random() * cumulative[-1])])
    return np.array(centroids)


@dataclass(frozen=True)
class ProductQuantizer:
    """A product quantizer with one codebook per subspace. ``centres[subspace, index]`` is a centroid."""

    centres: np.ndarray

    @classmethod
    def fit(
        cls, df: DataFrame, key: str, code_bytes: int = CODE_BYTES
    ) -> "ProductQuantizer":
        """Run k-means on all subspaces of ``vector`` at once. ``df`` must be non-empty and should be materialized."""
        sample = to_matrix(
            sample_exact(df, key, INIT_SAMPLE_SIZE).toArrow().sort_by(key)["vector"]
        )
        if sample.shape[1] % code_bytes:
            raise ValueError(
                f"vectors of {sample.shape[1]} values cannot be cut into {code_bytes} equal parts"
            )
        rng = np.random.default_rng(DEFAULT_SEED)
        training_set = TrainingSet(df.select("vector"))
        quantizer = cls(
            np.array(
                [
                    _init_kmeans_plus_plus(part, rng)
                    for part in np.split(sample, code_bytes, axis=1)
                ]
            )
        )
        for _ in range(KMEANS_ITERATIONS):
            sums, counts = np.split(
                training_set.sum_batches(quantizer._member_sums), [-1], axis=2
            )
            quantizer = cls(
                np.where(counts > 0, sums / np.maximum(counts, 1), quantizer.centres)
            )
        return quantizer

    def _member_sums(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the sum of the subvectors assigned to each centroid, with their count appended."""
        vectors, (num_subspaces, _, sub_dim) = (
            to_matrix(batch["vector"]),
            self.centres.shape,
        )
        augmented = np.pad(
            vectors.reshape(-1, num_subspaces, sub_dim),
            ((0, 0), (0, 0), (0, 1)),
            constant_values=1,
        )
        sums = np.zeros((num_subspaces, NUM_CENTROIDS, sub_dim + 1))
        np.add.at(sums, (np.arange(num_subspaces), self.encode(vectors)), augmented)
        return sums

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the nearest centroid for each vector and subspace."""
        origin = np.median(self.centres, axis=1, keepdims=True)
        centroids, codes = self.centres - origin, []
        for batch in np.array_split(vectors, -(-len(vectors) // INFERENCE_BATCH_SIZE)):
            subvectors = (
                batch.reshape(len(batch), len(centroids), -1).swapaxes(0, 1) - origin
            )
            codes.append(
                (
                    np.square(centroids).sum(axis=2)[:, None]
                    - 2 * subvectors @ centroids.mT
                )
                .argmin(axis=2)
                .T
            )
        return np.concatenate(codes).astype(np.uint8)

    def decode(self, codes: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Reconstruct approximate vectors from binary codes."""
        indices = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
            len(codes), len(self.centres)
        )
        return self.centres[np.arange(len(self.centres)), indices].reshape(
            len(codes), -1
        )

    def code(self, vector_col: Column | str) -> Column:
        """Encode a vector column as binary codes with one byte per subspace."""
        return apply_to_vectors(
            self.encode,
            vector_col,
            "binary",
            lambda codes: pa.array([c.tobytes() for c in codes]),
        )

    def decoded(self, code_col: Column | str) -> Column:
        """Decode a column of binary codes into approximate vectors."""

        def decode(codes: pa.Array) -> pa.Array:
            return to_vectors(self.decode(codes))

        return arrow_udf(decode, "array<double>")(code_col)
