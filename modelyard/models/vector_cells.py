"""Partition a vector space into Voronoi cells around k-means centroids to prune nearest-neighbour search."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat

from modelyard.functions.matrices import (
    INFERENCE_BATCH_SIZE,
    apply_to_vectors,
    score_vectors,
    to_matrix,
)
from modelyard.models.training import TrainingSet
from modelyard.operators.sampling import sample_exact

# Caps the number of centroids sent to each task. Larger tables get larger cells, which are searched in tiles.
MAX_CELLS = 16_384
KMEANS_ITERATIONS = 2


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per vector and one column per centroid."""
    vectors = vectors - centroids[0]
    centroids = centroids - centroids[0]
    sq_dists = (
        np.square(vectors).sum(axis=1, keepdims=True)
        - 2 * vectors @ centroids.T
        + np.square(centroids).sum(axis=1)
    )
    return sq_dists.clip(min=0)


def _member_sums(training_set: TrainingSet, centroids: np.ndarray) -> np.ndarray:
    """Return the sum of the vectors assigned to each centroid, with their count appended."""

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1))
        vectors = to_matrix(batch["vector"])
        for chunk in np.array_split(vectors, -(-len(vectors) // INFERENCE_BATCH_SIZE)):
            assignments = squared_distances(chunk, centroids).argmin(axis=1)
            np.add.at(sums, assignments, np.column_stack([chunk, np.ones(len(chunk))]))
        return sums

    return training_set.sum_batches(compute_partial_sums)


def _assign_cells(
    mask_fn: Callable[[np.ndarray], np.ndarray], vector_col: Column | str
) -> Column:
    """Return an array column of the cell IDs that ``mask_fn`` selects for each vector."""

    def mask_to_cell_ids(mask: np.ndarray) -> pa.Array:
        offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, np.nonzero(mask)[1].astype(np.int32))

    return apply_to_vectors(mask_fn, vector_col, "array<int>", mask_to_cell_ids)


@dataclass(frozen=True)
class Cells:
    """Voronoi cells, with their centroids in ``centres`` and their training vector counts in ``members``."""

    centres: np.ndarray
    members: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, key: str, num_cells: int) -> "Cells":
        """Initialize centroids from ``num_cells`` random rows of ``vector`` and refine them with Lloyd's algorithm."""
        sample = sample_exact(df, key, min(num_cells, MAX_CELLS)).toArrow().sort_by(key)
        centroids = to_matrix(sample["vector"])
        training_set = TrainingSet(df.select("vector"))
        for _ in range(KMEANS_ITERATIONS):
            sums = _member_sums(training_set, centroids)
            sums = sums[sums[:, -1] > 0]
            centroids = sums[:, :-1] / sums[:, -1:]
        return cls(centroids, _member_sums(training_set, centroids)[:, -1])

    def by_closeness(self, vectors: np.ndarray) -> np.ndarray:
        """Return all cell IDs for each vector, sorted by ascending distance to the centroid."""
        return squared_distances(vectors, self.centres).argsort(axis=1, kind="stable")

    def home(self, vector_col: str) -> Column:
        """Return the ID of the cell that contains the vector."""
        return score_vectors(
            lambda x: squared_distances(x, self.centres).argmin(axis=1), vector_col
        ).cast("int")

    def closest(self, vector_col: str, num_probes: int, min_members: int) -> Column:
        """Return the ``num_probes`` nearest cells, plus any more needed to cover ``min_members`` vectors."""

        def select_cells(vectors: np.ndarray) -> np.ndarray:
            order = self.by_closeness(vectors)
            members_before = self.members[order].cumsum(axis=1) - self.members[order]
            sorted_mask = (np.arange(order.shape[1]) < num_probes) | (
                members_before < min_members
            )
            return np.take_along_axis(sorted_mask, order.argsort(axis=1), axis=1)

        return _assign_cells(select_cells, vector_col)

    def others(self, vector_col: str, radius_col: str) -> Column:
        """Return an array column of the cell IDs selected by :meth:`others_within`."""
        vector_with_radius = concat(
            col(vector_col).cast("array<double>"), array(radius_col)
        )
        return _assign_cells(
            lambda rows: self.others_within(rows[:, :-1], rows[:, -1]),
            vector_with_radius,
        )

    def others_within(self, vectors: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return a mask of the cells, excluding each vector's own, that may contain a point within its radius.

        Any point in another cell lies beyond the hyperplane that bisects the two centroids.
        """
        sq_dists = squared_distances(vectors, self.centres)
        nearest_cell = sq_dists.argmin(axis=1)
        tolerance = 1e-9 * (1 + sq_dists.max(axis=1, keepdims=True))
        centroid_dists = np.sqrt(
            squared_distances(self.centres[nearest_cell], self.centres) + tolerance
        )
        boundary_dists = (
            sq_dists - sq_dists.min(axis=1, keepdims=True) - tolerance
        ) / (2 * centroid_dists)
        mask = boundary_dists <= radii[:, None] + 1e-8
        mask[np.arange(len(vectors)), nearest_cell] = False
        return mask
