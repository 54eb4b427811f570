"""Connected components of an edge list, computed by iterative graph contraction.

In each iteration, every task runs union-find on its own edges and picks a representative for each local component. A
node seen by multiple tasks connects their representatives, and those edges form the next, smaller graph.
"""

from collections.abc import Iterator
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, min_by, stack

from modelyard.operators.joins import lookup
from modelyard.runtime import materialize

EDGES_PER_TASK = 250_000
BATCHES_PER_MERGE = 64
# An odd multiplier permutes the 64-bit integers. This one is the fractional part of the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class UnionFind:
    """Vectorized union-find over the integers in ``[0, size)``. The root of each set is its smallest member."""

    def __init__(self, size: int):
        self.parent = np.arange(size)

    def find(self, nodes: np.ndarray) -> np.ndarray:
        """Return the root of each node's set."""
        roots = self.parent[nodes]
        while not np.array_equal(roots, ancestors := self.parent[roots]):
            self.parent[nodes] = roots = ancestors
        return roots

    def merge(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets containing each pair ``(left[i], right[i])``."""
        while len(left):
            left, right = self.find(left), self.find(right)
            is_disjoint = left != right
            left, right = np.maximum(left[is_disjoint], right[is_disjoint]), np.minimum(
                left[is_disjoint], right[is_disjoint]
            )
            np.minimum.at(self.parent, left, right)


def _contract_edges(edges: DataFrame, num_edges: int, level: int) -> DataFrame:
    """Return each ``node``'s task-local representatives (``named``), with one of them chosen as its ``parent``."""
    # Permute the node order in each iteration so long chains do not shrink by only one node at a time.
    multiplier, inverse = (
        np.uint64(pow(HASH_MULTIPLIER, power, 1 << 64)).astype(np.int64)
        for power in (level, -level)
    )

    def assign_representatives(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(pa.Table.from_batches, batched(batches, BATCHES_PER_MERGE)):
            ranks, endpoints = np.unique(
                [table[column].to_numpy() * multiplier for column in "ab"],
                return_inverse=True,
            )
            union_find = UnionFind(len(ranks))
            union_find.merge(*endpoints)
            root_ranks = ranks[union_find.find(np.arange(len(ranks)))]
            yield pa.record_batch(
                {
                    "node": ranks * inverse,
                    "named": root_ranks * inverse,
                    "rank": root_ranks,
                }
            )

    symmetric_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("a", "b")
    ).distinct()
    # Small partitions contract poorly, so only use more tasks than cores when the edge count requires it.
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism, num_edges // EDGES_PER_TASK
    )
    # Range partitioning colocates a node's edges while still splitting high-degree nodes across tasks.
    partitioned_edges = (
        symmetric_edges.repartitionByRange("a", "b")
        .coalesce(num_partitions)
        .sortWithinPartitions("a", "b")
    )
    representatives = partitioned_edges.mapInArrow(
        assign_representatives, "node bigint, named bigint, rank bigint"
    )
    parent = min_by("named", "rank").over(Window.partitionBy("node"))
    return materialize(
        representatives.select("node", "named", parent.alias("parent"))
        .distinct()
        .coalesce(num_partitions)
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the component ``root`` of each ``node`` connected to another by an edge ``(a, b)`` of 64-bit integers.

    The root is a member of the component and is shared by all its nodes. Self-loops and edges with a null endpoint are
    ignored, and duplicate edges are allowed. The number of iterations is logarithmic in the longest chain's length.
    """
    remaining_edges = materialize(edges.select("a", "b").filter("a <> b"))
    parents_by_level = []
    for level in count(1):
        if not (num_edges := remaining_edges.count()):
            break
        representatives = _contract_edges(remaining_edges, num_edges, level)
        parents_by_level.append(
            representatives.filter("named = parent").select(
                "node", col("parent").alias("root")
            )
        )
        remaining_edges = representatives.filter("named <> parent").select(
            col("named").alias("a"), col("parent").alias("b")
        )

    roots = (
        parents_by_level.pop()
        if parents_by_level
        else remaining_edges.toDF("node", "root")
    )
    for parents in reversed(parents_by_level):
        joined_df = lookup(parents, roots.toDF("root", "higher"), ["root"], "left")
        roots = joined_df.select("node", coalesce("higher", "root").alias("root"))
    return roots
