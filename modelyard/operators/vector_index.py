"""A persisted IVF-PQ index for approximate nearest-neighbour search with no query-time training and little shuffle.

Each query probes its nearest cells and is compared with product-quantized codes instead of full vectors. Only the
resulting shortlist is joined to the original vectors and re-ranked by exact distance. The probe count and shortlist
size are tuned once, at build time, against the exact neighbours of a sample of queries.

If the combined shortlists would exceed the number of indexed vectors, the originals are joined to the codes up front.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
)

from modelyard.functions.matrices import to_matrix
from modelyard.models.quantizer import NUM_CENTROIDS, CODE_BYTES, ProductQuantizer
from modelyard.models.training import TrainingSet
from modelyard.models.vector_cells import Cells, squared_distances
from modelyard.operators import neighbours
from modelyard.operators.cell_search import QueryCrowds
from modelyard.operators.joins import lookup
from modelyard.operators.neighbours import (
    NEIGHBOURS,
    best_per_query,
    nearest_by_brute_force,
)
from modelyard.operators.ordering import top_per_group
from modelyard.operators.sampling import sample_exact
from modelyard.runtime import materialize, create_small_df, get_parallelism
from modelyard.sources.releases import Release

VECTORS_PER_CELL = 4096
TARGET_RECALL = 0.97
NEIGHBOURS_SCHEMA = "query_id bigint, item_id bigint, distance double, rank int"
SCHEMAS = {
    "centres": "part int, number int, values array<double>",
    "cells": "cell int, members double, values array<double>",
    "codes": "item_id bigint, cell int, code binary",
    "members": "member_id bigint, item_id bigint",
}


@dataclass(frozen=True)
class Effort:
    """Search parameters for ``k`` neighbours: scan ``probes`` cells and re-rank ``shortlist`` candidates per query."""

    k: int = 1
    probes: int = 1
    shortlist: int = 1

    @classmethod
    def needed(
        cls,
        items: DataFrame,
        quantizer: ProductQuantizer,
        cells: Cells,
        k: int,
        recall: float,
    ) -> "Effort":
        """Return the smallest probe count and shortlist size that each lose at most ``(1 - recall) / 2`` of recall."""
        # Use a different seed from centroid initialization, whose vectors would be unusually easy queries.
        sampled = sample_exact(items, "item_id", neighbours.TRIAL_QUERIES, seed=1)
        trial_queries = materialize(
            sampled.select(col("item_id").alias("query_id"), "vector")
        )
        ground_truth = (
            nearest_by_brute_force(trial_queries, items, k + 1)
            .filter("item_id != query_id")
            .join(trial_queries, "query_id")
        )
        pairs = lookup(items.drop("vector"), ground_truth, ["item_id"]).toArrow()
        if not len(pairs):
            return cls()
        queries = to_matrix(pairs["vector"])
        sq_radii = np.square(queries - quantizer.decode(pairs["code"])).sum(axis=1) * (
            1 + 1e-9
        )

        def count_within_radius(batch: pa.RecordBatch) -> np.ndarray:
            blocks = np.array_split(
                quantizer.decode(batch["code"]),
                -(-len(batch) // neighbours.VECTORS_PER_BLOCK),
            )
            return sum(
                (squared_distances(block, queries) <= sq_radii).sum(axis=0)
                for block in blocks
            )

        code_ranks = TrainingSet(items.select("code")).sum_batches(count_within_radius)
        cell_ranks = 1 + (
            cells.by_closeness(queries) == pairs["cell"].to_numpy()[:, None]
        ).argmax(axis=1)
        probes, shortlist = np.quantile(
            [cell_ranks, code_ranks], (1 + recall) / 2, axis=1, method="higher"
        ).tolist()
        # Use k + 1 because an indexed vector used as a query also matches itself.
        return cls(k + 1, probes, max(shortlist, k + 1))


@dataclass(frozen=True)
class VectorIndex:
    """A vector index stored as Parquet tables. Identical vectors are deduplicated into one item with their lowest id.

    ``members`` maps each id to its item, ``codes`` holds each item's cell and code, and ``vectors`` its original.
    The quantizer's centroids and the cells are stored as tables of bounded size and loaded onto the driver.
    """

    members: DataFrame
    codes: DataFrame
    vectors: DataFrame
    quantizer: ProductQuantizer
    cells: Cells
    effort: Effort

    @classmethod
    def build(
        cls,
        df: DataFrame,
        key_col: str,
        vector_col: str,
        release: Release,
        code_bytes: int = CODE_BYTES,
        k: int = NEIGHBOURS,
        recall: float = TARGET_RECALL,
    ) -> None:
        """Index finite, equal-length vectors with unique integer keys, tuned for ``k`` neighbours at ``recall``."""
        spark = df.sparkSession
        rows = df.select(
            col(key_col).cast("long").alias("member_id"),
            col(vector_col).alias("vector"),
        )
        distinct_vectors = rows.groupBy("vector").agg(
            F.min("member_id").alias("item_id")
        )
        items = release.write(
            "vectors", distinct_vectors.repartition(get_parallelism(spark), "item_id")
        )
        tables = {
            name: create_small_df(spark, [], schema) for name, schema in SCHEMAS.items()
        }
        search_params = Effort()
        if num_items := items.count():
            quantizer = ProductQuantizer.fit(items, "item_id", code_bytes)
            cells = Cells.fit(items, "item_id", math.ceil(num_items / VECTORS_PER_CELL))
            encoded = materialize(
                items.withColumns(
                    {"cell": cells.home("vector"), "code": quantizer.code("vector")}
                )
            )
            search_params = Effort.needed(encoded, quantizer, cells, k, recall)
            centroids = [
                (*index, quantizer.centres[index])
                for index in np.ndindex(code_bytes, NUM_CENTROIDS)
            ]
            tables = {
                "centres": create_small_df(spark, centroids, SCHEMAS["centres"]),
                "cells": create_small_df(
                    spark,
                    zip(range(num_items), cells.members, cells.centres),
                    SCHEMAS["cells"],
                ),
                "codes": encoded.drop("vector").orderBy("cell", "item_id"),
                "members": lookup(rows, items, ["vector"]).drop("vector"),
            }
        for name, table in tables.items():
            release.write(name, table)
        release.write_json("effort", vars(search_params))

    @classmethod
    def load(cls, release: Release) -> "VectorIndex":
        """Load an index written by :meth:`build`."""
        centroids = (
            release.read("centres")
            .toArrow()
            .sort_by([("part", "ascending"), ("number", "ascending")])
        )
        cells = release.read("cells").toArrow().sort_by("cell")
        values = np.array(centroids["values"].to_pylist())
        return cls(
            *map(release.read, ("members", "codes", "vectors")),
            ProductQuantizer(
                values.reshape(
                    len(values) // NUM_CENTROIDS, NUM_CENTROIDS, values.shape[-1]
                )
            ),
            Cells(np.array(cells["values"].to_pylist()), cells["members"].to_numpy()),
            Effort(**release.read_json("effort")),
        )

    def entries(self) -> DataFrame:
        """Return each ``member_id`` with its ``code`` and the ``decoded`` vector reconstructed from it."""
        member_codes = lookup(self.members, self.codes, ["item_id"])
        return member_codes.select(
            "member_id", "code", self.quantizer.decoded("code").alias("decoded")
        )

    def search(self, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
        """Return ``k`` approximate neighbours (or all, if fewer) for each unique ``query_id`` and finite ``vector``.

        Each has an ``item_id``, its exact ``distance`` and a 1-based ``rank``, with ties going to the lower id.
        """
        if not len(self.cells.centres):
            return create_small_df(queries.sparkSession, [], NEIGHBOURS_SCHEMA)
        shortlist_size = math.ceil(self.effort.shortlist * max(1, k / self.effort.k))
        probes = self.cells.closest(
            "vector", self.effort.probes, min_members=shortlist_size
        )
        query_groups = QueryCrowds(
            queries.select("query_id", "vector", probes.alias("cells"))
        )
        # Codes are sorted by cell, so predicate pushdown skips most of them when there are few queries.
        probed_cells = [
            str(cell)
            for (cell,) in query_groups.rows.select(explode("cells"))
            .distinct()
            .collect()
        ]
        codes = self.codes.filter(f"cell IN ({', '.join(probed_cells) or 'NULL'})")
        if query_groups.size * shortlist_size > self.cells.members.sum():
            items = materialize(
                codes.join(self.vectors.hint("shuffle_merge"), "item_id")
            )
            reranked = query_groups.search_codes(
                items, shortlist_size, k, self.quantizer.decode
            )
        else:
            candidates = query_groups.search_cells(
                codes.withColumnRenamed("code", "vector"),
                shortlist_size,
                self.quantizer.decode,
            )
            shortlist = materialize(
                best_per_query(candidates, shortlist_size).select("query_id", "item_id")
            )
            reranked = query_groups.search_listed(shortlist, self.vectors, k)
        return self._with_copies(best_per_query(reranked, k), k)

    def _with_copies(self, matches: DataFrame, k: int) -> DataFrame:
        """Expand each item to its duplicate ids and rank again. Only its ``k`` lowest ids can reach the top ``k``."""
        duplicates = top_per_group(
            self.members.filter("member_id != item_id"), ["item_id"], ["member_id"], k
        )
        duplicate_ids = duplicates.groupBy("item_id").agg(
            collect_list("member_id").alias("copies")
        )
        ids = explode(array_append(coalesce("copies", array()), col("item_id"))).alias(
            "item_id"
        )
        return best_per_query(
            lookup(matches, duplicate_ids, ["item_id"], "left", True).select(
                "query_id", ids, "distance"
            ),
            k,
        )
