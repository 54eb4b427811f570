"""Approximate maximum inner product search using shifted space-filling curves (Liao et al., 2001).

All vectors and queries are range-partitioned along several Hilbert curves, which assigns each a position on every
curve. A query's candidates are the vectors in a window around each of its positions. The top candidates from all
windows are merged and ranked by exact inner product.

The required window size depends on the data, so it is calibrated: a bounded sample of queries is answered by brute
force, and the window radius is set large enough to reach the target recall on that sample.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    col,
    collect_set,
    concat,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from modelyard.functions.arrays import is_finite_vector, collect_sorted_list
from modelyard.functions.matrices import to_matrix
from modelyard.functions.randomness import DEFAULT_SEED
from modelyard.llm.frames import runs
from modelyard.llm.hilbert import Curves
from modelyard.operators.joins import lookup
from modelyard.operators.ordering import with_running_totals, top_per_group
from modelyard.runtime import materialize, create_small_df, get_parallelism

NUM_CURVES = 8
TARGET_RECALL = 0.96
CURVE_FIT_SAMPLE_SIZE = 4096
RECALL_SAMPLE_SIZE = 200

MIN_WINDOW_RADIUS = 16
# A task buffers one curve segment ("stretch") at a time and scores QUERY_BATCH_SIZE queries against it at once.
MIN_STRETCH, MAX_STRETCH_VALUES = 256, 1 << 21
QUERY_BATCH_SIZE = 64


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    values = col("vector")
    rows = df.select(
        col(key).cast("long").alias("id"), col(vector).alias("vector")
    ).filter("id IS NOT NULL")
    is_zero = (array_min(values) == 0) & (array_max(values) == 0)
    digest = struct(
        *[xxhash64(lit(half), values).alias(half) for half in ("high", "low")]
    )
    return rows.filter(is_finite_vector(values, size(values)) & ~is_zero).withColumn(
        "digest", digest
    )


def _build_index_entries(
    points: DataFrame, queries: DataFrame, top_k: int, dim: int
) -> DataFrame:
    """Return one row per distinct stored vector and per distinct query, zero-padded to ``dim`` dimensions.

    Ties are broken by the smaller ID, so only the ``top_k`` smallest ``ids`` of identical vectors can be returned.
    """
    id_rank = dense_rank().over(Window.partitionBy("digest").orderBy("id"))
    grouped_points = (
        points.withColumn("place", id_rank)
        .filter(col("place") <= top_k)
        .groupBy("digest", "vector")
    )
    entries = grouped_points.agg(
        sort_array(collect_set("id")).alias("ids")
    ).unionByName(
        queries.select("digest", "vector").distinct(), allowMissingColumns=True
    )
    padding = array_repeat(
        lit(0).cast(entries.schema["vector"].dataType.elementType), dim - size("vector")
    )
    return entries.withColumns(
        {"vector": concat("vector", padding), "is_query": col("ids").isNull()}
    )


def _with_curve_positions(entries: DataFrame, num_curves: int, seed: int) -> DataFrame:
    """Add ``positions``: the number of stored vectors at or before the entry on each curve."""
    sample_df = (
        entries.filter("NOT is_query").orderBy("digest").limit(CURVE_FIT_SAMPLE_SIZE)
    )
    sample = to_matrix(sample_df.select("vector").toArrow()["vector"])
    curves = Curves.fit(sample, num_curves, seed)
    max_norm = np.linalg.norm(sample, axis=1).max()

    def compute_curve_keys(vectors: pa.Array, is_query: pa.Array) -> pa.Array:
        # A query's norm does not affect ranking. Rescale it to the data's outer boundary, where its best matches lie.
        matrix = to_matrix(vectors)
        scale = np.where(
            is_query.to_numpy(zero_copy_only=False),
            max_norm / np.linalg.norm(matrix, axis=1),
            1,
        )
        keys = curves.keys(matrix * scale[:, None])
        return pa.ListArray.from_arrays(
            np.arange(len(keys) + 1) * num_curves, keys.ravel()
        )

    keys = posexplode(
        arrow_udf(compute_curve_keys, "array<bigint>")("vector", "is_query")
    ).alias("curve", "key")
    join_keys = ["digest", "is_query"]
    increments = {"position": (~col("is_query")).cast("int")}
    positions = with_running_totals(
        entries.select(*join_keys, keys), ["key", *join_keys], increments, ["curve"]
    )
    return entries.join(
        positions.groupBy(*join_keys).agg(
            collect_sorted_list("position", "curve").alias("positions")
        ),
        join_keys,
    )


def _select_top_k(
    queries: np.ndarray,
    points: np.ndarray,
    ids: np.ndarray,
    mask: np.ndarray | bool,
    top_k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, point indices and scores of each query's ``top_k`` largest inner products.

    Only pairs where ``mask`` is true are considered. Ties are broken by the smaller ID.
    """
    approx_scores = np.where(mask, queries @ points.T, -np.inf)
    kth = max(0, len(points) - top_k)
    # Matrix multiplication rounds differently across blocks, so near-ties are rescored with a fixed summation order.
    tolerance = (
        1e-12 * np.linalg.norm(queries, axis=1, keepdims=True) * np.abs(points).max()
    )
    query_idx, point_idx = np.nonzero(
        mask
        & (
            approx_scores
            >= np.partition(approx_scores, kth, axis=1)[:, [kth]] - tolerance
        )
    )
    scores = sum(
        queries[query_idx, axis] * points[point_idx, axis]
        for axis in range(points.shape[1])
    )
    order = np.lexsort((ids[point_idx], -scores, query_idx))
    selected = order[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < top_k
    ]
    return query_idx[selected], point_idx[selected], scores[selected]


def _first_ids(ids: pa.ListArray) -> np.ndarray:
    return ids.values.to_numpy()[ids.offsets.to_numpy()[:-1]]


def _estimate_window_radius(index: DataFrame, top_k: int, recall: float) -> int:
    """Estimate the window radius needed to reach the target ``recall`` on a sample of queries."""
    sample_queries = (
        index.filter("is_query").orderBy("digest").limit(RECALL_SAMPLE_SIZE).toArrow()
    )
    vectors = to_matrix(sample_queries["vector"])
    positions = to_matrix(sample_queries["positions"], np.int64)

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = _first_ids(batch["ids"])
            query_idx, point_idx, scores = _select_top_k(
                vectors, to_matrix(batch["vector"]), ids, True, top_k
            )
            min_gaps = np.abs(
                to_matrix(batch["positions"], np.int64)[point_idx]
                - positions[query_idx]
            ).min(axis=1)
            yield pa.record_batch(
                {
                    "probe": query_idx,
                    "id": ids[point_idx],
                    "score": scores,
                    "gap": min_gaps,
                }
            )

    candidates = index.filter("NOT is_query").mapInArrow(
        brute_force_search, "probe bigint, id bigint, score double, gap bigint"
    )
    gaps = (
        top_per_group(candidates, ["probe"], [desc("score"), "id"], top_k)
        .select("gap")
        .toArrow()["gap"]
    )
    return max(
        MIN_WINDOW_RADIUS,
        top_k,
        int(np.quantile(gaps.to_numpy(), recall, method="higher")),
    )


def _search_windows(index: DataFrame, top_k: int, radius: int, dim: int) -> DataFrame:
    """Return the top ``ids`` and their ``score`` per query ``digest``, from every curve segment its windows overlap."""
    segment_length = max(MIN_STRETCH, min(2 * radius, MAX_STRETCH_VALUES // dim))
    position = col("position")
    entry_radius = when(col("is_query"), radius).otherwise(0)
    segments = sequence(
        *[
            floor(greatest(position + sign * entry_radius, lit(0)) / segment_length)
            for sign in (-1, 1)
        ]
    )
    curve_entries = index.select(
        "*", posexplode("positions").alias("curve", "position")
    ).drop("positions")

    def search_segment(
        queries: pa.RecordBatch, stored: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        points = to_matrix(stored["vector"])
        positions = stored["position"].to_numpy()
        ids = _first_ids(stored["ids"])
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            query_batch = queries.slice(start, QUERY_BATCH_SIZE)
            centers = query_batch["position"].to_numpy()
            span = slice(
                *np.searchsorted(
                    positions, [centers[0] - radius, centers[-1] + radius + 1]
                )
            )
            if span.start < span.stop:
                in_window = np.abs(positions[span] - centers[:, None]) <= radius
                query_idx, point_idx, scores = _select_top_k(
                    to_matrix(query_batch["vector"]),
                    points[span],
                    ids[span],
                    in_window,
                    top_k,
                )
                candidates = {
                    "digest": query_batch["digest"].take(query_idx),
                    "ids": stored["ids"][span].take(point_idx),
                    "score": scores,
                }
                yield pa.record_batch(candidates)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_segment, buffered_points = None, []
        for batch in batches:
            curve, segment, is_query = (
                np.asarray(batch[name]) for name in ("curve", "stretch", "is_query")
            )
            for start, end in pairwise(runs(curve, segment, is_query)):
                if current_segment != (curve[start], segment[start]):
                    current_segment = (curve[start], segment[start])
                    buffered_points = []
                if not is_query[start]:
                    buffered_points.append(batch[start:end])
                elif buffered_points:
                    yield from search_segment(
                        batch[start:end], pa.concat_batches(buffered_points)
                    )

    return (
        curve_entries.withColumn("stretch", explode(segments))
        .repartitionByRange(get_parallelism(index.sparkSession), "curve", "stretch")
        .sortWithinPartitions("curve", "stretch", "is_query", "position")
        .mapInArrow(
            search_partition,
            "digest struct<high: bigint, low: bigint>, ids array<bigint>, score double",
        )
    )


def nearest_by_inner_product(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own_key: bool = True,
    recall: float = TARGET_RECALL,
    num_curves: int = NUM_CURVES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the approximate top ``k`` vectors per ``query_id``, with 1-based ``rank``, integer ``key`` and exact ``score``.

    A query returns fewer than ``k`` rows only if it has fewer candidates. Ties are broken by the smaller key. Rows are
    skipped if the key is null or the vector is null, empty, all zeros, or contains a null or non-finite value. Shorter
    vectors are zero-padded. Duplicate rows count once, and rows that share a key use their highest score. Other
    columns are ignored. The result is empty if there are no queries or no vectors.

    A single oversized vector does not affect scores, but every row is padded to its length, which increases the cost.
    Filter out such outliers first.
    """
    points = _filter_valid_vectors(vectors, key, vector)
    valid_queries = materialize(_filter_valid_vectors(queries, key, vector))
    top_k = k + skip_own_key
    dims = [df.agg(F.max(size("vector"))).first()[0] for df in (points, valid_queries)]
    if None in dims:
        return create_small_df(
            vectors.sparkSession,
            [],
            f"query_id bigint, rank int, `{key}` bigint, score double",
        )
    index = materialize(
        _with_curve_positions(
            materialize(_build_index_entries(points, valid_queries, top_k, max(dims))),
            num_curves,
            seed,
        )
    )
    candidates = _search_windows(
        index, top_k, _estimate_window_radius(index, top_k, recall), max(dims)
    )

    rank_order = [desc("score"), "id"]
    top_candidates = (
        candidates.select("digest", "score", explode("ids").alias("id"))
        .withColumn(
            "place",
            dense_rank().over(Window.partitionBy("digest").orderBy(*rank_order)),
        )
        .filter(col("place") <= top_k)
        .distinct()
    )
    neighbors = lookup(
        valid_queries.select(col("id").alias("query_id"), "digest"),
        top_candidates,
        ["digest"],
    )
    if skip_own_key:
        neighbors = neighbors.filter("id <> query_id")
    scores = neighbors.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    ranked = top_per_group(scores, ["query_id"], rank_order, k)
    return ranked.select("query_id", "rank", col("id").alias(key), "score")
