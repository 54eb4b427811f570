"""Near-duplicate detection with SimHash (Charikar, 2002), using an embedding of per-segment popcounts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segment popcounts. Flipping
a bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the Hamming
distance between their fingerprints. Points within distance ``r`` differ on at most ``r`` axes, so by the pigeonhole
principle they share a cell in at least one of ``r + 1`` grids over disjoint sets of axes. Oversized cells are split
recursively into ``r + 1`` subgrids over the axes on which their points still differ: first across the cluster,
until each cell fits in a task, and then within the task. Candidate pairs in a small cell are filtered by Manhattan
distance and then verified by Hamming distance.

No matches are missed. Candidate pairs are never shuffled: a task emits only one edge per fingerprint.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_and,
    bit_or,
    col,
    count,
    explode,
    lit,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from modelyard.functions.arrays import literal_array
from modelyard.llm.components import UnionFind, connected_components
from modelyard.llm.frames import (
    ROW_COLUMN,
    map_texts,
    null_to_empty,
    runs,
    unwrap_rows,
    wrap_rows,
)
from modelyard.operators.joins import BitmapKeyFilter, LookupTable
from modelyard.operators.ordering import top_per_group
from modelyard.runtime import materialize, get_parallelism

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 15

# Segments are two bits wide. With four bits, each point would have tens of thousands of false positives within
# distance 3 in a corpus of ten billion documents.
SEGMENT_MASKS = (np.uint64(3) << np.arange(0, 64, 2, dtype=np.uint64)).astype(np.int64)
BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)).astype(np.int64)
SEGMENT_LOW_BITS_MASK = 0x5555555555555555

POINTS_PER_TASK_CELL = 200_000
# Within a task, tiny cells are searched together and small cells one at a time. Larger cells are split further.
POINTS_PER_TINY_CELL = 24
POINTS_PER_SMALL_CELL = 768


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, start, None) for start in range(width)])
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while batch := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bit_counts += (
            np.unpackbits(np.frombuffer(batch, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch) // 8
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash. Each bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count once per occurrence. A
    text with fewer than ``shingle_words`` words forms a single shingle. Null and blank texts return 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in encoded], pa.int64()
        )

    return map_texts(fingerprint_batch, text, "bigint")


def segment_popcounts(bits: Column) -> Column:
    """Replace each segment with its popcount in unary encoding.

    The Manhattan distance between two points then equals the Hamming distance between their encodings.
    """
    low = bits.bitwiseAND(SEGMENT_LOW_BITS_MASK)
    high = shiftrightunsigned(bits, 1).bitwiseAND(SEGMENT_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _build_subgrids(
    varying_counts: int, varying_bits: int, radius: int
) -> list[dict[str, int]]:
    """Assign a cell's varying axes round-robin to ``radius + 1`` grids, returned as ``counts`` and ``bits`` masks.

    If too few popcounts vary, fall back to one axis per bit so that any cell can be split further.
    """
    segments = SEGMENT_MASKS[SEGMENT_MASKS & varying_counts != 0]
    kind, axes = (
        ("counts", segments)
        if len(segments) > radius
        else ("bits", BIT_MASKS[BIT_MASKS & varying_bits != 0])
    )
    masks = [
        int(np.bitwise_or.reduce(axes[grid :: radius + 1]))
        for grid in range(radius + 1)
    ]
    return [{"counts": 0, "bits": 0, kind: mask} for mask in masks]


def _partition_into_cells(points: DataFrame, radius: int) -> Iterator[DataFrame]:
    """Yield DataFrames that assign points to task-sized cells, such that any two within ``radius`` share a cell."""

    def plan_grids(counts: pa.Array, bits: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_subgrids(*masks, radius)
                for masks in zip(counts.to_pylist(), bits.to_pylist())
            ]
        )

    grid_type = "struct<counts: bigint, bits: bigint>"
    coordinates = [
        col(name).bitwiseAND(col("grid")[name]) for name in ("counts", "bits")
    ]
    varying_masks = [
        bit_or(name).bitwiseXOR(bit_and(name)).alias(name)
        for name in ("counts", "bits")
    ]
    pending = points.withColumns(
        {
            "cell": lit(0),
            "grids": literal_array(_build_subgrids(-1, -1, radius), grid_type),
        }
    )
    while True:
        cells = pending.withColumn("grid", explode("grids")).select(
            "bits", "counts", xxhash64("cell", "grid", *coordinates).alias("cell")
        )
        cell_stats = cells.groupBy("cell").agg(count("*").alias("size"), *varying_masks)
        oversized = cell_stats.filter(
            col("size") > max(POINTS_PER_TASK_CELL, 1 << radius)
        )
        if oversized.isEmpty():
            yield cells
            return
        grids = arrow_udf(plan_grids, f"array<{grid_type}>")("counts", "bits")
        oversized_lookup = LookupTable(
            oversized.select("cell", "size", grids.alias("grids")),
            ["cell"],
            rows_per_key="size",
        )
        yield oversized_lookup.join(cells, "left_anti")
        pending = materialize(oversized_lookup.join(cells))


def _is_within_distance(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)) <= radius


def _union_near_points(
    cell: np.ndarray, points: np.ndarray, radius: int, union_find: UnionFind
) -> None:
    """Union all points in the same cell whose fingerprints are within ``radius`` of each other.

    ``points`` must be sorted by cell and have three rows: popcounts, fingerprint bits and node ids.
    """
    counts, bits, node_ids = points

    def verify_and_union(left: np.ndarray, right: np.ndarray) -> None:
        is_match = _is_within_distance(bits[left], bits[right], radius)
        union_find.merge(node_ids[left[is_match]], node_ids[right[is_match]])

    bounds = runs(cell)
    is_tiny = np.diff(bounds) <= POINTS_PER_TINY_CELL
    remaining_in_cell = (
        np.repeat(bounds[1:] * is_tiny, np.diff(bounds)) - np.arange(len(cell)) - 1
    )
    active = np.flatnonzero(remaining_in_cell > 0)
    step = 1
    while len(active):
        candidates = active[
            _is_within_distance(counts[active], counts[active + step], radius)
        ]
        verify_and_union(candidates, candidates + step)
        active = active[remaining_in_cell[active] > step]
        step = step + 1

    for members in map(np.arange, bounds[:-1][~is_tiny], bounds[1:][~is_tiny]):
        # In a dense cluster of near duplicates, most points soon share a component, so only the rest need comparing.
        roots = union_find.find(node_ids[members])
        unmerged = members[roots != np.sort(roots)[len(roots) // 2]]
        if len(unmerged) * len(members) <= max(POINTS_PER_SMALL_CELL, 1 << radius) ** 2:
            left, right = np.nonzero(
                _is_within_distance(counts[unmerged, None], counts[members], radius)
            )
            verify_and_union(unmerged[left], members[right])
            continue
        varying_masks = np.bitwise_or.reduce(
            points[:2, members] ^ points[:2, members[:1]], axis=1
        )
        for grid in _build_subgrids(*varying_masks, radius):
            subcells = counts[members] & grid["counts"] | bits[members] & grid["bits"]
            order = subcells.argsort()
            _union_near_points(
                subcells[order], points[:, members[order]], radius, union_find
            )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input so that no cell spans two batches. Each array has the rows cell, counts and bits."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        points = np.hstack(
            [carryover, [batch[name].to_numpy() for name in ("cell", "counts", "bits")]]
        )
        complete, carryover = np.hsplit(
            points, [np.searchsorted(points[0], points[0, -1])]
        )
        if complete.size:
            yield complete
    if carryover.size:
        yield carryover


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int = MAX_HAMMING_DISTANCE
) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``bits`` values.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for points in _rebatch_by_cell(batches):
            nodes, node_ids = np.unique(points[2], return_inverse=True)
            union_find = UnionFind(len(nodes))
            _union_near_points(
                points[0], np.vstack([points[1:], node_ids]), max_distance, union_find
            )
            roots = nodes[union_find.find(np.arange(len(nodes)))]
            yield pa.record_batch(
                {"a": nodes[nodes != roots], "b": roots[nodes != roots]}
            )

    points = fingerprints.select("bits", segment_popcounts(col("bits")).alias("counts"))
    cells = reduce(DataFrame.unionByName, _partition_into_cells(points, max_distance))
    by_cell = cells.repartition(
        get_parallelism(cells.sparkSession), "cell"
    ).sortWithinPartitions("cell", "bits")
    return by_cell.mapInArrow(build_edges, "a bigint, b bigint")


def _surrogate_key(key: str, text: str) -> Column:
    """Build a key from the id and text hash, to distinguish documents with null or duplicate ids."""
    return struct(
        col(key).alias("id"), xxhash64(null_to_empty(text)).alias("text_hash")
    )


def _assign_components(
    docs: DataFrame, key: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's surrogate key (``identity``), fingerprint (``bits``), ``root`` and ``component_id``."""
    fingerprints = materialize(
        docs.select(
            _surrogate_key(key, text).alias("identity"),
            fingerprint(text, shingle_words).alias("bits"),
        )
    )
    nodes = materialize(
        fingerprints.groupBy("bits").agg(
            F.min("identity.id").alias("first_id"), count("*").alias("rows")
        )
    )
    roots = connected_components(find_near_duplicate_edges(nodes, max_distance)).toDF(
        "bits", "root"
    )
    nodes_with_roots = materialize(nodes.join(roots, "bits", "left"))
    connected = nodes_with_roots.filter("root IS NOT NULL")
    isolated = nodes_with_roots.filter("root IS NULL")
    components = connected.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("members")
    )
    labelled = LookupTable(components, ["root"], rows_per_key="members").join(connected)
    labels = labelled.select("bits", "rows", "root", "component_id").union(
        isolated.select("bits", "rows", "bits", "first_id")
    )
    return LookupTable(labels, ["bits"], rows_per_key="rows").join(fingerprints)


def find_near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``component_id``, the smallest key in its connected component.

    Fingerprints match if their Hamming distance is at most ``max_distance``, and matches are grouped transitively.
    Texts are never truncated. Null and blank texts have fingerprint 0, which is matched like any other. Duplicate
    rows are preserved. ``component_id`` is null only if every key in the component is null. Other columns are
    ignored, and empty input gives empty output.
    """
    groups = _assign_components(docs, key, text, shingle_words, max_distance)
    return groups.select(
        col("identity.id").alias(key), col("bits").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`find_near_duplicate_groups` group: one with the smallest key.

    Rows that a bitmap key filter identifies as singletons skip the shuffle.
    """
    members = materialize(
        _assign_components(docs, key, text, shingle_words, max_distance)
    )
    canonical_key = F.min(
        when(col("identity.id").eqNullSafe(col("component_id")), col("identity"))
    )
    groups = materialize(
        members.groupBy("root").agg(
            canonical_key.alias("identity"), count("*").alias("size")
        )
    )
    candidate_keys, _ = BitmapKeyFilter(groups.filter("size > 1"), ["root"]).split(
        members
    )
    candidates, singletons = BitmapKeyFilter(candidate_keys, ["identity"]).split(
        wrap_rows(docs, identity=_surrogate_key(key, text))
    )
    tiebreaker = to_json(col(ROW_COLUMN).withField(text, lit("")))
    deduplicated = top_per_group(candidates, ["identity"], [tiebreaker], 1)
    return unwrap_rows(
        singletons.select(ROW_COLUMN).union(
            deduplicated.join(groups, "identity", "left_semi").select(ROW_COLUMN)
        )
    )
