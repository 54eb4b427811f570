import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import bit_count, col, lit, xxhash64

from modelyard.llm import queries, simhash
from modelyard.llm.components import connected_components
from modelyard.runtime import create_small_df
from tests.helpers import assert_same_rows, read_raw_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_text,
    make_text_df,
    add_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def partition(edges) -> set[frozenset]:
    """Return the connected components that have more than one node."""
    components = {}
    for a, b in edges:
        small, large = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if small is not large:
            large |= small
            components.update(dict.fromkeys(small, large))
    distinct = {
        id(component): component
        for component in components.values()
        if len(component) > 1
    }
    return set(map(frozenset, distinct.values()))


def brute_force_near_pairs(
    fingerprints: list[int], radius: int
) -> list[tuple[int, int]]:
    bits = np.array([value % 2**64 for value in fingerprints], np.uint64)
    return [
        (fingerprints[a], fingerprints[b])
        for a, b in np.argwhere(np.bitwise_count(bits[:, None] ^ bits) <= radius)
    ]


def test_query_matches_brute_force(spark, any_dir):
    docs = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in read_raw_rows(any_dir, "documents")
    ]
    groups = {
        value: group
        for group in partition(brute_force_near_pairs([value for _, value in docs], 3))
        for value in group
    }

    def min_doc_id(fingerprint: int) -> int | None:
        members = groups.get(fingerprint, {fingerprint})
        return min(
            (
                doc_id
                for doc_id, other in docs
                if other in members and doc_id is not None
            ),
            default=None,
        )

    expected = [(doc_id, f"{value:016x}", min_doc_id(value)) for doc_id, value in docs]
    assert_same_rows(queries.simhash_groups(spark, any_dir), expected)


def test_embedding_hamming_distance_equals_manhattan_distance_of_segment_popcounts(
    spark,
):
    pairs = spark.range(200).select(
        xxhash64("id").alias("a"), xxhash64(-col("id")).alias("b")
    )
    distance = bit_count(
        simhash.segment_popcounts(col("a")).bitwiseXOR(
            simhash.segment_popcounts(col("b"))
        )
    )
    for a, b, actual in pairs.select("*", distance).collect():
        assert actual == sum(
            abs((a >> shift & 3).bit_count() - (b >> shift & 3).bit_count())
            for shift in range(0, 64, 2)
        )


@pytest.mark.parametrize(("radius", "task_cell"), [(3, 200_000), (3, 600), (1, 300)])
def test_dense_grid_cells_preserve_connectivity(spark, monkeypatch, radius, task_cell):
    monkeypatch.setattr(simhash, "POINTS_PER_TASK_CELL", task_cell)
    monkeypatch.setattr(simhash, "POINTS_PER_SMALL_CELL", 96)
    rng = random.Random(radius)
    center = rng.getrandbits(64)
    cluster = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        for _ in range(1500)
    }
    # These fingerprints all have one bit set per segment, so no grid over the popcounts can separate them.
    swap_masks = [
        sum(3 << 2 * segment for segment in rng.sample(range(32), rng.randint(1, 5)))
        for _ in range(900)
    ]
    collisions = {0x5555555555555555 ^ mask for mask in swap_masks}
    fingerprints = [
        value - 2**63
        for value in cluster | collisions | {rng.getrandbits(64) for _ in range(500)}
    ]
    edges = simhash.find_near_duplicate_edges(
        create_small_df(spark, zip(fingerprints), "bits bigint"), radius
    ).collect()
    assert partition(edges) == partition(brute_force_near_pairs(fingerprints, radius))


def test_connected_components_of_path_and_star_graphs_across_partitions(
    spark, without_broadcasts
):
    edges = (
        [(node, node + 1) for node in range(120)]
        + [(-1, -leaf) for leaf in range(2, 200)]
        + [(500, 501)] * 2
    )
    edges_df = create_small_df(
        spark, [*edges, (7000, 7000), (8000, None)], "a bigint, b bigint"
    )
    roots = connected_components(edges_df).collect()
    assert partition(roots) == partition(edges)
    assert len(roots) == 121 + 199 + 2 and len({row.root for row in roots}) == 3


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = make_text(5, 3000)
    docs = make_text_df(
        spark,
        [
            make_text(6),
            f"{long_text} end",
            long_text.replace("a", "A"),
            long_text,
            None,
            " ",
            make_text(7),
        ],
    )
    null_id_df = docs.filter("doc_id = 6").withColumns(
        {"doc_id": lit(None), "text": lit(make_text(8))}
    )
    deduplicated_df = simhash.drop_near_duplicates(
        add_conflicting_columns(docs.union(docs).union(null_id_df))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(0,), (1,), (4,), (6,), (None,)]
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_dense_near_duplicate_cluster_forms_one_component(spark):
    flip_masks = [
        sum(1 << bit for bit in bits)
        for size in range(4)
        for bits in combinations(range(63), size)
    ]
    fingerprints_df = create_small_df(
        spark, [(0x1234_5678_9ABC_DEF0 ^ mask,) for mask in flip_masks], "bits bigint"
    )
    edges = simhash.find_near_duplicate_edges(fingerprints_df).collect()
    assert [len(group) for group in partition(edges)] == [len(flip_masks)] and len(
        edges
    ) < 4 * len(flip_masks)
