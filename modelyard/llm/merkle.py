"""Build a Merkle manifest: a root hash for the whole dataset and an inclusion proof for every row.

Each group of rows has its own tree, and the group subroots are the leaves of a top-level tree. All trees are built
together, one level at a time: a self-join attaches each node's siblings, and the first child (slot 0) emits the
parent. The join key is always (tree, index), so even a large group is distributed across all tasks, and each level is
a fraction of the size of the one below. Proofs are then propagated top-down, with each node adding its own siblings.

All hashes are SHA-256. Digests are encoded as lowercase hex before being hashed again.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    expr,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    transform,
    unhex,
    when,
)

from modelyard.functions.arrays import pushdown_barrier
from modelyard.llm.frames import ROW_COLUMN, unwrap_rows, wrap_rows
from modelyard.operators.joins import LookupTable, broadcast_limit
from modelyard.operators.ordering import with_row_numbers
from modelyard.runtime import materialize, materialize_columns

NODES_PER_TASK = 50_000
# Upper bounds on the size of a row's keys and of each digest in its proof.
KEY_BYTES, DIGEST_BYTES = 64, 80


def leaf_hash(*fields: Column | str) -> Column:
    """Hash a row's fields, encoding each as ``<UTF-8 byte length>:<value>``, or as ``-`` if null."""
    values = [
        (col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = [
        coalesce(concat(octet_length(value), lit(":"), value), lit("-"))
        for value in values
    ]
    return sha2(concat(*encoded), 256)


def _to_hex(digests: Column) -> Column:
    return lower(F.hex(digests))


def _parent_index(arity: int) -> Column:
    return expr(f"index div {arity}")


def _is_root() -> Column:
    return (col("index") == 0) & (length("right") == 0)


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add the concatenated digests of each node's ``left`` and ``right`` siblings, in index order."""
    index = col("index")
    slot = col("index") % arity
    joined = nodes
    for shift in range(1, arity):
        shifted = (
            index.bitwiseXOR(1)
            if arity == 2
            else index - slot + pmod(slot - shift, arity)
        )
        siblings = nodes.select(
            "tree", shifted.alias("index"), col("node").alias(f"sibling_{shift}")
        )
        joined = joined.join(siblings, ["tree", "index"], "left")

    def concat_siblings(is_left: bool) -> Column:
        """Concatenate the siblings on one side. A sibling is on the left if ``slot + shift`` wraps around."""
        digests = [
            when((slot + shift >= arity) == is_left, col(f"sibling_{shift}"))
            for shift in range(1, arity)
        ]
        return concat(*[coalesce(sibling, lit(b"")) for sibling in digests])

    return joined.select(
        *nodes.columns,
        concat_siblings(True).alias("left"),
        concat_siblings(False).alias("right"),
    )


class _TreeLevel(NamedTuple):
    """One level of all trees: the materialized ``nodes`` with their siblings. ``at_most`` bounds the node count."""

    nodes: DataFrame
    at_most: int


def _build_levels(
    leaves: DataFrame, arity: int, tree_count: int, leaf_count: int, max_width: int
) -> list[_TreeLevel]:
    """Build the levels of all trees bottom-up. ``max_width`` is the number of leaves in the largest tree."""
    levels, nodes, max_nodes = [], leaves, leaf_count
    while True:
        # Parquet gives the optimizer actual sizes. A checkpoint would propagate estimates, which each self-join squares.
        level_df = materialize_columns(
            _with_siblings(nodes, arity).coalesce(max_nodes // NODES_PER_TASK + 1)
        )
        levels.append(_TreeLevel(level_df, max_nodes))
        if max_width <= 1:
            return levels
        parent_hash = unhex(sha2(_to_hex(concat("node", "right")), 256))
        first_children = level_df.filter((col("index") % arity == 0) & ~_is_root())
        nodes = first_children.select(
            "tree", _parent_index(arity).alias("index"), parent_hash.alias("node")
        )
        max_width = math.ceil(max_width / arity)
        max_nodes = min(max_nodes, max_nodes // arity + tree_count)


def _with_proofs(levels: Sequence[_TreeLevel], arity: int) -> DataFrame:
    """Return the leaf level with each node's ``proof``: the sibling digests along its path to the root."""
    *lower_levels, (roots, parent_count) = levels
    step = struct("left", "right")
    broadcast_threshold = broadcast_limit(roots.sparkSession)
    empty_proof = array_repeat(step, 0)
    proofs_df = roots.withColumn("proof", empty_proof)
    for depth, (nodes, max_nodes) in enumerate(reversed(lower_levels)):
        parents = proofs_df.select("tree", col("index").alias("parent"), "proof")
        is_small = (
            parent_count * (KEY_BYTES + depth * (arity - 1) * DIGEST_BYTES)
            <= broadcast_threshold
        )
        children = nodes.withColumn("parent", _parent_index(arity))
        joined = children.join(
            parents.hint("broadcast" if is_small else "shuffle_merge"),
            ["tree", "parent"],
            "left",
        )
        proofs_df = joined.withColumn(
            "proof", coalesce(concat(array(step), "proof"), empty_proof)
        )
        parent_count = max_nodes
    return proofs_df


def build_manifest(
    df: DataFrame,
    key: str = "doc_id",
    group: str = "lang",
    leaf: str = "leaf",
    arity: int = 2,
) -> DataFrame:
    """Add each row's ``position`` in its group, the group's ``subroot``, the ``root``, and the row's ``proof``.

    ``leaf`` names a column of :func:`leaf_hash` values; null is treated as the hash of the empty string. Leaves are
    sorted by ``key`` and subroots by ``group``, both ascending with nulls first. Until one node remains, every
    ``arity`` consecutive nodes are hashed into a parent, even if the last parent has only one child. A proof lists the
    ``left`` and ``right`` sibling digests from leaf to root. Ties on the key are broken by leaf hash, each duplicate
    row gets its own leaf, and empty input returns an empty result.

    All columns are materialized and shuffled, so drop text columns first. The hashes do not depend on the cluster.
    """
    if arity < 2:
        raise ValueError("a node needs at least two children")
    node = unhex(coalesce(leaf, sha2(lit(""), 256)))
    # The unique serial lets range partitioning split duplicate rows across partitions.
    hashed = wrap_rows(
        df,
        group=struct(group),
        id=col(key),
        node=node,
        serial=monotonically_increasing_id(),
    )
    numbered = materialize(
        with_row_numbers(
            materialize(hashed), ["group", "id", "node", "serial"], "index"
        )
    )
    # A tree's ID is the global row number of its first leaf.
    tree_ranges = numbered.groupBy("group").agg(
        F.min("index").alias("tree"), count("*").alias("width")
    )
    trees = LookupTable(tree_ranges, ["group"], rows_per_key="width")
    leaf_count, max_width = (
        value or 0 for value in trees.table.agg(F.sum("width"), F.max("width")).first()
    )
    leaves = trees.join(numbered).select(
        "tree", (col("index") - col("tree")).alias("index"), "node", ROW_COLUMN
    )
    levels = _build_levels(leaves, arity, trees.row_count, leaf_count, max_width)

    subroots = reduce(
        DataFrame.union,
        [nodes.filter(_is_root()).select("tree", "node") for nodes, _ in levels],
    )
    ranked = with_row_numbers(
        trees.table.select("tree", "width"), ["tree"], "index"
    ).join(subroots, "tree")
    top_leaves = materialize_columns(
        ranked.withColumns({"subtree": col("tree"), "tree": lit(0)})
    )
    top_levels = _build_levels(top_leaves, arity, 1, trees.row_count, trees.row_count)
    [root] = top_levels[-1].nodes.agg(F.max(_to_hex(col("node")))).first()
    top_proofs = _with_proofs(top_levels, arity).select(
        "subtree", "width", "node", "proof"
    )
    top_lookup = LookupTable(
        top_proofs.toDF("tree", "width", "subroot", "above"),
        ["tree"],
        rows_per_key="width",
    )

    proofs_df = top_lookup.join(_with_proofs(levels, arity))
    proof = transform(
        concat("proof", "above"),
        lambda step: struct(*[_to_hex(step[s]).alias(s) for s in ("left", "right")]),
    )
    subroot = _to_hex(col("subroot"))
    return unwrap_rows(
        proofs_df,
        position=col("index"),
        subroot=subroot,
        root=lit(root).cast("string"),
        proof=proof,
    )


def proof_hash(proof: Column | str = "proof") -> Column:
    """Hash all digests in a proof, concatenated level by level from left to right."""
    return sha2(
        array_join(
            transform(proof, lambda step: concat(step["left"], step["right"])), ""
        ),
        256,
    )


def verify_proofs(manifest: DataFrame, leaf: str = "leaf") -> DataFrame:
    """Add ``folded_root``, the root recomputed from each row's ``leaf`` and ``proof``, and a ``verified`` flag.

    To audit a copy of the data, join the :func:`leaf_hash` of its rows to the manifest and pass that column as
    ``leaf``. A row is verified if the recomputed root equals its ``root``. A null leaf or proof gives a null
    ``folded_root`` and fails verification. Rows are checked independently, so there is no shuffle and duplicate rows
    get the same result. Empty input returns an empty result.
    """
    folded = aggregate(
        "proof",
        col(leaf),
        lambda node, step: sha2(concat(step.left, node, step.right), 256),
    )
    rows = wrap_rows(manifest, root=col("root"), folded=folded).select(
        ROW_COLUMN, "root", pushdown_barrier(folded=col("folded"))
    )
    return unwrap_rows(
        rows,
        folded_root=col("folded"),
        verified=(col("folded") == col("root")).eqNullSafe(True),
    )
