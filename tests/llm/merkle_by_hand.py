"""Pure-Python reference implementation of the Merkle manifest."""

import hashlib
from itertools import batched, groupby


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def compute_leaf_hash(row: dict) -> str:
    values = [row[name] for name in ("doc_id", "source", "lang", "n_chars", "text")]
    return sha256(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        ]
    )


def build_merkle_tree(
    nodes: list[str], arity: int
) -> tuple[str | None, list[list[dict]]]:
    """Return the root hash and the inclusion proof for each leaf."""
    proofs, leaves_per_node = [[] for _ in nodes], 1
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, arity))
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, arity)
            proof.append(
                {
                    "left": "".join(sibling_groups[group_index][:offset]),
                    "right": "".join(sibling_groups[group_index][offset + 1 :]),
                }
            )
        nodes, leaves_per_node = [
            sha256(*siblings) for siblings in sibling_groups
        ], leaves_per_node * arity
    return next(iter(nodes), None), proofs


def manifest_of(documents: list[dict], arity: int = 2) -> list[dict]:
    """Return the documents with ``leaf``, ``position``, ``subroot``, ``root`` and ``proof`` fields added."""

    def sort_key(row: dict) -> tuple:
        lang, doc_id = row["lang"], row["doc_id"]
        return (
            lang is not None,
            (lang or "").encode(),
            doc_id is not None,
            doc_id,
            row["leaf"],
        )

    rows = sorted(
        (row | {"leaf": compute_leaf_hash(row)} for row in documents), key=sort_key
    )
    groups = [list(group) for _, group in groupby(rows, lambda row: row["lang"])]
    subtrees = [
        build_merkle_tree([row["leaf"] for row in group], arity) for group in groups
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        row
        | {
            "position": position,
            "subroot": subroot,
            "root": root,
            "proof": proofs[position] + subroot_proof,
        }
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for position, row in enumerate(group)
    ]
