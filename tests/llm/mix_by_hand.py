"""Sequential reference implementation of the default source mix."""

import math
import struct
from collections import defaultdict
from functools import reduce
from itertools import count

import numpy as np
import xxhash

from modelyard.llm.mixing import MixTarget, solve_exponent


def unsigned_xxhash64(*parts: bytes | None) -> int:
    """Return Spark's xxhash64 of the seed value 42 followed by ``parts``, as an unsigned integer."""
    non_null_parts = [
        part for part in (struct.pack("<i", 42), *parts) if part is not None
    ]
    return reduce(
        lambda seed, part: xxhash.xxh64_intdigest(part, seed), non_null_parts, 42
    )


def as_bytes(value: int | str | None) -> bytes | None:
    return (
        struct.pack("<q", value)
        if isinstance(value, int)
        else None if value is None else value.encode()
    )


def words(doc: dict) -> int:
    return len((doc["text"] or "").encode().split())


def sample_source(docs: list[dict], budget: int) -> list[tuple]:
    """Sample from shuffled blocks, epoch by epoch, until a document and its duplicates exceed the remaining budget."""
    docs_by_hash, sampled = defaultdict(list), []
    for doc in docs:
        docs_by_hash[
            (unsigned_xxhash64(as_bytes(doc["doc_id"]), as_bytes(doc["text"])) + 2**63)
            % 2**64
            - 2**63
        ].append(doc)
    source = as_bytes(docs[0]["source"])
    num_blocks = math.ceil(math.sqrt(len(docs)))
    for epoch in count():
        offsets = [
            unsigned_xxhash64(
                source, struct.pack("<i", epoch), as_bytes(doc_hash % num_blocks)
            )
            / 2**64
            for doc_hash in docs_by_hash
        ]
        is_exhausted = budget == 0
        for offset, doc_hash in sorted(zip(offsets, docs_by_hash)):
            budget -= sum(map(words, docs_by_hash[doc_hash]))
            if is_exhausted or budget < 0:
                return [
                    (position / (epoch + (0 if is_exhausted else offset)), *rest)
                    for position, *rest in sampled
                ]
            sampled += [
                (epoch + offset, doc["doc_id"], epoch) for doc in docs_by_hash[doc_hash]
            ]


def reference_mix(documents: list[dict]) -> list[tuple]:
    """Return ``(mix_order, doc_id, epoch)`` for each sampled row. Every source must contain at least one word."""
    docs_by_source = defaultdict(list)
    for doc in documents:
        docs_by_source[doc["source"]].append(doc)
    sizes = np.array([sum(map(words, docs)) for docs in docs_by_source.values()], float)
    weights = sizes ** solve_exponent(
        sizes, np.ones(len(sizes)), sizes.sum(), MixTarget()
    )
    budgets = np.rint(weights / weights.sum() * sizes.sum())
    return [
        row
        for docs, budget in zip(docs_by_source.values(), budgets)
        for row in sample_source(docs, budget)
    ]
