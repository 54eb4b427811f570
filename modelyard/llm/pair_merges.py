"""Apply byte-pair encoding (BPE) merges, using segment trees to select the next pair.

The ranks of a word's adjacent pairs are the leaves of a tree in which node ``i`` holds the minimum of nodes ``2i`` and
``2i + 1``. Leaves compare by rank and then by position, so the root identifies the leftmost lowest-ranked pair. Merging
that pair updates three leaves and their ancestors, so a word of n symbols takes O(n log n) time.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

NO_SYMBOL = -1
NO_RANK = 1 << 30
# Size buckets with fewer words than this do not amortize NumPy's call overhead and are merged one word at a time.
MIN_VECTORIZED_WORDS = 32


class MinSegmentTree:
    """A min segment tree for a single word."""

    def __init__(self, leaves: list[int]):
        self.size = len(leaves)
        self.nodes = nodes = leaves * 2
        for node in range(self.size - 1, 0, -1):
            nodes[node] = min(nodes[2 * node], nodes[2 * node + 1])

    @property
    def root(self) -> int:
        """The minimum leaf value."""
        return self.nodes[1]

    def update(self, leaf: int, value: int) -> None:
        """Set a leaf and update its ancestors, stopping at the first unchanged node."""
        nodes, node = self.nodes, self.size + leaf
        while node and nodes[node] != value:
            nodes[node] = value
            node, value = node // 2, min(value, nodes[node ^ 1])


class BatchedMinSegmentTree:
    """One min segment tree per row of ``leaves``. The row length must be a power of two."""

    def __init__(self, leaves: np.ndarray):
        levels, self.size = [leaves], leaves.shape[1]
        while levels[0].shape[1] > 1:
            levels.insert(0, np.minimum(levels[0][:, ::2], levels[0][:, 1::2]))
        self.nodes = np.hstack([levels[0], *levels]).ravel()
        self.roots = self.nodes[1 :: 2 * self.size]

    def update(self, trees: np.ndarray, leaves: np.ndarray, values: np.ndarray) -> None:
        """Set one leaf in each of the given trees and update its ancestors."""
        offsets = trees * 2 * self.size
        nodes = self.size + leaves
        for height in range(self.size.bit_length()):
            indices = offsets + (nodes >> height)
            self.nodes[indices] = values
            values = np.minimum(values, self.nodes[indices ^ 1])


class MergeTable:
    """Maps each mergeable symbol pair to its rank and merged symbol."""

    def __init__(self, pairs: Mapping[tuple[int, int], tuple[int, int]]):
        self.ranks = {pair: rank for pair, (rank, _) in pairs.items()}
        results = dict(pairs.values())
        self.results = np.array(
            [
                results.get(rank, NO_SYMBOL)
                for rank in range(max(results, default=0) + 1)
            ]
        )
        packed_pairs = sorted(
            ((left << 32) + right, rank) for (left, right), rank in self.ranks.items()
        )
        self.pair_codes, self.pair_ranks = np.array(
            [*packed_pairs, (np.iinfo(np.int64).max, NO_RANK)]
        ).T.copy()

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Apply all possible merges within each word. ``symbols`` holds concatenated words of the given ``lengths``."""
        merged = symbols.astype(np.int32)
        offsets = np.append(0, lengths.cumsum())
        padded_sizes = 1 << np.frexp(lengths - 1)[1]
        for size in np.unique(padded_sizes[lengths > 1]).tolist():
            word_ids = np.flatnonzero(padded_sizes == size)
            mask = np.arange(size) < lengths[word_ids, None]
            indices = (offsets[word_ids, None] + np.arange(size))[mask]
            rows = np.full(mask.shape, NO_SYMBOL)
            rows[mask] = symbols[indices]
            rows = (
                self._side_by_side(rows)
                if len(word_ids) >= MIN_VECTORIZED_WORDS
                else [*map(self._alone, rows.tolist())]
            )
            merged[indices] = np.asarray(rows)[mask]
        token_indices = np.flatnonzero(merged != NO_SYMBOL)
        return pa.ListArray.from_arrays(
            token_indices.searchsorted(offsets), merged[token_indices]
        )

    def _alone(self, word: Sequence[int]) -> list[int]:
        """Apply all merges to one word, leaving :data:`NO_SYMBOL` where a symbol was merged into its predecessor."""
        size = len(word)
        symbols = [*word, NO_SYMBOL]
        next_pos = list(range(1, size + 1))
        prev_pos = [0, *range(size)]

        def leaf_value(pos: int) -> int:
            return (
                self.ranks.get((symbols[pos], symbols[next_pos[pos]]), NO_RANK) * size
                + pos
            )

        tree = MinSegmentTree([leaf_value(pos) for pos in range(size)])
        while tree.root < NO_RANK * size:
            rank, pos = divmod(tree.root, size)
            right_pos = next_pos[pos]
            symbols[pos], symbols[right_pos] = self.results.item(rank), NO_SYMBOL
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (right_pos, pos, prev_pos[pos]):
                tree.update(changed_pos, leaf_value(changed_pos))
        return symbols[:size]

    def _side_by_side(self, words: np.ndarray) -> np.ndarray:
        """Vectorized :meth:`_alone`, one word per row. Each iteration applies the next merge to all unfinished words."""
        size = words.shape[1]
        symbols = np.pad(words, ((0, 0), (0, 1)), constant_values=NO_SYMBOL).ravel()
        indices = np.arange(len(symbols)).reshape(len(words), -1)
        active = np.arange(len(words))
        next_pos = indices.ravel() + 1
        prev_pos = np.maximum(indices - 1, indices[:, :1]).ravel()

        def leaf_values(pos: np.ndarray, starts: np.ndarray) -> np.ndarray:
            codes = (symbols[pos] << 32) + symbols[next_pos[pos]]
            pair_idx = self.pair_codes.searchsorted(codes)
            return (
                np.where(
                    self.pair_codes[pair_idx] == codes,
                    self.pair_ranks[pair_idx],
                    NO_RANK,
                )
                * size
                + pos
                - starts
            )

        trees = BatchedMinSegmentTree(leaf_values(indices[:, :-1], indices[:, :1]))
        while len(active := active[trees.roots[active] < NO_RANK * size]):
            (ranks, pos), starts = (
                np.divmod(trees.roots[active], size),
                indices[active, 0],
            )
            right_pos = next_pos[pos := starts + pos]
            symbols[pos], symbols[right_pos] = self.results[ranks], NO_SYMBOL
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (right_pos, pos, prev_pos[pos]):
                trees.update(
                    active, changed_pos - starts, leaf_values(changed_pos, starts)
                )
        return symbols[indices[:, :-1]]
