"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022): move a random span of each text to its end.

Split points are sampled in units (code points, words or lines), but texts are stored as UTF-8. Each text is therefore
divided into fixed-size byte blocks, and a Fenwick tree counts the units and code points that start in each. Binary
lifting on the tree finds the block containing a split point and the number of preceding code points, so only that
block is scanned for the exact offset. The Python UDF returns only offsets; texts are split and reassembled in the JVM.
"""

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    greatest,
    length,
    lit,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from modelyard.functions.arrays import pushdown_barrier
from modelyard.llm.frames import (
    ROW_COLUMN,
    slice_by_size,
    null_to_empty,
    texts_to_buffers,
    unwrap_rows,
    wrap_rows,
)

BLOCK_BYTES = 128
# Order of the three parts in each FIM format.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}
SPLIT_FIELDS = ("n_units", "first_byte", "first_char", "second_byte", "second_char")


def _code_point_starts(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _word_starts(data: np.ndarray) -> np.ndarray:
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    return np.roll(is_space, 1) & ~is_space


def _line_starts(data: np.ndarray) -> np.ndarray:
    return np.roll(data == ord("\n"), 1)


# Each function returns a mask of the bytes that start a unit; the first byte of a text is handled separately.
# Words include their trailing ASCII whitespace, and lines include their newline.
UNIT_BOUNDARY_FUNCTIONS = {
    "code_point": _code_point_starts,
    "word": _word_starts,
    "line": _line_starts,
}


class BlockIndex:
    """One Fenwick tree per text, stored in a single array with a column for units and a column for code points.

    Node ``i`` (1-based) of a text holds the sum of the ``i & -i`` blocks ending at block ``i``.
    """

    def __init__(
        self,
        texts: pa.LargeBinaryArray,
        boundary_func: Callable[[np.ndarray], np.ndarray],
    ):
        data, self.bounds = texts_to_buffers(texts)
        self.blocks = -(-np.diff(self.bounds) // BLOCK_BYTES)
        self.first_node = self.blocks.cumsum() - self.blocks
        # Pad each mask by one element to allow a split at the very end of the buffer.
        self.marks = [
            np.append(find_starts(data), False)
            for find_starts in (boundary_func, _code_point_starts)
        ]
        self.marks[0][self.bounds[:-1][self.blocks > 0]] = True

        node_numbers = (
            np.arange(self.blocks.sum()) - self.first_node.repeat(self.blocks) + 1
        )
        block_starts = (
            self.bounds[:-1].repeat(self.blocks) + (node_numbers - 1) * BLOCK_BYTES
        )
        counts = [
            np.add.reduceat(mask, block_starts, dtype=np.int16) for mask in self.marks
        ]
        self.tree = np.column_stack(counts).astype(np.int64)
        self.steps = [1 << bit for bit in range(int(self.blocks.max()).bit_length())]
        for step in self.steps:
            parents = np.flatnonzero(node_numbers % (2 * step) == 0)
            self.tree[parents] += self.tree[parents - step]

    def _descend(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find each text's longest prefix of blocks with at most ``units`` unit starts.

        Return the number of blocks in each prefix, along with its unit and code point counts.
        """
        prefix_blocks = np.zeros_like(self.blocks)
        counts = np.zeros((len(self.blocks), 2), np.int64)
        for step in reversed(self.steps):
            text_indices = np.flatnonzero(prefix_blocks + step <= self.blocks)
            next_counts = (
                counts[text_indices]
                + self.tree[
                    self.first_node[text_indices]
                    + prefix_blocks[text_indices]
                    + step
                    - 1
                ]
            )
            within_limit = next_counts[:, 0] <= units[text_indices]
            prefix_blocks[text_indices[within_limit]] += step
            counts[text_indices[within_limit]] = next_counts[within_limit]
        return prefix_blocks, counts

    def unit_counts(self) -> np.ndarray:
        """Return the number of units in each text."""
        return self._descend(np.diff(self.bounds))[1][:, 0]

    def locate(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of the first ``units`` units of each text, in bytes and in code points."""
        prefix_blocks, counts = self._descend(units)
        ends = self.bounds[1:, None]
        positions = np.minimum(
            (self.bounds[:-1] + prefix_blocks * BLOCK_BYTES)[:, None]
            + np.arange(BLOCK_BYTES),
            ends,
        )
        in_prefix = (
            self.marks[0][positions].cumsum(axis=1) <= (units - counts[:, 0])[:, None]
        ) & (positions < ends)
        code_points = counts[:, 1] + (self.marks[1][positions] & in_prefix).sum(axis=1)
        return positions[:, 0] - self.bounds[:-1] + in_prefix.sum(axis=1), code_points


def _compute_split_points(
    content: Column, first_random: Column, second_random: Column, unit: str
) -> Column:
    """Return a struct of :data:`SPLIT_FIELDS`. Each split point is a random value modulo ``n_units + 1``."""
    boundary_func = UNIT_BOUNDARY_FUNCTIONS[unit]

    def find_split_points(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_size(batch, pc.binary_length(batch.field(0))):
                texts, *random_values = rows.flatten()
                index = BlockIndex(texts.cast(pa.large_binary()), boundary_func)
                n_units = index.unit_counts()
                first, second = np.sort(
                    [values.to_numpy() % (n_units + 1) for values in random_values],
                    axis=0,
                )
                yield pa.StructArray.from_arrays(
                    [n_units, *index.locate(first), *index.locate(second)], SPLIT_FIELDS
                )

    return_type = ", ".join(f"{name} bigint" for name in SPLIT_FIELDS)
    return arrow_udf(find_split_points, return_type)(
        struct(content, first_random, second_random)
    )


@dataclass(frozen=True)
class SentinelTokens:
    """The sentinel token that precedes each part.

    Tokens must not overlap themselves or each other, or adjacent text could combine with one to form a spurious token.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        markers = astuple(self)
        is_nested = any(first in second for first, second in permutations(markers, 2))
        if is_nested or any(
            b.startswith(a[i:])
            for a, b in product(markers, markers)
            for i in range(1, len(a))
        ):
            raise ValueError(f"the markers {markers} overlap")


def fill_in_middle(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    unit: str = "code_point",
    percent: int = 90,
    spm_percent: int = 20,
    markers: SentinelTokens = SentinelTokens(),
    seed: int = 1,
) -> DataFrame:
    """Apply FIM to each full text, adding ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    About ``percent`` percent of the texts are split at two unit boundaries (see :data:`UNIT_BOUNDARY_FUNCTIONS`). Of
    those, ``spm_percent`` percent use the 'spm' format and the rest use 'psm'. All other texts are 'plain': the output
    equals the text and both lengths are null. Texts that are empty or contain a sentinel token are always 'plain'.
    Null is treated as empty, and equal split points produce an empty middle.

    All random values are derived from the SHA-256 of ``seed:key``, so duplicate rows and task retries produce the same
    output. A null key is treated as empty. Texts can be any length, and no shuffle is needed. Empty input produces
    empty output.
    """
    digest = sha2(concat(lit(f"{seed}:"), null_to_empty(col(key).cast("string"))), 256)
    random_values = [
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]
    full_text = null_to_empty(col(ROW_COLUMN)[text])
    content = full_text.cast("binary")
    is_plain = greatest(
        full_text == "",
        random_values[2] % 100 >= percent,
        *map(full_text.contains, astuple(markers)),
    )
    form = (
        when(is_plain, "plain")
        .when(random_values[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    rows = wrap_rows(docs, digest=digest).select(
        ROW_COLUMN,
        pushdown_barrier(
            form=form, cuts=_compute_split_points(content, *random_values[:2], unit)
        ),
    )

    n_units, first_byte, first_char, second_byte, second_char = (
        col("cuts")[name] for name in SPLIT_FIELDS
    )
    spans = {
        "prefix": (0, first_byte),
        "middle": (first_byte, second_byte),
        "suffix": (second_byte, length(content)),
    }

    def format_part(part: str) -> Column:
        start, end = (lit(offset).cast("int") for offset in spans[part])
        return concat(
            lit(getattr(markers, part)),
            substring(content, start + 1, end - start).cast("string"),
        )

    is_split = col("form") != "plain"
    outputs = [
        when(col("form") == name, concat(*map(format_part, parts)))
        for name, parts in FIM_FORMATS.items()
    ]
    return unwrap_rows(
        rows,
        n_units=n_units,
        form=col("form"),
        prefix_chars=when(is_split, first_char),
        middle_chars=when(is_split, second_char - first_char),
        output=coalesce(*outputs, full_text),
    )


def restore_text(
    output: str = "output",
    form: str = "form",
    markers: SentinelTokens = SentinelTokens(),
) -> Column:
    """Reconstruct the original text from the output of :func:`fill_in_middle`."""

    def reassemble(parts: tuple[str, ...]) -> Column:
        parsed, remainder = {}, col(output)
        for part in reversed(parts):
            parsed[part], remainder = (
                substring_index(remainder, getattr(markers, part), side)
                for side in (-1, 1)
            )
        return concat(parsed["prefix"], parsed["middle"], parsed["suffix"])

    return coalesce(
        *[
            when(col(form) == name, reassemble(parts))
            for name, parts in FIM_FORMATS.items()
        ],
        output,
    )
