"""Shared helpers for corpus operators: preserving input columns and passing texts to UDFs in size-bounded batches."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    translate,
)

ROW_COLUMN = "row"
MAX_BATCH_BYTES = 2 << 20
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Pack each input row into a struct and add ``columns``, so intermediate and input column names cannot collide."""
    return df.select(
        struct("*").alias(ROW_COLUMN),
        *[column.alias(name) for name, column in columns.items()]
    )


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`wrap_rows` and append ``results``, replacing any input columns with the same names."""
    passthrough_names = [
        name
        for name in rows.schema[ROW_COLUMN].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *[col(ROW_COLUMN)[name].alias(name) for name in passthrough_names],
        *[column.alias(name) for name, column in results.items()]
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ASCII_UPPERCASE, ASCII_UPPERCASE.lower())


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Used as the token count for text that has not been tokenized."""
    return regexp_count(null_to_empty(text), lit(r"\S+")).cast("long")


def runs(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys, followed by the end of the last run. Requires at least one row."""
    key_changed = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(np.concatenate([[True], key_changed, [True]]))


def slice_by_size(
    values: pa.Array, sizes: pa.Array, limit: int = MAX_BATCH_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of ``values`` whose ``sizes`` sum to roughly ``limit``. No value is split or dropped."""
    if len(values):
        for start, end in pairwise(
            runs(np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // limit)
        ):
            yield values[start:end]


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to full texts in batches of a few megabytes. It receives valid UTF-8, with nulls as empty strings."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in slice_by_size(batch, pc.binary_length(batch)):
                yield func(texts.cast(pa.large_string()))
            pa.default_memory_pool().release_unused()

    return arrow_udf(map_batches, return_type)(make_valid_utf8(null_to_empty(text)))


def texts_to_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated UTF-8 bytes, and the offsets of the texts within it."""
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from bytes and offsets. Inverse of :func:`texts_to_buffers`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
