"""Compression-based text scoring with Zstandard dictionaries, and extraction of the shingles used to build them."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from modelyard.llm.frames import buffers_to_texts, texts_to_buffers

WINDOW_BYTES, WINDOW_STEP = 64, 32

# A two-byte separator lengthens whole-word matches enough to distinguish them from matches inside a longer word.
WORD_SEPARATOR = "  "
ASCII_SYMBOLS_TO_SPACES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)
NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7f\pL\pM\pN]"
# UTF-8 lead bytes at or above this value cover all scripts that are written without spaces.
MIN_THREE_BYTE_LEAD = 0xE0

MIN_MATCH_LENGTH = 4
# The small window disables Zstandard's row-based match finder, which stops after 64 candidates.
ZSTD_SEARCH_PARAMS = {
    "strategy": zstandard.STRATEGY_LAZY2,
    "window_log": 14,
    "search_log": 9,
    "hash_log": 17,
    "chain_log": 17,
}
# Zstandard does not search for matches in the last bytes of its input, and stores tiny inputs uncompressed.
PADDING = 24


def normalize_texts(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and return their bytes and offsets.

    ``WORD_SEPARATOR`` surrounds each text and replaces every run of non-alphanumeric characters.
    """
    data, offsets = texts_to_buffers(
        pc.replace_substring_regex(pc.utf8_lower(texts), NON_ASCII_SYMBOL_PATTERN, " ")
    )
    words = pc.ascii_split_whitespace(
        pc.ascii_trim_whitespace(
            buffers_to_texts(ASCII_SYMBOLS_TO_SPACES[data], offsets)
        )
    )
    separator, empty = (
        pa.scalar(text, pa.large_string()) for text in (WORD_SEPARATOR, "")
    )
    return texts_to_buffers(
        pc.binary_join_element_wise(
            empty, pc.binary_join(words, separator), empty, separator
        )
    )


def _strided_indices(starts: np.ndarray, counts: np.ndarray, step: int) -> np.ndarray:
    """Return ``counts[i]`` indices from each ``starts[i]``, spaced ``step`` apart, as one flat array."""
    return (
        np.repeat(starts - (counts.cumsum() - counts) * step, counts)
        + np.arange(counts.sum()) * step
    )


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    substrings = buffers_to_texts(
        data[_strided_indices(starts, lengths, 1)], np.append(0, lengths.cumsum())
    )
    return substrings.view(pa.large_binary()).cast(pa.binary())


def extract_shingles(texts: pa.LargeStringArray, min_bytes: int) -> pa.ListArray:
    """Return the overlapping shingles of each normalized text.

    A shingle runs from one boundary to the first boundary at least ``min_bytes`` away. Boundaries are word separators
    (included on both sides), the starts of characters of three or more bytes, and fixed intervals within long words.
    """
    data, offsets = normalize_texts(texts)
    separators = np.flatnonzero(data == ord(" "))[:: len(WORD_SEPARATOR)]
    wide_chars = np.flatnonzero(data >= MIN_THREE_BYTE_LEAD)
    boundaries = np.sort(np.concatenate([separators, wide_chars]))
    word_splits = _strided_indices(
        boundaries[:-1] + WINDOW_STEP,
        (np.diff(boundaries) - 1) // WINDOW_STEP,
        WINDOW_STEP,
    )
    starts, ends = (
        np.sort(np.concatenate([separators + shift, wide_chars, word_splits]))
        for shift in (0, len(WORD_SEPARATOR))
    )
    starts = starts[
        starts + min_bytes <= offsets[offsets.searchsorted(starts, "right")]
    ]
    lengths = ends[ends.searchsorted(starts + min_bytes)] - starts
    return pa.ListArray.from_arrays(
        starts.searchsorted(offsets), _extract_substrings(data, starts, lengths)
    )


def find_dictionary_matches(
    shingles: pa.Array, content: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Return the maximal substrings of ``shingles`` a compressor would match in ``content``, and their shingle indices."""
    data, offsets = texts_to_buffers(shingles.cast(pa.large_binary()))
    shingle_indices = np.repeat(np.arange(len(shingles)), np.diff(offsets))
    lengths = np.zeros(len(data), np.int64)
    dict_bytes = np.frombuffer(content, np.uint8)
    # Extend matches one byte at a time. Equal prefixes share an ID across the shingles and the dictionary.
    positions = np.arange(len(data))
    prefix_ids = lengths.copy()
    dict_prefix_ids = np.zeros(len(dict_bytes) + 1, np.int64)
    for length in count():
        if not len(positions) or length == len(dict_bytes):
            break
        dict_keys, dict_prefix_ids = np.unique(
            dict_prefix_ids[:-1] * 256 + dict_bytes[length:], return_inverse=True
        )
        extended_keys = prefix_ids * 256 + data.take(positions + length, mode="clip")
        prefix_ids = dict_keys.searchsorted(extended_keys)
        is_match = (dict_keys.take(prefix_ids, mode="clip") == extended_keys) & (
            positions + length < offsets[shingle_indices[positions] + 1]
        )
        positions = positions[is_match]
        prefix_ids = prefix_ids[is_match]
        lengths[positions] += 1
    starts = np.flatnonzero(
        (lengths >= MIN_MATCH_LENGTH) & (lengths >= np.roll(lengths, 1))
    )
    return _extract_substrings(data, starts, lengths[starts]), shingle_indices[starts]


def build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor for text windows that uses ``content`` as a raw dictionary."""
    parameters = zstandard.ZstdCompressionParameters(
        min_match=MIN_MATCH_LENGTH, write_dict_id=False, **ZSTD_SEARCH_PARAMS
    )
    dictionary = zstandard.ZstdCompressionDict(
        content + b"\n" * PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


@dataclass(frozen=True)
class Dictionaries:
    """Raw contents of the ``toxic`` and ``ordinary`` compression dictionaries."""

    toxic: bytes
    ordinary: bytes

    @classmethod
    def of(cls, toxic: Sequence[bytes], ordinary: Sequence[bytes]) -> "Dictionaries":
        """Build both dictionaries from excerpts, placing earlier excerpts where matches are cheapest to encode.

        Most of a toxic text is benign, so the toxic dictionary ends with the ordinary one. Benign text then compresses
        to exactly the same size with both. With unrelated dictionaries, the noise would outweigh the bytes saved on
        a toxic phrase.
        """
        return cls(
            b"\n".join(reversed([*ordinary, *toxic])), b"\n".join(reversed(ordinary))
        )

    def savings(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each window in order, its text index and the bytes saved by using the toxic dictionary.

        Windows overlap by half. Every text has at least one window, and the last one stops at the end of the text.
        """
        data, offsets = normalize_texts(texts)
        window_counts = np.maximum(1, (np.diff(offsets) - 1) // WINDOW_STEP)
        width = WINDOW_BYTES + PADDING
        text_indices = np.repeat(np.arange(len(texts)), window_counts)
        starts = _strided_indices(offsets[:-1], window_counts, WINDOW_STEP)
        window_matrix = sliding_window_view(np.pad(data, (0, width)), width)[starts]
        window_matrix *= (
            np.arange(width)
            < np.minimum(offsets[text_indices + 1] - starts, WINDOW_BYTES)[:, None]
        )
        windows = window_matrix.view(f"V{width}").ravel().tolist()
        toxic_sizes, ordinary_sizes = (
            np.fromiter(
                map(len, map(build_compressor(content).compress, windows)),
                np.int64,
                len(windows),
            )
            for content in (self.toxic, self.ordinary)
        )
        return text_indices, ordinary_sizes - toxic_sizes
