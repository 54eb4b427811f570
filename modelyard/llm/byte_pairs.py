"""Byte-pair encoding (BPE) and decoding using the vocabulary from a ``tokenizer.json`` file.

Each word starts as one symbol per byte, and :mod:`modelyard.llm.pair_merges` merges symbol pairs in rank order.

Word boundaries depend on Unicode tables that are not in the file, so normalization and pre-tokenization are delegated
to the ``tokenizers`` package. Added tokens, merging and decoding are implemented here and match that package's output.
"""

import hashlib
import json
import os
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from tokenizers import Tokenizer

from modelyard.llm.frames import (
    slice_by_size,
    buffers_to_texts,
    map_texts,
    texts_to_buffers,
    unwrap_rows,
    wrap_rows,
)
from modelyard.llm.pair_merges import MergeTable
from modelyard.runtime import load_once_per_worker

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Each worker caches encoded chunks and their ids, and clears the cache once it exceeds this size.
MAX_CACHE_BYTES = 24 << 20

# Bytes that a byte-level vocabulary maps to the same code point. The rest are mapped in order, starting at U+0100.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
NON_PRINTABLE_BYTES = sorted(set(range(256)).difference(PRINTABLE_BYTES))
UNICODE_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(code): byte for code, byte in enumerate(NON_PRINTABLE_BYTES, 0x100)
}
# During pre-tokenization, each added token is replaced by one placeholder character, starting at this code point.
FIRST_PLACEHOLDER_CODE_POINT = 0x10000

# Normalizers that give the same result whether or not the text is first split before each whitespace run.
SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def _build_whitespace_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    suffix_table = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(0x3001))):
        suffix_table[..., *space.encode()[-2:]] = True
    return suffix_table


class _Codec:
    """Per-worker BPE encoder and decoder that holds a vocabulary's lookup tables."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        vocab = config["model"]["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self.merges = MergeTable(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            }
        )
        # Symbol id for each code point, in non-final and word-final position.
        self.inner_ids, self.last_ids = (
            np.array(
                [
                    *(
                        vocab.get(chr(code) + suffix, 0)
                        for code in range(FIRST_PLACEHOLDER_CODE_POINT)
                    ),
                    *added_tokens.values(),
                ],
                np.int32,
            )
            for suffix in ("", _get_end_of_word_suffix(config))
        )
        self.stand_ins = {
            token: chr(code)
            for code, token in enumerate(added_tokens, FIRST_PLACEHOLDER_CODE_POINT)
        }
        self.added_pattern = re.compile(
            f"({'|'.join(map(re.escape, sorted(added_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        self.split_words = _build_pre_tokenizer(config)
        self.ends_white_space = _build_whitespace_suffix_table()
        self._forget()

        self.decodes_bytes = config["decoder"] is not None
        id_to_token = {
            token_id: token for token, token_id in (vocab | added_tokens).items()
        }
        to_bytes = _token_to_bytes if self.decodes_bytes else str.encode
        self.spellings = pa.array(
            [
                to_bytes(id_to_token[i]) if i in id_to_token else None
                for i in range(max(id_to_token) + 2)
            ]
        )

    def _forget(self) -> None:
        self.known_chunks, self.known_ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _words(self, chunk: str) -> list[str]:
        if not self.added_pattern.search(chunk):
            return self.split_words(chunk)
        segments = self.added_pattern.split(chunk)
        return [
            word
            for segment in segments
            for word in self.stand_ins.get(segment) or self.split_words(segment)
        ]

    def _chunk_ids(self, chunks: pa.LargeStringArray) -> pa.ListArray:
        words = pa.array(
            map(self._words, chunks.to_numpy(zero_copy_only=False)),
            pa.list_(pa.string()),
        )
        dict_encoded = words.values.dictionary_encode()
        code_points = np.frombuffer(
            "".join(dict_encoded.dictionary.to_numpy(zero_copy_only=False)).encode(
                "utf-32-le"
            ),
            "<u4",
        )
        symbols = self.inner_ids[code_points]
        lengths = pc.utf8_length(dict_encoded.dictionary).to_numpy()
        word_ends = lengths.cumsum() - 1
        symbols[word_ends] = self.last_ids[code_points[word_ends]]
        return _concat_lists_by_offsets(
            self.merges.apply(symbols, lengths).take(dict_encoded.indices),
            words.offsets,
        )

    def encode(self, texts: pa.LargeStringArray) -> pa.ListArray:
        """Encode each text to token ids. Texts are split before whitespace, and each distinct chunk is encoded once."""
        data, text_offsets = texts_to_buffers(texts)
        space_offsets = (
            np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[
            space_offsets[
                ~self.ends_white_space[data[space_offsets - 2], data[space_offsets - 1]]
            ]
        ] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        num_cached = len(self.known_chunks)
        chunks = pa.concat_arrays(
            [self.known_chunks, buffers_to_texts(data, chunk_offsets)]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self.known_ids, self._chunk_ids(chunks.dictionary[num_cached:])]
        )
        self.known_chunks, self.known_ids = chunks.dictionary, ids
        if chunks.dictionary.nbytes + ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        return _concat_lists_by_offsets(
            ids.take(chunks.indices[num_cached:]),
            chunk_offsets.searchsorted(text_offsets),
        )

    def decode(self, sequences: pa.ListArray) -> pa.StringArray:
        """Decode each sequence of token ids to text."""
        ids = sequences.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        tokens = self.spellings.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        valid_prefix_counts = np.append(
            0, tokens.is_valid().to_numpy(zero_copy_only=False).cumsum()
        )
        offsets = np.append(
            0, pc.list_value_length(sequences).fill_null(0).to_numpy().cumsum()
        )
        token_lists = pa.ListArray.from_arrays(
            valid_prefix_counts[offsets], tokens.drop_null()
        )
        joined = pc.binary_join(token_lists, b"" if self.decodes_bytes else b" ")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _build_pre_tokenizer(config: Mapping) -> Callable[[str], list[str]]:
    tokenizer = Tokenizer.from_str(
        json.dumps({**config, "added_tokens": [], "model": {"vocab": {}, "merges": []}})
    )
    normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [word for word, _ in pre_tokenize(normalize(text))]


def _get_end_of_word_suffix(config: Mapping) -> str:
    return config["model"].get("end_of_word_suffix") or ""


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(UNICODE_TO_BYTE.get, token))
        if UNICODE_TO_BYTE.keys() >= set(token)
        else token.encode()
    )


def _concat_lists_by_offsets(
    lists: pa.ListArray, offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _find_unsupported_features(config: Mapping) -> list[str]:
    def get_steps(section: str, steps_key: str) -> list[dict]:
        return (
            config[section].get(steps_key, [config[section]]) if config[section] else []
        )

    pre_tokenizer_types = [
        step["type"] for step in get_steps("pre_tokenizer", "pretokenizers")
    ]
    if config["model"]["type"] != "BPE" or "ByteLevel" not in pre_tokenizer_types:
        return ["any model but byte-level BPE"]
    unsupported = [
        option for option in UNSUPPORTED_MODEL_OPTIONS if config["model"].get(option)
    ]
    unsupported += [
        step["type"]
        for step in get_steps("normalizer", "normalizers")
        if step not in SUPPORTED_NORMALIZERS
    ]
    unsupported += [
        step["type"]
        for step in get_steps("decoder", "decoders")
        if step["type"] != "ByteLevel"
    ]
    if any(
        char + suffix not in config["model"]["vocab"]
        for char in UNICODE_TO_BYTE
        for suffix in ("", _get_end_of_word_suffix(config))
    ):
        unsupported.append("a vocabulary that lacks some bytes")
    for token in config["added_tokens"]:
        if any(map(token.get, UNSUPPORTED_TOKEN_OPTIONS)) or re.search(
            r"\s", token["content"]
        ):
            unsupported.append(f"the added token {token['content']!r}")
    pre_tokenize = _build_pre_tokenizer(config)
    chunks = ["a", *(space + char for char in "a1.a" for space in (" ", "\n", "  "))]
    if pre_tokenize("".join(chunks)) != [
        word for chunk in chunks for word in pre_tokenize(chunk)
    ]:
        unsupported.append("words that run on into white space")
    return unsupported


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary. ``definition`` is the raw JSON content of its tokenizer file."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, by default from ``TOKENIZER_DIR``. The file is only needed on the driver.

        Truncation, padding and post-processing templates are ignored. Any other unsupported feature that would
        change the output raises ``ValueError``.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
            encoding="utf-8",
        ) as file:
            definition = file.read()
        if unsupported := _find_unsupported_features(json.loads(definition)):
            raise ValueError(f"not supported: {', '.join(unsupported)}")
        return cls(definition)

    def for_tasks(self, spark: SparkSession) -> Callable[[], _Codec]:
        """Return a getter for the per-worker codec. Only the tokenizer file is broadcast, regardless of the corpus."""
        cache_key = hashlib.sha256(self.definition.encode()).hexdigest()
        broadcast_definition = spark.sparkContext.broadcast(self.definition)
        return lambda: load_once_per_worker(
            cache_key, lambda: _Codec(broadcast_definition.value)
        )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids, without truncation. Null and empty texts yield no ids.

    Added tokens in the text map to their own ids. The output depends only on the text, so identical texts and
    duplicate rows get identical ids. Does not shuffle, and returns an empty result for empty input.
    """
    get_codec = vocabulary.for_tasks(docs.sparkSession)
    return docs.withColumn(
        "ids",
        map_texts(lambda texts: get_codec().encode(texts), text_col, "array<int>"),
    )


def decode_ids(
    df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` text column. Null and unknown ids are skipped, and a null array is treated as empty.

    Invalid UTF-8 bytes are replaced with U+FFFD. If the tokenizer file has no decoder, tokens are joined with spaces.
    """
    get_codec = vocabulary.for_tasks(df.sparkSession)

    def decode_batch(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                get_codec().decode(sub_batch)
                for sub_batch in slice_by_size(batch, pc.list_value_length(batch))
            ]
        )

    return df.withColumn("decoded", arrow_udf(decode_batch, "string")(ids_col))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Apply :func:`encode_texts` then :func:`decode_ids` in one UDF, avoiding a JVM round trip between them."""
    get_codec = vocabulary.for_tasks(docs.sparkSession)

    def encode_and_decode_batch(texts: pa.Array) -> pa.Array:
        ids = get_codec().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, get_codec().decode(ids)], ["ids", "decoded"]
        )

    wrapped_df = wrap_rows(
        docs,
        result=map_texts(
            encode_and_decode_batch, text_col, "ids array<int>, decoded string"
        ),
    )
    return unwrap_rows(wrapped_df, ids=col("result.ids"), decoded=col("result.decoded"))
