"""SentencePiece BPE encoding and decoding (Kudo and Richardson, 2018) on flat NumPy arrays.

The distinct words in a batch of texts are concatenated into one symbol array. Each round uses a segmented minimum
to find the best-ranked pair in every word, breaking ties to the left. These pairs are merged in one vectorized
step, and the array is compacted to drop words with no mergeable pairs. The sentencepiece package is only used to
load the model file.
"""

import heapq
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from modelyard.llm.frames import (
    MAX_BATCH_BYTES,
    slice_by_size,
    buffers_to_texts,
    map_texts,
    texts_to_buffers,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARKER = "▁"
SPACE_BYTE = ord(" ")
NO_PIECE = -1
# Each vectorized round scans the whole word to merge one pair, so the cost is quadratic in word length.
MAX_VECTORIZED_WORD_LENGTH = 2048
# These texts encode to different ids if the model uses unsupported settings.
VALIDATION_TEXTS = (
    "  Spaces,\ttabs\nand lines  ",
    "ﬁve Ａ é 12 字 \U0001fae8\x00 <s>",
    SPACE_MARKER,
    "",
)


def _lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


@dataclass(frozen=True)
class SentencePieceModel:
    """Vocabulary of a BPE model with byte fallback, a dummy prefix (leading space) and no other normalization.

    Its arrays scale with the vocabulary size (about 2 MB for 32,000 pieces) and are serialized with each task.
    """

    character_ids: np.ndarray
    byte_ids: np.ndarray
    # Merge table: sorted codes of the mergeable pairs, and the id of the piece each pair merges into.
    pair_codes: np.ndarray
    pair_ids: np.ndarray
    # Lower ranks merge first. The last entry is a sentinel with the worst rank, indexed by NO_PIECE.
    ranks: np.ndarray
    surfaces: pa.LargeBinaryArray
    opens_word: np.ndarray
    unknown_id: int
    begin_id: int
    end_id: int

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        codes = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pair_codes, codes)
        return np.where(
            self.pair_codes[indices] == codes, self.pair_ids[indices], NO_PIECE
        )

    def _merge_in_rounds(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges within words of the given lengths. The right symbol of each merge becomes NO_PIECE."""
        result = np.full_like(symbols, NO_PIECE)
        positions = np.arange(len(symbols))
        pairs = self._merged(symbols, np.roll(symbols, -1))
        pairs[np.cumsum(lengths) - 1] = NO_PIECE
        while len(symbols):
            starts = _lengths_to_offsets(lengths)[:-1]
            best = (
                np.minimum.reduceat(
                    self.ranks[pairs] << 32 | np.arange(len(symbols)), starts
                )
                & 0xFFFFFFFF
            )
            can_merge = pairs[best] != NO_PIECE
            active = np.repeat(can_merge, lengths)
            result[positions[~active]] = symbols[~active]

            merge_idx = best[can_merge]
            starts = starts[can_merge]
            lengths = lengths[can_merge] - 1
            symbols[merge_idx], pairs[merge_idx], active[merge_idx + 1] = (
                pairs[merge_idx],
                NO_PIECE,
                False,
            )
            with_next = merge_idx[merge_idx + 1 < starts + lengths]
            with_prev = merge_idx[merge_idx > starts]
            pairs[with_next] = self._merged(symbols[with_next], symbols[with_next + 2])
            pairs[with_prev - 1] = self._merged(
                symbols[with_prev - 1], symbols[with_prev]
            )
            symbols = symbols[active]
            pairs = pairs[active]
            positions = positions[active]
        return result

    def _merge_long_word(
        self, word: np.ndarray, merge_table: dict[int, int]
    ) -> list[int]:
        """Apply BPE merges to one long word using a heap, in the same order as :meth:`_merge_in_rounds`."""
        symbols = [*word.tolist(), NO_PIECE]
        size = len(word)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = []

        def lookup_merge(pos: int) -> int:
            return merge_table.get(
                symbols[pos] << 32 | symbols[next_pos[pos]], NO_PIECE
            )

        def push_candidate(pos: int) -> None:
            if pos >= 0 and (piece_id := lookup_merge(pos)) != NO_PIECE:
                heapq.heappush(heap, int(self.ranks[piece_id]) * size + pos)

        for pos in range(size):
            push_candidate(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), size)
            if self.ranks[piece_id := lookup_merge(pos)] == rank:
                symbols[pos], symbols[next_pos[pos]] = piece_id, NO_PIECE
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_candidate(prev_pos[pos])
                push_candidate(pos)
        return symbols[:-1]

    def _encode_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        data, offsets = texts_to_buffers(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        is_char_start = data & 0xC0 != 0x80
        piece_ids = self.character_ids.take(code_points, mode="clip")[
            np.cumsum(is_char_start) - 1
        ]
        # Out-of-vocabulary characters fall back to byte pieces, which never merge.
        is_symbol = is_char_start | (piece_ids == NO_PIECE)
        symbols = np.where(piece_ids == NO_PIECE, self.byte_ids[data], piece_ids)[
            is_symbol
        ]
        offsets = _lengths_to_offsets(is_symbol)[offsets]

        lengths = np.diff(offsets)
        is_long = lengths > MAX_VECTORIZED_WORD_LENGTH
        in_short_word = np.repeat(~is_long, lengths)
        symbols[in_short_word] = self._merge_in_rounds(
            symbols[in_short_word], lengths[~is_long]
        )
        if is_long.any():
            merge_table = dict(zip(self.pair_codes.tolist(), self.pair_ids.tolist()))
            for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
                symbols[start:end] = self._merge_long_word(
                    symbols[start:end], merge_table
                )
        is_token = symbols != NO_PIECE
        return pa.LargeListArray.from_arrays(
            _lengths_to_offsets(is_token)[offsets], symbols[is_token]
        )

    def encode(
        self, texts: pa.LargeStringArray, add_marks: bool = True
    ) -> pa.ListArray:
        """Encode each text as token ids, adding BOS and EOS if ``add_marks`` is set. Texts must not be null."""
        data, bounds = texts_to_buffers(pc.replace_substring(texts, SPACE_MARKER, " "))
        non_empty = np.diff(bounds) > 0
        data = np.insert(data, bounds[:-1][non_empty], SPACE_BYTE)
        bounds = bounds + _lengths_to_offsets(non_empty)
        # Pieces only contain spaces as a prefix, so a word is a run of spaces plus the non-space bytes after it.
        is_word_start = np.append(data == SPACE_BYTE, True)
        is_word_start[1:-1] &= data[:-1] != SPACE_BYTE
        is_word_start[bounds] = True
        word_bounds = np.flatnonzero(is_word_start)

        words = buffers_to_texts(data, word_bounds).dictionary_encode()
        per_word = self._encode_words(words.dictionary).take(words.indices)
        ids = per_word.values.to_numpy()
        offsets = per_word.offsets.to_numpy()[np.searchsorted(word_bounds, bounds)]
        if add_marks:
            ids = np.insert(
                ids,
                offsets.repeat(2)[1:-1],
                np.tile([self.begin_id, self.end_id], len(texts)),
            )
            offsets = offsets + 2 * np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, sequences: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text. Control tokens are dropped, and each invalid UTF-8 byte becomes U+FFFD."""
        offsets = _lengths_to_offsets(
            pc.list_value_length(sequences).fill_null(0).to_numpy()
        )
        ids = sequences.flatten().fill_null(self.unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        surfaces = self.surfaces.take(ids)
        data, bounds = texts_to_buffers(surfaces)
        starts = bounds[offsets]
        non_empty = np.diff(bounds[offsets]) > 0
        # Strip the dummy prefix added by encoding: the leading space of each text's first non-empty piece.
        has_prefix = np.zeros(len(sequences), bool)
        has_prefix[non_empty] = self.opens_word[
            ids[np.searchsorted(bounds, starts[:-1][non_empty], "right") - 1]
        ]
        content = data.tobytes()
        return pa.array(
            [
                _decode_utf8(content[a:b])
                for a, b in zip(starts[:-1] + has_prefix, starts[1:])
            ],
            "string",
        )


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return re.sub(
            "[\udc80-\udcff]",
            "\N{REPLACEMENT CHARACTER}",
            content.decode(errors="surrogateescape"),
        )


def load_model(path: str | None = None) -> SentencePieceModel:
    """Load a model file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``. Only the driver needs the file.

    Raises ``ValueError`` if the model is not supported by :class:`SentencePieceModel`.
    """
    sp = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    all_ids = range(sp.get_piece_size())
    special_checks = (sp.is_control, sp.is_unknown, sp.is_byte)
    vocab = {
        sp.id_to_piece(i).replace(SPACE_MARKER, " "): i
        for i in all_ids
        if not any(check(i) for check in special_checks)
    }
    byte_ids = [sp.piece_to_id(f"<0x{value:02X}>") for value in range(256)]

    code_point_to_id = {ord(piece): i for piece, i in vocab.items() if len(piece) == 1}
    character_ids = np.full(max(code_point_to_id) + 2, NO_PIECE, np.int32)
    character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
    pairs = sorted(
        (vocab[piece[:split]] << 32 | vocab[piece[split:]], i)
        for piece, i in vocab.items()
        for split in range(1, len(piece))
        if piece[:split] in vocab and piece[split:] in vocab
    )
    pair_codes, pair_ids = np.array([*pairs, (np.iinfo(np.int64).max, NO_PIECE)]).T
    surfaces = {i: piece.encode() for piece, i in vocab.items()} | {
        i: bytes([byte]) for byte, i in enumerate(byte_ids)
    }
    surfaces[sp.unk_id()] = sp.decode([sp.unk_id()]).encode()

    model = SentencePieceModel(
        character_ids=character_ids,
        byte_ids=np.array(byte_ids, np.int32),
        pair_codes=pair_codes.copy(),
        pair_ids=pair_ids.astype(np.int32),
        ranks=np.unique(
            [*(-sp.get_score(i) for i in all_ids), np.inf], return_inverse=True
        )[1],
        surfaces=pa.array([surfaces.get(i, b"") for i in all_ids], pa.large_binary()),
        opens_word=np.isin(
            all_ids, [i for piece, i in vocab.items() if piece.startswith(" ")]
        ),
        unknown_id=sp.unk_id(),
        begin_id=sp.bos_id(),
        end_id=sp.eos_id(),
    )
    is_valid_vocab = all(
        " " not in piece.lstrip(" ") and set(piece) <= vocab.keys() for piece in vocab
    )
    encoded = model.encode(
        pa.array(VALIDATION_TEXTS, pa.large_string()), add_marks=False
    ).to_pylist()
    if not is_valid_vocab or encoded != [sp.encode(text) for text in VALIDATION_TEXTS]:
        raise ValueError(
            "only BPE models with byte fallback, a leading space and no normalization are supported"
        )
    return model


def encode_texts(
    docs: DataFrame,
    model: SentencePieceModel,
    text: str = "text",
    add_marks: bool = True,
) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text, matching sentencepiece with sampling disabled.

    If ``add_marks`` is set, the ids are wrapped in BOS and EOS, and a null or empty text yields only those two.
    Equally ranked pairs merge left to right. Rows are not shuffled or merged, and empty input gives empty output.
    """
    return docs.withColumn(
        "ids",
        map_texts(lambda texts: model.encode(texts, add_marks), text, "array<int>"),
    )


def decode_ids(
    docs: DataFrame, model: SentencePieceModel, ids: Column | str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the detokenized text. Round trips are lossless, except U+2581 becomes a space.

    A null or empty list decodes to an empty string. Null and out-of-vocabulary ids are treated as the unknown token.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(
                model.decode,
                slice_by_size(batch, pc.list_value_length(batch), MAX_BATCH_BYTES // 4),
            )

    return docs.withColumn("decoded", arrow_udf(decode_batches, "string")(ids))


def encode_and_decode(
    docs: DataFrame, model: SentencePieceModel, text: str = "text"
) -> DataFrame:
    """Apply :func:`encode_texts` and then :func:`decode_ids`, using one Python worker per task instead of two."""

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return pa.StructArray.from_arrays([ids, model.decode(ids)], ["ids", "decoded"])

    result_df = docs.withColumn(
        "ids", map_texts(round_trip, text, "ids array<int>, decoded string")
    )
    return result_df.withColumns({"ids": col("ids.ids"), "decoded": col("ids.decoded")})
