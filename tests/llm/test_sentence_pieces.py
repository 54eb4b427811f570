import hashlib
import os
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from modelyard.llm import queries, sentence_pieces
from modelyard.runtime import create_small_df
from tests.helpers import assert_same_rows, read_raw_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_text,
    make_text_df,
    add_conflicting_columns,
)

TEXTS = st.text() | st.text(" ▁aeht\n.é字\U0001fae8", max_size=80)


@pytest.fixture(scope="module")
def model():
    return sentence_pieces.load_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(
            os.environ["TOKENIZER_DIR"], sentence_pieces.DEFAULT_MODEL
        )
    )


def test_query_matches_sentencepiece(spark, any_dir, library):
    def expected_row(doc: dict) -> tuple:
        ids = library.encode(doc["text"] or "", add_bos=True, add_eos=True)
        payloads = (struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode())
        return (
            doc["doc_id"],
            len(ids),
            *[hashlib.sha256(payload).hexdigest() for payload in payloads],
        )

    assert_same_rows(
        queries.piece_round_trip(spark, any_dir),
        map(expected_row, read_raw_rows(any_dir, "documents")),
    )


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_round_trip_matches_sentencepiece_for_arbitrary_text(model, library, texts):
    ids = model.encode(
        pa.array(["cut off", *texts], pa.large_string())[1:], add_marks=False
    )
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        library.decode(library.encode(text)) for text in texts
    ]


@pytest.mark.parametrize(
    "unit", [" ", "a", "the", "=-", make_text(9, 300).replace(" ", "")], ids=len
)
@pytest.mark.parametrize("length", [2000, 2047, 2048, 9001])
def test_encode_matches_sentencepiece_around_word_length_limit(
    model, library, unit, length
):
    text = f"{(unit * length)[:length]} and the rest"
    assert model.encode(
        pa.array([text], pa.large_string()), add_marks=False
    ).to_pylist() == [library.encode(text)]


@settings(max_examples=300, deadline=None)
@given(
    ids=st.lists(st.just(0) | st.integers(3, 300) | st.integers(3, 31_999), max_size=12)
)
def test_decode_matches_sentencepiece_for_arbitrary_ids(model, library, ids):
    assert model.decode(pa.array([[1, *ids, 2]], pa.list_(pa.int32()))).to_pylist() == [
        library.decode([1, *ids, 2])
    ]


def test_decode_handles_null_and_out_of_vocabulary_ids(spark, model):
    docs = create_small_df(
        spark,
        [(0, None), (1, []), (2, [None]), (3, [-5, 32_000])],
        "doc_id int, ids array<int>",
    )
    decoded_df = sentence_pieces.decode_ids(docs, model).select("doc_id", "decoded")
    assert_same_rows(decoded_df, [(0, ""), (1, ""), (2, " ⁇ "), (3, " ⁇  ⁇ ")])


def test_extra_columns_are_preserved(spark, model):
    docs = add_conflicting_columns(make_text_df(spark, ["a b", None]), "ids", "decoded")
    assert_extra_columns_preserved(
        sentence_pieces.decode_ids(sentence_pieces.encode_texts(docs, model), model)
    )
