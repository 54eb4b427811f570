import math
import random
import re
import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from modelyard.llm import queries
from modelyard.llm.compression import build_compressor, find_dictionary_matches
from modelyard.llm.toxicity import (
    WINDOWS_PER_PASSAGE,
    MeasuredWindows,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from modelyard.runtime import create_small_df
from tests.helpers import read_raw_rows
from tests.llm.corpora import (
    TOXIC_WORDS,
    assert_extra_columns_preserved,
    make_toxic_text,
    make_text,
    make_text_df,
    add_conflicting_columns,
)


def fit(spark, **options) -> ToxicityModel:
    docs = make_text_df(
        spark,
        [make_toxic_text(i) if i % 5 == 0 else make_text(i) for i in range(300)]
        + [None],
    )
    labels = [(i, int(i % 5 == 0)) for i in range(300)] + [
        (300, 0),
        (5, 0),
        (6, None),
        (None, 1),
        (999, 1),
    ]
    labels_df = create_small_df(spark, labels, "doc_id bigint, toxic int")
    return ToxicityModel.fit(
        add_conflicting_columns(docs, "toxic", "fold"), labels_df, **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark)


def test_held_out_recall_and_false_positive_rate(spark, larger_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_raw_rows(larger_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, larger_dir).collect()
    assert len(rows) == len(read_raw_rows(larger_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    clean_preds, toxic_preds = (
        [row.predicted for row in held_out if labels.get(row.doc_id) == label]
        for label in (0, 1)
    )
    assert (
        sum(toxic_preds) / len(toxic_preds) > 0.85
        and sum(clean_preds) / len(clean_preds) < 0.01
    )


def test_training_excludes_held_out_labels(spark, data_dir):
    training_ids = {
        row.doc_id for row in queries.read_training_labels(spark, data_dir).collect()
    }
    labeled_ids = [row["doc_id"] for row in read_raw_rows(data_dir, "labels")]
    assert training_ids == {
        doc_id for doc_id in labeled_ids if zlib.crc32(b"%d" % doc_id) % 3 != 1
    }


def test_scores_full_text_ignoring_case_and_punctuation(spark, model):
    long_text = make_text(7, 20_000)
    texts = [
        None,
        "",
        "?!",
        make_text(901),
        long_text,
        "«GROBNAK», Snurfle!",
        make_toxic_text(902),
        f"{long_text} {make_toxic_text(903) * 4}",
    ]
    scored = score_toxicity(
        add_conflicting_columns(make_text_df(spark, texts), "score", "predicted"), model
    )
    assert [row.predicted for row in scored.orderBy("doc_id").collect()] == [
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        1,
    ]
    assert sorted(
        row.doc_id for row in drop_toxic(make_text_df(spark, texts), model).collect()
    ) == [0, 1, 2, 3, 4]
    assert_extra_columns_preserved(scored)


def test_detects_toxic_passage_in_long_text(spark, model):
    # At this background rate, 40,000 benign words (5,000 windows) are expected to yield the same
    # compression savings as the toxic words in these texts.
    lenient_model = replace(model, calibration=replace(model.calibration, chance=3e-3))
    filler = "ba ke " * 5000
    clustered = f"{filler * 2}{' '.join(TOXIC_WORDS)} {filler * 2}"
    scattered = " ".join(filler + word for word in TOXIC_WORDS)
    repeated = f"{filler * 4}{f'{TOXIC_WORDS[0]} ' * 4}"
    scored = score_toxicity(
        make_text_df(spark, [clustered, scattered, repeated]), lenient_model
    )
    assert [row.predicted for row in scored.orderBy("doc_id").collect()] == [1, 0, 0]


def test_passages_have_fixed_length_and_respect_document_boundaries():
    benign, suspicious = 1, 4
    full_passage = [suspicious, *[benign] * (WINDOWS_PER_PASSAGE - 2), suspicious]
    savings_by_doc = [
        full_passage,
        [],
        [suspicious, benign, *full_passage[1:]],
        [suspicious],
        [benign],
    ]
    savings = np.array(
        [saving for doc_savings in savings_by_doc for saving in doc_savings]
    )
    doc_indices = np.repeat(
        np.arange(len(savings_by_doc)),
        [len(doc_savings) for doc_savings in savings_by_doc],
    )
    windows = MeasuredWindows(len(savings_by_doc), doc_indices, savings)
    assert windows.worst_passages(min_saving=2).tolist() == [2, 0, 1, 1, 0]


def test_drop_toxic_threshold_is_inclusive(spark, model):
    docs = make_text_df(spark, ["grobnak"] * 2)
    [threshold] = docs.select(F.max(model.score("text"))).first()
    assert drop_toxic(docs, model, threshold=threshold).isEmpty()


def test_model_json_round_trip(model):
    assert ToxicityModel.from_json(model.to_json()) == model


def test_fit_with_capped_labels_per_class(spark):
    scored = score_toxicity(
        make_text_df(spark, [make_text(904), make_toxic_text(905)]),
        fit(spark, labels_per_class=30),
    )
    assert [row.predicted for row in scored.orderBy("doc_id").collect()] == [0, 1]


def test_longer_ngrams_learn_toxic_phrases_of_benign_words(spark):
    phrases = ["zip zap", "zap ba zip"]
    texts = [
        " ".join(f"{make_text(9 * i + part, 12)} {phrases[i % 2]}" for part in range(3))
        for i in range(120)
    ]
    docs = make_text_df(
        spark, [f"{text} {make_text(i, 3)}" for i, text in enumerate(texts)]
    )
    labels = docs.filter("doc_id < 100").select(
        "doc_id", (1 - col("doc_id") % 2).alias("toxic")
    )
    scored = score_toxicity(
        docs.filter("doc_id >= 100"), ToxicityModel.fit(docs, labels, stretch_bytes=10)
    )
    assert all(row.predicted == 1 - row.doc_id % 2 for row in scored.collect())


@pytest.mark.parametrize("folder", ["odd_dir", "empty_dir"])
def test_nothing_is_flagged_without_labels(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert [row.predicted for row in rows] == [0] * len(
        read_raw_rows(data_dir, "documents")
    )


def test_nothing_is_dropped_when_all_labels_are_toxic(spark):
    docs = make_text_df(spark, [None, "", make_text(1), make_toxic_text(2)])
    assert (
        drop_toxic(
            docs, ToxicityModel.fit(docs, docs.withColumn("toxic", lit(1)))
        ).count()
        == 4
    )


def reference_score(model: ToxicityModel, text: str) -> float:
    normalized = f"  {'  '.join(re.findall(r'[^\W_]+', text.lower()))}  ".encode()
    windows = [
        normalized[i : i + 64].ljust(88, b"\0")
        for i in range(0, max(len(normalized) - 32, 1), 32)
    ]
    compress_toxic, compress_benign = (
        build_compressor(content).compress
        for content in vars(model.dictionaries).values()
    )
    savings = [
        min(len(compress_benign(window)) - len(compress_toxic(window)), 15)
        for window in windows
    ]
    min_saving, background_rate, intercept, slope = vars(model.calibration).values()
    hits = [saving / 4 if saving >= min_saving else 0 for saving in savings]

    def log_deviance(observed: float, num_trials: float) -> float:
        expected = len(windows) * background_rate / num_trials
        deviance = (
            observed * math.log(observed / expected) - observed + expected
            if observed > expected
            else 0
        )
        return math.log1p(max(0, deviance - 2 * math.log(num_trials)))

    max_passage_hits = max(sum(hits[i : i + 32]) for i in range(len(hits)))
    raw_score = max(
        log_deviance(sum(hits), 1),
        log_deviance(max_passage_hits, max(1, len(windows) / 32)),
    )
    return 1 / (1 + math.exp(-intercept - slope * raw_score))


def test_scores_match_sequential_reference(spark, model):
    texts = [
        "",
        "!",
        "x" * 61,
        *(f"{make_text(i, i * 7)} {make_toxic_text(i)[: i * 9]}" for i in range(60)),
    ]
    scored = (
        score_toxicity(make_text_df(spark, texts), model).orderBy("doc_id").collect()
    )
    assert [row.score for row in scored] == pytest.approx(
        [reference_score(model, text) for text in texts]
    )


def test_detects_concatenated_and_inflected_toxic_words(spark, model):
    texts = [
        "yougrobnaksnurfledweezil",
        f"{make_text(1, 9)} grobnaks {make_text(2, 9)} snurfled, ПЛОХИШИ",
    ]
    texts.append(make_text(3).replace(" ", ""))
    assert not any(
        word in TOXIC_WORDS
        for text in texts
        for word in re.findall(r"\w+", text.lower())
    )
    scored = score_toxicity(make_text_df(spark, texts), model)
    assert [row.predicted for row in scored.orderBy("doc_id").collect()] == [1, 1, 0]


def test_learns_and_detects_phrases_in_text_without_spaces(spark):
    # The text is random CJK characters, with three fixed sequences acting as toxic phrases.
    rng = random.Random(1)
    characters = [chr(0x4E00 + i) for i in range(400)]
    phrases = ["".join(rng.choices(characters, k=length)) for length in (2, 4, 6)]
    parts_by_doc = [
        ["".join(rng.choices(characters, k=40)) for _ in range(4)] for _ in range(600)
    ]
    docs = make_text_df(
        spark,
        [
            (rng.choice(phrases) if i % 2 else "").join(parts)
            for i, parts in enumerate(parts_by_doc)
        ],
    )
    model = ToxicityModel.fit(
        docs,
        docs.filter("doc_id < 400").select(
            "doc_id", (col("doc_id") % 2).alias("toxic")
        ),
    )
    held_out = score_toxicity(docs.filter("doc_id >= 400"), model).collect()
    assert sum(row.predicted == row.doc_id % 2 for row in held_out) > 190


def test_dictionary_size_is_bounded_with_long_and_duplicate_training_rows(spark):
    texts = [make_toxic_text(i) if i % 5 == 0 else make_text(i) for i in range(200)]
    texts[:3] = [
        f"{make_text(0, 50_000)} {'y' * 100_000} {texts[0]}",
        make_text(1, 50_000),
        "x" * 200_000,
    ]
    docs = make_text_df(spark, texts)
    labels = docs.select("doc_id", (col("doc_id") % 5 == 0).alias("toxic"))
    model = ToxicityModel.fit(
        docs.union(docs), labels.union(labels), dictionary_bytes=100
    )
    assert (
        len(model.dictionaries.ordinary) <= 100 and len(model.dictionaries.toxic) <= 200
    )
    assert [
        row.doc_id
        for row in drop_toxic(
            make_text_df(spark, [make_text(906), make_toxic_text(907)]), model
        ).collect()
    ] == [0]


def test_find_dictionary_matches_returns_longest_matches_per_excerpt():
    matches, excerpt_indices = find_dictionary_matches(
        pa.array([b"abcdefg", b"bcd", b"exbcdef", b""]), b"abcde\ncdefg"
    )
    assert list(zip(matches.to_pylist(), excerpt_indices)) == [
        (b"abcde", 0),
        (b"cdefg", 0),
        (b"bcde", 2),
        (b"cdef", 2),
    ]
