import math
import random
import re

import pytest

from modelyard.llm import queries, queries_sql
from modelyard.llm.license_templates import (
    LICENSE_NAMES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from modelyard.llm.licenses import (
    inverse_document_frequencies,
    build_rare_word_index,
    scan_licenses,
    compute_template_idf,
)
from tests.helpers import assert_same_rows, physical_plan
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_text,
    run_sql,
    make_text_df,
    add_conflicting_columns,
    write_corpus,
)

[PERMISSION] = [
    template.text
    for template in LICENSE_NOTICES
    if template.text.startswith("Permission is")
]


def test_license_name_labels_match_sql(spark, any_dir):
    expected = run_sql(any_dir, queries_sql.LICENSE_NAMES_SQL)
    actual = queries.license_labels(spark, any_dir).toArrow()
    assert_same_rows(actual.select(expected.column_names), expected)
    for row in actual.to_pylist():
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1 and bool(row["score"]) == bool(row["labels"])


def test_only_rarest_words_are_indexed(spark):
    idf = inverse_document_frequencies(
        make_text_df(spark, ["by by", "BY cc", None]), "text", ["by", "cc", "nd"]
    )
    assert idf == pytest.approx(
        {"by": math.log(5 / 3), "cc": math.log(5 / 2), "nd": math.log(5)}
    )
    assert build_rare_word_index([LicenseTemplate("x", "by cc")], idf) == {
        "cc": [{"template": 0, "offset": 1, "quorum": 1}]
    }


def test_every_notice_matches_at_correct_offset(spark):
    docs_df = make_text_df(
        spark,
        [
            f"{make_text(1, 9)} {template.text} {make_text(2)}"
            for template in LICENSE_NOTICES
        ],
    )
    for template_index, row in enumerate(
        scan_licenses(docs_df, templates=LICENSE_NOTICES).orderBy("doc_id").collect()
    ):
        assert [
            (match.start, match.score)
            for match in row.matches
            if match.template == template_index
        ] == [(9, 1.0)]


def test_matching_tolerates_edits_outside_key_phrases(spark):
    texts = [
        PERMISSION.replace("a copy", "a verbatim, printed copy").replace(
            "files", "pages"
        ),
        PERMISSION.replace("is hereby", "is not hereby"),
        " ".join(sorted(PERMISSION.split())),
        f"Permission is hereby granted {make_text(3, 24)} without restriction",
    ]
    edited_row, *unmatched_rows = (
        scan_licenses(make_text_df(spark, texts)).orderBy("doc_id").collect()
    )
    assert (
        edited_row.labels == ["mit"]
        and len(edited_row.matches) == 1
        and 0.9 < edited_row.score < 1
    )
    assert [row.labels for row in unmatched_rows] == [[], [], []]


def test_finds_all_consecutive_matches(spark):
    [row] = scan_licenses(make_text_df(spark, ["MIT license " * 30_000])).collect()
    assert [match.start for match in row.matches] == list(range(0, 60_000, 2))


def test_scan_tokenizes_once_without_python_udfs_or_shuffle(spark, data_dir):
    plan = physical_plan(
        scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert (
        "Python" not in plan
        and "Exchange" not in plan
        and plan.count("regexp_extract_all") == 1
    )
    assert_extra_columns_preserved(
        scan_licenses(
            add_conflicting_columns(make_text_df(spark, ["cc by"]), "labels", "score")
        )
    )


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            make_text_df(spark, []),
            templates=[LicenseTemplate("x", "some words", ("other",))],
        )


def words_of(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def brute_force_best_score(
    words: list[str], template: LicenseTemplate, idf: dict[str, float]
) -> float:
    """Return the template's best score across all start offsets, without using an index."""
    template_words = words_of(template.text)
    indexed_words = set(enumerate(words))
    best_score = 0.0
    shifts = range(-4, 5) if template.key_phrases else [0]
    phrases = [words_of(phrase) for phrase in template.key_phrases or [template.text]]
    offsets = [
        next(
            i
            for i in range(len(template_words))
            if template_words[i : i + len(phrase)] == phrase
        )
        for phrase in phrases
    ]
    for start in range(-len(template_words), len(words)):
        phrase_offsets = zip(phrases, offsets)
        if all(
            any(
                indexed_words >= set(enumerate(phrase, start + offset + shift))
                for shift in shifts
            )
            for phrase, offset in phrase_offsets
        ):
            matched_words = [
                word
                for i, word in enumerate(template_words, start)
                if any((i + shift, word) in indexed_words for shift in shifts)
            ]
            best_score = max(
                best_score,
                sum(map(idf.get, matched_words)) / sum(map(idf.get, template_words)),
            )
    return best_score


def test_query_matches_brute_force_search(spark, tmp_path):
    rng = random.Random(1)
    templates = LICENSE_NAMES + LICENSE_NOTICES
    texts = []
    for i, template in enumerate(templates * 4):
        words = template.text.split()
        for _ in range(i % 4):
            position = rng.randrange(len(words))
            words[position : position + 1] = rng.choice(
                [["other"], ["extra", words[position]]]
            )
        texts.append(" ".join([make_text(i, i % 7), *words, make_text(-i, 5)]))
    corpus = list(map(words_of, texts))
    vocabulary = {word for template in templates for word in words_of(template.text)}
    idf = {
        word: math.log((len(corpus) + 2) / (sum(word in words for words in corpus) + 1))
        for word in vocabulary
    }
    expected_labels = [
        sorted(
            {t.label for t in templates if brute_force_best_score(words, t, idf) >= 0.7}
        )
        for words in corpus
    ]

    corpus_dir = write_corpus(
        tmp_path,
        make_documents([(doc_id, text, None) for doc_id, text in enumerate(texts)]),
    )
    assert_same_rows(
        queries.license_labels(spark, corpus_dir).select("doc_id", "labels"),
        enumerate(map(",".join, expected_labels)),
    )


def test_precomputed_idf_is_not_recomputed(spark, monkeypatch):
    docs_df = make_text_df(spark, [PERMISSION, "MIT License", None])
    expected_df = scan_licenses(docs_df)
    idf = compute_template_idf(docs_df)
    monkeypatch.delattr("modelyard.llm.licenses.inverse_document_frequencies")
    assert_same_rows(scan_licenses(docs_df, idf=idf), expected_df)


def test_rejects_templates_too_large_for_query_plan(spark):
    with pytest.raises(ValueError, match="some at a time"):
        scan_licenses(
            make_text_df(spark, []),
            templates=[LicenseTemplate("long", "word " * 100_001)],
        )
