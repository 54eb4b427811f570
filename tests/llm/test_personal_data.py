"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re
import subprocess
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from modelyard.llm import queries
from modelyard.llm.personal_data import (
    PII_TYPES,
    Detector,
    find_personal_data,
    redact_personal_data,
)
from tests.helpers import assert_same_rows, read_raw_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_text_df,
    add_conflicting_columns,
)

DETECTOR = Detector.build()
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXT_FRAGMENTS = [
    *"a@.+- (_0",
    "b.c",
    "1.2",
    "25",
    "256",
    "4111",
    "1111",
    "4111111111111111",
    " at ",
    " dot ",
    "two",
    "\u200b",
]
TEXT_FRAGMENTS += ["&#64;", "&#x2e;", "%40", "_at_", "_dot_", " AT "]


def reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = re.sub(r"\D", "", candidate)
        luhn_sum = sum(
            int(part)
            for i, digit in enumerate(digits[::-1])
            for part in str(int(digit) * (1 + i % 2))
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    kinds = PII_TYPES if "@" in text else PII_TYPES[1:]
    return [
        (kind, *m.span())
        for kind in kinds
        for m in re.finditer(PATTERNS[kind], text)
        if is_valid(kind, m[0])
    ]


def test_query_matches_regex_reference(spark, any_dir):
    def expected_row(doc: dict) -> tuple:
        spans = reference_spans(doc["text"] or "")
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_TYPES]
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    assert_same_rows(
        queries.personal_data_spans(spark, any_dir),
        map(expected_row, read_raw_rows(any_dir, "documents")),
    )


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_unobfuscated_pii_is_always_detected(text):
    spans = DETECTOR.spans(text)
    assert [span[:3] for span in spans if not span[4]] == reference_spans(text)
    assert all(0 <= start < end <= len(text) for _, start, end, *_ in spans)
    assert len({span[:3] for span in spans}) == len(spans)


@pytest.mark.parametrize(
    ("kind", "written", "value"),
    [
        ("email", "jo [at] mail [dot] example (DOT) com", "jo@mail.example.com"),
        ("email", "jo  [at]  example  [dot]  com", "jo@example.com"),
        ("email", "jo [at]\r\nexample [  dot ] com", "jo@example.com"),
        ("email", "jo\tat\texample\tdot\tcom", "jo@example.com"),
        ("email", "jo at mail dot example dot co.uk", "jo@mail.example.co.uk"),
        ("email", "jo(at)example[.]com", "jo@example.com"),
        ("email", "jo dot ann at example dot com", "jo.ann@example.com"),
        ("email", "jo @ example.com", "jo@example.com"),
        ("email", "jo AT example.com", "jo@example.com"),
        ("email", "jo_ann_at_example_dot_com", "jo_ann@example.com"),
        ("email", "jo%40example.com", "jo@example.com"),
        ("email", "&#106;o&#x40;example&#046;co&#109;", "jo@example.com"),
        (
            "email",
            "j\N{CYRILLIC SMALL LETTER O}＠ex\u200b\u200bample．com",
            "jo@example.com",
        ),
        ("ip", "one nine two dot zero dot two dot 17", "192.0.2.17"),
        ("ip", "192[.]0[.]2[.]𝟕", "192.0.2.7"),
        (
            "card",
            "four one one one 1111 １１１１ one-one-one-one",
            "4111 1111 1111 1111",
        ),
        ("phone", "plus one (five five five) ٥٥٥–0100", "+1 (555) 555-0100"),
    ],
)
def test_obfuscated_pii_maps_to_original_offsets(kind, written, value):
    prefix = "\U0001fae8 one\u00ad [dot] seven days; "
    spans = DETECTOR.spans(f"{prefix}{written}; nine more")
    assert spans == [(kind, len(prefix), len(prefix + written), value, True)]


@pytest.mark.parametrize(
    "text",
    [
        "See it at example.com",
        "SEE IT AT EXAMPLE.COM",
        "row.created_at_time.year",
        "up 100%40.5 times",
        "One dot, two",
        "it ended at the dot com crash",
        "look at the dot product",
        "look at scaled dot product attention",
        "4111 1111\n1111 1111",
        "4111 1111 1111 1112",
        "1.2.3.256",
    ],
)
def test_no_false_positives_on_benign_text(text):
    assert DETECTOR.spans(text) == []


@pytest.mark.parametrize(
    "unit",
    [
        "a",
        "1",
        "a@",
        "+1 ",
        " at a",
        " AT a",
        "_at_a",
        "%40a",
        "one ",
        " ",
        "\n",
        " at x dot",
        "9" * 5000 + ".",
    ],
)
def test_long_repetitive_texts_take_linear_time(unit):
    assert DETECTOR.spans(unit * (300_000 // len(unit))) == []


def test_redaction_merges_overlapping_spans(spark):
    docs = make_text_df(
        spark,
        [None, "to jo [at] example.com, 192.0.2.1@example.com or +1 555 555 0100."],
    )
    assert_same_rows(
        redact_personal_data(docs), [(0, ""), (1, "to <email>, <email> or <phone>.")]
    )
    assert_extra_columns_preserved(
        find_personal_data(add_conflicting_columns(docs, "spans"))
    )
    assert_extra_columns_preserved(
        redact_personal_data(add_conflicting_columns(docs, "spans"))
    )
    assert redact_personal_data(make_text_df(spark, [])).collect() == []


def test_pickled_detector_works_without_modelyard_installed():
    code = "import pickle, sys; sys.modules['modelyard'] = None; print(pickle.load(sys.stdin.buffer).redact('a@b.c'))"
    result = subprocess.run(
        [sys.executable, "-c", code],
        input=cloudpickle.dumps(DETECTOR),
        capture_output=True,
    )
    assert result.stdout.strip() == b"<email>"
