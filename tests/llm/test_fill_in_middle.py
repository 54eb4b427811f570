import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from modelyard.llm import queries
from modelyard.llm.fill_in_middle import (
    BLOCK_BYTES,
    UNIT_BOUNDARY_FUNCTIONS,
    BlockIndex,
    SentinelTokens,
    fill_in_middle,
    restore_text,
)
from tests.helpers import assert_same_rows, physical_plan, read_raw_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_text_df,
    add_conflicting_columns,
)

UNIT_PATTERNS = {
    "code_point": r"(?s).",
    "word": r"(?a)\S+\s*|\s+",
    "line": r"[^\n]*\n|[^\n]+",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def transform(doc_id: int | None, text: str, unit: str = "code_point") -> tuple:
    digest = sha256(f"1:{'' if doc_id is None else doc_id}")
    units = re.findall(UNIT_PATTERNS[unit], text)
    random_values = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or random_values[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    middle_start, middle_end = sorted(
        value % (len(units) + 1) for value in random_values[:2]
    )
    prefix, middle, suffix = map(
        "".join,
        (units[:middle_start], units[middle_start:middle_end], units[middle_end:]),
    )
    if random_values[3] % 100 < 20:
        return (
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def generate_edge_case_texts(count: int) -> list[str]:
    """Generate synthetic texts with characters of every UTF-8 width, partial sentinel tokens and multi-block units."""
    rng = random.Random(1)
    fragments = [
        *"aé字🙂 \n\t<>",
        "<P",
        "S>",
        "<M",
        "x" * BLOCK_BYTES,
        "字" * BLOCK_BYTES,
        " " * (2 * BLOCK_BYTES),
    ]
    return [
        "".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 5, 25])))
        for _ in range(count)
    ]


def test_query_matches_reference_implementation(spark, any_dir):
    expected = []
    for row in read_raw_rows(any_dir, "documents"):
        *split_fields, output = transform(row["doc_id"], row["text"] or "")
        expected.append(
            (row["doc_id"], *split_fields, sha256(output), sha256(row["text"] or ""))
        )
    assert_same_rows(queries.infilling_texts(spark, any_dir), expected)


@pytest.mark.parametrize("unit", UNIT_BOUNDARY_FUNCTIONS)
def test_block_index_locates_every_unit_boundary(unit):
    texts = generate_edge_case_texts(40)
    units_per_text = [re.findall(UNIT_PATTERNS[unit], text) for text in texts]
    index = BlockIndex(
        pa.array(texts).cast(pa.large_binary()), UNIT_BOUNDARY_FUNCTIONS[unit]
    )
    assert index.unit_counts().tolist() == list(map(len, units_per_text))
    for count in range(max(map(len, units_per_text)) + 1):
        prefixes = ["".join(units[:count]) for units in units_per_text]
        offsets = index.locate(np.minimum(count, index.unit_counts()))
        assert list(zip(*offsets)) == [
            (len(prefix.encode()), len(prefix)) for prefix in prefixes
        ]


@pytest.mark.parametrize("unit", UNIT_BOUNDARY_FUNCTIONS)
def test_edge_case_texts_split_on_unit_boundaries_and_round_trip(spark, unit):
    texts = generate_edge_case_texts(1500)
    result_df = fill_in_middle(make_text_df(spark, texts), unit=unit).withColumn(
        "restored", restore_text()
    )
    assert_same_rows(
        result_df,
        [
            (doc_id, text, *transform(doc_id, text, unit), text)
            for doc_id, text in enumerate(texts)
        ],
    )
    assert physical_plan(result_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in physical_plan(result_df)


def test_null_and_empty_texts_are_not_transformed(spark):
    result_df = fill_in_middle(make_text_df(spark, [None, ""])).drop("doc_id", "text")
    assert_same_rows(result_df, [(0, "plain", None, None, "")] * 2)


def test_sentinel_tokens_and_rates_are_configurable(spark):
    sentinels = SentinelTokens("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    docs_df = add_conflicting_columns(
        make_text_df(spark, ["a <P> b"] * 30), "form", "output", "cuts"
    )
    result_df = fill_in_middle(
        docs_df, percent=100, spm_percent=100, markers=sentinels, seed=7
    )
    assert_same_rows(
        result_df.select("form", restore_text(markers=sentinels)),
        [("spm", "a <P> b")] * 30,
    )
    assert_extra_columns_preserved(result_df)


@pytest.mark.parametrize(
    "markers",
    [("##", "<S>", "<M>"), ("<P>", ">S", "<M>"), ("<P>", "<P>", "<M>"), ("", "S", "M")],
)
def test_rejects_ambiguous_sentinel_tokens(markers):
    with pytest.raises(ValueError, match="overlap"):
        SentinelTokens(*markers)
