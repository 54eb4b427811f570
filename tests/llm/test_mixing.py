from collections import Counter

import numpy as np
import pytest

from modelyard.llm import queries
from modelyard.llm.mixing import MixTarget, mix_sources, solve_exponent
from modelyard.runtime import create_small_df
from tests.helpers import assert_same_rows, read_raw_rows
from tests.llm.corpora import assert_extra_columns_preserved, add_conflicting_columns
from tests.llm.mix_by_hand import reference_mix

COUNTED_DOCS_SCHEMA = "doc_id bigint, text string, source string, n bigint"


def entropy(weights) -> float:
    probabilities = np.array(list(weights)) / sum(weights)
    return -probabilities @ np.log2(probabilities)


@pytest.mark.parametrize(
    ("target", "exponent"),
    [
        (MixTarget(entropy=entropy([9, 1]), max_epochs=100), 0.5),
        (MixTarget(entropy=1, max_epochs=8.2), 0.5),
        (MixTarget(entropy=5, max_epochs=100), 0),
        (MixTarget(entropy=0), 1),
        (MixTarget(max_epochs=1), 1),
    ],
)
def test_exponent_meets_entropy_target_or_epoch_limit(target, exponent):
    assert solve_exponent(
        np.array([8100.0, 100]), np.ones(2), 8200, target
    ) == pytest.approx(exponent, abs=1e-9)


def test_rejects_budget_exceeding_epoch_limit():
    with pytest.raises(ValueError, match="passes"):
        solve_exponent(np.array([10.0]), np.ones(1), 41, MixTarget())


def test_each_source_fills_its_token_budget(spark, any_dir):
    source_tokens = Counter()
    max_doc_tokens = Counter()
    sampled_tokens = Counter()
    for doc in read_raw_rows(any_dir, "documents"):
        source_tokens[doc["source"]] += (
            num_tokens := len((doc["text"] or "").encode().split())
        )
        max_doc_tokens[doc["source"]] = max(max_doc_tokens[doc["source"]], num_tokens)
    rows = queries.temperature_mix(spark, any_dir).collect()
    assert bool(rows) == bool(source_tokens) and all(
        0 <= row.mix_order <= 1 and row.epoch < 4 for row in rows
    )
    for row in rows:
        sampled_tokens[row.source] += row.tokens
    for source, size in source_tokens.items():
        budget = (
            source_tokens.total()
            * size ** rows[0].exponent
            / sum(n ** rows[0].exponent for n in source_tokens.values())
        )
        assert 0 <= round(budget) - sampled_tokens[source] < max_doc_tokens[source]


def test_downsamples_dominant_source_and_upsamples_small_sources_evenly(
    spark, without_broadcasts
):
    sources = ["hot"] * 900 + ["small"] * 70 + [None] * 30
    docs_df = create_small_df(
        spark,
        [(i, None, source, 5 + i % 11) for i, source in enumerate(sources)],
        COUNTED_DOCS_SCHEMA,
    )
    target = MixTarget(entropy=1.2, budget=12_000, max_epochs=10)
    mixed_pdf = mix_sources(docs_df, target, tokens="n").toPandas()
    by_source = mixed_pdf.fillna({"source": "null"}).groupby("source")
    assert entropy(by_source.weight.first()) == pytest.approx(1.2)
    assert (
        (by_source.tokens.sum() - 12_000 * by_source.weight.first())
        .between(-15.5, 0.5)
        .all()
    )
    epoch_counts = {
        source: group.groupby("doc_id").epoch.nunique() for source, group in by_source
    }
    assert set(epoch_counts["hot"]) == {1} and len(epoch_counts["hot"]) < 900
    assert (
        len(epoch_counts["null"]) == 30
        and epoch_counts["null"].min() > 1
        and np.ptp(epoch_counts["null"]) <= 1
    )
    assert (by_source.mix_order.median() - 0.5).abs().max() < 0.25
    assert_same_rows(
        mix_sources(docs_df.repartition(3), target, tokens="n"),
        mix_sources(docs_df, target, tokens="n"),
    )


def test_zero_token_sources_get_one_epoch_and_extra_columns_are_preserved(spark):
    docs_df = create_small_df(
        spark,
        [(1, None, "void", None), (2, "", "void", -3), (3, "a", "full", 4)],
        COUNTED_DOCS_SCHEMA,
    )
    mixed_df = mix_sources(
        add_conflicting_columns(docs_df, "epoch", "weight"), tokens="n"
    )
    assert_same_rows(
        mixed_df.select("doc_id", "epoch", "weight"),
        [(1, 0, 0.0), (2, 0, 0.0), (3, 0, 1.0)],
    )
    assert_extra_columns_preserved(mixed_df)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_query_matches_reference_implementation(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        (doc_id, epoch, mix_order)
        for mix_order, doc_id, epoch in reference_mix(
            read_raw_rows(data_dir, "documents")
        )
    ]
    assert_same_rows(
        queries.temperature_mix(spark, data_dir).select("doc_id", "epoch", "mix_order"),
        expected,
    )
