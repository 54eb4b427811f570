"""Tests for text feature extraction and profiling."""

import math
import re
import sys
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, trim

from modelyard.functions.matrices import to_matrix
from modelyard.functions.text import tokens
from modelyard.models.sentiment import SentimentModel
from modelyard.operators.terms import approx_term_counts
from modelyard.operators.text_features import (
    ColumnRule,
    FeatureRule,
    with_custom_features,
    with_style_features,
)
from modelyard.plans import essays, essays_sql
from modelyard.runtime import create_small_df
from tests.helpers import (
    assert_same_rows,
    physical_plan,
    make_raw_df,
    to_sorted_rows,
    make_sql_runner,
    write_tables,
)

EXACT_QUERIES = {
    essays.label_distribution: essays_sql.LABEL_DISTRIBUTION_SQL,
    essays.clean_text: essays_sql.CLEANED_TEXT_SQL,
    essays.linguistic_features: essays_sql.STYLE_FEATURES_SQL,
    essays.custom_features: essays_sql.VOCABULARY_FEATURES_SQL,
    essays.tfidf: essays_sql.TFIDF_WEIGHTS_SQL,
    essays.embed_text: essays_sql.HASHED_EMBEDDINGS_SQL,
    essays.term_frequency: essays_sql.TERM_FREQUENCY_SQL,
    essays.vocabulary_presence: essays_sql.VOCABULARY_PRESENCE_SQL,
    essays.sentiment_model_fit: essays_sql.SENTIMENT_MODEL_SQL,
    essays.sentiment_score: essays_sql.SENTIMENT_SCORES_SQL,
    essays.class_mean_diff: essays_sql.CLASS_MEAN_DIFF_SQL,
    essays.class_box_stats: essays_sql.BOX_STATS_SQL,
    essays.class_histograms: essays_sql.HISTOGRAMS_SQL,
    essays.class_pair_density: essays_sql.PAIR_DENSITY_SQL,
    essays.feature_correlations: essays_sql.FEATURE_CORRELATIONS_SQL,
    essays.label_correlation: essays_sql.LABEL_CORRELATION_SQL,
}


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, sql, query):
    assert_same_rows(query(spark, data_dir), sql(EXACT_QUERIES[query]))


@pytest.mark.parametrize(
    "query", [essays.linguistic_features, essays.tfidf, essays.vocabulary_presence]
)
def test_query_handles_texts_without_terms(spark, tmp_path, query):
    input_dir = write_tables(
        spark,
        tmp_path,
        essays=[(1, None, 0), (2, "?!", 1)],
        reviews=[(1, "pos", "...")],
    )
    assert_same_rows(
        query(spark, input_dir), make_sql_runner(input_dir)(EXACT_QUERIES[query])
    )


def test_style_features_match_known_values(spark):
    cases = {
        "However, I might go (maybe); ok? Yes.": (
            31,
            7,
            25 / 7,
            2.5,
            1,
            2,
            1,
            1,
            0.0,
            1,
            2,
        ),
        "a b. c. ": (6, 3, 1.0, math.sqrt(2 / 3), 0, 0, 0, 0, 0.0, 0, 0),
        "Don't\nre-do\xa0we": (12, 3, 10 / 3, 0.0, 0, 0, 0, 0, 0.0, 1, 0),
        "¿Été🙂?": (5, 1, 5.0, 0.0, 1, 0, 0, 0, 0.0, 0, 0),
        "...": (0, 0, 0.0, None, 0, 0, 0, 0, 0.0, 0, 0),
        " ": (1, 0, None, 0.0, 0, 0, 0, 0, 0.0, 0, 0),
        None: (0, 0, 0.0, 0.0, 0, 0, 0, 0, 0.0, 0, 0),
    }
    features_df = with_style_features(
        make_raw_df(spark, "essays", enumerate(cases)), SentimentModel([], [], 0.0)
    )
    assert_same_rows(
        features_df.drop("text", "label"),
        [(n, *row) for n, row in enumerate(cases.values())],
    )


def test_style_features_avoid_python_udfs_and_shuffles(spark, data_dir):
    essays_df = spark.read.parquet(f"{data_dir}/essays.parquet")
    plan = physical_plan(
        with_style_features(essays_df, SentimentModel(["good"], [1.0], 0.0))
    )
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    ("reviews", "expected"),
    [
        ([("pos", "Good"), ("neg", "bad"), ("unrated", "bad")], [0.8, -0.8, 0.0]),
        (
            [("pos", "the good"), ("pos", "the"), ("neg", "the")],
            [0.3333333333, -0.2, -0.2],
        ),
        ([("neg", "bad")], [-1.0, -1.0, -1.0]),
        ([("pos", None), ("neg", "!")], [0.0, 0.0, 0.0]),
        ([], [0.0, 0.0, 0.0]),
    ],
)
def test_sentiment_scores_match_known_values(spark, reviews, expected):
    model = SentimentModel.fit(
        create_small_df(spark, reviews, "category string, text string")
    )
    essays_df = make_raw_df(
        spark, "essays", enumerate(["good GOOD other", "bad", None])
    )
    assert_same_rows(
        model.transform(essays_df, tokens("text")).select("essay_id", "sentiment"),
        enumerate(expected),
    )


def test_failing_rule_returns_fallback_value(spark):
    rules = [
        FeatureRule("number", int, "int", -1),
        ColumnRule("native", trim, "int", -2),
        FeatureRule("mistyped", lambda text: text, "double"),
        FeatureRule("letters", list, "array<string>", []),
    ]
    features_df = with_custom_features(
        make_raw_df(spark, "essays", enumerate(["12", "x", None])), "text", rules
    )
    expected = [
        (0, 12, 12, None, ["1", "2"]),
        (1, -1, -2, None, ["x"]),
        (2, -1, -2, None, []),
    ]
    assert to_sorted_rows(features_df.drop("text", "label")) == expected


def test_feature_matrix_standardizes_style_tfidf_and_embedding_features(
    spark, data_dir, sql
):
    styles = (
        sql(f"{essays_sql.STYLE_FEATURES_SQL} ORDER BY essay_id")
        .to_pandas()
        .set_index("essay_id")
    )
    weights = sql(essays_sql.TFIDF_WEIGHTS_SQL).to_pandas()
    weights = weights.pivot(index="essay_id", columns="term_index", values="weight")
    embeddings = to_matrix(
        sql(f"{essays_sql.HASHED_EMBEDDINGS_SQL} ORDER BY essay_id")["embedding"]
    )
    raw = np.hstack(
        [styles.to_numpy(float), weights.reindex(styles.index).fillna(0), embeddings]
    )
    stddevs = np.nanstd(raw, axis=0)
    expected = np.nan_to_num(
        (raw - np.nanmean(raw, axis=0)) / np.where(stddevs > 0, stddevs, 1)
    )
    actual = to_matrix(
        essays.scaled_feature_matrix(spark, data_dir)
        .toArrow()
        .sort_by("essay_id")["features"]
    )
    assert actual.shape[1] == 495
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_approx_quartiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, sql
):
    values = sql(
        f"SELECT feature, label, list(v) FROM ({essays_sql.STYLE_VALUES_SQL}) WHERE v NOTNULL GROUP BY ALL"
    )
    groups = {
        (feature, label): np.array(observed)
        for feature, label, observed in to_sorted_rows(values)
    }
    estimates = essays.class_quartiles_approx(spark, data_dir).collect()
    assert len(estimates) == 22
    for feature, label, n, *quartiles in estimates:
        observed = groups[feature, label]
        assert n == len(observed)
        for quantile, value in zip((0.25, 0.5, 0.75), quartiles):
            min_rank = np.sum(observed < value - 1e-9) + 1
            max_rank = np.sum(observed <= value + 1e-9)
            assert (
                min_rank <= max_rank
                and min_rank - 1 - n / 100 <= quantile * n <= max_rank + 1 + n / 100
            )


def test_saturated_sketch_undercounts_within_error_bound(spark):
    terms = np.random.default_rng(0).zipf(1.2, (30_000, 4)).astype(str)
    exact_counts = Counter(terms.ravel())
    tokens_df = create_small_df(
        spark, zip(terms.tolist()), "tokens array<string>"
    ).repartition(2)
    estimates = dict(
        approx_term_counts(tokens_df, col("tokens"), tracked=200).collect()
    )
    assert 200 <= len(estimates) <= 400 and set(estimates) <= set(exact_counts)
    assert all(
        0 <= count - estimates.get(term, 0) <= terms.size / 200
        for term, count in exact_counts.items()
    )


def test_top_terms_are_exact_below_sketch_capacity(spark, data_dir, sql):
    exact_sql = f"SELECT term, occurrences AS estimated_count FROM ({essays_sql.TERM_FREQUENCY_SQL})"
    assert_same_rows(
        essays.top_terms_approx(spark, data_dir),
        sql(f"{exact_sql} WHERE vocabulary_rank NOTNULL"),
    )


def test_sample_and_split_preserve_input_rows(spark, data_dir, sql):
    assert_same_rows(essays.essay_sample(spark, data_dir), sql("FROM essays"))
    split_df = essays.essay_train_test_split(spark, data_dir)
    assert_same_rows(split_df.drop("split"), sql("SELECT essay_id, label FROM essays"))
    assert split_df.where("split = 'test'").count() == math.ceil(split_df.count() / 5)


def test_large_table_is_downsampled(spark, tmp_path):
    input_dir = write_tables(
        spark,
        tmp_path,
        essays=[(essay_id, str(essay_id), 0) for essay_id in range(12_000)],
    )
    rows = essays.essay_sample(spark, input_dir).collect()
    assert len(rows) == len(set(rows)) == 8000 and all(
        row.text == str(row.essay_id) for row in rows
    )
    assert abs(np.mean([row.essay_id for row in rows]) - 6000) < 100


def test_column_rules_avoid_python_udfs(spark, data_dir):
    assert "Python" not in physical_plan(essays.custom_features(spark, data_dir))
