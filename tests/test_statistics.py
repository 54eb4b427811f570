"""Tests for metrics, profiling, scalers and table summaries against known expected values."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col
from modelyard.operators import profiling, tabular
from modelyard.runtime import create_small_df
from tests.helpers import assert_same_rows, to_sorted_rows


def make_scores_df(spark, *rows):
    return create_small_df(spark, rows, "label int, score double")


def test_box_stats_match_numpy_when_one_value_dominates(spark, without_broadcasts):
    values = np.append(
        np.random.default_rng(0).standard_cauchy(400).round(1), np.zeros(203)
    )
    rows = [*((0, float(value)) for value in values), (0, None), (1, 7.0)]
    q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
    inliers = values[
        (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
    ]
    expected = [
        ("x", 0, 603, q1, median, q3, inliers.min(), inliers.max(), 603 - len(inliers)),
        ("x", 1, 1, 7.0, 7.0, 7.0, 7.0, 7.0, 0),
    ]
    assert_same_rows(
        profiling.class_box_stats(
            create_small_df(spark, rows, "label int, x double"), ["x"]
        ),
        expected,
    )


@pytest.fixture
def odd_features(spark):
    rows = [
        (0, 1.0, 0.1, None, None),
        (0, 2.0, 0.1, 5.0, None),
        (1, 3.0, 0.1, 3.0, None),
        (1, 5.0, 0.1, None, None),
    ]
    return create_small_df(
        spark, rows * 3, "label int, x double, flat double, gaps double, none double"
    ).repartition(5)


def test_correlations_use_complete_pairs_and_skip_constants(odd_features):
    feature_cols = odd_features.columns[1:]
    matrix = {
        (a, b): (n, r)
        for a, b, n, r in profiling.correlation_matrix(
            odd_features, feature_cols
        ).collect()
    }
    assert len(matrix) == 16
    assert matrix["x", "gaps"] == matrix["gaps", "x"] == (6, pytest.approx(-1))
    assert (matrix["flat", "flat"], matrix["x", "flat"], matrix["x", "none"]) == (
        (12, None),
        (12, None),
        (0, None),
    )
    assert (
        profiling.correlation_matrix(odd_features.limit(0), feature_cols)
        .filter("n = 0")
        .count()
        == 16
    )
    ranks = {
        row.feature: row.rank
        for row in profiling.label_correlation(odd_features, feature_cols).collect()
    }
    assert ranks == {"gaps": 1, "x": 2, "flat": 3, "none": 4}


def test_histograms_handle_constant_and_null_features(odd_features):
    expected = [
        ("x", 0, 0, 1.0, 3.0, 6),
        ("x", 1, 1, 3.0, 5.0, 6),
        ("flat", 0, 0, 0.1, 0.1, 6),
        ("flat", 1, 0, 0.1, 0.1, 6),
    ]
    assert_same_rows(
        profiling.class_histograms(odd_features, ["x", "flat", "none"], bins=2),
        expected,
    )
    density_df = profiling.class_pair_density(
        odd_features, ["x", "gaps", "none"], bins=2
    )
    assert to_sorted_rows(density_df) == [
        ("x", "gaps", 0, 0, 1, 3),
        ("x", "gaps", 1, 1, 0, 3),
    ]


def test_category_codes_use_sort_order_and_indexes_use_first_seen_order(
    spark, without_broadcasts
):
    df = create_small_df(
        spark,
        enumerate(["b", "a", "b", None, "", "𝒳", "\uffff", "B"]),
        "n int, v string",
    )
    encoded_df = tabular.with_category_codes(df, {"v": "code"})
    assert [row.code for row in sorted(encoded_df.collect())] == [
        3,
        2,
        3,
        -1,
        0,
        5,
        4,
        1,
    ]
    assert to_sorted_rows(tabular.first_seen_index(df.limit(3), "v", "n", "index")) == [
        ("a", 1),
        ("b", 0),
    ]


def test_modes_break_ties_by_smallest_value(spark):
    rows = [
        (1, "b", "z"),
        (1, "a", "z"),
        (1, None, "a"),
        (1, None, None),
        (2, "c", None),
    ]
    modes_df = tabular.group_modes(
        create_small_df(spark, rows, "k int, x string, y string"), "k", ["x", "y"]
    )
    assert to_sorted_rows(modes_df) == [(1, "a", "z"), (2, "c", None)]


def test_exact_and_approx_distinct_counts(spark):
    df = spark.range(200_000).select(
        (col("id") % 2).alias("g"), (col("id") % 70_001).cast("string").alias("v")
    )
    expected = [(0, 100_000, 70_001), (1, 100_000, 70_001), (None, 200_000, 70_001)]
    assert to_sorted_rows(tabular.distinct_counts(df, "g", "v")) == expected
    for estimate, exact in zip(
        to_sorted_rows(tabular.approx_distinct_counts(df, "g", "v")), expected
    ):
        assert estimate[:2] == exact[:2] and math.isclose(
            estimate[2], exact[2], rel_tol=0.04
        )
    for count_fn in (tabular.distinct_counts, tabular.approx_distinct_counts):
        assert to_sorted_rows(count_fn(df.limit(0), "g", "v")) == [(None, 0, 0)]


def test_small_groups_are_dropped(spark):
    df = create_small_df(spark, [("a", 1), ("a", 2), ("b", 3)], "g string, n int")
    assert to_sorted_rows(tabular.filter_by_group_size(df, ["g"], 2)) == [
        ("a", 1),
        ("a", 2),
    ]
