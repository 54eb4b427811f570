"""Test the therapy catalogue, target rewards and recommendation policy."""

import numpy as np
import pytest

from modelyard.models.baselines import rotating_recommender
from modelyard.plans import therapies, therapies_sql
from modelyard.sources.releases import get_latest_release
from modelyard.sources.tables import read_table
from tests.helpers import assert_same_rows, make_raw_df, to_sorted_rows

EXACT_QUERIES = {
    therapies.target_catalogue_job: therapies_sql.CATALOGUE_SQL,
    therapies.target_counts: therapies_sql.TARGET_COUNTS_SQL,
    therapies.target_rewards: therapies_sql.TARGET_REWARDS_SQL,
    therapies.category_codes: therapies_sql.CATEGORY_CODES_SQL,
    therapies.target_shapley_values: therapies_sql.ROTATION_SHAPLEY_VALUES_SQL,
}

# The drugs, targets and diseases are synthetic test data.
THERAPY_ROWS = [
    (1, None, "T1", "In Clinical Trials", "Phase III", "gloom"),
    (2, "amab", "T1", "approved", "Phase II", "gloom"),
    (3, "bmab", "T2", "Approved", " ", "gloom"),
    (4, "cmab", "T3", "Approved", None, "gloom"),
    (5, "dmab", "T4", "Withdrawn", "Phase III", "malaise"),
]


@pytest.mark.parametrize("query", EXACT_QUERIES)
def test_query_matches_reference_sql(spark, data_dir, sql, query):
    assert_same_rows(query(spark, data_dir), sql(EXACT_QUERIES[query]))


def test_approx_target_counts_are_within_tolerance(spark, data_dir, sql):
    estimates = to_sorted_rows(therapies.target_counts_approx(spark, data_dir))
    for estimate, exact in zip(
        estimates, to_sorted_rows(sql(therapies_sql.TARGET_COUNTS_SQL)), strict=True
    ):
        assert (
            estimate[:2] == exact[:2]
            and abs(estimate[2] - exact[2]) <= 0.05 * exact[2] + 2
        )


def test_rewards_match_hand_computed_values(spark):
    rewards_df = therapies.compute_target_rewards(
        therapies.build_catalogue(make_raw_df(spark, "therapy_targets", THERAPY_ROWS))
    )
    assert to_sorted_rows(rewards_df.select("target_protein", "reward")) == [
        ("T1", 0.6),
        ("T2", 1.0),
        ("T4", 0.8),
    ]


def test_missing_column_raises_before_writing_output(spark, tmp_path):
    raw_df = make_raw_df(spark, "therapy_targets", THERAPY_ROWS).drop(
        "phase", "disease"
    )
    with pytest.raises(ValueError, match="'phase'"):
        therapies.run_target_catalogue(raw_df, f"{tmp_path}/out")
    assert not list(tmp_path.iterdir())


def test_report_counts_all_input_rows_with_custom_headers(spark, tmp_path):
    headers = ["Target (name)", "Status/Stage", "Ph.", "Disease"]
    raw_df = make_raw_df(spark, "therapy_targets", THERAPY_ROWS).toDF(
        "row_id", "drug", *headers
    )
    therapies.run_target_catalogue(
        raw_df, str(tmp_path), dict(zip(headers, therapies.REQUIRED_COLUMNS.values()))
    )
    report = get_latest_release(spark, str(tmp_path)).read_json("report")
    assert report == {"kept_rows": 4, "dropped_rows": 1, "targets": 3}


def test_policy_improves_reward_and_attributions_sum_to_centered_log_probs(
    spark, data_dir, tmp_path
):
    raw_df = read_table(spark, data_dir, "therapy_targets")
    top_ranked = (
        therapies.run_therapy_recommendation(raw_df, str(tmp_path))
        .where("rank = 1")
        .toPandas()
    )
    release = get_latest_release(spark, str(tmp_path))
    reward_curve = release.read_json("policy")["expected_reward_by_step"]
    assert (
        reward_curve == sorted(reward_curve)
        and reward_curve[-1] > reward_curve[0] + 0.1
    )

    candidates = release.read("candidates").toPandas()
    by_disease = candidates.groupby("disease")
    np.testing.assert_allclose(by_disease.probability.sum(), 1)
    centered_log_probs = by_disease.probability.transform(
        lambda probs: np.log(probs) - np.log(probs).mean()
    )
    np.testing.assert_allclose(
        candidates.filter(like="phi_").sum(axis=1), centered_log_probs, atol=1e-9
    )
    assert top_ranked.reward.mean() > 0.97 * by_disease.reward.max().mean()


def test_attribution_summary_reports_mean_absolute_shapley_values(
    spark, data_dir, tmp_path
):
    raw_df = read_table(spark, data_dir, "therapy_targets")
    mean_abs_values = (
        therapies.run_catalogue_attribution(raw_df, rotating_recommender, str(tmp_path))
        .toPandas()
        .abs()
        .mean()
    )
    expected = [
        (0, "target_protein", mean_abs_values.phi_target),
        (1, "approval_status", mean_abs_values.phi_status),
    ]
    assert_same_rows(get_latest_release(spark, str(tmp_path)).read("summary"), expected)
