"""Load the therapy catalogue, compute target rewards, and recommend targets for each disease."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    when,
)

from modelyard.models.baselines import rotating_recommender
from modelyard.models.policy import SoftmaxPolicy
from modelyard.operators import explanation, tabular
from modelyard.operators.joins import lookup
from modelyard.operators.ordering import top_per_group
from modelyard.runtime import materialize, new_scratch_path
from modelyard.sources.releases import new_release
from modelyard.sources.tables import read_table, table_path

# Required source columns, mapped to their catalogue column names.
REQUIRED_COLUMNS = {
    "target_antigens": "target_protein",
    "approved_or_in_trials": "approval_status",
    "phase": "clinical_trial_phase",
    "disease": "disease",
}

# Reward tiers as (name, column, value, reward). The first matching tier applies, falling back to BASE_REWARD.
REWARD_TIERS = (
    ("approved", "modal_status", "Approved", 1.0),
    ("phase_three", "modal_phase", "Phase III", 0.8),
    ("phase_two", "modal_phase", "Phase II", 0.6),
)
BASE_REWARD = 0.4

RECOMMENDATIONS_PER_DISEASE = 3


def build_catalogue(
    raw_df: DataFrame, columns: Mapping[str, str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Rename columns to the catalogue schema and drop incomplete rows. Fails if a required column is missing."""
    return tabular.drop_incomplete(
        tabular.conform_columns(raw_df, columns), list(columns.values())
    )


def compute_target_rewards(catalogue: DataFrame) -> DataFrame:
    """Return each target's most frequent status and phase, and the corresponding ``reward``."""
    modes = tabular.group_modes(
        catalogue, "target_protein", ["approval_status", "clinical_trial_phase"]
    )
    tier_rewards = [
        when(col(column) == value, reward) for _, column, value, reward in REWARD_TIERS
    ]
    reward = coalesce(*tier_rewards, lit(BASE_REWARD))
    return modes.toDF("target_protein", "modal_status", "modal_phase").withColumn(
        "reward", reward
    )


def run_target_catalogue(
    raw_df: DataFrame, output_dir: str, columns: Mapping[str, str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Publish the complete rows as ``catalogue``, with a ``report`` of row counts and distinct targets.

    Nothing is written if a required column is missing.
    """
    entries = build_catalogue(raw_df, columns)
    with new_release(raw_df.sparkSession, output_dir) as release:
        catalogue = release.write("catalogue", entries)
        num_valid, num_targets = catalogue.agg(
            count("*"), count_distinct("target_protein")
        ).first()
        release.write_json(
            "report",
            {
                "kept_rows": num_valid,
                "dropped_rows": raw_df.count() - num_valid,
                "targets": num_targets,
            },
        )
    return catalogue


def run_therapy_recommendation(
    raw_df: DataFrame, output_dir: str, top_k: int = RECOMMENDATIONS_PER_DISEASE
) -> DataFrame:
    """Train a policy that recommends targets for each disease, with feature attributions.

    The policy uses each target's catalogue frequency for the disease as a prior and shifts toward targets
    with higher rewards. Publishes the ``policy`` with its learning curve, all ``candidates`` with their
    probabilities and attributions, and the ``top_k`` most probable ``recommendations`` per disease.
    """
    catalogue = build_catalogue(raw_df)
    evidence_counts = catalogue.groupBy("disease", "target_protein").agg(
        count("*").alias("evidence")
    )
    features = {
        name: (col(column) == value).cast("double")
        for name, column, value, _ in REWARD_TIERS
    }
    candidates = materialize(
        lookup(
            evidence_counts, compute_target_rewards(catalogue), ["target_protein"]
        ).withColumns(features)
    )
    policy, reward_history = SoftmaxPolicy.fit(candidates, "disease", list(features))
    with new_release(raw_df.sparkSession, output_dir) as release:
        release.write_json(
            "policy",
            {"weights": policy.weights, "expected_reward_by_step": reward_history},
        )
        scored = release.write(
            "candidates", policy.transform(candidates).drop(*features)
        )
        top_targets = top_per_group(
            scored, ["disease"], [desc("probability"), "target_protein"], top_k
        )
        return release.write(
            "recommendations",
            top_targets.select("disease", "rank", *scored.drop("disease").columns),
        )


def run_catalogue_attribution(
    raw_df: DataFrame, model: explanation.Model, output_dir: str
) -> DataFrame:
    """Attribute a model's output for every catalogue entry to the entry's target and approval status.

    ``model`` takes ``target_code`` and ``status_code`` as features. Publishes the exact Shapley values as
    ``attributions`` and their mean absolute values as ``summary``.
    """
    code_cols = {"target_protein": "target_code", "approval_status": "status_code"}
    encoded = tabular.with_category_codes(
        build_catalogue(raw_df).select("row_id", *code_cols), code_cols
    )
    shapley_values = explanation.exact_shapley_values(
        encoded, list(code_cols.values()), model
    ).select(
        "row_id",
        "prediction",
        "base_value",
        col("phi_target_code").alias("phi_target"),
        col("phi_status_code").alias("phi_status"),
    )
    with new_release(raw_df.sparkSession, output_dir) as release:
        attributions = release.write("attributions", shapley_values)
        contributions = array("phi_target", "phi_status")
        release.write(
            "summary",
            explanation.mean_absolute_contributions(
                attributions, contributions, list(code_cols)
            ),
        )
    return attributions


def _read_therapy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "therapy_targets")


def target_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the catalogue of complete entries."""
    # Infer the schema from the files, since a declared schema would silently fill a missing column with nulls.
    raw_df = spark.read.parquet(table_path(data_dir, "therapy_targets"))
    return run_target_catalogue(raw_df, new_scratch_path(spark, "catalogue"))


def therapy_recommendation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the learned policy's top three targets for each disease, with their attributions."""
    return run_therapy_recommendation(
        _read_therapy_targets(spark, data_dir),
        new_scratch_path(spark, "recommendations"),
    )


def target_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries and distinct targets per disease. The row with a null disease holds the grand total."""
    counts = tabular.distinct_counts(
        build_catalogue(_read_therapy_targets(spark, data_dir)),
        "disease",
        "target_protein",
    )
    return counts.toDF("disease", "n_entries", "n_targets")


def target_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`target_counts`, but estimate the distinct target counts from sketches."""
    counts = tabular.approx_distinct_counts(
        build_catalogue(_read_therapy_targets(spark, data_dir)),
        "disease",
        "target_protein",
    )
    return counts.toDF("disease", "n_entries", "estimated_targets")


def target_rewards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every target with its action index and reward."""
    catalogue = build_catalogue(_read_therapy_targets(spark, data_dir))
    actions = tabular.first_seen_index(catalogue, "target_protein", "row_id", "action")
    return actions.join(compute_target_rewards(catalogue), "target_protein")


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the target and approval status of every raw row as integer category codes."""
    code_cols = {
        "target_antigens": "target_code",
        "approved_or_in_trials": "status_code",
    }
    return tabular.with_category_codes(
        _read_therapy_targets(spark, data_dir).select("row_id", *code_cols), code_cols
    ).drop(*code_cols)


def target_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact Shapley values of the rotating baseline recommender for every catalogue entry."""
    return run_catalogue_attribution(
        _read_therapy_targets(spark, data_dir),
        rotating_recommender,
        new_scratch_path(spark, "attribution"),
    )
