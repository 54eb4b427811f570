"""Offline Q-learning and policy evaluation from the logged transitions of gridworld agents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by

from modelyard.operators.action_values import (
    evaluate_policies,
    compute_pooled_q_values,
    replay_runs,
    compute_win_rates,
)
from modelyard.runtime import new_scratch_path
from modelyard.sources.releases import new_release
from modelyard.sources.tables import read_table


def run_q_learning(transitions: DataFrame, output_dir: str) -> DataFrame:
    """Publish each run's Q-values and greedy action per state as the ``policy`` table."""
    with new_release(transitions.sparkSession, output_dir) as release:
        return release.write("policy", replay_runs(transitions))


def _read_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transitions")


def q_learning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Q-values and greedy policy learned from each run's own transitions."""
    return run_q_learning(
        _read_transitions(spark, data_dir), new_scratch_path(spark, "policies")
    )


def greedy_policy_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll out each run's greedy policy using only that run's logged transitions, and return the outcome."""
    transitions = _read_transitions(spark, data_dir)
    return evaluate_policies(replay_runs(transitions), transitions)


def pooled_q_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one Q-table per map, learned from all its runs in 30 sweeps."""
    return compute_pooled_q_values(_read_transitions(spark, data_dir))


def episode_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each run's episodes whose last logged step has reward 1."""
    final_rewards = (
        _read_transitions(spark, data_dir)
        .groupBy("run_id", "episode")
        .agg(max_by("reward", "step").alias("reward"))
    )
    return compute_win_rates(final_rewards, "run_id", "n_episodes")
