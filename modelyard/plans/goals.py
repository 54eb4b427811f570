"""Expand requested goals by backward chaining over the rule base. Duplicate goals are expanded only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.operators.joins import lookup
from modelyard.operators.rules import MAX_DEPTH, RuleBase, simplify_goal_trees
from modelyard.runtime import new_scratch_path
from modelyard.sources.releases import new_release
from modelyard.sources.tables import read_requests, read_table


def _extract_goals(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", col("text").alias("goal")).dropna()


def run_goal_trees(
    requests: DataFrame, rules: DataFrame, output_dir: str, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Build the simplified AND/OR goal tree for each request's ``text`` and publish the result as ``goal_trees``.

    Expansion stops at cycles and at ``max_depth``; ``was_cut`` flags the truncated trees.
    """
    goals = _extract_goals(requests)
    trees = simplify_goal_trees(RuleBase(rules).levels(goals, max_depth))
    with new_release(requests.sparkSession, output_dir) as release:
        return release.write("goal_trees", lookup(goals, trees, ["goal"]).drop("goal"))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_requests(spark, data_dir, "goal"), read_table(
        spark, data_dir, "logic_rules"
    )


def goal_tree_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each goal's tree rendered as text."""
    return run_goal_trees(
        *_read_inputs(spark, data_dir), new_scratch_path(spark, "goal-trees")
    )


def rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rules whose conclusion matches each goal, with their variable bindings and subgoals."""
    requests, rules = _read_inputs(spark, data_dir)
    return (
        RuleBase(rules)
        .match(_extract_goals(requests).withColumnRenamed("goal", "statement"))
        .drop("statement")
    )


def expand_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each goal's unsimplified tree as one row per statement, with its path from the root."""
    requests, rules = _read_inputs(spark, data_dir)
    goals = _extract_goals(requests)
    return lookup(goals, RuleBase(rules).expand(goals), ["goal"]).drop("goal")


def reachable_subgoals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement reachable from a goal within ten steps, with its distance and whether it is a base fact."""
    requests, rules = _read_inputs(spark, data_dir)
    goals = _extract_goals(requests)
    return lookup(goals, RuleBase(rules).reachable(goals), ["goal"]).drop("goal")
