"""Softmax policy over candidate actions, trained on their known rewards."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, log

from modelyard.operators.joins import lookup
from modelyard.runtime import materialize

TRAINING_STEPS = 5
STEP_SIZE = 2.0


@dataclass(frozen=True)
class SoftmaxPolicy:
    """A policy with probabilities proportional to ``evidence * exp(weights @ features)`` within each ``context``.

    Each candidate row has the context, the features, a positive ``evidence`` count and a ``reward``.
    With zero weights, the policy matches the empirical distribution given by ``evidence``.
    """

    context: str
    weights: dict[str, float]

    @classmethod
    def fit(
        cls,
        candidates: DataFrame,
        context: str,
        features: Sequence[str],
        num_steps: int = TRAINING_STEPS,
    ) -> tuple["SoftmaxPolicy", list[float]]:
        """Fit by natural policy gradient (Kakade, 2001). Return the policy and the expected reward before each step.

        All rewards are known, so each step is an exact aggregation and needs no simulation.
        """
        variables = [*features, "reward"]
        aggregated = materialize(
            candidates.groupBy(context, *variables).agg(
                F.sum("evidence").alias("evidence")
            )
        )
        weights, rewards = np.zeros(len(features)), []
        for _ in range(0 if aggregated.isEmpty() else num_steps):
            reward, covariance = cls(
                context, dict(zip(features, weights.tolist()))
            )._moments(aggregated, variables)
            weights += (
                STEP_SIZE
                * np.linalg.lstsq(
                    covariance[:-1, :-1], covariance[:-1, -1], rcond=1e-9
                )[0]
            )
            rewards.append(reward)
        return cls(context, dict(zip(features, weights.tolist()))), rewards

    def _odds(self) -> Column:
        return col("evidence") * exp(
            sum(weight * col(name) for name, weight in self.weights.items())
        )

    def _moments(
        self, candidates: DataFrame, variables: Sequence[str]
    ) -> tuple[float, np.ndarray]:
        """Return the expected reward and the variables' covariance matrix under the policy, averaged over contexts."""

        def mean(expr: str) -> str:
            return f"sum(odds * {expr}) / sum(odds)"

        covariances = [
            f"{mean(f'{a} * {b}')} - {mean(a)} * {mean(b)}"
            for a in variables
            for b in variables
        ]
        agg_exprs = [
            F.expr(moment).alias(f"m{index}")
            for index, moment in enumerate([mean("reward"), *covariances])
        ]
        per_context = (
            candidates.withColumn("odds", self._odds())
            .groupBy(self.context)
            .agg(*agg_exprs)
        )
        reward, *flat_covariance = (
            per_context.drop(self.context).groupBy().avg().first()
        )
        # Round off floating-point error so that a constant variable has exactly zero covariance.
        return reward, np.reshape(flat_covariance, (len(variables), -1)).round(12)

    def transform(self, candidates: DataFrame) -> DataFrame:
        """Add each candidate's ``probability`` and feature attributions: ``phi_evidence`` and ``phi_<feature>``.

        The attributions are exact Shapley values of the log-odds, relative to the context's average candidate.
        """
        terms = {
            "evidence": log("evidence"),
            **{name: weight * col(name) for name, weight in self.weights.items()},
        }
        term_means = [avg(term).alias(f"_mean_{name}") for name, term in terms.items()]
        context_stats = candidates.groupBy(self.context).agg(
            F.sum(self._odds()).alias("_all_odds"), *term_means
        )
        return lookup(candidates, context_stats, [self.context]).select(
            *candidates.columns,
            (self._odds() / col("_all_odds")).alias("probability"),
            *[
                (term - col(f"_mean_{name}")).alias(f"phi_{name}")
                for name, term in terms.items()
            ],
        )
