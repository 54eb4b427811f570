"""One-step-ahead forecasting with MLlib gradient-boosted regression trees."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from modelyard.functions.matrices import MatrixModel, score_vectors, to_vectors
from modelyard.functions.randomness import DEFAULT_SEED
from modelyard.models.tree_tables import TreeTable
from modelyard.operators.timeseries import LagWindows, unpack_windows
from modelyard.runtime import new_scratch_path, get_checkpoint_dir
from modelyard.sources.releases import Release

NUM_TREES = 20
MAX_DEPTH = 4
STEP_SIZE = 0.1
MAX_BINS = 64
# Prices are mostly noise, so leaves with fewer windows than this would overfit.
MIN_LEAF_WINDOWS = 50
RECENT_STEPS = 5


def extract_window_features(inputs: np.ndarray) -> np.ndarray:
    """Compute each window's features: last value, recent differences, offsets from reference levels, and volatility.

    The reference levels are the means of the last 4, 16, ... and all inputs, the minimum and the maximum.
    Volatility is the sum of the absolute recent differences.
    """
    newest_first = inputs.T[::-1]
    length = inputs.shape[1]
    last = newest_first[0]
    recent = newest_first[: RECENT_STEPS + 1]
    diffs = recent[:-1] - recent[1:]
    spans = [
        *(4**power for power in range(1, length.bit_length()) if 4**power < length),
        length,
    ]
    levels = [
        *(sum(newest_first[:span]) / span for span in spans),
        inputs.min(axis=1),
        inputs.max(axis=1),
    ]
    volatility = sum(np.abs(diffs), np.zeros(len(inputs)))
    return np.column_stack(
        [last, *diffs, *(last - level for level in levels), volatility]
    )


@dataclass(frozen=True)
class BoostedForecaster:
    """Gradient-boosted ``trees`` that predict the change from the last of ``length`` inputs.

    Trees cannot extrapolate beyond the range of their training targets. Predicting the change lets them follow a
    series to levels not seen in training.
    """

    trees: GBTRegressionModel
    length: int

    @classmethod
    def fit(
        cls,
        windows: LagWindows,
        num_trees: int = NUM_TREES,
        max_depth: int = MAX_DEPTH,
        step_size: float = STEP_SIZE,
    ) -> "BoostedForecaster":
        """Fit with squared-error loss on the training windows of all series. Requires at least one window."""
        length = windows.length

        def build_examples(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for matrix in (
                matrix
                for batch in batches
                for matrix in unpack_windows(batch["train"], length)
            ):
                features = to_vectors(extract_window_features(matrix[:, :-1]))
                yield pa.record_batch(
                    {"features": features, "label": matrix[:, -1] - matrix[:, -2]}
                )

        train_df = (
            windows.runs()
            .select("train")
            .mapInArrow(build_examples, "features array<double>, label double")
        )
        # Ensure a checkpoint directory is set: MLlib uses it to truncate the lineage of its residuals.
        get_checkpoint_dir(train_df.sparkSession)
        tree_params = {
            "maxDepth": max_depth,
            "maxBins": MAX_BINS,
            "minInstancesPerNode": MIN_LEAF_WINDOWS,
        }
        booster = GBTRegressor(
            lossType="squared",
            maxIter=num_trees,
            stepSize=step_size,
            seed=DEFAULT_SEED,
            **tree_params,
        )
        return cls(
            booster.fit(
                train_df.withColumn("features", array_to_vector(col("features")))
            ),
            length,
        )

    def matrix_model(self, spark: SparkSession) -> MatrixModel:
        """Return a function, runnable on executors, that computes the scaled forecast for each row of an input matrix."""
        self.trees.save(path := new_scratch_path(spark, "boosted-trees"))
        table = TreeTable.load(spark, path, array("prediction"))
        weights = self.trees.treeWeights

        def forecast(inputs: np.ndarray) -> np.ndarray:
            tree_predictions = table.leaf_values(extract_window_features(inputs))
            return inputs[:, -1] + sum(
                weight * prediction[:, 0]
                for weight, prediction in zip(weights, tree_predictions)
            )

        return forecast

    def with_output(self, df: DataFrame, name: str = "output") -> DataFrame:
        """Add the scaled forecast for each row's ``inputs``."""
        return df.withColumn(
            name, score_vectors(self.matrix_model(df.sparkSession), "inputs")
        )

    def save(self, release: Release) -> None:
        """Save the forecaster for :meth:`load`."""
        self.trees.save(release.path("boosted_trees"))
        release.write_json("boosted_inputs", self.length)

    @classmethod
    def load(cls, release: Release) -> "BoostedForecaster":
        """Load a forecaster written by :meth:`save`."""
        return cls(
            GBTRegressionModel.load(release.path("boosted_trees")),
            release.read_json("boosted_inputs"),
        )
