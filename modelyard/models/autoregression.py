"""Linear autoregressive models for one-step-ahead forecasting, fitted globally or per series."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from modelyard.models.training import TrainingSet, product_sums, solve_least_squares
from modelyard.operators.timeseries import (
    WINDOWS_PER_SEGMENT,
    LagWindows,
    unpack_windows,
)

RIDGE_PENALTY = 1e-3
# Singular values below this fraction of the largest are treated as rounding noise.
RANK_TOLERANCE = 1e-11
FACTORS_PER_MERGE = 256
SPLITS = ("train", "test")


@dataclass(frozen=True)
class Autoregression:
    """A forecaster that computes a weighted sum of the lagged inputs, oldest first, plus an intercept."""

    coefficients: list[float]
    intercept: float

    @classmethod
    def fit(cls, windows: LagWindows, ridge: float = RIDGE_PENALTY) -> "Autoregression":
        """Fit by least squares on the training windows of all series, in one pass.

        The target is the change from the last input, so the ridge penalty shrinks toward a last-value forecast.
        """
        length = windows.length
        zero_sums = product_sums(np.empty((0, length)), np.empty(0))

        def compute_batch_sums(batch: pa.RecordBatch) -> np.ndarray:
            matrices = unpack_windows(batch["train"], length)
            return sum(
                (
                    product_sums(matrix[:, :-1], matrix[:, -1] - matrix[:, -2])
                    for matrix in matrices
                ),
                zero_sums,
            )

        sums = TrainingSet(windows.runs().select("train")).sum_batches(
            compute_batch_sums, empty=zero_sums
        )
        *coefficients, intercept = solve_least_squares(sums, ridge).ravel().tolist()
        coefficients[-1] += 1.0
        return cls(coefficients, intercept)

    def __call__(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        return {"output": (inputs * self.coefficients).sum(axis=1) + self.intercept}

    def output(self, inputs: Column) -> Column:
        """Return the forecast as a column expression."""
        return (
            sum(inputs[i] * weight for i, weight in enumerate(self.coefficients))
            + self.intercept
        )


def _merge_factors(
    batches: Iterator[pa.RecordBatch], width: int
) -> dict[str, tuple[int, np.ndarray]]:
    """Merge triangular QR factors, returning the total window count and the combined factor for each split."""
    merged = dict.fromkeys(SPLITS, (0, np.zeros((width, width))))
    for record in (row for batch in batches for row in batch.to_pylist()):
        (count, factor), next_factor = merged[record["split"]], np.zeros((width, width))
        next_factor[np.triu_indices(width)] = np.frombuffer(record["factor"])
        merged[record["split"]] = count + record["n"], (
            np.linalg.qr(np.vstack([factor, next_factor]), "r")
            if count
            else next_factor
        )
    return merged


def _build_factor_row(
    key: dict[str, pa.Array], part: int, split: str, count: int, factor: np.ndarray
) -> pa.RecordBatch:
    width = factor.shape[1]
    upper_triangle = np.pad(factor, ((0, width - len(factor)), (0, 0)))[
        np.triu_indices(width)
    ]
    return pa.record_batch(
        {
            **key,
            "part": [part],
            "split": [split],
            "n": [count],
            "factor": [upper_triangle.tobytes()],
        }
    )


def fit_per_series(windows: LagWindows) -> DataFrame:
    """Fit a least-squares model for each series that has training windows, and report its MSE on both splits.

    Each segment is reduced to the triangular QR factor of its windows, which preserves all sums of squares. The
    factors of a series are merged by tree reduction, so no task processes more than a few hundred of them.
    """
    key = windows.key
    length = windows.length
    width = windows.length + 2
    key_field = f"{key} {windows.segments.schema[key].dataType.simpleString()}"
    factor_schema = f"{key_field}, part bigint, split string, n bigint, factor binary"

    def factorize_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segment in (
            batch[i : i + 1] for batch in batches for i in range(len(batch))
        ):
            for split in SPLITS:
                for matrix in unpack_windows(segment[split], length):
                    factor = np.linalg.qr(
                        np.column_stack([np.ones(len(matrix)), matrix]), mode="r"
                    )
                    yield _build_factor_row(
                        {key: segment[key]},
                        segment["part"][0].as_py(),
                        split,
                        len(matrix),
                        factor,
                    )

    def merge_group(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for split, (count, factor) in _merge_factors(batches, width).items():
            if count:
                yield _build_factor_row(
                    {key: pa.array(group_key[:1])},
                    group_key[1].as_py(),
                    split,
                    count,
                    factor,
                )

    def solve_series(
        group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged = _merge_factors(batches, width)
        train_count, train_factor = merged["train"]
        if train_count:
            solution = np.linalg.lstsq(
                train_factor[:, :-1], train_factor[:, -1], rcond=RANK_TOLERANCE
            )[0]
            fields = {
                "n_train": [train_count],
                "intercept": solution[:1],
                "coefficients": [solution[1:]],
            }
            for split, (count, factor) in merged.items():
                squared_error = np.sum((factor[:, :-1] @ solution - factor[:, -1]) ** 2)
                fields[f"{split}_mse"] = pa.array(
                    [squared_error / count if count else None], pa.float64()
                )
            yield pa.record_batch({key: pa.array(group_key), **fields})

    segments = windows.runs().withColumn(
        "part", floor(col("first_window") / WINDOWS_PER_SEGMENT)
    )
    factors, [max_part] = (
        segments.mapInArrow(factorize_segments, factor_schema),
        segments.agg(F.max("part")).first(),
    )
    while max_part := (max_part or 0) // FACTORS_PER_MERGE:
        regrouped = factors.withColumn("part", floor(col("part") / FACTORS_PER_MERGE))
        factors = regrouped.groupBy(key, "part").applyInArrow(
            merge_group, factor_schema
        )
    model_fields = "n_train bigint, intercept double, coefficients array<double>, train_mse double, test_mse double"
    return factors.groupBy(key).applyInArrow(
        solve_series, f"{key_field}, {model_fields}"
    )
