"""Deterministic pseudorandom values derived only from a seed and a row key.

Unlike ``rand`` and ``sample``, these do not change with partitioning or task retries, so results are
reproducible on any cluster. Values for different ``keys`` are independent; add a literal key to get a
second random stream for the same rows.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    cos,
    lit,
    log,
    shiftrightunsigned,
    sqrt,
    transform,
    xxhash64,
)

from modelyard.functions.arrays import index_range

DEFAULT_SEED = 42


def random_bits(*keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed 64-bit integer. Sorting by it randomizes the row order."""
    return xxhash64(lit(seed), *keys)


def random_uniform(*keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniformly distributed double in ``[0, 1)``."""
    return shiftrightunsigned(random_bits(*keys, seed=seed), 11) * 2.0**-53


def uniform_vector(size: int, *keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return an array of ``size`` independent uniform samples."""
    return transform(
        index_range(size), lambda index: random_uniform(*keys, index, seed=seed)
    )


def normal_vector(size: int, *keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return an array of ``size`` independent standard normal samples, using the Box-Muller transform."""

    def sample_normal(index: Column) -> Column:
        radius = sqrt(-2.0 * log(1.0 - random_uniform(*keys, index, lit(1), seed=seed)))
        return radius * cos(math.tau * random_uniform(*keys, index, lit(2), seed=seed))

    return transform(index_range(size), sample_normal)
