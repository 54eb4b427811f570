"""Reproducible samples, splits and batches of exact sizes."""

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, lit, pmod, when

from modelyard.functions.arrays import index_range
from modelyard.functions.randomness import DEFAULT_SEED, random_bits
from modelyard.operators.ordering import shuffle_rows, top_per_group

TEST_FRACTION = Fraction(1, 5)

NUM_SAMPLING_BUCKETS = 4096
MAX_DRAWS = 10


def exact_sample_condition(
    df: DataFrame, key: str, size_fn: Callable[[int], int], seed: int = DEFAULT_SEED
) -> Column:
    """Return a predicate that selects exactly ``size_fn(n)`` of the n rows, uniformly at random.

    Rows are hashed into 4,096 buckets. Whole buckets are selected in order while they fit in the sample, and the
    first bucket that does not fit is rehashed in the next pass. Each pass reads only ``key`` and collects one
    count per bucket; the rows themselves are never shuffled or sorted. ``key`` must be unique.
    """
    is_selected = lit(False)
    is_candidate = lit(True)
    remaining = None
    for draw in range(MAX_DRAWS):
        bucket = pmod(
            random_bits(lit("choose"), lit(draw), key, seed=seed), NUM_SAMPLING_BUCKETS
        )
        counts = sorted(df.filter(is_candidate).groupBy(bucket).count().collect())
        if remaining is None:
            remaining = size_fn(sum(count for _, count in counts))
        boundary = NUM_SAMPLING_BUCKETS
        for bucket_id, count in counts:
            if count > remaining:
                boundary = bucket_id
                break
            remaining -= count
        is_selected |= is_candidate & (bucket < boundary)
        if remaining == 0 or boundary == NUM_SAMPLING_BUCKETS:
            return is_selected
        is_candidate &= bucket == boundary
    raise ValueError(f"cannot choose an exact number of rows: {key} is not unique")


def sample_exact(
    df: DataFrame, key: str, size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or return all rows if there are fewer."""
    return df.filter(exact_sample_condition(df, key, lambda _: size, seed))


def split_label(
    df: DataFrame,
    key: str,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> Column:
    """Label exactly ``ceil(test_fraction * n)`` random rows 'test' and the rest 'train', as a function of ``key``."""
    is_test = exact_sample_condition(
        df, key, lambda row_count: math.ceil(test_fraction * row_count), seed
    )
    return when(is_test, "test").otherwise("train")


def random_split(
    df: DataFrame,
    key: str,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column with each row's :func:`split_label`."""
    return df.withColumn("split", split_label(df, key, test_fraction, seed))


def sample_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    key: str,
    size: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``size`` rows per group without replacement (all rows of smaller groups), with a 1-based ``draw_no``."""
    return top_per_group(
        df, group_cols, [random_bits(*group_cols, key, seed=seed), key], size, "draw_no"
    )


def batch_number(position: Column | str, batch_size: int) -> Column:
    """Return the batch index for a row position. The last batch may be incomplete."""
    position = col(position) if isinstance(position, str) else position
    return floor(position / batch_size)


def epoch_batches(
    df: DataFrame, key: str, epochs: int, batch_size: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Repeat each row once per ``epoch``, adding a ``position`` that is reshuffled every epoch and its ``batch_no``."""
    repeated = df.select(explode(index_range(epochs)).alias("epoch"), "*")
    shuffled = shuffle_rows(repeated, key, "position", ["epoch"], seed)
    return shuffled.withColumn("batch_no", batch_number("position", batch_size))
