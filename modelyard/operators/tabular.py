"""Validation, deduplication, profiling and encoding of tabular data."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    struct,
    when,
    xxhash64,
)

from modelyard.operators.joins import lookup
from modelyard.operators.ordering import with_row_numbers

MISSING_CODE = -1
# 2^14 registers give distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def conform_columns(df: DataFrame, required: Mapping[str, str]) -> DataFrame:
    """Rename the ``required`` columns and keep all others. Raises ``ValueError`` on the first missing column."""
    for name in required:
        if name not in df.columns:
            raise ValueError(f"required column '{name}' is missing")
    return df.toDF(*[required.get(name, name) for name in df.columns])


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any ``required`` column. Blank strings do not count as missing."""
    return df.dropna(subset=list(required))


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    pick: Callable[[Column], Column] = F.max,
) -> DataFrame:
    """Keep one row per ``keys``: the greatest by ``order_by``, with ties broken by the remaining columns.

    Pass ``pick=F.min`` for the smallest. This is an aggregation, so duplicates are combined before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated = df.groupBy(*keys).agg(
        pick(struct(*order_by, *other_cols)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)


def filter_by_group_size(
    df: DataFrame, group_cols: Sequence[str], min_size: int
) -> DataFrame:
    """Keep the rows of groups that have at least ``min_size`` rows."""
    large_groups = (
        df.groupBy(*group_cols)
        .count()
        .filter(col("count") >= min_size)
        .select(*group_cols)
    )
    return lookup(df, large_groups, group_cols, "left_semi")


def value_distribution(df: DataFrame, column: str, count_col: str = "n") -> DataFrame:
    """Return the count and ``share`` of each non-null value."""
    counts = (
        df.filter(col(column).isNotNull())
        .groupBy(column)
        .agg(count("*").alias(count_col))
    )
    return counts.withColumn(
        "share", col(count_col) / counts.agg(F.sum(count_col)).scalar()
    )


def distinct_counts(df: DataFrame, group: str, column: str) -> DataFrame:
    """Return ``n_rows`` and the exact ``n_distinct`` of ``column`` per group, plus a total row with a null group."""

    def summarize(value_counts: DataFrame, *keys: str) -> DataFrame:
        row_count = coalesce(F.sum("count"), lit(0))
        return value_counts.groupBy(*keys).agg(
            row_count.alias("n_rows"), count(column).alias("n_distinct")
        )

    pair_counts = df.groupBy(group, column).count()
    overall = summarize(pair_counts.groupBy(column).agg(F.sum("count").alias("count")))
    return summarize(pair_counts, group).unionByName(overall, allowMissingColumns=True)


def approx_distinct_counts(df: DataFrame, group: str, column: str) -> DataFrame:
    """Approximate :func:`distinct_counts`. Each task shuffles only one HyperLogLog sketch per group."""
    hashed = when(col(column).isNotNull(), xxhash64(column))
    sketches = df.groupBy(group).agg(
        count("*").alias("n_rows"), hll_sketch_agg(hashed, SKETCH_BITS).alias("sketch")
    )
    overall = sketches.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        hll_union_agg("sketch").alias("sketch"),
    )
    combined = sketches.unionByName(overall, allowMissingColumns=True)
    return combined.select(
        group, "n_rows", hll_sketch_estimate("sketch").alias("n_distinct")
    )


def group_modes(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each column's most frequent non-null value per key, independently. Ties go to the smallest value.

    The columns must share a type.
    """
    unpivoted = df.unpivot(key, list(columns), "_column", "_value").filter(
        col("_value").isNotNull()
    )
    counts = unpivoted.groupBy(key, "_column", "_value").count()
    sort_key = struct(-col("count"), "_value")
    modes = [
        F.min(when(col("_column") == name, sort_key))["_value"].alias(name)
        for name in columns
    ]
    return counts.groupBy(key).agg(*modes)


def first_seen_index(
    df: DataFrame, column: str, order_col: str, output_col: str
) -> DataFrame:
    """Index the distinct values of ``column`` from 0, in order of first appearance by ``order_col``."""
    first_rows = df.groupBy(column).agg(F.min(order_col).alias("_first"))
    return with_row_numbers(first_rows, ["_first", column], output_col).drop("_first")


def with_category_codes(df: DataFrame, code_cols: Mapping[str, str]) -> DataFrame:
    """For each ``column: output_col``, add the value's index among the sorted distinct values. Nulls get -1."""
    encoded = df
    for column, output_col in code_cols.items():
        categories = df.select(column).filter(col(column).isNotNull()).distinct()
        encoded = lookup(
            encoded,
            with_row_numbers(categories, [column], output_col),
            [column],
            "left",
        )
    return encoded.select(*df.columns, *code_cols.values()).fillna(
        MISSING_CODE, list(code_cols.values())
    )
