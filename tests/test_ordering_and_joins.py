"""Tests for the join, ordering and sampling operators that avoid data skew and single-partition sorts."""

from collections import Counter
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    lit,
    repeat,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from modelyard.operators import ordering, sampling
from modelyard.operators.joins import BitmapKeyFilter, LookupTable, lookup
from modelyard.runtime import create_small_df
from tests.helpers import physical_plan, to_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return 600 rows, where a third share one hot key and a few have a null key."""
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 50 != 1, (col("id") % 41).cast("string")
    )
    return spark.range(0, 600, 1, 5).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, without_broadcasts, how):
    dim_df = create_small_df(
        spark,
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("unused", 5)],
        "key string, value int",
    )
    assert to_sorted_rows(lookup(skewed, dim_df, ["key"], how)) == to_sorted_rows(
        skewed.join(dim_df, "key", how)
    )


def test_salting_spreads_hot_key_across_all_partitions(skewed, without_broadcasts):
    joined_df = lookup(skewed, skewed.groupBy("key").count(), ["key"]).withColumn(
        "task", spark_partition_id()
    )
    rows_per_partition = Counter(
        row.task for row in joined_df.collect() if row.key == "hot"
    )
    assert len(rows_per_partition) == 4 and max(rows_per_partition.values()) < 100


def test_lookup_table_is_broadcast_or_salted_by_measured_size(spark, skewed):
    def make_lookup_table(payload_size):
        payload = array(struct(repeat(lit("x"), col("id") * 0 + payload_size)))
        return LookupTable(
            spark.range(20).select(col("id").cast("string").alias("key"), payload),
            ["key"],
        )

    assert "_salt" not in physical_plan(make_lookup_table(10).join(skewed))
    assert make_lookup_table(1_000_000).size_in_bytes > 20_000_000
    assert "_salt" in physical_plan(make_lookup_table(1_000_000).join(skewed))


def test_running_totals_carry_across_block_boundaries(skewed, without_broadcasts):
    totals_df = ordering.with_running_totals(
        skewed.select("id"), [desc("id")], {"total": col("id") % 7}
    )
    ids = range(599, -1, -1)
    assert to_sorted_rows(totals_df) == to_sorted_rows(
        zip(ids, accumulate(n % 7 for n in ids))
    )
    assert "SinglePartition" not in physical_plan(totals_df)


def test_rows_are_numbered_within_groups(skewed, without_broadcasts):
    non_null_df = skewed.dropna()
    key_counts, expected = Counter(), []
    for row_id, key in sorted(non_null_df.collect()):
        expected.append((row_id, key, key_counts[key]))
        key_counts[key] += 1
    assert to_sorted_rows(
        ordering.with_row_numbers(non_null_df, ["id"], "place", ["key"])
    ) == to_sorted_rows(expected)
    by_block_df = ordering.with_row_numbers(
        non_null_df, ["id"], "place", ["key"], block=floor(col("id") / 32)
    )
    assert to_sorted_rows(by_block_df) == to_sorted_rows(expected)
    assert ordering.with_row_numbers(non_null_df.limit(0), ["id"], "place").isEmpty()


@pytest.mark.parametrize("k", [3, 1100])
def test_top_per_group_returns_top_k_rows(spark, k):
    df = spark.range(0, 5000, 1, 3).withColumn("large", col("id") > 1)
    expected = [
        (1, False, 1),
        (0, False, 2),
        *((5000 - rank, True, rank) for rank in range(1, k + 1)),
    ]
    assert to_sorted_rows(
        ordering.top_per_group(df, ["large"], [desc("id")], k)
    ) == to_sorted_rows(expected)


def test_cumulative_lists_span_multiple_blocks(skewed):
    rows = ordering.top_k_per_group(skewed, ["key"], "id", "id", "so_far").collect()
    ids_by_key = {
        key: sorted(row.id for row in rows if row.key == key)
        for key in {row.key for row in rows}
    }
    assert len(rows) == 600
    assert all(
        row.so_far == [n for n in ids_by_key[row.key] if n <= row.id] for row in rows
    )


def test_cumulative_lists_for_large_group_span_multiple_partitions(spark):
    df = ordering.top_k_per_group(
        spark.range(1000).withColumn("key", lit(1)), ["key"], "id", "id", "so_far"
    )
    partition_ids = (
        df.filter(col("so_far") == sequence(lit(0), "id"))
        .select(spark_partition_id())
        .collect()
    )
    assert len(partition_ids) == 1000 and len(set(partition_ids)) == 4


@pytest.mark.parametrize("size", [0, 1, 12_345, 29_999, 30_000, 40_000])
def test_sample_size_is_exact_regardless_of_partitioning(spark, size):
    samples = [
        sampling.sample_exact(spark.range(0, 30_000, 1, partitions), "id", size)
        for partitions in (1, 7)
    ]
    assert "Exchange" not in physical_plan(samples[0])
    first, second = (sorted(sample.toArrow()["id"].to_pylist()) for sample in samples)
    assert first == second and len(first) == min(size, 30_000)
    assert not size or abs(np.mean(np.array(first) < 15_000) - 0.5) < 3 / np.sqrt(
        len(first)
    )


@pytest.mark.parametrize(
    ("rows", "held_out"), [(0, 0), (1, 1), (15, 3), (35, 7), (36, 8)]
)
def test_random_split_holds_out_one_fifth(spark, rows, held_out):
    assert (
        sampling.random_split(spark.range(rows), "id").filter("split = 'test'").count()
        == held_out
    )


def test_random_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="not unique"):
        sampling.random_split(
            spark.range(4).select(lit(1).alias("id")), "id", Fraction(1, 2)
        )


def test_groups_are_sampled_evenly(skewed):
    group_sizes = Counter(row.key for row in skewed.collect())
    sample = sampling.sample_per_group(skewed, ["key"], "id", 10).collect()
    assert Counter(row.key for row in sample) == {
        key: min(size, 10) for key, size in group_sizes.items()
    }
    assert max(row.id for row in sample if row.key == "hot") > 100


def test_each_epoch_is_an_independent_permutation(spark):
    batches = [
        to_sorted_rows(
            sampling.epoch_batches(spark.range(0, 1000, 1, parts), "id", 3, 16)
        )
        for parts in (1, 6)
    ]
    assert batches[0] == batches[1]
    assert all(batch_no == position // 16 for _, _, position, batch_no in batches[0])
    positions = np.array(
        [position for _, _, position, _ in sorted(batches[0])]
    ).reshape(3, 1000)
    assert (np.sort(positions) == np.arange(1000)).all()
    assert np.abs(
        np.corrcoef([*positions, np.arange(1000)]) - np.eye(4)
    ).max() < 5 / np.sqrt(1000)


@pytest.mark.parametrize(("words", "most_strangers"), [(1 << 19, 5), (4, 9000)])
def test_key_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most_strangers
):
    monkeypatch.setattr("modelyard.operators.joins.FILTER_WORDS", words)
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS id")
    splits = BitmapKeyFilter(df.filter("id IS NULL OR id < 1000"), ["id"]).split(df)
    candidate_ids, rejected_ids = (
        {row.id for row in split_df.collect()} for split_df in splits
    )
    assert {None, *range(1, 1000)} <= candidate_ids and len(
        candidate_ids
    ) <= 1000 + most_strangers
    assert (
        len(candidate_ids) + len(rejected_ids)
        == len(candidate_ids | rejected_ids)
        == 10_000
    )
