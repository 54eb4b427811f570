import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from modelyard.llm import queries
from modelyard.llm.sharding import (
    METRIC_WEIGHTS,
    pack_shards,
    assign_bins_by_dot_product,
    write_shards,
)
from modelyard.runtime import create_small_df
from tests.helpers import assert_same_rows, read_raw_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_documents,
    make_text_df,
    add_conflicting_columns,
    write_corpus,
)

MANIFEST_SCHEMA = "doc_id bigint, group bigint, size bigint, tokens bigint"


def assert_contiguous_slots(assignments) -> None:
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_assigns_each_load_to_bin_with_highest_dot_product():
    loads = np.array([[1.0, 1], [0, 4], [5, 0]])
    capacity = np.array([[4.0, 5], [6, 2]])
    assert assign_bins_by_dot_product(loads, capacity).tolist() == [0, 0, 1]


def test_every_document_is_assigned_a_slot(spark, any_dir):
    contents = [
        (doc["doc_id"], (doc["text"] or "").encode())
        for doc in read_raw_rows(any_dir, "documents")
    ]
    assignments = queries.balanced_shards(spark, any_dir).toArrow()
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content), "bytes", None)
        for doc_id, content in contents
    ]
    assert_same_rows(
        assignments.select(["doc_id", "size", "text_crc32", "law", "grown_shard"]),
        expected,
    )
    assert set(assignments["shard"].to_pylist()) <= set(range(40))
    assert_contiguous_slots(assignments.to_pandas())


def test_shards_are_balanced_and_duplicates_are_colocated(spark, data_dir):
    assignments = queries.balanced_shards(spark, data_dir).toPandas()
    loads = (
        assignments.assign(rows=1).groupby("shard")[["size", "tokens", "rows"]].sum()
    )
    assert (
        len(loads) == 40
        and ((loads / loads.mean() - 1).abs().max() < [0.03, 0.1, 0.25]).all()
    )
    assert assignments.groupby("text_crc32").shard.nunique().max() == 1


def test_parallel_packing_balances_all_metrics_and_splits_only_oversized_groups(
    spark, without_broadcasts
):
    rng = np.random.default_rng(1)
    groups = np.concatenate(
        [np.zeros(3000, int), np.ones(300, int), rng.integers(2, 5000, 5700)]
    )
    sizes, tokens = rng.lognormal(5, 1, (2, len(groups))).astype(int).tolist()
    manifest = create_small_df(
        spark, zip(range(len(groups)), groups.tolist(), sizes, tokens), MANIFEST_SCHEMA
    )
    assignments = pack_shards(manifest, 7).toPandas()
    loads = (
        assignments.assign(rows=1).groupby("shard")[["size", "tokens", "rows"]].sum()
    )
    assert (loads / loads.mean() - 1).abs().max(axis=None) < 0.03
    shards_per_group = assignments.groupby("group").shard.nunique()
    assert shards_per_group[0] == 7 and shards_per_group.drop(0).max() == 1
    assert_contiguous_slots(assignments)
    assert_same_rows(
        pack_shards(manifest.repartition(3), 7), assignments.itertuples(index=False)
    )


def test_packing_handles_nulls_and_preserves_extra_columns(spark):
    manifest = create_small_df(
        spark,
        [(None, None, None, None), (1, None, -5, 0), (2, 2, 0, None), (3, 3, 0, 0)],
        MANIFEST_SCHEMA,
    )
    assignments = pack_shards(add_conflicting_columns(manifest, "shard", "slot"), 2)
    assert_same_rows(
        assignments.select("shard", "slot"), [(0, 0), (0, 1), (1, 0), (1, 1)]
    )
    assert_extra_columns_preserved(assignments)


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    docs = make_text_df(spark, [f"text {i}" for i in range(30)])
    manifest = docs.selectExpr(
        "doc_id", "text AS group", "length(text) AS size", "2 AS tokens"
    )
    write_shards(docs, pack_shards(manifest, 3), path := str(tmp_path / "shards"))
    assert_same_rows(spark.read.parquet(path).select("doc_id", "text"), docs)
    assert all(
        pq.read_table(f"{path}/shard={shard}")["slot"].to_pylist() == list(range(10))
        for shard in range(3)
    )


@pytest.mark.parametrize("copies", [40, 500])
def test_heavily_duplicated_short_text_is_colocated_without_size_skew(
    spark, data_dir, tmp_path, copies
):
    texts = [doc["text"] for doc in read_raw_rows(data_dir, "documents")] + [
        "Page not found"
    ] * copies
    corpus_dir = write_corpus(
        tmp_path,
        make_documents([(doc_id, text, None) for doc_id, text in enumerate(texts)]),
    )
    assignments = queries.balanced_shards(spark, corpus_dir).toPandas()
    sizes = assignments.groupby("shard")["size"].sum()
    assert assignments.groupby("text_crc32").shard.nunique().max() == 1
    assert len(sizes) == 40 and (sizes / sizes.mean() - 1).abs().max() < 0.03


def test_single_partition_packing_matches_sequential_reference(spark):
    rng = np.random.default_rng(2)
    groups = [
        (1, 9000, 7000),
        (2, 5000, 4000),
        *rng.integers([1, 1, 1], [4, 500, 400], (100, 3)).tolist(),
    ]
    totals = np.array(
        [(count * size, count * tokens, count) for count, size, tokens in groups]
    )
    loads = totals / (totals.sum(axis=0) / 5) * METRIC_WEIGHTS
    residuals = np.tile(METRIC_WEIGHTS, (5, 1)) * 1.0
    expected = [set() for _ in residuals]
    for group in sorted(range(len(loads)), key=lambda i: -np.linalg.norm(loads[i])):
        best_shard = max(range(5), key=lambda shard: residuals[shard] @ loads[group])
        residuals[best_shard] -= loads[group]
        expected[best_shard].add(group)

    rows = [
        (100 * group + i, group, *sizes)
        for group, (count, *sizes) in enumerate(groups)
        for i in range(count)
    ]
    assignments = pack_shards(
        create_small_df(spark, rows, MANIFEST_SCHEMA), 5
    ).toPandas()
    assert sorted(map(sorted, assignments.groupby("shard").group.unique())) == sorted(
        map(sorted, expected)
    )


@pytest.mark.parametrize("count", [0, 3])
def test_write_shards_handles_empty_input_and_conflicting_columns(
    spark, tmp_path, count
):
    docs = add_conflicting_columns(
        make_text_df(spark, ["text"] * count), "shard", "slot"
    )
    manifest = docs.selectExpr("doc_id", "doc_id AS group", "4 AS size", "1 AS tokens")
    write_shards(docs, pack_shards(manifest, 2), str(tmp_path / "shards"))
    assert (tmp_path / "shards" / "_SUCCESS").exists() and len(
        list(tmp_path.glob("shards/shard=*"))
    ) == min(count, 2)
    if count:
        assert_extra_columns_preserved(spark.read.parquet(str(tmp_path / "shards")))
