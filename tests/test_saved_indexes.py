"""Tests for the persisted keyword index and product-quantized vector index."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import length

from modelyard.functions.matrices import to_matrix
from modelyard.models.quantizer import ProductQuantizer
from modelyard.models.vector_cells import Cells
from modelyard.operators.vector_index import Effort, VectorIndex
from modelyard.plans import vectors
from modelyard.sources.releases import get_latest_release
from modelyard.sources.tables import read_table
from tests.helpers import make_raw_df, to_sorted_rows, read_raw_rows, write_tables

JAN = datetime(2024, 1, 1)
FEB = datetime(2024, 2, 1)


def assert_index_invariants(result_df, ids, originals):
    """Check code consistency, reconstruction error, neighbor ordering, exact distances and recall."""
    table = result_df.toArrow().sort_by("vec_id")
    codes = to_matrix(table["code"], int)
    decoded = to_matrix(table["decoded"])
    assert (
        table["vec_id"].to_pylist() == ids
        and codes.shape[1] == 16
        and 0 <= codes.min() <= codes.max() < 256
    )
    for subspace_codes, subvectors in zip(codes.T, np.split(decoded, 16, axis=1)):
        assert len(
            np.unique(np.column_stack([subspace_codes, subvectors]), axis=0)
        ) == len(set(subspace_codes))
    assert (
        np.square(decoded - originals).sum()
        <= 0.2 * np.square(originals - originals.mean(axis=0)).sum() + 1e-9
    )

    hits = []
    for i, row in enumerate(table.select(["neighbor_ids", "distances"]).to_pylist()):
        distances, indices = np.linalg.norm(
            originals - originals[i], axis=1
        ), np.searchsorted(ids, row["neighbor_ids"])
        assert len(set(indices) - {i}) == len(indices) == min(4, len(ids) - 1)
        assert row["distances"] == pytest.approx(distances[indices], rel=1e-12)
        assert list(indices) == sorted(
            indices, key=lambda j: (round(distances[j], 9), j)
        )
        hits += list(distances[indices] <= np.sort(distances)[len(indices)] + 1e-9)
    assert sum(hits) >= 0.9 * len(hits)


def test_compressed_index_on_sample_data(spark, larger_dir):
    rows = sorted(
        read_raw_rows(larger_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    ids = [row["vec_id"] for row in rows]
    originals = np.array([row["embedding"] for row in rows])
    assert_index_invariants(
        vectors.compressed_index_job(spark, larger_dir), ids, originals
    )


@pytest.mark.parametrize("count", [1, 3, 900])
def test_compressed_index_handles_small_inputs_duplicates_and_outliers(
    spark, tmp_path, count
):
    originals = (
        np.random.default_rng(0)
        .normal(size=(count, 64))
        .astype(np.float32)
        .astype(float)
    )
    originals[2::3], originals[100:101] = originals[0], 2.0**20
    invalid_rows = [(-1, None), (-2, [1.0]), (-3, [np.nan] * 64)]
    input_dir = write_tables(
        spark, tmp_path, embeddings=[*enumerate(originals.tolist()), *invalid_rows]
    )
    assert_index_invariants(
        vectors.compressed_index_job(spark, input_dir), list(range(count)), originals
    )


def test_empty_input_produces_empty_index(spark, tmp_path):
    assert (
        to_sorted_rows(
            vectors.compressed_index_job(
                spark, write_tables(spark, tmp_path, embeddings=[])
            )
        )
        == []
    )


def test_lookup_on_clustered_index_probes_few_cells_without_refitting(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("modelyard.operators.vector_index.VECTORS_PER_CELL", 100)
    rng = np.random.default_rng(1)
    points = (
        np.tile(rng.normal(size=(100, 64)), (31, 1)) + rng.normal(0, 0.2, (3100, 64))
    ).astype(np.float32)
    query_df, corpus_df = (
        make_raw_df(spark, "embeddings", enumerate(part.tolist()))
        for part in np.split(points, [100])
    )
    vectors.run_vector_index(corpus_df, f"{tmp_path}/index")
    index = VectorIndex.load(get_latest_release(spark, f"{tmp_path}/index"))
    assert index.effort.probes <= 3 < 20 < len(index.cells.centres)
    assert to_sorted_rows(index.codes.select(length("code")).distinct()) == [(16,)]

    for cls, method_name in [
        (ProductQuantizer, "fit"),
        (Cells, "fit"),
        (Effort, "needed"),
    ]:
        monkeypatch.delattr(cls, method_name)
    results = vectors.run_vector_lookup(
        query_df, f"{tmp_path}/index", f"{tmp_path}/out"
    ).collect()
    true_neighbors = [
        np.linalg.norm(points[100:] - query, axis=1).argsort()[:4]
        for query in points[:100]
    ]
    assert (
        len(results) == 400
        and sum(row.neighbor_id in true_neighbors[row.vec_id] for row in results)
        >= 0.95 * 400
    )
