"""Test cell graphs against SQL references and graph convolution against a dense matrix implementation."""

import math
from collections import defaultdict

import numpy as np
import pytest

from modelyard.plans import cells, cells_sql
from modelyard.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    sine_matrix,
    make_sql_runner,
    read_raw_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Write edge-case data: a star graph, an isolated cell, and cells with invalid expression values or contacts."""
    expression = np.random.default_rng(0).random((310, 50)).tolist()
    star_rows = [
        (1, cell_no, expression[cell_no], [0, 0, cell_no, None, 999, 301])
        for cell_no in range(300)
    ]
    invalid_rows = [
        (1, 301, [math.nan] * 50, [1]),
        (1, 302, expression[0][:49], [1]),
        (1, 303, [None] * 50, None),
        (3, 0, None),
    ]
    other_rows = [
        (2, 0, expression[300], None),
        (4, -1, expression[301], [2**31 - 1]),
        (4, 2**31 - 1, expression[302], []),
    ]
    return write_tables(
        spark,
        tmp_path_factory.mktemp("cells"),
        tumor_cells=star_rows + invalid_rows + other_rows,
    )


def load_valid_samples(input_dir):
    samples = defaultdict(list)
    for cell in read_raw_rows(input_dir, "tumor_cells"):
        if (
            len(expression := np.array(cell["expression"] or [], dtype=float)) == 50
            and np.isfinite(expression).all()
        ):
            samples[cell["sample_id"]].append(cell)
    return samples


def test_complete_graph_edges(spark, odd_dir):
    assert_same_rows(
        cells.cell_graph_edges(spark, odd_dir),
        make_sql_runner(odd_dir)(cells_sql.COMPLETE_CELL_GRAPH_SQL),
    )


@pytest.mark.parametrize("source", ["data_dir", "odd_dir"])
def test_contact_edges(spark, request, source):
    input_dir = request.getfixturevalue(source)
    assert_same_rows(
        cells.cell_contact_edges(spark, input_dir),
        make_sql_runner(input_dir)(cells_sql.CONTACT_EDGES_SQL),
    )


def dense_convolution(input_dir):
    for sample_id, sample_cells in load_valid_samples(input_dir).items():
        contacts = np.array(
            [
                [b["cell_no"] in (a["contacts"] or []) for b in sample_cells]
                for a in sample_cells
            ]
        )
        adjacency = contacts | contacts.T | np.eye(len(sample_cells), dtype=bool)
        degrees = adjacency.sum(axis=1)
        norm_adjacency = adjacency / np.sqrt(np.outer(degrees, degrees))
        hidden = np.maximum(
            norm_adjacency
            @ [cell["expression"] for cell in sample_cells]
            @ sine_matrix(50, 8)
            + 0.1,
            0,
        )
        for cell, degree, output in zip(
            sample_cells,
            degrees.tolist(),
            norm_adjacency @ hidden @ sine_matrix(8, 50) + 0.1,
        ):
            yield sample_id, cell["cell_no"], degree, output


def test_convolution_matches_dense_reference(spark, data_dir):
    assert_same_rows(
        cells.graph_convolution(spark, data_dir), dense_convolution(data_dir)
    )


def test_convolution_handles_high_degree_node(spark, odd_dir, without_broadcasts):
    assert_same_rows(
        cells.graph_convolution(spark, odd_dir), dense_convolution(odd_dir)
    )
