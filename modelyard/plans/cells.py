"""Build cell graphs from tissue samples and run graph networks on their gene expression."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from modelyard.functions.arrays import is_finite_vector
from modelyard.models.graph_network import (
    EPOCHS,
    convolve,
    fit_complete_graph_autoencoder,
)
from modelyard.models.networks import DenseNetwork
from modelyard.operators.graphs import build_complete_edges, build_neighbour_edges
from modelyard.runtime import new_scratch_path, create_small_df
from modelyard.sources.network_files import save_network
from modelyard.sources.releases import new_release
from modelyard.sources.tables import read_table

CELL_KEY = ("sample_id", "cell_no")
NUM_GENES = 50
LAYER_SIZES = (NUM_GENES, 8, NUM_GENES)


def is_valid_cell() -> Column:
    """Check that a cell has a finite expression level for every gene."""
    return is_finite_vector(col("expression"), NUM_GENES)


def run_cell_autoencoder(
    cells: DataFrame, output_dir: str, epochs: int = EPOCHS
) -> DataFrame:
    """Train a single graph autoencoder on gene expression, treating each sample as a complete graph.

    Publishes invalid rows as ``unusable_cells``, the trained ``network``, and a ``loss_log`` with one row per epoch.
    """
    spark = cells.sparkSession
    with new_release(spark, output_dir) as release:
        release.write("unusable_cells", cells.filter(~is_valid_cell()))
        valid_cells = cells.filter(is_valid_cell())
        initial_network = DenseNetwork.sine(LAYER_SIZES)
        network, losses = fit_complete_graph_autoencoder(
            valid_cells, "sample_id", "expression", initial_network, epochs
        )
        save_network(release, "network", network)
        return release.write(
            "loss_log",
            create_small_df(spark, enumerate(losses), "epoch int, loss double"),
        )


def cell_autoencoder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the cell autoencoder and return the loss per epoch."""
    return run_cell_autoencoder(
        read_table(spark, data_dir, "tumor_cells"),
        new_scratch_path(spark, "cell-autoencoder"),
    )


def cell_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge list of each sample's fully connected cell graph."""
    edges = build_complete_edges(read_table(spark, data_dir, "tumor_cells"), *CELL_KEY)
    return edges.toDF("sample_id", "src_cell", "dst_cell")


def cell_contact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's contact edges in both directions, excluding self-loops. Either cell may list the contact."""
    edges = build_neighbour_edges(
        read_table(spark, data_dir, "tumor_cells"), *CELL_KEY, "contacts"
    )
    return edges.filter(col("src") != col("dst")).toDF(
        "sample_id", "src_cell", "dst_cell"
    )


def graph_convolution(
    spark: SparkSession, data_dir: str, network: DenseNetwork | None = None
) -> DataFrame:
    """Propagate gene expression over the contact graph of valid cells. Pass trained weights as ``network``."""
    cells = read_table(spark, data_dir, "tumor_cells").filter(is_valid_cell())
    edges = build_neighbour_edges(cells, *CELL_KEY, "contacts")
    return convolve(
        cells,
        edges,
        *CELL_KEY,
        "expression",
        network or DenseNetwork.sine(LAYER_SIZES, bias=0.1)
    )
