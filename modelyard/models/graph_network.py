"""A two-layer graph convolutional network (Kipf and Welling, 2017)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, transform, zip_with

from modelyard.functions.arrays import literal_array, total, vector_sum
from modelyard.functions.matrices import map_vectors, to_matrix
from modelyard.models.networks import DenseNetwork
from modelyard.models.training import Adam, TrainingSet
from modelyard.operators.graphs import propagate
from modelyard.runtime import materialize

EPOCHS = 50
LEARNING_RATE = 0.01


def convolve(
    nodes: DataFrame,
    edges: DataFrame,
    graph_col: str,
    node_col: str,
    features_col: str,
    network: DenseNetwork,
) -> DataFrame:
    """Return each node's ``degree`` and ``output`` after two GCN layers over symmetric edges with self-loops.

    Neighbour aggregation commutes with matrix multiplication, so the first weight matrix is applied before
    aggregating and the second after. Only the low-dimensional hidden vectors are shuffled.
    """
    (w1, b1), (w2, b2) = network.layers
    hidden_dim, edges = len(b1), materialize(edges)
    degrees = edges.groupBy(graph_col, col("dst").alias(node_col)).agg(
        count("*").alias("degree")
    )
    projected = nodes.select(
        graph_col, node_col, map_vectors(lambda x: x @ w1, features_col).alias("vector")
    )
    hidden = propagate(
        projected.join(degrees, [graph_col, node_col]),
        edges,
        graph_col,
        node_col,
        hidden_dim,
    )
    biases = literal_array(b1.tolist(), "double")
    activations = zip_with(
        "vector", biases, lambda value, bias: greatest(value + bias, lit(0.0))
    )
    aggregated = propagate(
        hidden.withColumn("vector", activations), edges, graph_col, node_col, hidden_dim
    )
    output = map_vectors(lambda x: x @ w2 + b2, "vector")
    return aggregated.select(graph_col, node_col, "degree", output.alias("output"))


def fit_complete_graph_autoencoder(
    nodes: DataFrame,
    graph_col: str,
    features_col: str,
    initial_network: DenseNetwork,
    epochs: int = EPOCHS,
) -> tuple[DenseNetwork, list[float]]:
    """Train the network to reconstruct ``features_col`` over complete graphs with self-loops.

    On a complete graph, each layer gives every node the mean of all inputs, so no edge list is needed: the
    loss depends only on each graph's node count, mean and sum of squares. Each epoch is one full-batch Adam
    update over all graphs. Returns the trained network and the mean squared error before each update.
    """
    layer_sizes = initial_network.sizes
    features = col(features_col).cast("array<double>")
    graph_stats = (
        nodes.select(graph_col, features.alias("values"))
        .groupBy(graph_col)
        .agg(
            count("*").alias("n"),
            vector_sum(col("values"), layer_sizes[0]).alias("sums"),
            F.sum(total(transform("values", lambda value: value * value))).alias(
                "squares"
            ),
        )
    )
    training_set = TrainingSet(materialize(graph_stats.drop(graph_col)))
    network = DenseNetwork(layer_sizes, initial_network.weights.copy())

    def compute_gradient_and_loss(batch: pa.RecordBatch) -> np.ndarray:
        counts = batch["n"].to_numpy()[:, None]
        sums = to_matrix(batch["sums"])
        activations = network.forward(sums / counts)
        output = activations[-1]
        squared_error = np.sum(batch["squares"].to_numpy()) + np.sum(
            output * (counts * output - 2 * sums)
        )
        gradient, _ = network.backward(activations, 2 * (counts * output - sums))
        return np.append(gradient, [squared_error, counts.sum() * layer_sizes[0]])

    optimizer = Adam(network.weights, LEARNING_RATE)
    losses = []
    for _ in range(epochs):
        totals = training_set.sum_batches(compute_gradient_and_loss)
        losses.append(float(totals[-2] / totals[-1]))
        optimizer.step(totals[:-2] / totals[-1])
    return network, losses
