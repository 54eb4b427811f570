"""Operators on multiple graphs in one table. Nodes are keyed by graph ID and an integer node ID unique per graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    count,
    explode,
    floor,
    sqrt,
    transform,
)

from modelyard.functions.arrays import vector_sum
from modelyard.operators.joins import lookup
from modelyard.runtime import get_parallelism

NODES_PER_TILE = 256


def build_complete_edges(nodes: DataFrame, graph_col: str, node_col: str) -> DataFrame:
    """Build the edge list of complete graphs: ``src`` and ``dst`` for each ordered pair of distinct nodes.

    Intended for export: the output is inherently quadratic in size, and no model here needs it. Nodes are
    grouped into tiles of at most 256, and tile pairs are repartitioned across the cluster before being exploded.
    """
    tile_id = floor(col(node_col) / NODES_PER_TILE)
    tiles = nodes.groupBy(graph_col, tile_id.alias("tile")).agg(
        collect_list(node_col).alias("members")
    )
    tile_pairs = tiles.toDF(graph_col, "src_tile", "sources").join(
        tiles.toDF(graph_col, "dst_tile", "targets"), graph_col
    )
    return (
        tile_pairs.repartition(
            get_parallelism(nodes.sparkSession), graph_col, "src_tile", "dst_tile"
        )
        .select(graph_col, explode("sources").alias("src"), "targets")
        .select(graph_col, "src", explode("targets").alias("dst"))
        .filter(col("src") != col("dst"))
    )


def build_neighbour_edges(
    nodes: DataFrame, graph_col: str, node_col: str, neighbours_col: str
) -> DataFrame:
    """Build a symmetric ``src``/``dst`` edge list with self-loops from each node's adjacency list.

    Duplicate, null and unknown neighbours are ignored.
    """
    raw_edges = nodes.select(
        graph_col,
        col(node_col).alias("lister"),
        explode(array_distinct(neighbours_col)).alias(node_col),
    ).dropna()
    valid_edges = lookup(
        raw_edges, nodes.select(graph_col, node_col), [graph_col, node_col], "left_semi"
    )
    endpoints = valid_edges.select(
        graph_col,
        explode(array(array("lister", node_col), array(node_col, "lister"))).alias(
            "ends"
        ),
    )
    edges = endpoints.select(
        graph_col, col("ends")[0].alias("src"), col("ends")[1].alias("dst")
    )
    return edges.union(nodes.select(graph_col, node_col, node_col)).distinct()


def propagate(
    nodes: DataFrame, edges: DataFrame, graph_col: str, node_col: str, dim: int
) -> DataFrame:
    """Sum each node's neighbour vectors with symmetric normalization, dividing by ``sqrt(src_degree * dst_degree)``.

    Both ``nodes`` and the result have a ``degree`` and a ``vector`` of length ``dim``. To handle skew, a
    high-degree node's outgoing edges are salted and its incoming messages are pre-aggregated before the shuffle.
    """
    normalized = transform("vector", lambda value: value / sqrt("degree")).alias(
        "vector"
    )
    messages = lookup(
        edges,
        nodes.select(graph_col, col(node_col).alias("src"), normalized),
        [graph_col, "src"],
    )
    aggregated = messages.groupBy(graph_col, col("dst").alias(node_col)).agg(
        count("*").cast("int").alias("degree"),
        vector_sum(col("vector"), dim).alias("vector"),
    )
    return aggregated.select(graph_col, node_col, "degree", normalized)
