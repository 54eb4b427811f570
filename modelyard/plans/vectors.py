"""Nearest-neighbour search over stored embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from modelyard.functions.arrays import is_finite_vector, collect_sorted_list
from modelyard.functions.text import byte_values
from modelyard.models.quantizer import CODE_BYTES
from modelyard.operators.neighbours import NEIGHBOURS, nearest_approx, self_neighbours
from modelyard.operators.vector_index import TARGET_RECALL, VectorIndex
from modelyard.runtime import new_scratch_path
from modelyard.sources.releases import get_latest_release, new_release
from modelyard.sources.tables import read_table

DIMENSIONS = 64


def read_embeddings(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the embeddings that have the expected dimensions and only finite values."""
    return read_table(spark, data_dir, "embeddings", spread).filter(
        is_finite_vector(col("embedding"), DIMENSIONS)
    )


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact four nearest neighbours of every stored vector."""
    return self_neighbours(read_embeddings(spark, data_dir), "vec_id", col("embedding"))


def knn_join_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find four approximate nearest neighbours of every stored vector by probing only a few nearby cells."""
    return self_neighbours(
        read_embeddings(spark, data_dir),
        "vec_id",
        col("embedding"),
        search=nearest_approx,
    )


def run_vector_index(
    embeddings: DataFrame,
    index_dir: str,
    dimensions: int = DIMENSIONS,
    code_bytes: int = CODE_BYTES,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Publish a compressed index of all embeddings with ``dimensions`` finite values, superseding the previous index.

    Returns each embedding's ``code`` and its ``decoded`` reconstruction, read back from the saved index.
    """
    valid_embeddings = embeddings.filter(is_finite_vector(col("embedding"), dimensions))
    with new_release(embeddings.sparkSession, index_dir) as release:
        VectorIndex.build(
            valid_embeddings, "vec_id", "embedding", release, code_bytes, recall=recall
        )
    entries = VectorIndex.load(release).entries()
    return entries.select(
        col("member_id").alias("vec_id"),
        byte_values(col("code")).alias("code"),
        "decoded",
    )


def run_vector_lookup(
    queries: DataFrame,
    index_dir: str,
    output_dir: str,
    k: int = NEIGHBOURS,
    dimensions: int = DIMENSIONS,
) -> DataFrame:
    """Search the saved index, without refitting, and publish ``k`` ``neighbours`` per ``vec_id`` and ``embedding``.

    Queries without ``dimensions`` finite values are skipped. Self-matches are not excluded.
    """
    index = VectorIndex.load(get_latest_release(queries.sparkSession, index_dir))
    valid_queries = queries.filter(is_finite_vector(col("embedding"), dimensions))
    matches = index.search(
        valid_queries.select(
            col("vec_id").alias("query_id"), col("embedding").alias("vector")
        ),
        k,
    )
    neighbours = matches.select(
        col("query_id").alias("vec_id"),
        "rank",
        col("item_id").alias("neighbor_id"),
        "distance",
    )
    with new_release(queries.sparkSession, output_dir) as release:
        return release.write("neighbours", neighbours)


def compressed_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored vector's 16-byte code, its reconstruction, and four neighbours from the reloaded index."""
    embeddings = read_embeddings(spark, data_dir)
    index_dir = new_scratch_path(spark, "vector-index")
    entries = run_vector_index(embeddings, index_dir)
    index = VectorIndex.load(get_latest_release(spark, index_dir))
    neighbours = self_neighbours(
        embeddings,
        "vec_id",
        col("embedding"),
        search=lambda queries, _, k: index.search(queries, k),
    )
    list_cols = {"neighbor_id": "neighbor_ids", "distance": "distances"}
    neighbour_lists = neighbours.groupBy("vec_id").agg(
        *[
            collect_sorted_list(column, "rank").alias(name)
            for column, name in list_cols.items()
        ]
    )
    return entries.join(neighbour_lists, "vec_id", "left").withColumns(
        {name: coalesce(name, array()) for name in list_cols.values()}
    )
